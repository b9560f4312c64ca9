"""Who is active when: daily and monthly actives, hourly profile, account classes, per-user profile, tests.

Counting rules. A row's identity is ``(log, id)``; repeated deliveries are
copies. Distinct counts are computed in two steps, deduplicating on the
narrowest key first and then counting with plain partial aggregates, so a hot
user or a hot problem never funnels its distinct values into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import is_blank, month_index, month_label, pct, ratio_half_up
from retainer.functions.partitions import tasks_for
from retainer.operators.activity import STAFF_MAX_ID, restrict_to_audience
from retainer.sources.schemas import LOG_TIME_COLUMN


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_with_time(logs: Mapping[str, DataFrame]) -> DataFrame:
    """``(source, id, user_id, ts)`` over the given logs."""
    return _union(
        [df.select(F.lit(s).alias("source"), "id", "user_id", F.col(LOG_TIME_COLUMN[s]).alias("ts")) for s, df in logs.items()]
    )


def daily_active_users(logs: Mapping[str, DataFrame], audience: DataFrame) -> DataFrame:
    """Distinct audience users with a row on each calendar date."""
    rows = rows_with_time(logs)
    user_days = rows.select("user_id", F.col("ts").cast("date").alias("activity_date")).distinct()
    return (
        restrict_to_audience(user_days, audience)
        .groupBy("activity_date")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def monthly_active_users(logs: Mapping[str, DataFrame], audience: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Distinct active audience users per month, and those whose cohort is that month."""
    rows = rows_with_time(logs)
    user_months = rows.select("user_id", month_label("ts").alias("month")).distinct()
    active = restrict_to_audience(user_months, audience).join(
        cohorts.select("user_id", "cohort"), "user_id", "left"
    )
    return active.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("cohort") == F.col("month")).alias("new_users"),
    )


def monthly_stickiness(logs: Mapping[str, DataFrame], audience: DataFrame) -> DataFrame:
    """Per calendar month: monthly actives, user-days and stickiness (mean daily over monthly actives).

    ``user_days`` counts distinct (audience user, date) pairs in the month;
    ``avg_daily_users`` divides it by the month's calendar days, and
    ``stickiness`` is the percent ``user_days / (days * monthly_users)``: how
    many of the month's days its average active user was active on. Both
    rounds are exact half-up decimals. Work is over (user, date) pairs,
    reduced map-side from the raw rows.
    """
    rows = rows_with_time(logs)
    user_days = restrict_to_audience(
        rows.select("user_id", F.col("ts").cast("date").alias("_date")).distinct(), audience
    ).select("user_id", "_date", month_label("_date").alias("month"))
    per_user = user_days.groupBy("month", "user_id").agg(
        F.count(F.lit(1)).alias("_days"), F.min("_date").alias("_any")
    )
    per_month = per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("monthly_users"), F.sum("_days").alias("user_days"), F.min("_any").alias("_any")
    )
    days = F.dayofmonth(F.last_day("_any"))
    return per_month.select(
        "month",
        "monthly_users",
        "user_days",
        ratio_half_up("user_days", days, 1).alias("avg_daily_users"),
        pct(F.col("user_days"), days * F.col("monthly_users")).alias("stickiness"),
    )


def hourly_activity_profile(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (distinct ids) and distinct users per log, weekday (1 = Monday) and hour."""
    rows = rows_with_time(logs).select(
        "source",
        "id",
        "user_id",
        (F.weekday(F.col("ts").cast("date")) + 1).alias("weekday"),
        F.hour("ts").alias("hour"),
    )
    keys = ["source", "weekday", "hour", "user_id"]
    per_user = rows.repartition(tasks_for(rows), *keys).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return per_user.groupBy("source", "weekday", "hour").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("users")
    ).select("source", F.col("weekday").cast("int"), F.col("hour").cast("int"), "rows", "users")


def account_class_share(logs: Mapping[str, DataFrame], users: DataFrame, staff_max_id: int = STAFF_MAX_ID) -> DataFrame:
    """Rows and distinct users per log and account class (staff, corporate, public, unknown).

    Logs are reduced to (log, user, rows) before the lookup in ``users``.
    """
    per_user = _union(
        [df.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows")).withColumn("source", F.lit(s)) for s, df in logs.items()]
    )
    accounts = users.groupBy(F.col("id").alias("user_id")).agg(F.max(F.col("company_id").isNotNull()).alias("_corp"))
    classed = per_user.join(accounts, "user_id", "left").withColumn(
        "account_class",
        F.when(F.col("_corp").isNull(), "unknown")
        .when(F.col("user_id") <= staff_max_id, "staff")
        .when(F.col("_corp"), "corporate")
        .otherwise("public"),
    )
    return classed.groupBy("source", "account_class").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("users")
    )


def user_activity_profile(logs: Mapping[str, DataFrame], cohorts: DataFrame) -> DataFrame:
    """Per cohort user: distinct ids per log, passed submissions and distinct problems tried."""
    kinds = {
        "userentry": "visits",
        "coderun": "runs",
        "codesubmit": "submissions",
        "teststart": "tests",
        "coin_transaction": "transactions",
    }
    parts = []
    for source, kind in kinds.items():
        df = logs[source]
        problem = F.col("problem_id") if "problem_id" in df.columns else F.lit(None).cast("long")
        passed = (F.col("is_false") == 0) if source == "codesubmit" else F.lit(False)
        parts.append(
            df.select(
                "user_id", F.lit(kind).alias("kind"), "id", problem.alias("problem_id"), F.coalesce(passed, F.lit(False)).alias("passed")
            )
        )
    events = _union(parts).distinct()
    counts = events.groupBy("user_id").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds.values()],
        F.count_if((F.col("kind") == "submissions") & F.col("passed")).alias("passed"),
    )
    problems = (
        events.where(F.col("problem_id").isNotNull())
        .select("user_id", "problem_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("problems"))
    )
    out = cohorts.select("user_id", "cohort", "max_day").join(counts, "user_id", "left").join(problems, "user_id", "left")
    cols = ["visits", "runs", "submissions", "passed", "tests", "transactions", "problems"]
    return out.select("user_id", "cohort", "max_day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def test_engagement(teststart: DataFrame, testresult: DataFrame, tests: DataFrame) -> DataFrame:
    """Per test: starts, starters, answering users and answers given (distinct ids).

    A result row with neither an answer id nor a non-blank value is a skipped question, not an answer.
    """
    answered = F.col("answer_id").isNotNull() | ~is_blank("value")
    events = _union(
        [
            teststart.select("test_id", "user_id", F.lit("start").alias("kind"), "id", F.lit(False).alias("answered")),
            testresult.select("test_id", "user_id", F.lit("result").alias("kind"), "id", answered.alias("answered")),
        ]
    ).distinct()
    per_user = events.groupBy("test_id", "user_id").agg(
        F.count_if(F.col("kind") == "start").alias("_starts"),
        F.count_if((F.col("kind") == "result") & F.col("answered")).alias("_answers"),
    )
    per_test = per_user.groupBy("test_id").agg(
        F.sum("_starts").cast("long").alias("starts"),
        F.count_if(F.col("_starts") > 0).alias("starters"),
        F.count_if(F.col("_answers") > 0).alias("answering_users"),
        F.sum("_answers").cast("long").alias("answers"),
    )
    names = tests.groupBy(F.col("id").alias("test_id")).agg(F.min("name").alias("name"))
    return per_test.join(names, "test_id", "left").select(
        "test_id", "name", "starts", "starters", "answering_users", "answers"
    )


def question_skip_rate(testresult: DataFrame) -> DataFrame:
    """Per question: records (distinct ids), skipped (no answer and no non-blank value), skip rate."""
    skipped = F.col("answer_id").isNull() & is_blank("value")
    records = testresult.select("question_id", "id", skipped.alias("_skipped")).distinct()
    per_q = records.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_skipped").alias("skipped")
    )
    return per_q.select("question_id", "records", "skipped", pct("skipped", "records").alias("skip_rate"))


def growth_accounting(logs: Mapping[str, DataFrame], audience: DataFrame) -> DataFrame:
    """Per calendar month: active audience users split into new, retained and resurrected, and churned ones.

    A user is active in a month with any row in the given logs. ``new_users``
    are in their first active month; ``retained_users`` were also active the
    month before; ``resurrected_users`` were active earlier but not the month
    before; ``churned_users`` were active the month before and not this month.
    So ``active_users = new + retained + resurrected`` and churned equals the
    previous month's actives less this month's retained. ``quick_ratio`` is
    ``(new + resurrected) / churned``, null without churn. Months run from the
    first to the last month with activity, including a month in between in
    which nobody was active (it has churn only).

    Each user's active months are one sorted set, built with a map-side partial
    ``collect_set`` and bounded by the months of the data span whatever the
    user's volume; statuses come from higher-order functions over that set, so
    no window or self-join runs over user rows. The only window runs over the
    per-month result.
    """
    rows = rows_with_time(logs).where(F.col("ts").isNotNull())
    per_user = rows.groupBy("user_id").agg(F.array_sort(F.collect_set(month_index("ts"))).alias("_months"))
    months = F.col("_months")

    def status(m, i):
        return (
            F.when(i == 0, F.lit("new"))
            .when(F.get(months, i - 1) == m - 1, F.lit("retained"))
            .otherwise(F.lit("resurrected"))
        )

    def churn_month(m, i):
        gap_after = F.coalesce(F.get(months, i + 1) > m + 1, F.lit(True))
        return F.when(gap_after, m + 1)

    events = F.concat(
        F.transform(months, lambda m, i: F.struct(m.alias("m"), status(m, i).alias("status"))),
        F.transform(
            F.filter(F.transform(months, churn_month), lambda m: m.isNotNull()),
            lambda m: F.struct(m.alias("m"), F.lit("churned").alias("status")),
        ),
    )
    per_month = (
        restrict_to_audience(per_user, audience)
        .select(F.inline(events))
        .groupBy("m")
        .agg(
            F.count_if(F.col("status") != "churned").alias("active_users"),
            F.count_if(F.col("status") == "new").alias("new_users"),
            F.count_if(F.col("status") == "retained").alias("retained_users"),
            F.count_if(F.col("status") == "resurrected").alias("resurrected_users"),
            F.count_if(F.col("status") == "churned").alias("churned_users"),
        )
    )
    # one row per month of the span: the window is over the result, not over users
    last_active = F.max(F.when(F.col("active_users") > 0, F.col("m"))).over(Window.partitionBy())
    label = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"))
    return (
        per_month.withColumn("_last", last_active)
        .where(F.col("m") <= F.col("_last"))
        .select(
            label.alias("month"),
            "active_users",
            "new_users",
            "retained_users",
            "resurrected_users",
            "churned_users",
            ratio_half_up(F.col("new_users") + F.col("resurrected_users"), "churned_users", 1).alias("quick_ratio"),
        )
    )


def power_user_curve(logs: Mapping[str, DataFrame], audience: DataFrame) -> DataFrame:
    """Per calendar month and number of active dates k: audience users active on exactly k dates that month.

    ``share_users`` is the percent of the month's active users. Rows are
    reduced to distinct (user, date) pairs map-side, then to one count per
    (month, user), then to one row per (month, k); the window computing the
    share runs over that small result.
    """
    user_days = restrict_to_audience(
        rows_with_time(logs).select("user_id", F.col("ts").cast("date").alias("_date")).distinct(), audience
    )
    per_user = user_days.groupBy(month_label("_date").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("active_days")
    )
    curve = per_user.groupBy("month", "active_days").agg(F.count(F.lit(1)).alias("users"))
    month_users = F.sum("users").over(Window.partitionBy("month"))
    return curve.select("month", "active_days", "users", pct("users", month_users).alias("share_users"))

