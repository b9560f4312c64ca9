"""Cohort-level reports over the per-user cohort table.

Inputs are one row per user, or per user and calendar date, so every report
is a small aggregation; windows partitioned by cohort run only after
aggregation, when a cohort is a handful of rows, and windows partitioned by
user run over that user's active dates, never over raw log rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import (
    DEFAULT_HORIZONS,
    REPORT_DECIMAL,
    elapsed_micros,
    mean2,
    month_index,
    month_label,
    pct,
    plus_hours,
    week_start,
    whole_days,
)


def retention_columns(horizons: Iterable[int] = DEFAULT_HORIZONS) -> list[str]:
    return [f"d{n}_r_retention" for n in horizons]


def rolling_retention(
    users: DataFrame,
    by: Sequence[str | Column] = ("cohort",),
    horizons: Iterable[int] = DEFAULT_HORIZONS,
    size_name: str = "cnt_users",
) -> DataFrame:
    """Percent of each group whose lifetime ``max_day`` is at least N days, per horizon N.

    Rolling retention: a user counts at day N if last seen on or after it, so
    day 0 is always 100 and the curve never rises. Young cohorts are not
    censored. All horizons come from one aggregation.
    """
    horizons = list(horizons)
    counts = users.groupBy(*by).agg(
        F.count(F.lit(1)).alias(size_name),
        *[F.count_if(F.col("max_day") >= n).alias(f"_r{n}") for n in horizons],
    )
    keys = [c for c in counts.columns if c != size_name and not c.startswith("_r")]
    return counts.select(
        *keys,
        size_name,
        *[pct(f"_r{n}", size_name).alias(f"d{n}_r_retention") for n in horizons],
    )


def cohort_sizes(cohorts: DataFrame, by: Sequence[str] = ("cohort",)) -> DataFrame:
    """Users per group (overall with ``by=()``)."""
    return cohorts.groupBy(*by).agg(F.count(F.lit(1)).alias("total_users"))


def lifetime_stats(cohorts: DataFrame, visits: DataFrame) -> DataFrame:
    """Per cohort: size, exact median, mean and max lifetime, and days observed.

    ``total_days`` runs from the cohort's earliest activity to the latest
    visit in ``visits`` (all accounts), as complete days; null with no visits.
    The end time is an uncorrelated scalar subquery, computed once.
    """
    end = visits.agg(F.max("entry_at")).scalar()
    per_cohort = cohorts.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.percentile("max_day", F.lit(0.5)).alias("_median"),
        F.sum("max_day").alias("_sum"),
        F.max("max_day").alias("max_lifetime"),
        F.min("first_activity").alias("_start"),
    )
    return per_cohort.select(
        "cohort",
        "total_users",
        F.col("_median").cast(REPORT_DECIMAL).alias("median_lifetime"),
        mean2("_sum", "total_users").alias("avg_lifetime"),
        "max_lifetime",
        whole_days(F.col("_start"), end).alias("total_days"),
    )


def lifetime_histogram(cohorts: DataFrame) -> DataFrame:
    """Users per (cohort, lifetime in whole days)."""
    return cohorts.groupBy("cohort", "max_day").agg(F.count(F.lit(1)).alias("users"))


def weekly_cohorts(cohorts: DataFrame) -> DataFrame:
    """Re-label users by the Monday of their first activity's week."""
    return cohorts.withColumn("cohort_week", week_start("first_activity"))


def user_day_spans(rows: DataFrame) -> DataFrame:
    """Reduce ``(user_id, ts)`` rows to one ``(user_id, date, first, last)`` row per calendar date.

    A calendar date spans less than 24 hours, so the activity days (counted
    from any anchor) touched by a date's rows are exactly those of its
    earliest and latest row. Per-user rows are bounded by the number of dates,
    whatever the user's volume.
    """
    return rows.groupBy("user_id", F.col("ts").cast("date").alias("date")).agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )


def period_n_return(
    cohorts: DataFrame, day_spans: DataFrame, periods: Iterable[int], period_days: int, label: str
) -> DataFrame:
    """Percent of each cohort with any activity in period N, each period ``period_days`` days long.

    A row at time t falls on day ``floor((t - first_activity) / 24h)`` and in
    period ``floor(day / period_days)``. A calendar date's rows fall on at most
    two consecutive days, those of its earliest and latest row (``lo`` and
    ``hi`` of ``user_day_spans``), so the spans decide every period exactly.
    Columns are ``label.format(n)`` per period.
    """
    periods = list(periods)
    joined = day_spans.join(cohorts.select("user_id", "cohort", "first_activity"), "user_id", "inner")
    p_lo = F.floor(whole_days("first_activity", "lo") / period_days)
    p_hi = F.floor(whole_days("first_activity", "hi") / period_days)
    per_user = joined.groupBy("cohort", "user_id").agg(
        *[F.bool_or((p_lo == n) | (p_hi == n)).alias(f"_on{n}") for n in periods]
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cnt_users"))
    returned = per_user.groupBy("cohort").agg(*[F.count_if(f"_on{n}").alias(f"_n{n}") for n in periods])
    return sizes.join(returned, "cohort", "left").select(
        "cohort",
        "cnt_users",
        *[pct(F.coalesce(F.col(f"_n{n}"), F.lit(0)), "cnt_users").alias(label.format(n)) for n in periods],
    )


def day_n_return(
    cohorts: DataFrame, day_spans: DataFrame, horizons: Iterable[int] = (1, 3, 7, 14, 30, 60)
) -> DataFrame:
    """Classic day-N retention: percent of a cohort with any activity exactly on day N."""
    return period_n_return(cohorts, day_spans, horizons, 1, "d{}_return")


def week_n_return(cohorts: DataFrame, day_spans: DataFrame, weeks: Iterable[int] = range(1, 9)) -> DataFrame:
    """Week-N retention: percent of a cohort with any activity on days 7N to 7N + 6."""
    return period_n_return(cohorts, day_spans, weeks, 7, "w{}_return")


def cohort_activity_matrix(cohorts: DataFrame, rows: DataFrame) -> DataFrame:
    """Users of each cohort active in each later calendar month (offset 0 = cohort month)."""
    user_months = rows.select("user_id", month_index("ts").alias("_m")).distinct()
    joined = user_months.join(cohorts.select("user_id", "cohort", "first_activity"), "user_id", "inner")
    active = joined.groupBy(
        "cohort", (F.col("_m") - month_index("first_activity")).cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("_size"))
    return active.join(sizes, "cohort", "inner").select(
        "cohort", "month_offset", "active_users", pct("active_users", "_size").alias("share_users")
    )


def censored_survival(
    cohorts: DataFrame, end: Column, churn_days: int = 30, days: Iterable[int] = (1, 3, 7, 14, 30, 60)
) -> DataFrame:
    """Product-limit (Kaplan-Meier) survival of lifetime per cohort.

    A user churned at ``max_day`` when the data ``end`` is more than
    ``churn_days`` after their last activity; otherwise they are censored
    there. ``S(N)`` multiplies ``1 - churned_t / at_risk_t`` over days
    ``t <= N`` with churn, where ``at_risk_t`` counts users with
    ``max_day >= t``. Work is per (cohort, lifetime) after aggregation.
    """
    days = list(days)
    churned = elapsed_micros("last_activity", end) > churn_days * 86_400_000_000
    per_day = cohorts.groupBy("cohort", "max_day").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(churned).alias("_d")
    )
    suffix = Window.partitionBy("cohort").orderBy(F.desc("max_day")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_risk = per_day.withColumn("_at_risk", F.sum("_n").over(suffix))
    factor = 1.0 - F.col("_d").cast("double") / F.col("_at_risk").cast("double")
    curve = with_risk.groupBy("cohort").agg(
        *[
            F.coalesce(
                F.product(F.when((F.col("max_day") <= n) & (F.col("_d") > 0), factor)), F.lit(1.0)
            ).alias(f"_s{n}")
            for n in days
        ]
    )
    stack = ", ".join(f"{n}, _s{n}" for n in days)
    return curve.select(
        "cohort", F.expr(f"stack({len(days)}, {stack}) as (day, survival)")
    ).select("cohort", F.col("day").cast("int"), F.col("survival").cast("double"))


def reactivations(cohorts: DataFrame, day_spans: DataFrame, gap_days: int = 30) -> DataFrame:
    """Returns after ``gap_days`` or more complete days without activity, per month of return.

    ``day_spans`` holds one ``(user_id, date, lo, hi)`` row per user and
    calendar date. A date spans under 24 hours, so two consecutive rows of a
    user that are ``gap_days`` apart are always the last row of one active
    date and the first row of the next: the window runs over each user's
    active dates, never over raw rows. Per return month: returns, distinct
    returning users, their mean gap and their mean lifetime (first activity
    to the last row before the gap) in whole days.
    """
    joined = day_spans.join(cohorts.select("user_id", "first_activity"), "user_id", "inner")
    prev_hi = F.lag("hi").over(Window.partitionBy("user_id").orderBy("date"))
    gaps = joined.select("user_id", "first_activity", "lo", prev_hi.alias("_prev"))
    returns = gaps.where(whole_days("_prev", "lo") >= gap_days).select(
        "user_id",
        month_label("lo").alias("return_month"),
        whole_days("_prev", "lo").alias("_gap"),
        whole_days("first_activity", "_prev").alias("_before"),
    )
    per_user = returns.groupBy("return_month", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_gap").alias("_gap"), F.sum("_before").alias("_before")
    )
    per_month = per_user.groupBy("return_month").agg(
        F.sum("_n").alias("reactivations"),
        F.count(F.lit(1)).alias("users"),
        F.sum("_gap").alias("_gap"),
        F.sum("_before").alias("_before"),
    )
    return per_month.select(
        "return_month",
        "reactivations",
        "users",
        mean2("_gap", "reactivations").alias("avg_gap_days"),
        mean2("_before", "reactivations").alias("avg_lifetime_before"),
    )


def first_submission_outcomes(cohorts: DataFrame, codesubmit: DataFrame) -> DataFrame:
    """``(user_id, cohort, max_day, first_submission)`` for every cohort user.

    The first submission is the earliest by time, then by id (a minimum over
    a struct, so it combines map-side); ``passed`` when its ``is_false`` is 0,
    ``failed`` otherwise, ``no submission`` for users who never submitted.
    """
    firsts = codesubmit.groupBy("user_id").agg(F.min(F.struct("created_at", "id", "is_false")).alias("_first"))
    outcome = (
        F.when(F.col("_first").isNull(), "no submission")
        .when(F.coalesce(F.col("_first.is_false") == 0, F.lit(False)), "passed")
        .otherwise("failed")
    )
    return cohorts.join(firsts, "user_id", "left").select("user_id", "cohort", "max_day", outcome.alias("first_submission"))


def language_classes(cohorts: DataFrame, code: DataFrame, first_days: int = 7) -> DataFrame:
    """``(user_id, cohort, max_day, languages, language_class)`` for every cohort user.

    ``code`` holds ``(user_id, language_id, created_at)`` rows of code runs and
    submissions; rows without a language are ignored. ``languages`` is the
    number of distinct languages a user ever used. The class compares the
    languages of the first ``first_days`` days after first activity with
    those used later:

    - ``no code``: no code with a recorded language;
    - ``first week only``: all code written within the first days;
    - ``started after first week``: code only after the first days;
    - ``kept languages``: later code only in languages already used early;
    - ``switched language``: later code in a language not used early.

    Each (user, language) is reduced to its first and last use before the
    join (map-side, so a very active user is one partial row per task); a
    language was used early iff its first use falls before the cut-off and
    used later iff its last use falls on or after it. The last two classes
    are active after the first days by construction, so their retention is
    to be compared with each other, not with the first three.
    """
    spans = (
        code.where(F.col("language_id").isNotNull())
        .groupBy("user_id", "language_id")
        .agg(F.min("created_at").alias("_first_use"), F.max("created_at").alias("_last_use"))
    )
    cut = plus_hours("first_activity", 24 * first_days)
    per_user = (
        spans.join(cohorts.select("user_id", "first_activity"), "user_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("languages"),
            F.count_if(F.col("_first_use") < cut).alias("_early"),
            F.count_if(F.col("_last_use") >= cut).alias("_late"),
            F.count_if(F.col("_first_use") >= cut).alias("_new_late"),
        )
    )
    language_class = (
        F.when(F.col("languages").isNull(), "no code")
        .when(F.col("_late") == 0, "first week only")
        .when(F.col("_early") == 0, "started after first week")
        .when(F.col("_new_late") > 0, "switched language")
        .otherwise("kept languages")
    )
    return cohorts.join(per_user, "user_id", "left").select(
        "user_id",
        "cohort",
        "max_day",
        F.coalesce(F.col("languages"), F.lit(0)).alias("languages"),
        language_class.alias("language_class"),
    )


def language_retention(users: DataFrame, horizons: Iterable[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Per language class: users, mean languages per user and rolling retention at each horizon."""
    horizons = list(horizons)
    counts = users.groupBy("language_class").agg(
        F.count(F.lit(1)).alias("cnt_users"),
        F.sum("languages").alias("_languages"),
        *[F.count_if(F.col("max_day") >= n).alias(f"_r{n}") for n in horizons],
    )
    return counts.select(
        "language_class",
        "cnt_users",
        mean2("_languages", "cnt_users").alias("mean_languages"),
        *[pct(f"_r{n}", "cnt_users").alias(f"d{n}_r_retention") for n in horizons],
    )


def first_week_activation(
    cohorts: DataFrame, coderun: DataFrame, codesubmit: DataFrame, teststart: DataFrame, first_days: int = 7
) -> DataFrame:
    """Per cohort: users who, within ``first_days`` days of first activity, ran code, submitted, passed or took a test.

    A step counts when the user has such a row before first activity plus
    ``first_days`` days (test starts are not a cohort source and may come
    earlier; they count too). Each user's earliest time per step is one
    conditional ``min`` per column over the union of the logs, combined
    map-side, so the logs shuffle one partial row per user and task; the
    per-user result joins the cohort table. Shares are of the cohort's users.
    """
    none = F.lit(None).cast("timestamp_ntz")
    at = F.col("created_at")

    def step_rows(log: DataFrame, run=none, sub=none, passed=none, test=none) -> DataFrame:
        return log.select("user_id", run.alias("_run"), sub.alias("_sub"), passed.alias("_pass"), test.alias("_test"))

    steps = (
        step_rows(coderun, run=at)
        .unionByName(step_rows(codesubmit, sub=at, passed=F.when(F.col("is_false") == 0, at)))
        .unionByName(step_rows(teststart, test=at))
        .groupBy("user_id")
        .agg(*[F.min(c).alias(c) for c in ("_run", "_sub", "_pass", "_test")])
    )
    cut = plus_hours("first_activity", 24 * first_days)
    joined = cohorts.select("user_id", "cohort", "first_activity").join(steps, "user_id", "left")
    names = {"_run": "ran_code", "_sub": "submitted", "_pass": "passed", "_test": "took_test"}
    per_cohort = joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cnt_users"), *[F.count_if(F.col(c) < cut).alias(n) for c, n in names.items()]
    )
    return per_cohort.select(
        "cohort",
        "cnt_users",
        *[x for n in names.values() for x in (F.col(n), pct(n, "cnt_users").alias(f"share_{n}"))],
    )


def active_day_streaks(cohorts: DataFrame, rows: DataFrame) -> DataFrame:
    """Per cohort: each user's longest run of consecutive active calendar dates, summarised.

    ``rows`` are ``(user_id, ts)`` activity rows of any logs. Returns users,
    the mean (half-up) and exact median of the longest streak, and the users
    (and their share) whose longest streak reaches 3 and 7 dates. Rows are
    reduced to distinct (user, date) pairs first; dates of one streak share
    ``date - row number``, so the only window is per user over its active
    dates, bounded by the days of the data span whatever the user's volume.
    """
    days = (
        rows.where(F.col("ts").isNotNull())
        .select("user_id", F.col("ts").cast("date").alias("_date"))
        .distinct()
        .join(cohorts.select("user_id"), "user_id")
    )
    island = F.date_sub("_date", F.row_number().over(Window.partitionBy("user_id").orderBy("_date")))
    longest = (
        days.withColumn("_island", island)
        .groupBy("user_id", "_island")
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy("user_id")
        .agg(F.max("_len").alias("_longest"))
    )
    joined = cohorts.select("user_id", "cohort").join(longest, "user_id", "left").select(
        "cohort", F.coalesce(F.col("_longest"), F.lit(0)).alias("_longest")
    )
    per_cohort = joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cnt_users"),
        F.sum("_longest").alias("_total"),
        F.percentile("_longest", F.lit(0.5)).alias("_median"),
        F.count_if(F.col("_longest") >= 3).alias("users_streak_3"),
        F.count_if(F.col("_longest") >= 7).alias("users_streak_7"),
    )
    return per_cohort.select(
        "cohort",
        "cnt_users",
        mean2("_total", "cnt_users").alias("mean_longest_streak"),
        F.col("_median").cast(REPORT_DECIMAL).alias("median_longest_streak"),
        "users_streak_3",
        pct("users_streak_3", "cnt_users").alias("share_streak_3"),
        "users_streak_7",
        pct("users_streak_7", "cnt_users").alias("share_streak_7"),
    )


def first_week_dates(cohorts: DataFrame, day_spans: DataFrame, first_days: int = 7) -> DataFrame:
    """``(user_id, cohort, max_day, first_week_dates)`` for every cohort user.

    ``first_week_dates`` counts the calendar dates with a row before first
    activity plus ``first_days`` days (at most ``first_days + 1`` dates, since
    the window starts mid-date). ``day_spans`` are per-(user, date) rows with
    the date's earliest time ``lo`` (``user_day_spans``), so the join carries
    at most one row per user and date.
    """
    cut = plus_hours("first_activity", 24 * first_days)
    per_user = (
        day_spans.join(cohorts.select("user_id", "first_activity"), "user_id")
        .where(F.col("lo") < cut)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("first_week_dates"))
    )
    return cohorts.join(per_user, "user_id", "left").select(
        "user_id", "cohort", "max_day", F.coalesce(F.col("first_week_dates"), F.lit(0)).alias("first_week_dates")
    )


def last_action_before_churn(cohorts: DataFrame, rows: DataFrame, end: Column, quiet_days: int = 30) -> DataFrame:
    """Per log: churned cohort users whose last row was in it, their share and mean lifetime.

    A user has churned when at least ``quiet_days`` complete days separate
    their last activity from ``end`` (the end of the data). ``rows`` are
    ``(user_id, ts, source)``; a user's last row is the latest by time, ties
    broken by the greater source name, found with a map-side ``max`` over
    ``(ts, source)`` per user. ``share_churned`` is of all churned users;
    the window computing it runs over the per-log result.
    """
    last = (
        rows.where(F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct("ts", "source")).alias("_last"))
    )
    churned = cohorts.where(whole_days("last_activity", end) >= quiet_days).select("user_id", "max_day")
    per_source = (
        churned.join(last, "user_id")
        .groupBy(F.col("_last.source").alias("last_source"))
        .agg(F.count(F.lit(1)).alias("churned_users"), F.sum("max_day").alias("_total"))
    )
    return per_source.select(
        "last_source",
        "churned_users",
        pct("churned_users", F.sum("churned_users").over(Window.partitionBy())).alias("share_churned"),
        mean2("_total", "churned_users").alias("mean_lifetime_days"),
    )


def signup_lag_classes(cohorts: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_id, cohort, max_day, signup_lag)`` for every cohort user.

    ``signup_lag`` buckets the complete days from the account's
    ``date_joined`` to its first activity: ``same day`` (under 24 hours),
    ``1 to 6 days``, ``7 to 29 days``, ``30 days or more``; ``before sign-up``
    when the first activity precedes ``date_joined``, ``unknown`` without one.
    Both inputs are per-user tables, so this is one key join.
    """
    joined = users.groupBy(F.col("id").alias("user_id")).agg(F.min("date_joined").alias("_joined"))
    lag = whole_days("_joined", "first_activity")
    label = (
        F.when(F.col("_joined").isNull(), "unknown")
        .when(F.col("first_activity") < F.col("_joined"), "before sign-up")
        .when(lag < 1, "same day")
        .when(lag < 7, "1 to 6 days")
        .when(lag < 30, "7 to 29 days")
        .otherwise("30 days or more")
    )
    return cohorts.join(joined, "user_id", "left").select("user_id", "cohort", "max_day", label.alias("signup_lag"))
