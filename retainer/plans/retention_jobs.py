"""Jobs of the retention analysis: each reads the raw tables under ``root`` and returns a report.

Every job takes ``(spark, root)``. Reports that are deliverables are written
to the workspace (replacing an earlier run) and returned read back, sorted as
the report is meant to be read.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.operators import (
    activity,
    breaks,
    cohort_comparison,
    first_day,
    problems,
    publishing,
    retention,
    segments,
    start_effect,
    step_sequences as sequences,
    uncertainty,
)
from retainer.operators.activity import COHORT_SOURCES, COVERAGE_SOURCES
from retainer.plans import stages
from retainer.sources.schemas import LOGS, PROBLEM_LOGS
from retainer.sources.tables import Tables
from retainer.sources.workspace import stage, write_report, write_table


def activity_log(spark: SparkSession, root: str) -> DataFrame:
    """All six logs as one ``user_id, ts, source, item_id`` log, every row kept."""
    return activity.activity_log(Tables(spark, root).logs(LOGS))


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """The analysed audience, written once per session for the later reports."""
    return stages.audience(spark, root)


def user_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """The per-user cohort table, written once per session for the later reports."""
    return stages.cohorts(spark, root)


def activity_spans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.activity_spans(t.logs(COHORT_SOURCES), stages.audience(spark, root, t))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    report = write_report(spark, activity.source_coverage(t.logs(COVERAGE_SOURCES)), "source_coverage", root)
    return report.orderBy(F.asc_nulls_last("first_date"), "data_source")


def audience_summary(spark: SparkSession, root: str) -> DataFrame:
    report = activity.audience_summary(stages.audience(spark, root))
    return write_report(spark, report, "audience_summary", root)


def cohort_user_total(spark: SparkSession, root: str) -> DataFrame:
    report = retention.cohort_sizes(stages.cohorts(spark, root), by=())
    return write_report(spark, report, "cohort_user_total", root)


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_sizes(stages.cohorts(spark, root))


def cohort_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    report = retention.lifetime_stats(stages.cohorts(spark, root, t), t["userentry"])
    return write_report(spark, report, "cohort_lifetime_stats", root).orderBy("cohort")


def cohort_rolling_retention(spark: SparkSession, root: str) -> DataFrame:
    report = retention.rolling_retention(stages.cohorts(spark, root))
    return write_report(spark, report, "cohort_rolling_retention", root).orderBy("cohort")


def _segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.activity_segments(stages.user_profile(spark, root))


def activity_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segment of every cohort user, written for reuse by the segment reports."""
    return stage(spark, "activity_segments", root, lambda: _segments(spark, root))


def segment_rolling_retention(spark: SparkSession, root: str) -> DataFrame:
    report = segments.segment_retention(_segments(spark, root))
    out = write_report(spark, report, "segment_rolling_retention", root)
    return out.orderBy(F.desc_nulls_first("d60_r_retention"), "activity_type")


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    report = segments.segment_mix(_segments(spark, root))
    out = write_report(spark, report, "segment_mix", root)
    return out.orderBy("cohort", F.desc_nulls_first("avg_lifetime"), "activity_type")


def _first_day(spark: SparkSession, root: str, t: Tables) -> DataFrame:
    attempts = first_day.earliest_attempts(t.logs(PROBLEM_LOGS))
    return first_day.first_day_items(attempts, stages.cohorts(spark, root, t))


def first_day_problems(spark: SparkSession, root: str) -> DataFrame:
    return _first_day(spark, root, Tables(spark, root))


def first_day_content_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: whether users began with corporate or ordinary problems, and how long they stayed."""
    t = Tables(spark, root)
    mix = first_day.content_mix(_first_day(spark, root, t), stages.cohorts(spark, root, t), problems.problem_kinds(t["problem"]))
    return mix.orderBy("cohort", "content")


def first_day_problem_ranking(spark: SparkSession, root: str) -> DataFrame:
    return first_day.item_ranking(_first_day(spark, root, Tables(spark, root)))


def top_first_day_problems(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ranking = first_day.item_ranking(_first_day(spark, root, t))
    sizes = retention.cohort_sizes(stages.cohorts(spark, root, t))
    report = first_day.top_first_day_items(
        ranking, sizes, t["problem"], t["languagetoproblem"], t["prog_language"]
    )
    out = write_report(spark, report, "top_first_day_problems", root)
    return out.orderBy("cohort", "rank", "name", "language")


def lifetime_histogram(spark: SparkSession, root: str) -> DataFrame:
    return retention.lifetime_histogram(stages.cohorts(spark, root))


def retention_with_tests(spark: SparkSession, root: str) -> DataFrame:
    """Rolling retention where starting a test also counts as cohort activity."""
    t = Tables(spark, root)
    sources = COHORT_SOURCES + ("teststart",)
    cohorts = activity.user_cohorts(t.logs(sources), stages.audience(spark, root, t), sources)
    return retention.rolling_retention(cohorts).orderBy("cohort")


def retention_by_referral(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    users = stages.cohorts(spark, root, t).join(
        stages.audience(spark, root, t).select("user_id", "is_referrer"), "user_id", "inner"
    )
    return retention.rolling_retention(users, by=("cohort", "is_referrer")).orderBy("cohort", "is_referrer")


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    users = retention.weekly_cohorts(stages.cohorts(spark, root))
    return retention.rolling_retention(users, by=("cohort_week",)).orderBy("cohort_week")


def day_n_return_retention(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    spans = retention.user_day_spans(activity.log_rows(t.logs(COHORT_SOURCES), COHORT_SOURCES))
    return retention.day_n_return(stages.cohorts(spark, root, t), spans).orderBy("cohort")


def week_n_return_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: percent of users active in each of weeks 1 to 8 after their first activity."""
    t = Tables(spark, root)
    spans = retention.user_day_spans(activity.log_rows(t.logs(COHORT_SOURCES), COHORT_SOURCES))
    return retention.week_n_return(stages.cohorts(spark, root, t), spans).orderBy("cohort")


def cohort_activity_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = activity.log_rows(t.logs(COHORT_SOURCES), COHORT_SOURCES)
    return retention.cohort_activity_matrix(stages.cohorts(spark, root, t), rows).orderBy(
        "cohort", "month_offset"
    )


def censored_survival_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = activity.log_rows(t.logs(COHORT_SOURCES), COHORT_SOURCES)
    end = rows.agg(F.max("ts")).scalar()
    return retention.censored_survival(stages.cohorts(spark, root, t), end).orderBy("cohort", "day")


def first_problem_retention(spark: SparkSession, root: str) -> DataFrame:
    """Rolling retention grouped by the first problem a user ever ran or submitted.

    Ties on time go to the smallest problem id: ``min`` of ``(ts, problem)``
    structs, a partial aggregate, so a very active user is one row per task.
    """
    t = Tables(spark, root)
    parts = [t[s].select("user_id", F.struct(F.col("created_at"), F.col("problem_id")).alias("_k")) for s in PROBLEM_LOGS]
    firsts = parts[0].unionByName(parts[1]).groupBy("user_id").agg(
        F.min("_k")["problem_id"].alias("first_problem")
    )
    users = stages.cohorts(spark, root, t).join(firsts, "user_id", "inner")
    report = retention.rolling_retention(users, by=("first_problem",))
    names = t["problem"].select(F.col("id").alias("first_problem"), "name")
    cols = ["first_problem", "name", "cnt_users"] + retention.retention_columns()
    return report.join(names, "first_problem", "left").select(*cols).orderBy("first_problem")


def _last_activity(t: Tables) -> Column:
    """Latest time in the cohort-defining logs, over all accounts."""
    return activity.log_rows(t.logs(COHORT_SOURCES), COHORT_SOURCES).agg(F.max("ts")).scalar()


def first_day_paths(spark: SparkSession, root: str) -> DataFrame:
    """In which order users take their first steps, and how long each order makes them stay."""
    t = Tables(spark, root)
    steps = cohort_comparison.STEPS
    rows = activity.log_rows(t.logs(steps), steps)
    return cohort_comparison.first_day_paths(stages.cohorts(spark, root, t), rows).orderBy(F.desc("cnt_users"), "path")


def retention_change_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: how much of the change in day-30 retention comes from a changed mix of segments."""
    users = segments.activity_segments(stages.user_profile(spark, root))
    return cohort_comparison.change_decomposition(users).orderBy("cohort")


def cohort_lifetime_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Log-rank tests of the lifetimes of every pair of monthly cohorts."""
    t = Tables(spark, root)
    return cohort_comparison.lifetime_comparison(stages.cohorts(spark, root, t), _last_activity(t)).orderBy("cohort_a", "cohort_b")


def retention_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which first-day behaviours go with staying 30 days, all others held equal."""
    t = Tables(spark, root)
    sources = ("coderun", "codesubmit", "teststart")
    passes = t["codesubmit"].where("is_false = 0").select("user_id", F.col("created_at").alias("ts"))
    build = lambda: cohort_comparison.first_day_behaviours(
        stages.cohorts(spark, root, t),
        stages.audience(spark, root, t),
        activity.log_rows(t.logs(sources), sources),
        passes,
        first_day.earliest_attempts(t.logs(PROBLEM_LOGS)),
        problems.problem_kinds(t["problem"]),
    )
    return cohort_comparison.retention_drivers(stage(spark, "first_day_behaviours", root, build), _last_activity(t))


def publishable_activity_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the audience's activity without private data; user keys differ between runs."""
    t = Tables(spark, root)
    shown = publishing.publishable_log(t.logs(LOGS), stages.cohorts(spark, root, t), secrets.token_hex(32))
    return spark.read.schema(shown.schema).parquet(write_table(spark, shown, "published", "activity_log", root))


def retention_uncertainty(spark: SparkSession, root: str) -> DataFrame:
    """Retention and lifetimes per monthly cohort with 95% intervals."""
    return uncertainty.retention_uncertainty(stages.cohorts(spark, root)).orderBy("cohort", "metric")


def corporate_start_effect(spark: SparkSession, root: str) -> DataFrame:
    """Retention after starting with a corporate or an ordinary problem, with users made comparable."""
    t = Tables(spark, root)
    users = start_effect.first_starts(
        stages.cohorts(spark, root, t),
        first_day.earliest_attempts(t.logs(PROBLEM_LOGS)),
        t["problem"].where("company_id is not null").select(F.col("id").alias("item_id")).distinct(),
        stages.audience(spark, root, t).select("user_id", (F.col("is_referrer") == 1).alias("referred")),
        t["teststart"].groupBy("user_id").agg(F.min("created_at").alias("first_test")),
        _last_activity(t),
    )
    return start_effect.start_effect(users).orderBy("start", "day")


def retention_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady day-30 retention, overall and per activity segment."""
    users = stages.user_profile(spark, root)
    seen = users.where(F.col("first_activity") <= _last_activity(Tables(spark, root)) - F.expr("interval 30 days"))
    return breaks.retention_breaks(seen.withColumn("segment", segments.segment_label())).orderBy("segment", "first_week")


def step_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of problems and tests in users' first week, and how many of those who follow each stay 30 days."""
    t = Tables(spark, root)
    steps = sequences.first_steps(t.logs(("coderun", "codesubmit", "teststart")))
    return sequences.step_sequences(stages.cohorts(spark, root, t), steps, _last_activity(t)).orderBy(F.desc("users"), "sequence")
