"""Jobs for the activity, problem, account, referral, approximate and model reports.

Each takes ``(spark, root)`` and reads the raw tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.operators import (
    accounts,
    activity,
    approximate,
    co_attempts,
    engagement,
    models,
    problems,
    referrals,
    retention,
    segments,
    sessions,
)
from retainer.operators import linked_accounts as linked
from retainer.operators.activity import COHORT_SOURCES
from retainer.plans import stages
from retainer.sources.schemas import LOGS
from retainer.sources.tables import Tables
from retainer.sources.workspace import stage, write_table


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.daily_active_users(t.logs(LOGS), stages.audience(spark, root, t))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.monthly_active_users(t.logs(LOGS), stages.audience(spark, root, t), stages.cohorts(spark, root, t))


def growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per month: active audience users split into new, retained and resurrected, churned users and quick ratio."""
    t = Tables(spark, root)
    return engagement.growth_accounting(t.logs(LOGS), stages.audience(spark, root, t)).orderBy("month")


def power_user_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per month: how many audience users were active on exactly 1, 2, ... dates of it."""
    t = Tables(spark, root)
    return engagement.power_user_curve(t.logs(LOGS), stages.audience(spark, root, t)).orderBy("month", "active_days")


def monthly_stickiness(spark: SparkSession, root: str) -> DataFrame:
    """Per month: monthly actives, user-days and how many of the month's days an average active user was active on."""
    t = Tables(spark, root)
    return engagement.monthly_stickiness(t.logs(LOGS), stages.audience(spark, root, t)).orderBy("month")


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return engagement.hourly_activity_profile(Tables(spark, root).logs(LOGS))


def account_class_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.account_class_share(t.logs(LOGS), t["users"])


def _profile(spark: SparkSession, root: str, t: Tables) -> DataFrame:
    logs = t.logs(("userentry", "coderun", "codesubmit", "teststart", "coin_transaction"))
    return engagement.user_activity_profile(logs, stages.cohorts(spark, root, t))


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort user activity counts, written as a table for reuse."""
    t = Tables(spark, root)
    return stage(spark, "user_activity_profile", root, lambda: _profile(spark, root, t))


def test_engagement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.test_engagement(t["teststart"], t["testresult"], t["test"])


def question_skip_rate(spark: SparkSession, root: str) -> DataFrame:
    return engagement.question_skip_rate(Tables(spark, root)["testresult"])


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessions(sessions.session_rows(Tables(spark, root).logs(LOGS)))


def session_return_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: how long users stay away between sessions (30-minute gap rule, all logs)."""
    t = Tables(spark, root)
    user_sessions = sessions.sessions(sessions.session_rows(t.logs(LOGS)))
    return sessions.return_gaps(stages.cohorts(spark, root, t), user_sessions).orderBy("cohort")


def session_stats_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cohorts = stages.cohorts(spark, root, t)
    return sessions.session_stats(cohorts, sessions.sessions(sessions.session_rows(t.logs(LOGS))))


def problem_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return problems.problem_funnel(t["coderun"], t["codesubmit"], stages.audience(spark, root, t), t["problem"])


def problem_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Per problem: audience users who ran it but never submitted, and who submitted but never passed."""
    t = Tables(spark, root)
    return problems.problem_abandonment(t["coderun"], t["codesubmit"], stages.audience(spark, root, t), t["problem"])


def problem_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    return problems.problem_pass_rate(Tables(spark, root)["codesubmit"])


def first_pass_latency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return problems.first_pass_latency(t["coderun"], t["codesubmit"])


def problem_time_to_solve(spark: SparkSession, root: str) -> DataFrame:
    """Per problem: solvers, median and 90th-percentile minutes from first run to first pass, failures before it."""
    t = Tables(spark, root)
    latency = problems.first_pass_latency(t["coderun"], t["codesubmit"])
    return problems.problem_time_to_solve(latency, t["problem"])


def submission_code_stats(spark: SparkSession, root: str) -> DataFrame:
    return problems.submission_code_stats(Tables(spark, root)["codesubmit"])


def parse_time_spent(spark: SparkSession, root: str) -> DataFrame:
    """Run times in milliseconds; unreadable texts are also written to a quarantine table."""
    parsed = problems.parse_time_spent(Tables(spark, root)["codesubmit"])
    path = write_table(spark, parsed, "parsed", "parse_time_spent", root)
    stored = spark.read.parquet(path)
    write_table(spark, stored.where(F.col("status") == "unreadable").select("id", "time_spent"), "quarantine", "time_spent", root)
    return stored.select("id", "time_spent_ms", "status")


def runtime_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per programming language: submissions, readable run times and their exact median and 90th percentile."""
    t = Tables(spark, root)
    return problems.runtime_by_language(t["codesubmit"], t["prog_language"]).orderBy("language_id")


def language_usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return problems.language_usage_monthly(t["coderun"], t["codesubmit"], t["prog_language"])


def monthly_top_problems(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return problems.monthly_top_problems(t["coderun"], stages.audience(spark, root, t))


def coin_balance(spark: SparkSession, root: str) -> DataFrame:
    return accounts.coin_balance(Tables(spark, root)["coin_transaction"])


def coin_flow_by_type_month(spark: SparkSession, root: str) -> DataFrame:
    return accounts.coin_flow_by_type_month(Tables(spark, root)["coin_transaction"])


def purchase_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: how many users buy currency with cash, how much, and how soon after first activity."""
    t = Tables(spark, root)
    return accounts.purchase_conversion(stages.cohorts(spark, root, t), t["coin_transaction"]).orderBy("cohort")


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.duplicate_accounts(Tables(spark, root)["users"])


def referral_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts.referral_leaderboard(t["users"], accounts.active_user_ids(t.logs(COHORT_SOURCES)))


def corporate_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts.corporate_activity(t["users"], t["company"], t["coderun"], t["codesubmit"])


def referral_roots(spark: SparkSession, root: str) -> DataFrame:
    return referrals.referral_roots(Tables(spark, root)["users"])


def referral_tree_sizes(spark: SparkSession, root: str) -> DataFrame:
    return referrals.referral_tree_sizes(referrals.referral_roots(Tables(spark, root)["users"]))


def approx_daily_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_daily_distinct_users(Tables(spark, root).logs(LOGS))


def approx_lifetime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_quantiles(stages.cohorts(spark, root))


def approx_heavy_problems(spark: SparkSession, root: str) -> DataFrame:
    return approximate.heavy_items(Tables(spark, root)["coderun"], "problem_id", 0.01, "approx_runs")


def churn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """First-week churn classifier; returns every cohort user's score and split."""
    t = Tables(spark, root)
    cohorts = stages.cohorts(spark, root, t)
    features = stage(
        spark,
        "first_week_features",
        root,
        lambda: models.first_week_features(cohorts, models.daily_activity(t.logs(models.ACTIVITY_KINDS))),
    )
    end = activity.log_rows(t.logs(COHORT_SOURCES), COHORT_SOURCES).agg(F.max("ts")).scalar()
    return models.churn_classifier(features, end)


def user_behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.behaviour_clusters(user_activity_profile(spark, root))


def problem_co_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Problem pairs attempted by the same audience users, with overlap and Jaccard similarity."""
    t = Tables(spark, root)
    attempts = (
        t["coderun"].select("user_id", "problem_id").unionByName(t["codesubmit"].select("user_id", "problem_id")).distinct()
    )
    return co_attempts.co_attempts(activity.restrict_to_audience(attempts, stages.audience(spark, root, t)))


def cohort_segment_retention(spark: SparkSession, root: str) -> DataFrame:
    """Rolling retention per (cohort, activity segment): how each segment holds up in each cohort."""
    users = segments.activity_segments(stages.user_profile(spark, root))
    return retention.rolling_retention(users, by=("cohort", "activity_type")).orderBy("cohort", "activity_type")


def pass_rate_by_complexity(spark: SparkSession, root: str) -> DataFrame:
    """Submissions, passes and solvers per catalogue complexity level, to calibrate difficulty."""
    t = Tables(spark, root)
    return problems.pass_rate_by_complexity(t["codesubmit"], t["problem"])


def pass_rate_by_problem_kind(spark: SparkSession, root: str) -> DataFrame:
    """Pass and solve rates of corporate against ordinary problems, to test whether harder tasks drive users away."""
    t = Tables(spark, root)
    return problems.pass_rate_by_kind(t["codesubmit"], stages.audience(spark, root, t), t["problem"]).orderBy("kind")


def complexity_progression(spark: SparkSession, root: str) -> DataFrame:
    """Cohort users by the complexity of their first passed problem and the highest one they passed."""
    t = Tables(spark, root)
    return problems.complexity_progression(stages.cohorts(spark, root, t), t["codesubmit"], t["problem"]).orderBy(
        "first_complexity", "top_complexity"
    )


def time_to_first_submission(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: how many users ever submit, and the median minutes from first activity to first submission."""
    t = Tables(spark, root)
    return problems.time_to_first_submission(stages.cohorts(spark, root, t), t["codesubmit"])


def segment_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: how users' activity segment changes from the cohort month to the next month."""
    t = Tables(spark, root)
    monthly = segments.monthly_family_rows(t.logs({s for v in segments.SEGMENT_FAMILIES.values() for s in v}))
    return segments.segment_transitions(stages.cohorts(spark, root, t), monthly).orderBy(
        "cohort", "first_month_type", "second_month_type"
    )


def reactivation_after_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per month of return: cohort users coming back after 30 or more days without activity."""
    t = Tables(spark, root)
    spans = retention.user_day_spans(activity.log_rows(t.logs(COHORT_SOURCES), COHORT_SOURCES))
    return retention.reactivations(stages.cohorts(spark, root, t), spans).orderBy("return_month")


def first_submission_outcome_retention(spark: SparkSession, root: str) -> DataFrame:
    """Rolling retention of cohort users by whether their first submission passed, failed or never came."""
    t = Tables(spark, root)
    users = retention.first_submission_outcomes(stages.cohorts(spark, root, t), t["codesubmit"])
    return retention.rolling_retention(users, by=("first_submission",)).orderBy("first_submission")


def language_switching(spark: SparkSession, root: str) -> DataFrame:
    """Rolling retention of cohort users by how they use programming languages after their first week."""
    t = Tables(spark, root)
    code = t["coderun"].select("user_id", "language_id", "created_at").unionByName(
        t["codesubmit"].select("user_id", "language_id", "created_at")
    )
    users = retention.language_classes(stages.cohorts(spark, root, t), code)
    return retention.language_retention(users).orderBy("language_class")


def first_week_activation(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: users who ran code, submitted, passed a problem or started a test in their first week."""
    t = Tables(spark, root)
    return retention.first_week_activation(
        stages.cohorts(spark, root, t), t["coderun"], t["codesubmit"], t["teststart"]
    ).orderBy("cohort")


def active_day_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: longest runs of consecutive active dates, over every log."""
    t = Tables(spark, root)
    rows = activity.log_rows(t.logs(LOGS), LOGS)
    return retention.active_day_streaks(stages.cohorts(spark, root, t), rows).orderBy("cohort")


def retention_by_first_week_days(spark: SparkSession, root: str) -> DataFrame:
    """Rolling retention of cohort users by how many dates they were active in their first week."""
    t = Tables(spark, root)
    spans = retention.user_day_spans(activity.log_rows(t.logs(COHORT_SOURCES), COHORT_SOURCES))
    users = retention.first_week_dates(stages.cohorts(spark, root, t), spans)
    return retention.rolling_retention(users, by=("first_week_dates",)).orderBy("first_week_dates")


def last_action_before_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per log: cohort users silent for 30 days before the data ends, by the log of their last row."""
    t = Tables(spark, root)
    rows = activity.log_rows(t.logs(COHORT_SOURCES), COHORT_SOURCES)
    end = rows.agg(F.max("ts")).scalar()
    return retention.last_action_before_churn(stages.cohorts(spark, root, t), rows, end).orderBy("last_source")


def retention_by_signup_lag(spark: SparkSession, root: str) -> DataFrame:
    """Rolling retention of cohort users by how long after signing up they first became active."""
    t = Tables(spark, root)
    users = retention.signup_lag_classes(stages.cohorts(spark, root, t), t["users"])
    return retention.rolling_retention(users, by=("signup_lag",)).orderBy("signup_lag")


def first_session_retention(spark: SparkSession, root: str) -> DataFrame:
    """Rolling retention of cohort users by the length of their first session (30-minute gap rule)."""
    t = Tables(spark, root)
    user_sessions = sessions.sessions(sessions.session_rows(t.logs(LOGS)))
    users = sessions.first_session_lengths(stages.cohorts(spark, root, t), user_sessions)
    return retention.rolling_retention(users, by=("first_session",)).orderBy("first_session")


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that share an e-mail address or a rare submission, in groups that probably are one person each."""
    t = Tables(spark, root)
    return linked.linked_accounts(t["users"], t["codesubmit"])
