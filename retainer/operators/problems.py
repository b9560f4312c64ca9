"""Problem-level reports: funnel, pass rate, first pass, code statistics, run times, languages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import REPORT_DECIMAL, elapsed_micros, is_blank, mean2, month_label, pct, trimmed
from retainer.operators.activity import restrict_to_audience


def _names(problem: DataFrame, key: str = "problem_id") -> DataFrame:
    return problem.groupBy(F.col("id").alias(key)).agg(F.min("name").alias("name"))


def attempt_flags(coderun: DataFrame, codesubmit: DataFrame) -> DataFrame:
    """One row per (problem, user) attempted: ``_ran``, ``_sub`` and ``_pass`` flags.

    The flags are ``bool_or`` aggregates, combined map-side, so a hot problem
    or a very active user reaches the exchange as one partial row per task.
    """
    return (
        coderun.select("problem_id", "user_id", F.lit(True).alias("_ran"), F.lit(False).alias("_sub"), F.lit(False).alias("_pass"))
        .unionByName(
            codesubmit.select(
                "problem_id",
                "user_id",
                F.lit(False).alias("_ran"),
                F.lit(True).alias("_sub"),
                F.coalesce(F.col("is_false") == 0, F.lit(False)).alias("_pass"),
            )
        )
        .groupBy("problem_id", "user_id")
        .agg(F.bool_or("_ran").alias("_ran"), F.bool_or("_sub").alias("_sub"), F.bool_or("_pass").alias("_pass"))
    )


def problem_funnel(coderun: DataFrame, codesubmit: DataFrame, audience: DataFrame, problem: DataFrame) -> DataFrame:
    """Per problem: audience users who ran it, submitted it and passed it (distinct users)."""
    per_problem = restrict_to_audience(attempt_flags(coderun, codesubmit), audience).groupBy("problem_id").agg(
        F.count_if("_ran").alias("runners"),
        F.count_if("_sub").alias("submitters"),
        F.count_if("_pass").alias("solvers"),
    )
    return per_problem.join(_names(problem), "problem_id", "left").select(
        "problem_id", "name", "runners", "submitters", "solvers"
    )


def problem_abandonment(coderun: DataFrame, codesubmit: DataFrame, audience: DataFrame, problem: DataFrame) -> DataFrame:
    """Per problem: audience users who gave up on it, at two steps of the funnel.

    ``ran_not_submitted`` ran it but never submitted it (share of its
    runners); ``submitted_not_passed`` submitted it but never passed it
    (share of its submitters). A user who submitted without running counts
    as a submitter, not a runner. Shares are null where the base is zero.
    """
    per_problem = restrict_to_audience(attempt_flags(coderun, codesubmit), audience).groupBy("problem_id").agg(
        F.count_if("_ran").alias("runners"),
        F.count_if(F.col("_ran") & ~F.col("_sub")).alias("ran_not_submitted"),
        F.count_if("_sub").alias("submitters"),
        F.count_if(F.col("_sub") & ~F.col("_pass")).alias("submitted_not_passed"),
    )
    return per_problem.join(_names(problem), "problem_id", "left").select(
        "problem_id",
        "name",
        "runners",
        "ran_not_submitted",
        pct("ran_not_submitted", "runners").alias("share_ran_not_submitted"),
        "submitters",
        "submitted_not_passed",
        pct("submitted_not_passed", "submitters").alias("share_submitted_not_passed"),
    )


def problem_pass_rate(codesubmit: DataFrame) -> DataFrame:
    """Per problem: submissions (distinct ids), passed ones (``is_false = 0``) and the pass rate."""
    subs = codesubmit.select("problem_id", "id", F.coalesce(F.col("is_false") == 0, F.lit(False)).alias("_ok")).distinct()
    per_problem = subs.groupBy("problem_id").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_if("_ok").alias("passed")
    )
    return per_problem.select("problem_id", "submissions", "passed", pct("passed", "submissions").alias("pass_rate"))


def first_pass_latency(coderun: DataFrame, codesubmit: DataFrame) -> DataFrame:
    """Per (user, problem) passed: first run, first pass, and failed submissions before it.

    Failed submissions are reduced to distinct (user, problem, time, id) and
    counted per time before meeting the first pass, so the join carries one
    row per distinct failure time of a pair.
    """
    keys = ["user_id", "problem_id"]
    passes = codesubmit.where(F.col("is_false") == 0).groupBy(*keys).agg(F.min("created_at").alias("first_pass_at"))
    runs = coderun.groupBy(*keys).agg(F.min("created_at").alias("first_run_at"))
    failed = (
        codesubmit.where(F.col("is_false") != 0)
        .select(*keys, "created_at", "id")
        .distinct()
        .groupBy(*keys, "created_at")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    before = (
        failed.join(passes, keys, "inner")
        .where(F.col("created_at") < F.col("first_pass_at"))
        .groupBy(*keys)
        .agg(F.sum("_n").alias("_failed"))
    )
    return (
        passes.join(runs, keys, "left")
        .join(before, keys, "left")
        .select(*keys, "first_run_at", "first_pass_at", F.coalesce(F.col("_failed"), F.lit(0)).cast("long").alias("failed_before"))
    )


def problem_time_to_solve(latency: DataFrame, problem: DataFrame) -> DataFrame:
    """Per problem: users who passed it, how long they took from first run, and failures on the way.

    ``latency`` is ``first_pass_latency`` (one row per passed (user, problem)).
    ``timed`` counts pairs whose first run is at or before the first pass; the
    exact median and 90th percentile of whole minutes from first run to first
    pass are over those. ``mean_failed_before`` is the mean number of failed
    submissions before the first pass, over all solvers, and ``first_try_share``
    the percent of solvers with none. Work is over pairs,
    already one row each, aggregated per problem with partial combining.
    """
    minutes = F.floor(elapsed_micros("first_run_at", "first_pass_at") / F.lit(60_000_000))
    timed_minutes = F.when(F.col("first_run_at") <= F.col("first_pass_at"), minutes)
    per_problem = latency.groupBy("problem_id").agg(
        F.count(F.lit(1)).alias("solvers"),
        F.count(timed_minutes).alias("timed"),
        F.percentile(timed_minutes, F.lit(0.5)).alias("_median"),
        F.percentile(timed_minutes, F.lit(0.9)).alias("_p90"),
        F.sum("failed_before").alias("_failed"),
        F.count_if(F.col("failed_before") == 0).alias("_first_try"),
    )
    return per_problem.join(_names(problem), "problem_id", "left").select(
        "problem_id",
        "name",
        "solvers",
        "timed",
        F.col("_median").cast(REPORT_DECIMAL).alias("median_minutes"),
        F.col("_p90").cast(REPORT_DECIMAL).alias("p90_minutes"),
        mean2("_failed", "solvers").alias("mean_failed_before"),
        pct("_first_try", "solvers").alias("first_try_share"),
    )


def submission_code_stats(codesubmit: DataFrame) -> DataFrame:
    """Per problem: submissions, blank ones, distinct code texts (exact) and longest code in characters."""
    subs = (
        codesubmit.select(
            "problem_id",
            "id",
            (F.col("code").isNotNull() & is_blank("code")).alias("_blank"),
            F.char_length("code").alias("_chars"),
        )
        .distinct()
        .groupBy("problem_id")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_if("_blank").alias("blank"),
            F.max("_chars").cast("long").alias("max_code_chars"),
        )
    )
    codes = (
        codesubmit.where(F.col("code").isNotNull())
        .select("problem_id", F.sha2("code", 256).alias("_code"))  # texts stay out of the shuffle
        .distinct()
        .groupBy("problem_id")
        .agg(F.count(F.lit(1)).alias("distinct_codes"))
    )
    return subs.join(codes, "problem_id", "left").select(
        "problem_id",
        "submissions",
        "blank",
        F.coalesce(F.col("distinct_codes"), F.lit(0)).cast("long").alias("distinct_codes"),
        "max_code_chars",
    )


# Accepted run-time texts, after trimming: seconds with an 's' unit, or HH:MM:SS.fff.
SECONDS_FORM = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*s$"
CLOCK_FORM = r"^([0-9]{2}):([0-5][0-9]):([0-5][0-9]\.[0-9]{3})$"


def _readable(text: Column) -> Column:
    return text.rlike(SECONDS_FORM) | text.rlike(CLOCK_FORM)


def time_spent_millis() -> Column:
    """``time_spent`` text as whole milliseconds (half up); null when missing or unreadable.

    Arithmetic is decimal, so ``0.0005 s`` rounds to 1 ms exactly.
    """
    text = trimmed("time_spent")
    seconds_ms = F.regexp_extract(text, SECONDS_FORM, 1).cast("decimal(38,9)") * 1000
    clock_ms = (
        F.regexp_extract(text, CLOCK_FORM, 1).cast("decimal(38,9)") * 3_600_000
        + F.regexp_extract(text, CLOCK_FORM, 2).cast("decimal(38,9)") * 60_000
        + F.regexp_extract(text, CLOCK_FORM, 3).cast("decimal(38,9)") * 1000
    )
    ms = F.when(text.rlike(SECONDS_FORM), seconds_ms).when(text.rlike(CLOCK_FORM), clock_ms)
    return F.round(ms, 0).cast("long")


def parse_time_spent(codesubmit: DataFrame) -> DataFrame:
    """Per distinct submission id: run time in whole milliseconds (half up) and a status.

    Status is ``ok``, ``missing`` (null text) or ``unreadable``.
    """
    status = (
        F.when(F.col("time_spent").isNull(), "missing")
        .when(_readable(trimmed("time_spent")), "ok")
        .otherwise("unreadable")
    )
    return codesubmit.select(
        "id",
        "time_spent",
        time_spent_millis().alias("time_spent_ms"),
        status.alias("status"),
    ).distinct()


def runtime_by_language(codesubmit: DataFrame, language: DataFrame) -> DataFrame:
    """Per language of submissions: submissions, readable run times, exact median and 90th percentile in ms.

    Submissions are distinct ids; ``timed`` counts those whose ``time_spent``
    parses (``time_spent_millis``). Percentiles are exact, interpolated
    between ranks; an exact percentile keeps one count per distinct
    millisecond value and merges partial results, so a popular language costs
    memory by distinct run times, not by rows. The language name is the
    catalogue's (smallest name per id); submissions without a recorded
    language form one group with a null id.
    """
    subs = codesubmit.select("id", "language_id", time_spent_millis().alias("_ms")).distinct()
    per_language = subs.groupBy("language_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count("_ms").alias("timed"),
        F.percentile("_ms", F.lit(0.5)).alias("_median"),
        F.percentile("_ms", F.lit(0.9)).alias("_p90"),
    )
    names = language.groupBy(F.col("id").alias("language_id")).agg(F.min("name").alias("language"))
    return per_language.join(names, "language_id", "left").select(
        "language_id",
        "language",
        "submissions",
        "timed",
        F.col("_median").cast(REPORT_DECIMAL).alias("median_ms"),
        F.col("_p90").cast(REPORT_DECIMAL).alias("p90_ms"),
    )


def language_usage_monthly(coderun: DataFrame, codesubmit: DataFrame, language: DataFrame) -> DataFrame:
    """Per month and recorded language (null included): runs, submissions and distinct users."""
    events = (
        coderun.select(month_label("created_at").alias("month"), "language_id", "user_id", F.lit("run").alias("_k"), "id")
        .unionByName(
            codesubmit.select(month_label("created_at").alias("month"), "language_id", "user_id", F.lit("sub").alias("_k"), "id")
        )
        .distinct()
    )
    per_user = events.groupBy("month", "language_id", "user_id").agg(
        F.count_if(F.col("_k") == "run").alias("_runs"), F.count_if(F.col("_k") == "sub").alias("_subs")
    )
    per_lang = per_user.groupBy("month", "language_id").agg(
        F.sum("_runs").cast("long").alias("runs"),
        F.sum("_subs").cast("long").alias("submissions"),
        F.count(F.lit(1)).alias("users"),
    )
    names = language.groupBy(F.col("id").alias("language_id")).agg(F.min("name").alias("language"))
    return per_lang.join(names, "language_id", "left").select(
        "month", "language_id", "language", "runs", "submissions", "users"
    )


def monthly_top_problems(coderun: DataFrame, audience: DataFrame, k: int = 5) -> DataFrame:
    """Per month, problems ranked by distinct audience users who ran them; ranks up to ``k``, ties kept."""
    pairs = coderun.select(month_label("created_at").alias("month"), "problem_id", "user_id").distinct()
    per_problem = (
        restrict_to_audience(pairs, audience)
        .groupBy("month", "problem_id")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("users")))
    return per_problem.withColumn("rank", rank.cast("long")).where(F.col("rank") <= k)


def pass_rate_by_complexity(codesubmit: DataFrame, problem: DataFrame) -> DataFrame:
    """Per complexity level of catalogue problems: problems submitted, submissions, passes, solvers.

    Submissions are distinct ids; submissions on problems absent from the
    catalogue have no level and are left out. The catalogue is small and
    joins after submissions are reduced to (problem, user, id) rows.
    """
    subs = codesubmit.select(
        "problem_id", "user_id", "id", F.coalesce(F.col("is_false") == 0, F.lit(False)).alias("_ok")
    ).distinct()
    per_user = subs.groupBy("problem_id", "user_id").agg(
        F.count(F.lit(1)).alias("_subs"), F.count_if("_ok").alias("_passes")
    )
    levels = problem.select(F.col("id").alias("problem_id"), "complexity").dropDuplicates(["problem_id"])
    per_level = per_user.join(levels, "problem_id", "inner").groupBy("complexity").agg(
        F.count_distinct("problem_id").alias("problems"),
        F.sum("_subs").cast("long").alias("submissions"),
        F.sum("_passes").cast("long").alias("passed"),
        F.count_if(F.col("_passes") > 0).alias("solver_pairs"),
    )
    return per_level.select(
        "complexity", "problems", "submissions", "passed", pct("passed", "submissions").alias("pass_rate"), "solver_pairs"
    )


def problem_kinds(problem: DataFrame) -> DataFrame:
    """``(problem_id, corporate)``: whether a company owns the catalogue problem."""
    return problem.groupBy(F.col("id").alias("problem_id")).agg((F.count("company_id") > 0).alias("corporate"))


def pass_rate_by_kind(codesubmit: DataFrame, audience: DataFrame, problem: DataFrame) -> DataFrame:
    """How often corporate, ordinary and unknown (not in the catalogue) problems are passed.

    Submissions are distinct ids of audience users. They are counted per
    (problem, user) pair, then per (kind, user), so no distinct count runs
    over a few hot keys.
    """
    subs = codesubmit.select("problem_id", "user_id", "id", F.coalesce(F.col("is_false") == 0, F.lit(False)).alias("_ok")).distinct()
    pairs = subs.groupBy("problem_id", "user_id").agg(F.count("*").alias("_subs"), F.count_if("_ok").alias("_passes"))
    kind = F.when(F.col("corporate"), "corporate").when(~F.col("corporate"), "ordinary").otherwise("unknown")
    pairs = restrict_to_audience(pairs, audience).join(problem_kinds(problem), "problem_id", "left").withColumn("kind", kind)
    per_user = pairs.groupBy("kind", "user_id").agg(
        F.sum("_subs").alias("_subs"), F.sum("_passes").alias("_passes"), F.count("*").alias("_pairs"), F.count_if(F.col("_passes") > 0).alias("_solved")
    )
    per_kind = per_user.groupBy("kind").agg(
        F.count("*").alias("users"),
        F.sum("_subs").alias("submissions"),
        F.sum("_passes").alias("passed"),
        F.sum("_pairs").alias("attempts"),
        F.sum("_solved").alias("solved"),
    )
    distinct_problems = pairs.select("kind", "problem_id").distinct().groupBy("kind").agg(F.count("problem_id").alias("problems"))
    return per_kind.join(distinct_problems, "kind").select(
        "kind", "problems", "users", "submissions", "passed", pct("passed", "submissions").alias("pass_rate"),
        "attempts", "solved", pct("solved", "attempts").alias("solve_rate"),
    )


def time_to_first_submission(cohorts: DataFrame, codesubmit: DataFrame) -> DataFrame:
    """Per cohort: users, users who ever submitted, their share, and the exact median of
    complete minutes from first activity to first submission."""
    firsts = codesubmit.groupBy("user_id").agg(F.min("created_at").alias("_first_sub"))
    joined = cohorts.select("user_id", "cohort", "first_activity").join(firsts, "user_id", "left")
    minutes = F.floor(elapsed_micros("first_activity", "_first_sub") / F.lit(60_000_000)).cast("long")
    per_cohort = joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cnt_users"),
        F.count("_first_sub").alias("submitters"),
        F.percentile(minutes, F.lit(0.5)).alias("_median"),
    )
    return per_cohort.select(
        "cohort",
        "cnt_users",
        "submitters",
        pct("submitters", "cnt_users").alias("share_submitters"),
        F.col("_median").cast(REPORT_DECIMAL).alias("median_minutes_to_submit"),
    )


def complexity_progression(cohorts: DataFrame, codesubmit: DataFrame, problem: DataFrame) -> DataFrame:
    """Complexity of each cohort user's first passed problem against the highest complexity they passed.

    One row per (first_complexity, top_complexity) with the users and their
    share of all users with that first complexity. The first pass is the
    earliest passed submission by time, then id. Passes on problems absent
    from the catalogue are left out; users without a catalogue pass do not
    appear. Passes are reduced to the earliest per (user, problem) map-side
    before the catalogue join, so the join sees one row per solved pair.
    """
    solved = (
        codesubmit.where(F.col("is_false") == 0)
        .groupBy("user_id", "problem_id")
        .agg(F.min(F.struct("created_at", "id")).alias("_first"))
    )
    levels = problem.groupBy(F.col("id").alias("problem_id")).agg(F.min("complexity").alias("complexity"))
    per_user = (
        solved.join(levels, "problem_id", "inner")
        .groupBy("user_id")
        .agg(
            F.min(F.struct(F.col("_first.created_at"), F.col("_first.id"), F.col("complexity"))).alias("_earliest"),
            F.max("complexity").alias("top_complexity"),
        )
        .select("user_id", F.col("_earliest.complexity").alias("first_complexity"), "top_complexity")
    )
    counts = (
        per_user.join(cohorts.select("user_id"), "user_id")
        .groupBy("first_complexity", "top_complexity")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    first_users = F.sum("users").over(Window.partitionBy("first_complexity"))
    return counts.select("first_complexity", "top_complexity", "users", pct("users", first_users).alias("share_users"))

