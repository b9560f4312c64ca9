"""Why retention differs between cohorts and users: first-day behaviour, first steps, changed mix, lifetimes."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import mean2, pct, plus_hours

# Logs whose first rows are steps of a user's path, in the order that breaks ties.
STEPS = {"userentry": "visit", "coderun": "run", "codesubmit": "submit", "teststart": "test"}
BEHAVIOURS = ("referred", "ran_code", "submitted", "passed", "started_test", "tried_corporate")


def first_day_paths(cohorts: DataFrame, rows: DataFrame) -> DataFrame:
    """In which order users take their first steps within a day of their first activity, and how long they stay.

    ``rows`` holds ``(user_id, ts, source)`` of the logs in ``STEPS``; they
    are reduced to the first time per user and log before the join.
    """
    firsts = rows.groupBy("user_id", "source").agg(F.min("ts").alias("ts"))
    within = firsts.join(cohorts.select("user_id", "first_activity"), "user_id").where(F.col("ts") <= plus_hours("first_activity", 24))
    place = F.array_position(F.array(*map(F.lit, STEPS)), F.col("source"))
    name = F.element_at(F.array(*map(F.lit, STEPS.values())), place.cast("int"))
    steps = within.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("ts", place.alias("place"), name.alias("name")))).alias("_steps"))
    paths = steps.select("user_id", F.array_join("_steps.name", " > ").alias("path"))
    grouped = cohorts.select("user_id", "max_day").join(paths, "user_id", "left").groupBy(F.coalesce("path", F.lit("")).alias("path")).agg(
        F.count("*").alias("cnt_users"), F.sum("max_day").alias("_days"), F.count_if(F.col("max_day") >= 30).alias("_stayed")
    )
    total = cohorts.agg(F.count("*")).scalar()
    return grouped.select(
        "path", "cnt_users", pct("cnt_users", total).alias("share_users"), mean2("_days", "cnt_users").alias("avg_lifetime"),
        pct("_stayed", "cnt_users").alias("d30_r_retention"),
    )


def change_decomposition(segments: DataFrame, days: int = 30) -> DataFrame:
    """Split each cohort's change in retention into a changed mix of segments and changed retention within them.

    The two effects add up to the change. A segment missing from one of the
    two cohorts takes its retention from the other. The window runs over one
    row per cohort.
    """
    kinds = ("tests and problems", "only problems", "only tests", "no activity")
    stayed = F.col("max_day") >= days
    measures = [F.count("*").alias("n"), F.count_if(stayed).alias("s")]
    for i, kind in enumerate(kinds):
        here = F.col("activity_type") == kind
        measures += [F.count_if(here).alias(f"n{i}"), F.count_if(here & stayed).alias(f"s{i}")]
    now = segments.groupBy("cohort").agg(*measures)
    order = Window.orderBy("cohort")
    both = now.select("*", *[F.lag(c).over(order).alias(f"{c}_before") for c in now.columns]).where("cohort_before is not null")

    mix, within = F.lit(0.0), F.lit(0.0)
    for i in range(len(kinds)):
        w, w0 = F.col(f"n{i}") * 100 / F.col("n"), F.col(f"n{i}_before") * 100 / F.col("n_before")
        r, r0 = (F.try_divide(F.col(f"s{i}{b}"), F.col(f"n{i}{b}")) for b in ("", "_before"))
        r, r0 = F.coalesce(r, r0, F.lit(0.0)), F.coalesce(r0, r, F.lit(0.0))
        mix += (w - w0) * (r + r0) / 2
        within += (r - r0) * (w + w0) / 2
    return both.select(
        "cohort", F.col("cohort_before").alias("prev_cohort"), (F.col("s_before") * 100 / F.col("n_before")).alias("prev_d30"),
        (F.col("s") * 100 / F.col("n")).alias("d30"), mix.alias("mix_effect"), within.alias("retention_effect"),
    )


def lifetime_comparison(cohorts: DataFrame, end: Column, silent_days: int = 30) -> DataFrame:
    """Log-rank test of the lifetimes of every pair of cohorts.

    A user silent for more than ``silent_days`` before ``end`` churned at
    their last day, others are censored there. Users are first reduced to
    counts per cohort and day, so the pairs depend on the calendar only.
    """

    @F.pandas_udf("double")
    def upper_tail(chi_square: pd.Series) -> pd.Series:
        """Of the chi-square distribution with one degree of freedom."""
        return chi_square.map(lambda x: math.erfc(math.sqrt(x / 2)), na_action="ignore")

    churned = F.col("last_activity") + F.make_dt_interval(F.lit(silent_days)) < end
    counts = cohorts.groupBy("cohort", F.col("max_day").alias("day")).agg(F.count("*").alias("n"), F.count_if(churned).alias("d"))
    last = cohorts.agg(F.max("max_day")).scalar()
    grid = cohorts.select("cohort").distinct().select("cohort", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("day"))
    from_then_on = Window.partitionBy("cohort").orderBy(F.desc("day"))
    daily = grid.join(counts, ["cohort", "day"], "left").select(
        "cohort", "day", F.coalesce("d", F.lit(0)).alias("d"), F.coalesce(F.sum("n").over(from_then_on), F.lit(0)).alias("n")
    )
    a, b = (daily.select("day", *[F.col(c).alias(f"{c}_{side}") for c in ("cohort", "d", "n")]) for side in "ab")
    days = a.join(b, "day").where("cohort_a < cohort_b").withColumn("d", F.col("d_a") + F.col("d_b")).withColumn("n", F.col("n_a") + F.col("n_b"))
    share = F.col("n_a") / F.col("n")
    variance = F.col("d") * share * (1 - share) * F.try_divide(F.col("n") - F.col("d"), F.col("n") - 1)
    tests = days.groupBy("cohort_a", "cohort_b").agg(
        F.sum("d_a").alias("churned_a"),
        F.sum(F.when(F.col("d") > 0, F.col("d") * share).otherwise(0.0)).alias("expected_a"),
        F.sum(F.when((F.col("d") > 0) & (F.col("n") > 1), variance).otherwise(0.0)).alias("_v"),
    )
    excess = F.col("churned_a") - F.col("expected_a")
    tests = tests.withColumn("chi_square", F.when(F.col("_v") > 0, F.try_divide(excess * excess, F.col("_v"))))
    return tests.select("cohort_a", "cohort_b", "churned_a", "expected_a", "chi_square", upper_tail("chi_square").alias("p_value"))


def first_day_behaviours(
    cohorts: DataFrame, audience: DataFrame, rows: DataFrame, passes: DataFrame, attempts: DataFrame, kinds: DataFrame
) -> DataFrame:
    """Per cohort user, which of ``BEHAVIOURS`` they showed within a day of their first activity.

    ``rows`` and ``passes`` hold ``(user_id, ts, source)``, ``attempts`` the
    first try per user and problem and ``kinds`` which problems are corporate.
    All are reduced to one time per user and behaviour before the join.
    """
    corporate = attempts.withColumnRenamed("item_id", "problem_id").join(kinds.where("corporate"), "problem_id")
    named = {"coderun": "ran_code", "codesubmit": "submitted", "teststart": "started_test"}
    times = rows.unionByName(passes.withColumn("source", F.lit("passed"))).unionByName(
        corporate.select("user_id", F.col("first_try").alias("ts"), F.lit("tried_corporate").alias("source"))
    )
    when = {named.get(s, s): F.min(F.when(F.col("source") == s, F.col("ts"))) for s in (*named, "passed", "tried_corporate")}
    firsts = times.groupBy("user_id").agg(*[t.alias(f"_{b}") for b, t in when.items()])
    users = cohorts.join(audience.select("user_id", F.col("is_referrer").alias("referred")), "user_id").join(firsts, "user_id", "left")
    early = {b: F.coalesce(F.col(f"_{b}") <= plus_hours("first_activity", 24), F.lit(False)).cast("int") for b in when}
    return users.select("user_id", "cohort", "first_activity", "last_activity", "referred", *[c.alias(b) for b, c in early.items()])


def retention_drivers(behaviours: DataFrame, end: Column, days: int = 30, penalty: float = 0.001) -> DataFrame:
    """Odds ratio of staying ``days`` for each first-day behaviour and cohort, all others held equal.

    A logistic regression with ``penalty`` times the sum of squared
    coefficients. Users first seen less than ``days`` before ``end`` are left
    out. Users with the same factors and outcome are one weighted row, so the
    fit costs the same whatever their number.
    """
    horizon = F.make_dt_interval(F.lit(days))
    seen = behaviours.where(F.col("first_activity") <= end - horizon)
    stayed = (F.col("last_activity") >= F.col("first_activity") + horizon).cast("double")
    groups = seen.groupBy("cohort", *BEHAVIOURS, stayed.alias("label")).agg(F.count("*").alias("users"))
    months = [r["cohort"] for r in seen.select("cohort").distinct().orderBy("cohort").collect()]
    names = [*BEHAVIOURS, *(f"cohort {m}" for m in months)]
    flags = F.array(*[F.col(b).cast("double") for b in BEHAVIOURS], *[(F.col("cohort") == m).cast("double") for m in months])
    data = groups.select("label", "users", flags.alias("flags"))
    ratios = [1.0] * len(names)
    if months:
        # Spark halves the squared coefficients, hence twice the penalty.
        fit = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=1000, weightCol="users")
        model = fit.fit(data.select("label", F.col("users").cast("double"), array_to_vector("flags").alias("features")))
        ratios = [math.exp(c) for c in model.coefficients]
    known = data.sparkSession.createDataFrame([(i, n, r) for i, (n, r) in enumerate(zip(names, ratios))], "place int, factor string, odds_ratio double")
    having = data.select("users", F.posexplode("flags").alias("place", "has")).where("has = 1").groupBy("place").agg(F.sum("users").alias("users"))
    return known.join(having, "place", "left").select("factor", F.coalesce("users", F.lit(0)).cast("long").alias("users"), "odds_ratio")
