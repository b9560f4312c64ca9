"""Behaviour segments: did a cohort user ever work on problems, on tests, both or neither."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import DEFAULT_HORIZONS, mean2, month_index, pct
from retainer.operators.retention import rolling_retention
from retainer.sources.schemas import LOG_TIME_COLUMN

SEGMENT_FAMILIES = {"problems": ("coderun", "codesubmit"), "tests": ("teststart",)}


def segment_label(has_problems: str = "has_problems", has_tests: str = "has_tests"):
    """First match wins: both, only problems, only tests, else no activity."""
    p = F.coalesce(F.col(has_problems), F.lit(False))
    t = F.coalesce(F.col(has_tests), F.lit(False))
    return (
        F.when(p & t, "tests and problems")
        .when(p, "only problems")
        .when(t, "only tests")
        .otherwise("no activity")
    )


def activity_segments(profile: DataFrame) -> DataFrame:
    """Label each cohort user; ``profile`` carries ``has_problems`` and ``has_tests``.

    The flags cover the user's whole history, failed submissions included.
    """
    return profile.select("user_id", "cohort", "max_day", segment_label().alias("activity_type"))


def segment_retention(segments: DataFrame, horizons: Iterable[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Rolling retention per segment; sort by the last horizon, best first."""
    return rolling_retention(segments, by=("activity_type",), horizons=horizons)


def segment_mix(segments: DataFrame) -> DataFrame:
    """Each segment's percent of its cohort and the segment's mean lifetime.

    Absent (cohort, segment) pairs are not zero-filled. The cohort total is a
    window over the already grouped rows, at most four per cohort.
    """
    grouped = segments.groupBy("cohort", "activity_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("max_day").alias("_sum")
    )
    total = F.sum("_n").over(Window.partitionBy("cohort"))
    return grouped.select(
        "cohort",
        "activity_type",
        pct(F.col("_n"), total).alias("share_users"),
        mean2("_sum", "_n").alias("avg_lifetime"),
    )


def monthly_family_rows(logs: Mapping[str, DataFrame], families=SEGMENT_FAMILIES) -> DataFrame:
    """``(user_id, _m, has_problems, has_tests)``: one row per user and calendar month with rows.

    Aggregated with map-side partial aggregation, so a very active user adds
    one row per month, not one per event.
    """
    parts = [
        logs[s].select("user_id", month_index(LOG_TIME_COLUMN[s]).alias("_m"), F.lit(family).alias("_family"))
        for family, sources in families.items()
        for s in sources
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("user_id", "_m").agg(
        F.bool_or(F.col("_family") == "problems").alias("has_problems"),
        F.bool_or(F.col("_family") == "tests").alias("has_tests"),
    )


def segment_transitions(cohorts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per cohort: users by segment in their cohort month and in the calendar month after.

    Each cohort user is labelled twice with the segment rule, from their
    problem and test rows in the cohort month (offset 0) and in the next
    month (offset 1); a month without either is ``no activity``. Rows exist
    only for transitions that occur. ``share_users`` is the percent of the
    cohort's users with the same first-month segment, so the shares of one
    ``(cohort, first_month_type)`` sum to 100.
    """
    base = cohorts.select("user_id", "cohort", month_index("first_activity").alias("_m0"))
    m = monthly.withColumnRenamed("user_id", "_uid")
    offset = F.col("_m") - F.col("_m0")
    joined = base.join(m, (F.col("user_id") == F.col("_uid")) & offset.between(0, 1), "left")
    per_user = joined.groupBy("user_id", "cohort").agg(
        *[
            F.bool_or((offset == k) & F.col(f"has_{family}")).alias(f"_{family}{k}")
            for k in (0, 1)
            for family in ("problems", "tests")
        ]
    )
    counts = per_user.groupBy(
        "cohort",
        segment_label("_problems0", "_tests0").alias("first_month_type"),
        segment_label("_problems1", "_tests1").alias("second_month_type"),
    ).agg(F.count(F.lit(1)).alias("cnt_users"))
    same_start = F.sum("cnt_users").over(Window.partitionBy("cohort", "first_month_type"))
    return counts.select(
        "cohort", "first_month_type", "second_month_type", "cnt_users", pct(F.col("cnt_users"), same_start).alias("share_users")
    )
