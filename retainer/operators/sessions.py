"""Sessions: a user's rows split wherever the gap to the previous row exceeds 30 minutes.

A window over each user's raw rows would put a very active user's whole
history into one task. Instead rows are first reduced to fixed time buckets
as wide as the session gap. Inside one bucket every gap is shorter than the
gap limit, so only a bucket's first row can start a session, and it does
exactly when the user's previous non-empty bucket ended more than the limit
earlier. Bucket rows per user are bounded by the time span divided by the
gap, whatever the user's volume, so the per-user window stays small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import REPORT_DECIMAL, elapsed_micros, mean2, ratio_half_up
from retainer.functions.partitions import tasks_for
from retainer.sources.schemas import LOG_TIME_COLUMN

SESSION_GAP_MINUTES = 30


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def session_rows(logs: Mapping[str, DataFrame]) -> DataFrame:
    """``(user_id, source, id, ts)`` of every log row."""
    parts = [
        df.select("user_id", F.lit(s).alias("source"), "id", F.col(LOG_TIME_COLUMN[s]).alias("ts"))
        for s, df in logs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sessions(rows: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: ``user_id, session_start, session_end, events``.

    ``events`` counts distinct (source, id); repeated copies share a time, so
    they fall in one bucket, count once and never split a session.
    """
    gap = gap_minutes * 60_000_000
    bucketed = rows.withColumn(
        "_bucket", F.floor(elapsed_micros(_epoch(), "ts") / F.lit(gap)).cast("long")
    )
    tasks = tasks_for(rows)
    per_bucket = (
        bucketed.select("user_id", "_bucket", "ts", "source", "id")
        .repartition(tasks, "user_id", "_bucket")  # both steps below then run without another shuffle
        .distinct()
        .groupBy("user_id", "_bucket")
        .agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"), F.count(F.lit(1)).alias("_events"))
    )
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    prev_hi = F.lag("_hi").over(by_user)
    starts = per_bucket.repartition(tasks, "user_id").withColumn(
        "_start", F.when(prev_hi.isNull() | (elapsed_micros(prev_hi, "_lo") > gap), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_session", F.sum("_start").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("user_id", "_session").agg(
        F.min("_lo").alias("session_start"),
        F.max("_hi").alias("session_end"),
        F.sum("_events").cast("long").alias("events"),
    ).drop("_session")


def session_stats(cohorts: DataFrame, user_sessions: DataFrame) -> DataFrame:
    """Per cohort: sessions, mean sessions per cohort user, mean session length in minutes."""
    joined = user_sessions.join(cohorts.select("user_id", "cohort"), "user_id", "inner")
    per_cohort = joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(elapsed_micros("session_start", "session_end")).alias("_micros"),
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("_users"))
    return sizes.join(per_cohort, "cohort", "left").select(
        "cohort",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        mean2(F.coalesce(F.col("sessions"), F.lit(0)), "_users").alias("avg_sessions_per_user"),
        ratio_half_up("_micros", F.col("sessions") * 60_000_000, 1).alias("avg_session_minutes"),
    )


def first_session_lengths(cohorts: DataFrame, user_sessions: DataFrame) -> DataFrame:
    """``(user_id, cohort, max_day, first_session)`` for every cohort user with a session.

    ``first_session`` buckets the whole minutes from the start to the end of
    the user's earliest session: ``under 5 minutes`` (a single-event session
    is 0), ``5 to 29 minutes``, ``30 to 59 minutes``, ``60 minutes or more``.
    The earliest session is a struct ``min`` per user over session rows,
    already one row per session, before the join with the cohort table.
    """
    first = user_sessions.groupBy("user_id").agg(F.min(F.struct("session_start", "session_end")).alias("_first"))
    minutes = F.floor(elapsed_micros("_first.session_start", "_first.session_end") / F.lit(60_000_000))
    label = (
        F.when(minutes < 5, "under 5 minutes")
        .when(minutes < 30, "5 to 29 minutes")
        .when(minutes < 60, "30 to 59 minutes")
        .otherwise("60 minutes or more")
    )
    return cohorts.select("user_id", "cohort", "max_day").join(first, "user_id").select(
        "user_id", "cohort", "max_day", label.alias("first_session")
    )


def return_gaps(cohorts: DataFrame, user_sessions: DataFrame) -> DataFrame:
    """Per cohort: users with a later session, gaps between sessions, median gap hours, share within a day.

    A gap runs from a session's end to the start of the user's next session;
    ``median_gap_hours`` is the exact median of its whole hours and
    ``share_within_day`` the percent of gaps under 24 hours. A user returns
    when their first session has a successor, so ``returning_users`` counts
    first gaps and needs no distinct count. The window that pairs sessions
    runs per user over session rows, whose number is bounded by the span
    divided by the session gap, whatever the user's volume; one cohort join
    and one aggregation follow on per-gap rows.
    """
    by_user = Window.partitionBy("user_id").orderBy("session_start")
    gaps = (
        user_sessions.select(
            "user_id",
            "session_end",
            F.lead("session_start").over(by_user).alias("_next"),
            (F.row_number().over(by_user) == 1).alias("_first"),
        )
        .where(F.col("_next").isNotNull())
        .select("user_id", "_first", F.floor(elapsed_micros("session_end", "_next") / F.lit(3_600_000_000)).alias("_hours"))
    )
    per_cohort = gaps.join(cohorts.select("user_id", "cohort"), "user_id").groupBy("cohort").agg(
        F.count_if("_first").alias("returning_users"),
        F.count(F.lit(1)).alias("gaps"),
        F.percentile("_hours", F.lit(0.5)).alias("_median"),
        F.count_if(F.col("_hours") < 24).alias("_within"),
    )
    return per_cohort.select(
        "cohort",
        "returning_users",
        "gaps",
        F.col("_median").cast(REPORT_DECIMAL).alias("median_gap_hours"),
        ratio_half_up("_within", "gaps", 100).alias("share_within_day"),
    )
