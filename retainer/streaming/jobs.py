"""Streaming maintenance of daily actives, per-user cohorts and first-day problems.

Each job reads the logs as file streams (rows in file order; late and
repeated rows allowed), keeps the minimal exact state in Spark's state store,
and upserts the changes of each batch into a table (see ``logs.MergedTable``). Without
a watermark, late rows of any age still count, as exactness requires; the
state is bounded by the keys kept: (date, user) pairs, users, or
(user, problem) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.functions.expressions import month_label, plus_hours
from retainer.operators.activity import COHORT_SOURCES, clean_users, restrict_to_audience, with_cohort
from retainer.sources.schemas import LOGS
from retainer.sources.tables import read_table
from retainer.sources.workspace import write_table
from retainer.streaming.incremental import CohortStore, catch_up
from retainer.streaming.logs import ChangeTable, MergedTable, activity_stream, run_to_end, state_dir


def _audience(spark: SparkSession, root: str) -> DataFrame:
    return clean_users(read_table(spark, root, "users")).select("user_id")


def maintain_daily_active_users(
    spark: SparkSession, root: str, home: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep per-day distinct audience users current; publish the day counts as a table and return it.

    The stream keeps each (date, user) pair once (streaming deduplication),
    so each micro-batch writes only pairs new to the whole history. Counting
    them meets the audience on reading, so that an account row may arrive
    after its log rows.
    """
    pairs_seen = ChangeTable(spark, f"{home}/pairs")
    pairs = (
        activity_stream(spark, root, LOGS, max_files_per_trigger)
        .select(F.col("ts").cast("date").alias("activity_date"), "user_id")
        .dropDuplicates(["activity_date", "user_id"])
    )

    run_to_end(pairs.writeStream.foreachBatch(pairs_seen.write), f"{home}/checkpoint")
    return _published(spark, daily_counts(pairs_seen, _audience(spark, root)), "daily_active_users", root)


def _published(spark: SparkSession, table: DataFrame, name: str, root: str) -> DataFrame:
    return spark.read.schema(table.schema).parquet(write_table(spark, table, "streamed", name, root))


def daily_counts(pairs: ChangeTable, audience: DataFrame) -> DataFrame:
    return pairs.read().join(audience, "user_id").groupBy("activity_date").agg(F.count(F.lit(1)).alias("active_users"))


def maintain_user_cohorts(
    spark: SparkSession, root: str, home: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep per-user first and last activity current; publish the cohort table and return it.

    State is one (min, max) per user; each micro-batch upserts the users
    whose bounds changed, with their bounds over all history so far. The
    audience is applied to the merged table, so that an account row may
    arrive after its log rows.
    """
    users = MergedTable(spark, f"{home}/changes", ["user_id"], {"first_activity": F.min, "last_activity": F.max})
    bounds = (
        activity_stream(spark, root, COHORT_SOURCES, max_files_per_trigger)
        .groupBy("user_id")
        .agg(F.min("ts").alias("first_activity"), F.max("ts").alias("last_activity"))
    )
    run_to_end(
        bounds.writeStream.outputMode("update").foreachBatch(users.write),
        f"{home}/checkpoint",
    )
    return _published(spark, current_cohorts(users.merged(), _audience(spark, root)), "user_cohorts", root)


def current_cohorts(bounds: DataFrame, audience: DataFrame) -> DataFrame:
    return with_cohort(restrict_to_audience(bounds, audience)).select("user_id", "cohort", "first_activity", "last_activity", "max_day")


def maintain_first_day_problems(
    spark: SparkSession, root: str, home: str, hours: int = 24, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep (user, problem) pairs tried within ``hours`` of the user's first activity.

    One stateful aggregation keeps the earliest time per (user, problem),
    with visits and transactions under a null problem, so a user's first
    activity is the minimum over their keys. The result is evaluated from the
    merged table, so a late row that moves a first activity earlier also
    drops pairs that no longer qualify. It is published and returned.
    """
    tries = MergedTable(spark, f"{home}/changes", ["user_id", "item_id"], {"first_try": F.min})
    earliest = (
        activity_stream(spark, root, COHORT_SOURCES, max_files_per_trigger)
        .groupBy("user_id", "item_id")
        .agg(F.min("ts").alias("first_try"))
    )
    run_to_end(
        earliest.writeStream.outputMode("update").foreachBatch(tries.write),
        f"{home}/checkpoint",
    )
    return _published(spark, first_day_pairs(tries.merged(), _audience(spark, root), hours), "first_day_problems", root)


def first_day_pairs(tries: DataFrame, audience: DataFrame, hours: int = 24) -> DataFrame:
    tries = tries.join(audience, "user_id")
    firsts = tries.groupBy("user_id").agg(F.min("first_try").alias("first_activity"))
    return (
        tries.where(F.col("item_id").isNotNull())
        .join(firsts, "user_id", "inner")
        .where(F.col("first_try") <= plus_hours("first_activity", hours))
        .select("user_id", month_label("first_activity").alias("cohort"), "item_id")
    )


def streaming_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return maintain_daily_active_users(spark, root, state_dir(spark, root, "streaming_daily_active_users"))


def streaming_user_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return maintain_user_cohorts(spark, root, state_dir(spark, root, "streaming_user_cohorts"))


def streaming_first_day_problems(spark: SparkSession, root: str) -> DataFrame:
    return maintain_first_day_problems(spark, root, state_dir(spark, root, "streaming_first_day_problems"))


def incremental_user_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Catch the stored cohort table up with the logs, reading only files that are new.

    Rows may arrive in any order of ids, and accounts after their rows. A
    rerun after a stop merges what the stopped run had not recorded.
    """
    store = CohortStore(spark, state_dir(spark, root, "incremental_user_cohorts"))
    return catch_up(store, root, clean_users(read_table(spark, root, "users")))
