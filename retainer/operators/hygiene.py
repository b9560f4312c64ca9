"""Hygiene of the activity logs: repeated deliveries, invalid references, late arrivals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import elapsed_micros
from retainer.functions.partitions import tasks_for
from retainer.sources.schemas import LOG_TIME_COLUMN
from retainer.sources.workspace import checkpointed


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; rows differing anywhere all stay."""
    return df.distinct()


# Which reference each log row must resolve: (reason, column, catalogue, key).
REFERENCE_CHECKS: dict[str, tuple[tuple[str, str, str, str], ...]] = {
    "userentry": (("unknown_user", "user_id", "users", "id"),),
    "coderun": (
        ("unknown_user", "user_id", "users", "id"),
        ("unknown_problem", "problem_id", "problem", "id"),
        ("unknown_language", "language_id", "prog_language", "id"),
    ),
    "codesubmit": (
        ("unknown_user", "user_id", "users", "id"),
        ("unknown_problem", "problem_id", "problem", "id"),
        ("unknown_language", "language_id", "prog_language", "id"),
    ),
    "teststart": (
        ("unknown_user", "user_id", "users", "id"),
        ("unknown_test", "test_id", "test", "id"),
    ),
    "testresult": (
        ("unknown_user", "user_id", "users", "id"),
        ("unknown_test", "test_id", "test", "id"),
    ),
    "coin_transaction": (("unknown_user", "user_id", "users", "id"),),
}


def unknown_references(log: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``column`` that ``parent`` lacks; a hot user is one row."""
    refs = log.where(F.col(column).isNotNull()).select(column).distinct()
    return refs.join(parent.select(F.col(key).alias(column)), column, "left_anti")


def flag_invalid(log: DataFrame, unknown: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Add ``reasons``: the unresolved references of each row (empty when valid).

    ``unknown`` pairs each reason with the one-column set of values that it
    applies to. Give written tables: Spark then knows how small they are and
    broadcasts them, and the raw log is not shuffled. If they are large, it
    falls back to a shuffled join that adaptive execution splits on skew.
    """
    flags: list[Column] = []
    columns = log.columns
    for i, (reason, values) in enumerate(unknown):
        log = log.join(values.withColumn(f"_unknown{i}", F.lit(True)), values.columns[0], "left")
        flags.append(F.when(F.col(f"_unknown{i}"), F.lit(reason)))
    reasons = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return log.select(*columns, reasons.alias("reasons"))


def quarantine_reasons(flagged: DataFrame, source: str) -> DataFrame:
    """Distinct ``(source, id, reason)`` of flagged rows; a row with two reasons gives two rows."""
    return (
        flagged.where(F.size("reasons") > 0)
        .select(F.lit(source).alias("source"), "id", F.explode("reasons").alias("reason"))
        .distinct()
    )


# Ids per block and blocks per super-block of the late-arrival scan: every
# window below sorts at most this many rows, whatever the size of the log.
BLOCK_BITS = 16
SUPER_BITS = 12


def late_arrivals(rows: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Rows (distinct ids per source) stamped over ``max_delay_hours`` before an earlier-id row.

    ``rows`` holds ``source, id, ts``. Arrival order is id order within a
    source. "Latest timestamp among smaller ids" is a prefix maximum over
    ids; instead of one window over a whole log (one task), ids are cut into
    blocks of ``2**BLOCK_BITS`` and super-blocks of ``2**SUPER_BITS`` blocks.
    Block maxima give the prefix before each block (a window per super-block,
    then one over each source's super-blocks), and a window per block
    finishes the rows. Every window holds a bounded number of rows, and all
    sources go through the same stages.

    Returns ``(source, id, ts, prior_max, delay_hours)`` for late ids.
    """
    before = Window.unboundedPreceding
    # One full shuffle: rows go to their (source, block) partition, where the
    # copy-removing aggregate, the block join and the per-block window all run.
    rows = rows.withColumn("_blk", F.shiftright("id", BLOCK_BITS))
    ids = rows.repartition(tasks_for(rows), "source", "_blk").groupBy("source", "_blk", "id").agg(F.min("ts").alias("ts"))
    # Block maxima come straight from the scan with map-side partial
    # aggregation (copies do not change a maximum), so they add no full shuffle.
    # They are used twice below, so they are stored instead of scanning again.
    blocks = checkpointed(rows.groupBy("source", "_blk").agg(F.max("ts").alias("_bmax")))
    blocks = blocks.withColumn("_sup", F.shiftright("_blk", SUPER_BITS))
    supers = blocks.groupBy("source", "_sup").agg(F.max("_bmax").alias("_smax"))
    supers = supers.withColumn(
        "_before_sup", F.max("_smax").over(Window.partitionBy("source").orderBy("_sup").rowsBetween(before, -1))
    ).drop("_smax")
    blocks = blocks.join(supers, ["source", "_sup"], "inner").withColumn(
        "_before_blk",
        F.greatest(
            F.col("_before_sup"),
            F.max("_bmax").over(Window.partitionBy("source", "_sup").orderBy("_blk").rowsBetween(before, -1)),
        ),
    )
    ids = ids.join(blocks.select("source", "_blk", "_before_blk"), ["source", "_blk"], "inner")
    prior = F.greatest(
        F.col("_before_blk"),
        F.max("ts").over(Window.partitionBy("source", "_blk").orderBy("id").rowsBetween(before, -1)),
    )
    ids = ids.withColumn("prior_max", prior)
    delay = elapsed_micros("ts", "prior_max")
    return ids.where(delay > max_delay_hours * 3_600_000_000).select(
        "source", "id", "ts", "prior_max", F.floor(delay / F.lit(3_600_000_000)).cast("long").alias("delay_hours")
    )


def late_arrival_summary(logs: Mapping[str, DataFrame], max_delay_hours: int = 24) -> DataFrame:
    """One row per log: late ids and the largest delay in complete hours (0 when none).

    The per-log rows come from one pass over all logs; the list of log names
    is joined on at the end so a log without late rows, or without rows, still
    gets its row.
    """
    parts = [df.select(F.lit(s).alias("source"), "id", F.col(LOG_TIME_COLUMN[s]).alias("ts")) for s, df in logs.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_source = late_arrivals(rows, max_delay_hours).groupBy("source").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("delay_hours").alias("_max")
    )
    spark = rows.sparkSession
    names = spark.createDataFrame([(s,) for s in logs], "source string")
    return names.join(per_source, "source", "left").select(
        "source",
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.col("_max"), F.lit(0)).cast("long").alias("max_delay_hours"),
    )
