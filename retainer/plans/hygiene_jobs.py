"""Hygiene jobs over the six activity logs: deduplicated copies, quarantine, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.operators import hygiene
from retainer.sources.schemas import LOGS
from retainer.sources.tables import Tables
from retainer.sources.workspace import new_output, publish, run_concurrently, write_table


def deduplicate_logs(spark: SparkSession, root: str) -> DataFrame:
    """Write a deduplicated copy of each log and report input and distinct row counts.

    Row counts come from Parquet metadata of the input and of the written copy,
    so the only heavy step is the distinct itself, once per log.
    """
    t = Tables(spark, root)
    paths = run_concurrently(
        [lambda log=log: write_table(spark, hygiene.deduplicate(t[log]), "clean_logs", log, root) for log in LOGS]
    )
    parts = []
    for source, path in zip(LOGS, paths):
        inputs = t[source].agg(F.count(F.lit(1)).alias("input_rows"))
        kept = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            inputs.join(kept, how="inner").select(F.lit(source).alias("source"), "input_rows", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_invalid_events(spark: SparkSession, root: str) -> DataFrame:
    """Split each log into valid and quarantined rows; return the quarantine reasons.

    Each log is flagged once and written once, partitioned by ``quarantined``:
    ``quarantined=false`` is the clean table and ``quarantined=true`` the
    quarantine table (with its ``reasons``), so together they hold every input row.
    """
    t = Tables(spark, root)
    parents = {n: t[n] for n in ("users", "problem", "prog_language", "test")}

    def check(source: str) -> DataFrame:
        unknown = []
        for reason, column, parent, key in hygiene.REFERENCE_CHECKS[source]:
            values = hygiene.unknown_references(t[source], column, parents[parent], key)
            path = write_table(spark, values, "unknown_references", f"{source}-{column}", root)
            unknown.append((reason, spark.read.schema(values.schema).parquet(path)))
        flagged = hygiene.flag_invalid(t[source], unknown)
        flagged = flagged.withColumn("quarantined", F.size("reasons") > 0)
        path = new_output(spark, "checked_logs", source, root)
        flagged.write.partitionBy("quarantined").parquet(path)
        publish(spark, path)
        return spark.read.schema(flagged.schema).parquet(path)

    checked = run_concurrently([lambda log=log: check(log) for log in LOGS])
    parts = []
    for source, rows in zip(LOGS, checked):
        parts.append(hygiene.quarantine_reasons(rows.where("quarantined"), source))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return spark.read.parquet(write_table(spark, out, "audits", "quarantine_invalid_events", root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return hygiene.late_arrival_summary(Tables(spark, root).logs(LOGS))
