"""Helpers shared by the corpus operators: written intermediate tables, lower case, and joins with frequent keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.sources.workspace import workspace_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own on shared storage and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    Shuffle files of the write are freed at once, not when the driver's
    garbage is collected.
    """
    spark = df.sparkSession
    path = f"{workspace_dir(spark)}/corpus/{uuid.uuid4().hex}/{name}"
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


HOT_KEYS = 100_000
_SMALL = 1_000


def spread_join(rows: DataFrame, per_key: DataFrame, key: str, deal: str, counts: DataFrame) -> DataFrame:
    """``rows`` joined with ``per_key``, which has one row per ``key``, without all rows of a frequent key in one task.

    ``counts`` has ``n`` rows per ``key``. Rows of frequent keys are dealt into
    parts by a hash of the column ``deal``, and their one row of ``per_key``
    goes to every part. A key is frequent if it has over a thousand rows and
    over a 100,000th of all, so there are never more than ``HOT_KEYS``, few
    enough to broadcast.
    """
    limit = max(_SMALL, (counts.agg(F.sum("n")).first()[0] or 0) // HOT_KEYS)
    hot = F.broadcast(counts.where(F.col("n") > limit).select(key, F.ceil(F.col("n") / limit).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    left = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(deal), parts).cast("int")).drop("_parts")
    right = per_key.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return left.join(right, [key, "_part"]).drop("_part")
