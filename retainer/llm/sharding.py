"""Sharding by proportional stratified interleaving.

Rows of each source are put into a seeded random order and given the fraction
of their source that precedes them. Sorting all rows by that fraction deals
every source out evenly, so any contiguous cut holds each source in its share
of the whole. Equal cuts make the shards.

Ranks are found without sorting a source, or the table, in one task: rows are
counted in small ranges of the sort key, ranges are summed up, and only the
rows of one range are ranked together. Texts never leave the scan; only ids,
sizes and checksums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 20_000


def _ranked(rows: DataFrame, within: list[str], part: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's place from 0 in its ``within`` group, by ``part`` and then ``order``."""
    rows = rows.withColumn("part", part)
    sizes = rows.groupBy(*within, "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*within, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*within, "part").orderBy(*order)
    placed = rows.withColumn("inside", F.row_number().over(inside) - 1)
    return placed.join(starts, [*within, "part"]).withColumn(name, F.col("start") + F.col("inside")).drop("part", "start", "inside")


def interleave(documents: DataFrame, shards: int = 8, seed: int = 11) -> DataFrame:
    """Put every document into one of ``shards`` shards that all match the mixture of sources.

    Shard sizes in rows differ by one at most. Returns ``doc_id``, ``size``
    (UTF-8 bytes of the text plus 1), ``text_crc32``, ``source`` and ``shard``
    with the row's ``slot`` in it, gapless from 0. A null text counts as
    empty, a null source as a source of its own. Repeated rows each get their
    own slot; other columns are ignored; an empty table gives no rows.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        "source",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
    ).withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    totals = documents.groupBy(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum")).agg(
        F.count("*").alias("of_source")
    )
    total = totals.agg(F.sum("of_source")).first()[0] or 0
    ranges = max(256, -(-total // ROWS_PER_RANGE))
    by_hash = F.floor((F.col("shuffled") / F.lit(2.0**64) + 0.5) * ranges)
    tie = ["shuffled", "doc_id", "text_crc32", "size"]
    rows = _ranked(rows, ["stratum"], by_hash, tie, "place").join(totals, "stratum")
    rows = rows.withColumn("fraction", (F.col("place") + 0.5) / F.col("of_source"))
    rows = rows.withColumn("all", F.lit(0))
    rows = _ranked(rows, ["all"], F.floor(F.col("fraction") * ranges), ["fraction", "stratum", "place"], "position")
    rows = rows.withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return rows.select("doc_id", "size", "text_crc32", "source", "shard", (F.col("position") - first).cast("long").alias("slot"))
