"""Exact deduplication as a stream with keyed state on disk.

The stream carries one fingerprint per document: the SHA-256 digest of its
text with A-Z lower-cased, its id, and where its content lies (file and
block). State is kept per digest, in RocksDB and without expiry, so a copy is
recognised however long after the first it arrives: the largest id so far,
that document's locator and the number of copies. Texts never enter the state.

A digest seen twice is only a hit. The full texts of all hits are then
compared: they are grouped by their bytes, with copies merged before the
shuffle, so that one text with very many copies costs one row per task.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.llm.common import ascii_lower, spread_join, written
from retainer.sources.workspace import workspace_dir
from retainer.streaming.logs import ChangeTable, run_to_end

_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Without this, each partition of the state reserves some MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _disk_state(spark: SparkSession):
    """Have streams started meanwhile keep their state in RocksDB."""
    before = {k: spark.conf.get(k, None) for k in _STORE}
    for k, v in _STORE.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def track_copies(fingerprints: DataFrame, state: str) -> DataFrame:
    """Feed a stream of fingerprints through the keyed state and return the state's content.

    ``fingerprints`` is a streaming frame of ``digest``, ``doc_id`` and
    ``locator``. ``state`` is the folder of this store: calling again with the
    same folder and a source that has new files goes on where it stopped.
    Returns ``digest``, ``keep_id``, ``locator`` and ``group_size``.
    """
    spark = fingerprints.sparkSession
    sink = ChangeTable(spark, f"{state}/changes")
    groups = fingerprints.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("kept"), F.count("*").alias("group_size")
    )
    with _disk_state(spark):
        run_to_end(groups.writeStream.outputMode("update").foreachBatch(sink.write), f"{state}/checkpoint")
    # Both values only grow, so the latest change of a digest is the largest.
    latest = sink.read().groupBy("digest").agg(F.max("kept").alias("kept"), F.max("group_size").alias("group_size"))
    return latest.select("digest", F.col("kept.doc_id").alias("keep_id"), F.col("kept.locator").alias("locator"), "group_size")


def deduplicate(documents: DataFrame, digest=sha256) -> DataFrame:
    """Find the copy that stays of every text: the one with the largest ``doc_id``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Returns per row, dropped ones too, ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex). Rows that
    repeat both text and id tie and are all kept; a null id is smaller than
    any other. Other columns are ignored; an empty table gives no rows.

    ``digest`` maps a text column to the key of the state. Texts that differ
    but share a digest are told apart by their bytes.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", ascii_lower(F.col("text")).alias("text"))
    prints = rows.select(
        "doc_id",
        digest(F.col("text")).alias("digest"),
        sha256(F.col("text")).alias("sha"),
        F.struct(F.input_file_name().alias("file"), F.input_file_block_start().alias("block")).alias("locator"),
    )
    home = f"{workspace_dir(spark)}/corpus/{uuid.uuid4().hex}"
    prints.write.parquet(f"{home}/prints")
    prints = spark.read.schema(prints.schema).parquet(f"{home}/prints")
    stream = spark.readStream.schema(prints.schema).parquet(f"{home}/prints")
    groups = written(track_copies(stream.select("digest", "doc_id", "locator"), f"{home}/state"), "groups")

    hits = groups.where("group_size > 1").select("digest")
    copies = groups.select("digest", F.col("group_size").alias("n"))
    texts = (
        spread_join(rows.withColumn("digest", digest(F.col("text"))), hits, "digest", "doc_id", copies)
        .groupBy("text", "digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", sha256(F.col("text")).alias("sha"), "keep_id", "group_size")
    )
    texts = written(texts, "texts")
    clashing = texts.groupBy("digest").count().where("count > 1").select("digest")
    found = spread_join(prints, groups.select("digest", "keep_id", "group_size"), "digest", "doc_id", copies)
    if not clashing.isEmpty():
        apart = prints.join(clashing, "digest", "left_semi").join(texts, ["digest", "sha"])
        found = found.join(clashing, "digest", "left_anti").unionByName(apart.select(found.columns))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")
    )
