"""Corpus jobs over the ``documents`` and ``embeddings`` tables of a folder, as ``(spark, root) -> DataFrame``.

Each runs its operator over the whole table and returns one row per document
(per piece for packing, per vector for embeddings). Long outputs, such as
texts, are given as digests, so that results are small and easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.llm.embedding_dedup import link_vectors
from retainer.llm.exact_dedup import deduplicate
from retainer.llm.language_id import identify_languages
from retainer.llm.license_scan import scan_licenses
from retainer.llm.near_dedup import near_duplicates
from retainer.llm.packing import pack
from retainer.llm.piece_encoding import round_trip
from retainer.llm.resampling import resample
from retainer.llm.secret_scan import scan_secrets
from retainer.llm.sharding import interleave
from retainer.llm.substring_dedup import remove_repeats


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the three quarters that are not held out."""
    return identify_languages(_table(spark, root, "documents"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards, equal in rows, that all match the mixture of sources."""
    placed = interleave(_table(spark, root, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of several equal texts stays, for each document."""
    return deduplicate(_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of each document."""
    return near_duplicates(_table(spark, root, "documents"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    return scan_licenses(_table(spark, root, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the pattern matches, and all spans."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = _listed(F.filter("found", lambda s: s["kind"] != "random"))
    return scan_secrets(_table(spark, root, "documents")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings at a cosine of 0.95."""
    return link_vectors(_table(spark, root, "embeddings"), cosine=0.95)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequence and offset of each piece of each tokenised document."""
    return pack(_table(spark, root, "documents"), end=0, length=2048)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the piece ids of each document and of the text decoded from them."""
    return round_trip(_table(spark, root, "documents"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 20 or more words that stand earlier are cut."""
    cut = remove_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the ``benchmark`` texts."""
    return resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=25)
