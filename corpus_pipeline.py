"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns a
DataFrame, which is written and read back before the next stage begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.llm import language_id, secret_scan
from retainer.llm.common import ascii_lower, written
from retainer.llm.exact_dedup import deduplicate
from retainer.llm.near_dedup import near_duplicates
from retainer.llm.packing import pack


# Of texts in the learned languages, 99 in 100 score 0.55 or more; of those in another language, 95 in 100 score under 0.39.
LEAST_SCORE = 0.4
SURE_LENGTH = 200  # characters; the score of a shorter text says too little to drop it


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no learned language is recognised.

    These are null texts, texts without letters, and texts of ``SURE_LENGTH``
    or more characters that score under ``LEAST_SCORE``. Repeated rows stay or
    go together. Without labelled rows nothing is dropped.
    """
    model = language_id.train(docs.where(~language_id.in_holdout(F.col("doc_id"))))
    if not model.languages:
        return docs
    guessed = docs.select(F.struct(*docs.columns).alias("row"), language_id.predicted(spark, model, F.col("text")).alias("guess"))
    clear = (F.col("guess.score") >= LEAST_SCORE) | (F.char_length("row.text") < SURE_LENGTH)
    return guessed.where((F.col("guess.lang") != language_id.UNDETERMINED) & clear).select("row.*")


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id; of a row delivered twice, one."""
    decided = written(deduplicate(docs), "decisions")
    gone = decided.where("not kept").select(F.col("doc_id").alias("gone_id"), F.unhex("text_sha256").alias("gone_sha"))
    sha = F.unhex(F.sha2(ascii_lower(F.col("text")).cast("binary"), 256))
    rest = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (sha == F.col("gone_sha")), "left_anti")
    twice = decided.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    return rest if twice.isEmpty() else rest.dropDuplicates(["doc_id", "text"])


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id.

    Null and wordless texts stay, and so do rows without an id; rows that repeat stay or go together.
    """
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every row stays, repeated ones too, and a null text stays null."""
    model = secret_scan.train(docs)
    clean = docs.withColumn("text", secret_scan.redacted(spark, model, F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences; a null text counts as empty, repeated rows are packed each."""
    return pack(docs)


STAGES = [
    ("language", recognised_language),
    ("exact copies", one_of_equal_texts),
    ("near duplicates", one_of_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
