"""Problems closest to a test's topic, by the words that both use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def word_counts(texts: DataFrame, key: str) -> DataFrame:
    """``(key, word, n)`` from ``(key, text)``: runs of Unicode letters and digits, lower-cased; null texts have none."""
    words = F.explode(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    return texts.select(key, words.alias("word")).groupBy(key, F.lower("word").alias("word")).agg(F.count("*").alias("n"))


def closest_problems(tests: DataFrame, problems: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` problems nearest to each test: ``test_id, rank, problem_id, score``.

    ``tests`` has texts per ``test_id``, any number of them; ``problems`` per
    ``problem_id``. A text is a vector of word counts, weighted by the
    logarithm of all problems over those with the word. ``score`` is the cosine,
    rounded half up to six places; only scores above 0 count, equal ones are
    in order of ``problem_id``.
    """
    total = problems.select("problem_id").distinct().count()
    offered = word_counts(problems, "problem_id")
    weights = offered.groupBy("word").agg(F.log(F.lit(total) / F.count("*")).alias("weight"))
    weighted = lambda counts, key: counts.join(weights, "word").select(key, "word", (F.col("n") * F.col("weight")).alias("x")).where("x > 0")
    a, b = weighted(word_counts(tests, "test_id"), "test_id"), weighted(offered, "problem_id")
    length = lambda side, key, name: side.groupBy(key).agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias(name))
    dots = a.join(b.withColumnRenamed("x", "y"), "word").groupBy("test_id", "problem_id").agg(F.sum(F.col("x") * F.col("y")).alias("dot"))
    scored = dots.join(length(a, "test_id", "la"), "test_id").join(length(b, "problem_id", "lb"), "problem_id")
    scored = scored.select("test_id", "problem_id", F.round(F.col("dot") / (F.col("la") * F.col("lb")), 6).alias("score")).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("test_id").orderBy(F.desc("score"), "problem_id"))
    return scored.select("test_id", rank.alias("rank"), "problem_id", "score").where(F.col("rank") <= k)
