"""Pairs of users whose accepted solutions to a problem are nearly the same text.

An exact join of sets by their rarest members. A solution is the set of its
pairs of consecutive tokens. With all features in one order, rarest first, two
sets that reach a similarity must share one of their first few features, so
only those are indexed and joined; sizes and positions rule out most of the
pairs that meet, and the whole sets of the rest are compared.

Solutions with equal sets form a class that is compared once and named for its
members only in the end. Joins are keyed by problem and feature, so a very
popular problem is spread over many tasks; classes with very many members are
dealt into parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.sources.workspace import checkpointed

COUNTERS = 1 << 18
PART = 5_000  # members of a class, or solutions behind one indexed feature, that one task joins


def features(code: Column) -> Column:
    """Distinct pairs of consecutive tokens as 64-bit hashes; the only token if there is just one.

    Tokens are the longest runs of Unicode letters, digits and underscores, lower-cased.
    """
    tokens = F.transform(F.regexp_extract_all(code, F.lit(r"[\p{L}\p{Nd}_]+"), F.lit(0)), F.lower)
    more = F.greatest(F.size(tokens) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(tokens, F.lit(1), more), F.slice(tokens, F.lit(2), more), lambda a, b: F.xxhash64(a, b))
    return F.array_distinct(F.when(more > 0, pairs).otherwise(F.transform(tokens, lambda t: F.xxhash64(t))))


def accepted_solutions(submissions: DataFrame) -> DataFrame:
    """Latest accepted submission per problem and user: ``problem_id, user_id, code``."""
    passed = submissions.where("is_false = 0")
    return passed.groupBy("problem_id", "user_id").agg(F.max_by("code", F.struct("created_at", "id")).alias("code"))


_BITS = ["bits0", "bits1", "bits2", "bits3"]


def with_bitmaps(sets: DataFrame) -> DataFrame:
    """Add ``size`` and a bitmap of the ``features``, in which each of them flips the bit that its hash names.

    So two sets differ in at least as many features as their bitmaps do in bits.
    """
    bit = "shiftleft(1L, cast(pmod(shiftright(f, 8), 64) as int))"
    words = {
        name: F.expr(f"aggregate(features, 0L, (bits, f) -> bits ^ if(pmod(f, {len(_BITS)}) = {i}, {bit}, 0L))") for i, name in enumerate(_BITS)
    }
    return sets.withColumns({"size": F.size("features"), **words})


def _rarest_first(sets: DataFrame) -> Column:
    """Orders a set's features by how many sets have them.

    Counts are kept for a fixed number of groups of features, so they fit into
    every task. Any common order gives the same pairs; rare first gives fewer to compare.
    """
    group = F.pmod(F.col("f"), F.lit(COUNTERS)).cast("int")
    counted = sets.select(F.explode("features").alias("f")).groupBy(group.alias("g")).agg(F.count("*").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["g"]] = counted["n"]
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("array<long>")
    def ordered(features: pd.Series) -> pd.Series:
        return features.map(lambda f: f[np.lexsort((f, shared.value[f % COUNTERS]))])

    return ordered("features")


def candidates(classes: DataFrame, similarity: float, part: int = PART) -> DataFrame:
    """Pairs ``text_a, text_b`` of classes with a ``problem_id`` that may reach the similarity; few that do not."""
    # Sets of sizes a <= b reach the similarity with `needed` or more common features, at least `least` for any b.
    indexed = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1
    least = F.ceil(F.col("size") * 2 * similarity / (1 + similarity) - 1e-9)
    kept = ["text", "size", "at", *_BITS]
    index = classes.select("problem_id", "text", "size", *_BITS, F.posexplode(F.slice("features", F.lit(1), indexed.cast("int"))).alias("at", "feature"))
    behind = index.groupBy("problem_id", "feature").agg(F.count("*").alias("n")).where("n > 1")
    index = index.join(behind, ["problem_id", "feature"]).withColumn("parts", F.ceil(F.col("n") / part).cast("int"))
    left = index.where(F.col("at") <= F.col("size") - least).select(
        "problem_id", "feature", F.expr("pmod(xxhash64(text), parts)").alias("part"), *[F.col(c).alias(f"{c}_a") for c in kept]
    )
    right = index.select("problem_id", "feature", F.explode(F.expr("sequence(0L, parts - 1L)")).alias("part"), *[F.col(c).alias(f"{c}_b") for c in kept])
    needed = F.ceil((F.col("size_a") + F.col("size_b")) * similarity / (1 + similarity) - 1e-9)
    reachable = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    differing = sum((F.bit_count(F.col(f"{b}_a").bitwiseXOR(F.col(f"{b}_b"))) for b in _BITS), F.lit(0))
    met = left.join(right, ["problem_id", "feature", "part"]).where(
        (F.struct("size_a", "text_a") < F.struct("size_b", "text_b"))
        & (reachable >= needed)
        & (differing <= F.col("size_a") + F.col("size_b") - 2 * needed)
    )
    return met.select("problem_id", "text_a", "text_b").distinct()


def similar_solutions(solutions: DataFrame, similarity: float = 0.8, part: int = PART) -> DataFrame:
    """All pairs ``user_a < user_b`` whose solutions to a problem share ``similarity`` of their features.

    ``solutions`` has one row per ``problem_id`` and ``user_id`` with its
    ``code``. The similarity is the number of features that both have over the
    number that either has. Solutions without tokens are ignored.
    """
    own = solutions.select("problem_id", "user_id", F.array_sort(features(F.col("code"))).alias("features")).where(F.size("features") > 0)
    own = checkpointed(own.withColumn("text", F.xxhash64("features")))
    members = own.select("problem_id", "user_id", "text")
    classes = own.groupBy("problem_id", "text").agg(F.first("features").alias("features"), F.count("*").alias("members"))
    classes = checkpointed(with_bitmaps(classes.withColumn("features", _rarest_first(classes))))

    pairs = candidates(classes, similarity, part)
    side = lambda s: classes.select("problem_id", *[F.col(c).alias(f"{c}_{s}") for c in ("text", "features", "size", "members")])
    both = pairs.join(side("a"), ["problem_id", "text_a"]).join(side("b"), ["problem_id", "text_b"])
    common = F.size(F.array_intersect("features_a", "features_b"))
    alike = both.select(
        "problem_id", "text_a", "text_b", F.col("members_b").alias("members"), (common / (F.col("size_a") + F.col("size_b") - common)).alias("similarity")
    ).where(F.col("similarity") >= similarity)
    same = classes.where("members > 1").select("problem_id", F.col("text").alias("text_a"), F.col("text").alias("text_b"), "members", F.lit(1.0).alias("similarity"))

    # Name the members of both classes; those of a large one are dealt into parts.
    links = alike.unionByName(same).withColumn("parts", F.ceil(F.col("members") / part).cast("int"))
    first = links.join(members.withColumnsRenamed({"user_id": "one", "text": "text_a"}), ["problem_id", "text_a"])
    first = first.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1L)")))
    counts = classes.select("problem_id", F.col("text").alias("text_b"), F.ceil(F.col("members") / part).cast("int").alias("dealt"))
    second = members.withColumnsRenamed({"user_id": "other", "text": "text_b"}).join(counts, ["problem_id", "text_b"])
    second = second.select("problem_id", "text_b", "other", F.expr("pmod(xxhash64(other), dealt)").alias("part"))
    named = first.join(second, ["problem_id", "text_b", "part"]).where("text_a != text_b or one < other")
    return named.select("problem_id", F.least("one", "other").alias("user_a"), F.greatest("one", "other").alias("user_b"), "similarity")
