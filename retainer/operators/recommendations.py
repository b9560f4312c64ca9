"""Problems to offer each user next, by similarity to the problems they attempted.

Two problems are similar if the same users attempt them. Users stay whole rows,
each with the set of its problems, and are never multiplied by the catalogue in
a shuffle: tasks multiply blocks of users by a matrix of similarities and send
on only the best few per user. The matrix covers a block of candidates at a
time, so what is broadcast has a fixed bound however large the catalogue is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.operators.co_attempts import co_attempts
from retainer.sources.workspace import checkpointed

BLOCK_CELLS = 4_000_000  # cells of any matrix held at once


@dataclass(frozen=True)
class _Candidates:
    """A block of candidates: ids in order, their share of users, and similarities (items x candidates)."""

    ids: np.ndarray
    share: np.ndarray
    items: np.ndarray
    similarity: np.ndarray

    def best(self, attempted: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best candidates for each user; an attempted one scores -1."""
        user = np.repeat(np.arange(len(attempted)), [len(a) for a in attempted])
        items = np.concatenate([np.empty(0, np.int64), *attempted])
        taken, known = np.zeros((len(attempted), len(self.items))), pd.Index(self.items).get_indexer(items)
        taken[user[known >= 0], known[known >= 0]] = 1
        score = taken @ self.similarity
        score[[len(a) == 0 for a in attempted]] = self.share
        score = np.floor(score * 1e6 + 0.5) / 1e6
        own = pd.Index(self.ids).get_indexer(items)
        score[user[own >= 0], own[own >= 0]] = -1
        place = np.argsort(-score, axis=1, kind="stable")[:, :k]
        return place, np.take_along_axis(score, place, axis=1)


def _in_block(candidates: DataFrame, similar: DataFrame, sizes: DataFrame, users: int) -> _Candidates:
    named = candidates.join(sizes, "problem_id", "left").orderBy("problem_id").toPandas()
    pairs = similar.join(candidates, "problem_id").toPandas()
    ids, items = named["problem_id"].to_numpy("int64"), np.unique(pairs["item"].to_numpy("int64"))
    matrix = np.zeros((len(items), len(ids)))
    matrix[np.searchsorted(items, pairs["item"]), np.searchsorted(ids, pairs["problem_id"])] = pairs["jaccard"]
    return _Candidates(ids, named["n"].fillna(0).to_numpy("float64") / max(users, 1), items, matrix)


def recommend(attempts: DataFrame, users: DataFrame, candidates: DataFrame, k: int = 10, cells: int = BLOCK_CELLS) -> DataFrame:
    """The ``k`` best candidates per user that the user has not attempted: ``user_id, rank, problem_id, score``.

    ``attempts`` has ``(user_id, problem_id)`` rows of any users, which may
    repeat; only those of ``users`` count. The similarity of two problems is
    the number of users who attempted both over the number who attempted
    either. A candidate's score is the sum of its similarities to all problems
    that the user attempted; for a user without attempts, the share of the
    users with attempts who attempted the candidate. Scores are rounded half up
    to six places; equal ones are in order of ``problem_id``.
    """
    spark = users.sparkSession
    ids = users.select("user_id").distinct()
    sets = attempts.groupBy("user_id").agg(F.collect_set("problem_id").alias("items"))
    taken = checkpointed(ids.join(sets, "user_id", "left").withColumn("items", F.coalesce("items", F.array().cast("array<bigint>"))))
    pairs = taken.select("user_id", F.explode("items").alias("problem_id"))
    sizes = checkpointed(pairs.groupBy("problem_id").agg(F.count("*").alias("n")))
    one_way = co_attempts(pairs).select(F.col("problem_a").alias("problem_id"), F.col("problem_b").alias("item"), "jaccard")
    other_way = one_way.select(F.col("item").alias("problem_id"), F.col("problem_id").alias("item"), "jaccard")
    similar = checkpointed(one_way.union(other_way))
    active = taken.where(F.size("items") > 0).count()

    wanted = candidates.select("problem_id").distinct()
    blocks = -(-wanted.count() * max(sizes.count(), 1) // cells) or 1
    found = []
    for block in range(blocks):
        mine = wanted.where(F.pmod(F.xxhash64("problem_id"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(_in_block(mine, similar, sizes, active))

        def best(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            known = shared.value
            rows = max(1, cells // max(1, len(known.items) + len(known.ids)))
            for f in frames:
                for start in range(0, len(f), rows):
                    part = f.iloc[start : start + rows]
                    place, score = known.best(list(part["items"]), k)
                    user = np.repeat(part["user_id"].to_numpy("int64"), place.shape[1])
                    out = pd.DataFrame({"user_id": user, "problem_id": known.ids[place.ravel()], "score": score.ravel()})
                    yield out[out["score"] >= 0]

        found.append(taken.mapInPandas(best, "user_id long, problem_id long, score double"))
    every = found[0]
    for f in found[1:]:
        every = every.union(f)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "problem_id"))
    return every.select("user_id", rank.alias("rank"), "problem_id", "score").where(F.col("rank") <= k)
