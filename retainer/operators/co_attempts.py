"""Pairs of problems attempted by the same users: overlap size and Jaccard similarity.

Counting co-attempts by joining each user's problems with themselves would
emit every pair of every user's problems as rows. Instead, users are
hash-partitioned; inside each partition their problem sets form a 0/1 matrix
X (users x problems), and ``X^T X`` holds, for every problem pair, the number
of the partition's users who attempted both. Each partition emits only its
non-zero pair counts, which Spark sums per pair. Work per partition is a few
dense matrix products over chunks of users. A large catalogue is cut into
blocks of problems, and each partition counts one pair of blocks after the
other, so its memory does not grow with the catalogue.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "problem_a long, problem_b long, both_users long"

# Largest users x problems block multiplied at once (float32 cells).
BLOCK_CELLS = 4_000_000
# Problems in a block, on average; a pair of blocks needs 8 bytes for each pair of its problems.
BLOCK_PROBLEMS = 1500


class _PairCounter:
    def __init__(self):
        self.index: dict[int, int] = {}
        self.counts = np.zeros((0, 0), dtype=np.int64)
        self.blocks: dict[int, int] = {}

    def _columns(self, problems: np.ndarray) -> np.ndarray:
        rows, distinct = pd.factorize(problems)
        at = np.array([self.index.setdefault(p, len(self.index)) for p in distinct.tolist()], dtype=np.int64)
        size = len(self.index)
        if size > self.counts.shape[0]:
            grown = np.zeros((size, size), dtype=np.int64)
            old = self.counts.shape[0]
            grown[:old, :old] = self.counts
            self.counts = grown
        return at[rows]

    def add(self, attempts: pd.DataFrame) -> None:
        """Add the pairs of whole users (every row of each user present)."""
        cols = self._columns(attempts["problem_id"].to_numpy())
        self.blocks.update(zip(attempts["problem_id"].tolist(), attempts["block"].tolist()))
        rows, distinct_users = pd.factorize(attempts["user_id"])
        width = len(self.index)
        chunk = max(1, BLOCK_CELLS // max(width, 1))
        for start in range(0, len(distinct_users), chunk):
            sel = (rows >= start) & (rows < start + chunk)
            block = np.zeros((min(chunk, len(distinct_users) - start), width), dtype=np.float32)
            block[rows[sel] - start, cols[sel]] = 1.0
            self.counts += np.rint(block.T @ block).astype(np.int64)

    def pairs(self) -> pd.DataFrame:
        ids = np.fromiter(self.index.keys(), dtype=np.int64, count=len(self.index))
        a, b = np.nonzero(np.triu(self.counts, 1))
        first, second = ids[a], ids[b]
        return pd.DataFrame(
            {
                "problem_a": np.minimum(first, second),
                "problem_b": np.maximum(first, second),
                "both_users": self.counts[a, b],
            }
        )


def _partition_pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by pair of blocks and user; a user cut by a batch boundary is carried to the next batch."""
    counter, at, carry = _PairCounter(), None, None

    def counted() -> pd.DataFrame:
        """What the blocks ``at`` hold: of two different blocks, only pairs across them."""
        found = counter.pairs()
        if at is None or at[0] == at[1]:
            return found
        block = pd.Series(counter.blocks)
        return found[found["problem_a"].map(block).to_numpy() != found["problem_b"].map(block).to_numpy()]

    for batch in batches:
        if carry is not None:
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        last = batch.iloc[-1]
        open_ = (batch["low"] == last["low"]) & (batch["high"] == last["high"]) & (batch["user_id"] == last["user_id"])
        carry = batch[open_]
        for blocks, rows in batch[~open_].groupby(["low", "high"]):
            if blocks != at:
                yield counted()
                counter, at = _PairCounter(), blocks
            counter.add(rows)
    if carry is not None:
        blocks = (carry["low"].iloc[0], carry["high"].iloc[0])
        if blocks != at:
            yield counted()
            counter, at = _PairCounter(), blocks
        counter.add(carry)
    yield counted()


def co_attempts(attempts: DataFrame, partitions: int | None = None) -> DataFrame:
    """``problem_a < problem_b`` with ``both_users`` and ``jaccard`` from (user_id, problem_id) rows.

    ``attempts`` may repeat rows; they are made distinct first. The per-partition
    counter is shipped to executors by value, so they need not have this
    package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pairs = attempts.select("user_id", "problem_id").where(F.col("problem_id").isNotNull()).distinct()
    sizes = pairs.groupBy("problem_id").agg(F.count(F.lit(1)).alias("_n"))
    blocks = -(-attempts.agg(F.approx_count_distinct("problem_id")).first()[0] // BLOCK_PROBLEMS) or 1
    by_user = pairs.repartition(partitions, "user_id") if partitions else pairs.repartition("user_id")
    by_user = by_user.withColumn("block", F.pmod(F.xxhash64("problem_id"), F.lit(blocks)).cast("int"))
    by_user = by_user.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    by_user = by_user.select("user_id", "problem_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    partial = by_user.sortWithinPartitions("low", "high", "user_id").mapInPandas(_partition_pair_counts, PAIR_SCHEMA)
    both = partial.groupBy("problem_a", "problem_b").agg(F.sum("both_users").cast("long").alias("both_users"))
    a = sizes.select(F.col("problem_id").alias("problem_a"), F.col("_n").alias("_na"))
    b = sizes.select(F.col("problem_id").alias("problem_b"), F.col("_n").alias("_nb"))
    union = F.col("_na") + F.col("_nb") - F.col("both_users")
    return (
        both.where(F.col("both_users") > 0)
        .join(a, "problem_a", "inner")
        .join(b, "problem_b", "inner")
        .select("problem_a", "problem_b", "both_users", (F.col("both_users") / union).cast("double").alias("jaccard"))
    )
