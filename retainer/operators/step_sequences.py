"""Which sequences of first steps come before staying or leaving.

Level by level: a sequence can only be frequent if all its parts are, so pairs
are built from frequent steps and triples from frequent pairs. Each level is
one pass over per-user rows, in which tasks count a block of users against all
candidates at once and send on one row per sequence.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.functions.expressions import elapsed_micros, pct, plus_hours
from retainer.sources.workspace import checkpointed

SHARE = 0.02
_CELLS = 4_000_000  # users x candidates compared at once


def first_steps(logs: Mapping[str, DataFrame]) -> DataFrame:
    """``(user_id, step, at)``: when each user first ran, passed or failed each problem and started each test."""
    step = lambda name, item: F.concat(F.lit(f"{name} "), F.col(item).cast("string"))
    outcome = F.when(F.col("is_false") == 0, step("pass", "problem_id")).otherwise(step("fail", "problem_id"))
    rows = (
        logs["coderun"].select("user_id", step("run", "problem_id").alias("step"), F.col("created_at").alias("at"))
        .union(logs["codesubmit"].select("user_id", outcome, "created_at"))
        .union(logs["teststart"].select("user_id", step("test", "test_id"), "created_at"))
    )
    return rows.groupBy("user_id", "step").agg(F.min("at").alias("at"))


def _followed(users: DataFrame, names: list[str], candidates: np.ndarray, least: int) -> DataFrame:
    """Candidate sequences (rows of places in ``names``) that ``least`` users follow: ``sequence, users, stayed``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = pd.Index(names), np.zeros((2, len(candidates)), np.int64)
        rows = max(1, _CELLS // max(len(candidates), len(names)))
        for f in frames:
            for start in range(0, len(f), rows):
                part = f.iloc[start : start + rows]
                at = np.full((len(part), len(names)), np.nan)  # comparisons with a step never made are false
                user = np.repeat(np.arange(len(part)), [len(s) for s in part["steps"]])
                at[user, known.get_indexer(np.concatenate(part["steps"].to_list()))] = np.concatenate(part["times"].to_list())
                follows = ~np.isnan(at[:, candidates[:, 0]])
                for a, b in zip(candidates.T, candidates.T[1:]):
                    follows &= at[:, a] < at[:, b]
                total += follows.sum(0), follows[part["stayed"].to_numpy(bool)].sum(0)
        some = np.flatnonzero(total[0])
        yield pd.DataFrame({"sequence": [" > ".join(names[i] for i in candidates[c]) for c in some], "users": total[0, some], "stayed": total[1, some]})

    counted = users.mapInPandas(count, "sequence string, users long, stayed long")
    return counted.groupBy("sequence").agg(F.sum("users").alias("users"), F.sum("stayed").alias("stayed")).where(F.col("users") >= least)


def step_sequences(cohorts: DataFrame, steps: DataFrame, end: Column, share: float = SHARE, first_days: int = 7, days: int = 30) -> DataFrame:
    """Sequences of one to three steps that at least ``share`` of the users follow in their first days.

    A user follows a sequence if the first times of its steps strictly
    increase; other steps may lie between. Users count if they are observed
    for ``days`` days, and stayed if their lifetime reaches that. Returns
    ``sequence`` (steps joined by `` > ``), ``users``, ``stayed`` and the
    percentage that stayed.
    """
    seen = cohorts.where(F.col("first_activity") <= end - F.make_dt_interval(F.lit(days)))
    least = max(1, int(np.ceil(seen.count() * share - 1e-9)))
    early = steps.join(seen, "user_id").where(F.col("at") <= plus_hours("first_activity", 24 * first_days))
    early = checkpointed(early.select("user_id", "step", elapsed_micros("first_activity", "at").alias("at"), (F.col("max_day") >= days).alias("stayed")))
    common = early.groupBy("step").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("step")
    names = [r["step"] for r in common.orderBy("step").collect()]
    users = early.join(common, "step").groupBy("user_id", "stayed").agg(F.collect_list(F.struct("step", "at")).alias("s"))
    users = checkpointed(users.select("stayed", F.col("s.step").alias("steps"), F.col("s.at").alias("times")))

    place = {s: i for i, s in enumerate(names)}
    candidates = np.arange(len(names))[:, None]
    found = []
    while len(candidates) and len(found) < 3:
        found.append(checkpointed(_followed(users, names, candidates, least)))
        kept = {tuple(place[s] for s in r["sequence"].split(" > ")) for r in found[-1].select("sequence").collect()}
        after: dict[tuple, list[int]] = {}
        for k in kept:
            after.setdefault(k[:-1], []).append(k[-1])
        # Join sequences that overlap in all but one step; the outer steps must be frequent together, too.
        longer = [(*k, c) for k in kept for c in (after.get(k[1:], []) if len(k) > 1 else range(len(names))) if c not in k and (len(k) == 1 or (k[0], c) in kept)]
        candidates = np.array(sorted(longer), np.int64).reshape(-1, len(found) + 1)
    out = found[0] if found else _followed(users, names, np.empty((0, 1), np.int64), least)
    for f in found[1:]:
        out = out.union(f)
    return out.withColumn(f"d{days}_r_retention", pct("stayed", "users"))
