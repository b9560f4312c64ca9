"""When retention broke: weeks cut into periods of steady retention.

A segment's history is a table of weeks with users and retained users. Dynamic
programming finds the cuts that explain these counts best, each at a price
that grows with the logarithm of the segment's users, so a single odd week
does not make a period of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.functions.expressions import pct, week_start

SAME = 1e-9  # costs closer than this count as equal


def _misfit(n: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Negative log-likelihood of ``r`` retained in ``n`` users at their own rate."""
    part = lambda k: np.where(k > 0, k * np.log(np.maximum(k, 1) / n), 0.0)
    return -part(r) - part(n - r)


def periods(users: np.ndarray, retained: np.ndarray) -> list[int]:
    """Where each period of the cheapest division begins; at equal cost fewer, then earlier cuts."""
    weeks, price = len(users), np.log(users.sum())
    n, r = np.append(0, users.cumsum()), np.append(0, retained.cumsum())
    cost, cuts, after = np.zeros(weeks + 1), np.zeros(weeks + 1, np.int64), np.zeros(weeks + 1, np.int64)
    for i in range(weeks - 1, -1, -1):
        ends = np.arange(i + 1, weeks + 1)
        more = ends < weeks
        total = _misfit(n[ends] - n[i], r[ends] - r[i]) + more * price + cost[ends]
        best = np.flatnonzero(total <= total.min() + SAME)
        at = best[np.argmin((cuts[ends] + more)[best])]
        after[i], cost[i], cuts[i] = ends[at], total[at], cuts[ends[at]] + more[at]
    starts = [0]
    while after[starts[-1]] < weeks:
        starts.append(int(after[starts[-1]]))
    return starts


def retention_breaks(segments: DataFrame, days: int = 30) -> DataFrame:
    """Per segment and period: ``segment, first_week, last_week, users, retained`` and ``d30_r_retention``.

    ``segments`` has one row per user with ``segment``, ``first_activity`` and
    ``max_day``, all users observed for ``days`` days. ``all`` covers every user.
    """
    name = f"d{days}_r_retention"

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("week", ignore_index=True)
        starts = periods(group["users"].to_numpy("int64"), group["retained"].to_numpy("int64"))
        period = np.searchsorted(starts, np.arange(len(group)), side="right")
        return group.groupby(period).agg(
            segment=("segment", "first"), first_week=("week", "first"), last_week=("week", "last"), users=("users", "sum"), retained=("retained", "sum")
        )

    weekly = segments.groupBy("segment", week_start("first_activity").alias("week")).agg(
        F.count("*").alias("users"), F.count_if(F.col("max_day") >= days).alias("retained")
    )
    every = weekly.groupBy("week").agg(F.sum("users").alias("users"), F.sum("retained").alias("retained")).withColumn("segment", F.lit("all"))
    found = weekly.unionByName(every).groupBy("segment").applyInPandas(divide, "segment string, first_week date, last_week date, users long, retained long")
    return found.withColumn(name, pct("retained", "users"))
