"""Approximate aggregates for dashboards at scale: distinct users, lifetime quantiles, heavy problems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.sources.schemas import LOG_TIME_COLUMN

# HLL sketch size: 2**14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_daily_distinct_users(logs: Mapping[str, DataFrame], lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per day and per month, from one pass over the logs.

    Each day gets a mergeable HLL sketch; a month's estimate merges its days'
    sketches, so the logs are read once and months cost no second scan.
    Repeated rows do not change a sketch.
    """
    parts = [df.select("user_id", F.col(LOG_TIME_COLUMN[s]).cast("date").alias("_d")) for s, df in logs.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    daily = rows.groupBy("_d").agg(F.hll_sketch_agg("user_id", lg_k).alias("_sk"))
    days = daily.select(
        F.lit("day").alias("grain"),
        F.date_format("_d", "yyyy-MM-dd").alias("period"),
        F.hll_sketch_estimate("_sk").alias("approx_users"),
    )
    months = (
        daily.groupBy(F.date_format("_d", "yyyy-MM").alias("period"))
        .agg(F.hll_union_agg("_sk", True).alias("_sk"))
        .select(F.lit("month").alias("grain"), "period", F.hll_sketch_estimate("_sk").alias("approx_users"))
    )
    return days.unionByName(months).select("grain", "period", F.col("approx_users").cast("long"))


def approx_quantiles(
    users: DataFrame,
    by: str = "cohort",
    value: str = "max_day",
    fractions: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, approximate quantiles of ``value`` (rank error about 1/accuracy of the group)."""
    q = F.percentile_approx(value, list(fractions), accuracy)
    names = [f"q{round(f * 100)}" for f in fractions]
    return users.groupBy(by).agg(q.alias("_q")).select(
        by, *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def heavy_items(rows: DataFrame, key: str, share: float = 0.01, count_name: str = "approx_runs") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts, from one scan.

    Counts are combined map-side, so only one partial count per key and task
    is shuffled; the total is a scalar subquery over the same aggregate.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.where(F.col(count_name) >= total * share)
