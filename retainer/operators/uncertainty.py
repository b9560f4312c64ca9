"""How far retention and lifetime figures of small cohorts can be trusted.

Everything follows from each cohort's histogram of lifetimes in whole days,
which is never longer than the log is old. Users are therefore aggregated once,
and resampling draws histograms, not users: a resample of a cohort with a
million users costs no more than one of a hundred.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS = (1, 3, 7, 14, 30, 60)
LEAST_USERS = 20  # smaller cohorts get no limits for their lifetimes
RESAMPLES = 10_000
_DRAWN = 2_000  # resamples held at once


def beta_share(x: float, a: float, b: float) -> float:
    """Share of a beta distribution that lies below ``x``, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x > 0)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_share(1 - x, b, a)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    value, m = d, 0
    while abs(c * d - 1) > 1e-15 or not m:
        m += 1
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            c, d = 1 + term / c, 1 / (1 + term * d)
            value *= c * d
    return front * value


def _beta_quantile(share: float, a: float, b: float) -> float:
    low, high = 0.0, 1.0
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if beta_share(middle, a, b) < share else (low, middle)
    return middle


def binomial_limits(hits: int, n: int, error: float = 0.05) -> tuple[float, float]:
    """Exact (Clopper-Pearson) limits of a share of which ``hits`` in ``n`` were seen."""
    low = _beta_quantile(error / 2, hits, n - hits + 1) if hits else 0.0
    return low, _beta_quantile(1 - error / 2, hits + 1, n - hits) if hits < n else 1.0


def medians(days: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Interpolated median of each histogram; ``counts`` has one per row, all of the same total."""
    upto, n = counts.cumsum(1), int(counts[0].sum())
    at = lambda k: days[(upto <= k).sum(1)]
    return (at((n - 1) // 2) + at(n // 2)) / 2


def retention_uncertainty(cohorts: DataFrame, days: Iterable[int] = DAYS, resamples: int = RESAMPLES, seed: int = 1) -> DataFrame:
    """Retention at each day, mean and median lifetime per cohort, with 95% intervals.

    ``cohorts`` has one row per user with ``cohort`` and ``max_day``. Returns
    ``cohort, metric, users, value, low, high``. Retention has exact binomial
    limits, in percent. Lifetimes have the 2.5% and 97.5% quantiles over
    resamples of the cohort's users, drawn with replacement at its size.
    """
    days = tuple(days)
    names = [f"d{d}" for d in days] + ["avg_lifetime", "median_lifetime"]

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("max_day")
        lifetime, counts = group["max_day"].to_numpy("int64"), group["n"].to_numpy("int64")
        cohort, n = group["cohort"].iloc[0], int(counts.sum())
        rows = []
        for d in days:
            hits = int(counts[lifetime >= d].sum())
            rows.append((100 * hits / n, *(100 * x for x in binomial_limits(hits, n))))
        draw = np.random.default_rng([seed, *cohort.encode()])
        means, middles = [], []
        for _ in range(0, resamples if n >= LEAST_USERS else 0, _DRAWN):
            drawn = draw.multinomial(n, counts / n, _DRAWN)
            means.append(drawn @ lifetime / n)
            middles.append(medians(lifetime, drawn))
        for value, drawn in ((counts @ lifetime / n, means), (medians(lifetime, counts[None])[0], middles)):
            limits = np.quantile(np.concatenate(drawn), [0.025, 0.975], method="inverted_cdf") if drawn else (None, None)
            rows.append((value, *limits))
        out = pd.DataFrame(rows, columns=["value", "low", "high"], dtype="float64")
        return out.assign(cohort=cohort, metric=names, users=n)

    histogram = cohorts.groupBy("cohort", "max_day").agg(F.count("*").alias("n"))
    found = histogram.groupBy("cohort").applyInPandas(judge, "cohort string, metric string, users long, value double, low double, high double")
    return found
