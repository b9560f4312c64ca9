"""Limits of retention and lifetimes: exact sums, plain resampling, and how often they cover a known truth."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest

from retainer.operators.uncertainty import beta_share, binomial_limits, medians, retention_uncertainty
from retainer.plans import retention_jobs


def _at_least(k: int, n: int, p: float) -> float:
    return sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1))


@pytest.mark.parametrize(("hits", "n"), [(0, 1), (1, 1), (3, 20), (19, 20), (250, 900), (0, 40)])
def test_exact_binomial_limits(hits, n):
    low, high = binomial_limits(hits, n)
    assert (low == 0) == (hits == 0) and (high == 1) == (hits == n)
    assert hits == 0 or _at_least(hits, n, low) == pytest.approx(0.025, abs=1e-9)
    assert hits == n or 1 - _at_least(hits + 1, n, high) == pytest.approx(0.025, abs=1e-9)


def test_beta_share_of_large_cohorts():
    assert beta_share(0.5, 5e7, 5e7) == pytest.approx(0.5, abs=1e-6)
    low, high = binomial_limits(30_000_000, 100_000_000)
    assert 0.2999 < low < 0.3 < high < 0.3001


def test_medians_of_histograms():
    draw = np.random.default_rng(2)
    for n in (1, 2, 7, 10):
        counts = draw.multinomial(n, [0.2, 0.3, 0.1, 0.4], 50)
        assert medians(np.array([0, 1, 4, 10]), counts).tolist() == [np.median(np.repeat([0, 1, 4, 10], c)) for c in counts]


def test_intervals_cover_the_truth_and_match_plain_resampling(spark):
    draw = np.random.default_rng(4)
    lifetimes = {f"c{i:03d}": draw.geometric(0.1, 80) - 1 for i in range(150)}
    lifetimes["tiny"] = np.array([0, 5, 40])
    rows = [(c, int(d)) for c, days in lifetimes.items() for d in days]
    found = {(r["cohort"], r["metric"]): r for r in retention_uncertainty(spark.createDataFrame(rows, "cohort string, max_day long"), resamples=4000).collect()}
    assert len(found) == 151 * 8
    covered = lambda metric, truth: np.mean([found[c, metric]["low"] <= truth <= found[c, metric]["high"] for c in lifetimes if c != "tiny"])
    assert covered("d7", 100 * 0.9**7) >= 0.93 and 0.85 <= covered("avg_lifetime", 9) <= 0.99 and covered("median_lifetime", 6) >= 0.85
    for c in ("c000", "c001"):
        drawn = draw.choice(lifetimes[c], (20_000, 80))
        for metric, values in (("avg_lifetime", drawn.mean(1)), ("median_lifetime", np.median(drawn, 1))):
            r = found[c, metric]
            assert np.mean(values < r["low"]) <= 0.05 and np.mean(values > r["high"]) <= 0.05
            assert np.mean(values <= r["low"]) >= 0.01 and np.mean(values >= r["high"]) >= 0.01
    tiny = found["tiny", "avg_lifetime"]
    assert (tiny["users"], tiny["value"], tiny["low"], found["tiny", "d1"]["low"] > 0) == (3, 15.0, None, True)


def test_job(spark, sf0001):
    rows = retention_jobs.retention_uncertainty(spark, sf0001).collect()
    plain = {r["cohort"]: r for r in retention_jobs.cohort_rolling_retention(spark, sf0001).collect()}
    assert {r["cohort"] for r in rows} == plain.keys() and len(rows) == 8 * len(plain)
    for r in rows:
        if r["metric"].startswith("d"):
            assert round(r["value"], 1) == pytest.approx(float(plain[r["cohort"]][f"{r['metric']}_r_retention"]), abs=0.06)
            assert r["low"] <= r["value"] <= r["high"]
