"""Reports that compare cohorts and users, against hand-worked or brute-force results on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainer.operators import cohort_comparison as cc
from retainer.operators.publishing import publishable_log
from retainer.sources.schemas import LOG_TIME_COLUMN, LOGS

START = dt.datetime(2022, 1, 1)
COHORTS = "user_id long, cohort string, first_activity timestamp_ntz, last_activity timestamp_ntz, max_day long"


def _cohorts(spark, users):
    """``users``: (id, cohort, days from first to last activity)."""
    return spark.createDataFrame([(u, c, START, START + dt.timedelta(days=d), d) for u, c, d in users], COHORTS)


def test_first_day_paths(spark):
    hour = dt.timedelta(hours=1)
    rows = [
        (1, START, "coderun"), (1, START, "userentry"), (1, START + 24 * hour, "teststart"), (1, START + 2 * hour, "userentry"),
        (2, START, "userentry"), (2, START - hour, "teststart"), (2, START + 25 * hour, "coderun"),
    ]  # user 3 only moved coins
    frame = spark.createDataFrame(rows + rows[:2], "user_id long, ts timestamp_ntz, source string")
    found = cc.first_day_paths(_cohorts(spark, [(1, "a", 30), (2, "a", 1), (3, "a", 0)]), frame).collect()
    assert {r["path"]: tuple(map(str, r[1:])) for r in found} == {
        "visit > run > test": ("1", "33.33", "30.00", "100.00"),
        "test > visit": ("1", "33.33", "1.00", "0.00"),
        "": ("1", "33.33", "0.00", "0.00"),
    }


def test_change_decomposition(spark):
    users = [("a", "only tests", 40), ("a", "only tests", 0), ("b", "only tests", 30), ("b", "no activity", 0), ("b", "no activity", 50), ("b", "no activity", 1)]
    frame = spark.createDataFrame(users, "cohort string, activity_type string, max_day long")
    (row,) = cc.change_decomposition(frame).collect()
    # Tests: share 100 to 25, retained 1/2 to 1. No activity: share 0 to 75, retained 1/3 in both.
    assert tuple(row)[:4] == ("b", "a", 50.0, 50.0)
    assert row["mix_effect"] == pytest.approx(-75 * 0.75 + 75 / 3)
    assert row["retention_effect"] == pytest.approx(0.5 * 62.5)


def test_lifetime_comparison(spark):
    draw = np.random.default_rng(5)
    users = [(i, "abcd"[i % 3], int(draw.integers(0, 12))) for i in range(60)] + [(99, "d", 3)]
    end = START + dt.timedelta(days=36)
    found = cc.lifetime_comparison(_cohorts(spark, users), F.lit(end).cast("timestamp_ntz"), 30).collect()
    assert {(r["cohort_a"], r["cohort_b"]) for r in found} == set(itertools.combinations("abcd", 2))
    for r in found:
        pair = [(c, d, d < 6) for _, c, d in users if c in (r["cohort_a"], r["cohort_b"])]
        expected = variance = 0.0
        for t in {d for _, d, churned in pair if churned}:
            n, na = sum(d >= t for _, d, _ in pair), sum(d >= t and c == r["cohort_a"] for c, d, _ in pair)
            gone = sum(d == t and churned for _, d, churned in pair)
            expected += gone * na / n
            variance += gone * na / n * (1 - na / n) * (n - gone) / (n - 1) if n > 1 else 0
        churned_a = sum(churned and c == r["cohort_a"] for c, _, churned in pair)
        chi = (churned_a - expected) ** 2 / variance
        assert r["churned_a"] == churned_a
        assert [r["expected_a"], r["chi_square"], r["p_value"]] == pytest.approx([expected, chi, math.erfc(math.sqrt(chi / 2))])


def test_lifetimes_without_churn_have_no_test_value(spark):
    end = F.lit(START + dt.timedelta(days=2)).cast("timestamp_ntz")
    (row,) = cc.lifetime_comparison(_cohorts(spark, [(1, "a", 1), (2, "b", 2)]), end).collect()
    assert tuple(row) == ("a", "b", 0, 0.0, None, None)


def test_retention_drivers_minimise_the_penalised_loss(spark):
    draw = np.random.default_rng(1)
    flags = draw.integers(0, 2, (300, len(cc.BEHAVIOURS)))
    flags[:, 0] = 0  # nobody was referred
    month = draw.integers(0, 2, 300)
    stay = (draw.random(300) < 0.2 + 0.5 * flags[:, 1]).astype(int)
    rows = [
        (i, f"2022-0{m + 1}", START, START + dt.timedelta(days=40 * int(s)), *map(int, f)) for i, (m, s, f) in enumerate(zip(month, stay, flags))
    ]
    late = (999, "2022-05", START + dt.timedelta(days=50), START + dt.timedelta(days=50), 1, 1, 1, 1, 1, 1)
    schema = "user_id long, cohort string, first_activity timestamp_ntz, last_activity timestamp_ntz, " + ", ".join(f"{b} int" for b in cc.BEHAVIOURS)
    end = F.lit(START + dt.timedelta(days=60)).cast("timestamp_ntz")
    found = {r["factor"]: r for r in cc.retention_drivers(spark.createDataFrame(rows + [late], schema), end).collect()}

    x = np.column_stack([flags, month == 0, month == 1, np.ones(300)]).astype(float)
    ridge = np.diag([0.002] * (x.shape[1] - 1) + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / 300 + ridge, x.T @ (p - stay) / 300 + ridge @ beta)
    names = [*cc.BEHAVIOURS, "cohort 2022-01", "cohort 2022-02"]
    assert set(found) == set(names)
    assert [found[n]["users"] for n in names] == x.sum(0)[:-1].tolist()
    assert [found[n]["odds_ratio"] for n in names] == pytest.approx(np.exp(beta[:-1]).tolist(), rel=1e-5)


def test_published_log_hides_users_and_keeps_lifetimes(spark):
    logs = {}
    for log in LOGS:
        rows = [(1, 7, 5, 6, START), (1, 7, 5, 6, START), (2, 7, 5, 6, START + dt.timedelta(days=3, microseconds=1)), (3, 8, 5, 6, START)]
        logs[log] = spark.createDataFrame(rows, f"id long, user_id long, problem_id long, test_id long, {LOG_TIME_COLUMN[log]} timestamp_ntz")
    rows = publishable_log(logs, _cohorts(spark, [(7, "2022-01", 3)]), "made-up secret").collect()
    assert len(rows) == 2 * len(LOGS) and len({r["user_key"] for r in rows}) == 1
    assert {r["elapsed_us"] for r in rows} == {0, 3 * 86_400_000_000 + 1}
    items = {r["source"]: r["item_id"] for r in rows}
    assert items == {"userentry": None, "coin_transaction": None, "coderun": 5, "codesubmit": 5, "teststart": 6, "testresult": 6}
