"""The effect of a corporate start: a planted effect, the fit itself, and a plain version over the given tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from retainer.operators.start_effect import logistic, start_effect
from retainer.plans import retention_jobs


def test_planted_effect_behind_a_misleading_difference(spark):
    """Made-up users: those who tested before stay longer and choose corporate problems more often, which then costs 10 points."""
    draw = np.random.default_rng(1)
    rows = []
    for i in range(30_000):
        month, tested = draw.integers(3), int(draw.random() < 0.5)
        corporate = bool(draw.random() < (0.8 if tested else 0.2))
        stays = draw.random() < 0.3 + 0.4 * tested - 0.1 * corporate
        rows.append((i, f"m{month}", 40 if stays else 0, int(draw.random() < 0.3), tested, corporate))
    rows += [(-i, "alone", 40, 0, 0, True) for i in range(1, 50)]  # a month without ordinary starts
    df = spark.createDataFrame(rows, "user_id long, month string, max_day long, referred int, tested int, corporate boolean")
    got = {(r["start"], r["day"]): r for r in start_effect(df).collect()}
    assert len(got) == 10 and sum(got[s, 30]["users"] for s in ("corporate", "ordinary")) == 30_000
    assert got["corporate", 30]["retention"] - got["ordinary", 30]["retention"] > 10
    assert got["corporate", 30]["adjusted_retention"] - got["ordinary", 30]["adjusted_retention"] == pytest.approx(-10, abs=2)
    assert start_effect(df.where("month = 'alone'")).count() == 0


def test_fit_is_the_least_loss():
    draw = np.random.default_rng(3)
    x, total = draw.integers(0, 2, (12, 5)), draw.integers(1, 50, 12).astype(float)
    for hits in (np.minimum(total, draw.integers(0, 50, 12)), total * x[:, 0]):  # the second kind is told apart completely
        p = logistic(x, hits, total)
        odds = np.log(p / (1 - p))
        b = np.linalg.lstsq(np.column_stack((np.ones(12), x)), odds)[0]
        slope = np.column_stack((np.ones(12), x)).T @ (total * p - hits) / total.sum() + 2e-5 * b * [0, 1, 1, 1, 1, 1]
        assert np.abs(slope).max() < 1e-9


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_tables(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    read = lambda t, *c: [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(*c).collect()]
    logs = {t: read(t, "user_id", "entry_at" if t == "userentry" else "created_at") for t in ("userentry", "coderun", "codesubmit", "coin_transaction")}
    end = max(ts for rows in logs.values() for _, ts in rows)
    corporate = {i for i, c in read("problem", "id", "company_id") if c is not None}
    times, tries, tests = defaultdict(list), defaultdict(list), defaultdict(list)
    for rows in logs.values():
        for u, ts in rows:
            times[u].append(ts)
    for u, ts, p in read("coderun", "user_id", "created_at", "problem_id") + read("codesubmit", "user_id", "created_at", "problem_id"):
        tries[u].append((ts, p))
    for u, ts in read("teststart", "user_id", "created_at"):
        tests[u].append(ts)
    users = []
    for u, company, referrer in read("users", "id", "company_id", "referal_user"):
        if u <= 94 or company is not None or not tries[u] or min(times[u]) > end - dt.timedelta(30):
            continue
        begin, first = min(times[u]), min(ts for ts, _ in tries[u])
        if first <= begin + dt.timedelta(1):
            start = any(ts == first and p in corporate for ts, p in tries[u])
            users.append((begin.strftime("%Y-%m"), referrer is not None, any(ts < first for ts in tests[u]), start, max(times[u]) - begin))
    months = [m for m in sorted({x[0] for x in users}) if len({x[3] for x in users if x[0] == m}) == 2]
    users = [x for x in users if x[0] in months]
    p = logistic(np.array([[*(x[0] == m for m in months), x[1], x[2]] for x in users]), np.array([x[3] for x in users], float), np.ones(len(users)))
    got = {(r["start"], r["day"]): r for r in retention_jobs.corporate_start_effect(spark, root).collect()}
    assert len(got) == 10
    for start in (True, False):
        w = np.array([(1 / q if start else 1 / (1 - q)) * (x[3] == start) for x, q in zip(users, p)])
        for day in (1, 3, 7, 14, 30):
            stayed = np.array([x[4] >= dt.timedelta(day) for x in users])
            r = got["corporate" if start else "ordinary", day]
            assert r["users"] == (w > 0).sum() and r["retention"] == pytest.approx(100 * stayed[w > 0].mean())
            assert r["adjusted_retention"] == pytest.approx(100 * (w @ stayed) / w.sum(), abs=1e-6)
