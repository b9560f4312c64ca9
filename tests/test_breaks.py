"""Periods of steady retention: planted breaks, and every possible division of short histories."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from retainer.operators.breaks import periods, retention_breaks
from retainer.plans import retention_jobs


def _cost(n, r) -> float:
    part = lambda k: k * np.log(k / n) if k else 0.0
    return -part(r) - part(n - r)


def test_every_division_of_short_histories():
    draw = np.random.default_rng(1)
    for _ in range(300):
        weeks = int(draw.integers(1, 8))
        users = draw.integers(1, draw.choice([3, 40, 400]), weeks)
        retained = draw.binomial(users, draw.choice([0, 0.1, 0.5, 0.9, 1], weeks))
        best = None
        for cuts in range(weeks):
            for inner in combinations(range(1, weeks), cuts):
                bounds = [0, *inner, weeks]
                cost = cuts * np.log(users.sum()) + sum(_cost(users[a:b].sum(), retained[a:b].sum()) for a, b in zip(bounds, bounds[1:]))
                if best is None or cost < best[0] - 1e-9:
                    best = (cost, [0, *inner])
        assert periods(users, retained) == best[1]


def test_planted_breaks_are_found_and_none_in_a_flat_history(spark):
    start = dt.datetime(2022, 1, 3, 12)
    rows = []
    for week in range(30):
        for i in range(100):
            stays = i < (40 if week < 10 else 15 if week < 22 else 30)
            rows.append(("broken", start + dt.timedelta(7 * week + i % 7), 30 if stays else 3))
            rows.append(("flat", start + dt.timedelta(7 * week + i % 7), 30 if i % 5 == 0 else 29))
    df = spark.createDataFrame(rows, "segment string, first_activity timestamp_ntz, max_day long")
    got = sorted(tuple(r) for r in retention_breaks(df).where("segment != 'all'").collect())
    monday = lambda week: (start + dt.timedelta(7 * week)).date()
    assert [r[:5] for r in got] == [
        ("broken", monday(0), monday(9), 1000, 400),
        ("broken", monday(10), monday(21), 1200, 180),
        ("broken", monday(22), monday(29), 800, 240),
        ("flat", monday(0), monday(29), 3000, 600),
    ]
    assert str(got[0][5]) == "40.00"


def test_job(spark, sf001):
    rows = retention_jobs.retention_breaks(spark, sf001).collect()
    total = lambda segment: sum(r["users"] for r in rows if (r["segment"] == "all") == segment)
    assert total(True) == total(False) > 500 and {"all", "tests and problems"} <= {r["segment"] for r in rows}
