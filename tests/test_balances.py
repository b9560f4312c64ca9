"""Balances at each attempt against a loop over each user's rows."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime

import pytest

from retainer.operators import balances
from retainer.plans import learning_jobs


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_every_attempt(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    read = lambda t, *c: {tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(*c).collect()}
    changes = defaultdict(list)
    for _, user, at, value in read("coin_transaction", "id", "user_id", "created_at", "value"):
        changes[user].append((at, value or 0))
    prices, want = dict(read("problem", "id", "solution_cost")), {}
    for source in ("coderun", "codesubmit"):
        for i, user, problem, at in read(source, "id", "user_id", "problem_id", "created_at"):
            before = [c for c in changes[user] if c[0] <= at]
            balance = sum(v for _, v in before)
            want[source, i] = (user, problem, balance, max((t for t, _ in before), default=None), balance >= prices[problem] if problem in prices else None)
    rows = learning_jobs.balance_at_attempt(spark, root).collect()
    assert {(r["source"], r["id"]): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_copies_count_once_without_a_shuffle_of_the_attempts_by_id(spark):
    """Made-up rows: copies, equal times, equal ids in two logs, nulls, an attempt on a day without transactions."""
    at = lambda day, hour: datetime(2022, 3, day, hour)
    log = "id long, user_id long, problem_id long, created_at timestamp_ntz"
    runs = [(1, 7, 1, at(1, 9)), (1, 7, 1, at(1, 9)), (2, 7, 1, at(1, 9)), (3, 7, 2, at(5, 1)), (4, 8, 3, at(1, 9)), (5, None, 1, at(1, 9)), (6, 7, None, at(1, 8))]
    submits = [(1, 7, 1, at(1, 9)), (1, 7, 1, at(1, 9)), (9, 7, 1, at(2, 0))]
    changes = [(1, 7, at(1, 9), 5), (1, 7, at(1, 9), 5), (2, 7, at(1, 9), 5), (3, 7, at(1, 10), None), (4, 7, at(2, 1), -20), (4, 7, at(2, 1), -20), (5, None, at(1, 1), 9)]
    found = balances.balance_at_attempt(
        {"coderun": spark.createDataFrame(runs, log).repartition(3), "codesubmit": spark.createDataFrame(submits, log).repartition(2)},
        spark.createDataFrame(changes, "id long, user_id long, created_at timestamp_ntz, value int").repartition(3),
        spark.createDataFrame([(1, 10), (2, 0)], "id long, solution_cost int"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("coderun", 1, 7, 1, 10, at(1, 9), True),
        ("coderun", 2, 7, 1, 10, at(1, 9), True),
        ("coderun", 3, 7, 2, -10, at(2, 1), False),
        ("coderun", 4, 8, 3, 0, None, None),
        ("coderun", 6, 7, None, 0, None, None),
        ("codesubmit", 1, 7, 1, 10, at(1, 9), True),
        ("codesubmit", 9, 7, 1, 10, at(1, 10), True),
    ]
    plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(id#") == 2  # of the transactions, for the days' sums, and of the catalogue
