"""Frequent step sequences against every sequence of every user."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import pytest

from retainer.plans import retention_jobs

LOGS = {"userentry": "entry_at", "coderun": "created_at", "codesubmit": "created_at", "coin_transaction": "created_at"}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_tables(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    read = lambda t, *c: [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(*c).collect()]
    times, steps = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for log, at in LOGS.items():
        for u, ts in read(log, "user_id", at):
            times[u].append(ts)
    end = max(map(max, times.values()))
    for u, p, ts in read("coderun", "user_id", "problem_id", "created_at"):
        steps[u][f"run {p}"].append(ts)
    for u, p, wrong, ts in read("codesubmit", "user_id", "problem_id", "is_false", "created_at"):
        steps[u][f"{'pass' if wrong == 0 else 'fail'} {p}"].append(ts)
    for u, t, ts in read("teststart", "user_id", "test_id", "created_at"):
        steps[u][f"test {t}"].append(ts)
    users, early = 0, []
    for u, company in read("users", "id", "company_id"):
        if u > 94 and company is None and times[u] and min(times[u]) <= end - dt.timedelta(30):
            users += 1
            first = {s: min(ts) for s, ts in steps[u].items() if min(ts) <= min(times[u]) + dt.timedelta(7)}
            early.append((first, max(times[u]) >= min(times[u]) + dt.timedelta(30)))
    single = defaultdict(int)
    for first, _ in early:
        for s in first:
            single[s] += 1
    counts = defaultdict(lambda: [0, 0])
    for first, stayed in early:
        common = sorted((s for s in first if 50 * single[s] >= users), key=first.get)
        for size in (1, 2, 3):
            for sequence in combinations(common, size):
                if all(first[a] < first[b] for a, b in zip(sequence, sequence[1:])):
                    counts[" > ".join(sequence)][0] += 1
                    counts[" > ".join(sequence)][1] += stayed
    rows = retention_jobs.step_sequences(spark, root).collect()
    want = {s: tuple(n) for s, n in counts.items() if 50 * n[0] >= users}
    assert {r["sequence"]: (r["users"], r["stayed"]) for r in rows} == want and len(rows) == len(want) > 0
    assert any(s.count(">") == 2 for s in want) or name != "sf0.001"
