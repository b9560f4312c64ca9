"""Recommendations against a plain version over all users and problems."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from retainer.operators.recommendations import recommend
from retainer.plans import learning_jobs


def _plain(attempts: set, users: list[int], candidates: list[int], k: int = 10) -> dict:
    taken, by = defaultdict(set), defaultdict(set)
    for u, p in attempts:
        if u in users:
            taken[u].add(p)
            by[p].add(u)
    out = {}
    for u in users:
        scores = {}
        for c in candidates:
            if c in taken[u]:
                continue
            if taken[u]:
                score = sum(len(by[c] & by[p]) / len(by[c] | by[p]) for p in taken[u])
            else:
                score = len(by[c]) / max(1, sum(bool(taken[v]) for v in users))
            scores[c] = math.floor(score * 1e6 + 0.5) / 1e6
        out[u] = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k]
    return out


def _found(df) -> dict:
    out = defaultdict(list)
    for r in sorted(df.collect()):
        assert r["rank"] == len(out[r["user_id"]]) + 1
        out[r["user_id"]].append((r["problem_id"], r["score"]))
    return out


@pytest.mark.parametrize("cells", [4_000_000, 60])
def test_made_up_attempts(spark, cells):
    rng = random.Random(2)
    attempts = [(rng.randint(1, 30), int(rng.paretovariate(0.7)) % 25) for _ in range(200)]
    users = list(range(1, 26)) + [90, 91]  # the last two attempted nothing
    candidates = list(range(5, 25)) + [300]  # nobody attempted the last one
    found = recommend(
        spark.createDataFrame(attempts + attempts[:50], "user_id long, problem_id long"),
        spark.createDataFrame([(u,) for u in users], "user_id long"),
        spark.createDataFrame([(c,) for c in candidates], "problem_id long"),
        cells=cells,
    )
    assert _found(found) == _plain(set(attempts), users, candidates)


def test_no_attempts_at_all_and_few_candidates(spark):
    none = spark.createDataFrame([], "user_id long, problem_id long")
    users, two = spark.createDataFrame([(7,)], "user_id long"), spark.createDataFrame([(3,), (2,)], "problem_id long")
    assert [tuple(r) for r in recommend(none, users, two).orderBy("rank").collect()] == [(7, 1, 2, 0.0), (7, 2, 3, 0.0)]
    assert recommend(none, users, two.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_tables(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    read = lambda t, *columns: [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(*columns).collect()]
    users = [i for i, company in read("users", "id", "company_id") if i > 94 and company is None]
    candidates = [i for i, c, visible, private in read("problem", "id", "company_id", "is_visible", "is_private") if c is None and visible and not private]
    attempts = set(read("coderun", "user_id", "problem_id") + read("codesubmit", "user_id", "problem_id"))
    want = _plain(attempts, users, candidates)
    found = _found(learning_jobs.problem_recommendations(spark, root))
    assert found.keys() == want.keys()
    for u in want:
        assert [s for _, s in found[u]] == pytest.approx([s for _, s in want[u]], abs=2e-6)
    assert sum(found[u] == want[u] for u in want) >= 0.98 * len(want)  # sums in another order can round differently
