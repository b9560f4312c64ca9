"""Co-attempt pair counts against a brute-force count over small built rows."""

from __future__ import annotations

from itertools import combinations

import pytest

from retainer.operators import co_attempts


@pytest.mark.parametrize("block_problems", [1500, 3])
def test_matches_brute_force(spark, monkeypatch, block_problems):
    # Made-up attempts: repeated rows, a user with one problem, a null problem,
    # a problem id absent from any catalogue and users spread over partitions.
    rows = [(u, p) for u in range(1, 60) for p in range(1, 12) if (u * p) % 3 != 0]
    rows += [(1, 1), (1, 1), (2, 999), (70, 5), (71, None)]
    df = spark.createDataFrame(rows, "user_id long, problem_id long")
    # Tiny blocks force many matrix products per partition.
    monkeypatch.setattr(co_attempts, "BLOCK_CELLS", 16)
    # Blocks of three problems force many pairs of blocks.
    monkeypatch.setattr(co_attempts, "BLOCK_PROBLEMS", block_problems)
    got = {(r.problem_a, r.problem_b): (r.both_users, r.jaccard) for r in co_attempts.co_attempts(df, 3).collect()}

    sets: dict[int, set] = {}
    for u, p in rows:
        if p is not None:
            sets.setdefault(p, set()).add(u)
    want = {}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both:
            want[(a, b)] = (both, both / len(sets[a] | sets[b]))
    assert got.keys() == want.keys()
    for k, (n, j) in want.items():
        assert got[k][0] == n and abs(got[k][1] - j) < 1e-12
