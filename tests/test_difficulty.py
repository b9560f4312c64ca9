"""Problem difficulty: the least loss found another way, and planted difficulties."""

from __future__ import annotations

import numpy as np
import pytest

from retainer.operators.difficulty import fit_difficulty
from retainer.plans import learning_jobs

SCHEMA = "user_id long, problem_id long, passed boolean"


def _newton(rows: list[tuple]) -> tuple[dict, dict, float]:
    """All unknowns at once, with the full matrix of second derivatives."""
    users, problems = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), 1 + len(users) + len(problems)))
    x[:, 0] = 1
    for i, (u, p, _) in enumerate(rows):
        x[i, 1 + users.index(u)], x[i, 1 + len(users) + problems.index(p)] = 1, -1
    y, b = np.array([r[2] for r in rows], float), np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(b)), x.T @ (p - y) + b)
    return dict(zip(users, b[1:])), dict(zip(problems, b[1 + len(users) :])), b[0]


def test_least_loss(spark):
    draw = np.random.default_rng(5)
    pairs = {(int(draw.integers(1, 40)), int(draw.zipf(1.5)) % 15) for _ in range(300)} | {(99, p) for p in range(15)}
    rows = [(u, p, bool(draw.random() < 0.3 + p / 30)) for u, p in sorted(pairs)]
    difficulties, skills = fit_difficulty(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want_skill, want, a = _newton(rows)
    assert {r["problem_id"]: r["difficulty"] for r in difficulties.collect()} == pytest.approx(want, abs=1e-7)
    assert {r["user_id"]: r["skill"] for r in skills.collect()} == pytest.approx(want_skill, abs=1e-7)
    assert difficulties.first()["a"] == pytest.approx(a, abs=1e-7)


def test_planted_difficulties_despite_a_biased_choice_of_problems(spark):
    """Made-up users: the skilled ones try the hard problems, so that these are passed as often as easy ones."""
    draw = np.random.default_rng(6)
    rows, hard = [], np.repeat([-1.5, 1.5], 20)
    for u in range(3000):
        skill = draw.normal(0, 1.5)
        for p in draw.choice(40, 15, replace=False, p=np.where((hard > 0) == (skill > 0), 0.04, 0.01)):
            rows.append((u, int(p), bool(draw.random() < 1 / (1 + np.exp(hard[p] - skill)))))
    difficulties, _ = fit_difficulty(spark.createDataFrame(rows, SCHEMA))
    rows_found = difficulties.orderBy("problem_id").collect()
    found = np.array([r["difficulty"] for r in rows_found])
    adjusted = 1 / (1 + np.exp(found - rows_found[0]["a"]))
    rate = lambda ps: np.mean([r[2] for r in rows if r[1] in ps])
    assert found[20:].min() > found[:20].max() + 1  # shrunk by the penalty, yet far apart
    assert adjusted[:20].mean() - adjusted[20:].mean() > 0.45 > 0.35 > rate(range(20)) - rate(range(20, 40))


def test_job_and_no_rows(spark, sf0001):
    rows = learning_jobs.problem_difficulty(spark, sf0001).collect()
    assert rows and all(0 <= r["pass_rate"] <= 100 and 0 < r["adjusted_pass_rate"] < 100 and r["passed"] <= r["users"] for r in rows)
    difficulties, skills = fit_difficulty(spark.createDataFrame([], SCHEMA))
    assert difficulties.count() == skills.count() == 0
