"""Similar solutions against all pairs."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
import regex

from retainer.operators.solutions import accepted_solutions, candidates, similar_solutions, with_bitmaps
from retainer.plans import learning_jobs


def _features(code: str) -> set:
    tokens = [t.lower() for t in regex.findall(r"[\p{L}\p{Nd}_]+", code)]
    return set(zip(tokens, tokens[1:])) if len(tokens) > 1 else set(tokens)


def _plain(solutions: list[tuple]) -> dict:
    """``solutions``: problem, user, code."""
    by_problem = defaultdict(dict)
    for problem, user, code in solutions:
        by_problem[problem][user] = _features(code)
    out = {}
    for problem, users in by_problem.items():
        for a, b in combinations(sorted(u for u in users if users[u]), 2):
            alike = len(users[a] & users[b]) / len(users[a] | users[b])
            if alike >= 0.8:
                out[problem, a, b] = alike
    return out


def _found(df) -> dict:
    rows = df.collect()
    out = {(r["problem_id"], r["user_a"], r["user_b"]): r["similarity"] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("part", [5000, 3])
def test_made_up_code_equals_all_pairs(spark, part):
    rng = random.Random(8)
    lines = [f"{a} = {b}({rng.randint(0, 9)})" for a in ("total", "x_1", "été") for b in ("solve", "int", "max")]
    bases = [[rng.choice(lines) + f" # {rng.randint(0, 30)}" for _ in range(rng.choice([1, 3, 9, 20]))] for _ in range(12)]
    rows = []
    for user in range(150):
        code = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2])):
            code[rng.randrange(len(code))] = rng.choice(lines)
        text = "\n".join(code)
        rows.append((rng.choice([1, 1, 1, 2]), user, text.upper() if rng.random() < 0.2 else text))
    rows += [(1, 900, ""), (1, 901, " ;;"), (1, 902, "pass"), (1, 903, "PASS!"), (1, 904, "pass pass"), (2, 905, "pass")]
    want = _plain(rows)
    found = _found(similar_solutions(spark.createDataFrame(rows, "problem_id long, user_id long, code string"), part=part))
    assert found == want and len(want) > 200 and 1.0 in want.values() and min(want.values()) < 0.9


def test_unlike_solutions_that_share_rare_features_are_not_paired(spark):
    """Their number grows with the square of the solutions, so they must not be shuffled and compared."""
    rng = random.Random(5)
    rare = list(range(-1000, 1000))
    rows = [(1, text, rng.sample(rare, 40)) for text in range(300)]
    rows += [(1, 1000 + text, features[:38] + [5000, 5001]) for _, text, features in rows[:20]]
    rows = [(problem, text, sorted(features)) for problem, text, features in rows]
    classes = with_bitmaps(spark.createDataFrame(rows, "problem_id long, text long, features array<long>"))
    found = {tuple(sorted((r["text_a"], r["text_b"]))) for r in candidates(classes, 0.8).collect()}
    meet = sum(bool(set(a[2][:9]) & set(b[2][:9])) for a, b in combinations(rows, 2))
    assert found >= {(text, 1000 + text) for text in range(20)} and len(found) < 40 < 5_000 < meet


def test_the_latest_accepted_submission_counts(spark):
    at = lambda hour: dt.datetime(2022, 1, 1, hour)
    rows = [(1, 5, 5, 0, "old", at(1)), (2, 5, 5, 0, "new", at(2)), (3, 5, 5, 0, "newest id", at(2)), (4, 5, 5, 1, "failed", at(3)), (3, 5, 5, 0, "newest id", at(2))]
    df = spark.createDataFrame(rows, "id long, user_id long, problem_id long, is_false short, code string, created_at timestamp_ntz")
    assert [r["code"] for r in accepted_solutions(df).collect()] == ["newest id"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_tables(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = spark.read.parquet(f"{root}/codesubmit.parquet").where("is_false = 0").collect()
    latest = {}
    for r in sorted(rows, key=lambda r: (r["created_at"], r["id"])):
        latest[r["problem_id"], r["user_id"]] = r["code"]
    want = _plain([(*k, code) for k, code in latest.items()])
    assert _found(learning_jobs.similar_solutions(spark, root)) == want and want
