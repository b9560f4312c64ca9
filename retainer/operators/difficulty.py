"""How hard problems are for equally skilled users.

The chance that a user passes a problem depends on the user's skill and the
problem's difficulty, both unknown. For given difficulties each user's skill
follows from the user's own results alone, so tasks solve for it on the spot;
the difficulties then move along the slope that all users together give. A
round is one pass over per-user rows that returns two numbers per problem. The
direction of a step also uses the last few slopes (L-BFGS), so rounds are few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.sources.workspace import checkpointed

ROUNDS = 200
_KEPT_SLOPES = 10


def _skills(base: np.ndarray, passed: np.ndarray, user: np.ndarray, users: int) -> np.ndarray:
    """Skill of each user at least loss, by Newton's method for all users at once; ``base`` is the log-odds at skill 0."""
    skill = np.zeros(users)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(base + skill[user])))
        slope = np.bincount(user, p - passed, users) + skill
        step = np.clip(slope / (np.bincount(user, p * (1 - p), users) + 1), -2, 2)
        skill -= step
        if not len(step) or np.abs(step).max() < 1e-13:
            break
    return skill


def _flat(f: pd.DataFrame, problems: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per tried pair of a frame of users: the user's row, the problem's place and whether it was passed."""
    sizes = [len(x) for x in f["problems"]]
    problem = np.searchsorted(problems, np.concatenate([np.empty(0, np.int64), *f["problems"]]))
    return np.repeat(np.arange(len(f)), sizes), problem, np.concatenate([np.empty(0, bool), *f["passed"]]).astype(float)


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], x: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The point of least loss of a smooth convex function that returns loss, slope and curvature per coordinate."""
    loss, slope, curvature = evaluate(x)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        if np.abs(slope / curvature).max() < 1e-10:
            break
        step, used = slope.copy(), []
        for dx, dg in reversed(moves):
            used.append(dx @ step / (dx @ dg))
            step -= used[-1] * dg
        step /= curvature
        for (dx, dg), part in zip(moves, reversed(used)):
            step += dx * (part - dg @ step / (dx @ dg))
        length = 1.0
        while True:
            new = x - length * step
            new_loss, new_slope, new_curvature = evaluate(new)
            if new_loss <= loss + 1e-12 * abs(loss) or length < 1e-6:
                break
            length /= 2
        if (new - x) @ (new_slope - slope) > 0:
            moves = [*moves, (new - x, new_slope - slope)][-_KEPT_SLOPES:]
        x, loss, slope, curvature = new, new_loss, new_slope, new_curvature
    return x


def fit_difficulty(tried: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Difficulties and skills from ``(user_id, problem_id, passed)``, one row per tried pair.

    The chance to pass is ``1 / (1 + exp(-(a + skill - difficulty)))``. ``a``,
    all skills and all difficulties minimise the log losses plus half the sum
    of their squares. Returns ``(problem_id, difficulty, a)`` and ``(user_id, skill)``.
    """
    spark = tried.sparkSession
    users = tried.groupBy("user_id").agg(F.collect_list(F.struct("problem_id", "passed")).alias("t"))
    users = checkpointed(users.select("user_id", F.col("t.problem_id").alias("problems"), F.col("t.passed").alias("passed")))
    listed = users.select(F.explode("problems").alias("problem_id")).distinct().orderBy("problem_id").toPandas()
    problems = listed["problem_id"].to_numpy("int64")
    count = len(problems)

    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """``x`` has all difficulties, then ``a``."""

        def slopes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            slope, curvature, loss = np.zeros(count), np.zeros(count), 0.0
            for f in frames:
                user, problem, passed = _flat(f, problems)
                base = x[-1] - x[problem]
                skill = _skills(base, passed, user, len(f))
                odds = base + skill[user]
                p = 1 / (1 + np.exp(-odds))
                slope += np.bincount(problem, p - passed, count)
                curvature += np.bincount(problem, p * (1 - p), count)
                loss += float((np.logaddexp(0, odds) - passed * odds).sum() + skill @ skill / 2)
            yield pd.DataFrame({"at": np.append(np.arange(count), -1), "slope": np.append(slope, loss), "curvature": np.append(curvature, 0)})

        sums = users.mapInPandas(slopes, "at int, slope double, curvature double").groupBy("at").agg(F.sum("slope").alias("slope"), F.sum("curvature").alias("curvature"))
        sums = sums.toPandas().set_index("at").reindex(range(-1, count)).fillna(0.0)
        slope, curvature = sums["slope"].to_numpy()[1:], sums["curvature"].to_numpy()[1:]
        return float(sums["slope"].iloc[0] + x @ x / 2), np.append(-slope, slope.sum()) + x, np.append(curvature, curvature.sum()) + 1

    x = minimise(evaluate, np.zeros(count + 1), rounds) if count else np.zeros(1)

    def skills(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            user, problem, passed = _flat(f, problems)
            yield pd.DataFrame({"user_id": f["user_id"], "skill": _skills(x[-1] - x[problem], passed, user, len(f))})

    rows = [(int(p), float(d), float(x[-1])) for p, d in zip(problems, x)]
    return spark.createDataFrame(rows, "problem_id long, difficulty double, a double"), users.mapInPandas(skills, "user_id long, skill double")


def tried_pairs(submissions: DataFrame, audience: DataFrame) -> DataFrame:
    """Per audience user and problem submitted: whether any submission passed."""
    pairs = submissions.groupBy("user_id", "problem_id").agg(F.bool_or(F.col("is_false") == 0).alias("passed"))
    return pairs.join(audience.select("user_id"), "user_id")


def difficulty_report(tried: DataFrame, difficulties: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per problem: users, passes, pass rate and the pass rate of users of skill 0.

    ``kinds`` tells which catalogue problems are ``corporate``; null for others.
    """
    counts = tried.groupBy("problem_id").agg(F.count("*").alias("users"), F.count_if("passed").alias("passed"))
    return counts.join(difficulties, "problem_id").join(kinds, "problem_id", "left").select(
        "problem_id",
        "corporate",
        "users",
        "passed",
        (100 * F.col("passed") / F.col("users")).alias("pass_rate"),
        (100 / (1 + F.exp(F.col("difficulty") - F.col("a")))).alias("adjusted_pass_rate"),
    )
