"""Jobs about how users learn: what to offer them next, copied solutions, difficulty, and what they could afford.

Each takes ``(spark, root)`` and reads the raw tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.operators import balances, difficulty, problems, recommendations, solutions, topics
from retainer.plans import stages
from retainer.sources.schemas import PROBLEM_LOGS
from retainer.sources.tables import Tables
from retainer.sources.workspace import checkpointed, write_table

# Problems that anyone can see and try; corporate tasks are left out.
OPEN_TO_ALL = "company_id is null and is_visible and not coalesce(is_private, false)"


def problem_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten public, visible problems that each audience user has not attempted, best first."""
    t = Tables(spark, root)
    attempts = t["coderun"].select("user_id", "problem_id").union(t["codesubmit"].select("user_id", "problem_id"))
    candidates = t["problem"].where(OPEN_TO_ALL).select(F.col("id").alias("problem_id"))
    return recommendations.recommend(attempts, stages.audience(spark, root, t), candidates)


def similar_solutions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of users whose latest accepted solutions to a problem are nearly the same text."""
    return solutions.similar_solutions(solutions.accepted_solutions(Tables(spark, root)["codesubmit"]))


def problem_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Pass rates per problem, plain and for equally skilled users; each user's skill is written as a table."""
    t = Tables(spark, root)
    tried = checkpointed(difficulty.tried_pairs(t["codesubmit"], stages.audience(spark, root, t)))
    difficulties, skills = difficulty.fit_difficulty(tried)
    write_table(spark, skills, "skills", "users", root)
    return difficulty.difficulty_report(tried, difficulties, problems.problem_kinds(t["problem"]))


def balance_at_attempt(spark: SparkSession, root: str) -> DataFrame:
    """The currency balance of the user at every run and submission, and whether it would have paid for the solution."""
    t = Tables(spark, root)
    return balances.balance_at_attempt(t.logs(PROBLEM_LOGS), t["coin_transaction"], t["problem"])


def problems_after_tests(spark: SparkSession, root: str) -> DataFrame:
    """Five problems to offer after each test, closest to its topic by the words used."""
    t = Tables(spark, root)
    tests = t["test"].select(F.col("id").alias("test_id"), F.concat_ws("\n", "name", "intro").alias("text"))
    questions = t["testquestion"].join(t["test"].select(F.col("id").alias("test_id")), "test_id").select("test_id", F.concat_ws("\n", "value", "tag").alias("text"))
    offered = t["problem"].where(OPEN_TO_ALL).select(F.col("id").alias("problem_id"), F.concat_ws("\n", "name", "task").alias("text"))
    return topics.closest_problems(tests.union(questions), offered)
