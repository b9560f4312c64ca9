"""Problems people try within 24 hours of their first activity.

The run and submission logs are first reduced to the earliest attempt per
(user, problem): a pair qualifies exactly when that earliest attempt is
within the bound, so the join with the per-user cohort table sees at most
one row per pair, never a very active user's raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import mean2, pct, plus_hours
from retainer.sources.schemas import LOG_TIME_COLUMN, PROBLEM_LOGS


def earliest_attempts(logs: Mapping[str, DataFrame], sources: Iterable[str] = PROBLEM_LOGS) -> DataFrame:
    """``(user_id, item_id, first_try)``: earliest row per user and problem over the logs."""
    parts = [
        logs[s].select("user_id", F.col("problem_id").alias("item_id"), F.col(LOG_TIME_COLUMN[s]).alias("ts"))
        for s in sources
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("user_id", "item_id").agg(F.min("ts").alias("first_try"))


def first_day_items(attempts: DataFrame, cohorts: DataFrame, hours: int = 24) -> DataFrame:
    """Distinct (user, problem) pairs tried at or before ``first_activity + hours``.

    The bound is inclusive and has no lower end. Problems absent from the
    catalogue are kept.
    """
    joined = attempts.join(cohorts.select("user_id", "cohort", "max_day", "first_activity"), "user_id", "inner")
    return joined.where(F.col("first_try") <= plus_hours("first_activity", hours)).select(
        "user_id", "cohort", "max_day", "item_id"
    )


def item_ranking(first_day: DataFrame) -> DataFrame:
    """Per cohort and problem: first-day users, their mean lifetime and a dense popularity rank.

    Pairs are already distinct, so a plain count is the distinct user count.
    Equal counts share a rank and ranks have no gaps; there is no tie-break.
    """
    grouped = first_day.groupBy("cohort", "item_id").agg(
        F.count(F.lit(1)).alias("cnt_users"), F.sum("max_day").alias("_sum")
    )
    rank = F.dense_rank().over(Window.partitionBy("cohort").orderBy(F.desc("cnt_users")))
    return grouped.select(
        "cohort",
        "item_id",
        "cnt_users",
        mean2("_sum", "cnt_users").alias("avg_lifetime"),
        rank.cast("long").alias("rank"),
    )


def top_first_day_items(
    ranking: DataFrame,
    sizes: DataFrame,
    problem: DataFrame,
    bridge: DataFrame,
    language: DataFrame,
    k: int = 3,
) -> DataFrame:
    """The top ``k`` ranks per cohort with catalogue name, language and complexity.

    A kept problem yields one row per language it is offered in (or one row
    with a null language). The share divides by the whole cohort size.
    """
    top = ranking.where(F.col("rank") <= k)
    named = (
        top.join(
            problem.select(F.col("id").alias("item_id"), "name", "complexity"), "item_id", "left"
        )
        .join(sizes.select("cohort", F.col("total_users").alias("_size")), "cohort", "left")
        .join(bridge.select(F.col("pr_id").alias("item_id"), F.col("lang_id")), "item_id", "left")
        .join(language.select(F.col("id").alias("lang_id"), F.col("name").alias("language")), "lang_id", "left")
    )
    return named.select(
        "cohort",
        "name",
        "language",
        "complexity",
        "cnt_users",
        pct("cnt_users", "_size").alias("share_users"),
        F.col("avg_lifetime").alias("avg_lifetime_days"),
        "rank",
    )


def content_mix(first_day: DataFrame, cohorts: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per cohort: users by the kind of their first-day problems, and how long they stayed.

    ``kinds`` tells which catalogue problems are ``corporate``; others than
    catalogue problems are ignored. ``content`` is ``corporate``,
    ``ordinary``, ``both`` or, without such problems, ``none``.
    """
    tried = first_day.select("user_id", F.col("item_id").alias("problem_id")).join(kinds, "problem_id")
    tried = tried.groupBy("user_id").agg(F.bool_or("corporate").alias("_corporate"), F.bool_and("corporate").alias("_only"))
    content = (
        F.when(F.col("_only"), "corporate").when(F.col("_corporate"), "both").when(~F.col("_corporate"), "ordinary").otherwise("none")
    )
    users = cohorts.select("user_id", "cohort", "max_day").join(tried, "user_id", "left")
    grouped = users.groupBy("cohort", content.alias("content")).agg(
        F.count("*").alias("cnt_users"), F.sum("max_day").alias("_days"), F.count_if(F.col("max_day") >= 30).alias("_stayed")
    )
    return grouped.select(
        "cohort",
        "content",
        "cnt_users",
        pct("cnt_users", F.sum("cnt_users").over(Window.partitionBy("cohort"))).alias("share_users"),
        mean2("_days", "cnt_users").alias("avg_lifetime"),
        pct("_stayed", "cnt_users").alias("d30_r_retention"),
    )
