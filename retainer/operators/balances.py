"""The currency balance that each user had at every attempt.

An as-of join by running sums on two levels: over the days of a user, and over
the rows of a day. So no window holds more than the days of the log or one day
of one user, however active a user is over time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balance_at_attempt(attempts: Mapping[str, DataFrame], transactions: DataFrame, problem: DataFrame) -> DataFrame:
    """Per attempt: ``source, id, user_id, problem_id, balance, last_change_at, can_view_solution``.

    ``balance`` sums the user's transactions up to and including the attempt's
    time; ``last_change_at`` is the latest of them. Rows with one id are copies
    and count once. ``can_view_solution`` is null for problems that the
    catalogue lacks.
    """
    day = F.to_date("created_at").alias("day")
    value = F.coalesce("value", F.lit(0)).cast("long").alias("value")
    rows = transactions.select(F.lit(None).cast("string").alias("source"), "id", "user_id", F.lit(None).cast("long").alias("problem_id"), day, "created_at", value)
    for source, log in attempts.items():
        tried = log.select("id", "user_id", "problem_id", day, "created_at")
        rows = rows.unionByName(tried.withColumns({"source": F.lit(source), "value": F.lit(0).cast("long")}))

    # Days need few columns, and their sums are combined before they are shuffled, so they are read from the logs anew.
    days = transactions.select("id", "user_id", day, value, F.col("created_at").alias("changed_at")).dropDuplicates(["id"]).drop("id")
    for log in attempts.values():
        days = days.unionByName(log.select("user_id", day), allowMissingColumns=True)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.groupBy("user_id", "day").agg(F.sum("value").alias("value"), F.max("changed_at").alias("changed_at"))
    days = days.select("user_id", "day", F.sum("value").over(earlier).alias("before"), F.max("changed_at").over(earlier).alias("before_at"))

    # Copies have one user and time, so they meet in the day's rows, next to each other, without a shuffle by id.
    same_day = Window.partitionBy("user_id", "day")
    row = F.struct("source", "id")
    rows = rows.withColumn("copy", F.lag(row).over(same_day.orderBy("created_at", "source", "id")).eqNullSafe(row))
    so_far = same_day.orderBy("created_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = rows.withColumns(
        {
            "today": F.sum(F.when(~F.col("copy"), F.col("value"))).over(so_far),
            "today_at": F.max(F.when(F.col("source").isNull(), F.col("created_at"))).over(so_far),
        }
    ).where("source is not null and not copy")

    balance = F.col("today") + F.coalesce("before", F.lit(0))
    prices = problem.groupBy(F.col("id").alias("problem_id")).agg(F.max("solution_cost").alias("price"))
    return today.join(days, ["user_id", "day"]).join(prices, "problem_id", "left").select(
        "source", "id", "user_id", "problem_id", balance.alias("balance"), F.coalesce("today_at", "before_at").alias("last_change_at"),
        (balance >= F.col("price")).alias("can_view_solution"),
    )
