"""A copy of the activity that others may see."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.functions.expressions import elapsed_micros
from retainer.sources.schemas import LOG_TIME_COLUMN

# Logs whose rows name a problem or a test.
ITEM_COLUMN = {"coderun": "problem_id", "codesubmit": "problem_id", "teststart": "test_id", "testresult": "test_id"}


def publishable_log(logs: Mapping[str, DataFrame], cohorts: DataFrame, secret: str) -> DataFrame:
    """Activity of cohort users without account data or calendar times.

    ``user_key`` is a digest of the user id and ``secret``, so it tells
    nothing to those who lack the secret. Times count from the user's first
    activity. Rows are sorted by key, so that their order tells nothing either.
    """
    parts = []
    for source, frame in logs.items():
        item = F.col(ITEM_COLUMN[source]) if source in ITEM_COLUMN else F.lit(None).cast("long")
        row = frame.select("id", "user_id", item.alias("item_id"), F.col(LOG_TIME_COLUMN[source]).alias("ts"))
        parts.append(row.distinct().withColumn("source", F.lit(source)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    users = cohorts.select("user_id", "cohort", "first_activity", F.sha2(F.concat_ws(":", F.lit(secret), "user_id"), 256).alias("user_key"))
    shown = rows.join(users, "user_id").select("user_key", "cohort", "source", "item_id", elapsed_micros("first_activity", "ts").alias("elapsed_us"))
    return shown.orderBy("user_key", "elapsed_us", "source", "item_id")
