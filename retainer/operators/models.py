"""Models over per-user activity: a first-week churn classifier and behaviour clusters.

Features are built with DataFrame aggregations (logs reduced per user and
calendar date before any per-user join) and fitted with Spark ML, whose
estimators aggregate across partitions; no data is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.sources.schemas import LOG_TIME_COLUMN

# Log -> feature name of its per-user count.
ACTIVITY_KINDS = {
    "userentry": "visits",
    "coderun": "runs",
    "codesubmit": "submissions",
    "teststart": "tests",
    "coin_transaction": "transactions",
}


def daily_activity(logs: Mapping[str, DataFrame]) -> DataFrame:
    """``(user_id, date, <kind> counts...)``: rows per user, calendar date and log."""
    parts = [
        df.select("user_id", F.col(LOG_TIME_COLUMN[s]).cast("date").alias("date"), F.lit(ACTIVITY_KINDS[s]).alias("kind"))
        for s, df in logs.items()
        if s in ACTIVITY_KINDS
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("user_id", "date").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ACTIVITY_KINDS.values()]
    )


def first_week_features(cohorts: DataFrame, daily: DataFrame, days: int = 7) -> DataFrame:
    """Per cohort user: activity counts and active days over their first ``days`` calendar days."""
    joined = daily.join(cohorts.select("user_id", "first_activity"), "user_id", "inner")
    first_date = F.col("first_activity").cast("date")
    in_window = (F.col("date") >= first_date) & (F.col("date") < F.date_add(first_date, days))
    feats = joined.where(in_window).groupBy("user_id").agg(
        *[F.sum(k).cast("double").alias(k) for k in ACTIVITY_KINDS.values()],
        F.count(F.lit(1)).cast("double").alias("active_days"),
    )
    return cohorts.join(feats, "user_id", "left").fillna(0.0, subset=list(ACTIVITY_KINDS.values()) + ["active_days"])


FEATURES = list(ACTIVITY_KINDS.values()) + ["active_days"]


def churn_classifier(features: DataFrame, end: Column, horizon_days: int = 30, seed: int = 7) -> DataFrame:
    """Predict from the first week whether a user is still active ``horizon_days`` later.

    The label is ``max_day >= horizon_days``; it is only known for users first
    seen at least ``horizon_days`` before the end of the data, so only they
    train and test (an 80/20 random split), while every user is scored.
    Returns ``user_id, cohort, label, split, retained_probability, prediction``.
    """
    observable = F.col("first_activity") <= end - F.make_dt_interval(F.lit(horizon_days))
    data = features.withColumn(
        "label", F.when(observable, (F.col("max_day") >= horizon_days).cast("double"))
    )
    for c in FEATURES:
        data = data.withColumn(c, F.log1p(F.col(c)))
    data = data.withColumn("_train", F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(5)) > 0)
    train = data.where(F.col("label").isNotNull() & F.col("_train"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01, probabilityCol="_prob"),
        ]
    ).fit(train)
    scored = model.transform(data)
    split = F.when(F.col("label").isNull(), "unlabelled").when(F.col("_train"), "train").otherwise("test")
    return scored.select(
        "user_id",
        "cohort",
        F.col("label").cast("int").alias("label"),
        split.alias("split"),
        vector_to_array("_prob")[1].alias("retained_probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def behaviour_clusters(profile: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of users over log-scaled, standardised activity counts and lifetime."""
    cols = ["visits", "runs", "submissions", "passed", "tests", "transactions", "problems", "max_day"]
    data = profile
    for c in cols:
        data = data.withColumn(f"_f_{c}", F.log1p(F.col(c).cast("double")))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_f_{c}" for c in cols], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    ).fit(data)
    return model.transform(data).select("user_id", "cohort", F.col("cluster").cast("int"), *cols)
