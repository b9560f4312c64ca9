"""Does starting with a corporate problem itself make users leave?

Users who start with a corporate problem differ from the rest, so the plain
difference in retention misleads. Each user is therefore weighted by the inverse
of the chance, given month, referral and earlier tests, of the start they had.
All factors are 0/1, so users count only by cell, one per combination: the
model is fitted to, and the result computed from, a table of some hundred rows.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import month_label, plus_hours

DAYS = (1, 3, 7, 14, 30)
PENALTY = 1e-5


def first_starts(cohorts: DataFrame, attempts: DataFrame, corporate: DataFrame, referred: DataFrame, tests: DataFrame, end: Column) -> DataFrame:
    """``user_id, month, max_day, referred, tested, corporate`` of users seen for 30 days who start within 24 hours.

    ``attempts`` has the earliest row per user and problem (``item_id``,
    ``first_try``), ``corporate`` the ids of corporate problems, ``tests`` each
    user's earliest test (``first_test``). Of attempts at the same time, a
    corporate one counts.
    """
    kinds = corporate.select("item_id", F.lit(0).alias("kind"))
    first = attempts.join(kinds, "item_id", "left").groupBy("user_id").agg(F.min(F.struct("first_try", F.coalesce("kind", F.lit(1)).alias("kind"))).alias("first"))
    users = cohorts.where(F.col("first_activity") <= end - F.expr("interval 30 days")).join(first, "user_id")
    users = users.where(F.col("first.first_try") <= plus_hours("first_activity", 24)).join(referred, "user_id").join(tests, "user_id", "left")
    return users.select(
        "user_id",
        month_label("first_activity").alias("month"),
        "max_day",
        F.col("referred").cast("int").alias("referred"),
        F.coalesce(F.col("first_test") < F.col("first.first_try"), F.lit(False)).cast("int").alias("tested"),
        (F.col("first.kind") == 0).alias("corporate"),
    )


def logistic(factors: np.ndarray, hits: np.ndarray, total: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Probabilities per row by logistic regression: least mean log loss plus ``penalty`` times the sum of squares.

    Each row stands for ``total`` cases with ``hits`` among them. The intercept is free. By Newton's method,
    with steps halved while they make the loss worse.
    """
    x = np.column_stack((np.ones(len(factors)), factors)).astype(float)
    ridge = np.full(x.shape[1], 2 * penalty)
    ridge[0] = 0
    cases = total.sum()
    loss = lambda b: (total * np.logaddexp(0, x @ b) - hits * (x @ b)).sum() / cases + ridge @ b**2 / 2
    b = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ b))
        slope = x.T @ (total * p - hits) / cases + ridge * b
        step = np.linalg.lstsq((x * (total * p * (1 - p) / cases)[:, None]).T @ x + np.diag(ridge), slope)[0]
        while loss(b - step) > loss(b) + 1e-15 and np.abs(step).max() > 1e-13:
            step /= 2
        b -= step
        if np.abs(step).max() < 1e-12:
            break
    return 1 / (1 + np.exp(-x @ b))


def start_effect(users: DataFrame, days: Iterable[int] = DAYS) -> DataFrame:
    """Retention after either start, plain and with users made comparable.

    ``users`` comes from ``first_starts``. Months in which all users had the
    same start are dropped. Returns ``start, day, users, retention,
    adjusted_retention``, both in percent.
    """
    days = tuple(days)
    factors = ["month", "referred", "tested"]
    stayed = [F.count_if(F.col("max_day") >= d).alias(f"d{d}") for d in days]
    cells = users.groupBy(*factors, "corporate").agg(F.count("*").alias("n"), *stayed)
    both = F.min("corporate").over(Window.partitionBy("month")) != F.max("corporate").over(Window.partitionBy("month"))
    cells = cells.withColumn("both", both).where("both").toPandas()
    every = cells.assign(hits=cells["n"] * cells["corporate"]).groupby(factors, as_index=False)[["n", "hits"]].sum()
    coded = np.column_stack((pd.get_dummies(every["month"]), every[["referred", "tested"]])) if len(every) else np.empty((0, 2))
    every["p"] = logistic(coded, every["hits"].to_numpy(float), every["n"].to_numpy(float)) if len(every) else 0.0
    cells = cells.merge(every[[*factors, "p"]], on=factors)
    rows = []
    for corporate, part in cells.groupby("corporate"):
        weight = 1 / (part["p"] if corporate else 1 - part["p"])
        n = int(part["n"].sum())
        for d in days:
            adjusted = 100 * float((weight * part[f"d{d}"]).sum() / (weight * part["n"]).sum())
            rows.append(("corporate" if corporate else "ordinary", d, n, 100 * int(part[f"d{d}"].sum()) / n, adjusted))
    return users.sparkSession.createDataFrame(rows, "start string, day int, users long, retention double, adjusted_retention double")
