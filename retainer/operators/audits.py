"""Integrity rules of the schema, re-aimed as whole-table audit jobs.

Parquet enforces no key, so each rule becomes an aggregation that counts the
rows breaking it. Every audit reduces the data by key first (partial
aggregation absorbs a hot key map-side) and only then compares or joins, so
no raw row is shuffled to check a reference.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is null or shared with another row (all sharing rows count).

    One row ``(table_name, rule, violations)``, 0 included.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))
    return counts.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"primary_key({key})").alias("rule"), "violations"
    )


def audit_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Nulls per declared non-null column: one aggregation, unpivoted to one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stack}) as (column_name, violations)"),
    ).select("table_name", "column_name", F.col("violations").cast("long"))


def audit_foreign_key(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_table: str, key: str = "id"
) -> DataFrame:
    """Rows whose non-null ``column`` names no ``parent.key``; nulls never violate.

    The child is first reduced to (value, rows) pairs, so the anti-join sees
    each distinct reference once, never the raw rows.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    orphans = refs.join(parent.select(F.col(key).alias("_ref")), "_ref", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(parent_table).alias("parent_table"),
        "violations",
    )


def repeated_keys(df: DataFrame, columns: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Non-null key combinations held by more than one row, with their row count."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def daily_grain_breaks(visits: DataFrame, user: str = "user_id", ts: str = "entry_at", row_id: str = "id") -> DataFrame:
    """(user, date) with more than one distinct visit id; a re-delivered row is one visit.

    Ids are made distinct per (user, date) first, then counted, so a very
    active user's rows spread over dates and ids before any per-user step.
    """
    per_visit = visits.select(F.col(user).alias("user_id"), F.col(ts).cast("date").alias("visit_date"), row_id).distinct()
    return (
        per_visit.groupBy("user_id", "visit_date")
        .agg(F.count(F.lit(1)).alias("visits"))
        .where(F.col("visits") > 1)
    )


def audit_domain(df: DataFrame, table: str, column: str, allowed: Iterable) -> DataFrame:
    """Rows with a non-null value outside ``allowed``; every repeated row counts."""
    allowed = list(allowed)
    bad = F.col(column).isNotNull() & ~F.col(column).isin(allowed)
    return df.agg(F.count_if(bad).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations"
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return _union(parts)


def audit_other_parent(
    child: DataFrame, column: str, owner: str, parent: DataFrame, parent_owner: str
) -> DataFrame:
    """Rows whose ``column`` names a ``parent`` row that belongs to another owner than the row's own.

    Rows are counted per (reference, owner) before the join; references to
    nothing do not violate. One row ``(violations)``.
    """
    refs = child.groupBy(F.col(column).alias("_ref"), F.col(owner).alias("_mine")).agg(F.count("*").alias("_n"))
    owners = parent.select(F.col("id").alias("_ref"), F.col(parent_owner).alias("_theirs")).distinct()
    wrong = refs.join(owners, "_ref").where(F.col("_mine") != F.col("_theirs"))
    return wrong.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
