"""Helpers: run reference SQL in DuckDB over a table folder and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from retainer.sources.schemas import RAW_TABLES


def duckdb_rows(root: str, sql: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, root: str, sql: str, ordered_by: list[str] | None = None):
    cols, expected = duckdb_rows(root, sql)
    actual_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalise(actual_rows)
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        keys = [tuple(_norm(r[i]) for i in idx) for r in actual_rows]
        want_keys = [tuple(_norm(r[i]) for i in idx) for r in expected]
        assert keys == want_keys, "row order differs"
