"""Typed scans of the raw tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
``read_table`` checks the file schema against the declared one and fails on a
missing column or a type mismatch instead of silently reading nulls; it then
selects the declared columns, so later projections still prune the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.sources.schemas import RAW_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A table's stored columns do not match its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Return ``df`` restricted to the declared columns of ``name``, in order.

    Raises ``SchemaMismatch`` when a declared column is absent or stored with
    another type. Extra stored columns are ignored (and never read).
    """
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema (lazy apart from the footer read)."""
    return check_schema(name, spark.read.parquet(table_path(root, name)))


class Tables:
    """Lazily read raw tables of one input root, each at most once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def logs(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}

    def register_views(self, names: Iterable[str] = RAW_TABLES) -> None:
        """Register each table as a temp view under its own name, for SQL use."""
        for n in names:
            self[n].createOrReplaceTempView(n)


def raw_table_counts(tables: Tables, names: Iterable[str] = RAW_TABLES) -> DataFrame:
    """One row per table with its total row count, repeated rows included.

    Every table is read under its declared schema (failing on a mismatch) and
    counted by a global aggregate, so the counts come from one job whose scans
    read no column data, only Parquet row counts.
    """
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
