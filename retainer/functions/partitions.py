"""How many tasks share the rows of the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """A number of partitions that gives each task about ``ROWS_PER_TASK`` rows, however many there are.

    Spark sizes shuffled partitions by their compressed bytes, and log rows
    compress so well that one partition would hold many million of them. Rows
    of the logs are counted from Parquet footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
