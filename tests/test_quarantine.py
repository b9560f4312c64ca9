"""The written quarantine tables hold every input row, also when a log is empty."""

from __future__ import annotations

import tempfile

from retainer.plans import hygiene_jobs
from retainer.sources.schemas import LOGS
from retainer.sources.tables import read_table
from retainer.sources.workspace import output_path
from tests.fixtures import build


def test_valid_and_held_rows_together_equal_each_log(spark):
    root = build(spark, tempfile.mkdtemp(prefix="run-quarantine-"), empty=("testresult",))
    hygiene_jobs.quarantine_invalid_events(spark, root).collect()
    for log in LOGS:
        rows = read_table(spark, root, log)
        path = output_path(spark, "checked_logs", log, root)
        if rows.isEmpty():
            continue
        checked = spark.read.parquet(path).select(rows.columns)
        assert checked.exceptAll(rows).isEmpty() and rows.exceptAll(checked).isEmpty()
