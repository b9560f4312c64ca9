"""Live reports of problems given up: rows in any order, restarts, and corrections of earlier reports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from retainer.sources.schemas import SCHEMAS
from retainer.sources.tables import read_table
from retainer.streaming.given_up import GivenUpReports, maintain_given_up_problems
from retainer.streaming.logs import ChangeTable
from retainer.streaming.reference_sql import GIVEN_UP_PROBLEMS_SQL
from tests.support import assert_same_rows

NINE = dt.datetime(2022, 3, 1, 9)


def _deliver(spark, root, name, rows):
    """Append made-up rows ``(id, user_id, problem_id, minutes after nine)`` to a log."""
    made = [(i, u, p, NINE + dt.timedelta(minutes=m)) for i, u, p, m in rows]
    df = spark.createDataFrame(made, "id long, user_id long, problem_id long, created_at timestamp_ntz")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name] if f.name not in df.columns]
    df.select("*", *rest).select(SCHEMAS[name].names).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def _minutes(reports):
    return {(r.user_id, r.problem_id, (r.given_up_at - NINE).total_seconds() / 60, r.runs) for r in reports.collect()}


def test_reports_come_once_and_are_corrected(spark):
    root, home = (tempfile.mkdtemp(prefix=f"run-given-up-{part}-") for part in ("logs", "state"))
    run = lambda: _minutes(maintain_given_up_problems(spark, root, home))
    made = lambda: ChangeTable(spark, f"{home}/reports").read().count()

    # User 1 stops after two runs, 2 submits exactly an hour later, 3 runs again a minute too late to count.
    _deliver(spark, root, "coderun", [(1, 1, 7, 0), (2, 1, 7, 30), (2, 1, 7, 30), (3, 2, 7, 5), (4, 3, 7, 0), (5, 3, 7, 61), (6, 9, 9, 90)])
    _deliver(spark, root, "codesubmit", [(1, 2, 7, 65), (2, 9, 9, 90)])
    assert run() == {(3, 7, 0, 1)}  # the hour of user 1 ends with the logs, so it is still open

    # Rows of other users alone move the time on, by a millisecond.
    _deliver(spark, root, "coderun", [(7, 8, 8, 90 + 1 / 60_000)])
    _deliver(spark, root, "codesubmit", [(3, 8, 8, 90 + 1 / 60_000)])
    assert run() == {(3, 7, 0, 1), (1, 7, 30, 2)}
    assert made() == 2
    assert run() == {(3, 7, 0, 1), (1, 7, 30, 2)} and made() == 2  # nothing is new, nor after repeated rows
    _deliver(spark, root, "coderun", [(2, 1, 7, 30)])
    assert run() == {(3, 7, 0, 1), (1, 7, 30, 2)} and made() == 2

    # Late rows: user 3 did submit, and user 1 had started earlier.
    _deliver(spark, root, "codesubmit", [(4, 3, 7, 10)])
    _deliver(spark, root, "coderun", [(8, 1, 7, -200)])
    assert run() == {(1, 7, -200, 1), (1, 7, 30, 3)}


def test_any_split_equals_the_batch_result(spark, odd):
    root, home = (tempfile.mkdtemp(prefix=f"run-given-up-{part}-") for part in ("logs", "state"))
    for part in (1, 0, 2):  # the second delivery is late
        for name in ("coderun", "codesubmit"):
            log = read_table(spark, odd, name)
            cut = log.approxQuantile("id", [part / 3, (part + 1) / 3], 0.0)
            rows = log.where((F.col("id") >= (cut[0] if part else 0)) & ((F.col("id") < cut[1]) | F.lit(part == 2)))
            rows.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        found = maintain_given_up_problems(spark, root, home, max_files_per_trigger=1)
    assert_same_rows(found, odd, GIVEN_UP_PROBLEMS_SQL)


def test_many_batches_and_one_written_again(spark, monkeypatch):
    monkeypatch.setattr("retainer.streaming.logs.MERGE_EVERY", 1)
    reports = GivenUpReports(spark, tempfile.mkdtemp(prefix="run-given-up-state-"))
    hour = 3_600_000_000

    def batch(number, *rows):  # made-up rows: id, user, run or submission, hours after the first
        made = [(i, u, 7, is_run, round(h * hour)) for i, u, is_run, h in rows]
        reports.write(spark.createDataFrame(made, "id long, user_id long, problem_id long, is_run boolean, at long"), number)

    told = lambda number: {(r.user_id, r.given_up_at / hour, r.runs) for r in reports.reports.read().where(F.col("batch_id") == number).collect()}
    batch(0, (1, 1, True, 0.5), (2, 2, True, 1.25))  # nobody has submitted yet, so the time stands still
    assert told(0) == set()
    batch(1, (1, 9, False, 2), (3, 9, True, 2))
    assert told(1) == {(1, 0.5, 1)}
    for _ in range(2):  # a stop before the batch was recorded has it written again
        batch(2, (2, 9, False, 3), (4, 9, True, 3), (1, 1, True, 0.5))
        assert told(2) == {(2, 1.25, 1)}
    batch(3, (3, 1, False, 1.5))  # late, exactly an hour after the run
    assert told(3) == {(1, 0.5, None)}
    batch(4, (5, 2, True, 0))
    assert told(4) == {(2, 0, 1), (2, 1.25, 2)}


def test_users_and_problems_have_no_state_of_their_own(spark):
    """Their number grows with the logs, and a call for each would take far longer than reading them."""
    root, home = (tempfile.mkdtemp(prefix=f"run-given-up-{part}-") for part in ("logs", "state"))
    _deliver(spark, root, "coderun", [(1, 1, 7, 0), (2, 9, 9, 90)])
    _deliver(spark, root, "codesubmit", [(1, 9, 9, 90)])
    assert _minutes(maintain_given_up_problems(spark, root, home)) == {(1, 7, 0, 1)}
    assert not os.path.exists(f"{home}/checkpoint/state")
