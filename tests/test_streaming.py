"""Streaming and incremental jobs equal the batch jobs over the same rows, across restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from retainer.plans import report_jobs, retention_jobs
from retainer.sources.schemas import LOGS
from retainer.sources.tables import read_table
from retainer.sources.workspace import output_path
from retainer.streaming import jobs
from retainer.streaming import logs as stream_logs
from retainer.streaming.logs import MergedTable
from retainer.streaming.incremental import CohortStore, catch_up
from retainer.operators.activity import COHORT_SOURCES, clean_users
from tests.support import normalise

CHUNKS = 3


def _write_chunked(spark, src_root, dst_root, chunks):
    """Copy tables to folders; each log is appended in id-range chunks (later chunks arrive later)."""
    # Half of the accounts are delivered after their log rows.
    read_table(spark, src_root, "users").where("id % 2 = 0").write.parquet(f"{dst_root}/users.parquet")
    for name in LOGS:
        df = read_table(spark, src_root, name)
        lo, hi = df.agg(F.min("id"), F.max("id")).first()
        step = (hi - lo) // CHUNKS + 1
        for i in chunks:
            part = df.where((F.col("id") >= lo + i * step) & (F.col("id") < lo + (i + 1) * step))
            part.coalesce(1).write.mode("append").parquet(f"{dst_root}/{name}.parquet")


@pytest.fixture(scope="module")
def streamed(spark, odd):
    """Run each streaming job on the first two chunks, then on all three (a restart with new files)."""
    root = tempfile.mkdtemp(prefix="run-stream-input-")
    home = tempfile.mkdtemp(prefix="run-stream-state-")
    _write_chunked(spark, odd, root, range(2))
    for step in (0, 1):
        if step == 1:
            _write_chunked_more(spark, odd, root)
        dau = jobs.maintain_daily_active_users(spark, root, f"{home}/dau", max_files_per_trigger=1)
        coh = jobs.maintain_user_cohorts(spark, root, f"{home}/coh", max_files_per_trigger=1)
        fdp = jobs.maintain_first_day_problems(spark, root, f"{home}/fdp", max_files_per_trigger=1)
    return root, dau, coh, fdp


def _write_chunked_more(spark, src_root, dst_root):
    read_table(spark, src_root, "users").where("not id % 2 <=> 0").write.mode("append").parquet(f"{dst_root}/users.parquet")
    for name in LOGS:
        df = read_table(spark, src_root, name)
        lo, hi = df.agg(F.min("id"), F.max("id")).first()
        step = (hi - lo) // CHUNKS + 1
        part = df.where(F.col("id") >= lo + (CHUNKS - 1) * step)
        part.coalesce(1).write.mode("append").parquet(f"{dst_root}/{name}.parquet")


def test_streaming_daily_active_users(spark, odd, streamed):
    _, dau, _, _ = streamed
    expected = report_jobs.daily_active_users(spark, odd)
    assert normalise(dau.select("activity_date", "active_users").collect()) == normalise(expected.collect())


def test_daily_counts_are_published_for_other_readers(spark, odd, streamed):
    path = output_path(spark, "streamed", "daily_active_users", streamed[0])
    assert path is not None
    for name in ("user_cohorts", "first_day_problems"):
        assert output_path(spark, "streamed", name, streamed[0]) is not None
    expected = report_jobs.daily_active_users(spark, odd)
    assert normalise(spark.read.parquet(path).select("activity_date", "active_users").collect()) == normalise(expected.collect())


def test_streaming_user_cohorts(spark, odd, streamed):
    _, _, coh, _ = streamed
    expected = retention_jobs.user_cohorts(spark, odd)
    assert normalise(coh.collect()) == normalise(expected.collect())


def test_streaming_first_day_problems(spark, odd, streamed):
    _, _, _, fdp = streamed
    expected = retention_jobs.first_day_problems(spark, odd).select("user_id", "cohort", "item_id")
    assert normalise(fdp.collect()) == normalise(expected.collect())


def test_merged_table_keeps_one_row_per_key(spark, monkeypatch):
    monkeypatch.setattr(stream_logs, "MERGE_EVERY", 2)
    home = tempfile.mkdtemp(prefix="run-merged-")
    table = lambda: MergedTable(spark, home, ["k"], {"low": F.min, "high": F.max})
    batch = lambda *rows: spark.createDataFrame(rows, "k long, low long, high long")
    content = lambda df: sorted(map(tuple, df.collect()), key=str)
    first = table()
    for i in range(4):
        first.write(batch((1, -i, i), (None, i, i), (10 + i, 0, 0)), i)
    want = [(1, -3, 3), (10, 0, 0), (11, 0, 0), (12, 0, 0), (13, 0, 0), (None, 0, 3)]
    before = first.merged()
    assert content(before) == want
    assert first.read().select("batch_id").distinct().count() == 1  # merged batches are removed
    # After a restart the last batch may be written again.
    second = table()
    second.write(batch((1, -3, 3), (None, 3, 3), (13, 0, 0)), 3)
    assert content(second.merged()) == want
    second.write(batch((1, 0, 9)), 4)
    assert content(table().merged()) == [(1, -3, 9), *want[1:]]
    assert content(before) == want


def _part(logs, i, parts=4):
    return {s: df.where(F.pmod("id", F.lit(parts)) == i) for s, df in logs.items()}


def test_incremental_any_order_and_reapply(spark, odd):
    logs = {s: read_table(spark, odd, s) for s in COHORT_SOURCES}
    audience = clean_users(read_table(spark, odd, "users"))
    store = CohortStore(spark, tempfile.mkdtemp(prefix="run-incr-"))
    for i in (3, 1, 0, 2):
        assert store.apply(f"b{i}", _part(logs, i))
    assert not store.apply("b1", _part(logs, 1))
    expected = retention_jobs.user_cohorts(spark, odd)
    assert normalise(store.current(audience).collect()) == normalise(expected.collect())
    assert store.bounds().count() == store.bounds().select("user_id").distinct().count()


def test_catch_up_takes_lower_ids_and_accounts_that_arrive_last(spark, odd):
    logs = {s: read_table(spark, odd, s) for s in COHORT_SOURCES}
    audience = clean_users(read_table(spark, odd, "users"))
    store, root = CohortStore(spark, tempfile.mkdtemp(prefix="run-catchup-")), tempfile.mkdtemp(prefix="run-catchup-logs-")

    def deliver(upper: bool) -> None:
        for s, df in logs.items():
            part = df.where((F.col("id") > df.agg(F.avg("id")).first()[0]) == upper)
            part.coalesce(1).write.mode("append").parquet(f"{root}/{s}.parquet")

    deliver(upper=True)
    before = catch_up(store, root, audience.where("user_id % 2 = 0"))
    seen = before.count()
    deliver(upper=False)
    assert store.new_files(root).count() == len(logs)  # those delivered first are not read again
    found = catch_up(store, root, audience)
    expected = retention_jobs.user_cohorts(spark, odd)
    assert normalise(found.collect()) == normalise(expected.collect())
    assert before.count() == seen < found.count()
    assert store.new_files(root).isEmpty()
    assert normalise(catch_up(store, root, audience).collect()) == normalise(expected.collect())
