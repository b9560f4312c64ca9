"""Tasks of the reports that need every log row: more rows give more tasks, not larger ones."""

from __future__ import annotations

import re
import tempfile

import pytest

from retainer.functions import partitions
from retainer.plans import hygiene_jobs, report_jobs
from retainer.sources.schemas import LOGS
from retainer.sources.tables import Tables
from tests.fixtures import build


@pytest.mark.parametrize("job", [hygiene_jobs.late_arrival_report, report_jobs.user_sessions, report_jobs.hourly_activity_profile])
def test_tasks_grow_with_the_logs(spark, monkeypatch, capsys, job):
    root = build(spark, tempfile.mkdtemp(prefix="run-partitions-"))
    want = sorted(job(spark, root).collect())
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1)
    rows = sum(log.count() for log in Tables(spark, root).logs(LOGS).values())
    found = job(spark, root)
    found.explain()
    dealt = re.findall(r"hashpartitioning\([^()]*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert dealt and all(int(n) == rows > 30 for n in dealt)
    assert sorted(found.collect()) == want
