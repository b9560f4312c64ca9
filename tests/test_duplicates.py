"""Delivering every log row twice changes no report that counts distinct things."""

from __future__ import annotations

import os
import tempfile

import pytest

from retainer.plans import report_jobs, retention_jobs
from retainer.sources.schemas import LOGS, RAW_TABLES
from retainer.sources.tables import read_table
from tests.support import normalise

JOBS = [
    retention_jobs.user_cohorts,
    retention_jobs.cohort_rolling_retention,
    retention_jobs.cohort_lifetime_stats,
    retention_jobs.segment_mix,
    retention_jobs.top_first_day_problems,
    retention_jobs.day_n_return_retention,
    report_jobs.user_sessions,
    report_jobs.problem_pass_rate,
    report_jobs.first_pass_latency,
    report_jobs.coin_balance,
    report_jobs.user_activity_profile,
    report_jobs.hourly_activity_profile,
    report_jobs.problem_co_attempts,
]


@pytest.fixture(scope="module")
def doubled(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-doubled-")
    for name in RAW_TABLES:
        df = read_table(spark, sf0001, name)
        if name in LOGS:
            df = df.unionByName(df).repartition(3)
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_copies_change_nothing(spark, sf0001, doubled, job):
    assert normalise(job(spark, doubled).collect()) == normalise(job(spark, sf0001).collect())
