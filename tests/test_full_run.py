"""The end-to-end run writes all eight reports, each equal to its own job."""

from __future__ import annotations

from retainer.plans import full_run, retention_jobs
from retainer.sources.workspace import output_path
from tests.support import normalise


def test_full_run_writes_every_report(spark, sf0001):
    summary = {r.report: (r.rows, r.path) for r in full_run.full_retention_run(spark, sf0001).collect()}
    assert set(summary) == set(full_run.REPORTS)
    earlier = retention_jobs.user_cohorts(spark, sf0001)
    users = earlier.count()
    for name, (rows, path) in summary.items():
        assert path == output_path(spark, "reports", name, sf0001)
        written = spark.read.parquet(path)
        assert written.count() == rows > 0
        assert normalise(written.collect()) == normalise(getattr(retention_jobs, name)(spark, sf0001).collect())
        assert output_path(spark, "reports", name, sf0001) != path and written.count() == rows
    full_run.full_retention_run(spark, sf0001)
    assert earlier.count() == users


def test_csv_copy_of_reports(spark, sf0001):
    spark.conf.set("spark.retainer.reportFormat", "csv")
    try:
        retention_jobs.audience_summary(spark, sf0001)
    finally:
        spark.conf.unset("spark.retainer.reportFormat")
    path = output_path(spark, "reports", "audience_summary", sf0001) + "_csv"
    text = spark.read.option("header", True).csv(path)
    assert text.columns == ["ctn_clean_users", "share_referal_users", "share_activated_users"]
    assert text.count() == 1
