"""The hand-made fixture against results worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from retainer.operators import activity
from retainer.plans import retention_jobs as J
from retainer.sources.tables import Tables
from tests import fixtures


@pytest.fixture(scope="module")
def site(spark):
    return fixtures.build(spark, tempfile.mkdtemp(prefix="run-edge-"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_source_coverage(spark, site):
    got = rows(J.source_coverage(spark, site))
    d = dt.date
    assert [r[1] for r in got] == sorted(r[1] for r in got)
    assert set(got) == {
        ("userentry", d(2021, 11, 1), d(2022, 4, 1)),
        ("coderun", d(2022, 1, 1), d(2022, 1, 31)),
        ("codesubmit", d(2022, 1, 1), d(2022, 2, 1)),
        ("testresult", d(2022, 1, 31), d(2022, 1, 31)),
        ("coin_transaction", d(2022, 2, 10), d(2022, 3, 12)),
    }


def test_audience_and_totals(spark, site):
    assert rows(J.audience_summary(spark, site)) == [(9, D("22.22"), D("77.78"))]
    assert rows(J.cohort_user_total(spark, site)) == [(7,)]


def test_lifetime_stats(spark, site):
    assert rows(J.cohort_lifetime_stats(spark, site)) == [
        ("2022-01", 4, D("8.50"), D("19.25"), 60, 89),
        ("2022-02", 3, D("7.00"), D("12.67"), 30, 58),
    ]


def test_rolling_retention(spark, site):
    def pct(*v):
        return tuple(D(x) for x in v)

    assert rows(J.cohort_rolling_retention(spark, site)) == [
        ("2022-01", 4) + pct("100.00", "75.00", "75.00", "50.00", "50.00", "25.00", "25.00"),
        ("2022-02", 3) + pct("100.00", "100.00", "66.67", "66.67", "33.33", "33.33", "0.00"),
    ]


def test_segments(spark, site):
    assert set(rows(J.activity_segments(spark, site))) == {
        (95, "2022-01", 60, "tests and problems"),
        (96, "2022-01", 0, "only problems"),
        (97, "2022-02", 1, "only tests"),
        (101, "2022-02", 30, "no activity"),
        (102, "2022-01", 14, "only problems"),
        (103, "2022-01", 3, "only problems"),
        (104, "2022-02", 7, "no activity"),
    }
    seg = {r[0]: r[1:] for r in rows(J.segment_rolling_retention(spark, site))}
    assert seg["no activity"][0] == 2 and seg["no activity"][-1] == D("0.00")
    assert seg["only problems"][:3] == (3, D("100.00"), D("66.67"))
    assert rows(J.segment_mix(spark, site)) == [
        ("2022-01", "tests and problems", D("25.00"), D("60.00")),
        ("2022-01", "only problems", D("75.00"), D("5.67")),
        ("2022-02", "no activity", D("66.67"), D("18.50")),
        ("2022-02", "only tests", D("33.33"), D("1.00")),
    ]


def test_first_day(spark, site):
    assert J.first_day_problems(spark, site).count() == 13
    assert rows(J.top_first_day_problems(spark, site)) == [
        ("2022-01", "p1", "Python", 1, 4, D("100.00"), D("19.25"), 1),
        ("2022-01", "p1", "SQL", 1, 4, D("100.00"), D("19.25"), 1),
        ("2022-01", "p2", "Python", 1, 3, D("75.00"), D("24.67"), 2),
        ("2022-01", "p3", "SQL", 1, 3, D("75.00"), D("25.67"), 2),
        ("2022-01", "p4", None, 1, 2, D("50.00"), D("37.00"), 3),
    ]


def test_session_time_zone_changes_nothing(spark, site):
    before = set(rows(J.user_cohorts(spark, site)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", z)
            t = Tables(spark, site)
            fresh = activity.user_cohorts(t.logs(activity.COHORT_SOURCES), activity.clean_users(t["users"]))
            assert set(rows(fresh)) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_logs(spark):
    site = fixtures.build(spark, tempfile.mkdtemp(prefix="run-edge-empty-"), empty=("testresult", "userentry"))
    cov = rows(J.source_coverage(spark, site))
    assert len(cov) == 5 and cov[-1][1:] == (None, None)
    assert all(r[-1] is None for r in rows(J.cohort_lifetime_stats(spark, site)))


def test_empty_audience(spark):
    site = fixtures.build(spark, tempfile.mkdtemp(prefix="run-edge-noaud-"), empty=("users",))
    assert rows(J.audience_summary(spark, site)) == [(0, None, None)]
    assert rows(J.cohort_rolling_retention(spark, site)) == []


def test_segment_transitions(spark, site):
    from retainer.plans import report_jobs

    # 95 runs problems in January and starts a test in February; 97's test
    # start falls in the month before its cohort month and is not counted.
    assert rows(report_jobs.segment_transitions(spark, site)) == [
        ("2022-01", "only problems", "no activity", 2, D("50.00")),
        ("2022-01", "only problems", "only problems", 1, D("25.00")),
        ("2022-01", "only problems", "only tests", 1, D("25.00")),
        ("2022-02", "no activity", "no activity", 3, D("100.00")),
    ]


def test_reactivation_after_gap(spark, site):
    from retainer.plans import report_jobs

    # 95 returns after 58 days (test starts do not count as activity), 101
    # after exactly 30 days; 102's 14-day gap is no return.
    assert rows(report_jobs.reactivation_after_gap(spark, site)) == [("2022-03", 2, 2, D("44.00"), D("0.50"))]


def test_first_submission_outcome_retention(spark, site):
    from retainer.plans import report_jobs

    assert rows(report_jobs.first_submission_outcome_retention(spark, site)) == [
        ("no submission", 4, D("100.00"), D("100.00"), D("75.00"), D("75.00"), D("50.00"), D("25.00"), D("0.00")),
        ("passed", 3, D("100.00"), D("66.67"), D("66.67"), D("33.33"), D("33.33"), D("33.33"), D("33.33")),
    ]


def test_monthly_stickiness(spark, site):
    from retainer.plans import report_jobs

    # staff account 94 and company account 98 are outside the audience; the
    # test logs count as activity here.
    assert rows(report_jobs.monthly_stickiness(spark, site)) == [
        ("2022-01", 6, 9, D("0.29"), D("4.84")),
        ("2022-02", 5, 7, D("0.25"), D("5.00")),
        ("2022-03", 2, 2, D("0.06"), D("3.23")),
    ]
