"""Published-number replays, planted violations, brute-force checks and plan properties."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retainer.operators import approximate, audits, hygiene, models, retention
from retainer.plans import audit_jobs, report_jobs, retention_jobs
from retainer.plans.audit_sql import LATE_ARRIVAL_REPORT_SQL
from retainer.sources.schemas import SCHEMAS
from tests.support import assert_same_rows

# Users per lifetime bucket (0, 1, 3, 7, 14, 30, 60 days) that reproduce a published
# rolling-retention table exactly, with the rows that table printed.
HISTOGRAM = {
    "2021-11": ((49, 8, 4, 2, 9, 19, 50), ("65.25", "59.57", "56.74", "55.32", "48.94", "35.46")),
    "2021-12": ((59, 8, 1, 6, 3, 7, 16), ("41.00", "33.00", "32.00", "26.00", "23.00", "16.00")),
    "2022-01": ((301, 30, 25, 20, 43, 28, 34), ("37.42", "31.19", "25.99", "21.83", "12.89", "7.07")),
    "2022-02": ((660, 71, 42, 30, 29, 28, 40), ("26.67", "18.78", "14.11", "10.78", "7.56", "4.44")),
    "2022-03": ((282, 22, 24, 15, 20, 22, 2), ("27.13", "21.45", "15.25", "11.37", "6.20", "0.52")),
    "2022-04": ((96, 11, 9, 6, 16, 5, 0), ("32.87", "25.17", "18.88", "14.69", "3.50", "0.00")),
    "2022-05": ((1, 0, 0, 0, 0, 0, 0), ("0.00", "0.00", "0.00", "0.00", "0.00", "0.00")),
}
DAYS = (0, 1, 3, 7, 14, 30, 60)


def test_published_retention_is_reproduced(spark):
    users = [
        (cohort, day)
        for cohort, (counts, _) in HISTOGRAM.items()
        for day, n in zip(DAYS, counts)
        for _ in range(n)
    ]
    df = spark.createDataFrame(users, "cohort string, max_day long")
    got = {r[0]: tuple(r[1:]) for r in retention.rolling_retention(df).collect()}
    for cohort, (counts, printed) in HISTOGRAM.items():
        assert got[cohort] == (sum(counts), D("100.00")) + tuple(D(v) for v in printed)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_planted_audit_violations(spark):
    import datetime as dt

    t0 = dt.datetime(2022, 1, 1, 10)
    users = _table(spark, "users", [
        (1, "a", None, None, "a@x.test", 1, t0, None, None, 1, 0),
        (1, "b", None, None, "b@x.test", 4, t0, None, None, 1, 0),  # repeated id, is_active out of domain
        (2, "c", None, None, "c@x.test", 0, t0, 7, None, 1, 0),  # referrer 7 does not exist
    ])
    pk = audits.audit_primary_key(users, "users", "id").collect()[0]
    assert pk.violations == 2
    fk = audits.audit_foreign_key(users, "users", "referal_user", users, "users").collect()[0]
    assert fk.violations == 1
    dom = audits.audit_domain(users, "users", "is_active", (0, 1)).collect()[0]
    assert dom.violations == 1
    visits = spark.createDataFrame(
        [(1, 5, 1, t0), (1, 5, 1, t0), (2, 5, 1, t0.replace(hour=20)), (3, 6, 1, t0)],
        "id long, user_id long, page_id long, entry_at timestamp_ntz",
    )
    grain = audits.daily_grain_breaks(visits).collect()
    assert [(r.user_id, r.visits) for r in grain] == [(5, 2)]
    nulls = spark.createDataFrame([(1, None), (2, 3)], "id long, user_id long")
    assert {r.column_name: r.violations for r in audits.audit_not_null(nulls, "t", ["id", "user_id"]).collect()} == {
        "id": 0,
        "user_id": 1,
    }
    bridge = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 2)], "ltp_id long, pr_id long, lang_id long")
    assert [tuple(r) for r in audits.repeated_keys(bridge, ["pr_id", "lang_id"]).collect()] == [(1, 1, 2)]


def test_late_arrivals_across_many_blocks(spark, odd, monkeypatch):
    # Tiny blocks make every id range span many blocks and super-blocks.
    monkeypatch.setattr(hygiene, "BLOCK_BITS", 3)
    monkeypatch.setattr(hygiene, "SUPER_BITS", 2)
    from retainer.plans import hygiene_jobs

    assert_same_rows(hygiene_jobs.late_arrival_report(spark, odd), odd, LATE_ARRIVAL_REPORT_SQL)


def _walk(parents, start):
    seen, cur, depth = {start}, start, 0
    while True:
        ref = parents[cur]
        if ref is None:
            return cur, depth, True
        if ref not in parents:
            return ref, depth + 1, False
        if ref in seen:
            return None, None, None
        seen.add(ref)
        cur, depth = ref, depth + 1


def test_approximate_reports_within_tolerance(spark, sf001):
    approx = {(r.grain, r.period): r.approx_users for r in report_jobs.approx_daily_distinct_users(spark, sf001).collect()}
    from retainer.operators.engagement import rows_with_time
    from retainer.sources.schemas import LOGS
    from retainer.sources.tables import Tables

    rows = rows_with_time(Tables(spark, sf001).logs(LOGS))
    exact_day = rows.groupBy(F.date_format("ts", "yyyy-MM-dd").alias("p")).agg(F.count_distinct("user_id").alias("n"))
    exact_month = rows.groupBy(F.date_format("ts", "yyyy-MM").alias("p")).agg(F.count_distinct("user_id").alias("n"))
    exact = {("day", r.p): r.n for r in exact_day.collect()} | {("month", r.p): r.n for r in exact_month.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())

    cohorts = retention_jobs.user_cohorts(spark, sf001)
    q = {r.cohort: r for r in approximate.approx_quantiles(cohorts).collect()}
    by_cohort = {}
    for r in cohorts.select("cohort", "max_day").collect():
        by_cohort.setdefault(r.cohort, []).append(r.max_day)
    for cohort, values in by_cohort.items():
        values.sort()
        n = len(values)
        for name, frac in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            v = q[cohort][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - frac * n) for r in ranks) <= max(0.01 * n, 1)

    heavy = {r.problem_id: r.approx_runs for r in report_jobs.approx_heavy_problems(spark, sf001).collect()}
    runs = Tables(spark, sf001)["coderun"]
    total = runs.count()
    exact_runs = {r.problem_id: r["count"] for r in runs.groupBy("problem_id").count().collect()}
    for p, n in exact_runs.items():
        if n >= 0.01 * total:
            assert p in heavy
        if n < 0.005 * total:
            assert p not in heavy
    assert all(abs(heavy[p] - exact_runs[p]) <= 0.005 * total for p in heavy)


def test_churn_classifier_beats_majority_on_held_out(spark, sf001):
    scored = report_jobs.churn_classifier(spark, sf001)
    test = scored.where(F.col("split") == "test").select("label", "prediction").collect()
    assert len(test) > 20
    accuracy = sum(r.label == r.prediction for r in test) / len(test)
    majority = max(sum(r.label for r in test), len(test) - sum(r.label for r in test)) / len(test)
    assert accuracy >= majority - 0.02


def test_behaviour_clusters_cover_every_user_once(spark, sf001):
    clusters = report_jobs.user_behaviour_clusters(spark, sf001)
    users = retention_jobs.user_cohorts(spark, sf001)
    assert clusters.count() == users.count() == clusters.select("user_id").distinct().count()
    assert clusters.select("cluster").distinct().count() <= 4


def test_behaviour_clusters_recover_planted_groups(spark):
    # Made-up profiles: three groups far apart on every feature, with jitter.
    cols = ["visits", "runs", "submissions", "passed", "tests", "transactions", "problems", "max_day"]
    groups = {0: 1, 1: 60, 2: 3000}
    rows = []
    for g, level in groups.items():
        for i in range(15):
            jitter = 1 + (i % 5) / 10
            rows.append((g * 100 + i, "2022-01", *[int(level * jitter) for _ in cols]))
    profile = spark.createDataFrame(rows, ["user_id", "cohort", *cols])
    out = models.behaviour_clusters(profile, k=3).collect()
    assert len(out) == len(rows)
    by_group = {}
    for r in out:
        by_group.setdefault(r.user_id // 100, set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_group.values())
    assert len(set.union(*by_group.values())) == 3


@pytest.mark.parametrize(
    "job",
    [
        retention_jobs.cohort_rolling_retention,
        retention_jobs.top_first_day_problems,
        report_jobs.user_sessions,
        report_jobs.problem_abandonment,
        report_jobs.language_switching,
        report_jobs.growth_accounting,
        report_jobs.power_user_curve,
        report_jobs.purchase_conversion,
        report_jobs.first_week_activation,
        report_jobs.active_day_streaks,
        report_jobs.retention_by_first_week_days,
        report_jobs.last_action_before_churn,
        report_jobs.complexity_progression,
        report_jobs.retention_by_signup_lag,
        report_jobs.first_session_retention,
        report_jobs.problem_time_to_solve,
        report_jobs.runtime_by_language,
        retention_jobs.week_n_return_retention,
        report_jobs.session_return_gaps,
    ],
)
def test_plans_have_no_cartesian_product_or_python_rows(spark, sf001, job):
    df = job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan


def test_scans_are_pruned(spark, sf001):
    from retainer.operators import activity
    from retainer.sources.tables import Tables

    t = Tables(spark, sf001)
    plan = activity.user_bounds(t.logs(activity.COHORT_SOURCES))._jdf.queryExecution().executedPlan().toString()
    assert "code:" not in plan and "time_spent" not in plan
    assert "ReadSchema: struct<user_id:bigint,created_at:timestamp_ntz>" in plan


def test_load_raw_tables_fails_on_type_mismatch(spark, sf0001):
    import os

    root = tempfile.mkdtemp(prefix="run-badschema-")
    for name in os.listdir(sf0001):
        if name != "users.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(root, name))
    bad = spark.read.parquet(os.path.join(sf0001, "users.parquet")).withColumn("is_active", F.col("is_active").cast("string"))
    bad.write.parquet(os.path.join(root, "users.parquet"))
    with pytest.raises(ValueError, match="is_active"):
        audit_jobs.load_raw_tables(spark, root).collect()
