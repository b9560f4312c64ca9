"""Corporate against ordinary problems, on hand-worked made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retainer.operators import first_day, problems

CATALOGUE = [(1, 7), (1, 7), (2, None), (3, None)]  # problem 1 belongs to a company and is listed twice


def _catalogue(spark):
    return spark.createDataFrame(CATALOGUE, "id long, company_id long")


def test_pass_rate_by_kind(spark):
    submissions = spark.createDataFrame(
        [
            (1, 100, 1, 1), (2, 100, 1, 0), (2, 100, 1, 0), (3, 101, 1, 1),  # corporate; one row delivered twice
            (4, 100, 2, 0), (5, 100, 3, None), (6, 101, 2, 0),  # ordinary; a submission without an outcome
            (7, 101, 99, 1),  # not in the catalogue
            (8, 50, 1, 0),  # not in the audience
        ],
        "id long, user_id long, problem_id long, is_false int",
    )
    audience = spark.createDataFrame([(100,), (101,), (102,)], "user_id long")
    rows = problems.pass_rate_by_kind(submissions, audience, _catalogue(spark)).collect()
    assert {r["kind"]: tuple(r)[1:] for r in rows} == {
        "corporate": (1, 2, 3, 1, Decimal("33.33"), 2, 1, Decimal("50.00")),
        "ordinary": (2, 2, 3, 2, Decimal("66.67"), 3, 2, Decimal("66.67")),
        "unknown": (1, 1, 1, 0, Decimal("0.00"), 1, 0, Decimal("0.00")),
    }


def test_first_day_content_mix(spark):
    start = dt.datetime(2022, 1, 1)
    users = [(1, 40), (2, 0), (3, 30), (4, 10), (5, 2), (6, 29)]
    cohorts = spark.createDataFrame([(u, "2022-01", start, d) for u, d in users], "user_id long, cohort string, first_activity timestamp_ntz, max_day long")
    tried = [(1, 1), (2, 1), (2, 99), (3, 1), (3, 2), (4, 2), (4, 3), (5, 99)]  # user 6 tried nothing
    items = spark.createDataFrame([(u, "2022-01", 0, p) for u, p in tried], "user_id long, cohort string, max_day long, item_id long")
    rows = first_day.content_mix(items, cohorts, problems.problem_kinds(_catalogue(spark))).collect()
    assert {r["content"]: (r["cnt_users"], *map(str, tuple(r)[3:])) for r in rows} == {
        "corporate": (2, "33.33", "20.00", "50.00"),
        "both": (1, "16.67", "30.00", "100.00"),
        "ordinary": (1, "16.67", "10.00", "0.00"),
        "none": (2, "33.33", "15.50", "0.00"),
    }


def test_run_times_need_the_full_clock_form(spark):
    texts = ["00:00:01.500", "5:00:00.000", "00:00:01", " 0.25 s ", None, "100:00:00.000"]
    rows = problems.parse_time_spent(spark.createDataFrame(list(enumerate(texts)), "id long, time_spent string")).collect()
    assert {r["id"]: (r["time_spent_ms"], r["status"]) for r in rows} == {
        0: (1500, "ok"), 1: (None, "unreadable"), 2: (None, "unreadable"), 3: (250, "ok"), 4: (None, "missing"), 5: (None, "unreadable"),
    }
