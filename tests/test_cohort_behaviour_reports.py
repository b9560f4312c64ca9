"""Per-user classes and cohort summaries of the added reports on small hand-built frames.

All ids and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainer.operators import accounts, engagement, problems, retention, sessions

COHORT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("first_activity", T.TimestampNTZType()),
        T.StructField("max_day", T.LongType()),
    ]
)
CODE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("language_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

START = dt.datetime(2022, 1, 1, 12, 0, 0)
WEEK = dt.timedelta(days=7)
TICK = dt.timedelta(microseconds=1)

COHORTS = [
    (1, "2022-01", START, 40),
    (2, "2022-01", START, 3),
    (3, "2022-01", START, 30),
    (4, "2022-01", START, 20),
    (5, "2022-01", START, 10),
    (6, "2022-01", START, 9),
]
CODE = [
    # 1: Python early, Python and Go later -> switched
    (1, 10, START),
    (1, 10, START + WEEK + TICK),
    (1, 11, START + WEEK * 2),
    # 2: two languages, both early; a row without a language late -> first week only
    (2, 10, START + dt.timedelta(hours=1)),
    (2, 12, START + WEEK - TICK),
    (2, None, START + WEEK * 3),
    # 3: first use exactly at the cut-off is later, not early -> started after first week
    (3, 11, START + WEEK),
    # 4: same language early and later, repeated rows -> kept languages
    (4, 12, START + dt.timedelta(days=2)),
    (4, 12, START + dt.timedelta(days=2)),
    (4, 12, START + dt.timedelta(days=9)),
    # 5: no code at all; 6: only rows without a language -> no code
    (6, None, START),
    # 7: not a cohort user, ignored
    (7, 10, START),
]


def _brute_force_classes():
    first = {u: f for u, _, f, _ in COHORTS}
    early, late = defaultdict(set), defaultdict(set)
    for u, lang, at in CODE:
        if u not in first or lang is None:
            continue
        (early if at < first[u] + WEEK else late)[u].add(lang)
    out = {}
    for u in first:
        used = early[u] | late[u]
        if not used:
            cls = "no code"
        elif not late[u]:
            cls = "first week only"
        elif not early[u]:
            cls = "started after first week"
        elif late[u] - early[u]:
            cls = "switched language"
        else:
            cls = "kept languages"
        out[u] = (len(used), cls)
    return out


def test_language_classes_match_brute_force(spark):
    cohorts = spark.createDataFrame(COHORTS, COHORT_SCHEMA)
    code = spark.createDataFrame(CODE, CODE_SCHEMA)
    got = {r.user_id: (r.languages, r.language_class) for r in retention.language_classes(cohorts, code).collect()}
    assert got == _brute_force_classes()
    assert got[3] == (1, "started after first week")
    assert got[6] == (0, "no code")


def test_language_retention_summary(spark):
    cohorts = spark.createDataFrame(COHORTS, COHORT_SCHEMA)
    code = spark.createDataFrame(CODE, CODE_SCHEMA)
    rows = {r.language_class: r for r in retention.language_retention(retention.language_classes(cohorts, code)).collect()}
    assert rows["no code"].cnt_users == 2
    assert str(rows["no code"].mean_languages) == "0.00"
    assert str(rows["switched language"].mean_languages) == "2.00"
    assert str(rows["no code"].d7_r_retention) == "100.00"
    assert str(rows["no code"].d14_r_retention) == "0.00"
    assert sum(r.cnt_users for r in rows.values()) == len(COHORTS)


RUN_SCHEMA = T.StructType([T.StructField("problem_id", T.LongType()), T.StructField("user_id", T.LongType())])
SUBMIT_SCHEMA = T.StructType(
    [
        T.StructField("problem_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("is_false", T.ShortType()),
    ]
)

RUNS = [(1, 100), (1, 100), (1, 101), (1, 102), (1, 103), (2, 100), (3, 104), (1, 5)]
SUBMITS = [
    (1, 100, 1),
    (1, 100, 0),
    (1, 101, 1),
    (1, 101, None),
    (2, 105, 0),
    (3, 104, 1),
    (1, 5, 0),
]
AUDIENCE = [100, 101, 102, 103, 104, 105]


def _brute_force_abandonment():
    ran, sub, passed = defaultdict(set), defaultdict(set), defaultdict(set)
    for p, u in RUNS:
        if u in AUDIENCE:
            ran[p].add(u)
    for p, u, f in SUBMITS:
        if u in AUDIENCE:
            sub[p].add(u)
            if f == 0:
                passed[p].add(u)
    return {
        p: (len(ran[p]), len(ran[p] - sub[p]), len(sub[p]), len(sub[p] - passed[p]))
        for p in set(ran) | set(sub)
    }


def test_problem_abandonment_matches_brute_force(spark):
    runs = spark.createDataFrame(RUNS, RUN_SCHEMA)
    submits = spark.createDataFrame(SUBMITS, SUBMIT_SCHEMA)
    audience = spark.createDataFrame([(u,) for u in AUDIENCE], "user_id long")
    catalogue = spark.createDataFrame([(1, "Intro"), (2, "Second")], "id long, name string")
    out = problems.problem_abandonment(runs, submits, audience, catalogue).collect()
    got = {r.problem_id: (r.runners, r.ran_not_submitted, r.submitters, r.submitted_not_passed) for r in out}
    assert got == _brute_force_abandonment()
    by_id = {r.problem_id: r for r in out}
    assert str(by_id[1].share_ran_not_submitted) == "50.00"
    assert str(by_id[1].share_submitted_not_passed) == "50.00"
    assert by_id[2].share_submitted_not_passed is not None and by_id[3].name is None
    assert by_id[2].runners == 1 and by_id[2].submitters == 1


# (log, id, user, time): user 1 is active Jan, Feb, then again in May after a gap;
# nobody is active in April; user 9 is outside the audience; one row has no time.
GROWTH_ROWS = [
    ("userentry", 1, 1, "2022-01-05 10:00:00"),
    ("userentry", 1, 1, "2022-01-05 10:00:00"),
    ("coderun", 2, 1, "2022-02-28 23:59:59.999999"),
    ("userentry", 3, 2, "2022-02-01 00:00:00"),
    ("coderun", 4, 2, "2022-03-10 00:00:00"),
    ("userentry", 5, 3, "2022-03-31 12:00:00"),
    ("coderun", 6, 1, "2022-05-01 00:00:00"),
    ("coderun", 7, 9, "2022-04-15 00:00:00"),
    ("coderun", 8, 3, None),
]
GROWTH_AUDIENCE = [1, 2, 3]


def _brute_force_growth():
    active = defaultdict(set)
    for _, _, u, at in GROWTH_ROWS:
        if at is not None and u in GROWTH_AUDIENCE:
            d = dt.datetime.fromisoformat(at)
            active[d.year * 12 + d.month - 1].add(u)
    out = {}
    for m in range(min(active), max(active) + 1):
        now, before = active[m], active[m - 1]
        earlier = set().union(*(active[k] for k in active if k < m))
        out[f"{m // 12:04d}-{m % 12 + 1:02d}"] = (
            len(now),
            len(now - earlier),
            len(now & before),
            len((now & earlier) - before),
            len(before - now),
        )
    return out


def test_growth_accounting_matches_brute_force(spark):
    schema = "id long, user_id long, ts timestamp_ntz"
    logs = {}
    for log, column in (("userentry", "entry_at"), ("coderun", "created_at")):
        rows = [
            (i, u, dt.datetime.fromisoformat(at) if at else None) for lg, i, u, at in GROWTH_ROWS if lg == log
        ]
        logs[log] = spark.createDataFrame(rows, schema).withColumnRenamed("ts", column)
    audience = spark.createDataFrame([(u,) for u in GROWTH_AUDIENCE], "user_id long")
    out = engagement.growth_accounting(logs, audience).collect()
    got = {
        r.month: (r.active_users, r.new_users, r.retained_users, r.resurrected_users, r.churned_users) for r in out
    }
    assert got == _brute_force_growth()
    assert got["2022-04"] == (0, 0, 0, 0, 2) and got["2022-05"] == (1, 0, 0, 1, 0)
    ratios = {r.month: r.quick_ratio for r in out}
    assert ratios["2022-01"] is None and ratios["2022-05"] is None and str(ratios["2022-03"]) == "1.00"


def test_purchase_conversion_by_cohort(spark):
    cohorts = spark.createDataFrame(
        [
            (1, "2022-01", START, 40),
            (2, "2022-01", START, 3),
            (3, "2022-01", START, 30),
            (4, "2022-02", START + WEEK * 5, 0),
        ],
        COHORT_SCHEMA,
    )
    day = dt.timedelta(days=1)
    tx = spark.createDataFrame(
        [
            # user 1: one purchase delivered twice, one with no value, a credit of another kind
            (10, 1, 30, 100, START + day - TICK),
            (10, 1, 30, 100, START + day - TICK),
            (11, 1, 30, None, START + day * 9),
            (12, 1, 2, 50, START),
            # user 2: first purchase exactly one day after first activity
            (13, 2, 30, 20, START + day),
            # user 5 has no cohort row
            (14, 5, 30, 999, START),
        ],
        "id long, user_id long, type_id smallint, value smallint, created_at timestamp_ntz",
    )
    rows = {r.cohort: r for r in accounts.purchase_conversion(cohorts, tx).collect()}
    jan, feb = rows["2022-01"], rows["2022-02"]
    assert (jan.cnt_users, jan.buyers, jan.purchases, jan.coins_bought) == (3, 2, 3, 120)
    assert str(jan.share_buyers) == "66.67"
    # first purchases at 0 and 1 complete days
    assert str(jan.median_days_to_first_purchase) == "0.50"
    assert (feb.cnt_users, feb.buyers, feb.purchases, feb.coins_bought) == (1, 0, 0, 0)
    assert str(feb.share_buyers) == "0.00" and feb.median_days_to_first_purchase is None


def test_first_week_activation(spark):
    cohorts = spark.createDataFrame(
        [(1, "2022-01", START, 40), (2, "2022-01", START, 3), (3, "2022-01", START, 30), (4, "2022-01", START, 9)],
        COHORT_SCHEMA,
    )
    run_schema = "user_id long, created_at timestamp_ntz"
    # user 1: runs just inside the week, passes; user 2: runs exactly at the cut-off (outside),
    # fails once and has a submission of unknown outcome; user 3: started a test before first activity
    runs = spark.createDataFrame([(1, START + WEEK - TICK), (2, START + WEEK), (9, START)], run_schema)
    submits = spark.createDataFrame(
        [(1, 0, START + dt.timedelta(days=1)), (2, 1, START), (2, None, START + dt.timedelta(days=2))],
        "user_id long, is_false smallint, created_at timestamp_ntz",
    )
    tests = spark.createDataFrame([(3, START - dt.timedelta(days=3)), (4, START + WEEK * 2)], run_schema)
    (row,) = retention.first_week_activation(cohorts, runs, submits, tests).collect()
    assert (row.cnt_users, row.ran_code, row.submitted, row.passed, row.took_test) == (4, 1, 2, 1, 1)
    assert str(row.share_submitted) == "50.00" and str(row.share_passed) == "25.00"


def test_active_day_streaks(spark):
    cohorts = spark.createDataFrame(
        [(1, "2022-01", START, 40), (2, "2022-01", START, 3), (3, "2022-02", START, 0)], COHORT_SCHEMA
    )

    def at(day: str, time: str = "12:00:00") -> dt.datetime:
        return dt.datetime.fromisoformat(f"{day} {time}")

    rows = spark.createDataFrame(
        [
            # user 1: Jan 30, 31, Feb 1 (three dates across a month end, several rows a day), gap, Feb 3
            (1, at("2022-01-30", "23:59:59.999999")),
            (1, at("2022-01-31", "00:00:00")),
            (1, at("2022-01-31", "18:00:00")),
            (1, at("2022-02-01")),
            (1, at("2022-02-03")),
            # user 2: two separate single dates
            (2, at("2022-01-10")),
            (2, at("2022-01-12")),
            # user 3: only a row without a time; user 9 is not a cohort user
            (3, None),
            (9, at("2022-01-01")),
            (9, at("2022-01-02")),
        ],
        "user_id long, ts timestamp_ntz",
    )
    out = {r.cohort: r for r in retention.active_day_streaks(cohorts, rows).collect()}
    jan, feb = out["2022-01"], out["2022-02"]
    assert (jan.cnt_users, jan.users_streak_3, jan.users_streak_7) == (2, 1, 0)
    assert str(jan.mean_longest_streak) == "2.00" and str(jan.median_longest_streak) == "2.00"
    assert str(jan.share_streak_3) == "50.00"
    assert (feb.cnt_users, str(feb.mean_longest_streak), feb.users_streak_3) == (1, "0.00", 0)


def test_first_week_dates(spark):
    cohorts = spark.createDataFrame(
        [(1, "2022-01", START, 40), (2, "2022-01", START, 10), (3, "2022-01", START, 0)], COHORT_SCHEMA
    )
    day = dt.timedelta(days=1)
    rows = spark.createDataFrame(
        # user 1: a row on each of the eight dates the week touches (noon to noon);
        # user 2: three rows on the first date, one exactly at the cut-off (not counted);
        # user 3 has no rows here
        [(1, START + day * i) for i in range(7)]
        + [(1, START + WEEK - TICK), (1, START + WEEK + dt.timedelta(hours=13))]
        + [(2, START), (2, START + dt.timedelta(hours=1)), (2, START + dt.timedelta(hours=11)), (2, START + WEEK)],
        "user_id long, ts timestamp_ntz",
    )
    users = retention.first_week_dates(cohorts, retention.user_day_spans(rows))
    got = {r.user_id: r.first_week_dates for r in users.collect()}
    assert got == {1: 8, 2: 1, 3: 0}


def test_last_action_before_churn(spark):
    end = dt.datetime(2022, 3, 31, 12, 0, 0)
    day = dt.timedelta(days=1)
    schema = "user_id long, cohort string, first_activity timestamp_ntz, last_activity timestamp_ntz, max_day long"
    cohorts = spark.createDataFrame(
        [
            (1, "2022-01", START, end - day * 30, 58),
            (2, "2022-01", START, end - day * 30 + TICK, 59),
            (3, "2022-01", START, end - day * 40, 48),
            (4, "2022-01", START, end - day * 50, 38),
        ],
        schema,
    )
    rows = spark.createDataFrame(
        [
            # user 1 is quiet for exactly 30 days; its last two rows share a time
            (1, end - day * 30, "coderun"),
            (1, end - day * 30, "userentry"),
            (1, None, "codesubmit"),
            # user 2 is quiet one microsecond short of 30 days: not churned
            (2, end - day * 30 + TICK, "codesubmit"),
            (3, end - day * 40, "coderun"),
            (3, START, "userentry"),
            (4, end - day * 50, "userentry"),
        ],
        "user_id long, ts timestamp_ntz, source string",
    )
    end_col = F.lit(end).cast("timestamp_ntz")
    got = {r.last_source: r for r in retention.last_action_before_churn(cohorts, rows, end_col).collect()}
    assert {k: v.churned_users for k, v in got.items()} == {"userentry": 2, "coderun": 1}
    assert str(got["userentry"].share_churned) == "66.67" and str(got["coderun"].share_churned) == "33.33"
    assert str(got["userentry"].mean_lifetime_days) == "48.00"


def test_power_user_curve(spark):
    schema = "id long, user_id long, ts timestamp_ntz"

    def at(text: str) -> dt.datetime:
        return dt.datetime.fromisoformat(text)

    visits = spark.createDataFrame(
        [
            # user 1: two dates in January (one with two rows), one in February
            (1, 1, at("2022-01-03 08:00:00")),
            (2, 1, at("2022-01-03 22:00:00")),
            (3, 1, at("2022-01-31 23:59:59.999999")),
            (4, 1, at("2022-02-01 00:00:00")),
            # user 2: one January date; user 9 is outside the audience
            (5, 2, at("2022-01-10 00:00:00")),
            (6, 9, at("2022-01-11 00:00:00")),
        ],
        schema,
    ).withColumnRenamed("ts", "entry_at")
    runs = spark.createDataFrame([(7, 2, at("2022-01-10 05:00:00"))], schema).withColumnRenamed("ts", "created_at")
    audience = spark.createDataFrame([(1,), (2,)], "user_id long")
    out = engagement.power_user_curve({"userentry": visits, "coderun": runs}, audience).collect()
    got = {(r.month, r.active_days): (r.users, str(r.share_users)) for r in out}
    assert got == {("2022-01", 1): (1, "50.00"), ("2022-01", 2): (1, "50.00"), ("2022-02", 1): (1, "100.00")}


def test_complexity_progression(spark):
    cohorts = spark.createDataFrame(
        [(1, "2022-01", START, 9), (2, "2022-01", START, 9), (3, "2022-01", START, 9), (4, "2022-01", START, 9)],
        COHORT_SCHEMA,
    )
    catalogue = spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "id long, complexity int")
    subs = spark.createDataFrame(
        [
            # user 1: two passes at the same time, the lower id (level 2) is first; later a level 3 pass
            (101, 1, 30, 0, START),
            (100, 1, 20, 0, START),
            (102, 1, 10, 0, START + WEEK),
            (103, 1, 30, 0, START + WEEK),
            # user 2: a failed level 3 attempt, a pass on a problem not in the catalogue, a level 1 pass
            (104, 2, 30, 1, START),
            (105, 2, 99, 0, START),
            (106, 2, 10, 0, START + TICK),
            # user 3: level 2 only; user 4 never passes; user 7 is not a cohort user
            (107, 3, 20, 0, START),
            (108, 4, 10, 1, START),
            (109, 7, 10, 0, START),
        ],
        "id long, user_id long, problem_id long, is_false smallint, created_at timestamp_ntz",
    )
    out = problems.complexity_progression(cohorts, subs, catalogue).collect()
    got = {(r.first_complexity, r.top_complexity): (r.users, str(r.share_users)) for r in out}
    assert got == {(2, 3): (1, "50.00"), (2, 2): (1, "50.00"), (1, 1): (1, "100.00")}


def test_signup_lag_classes(spark):
    day = dt.timedelta(days=1)
    cohorts = spark.createDataFrame(
        [(u, "2022-01", START, 5) for u in (1, 2, 3, 4, 5, 6)], COHORT_SCHEMA
    )
    users = spark.createDataFrame(
        [
            (1, START - day + TICK),  # just under 24 hours before: same day
            (2, START - day),  # exactly one day: 1 to 6 days
            (3, START - day * 7),  # 7 to 29 days
            (4, START - day * 30),  # 30 days or more
            (5, START + TICK),  # joined after the first activity
            (6, None),
        ],
        "id long, date_joined timestamp_ntz",
    )
    got = {r.user_id: r.signup_lag for r in retention.signup_lag_classes(cohorts, users).collect()}
    assert got == {
        1: "same day",
        2: "1 to 6 days",
        3: "7 to 29 days",
        4: "30 days or more",
        5: "before sign-up",
        6: "unknown",
    }


def test_first_session_lengths(spark):
    minute = dt.timedelta(minutes=1)
    cohorts = spark.createDataFrame(
        [(u, "2022-01", START, 5) for u in (1, 2, 3, 4, 5)], COHORT_SCHEMA
    )
    user_sessions = spark.createDataFrame(
        [
            # user 1: the earlier session (just under 5 minutes) counts, not the later long one
            (1, START + WEEK, START + WEEK + minute * 90),
            (1, START, START + minute * 5 - TICK),
            (2, START, START + minute * 5),
            (3, START, START),
            (4, START, START + minute * 60),
            # user 5 has no session; user 8 is not a cohort user
            (8, START, START + minute * 40),
        ],
        "user_id long, session_start timestamp_ntz, session_end timestamp_ntz",
    )
    got = {r.user_id: r.first_session for r in sessions.first_session_lengths(cohorts, user_sessions).collect()}
    assert got == {1: "under 5 minutes", 2: "5 to 29 minutes", 3: "under 5 minutes", 4: "60 minutes or more"}


def test_runtime_by_language(spark):
    subs = spark.createDataFrame(
        [
            (1, 1, "0.100 s"),
            (1, 1, "0.100 s"),  # the same submission delivered twice
            (2, 1, " 00:00:00.300 "),
            (3, 1, "0.0005s"),  # rounds half up to 1 ms
            (4, 1, "fast"),
            (5, 1, None),
            (6, 2, "00:00:02.000"),
            (7, None, "1 s"),
        ],
        "id long, language_id long, time_spent string",
    )
    language = spark.createDataFrame([(1, "Python"), (2, "Go")], "id long, name string")
    got = {r.language_id: r for r in problems.runtime_by_language(subs, language).collect()}
    py = got[1]
    assert (py.language, py.submissions, py.timed) == ("Python", 5, 3)
    # times 1, 100 and 300 ms: median 100, 90th percentile 100 + 0.8 * 200
    assert str(py.median_ms) == "100.00" and str(py.p90_ms) == "260.00"
    assert (got[2].timed, str(got[2].median_ms)) == (1, "2000.00")
    assert got[None].language is None and str(got[None].median_ms) == "1000.00"


def test_week_n_return(spark):
    day = dt.timedelta(days=1)
    cohorts = spark.createDataFrame(
        [(1, "2022-01", START, 30), (2, "2022-01", START, 30), (3, "2022-01", START, 0)], COHORT_SCHEMA
    )
    rows = spark.createDataFrame(
        [
            (1, START),
            # user 1: one calendar date whose morning is day 6 (week 0) and evening day 7 (week 1)
            (1, START + day * 7 - dt.timedelta(hours=2)),
            (1, START + day * 7 + dt.timedelta(hours=2)),
            # user 2: only in week 2 (day 20) and week 8 (day 56)
            (2, START),
            (2, START + day * 20),
            (2, START + day * 56),
            (3, START),
        ],
        "user_id long, ts timestamp_ntz",
    )
    (row,) = retention.week_n_return(cohorts, retention.user_day_spans(rows)).collect()
    assert row.cnt_users == 3
    assert [str(row[f"w{n}_return"]) for n in range(1, 9)] == [
        "33.33", "33.33", "0.00", "0.00", "0.00", "0.00", "0.00", "33.33"
    ]


def test_problem_time_to_solve(spark):
    minute = dt.timedelta(minutes=1)
    latency = spark.createDataFrame(
        [
            # problem 1: runs 10 and 30 minutes (and a second short of 31) before passing
            (1, 1, START, START + minute * 10, 2),
            (2, 1, START, START + minute * 31 - TICK, 0),
            (3, 1, START, START + minute * 30, 1),
            # a first run after the pass and a pair never run are solvers but not timed
            (4, 1, START + minute, START, 0),
            (5, 1, None, START, 1),
            (6, 2, START, START, 0),
        ],
        "user_id long, problem_id long, first_run_at timestamp_ntz, first_pass_at timestamp_ntz, failed_before long",
    )
    catalogue = spark.createDataFrame([(1, "Intro")], "id long, name string")
    got = {r.problem_id: r for r in problems.problem_time_to_solve(latency, catalogue).collect()}
    one = got[1]
    assert (one.name, one.solvers, one.timed) == ("Intro", 5, 3)
    # minutes 10, 30, 30: median 30, 90th percentile 30
    assert str(one.median_minutes) == "30.00" and str(one.p90_minutes) == "30.00"
    assert str(one.mean_failed_before) == "0.80" and str(one.first_try_share) == "40.00"
    assert (got[2].name, str(got[2].median_minutes)) == (None, "0.00")


def test_session_return_gaps(spark):
    hour = dt.timedelta(hours=1)
    cohorts = spark.createDataFrame(
        [(1, "2022-01", START, 5), (2, "2022-01", START, 5), (3, "2022-01", START, 0)], COHORT_SCHEMA
    )
    user_sessions = spark.createDataFrame(
        [
            # user 1: gaps of 2 hours, just under 24 hours and just over 2 hours (listed out of order)
            (1, START + hour * 30, START + hour * 30),
            (1, START, START + hour),
            (1, START + hour * 3, START + hour * 4),
            (1, START + hour * 28 - TICK, START + hour * 28 - TICK),
            # user 2: one gap of exactly 24 hours; user 3 has one session; user 9 is not a cohort user
            (2, START, START),
            (2, START + hour * 24, START + hour * 25),
            (3, START, START),
            (9, START, START),
            (9, START + hour, START + hour),
        ],
        "user_id long, session_start timestamp_ntz, session_end timestamp_ntz",
    )
    (row,) = sessions.return_gaps(cohorts, user_sessions).collect()
    # gap hours 2, 23, 2 (from 28h - 1us to 30h) for user 1 and 24 for user 2
    assert (row.returning_users, row.gaps) == (2, 4)
    assert str(row.median_gap_hours) == "12.50" and str(row.share_within_day) == "75.00"
