"""Returns after a gap and first-submission outcomes on small hand-made frames (made-up rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import types as T

from retainer.operators import retention


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


COHORTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("first_activity", T.TimestampNTZType()),
        T.StructField("max_day", T.LongType()),
    ]
)
ROWS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("ts", T.TimestampNTZType())])


def _brute_force_returns(events, gap_days=30):
    """Returns found over each user's raw rows in time order."""
    by_user: dict[int, list] = {}
    for user, t in events:
        by_user.setdefault(user, []).append(t)
    out: dict[str, list] = {}
    for user, times in by_user.items():
        times.sort()
        for prev, cur in zip(times, times[1:]):
            gap = (cur - prev) // dt.timedelta(days=1)
            if gap >= gap_days:
                out.setdefault(cur.strftime("%Y-%m"), []).append((user, gap, (prev - times[0]) // dt.timedelta(days=1)))
    return out


def test_reactivations_match_brute_force(spark):
    events = [
        # one gap 1 microsecond short of 30 days: no return
        (1, ts("2022-01-01 00:00:00")),
        (1, ts("2022-01-30 23:59:59.999999")),
        # many rows on one day, copies included, then two returns
        *[(2, ts(f"2022-01-05 {h:02d}:00:00")) for h in range(24)],
        (2, ts("2022-01-05 23:00:00")),
        (2, ts("2022-02-04 23:00:00")),
        (2, ts("2022-02-04 23:30:00")),
        (2, ts("2022-04-10 00:00:00")),
        # returns in the same month as another user's
        (3, ts("2022-01-01 12:00:00")),
        (3, ts("2022-04-01 11:59:59")),
        # a single row: nothing before it
        (4, ts("2022-03-01 00:00:00")),
    ]
    rows = spark.createDataFrame(events, ROWS)
    firsts = {}
    for user, t in events:
        firsts[user] = min(firsts.get(user, t), t)
    cohorts = spark.createDataFrame(
        [(u, f.strftime("%Y-%m"), f, 0) for u, f in firsts.items()], COHORTS
    )
    got = {r.return_month: r for r in retention.reactivations(cohorts, retention.user_day_spans(rows)).collect()}
    want = _brute_force_returns(events)
    assert set(got) == set(want) == {"2022-02", "2022-04"}
    for month, returns in want.items():
        r = got[month]
        n = len(returns)
        assert (r.reactivations, r.users) == (n, len({u for u, _, _ in returns}))
        assert r.avg_gap_days == (D(sum(g for _, g, _ in returns)) / n).quantize(D("0.01"))
        assert r.avg_lifetime_before == (D(sum(b for _, _, b in returns)) / n).quantize(D("0.01"))


def test_first_submission_outcomes(spark):
    subs = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("is_false", T.ShortType()),
            T.StructField("created_at", T.TimestampNTZType()),
        ]
    )
    noon = ts("2022-01-01 12:00:00")
    codesubmit = spark.createDataFrame(
        [
            # same earliest time: the smaller id (a pass) decides
            (5, 1, 1, noon),
            (3, 1, 0, noon),
            # first fails, a later pass does not change it
            (6, 2, 1, noon),
            (7, 2, 0, ts("2022-01-02 12:00:00")),
            # a copy of the same failed row
            (8, 3, 1, noon),
            (8, 3, 1, noon),
            # an unreadable flag counts as failed
            (9, 4, None, noon),
        ],
        subs,
    )
    cohorts = spark.createDataFrame([(u, "2022-01", noon, 0) for u in range(1, 6)], COHORTS)
    got = {r.user_id: r.first_submission for r in retention.first_submission_outcomes(cohorts, codesubmit).collect()}
    assert got == {1: "passed", 2: "failed", 3: "failed", 4: "failed", 5: "no submission"}
