"""A small hand-made site: eleven accounts and 32 events aimed at the easy-to-get-wrong rules.

All names, ids and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import os

from pyspark.sql import SparkSession

from retainer.sources.schemas import LOG_TIME_COLUMN, SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# user, log, time, problems (one event each)
EVENTS = [
    (94, "userentry", "2021-11-01 00:00:00", []),
    (95, "userentry", "2022-01-01 10:00:00", []),
    (95, "coderun", "2022-01-01 11:00:00", [1, 1, 2, 3]),
    (95, "codesubmit", "2022-01-01 12:00:00", [1]),
    (95, "codesubmit", "2022-01-02 10:00:00", [4]),
    (95, "coderun", "2022-01-02 10:00:00.000001", [5]),
    (95, "teststart", "2022-02-01 00:00:00", []),
    (95, "userentry", "2022-03-02 10:00:00", []),
    (96, "coderun", "2022-01-31 23:00:00", [1]),
    (96, "codesubmit", "2022-02-01 22:59:59.999999", [2]),
    (97, "teststart", "2022-01-31 12:00:00", []),
    (97, "testresult", "2022-01-31 12:05:00", []),
    (97, "userentry", "2022-02-01 09:00:00", []),
    (97, "userentry", "2022-02-02 09:00:00", []),
    (98, "userentry", "2022-04-01 00:00:00", []),
    (99, "teststart", "2022-01-15 00:00:00", []),
    (101, "coin_transaction", "2022-02-10 00:00:00", []),
    (101, "coin_transaction", "2022-03-12 00:00:00", []),
    (102, "coderun", "2022-01-10 08:00:00", [1, 2, 3, 4, 5]),
    (102, "userentry", "2022-01-24 08:00:00", []),
    (103, "codesubmit", "2022-01-20 00:00:00", [1, 3]),
    (103, "userentry", "2022-01-23 00:00:00", []),
    (104, "userentry", "2022-02-05 00:00:00", []),
    (104, "userentry", "2022-02-12 00:00:00", []),
]


def _row(table: str, values: dict) -> tuple:
    return tuple(values.get(f.name) for f in SCHEMAS[table].fields)


def build(spark: SparkSession, root: str, empty: tuple[str, ...] = ()) -> str:
    """Write the fixture tables under ``root``; tables named in ``empty`` get no rows."""
    joined = ts("2021-10-01 00:00:00")
    users = []
    for uid in range(94, 105):
        users.append(
            _row(
                "users",
                {
                    "id": uid,
                    "username": f"user{uid}",
                    "email": f"user{uid}@example.test",
                    "is_active": 0 if uid in (97, 100) else 1,
                    "date_joined": joined,
                    "referal_user": 95 if uid in (96, 101) else None,
                    "company_id": 1 if uid == 98 else None,
                    "tier": 1,
                    "score": 0,
                },
            )
        )
    tables: dict[str, list] = {name: [] for name in SCHEMAS}
    tables["users"] = users
    next_id = 1
    for user, log, when, problems in EVENTS:
        for problem in problems or [None]:
            values = {"id": next_id, "user_id": user, LOG_TIME_COLUMN[log]: ts(when)}
            next_id += 1
            if log == "userentry":
                values["page_id"] = 1
            if log in ("coderun", "codesubmit"):
                values["problem_id"] = problem
            if log == "codesubmit":
                values.update(code="print(1)", is_false=0)
            if log in ("teststart", "testresult"):
                values["test_id"] = 1
            if log == "testresult":
                values["question_id"] = 1
            if log == "coin_transaction":
                values.update(type_id=2, value=10)
            tables[log].append(_row(log, values))
    tables["problem"] = [
        _row("problem", {"id": p, "name": f"p{p}", "task": "t", "solution": "s", "complexity": 1, "bonus": 0,
                         "cost": 0, "solution_cost": 0, "priority": Decimal(0), "page_id": 1})
        for p in range(1, 6)
    ]
    tables["prog_language"] = [(1, "Python"), (2, "SQL")]
    tables["languagetoproblem"] = [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 2), (5, 5, 1)]
    for name, rows in tables.items():
        data = [] if name in empty else rows
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
