"""Linked accounts against union-find on given and made-up accounts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from retainer.operators.linked_accounts import linked_accounts
from retainer.plans import report_jobs


def _groups(mails: list[tuple], texts: list[tuple]) -> set:
    """Rows of ``user, group, size`` from ``(user, mail)`` and ``(user, text)``."""
    root = {u: u for u, _ in mails}

    def find(u):
        while root[u] != u:
            u = root[u]
        return u

    keyed = defaultdict(set)
    for u, mail in mails:
        if mail and mail.strip():
            keyed["mail", mail.strip().lower()].add(u)
    for u, text in texts:
        if u in root and len(text or "") >= 100:
            keyed["text", text].add(u)
    for (kind, _), users in keyed.items():
        if kind == "mail" or len(users) <= 5:
            for u in users:
                a, b = sorted((find(u), find(min(users))))
                root[b] = a
    sizes = defaultdict(int)
    for u in root:
        sizes[find(u)] += 1
    return {(u, find(u), sizes[find(u)]) for u in root if sizes[find(u)] > 1}


def test_made_up_accounts(spark):
    long = lambda c: c * 100
    mails = [(i, f"u{i}@example.org") for i in range(1, 40)] + [(50, " U3@Example.ORG\t"), (51, ""), (52, " "), (53, None), (54, None)]
    texts = [(u, long("a")) for u in (9, 8, 7)] + [(7, long("b")), (30, long("b")), (30, long("é")), (50, long("é")), (99, long("c")), (1, long("c"))]
    texts += [(u, long("popular")) for u in range(10, 16)] + [(20, "short"), (21, "short"), (22, long("d")), (22, long("d")), (23, long("d") + " ")]
    users, submissions = spark.createDataFrame(mails, "id long, email string"), spark.createDataFrame(texts, "user_id long, code string")
    found = {tuple(r) for r in linked_accounts(users, submissions).collect()}
    assert found == _groups(mails, texts) and (50, 3, 6) in found
    assert linked_accounts(users.where("id < 5"), submissions.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_tables(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    read = lambda t, *c: [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(*c).collect()]
    rows = [tuple(r) for r in report_jobs.linked_accounts(spark, root).collect()]
    assert set(rows) == _groups(read("users", "id", "email"), read("codesubmit", "user_id", "code")) and len(rows) == len(set(rows)) > 0
