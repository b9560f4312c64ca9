"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import random

import numpy as np

from retainer.llm.periodic_runs import find_runs, runs


def _plain(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words: list, found: list[tuple[int, int, int]]) -> list:
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def test_all_runs_of_random_sequences():
    rng = random.Random(1)
    for n in range(400):
        s = [rng.randrange(rng.choice([1, 2, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
        if n % 3 == 0:
            s += s[-7:] * 4 + s[:9] * 3
        assert list(map(tuple, runs(np.array([*s, -1]), 2).tolist())) == _plain(s, 2), s


def test_long_runs_take_little_time():
    s = np.concatenate((np.zeros(50_000), np.tile(np.arange(1, 8), 20_000), [9], np.zeros(50_000), np.arange(10, 20_000), [-1])).astype(np.int64)
    assert runs(s).tolist() == [[0, 50_000, 1], [50_000, 140_000, 7], [190_001, 50_000, 1]]


def test_runs_of_documents(spark, documents, rows, empty):
    phrase = "one two three"
    texts = [f"{' '.join([phrase] * 5)} one end", "la " * 11, "la " * 12, f"x {phrase} {phrase} {phrase} {phrase}\n{phrase} y"]
    made_up = [(i, t, None, None, None, None) for i, t in enumerate(texts, 1000)]
    odd = documents.union(spark.createDataFrame(made_up, documents.schema))
    found = find_runs(odd).collect()
    got = sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found), key=str)
    want = []
    for r in [*rows, *made_up]:
        words = (r[1] or "").encode().split()
        if len(words) > 2000:  # the plain search takes too long for these
            continue
        expected = _plain(words)
        want.append((r[0], len(words), expected, b" ".join(_collapsed(words, expected)).decode()))
    assert [g for g in got if g[1] <= 2000] == sorted(want, key=str) and len(got) == len(rows) + 4
    assert sum(bool(g[2]) for g in got) >= 3
    assert find_runs(empty).count() == 0
