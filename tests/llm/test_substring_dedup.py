"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from retainer.llm.substring_dedup import first_places, intervals, later_places, remove_repeats


def _expected(rows, size):
    split = [(r[0], re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    order = lambda i: -1 if i is None else i
    first = {}
    for i, words in split:
        for a in range(len(words) - size + 1):
            key = tuple(words[a : a + size])
            first[key] = min(first.get(key, (order(i), a)), (order(i), a))
    out = []
    for i, words in split:
        gone = set()
        for a in range(len(words) - size + 1):
            if first[tuple(words[a : a + size])] < (order(i), a):
                gone.update(range(a, a + size))
        out.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return Counter(out)


def test_later_passages_go(documents, rows, empty):
    for size in (20, 5):
        found = Counter(map(tuple, remove_repeats(documents, size).collect()))
        assert found == _expected(rows, size)
    assert remove_repeats(empty).count() == 0


def test_intervals_merge():
    docs = np.array([(1, 0), (1, 0), (1, 0), (2, 0), (1, 0)], [("doc", "<i8"), ("key", "<i4")])
    found, bounds = intervals(docs, np.array([7, 1, 2, 3, 20]), 5)
    assert list(zip(found["doc"].tolist(), bounds.tolist())) == [(1, [1, 12]), (1, [20, 25]), (2, [3, 8])]
    assert len(intervals(docs[:0], np.array([], int), 5)[1]) == 0


def test_different_windows_with_one_hash_stay_apart():
    hashes = np.array([5, 5, 5, 5, 9, 5], np.uint64)  # one hash for two different windows, told apart by their checks
    checks = np.array([1, 2, 1, 2, 1, 3], np.uint32)
    assert first_places(hashes, checks).tolist() == [True, True, False, True, True, True]
    docs = np.array([(4, 0), (1, 0), (2, 0), (1, 0), (1, 0), (0, 0)], [("doc", "<i8"), ("key", "<i4")])
    starts = np.array([0, 3, 8, 1, 0, 0], np.uint32)
    assert sorted(later_places(hashes, checks, docs, starts).tolist()) == [0, 1]
    assert len(later_places(hashes[:0], checks[:0], docs[:0], starts[:0])) == 0
