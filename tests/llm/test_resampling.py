"""Importance resampling against a plain version that hashes every feature by itself."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from retainer.llm import resampling
from retainer.llm.resampling import WordDictionary, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text: str | None) -> list[str]:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _crc(feature: str) -> int:
    return zlib.crc32(feature.encode())


def _plain(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    """``(doc_id, n_features, weight, score, rank)`` of every row."""
    s = Counter(_crc(f) % 10_000 for r in rows for f in _features(r[1]))
    t = Counter(_crc(f) % 10_000 for x in target for f in _features(x))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000))))
    out = []
    for r in rows:
        found = _features(r[1])
        weight = sum(gain(_crc(f) % 10_000) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        out.append([r[0], len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long_enough = sorted((x for x in out if x[1] >= 39), key=lambda x: (-x[3], -1 if x[0] is None else x[0]))
    for rank, x in enumerate(long_enough[: len(long_enough) * 25 // 100], 1):
        x[4] = rank
    return [tuple(x) for x in out]


def test_features_equal_their_own_checksums(rows, monkeypatch):
    monkeypatch.setattr(resampling, "_REMEMBERED", 150)  # so that the dictionary is emptied several times
    words = WordDictionary()
    for start in range(0, len(rows), 10):
        texts = [r[1] for r in rows[start : start + 10]]
        for text, found in zip(texts, words.features(texts)):
            assert found.tolist() == [_crc(f) for f in _features(text)]


def test_draw_equals_the_plain_one(spark, documents, rows, empty):
    target = [rows[1][1], rows[2][1], None, "Ka lo É"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = [tuple(r) for r in resample(documents, wanted).collect()]
    assert sorted(found, key=str) == sorted(_plain(rows, target), key=str)
    assert sum(r[4] is not None for r in found) > 20
    assert resample(empty, wanted).count() == 0
    assert resample(documents, empty).count() == len(rows)


def test_documents_like_the_target_are_preferred(spark):
    """Made-up texts on two subjects, one of which is the target's."""
    draw = np.random.default_rng(1)
    text = lambda subject: " ".join(f"{subject}{i}" for i in draw.integers(0, 50, 60))
    texts = spark.createDataFrame([(i, text("garden" if i % 10 == 0 else "engine")) for i in range(600)], "doc_id long, text string")
    target = spark.createDataFrame([(text("garden"),) for _ in range(50)], "text string")
    drawn = [r["doc_id"] for r in resample(texts, target, percent=10).where("rank is not null").collect()]
    assert len(drawn) == 60 and sum(i % 10 == 0 for i in drawn) >= 40
