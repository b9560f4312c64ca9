"""Exact deduplication against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from retainer.llm.exact_dedup import deduplicate, sha256, track_copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1] or "").translate(LOWER)].append(r[0])
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_largest_id_of_equal_texts_stays(documents, rows, empty):
    assert sorted(map(tuple, deduplicate(documents).collect()), key=str) == _expected(rows)
    assert deduplicate(empty).count() == 0


def test_texts_with_one_digest_are_told_apart(documents, rows):
    weak = lambda text: F.substring(sha256(text), 1, 1)
    assert sorted(map(tuple, deduplicate(documents, weak).collect()), key=str) == _expected(rows)


def test_state_recognises_copies_that_arrive_later(spark, tmp_path):
    schema = "digest binary, doc_id long, locator string"
    feed = lambda ids: spark.createDataFrame([(b"x", i, f"at {i}") for i in ids], schema).write.mode("append").parquet(f"{tmp_path}/in")
    run = lambda: track_copies(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/state").collect()
    feed([1, 5])
    assert [(r["keep_id"], r["group_size"], r["locator"]) for r in run()] == [(5, 2, "at 5")]
    feed([3, 9])
    assert [(r["keep_id"], r["group_size"], r["locator"]) for r in run()] == [(9, 4, "at 9")]
