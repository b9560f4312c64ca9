"""License scan against a search for each phrase at each word."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from retainer.llm.license_scan import NOTICES, PHRASES, WORD, scan_licenses, word_count, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
APACHE = next(k for k, v in NOTICES.items() if v == "apache")
BSD = next(k for k, v in NOTICES.items() if v == "bsd")


def test_phrases_and_notices(spark, documents, rows, empty):
    texts = [
        "Released under the MIT License. MIT license, mit-license; CC BY 4.0", "gnu general public", "GNU General\nPublic License CC-BY cc  by",
        "the Apache License " * 40, "É mit licensé", f"so {APACHE.upper()} it ends", " ".join(w for n, w in enumerate(BSD.split()) if n not in (6, 12)),
        "license", None, "",
    ]
    rows = [(r[0], r[1]) for r in rows] + [(1000 + i, t) for i, t in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    for doc_id, text in rows:
        words = re.findall(WORD, (text or "").translate(LOWER))
        places = [(i, v) for k, v in PHRASES.items() for i in range(len(words)) if words[i : i + len(k.split())] == k.split()]
        r, starts = by_id[doc_id], [i for i, _ in places]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({v for _, v in places}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1
    assert by_id[1005]["labels"] == "apache" and by_id[1005]["n_base"] == 0
    assert by_id[1006]["labels"] == "bsd"
    assert scan_licenses(empty).count() == 0


def test_every_character_belongs_to_a_word_or_parts_words(spark):
    """Each character between two letters and alone, in plain and in other texts, also those outside the basic plane."""
    characters = [chr(c) for c in [*range(1, 0x250), 0x3000, 0xD7FF, 0xE000, 0xFFFD, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF]]
    texts = [t for c in characters for t in (f"A{c}b", c, f"É {c} Z")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    belongs = lambda c: not c.isascii() or c.isalnum()
    want = [[w for w in "".join(c if belongs(c) else " " for c in t.translate(LOWER)).split(" ") if w] for t in texts]
    found = frame.select("doc_id", word_count(F.col("text")).alias("n"), words(F.col("text")).alias("w")).orderBy("doc_id").collect()
    assert [r["w"] for r in found] == want
    assert [r["n"] for r in found] == [len(w) for w in want]
