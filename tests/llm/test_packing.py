"""Packing: ids equal those of the tokenizers library, and sequences are whole and well filled."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from retainer.llm.packing import BestFit, pack


def test_pieces_and_sequences(documents, rows, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pack(documents, length=256).collect()
    want = []
    for r in rows:
        ids = np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        head = len(ids) % 256 or 256
        cuts = [0, *range(head, len(ids), 256), len(ids)]
        want += [(r[0], n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert pack(empty).count() == 0


def test_many_tasks_need_hardly_more_sequences_than_one(spark):
    """The texts are made up; each task reads a few documents only."""
    rng = random.Random(6)
    rows = [(i, " ".join(["word"] * rng.randint(1, 150))) for i in range(600)]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(40), length=256).collect()
    assert len({(r["doc_id"], r["piece"]) for r in found}) == len(found) == 600
    assert len({r["sequence_id"] for r in found}) <= 1.03 * sum(r["length"] for r in found) / 256 + 1


def test_best_fit_is_tight_in_bounded_space():
    rng = random.Random(5)
    sizes = [rng.randint(1, 2048) if rng.random() < 0.3 else rng.randint(1, 400) for _ in range(20_000)]
    fit = BestFit(2048, 64)
    for s in sizes:
        fit.place(s)
        assert fit.opened <= 64
    assert fit.count <= 1.02 * sum(sizes) / 2048 + 1


def test_fullest_sequence_closes_first():
    fit = BestFit(10, 2)
    assert [fit.place(s) for s in (7, 6, 9, 4)] == [(0, 0), (1, 0), (2, 0), (1, 6)]


def test_an_end_mark_in_a_text_is_one_token(spark):
    """The text is made up."""
    documents = spark.createDataFrame([(1, "one<|endoftext|> two")], "doc_id long, text string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = library.encode("one<|endoftext|> two", add_special_tokens=False).ids
    assert library.token_to_id("<|endoftext|>") in ids
    (row,) = pack(documents).collect()
    assert (row["length"], row["ids_crc32"]) == (len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))
