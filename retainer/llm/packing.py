"""Packing tokenised documents into fixed-length sequences by bounded best fit.

Documents arrive one by one. A fixed number of sequences is open; each new
piece goes to the open sequence that it fills best. The open sequences are
found through a bitset with one bit per amount of free space, so the tightest
fit is the lowest set bit at or above the piece's length. If none fits and all
places are taken, the fullest sequence closes to make room. Each task packs the
documents that it reads, so texts and tokens are never shuffled. Pieces in the
sequences still open at the end of a task are packed again with those of other
tasks, by their lengths alone.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retainer.llm.common import written

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 2048
OPEN = 256
PIECES_PER_TASK = 1_000_000  # when what tasks left open is packed again
_REMEMBERED = 500_000
_encoders: dict[int, ByteEncoder] = {}


class ByteEncoder(dict):
    """Token ids of a text as little-endian unsigned 32-bit integers.

    The split pattern never joins a character to a blank after it, so a text
    whose blanks all stand before a visible character is encoded word by word,
    and words are remembered (a bounded number of them). Any other text is
    encoded in one piece.

    ``tokenizer`` is the vocabulary's tokenizer file, if it has one. Its added
    tokens, such as an end mark, each have an id of their own; texts that
    contain one are encoded by the tokenizers library.
    """

    def __init__(self, ranks: bytes, tokenizer: str | None = None):
        super().__init__()
        self._added = [t["content"] for t in json.loads(tokenizer)["added_tokens"]] if tokenizer else []
        self._library = Tokenizer.from_str(tokenizer) if self._added else None
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def _whole(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self[word] = self._whole(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = text.split(" ")
        if not all(words) or any(w[0].isspace() for w in words):
            return self._whole(text)
        return self._whole(first) + b"".join(map(self.__getitem__, words))


class BestFit:
    """Bounded-space best fit: at most ``places`` sequences of ``length`` are open at a time."""

    def __init__(self, length: int = LENGTH, places: int = OPEN):
        self.length, self.places = length, places
        self.free = 0  # bit f is set if an open sequence has f free
        self.by_free: dict[int, list[int]] = {}
        self.opened = self.count = 0
        self.closed: list[int] = []  # sequences that take no more pieces; callers may empty it

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        found = sequences.pop()
        if not sequences:
            self.free &= ~(1 << free)
        self.opened -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of ``size``, and its offset there."""
        fitting = self.free >> size
        if fitting:
            free = (fitting & -fitting).bit_length() - 1 + size
            sequence = self._take(free)
        else:
            if self.opened >= self.places:
                self.closed.append(self._take((self.free & -self.free).bit_length() - 1))
            free, sequence = self.length, self.count
            self.count += 1
        left = free - size
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.opened += 1
        else:
            self.closed.append(sequence)
        return sequence, self.length - free


def pieces(size: int, length: int = LENGTH) -> Iterable[tuple[int, int]]:
    """``(start, size)`` of a document's pieces; only the first of several may be shorter than ``length``."""
    head = size % length or length
    return [(0, min(head, size)), *((start, length) for start in range(head, size, length))]


def pack(documents: DataFrame, vocabulary: str | None = None, end: int = 0, length: int = LENGTH, places: int = OPEN) -> DataFrame:
    """Tokenise documents, end each with token ``end``, and pack them into sequences of ``length``.

    ``vocabulary`` is a rank file of byte-level tokens, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``; a tokenizer file
    of the same name ending in ``.json`` gives its added tokens. Returns one row
    per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Only documents longer than a sequence are
    cut. A null text counts as empty, which gives a piece of the end token
    alone. Repeated rows are packed each; other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = f.read()
    tokenizer = None
    if os.path.exists(beside := os.path.splitext(path)[0] + ".json"):
        with open(beside, encoding="utf-8") as f:
            tokenizer = f.read()
    shared = documents.sparkSession.sparkContext.broadcast((ranks, tokenizer))
    last = np.array([end], "<u4").tobytes()

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, tokenizer = shared.value
        key = zlib.crc32((tokenizer or "").encode(), zlib.crc32(ranks))
        if key not in _encoders:
            _encoders[key] = ByteEncoder(ranks, tokenizer)
        encoder = _encoders[key]
        fit, base = BestFit(length, places), TaskContext.get().partitionId() << 32
        held: dict[int, list[tuple]] = {}  # pieces by open sequence
        for f in frames:
            rows = []
            for doc_id, text in zip(f["doc_id"], f["text"]):
                ids = encoder.encode(text or "") + last
                for n, (start, size) in enumerate(pieces(len(ids) // 4, length)):
                    sequence, offset = fit.place(size)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + size)])
                    held.setdefault(sequence, []).append((doc_id, n, start, size, crc, base + sequence, offset, False))
                    for closed in fit.closed:
                        rows += held.pop(closed)
                    fit.closed.clear()
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
        rows = [(*row[:-1], True) for pieces_there in held.values() for row in pieces_there]
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    def packed_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, base = BestFit(length, places), (1 << 62) + (TaskContext.get().partitionId() << 32)
        for b in batches:
            placed = [fit.place(size) for size in b["length"].to_pylist()]
            fit.closed.clear()
            new = [pa.array([base + sequence for sequence, _ in placed], "int64"), pa.array([offset for _, offset in placed], "int64")]
            yield pa.RecordBatch.from_arrays([*b.columns, *new], names=columns[:-1])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    columns = [*(c.split()[0] for c in schema.split(", ")), "open"]
    first = written(documents.select("doc_id", "text").mapInPandas(packed, schema + ", open boolean"), "packed")
    left = first.where("open").select(*columns[:5])
    # A fixed order, but not by length: a retried task must place its pieces as before.
    left = left.repartition(left.count() // PIECES_PER_TASK + 1, "doc_id", "piece")
    left = left.sortWithinPartitions(F.xxhash64("doc_id", "piece"), *columns[:5])
    return first.where("not open").drop("open").union(left.mapInArrow(packed_again, schema))
