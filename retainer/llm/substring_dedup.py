"""Removal of repeated passages by hashing every window of words.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark gathers
equal hashes and finds where each window stands first; all later places are
marked, and overlapping ones merge into maximal intervals that are cut out.

To keep the shuffle near the size of the texts, the windows of a batch of
documents travel as packed arrays, one per range of hashes, and a window that
the same batch holds earlier is marked on the spot and not sent. So a passage
that stands in a large part of all documents costs one entry per batch.

Windows count as equal if 88 bits of two hashes with different bases agree.
Among 16 trillion windows (about 100 TB of text) fewer than one false match is
expected; 64 bits would give millions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from retainer.llm.common import written
from retainer.llm.words import by_size, encoded, word_hashes

WINDOW = 20
BYTES_PER_RANGE = 16 << 20
_BASE = 0x9E3779B97F4A7C15
_CHECK_BASE = 0xC2B2AE3D27D4EB4F


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def window_hashes(words: np.ndarray, size: int = WINDOW, base: int = _BASE) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2^64, of all runs of ``size`` word hashes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * _powers(base, len(words)), dtype=np.uint64)))
    out = (sums[size:] - sums[:-size]) * _powers(pow(base, -1, 1 << 64), len(words) - size + 1)
    return (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def planes(values: np.ndarray) -> bytes:
    """32-bit integers byte by byte, all first bytes first, so that Spark's shuffle compresses the empty ones away."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def integers(data: bytes) -> np.ndarray:
    """The integers that ``planes`` packed."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


_DOCS = np.dtype([("doc", "<i8"), ("key", "<i4")])
_PACKED = "range int, docs binary, rows binary, starts binary, hashes binary, checks binary"


def first_places(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Whether each window is the first of its hash, or differs from that one by its check."""
    _, at, group = np.unique(hashes, return_index=True, return_inverse=True)
    first = checks != checks[at[group]]
    first[at] = True
    return first


def later_places(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indexes of the windows that also stand earlier: same hash and check, and a smaller document or start."""
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    order = order[(np.append(same, False) | np.insert(same, 0, False))[: len(order)]]
    order = order[np.lexsort((starts[order], docs["key"][order], docs["doc"][order], checks[order], hashes[order]))]
    hashes, checks, docs, starts = hashes[order], checks[order], docs[order], starts[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1]))[: len(hashes)])
    first = np.repeat(new, np.diff(np.append(new, len(hashes))))
    return order[(docs != docs[first]) | (starts != starts[first])]


def intervals(docs: np.ndarray, starts: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals covered by windows: their documents, and ``(start, end)`` pairs, in order."""
    order = np.lexsort((starts, docs["key"], docs["doc"]))
    docs, starts = docs[order], starts[order].astype(np.int64)
    opens = np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + size))[: len(docs)]
    closes = np.append(opens[1:], True)[: len(docs)]
    return docs[opens], np.column_stack((starts[opens], starts[closes] + size))


def _packed(where: np.ndarray, docs: np.ndarray, rows: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None = None, checks: np.ndarray | None = None) -> pd.DataFrame:
    """A row for each value of ``where``, with its windows packed. ``docs`` has the documents that ``rows`` name."""
    order = np.argsort(where, kind="stable")
    cuts = np.flatnonzero(np.diff(where[order], prepend=-1))
    out = []
    for at in np.split(order, cuts[1:]) if len(order) else []:
        here, mine = np.unique(rows[at], return_inverse=True)
        out.append((where[at[0]], docs[here].tobytes(), planes(np.diff(mine, prepend=0)), planes(starts[at]), None if hashes is None else hashes[at].tobytes(), None if checks is None else planes(checks[at])))
    return pd.DataFrame(out, columns=["range", "docs", "rows", "starts", "hashes", "checks"]).astype({"range": "int32"})


def _unpacked(packed: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents of packed rows, and each window's row in them and start."""
    docs = np.frombuffer(b"".join(packed["docs"]), _DOCS)
    before = np.cumsum([0, *(len(d) // _DOCS.itemsize for d in packed["docs"])])
    rows = [np.cumsum(integers(r).view(np.int32)) + b for r, b in zip(packed["rows"], before)]
    return docs, np.concatenate([np.empty(0, np.int64), *rows]), np.concatenate([np.empty(0, np.uint32), *map(integers, packed["starts"])])


def repeated_passages(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Passages of ``size`` or more words whose windows all start earlier too, of ``(doc, text_key, text)`` rows.

    Returns one row per document that has any: ``doc``, ``text_key`` and its
    maximal intervals as ``bounds`` (start, end, start, end and so on).
    """
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = partitions * max(1, -(-total // (BYTES_PER_RANGE * partitions)))

    def by_range(packed: DataFrame) -> GroupedData:
        """Groups of one range each, with equally many ranges in all partitions."""
        return packed.withColumn("part", F.col("range") % partitions).repartitionById(partitions, "part").groupBy("part", "range")

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in by_size(frames):
            f = f.drop_duplicates(["doc", "text_key"]).sort_values(["doc", "text_key"])
            docs = np.zeros(len(f), _DOCS)
            docs["doc"], docs["key"] = f["doc"], f["text_key"]
            words = [word_hashes(t) for t in f["text"]]
            hashes = np.concatenate([window_hashes(w, size) for w in words])
            checks = np.concatenate([(window_hashes(w, size, _CHECK_BASE) >> np.uint64(40)).astype(np.uint32) for w in words])
            counts = np.array([max(0, len(w) - size + 1) for w in words], np.int64)
            rows = np.repeat(np.arange(len(f), dtype=np.int32), counts)
            starts = (np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint32)
            first = first_places(hashes, checks)
            yield _packed((docs["doc"] % ranges)[rows[~first]], docs, rows[~first], starts[~first])
            hashes, checks, rows, starts = hashes[first], checks[first], rows[first], starts[first]
            yield _packed(((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64), docs, rows, starts, hashes, checks)

    def gathered(group: pd.DataFrame) -> pd.DataFrame:
        known = group["hashes"].isna()
        docs, rows, starts = _unpacked(group[~known])
        hashes = np.frombuffer(b"".join(group["hashes"][~known]), "<u8")
        checks = np.concatenate([np.empty(0, np.uint32), *map(integers, group["checks"][~known])])
        later = later_places(hashes, checks, docs[rows], starts)
        rows, starts = rows[later], starts[later]
        order = np.argsort(rows, kind="stable")
        return pd.concat([group[known].drop(columns="part"), _packed((docs["doc"] % ranges)[rows[order]], docs, rows[order], starts[order])])

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        docs, rows, starts = _unpacked(group)
        docs, bounds = intervals(docs[rows], starts, size)
        cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        return pd.DataFrame({"doc": docs["doc"][cuts], "text_key": docs["key"][cuts], "bounds": [b.ravel() for b in np.split(bounds, cuts[1:])]})

    sent = by_range(documents.mapInPandas(hashed, _PACKED)).applyInPandas(gathered, _PACKED)
    return by_range(sent).applyInPandas(merged, "doc long, text_key int, bounds array<long>")


def remove_repeats(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Cut every passage of ``size`` or more words that stands earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the
    same one. Words are what white space separates. Windows are judged on the
    input, not on what is left. Returns per row ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the kept words joined by one space).

    A null text has no words; a null ``doc_id`` comes before all others. Rows
    that repeat both id and text are one document and lose the same words;
    different texts with one id are in order of a checksum. Other columns are
    ignored.
    """
    key = F.hash("text")
    rows = documents.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), key.alias("text_key"), "text")
    passages = written(repeated_passages(rows.drop("doc_id"), size), "passages")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in by_size(frames):
            out = []
            for doc_id, text, found in zip(f["doc_id"], f["text"], f["bounds"]):
                words = encoded(text).split()
                kept, done = [], 0
                for a, b in found.reshape(-1, 2).tolist() if found is not None else []:
                    kept += words[done:a]
                    done = b
                kept += words[done:]
                out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"]).astype({"doc_id": "Int64"})

    joined = rows.join(passages, ["doc", "text_key"], "left").select("doc_id", "text", "bounds")
    return joined.mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_text string")
