"""Importance resampling: draw the documents that look most like a target corpus.

Texts are compared by hashed features, all runs of one or two consecutive
words. A feature's bucket is the CRC-32 of its bytes, modulo the number of
buckets. Only distinct words are ever hashed: they stand in an Aho-Corasick
dictionary, bounded by delimiters, with their CRC and length as payload. One
pass of the automaton over a text emits the payloads of its words in order, and
the payloads of neighbours compose to the CRC of the pair.

Each bucket's gain is the logarithm of how much more common it is in the target
than in the documents. A document's weight is its mean gain; with Gumbel noise
added, the highest scores are a draw without replacement in proportion to the
exponentials of the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.llm.common import UPPER, written
from retainer.llm.words import by_size, encoded

BUCKETS = 10_000
_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_PLAIN = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
_PLAIN = bytes(c if c in _WORD_BYTES else 32 for c in _PLAIN)
_REMEMBERED = 200_000
_TEXT_PER_PART = 4 << 20


class Shifts(dict):
    """Per length, a table that moves a CRC over that many further bytes; a CRC is linear in its bits."""

    def __missing__(self, length: int) -> np.ndarray:
        if len(self) >= 1000:
            self.clear()
        zeros = bytes(length)
        bits = np.array([zlib.crc32(zeros, 1 << i) ^ zlib.crc32(zeros) for i in range(32)], np.uint32)
        table = np.zeros((4, 256), np.uint32)
        for i in range(8):
            table[:, 1 << i : 2 << i] = table[:, : 1 << i] ^ bits[i::8, None]
        self[length] = table
        return table


def composed(first: np.ndarray, second: np.ndarray, length: np.ndarray, shifts: Shifts) -> np.ndarray:
    """CRCs of joined byte strings, from the CRCs of both parts and the length of the second."""
    lengths, which = np.unique(length, return_inverse=True)
    tables = np.stack([shifts[n] for n in lengths.tolist()]) if len(lengths) else np.zeros((1, 4, 256), np.uint32)
    out = second.copy()
    for i in range(4):
        out ^= tables[which, i, (first >> np.uint32(8 * i)) & np.uint32(255)]
    return out


class WordDictionary:
    """An automaton over the distinct words seen, each between two blanks; emptied when it holds too many."""

    def __init__(self):
        self._shifts = Shifts()
        self._clear()

    def _clear(self) -> None:
        self._automaton = ahocorasick.Automaton()
        self._known: set[str] = set()
        self._crc, self._spaced_crc, self._length = (np.empty(0, t) for t in (np.uint32, np.uint32, np.int64))

    def learn(self, words: Iterable[str]) -> None:
        words = set(words)
        if len(self._known | words) > _REMEMBERED:
            self._clear()
        new = words - self._known
        if not new:
            return
        data = [w.encode("latin-1") for w in new]
        for i, word in enumerate(new, len(self._known)):
            self._automaton.add_word(f" {word} ", i)
        self._automaton.make_automaton()
        self._known |= new
        self._crc = np.append(self._crc, np.array([zlib.crc32(w) for w in data], np.uint32))
        self._spaced_crc = np.append(self._spaced_crc, np.array([zlib.crc32(w + b" ") for w in data], np.uint32))
        self._length = np.append(self._length, np.array([len(w) for w in data], np.int64))

    def features(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Per text, the CRCs of all its words, then of all pairs of neighbours."""
        plain = [f" {encoded(t).translate(_PLAIN).decode('latin-1')} " for t in texts]
        self.learn(w for t in plain for w in t.split(" ") if w)
        for text in plain:
            word = np.fromiter((i for _, i in self._automaton.iter(text)), np.int64) if self._known else np.empty(0, np.int64)
            after = word[1:]
            yield np.append(self._crc[word], composed(self._spaced_crc[word[:-1]], self._crc[after], self._length[after], self._shifts))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, total = WordDictionary(), np.zeros(buckets, np.int64)
        for f in by_size(frames, _TEXT_PER_PART):
            total += np.bincount(np.concatenate([*words.features(f["text"])]) % np.uint32(buckets), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share in the target over that in the source, floored."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    shares = ((float((t + 1) * s_all), float((s + 1) * t_all)) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(t / s)) for t, s in shares], np.int64)


def weigh(documents: DataFrame, gain: np.ndarray) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""
    shared = documents.sparkSession.sparkContext.broadcast(gain)

    def weights(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, gain = WordDictionary(), shared.value
        for f in by_size(frames, _TEXT_PER_PART):
            found = [(len(x), int(gain[x % np.uint32(len(gain))].sum())) for x in words.features(f["text"])]
            n = np.array([n for n, _ in found], np.int64)
            total = np.array([t for _, t in found], np.int64)
            yield pd.DataFrame({"doc_id": f["doc_id"].array, "n_words": (n + 1) // 2, "n_features": n, "weight": total // np.maximum(n, 1)})

    return documents.select("doc_id", "text").mapInPandas(weights, "doc_id long, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = BUCKETS, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more words, by likeness to the texts of ``target``.

    Returns per row, drawn or not, ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1, 2, 3 and so on for drawn documents, from the
    highest score, then the smallest ``doc_id``; else null. Words are runs of
    ASCII letters and digits and any non-ASCII characters, A-Z lower-cased.

    A null or wordless text has no features and weight 0 and is never drawn. A
    null ``doc_id`` gets noise as if it were empty and comes before others at
    ties. Repeated rows are drawn each for itself, with equal scores. Empty tables work;
    other columns are ignored. Texts are scanned in parts, a very long one by
    itself. The noise depends on ``seed`` and ``doc_id`` alone.
    """
    gain = gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    fits = F.col("n_words") >= least_words
    scored = written(weigh(documents, gain).withColumn("score", F.col("weight") + noise).withColumn("fits", fits), "scores")

    # Ranks need no global sort: scores are whole numbers from a narrow range, so their counts are few.
    counts = scored.where("fits").groupBy("score").agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    places = counts.select("score", F.lit(True).alias("fits"), above.alias("above"), drawn.alias("drawn"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "fits").orderBy("doc_id"))
    return scored.join(places, ["score", "fits"], "left").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= F.col("drawn"), place).alias("rank")
    )
