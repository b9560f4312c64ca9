"""Language identification with a string kernel.

A text is the set of its character 1-, 2- and 3-grams (a blended spectrum of
presences, over lower-cased letters with everything else read as one blank).
The kernel of two texts is the number of n-grams they share, divided by the
geometric mean of their set sizes. A bounded number of landmark texts spans
the feature space (Nyström approximation); one kernel ridge regression per
language is fitted in it. Since the kernel is linear in the presences, the
landmarks and weights fold into one matrix with a row per n-gram, and a batch
of texts is scored by multiplying its presence matrix with that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
_BLOCK = 64  # texts per matrix product


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-cased code point of every letter, a blank for all else."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """The distinct 1- to 3-grams of a text as sorted integers; none if it has no letter."""
    points = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not (points != 32).any():
        return np.empty(0, np.uint64)
    points = np.concatenate(([32], points, [32])).astype(np.uint64)
    points = points[1:][(points[1:] != 32) | (points[:-1] != 32)]  # one blank for a run of them
    two = (points[:-1] << np.uint64(21)) | points[1:]
    three = (two[:-1] << np.uint64(21)) | points[2:]
    return np.concatenate([np.unique(points), np.unique(two), np.unique(three)])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: one row of ``weights`` per n-gram of ``vocabulary``, one column per language."""

    languages: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang`` and ``score`` (0 to 1) of each text; ``und`` and 0 for null or letterless texts."""
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        present = np.zeros((_BLOCK, len(self.vocabulary)), np.float32)
        values = texts.to_numpy()
        for start in range(0, len(values), _BLOCK):
            present[:] = 0
            sizes = np.zeros(_BLOCK)
            for i, text in enumerate(values[start : start + _BLOCK]):
                grams = ngrams(text)
                sizes[i] = len(grams)
                if len(grams) and len(self.vocabulary):
                    at = np.searchsorted(self.vocabulary, grams)
                    at[at == len(self.vocabulary)] = 0
                    present[i, at[self.vocabulary[at] == grams]] = 1
            if not self.languages:
                continue
            found = np.flatnonzero(sizes)
            value = (present @ self.weights)[found] / np.sqrt(sizes[found])[:, None]
            langs[start + found] = np.array(self.languages, object)[value.argmax(1)]
            scores[start + found] = np.clip(value.max(1), 0, 1)
        return pd.DataFrame({"lang": langs, "score": scores})


def fit(samples: list[tuple[str, np.ndarray]], landmarks_per_language: int = 48, ridge: float = 1e-3) -> LanguageModel:
    """Fit a model to ``(language, n-grams)`` samples. Without samples, it answers ``und``."""
    samples = [s for s in samples if len(s[1])]
    languages = tuple(sorted({lang for lang, _ in samples}))
    if not languages:
        return LanguageModel((), np.empty(0, np.uint64), np.empty((0, 0), np.float32))
    chosen = [g for lang in languages for g in [g for name, g in samples if name == lang][:landmarks_per_language]]
    vocabulary = np.unique(np.concatenate(chosen))

    def presence(grams: np.ndarray) -> np.ndarray:
        row = np.isin(vocabulary, grams, assume_unique=True).astype(np.float32)
        return row / np.sqrt(len(grams))

    marks = np.stack([presence(g) for g in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    solid = values > 1e-6 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    features = np.stack([presence(g) @ marks.T for _, g in samples]) @ whiten
    labels = np.array([[lang == name for name in languages] for lang, _ in samples], float)
    weight = 1 / (labels @ labels.sum(0))  # each language counts alike, however many samples it has
    scaled = features * weight[:, None]
    solved = np.linalg.solve(features.T @ scaled + ridge * np.eye(features.shape[1]), scaled.T @ labels)
    return LanguageModel(languages, vocabulary, (marks.T @ (whiten @ solved)).astype(np.float32))


def train(labelled: DataFrame, per_language: int = 250, seed: int = 7) -> LanguageModel:
    """Fit a model to ``labelled`` (``doc_id``, ``text``, ``lang``) rows.

    About ``per_language`` rows of each language are used (all, where there
    are fewer), chosen by a hash of ``doc_id``. Their n-gram sets, not their
    texts, come to the driver. Rows without a language are ignored.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return fit([])
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < share * (1 << 20))

    def spectra(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"], "lang": f["lang"], "grams": [ngrams(t).tobytes() for t in f["text"]]})

    rows = sample.mapInPandas(spectra, "doc_id long, lang string, grams binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], bytes(r["grams"])))
    return fit([(r["lang"], np.frombuffer(bytes(r["grams"]), np.uint64)) for r in rows])


def predicted(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """The model's ``struct<lang, score>`` for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return predict(text)


def in_holdout(doc_id: Column) -> Column:
    """Whether a document is held out from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``; ``und``
    with score 0 where the text is null or has no letter. A null ``doc_id``
    is never held out. Repeated rows are predicted alike; other columns are
    ignored. Without labelled rows every answer is ``und``.
    """
    model = train(documents.where(~in_holdout(F.col("doc_id"))))
    guess = predicted(documents.sparkSession, model, F.col("text"))
    return documents.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), guess.alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )
