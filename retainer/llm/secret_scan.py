"""Secret scan: fixed patterns, and character Markov models for the rest.

Patterns find assignments to credential names, access key ids and long
hexadecimal runs. First-order character models of random strings and of
ordinary identifiers then judge every other long token: it counts as a secret
if the random model explains it better by a clear margin.
"""

from __future__ import annotations

import functools
import importlib
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns as ``(kind, start, end)``; a too short assigned value is no match."""
    out = []
    if ":" in text or "=" in text:
        out = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return out + [("hex", *m.span()) for m in HEX.finditer(text)]


def _codes(token: str) -> np.ndarray:
    return np.minimum(np.frombuffer(token.encode("utf-32-le", "surrogatepass"), np.uint32), 127)


_GROUPS = [np.array([*map(ord, letters)]) for letters in (string.ascii_lowercase, string.ascii_uppercase, string.digits)]
_GROUP = np.full(128, -1)
for _i, _letters in enumerate(_GROUPS):
    _GROUP[_letters] = _i
_DIGITS = 4  # the alphabet of digits alone; alphabets are sums of 1 (small letters), 2 (capitals) and 4 (digits)
_SURE = 5.0  # how many examples of each pair the models assume before they see any


def pair_counts(tokens: Iterable[str]) -> np.ndarray:
    """How often each ASCII character follows each other one within the tokens."""
    codes = _codes("\x7f".join(tokens))
    counts = np.bincount(codes[:-1].astype(np.int64) * 128 + codes[1:], minlength=128 * 128).reshape(128, 128)
    counts[127], counts[:, 127] = 0, 0
    return counts


def _ratios(secret: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random against ordinary, for each alphabet a token can be in.

    Without examples, random strings draw evenly from their alphabet, and
    ordinary tokens go on with the same kind of character nine times in ten.
    Separators and repeated characters say nothing, nor do tokens of digits
    alone: dashes, paths and numbers are told by their words or not at all.
    """
    same = _GROUP[:, None] == _GROUP
    size = np.array([len(g) for g in _GROUPS])[_GROUP]
    usual = plain + _SURE * 62 * np.where(same, 0.9 / size, 0.1 / (62 - size[:, None]))
    out = np.zeros((8, 128, 128))
    for alphabet in (1, 2, 3, 5, 6, 7):
        letters = np.concatenate([g for i, g in enumerate(_GROUPS) if alphabet >> i & 1])
        drawn, known = secret[np.ix_(letters, letters)] + _SURE, usual[np.ix_(letters, letters)]
        all_known = usual[np.ix_(letters, np.flatnonzero(_GROUP >= 0))].sum(1, keepdims=True)
        out[alphabet][np.ix_(letters, letters)] = np.log(drawn / drawn.sum(1, keepdims=True)) - np.log(known / all_known)
    out[:, range(128), range(128)] = 0
    return out


@functools.cache
def common_identifiers() -> np.ndarray:
    """Pair counts of identifiers and words that are ordinary anywhere: the names and help texts of Python's own modules."""
    modules = [importlib.import_module(m) for m in ("builtins", "errno", "http", "logging", "os", "socket", "ssl", "unittest", "urllib.parse", "xml.dom.minidom")]
    things = [x for m in modules for x in vars(m).values() if isinstance(x, type) or callable(x)]
    names = [n for x in (*modules, *things) for n in dir(x)] + [w for x in things for w in re.findall(r"\w+", getattr(x, "__doc__", None) or "")]
    return pair_counts(names)


@dataclass(frozen=True)
class SecretModel:
    """``ratio``: log-likelihood ratios by ordinary model, alphabet and character pair; None finds nothing more.

    A token is random if random strings explain it better than each ordinary model does.
    """

    ratio: np.ndarray | None
    margin: float = 4.0

    def is_random(self, token: str) -> bool:
        if self.ratio is None:
            return False
        codes = _codes(token)
        groups = _GROUP[codes]
        alphabet = sum(1 << i for i in range(3) if (groups == i).any())
        return float(self.ratio[:, alphabet, codes[:-1], codes[1:]].sum(1).min()) >= self.margin

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """All secrets of a text by start, then kind; tokens that a pattern touches are not judged again."""
        text = text or ""
        known = pattern_spans(text)
        more = [m.span() for m in TOKEN.finditer(text)]
        more = [s for s in more if not any(a < s[1] and s[0] < b for _, a, b in known) and self.is_random(text[slice(*s)])]
        return sorted(known + [("random", *s) for s in more], key=lambda s: (s[1], KINDS.index(s[0])))


def fit(samples: Iterable[tuple[str, bool]]) -> SecretModel:
    """Fit both character models to ``(token, is_secret)`` samples; without samples of both kinds, none."""
    samples = list(samples)
    return _fitted(pair_counts(t for t, s in samples if s), pair_counts(t for t, s in samples if not s))


def _fitted(secret: np.ndarray, plain: np.ndarray) -> SecretModel:
    """The ordinary models are that of the documents and that of common identifiers."""
    if not (secret.any() and plain.any()):
        return SecretModel(None)
    return SecretModel(np.stack([_ratios(secret, plain), _ratios(secret, common_identifiers())]))


def labelled(text: str) -> tuple[list[str], list[str]]:
    """Tokens to learn from: values that the patterns match, and all other tokens of eight or more characters."""
    known = pattern_spans(text)
    secrets = [re.split(r"[:=\x20\"']+", text[a:b])[-1] for _, a, b in known]
    for _, a, b in known:
        text = text[:a] + " " * (b - a) + text[b:]
    return secrets, WORD.findall(text)


def train(documents: DataFrame) -> SecretModel:
    """Fit the models to all tokens of all documents, labelled by the patterns as secret or ordinary.

    Tasks count pairs of characters, so what is gathered never grows with the
    documents.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 128, 128), np.int64)
        for f in frames:
            for text in f["text"].dropna():
                secrets, plain = labelled(text)
                total[1] += pair_counts(plain)
                if secrets:
                    total[0] += pair_counts(secrets)
        yield pd.DataFrame({"pair": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(2 * 128 * 128, np.int64)
    for pair, n in documents.select("text").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    return _fitted(*counts.reshape(2, 128, 128))


def found(spark: SparkSession, model: SecretModel, text: Column) -> Column:
    """The secrets of a text column as ``array<struct<kind, start, end>>``; code points, end exclusive."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in shared.value.spans(t)] for t in texts])

    return scan(text)


def redacted(spark: SparkSession, model: SecretModel, text: Column, mask: str = "[secret]") -> Column:
    """A text column with every secret replaced by ``mask``; overlapping ones by one, null stays null."""
    shared = spark.sparkContext.broadcast(model)

    def clean(text: str | None) -> str | None:
        out, done = [], 0
        for _, a, b in shared.value.spans(text):
            if a >= done:
                out += [text[done:a], mask]
            done = max(done, b)
        return text if not done else "".join(out) + text[done:]

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([clean(t) for t in texts], dtype=object)

    return replace(text)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """The secrets of every document: ``doc_id`` and ``found``.

    A null text counts as empty and has none. Repeated rows get equal results;
    other columns are ignored; an empty table gives no rows.
    """
    model = train(documents.select("doc_id", "text"))
    return documents.select("doc_id", found(documents.sparkSession, model, F.col("text")).alias("found"))
