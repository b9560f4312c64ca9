"""Fast hashes of the words of a text, split at ASCII white space."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash

CHUNK = 8 << 20


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word, unchanged words split at blanks, tabs and line ends."""
    words = encoded(text).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def by_size(frames: Iterable[pd.DataFrame], most: int = CHUNK) -> Iterator[pd.DataFrame]:
    """Cut batches into parts of about ``most`` characters of ``text``; a longer text is a part of its own."""
    for f in frames:
        part = np.cumsum([len(t or "") for t in f["text"]]) // most
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(f))):
            yield f.iloc[a:b]
