"""Periodic runs of words: stretches that repeat a phrase back to back.

A run shows as a square, a phrase directly followed by itself, that cannot move
right. Such squares are read off an enhanced suffix array (the sorted suffixes,
their inverse, and the longest common prefixes of neighbours): where two sorted
parts meet at a common prefix of ``depth`` words, a suffix ``i`` of the smaller
part forms one if ``i + depth`` or ``i - depth`` lies in the other part. Turned
left word by word, a square grows into its run. Intervals are walked in place,
so no suffix tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from retainer.llm.words import by_size, encoded

LEAST = 12
_TEXT_PER_PART = 2 << 20
_TESTED = 2 << 20  # suffixes tested in one go
_STEPS = 16  # symbols compared for all pairs at once, before the few long matches are followed one by one


def suffix_array(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes and their inverse, by doubling; only suffixes that are still tied are sorted again.

    The last symbol must stand nowhere else.
    """
    order = np.argsort(s, kind="stable")
    at, who = np.arange(len(s)), order.copy()
    first = np.maximum.accumulate(np.where(np.append(True, s[order][1:] != s[order][:-1]), at, 0))
    rank = np.empty(len(s), np.int64)
    rank[order] = first
    depth = 1
    while True:
        same = first[1:] == first[:-1]
        tied = np.append(same, False) | np.insert(same, 0, False)
        at, who, first = at[tied], who[tied], first[tied]
        if not len(at):
            return order, rank
        after = rank[who + depth]
        by_both = np.argsort(first * len(s) + after)
        who, after = who[by_both], after[by_both]
        first = np.maximum.accumulate(np.where(np.append(True, (first[1:] != first[:-1]) | (after[1:] != after[:-1])), at, 0))
        order[at], rank[who] = who, first
        depth *= 2


def matched(s: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` on equal those from ``b`` on, per pair. The last symbol must stand nowhere else."""
    out, going = np.zeros(len(a), np.int64), np.arange(len(a))
    for step in range(_STEPS):
        going = going[s[a[going] + step] == s[b[going] + step]]
        out[going] += 1
    for i in going.tolist():
        x, y, width = int(a[i]) + _STEPS, int(b[i]) + _STEPS, 64
        while True:
            left, right = s[x : x + width], s[y : y + width]
            both = min(len(left), len(right))
            differ = np.flatnonzero(left[:both] != right[:both])
            if len(differ):
                out[i] = x + differ[0] - a[i]
                break
            x, y, width = x + both, y + both, width * 2
    return out


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common prefix of each sorted suffix with the one before it.

    In text order a value is one less than the one before, unless the symbols
    ahead of both suffixes differ; only those values are compared anew.
    """
    before = np.full(len(s), -1)
    before[order[1:]] = order[:-1]
    at = np.arange(len(s))
    anew = (before < 1) | (at == 0) | (s[at - 1] != s[np.maximum(before, 1) - 1])
    out = np.zeros(len(s), np.int64)
    compared = np.flatnonzero(anew & (before >= 0))
    out[compared] = matched(s, compared, before[compared])
    last = np.maximum.accumulate(np.where(anew, at, 0))
    return (out[last] - (at - last))[order]


def meeting_parts(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border of sorted suffixes: where the part before it begins, and where the part from it on ends.

    Both parts share as long a prefix as the border has, and each pair of
    suffixes is divided at exactly one border.
    """
    low, high, values = [0] * len(prefixes), [len(prefixes)] * len(prefixes), prefixes.tolist()
    waiting = [0]
    for k, depth in enumerate(values):
        while values[waiting[-1]] > depth:
            high[waiting.pop()] = k
        low[k] = waiting[-1]
        if depth:
            waiting.append(k)
        else:
            waiting = [k]
    return np.array(low), np.array(high)


def last_squares(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that is not followed by the symbol it begins with."""
    order, rank = suffix_array(s)
    depth = common_prefixes(s, order)
    low, high = meeting_parts(depth)
    border = np.flatnonzero(depth)
    low, high, depth = low[border], high[border], depth[border]
    ahead = border - low <= high - border  # the part before the border is the smaller one
    begin, size = np.where(ahead, low, border), np.where(ahead, border - low, high - border)
    other, other_end = np.where(ahead, border, low), np.where(ahead, high, border)
    total = np.cumsum(size)
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    cuts = np.searchsorted(total, np.arange(0, (total[-1] if len(total) else 0) + _TESTED, _TESTED))
    for a, b in zip(cuts, cuts[1:]):
        each = np.repeat(np.arange(a, b), size[a:b])
        nth = np.arange(len(each)) - np.repeat(np.cumsum(size[a:b]) - size[a:b], size[a:b])
        suffix, period = order[begin[each] + nth], depth[each]
        for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            inside = np.flatnonzero((partner >= 0) & (partner < len(s)))
            place = rank[partner[inside]]
            inside = inside[(place >= other[each[inside]]) & (place < other_end[each[inside]])]
            starts.append(start[inside])
            periods.append(period[inside])
    return np.concatenate(starts), np.concatenate(periods)


def runs(s: np.ndarray, least: int = LEAST) -> np.ndarray:
    """All runs of ``least`` or more symbols as rows of start, length and smallest period, by start, then period.

    The last symbol of ``s`` must stand nowhere else.
    """
    start, period = last_squares(s)
    end = start + 2 * period
    mirrored = np.append(s[-2::-1], s[-1:])
    found = [np.empty((0, 3), np.int64)]
    while len(end):
        order = np.lexsort((period, end))
        start, period, end = start[order], period[order], end[order]
        shortest = np.append(True, end[1:] != end[:-1])
        a, p = start[shortest], period[shortest]
        turned = a - matched(mirrored, len(s) - 1 - a, len(s) - 1 - a - p)
        found.append(np.column_stack((turned, end[shortest] - turned, p)))
        # A longer square with this end inside the run only repeats the run's own phrase several times.
        rest = ~shortest & (start < turned[np.cumsum(shortest) - 1])
        start, period, end = start[rest], period[rest], end[rest]
    out = np.concatenate(found)
    out = out[out[:, 1] >= least]
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers; no number stands in two texts, and the last one stands once."""
    known: dict[bytes, int] = {}
    each = [np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) for words in texts]
    return np.concatenate([*(codes + i * len(known) for i, codes in enumerate(each)), [-1]]).astype(np.int64)


def find_runs(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """Runs of ``least`` or more words in every text, and the text with each run cut down to one period.

    A run is a stretch of consecutive words with a smallest period ``period``,
    at least twice as long as that, which no neighbouring word extends. Words
    are what ASCII white space separates. Returns per row ``doc_id``,
    ``n_words``, ``runs`` (start, length and period in words, by start, then
    period) and ``collapsed`` (words that stand in no run after its first
    period, joined by one space).

    A null or empty text has no words and no runs. Rows that repeat get equal
    results; an empty table gives no rows; other columns are ignored. Texts
    are handled in parts of about two million characters, a longer one by
    itself.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in by_size(frames, _TEXT_PER_PART):
            texts = [encoded(t).split() for t in f["text"]]
            ends = np.cumsum([len(words) for words in texts])
            all_runs = runs(_numbered(texts), least)
            change = np.zeros(ends[-1] + 1, np.int64)
            np.add.at(change, all_runs[:, 0] + all_runs[:, 2], 1)
            np.add.at(change, all_runs[:, 0] + all_runs[:, 1], -1)
            stays = np.cumsum(change)[:-1] == 0
            out = []
            for doc_id, words, end in zip(f["doc_id"], texts, ends.tolist()):
                a = end - len(words)
                mine = all_runs[slice(*np.searchsorted(all_runs[:, 0], [a, end]))]
                kept = words if not len(mine) else [words[i] for i in np.flatnonzero(stays[a:end]).tolist()]
                listed = [{"start": x - a, "length": n, "period": p} for x, n, p in mine.tolist()]
                out.append((doc_id, len(words), listed, b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "runs", "collapsed"]).astype({"doc_id": "Int64"})

    found = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return documents.select("doc_id", "text").mapInPandas(search, found)
