"""Near-duplicate detection with Order MinHash.

A document is the sequence of its five-word shingles, each labelled with its
occurrence number. For each of several hash functions the sketch keeps the few
labelled shingles with the smallest hashes, in text order. Two documents agree
in an entry only if they share these shingles and hold them in the same order,
so agreement follows edit similarity, not just overlap.

Documents that agree in an entry form a bucket and are first compared with its
most typical document, the hub, the one that meets most others in all its
buckets. That puts most of a bucket into one class. Then every pair of a bucket
that is still in different classes is compared, in blocks of bounded size: the
shingles that two documents share bound their similarity, so only pairs with
enough of them are aligned. A banded alignment of the two shingle sequences
decides. Links join into classes by connected components.

Text that very many documents have in common, such as a notice, fills a bucket
with documents that are not alike. There, only documents that share one of
their rarest shingles are compared, which alike ones always do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.llm.common import spread_join, written
from retainer.llm.words import word_hashes
from retainer.operators.graph import components

WORDS = 5
SIMILARITY = 0.8
GROUP = 256  # documents compared with one hub in one go
BLOCK = 512  # documents in each half of a block whose pairs are all compared
SAMPLED = 64  # shingles of a document among which the rarest are looked for
SHARED = 38  # of these, two documents at the least similarity have fewer in common with a probability under 0.0001
_COLUMNS = 4096  # shingles counted in one go
_RANKED = 16384  # hashes ranked in one go, few enough for a processor's cache
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int = WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    out = np.zeros(max(1, len(words) - size + 1), np.uint64)
    for i in range(min(size, len(words))):
        out = _mixed(out * _MIX + words[i : i + len(out)])
    return out


def occurrences(values: np.ndarray) -> np.ndarray:
    """For each element, how many equal ones precede it."""
    ranked = np.sort(values)
    if (ranked[1:] != ranked[:-1]).all():  # as in most documents; much faster than finding the order
        return np.zeros(len(values), np.uint64)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    out = np.empty(len(values), np.uint64)
    out[order] = np.arange(len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))
    return out


def sketch(sequence: np.ndarray, entries: int, kept: int) -> np.ndarray:
    """One hash per entry: of the ``kept`` smallest labelled shingles in text order."""
    marked = labelled(sequence)
    salts = np.arange(1, entries + 1, dtype=np.uint64) * _MIX
    out = np.arange(entries, dtype=np.uint64)
    step = max(1, _RANKED // max(1, len(marked)))
    for start in range(0, entries, step):
        part = slice(start, start + step)
        ranks = _mixed(marked ^ salts[part, None])
        least = np.empty((len(ranks), min(kept, len(marked))), np.int64)
        for i in range(least.shape[1]):
            least[:, i] = ranks.argmin(axis=1)
            np.put_along_axis(ranks, least[:, i : i + 1], np.iinfo(np.uint64).max, axis=1)
        for x in marked[np.sort(least, axis=1)].T:
            out[part] = (out[part] ^ x) * _MIX + np.uint64(1)
            out[part] ^= out[part] >> np.uint64(32)
    return out


def without_equal_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is left of two sequences without the longest start, and then the longest end, that they share."""
    for _ in range(2):
        short = min(len(a), len(b))
        differ = a[:short] != b[:short]
        same = int(differ.argmax()) if differ.any() else short
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles matched by the best alignment, over all shingles of both; 0 if under ``least``.

    Equal ends are matched first. Shingles that only one of the two holds match
    nothing and are left out, so often no more is to be aligned. Of the rest, only
    alignments within the band that a similarity of ``least`` allows are tried.
    """
    total, short = len(a) + len(b), min(len(a), len(b))
    needed = int(np.ceil(least * total / (1 + least) - 1e-9))
    if not short or short < needed:
        return 0.0
    full = len(a)
    a, b = without_equal_ends(a, b)
    matched = full - len(a)
    names, numbers = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = numbers[: len(a)], numbers[len(a) :]
    in_a, in_b = np.bincount(a, minlength=len(names)), np.bincount(b, minlength=len(names))
    if matched + np.minimum(in_a, in_b).sum() < needed:
        return 0.0
    a, b = a[in_b[a] > 0], b[in_a[b] > 0]
    full = len(a)
    a, b = without_equal_ends(a, b)
    matched += full - len(a)
    band = len(a) + len(b) - 2 * (needed - matched)  # insertions and deletions together
    best = np.zeros(len(b) + 1, np.int32)
    for row, x in enumerate(a):
        low, high = max(0, row - band), min(len(b), row + band + 1)
        if low >= high:
            break
        best[low + 1 : high + 1] = np.maximum(best[low + 1 : high + 1], best[low:high] + (b[low:high] == x))
        best[low : high + 1] = np.maximum.accumulate(best[low : high + 1])
    matched += int(best.max())
    return matched / (total - matched) if matched >= needed else 0.0


def labelled(sequence: np.ndarray) -> np.ndarray:
    """Hashes of the shingles with their occurrence numbers; no two of a document are equal."""
    return _mixed(sequence + occurrences(sequence) * _MIX)


def fingerprint(sequence: np.ndarray) -> int:
    """One hash for the whole sequence; equal texts have equal ones."""
    return int(_mixed(sequence + np.arange(len(sequence), dtype=np.uint64) * _MIX).sum(dtype=np.uint64))


def shared_shingles(sequences: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """How many labelled shingles each of the documents ``rows`` has in common with each document."""
    sizes = [len(s) for s in sequences]
    _, column, holders = np.unique(np.concatenate([labelled(s) for s in sequences]), return_inverse=True, return_counts=True)
    several = holders[column] > 1
    column, owner = (np.cumsum(holders > 1) - 1)[column[several]], np.repeat(np.arange(len(sizes)), sizes)[several]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(rows), len(sizes)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        holds = np.zeros((len(sizes), _COLUMNS), np.float32)
        holds[owner[part], column[part] - start] = 1
        out += holds[rows] @ holds.T
    return out


def class_links(sequences: list[np.ndarray], classes: np.ndarray, similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links between the classes of documents, from all pairs of documents in different classes.

    Classes that links already connect are not compared again.
    """
    names, members = np.unique(classes, return_counts=True)
    largest = classes == names[members.argmax()]
    rows = np.flatnonzero(~largest)  # each pair has a document outside the largest class
    sizes = np.array([len(s) for s in sequences])
    needed = np.ceil(similarity * (sizes[rows, None] + sizes) / (1 + similarity) - 1e-9)
    once = largest | (np.arange(len(sizes)) > rows[:, None])
    alike = (shared_shingles(sequences, rows) >= needed) & (classes[rows, None] != classes) & once
    joined, links = {c: c for c in names.tolist()}, []
    for i, j in zip(*(x.tolist() for x in np.nonzero(alike))):
        a, b = joined[int(classes[rows[i]])], joined[int(classes[j])]
        if a != b and aligned_similarity(sequences[rows[i]], sequences[j], similarity):
            links.append((a, b))
            joined = {c: b if to == a else to for c, to in joined.items()}
    return links


def buckets(documents: DataFrame, entries: int, kept: int) -> DataFrame:
    """Members of all buckets of two or more: ``bucket``, ``doc_id``, ``print``, and the bucket's ``hub`` with its ``hub_print``."""

    def sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [(i, fingerprint(s), sketch(s, entries, kept)) for i, t in zip(f["doc_id"], f["text"]) if len(s := shingles(t))]
            ids, prints, entered = zip(*found) if found else ([], [], [[]])
            yield pd.DataFrame(
                {
                    "doc_id": np.repeat(ids, entries).astype("int64"),
                    "print": np.repeat(np.array(prints, np.uint64), entries).view("int64"),
                    "bucket": np.concatenate(entered).astype("uint64").view("int64"),
                }
            )

    members = written(documents.mapInPandas(sketches, "doc_id long, print long, bucket long"), "sketches")
    sizes = written(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "sizes")
    met = F.sum("n").over(Window.partitionBy("doc_id"))  # one row per sketch entry
    shared = written(spread_join(members, sizes, "bucket", "doc_id", sizes).select("doc_id", "print", "bucket", met.alias("met")), "shared")
    typical = F.max_by(F.struct("doc_id", "print"), F.struct("met", -F.col("doc_id")))
    hubs = shared.groupBy("bucket").agg(typical.alias("h")).select("bucket", F.col("h.doc_id").alias("hub"), F.col("h.print").alias("hub_print"))
    return written(spread_join(shared.drop("met"), hubs, "bucket", "doc_id", sizes), "buckets")


def open_texts(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents of each bucket that may be alike one in another class: ``bucket``, ``class``, ``doc_id``.

    Hubs are left out, as all members were compared with them, and of equal
    texts in one class one is enough.
    """
    known = members.where("print != hub_print").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    texts = known.groupBy("bucket", F.coalesce("component", "doc_id").alias("class"), "print").agg(F.min("doc_id").alias("doc_id"))
    return written(texts.drop("print"), "texts")


def class_sizes(texts: DataFrame) -> DataFrame:
    """Per bucket with several classes: ``largest`` class, its number of blocks ``most``, that of the ``rest``, and ``n`` texts."""
    sizes = texts.groupBy("bucket", "class").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("bucket").agg(
        F.max_by("class", F.struct("size", "class")).alias("largest"),
        F.ceil((F.sum("size") - F.max("size")) / BLOCK).cast("int").alias("rest"),
        F.ceil(F.max("size") / BLOCK).cast("int").alias("most"),
        F.sum("size").alias("n"),
    )
    return written(mixed.where("rest > 0"), "mixed")


def blocks(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Blocks that hold every pair of a bucket in different classes: ``doc_id``, ``class``, ``bucket``, ``low``, ``high``.

    A bucket's largest class and the rest are dealt into parts; a block is two
    parts, not both of the largest class. So rows grow with the members as long
    as few are outside the largest class.
    """
    part = "cast(if(class = largest, rest + pmod(xxhash64(doc_id), most), pmod(xxhash64(doc_id), rest)) as int)"
    others = "filter(sequence(0, if(part < rest, rest + most, rest) - 1), other -> other != part)"
    dealt = spread_join(texts, sizes.drop("n"), "bucket", "doc_id", sizes).withColumn("part", F.expr(part)).withColumn("other", F.explode(F.expr(others)))
    return dealt.select("doc_id", "class", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def by_rare_shingles(documents: DataFrame, crowded: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """New buckets for the texts of ``crowded`` ones, one per rare shingle, as ``bucket``, ``class``, ``doc_id``.

    Two sets with enough members in common share one of the rarest few of each.
    Of a long document, a sample of shingles chosen by hash stands for all, the same
    ones in alike documents. What a document shares with very many others is
    not rare, unless nearly all of it is.
    """

    def sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for doc_id, group, text in zip(f["doc_id"], f["class"], f["text"]):
                marked = labelled(shingles(text))
                # Documents alike a short one are short, too, and none of their shingles is left out.
                short = len(marked) <= similarity * SAMPLED
                shared = int(np.ceil(similarity * len(marked) - 1e-9)) if short else SHARED
                least = np.sort(_mixed(marked * _MIX))[:SAMPLED].view("int64")
                found.append(pd.DataFrame({"doc_id": doc_id, "class": group, "bucket": least, "rarest": len(least) - shared + 1}))
            yield pd.concat(found) if found else pd.DataFrame({"doc_id": [], "class": [], "bucket": [], "rarest": []}, dtype="int64")

    texts = documents.join(crowded.select("doc_id", "class").distinct().hint("merge"), "doc_id")
    entries = written(texts.mapInPandas(sampled, "doc_id long, class long, bucket long, rarest int"), "entries")
    holders = written(entries.groupBy("bucket").agg(F.count("*").alias("n")), "holders")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "bucket"))
    rare = spread_join(entries, holders, "bucket", "doc_id", holders).withColumn("place", place)
    return written(rare.where("place <= rarest and n > 1").select("bucket", "class", "doc_id").distinct(), "rare")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, entries: int = 20, kept: int = 3) -> DataFrame:
    """Classes of near-duplicate documents.

    Returns one row per document: ``doc_id``, ``class_id`` (smallest
    ``doc_id`` of its class), ``class_size`` and ``kept`` (true for the
    document that stands for its class). Two documents are linked when their
    five-word shingles align to ``similarity`` or more; a class is what links
    connect. With the default sketch, a pair at similarity 0.8 meets in some
    bucket with a probability above 0.9999.

    ``doc_id`` identifies a document. A null, empty or wordless text is in a
    class of its own, and so is a row without ``doc_id``. Texts under five
    words are near-duplicates only of texts with the same words. Other
    columns are ignored.
    """
    named = documents.select("doc_id", "text").where("doc_id is not null")
    members = buckets(named, entries, kept)
    pairs = written(members.where("doc_id != hub").select("doc_id", "hub").distinct(), "pairs")
    # Very common hubs are dealt out: each part has the hub's text and a bounded number of others.
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    others = pairs.join(parts, "hub").select("doc_id", "hub", F.expr("cast(pmod(xxhash64(doc_id), parts) as int)").alias("part"))
    heads = parts.select(F.col("hub").alias("doc_id"), "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # The pairs grow with the documents, so they are never broadcast.
    texts = named.join(others.unionByName(heads).hint("merge"), "doc_id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        mine = group["doc_id"] == group["hub"]
        hubs = [shingles(t) for t in group["text"][mine]]
        others = zip(group["doc_id"][~mine], map(shingles, group["text"][~mine]))
        linked = [i for i, s in others if any(aligned_similarity(h, s, similarity) for h in hubs)]
        return pd.DataFrame({"a": linked, "b": group["hub"].iloc[0]}, dtype="int64")

    links = texts.groupBy("hub", "part").applyInPandas(compare, "a long, b long")
    classes = written(components(links), "classes")

    def compare_all(group: pd.DataFrame) -> pd.DataFrame:
        found = class_links([shingles(t) for t in group["text"]], group["class"].to_numpy(), similarity)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    texts = open_texts(members, classes)
    sizes = class_sizes(texts)
    paired = blocks(texts, sizes.where("rest = 1"))
    crowded = texts.join(sizes.where("rest > 1").select("bucket"), "bucket", "left_semi")
    if not crowded.isEmpty():
        rare = by_rare_shingles(named, crowded, similarity)
        paired = paired.union(blocks(rare, class_sizes(rare)))
    compared = named.join(paired.hint("merge"), "doc_id").groupBy("bucket", "low", "high")
    more = written(compared.applyInPandas(compare_all, "a long, b long"), "more-links")
    if not more.isEmpty():
        classes = written(components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)), "classes")
    counts = classes.groupBy("component").agg(F.count("*").alias("n"))
    sized = spread_join(classes, counts.withColumnRenamed("n", "class_size"), "component", "node", counts)
    classes = sized.select(F.col("node").alias("doc_id"), "component", "class_size")
    return documents.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id",
        F.coalesce("component", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
