"""Near-duplicates against all pairs, and the alignment against a plain one."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from retainer.llm import near_dedup
from retainer.llm.near_dedup import aligned_similarity, near_duplicates, shingles, sketch
from retainer.llm.words import word_hashes


def _plain(a, b) -> float:
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1] / max(1, len(a) + len(b) - best[-1][-1])


def test_banded_alignment_equals_the_full_one():
    rng = random.Random(2)
    for _ in range(300):
        a = [rng.randrange(30) for _ in range(rng.randint(1, 40))]
        b = [x for x in a if rng.random() > 0.1]
        for _ in range(rng.randint(0, 3)):
            b.insert(rng.randint(0, len(b)), rng.randrange(30))
        full = _plain(a, b)
        found = aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
        assert found == (full if b and full >= 0.8 else 0)


def test_alignment_leaves_out_only_what_matches_nothing():
    """Edits all over a sequence, with shingles of its own and with some that stand elsewhere, too."""
    rng = random.Random(5)
    alike = 0
    for _ in range(300):
        a = [rng.randrange(rng.choice([12, 10**9])) for _ in range(rng.randint(1, 60))]
        b = list(a)
        for _ in range(rng.randint(0, 5)):
            b[rng.randrange(len(b))] = rng.choice([rng.randrange(10**9), rng.choice(a)])
        full = _plain(a, b)
        found = aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
        assert found == (full if full >= 0.8 else 0)
        alike += found > 0
    assert 0 < alike < 300
    a = np.arange(100, dtype=np.uint64)
    b = a.copy()
    b[10::40] += np.uint64(1000)
    ends = [x.tolist() for x in near_dedup.without_equal_ends(a, b)]
    assert ends == [a[10:91].tolist(), b[10:91].tolist()]
    assert [len(x) for x in near_dedup.without_equal_ends(a[:3], a)] == [0, 97]


def test_classes_are_those_of_all_pairs(documents, rows, empty):
    found = {r["doc_id"]: r for r in near_duplicates(documents).collect()}
    texts = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    root = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if root[a] != root[b] and aligned_similarity(texts[a], texts[b]) >= 0.8:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    assert {i: found[i]["class_id"] for i in texts} == root
    assert all(found[i]["kept"] == (i == root[i]) for i in texts)
    assert found[None]["kept"] and found[None]["class_id"] is None
    assert near_duplicates(documents).count() == len(rows)
    assert near_duplicates(empty).count() == 0


def test_sketch_depends_on_order():
    a = np.arange(1, 40, dtype=np.uint64)
    same = sketch(a, 50, 3) == sketch(np.concatenate([a[20:], a[:20]]), 50, 3)
    assert 0 < same.sum() < 50 and (sketch(a, 50, 3) == sketch(a.copy(), 50, 3)).all()


def _plain_sketch(sequence: np.ndarray, entries: int, kept: int) -> list[int]:
    marked, out = near_dedup.labelled(sequence), []
    for i in range(entries):
        ranks = near_dedup._mixed(marked ^ np.array([i + 1], np.uint64) * near_dedup._MIX)
        value = i
        for at in sorted(np.argsort(ranks)[:kept].tolist()):
            value = ((value ^ int(marked[at])) * 0x9E3779B97F4A7C15 + 1) % 2**64
            value ^= value >> 32
        out.append(value)
    return out


def test_sketch_ranks_all_shingles_however_many():
    """Sequences shorter than a sketch keeps, with repeats, and longer than what is ranked in one go."""
    draw = np.random.default_rng(6)
    for size, different in ((1, 9), (2, 1), (3, 9), (50, 7), (700, 10**9), (near_dedup._RANKED + 5, 10**9)):
        sequence = draw.integers(0, different, size).astype(np.uint64)
        assert sketch(sequence, 20, 3).tolist() == _plain_sketch(sequence, 20, 3)
        seen = {}
        before = [seen.update({x: seen.get(x, -1) + 1}) or seen[x] for x in sequence.tolist()]
        assert near_dedup.occurrences(sequence).tolist() == before


def test_words_are_hashed_alike_wherever_they_stand():
    first, second = word_hashes("one two\tone\nТwo \ud800 two"), word_hashes("two  one")
    assert first[0] == first[2] == second[1] and first[1] == first[5] == second[0]
    assert len(set(first.tolist())) == 4
    assert len(word_hashes(None)) == len(word_hashes("")) == len(word_hashes(" \n")) == 0


def test_links_through_a_document_that_is_not_the_smallest(spark):
    """Made-up variants that are all alike one original, the last document, but not one another."""
    draw = np.random.default_rng(2)
    original = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(40):
        words = list(original)
        for at in draw.choice(np.arange(5, 115, 10), 2, replace=False):
            words[at] = f"other{i}"
        texts.append(" ".join(words))
    texts.append(" ".join(original))
    alike = [aligned_similarity(shingles(texts[-1]), shingles(t)) for t in texts]
    assert min(alike) >= 0.8 and aligned_similarity(shingles(texts[0]), shingles(texts[1])) == 0
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["class_id"] for r in rows} == {0}


def test_variants_alike_one_another_but_not_the_most_typical_one(spark):
    """Made-up variants of one text, with similarities around 0.8, against all pairs."""
    draw = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(300)], object)
    texts = []
    for i in range(400):
        variant = words.copy()
        at = draw.choice(300, draw.integers(3, 7), replace=False)
        variant[at] = [f"other{i}x{n}" for n in range(len(at))]
        texts.append(variant)
    same = np.array([np.lib.stride_tricks.sliding_window_view(t == words, 5).all(1) for t in texts], int)
    shared = same @ same.T  # no word is used twice, so shared runs of words stand at equal places
    alike = shared / (2 * same.shape[1] - shared) >= 0.8
    classes = np.arange(len(texts))
    while (least := np.where(alike | np.eye(len(texts), dtype=bool), classes, len(texts)).min(1)).tolist() != classes.tolist():
        classes = least
    rows = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert 1 < len(set(classes.tolist())) < 400
    assert {r["doc_id"]: r["class_id"] for r in rows} == dict(enumerate(classes.tolist()))


def test_blocks_cover_every_pair_in_different_classes(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    classes = [0] * 11 + [11] * 4 + [15, 16, 17]
    members = spark.createDataFrame([(7, i, i, -1, -1) for i in range(18)], "bucket long, doc_id long, print long, hub long, hub_print long")
    known = spark.createDataFrame(list(enumerate(classes[:15])), "node long, component long")
    blocks, texts = {}, near_dedup.open_texts(members, known)
    for r in near_dedup.blocks(texts, near_dedup.class_sizes(texts)).collect():
        assert r["class"] == classes[r["doc_id"]]
        blocks.setdefault((r["low"], r["high"]), []).append(r["doc_id"])
    met = {p for b in blocks.values() for p in combinations(sorted(b), 2)}
    assert {(a, b) for a, b in combinations(range(18), 2) if classes[a] != classes[b]} <= met
    assert len(blocks) > 3


def _half_boilerplate(documents: int) -> list[tuple[int, str]]:
    """Made-up documents: half of each is a notice that all share; every tenth is a near copy of the one before."""
    draw = np.random.default_rng(documents)
    notice = " ".join(f"notice{i}" for i in range(60))
    texts = []
    for i in range(documents):
        own = texts[-1].split()[60:-1] + ["changed"] if i % 10 == 9 else [f"w{w}" for w in draw.integers(0, 10**6, 60)]
        texts.append(f"{notice} {' '.join(own)}")
    return list(enumerate(texts))


def test_shared_boilerplate_costs_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    seen = []
    plain = near_dedup.blocks
    monkeypatch.setattr(near_dedup, "blocks", lambda *a: seen.append(plain(*a)) or seen[-1])
    rows = {}
    for size in (500, 1000):
        seen.clear()
        found = near_duplicates(spark.createDataFrame(_half_boilerplate(size), "doc_id long, text string")).collect()
        assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - (i % 10 == 9) for i in range(size)}
        assert len(seen) == 2  # crowded buckets were found
        rows[size] = sum(b.count() for b in seen)
    assert rows[1000] <= 2.5 * rows[500] + 100, rows


def test_alike_documents_of_crowded_buckets_share_a_rare_shingle(spark):
    """Made-up texts of all lengths, each with a copy at a similarity just above 0.8."""
    draw = np.random.default_rng(9)
    rows, pairs = [], []
    for i in range(0, 400, 2):
        words = [f"w{w}" for w in draw.integers(0, 5000, int(draw.choice([12, 50, 66, 70, 90, 400, 2000])))]
        copy, at = list(words), list(range(len(words)))
        while True:
            changed = list(copy)
            changed[int(draw.choice(at))] = "changed"
            if not aligned_similarity(shingles(" ".join(words)), shingles(" ".join(changed))):
                break
            copy = changed
            if sum(w == "changed" for w in copy) > len(words) // 20:
                break
        rows += [(i, " ".join(words)), (i + 1, " ".join(copy))]
        pairs.append((i, i + 1))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    crowded = spark.createDataFrame([(1, i, i) for i, _ in rows], "bucket long, class long, doc_id long")
    met = {}
    for r in near_dedup.by_rare_shingles(documents, crowded).collect():
        met.setdefault(r["bucket"], set()).add(r["doc_id"])
    together = {p for b in met.values() for p in combinations(sorted(b), 2)}
    assert set(pairs) <= together
