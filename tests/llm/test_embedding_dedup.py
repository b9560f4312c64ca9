"""Embedding links against all pairs of cosines."""

from __future__ import annotations

import numpy as np

from retainer.llm import embedding_dedup
from retainer.llm.embedding_dedup import link_vectors


def _rows():
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    vectors = [*base, *(base[0] + 0.05 * rng.standard_normal((60, 16))), *(base[1:9] + 0.2 * rng.standard_normal((8, 16))), *([base[5]] * 20), 3 * base[5]]
    rows = [(i, [float(x) for x in np.float32(v)], "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    return rows + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(None, rows[0][1], None)]


def _check(spark):
    rows = _rows()
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept string")).collect()}
    assert len(found) == len(rows)
    sound = [r for r in rows if r[0] is not None and r[0] < 1000]
    v = np.array([r[1] for r in sound])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = v @ v.T >= 0.95
    np.fill_diagonal(links, False)
    root = np.arange(len(v))
    for _ in range(len(v)):
        root = np.minimum(root, np.where(links, root[None, :], len(v)).min(1))
    assert [found[r[0]]["n_links"] for r in sound] == links.sum(1).tolist()
    assert [found[r[0]]["component_id"] for r in sound] == root.tolist()
    assert all(found[i]["kept"] == (found[i]["component_id"] == i) for i in range(len(sound)))
    assert all(r["n_links"] == 0 and r["component_id"] == i and r["kept"] for i, r in found.items() if i is None or i >= 1000)


def test_all_links_are_found(spark):
    _check(spark)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 10)
    _check(spark)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
