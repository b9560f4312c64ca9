"""Sharding: equal shards, gapless slots, and the mixture of sources in each."""

from __future__ import annotations

import zlib
from collections import Counter

from retainer.llm.sharding import interleave


def test_every_shard_matches_the_mixture(documents, rows, empty):
    found = interleave(documents, shards=4).collect()
    key = lambda i, t, s: (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), s)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"], r["source"]) for r in found) == Counter(key(r[0], r[1], r[3]) for r in rows)
    sizes = Counter(r["shard"] for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and sorted(sizes) == [0, 1, 2, 3]
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size))
    for source, total in Counter(r[3] for r in rows).items():
        for shard in sizes:
            assert abs(sum(r["shard"] == shard and r["source"] == source for r in found) - total / 4) <= 1.5
    assert interleave(empty).count() == 0


def test_same_seed_same_shards(documents):
    place = lambda df: sorted(map(tuple, interleave(df).collect()), key=str)
    assert place(documents) == place(documents.repartition(3))
