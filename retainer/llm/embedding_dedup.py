"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Equal vectors are merged first. In each of several tables a vector's signs
against random hyperplanes name its bucket; vectors that share a bucket are
compared by exact cosines in double precision. A pair that meets in several
tables counts in the first one only, so links are counted without listing
pairs. Large buckets are cut into blocks, compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.llm.common import written
from retainer.operators.graph import components

BLOCK = 1024
ROWS_PER_BUCKET = 64


def tables_and_bits(rows: int, cosine: float, missed: float = 1e-3) -> tuple[int, int]:
    """So many bits that buckets stay small, and so many tables that a pair at ``cosine`` is ``missed`` that rarely."""
    bits = min(60, max(6, math.ceil(math.log2(max(1, rows) / ROWS_PER_BUCKET))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(missed) / math.log1p(-meet)), bits


def link_vectors(embeddings: DataFrame, cosine: float = 0.95, seed: int = 3) -> DataFrame:
    """Links between vectors whose cosine is ``cosine`` or more, and what they connect.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable, itself included) and
    ``kept`` (whether it is its component's smallest). Vectors that are null,
    empty, zero or hold null or non-finite components, and rows without
    ``vec_id``, link with nothing; vectors of different lengths never link.
    ``vec_id`` identifies a vector. Other columns are ignored.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    sound = F.col("vec_id").isNotNull() & (F.size("v") > 0) & finite & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    usable = rows.where("sound")
    merged = written(usable.groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    count = merged.count()
    tables, bits = tables_and_bits(count, cosine)

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for f in frames:
            for length, g in f.groupby(f["v"].map(len)):
                if length not in planes:
                    planes[length] = np.random.default_rng([seed, length]).standard_normal((length, tables * bits))
                signs = (np.stack(g["v"]) @ planes[length] > 0).reshape(len(g), tables, bits)
                keys = signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))
                yield pd.DataFrame({"rep": g["rep"], "copies": g["copies"], "v": g["v"], "keys": list(keys)})

    keyed = written(merged.mapInPandas(hashed, "rep long, copies long, v array<double>, keys array<long>"), "keys")
    members = keyed.select("rep", "copies", "v", "keys", F.size("v").alias("length"), F.posexplode("keys").alias("table", "key"))
    bucket = ["length", "table", "key"]
    sizes = members.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select(*bucket, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, bucket).withColumn("mine", F.expr("cast(pmod(xxhash64(rep), blocks) as int)"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["v"])
        vectors = vectors / np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        keys, mine, table = np.stack(group["keys"]), group["mine"].to_numpy(), int(group["table"].iloc[0])
        links = vectors @ vectors.T >= cosine
        np.fill_diagonal(links, False)
        if group["low"].iloc[0] != group["high"].iloc[0]:
            links &= mine[:, None] != mine[None, :]
        i, j = np.nonzero(links)
        new = ~(keys[i, :table] == keys[j, :table]).any(1)
        i, j = i[new], j[new]
        copies, reps = group["copies"].to_numpy(), group["rep"].to_numpy()
        linked = np.bincount(i, copies[j], len(group)).astype("int64")
        # One link to a smaller vector for each that has any would not keep all connected; a spanning tree does.
        root = np.arange(len(group))
        while len(i) and (root[i] != root[j]).any():
            np.minimum.at(root, root[i], root[j])
            root = root[root]
        while (root != root[root]).any():
            root = root[root]
        some = linked > 0
        return pd.DataFrame({"rep": reps[some], "linked": linked[some], "to": reps[root[some]]})

    links = members.groupBy(*bucket, "low", "high").applyInPandas(compare, "rep long, linked long, to long")
    links = written(links, "links")
    joined = components(links.select(F.col("rep").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("linked").alias("linked"))
    groups = merged.join(counts, "rep", "left").join(joined.withColumnRenamed("node", "rep"), "rep", "left")
    groups = groups.select(
        "v", F.coalesce("component", "rep").alias("component_id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = usable.join(groups, "v").select("vec_id", "n_links", "component_id")
    rest = rows.where("not sound").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
