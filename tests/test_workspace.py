"""Stages are written once per session and input, reused, and rebuilt after release."""

from __future__ import annotations

import tempfile

import pytest

from retainer.sources.workspace import input_key, release_stages, stage


def test_stage_is_built_once_and_released(spark):
    root = tempfile.mkdtemp(prefix="run-stage-key-")
    builds = []

    def build():
        builds.append(1)
        return spark.range(5).withColumnRenamed("id", "user_id")

    first = stage(spark, "probe", root, build)
    again = stage(spark, "probe", root, build)
    assert len(builds) == 1
    assert sorted(r.user_id for r in again.collect()) == list(range(5)) == sorted(r.user_id for r in first.collect())
    release_stages(spark, root)
    stage(spark, "probe", root, build)
    assert len(builds) == 2
    release_stages(spark, root)


def test_released_stages_can_take_their_files_along(spark):
    kept, gone = (tempfile.mkdtemp(prefix="run-stage-files-") for _ in range(2))
    frames = {root: stage(spark, "probe", root, lambda: spark.range(3)) for root in (kept, gone)}
    release_stages(spark, gone, files=True)
    assert frames[kept].count() == 3
    with pytest.raises(Exception, match="(?i)exist"):
        frames[gone].collect()
    release_stages(spark, kept)
    assert frames[kept].count() == 3


def test_stage_follows_its_input(spark):
    root = tempfile.mkdtemp(prefix="run-stage-input-")
    build = lambda: spark.read.parquet(f"{root}/t.parquet")
    spark.range(3).write.parquet(f"{root}/t.parquet")
    first = stage(spark, "rows", root, build)
    spark.range(4).write.mode("append").parquet(f"{root}/t.parquet")
    assert stage(spark, "rows", root, build).count() == 7
    assert first.count() == 3


def test_input_keys_separate_roots():
    assert input_key("/data/a") != input_key("/data/b")
    assert input_key("/data/a/") == input_key("/data/a")
