"""The pipeline keeps one document of each text and leaves clean ones alone."""

from __future__ import annotations

import random

import corpus_pipeline
from retainer.llm.near_dedup import near_duplicates


def test_all_stages(spark, rows, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    # The credential is made up for the test.
    more = [(500, "this one holds a secret: abcdefgh12345678 and ends", "lo", None, 50)]
    docs = spark.createDataFrame([(r[0], r[1], r[2], r[3], len(r[1] or "")) for r in rows] + more, schema)
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept.append(stage(spark, kept[-1], "").persist())
        assert kept[-1].columns == docs.columns
    letters = [r for r in rows if any(c.isalpha() for c in r[1] or "")]
    assert kept[1].count() == len(letters) + 1
    assert kept[2].count() == len({r[1].lower() for r in letters}) + 1
    classes = near_duplicates(kept[2]).select("class_id").where("class_id is not null").distinct().count()
    assert kept[3].where("doc_id is not null").count() == classes < kept[2].count()
    assert kept[4].count() == kept[3].count()
    assert kept[4].where("doc_id = 500").first()["text"] == "this one holds a [secret] and ends"
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == kept[4].select("doc_id").distinct().count()


def test_empty_table(spark, empty):
    docs = empty
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_long_texts_in_a_language_that_was_not_learned_go(spark):
    """Made-up languages: two are labelled, the third is not; short texts of it stay."""
    rng = random.Random(1)
    speak = lambda syllables, n: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
    one, two, three = ["ka", "lo", "mi", "ten"], ["ush", "erg", "ild", "onk"], ["xyz", "qwv", "jjh", "bfp"]
    rows = [(i, speak((one, two)[i % 2], 60), ("one", "two")[i % 2], "clash") for i in range(200)]
    rows += [(1000, speak(three, 60), None, None), (1001, speak(three, 2), None, None), (1002, None, None, None), (1003, "12 34", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    kept = corpus_pipeline.recognised_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(200), 1001}
