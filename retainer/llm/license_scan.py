"""License scan by diagonal voting.

Every pair of neighbouring words of every document is hashed and joined with
the positions of the same pair in a fixed set of templates. Word position minus
template position is the diagonal; a copy of a template puts all its votes on
one diagonal, a lightly edited copy on a few neighbouring ones. Votes are
counted per diagonal, neighbouring diagonals are merged, and a span counts only
if enough of its template is there. Short phrases must be there word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.llm.common import ascii_lower, written

# Listing what belongs to a word is matched about twice as fast as excluding the rest.
WORD = "[0-9a-z\u0080-\U0010FFFF]+"
WORD_IN_ANY_CASE = WORD.replace("a-z", "A-Za-z")

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Standard notices by which works state their license, and its label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

#: Pairs of two such words are too common to vote for a notice.
FUNCTION_WORDS = set("a all an and any are as at by can for from in is it may not of on or that the this to with you".split())


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    exact: bool

    def pairs(self) -> list[tuple[int, str, str]]:
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(self.words, self.words[1:]))]
        return pairs if self.exact else [p for p in pairs if not {p[1], p[2]} <= FUNCTION_WORDS]


TEMPLATES = [Template(v, tuple(k.split()), True) for k, v in PHRASES.items()] + [
    Template(v, tuple(k.split()), False) for k, v in NOTICES.items()
]


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased: runs of digits, letters and non-ASCII characters."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """How many words a text has, without lower-casing it."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_IN_ANY_CASE)).cast("long")


def spans(documents: DataFrame, templates: list[Template] = TEMPLATES, slack: int = 4, coverage: float = 0.6) -> DataFrame:
    """Places where a template stands: ``doc_id``, ``text_key``, ``label``, ``exact``, ``first``, ``last``, ``covered``.

    ``first`` and ``last`` are word positions from 0; ``text_key`` is a hash of
    the text. A notice counts if ``coverage`` of its word pairs are found on
    diagonals no more than ``slack`` apart. Templates need two words or more.
    """
    spark = documents.sparkSession
    rows = [(n, *pair, len(t.pairs()), len(t.words), t.label, t.exact) for n, t in enumerate(templates) for pair in t.pairs()]
    columns = "template int, at int, word string, next string, pairs int, length int, label string, exact boolean"
    known = spark.createDataFrame(rows, columns).withColumn("hash", F.xxhash64("word", "next"))

    listed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    pairs = listed.select("doc_id", "text_key", F.posexplode(F.arrays_zip("w", F.expr("slice(w, 2, size(w))").alias("v"))).alias("pos", "p"))
    pairs = pairs.select("doc_id", "text_key", "pos", F.col("p.w").alias("a"), F.col("p.v").alias("b"), F.xxhash64("p.w", "p.v").alias("hash"))
    # The templates are a fixed list of a few hundred pairs, whatever the size of the corpus.
    votes = pairs.join(F.broadcast(known), "hash").where("a = word and b = next")
    place = ["doc_id", "text_key", "template", "pairs", "length", "label", "exact"]
    votes = votes.select(*place, "pos", (F.col("pos") - F.col("at")).alias("diagonal")).distinct()
    diagonals = votes.groupBy(*place, "diagonal").agg(F.count("*").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    diagonals = written(diagonals, "diagonals")

    phrase = diagonals.where("exact and votes = pairs")
    order = Window.partitionBy(*place).orderBy("diagonal")
    near = diagonals.where("not exact").withColumn("opens", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slack, F.lit(True)))
    near = near.withColumn("run", F.sum(F.col("opens").cast("int")).over(order))
    notice = near.groupBy(*place, "run").agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    notice = notice.where((F.col("votes") >= coverage * F.col("pairs")) & (F.col("last") - F.col("first") <= 2 * F.col("length")))
    columns = ["doc_id", "text_key", "label", "exact", "first", (F.col("last") + 1).alias("last"), F.least(F.lit(1.0), F.col("votes") / F.col("pairs")).alias("covered")]
    return phrase.select(columns).union(notice.select(columns))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License mentions of every document.

    Returns per row ``doc_id``, ``n_words``, ``n_base`` (places of a naming
    phrase), ``first_word`` and ``last_word`` (smallest and largest start of
    one, else null), ``base_labels`` (of phrases), ``labels`` (of notices
    too; both sorted and comma-joined, empty if none) and ``score`` (largest
    part of a template found, 0 if none). A null text counts as empty.
    Repeated rows get equal results; other columns are ignored.
    """
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))
    base = F.when(F.col("exact"), F.col("first"))
    found = spans(documents).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"),
        F.max(base).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("covered").alias("score"),
    )
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), word_count(F.col("text")).alias("n_words"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        joined(F.col("base_labels")).alias("base_labels"),
        joined(F.col("labels")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
