"""Language identification: held-out accuracy, and texts without letters."""

from __future__ import annotations

import random

from retainer.llm.language_id import UNDETERMINED, fit, identify_languages, ngrams

SYLLABLES = {"xx": ["sch", "ein", "ung", "ver"], "yy": ["ción", "que", "os", "ñe"], "zz": ["eau", "tre", "oui", "les"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang := rng.choice(sorted(SYLLABLES)), rng.randint(2, 60)), lang) for i in range(400)]
    truth = {i: lang for i, _, lang in rows}
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    held_out = [r for r in found if r["held_out"]]
    assert len(found) == 400 and 60 < len(held_out) < 140
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_rows(documents, rows, empty):
    found = identify_languages(documents).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        letters = any(c.isalpha() for c in texts[r["doc_id"]] or "")
        assert (r["lang_pred"] == UNDETERMINED) == (not letters)
    assert identify_languages(empty).count() == 0


def test_without_labels_nothing_is_determined(documents):
    found = identify_languages(documents.drop("lang").selectExpr("*", "cast(null as string) lang"))
    assert {r["lang_pred"] for r in found.collect()} == {UNDETERMINED}


def test_ngrams_ignore_case_and_everything_but_letters():
    assert ngrams("Ab, c!").tolist() == ngrams("ab 12 C").tolist()
    assert len(ngrams("12 !")) == len(ngrams(None)) == 0
    assert fit([]).languages == ()
