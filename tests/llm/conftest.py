"""Made-up documents with every kind of odd row, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ten", "su", "ra", "vel"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def made_up_rows() -> list[tuple]:
    """Invented texts: plain, copied, nearly copied, sharing a passage, null, empty, very long, with odd characters."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(3, 120)) for _ in range(60)]
    passage = prose(rng, 30)
    texts += [texts[3]] * 25 + [texts[4].upper(), texts[4].title(), texts[4]]
    texts += [f"{prose(rng, 15)} {passage}\n{prose(rng, 12)}" for _ in range(20)]
    base = prose(rng, 150).split()
    for _ in range(30):
        copy = list(base)
        copy[rng.randrange(150)] = "changed"
        texts.append(" ".join(copy))
    texts += [None, None, "", "", " ", "\n\t ", "a", "É é ÀB àb", "  two  blanks \n and more ", "日本語 \U0001f600 x\x00y", "▁  ", "<s> </s> <|endoftext|>"]
    texts += [prose(rng, 9000), f"{passage} {passage} {passage}", "x" * 5000]
    rows = [(i, t, None if i % 7 == 0 else "ka" if i % 2 else "lo", None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}", "clash", 1) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "no id at all", None, None, None, None)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
