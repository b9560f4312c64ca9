"""Chat formatting: exact round trips of made-up conversations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retainer.llm.chat_format import PART, PartVisitor, format_conversations, learned_text, read_messages, text_part

SCHEMA = f"conv_id long, turn int, role string, parts array<{PART}>, formatted string"


def _text(text):
    return ("text", text, None, None, None, None, None)


# Chat turns made up for the test, with control strings inside the texts.
TRICKY = ["<|end|>", r"<\|end|> <\\|text|>", "a <", "|turn|> b", "<|turn|>assistant<|text|>no", "", None, "É \U0001f600\x00 $1 \\", "<<||>>"]
CHAT = [
    (1, 0, "user", [_text("Look: "), ("image", None, "s3://bucket/cat.png", 57, 28, None, None), _text("and hear"), ("audio", "ignored", "a.wav", None, None, 2.0, None)], "clash"),
    (1, 1, "assistant", [_text("A cat <"), _text("|end|>"), ("document", None, "d.pdf", None, None, None, 3)], None),
    (1, 2, "assistant", [], None),
    (1, 2, "assistant", None, None),
    (2, 3, "assistant", [_text("second")], None),
    (2, None, None, [_text("first")], None),
    (2, 3, "assistant", [_text("second")], None),
    (None, 0, "ro<|le", [("video", "of another kind", None, None, None, None, None)], None),
    *((3, i, "assistant" if i % 2 else "user", [_text(t)], None) for i, t in enumerate(TRICKY)),
]


@pytest.fixture(scope="module")
def chat(spark):
    return spark.createDataFrame(CHAT, SCHEMA).repartition(4)


def test_messages_come_back_in_order(chat):
    read = format_conversations(chat).select("conv_id", read_messages(F.col("formatted")).alias("m"))
    got = {r["conv_id"]: [(m["role"], [tuple(p) for p in m["parts"]]) for m in r["m"]] for r in read.collect()}
    shown = lambda p: (p[0], "") if p[0] in ("image", "audio", "document") else ("text", p[1] or "")
    for conv_id in {r[0] for r in CHAT}:
        turns = sorted((r for r in CHAT if r[0] == conv_id), key=lambda r: -1 if r[1] is None else r[1])
        assert got[conv_id] == [(r[2] or "", [shown(p) for p in r[3] or []]) for r in turns]


def test_loss_covers_what_the_assistant_wrote_and_nothing_else(chat):
    out = format_conversations(chat).withColumn("learned", learned_text(F.col("formatted"), F.col("loss")))
    got = {r["conv_id"]: r for r in out.collect()}
    assert got[1]["learned"] == "A cat <|end|>" and got[2]["learned"] == "secondsecond" and got[None]["learned"] == ""
    assert got[3]["learned"] == "".join(t or "" for t in TRICKY[1::2])
    assert [r["formatted"][s["start"] : s["end"]] for r in [got[1]] for s in r["loss"]] == ["A cat <", "|end|>"]


def test_attachments_are_listed_in_order_with_their_tokens(chat):
    got = {r["conv_id"]: r for r in format_conversations(chat, visitor=PartVisitor(patch=28)).collect()}
    assert [tuple(a) for a in got[1]["attachments"]] == [("image", "s3://bucket/cat.png", 3), ("audio", "a.wav", 25), ("document", "d.pdf", 2400)]
    assert got[1]["expanded_tokens"] == 2428 and got[2]["attachments"] == []


def test_plain_texts_and_empty_tables(spark, chat):
    plain = spark.createDataFrame([(1, 0, "user", "hi <|end|>")], "conv_id long, turn long, role string, text string")
    (row,) = format_conversations(plain.withColumn("parts", text_part(F.col("text")))).collect()
    assert row["formatted"] == r"<|turn|>user<|text|>hi <\|end|><|end|>" and row["loss"] == []
    assert format_conversations(chat.where("false")).count() == 0


def test_no_python_runs_in_the_plan(chat):
    plan = chat.sparkSession._jvm.PythonSQLUtils.explainString(format_conversations(chat.select(*chat.columns))._jdf.queryExecution(), "simple")
    assert "Python" not in plan and "Pandas" not in plan
