"""Chat formatting: conversations of typed content parts as one training text each.

A message consists of parts: text, images, audio and documents. A visitor turns
each part into what stands in the text. Text is shown as it is; of anything
else only a placeholder is shown, in its place, while the reference to the
attachment and the number of tokens that it expands to are recorded.

The text reads ``<|turn|>role<|text|>...<|image|>...<|end|>`` for each message.
Control strings begin with ``<|``. Where a text or a role contains ``<``, any
number of backslashes and ``|``, one more backslash is put in, and taken out
again on reading, so every text comes back unchanged.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
KINDS = ("text", "image", "audio", "document")
PART = "struct<kind:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>"


def escaped(text: Column) -> Column:
    """``text`` without control strings; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


class PartVisitor:
    """What each kind of part becomes: a method per kind gives the tokens that a part of it expands to.

    Sizes that are null count as 1. A part of any other kind is shown as text.
    """

    def __init__(self, patch: int = 28, audio_tokens_per_second: float = 12.5, tokens_per_page: int = 800):
        self.patch, self.audio_rate, self.page = patch, audio_tokens_per_second, tokens_per_page

    def image(self, part: Column) -> Column:
        return F.ceil(self._size(part["width"]) / self.patch) * F.ceil(self._size(part["height"]) / self.patch)

    def audio(self, part: Column) -> Column:
        return F.ceil(self._size(part["seconds"]) * self.audio_rate)

    def document(self, part: Column) -> Column:
        return self._size(part["pages"]) * self.page

    @staticmethod
    def _size(value: Column) -> Column:
        return F.coalesce(value, F.lit(1))

    def visit(self, part: Column) -> Column:
        """The part as ``struct<shown, reads, attachment>``; ``reads`` is the length of its text, null for attachments."""
        attached = [k for k in KINDS if k != "text"]
        is_text = ~F.coalesce(part["kind"].isin(attached), F.lit(False))
        tokens = F.coalesce(*[F.when(part["kind"] == k, getattr(self, k)(part).cast("long")) for k in attached])
        text = escaped(part["text"])
        return F.struct(
            F.when(is_text, F.concat(F.lit("<|text|>"), text)).otherwise(F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).alias("shown"),
            F.when(is_text, F.char_length(text)).alias("reads"),
            F.when(~is_text, F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), tokens.alias("tokens"))).alias("attachment"),
        )


def text_part(text: Column) -> Column:
    """A message of plain text as its only part."""
    given = {"kind": F.lit("text"), "text": text}
    names = [field.split(":") for field in PART[len("struct<") : -1].split(",")]
    return F.array(F.struct(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in names]))


def _text_spans(shown: Column) -> Column:
    """Where the texts of a message's parts lie, as ``(start, end)`` from the first part on."""
    ends = lambda done, part: F.struct(
        (done["at"] + F.char_length(part["shown"])).alias("at"),
        F.when(part["reads"].isNull(), done["spans"])
        .otherwise(F.concat(done["spans"], F.array(F.struct((done["at"] + F.char_length(part["shown"]) - part["reads"]).alias("start"), (done["at"] + F.char_length(part["shown"])).alias("end")))))
        .alias("spans"),
    )
    none = F.struct(F.lit(0).cast("int").alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(shown, none, ends, lambda done: done["spans"])


def format_conversations(messages: DataFrame, learned: Collection[str] = ("assistant",), visitor: PartVisitor | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss``, ``attachments`` and ``expanded_tokens``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    ``PART``. ``loss`` lists the spans of ``formatted`` (code points, end
    exclusive) to learn from: the texts of the roles ``learned``, without
    control strings or placeholders. ``attachments`` has the kind, reference
    and expanded tokens of each placeholder in order; ``expanded_tokens`` is
    their sum.

    Messages are in order of ``turn``, null first; equal turns in order of role,
    then content. Null roles and texts count as empty, a null or empty ``parts``
    as a message without content. Repeated rows are messages of their own. Rows
    without ``conv_id`` form one conversation. An empty table gives no rows;
    other columns are ignored. A conversation must fit into a task's memory,
    as its text is one value.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    shown = messages.select("conv_id", "turn", "role", F.transform(parts, visitor.visit).alias("shown"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")))
    rows = shown.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat(head, F.array_join("shown.shown", ""), F.lit(END)).alias("message"),
        F.when(F.col("role").isin(*learned), F.struct(F.char_length(head).alias("head"), _text_spans(F.col("shown")).alias("spans"))).alias("loss"),
        F.filter("shown.attachment", lambda a: a.isNotNull()).alias("attachments"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "message")
    ends = F.sum(F.char_length("message")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("at", ends - F.char_length("message"))
    begin = F.col("at") + F.col("loss.head")
    spans = F.transform("loss.spans", lambda s: F.struct((begin + s["start"]).alias("start"), (begin + s["end"]).alias("end")))
    spans = F.coalesce(spans, F.array().cast("array<struct<start:long,end:long>>"))
    inside = placed.select("conv_id", F.struct("at", "message", spans.alias("loss"), "attachments").alias("m"))
    whole = inside.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("m"))
    return whole.select(
        "conv_id",
        F.array_join("m.message", "").alias("formatted"),
        F.flatten("m.loss").alias("loss"),
        F.flatten("m.attachments").alias("attachments"),
        F.aggregate(F.flatten("m.attachments"), F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"),
    )


def read_messages(formatted: Column) -> Column:
    """The messages of a formatted conversation: ``array<struct<role, parts>>``, each part a ``(kind, text)``.

    The text of an attachment is empty.
    """
    part = lambda p: F.struct(F.regexp_extract(p, r"^<\|(\w+)\|>", 1).alias("kind"), unescaped(F.regexp_replace(p, r"^<\|\w+\|>", "")).alias("text"))
    pieces = lambda message: F.split(message, r"(?=<\|(?:" + "|".join(KINDS) + r")\|>)")
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda m: m != "")
    return F.transform(
        messages,
        lambda m: F.struct(
            unescaped(F.regexp_replace(F.get(pieces(m), F.lit(0)), r"^<\|turn\|>", "")).alias("role"),
            F.transform(F.filter(pieces(m), lambda p, i: i > 0), part).alias("parts"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All texts under the loss mask, as they were before formatting, joined."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")
