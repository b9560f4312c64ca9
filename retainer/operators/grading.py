"""Grades of test attempts and the quality of test questions, from the raw answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.expressions import is_blank, pct, trimmed


def _plain(text: str) -> Column:
    return F.lower(trimmed(text))


def correct_options(testanswer: DataFrame) -> DataFrame:
    """Per question: ids and texts of its correct options, a handful each."""
    return testanswer.where("is_correct").groupBy("question_id").agg(
        F.collect_set("id").alias("_ids"), F.collect_set(_plain("value")).alias("_texts")
    )


def _is_correct() -> Column:
    """Whether ``answer_id`` or the typed ``value`` names a correct option of the row's question."""
    chosen = F.array_contains("_ids", F.col("answer_id"))
    typed = ~is_blank("value") & F.array_contains("_texts", _plain("value"))
    return F.coalesce(chosen, F.lit(False)) | F.coalesce(typed, F.lit(False))


def grade_attempts(teststart: DataFrame, testresult: DataFrame, testquestion: DataFrame, testanswer: DataFrame) -> DataFrame:
    """Questions, answers, correct answers and score of each test attempt.

    Attempts begun before the first logged answer are left out. An answer
    belongs to the user's latest attempt at its test begun by then; of several
    answers to one question in an attempt, the latest counts. Questions not
    listed under the test are ignored. Attempts and answers are ordered per
    (user, test), so one user's history is spread over their tests. Repeated
    rows change nothing.
    """
    begin = testresult.agg(F.min("created_at")).scalar()
    attempts = teststart.where(F.col("created_at") >= begin).groupBy("id").agg(
        F.min("user_id").alias("user_id"), F.min("test_id").alias("test_id"), F.min("created_at").alias("ts")
    )
    answers = testresult.select(
        "user_id", "test_id", F.col("created_at").alias("ts"), F.col("id").alias("answer"), "question_id", "answer_id", "value"
    )
    order = Window.partitionBy("user_id", "test_id").orderBy("ts", F.col("answer").isNotNull(), "id")
    events = attempts.unionByName(answers, allowMissingColumns=True)
    placed = events.withColumn("attempt_id", F.last("id", ignorenulls=True).over(order)).where("answer is not null and attempt_id is not null")

    listed = testquestion.select(F.col("id").alias("question_id"), "test_id").distinct()
    latest = placed.join(listed, ["question_id", "test_id"]).groupBy("attempt_id", "question_id").agg(
        F.max(F.struct("ts", "answer", "answer_id", "value")).alias("_last")
    )
    judged = latest.select("attempt_id", "question_id", "_last.answer_id", "_last.value").join(correct_options(testanswer), "question_id", "left")
    marks = judged.groupBy("attempt_id").agg(
        F.count_if(F.col("answer_id").isNotNull() | ~is_blank("value")).alias("answered"), F.count_if(_is_correct()).alias("correct")
    )
    totals = listed.groupBy("test_id").agg(F.count("*").alias("questions"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (
        attempts.withColumnRenamed("id", "attempt_id").join(marks, "attempt_id", "left").join(totals, "test_id", "left")
        .select(
            "attempt_id", "user_id", "test_id", F.col("ts").alias("started_at"),
            count("questions").alias("questions"), count("answered").alias("answered"), count("correct").alias("correct"),
            pct(count("correct"), "questions").alias("score"),
        )
    )


def item_analysis(testresult: DataFrame, testanswer: DataFrame) -> DataFrame:
    """How hard each test question is, and whether it separates strong from weak users.

    A user's first answer to a question counts; a skipped question is wrong.
    ``discrimination`` is the correlation between answering the question
    correctly and the number of other questions of the test answered
    correctly, from exact sums; null where one of them never varies.
    """
    firsts = testresult.groupBy("user_id", "test_id", "question_id").agg(
        F.min(F.struct("created_at", "id", "answer_id", "value")).alias("_first")
    )
    judged = firsts.select("user_id", "test_id", "question_id", "_first.answer_id", "_first.value").join(
        correct_options(testanswer), "question_id", "left"
    ).select("user_id", "test_id", "question_id", _is_correct().cast("long").alias("_x"))
    others = F.sum("_x").over(Window.partitionBy("user_id", "test_id")) - F.col("_x")
    sums = judged.withColumn("_y", others).groupBy("test_id", "question_id").agg(
        F.count("*").alias("users"), F.sum("_x").alias("correct"), F.sum("_y").alias("_sy"),
        F.sum(F.col("_y") * F.col("_y")).alias("_syy"), F.sum(F.col("_x") * F.col("_y")).alias("_sxy"),
    )
    n, sx, sy, syy, sxy = (F.col(c).cast("decimal(38,0)") for c in ("users", "correct", "_sy", "_syy", "_sxy"))
    varies_x, varies_y = n * sx - sx * sx, n * syy - sy * sy
    correlation = (n * sxy - sx * sy).cast("double") / (F.sqrt(varies_x.cast("double")) * F.sqrt(varies_y.cast("double")))
    return sums.select(
        "test_id", "question_id", "users", "correct", pct("correct", "users").alias("correct_rate"),
        F.when((varies_x > 0) & (varies_y > 0), correlation).alias("discrimination"),
    )
