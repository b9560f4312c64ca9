"""Test grades, question quality, site sections and homework, on hand-worked made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from retainer.operators import audits, catalogue, engagement, grading

START = dt.datetime(2022, 1, 1)
RESULT = "id long, user_id long, test_id long, question_id long, answer_id long, value string, created_at timestamp_ntz"


def _at(minutes: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def _options(spark):
    rows = [(1, 10, "Yes", True), (2, 10, "No", False), (3, 11, " Список ", True), (4, 12, "x", False)]
    return spark.createDataFrame(rows, "id long, question_id long, value string, is_correct boolean")


def test_grades(spark):
    starts = [(1, 5, 1, _at(-1)), (2, 5, 1, _at(0)), (3, 5, 1, _at(0)), (4, 5, 1, _at(60)), (5, 5, 9, _at(1)), (2, 5, 1, _at(0))]
    answers = [
        (1, 5, 1, 10, 2, None, _at(0)), (2, 5, 1, 10, 1, None, _at(5)),  # corrected later
        (3, 5, 1, 11, None, "список ", _at(6)), (3, 5, 1, 11, None, "список ", _at(6)),  # typed; delivered twice
        (4, 5, 1, 12, None, "  ", _at(7)),  # skipped
        (5, 5, 1, 10, 3, None, _at(60)),  # an option of another question, at the moment the next attempt begins
        (6, 5, 1, 99, 1, None, _at(61)),  # a question of no test
        (7, 6, 1, 10, 1, None, _at(62)),  # a user who never began
    ]
    questions = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (13, 2)], "id long, test_id long")
    frame = grading.grade_attempts(
        spark.createDataFrame(starts, "id long, user_id long, test_id long, created_at timestamp_ntz"),
        spark.createDataFrame(answers, RESULT), questions, _options(spark),
    )
    assert {r["attempt_id"]: tuple(r)[4:] for r in frame.collect()} == {
        2: (3, 0, 0, Decimal("0.00")), 3: (3, 2, 2, Decimal("66.67")), 4: (3, 1, 0, Decimal("0.00")), 5: (0, 0, 0, None),
    }


def test_item_analysis(spark):
    right, wrong = (1, None), (2, None)
    given = {1: (right, (None, "СПИСОК")), 2: (right, (None, "x")), 3: (wrong, (None, None)), 4: (wrong, (None, "список"))}
    rows = [(u * 10 + q, u, 1, 10 + q, *a, _at(u)) for u, pair in given.items() for q, a in enumerate(pair)]
    rows += [rows[0], (90, 3, 1, 10, 1, None, _at(50))]  # a repeated row; a second try does not count
    rows += [(91, 1, 2, 12, None, "x", _at(1))]
    found = {r["question_id"]: tuple(r)[2:] for r in grading.item_analysis(spark.createDataFrame(rows, RESULT), _options(spark)).collect()}
    assert found[10] == (4, 2, Decimal("50.00"), pytest.approx(0.0))
    assert found[11] == (4, 2, Decimal("50.00"), pytest.approx(0.0))
    assert found[12] == (1, 0, Decimal("0.00"), None)


def test_blank_answers_are_skips(spark):
    rows = [(1, 5, 1, 10, None, " ", START), (2, 5, 1, 11, None, None, START), (3, 6, 1, 10, None, "a", START)]
    starts = spark.createDataFrame([(1, 5, 1)], "id long, user_id long, test_id long")
    tests = spark.createDataFrame([(1, "t")], "id long, name string")
    assert tuple(engagement.test_engagement(starts, spark.createDataFrame(rows, RESULT), tests).first()) == (1, "t", 1, 1, 1, 1)


def test_sections(spark):
    pages = [(1, "/Theory/sql?x=/a"), (2, "/#top"), (3, "theory/"), (4, "//Tests")]
    visits = [(1, 7, 1), (1, 7, 1), (2, 7, 3), (3, 8, 2), (4, 7, 99), (5, 50, 4)]  # visit 1 twice; user 50 is not counted
    segments = spark.createDataFrame([(7, "only tests"), (8, "only tests"), (9, "no activity")], "user_id long, activity_type string")
    found = catalogue.sections_by_segment(
        segments, spark.createDataFrame(visits, "id long, user_id long, page_id long"), spark.createDataFrame(pages, "id long, path string")
    )
    assert {tuple(r)[1:4] for r in found.collect()} == {("theory", 2, 1), ("home", 1, 1), ("unknown", 1, 1)}
    assert {str(r["share_users"]) for r in found.collect()} == {"50.00"}


def test_homework(spark):
    homework = [(1, 1, 5, "old", 1, 1), (2, 1, 5, " ", None, 0), (3, 9, 77, None, None, None)]
    tries = [(100, 5, 1), (100, 5, 0), (101, 5, 1), (102, 5, 0), (100, 6, 0)]
    found = catalogue.homework_progress(
        spark.createDataFrame(homework, "id long, company_id long, problem_id long, name string, cost short, bonus short"),
        spark.createDataFrame([(1, "Client")], "id long, name string"),
        spark.createDataFrame([(5, "Sum", 10, 3)], "id long, name string, cost int, bonus int"),
        spark.createDataFrame([(100, 1), (101, 1), (103, 1), (102, None)], "id long, company_id long"),
        spark.createDataFrame([(103, 5)], "user_id long, problem_id long"),
        spark.createDataFrame(tries, "user_id long, problem_id long, is_false int"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, 5, "Client", "Sum", 10, 0, 3, 3, 1, Decimal("33.33")), (9, 77, None, None, None, None, 0, 0, 0, None),
    ]


def test_references_to_rows_of_another_parent(spark):
    child = spark.createDataFrame([(10, 1), (10, 2), (10, 2), (99, 1), (None, 1)], "question_id long, test_id long")
    parent = spark.createDataFrame([(10, 1)], "id long, test_id long")
    assert audits.audit_other_parent(child, "question_id", "test_id", parent, "test_id").first()["violations"] == 2
