"""Jobs on what the site offers: tests and their questions, pages, clients' homework.

Each takes ``(spark, root)`` and reads the raw tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.operators import audits, catalogue, grading, segments
from retainer.plans import stages
from retainer.sources.tables import Tables

# (child table, column, parent table): references into the content tables.
CONTENT_REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("userentry", "page_id", "page"),
    ("problem", "page_id", "page"),
    ("test", "page_id", "page"),
    ("testquestion", "test_id", "test"),
    ("testresult", "question_id", "testquestion"),
    ("testanswer", "question_id", "testquestion"),
    ("testresult", "answer_id", "testanswer"),
    ("problem_to_company", "company_id", "company"),
    ("problem_to_company", "problem_id", "problem"),
)


def grade_test_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Questions, answers, correct answers and score of every test attempt."""
    t = Tables(spark, root)
    return grading.grade_attempts(t["teststart"], t["testresult"], t["testquestion"], t["testanswer"])


def test_item_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per test question: how often it is answered correctly, and whether strong users do so more often."""
    t = Tables(spark, root)
    return grading.item_analysis(t["testresult"], t["testanswer"])


def sections_visited_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Which site sections each activity segment enters."""
    t = Tables(spark, root)
    users = segments.activity_segments(stages.user_profile(spark, root, t))
    return catalogue.sections_by_segment(users, t["userentry"], t["page"])


def corporate_homework_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per corporate client and assigned problem: how many of its people started and passed it."""
    t = Tables(spark, root)
    names = ("problem_to_company", "company", "problem", "users", "coderun", "codesubmit")
    return catalogue.homework_progress(*(t[n] for n in names))


def audit_content_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break the references, ownership, uniqueness and domains of the content tables."""
    t = Tables(spark, root)
    found = [
        (child, column, "exists", audits.audit_foreign_key(t[child], child, column, t[parent], parent))
        for child, column, parent in CONTENT_REFERENCES
    ]
    pair = ["company_id", "problem_id"]
    shared = audits.repeated_keys(t["problem_to_company"], pair).agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("violations"))
    correct = t["testanswer"].where("is_correct").select(F.col("question_id").alias("id"))
    unanswerable = t["testquestion"].where("id is not null").join(correct, "id", "left_anti").agg(F.count("*").alias("violations"))
    found += [
        ("testresult", "question_id", "belongs", audits.audit_other_parent(t["testresult"], "question_id", "test_id", t["testquestion"], "test_id")),
        ("testresult", "answer_id", "belongs", audits.audit_other_parent(t["testresult"], "answer_id", "question_id", t["testanswer"], "question_id")),
        ("problem_to_company", ", ".join(pair), "unique", shared),
        ("testanswer", "option", "domain", audits.audit_domain(t["testanswer"], "testanswer", "option", range(1, 5))),
        ("testquestion", "id", "answerable", unanswerable),
    ]
    return audits.union_all([
        counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col("violations").cast("long"))
        for table, column, rule, counts in found
    ])
