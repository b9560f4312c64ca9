"""Declared schemas of the raw tables of an interview-practice site.

Every table is read under these column names and types. Ids are ``bigint``
everywhere so that joins never need a cast, and every timestamp is
``timestamp_ntz``: the site logs wall-clock times with no zone, and all
arithmetic on them (lifetimes, months, hours) must not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.ShortType()
_STR = T.StringType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_DEC = T.DecimalType(38, 18)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# (column, type, nullable).  ``nullable=False`` marks a column the schema
# declares NOT NULL; Parquet does not enforce it, so audits check it.
SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("id", _L, False),
        ("username", _STR, False),
        ("first_name", _STR, True),
        ("last_name", _STR, True),
        ("email", _STR, False),
        ("is_active", _I, False),
        ("date_joined", _TS, False),
        ("referal_user", _L, True),
        ("company_id", _L, True),
        ("tier", _I, False),
        ("score", _I, False),
    ),
    "userentry": _struct(
        ("id", _L, False),
        ("user_id", _L, False),
        ("page_id", _L, False),
        ("entry_at", _TS, False),
    ),
    "coderun": _struct(
        ("id", _L, False),
        ("user_id", _L, False),
        ("problem_id", _L, False),
        ("language_id", _L, True),
        ("created_at", _TS, False),
    ),
    "codesubmit": _struct(
        ("id", _L, False),
        ("user_id", _L, False),
        ("problem_id", _L, False),
        ("language_id", _L, True),
        ("code", _STR, False),
        ("is_false", _S, False),
        ("time_spent", _STR, True),
        ("created_at", _TS, False),
    ),
    "teststart": _struct(
        ("id", _L, False),
        ("user_id", _L, False),
        ("test_id", _L, False),
        ("created_at", _TS, False),
    ),
    "testresult": _struct(
        ("id", _L, False),
        ("user_id", _L, False),
        ("test_id", _L, False),
        ("question_id", _L, False),
        ("answer_id", _L, True),
        ("value", _STR, True),
        ("created_at", _TS, False),
    ),
    "coin_transaction": _struct(
        ("id", _L, False),
        ("user_id", _L, False),
        ("type_id", _S, False),
        ("value", _S, True),
        ("created_at", _TS, False),
    ),
    "problem": _struct(
        ("id", _L, False),
        ("name", _STR, False),
        ("task", _STR, False),
        ("solution", _STR, False),
        ("complexity", _I, False),
        ("bonus", _I, False),
        ("cost", _I, False),
        ("solution_cost", _S, False),
        ("rating", _DEC, True),
        ("priority", _DEC, False),
        ("page_id", _L, False),
        ("company_id", _L, True),
        ("is_visible", _B, True),
        ("is_private", _B, True),
        ("recommendation", _STR, True),
    ),
    "prog_language": _struct(
        ("id", _L, False),
        ("name", _STR, False),
    ),
    "languagetoproblem": _struct(
        ("ltp_id", _L, False),
        ("pr_id", _L, False),
        ("lang_id", _L, False),
    ),
    "test": _struct(
        ("id", _L, False),
        ("name", _STR, False),
        ("intro", _STR, False),
        ("result", _STR, False),
        ("cover", _STR, False),
        ("complexity", _S, False),
        ("cost", _I, False),
        ("repeat_cost", _I, False),
        ("priority", _DEC, False),
        ("page_id", _L, False),
        ("company_id", _L, True),
        ("is_visible", _B, True),
        ("is_private", _B, True),
    ),
    "company": _struct(
        ("id", _L, False),
        ("name", _STR, False),
        ("description", _STR, False),
        ("logo", _STR, True),
        ("site", _STR, True),
        ("db_cred", _STR, True),
        ("welcome_bonus", _S, True),
    ),
    "page": _struct(
        ("id", _L, False),
        ("path", _STR, False),
        ("name", _STR, False),
        ("title", _STR, True),
        ("description", _STR, True),
        ("keywords", _STR, True),
    ),
    "testquestion": _struct(
        ("id", _L, False),
        ("test_id", _L, False),
        ("question_num", _I, True),
        ("value", _STR, False),
        ("tag", _STR, False),
        ("type_question", _STR, True),
        ("explanation", _STR, False),
        ("explanation_cost", _I, False),
    ),
    "testanswer": _struct(
        ("id", _L, False),
        ("question_id", _L, False),
        ("value", _STR, False),
        ("option", _I, True),
        ("is_correct", _B, False),
    ),
    "problem_to_company": _struct(
        ("id", _L, False),
        ("company_id", _L, False),
        ("problem_id", _L, False),
        ("name", _STR, True),
        ("task", _STR, True),
        ("cost", _S, True),
        ("bonus", _S, True),
        ("priority", _DEC, True),
    ),
}

# Primary key of each table.
PRIMARY_KEYS: dict[str, str] = {name: "id" for name in SCHEMAS}
PRIMARY_KEYS["languagetoproblem"] = "ltp_id"

# The six activity logs and the column holding each row's time.
LOG_TIME_COLUMN: dict[str, str] = {
    "userentry": "entry_at",
    "coderun": "created_at",
    "codesubmit": "created_at",
    "teststart": "created_at",
    "testresult": "created_at",
    "coin_transaction": "created_at",
}
LOGS: tuple[str, ...] = tuple(LOG_TIME_COLUMN)

# Logs whose rows name a problem.
PROBLEM_LOGS: tuple[str, ...] = ("coderun", "codesubmit")

CATALOGUES: tuple[str, ...] = ("problem", "prog_language", "languagetoproblem", "test", "company")
RAW_TABLES: tuple[str, ...] = ("users",) + LOGS + CATALOGUES
# What the catalogue reports read besides: site pages, test content and clients' homework.
CONTENT_TABLES: tuple[str, ...] = ("page", "testquestion", "testanswer", "problem_to_company")


def not_null_columns(table: str) -> list[str]:
    """Columns of ``table`` that the schema declares NOT NULL."""
    return [f.name for f in SCHEMAS[table].fields if not f.nullable]
