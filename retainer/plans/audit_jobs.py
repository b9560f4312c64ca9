"""Audit jobs over the raw tables: load check, keys, not-null, references, grain and domains.

Audit results are written to the workspace as audit tables and returned
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainer.operators import audits
from retainer.sources.schemas import PRIMARY_KEYS, RAW_TABLES, not_null_columns
from retainer.sources.tables import Tables, raw_table_counts
from retainer.sources.workspace import write_table

# (child table, column, parent table, parent key): every reference the schema declares
# among these tables; ``content_jobs`` audits those to pages, questions, answers and homework.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("users", "referal_user", "users", "id"),
    ("users", "company_id", "company", "id"),
    ("userentry", "user_id", "users", "id"),
    ("coderun", "user_id", "users", "id"),
    ("coderun", "problem_id", "problem", "id"),
    ("coderun", "language_id", "prog_language", "id"),
    ("codesubmit", "user_id", "users", "id"),
    ("codesubmit", "problem_id", "problem", "id"),
    ("codesubmit", "language_id", "prog_language", "id"),
    ("teststart", "user_id", "users", "id"),
    ("teststart", "test_id", "test", "id"),
    ("testresult", "user_id", "users", "id"),
    ("testresult", "test_id", "test", "id"),
    ("coin_transaction", "user_id", "users", "id"),
    ("problem", "company_id", "company", "id"),
    ("languagetoproblem", "pr_id", "problem", "id"),
    ("languagetoproblem", "lang_id", "prog_language", "id"),
    ("test", "company_id", "company", "id"),
)

# (table, column, allowed values): domains the schema documents in comments.
VALUE_DOMAINS: tuple[tuple[str, str, tuple[int, ...]], ...] = (
    ("users", "is_active", (0, 1)),
    ("codesubmit", "is_false", (0, 1)),
    ("problem", "complexity", (1, 2, 3)),
    ("test", "complexity", (1, 2, 3)),
)


def _audit_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    return spark.read.parquet(write_table(spark, df, "audits", name, root))


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read all twelve raw tables under their declared schemas, register them, and count rows.

    A missing column or a column of another type fails the job.
    """
    tables = Tables(spark, root)
    tables.register_views(RAW_TABLES)
    return raw_table_counts(tables, RAW_TABLES)


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [audits.audit_primary_key(t[n], n, PRIMARY_KEYS[n]) for n in RAW_TABLES]
    return _audit_table(spark, audits.union_all(parts), "audit_primary_keys", root)


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [audits.audit_not_null(t[n], n, not_null_columns(n)) for n in RAW_TABLES]
    return _audit_table(spark, audits.union_all(parts), "audit_not_null", root)


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [audits.audit_foreign_key(t[c], c, col, t[p], p, k) for c, col, p, k in FOREIGN_KEYS]
    return _audit_table(spark, audits.union_all(parts), "audit_foreign_keys", root)


def audit_duplicate_bridge_pairs(spark: SparkSession, root: str) -> DataFrame:
    return audits.repeated_keys(Tables(spark, root)["languagetoproblem"], ["pr_id", "lang_id"])


def audit_daily_visit_grain(spark: SparkSession, root: str) -> DataFrame:
    return audits.daily_grain_breaks(Tables(spark, root)["userentry"])


def audit_value_domains(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [audits.audit_domain(t[n], n, c, allowed) for n, c, allowed in VALUE_DOMAINS]
    return _audit_table(spark, audits.union_all(parts), "audit_value_domains", root)

