"""Per-user stages shared by many reports, built once per session and input root.

``audience`` is the filtered account table and ``user_profile`` the per-user
cohort table with the two activity-family flags, computed from the logs in a
single aggregation. Both are written to the workspace and reused, the way the
analysis keeps its temp tables; reports read the written tables instead of
re-scanning the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainer.operators import activity
from retainer.operators.activity import COHORT_COLUMNS, COHORT_SOURCES
from retainer.operators.segments import SEGMENT_FAMILIES
from retainer.sources.tables import Tables
from retainer.sources.workspace import stage


def audience(spark: SparkSession, root: str, tables: Tables | None = None) -> DataFrame:
    tables = tables or Tables(spark, root)
    return stage(spark, "clean_users", root, lambda: activity.clean_users(tables["users"]))


def user_profile(spark: SparkSession, root: str, tables: Tables | None = None) -> DataFrame:
    """``user_id, cohort, first_activity, last_activity, max_day, has_problems, has_tests``."""
    tables = tables or Tables(spark, root)
    sources = set(COHORT_SOURCES) | {s for v in SEGMENT_FAMILIES.values() for s in v}

    def build() -> DataFrame:
        return activity.user_cohorts(
            tables.logs(sources), audience(spark, root, tables), COHORT_SOURCES, SEGMENT_FAMILIES
        )

    return stage(spark, "user_cohorts", root, build)


def cohorts(spark: SparkSession, root: str, tables: Tables | None = None) -> DataFrame:
    """The per-user cohort table: one row per audience user with cohort activity."""
    return user_profile(spark, root, tables).select(*COHORT_COLUMNS)
