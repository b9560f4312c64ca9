"""The whole retention analysis in one run: load, build the shared stages, write the eight reports.

Order of work:

1. read every raw table under its declared schema (failing on a mismatch);
2. build the audience and the per-user cohort/segment table once, written to
   the workspace and reused by every report;
3. write the eight reports (coverage, audience summary, users in cohorts,
   lifetime statistics, retention by cohort, retention by segment, segment
   mix, top first-day problems) as concurrent jobs, each replacing its earlier run;
4. release the stages from the session.

Returns one row per report with its row count and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.plans import retention_jobs, stages
from retainer.sources.schemas import RAW_TABLES
from retainer.sources.tables import Tables
from retainer.sources.workspace import output_path, release_stages, run_concurrently

REPORTS = (
    "source_coverage",
    "audience_summary",
    "cohort_user_total",
    "cohort_lifetime_stats",
    "cohort_rolling_retention",
    "segment_rolling_retention",
    "segment_mix",
    "top_first_day_problems",
)


def full_retention_run(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    for name in RAW_TABLES:
        tables[name]
    release_stages(spark, root)
    stages.audience(spark, root, tables)
    stages.user_profile(spark, root, tables)
    # The shared stages exist now, so the reports are independent jobs.
    run_concurrently([lambda name=name: getattr(retention_jobs, name)(spark, root) for name in REPORTS])
    summary = None
    for name in REPORTS:
        path = output_path(spark, "reports", name, root)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        )
        summary = part if summary is None else summary.unionByName(part)
    release_stages(spark, root)
    return summary
