"""Site sections people visit and the homework corporate clients set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.functions.expressions import is_blank, pct


def section(path: Column | str) -> Column:
    """First part of a site path, lower-cased, without query and fragment; ``home`` if there is none."""
    first = F.lower(F.regexp_extract(F.regexp_extract(path, r"^[^?#]*", 0), r"[^/]+", 0))
    return F.when(first == "", "home").otherwise(first)


def sections_by_segment(segments: DataFrame, userentry: DataFrame, page: DataFrame) -> DataFrame:
    """Per activity segment and site section: visits, visitors and their share of the segment.

    Visits are distinct ids. They are counted per user and page before any
    join; pages that are gone form the section ``unknown``.
    """
    visits = userentry.select("id", "user_id", "page_id").distinct().groupBy("user_id", "page_id").agg(F.count("*").alias("_n"))
    named = page.select(F.col("id").alias("page_id"), section("path").alias("section"))
    per_user = visits.join(named, "page_id", "left").groupBy("user_id", F.coalesce("section", F.lit("unknown")).alias("section")).agg(
        F.sum("_n").alias("_n")
    )
    totals = segments.groupBy("activity_type").agg(F.count("*").alias("_users"))
    return (
        per_user.join(segments.select("user_id", "activity_type"), "user_id")
        .groupBy("activity_type", "section").agg(F.sum("_n").alias("visits"), F.count("*").alias("users"))
        .join(totals, "activity_type")
        .select("activity_type", "section", "visits", "users", pct("users", "_users").alias("share_users"))
    )


def homework_progress(
    homework: DataFrame, company: DataFrame, problem: DataFrame, users: DataFrame, coderun: DataFrame, codesubmit: DataFrame
) -> DataFrame:
    """Per client and assigned problem: its people, how many started and passed it, and the share who passed.

    The latest entry (largest id) of a problem assigned twice counts. Name,
    cost and bonus are the client's own, else the catalogue's. Logs are
    reduced to one row per (user, problem) before they meet the accounts.
    """
    latest = homework.groupBy("company_id", "problem_id").agg(F.max(F.struct("id", "name", "cost", "bonus")).alias("own"))
    clients = company.select(F.col("id").alias("company_id"), F.col("name").alias("company"))
    listed = problem.select(F.col("id").alias("problem_id"), F.struct("name", "cost", "bonus").alias("listed"))
    staff = users.where("company_id is not null").select(F.col("id").alias("user_id"), "company_id").distinct()
    members = staff.groupBy("company_id").agg(F.count("*").alias("members"))
    tries = coderun.select("user_id", "problem_id", F.lit(False).alias("_ok")).union(
        codesubmit.select("user_id", "problem_id", F.coalesce(F.col("is_false") == 0, F.lit(False)))
    )
    tries = tries.groupBy("user_id", "problem_id").agg(F.bool_or("_ok").alias("_ok"))
    progress = tries.join(staff, "user_id").groupBy("company_id", "problem_id").agg(
        F.count("*").alias("started"), F.count_if("_ok").alias("passed")
    )
    rows = (
        latest.join(clients, "company_id", "left").join(listed, "problem_id", "left")
        .join(members, "company_id", "left").join(progress, ["company_id", "problem_id"], "left")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return rows.select(
        "company_id", "problem_id", "company",
        F.when(is_blank("own.name"), F.col("listed.name")).otherwise(F.col("own.name")).alias("name"),
        F.coalesce(F.col("own.cost").cast("int"), "listed.cost").alias("cost"),
        F.coalesce(F.col("own.bonus").cast("int"), "listed.bonus").alias("bonus"),
        count("members").alias("members"), count("started").alias("started"), count("passed").alias("passed"),
        pct(count("passed"), "members").alias("completion"),
    )
