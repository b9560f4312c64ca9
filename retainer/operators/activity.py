"""Audience, unified activity log, per-user activity bounds and cohorts.

Scale notes. The logs are the only very large inputs. Everything per user is
computed by aggregating the logs *first* (partial aggregation runs map-side,
so a very active user collapses to one row per map task) and only then
joining the audience. The audience join is an inner join on the unique
``users.id``, equivalent to a semi-join, written as an inner join so Catalyst
does not push it below the aggregate onto raw log rows, which would shuffle
every log row when the audience is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.functions.expressions import flag, month_label, pct, whole_days
from retainer.sources.schemas import LOG_TIME_COLUMN, PROBLEM_LOGS

# Staff accounts have ids up to this value.
STAFF_MAX_ID = 94

# Logs that define a user's cohort, first and last activity.
COHORT_SOURCES: tuple[str, ...] = ("userentry", "coderun", "codesubmit", "coin_transaction")
# Logs whose range is reported by the coverage check.
COVERAGE_SOURCES: tuple[str, ...] = ("userentry", "coderun", "codesubmit", "testresult", "coin_transaction")
# Activity families used to segment users.
PROBLEM_SOURCES: tuple[str, ...] = PROBLEM_LOGS
TEST_SOURCES: tuple[str, ...] = ("teststart",)


def clean_users(users: DataFrame, staff_max_id: int = STAFF_MAX_ID) -> DataFrame:
    """The analysed audience: public accounts (no company) above the staff ids.

    ``is_referrer`` is 1 when the account was referred by another one.
    Unactivated accounts stay in.
    """
    return users.where((F.col("id") > staff_max_id) & F.col("company_id").isNull()).select(
        F.col("id").alias("user_id"),
        flag(F.col("referal_user").isNotNull()).alias("is_referrer"),
        F.col("is_active"),
    )


def audience_summary(audience: DataFrame) -> DataFrame:
    """Audience size and the percentages of referred and activated accounts."""
    agg = audience.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_referrer") == 1).alias("referred"),
        F.count_if(F.col("is_active") == 1).alias("activated"),
    )
    return agg.select(
        F.col("n").alias("ctn_clean_users"),
        pct("referred", "n").alias("share_referal_users"),
        pct("activated", "n").alias("share_activated_users"),
    )


def log_rows(logs: Mapping[str, DataFrame], sources: Iterable[str]) -> DataFrame:
    """``(user_id, ts, source)`` rows of the given logs, unioned."""
    parts = [
        logs[s].select("user_id", F.col(LOG_TIME_COLUMN[s]).alias("ts"), F.lit(s).alias("source"))
        for s in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def activity_log(logs: Mapping[str, DataFrame], sources: Iterable[str] | None = None) -> DataFrame:
    """All rows of the logs as one log of ``user_id, ts, source, item_id``.

    ``item_id`` is the problem for runs and submissions, else null. Nothing is
    filtered and repeated rows are kept.
    """
    sources = list(sources or logs.keys())
    parts = []
    for s in sources:
        item = F.col("problem_id") if s in PROBLEM_LOGS else F.lit(None).cast("long")
        parts.append(
            logs[s].select(
                "user_id",
                F.col(LOG_TIME_COLUMN[s]).alias("ts"),
                F.lit(s).alias("source"),
                item.alias("item_id"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_coverage(logs: Mapping[str, DataFrame], sources: Iterable[str] = COVERAGE_SOURCES) -> DataFrame:
    """First and last date of each log over all its rows, every account included.

    Each log is a global aggregate, so an empty log still yields its row,
    with null dates.
    """
    parts = [
        logs[s]
        .agg(F.min(LOG_TIME_COLUMN[s]).alias("lo"), F.max(LOG_TIME_COLUMN[s]).alias("hi"))
        .select(
            F.lit(s).alias("data_source"),
            F.col("lo").cast("date").alias("first_date"),
            F.col("hi").cast("date").alias("last_date"),
        )
        for s in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restrict_to_audience(per_user: DataFrame, audience: DataFrame) -> DataFrame:
    """Keep rows of audience users; ``per_user`` is already reduced by user."""
    return per_user.join(audience.select("user_id"), "user_id", "inner")


def activity_spans(
    logs: Mapping[str, DataFrame], audience: DataFrame, sources: Iterable[str] = COHORT_SOURCES
) -> DataFrame:
    """First and last activity of each audience user in each log where they have rows."""
    spans = (
        log_rows(logs, sources)
        .groupBy("user_id", "source")
        .agg(F.min("ts").alias("first_activity"), F.max("ts").alias("last_activity"))
    )
    return restrict_to_audience(spans, audience)


def user_bounds(
    logs: Mapping[str, DataFrame],
    cohort_sources: Iterable[str] = COHORT_SOURCES,
    families: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """One pass over the logs: per user, first and last cohort activity and family flags.

    ``families`` maps a name to logs; the result has ``has_<name>`` true when
    the user has any row in one of them, at any time. Users who only appear in
    family logs get null activity bounds.
    """
    cohort_sources = tuple(cohort_sources)
    families = {k: tuple(v) for k, v in (families or {}).items()}
    sources = list(dict.fromkeys(list(cohort_sources) + [s for v in families.values() for s in v]))
    parts = []
    for s in sources:
        ts = F.col(LOG_TIME_COLUMN[s])
        cols = [F.col("user_id"), (ts if s in cohort_sources else F.lit(None).cast("timestamp_ntz")).alias("ts")]
        cols += [F.lit(s in members).alias(f"has_{name}") for name, members in families.items()]
        parts.append(logs[s].select(*cols))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    aggs = [F.min("ts").alias("first_activity"), F.max("ts").alias("last_activity")]
    aggs += [F.bool_or(f"has_{name}").alias(f"has_{name}") for name in families]
    return rows.groupBy("user_id").agg(*aggs)


def with_cohort(bounds: DataFrame) -> DataFrame:
    """Add ``cohort`` and ``max_day`` and drop users without cohort activity."""
    return (
        bounds.where(F.col("first_activity").isNotNull())
        .withColumn("cohort", month_label("first_activity"))
        .withColumn("max_day", whole_days("first_activity", "last_activity"))
    )


COHORT_COLUMNS = ("user_id", "cohort", "first_activity", "last_activity", "max_day")


def user_cohorts(
    logs: Mapping[str, DataFrame],
    audience: DataFrame,
    cohort_sources: Iterable[str] = COHORT_SOURCES,
    families: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Per audience user with cohort activity: month cohort, first and last activity, lifetime.

    Extra ``has_<family>`` columns are carried along when ``families`` is given,
    so one pass over the logs also yields what segmentation needs.
    """
    bounds = restrict_to_audience(user_bounds(logs, cohort_sources, families), audience)
    extra = [f"has_{name}" for name in (families or {})]
    return with_cohort(bounds).select(*COHORT_COLUMNS, *extra)
