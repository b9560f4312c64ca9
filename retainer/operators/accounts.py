"""Account-level reports: currency balances and flows, shared e-mails, referrers, corporate clients."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.functions.expressions import REPORT_DECIMAL, month_label, pct, trimmed, whole_days
from retainer.operators.activity import COHORT_SOURCES


def coin_balance(transactions: DataFrame) -> DataFrame:
    """Per account: balance, credits, debits, transactions (distinct ids) and the latest one.

    Repeated copies are dropped first; a null value adds nothing but still counts
    as a transaction.
    """
    tx = transactions.select("id", "user_id", "value", "created_at").distinct()
    v = F.col("value").cast("long")
    out = tx.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0)).alias("credits"),
        F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0)).alias("debits"),
        F.count(F.lit(1)).alias("transactions"),
        F.max("created_at").alias("last_at"),
    )
    return out.select(
        "user_id",
        (F.col("credits") + F.col("debits")).cast("long").alias("balance"),
        F.col("credits").cast("long"),
        F.col("debits").cast("long"),
        "transactions",
        "last_at",
    )


def coin_flow_by_type_month(transactions: DataFrame) -> DataFrame:
    """Per month and transaction kind: transactions (distinct ids), distinct users, total value."""
    tx = transactions.select(
        month_label("created_at").alias("month"), "type_id", "user_id", "id", "value"
    ).distinct()
    per_user = tx.groupBy("month", "type_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("value").cast("long")).alias("_v")
    )
    return per_user.groupBy("month", "type_id").agg(
        F.sum("_n").cast("long").alias("transactions"),
        F.count(F.lit(1)).alias("users"),
        F.sum("_v").cast("long").alias("total_value"),
    )


# Transaction kind of a purchase of currency with cash.
CASH_PURCHASE_TYPE = 30


def purchase_conversion(cohorts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per cohort: users, users who bought currency with cash, purchases, coins bought, days to first purchase.

    Purchases are transactions of the cash-purchase kind, repeated copies
    dropped; ``coins_bought`` sums their values (a null value adds nothing).
    ``median_days_to_first_purchase`` is the exact median, over buyers, of
    complete 24-hour periods from first activity to first purchase. Purchase
    rows are filtered at the scan and reduced to one row per buyer before
    the join with the per-user cohort table.
    """
    bought = (
        transactions.where(F.col("type_id") == CASH_PURCHASE_TYPE)
        .select("user_id", "id", "value", "created_at")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_purchases"),
            F.sum(F.col("value").cast("long")).alias("_coins"),
            F.min("created_at").alias("_first_purchase"),
        )
    )
    joined = cohorts.select("user_id", "cohort", "first_activity").join(bought, "user_id", "left")
    per_cohort = joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cnt_users"),
        F.count("_purchases").alias("buyers"),
        F.coalesce(F.sum("_purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.sum("_coins"), F.lit(0)).cast("long").alias("coins_bought"),
        F.percentile(whole_days("first_activity", "_first_purchase"), F.lit(0.5)).alias("_median"),
    )
    return per_cohort.select(
        "cohort",
        "cnt_users",
        "buyers",
        pct("buyers", "cnt_users").alias("share_buyers"),
        "purchases",
        "coins_bought",
        F.col("_median").cast(REPORT_DECIMAL).alias("median_days_to_first_purchase"),
    )


def email_key(col: str = "email"):
    """E-mail without surrounding white space, Unicode lower-cased."""
    return F.lower(trimmed(col))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """E-mail keys held by two or more accounts, with their count and smallest id."""
    keyed = users.select(email_key().alias("email_key"), "id").distinct()
    return (
        keyed.where(F.col("email_key").isNotNull())
        .groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("accounts"), F.min("id").alias("first_id"))
        .where(F.col("accounts") >= 2)
    )


def active_user_ids(logs: Mapping[str, DataFrame], sources=COHORT_SOURCES) -> DataFrame:
    """Distinct ``user_id`` with any row in the given logs (partial aggregation per log)."""
    parts = [logs[s].select("user_id") for s in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().withColumn("_active", F.lit(True))


def referral_leaderboard(users: DataFrame, active: DataFrame) -> DataFrame:
    """Per referrer id named by any account: referred, activated, active and whether it exists."""
    referred = (
        users.where(F.col("referal_user").isNotNull())
        .select(F.col("referal_user").alias("referrer_id"), F.col("id").alias("user_id"), "is_active")
        .join(active, "user_id", "left")
    )
    per_referrer = referred.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("referred"),
        F.count_if(F.col("is_active") == 1).alias("activated"),
        F.count_if(F.col("_active")).alias("active"),
    )
    known = users.select(F.col("id").alias("referrer_id")).distinct().withColumn("known", F.lit(True))
    return per_referrer.join(known, "referrer_id", "left").select(
        "referrer_id", "referred", "activated", "active", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


def corporate_activity(users: DataFrame, company: DataFrame, coderun: DataFrame, codesubmit: DataFrame) -> DataFrame:
    """Per company named by any account: accounts, active ones, and their runs and submissions."""
    runs = coderun.select("user_id", "id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("_runs"))
    subs = codesubmit.select("user_id", "id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("_subs"))
    members = (
        users.where(F.col("company_id").isNotNull())
        .select(F.col("id").alias("user_id"), "company_id")
        .join(runs, "user_id", "left")
        .join(subs, "user_id", "left")
        .fillna(0, subset=["_runs", "_subs"])
    )
    per_company = members.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if((F.col("_runs") + F.col("_subs")) > 0).alias("active_users"),
        F.sum("_runs").cast("long").alias("runs"),
        F.sum("_subs").cast("long").alias("submissions"),
    )
    names = company.groupBy(F.col("id").alias("company_id")).agg(F.min("name").alias("name"))
    return per_company.join(names, "company_id", "left").select(
        "company_id", "name", "accounts", "active_users", "runs", "submissions"
    )
