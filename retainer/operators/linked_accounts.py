"""Accounts that probably belong to one person.

Two accounts are linked by an e-mail address or by a rare text that both
submitted. Each address and each text links its accounts to the smallest one
only, so a shared key adds as many links as it has accounts; connected
components join them into groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.functions.expressions import trimmed
from retainer.operators.graph import components


def _stars(keyed: DataFrame, most: int | None = None) -> DataFrame:
    """Links ``(a, b)`` from each account of a key to the smallest one; keys of over ``most`` accounts link none."""
    keys = keyed.groupBy("key").agg(F.min("user_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    if most:
        keys = keys.where(F.col("n") <= most)
    return keyed.join(keys, "key").select(F.col("user_id").alias("a"), "b")


def linked_accounts(users: DataFrame, submissions: DataFrame, least_length: int = 100, most_accounts: int = 5) -> DataFrame:
    """Groups of two or more accounts: ``user_id, group_id, accounts``.

    Accounts are linked if their e-mails are equal without white space around
    them and in lower case, or if both submitted the same text of at least
    ``least_length`` characters that no more than ``most_accounts`` accounts
    submitted. Empty e-mails link nobody. ``group_id`` is the smallest account.
    """
    accounts = users.select(F.col("id").alias("user_id"), F.lower(trimmed("email")).alias("key")).distinct()
    by_mail = _stars(accounts.where("key != ''"))
    texts = submissions.where(F.char_length("code") >= least_length).select("user_id", F.unhex(F.sha2(F.col("code").cast("binary"), 256)).alias("key")).distinct()
    by_text = _stars(texts.join(accounts.select("user_id").distinct(), "user_id"), most_accounts)
    groups = components(by_mail.union(by_text))
    sizes = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "accounts")
