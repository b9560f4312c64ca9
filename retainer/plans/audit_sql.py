"""Reference SQL (DuckDB dialect) for the audit and hygiene jobs, used by tests."""

from __future__ import annotations

from retainer.plans.audit_jobs import FOREIGN_KEYS, VALUE_DOMAINS
from retainer.sources.schemas import LOG_TIME_COLUMN, LOGS, PRIMARY_KEYS, RAW_TABLES, not_null_columns

LOAD_RAW_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in RAW_TABLES
)

AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'primary_key({k})' AS rule, "
    f"CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations "
    f"FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY {k})"
    for t, k in ((t, PRIMARY_KEYS[t]) for t in RAW_TABLES)
)

AUDIT_NOT_NULL_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
    for t in RAW_TABLES
    for c in not_null_columns(t)
)

AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, '{p}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS violations FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)"
    for c, col, p, k in FOREIGN_KEYS
)

AUDIT_DUPLICATE_BRIDGE_PAIRS_SQL = """
SELECT pr_id, lang_id, CAST(count(*) AS BIGINT) AS copies FROM languagetoproblem
WHERE pr_id IS NOT NULL AND lang_id IS NOT NULL GROUP BY pr_id, lang_id HAVING count(*) > 1
"""

AUDIT_DAILY_VISIT_GRAIN_SQL = """
SELECT user_id, CAST(entry_at AS DATE) AS visit_date, CAST(count(DISTINCT id) AS BIGINT) AS visits
FROM userentry GROUP BY 1, 2 HAVING count(DISTINCT id) > 1
"""

AUDIT_VALUE_DOMAINS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(map(str, allowed))})) AS BIGINT) AS violations FROM {t}"
    for t, c, allowed in VALUE_DOMAINS
)

DEDUPLICATE_LOGS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS source, (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS input_rows, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in LOGS
)

_CHECKS = {
    "userentry": [("unknown_user", "user_id", "users")],
    "coderun": [("unknown_user", "user_id", "users"), ("unknown_problem", "problem_id", "problem"),
                ("unknown_language", "language_id", "prog_language")],
    "codesubmit": [("unknown_user", "user_id", "users"), ("unknown_problem", "problem_id", "problem"),
                   ("unknown_language", "language_id", "prog_language")],
    "teststart": [("unknown_user", "user_id", "users"), ("unknown_test", "test_id", "test")],
    "testresult": [("unknown_user", "user_id", "users"), ("unknown_test", "test_id", "test")],
    "coin_transaction": [("unknown_user", "user_id", "users")],
}

QUARANTINE_INVALID_EVENTS_SQL = "\nUNION ".join(
    f"SELECT DISTINCT '{log}' AS source, id, '{reason}' AS reason FROM {log} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
    for log, checks in _CHECKS.items()
    for reason, col, parent in checks
)

LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{log}' AS source, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(coalesce(max(hours) FILTER (WHERE late), 0) AS BIGINT) AS max_delay_hours
FROM (
  SELECT epoch_us(prior) - epoch_us(ts) > 86400000000 AS late,
         (epoch_us(prior) - epoch_us(ts)) // 3600000000 AS hours
  FROM (
    SELECT ts, max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM (SELECT id, min({LOG_TIME_COLUMN[log]}) AS ts FROM {log} GROUP BY id)
  )
)"""
    for log in LOGS
)

REFERENCE_SQL: dict[str, str] = {
    "load_raw_tables": LOAD_RAW_TABLES_SQL,
    "audit_primary_keys": AUDIT_PRIMARY_KEYS_SQL,
    "audit_not_null": AUDIT_NOT_NULL_SQL,
    "audit_foreign_keys": AUDIT_FOREIGN_KEYS_SQL,
    "audit_duplicate_bridge_pairs": AUDIT_DUPLICATE_BRIDGE_PAIRS_SQL,
    "audit_daily_visit_grain": AUDIT_DAILY_VISIT_GRAIN_SQL,
    "audit_value_domains": AUDIT_VALUE_DOMAINS_SQL,
    "deduplicate_logs": DEDUPLICATE_LOGS_SQL,
    "quarantine_invalid_events": QUARANTINE_INVALID_EVENTS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
}
