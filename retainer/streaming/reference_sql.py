"""Reference SQL (DuckDB dialect) for the streaming and incremental jobs.

Their final results must equal the batch reports over the same rows, so the
statements are those of the batch reports, where there is one.
"""

from __future__ import annotations

from retainer.plans.report_sql import DAILY_ACTIVE_USERS_SQL
from retainer.plans.retention_sql import FIRST_DAY_PROBLEMS_SQL, USER_COHORTS_SQL

STREAMING_FIRST_DAY_PROBLEMS_SQL = (
    "SELECT user_id, cohort, item_id FROM (" + FIRST_DAY_PROBLEMS_SQL + ")"
)

GIVEN_UP_PROBLEMS_SQL = """
WITH runs AS (SELECT DISTINCT id, user_id, problem_id, created_at FROM coderun),
seen AS (SELECT least((SELECT max(created_at) FROM coderun), (SELECT max(created_at) FROM codesubmit)) AS until)
SELECT user_id, problem_id, created_at AS given_up_at,
       (SELECT count(*) FROM runs b
        WHERE b.user_id = r.user_id AND b.problem_id = r.problem_id AND b.created_at <= r.created_at) AS runs
FROM (SELECT DISTINCT user_id, problem_id, created_at FROM runs) r, seen
WHERE created_at + INTERVAL 1 HOUR < until
  AND NOT EXISTS (SELECT 1 FROM runs b
                  WHERE b.user_id = r.user_id AND b.problem_id = r.problem_id
                    AND b.created_at > r.created_at AND b.created_at <= r.created_at + INTERVAL 1 HOUR)
  AND NOT EXISTS (SELECT 1 FROM codesubmit s
                  WHERE s.user_id = r.user_id AND s.problem_id = r.problem_id
                    AND s.created_at >= r.created_at AND s.created_at <= r.created_at + INTERVAL 1 HOUR)
"""

REFERENCE_SQL: dict[str, str] = {
    "streaming_daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "streaming_user_cohorts": USER_COHORTS_SQL,
    "streaming_first_day_problems": STREAMING_FIRST_DAY_PROBLEMS_SQL,
    "streaming_given_up_problems": GIVEN_UP_PROBLEMS_SQL,
    "incremental_user_cohorts": USER_COHORTS_SQL,
}
