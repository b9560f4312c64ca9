"""Reference SQL (DuckDB dialect) for the activity, problem, account and referral reports.

Used by tests as an independent statement of each job's result.
"""

from __future__ import annotations

from retainer.plans.retention_sql import _AUDIENCE, _COHORT_ACTS, _UC, _days, _ratio, _retention, _with

_ALL_ROWS = """
all_rows AS (
  SELECT 'userentry' AS source, id, user_id, entry_at AS ts FROM userentry
  UNION ALL SELECT 'coderun', id, user_id, created_at FROM coderun
  UNION ALL SELECT 'codesubmit', id, user_id, created_at FROM codesubmit
  UNION ALL SELECT 'teststart', id, user_id, created_at FROM teststart
  UNION ALL SELECT 'testresult', id, user_id, created_at FROM testresult
  UNION ALL SELECT 'coin_transaction', id, user_id, created_at FROM coin_transaction
)"""

_BLANK = r"'^\s*$'"

DAILY_ACTIVE_USERS_SQL = _with(_AUDIENCE, _ALL_ROWS) + """
SELECT CAST(ts AS DATE) AS activity_date, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM all_rows WHERE user_id IN (SELECT user_id FROM audience) GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = _with(_AUDIENCE, _ALL_ROWS, _COHORT_ACTS, _UC) + """
, um AS (SELECT DISTINCT user_id, strftime(ts, '%Y-%m') AS month FROM all_rows WHERE user_id IN (SELECT user_id FROM audience))
SELECT um.month, CAST(count(*) AS BIGINT) AS active_users, CAST(count(*) FILTER (WHERE uc.cohort = um.month) AS BIGINT) AS new_users
FROM um LEFT JOIN uc USING (user_id) GROUP BY um.month
"""

HOURLY_ACTIVITY_PROFILE_SQL = _with(_ALL_ROWS) + """
SELECT source, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(count(DISTINCT id) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM all_rows GROUP BY 1, 2, 3
"""

ACCOUNT_CLASS_SHARE_SQL = _with(_ALL_ROWS) + """
, acct AS (SELECT id, bool_or(company_id IS NOT NULL) AS corp FROM users GROUP BY id)
SELECT source,
       CASE WHEN a.id IS NULL THEN 'unknown' WHEN r.user_id <= 94 THEN 'staff'
            WHEN a.corp THEN 'corporate' ELSE 'public' END AS account_class,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT r.user_id) AS BIGINT) AS users
FROM all_rows r LEFT JOIN acct a ON a.id = r.user_id GROUP BY 1, 2
"""

USER_ACTIVITY_PROFILE_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + """
SELECT uc.user_id, uc.cohort, uc.max_day,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM userentry x WHERE x.user_id = uc.user_id) AS visits,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM coderun x WHERE x.user_id = uc.user_id) AS runs,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM codesubmit x WHERE x.user_id = uc.user_id) AS submissions,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM codesubmit x WHERE x.user_id = uc.user_id AND is_false = 0) AS passed,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM teststart x WHERE x.user_id = uc.user_id) AS tests,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM coin_transaction x WHERE x.user_id = uc.user_id) AS transactions,
  (SELECT CAST(count(DISTINCT problem_id) AS BIGINT) FROM (SELECT user_id, problem_id FROM coderun UNION ALL SELECT user_id, problem_id FROM codesubmit) x
     WHERE x.user_id = uc.user_id) AS problems
FROM uc
"""

TEST_ENGAGEMENT_SQL = f"""
WITH ids AS (SELECT test_id FROM teststart UNION SELECT test_id FROM testresult),
given AS (SELECT * FROM testresult WHERE answer_id IS NOT NULL OR NOT regexp_matches(value, {_BLANK})),
names AS (SELECT id, min(name) AS name FROM test GROUP BY id)
SELECT ids.test_id, names.name,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM teststart s WHERE s.test_id = ids.test_id) AS starts,
  (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM teststart s WHERE s.test_id = ids.test_id) AS starters,
  (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM given g WHERE g.test_id = ids.test_id) AS answering_users,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM given g WHERE g.test_id = ids.test_id) AS answers
FROM ids LEFT JOIN names ON names.id = ids.test_id
"""

QUESTION_SKIP_RATE_SQL = f"""
WITH r AS (SELECT DISTINCT question_id, id,
             answer_id IS NULL AND (value IS NULL OR regexp_matches(value, {_BLANK})) AS skipped FROM testresult)
SELECT question_id, CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE skipped) AS BIGINT) AS skipped,
       {_ratio('count(*) FILTER (WHERE skipped)', 'count(*)')} AS skip_rate
FROM r GROUP BY question_id
"""

_SESSIONS = """
sess_rows AS (SELECT DISTINCT source, id, user_id, ts FROM all_rows),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS is_start
  FROM sess_rows WINDOW w AS (PARTITION BY user_id ORDER BY ts, source, id)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts, source, id ROWS UNBOUNDED PRECEDING) AS sess FROM marked
),
user_sessions AS (
  SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events
  FROM numbered GROUP BY user_id, sess
)"""

USER_SESSIONS_SQL = _with(_ALL_ROWS, _SESSIONS) + "SELECT * FROM user_sessions"

SESSION_STATS_BY_COHORT_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC, _ALL_ROWS, _SESSIONS) + f"""
, per AS (
  SELECT uc.cohort, count(s.user_id) AS sessions,
         sum(epoch_us(s.session_end) - epoch_us(s.session_start)) AS micros
  FROM uc LEFT JOIN user_sessions s USING (user_id) GROUP BY uc.cohort
), sizes AS (SELECT cohort, count(*) AS n FROM uc GROUP BY cohort)
SELECT cohort, CAST(sessions AS BIGINT) AS sessions,
       {_ratio('sessions', 'n', 1)} AS avg_sessions_per_user,
       {_ratio('micros', 'sessions * 60000000', 1)} AS avg_session_minutes
FROM per JOIN sizes USING (cohort)
"""

SESSION_RETURN_GAPS_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC, _ALL_ROWS, _SESSIONS) + f"""
, g AS (
  SELECT user_id, rn = 1 AS first_gap, (epoch_us(nxt) - epoch_us(session_end)) // 3600000000 AS hours FROM (
    SELECT user_id, session_end, lead(session_start) OVER (PARTITION BY user_id ORDER BY session_start) AS nxt,
           row_number() OVER (PARTITION BY user_id ORDER BY session_start) AS rn
    FROM user_sessions
  ) WHERE nxt IS NOT NULL
)
SELECT uc.cohort, CAST(count(*) FILTER (WHERE first_gap) AS BIGINT) AS returning_users, CAST(count(*) AS BIGINT) AS gaps,
       CAST(quantile_cont(hours, 0.5) AS DECIMAL(10,2)) AS median_gap_hours,
       {_ratio('count(*) FILTER (WHERE hours < 24)', 'count(*)')} AS share_within_day
FROM g JOIN uc ON uc.user_id = g.user_id GROUP BY uc.cohort ORDER BY uc.cohort
"""

PROBLEM_FUNNEL_SQL = _with(_AUDIENCE) + """
, r AS (SELECT problem_id, user_id FROM coderun WHERE user_id IN (SELECT user_id FROM audience)),
s AS (SELECT problem_id, user_id, is_false FROM codesubmit WHERE user_id IN (SELECT user_id FROM audience)),
ids AS (SELECT problem_id FROM r UNION SELECT problem_id FROM s),
names AS (SELECT id, min(name) AS name FROM problem GROUP BY id)
SELECT ids.problem_id, names.name,
  (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM r WHERE r.problem_id = ids.problem_id) AS runners,
  (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM s WHERE s.problem_id = ids.problem_id) AS submitters,
  (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM s WHERE s.problem_id = ids.problem_id AND is_false = 0) AS solvers
FROM ids LEFT JOIN names ON names.id = ids.problem_id
"""

PROBLEM_PASS_RATE_SQL = f"""
WITH s AS (SELECT DISTINCT problem_id, id, coalesce(is_false = 0, false) AS ok FROM codesubmit)
SELECT problem_id, CAST(count(*) AS BIGINT) AS submissions, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS passed,
       {_ratio('count(*) FILTER (WHERE ok)', 'count(*)')} AS pass_rate
FROM s GROUP BY problem_id
"""

FIRST_PASS_LATENCY_SQL = """
WITH p AS (SELECT user_id, problem_id, min(created_at) AS first_pass_at FROM codesubmit WHERE is_false = 0 GROUP BY 1, 2)
SELECT p.user_id, p.problem_id,
  (SELECT min(created_at) FROM coderun r WHERE r.user_id = p.user_id AND r.problem_id = p.problem_id) AS first_run_at,
  p.first_pass_at,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM codesubmit s WHERE s.user_id = p.user_id AND s.problem_id = p.problem_id
     AND s.is_false <> 0 AND s.created_at < p.first_pass_at) AS failed_before
FROM p
"""

PROBLEM_TIME_TO_SOLVE_SQL = f"""
WITH lat AS ({FIRST_PASS_LATENCY_SQL}),
m AS (
  SELECT problem_id, failed_before,
         CASE WHEN first_run_at <= first_pass_at THEN (epoch_us(first_pass_at) - epoch_us(first_run_at)) // 60000000 END AS minutes
  FROM lat
),
names AS (SELECT id, min(name) AS name FROM problem GROUP BY id)
SELECT m.problem_id, names.name, CAST(count(*) AS BIGINT) AS solvers, CAST(count(minutes) AS BIGINT) AS timed,
       CAST(quantile_cont(minutes, 0.5) AS DECIMAL(10,2)) AS median_minutes,
       CAST(quantile_cont(minutes, 0.9) AS DECIMAL(10,2)) AS p90_minutes,
       {_ratio('sum(failed_before)', 'count(*)', 1)} AS mean_failed_before,
       {_ratio('count(*) FILTER (WHERE failed_before = 0)', 'count(*)')} AS first_try_share
FROM m LEFT JOIN names ON names.id = m.problem_id GROUP BY m.problem_id, names.name
"""

SUBMISSION_CODE_STATS_SQL = f"""
SELECT problem_id, CAST(count(DISTINCT id) AS BIGINT) AS submissions,
       CAST(count(DISTINCT id) FILTER (WHERE regexp_matches(code, {_BLANK})) AS BIGINT) AS blank,
       CAST(count(DISTINCT code) AS BIGINT) AS distinct_codes,
       CAST(max(length(code)) AS BIGINT) AS max_code_chars
FROM codesubmit GROUP BY problem_id
"""

_SECONDS = r"'^([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*s$'"
_CLOCK = r"'^([0-9]{2}):([0-5][0-9]):([0-5][0-9]\.[0-9]{3})$'"

PARSE_TIME_SPENT_SQL = f"""
WITH t AS (SELECT DISTINCT id, time_spent, regexp_replace(time_spent, '^\\s+|\\s+$', '', 'g') AS x FROM codesubmit)
SELECT id,
  CAST(round(CASE
    WHEN regexp_matches(x, {_SECONDS}) THEN CAST(regexp_extract(x, {_SECONDS}, 1) AS DECIMAL(38,9)) * 1000
    WHEN regexp_matches(x, {_CLOCK}) THEN CAST(regexp_extract(x, {_CLOCK}, 1) AS DECIMAL(38,9)) * 3600000
        + CAST(regexp_extract(x, {_CLOCK}, 2) AS DECIMAL(38,9)) * 60000
        + CAST(regexp_extract(x, {_CLOCK}, 3) AS DECIMAL(38,9)) * 1000
  END, 0) AS BIGINT) AS time_spent_ms,
  CASE WHEN time_spent IS NULL THEN 'missing'
       WHEN regexp_matches(x, {_SECONDS}) OR regexp_matches(x, {_CLOCK}) THEN 'ok' ELSE 'unreadable' END AS status
FROM t
"""

RUNTIME_BY_LANGUAGE_SQL = f"""
WITH t AS (SELECT DISTINCT id, language_id, time_spent FROM codesubmit),
p AS (
  SELECT language_id, regexp_replace(time_spent, '^\\s+|\\s+$', '', 'g') AS x FROM t
),
m AS (
  SELECT language_id, CAST(round(CASE
    WHEN regexp_matches(x, {_SECONDS}) THEN CAST(regexp_extract(x, {_SECONDS}, 1) AS DECIMAL(38,9)) * 1000
    WHEN regexp_matches(x, {_CLOCK}) THEN CAST(regexp_extract(x, {_CLOCK}, 1) AS DECIMAL(38,9)) * 3600000
        + CAST(regexp_extract(x, {_CLOCK}, 2) AS DECIMAL(38,9)) * 60000
        + CAST(regexp_extract(x, {_CLOCK}, 3) AS DECIMAL(38,9)) * 1000
  END, 0) AS BIGINT) AS ms FROM p
),
names AS (SELECT id, min(name) AS name FROM prog_language GROUP BY id)
SELECT m.language_id, names.name AS language, CAST(count(*) AS BIGINT) AS submissions, CAST(count(ms) AS BIGINT) AS timed,
       CAST(quantile_cont(ms, 0.5) AS DECIMAL(10,2)) AS median_ms, CAST(quantile_cont(ms, 0.9) AS DECIMAL(10,2)) AS p90_ms
FROM m LEFT JOIN names ON names.id = m.language_id GROUP BY m.language_id, names.name ORDER BY m.language_id
"""

LANGUAGE_USAGE_MONTHLY_SQL = """
WITH e AS (
  SELECT DISTINCT strftime(created_at, '%Y-%m') AS month, language_id, user_id, 'run' AS k, id FROM coderun
  UNION SELECT DISTINCT strftime(created_at, '%Y-%m'), language_id, user_id, 'sub', id FROM codesubmit
), names AS (SELECT id, min(name) AS name FROM prog_language GROUP BY id)
SELECT month, language_id, names.name AS language,
       CAST(count(*) FILTER (WHERE k = 'run') AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE k = 'sub') AS BIGINT) AS submissions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM e LEFT JOIN names ON names.id = e.language_id GROUP BY month, language_id, names.name
"""

MONTHLY_TOP_PROBLEMS_SQL = _with(_AUDIENCE) + """
, c AS (
  SELECT strftime(created_at, '%Y-%m') AS month, problem_id, count(DISTINCT user_id) AS users
  FROM coderun WHERE user_id IN (SELECT user_id FROM audience) GROUP BY 1, 2
), r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY users DESC) AS BIGINT) AS rank FROM c)
SELECT month, problem_id, CAST(users AS BIGINT) AS users, rank FROM r WHERE rank <= 5
"""

COIN_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT id, user_id, value, created_at FROM coin_transaction)
SELECT user_id, CAST(coalesce(sum(value), 0) AS BIGINT) AS balance,
       CAST(coalesce(sum(value) FILTER (WHERE value > 0), 0) AS BIGINT) AS credits,
       CAST(coalesce(sum(value) FILTER (WHERE value < 0), 0) AS BIGINT) AS debits,
       CAST(count(*) AS BIGINT) AS transactions, max(created_at) AS last_at
FROM t GROUP BY user_id
"""

COIN_FLOW_BY_TYPE_MONTH_SQL = """
WITH t AS (SELECT DISTINCT strftime(created_at, '%Y-%m') AS month, type_id, user_id, id, value FROM coin_transaction)
SELECT month, type_id, CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(value) AS BIGINT) AS total_value
FROM t GROUP BY month, type_id
"""

DUPLICATE_ACCOUNTS_SQL = """
WITH k AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, id FROM users)
SELECT email_key, CAST(count(*) AS BIGINT) AS accounts, min(id) AS first_id
FROM k WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(*) >= 2
"""

REFERRAL_LEADERBOARD_SQL = _with(_COHORT_ACTS) + """
, act AS (SELECT DISTINCT user_id FROM acts)
SELECT u.referal_user AS referrer_id, CAST(count(*) AS BIGINT) AS referred,
       CAST(count(*) FILTER (WHERE u.is_active = 1) AS BIGINT) AS activated,
       CAST(count(act.user_id) AS BIGINT) AS active,
       u.referal_user IN (SELECT id FROM users WHERE id IS NOT NULL) AS known
FROM users u LEFT JOIN act ON act.user_id = u.id
WHERE u.referal_user IS NOT NULL GROUP BY u.referal_user
"""

CORPORATE_ACTIVITY_SQL = """
WITH r AS (SELECT user_id, count(DISTINCT id) AS n FROM coderun GROUP BY user_id),
s AS (SELECT user_id, count(DISTINCT id) AS n FROM codesubmit GROUP BY user_id),
m AS (SELECT u.company_id, coalesce(r.n, 0) AS runs, coalesce(s.n, 0) AS subs
      FROM users u LEFT JOIN r ON r.user_id = u.id LEFT JOIN s ON s.user_id = u.id WHERE u.company_id IS NOT NULL),
names AS (SELECT id, min(name) AS name FROM company GROUP BY id)
SELECT m.company_id, names.name, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE runs + subs > 0) AS BIGINT) AS active_users,
       CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(subs) AS BIGINT) AS submissions
FROM m LEFT JOIN names ON names.id = m.company_id GROUP BY m.company_id, names.name
"""

REFERRAL_ROOTS_SQL = """
WITH RECURSIVE u AS (SELECT id, min(referal_user) AS ref FROM users GROUP BY id),
walk(start_id, cur, depth, path, done, root_id, known) AS (
  SELECT id, ref, CASE WHEN ref IS NULL THEN 0 ELSE 1 END, [id], ref IS NULL OR ref NOT IN (SELECT id FROM u),
         CASE WHEN ref IS NULL THEN id WHEN ref NOT IN (SELECT id FROM u) THEN ref END,
         CASE WHEN ref IS NULL THEN true WHEN ref NOT IN (SELECT id FROM u) THEN false END
  FROM u
  UNION ALL
  SELECT w.start_id, u.ref, CASE WHEN u.ref IS NULL THEN w.depth ELSE w.depth + 1 END, list_append(w.path, w.cur),
         u.ref IS NULL OR u.ref NOT IN (SELECT id FROM u),
         CASE WHEN u.ref IS NULL THEN w.cur WHEN u.ref NOT IN (SELECT id FROM u) THEN u.ref END,
         CASE WHEN u.ref IS NULL THEN true WHEN u.ref NOT IN (SELECT id FROM u) THEN false END
  FROM walk w JOIN u ON u.id = w.cur
  WHERE NOT w.done AND NOT list_contains(w.path, w.cur)
)
SELECT u.id AS user_id, w.root_id,
       CAST(w.depth AS INTEGER) AS depth,
       w.known
FROM u LEFT JOIN (SELECT * FROM walk WHERE done) w ON w.start_id = u.id
"""

REFERRAL_TREE_SIZES_SQL = (
    "WITH roots AS (" + REFERRAL_ROOTS_SQL + ")\n"
    "SELECT root_id, CAST(count(*) AS BIGINT) AS members, CAST(max(depth) AS INTEGER) AS max_depth\n"
    "FROM roots WHERE root_id IS NOT NULL AND depth > 0 GROUP BY root_id"
)

CENSORED_SURVIVAL_BY_COHORT_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + """
, fin AS (SELECT max(ts) AS end_ts FROM acts),
per_day AS (
  SELECT cohort, max_day, count(*) AS n,
         count(*) FILTER (WHERE epoch_us((SELECT end_ts FROM fin)) - epoch_us(last_activity) > 30 * 86400000000) AS d
  FROM uc GROUP BY cohort, max_day
), risk AS (
  SELECT *, sum(n) OVER (PARTITION BY cohort ORDER BY max_day DESC ROWS UNBOUNDED PRECEDING) AS at_risk FROM per_day
), days AS (SELECT unnest([1, 3, 7, 14, 30, 60]) AS day)
SELECT c.cohort, CAST(days.day AS INTEGER) AS day,
       CAST(coalesce((SELECT product(1.0 - r.d / r.at_risk) FROM risk r
                      WHERE r.cohort = c.cohort AND r.max_day <= days.day AND r.d > 0), 1.0) AS DOUBLE) AS survival
FROM (SELECT DISTINCT cohort FROM uc) c CROSS JOIN days
"""

PROBLEM_CO_ATTEMPTS_SQL = _with(_AUDIENCE) + """
, att AS (
  SELECT DISTINCT user_id, problem_id FROM (
    SELECT user_id, problem_id FROM coderun UNION ALL SELECT user_id, problem_id FROM codesubmit)
  WHERE user_id IN (SELECT user_id FROM audience)
), n AS (SELECT problem_id, count(*) AS n FROM att GROUP BY problem_id),
pairs AS (
  SELECT x.problem_id AS problem_a, y.problem_id AS problem_b, count(*) AS both_users
  FROM att x JOIN att y ON x.user_id = y.user_id AND x.problem_id < y.problem_id GROUP BY 1, 2
)
SELECT problem_a, problem_b, CAST(both_users AS BIGINT) AS both_users,
       CAST(both_users AS DOUBLE) / (na.n + nb.n - both_users) AS jaccard
FROM pairs JOIN n na ON na.problem_id = problem_a JOIN n nb ON nb.problem_id = problem_b
"""

PASS_RATE_BY_COMPLEXITY_SQL = f"""
WITH s AS (SELECT DISTINCT problem_id, user_id, id, coalesce(is_false = 0, false) AS ok FROM codesubmit),
lv AS (SELECT id, min(complexity) AS complexity FROM problem GROUP BY id),
pu AS (SELECT problem_id, user_id, count(*) AS subs, count(*) FILTER (WHERE ok) AS passes FROM s GROUP BY 1, 2)
SELECT lv.complexity, CAST(count(DISTINCT pu.problem_id) AS BIGINT) AS problems,
       CAST(sum(subs) AS BIGINT) AS submissions, CAST(sum(passes) AS BIGINT) AS passed,
       {_ratio('sum(passes)', 'sum(subs)')} AS pass_rate,
       CAST(count(*) FILTER (WHERE passes > 0) AS BIGINT) AS solver_pairs
FROM pu JOIN lv ON lv.id = pu.problem_id GROUP BY lv.complexity
"""

TIME_TO_FIRST_SUBMISSION_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + f"""
, fs AS (SELECT user_id, min(created_at) AS first_sub FROM codesubmit GROUP BY user_id)
SELECT uc.cohort, CAST(count(*) AS BIGINT) AS cnt_users, CAST(count(fs.first_sub) AS BIGINT) AS submitters,
       {_ratio('count(fs.first_sub)', 'count(*)')} AS share_submitters,
       CAST(quantile_cont((epoch_us(fs.first_sub) - epoch_us(uc.first_activity)) // 60000000, 0.5) AS DECIMAL(10,2))
         AS median_minutes_to_submit
FROM uc LEFT JOIN fs USING (user_id) GROUP BY uc.cohort
"""

_MONTH_LABELS = """
lab AS (
  SELECT user_id, cohort, strftime(date_trunc('month', first_activity) + INTERVAL 1 MONTH, '%Y-%m') AS next_month
  FROM uc
),
fam AS (
  SELECT user_id, strftime(created_at, '%Y-%m') AS month, 'problems' AS family FROM coderun
  UNION ALL SELECT user_id, strftime(created_at, '%Y-%m'), 'problems' FROM codesubmit
  UNION ALL SELECT user_id, strftime(created_at, '%Y-%m'), 'tests' FROM teststart
),
fl AS (
  SELECT lab.cohort,
    EXISTS (SELECT 1 FROM fam WHERE fam.user_id = lab.user_id AND fam.month = lab.cohort AND family = 'problems') AS p0,
    EXISTS (SELECT 1 FROM fam WHERE fam.user_id = lab.user_id AND fam.month = lab.cohort AND family = 'tests') AS t0,
    EXISTS (SELECT 1 FROM fam WHERE fam.user_id = lab.user_id AND fam.month = lab.next_month AND family = 'problems') AS p1,
    EXISTS (SELECT 1 FROM fam WHERE fam.user_id = lab.user_id AND fam.month = lab.next_month AND family = 'tests') AS t1
  FROM lab
),
tr AS (
  SELECT cohort,
    CASE WHEN p0 AND t0 THEN 'tests and problems' WHEN p0 THEN 'only problems' WHEN t0 THEN 'only tests'
         ELSE 'no activity' END AS first_month_type,
    CASE WHEN p1 AND t1 THEN 'tests and problems' WHEN p1 THEN 'only problems' WHEN t1 THEN 'only tests'
         ELSE 'no activity' END AS second_month_type
  FROM fl
),
trc AS (SELECT cohort, first_month_type, second_month_type, count(*) AS n FROM tr GROUP BY 1, 2, 3)"""

SEGMENT_TRANSITIONS_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC, _MONTH_LABELS) + f"""
SELECT cohort, first_month_type, second_month_type, CAST(n AS BIGINT) AS cnt_users,
       {_ratio('n', 'sum(n) OVER (PARTITION BY cohort, first_month_type)')} AS share_users
FROM trc ORDER BY cohort, first_month_type, second_month_type
"""

REACTIVATION_AFTER_GAP_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + f"""
, seq AS (
  SELECT a.user_id, a.ts, lag(a.ts) OVER (PARTITION BY a.user_id ORDER BY a.ts) AS prev
  FROM acts a WHERE a.user_id IN (SELECT user_id FROM uc)
),
r AS (
  SELECT seq.user_id, strftime(seq.ts, '%Y-%m') AS return_month, {_days('seq.prev', 'seq.ts')} AS gap,
         {_days('uc.first_activity', 'seq.prev')} AS before
  FROM seq JOIN uc ON uc.user_id = seq.user_id
  WHERE {_days('seq.prev', 'seq.ts')} >= 30
)
SELECT return_month, CAST(count(*) AS BIGINT) AS reactivations, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       {_ratio('sum(gap)', 'count(*)', 1)} AS avg_gap_days, {_ratio('sum(before)', 'count(*)', 1)} AS avg_lifetime_before
FROM r GROUP BY return_month ORDER BY return_month
"""

FIRST_SUBMISSION_OUTCOME_RETENTION_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + """
, fs AS (
  SELECT user_id, is_false FROM (
    SELECT user_id, is_false, row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS rn FROM codesubmit
  ) WHERE rn = 1
),
o AS (
  SELECT uc.max_day,
    CASE WHEN fs.user_id IS NULL THEN 'no submission' WHEN fs.is_false = 0 THEN 'passed' ELSE 'failed' END AS first_submission
  FROM uc LEFT JOIN fs ON fs.user_id = uc.user_id
)
""" + _retention("first_submission", "o") + " ORDER BY first_submission"

MONTHLY_STICKINESS_SQL = _with(_AUDIENCE, _ALL_ROWS) + f"""
, ud AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM all_rows WHERE user_id IN (SELECT user_id FROM audience)),
m AS (
  SELECT strftime(d, '%Y-%m') AS month, count(DISTINCT user_id) AS mau, count(*) AS user_days,
         CAST(date_part('day', last_day(min(d))) AS BIGINT) AS days
  FROM ud GROUP BY 1
)
SELECT month, CAST(mau AS BIGINT) AS monthly_users, CAST(user_days AS BIGINT) AS user_days,
       {_ratio('user_days', 'days', 1)} AS avg_daily_users, {_ratio('user_days', 'days * mau')} AS stickiness
FROM m ORDER BY month
"""

PROBLEM_ABANDONMENT_SQL = _with(_AUDIENCE) + f"""
, r AS (SELECT DISTINCT problem_id, user_id FROM coderun WHERE user_id IN (SELECT user_id FROM audience)),
s AS (
  SELECT problem_id, user_id, bool_or(coalesce(is_false = 0, false)) AS passed FROM codesubmit
  WHERE user_id IN (SELECT user_id FROM audience) GROUP BY problem_id, user_id
),
p AS (
  SELECT coalesce(r.problem_id, s.problem_id) AS problem_id, r.user_id IS NOT NULL AS ran,
         s.user_id IS NOT NULL AS sub, coalesce(s.passed, false) AS passed
  FROM r FULL JOIN s ON r.problem_id IS NOT DISTINCT FROM s.problem_id AND r.user_id = s.user_id
),
c AS (
  SELECT problem_id, count(*) FILTER (WHERE ran) AS runners, count(*) FILTER (WHERE ran AND NOT sub) AS rns,
         count(*) FILTER (WHERE sub) AS submitters, count(*) FILTER (WHERE sub AND NOT passed) AS snp
  FROM p GROUP BY problem_id
),
names AS (SELECT id, min(name) AS name FROM problem GROUP BY id)
SELECT c.problem_id, names.name, CAST(runners AS BIGINT) AS runners, CAST(rns AS BIGINT) AS ran_not_submitted,
       {_ratio('rns', 'runners')} AS share_ran_not_submitted, CAST(submitters AS BIGINT) AS submitters,
       CAST(snp AS BIGINT) AS submitted_not_passed, {_ratio('snp', 'submitters')} AS share_submitted_not_passed
FROM c LEFT JOIN names ON names.id = c.problem_id
"""

_LANGUAGE_RETENTION = ", ".join(
    _ratio(f"count(*) FILTER (WHERE max_day >= {n})", "count(*)") + f" AS d{n}_r_retention" for n in (0, 1, 3, 7, 14, 30, 60)
)

LANGUAGE_SWITCHING_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + f"""
, code AS (
  SELECT user_id, language_id, created_at FROM coderun
  UNION ALL SELECT user_id, language_id, created_at FROM codesubmit
),
ul AS (
  SELECT uc.user_id, code.language_id,
         bool_or(code.created_at < uc.first_activity + INTERVAL 7 DAY) AS early,
         bool_or(code.created_at >= uc.first_activity + INTERVAL 7 DAY) AS late
  FROM uc JOIN code ON code.user_id = uc.user_id WHERE code.language_id IS NOT NULL GROUP BY 1, 2
),
pu AS (
  SELECT user_id, count(*) AS languages, count(*) FILTER (WHERE early) AS e, count(*) FILTER (WHERE late) AS l,
         count(*) FILTER (WHERE late AND NOT early) AS nl
  FROM ul GROUP BY user_id
),
x AS (
  SELECT uc.max_day, coalesce(pu.languages, 0) AS languages,
    CASE WHEN pu.user_id IS NULL THEN 'no code' WHEN l = 0 THEN 'first week only'
         WHEN e = 0 THEN 'started after first week' WHEN nl > 0 THEN 'switched language'
         ELSE 'kept languages' END AS language_class
  FROM uc LEFT JOIN pu ON pu.user_id = uc.user_id
)
SELECT language_class, CAST(count(*) AS BIGINT) AS cnt_users, {_ratio('sum(languages)', 'count(*)', 1)} AS mean_languages,
       {_LANGUAGE_RETENTION}
FROM x GROUP BY language_class ORDER BY language_class
"""

GROWTH_ACCOUNTING_SQL = _with(_AUDIENCE, _ALL_ROWS) + f"""
, um AS (
  SELECT DISTINCT user_id, year(ts) * 12 + month(ts) - 1 AS m FROM all_rows
  WHERE ts IS NOT NULL AND user_id IN (SELECT user_id FROM audience)
),
st AS (
  SELECT m,
    CASE WHEN NOT EXISTS (SELECT 1 FROM um p WHERE p.user_id = um.user_id AND p.m < um.m) THEN 'new'
         WHEN EXISTS (SELECT 1 FROM um p WHERE p.user_id = um.user_id AND p.m = um.m - 1) THEN 'retained'
         ELSE 'resurrected' END AS status
  FROM um
),
ch AS (
  SELECT um.m + 1 AS m FROM um
  WHERE NOT EXISTS (SELECT 1 FROM um n WHERE n.user_id = um.user_id AND n.m = um.m + 1)
    AND um.m + 1 <= (SELECT max(m) FROM um)
),
a AS (
  SELECT m, count(*) AS act, count(*) FILTER (WHERE status = 'new') AS nw,
         count(*) FILTER (WHERE status = 'retained') AS ret, count(*) FILTER (WHERE status = 'resurrected') AS res
  FROM st GROUP BY m
),
c AS (SELECT m, count(*) AS churned FROM ch GROUP BY m),
months AS (SELECT m FROM a UNION SELECT m FROM c)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS month, CAST(coalesce(act, 0) AS BIGINT) AS active_users,
       CAST(coalesce(nw, 0) AS BIGINT) AS new_users, CAST(coalesce(ret, 0) AS BIGINT) AS retained_users,
       CAST(coalesce(res, 0) AS BIGINT) AS resurrected_users, CAST(coalesce(churned, 0) AS BIGINT) AS churned_users,
       {_ratio('coalesce(nw, 0) + coalesce(res, 0)', 'coalesce(churned, 0)', 1)} AS quick_ratio
FROM months LEFT JOIN a USING (m) LEFT JOIN c USING (m) ORDER BY month
"""

PURCHASE_CONVERSION_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + f"""
, p AS (SELECT DISTINCT user_id, id, value, created_at FROM coin_transaction WHERE type_id = 30),
pu AS (SELECT user_id, count(*) AS n, sum(value) AS coins, min(created_at) AS first_at FROM p GROUP BY user_id),
x AS (
  SELECT uc.cohort, pu.n, pu.coins, {_days('uc.first_activity', 'pu.first_at')} AS d
  FROM uc LEFT JOIN pu ON pu.user_id = uc.user_id
)
SELECT cohort, CAST(count(*) AS BIGINT) AS cnt_users, CAST(count(n) AS BIGINT) AS buyers,
       {_ratio('count(n)', 'count(*)')} AS share_buyers, CAST(coalesce(sum(n), 0) AS BIGINT) AS purchases,
       CAST(coalesce(sum(coins), 0) AS BIGINT) AS coins_bought,
       CAST(quantile_cont(d, 0.5) AS DECIMAL(10,2)) AS median_days_to_first_purchase
FROM x GROUP BY cohort ORDER BY cohort
"""

_ACTIVATION_STEPS = {
    "ran_code": "SELECT user_id, created_at AS ts FROM coderun",
    "submitted": "SELECT user_id, created_at AS ts FROM codesubmit",
    "passed": "SELECT user_id, created_at AS ts FROM codesubmit WHERE is_false = 0",
    "took_test": "SELECT user_id, created_at AS ts FROM teststart",
}

FIRST_WEEK_ACTIVATION_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + ", x AS (SELECT uc.cohort, " + ", ".join(
    f"EXISTS (SELECT 1 FROM ({q}) s WHERE s.user_id = uc.user_id AND s.ts < uc.first_activity + INTERVAL 7 DAY) AS {n}"
    for n, q in _ACTIVATION_STEPS.items()
) + " FROM uc)\nSELECT cohort, CAST(count(*) AS BIGINT) AS cnt_users, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {n}) AS BIGINT) AS {n}, {_ratio(f'count(*) FILTER (WHERE {n})', 'count(*)')} AS share_{n}"
    for n in _ACTIVATION_STEPS
) + " FROM x GROUP BY cohort ORDER BY cohort\n"

ACTIVE_DAY_STREAKS_SQL = _with(_AUDIENCE, _ALL_ROWS, _COHORT_ACTS, _UC) + f"""
, ud AS (
  SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM all_rows
  WHERE ts IS NOT NULL AND user_id IN (SELECT user_id FROM uc)
),
isl AS (SELECT user_id, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp FROM ud),
lu AS (SELECT user_id, max(n) AS longest FROM (SELECT user_id, count(*) AS n FROM isl GROUP BY user_id, grp) GROUP BY user_id),
x AS (SELECT uc.cohort, coalesce(lu.longest, 0) AS longest FROM uc LEFT JOIN lu ON lu.user_id = uc.user_id)
SELECT cohort, CAST(count(*) AS BIGINT) AS cnt_users, {_ratio('sum(longest)', 'count(*)', 1)} AS mean_longest_streak,
       CAST(quantile_cont(longest, 0.5) AS DECIMAL(10,2)) AS median_longest_streak,
       CAST(count(*) FILTER (WHERE longest >= 3) AS BIGINT) AS users_streak_3,
       {_ratio('count(*) FILTER (WHERE longest >= 3)', 'count(*)')} AS share_streak_3,
       CAST(count(*) FILTER (WHERE longest >= 7) AS BIGINT) AS users_streak_7,
       {_ratio('count(*) FILTER (WHERE longest >= 7)', 'count(*)')} AS share_streak_7
FROM x GROUP BY cohort ORDER BY cohort
"""

RETENTION_BY_FIRST_WEEK_DAYS_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + """
, fw AS (
  SELECT uc.user_id, count(DISTINCT CAST(acts.ts AS DATE)) AS n
  FROM uc JOIN acts ON acts.user_id = uc.user_id
  WHERE acts.ts < uc.first_activity + INTERVAL 7 DAY GROUP BY uc.user_id
),
x AS (SELECT uc.max_day, CAST(coalesce(fw.n, 0) AS BIGINT) AS first_week_dates FROM uc LEFT JOIN fw ON fw.user_id = uc.user_id)
""" + _retention("first_week_dates", "x") + " ORDER BY first_week_dates"

LAST_ACTION_BEFORE_CHURN_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + f"""
, src AS (
  SELECT user_id, entry_at AS ts, 'userentry' AS source FROM userentry
  UNION ALL SELECT user_id, created_at, 'coderun' FROM coderun
  UNION ALL SELECT user_id, created_at, 'codesubmit' FROM codesubmit
  UNION ALL SELECT user_id, created_at, 'coin_transaction' FROM coin_transaction
),
e AS (SELECT max(ts) AS end_ts FROM src),
lastrow AS (
  SELECT user_id, source FROM (
    SELECT user_id, source, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, source DESC) AS rn
    FROM src WHERE ts IS NOT NULL
  ) WHERE rn = 1
),
ch AS (
  SELECT lastrow.source, uc.max_day FROM uc JOIN lastrow ON lastrow.user_id = uc.user_id CROSS JOIN e
  WHERE {_days('uc.last_activity', 'e.end_ts')} >= 30
),
g AS (SELECT source, count(*) AS n, sum(max_day) AS total FROM ch GROUP BY source)
SELECT source AS last_source, CAST(n AS BIGINT) AS churned_users, {_ratio('n', 'sum(n) OVER ()')} AS share_churned,
       {_ratio('total', 'n', 1)} AS mean_lifetime_days
FROM g ORDER BY last_source
"""

POWER_USER_CURVE_SQL = _with(_AUDIENCE, _ALL_ROWS) + f"""
, pu AS (
  SELECT strftime(CAST(ts AS DATE), '%Y-%m') AS month, user_id, count(DISTINCT CAST(ts AS DATE)) AS active_days
  FROM all_rows WHERE user_id IN (SELECT user_id FROM audience) GROUP BY 1, 2
),
c AS (SELECT month, active_days, count(*) AS n FROM pu GROUP BY 1, 2)
SELECT month, CAST(active_days AS BIGINT) AS active_days, CAST(n AS BIGINT) AS users,
       {_ratio('n', 'sum(n) OVER (PARTITION BY month)')} AS share_users
FROM c ORDER BY month, active_days
"""

COMPLEXITY_PROGRESSION_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + f"""
, lv AS (SELECT id, min(complexity) AS complexity FROM problem GROUP BY id),
p AS (
  SELECT s.user_id, s.created_at, s.id, lv.complexity FROM codesubmit s JOIN lv ON lv.id = s.problem_id
  WHERE s.is_false = 0 AND s.user_id IN (SELECT user_id FROM uc)
),
f AS (
  SELECT user_id, complexity AS first_complexity FROM (
    SELECT user_id, complexity, row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS rn FROM p
  ) WHERE rn = 1
),
t AS (SELECT user_id, max(complexity) AS top_complexity FROM p GROUP BY user_id),
c AS (SELECT first_complexity, top_complexity, count(*) AS n FROM f JOIN t USING (user_id) GROUP BY 1, 2)
SELECT first_complexity, top_complexity, CAST(n AS BIGINT) AS users,
       {_ratio('n', 'sum(n) OVER (PARTITION BY first_complexity)')} AS share_users
FROM c ORDER BY first_complexity, top_complexity
"""

RETENTION_BY_SIGNUP_LAG_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC) + f"""
, j AS (SELECT id, min(date_joined) AS joined FROM users GROUP BY id),
x AS (
  SELECT uc.max_day,
    CASE WHEN j.joined IS NULL THEN 'unknown'
         WHEN uc.first_activity < j.joined THEN 'before sign-up'
         WHEN {_days('j.joined', 'uc.first_activity')} < 1 THEN 'same day'
         WHEN {_days('j.joined', 'uc.first_activity')} < 7 THEN '1 to 6 days'
         WHEN {_days('j.joined', 'uc.first_activity')} < 30 THEN '7 to 29 days'
         ELSE '30 days or more' END AS signup_lag
  FROM uc LEFT JOIN j ON j.id = uc.user_id
)
""" + _retention("signup_lag", "x") + " ORDER BY signup_lag"

FIRST_SESSION_RETENTION_SQL = _with(_AUDIENCE, _COHORT_ACTS, _UC, _ALL_ROWS, _SESSIONS) + """
, fs AS (
  SELECT user_id, (epoch_us(session_end) - epoch_us(session_start)) // 60000000 AS minutes FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_end) AS rn FROM user_sessions
  ) WHERE rn = 1
),
x AS (
  SELECT uc.max_day,
    CASE WHEN fs.minutes < 5 THEN 'under 5 minutes' WHEN fs.minutes < 30 THEN '5 to 29 minutes'
         WHEN fs.minutes < 60 THEN '30 to 59 minutes' ELSE '60 minutes or more' END AS first_session
  FROM uc JOIN fs ON fs.user_id = uc.user_id
)
""" + _retention("first_session", "x") + " ORDER BY first_session"

REFERENCE_SQL: dict[str, str] = {
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "monthly_active_users": MONTHLY_ACTIVE_USERS_SQL,
    "power_user_curve": POWER_USER_CURVE_SQL,
    "growth_accounting": GROWTH_ACCOUNTING_SQL,
    "hourly_activity_profile": HOURLY_ACTIVITY_PROFILE_SQL,
    "account_class_share": ACCOUNT_CLASS_SHARE_SQL,
    "user_activity_profile": USER_ACTIVITY_PROFILE_SQL,
    "test_engagement": TEST_ENGAGEMENT_SQL,
    "question_skip_rate": QUESTION_SKIP_RATE_SQL,
    "user_sessions": USER_SESSIONS_SQL,
    "session_stats_by_cohort": SESSION_STATS_BY_COHORT_SQL,
    "session_return_gaps": SESSION_RETURN_GAPS_SQL,
    "problem_funnel": PROBLEM_FUNNEL_SQL,
    "problem_abandonment": PROBLEM_ABANDONMENT_SQL,
    "problem_pass_rate": PROBLEM_PASS_RATE_SQL,
    "first_pass_latency": FIRST_PASS_LATENCY_SQL,
    "problem_time_to_solve": PROBLEM_TIME_TO_SOLVE_SQL,
    "submission_code_stats": SUBMISSION_CODE_STATS_SQL,
    "parse_time_spent": PARSE_TIME_SPENT_SQL,
    "runtime_by_language": RUNTIME_BY_LANGUAGE_SQL,
    "language_usage_monthly": LANGUAGE_USAGE_MONTHLY_SQL,
    "monthly_top_problems": MONTHLY_TOP_PROBLEMS_SQL,
    "coin_balance": COIN_BALANCE_SQL,
    "coin_flow_by_type_month": COIN_FLOW_BY_TYPE_MONTH_SQL,
    "purchase_conversion": PURCHASE_CONVERSION_SQL,
    "duplicate_accounts": DUPLICATE_ACCOUNTS_SQL,
    "referral_leaderboard": REFERRAL_LEADERBOARD_SQL,
    "corporate_activity": CORPORATE_ACTIVITY_SQL,
    "referral_roots": REFERRAL_ROOTS_SQL,
    "referral_tree_sizes": REFERRAL_TREE_SIZES_SQL,
    "censored_survival_by_cohort": CENSORED_SURVIVAL_BY_COHORT_SQL,
    "problem_co_attempts": PROBLEM_CO_ATTEMPTS_SQL,
    "pass_rate_by_complexity": PASS_RATE_BY_COMPLEXITY_SQL,
    "time_to_first_submission": TIME_TO_FIRST_SUBMISSION_SQL,
    "complexity_progression": COMPLEXITY_PROGRESSION_SQL,
    "segment_transitions": SEGMENT_TRANSITIONS_SQL,
    "monthly_stickiness": MONTHLY_STICKINESS_SQL,
    "reactivation_after_gap": REACTIVATION_AFTER_GAP_SQL,
    "first_submission_outcome_retention": FIRST_SUBMISSION_OUTCOME_RETENTION_SQL,
    "language_switching": LANGUAGE_SWITCHING_SQL,
    "first_week_activation": FIRST_WEEK_ACTIVATION_SQL,
    "active_day_streaks": ACTIVE_DAY_STREAKS_SQL,
    "retention_by_first_week_days": RETENTION_BY_FIRST_WEEK_DAYS_SQL,
    "last_action_before_churn": LAST_ACTION_BEFORE_CHURN_SQL,
    "retention_by_signup_lag": RETENTION_BY_SIGNUP_LAG_SQL,
    "first_session_retention": FIRST_SESSION_RETENTION_SQL,
}
