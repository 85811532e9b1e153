"""Expected results of the jobs, stated as SQL (DuckDB dialect).

Each constant is a self-contained query over views named like the tables
(weight_entries, ...). The tests run them on small tables with DuckDB and
compare the Spark jobs' results with theirs. They spell the rules out in a
second, independent form: integer hundredths, ``round_even`` for half-to-even
rounding and window ``lag`` for the previous week.
"""

# Weekly averages in hundredths (a) with the previous week with data (p, pw).
_WEEKLY = """
WITH w AS (
  SELECT user_id, CAST(date_trunc('week', entry_date) AS DATE) AS week_start,
         CAST(round_even(CAST(sum(CAST(round_even(weight, 2) * 100 AS BIGINT)) AS DOUBLE) / count(*), 0) AS BIGINT) AS a,
         count(*) AS n_days
  FROM weight_entries GROUP BY 1, 2
), c AS (
  SELECT *, lag(a) OVER (PARTITION BY user_id ORDER BY week_start) AS p,
            lag(week_start) OVER (PARTITION BY user_id ORDER BY week_start) AS pw,
            row_number() OVER (PARTITION BY user_id ORDER BY week_start DESC) AS rn
  FROM w
), f AS (
  SELECT *, coalesce(a - p, 0) AS ch,
         coalesce(CAST(round_even(CAST((a - p) * 10000 AS DOUBLE) / nullif(p, 0), 0) AS BIGINT), 0) AS pc,
         CAST(round_even(CAST(coalesce(a - p, 0) * 100 AS DOUBLE) / 9, 0) AS BIGINT) AS cal
  FROM c
)
"""

WEEKLY_AVERAGE_SQL = _WEEKLY + """
SELECT user_id, week_start, CAST(a AS DOUBLE) / 100 AS avg_weight, n_days FROM f
"""

WEEKLY_CHANGE_SQL = _WEEKLY + """
SELECT user_id, week_start, CAST(a AS DOUBLE) / 100 AS avg_weight, CAST(ch AS DOUBLE) / 100 AS weight_change FROM f
"""

WEEKLY_CHANGE_PCT_SQL = _WEEKLY + """
SELECT user_id, week_start, CAST(ch AS DOUBLE) / 100 AS weight_change, CAST(pc AS DOUBLE) / 100 AS weight_change_prc FROM f
"""

NET_CALORIES_SQL = _WEEKLY + """
SELECT user_id, week_start, CAST(ch AS DOUBLE) / 100 AS weight_change, cal AS net_calories FROM f
"""

GOAL_RESULT_SQL = _WEEKLY + """
SELECT user_id, week_start, g.goal, CAST(ch AS DOUBLE) / 100 AS weight_change,
       CASE WHEN (g.goal = 'lose' AND ch < 0) OR (g.goal = 'gain' AND ch > 0)
                 OR (g.goal = 'maintain' AND abs(ch) <= 20) THEN 'positive' ELSE 'negative' END AS result
FROM f CROSS JOIN (VALUES ('lose'), ('gain'), ('maintain')) AS g(goal)
"""

_AGGREGATES_COLUMNS = """
user_id, week_start, CAST(a AS DOUBLE) / 100 AS avg_weight, CAST(ch AS DOUBLE) / 100 AS weight_change,
CAST(pc AS DOUBLE) / 100 AS weight_change_prc, cal AS net_calories,
CASE WHEN ch < 0 THEN 'positive' ELSE 'negative' END AS result
"""

WEEKLY_AGGREGATES_SQL = _WEEKLY + f"SELECT {_AGGREGATES_COLUMNS} FROM f"

LAST_N_WEEKS_SQL = _WEEKLY + f"SELECT {_AGGREGATES_COLUMNS}, CAST(rn AS INTEGER) AS position FROM f WHERE rn <= 5"

RESET_REFERENCE_WEEK_SQL = _WEEKLY + """
SELECT user_id, week_start, CAST(a AS DOUBLE) / 100 AS avg_weight,
       CASE WHEN p IS NULL THEN 0.0 ELSE CAST(ch AS DOUBLE) / 100 END AS weight_change,
       CASE WHEN p IS NULL THEN 0.0 ELSE CAST(pc AS DOUBLE) / 100 END AS weight_change_prc,
       CASE WHEN p IS NULL THEN 0 ELSE cal END AS net_calories,
       CASE WHEN p IS NULL THEN NULL WHEN ch < 0 THEN 'positive' ELSE 'negative' END AS result
FROM f
"""

# The weekly report with 4 weeks after the baseline; the limit is applied
# first and the baseline reset falls out of lag over the kept weeks.
_REPORT = """
WITH daily AS (SELECT * FROM weight_entries),
w AS (
  SELECT user_id, CAST(date_trunc('week', entry_date) AS DATE) AS week_start,
         CAST(round_even(CAST(sum(CAST(round_even(weight, 2) * 100 AS BIGINT)) AS DOUBLE) / count(*), 0) AS BIGINT) AS a
  FROM daily GROUP BY 1, 2
), kept AS (
  SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY week_start DESC) <= 4 + 1
), d AS (
  SELECT *, lag(a) OVER (PARTITION BY user_id ORDER BY week_start) AS p FROM kept
), report AS (
  SELECT user_id, week_start,
         CAST(a AS DOUBLE) / 100 AS avg_weight,
         CAST(coalesce(a - p, 0) AS DOUBLE) / 100 AS weight_change,
         CAST(coalesce(CAST(round_even(CAST((a - p) * 10000 AS DOUBLE) / nullif(p, 0), 0) AS BIGINT), 0) AS DOUBLE) / 100 AS weight_change_prc,
         coalesce(CAST(round_even(CAST((a - p) * 100 AS DOUBLE) / 9, 0) AS BIGINT), 0) AS net_calories,
         CASE WHEN p IS NULL THEN NULL WHEN a < p THEN 'positive' ELSE 'negative' END AS result,
         'lose' AS goal,
         a, p
  FROM d
)
"""

WEEKLY_REPORT_SQL = _REPORT + """
SELECT user_id, week_start, avg_weight, weight_change, weight_change_prc, net_calories, result, goal FROM report
"""

LATEST_WEEK_SQL = _REPORT + """
SELECT user_id, week_start, avg_weight, weight_change, weight_change_prc, net_calories, result, goal FROM report
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY week_start DESC) = 1
"""

_METRICS = """
m AS (
  SELECT user_id,
         count(*) - 1 AS n,
         sum(CAST(round(weight_change * 100) AS BIGINT)) FILTER (WHERE NOT oldest) AS s_ch,
         sum(CAST(round(weight_change_prc * 100) AS BIGINT)) FILTER (WHERE NOT oldest) AS s_pc,
         sum(net_calories) FILTER (WHERE NOT oldest) AS s_cal
  FROM src GROUP BY user_id
), metrics AS (
  SELECT user_id,
         CASE WHEN n > 0 THEN CAST(s_ch AS DOUBLE) / 100 ELSE 0.0 END AS total_change,
         CASE WHEN n > 0 THEN CAST(round_even(CAST(s_ch AS DOUBLE) / n, 0) AS DOUBLE) / 100 ELSE 0.0 END AS avg_change,
         CASE WHEN n > 0 THEN CAST(round_even(CAST(s_pc AS DOUBLE) / n, 0) AS DOUBLE) / 100 ELSE 0.0 END AS avg_change_prc,
         CASE WHEN n > 0 THEN CAST(trunc(CAST(s_cal AS DOUBLE) / n) AS BIGINT) ELSE 0 END AS avg_net_calories
  FROM m
)
"""

PROGRESS_METRICS_SQL = _WEEKLY + """
, src AS (SELECT user_id, week_start, CAST(ch AS DOUBLE) / 100 AS weight_change, CAST(pc AS DOUBLE) / 100 AS weight_change_prc,
                 cal AS net_calories, p IS NULL AS oldest FROM f),
""" + _METRICS + "SELECT * FROM metrics"

PROGRESS_SUMMARY_SQL = _REPORT + """
, src AS (SELECT *, p IS NULL AS oldest FROM report),
""" + _METRICS + """
, latest AS (SELECT * FROM report QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY week_start DESC) = 1)
SELECT metrics.*, l.week_start AS latest_week_start, l.avg_weight AS latest_avg_weight,
       l.weight_change AS latest_weight_change, l.weight_change_prc AS latest_weight_change_prc,
       l.net_calories AS latest_net_calories, l.result AS latest_result
FROM metrics JOIN latest l USING (user_id)
"""

RELATIVE_TOTAL_CHANGE_SQL = _REPORT + """
, ends AS (
  SELECT user_id, min(week_start) AS baseline_week, arg_min(a, week_start) AS ba,
         max(week_start) AS latest_week, arg_max(a, week_start) AS la
  FROM report GROUP BY user_id
)
SELECT user_id, baseline_week, CAST(ba AS DOUBLE) / 100 AS baseline_avg, latest_week, CAST(la AS DOUBLE) / 100 AS latest_avg,
       CAST(la - ba AS DOUBLE) / 100 AS total_change,
       coalesce(CAST(round_even(CAST((la - ba) * 10000 AS DOUBLE) / nullif(ba, 0), 0) AS DOUBLE) / 100, 0.0) AS total_change_prc
FROM ends
"""

TREND_SERIES_SQL = _REPORT + """
, r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY week_start) AS pos FROM report)
SELECT user_id, 'avg_weight' AS series, CAST(pos AS INTEGER) AS position, week_start, avg_weight AS value FROM r
UNION ALL
SELECT user_id, 'weight_change', CAST(pos - 1 AS INTEGER), week_start, weight_change FROM r WHERE pos > 1
"""

FORMAT_REPORT_SQL = _REPORT + """
SELECT user_id, strftime(week_start, '%Y-%m-%d') AS week,
       printf('%.2f kg', avg_weight) AS avg_text,
       CASE WHEN weight_change > 0 THEN '+' WHEN weight_change < 0 THEN '-' ELSE '' END || printf('%.2f kg', abs(weight_change)) AS change_text,
       CASE WHEN weight_change_prc > 0 THEN '+' WHEN weight_change_prc < 0 THEN '-' ELSE '' END || printf('%.2f %%', abs(weight_change_prc)) AS pct_text,
       CASE WHEN net_calories > 0 THEN '+' WHEN net_calories < 0 THEN '-' ELSE '' END || CAST(abs(net_calories) AS VARCHAR) || ' kcal / day' AS calories_text,
       result
FROM report
"""

HEALTHY_RATE_WEEKS_SQL = _WEEKLY + """
SELECT user_id, week_start, CAST(pc AS DOUBLE) / 100 AS weight_change_prc, abs(pc) BETWEEN 50 AND 100 AS in_band
FROM f WHERE p IS NOT NULL
"""

WEEKLY_GAPS_SQL = _WEEKLY + """
SELECT user_id, week_start, pw AS previous_week, CAST((week_start - pw) / 7 - 1 AS INTEGER) AS empty_weeks
FROM f WHERE week_start - pw > 7
"""

GOAL_SCORECARD_SQL = _WEEKLY + """
, g AS (SELECT * FROM f CROSS JOIN (VALUES ('lose'), ('gain'), ('maintain')) AS t(goal) WHERE p IS NOT NULL)
SELECT user_id, goal,
       count(*) FILTER (WHERE (goal = 'lose' AND ch < 0) OR (goal = 'gain' AND ch > 0) OR (goal = 'maintain' AND abs(ch) <= 20)) AS positive_weeks,
       count(*) FILTER (WHERE NOT ((goal = 'lose' AND ch < 0) OR (goal = 'gain' AND ch > 0) OR (goal = 'maintain' AND abs(ch) <= 20))) AS negative_weeks
FROM g GROUP BY user_id, goal
"""

WEEKLY_POPULATION_STATS_SQL = _WEEKLY + """
SELECT week_start, count(*) AS users, avg(CAST(a AS DOUBLE) / 100) AS mean_avg_weight,
       count(*) FILTER (WHERE p IS NOT NULL) AS changing_users,
       avg(CAST(ch AS DOUBLE) / 100) FILTER (WHERE p IS NOT NULL) AS mean_change
FROM f GROUP BY week_start
"""

WEEKLY_MEDIAN_WEIGHT_SQL = """
SELECT user_id, CAST(date_trunc('week', entry_date) AS DATE) AS week_start,
       CAST(round_even(quantile_cont(CAST(round_even(weight, 2) * 100 AS BIGINT), 0.5), 0) AS DOUBLE) / 100 AS median_weight
FROM weight_entries GROUP BY 1, 2
"""

LATEST_ENTRY_DATE_SQL = "SELECT user_id, max(entry_date) AS latest_date FROM weight_entries GROUP BY user_id"

LATEST_ENTRY_SQL = """
SELECT user_id, entry_date, weight FROM weight_entries
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY entry_date DESC) = 1
"""

DAILY_HISTORY_SQL = """
SELECT user_id, entry_date, weight,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY entry_date DESC) AS INTEGER) AS position
FROM weight_entries WHERE entry_date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
"""

FILTER_DATE_RANGE_SQL = """
SELECT * FROM weight_entries WHERE entry_date BETWEEN DATE '2026-06-01' AND DATE '2026-08-31'
"""

FILTER_LOOKBACK_SQL = """
SELECT * FROM weight_entries WHERE entry_date BETWEEN DATE '2026-12-31' - INTERVAL 28 DAY AND DATE '2026-12-31'
"""

ENTRIES_FOR_USER_SQL = """
SELECT * FROM weight_entries WHERE user_id = (
  SELECT user_id FROM weight_entries GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
"""


# ------------------------------------------------------------------ ingest

# Dated device readings: one row per point of each payload that is a JSON
# object with a point array; end_nanos is null unless endTimeNanos is a
# base-10 integer; weight is the last value's fpVal rounded half to even on
# its digits as written; the day is floored in UTC.
_READINGS = """
WITH pages AS (
  SELECT payload_id, user_id, fetched_at, json_extract(payload, '$.point[*]') AS pts
  FROM fit_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.point') = 'ARRAY'
), pts AS (
  SELECT payload_id, user_id, fetched_at, unnest(pts) AS pt, unnest(range(len(pts))) AS pos FROM pages
), readings AS (
  SELECT payload_id, user_id, fetched_at, CAST(pos AS INTEGER) AS position,
         CASE WHEN regexp_full_match(pt->>'$.endTimeNanos', '-?[0-9]+') THEN TRY_CAST(pt->>'$.endTimeNanos' AS BIGINT) END AS end_nanos,
         CAST(round_even(TRY_CAST(pt->>'$.value[#-1].fpVal' AS DECIMAL(38, 18)), 2) AS DOUBLE) AS weight
  FROM pts
), dated AS (
  SELECT *, DATE '1970-01-01' + CAST(CASE WHEN end_nanos >= 0 THEN end_nanos // 86400000000000
                                         ELSE -((-end_nanos + 86399999999999) // 86400000000000) END AS INTEGER) AS entry_date
  FROM readings WHERE end_nanos IS NOT NULL
), winners AS (
  SELECT * FROM dated
  QUALIFY row_number() OVER (PARTITION BY user_id, entry_date
                             ORDER BY end_nanos DESC, fetched_at DESC, payload_id DESC, position DESC) = 1
)
"""

LAST_READING_PER_DAY_SQL = _READINGS + """
SELECT user_id, entry_date, weight, end_nanos, payload_id, position FROM winners
"""

POINTS_TO_DAILY_ENTRIES_SQL = _READINGS + """
SELECT user_id, entry_date, weight FROM winners WHERE weight IS NOT NULL
"""

NORMALIZE_POINTS_SQL = _READINGS + """
SELECT payload_id, position, user_id, timezone('UTC', fetched_at) AS fetched_at, end_nanos, entry_date, weight FROM dated
"""

# Valid map items: member names that are YYYY-MM-DD dates with a JSON number
# value; per user and date the latest fetch wins, ties to the greater id.
_MAP_ITEMS = """
WITH objs AS (
  SELECT payload_id, user_id, fetched_at, payload FROM map_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), items AS (
  SELECT payload_id, user_id, fetched_at, k, json_extract(payload, '$."' || k || '"') AS v
  FROM objs, unnest(json_keys(payload)) AS t(k)
), valid AS (
  SELECT payload_id, user_id, fetched_at,
         CASE WHEN regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(k AS DATE) END AS entry_date,
         CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(round_even(TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS weight
  FROM items
), map_entries AS (
  SELECT user_id, entry_date, weight, payload_id FROM valid
  WHERE entry_date IS NOT NULL AND weight IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, entry_date ORDER BY fetched_at DESC, payload_id DESC) = 1
)
"""

READ_MEASUREMENT_MAP_SQL = _MAP_ITEMS + "SELECT user_id, entry_date, weight, payload_id FROM map_entries"

# ---------------------------------------------------------- manual requests

_REQUESTS = """
WITH r AS (SELECT DISTINCT * FROM entry_requests),
c AS (
  SELECT request_id, user_id, action AS raw_action, entry_date AS raw_date, weight, requested_at,
         lower(trim(action)) AS act,
         CASE WHEN regexp_full_match(entry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?')
              THEN TRY_CAST(substr(entry_date, 1, 10) AS DATE) END AS d
  FROM r
), checked AS (
  SELECT *,
         CASE WHEN act IS NULL OR act NOT IN ('insert', 'update', 'delete') THEN 'bad_action'
              WHEN d IS NULL THEN 'bad_date'
              WHEN act IN ('insert', 'update') AND weight IS NULL THEN 'missing_weight' END AS conform_reason,
         CASE WHEN act = 'delete' THEN NULL
              WHEN d > CAST(timezone('UTC', requested_at) AS DATE) THEN 'future_date'
              WHEN isnan(weight) OR isinf(weight) THEN 'bad_weight'
              WHEN round_even(weight, 2) <= 0 THEN 'not_positive' END AS valid_reason
  FROM c
), valid AS (
  SELECT request_id, user_id, act, d, CASE WHEN act <> 'delete' THEN round_even(weight, 2) END AS w, requested_at,
         raw_action, raw_date
  FROM checked WHERE conform_reason IS NULL AND valid_reason IS NULL
)
"""

CONFORM_ENTRIES_SQL = _REQUESTS + """
SELECT request_id, user_id, act AS action, d AS entry_date, CASE WHEN act <> 'delete' THEN weight END AS weight,
       timezone('UTC', requested_at) AS requested_at
FROM checked WHERE conform_reason IS NULL
"""

VALIDATE_ENTRIES_SQL = _REQUESTS + """
SELECT request_id, user_id, act AS action, d AS entry_date, w AS weight, timezone('UTC', requested_at) AS requested_at FROM valid
"""

INSERT_ENTRIES_SQL = _REQUESTS + """
, cand AS (
  SELECT user_id, d, w FROM valid WHERE act = 'insert'
  QUALIFY row_number() OVER (PARTITION BY user_id, d ORDER BY requested_at, request_id) = 1
)
SELECT user_id, entry_date, weight FROM weight_entries
UNION ALL
SELECT c.user_id, c.d, c.w FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM weight_entries s WHERE s.user_id = c.user_id AND s.entry_date = c.d)
"""

UPDATE_ENTRIES_SQL = _REQUESTS + """
, latest AS (
  SELECT user_id, d, w FROM valid WHERE act = 'update'
  QUALIFY row_number() OVER (PARTITION BY user_id, d ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT s.user_id, s.entry_date, coalesce(l.w, s.weight) AS weight
FROM weight_entries s LEFT JOIN latest l ON l.user_id = s.user_id AND l.d = s.entry_date
"""

DELETE_ENTRIES_SQL = _REQUESTS + """
SELECT s.user_id, s.entry_date, s.weight FROM weight_entries s
WHERE NOT EXISTS (SELECT 1 FROM checked c WHERE c.conform_reason IS NULL AND c.act = 'delete'
                  AND c.user_id = s.user_id AND c.d = s.entry_date)
"""

# Requests applied in order per key: before each request the key is present
# if the last earlier insert or delete was an insert, else as stored.
_APPLIED = _REQUESTS + """
, o AS (
  SELECT v.*, s.weight AS stored_w, s.user_id IS NOT NULL AS is_stored,
         last_value(CASE WHEN act <> 'update' THEN act END IGNORE NULLS) OVER (
           PARTITION BY v.user_id, v.d ORDER BY requested_at, request_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_change
  FROM valid v LEFT JOIN weight_entries s ON s.user_id = v.user_id AND s.entry_date = v.d
), steps AS (
  SELECT *, CASE WHEN last_change IS NULL THEN is_stored ELSE last_change = 'insert' END AS present_before FROM o
), judged AS (
  SELECT *, CASE WHEN act = 'insert' THEN NOT present_before ELSE present_before END AS ok FROM steps
), final AS (
  SELECT user_id, d,
         coalesce(arg_max(act, (requested_at, request_id)) FILTER (WHERE act <> 'update') = 'insert', bool_or(is_stored)) AS present,
         coalesce(arg_max(w, (requested_at, request_id)) FILTER (WHERE ok AND act <> 'delete'), any_value(stored_w)) AS weight
  FROM judged GROUP BY user_id, d
)
"""

APPLY_ENTRY_REQUESTS_SQL = _APPLIED + """
SELECT s.user_id, s.entry_date, s.weight FROM weight_entries s
WHERE NOT EXISTS (SELECT 1 FROM final f WHERE f.user_id = s.user_id AND f.d = s.entry_date)
UNION ALL
SELECT user_id, d, weight FROM final WHERE present
"""

ENTRY_REQUEST_REJECTS_SQL = _APPLIED + """
SELECT request_id, user_id, raw_action AS action, raw_date AS entry_date, coalesce(conform_reason, valid_reason) AS reason
FROM checked WHERE conform_reason IS NOT NULL OR valid_reason IS NOT NULL
UNION ALL
SELECT request_id, user_id, raw_action, raw_date, CASE WHEN act = 'insert' THEN 'duplicate' ELSE 'not_found' END
FROM judged WHERE NOT ok
"""

LOOKUP_ENTRIES_SQL = """
SELECT s.user_id, s.entry_date, s.weight FROM weight_entries s
WHERE EXISTS (SELECT 1 FROM entry_requests r WHERE r.user_id = s.user_id
              AND regexp_full_match(r.entry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND TRY_CAST(r.entry_date AS DATE) = s.entry_date)
"""

# --------------------------------------------------------------------- sync

_SYNC = """
, req AS (SELECT DISTINCT user_id, source FROM sync_requests WHERE source IN ('gfit', 'mfp')),
e_gfit AS (SELECT user_id, entry_date, weight FROM winners
           WHERE weight IS NOT NULL AND user_id IN (SELECT user_id FROM req WHERE source = 'gfit')),
e_mfp AS (SELECT user_id, entry_date, weight FROM map_entries
          WHERE user_id IN (SELECT user_id FROM req WHERE source = 'mfp')),
n_gfit AS (SELECT * FROM e_gfit e WHERE NOT EXISTS (SELECT 1 FROM weight_entries s WHERE s.user_id = e.user_id AND s.entry_date = e.entry_date)),
n_mfp AS (SELECT * FROM e_mfp e WHERE NOT EXISTS (SELECT 1 FROM weight_entries s WHERE s.user_id = e.user_id AND s.entry_date = e.entry_date)),
added AS (
  SELECT * FROM n_gfit
  UNION ALL
  SELECT * FROM n_mfp m WHERE NOT EXISTS (SELECT 1 FROM n_gfit g WHERE g.user_id = m.user_id AND g.entry_date = m.entry_date)
)
"""

_SYNC_BASE = _READINGS + ", " + _MAP_ITEMS.strip().removeprefix("WITH ") + _SYNC

SYNC_ENTRIES_SQL = _SYNC_BASE + "SELECT user_id, entry_date, weight FROM added"

SNAPSHOT_AFTER_SYNC_SQL = _SYNC_BASE + """
SELECT user_id, entry_date, weight FROM weight_entries UNION ALL SELECT user_id, entry_date, weight FROM added
"""

SYNC_REPORT_SQL = _SYNC_BASE + """
, counts AS (
  SELECT r.user_id, r.source,
         CASE WHEN r.source = 'gfit' THEN (SELECT count(*) FROM e_gfit e WHERE e.user_id = r.user_id)
              ELSE (SELECT count(*) FROM e_mfp e WHERE e.user_id = r.user_id) END AS e,
         CASE WHEN r.source = 'gfit' THEN (SELECT count(*) FROM n_gfit n WHERE n.user_id = r.user_id)
              ELSE (SELECT count(*) FROM n_mfp n WHERE n.user_id = r.user_id) END AS n
  FROM req r
)
SELECT user_id, source,
       CASE WHEN e = 0 THEN 'no_data_received' WHEN n = 0 THEN 'no_new_data' ELSE 'sync_success' END AS status,
       CASE WHEN e > 0 AND n > 0 THEN n END AS new_entries_count
FROM counts
"""

NEW_ENTRIES_SQL = _READINGS + """
SELECT w.user_id, w.entry_date, w.weight FROM winners w
WHERE w.weight IS NOT NULL
  AND w.user_id IN (SELECT user_id FROM sync_requests WHERE source = 'gfit')
  AND NOT EXISTS (SELECT 1 FROM weight_entries s WHERE s.user_id = w.user_id AND s.entry_date = w.entry_date)
"""

SYNC_CONFLICTS_SQL = _READINGS + """
SELECT s.user_id, s.entry_date, s.weight AS stored_weight, w.weight AS source_weight
FROM winners w JOIN weight_entries s ON s.user_id = w.user_id AND s.entry_date = w.entry_date
WHERE w.weight IS NOT NULL AND round_even(s.weight, 2) <> w.weight
"""

APPEND_ENTRIES_SQL = _MAP_ITEMS + """
SELECT user_id, entry_date, weight FROM weight_entries
UNION ALL
SELECT m.user_id, m.entry_date, m.weight FROM map_entries m
WHERE NOT EXISTS (SELECT 1 FROM weight_entries s WHERE s.user_id = m.user_id AND s.entry_date = m.entry_date)
"""

# Connectors read back exactly the stored table.
STORED_TABLE_SQL = "SELECT user_id, entry_date, weight FROM weight_entries"

EXPORT_USER_CSV_SQL = "SELECT user_id AS folder_user, user_id, entry_date, weight FROM weight_entries"

# ------------------------------------------------------------ report requests

_VALID_REPORT_REQUESTS = """
WITH rr AS (
  SELECT *, CASE WHEN goal IS NOT NULL AND goal NOT IN ('lose', 'gain', 'maintain') THEN 'bad_goal'
                 WHEN weeks_limit <= 0 THEN 'bad_weeks_limit'
                 WHEN date_from > date_to THEN 'bad_range' END AS reason
  FROM report_requests
)
"""

REPORT_REQUEST_REJECTS_SQL = _VALID_REPORT_REQUESTS + "SELECT request_id, user_id, reason FROM rr WHERE reason IS NOT NULL"

_REQUEST_REPORT = _VALID_REPORT_REQUESTS + """
, q AS (SELECT request_id, user_id, coalesce(goal, 'lose') AS goal, date_from, date_to, weeks_limit FROM rr WHERE reason IS NULL),
w AS (
  SELECT q.request_id, q.user_id, CAST(date_trunc('week', e.entry_date) AS DATE) AS week_start,
         CAST(round_even(CAST(sum(CAST(round_even(e.weight, 2) * 100 AS BIGINT)) AS DOUBLE) / count(*), 0) AS BIGINT) AS a
  FROM q JOIN weight_entries e ON e.user_id = q.user_id
   AND (q.date_from IS NULL OR e.entry_date >= q.date_from) AND (q.date_to IS NULL OR e.entry_date <= q.date_to)
  GROUP BY 1, 2, 3
), kept AS (
  SELECT w.*, q.goal, q.weeks_limit FROM w JOIN q USING (request_id)
  QUALIFY q.weeks_limit IS NULL OR row_number() OVER (PARTITION BY w.request_id ORDER BY week_start DESC) <= q.weeks_limit + 1
), d AS (SELECT *, lag(a) OVER (PARTITION BY request_id ORDER BY week_start) AS p FROM kept),
rep AS (
  SELECT request_id, user_id, week_start, CAST(a AS DOUBLE) / 100 AS avg_weight,
         CAST(coalesce(a - p, 0) AS DOUBLE) / 100 AS weight_change,
         CAST(coalesce(CAST(round_even(CAST((a - p) * 10000 AS DOUBLE) / nullif(p, 0), 0) AS BIGINT), 0) AS DOUBLE) / 100 AS weight_change_prc,
         coalesce(CAST(round_even(CAST((a - p) * 100 AS DOUBLE) / 9, 0) AS BIGINT), 0) AS net_calories,
         CASE WHEN p IS NULL THEN NULL
              WHEN (goal = 'lose' AND a < p) OR (goal = 'gain' AND a > p) OR (goal = 'maintain' AND abs(a - p) <= 20) THEN 'positive'
              ELSE 'negative' END AS result,
         CASE WHEN p IS NULL THEN NULL WHEN a < p THEN 'positive' ELSE 'negative' END AS lose_result,
         goal, p IS NULL AS oldest, a - p AS ch
  FROM d
)
"""

WEEKLY_REPORT_REQUESTS_SQL = _REQUEST_REPORT + """
SELECT request_id, user_id, week_start, avg_weight, weight_change, weight_change_prc, net_calories, result, goal FROM rep
"""

SUMMARY_REQUESTS_SQL = _REQUEST_REPORT + """
, m AS (
  SELECT request_id, user_id, count(*) - 1 AS n,
         sum(CAST(round(weight_change * 100) AS BIGINT)) FILTER (WHERE NOT oldest) AS s_ch,
         sum(CAST(round(weight_change_prc * 100) AS BIGINT)) FILTER (WHERE NOT oldest) AS s_pc,
         sum(net_calories) FILTER (WHERE NOT oldest) AS s_cal,
         arg_max({'ws': week_start, 'avg': avg_weight, 'ch': weight_change, 'pc': weight_change_prc, 'cal': net_calories, 'res': lose_result}, week_start) AS l
  FROM rep GROUP BY request_id, user_id
)
SELECT request_id, user_id,
       CASE WHEN n > 0 THEN CAST(s_ch AS DOUBLE) / 100 ELSE 0.0 END AS total_change,
       CASE WHEN n > 0 THEN CAST(round_even(CAST(s_ch AS DOUBLE) / n, 0) AS DOUBLE) / 100 ELSE 0.0 END AS avg_change,
       CASE WHEN n > 0 THEN CAST(round_even(CAST(s_pc AS DOUBLE) / n, 0) AS DOUBLE) / 100 ELSE 0.0 END AS avg_change_prc,
       CASE WHEN n > 0 THEN CAST(trunc(CAST(s_cal AS DOUBLE) / n) AS BIGINT) ELSE 0 END AS avg_net_calories,
       l.ws AS latest_week_start, l.avg AS latest_avg_weight, l.ch AS latest_weight_change,
       l.pc AS latest_weight_change_prc, l.cal AS latest_net_calories, l.res AS latest_result
FROM m
"""


# ------------------------------------------------------------ more ingest

# Device rows from the epoch to the end of 2027-01-09 (UTC) and map entries
# from 365 days before that day on.
FILTER_SOURCE_WINDOW_SQL = _READINGS + ", " + _MAP_ITEMS.strip().removeprefix("WITH ") + """
SELECT 'gfit' AS source, payload_id, position, user_id, entry_date, weight FROM dated
WHERE end_nanos >= 0 AND end_nanos < CAST(epoch(TIMESTAMP '2027-01-10 00:00:00') AS BIGINT) * 1000000000
UNION ALL
SELECT 'mfp', payload_id, CAST(NULL AS INTEGER), user_id, entry_date, weight FROM map_entries
WHERE entry_date >= DATE '2027-01-09' - INTERVAL 365 DAY
"""

ARCHIVE_RAW_PAYLOADS_SQL = """
WITH both_sources AS (
  SELECT user_id, 'gfit' AS source, payload_id, fetched_at, payload FROM fit_payloads
  UNION ALL
  SELECT user_id, 'mfp', payload_id, fetched_at, payload FROM map_payloads
)
SELECT user_id, source, payload_id, timezone('UTC', fetched_at) AS fetched_at, payload FROM both_sources
QUALIFY row_number() OVER (PARTITION BY user_id, source ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

# Reject counts: device pages that are not JSON objects or have no points,
# points without an integer end time, days whose winning point has no
# weight; map payloads that are not objects, items with a bad date or no
# numeric value.
INGEST_QUALITY_REPORT_SQL = _READINGS + """
, page_reasons AS (
  SELECT CASE WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
              WHEN coalesce(json_type(payload, '$.point') <> 'ARRAY', true) OR json_array_length(payload, '$.point') = 0 THEN 'no_points'
         END AS reason
  FROM fit_payloads
), map_objs AS (
  SELECT payload, json_valid(payload) AND json_type(payload) = 'OBJECT' AS ok FROM map_payloads
), map_items AS (
  SELECT json_extract(payload, '$."' || k || '"') AS v, k FROM map_objs, unnest(json_keys(payload)) AS t(k) WHERE ok
), all_reasons AS (
  SELECT 'gfit' AS source, reason FROM page_reasons WHERE reason IS NOT NULL
  UNION ALL SELECT 'gfit', 'bad_time' FROM readings WHERE end_nanos IS NULL
  UNION ALL SELECT 'gfit', 'no_weight' FROM winners WHERE weight IS NULL
  UNION ALL SELECT 'mfp', 'bad_json' FROM map_objs WHERE NOT ok
  UNION ALL SELECT 'mfp', CASE WHEN NOT regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(k AS DATE) IS NULL THEN 'bad_date'
                               WHEN json_type(v) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN 'no_weight' END
            FROM map_items
)
SELECT source, reason, count(*) AS n FROM all_reasons WHERE reason IS NOT NULL GROUP BY source, reason
"""

# -------------------------------------------------------------- more sync

REFRESH_WEEKLY_INCREMENTAL_SQL = _SYNC_BASE + """
, after AS (SELECT user_id, entry_date, weight FROM weight_entries UNION ALL SELECT user_id, entry_date, weight FROM added),
wk AS (
  SELECT user_id, CAST(date_trunc('week', entry_date) AS DATE) AS week_start,
         CAST(round_even(CAST(sum(CAST(round_even(weight, 2) * 100 AS BIGINT)) AS DOUBLE) / count(*), 0) AS BIGINT) AS a
  FROM after GROUP BY 1, 2
), wc AS (SELECT *, lag(a) OVER (PARTITION BY user_id ORDER BY week_start) AS p FROM wk)
SELECT user_id, week_start, CAST(a AS DOUBLE) / 100 AS avg_weight,
       CAST(coalesce(a - p, 0) AS DOUBLE) / 100 AS weight_change,
       CAST(coalesce(CAST(round_even(CAST((a - p) * 10000 AS DOUBLE) / nullif(p, 0), 0) AS BIGINT), 0) AS DOUBLE) / 100 AS weight_change_prc,
       CAST(round_even(CAST(coalesce(a - p, 0) * 100 AS DOUBLE) / 9, 0) AS BIGINT) AS net_calories,
       CASE WHEN coalesce(a - p, 0) < 0 THEN 'positive' ELSE 'negative' END AS result
FROM wc
"""

# ------------------------------------------------------ weekly quantiles

# With at most 100 changes in a week the approximate percentiles are the
# exact values at rank ceil(p * n); these tables stay below that.
WEEKLY_CHANGE_QUANTILES_SQL = _WEEKLY + """
, ch AS (
  SELECT week_start, CAST(ch AS DOUBLE) / 100 AS c,
         row_number() OVER (PARTITION BY week_start ORDER BY ch) AS r,
         count(*) OVER (PARTITION BY week_start) AS n
  FROM f WHERE p IS NOT NULL
)
SELECT week_start, any_value(n) AS n,
       any_value(c) FILTER (WHERE r = CAST(ceil(0.1 * n) AS BIGINT)) AS q10,
       any_value(c) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS q50,
       any_value(c) FILTER (WHERE r = CAST(ceil(0.9 * n) AS BIGINT)) AS q90
FROM ch GROUP BY week_start
"""

READ_FIT_POINTS_SQL = """
WITH pages AS (
  SELECT payload_id, user_id, fetched_at, json_extract(payload, '$.point[*]') AS pts
  FROM fit_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.point') = 'ARRAY'
), pts AS (
  SELECT payload_id, user_id, fetched_at, unnest(pts) AS pt, unnest(range(len(pts))) AS pos FROM pages
)
SELECT payload_id, user_id, timezone('UTC', fetched_at) AS fetched_at, CAST(pos AS INTEGER) AS position,
       pt->>'$.startTimeNanos' AS start_nanos, pt->>'$.endTimeNanos' AS end_nanos,
       pt->>'$.modifiedTimeMillis' AS modified_millis, pt->>'$.originDataSourceId' AS origin,
       CASE WHEN json_type(pt, '$.value') = 'ARRAY'
            THEN list_transform(json_extract(pt, '$.value[*]'), lambda x: TRY_CAST(x->>'$.fpVal' AS DOUBLE)) END AS fp_vals
FROM pts
"""

WEEKLY_REPORT_BY_GOAL_SQL = _REPORT + """
SELECT r.user_id, r.week_start, r.avg_weight, r.weight_change, r.weight_change_prc, r.net_calories,
       CASE WHEN r.result IS NULL THEN NULL
            WHEN g.goal = 'lose' AND r.weight_change < 0 OR g.goal = 'gain' AND r.weight_change > 0
              OR g.goal = 'maintain' AND abs(r.weight_change) <= 0.2 THEN 'positive'
            ELSE 'negative' END AS result, g.goal
FROM report r CROSS JOIN (VALUES ('lose'), ('gain'), ('maintain')) g(goal)
"""

POUND_READINGS_SQL = _READINGS + """
, d AS (SELECT user_id, entry_date, weight FROM winners WHERE weight IS NOT NULL),
t AS (
  SELECT a.user_id, a.entry_date, a.weight, median(b.weight) AS typical_weight
  FROM d a JOIN d b ON a.user_id = b.user_id AND a.entry_date <> b.entry_date AND abs(a.entry_date - b.entry_date) <= 14
  GROUP BY ALL
)
SELECT user_id, entry_date, weight, typical_weight,
       CAST(round_even(CAST(weight AS DECIMAL(12, 2)) * 0.45359237, 2) AS DOUBLE) AS weight_kg
FROM t WHERE weight > typical_weight AND abs(weight * 0.45359237 - typical_weight) < abs(weight - typical_weight)
"""

SOURCE_SHUTDOWN_PLAN_SQL = _READINGS + ", " + _MAP_ITEMS.strip().removeprefix("WITH ") + """
, p AS (
  SELECT user_id, entry_date, max(d) AS d, max(m) AS m, max(s) AS s FROM (
    SELECT user_id, entry_date, weight AS d, NULL AS m, NULL AS s FROM winners WHERE weight IS NOT NULL
    UNION ALL SELECT user_id, entry_date, NULL, weight, NULL FROM map_entries
    UNION ALL SELECT user_id, entry_date, NULL, NULL, weight FROM weight_entries
  ) GROUP BY user_id, entry_date
)
SELECT user_id, count(d) AS device_days, count(m) AS map_days, count(*) FILTER (WHERE d IS NOT NULL AND m IS NOT NULL) AS shared_days,
       count(*) FILTER (WHERE d <> m) AS differing_days, count(*) FILTER (WHERE d IS NOT NULL AND m IS NULL AND s IS NULL) AS at_risk_days,
       min(entry_date) FILTER (WHERE d IS NOT NULL AND m IS NULL AND s IS NULL) AS first_at_risk,
       max(entry_date) FILTER (WHERE d IS NOT NULL AND m IS NULL AND s IS NULL) AS last_at_risk
FROM p GROUP BY user_id
"""
