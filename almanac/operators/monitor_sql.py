"""Reference SQL of the monitoring queries, for checking them on DuckDB.

Each constant states in plain SQL what the matching job returns at the
store clock 2025-01-01 00:00:00, over views named after the tables.
"""

LOG_WINDOW_SQL = """
SELECT id, "timestamp", series_id, action, status, message,
       CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS BIGINT) AS newest_rank
FROM update_log
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
"""

ERROR_SUMMARY_SQL = """
SELECT CAST(1 AS INTEGER) AS days, CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(status = 'ERROR') AS BIGINT) AS errors,
       CAST(count_if(status = 'SUCCESS') AS BIGINT) AS successes,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE count_if(status = 'ERROR') / count(*) END AS error_rate
FROM update_log
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
"""

ERROR_TREND_SQL = """
SELECT CAST(d AS INTEGER) AS window_days, CAST(count(l.id) AS BIGINT) AS total,
       CAST(count_if(l.status = 'ERROR') AS BIGINT) AS errors,
       CAST(count_if(l.status = 'SUCCESS') AS BIGINT) AS successes,
       CASE WHEN count(l.id) = 0 THEN 0.0
            ELSE count_if(l.status = 'ERROR') / count(l.id) END AS error_rate
FROM (VALUES (1), (7)) AS w(d)
LEFT JOIN update_log l
  ON l."timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY * d
GROUP BY d
"""

FAILED_SERIES_SQL = """
SELECT DISTINCT series_id FROM update_log
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
  AND status = 'ERROR' AND series_id IS NOT NULL AND series_id <> 'SYSTEM'
"""

RETRY_COUNTS_SQL = """
SELECT series_id, CAST(count(*) AS BIGINT) AS retries FROM update_log
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
  AND action = 'RETRY' AND series_id IS NOT NULL
GROUP BY series_id
"""

RETRY_ELIGIBLE_SQL = """
SELECT series_id, CAST(count_if(status = 'ERROR') AS BIGINT) AS errors,
       CAST(count_if(action = 'RETRY') AS BIGINT) AS retries
FROM update_log
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
  AND series_id IS NOT NULL AND series_id <> 'SYSTEM'
GROUP BY series_id
HAVING count_if(status = 'ERROR') > 0 AND count_if(action = 'RETRY') < 3
"""

UPDATED_SERIES_COUNT_SQL = """
SELECT CAST(count(DISTINCT series_id) AS BIGINT) AS updated_series FROM update_log
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
  AND status = 'SUCCESS' AND series_id IS NOT NULL AND series_id <> 'SYSTEM'
"""

LAST_SUCCESS_SQL = """
SELECT date_trunc('second', max("timestamp")) AS last_success
FROM update_log WHERE status = 'SUCCESS'
"""

TABLE_COUNTS_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM series_metadata) AS metadata_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM series_values) AS values_rows
"""

FREQUENCY_DISTRIBUTION_SQL = """
SELECT frequency, COALESCE(NULLIF(frequency, ''), 'unknown') AS label,
       CAST(count(*) AS BIGINT) AS series_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, frequency ASC NULLS LAST) AS INTEGER) AS rank
FROM series_metadata GROUP BY frequency
"""

TOP_ERRORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, message) AS INTEGER) AS rank,
       message, CAST(count(*) AS BIGINT) AS error_count
FROM update_log
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
  AND status = 'ERROR' AND message IS NOT NULL
GROUP BY message
QUALIFY rank <= 10
"""

TOP_ERROR_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, series_id) AS INTEGER) AS rank,
       series_id, CAST(count(*) AS BIGINT) AS error_count
FROM update_log
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
  AND status = 'ERROR' AND series_id IS NOT NULL
GROUP BY series_id
QUALIFY rank <= 10
"""

TOP_UPDATED_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, series_id) AS INTEGER) AS rank,
       series_id, CAST(count(*) AS BIGINT) AS success_count
FROM update_log
WHERE status = 'SUCCESS' AND series_id IS NOT NULL AND series_id <> 'SYSTEM'
GROUP BY series_id
QUALIFY rank <= 10
"""

TABLE_INTEGRITY_AUDIT_SQL = """
SELECT t.table_name, true AS present, CAST([] AS VARCHAR[]) AS missing_columns,
       t.row_count, true AS tables_ok
FROM (SELECT 'series_metadata' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM series_metadata
      UNION ALL SELECT 'series_values', CAST(count(*) AS BIGINT) FROM series_values
      UNION ALL SELECT 'update_log', CAST(count(*) AS BIGINT) FROM update_log) t
"""

_WINDOW_1D = """"timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY"""

ERROR_ANALYSIS_SQL = f"""
WITH w AS (SELECT * FROM update_log WHERE {_WINDOW_1D}),
m AS (SELECT message, count(*) AS c FROM w WHERE status = 'ERROR' AND message IS NOT NULL
      GROUP BY message ORDER BY c DESC, message LIMIT 10),
s AS (SELECT series_id, count(*) AS c FROM w WHERE status = 'ERROR' AND series_id IS NOT NULL
      GROUP BY series_id ORDER BY c DESC, series_id LIMIT 10)
SELECT CAST(1 AS INTEGER) AS days, CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(status = 'ERROR') AS BIGINT) AS errors,
       CAST(count_if(status = 'SUCCESS') AS BIGINT) AS successes,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(status = 'ERROR') / count(*) END AS error_rate,
       COALESCE((SELECT list({{'message': message, 'count': CAST(c AS BIGINT)}} ORDER BY c DESC, message)
                 FROM m), []) AS top_errors,
       COALESCE((SELECT list({{'series_id': series_id, 'count': CAST(c AS BIGINT)}}
                              ORDER BY c DESC, series_id) FROM s), []) AS top_error_series
FROM w
"""

HEALTH_BAND_SQL = f"""
WITH r AS (SELECT CASE WHEN count(*) = 0 THEN 0.0
                       ELSE count_if(status = 'ERROR') / count(*) END AS error_rate
           FROM update_log WHERE {_WINDOW_1D})
SELECT error_rate,
       CASE WHEN error_rate < 0.05 THEN 'success' WHEN error_rate < 0.2 THEN 'warning'
            ELSE 'error' END AS band,
       printf('%.2f', error_rate * 100) || '%' AS percent
FROM r
"""

SERIES_STATS_SQL = """
WITH f AS (SELECT frequency, count(*) AS c FROM series_metadata GROUP BY frequency)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM series_metadata) AS metadata_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM series_values) AS values_rows,
       (SELECT date_trunc('second', max("timestamp")) FROM update_log WHERE status = 'SUCCESS')
         AS last_success,
       COALESCE((SELECT list({'frequency': frequency, 'series_count': CAST(c AS BIGINT)}
                             ORDER BY c DESC, frequency ASC NULLS LAST) FROM f), []) AS frequencies
"""

DAILY_REPORT_SQL = f"""
WITH w1 AS (SELECT * FROM update_log WHERE {_WINDOW_1D}),
w7 AS (SELECT * FROM update_log
       WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY),
s1 AS (SELECT count(*) AS total, count_if(status = 'ERROR') AS errors,
              count_if(status = 'SUCCESS') AS successes,
              CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(status = 'ERROR') / count(*) END AS rate
       FROM w1),
s7 AS (SELECT count(*) AS total, count_if(status = 'ERROR') AS errors,
              count_if(status = 'SUCCESS') AS successes,
              CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(status = 'ERROR') / count(*) END AS rate
       FROM w7),
rows AS (
  SELECT 'integrity' AS section, 0 AS rank, 'tables_ok' AS label, 1.0 AS value
  UNION ALL SELECT 'integrity', 0, 'metadata_rows', (SELECT count(*) FROM series_metadata)
  UNION ALL SELECT 'integrity', 0, 'values_rows', (SELECT count(*) FROM series_values)
  UNION ALL SELECT 'errors_1d', 0, 'total', total FROM s1
  UNION ALL SELECT 'errors_1d', 0, 'errors', errors FROM s1
  UNION ALL SELECT 'errors_1d', 0, 'successes', successes FROM s1
  UNION ALL SELECT 'errors_1d', 0, 'error_rate', rate FROM s1
  UNION ALL SELECT 'errors_7d', 0, 'total', total FROM s7
  UNION ALL SELECT 'errors_7d', 0, 'errors', errors FROM s7
  UNION ALL SELECT 'errors_7d', 0, 'successes', successes FROM s7
  UNION ALL SELECT 'errors_7d', 0, 'error_rate', rate FROM s7
  UNION ALL SELECT 'updated_1d', 0, 'series', count(DISTINCT series_id) FROM w1
    WHERE status = 'SUCCESS' AND series_id IS NOT NULL AND series_id <> 'SYSTEM'
  UNION ALL SELECT 'health', 0, CASE WHEN rate < 0.05 THEN 'success' WHEN rate < 0.2 THEN 'warning'
                                     ELSE 'error' END, rate FROM s1
  UNION ALL SELECT 'top_errors', rank, message, c FROM (
    SELECT message, count(*) AS c, row_number() OVER (ORDER BY count(*) DESC, message) AS rank
    FROM w1 WHERE status = 'ERROR' AND message IS NOT NULL GROUP BY message) t WHERE rank <= 10
  UNION ALL SELECT 'top_error_series', rank, series_id, c FROM (
    SELECT series_id, count(*) AS c, row_number() OVER (ORDER BY count(*) DESC, series_id) AS rank
    FROM w1 WHERE status = 'ERROR' AND series_id IS NOT NULL GROUP BY series_id) t WHERE rank <= 10
  UNION ALL SELECT 'top_updated_series', rank, series_id, c FROM (
    SELECT series_id, count(*) AS c, row_number() OVER (ORDER BY count(*) DESC, series_id) AS rank
    FROM update_log WHERE status = 'SUCCESS' AND series_id IS NOT NULL AND series_id <> 'SYSTEM'
    GROUP BY series_id) t WHERE rank <= 10
  UNION ALL SELECT 'frequency', rank, COALESCE(NULLIF(frequency, ''), 'unknown'), c FROM (
    SELECT frequency, count(*) AS c,
           row_number() OVER (ORDER BY count(*) DESC, frequency ASC NULLS LAST) AS rank
    FROM series_metadata GROUP BY frequency) t)
SELECT DATE '2025-01-01' AS report_date, section, CAST(rank AS INTEGER) AS rank, label,
       CAST(value AS DOUBLE) AS value
FROM rows
"""

SERIES_HEALTH_SQL = """
WITH r AS (SELECT * FROM update_log WHERE series_id IS NOT NULL AND series_id <> 'SYSTEM'),
f AS (SELECT series_id, CAST(count_if(status = 'SUCCESS') AS BIGINT) AS successes,
             CAST(count_if(status = 'ERROR') AS BIGINT) AS errors,
             CAST(count_if(action = 'RETRY') AS BIGINT) AS retries,
             max(CASE WHEN status = 'SUCCESS' THEN "timestamp" END) AS last_success,
             max(CASE WHEN status = 'ERROR' THEN "timestamp" END) AS last_error
      FROM r GROUP BY series_id)
SELECT f.series_id, successes, errors, retries, last_success, last_error,
       CAST((SELECT count(*) FROM r WHERE r.series_id = f.series_id AND r.status = 'ERROR'
             AND (f.last_success IS NULL OR r."timestamp" > f.last_success)) AS BIGINT)
         AS errors_since_success
FROM f
"""

ERROR_ALERT_SQL = f"""
WITH w AS (SELECT * FROM update_log WHERE {_WINDOW_1D}),
m AS (SELECT message, count(*) AS c FROM w WHERE status = 'ERROR' AND message IS NOT NULL
      GROUP BY message ORDER BY c DESC, message LIMIT 5),
s AS (SELECT series_id, count(*) AS c FROM w WHERE status = 'ERROR' AND series_id IS NOT NULL
      GROUP BY series_id ORDER BY c DESC, series_id LIMIT 5),
a AS (SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(status = 'ERROR') AS BIGINT) AS errors,
             CAST(count_if(status = 'SUCCESS') AS BIGINT) AS successes,
             CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(status = 'ERROR') / count(*) END AS error_rate
      FROM w)
SELECT TIMESTAMP '2025-01-01 00:00:00' AS as_of, total, errors, successes, error_rate,
       COALESCE((SELECT list({{'message': message, 'count': CAST(c AS BIGINT)}} ORDER BY c DESC, message)
                 FROM m), []) AS top_errors,
       COALESCE((SELECT list({{'series_id': series_id, 'count': CAST(c AS BIGINT)}}
                              ORDER BY c DESC, series_id) FROM s), []) AS top_error_series
FROM a WHERE errors >= 100
"""

STREAM_ERROR_ALERT_SQL = """
WITH h AS (SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS total,
                  count_if(status = 'ERROR') AS errors FROM update_log GROUP BY 1),
w AS (SELECT h.hour - INTERVAL 1 HOUR * k AS window_start, total, errors
      FROM h, range(0, 24) r(k))
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       CAST(sum(errors) AS BIGINT) AS errors, CAST(sum(total) AS BIGINT) AS total
FROM w GROUP BY window_start HAVING sum(errors) >= 100
"""

DAILY_REPORT_BACKFILL_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS report_date
              FROM generate_series(DATE '2021-01-02', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
l AS (SELECT *, CAST("timestamp" AS DATE) AS day FROM update_log
      WHERE "timestamp" < TIMESTAMP '2025-01-01 00:00:00'),
daily AS (SELECT day, count(*) AS total, count_if(status = 'ERROR') AS errors,
                 count_if(status = 'SUCCESS') AS successes FROM l GROUP BY day),
f AS (SELECT d.report_date,
        COALESCE(sum(CASE WHEN x.day = d.report_date - 1 THEN x.total END), 0) AS t1,
        COALESCE(sum(CASE WHEN x.day = d.report_date - 1 THEN x.errors END), 0) AS e1,
        COALESCE(sum(CASE WHEN x.day = d.report_date - 1 THEN x.successes END), 0) AS s1,
        COALESCE(sum(x.total), 0) AS t7, COALESCE(sum(x.errors), 0) AS e7,
        COALESCE(sum(x.successes), 0) AS s7
      FROM days d LEFT JOIN daily x ON x.day >= d.report_date - 7 AND x.day < d.report_date
      GROUP BY d.report_date),
r AS (SELECT *, CASE WHEN t1 = 0 THEN 0.0 ELSE e1 / t1 END AS r1,
             CASE WHEN t7 = 0 THEN 0.0 ELSE e7 / t7 END AS r7 FROM f),
upd AS (SELECT day, count(DISTINCT series_id) AS n FROM l
        WHERE status = 'SUCCESS' AND series_id IS NOT NULL AND series_id <> 'SYSTEM' GROUP BY day),
msgs AS (SELECT day + 1 AS report_date, message AS label, count(*) AS c FROM l
         WHERE status = 'ERROR' AND message IS NOT NULL GROUP BY day, message),
sers AS (SELECT day + 1 AS report_date, series_id AS label, count(*) AS c FROM l
         WHERE status = 'ERROR' AND series_id IS NOT NULL GROUP BY day, series_id),
per AS (SELECT series_id, day, count(*) AS c FROM l
        WHERE status = 'SUCCESS' AND series_id IS NOT NULL AND series_id <> 'SYSTEM'
        GROUP BY series_id, day),
cum AS (SELECT d.report_date, p.series_id AS label, sum(p.c) AS c
        FROM days d JOIN per p ON p.day < d.report_date GROUP BY d.report_date, p.series_id),
rows AS (
  SELECT report_date, 'errors_1d' AS section, 0 AS rank, 'total' AS label, t1 AS value FROM r
  UNION ALL SELECT report_date, 'errors_1d', 0, 'errors', e1 FROM r
  UNION ALL SELECT report_date, 'errors_1d', 0, 'successes', s1 FROM r
  UNION ALL SELECT report_date, 'errors_1d', 0, 'error_rate', r1 FROM r
  UNION ALL SELECT report_date, 'errors_7d', 0, 'total', t7 FROM r
  UNION ALL SELECT report_date, 'errors_7d', 0, 'errors', e7 FROM r
  UNION ALL SELECT report_date, 'errors_7d', 0, 'successes', s7 FROM r
  UNION ALL SELECT report_date, 'errors_7d', 0, 'error_rate', r7 FROM r
  UNION ALL SELECT report_date, 'health', 0,
    CASE WHEN r1 < 0.05 THEN 'success' WHEN r1 < 0.2 THEN 'warning' ELSE 'error' END, r1 FROM r
  UNION ALL SELECT d.report_date, 'updated_1d', 0, 'series', COALESCE(u.n, 0)
    FROM days d LEFT JOIN upd u ON u.day = d.report_date - 1
  UNION ALL SELECT report_date, 'top_errors', rank, label, c FROM (
    SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY c DESC, label) AS rank FROM msgs) t
    WHERE rank <= 10
  UNION ALL SELECT report_date, 'top_error_series', rank, label, c FROM (
    SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY c DESC, label) AS rank FROM sers) t
    WHERE rank <= 10
  UNION ALL SELECT report_date, 'top_updated_series', rank, label, c FROM (
    SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY c DESC, label) AS rank FROM cum) t
    WHERE rank <= 10)
SELECT report_date, section, CAST(rank AS INTEGER) AS rank, label, CAST(value AS DOUBLE) AS value
FROM rows WHERE report_date BETWEEN DATE '2021-01-02' AND DATE '2025-01-01'
"""

FAILURE_EPISODES_SQL = """
WITH r AS (SELECT series_id, timestamp, id, action, status = 'ERROR' AS failed FROM update_log
           WHERE series_id IS NOT NULL AND series_id <> 'SYSTEM' AND status IN ('ERROR', 'SUCCESS')),
p AS (SELECT *, lag(failed, 1, false) OVER (PARTITION BY series_id ORDER BY timestamp, id) AS before FROM r),
n AS (SELECT *, sum(CASE WHEN failed AND NOT before THEN 1 ELSE 0 END)
                OVER (PARTITION BY series_id ORDER BY timestamp, id) AS episode FROM p)
SELECT series_id, CAST(episode AS BIGINT) AS episode, min(timestamp) FILTER (failed) AS started_at,
       max(timestamp) FILTER (failed) AS last_error_at, count(*) FILTER (failed) AS errors,
       count(*) FILTER (failed AND action = 'RETRY') AS retries, min(timestamp) FILTER (NOT failed) AS recovered_at
FROM n WHERE episode > 0 GROUP BY series_id, episode
"""

DATA_INTEGRITY_AUDIT_SQL = """
WITH v AS (SELECT series_id, count(*) AS points FROM series_values GROUP BY series_id),
l AS (SELECT series_id, max(TRY_CAST(regexp_extract(message, '([0-9]+)', 1) AS BIGINT)) AS logged_points FROM update_log
      WHERE series_id IS NOT NULL AND series_id <> 'SYSTEM' AND action = 'UPDATE' AND status = 'SUCCESS'
        AND regexp_full_match(message, 'Updated with [0-9]+ data points') GROUP BY series_id),
s AS (SELECT series_id, m.series_id IS NOT NULL AS known, COALESCE(v.points, 0) AS points, l.logged_points
      FROM v FULL JOIN l USING (series_id) FULL JOIN series_metadata m USING (series_id))
SELECT series_id, 'no_metadata' AS fault, points, logged_points FROM s
WHERE NOT known AND (points > 0 OR logged_points IS NOT NULL)
UNION ALL SELECT series_id, 'no_values', points, logged_points FROM s WHERE known AND points = 0
UNION ALL SELECT series_id, 'points_lost', points, logged_points FROM s WHERE logged_points > points
"""

MONTHLY_PANEL_SQL = """
WITH p AS (SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS observations, avg(value) AS value
           FROM series_values WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
SELECT p.series_id, p.month, m.title, m.frequency, m.units, p.observations, p.value,
       p.value / NULLIF(b.value, 0) AS year_ratio
FROM p LEFT JOIN p b ON b.series_id = p.series_id AND b.month = p.month - INTERVAL 1 YEAR
LEFT JOIN series_metadata m ON m.series_id = p.series_id
"""

ERROR_CAUSES_SQL = """
WITH r AS (SELECT * FROM update_log WHERE series_id IS NOT NULL AND series_id <> 'SYSTEM'),
m AS (SELECT series_id, timestamp, bool_or(status = 'SUCCESS') AS good FROM r GROUP BY series_id, timestamp),
f AS (SELECT series_id, timestamp, lead(good) OVER (PARTITION BY series_id ORDER BY timestamp) AS next FROM m),
e AS (SELECT r.series_id, r.timestamp, f.next, trim(regexp_replace(regexp_extract(regexp_replace(COALESCE(message, ''),
                 '^Retry failed: ', ''), '^[^\n\r]*'), '[^ ]*[0-9][^ ]*', '#', 'g'), ' ') AS cause
      FROM r JOIN f USING (series_id, timestamp) WHERE status = 'ERROR')
SELECT cause, count(*) AS errors, count(DISTINCT series_id) AS series, min(timestamp) AS first_at,
       max(timestamp) AS last_at, count_if(next) AS cleared, count_if(NOT next) AS repeated
FROM e GROUP BY cause
"""

OBSERVATION_GAPS_SQL = """
WITH s AS (SELECT series_id, CASE WHEN f LIKE '%biweekly%' THEN 'month' WHEN f LIKE '%daily%' OR f LIKE '%weekly%' THEN 'week'
                                  WHEN f LIKE '%monthly%' THEN 'month' WHEN f LIKE '%quarterly%' THEN 'quarter'
                                  WHEN f LIKE '%semiannual%' THEN 'half' WHEN f LIKE '%annual%' THEN 'year' END AS unit
           FROM (SELECT series_id, lower(frequency) AS f FROM series_metadata) q),
v AS (SELECT series_id, unit, value IS NOT NULL AND NOT isnan(value) AS there, CAST(CASE unit
               WHEN 'half' THEN make_date(year(date), CASE WHEN month(date) < 7 THEN 1 ELSE 7 END, 1)
               ELSE date_trunc(unit, date) END AS DATE) AS first_day
      FROM series_values JOIN s USING (series_id) WHERE unit IS NOT NULL),
p AS (SELECT series_id, unit, first_day, lag(first_day) OVER (PARTITION BY series_id ORDER BY first_day) AS before
      FROM (SELECT DISTINCT series_id, unit, first_day FROM v WHERE there) q),
g AS (SELECT *, CASE unit WHEN 'week' THEN INTERVAL 7 DAY WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH
                          WHEN 'half' THEN INTERVAL 6 MONTH ELSE INTERVAL 1 YEAR END AS step FROM p WHERE before IS NOT NULL)
SELECT series_id, CAST(before + step AS DATE) AS gap_start, first_day - 1 AS gap_end,
       CAST(len(generate_series(CAST(before + step AS TIMESTAMP), CAST(first_day - 1 AS TIMESTAMP), step)) AS BIGINT) AS periods,
       (SELECT count(*) FROM v WHERE v.series_id = g.series_id AND v.first_day > g.before AND v.first_day < g.first_day) AS empty_rows
FROM g WHERE before + step < first_day
"""

SIMILAR_SERIES_SQL = f"""
WITH panel AS ({MONTHLY_PANEL_SQL}),
r AS (SELECT series_id, month, round(year_ratio, 6) AS x FROM panel WHERE isfinite(year_ratio)),
c AS (SELECT a.series_id, b.series_id AS partner_id, count(*) AS months, round(corr(a.x, b.x), 6) AS correlation
      FROM r a JOIN r b ON a.month = b.month AND a.series_id <> b.series_id GROUP BY ALL
      HAVING count(*) >= 36 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)),
n AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY correlation DESC, partner_id) AS rank FROM c)
SELECT series_id, rank, partner_id, months, correlation FROM n WHERE rank <= 10
"""

FETCH_PACING_SQL = """
WITH p AS (SELECT kind, fetch_error IS NOT NULL OR body IS NULL AS failed,
                  contains(body, 'Access Denied') OR contains(body, 'You don''t have permission to access') AS denied,
                  count(*) OVER (PARTITION BY run_id ORDER BY fetched_at
                                 RANGE BETWEEN INTERVAL '59.999999 seconds' PRECEDING AND CURRENT ROW) AS pace
           FROM landed_pages)
SELECT kind, pace, count(*) AS fetches, count_if(failed) AS failed, count_if(NOT failed AND denied) AS blocked,
       count_if(NOT failed AND NOT denied) AS loaded
FROM p GROUP BY kind, pace
"""
