"""Reference SQL of the refresh run's decisions, for checking them on DuckDB.

Built from the page, payload and due-check statements of the other
reference SQL modules: refresh run 1735606800, store clock 2025-01-01,
publisher 'Open Statistics Portal'.
"""

from almanac.operators.observations_sql import _lines
from almanac.operators.pages_sql import _CLEAN, _PAIR, _TITLE, _text
from almanac.operators.refresh_sql import _DUE, _FREQUENT

RUN = 1735606800
RETRY_RUN = 1735624800

def _scan(run: int) -> str:
    """CTEs of one run: the scan, page states, series page fields, payload status and observations."""
    return f"""
scan AS (SELECT url, kind, fetch_id, fetched_at, body, fetch_error FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY (fetch_error IS NULL) DESC, fetched_at DESC,
                               fetch_id DESC) AS rn
  FROM landed_pages WHERE run_id = {run}) s WHERE rn = 1),
st AS (SELECT url, kind, fetch_error, body IS NOT NULL AS has_body,
              COALESCE(contains(body, 'Access Denied')
                       OR contains(body, 'You don''t have permission to access'), false) AS blocked,
              body IS NOT NULL AND fetch_error IS NULL
              AND NOT contains(body, 'Access Denied')
              AND NOT contains(body, 'You don''t have permission to access') AS ok FROM scan),
c AS (SELECT s.fetch_id, s.url, {_CLEAN} AS b FROM scan s JOIN st USING (url)
      WHERE s.kind = 'series' AND st.ok),
p AS (SELECT fetch_id, url, regexp_extract_all(b, {_PAIR}, 1) AS labels,
             regexp_extract_all(b, {_PAIR}, 2) AS vals, b FROM c),
q AS (SELECT url, i, lower({_text('labels[i]')}) AS label, {_text('vals[i]')} AS value
      FROM (SELECT *, unnest(generate_series(1, len(labels))) AS i FROM p) s),
lab AS (SELECT *, CASE WHEN contains(label, 'frequency') THEN 'frequency'
                     WHEN contains(label, 'units') THEN 'units'
                     WHEN contains(label, 'adjustment') THEN 'seasonal_adjustment'
                     WHEN contains(label, 'last updated') THEN 'last_updated'
                     WHEN contains(label, 'source') THEN 'data_source' END AS col FROM q),
item AS (SELECT url,
           {_text("regexp_extract(b, '(?s)<div class=\"series-meta-item\"[^>]*>(.*?)</div>', 1)")} AS t
         FROM c),
fields AS (SELECT c.url,
  COALESCE({_text("regexp_extract(b, " + _TITLE + ", 0)")}, '') AS title,
  (SELECT arg_max(value, i) FROM lab WHERE lab.url = c.url AND col = 'frequency') AS frequency,
  (SELECT arg_max(value, i) FROM lab WHERE lab.url = c.url AND col = 'units') AS units,
  (SELECT arg_max(value, i) FROM lab WHERE lab.url = c.url AND col = 'seasonal_adjustment')
    AS seasonal_adjustment,
  (SELECT arg_max(value, i) FROM lab WHERE lab.url = c.url AND col = 'last_updated') AS last_updated,
  (SELECT arg_max(value, i) FROM lab WHERE lab.url = c.url AND col = 'data_source') AS data_source,
  COALESCE((SELECT arg_min(value, i) FROM lab WHERE lab.url = c.url AND contains(label, 'last updated')),
           (SELECT trim(substr(t, strpos(t, 'Last Updated:') + 13)) FROM item
            WHERE item.url = c.url AND contains(t, 'Last Updated:'))) AS web_stamp
  FROM c),
csvsrc AS (SELECT s.fetch_id, s.url, s.body FROM scan s JOIN st USING (url)
           WHERE s.kind = 'csv' AND st.ok),
{_lines('csvsrc', 'csv_')},
obs AS (SELECT url, date, value FROM (
          SELECT url, date, value, row_number() OVER (PARTITION BY url, date
                                                      ORDER BY fetch_id DESC, line_no DESC) AS rn
          FROM csv_v WHERE kept AND date IS NOT NULL) o WHERE rn = 1),
payload AS (SELECT url, ok, err FROM csv_k)
"""


_SCAN = _scan(RUN)

# Why a series got no document: its page first, then its CSV, then its frequency.
_REASON = """CASE
  WHEN NOT COALESCE(ps.ok, false) THEN
    CASE WHEN ps.url IS NULL THEN 'series page not landed'
         WHEN ps.fetch_error IS NOT NULL THEN 'page failed to load: ' || ps.fetch_error
         WHEN ps.blocked THEN 'Access Denied page returned'
         ELSE 'series page has no body' END
  WHEN NOT (COALESCE(cs.ok, false) AND COALESCE(pl.ok, false)) THEN
    CASE WHEN cs.url IS NULL THEN 'observations CSV not landed'
         WHEN cs.fetch_error IS NOT NULL THEN 'CSV failed to load: ' || cs.fetch_error
         WHEN cs.blocked THEN 'Access Denied page returned'
         WHEN pl.err IS NOT NULL THEN pl.err
         ELSE 'observations CSV has no body' END
  ELSE 'frequency not refreshed: ' || COALESCE(f.frequency, '') END AS reason"""

_DECIDED = f"""
WITH {_SCAN},
lbl AS ({_DUE}),
m AS (SELECT series_id, last_updated AS stored_stamp FROM series_metadata),
d AS (SELECT l.series_id, l.label,
        'https://stats.example/series/' || l.series_id AS page_url,
        'https://stats.example/graph/series.csv?id=' || l.series_id AS csv_url
      FROM lbl l),
x AS (SELECT d.*, COALESCE(ps.ok, false) AS page_ok,
             COALESCE(cs.ok, false) AND COALESCE(pl.ok, false) AS csv_ok,
             f.title, f.frequency, f.units, f.seasonal_adjustment, f.last_updated, f.data_source,
             f.web_stamp, m.stored_stamp, {_REASON},
             (SELECT count(*) FROM obs WHERE obs.url = d.csv_url) AS n
      FROM d
      LEFT JOIN st ps ON ps.url = d.page_url AND ps.kind = 'series'
      LEFT JOIN st cs ON cs.url = d.csv_url AND cs.kind = 'csv'
      LEFT JOIN payload pl ON pl.url = d.csv_url
      LEFT JOIN fields f ON f.url = d.page_url
      LEFT JOIN m ON m.series_id = d.series_id),
y AS (SELECT *,
        CASE WHEN label = 'not_due' THEN 'not_due'
             WHEN label = 'due' AND page_ok AND stored_stamp IS NOT NULL AND stored_stamp <> ''
                  AND web_stamp IS NOT NULL AND web_stamp <> '' AND stored_stamp = web_stamp
               THEN 'unchanged'
             WHEN page_ok AND csv_ok AND {_FREQUENT} THEN 'updated'
             WHEN page_ok AND csv_ok THEN 'filtered'
             ELSE 'failed' END AS outcome
      FROM x)
"""

DAILY_REFRESH_SQL = f"""
{_DECIDED}
SELECT series_id, outcome, CASE WHEN outcome = 'updated' THEN CAST(n AS BIGINT) END AS points FROM y
"""

CHANGE_DETECT_SQL = f"""
{_DECIDED}
SELECT series_id, CASE WHEN outcome = 'unchanged' THEN 'unchanged' ELSE 'update' END AS decision
FROM y WHERE label IN ('new', 'unchecked', 'due')
"""

_RECORDS = """
SELECT string_split(f.url, '/')[-1] AS series_id, f.title, f.frequency, f.units,
       f.seasonal_adjustment, f.last_updated, TIMESTAMP '2025-01-01 00:00:00' AS last_checked,
       'Open Statistics Portal' AS source, f.data_source, CAST(NULL AS VARCHAR) AS notes
FROM fields f
"""

RECORD_DEFAULTS_SQL = f"""
WITH {_SCAN}
{_RECORDS}
"""

METADATA_UPSERT_SQL = f"""
WITH {_SCAN}, r AS ({_RECORDS})
SELECT series_id, title, frequency, units, seasonal_adjustment, last_updated, last_checked, source,
       data_source, notes FROM series_metadata s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.series_id = s.series_id)
UNION ALL SELECT * FROM r
"""

LAST_CHECKED_TOUCH_SQL = f"""
{_DECIDED}
SELECT s.series_id, s.title, s.frequency, s.units, s.seasonal_adjustment, s.last_updated,
       CASE WHEN y.series_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE s.last_checked END
         AS last_checked,
       s.source, s.data_source, s.notes
FROM series_metadata s LEFT JOIN (SELECT series_id FROM y WHERE outcome = 'unchanged') y
  ON s.series_id = y.series_id
"""

SERIES_ASSEMBLE_SQL = f"""
WITH {_SCAN},
ids AS (SELECT DISTINCT string_split(url, '/')[-1] AS series_id FROM scan WHERE kind = 'series'),
d AS (SELECT i.series_id, f.*, 'https://stats.example/graph/series.csv?id=' || i.series_id AS csv_url
      FROM ids i JOIN fields f ON f.url = 'https://stats.example/series/' || i.series_id),
ok AS (SELECT d.* FROM d JOIN st cs ON cs.url = d.csv_url AND cs.kind = 'csv' AND cs.ok
       JOIN payload pl ON pl.url = d.csv_url AND pl.ok
       WHERE {_FREQUENT})
SELECT series_id, title, frequency, units, seasonal_adjustment, last_updated,
       'Open Statistics Portal' AS source, data_source,
       COALESCE((SELECT list({{'date': date, 'value': value}} ORDER BY date) FROM obs
                 WHERE obs.url = ok.csv_url), []) AS data
FROM ok
"""

_RETRY_DECIDED = f"""
WITH {_scan(RETRY_RUN)},
el AS (SELECT series_id FROM update_log
       WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
         AND series_id IS NOT NULL AND series_id <> 'SYSTEM'
       GROUP BY series_id HAVING count_if(status = 'ERROR') > 0 AND count_if(action = 'RETRY') < 3),
x AS (SELECT el.series_id, COALESCE(ps.ok, false) AS page_ok,
             COALESCE(cs.ok, false) AND COALESCE(pl.ok, false) AS csv_ok, f.frequency, {_REASON},
             (SELECT count(*) FROM obs WHERE obs.url = 'https://stats.example/graph/series.csv?id='
                                                      || el.series_id) AS n
      FROM el
      LEFT JOIN st ps ON ps.url = 'https://stats.example/series/' || el.series_id AND ps.kind = 'series'
      LEFT JOIN st cs ON cs.url = 'https://stats.example/graph/series.csv?id=' || el.series_id
                     AND cs.kind = 'csv'
      LEFT JOIN payload pl ON pl.url = 'https://stats.example/graph/series.csv?id=' || el.series_id
      LEFT JOIN fields f ON f.url = 'https://stats.example/series/' || el.series_id),
y AS (SELECT *, CASE WHEN page_ok AND csv_ok AND {_FREQUENT} THEN 'success'
                     WHEN page_ok AND NOT csv_ok THEN 'no_data' ELSE 'error' END AS outcome FROM x)
"""

RETRY_RUN_SQL = f"""
{_RETRY_DECIDED}
SELECT series_id, outcome, CASE WHEN outcome = 'success' THEN CAST(n AS BIGINT) END AS points FROM y
"""

RUN_OUTCOME_COUNTS_SQL = f"""
SELECT 'refresh' AS run, CAST(count(*) AS BIGINT) AS total,
       CAST(COALESCE(count_if(outcome = 'updated'), 0) AS BIGINT) AS updated,
       CAST(COALESCE(count_if(outcome IN ('not_due', 'unchanged', 'filtered')), 0) AS BIGINT) AS skipped,
       CAST(COALESCE(count_if(outcome = 'failed'), 0) AS BIGINT) AS failed
FROM ({DAILY_REFRESH_SQL}) r
UNION ALL
SELECT 'retry', CAST(count(*) AS BIGINT), CAST(COALESCE(count_if(outcome = 'success'), 0) AS BIGINT),
       CAST(0 AS BIGINT), CAST(COALESCE(count_if(outcome IN ('no_data', 'error')), 0) AS BIGINT)
FROM ({RETRY_RUN_SQL}) t
"""

UPDATE_LOG_APPEND_SQL = f"""
{_DECIDED},
top AS (SELECT max(id) AS top FROM update_log)
SELECT CAST((SELECT top FROM top) + 1 + row_number() OVER (ORDER BY series_id) AS BIGINT) AS id,
       TIMESTAMP '2025-01-01 00:00:00' AS "timestamp", series_id, 'UPDATE' AS action,
       CASE WHEN outcome = 'updated' THEN 'SUCCESS' ELSE 'ERROR' END AS status,
       CASE WHEN outcome = 'updated' THEN 'Updated with ' || n || ' data points' ELSE reason END
         AS message
FROM y WHERE outcome IN ('updated', 'failed')
"""

RUN_LOG_APPEND_SQL = f"""
{_DECIDED}
SELECT CAST((SELECT max(id) FROM update_log) + 1 AS BIGINT) AS id,
       TIMESTAMP '2025-01-01 00:00:00' AS "timestamp", 'SYSTEM' AS series_id,
       'DAILY_UPDATE' AS action, 'SUCCESS' AS status,
       'Daily update finished: total=' || count(*) || ', updated=' || count_if(outcome = 'updated')
       || ', skipped=' || count_if(outcome IN ('not_due', 'unchanged', 'filtered'))
       || ', failed=' || count_if(outcome = 'failed') AS message
FROM y
"""

RETRY_LOG_APPEND_SQL = f"""
{_RETRY_DECIDED}
SELECT CAST((SELECT max(id) FROM update_log) + row_number() OVER (ORDER BY series_id) AS BIGINT) AS id,
       TIMESTAMP '2025-01-01 00:00:00' AS "timestamp", series_id, 'RETRY' AS action,
       CASE WHEN outcome = 'success' THEN 'SUCCESS' ELSE 'ERROR' END AS status,
       CASE WHEN outcome = 'success' THEN 'Retry succeeded with ' || n || ' data points'
            WHEN outcome = 'no_data' THEN 'Retry failed: no data returned'
            ELSE 'Retry failed: ' || reason END AS message
FROM y
"""
