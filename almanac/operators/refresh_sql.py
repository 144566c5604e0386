"""Reference SQL of the refresh selection and page-scan queries, for checking them on DuckDB.

The store clock is 2025-01-01 00:00:00, the refresh run 1735606800 and the
site https://stats.example; views are named after the tables.
"""

_FREQUENT = """COALESCE(lower(frequency) LIKE '%daily%' OR lower(frequency) LIKE '%weekly%'
  OR lower(frequency) LIKE '%biweekly%' OR lower(frequency) LIKE '%monthly%'
  OR lower(frequency) LIKE '%quarterly%', false)"""

_INTERVAL = """CAST(CASE WHEN lower(frequency) LIKE '%daily%' THEN 1
  WHEN lower(frequency) LIKE '%biweekly%' THEN 2 WHEN lower(frequency) LIKE '%weekly%' THEN 1
  WHEN lower(frequency) LIKE '%monthly%' THEN 2 WHEN lower(frequency) LIKE '%quarterly%' THEN 7
  ELSE 1 END AS INTEGER)"""

FREQUENCY_FILTER_SQL = f"""
SELECT series_id, frequency, {_FREQUENT} AS frequent FROM series_metadata
"""

REFRESH_CANDIDATES_SQL = f"""
SELECT series_id, frequency, last_checked FROM series_metadata WHERE {_FREQUENT}
"""

CHECK_INTERVAL_SQL = f"""
SELECT series_id, frequency, {_INTERVAL} AS interval_days FROM series_metadata
"""

_DUE = f"""
WITH ids AS (
  SELECT series_id FROM series_metadata WHERE {_FREQUENT}
  UNION
  SELECT series_id FROM catalog_snapshot WHERE series_id IS NOT NULL AND series_id <> ''
), m AS (SELECT series_id, last_checked, {_INTERVAL} AS interval_days FROM series_metadata)
SELECT i.series_id,
  CASE WHEN m.series_id IS NULL THEN 'new'
       WHEN m.last_checked IS NULL THEN 'unchecked'
       WHEN m.last_checked > TIMESTAMP '2025-01-01 00:00:00' - to_days(m.interval_days) THEN 'not_due'
       ELSE 'due' END AS label,
  m.interval_days
FROM ids i LEFT JOIN m ON i.series_id = m.series_id
"""

DUE_CHECK_SQL = _DUE

_PRIORITY = f"""
WITH c AS (
  SELECT series_id, last_checked,
    CAST(CASE WHEN lower(frequency) LIKE '%daily%' THEN 1
      WHEN lower(frequency) LIKE '%biweekly%' OR lower(frequency) LIKE '%weekly%' THEN 2
      WHEN lower(frequency) LIKE '%monthly%' THEN 3
      WHEN lower(frequency) LIKE '%quarterly%' THEN 4 END AS INTEGER) AS priority_class
  FROM series_metadata WHERE {_FREQUENT})
SELECT series_id, priority_class,
  CAST(row_number() OVER (PARTITION BY priority_class
                          ORDER BY last_checked ASC NULLS FIRST, series_id) AS BIGINT) AS rank_in_class,
  CAST(row_number() OVER (ORDER BY priority_class, last_checked ASC NULLS FIRST, series_id)
       AS BIGINT) AS rank
FROM c
"""

REFRESH_PRIORITY_SQL = _PRIORITY

REFRESH_LIMIT_SQL = f"""
SELECT series_id, rank FROM ({_PRIORITY}) p WHERE rank <= 100
"""

FETCH_MANIFEST_SQL = """
WITH ids AS (
  SELECT series_id FROM catalog_snapshot WHERE series_id IS NOT NULL AND series_id <> ''
  UNION SELECT series_id FROM series_metadata)
SELECT series_id, 'page' AS kind, 'https://stats.example/series/' || series_id AS url FROM ids
UNION ALL
SELECT series_id, 'csv', 'https://stats.example/graph/series.csv?id=' || series_id FROM ids
"""

REFRESH_FETCH_PLAN_SQL = f"""
SELECT series_id, label, 'https://stats.example/series/' || series_id AS page_url,
  CASE WHEN label IN ('new', 'unchecked')
       THEN 'https://stats.example/graph/series.csv?id=' || series_id END AS csv_url
FROM ({_DUE}) d WHERE label IN ('new', 'unchecked', 'due')
"""

LATEST_DATE_SQL = """
SELECT m.series_id, v.latest_date FROM series_metadata m
LEFT JOIN (SELECT series_id, max(date) AS latest_date FROM series_values GROUP BY series_id) v
  ON m.series_id = v.series_id
"""

LANDED_PAGE_SCAN_SQL = """
SELECT url, kind, fetch_id, fetched_at, body, fetch_error, attempts FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY url) AS BIGINT) AS attempts,
    row_number() OVER (PARTITION BY url ORDER BY (fetch_error IS NULL) DESC, fetched_at DESC,
                       fetch_id DESC) AS rn
  FROM landed_pages WHERE run_id = 1735606800) s
WHERE rn = 1
"""

BLOCKED_PAGE_FLAG_SQL = """
SELECT fetch_id, url,
  (contains(body, 'Access Denied') OR contains(body, 'You don''t have permission to access')) AS blocked
FROM landed_pages WHERE body IS NOT NULL
"""

TABLE_INIT_SQL = """
SELECT * FROM (VALUES
  ('series_metadata', 'series_id', 1, 'string'), ('series_metadata', 'title', 2, 'string'),
  ('series_metadata', 'frequency', 3, 'string'), ('series_metadata', 'units', 4, 'string'),
  ('series_metadata', 'seasonal_adjustment', 5, 'string'),
  ('series_metadata', 'last_updated', 6, 'string'),
  ('series_metadata', 'last_checked', 7, 'timestamp_ntz'), ('series_metadata', 'source', 8, 'string'),
  ('series_metadata', 'data_source', 9, 'string'), ('series_metadata', 'notes', 10, 'string'),
  ('series_values', 'series_id', 1, 'string'), ('series_values', 'date', 2, 'date'),
  ('series_values', 'value', 3, 'double'),
  ('update_log', 'id', 1, 'bigint'), ('update_log', 'timestamp', 2, 'timestamp_ntz'),
  ('update_log', 'series_id', 3, 'string'), ('update_log', 'action', 4, 'string'),
  ('update_log', 'status', 5, 'string'), ('update_log', 'message', 6, 'string'))
  AS t(table_name, column_name, position, data_type)
"""

SERIES_STALENESS_SQL = """
WITH m AS (SELECT series_id, frequency,
             CAST(CASE WHEN lower(frequency) LIKE '%daily%' THEN 1
                       WHEN lower(frequency) LIKE '%biweekly%' THEN 14
                       WHEN lower(frequency) LIKE '%weekly%' THEN 7
                       WHEN lower(frequency) LIKE '%monthly%' THEN 31
                       WHEN lower(frequency) LIKE '%quarterly%' THEN 92
                       WHEN lower(frequency) LIKE '%semiannual%' THEN 183
                       WHEN lower(frequency) LIKE '%annual%' THEN 366 END AS INTEGER) AS period_days
           FROM series_metadata),
v AS (SELECT series_id, max(date) AS latest_date FROM series_values GROUP BY series_id)
SELECT m.series_id, m.frequency, m.period_days, v.latest_date,
       CAST(DATE '2025-01-01' - v.latest_date AS INTEGER) AS lag_days,
       (v.latest_date IS NULL OR (m.period_days IS NOT NULL
                                  AND DATE '2025-01-01' - v.latest_date > m.period_days * 2)) AS stale
FROM m LEFT JOIN v ON m.series_id = v.series_id
"""
