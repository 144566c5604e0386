"""Reference SQL of the catalog file queries, for checking them on DuckDB."""

_DEDUP = """
WITH r AS (SELECT * FROM catalog_snapshot WHERE series_id IS NOT NULL AND series_id <> ''),
u AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY url ORDER BY line_no) = 1)
SELECT line_no, series_id, name, url, source_category FROM u
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY line_no) = 1
"""

CATALOG_DEDUP_SQL = _DEDUP

CATALOG_SLICE_SQL = """
SELECT line_no, series_id, name, url, source_category FROM catalog_snapshot
ORDER BY line_no LIMIT 25 OFFSET 10
"""

ID_COLUMN_RESOLVE_SQL = """
SELECT line_no, series_id, name, url, source_category FROM catalog_snapshot
WHERE series_id IS NOT NULL AND series_id <> ''
"""

CATALOG_CSV_SCAN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS row_no,
  NULLIF(series_id, '') AS series_id, NULLIF(name, '') AS name, NULLIF(url, '') AS url,
  NULLIF(source_category, '') AS source_category
FROM catalog_snapshot
"""

CATALOG_CSV_SINK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS row_no,
  NULLIF(series_id, '') AS series_id, NULLIF(name, '') AS name, NULLIF(url, '') AS url,
  NULLIF(source_category, '') AS source_category
FROM ({_DEDUP}) d
"""
