"""Reference SQL of the observation queries, for checking them on DuckDB.

The refresh run is 1735606800.  The CTEs restate the payload rules: unwrap
HTML, decode five entities before stripping tags, split lines, skip the
header, read date and value by position.
"""

_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

_UNWRAP = r"""
CASE WHEN contains(body, '<html') THEN
  CASE WHEN contains(body, '<pre') THEN
    CASE WHEN regexp_matches(body, '(?s)<pre[^>]*>(.*?)</pre>')
         THEN regexp_extract(body, '(?s)<pre[^>]*>(.*?)</pre>', 1) ELSE body END
  ELSE
    CASE WHEN regexp_matches(body, '(?s)<body[^>]*>(.*?)</body>')
         THEN regexp_extract(body, '(?s)<body[^>]*>(.*?)</body>', 1) ELSE body END
  END
ELSE body END
"""

_DECODE = (r"regexp_replace(regexp_replace(replace(replace(replace(replace(replace(({u}), "
           r"'&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '&quot;', '\"'), '&apos;', ''''), "
           r"'<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')")

_PAYLOAD = _DECODE.replace('\\"', '"').format(u=_UNWRAP)

PAYLOAD_UNWRAP_SQL = f"""
SELECT fetch_id, {_PAYLOAD} AS payload
FROM landed_pages WHERE kind = 'csv' AND body IS NOT NULL AND fetch_error IS NULL
"""

_MISSING = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
            "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _lines(source: str, prefix: str = "") -> str:
    """CTEs over ``source`` (fetch_id, url, body): ``{prefix}k`` holds each payload's
    lines and ``ok`` flag, ``{prefix}l`` the data lines (fetch_id, url, line_no,
    date_text, value_text) and ``{prefix}v`` the typed lines with ``kept``."""
    n = {x: prefix + x for x in "pshklcv"}
    return rf"""
{n['p']} AS (SELECT fetch_id, url, {_PAYLOAD} AS payload FROM {source}),
{n['s']} AS (SELECT fetch_id, url,
        list_filter(string_split_regex(regexp_replace(payload, '^\x{{FEFF}}', ''), '\r?\n'),
                    lambda x: NOT regexp_matches(x, '^\s*$')) AS all_lines FROM {n['p']}),
{n['h']} AS (SELECT fetch_id, url, all_lines[2:] AS lines,
        len(string_split(all_lines[1], ',')) AS hdr FROM {n['s']}),
{n['k']} AS (SELECT fetch_id, url, lines, err IS NULL AS ok, err FROM (
        SELECT *, CASE WHEN len(lines) = 0 THEN 'no observations in payload'
                       WHEN hdr <= 1 THEN 'payload has a single column'
                       WHEN COALESCE(list_max(list_transform(lines, lambda x: len(string_split(x, ',')))),
                                     0) > hdr THEN 'payload line has more fields than its header'
                  END AS err FROM {n['h']}) e),
{n['l']} AS (SELECT fetch_id, url, CAST(i AS INTEGER) AS line_no,
        {_STRIP.format(x="string_split(lines[i], ',')[1]")} AS date_text,
        CASE WHEN len(string_split(lines[i], ',')) >= 2
             THEN {_STRIP.format(x="string_split(lines[i], ',')[2]")} END AS value_text
      FROM (SELECT *, unnest(generate_series(1, len(lines))) AS i FROM {n['k']} WHERE ok) q),
{n['c']} AS (SELECT *,
        CASE WHEN regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
             THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date,
        (value_text IS NULL OR value_text IN ({_MISSING})) AS missing,
        COALESCE(regexp_matches(value_text, {_NUMBER}), false) AS number
      FROM {n['l']}),
{n['v']} AS (SELECT *, CASE WHEN NOT missing AND number THEN TRY_CAST(value_text AS DOUBLE) END AS value,
        (missing OR number) AS kept FROM {n['c']})
"""


_ALL_CSV = ("(SELECT fetch_id, url, body FROM landed_pages WHERE kind = 'csv' "
            "AND body IS NOT NULL AND fetch_error IS NULL)")

OBSERVATION_CSV_PARSE_SQL = f"""
WITH {_lines(_ALL_CSV)}
SELECT fetch_id, line_no, date_text, value_text FROM l
"""

OBSERVATION_VALUE_COERCE_SQL = f"""
WITH {_lines(_ALL_CSV)}
SELECT fetch_id, line_no, date, value FROM v WHERE kept
"""

_RUN_CSV = """(SELECT fetch_id, url, body FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY (fetch_error IS NULL) DESC, fetched_at DESC,
                               fetch_id DESC) AS rn
  FROM landed_pages WHERE run_id = 1735606800) s
WHERE rn = 1 AND kind = 'csv' AND body IS NOT NULL AND fetch_error IS NULL
  AND NOT contains(body, 'Access Denied')
  AND NOT contains(body, 'You don''t have permission to access'))"""

_EXTRACT = f"""
WITH {_lines(_RUN_CSV)},
o AS (SELECT regexp_extract(url, '[?&]id=([^&#]*)', 1) AS series_id, date, value,
        row_number() OVER (PARTITION BY regexp_extract(url, '[?&]id=([^&#]*)', 1), date
                           ORDER BY fetch_id DESC, line_no DESC) AS rn
      FROM v WHERE kept AND date IS NOT NULL)
SELECT series_id, date, value FROM o WHERE rn = 1
"""

OBSERVATION_EXTRACT_SQL = _EXTRACT

OBSERVATION_REJECTS_SQL = f"""
WITH {_lines(_RUN_CSV)}
SELECT fetch_id, regexp_extract(url, '[?&]id=([^&#]*)', 1) AS series_id, line_no, date_text,
       value_text, CASE WHEN date IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM v WHERE date IS NULL OR NOT kept
UNION ALL
SELECT fetch_id, regexp_extract(url, '[?&]id=([^&#]*)', 1), CAST(0 AS INTEGER), NULL, NULL,
       'failed_payload'
FROM k WHERE NOT ok
"""

OBSERVATION_DELTA_SQL = f"""
WITH incoming AS ({_EXTRACT}),
stored AS (SELECT DISTINCT series_id, date, value FROM series_values)
SELECT i.series_id, i.date, i.value, s.value AS old_value,
       CASE WHEN s.series_id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM incoming i LEFT JOIN stored s ON i.series_id = s.series_id AND i.date = s.date
WHERE s.series_id IS NULL OR i.value IS DISTINCT FROM s.value
"""

VALUES_UPSERT_SQL = f"""
WITH incoming AS ({_EXTRACT}),
stored AS (SELECT DISTINCT series_id, date, value FROM series_values)
SELECT series_id, date, value FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.series_id = s.series_id AND i.date = s.date)
UNION ALL
SELECT series_id, date, value FROM incoming
"""

_EACH_RUN_CSV = """(SELECT fetch_id, url, body FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY (fetch_error IS NULL) DESC, fetched_at DESC,
                               fetch_id DESC) AS rn
  FROM landed_pages) s
WHERE rn = 1 AND kind = 'csv' AND body IS NOT NULL AND fetch_error IS NULL
  AND NOT contains(body, 'Access Denied')
  AND NOT contains(body, 'You don''t have permission to access'))"""

OBSERVATION_REVISIONS_SQL = f"""
WITH {_lines(_EACH_RUN_CSV)},
o AS (SELECT p.run_id, regexp_extract(v.url, '[?&]id=([^&#]*)', 1) AS series_id, v.date, v.value,
             v.fetch_id, v.line_no
      FROM v JOIN landed_pages p ON p.fetch_id = v.fetch_id WHERE v.kept AND v.date IS NOT NULL),
r AS (SELECT series_id, date, run_id, CASE WHEN NOT isnan(value) THEN value END AS value FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, series_id, date
                                     ORDER BY fetch_id DESC, line_no DESC) AS rn FROM o) q WHERE rn = 1
      UNION ALL
      SELECT DISTINCT series_id, date, CAST(NULL AS BIGINT), CASE WHEN NOT isnan(value) THEN value END
      FROM series_values),
n AS (SELECT *, row_number() OVER w AS k, lag(value) OVER w AS old FROM r
      WINDOW w AS (PARTITION BY series_id, date ORDER BY run_id NULLS FIRST)),
m AS (SELECT * FROM n WHERE k = 1 OR value IS DISTINCT FROM old)
SELECT series_id, date, CAST(row_number() OVER (PARTITION BY series_id, date ORDER BY k) AS INTEGER) AS version,
       value, run_id, k = max(k) OVER (PARTITION BY series_id, date) AS latest
FROM m
"""
