"""Reference SQL of the category-page link queries, for checking them on DuckDB.

It restates the link rules with regular expressions instead of an element
table: comments, scripts and styles are removed, anchors are matched with
their inner markup, whose tags are stripped, entities decoded and white
space collapsed.  Site root https://stats.example.
"""

_CLEAN = r"""regexp_replace(regexp_replace(regexp_replace(body, '(?s)<!--.*?-->', '', 'g'),
  '(?s)<script.*?</script>', '', 'g'), '(?s)<style.*?</style>', '', 'g')"""

_ANCHOR = r"""'(?is)<a\s[^>]*href="([^"]*)"[^>]*>(.*?)</a>'"""


def _decode(x: str) -> str:
    return (f"replace(replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), "
            f"'&quot;', '\"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')")


def _text(x: str) -> str:
    inner = _decode(f"regexp_replace({x}, '<[^>]*>', '', 'g')")
    return f"trim(regexp_replace({inner}, '\\s+', ' ', 'g'))"


_RESOLVE = r"""CASE WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.\-]*:') THEN href
  WHEN starts_with(href, '//') THEN 'https:' || href
  WHEN starts_with(href, '/') THEN 'https://stats.example' || href
  ELSE 'https://stats.example/' || href END"""

_ANCHORS = f"""
c AS (SELECT fetch_id, run_id, url AS page_url, {_CLEAN} AS b
      FROM landed_pages WHERE kind = 'category' AND body IS NOT NULL AND fetch_error IS NULL),
a AS (SELECT fetch_id, run_id, page_url, regexp_extract_all(b, {_ANCHOR}, 1) AS hrefs,
             regexp_extract_all(b, {_ANCHOR}, 2) AS inners FROM c),
e AS (SELECT fetch_id, run_id, page_url, i, {_decode('hrefs[i]')} AS href, inners[i] AS inner_html
      FROM (SELECT *, unnest(generate_series(1, len(hrefs))) AS i FROM a) q),
r AS (SELECT *, {_RESOLVE} AS link, {_text('inner_html')} AS name FROM e)
"""

_SERIES = f"""
WITH {_ANCHORS}
SELECT run_id, fetch_id,
       CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY i) AS INTEGER) AS pos,
       string_split(link, '/')[-1] AS series_id, name, link AS url, page_url AS source_category
FROM r WHERE contains(href, '/series/')
"""

SERIES_LINK_EXTRACT_SQL = f"""
SELECT fetch_id, pos, series_id, name, url, source_category FROM ({_SERIES}) s
"""

BATCH_UNION_SQL = f"""
SELECT run_id, fetch_id, pos, series_id, name, url, source_category FROM ({_SERIES}) s
WHERE run_id IN (SELECT run_id FROM fetch_runs WHERE kind = 'crawl')
"""

CATEGORY_LINK_EXTRACT_SQL = f"""
WITH {_ANCHORS}
SELECT fetch_id, CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY i) AS INTEGER) AS pos,
       string_split(link, '/')[-1] AS id, name, link AS url
FROM r WHERE contains(href, '/categories/') AND rtrim(link, '/') <> 'https://stats.example/categories'
  AND link <> page_url
"""

NEXT_PAGE_EXTRACT_SQL = f"""
WITH c AS (SELECT fetch_id, url AS page_url, {_CLEAN} AS b
           FROM landed_pages WHERE kind = 'category' AND body IS NOT NULL AND fetch_error IS NULL),
u AS (SELECT fetch_id, page_url,
             unnest(regexp_extract_all(b, '(?s)<ul\\s[^>]*class="[^"]*\\bpagination\\b[^"]*"[^>]*>(.*?)</ul>', 1))
               AS block FROM c),
a AS (SELECT fetch_id, page_url, generate_subscripts(hrefs, 1) AS i, hrefs, inners FROM (
        SELECT fetch_id, page_url, regexp_extract_all(block, {_ANCHOR}, 1) AS hrefs,
               regexp_extract_all(block, {_ANCHOR}, 2) AS inners FROM u) q),
e AS (SELECT fetch_id, page_url, i, {_decode('hrefs[i]')} AS href, inners[i] AS inner_html FROM a),
r AS (SELECT *, {_RESOLVE} AS link, {_text('inner_html')} AS name FROM e),
n AS (SELECT fetch_id, arg_min(link, i) AS next_url FROM r
      WHERE name = 'Next' AND link <> page_url GROUP BY fetch_id)
SELECT c.fetch_id, c.page_url AS url, n.next_url FROM c LEFT JOIN n ON c.fetch_id = n.fetch_id
"""

_SERIES_PAGES = f"""
c AS (SELECT fetch_id, url, {_CLEAN} AS b
      FROM landed_pages WHERE kind = 'series' AND body IS NOT NULL AND fetch_error IS NULL)
"""

_TITLE = ("""'(?is)<h1(\\s[^>]*)?>.*?</h1>|<(div|span|p|h2)\\s[^>]*class="([^"]*\\s)?series-title"""
          """(\\s[^"]*)?"[^>]*>.*?</(div|span|p|h2)>'""")

TITLE_EXTRACT_SQL = f"""
WITH {_SERIES_PAGES}
SELECT fetch_id,
       COALESCE({_text("regexp_extract(b, " + _TITLE + ", 0)")}, '') AS title
FROM c
"""

_PAIR = ("""'(?s)<span class="series-meta-label"[^>]*>(.*?)</span>\\s*"""
         """<span class="series-meta-value"[^>]*>(.*?)</span>'""")

_PAIRS = f"""
p AS (SELECT fetch_id, url, regexp_extract_all(b, {_PAIR}, 1) AS labels,
             regexp_extract_all(b, {_PAIR}, 2) AS vals, b FROM c),
q AS (SELECT fetch_id, i, lower({_text('labels[i]')}) AS label, {_text('vals[i]')} AS value
      FROM (SELECT *, unnest(generate_series(1, len(labels))) AS i FROM p) s),
k AS (SELECT *, CASE WHEN contains(label, 'frequency') THEN 'frequency'
                     WHEN contains(label, 'units') THEN 'units'
                     WHEN contains(label, 'adjustment') THEN 'seasonal_adjustment'
                     WHEN contains(label, 'last updated') THEN 'last_updated'
                     WHEN contains(label, 'source') THEN 'data_source' END AS col FROM q)
"""

META_LABEL_PIVOT_SQL = f"""
WITH {_SERIES_PAGES}, {_PAIRS}
SELECT c.fetch_id,
  (SELECT arg_max(value, i) FROM k WHERE k.fetch_id = c.fetch_id AND col = 'frequency') AS frequency,
  (SELECT arg_max(value, i) FROM k WHERE k.fetch_id = c.fetch_id AND col = 'units') AS units,
  (SELECT arg_max(value, i) FROM k WHERE k.fetch_id = c.fetch_id AND col = 'seasonal_adjustment')
    AS seasonal_adjustment,
  (SELECT arg_max(value, i) FROM k WHERE k.fetch_id = c.fetch_id AND col = 'last_updated')
    AS last_updated,
  (SELECT arg_max(value, i) FROM k WHERE k.fetch_id = c.fetch_id AND col = 'data_source')
    AS data_source
FROM c
"""

WEB_STAMP_EXTRACT_SQL = f"""
WITH {_SERIES_PAGES}, {_PAIRS},
item AS (SELECT fetch_id,
           {_text("regexp_extract(b, '(?s)<div class=\"series-meta-item\"[^>]*>(.*?)</div>', 1)")} AS t
         FROM c)
SELECT c.fetch_id, c.url,
  COALESCE((SELECT arg_min(value, i) FROM k WHERE k.fetch_id = c.fetch_id
            AND contains(label, 'last updated')),
           (SELECT trim(substr(t, strpos(t, 'Last Updated:') + 13)) FROM item
            WHERE item.fetch_id = c.fetch_id AND contains(t, 'Last Updated:'))) AS web_stamp
FROM c
"""

_CRAWL_RUN = 1734660000

FRONTIER_ANTI_JOIN_SQL = f"""
WITH scan AS (SELECT url, kind, body, fetch_error FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY (fetch_error IS NULL) DESC, fetched_at DESC,
                               fetch_id DESC) AS rn
  FROM landed_pages WHERE run_id = {_CRAWL_RUN}) s WHERE rn = 1 AND kind = 'category'),
done AS (SELECT url FROM scan WHERE body IS NOT NULL AND fetch_error IS NULL
         AND NOT contains(body, 'Access Denied')
         AND NOT contains(body, 'You don''t have permission to access')),
c AS (SELECT s.url AS page_url, {_CLEAN} AS b FROM scan s JOIN done USING (url)),
a AS (SELECT page_url, regexp_extract_all(b, {_ANCHOR}, 1) AS hrefs,
             regexp_extract_all(b, {_ANCHOR}, 2) AS inners FROM c),
e AS (SELECT page_url, i, {_decode('hrefs[i]')} AS href, inners[i] AS inner_html
      FROM (SELECT *, unnest(generate_series(1, len(hrefs))) AS i FROM a) q),
r AS (SELECT *, {_RESOLVE} AS link FROM e),
u AS (SELECT page_url,
             unnest(regexp_extract_all(b, '(?s)<ul\\s[^>]*class="[^"]*\\bpagination\\b[^"]*"[^>]*>(.*?)</ul>', 1))
               AS block FROM c),
pa AS (SELECT page_url, generate_subscripts(hrefs, 1) AS i, hrefs, inners FROM (
        SELECT page_url, regexp_extract_all(block, {_ANCHOR}, 1) AS hrefs,
               regexp_extract_all(block, {_ANCHOR}, 2) AS inners FROM u) q),
pe AS (SELECT page_url, i, {_decode('hrefs[i]')} AS href, inners[i] AS inner_html FROM pa),
pr AS (SELECT *, {_RESOLVE} AS link, {_text('inner_html')} AS name FROM pe),
nxt AS (SELECT page_url, arg_min(link, i) AS link FROM pr
        WHERE name = 'Next' AND link <> page_url GROUP BY page_url),
targets AS (SELECT link FROM r WHERE contains(href, '/categories/')
              AND rtrim(link, '/') <> 'https://stats.example/categories' AND link <> page_url
            UNION SELECT link FROM nxt)
SELECT DISTINCT link AS url FROM targets WHERE link NOT IN (SELECT url FROM done)
"""
