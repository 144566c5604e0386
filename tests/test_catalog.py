import os
from collections import deque

import pytest
from pyspark.sql import functions as F

from almanac.functions.dom import parse_page
from almanac.operators import catalog as C
from almanac.plans import catalog_jobs
from almanac.sources.landed import landed_page_scan
from tests.helpers import BASE, catalog, pages

ROOT = BASE + "/categories"


def _cat_page(links, series=(), nxt=None):
    a = "".join(f'<a href="{h}">{h}</a>' for h in links)
    s = "".join(f'<li><a href="/series/{sid}">{sid} name</a></li>' for sid in series)
    p = f'<ul class="pagination"><li><a href="{nxt}">Next</a></li></ul>' if nxt else ""
    return f"<html><body>{a}<ul>{s}</ul>{p}</body></html>"


def _graph(spark):
    rows = [
        (1, ROOT, "category", _cat_page(["/categories/1", "/categories/2"], ["S1"]), None),
        (2, ROOT + "/1", "category",
         _cat_page(["/categories/1", "/categories/2", "/categories/3"], ["S2", "S1"],
                   nxt="/categories/1?p=2"), None),
        (3, ROOT + "/2", "category", _cat_page(["/categories/1", "/categories/4"], ["S3"]), None),
        (4, ROOT + "/3", "category", "<h1>Access Denied</h1>", None),
        (5, ROOT + "/1?p=2", "category", _cat_page(["/categories/5"], ["S4", "S2"]), None),
        (6, ROOT + "/4", "category", None, "timeout"),
        (7, ROOT + "/9", "category", _cat_page([], ["S9"]), None),
    ]
    return C.CrawlGraph(landed_page_scan(pages(spark, rows)), BASE)


def test_walk_is_fifo_and_ends_on_cycles(spark):
    graph = _graph(spark)
    walk = {r.url: (r.depth, r.visit_rank, r.processed)
            for r in C.category_reachability(graph, ROOT).collect()}
    assert walk == {
        ROOT: (0, 1, True),
        ROOT + "/1": (1, 2, True),
        ROOT + "/2": (1, 3, True),
        ROOT + "/1?p=2": (2, 4, True),
        ROOT + "/3": (2, 5, False),
        ROOT + "/4": (2, 6, False),
        ROOT + "/5": (3, 7, False),
    }
    cat = {r.series_id: (r.crawl_rank, r.source_category)
           for r in C.catalog_from_walk(graph, C.category_reachability(graph, ROOT)).collect()}
    assert cat == {"S1": (1, ROOT), "S2": (2, ROOT + "/1"), "S3": (3, ROOT + "/2"),
                   "S4": (4, ROOT + "/1?p=2")}
    frontier = {r.url for r in C.frontier_anti_join(graph).collect()}
    assert frontier == {ROOT + "/3", ROOT + "/4", ROOT + "/5"}


def _brute_force_walk(scanned_rows):
    """Plain first-in first-out crawl over parsed pages, for comparison."""
    pages_by_url = {}
    for r in scanned_rows:
        ok = r.body is not None and r.fetch_error is None and "Access Denied" not in r.body \
            and "You don't have permission to access" not in r.body
        pages_by_url[r.url] = (ok, r.body)

    def resolve(h):
        return h if h.startswith("http") else BASE + h

    queue, visited, first_pop, series = deque([ROOT]), set(), [], []
    while queue:
        url = queue.popleft()
        if url not in first_pop:
            first_pop.append(url)
        if url in visited:
            continue
        ok, body = pages_by_url.get(url, (False, None))
        if not ok:
            continue
        visited.add(url)
        text, els = parse_page(body)
        anchors = [e for e in els if e.tag == "a" and e.href]
        lists = [e for e in els if e.tag == "ul" and "pagination" in e.classes]
        series += [resolve(e.href).rsplit("/", 1)[1] for e in anchors if "/series/" in e.href]
        nxt = [resolve(e.href) for e in anchors if text[e.start - 1:e.start - 1 + e.length] == "Next"
               and any(u.pos < e.pos <= u.last for u in lists) and resolve(e.href) != url]
        cats = [resolve(e.href) for e in anchors if "/categories/" in e.href
                and resolve(e.href) not in (ROOT, url)]
        for link in nxt[:1] + cats:
            if link not in visited:
                queue.append(link)
    seen, catalog_order = set(), []
    for s in series:
        if s and s not in seen:
            seen.add(s)
            catalog_order.append(s)
    return first_pop, catalog_order


def test_walk_matches_brute_force_on_landed_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    graph = catalog_jobs.crawl_graph(spark, folder)
    walk = C.category_reachability(graph, ROOT)
    got_order = [r.url for r in walk.orderBy("visit_rank").collect()]
    run_id = (spark.read.parquet(f"{folder}/fetch_runs.parquet").filter(F.col("kind") == "crawl")
              .agg(F.max_by("run_id", "started_at")).first()[0])
    scanned = landed_page_scan(spark.read.parquet(f"{folder}/landed_pages.parquet"), run_id).collect()
    order, cat = _brute_force_walk(scanned)
    assert got_order == order
    got_cat = [r.series_id for r in C.catalog_from_walk(graph, walk).orderBy("crawl_rank").collect()]
    assert got_cat == cat


def test_dedup_keeps_first_sighting(spark):
    df = catalog(spark, [(1, "A", "n1", "u/A", "c1"), (2, "A", "n2", "u/A", "c2"),
                         (3, "B", "n3", "u/B", "c1"), (4, "B", "n4", "u/B2", "c1"),
                         (5, "", "n5", "u/", "c1"), (6, None, "n6", "u/x", "c1")])
    got = {r.series_id: (r.line_no, r.name) for r in C.catalog_dedup(df).collect()}
    assert got == {"A": (1, "n1"), "B": (3, "n3")}


def test_slice(spark):
    df = catalog(spark, [(i * 3, f"S{i}", "n", "u", "c") for i in range(1, 11)])
    assert [r.series_id for r in C.catalog_slice(df, 8, 5).orderBy("line_no").collect()] == ["S9", "S10"]
    assert C.catalog_slice(df, 8, 0).count() == 2
    assert C.catalog_slice(df, 0, 0).count() == 10
    assert C.catalog_slice(df, -1, 3).count() == 3


def test_id_column_resolution(spark):
    base = catalog(spark, [(1, "A", "n", "u", "c"), (2, "", "n", "u", "c"), (3, None, "n", "u", "c")])
    assert C.id_column_resolve(base).count() == 1
    renamed = base.select("line_no", F.col("name").alias("Valid"), F.col("series_id").alias("code_id"))
    out = C.id_column_resolve(renamed)
    assert "series_id" in out.columns and "code_id" in out.columns
    assert out.count() == 3
    with pytest.raises(ValueError):
        C.id_column_resolve(base.select("line_no", "name"))
