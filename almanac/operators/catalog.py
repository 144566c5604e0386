"""The series catalog: crawl the category graph, deduplicate, slice.

The crawl is a breadth-first walk over an edge table built once from the
run's landed category pages.  Each level is one frontier-to-edge join, an
anti-join against every URL queued so far and a distributed ranking; the
lineage is cut at every level with a reliable checkpoint, so a long walk
neither grows its plan nor recomputes earlier levels after a lost executor.

First-in first-out order is reproduced exactly: a URL is first popped in
the order it was first queued, and it was first queued by the page with
the smallest visit rank that links to it, at that page's link position
(the "Next" link before the category links).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.ordering import global_rank
from almanac.functions.rows import single_row
from almanac.operators.pages import (category_link_extract, is_blocked, next_page_extract, parsed_categories,
                                     series_link_extract, usable)
from almanac.sources.workspace import new_folder


def _non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def catalog_dedup(catalog: DataFrame) -> DataFrame:
    """First sighting per URL, then per series id, in file order (line_no)."""
    cols = ["line_no", "series_id", "name", "url", "source_category"]
    rows = catalog.filter(_non_empty(F.col("series_id")))
    first = F.min_by(F.struct(*cols), F.col("line_no"))
    by_url = rows.groupBy("url").agg(first.alias("r")).select("r.*")
    return by_url.groupBy("series_id").agg(first.alias("r")).select(*[f"r.{c}" for c in cols])


def catalog_slice(catalog: DataFrame, skip: int = 10, limit: int = 25,
                  order: str = "line_no") -> DataFrame:
    """Skip the first ``skip`` lines, then take ``limit``; 0 or less disables either step."""
    if (not skip or skip <= 0) and (not limit or limit <= 0):
        return catalog
    ranked = global_rank(catalog, [F.col(order).asc()], "_slice_pos")
    lo = max(int(skip or 0), 0)
    cond = F.col("_slice_pos") > lo
    if limit and limit > 0:
        cond = cond & (F.col("_slice_pos") <= lo + int(limit))
    return ranked.filter(cond).drop("_slice_pos")


def resolve_id_column(columns: list[str]) -> str:
    """Name of the series id column of a foreign catalog file.

    ``series_id`` when present, else the first column whose lower-cased
    name contains 'id'; fails when there is none.
    """
    if "series_id" in columns:
        return "series_id"
    for c in columns:
        if "id" in c.lower():
            return c
    raise ValueError(f"no series id column among {columns}")


def id_column_resolve(catalog: DataFrame) -> DataFrame:
    """Rename the id column to ``series_id`` and drop rows without an id."""
    col = resolve_id_column(catalog.columns)
    if col != "series_id":
        catalog = catalog.withColumnRenamed(col, "series_id")
    return catalog.filter(_non_empty(F.col("series_id")))


def batch_union(parts: list[DataFrame]) -> DataFrame:
    """Concatenate per-page or per-batch results, keeping duplicates."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Crawl


class CrawlGraph:
    """Edges of one run's category pages, built once from a single parse of their bodies.

    ``pages``: url, usable (loaded and not blocked).
    ``edges``: src, link_pos, dst; the Next link has position 0 and the
    category links 1, 2, ... in document order.
    ``series``: src, pos, series_id, name, url, the page's series anchors.
    """

    def __init__(self, scanned: DataFrame, base: str):
        cats = scanned.filter(F.col("kind") == "category")
        self.pages = cats.select(
            "url", (F.col("body").isNotNull() & F.col("fetch_error").isNull()
                    & ~F.coalesce(is_blocked(F.col("body")), F.lit(False))).alias("usable"))
        good = usable(cats, "category").filter(~is_blocked(F.col("body")))
        good = good.select("fetch_id", "url", "body", "kind", "fetch_error")
        parsed = parsed_categories(good).checkpoint(eager=True)
        urls = good.select("fetch_id", F.col("url").alias("src"))
        nxt = (next_page_extract(good, base, parsed).filter(F.col("next_url").isNotNull())
               .select("fetch_id", F.lit(0).alias("link_pos"), F.col("next_url").alias("dst")))
        subs = category_link_extract(good, base, parsed).select(
            "fetch_id", F.col("pos").alias("link_pos"), F.col("url").alias("dst"))
        self.edges = (nxt.unionByName(subs).join(urls, "fetch_id")
                      .select("src", "link_pos", "dst").checkpoint(eager=True))
        self.series = (series_link_extract(good, base, parsed).join(urls, "fetch_id")
                       .select("src", "pos", "series_id", "name", "url")
                       .checkpoint(eager=True))
        self.subcategory_links = category_link_extract(good, base, parsed).join(urls, "fetch_id")


def category_reachability(graph: CrawlGraph, start: str) -> DataFrame:
    """Breadth-first walk from ``start``: url, depth, visit_rank, processed.

    One row per distinct URL ever queued.  A URL whose page is missing,
    failed or blocked is popped but neither processed nor expanded.  Every
    level is written once, beside those before it; the walk ends with the
    first level that finds no new URL.
    """
    spark = graph.edges.sparkSession
    folder = new_folder(spark, "crawl_walk")

    def written(rows: DataFrame, depth: int) -> DataFrame:
        rows.write.parquet(f"{folder}/level-{depth}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/level-{depth}")

    level = (spark.range(1).select(F.lit(start).alias("url"), F.lit(0).alias("depth"),
                                   F.lit(1).cast("bigint").alias("visit_rank")))
    level = level.join(graph.pages, "url", "left").withColumn(
        "processed", F.coalesce(F.col("usable"), F.lit(False))).drop("usable")
    level = seen = written(level, 0)
    queued = 1
    depth = 0
    while True:
        parents = level.filter(F.col("processed")).select(F.col("url").alias("src"),
                                                          F.col("visit_rank").alias("parent_rank"))
        links = parents.join(graph.edges, "src").select("dst", "parent_rank", "link_pos")
        new = links.join(seen.select(F.col("url").alias("dst")), "dst", "left_anti")
        first = (new.groupBy("dst")
                 .agg(F.min(F.struct("parent_rank", "link_pos")).alias("k"))
                 .select(F.col("dst").alias("url"), F.col("k.parent_rank").alias("parent_rank"),
                         F.col("k.link_pos").alias("link_pos")))
        ranked = global_rank(first, [F.col("parent_rank").asc(), F.col("link_pos").asc()], "_r")
        level = written(ranked.join(graph.pages, "url", "left")
               .select("url", F.lit(depth + 1).alias("depth"),
                       (F.col("_r") + F.lit(queued)).cast("bigint").alias("visit_rank"),
                       F.coalesce(F.col("usable"), F.lit(False)).alias("processed")), depth + 1)
        added = level.count()
        if added == 0:
            break
        depth += 1
        queued += added
        seen = spark.read.schema(level.schema).parquet(f"{folder}/*")
    return seen.select("url", F.col("depth").cast("int").alias("depth"), "visit_rank", "processed")


def catalog_from_walk(graph: CrawlGraph, walk: DataFrame) -> DataFrame:
    """First sighting of every non-empty series id in crawl order, with ``crawl_rank``."""
    visited = walk.filter(F.col("processed")).select(F.col("url").alias("src"), "visit_rank")
    sightings = (graph.series.join(visited, "src")
                 .filter(_non_empty(F.col("series_id"))))
    first = (sightings.groupBy("series_id")
             .agg(F.min_by(F.struct("name", "url", "src"), F.struct("visit_rank", "pos")).alias("r"),
                  F.min(F.struct("visit_rank", "pos")).alias("k"))
             .select("series_id", "r.name", "r.url", F.col("r.src").alias("source_category"),
                     F.col("k.visit_rank").alias("_vr"), F.col("k.pos").alias("_pos")))
    ranked = global_rank(first, [F.col("_vr").asc(), F.col("_pos").asc()], "crawl_rank")
    return ranked.select("series_id", "name", "url", "source_category", "crawl_rank")


def frontier_anti_join(graph: CrawlGraph) -> DataFrame:
    """Linked category URLs whose page in the run is not usable: still to fetch."""
    done = graph.pages.filter(F.col("usable")).select(F.col("url").alias("dst"))
    return (graph.edges.select("dst").distinct().join(done, "dst", "left_anti")
            .select(F.col("dst").alias("url")))


def crawl_progress(graph: CrawlGraph, walk: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pages done and pending, series links found, distinct series and subcategory links."""
    processed = walk.filter(F.col("processed")).select(F.col("url").alias("src"))
    done = processed.agg(F.count(F.lit(1)).cast("bigint").alias("pages_done"))
    pending = frontier_anti_join(graph).agg(F.count(F.lit(1)).cast("bigint").alias("pages_pending"))
    links = graph.series.join(processed, "src").agg(
        F.count(F.lit(1)).cast("bigint").alias("series_links"))
    distinct = catalog.agg(F.count(F.lit(1)).cast("bigint").alias("series_distinct"))
    subs = graph.subcategory_links.join(processed, "src").agg(
        F.count(F.lit(1)).cast("bigint").alias("subcategory_links"))
    return single_row([done, pending, links, distinct, subs])


def progress_snapshots(graph: CrawlGraph, walk: DataFrame, catalog: DataFrame,
                       every: int = 10) -> DataFrame:
    """Incremental progress snapshots, one per ``every`` visited pages.

    Each catalog row is tagged ``visited_pages``: the first multiple of
    ``every`` at or after the number of pages visited when it was first
    seen.  The snapshot after N pages is every row tagged N or less, so the
    snapshots are written once each instead of rewriting the catalog.
    """
    visited = walk.filter(F.col("processed")).select(F.col("url").alias("source_category"),
                                                     "visit_rank")
    ordered = global_rank(visited, [F.col("visit_rank").asc()], "page_no")
    tag = (F.ceil(F.col("page_no") / F.lit(every)) * F.lit(every)).cast("bigint")
    return (catalog.join(ordered.select("source_category", "page_no"), "source_category")
            .withColumn("visited_pages", tag).drop("page_no"))


def fully_read(graph: CrawlGraph, walk: DataFrame) -> DataFrame:
    """Whether the crawl read a page and every further page that ``Next`` links lead to: url, read.

    Each round joins a page's stretch of the chain with the stretch that
    follows it, so stretches double and a chain of n pages takes log2(n)
    rounds.  A circle of links has no end; it is read once stretches exceed
    the number of pages.
    """
    nexts = graph.edges.filter(F.col("link_pos") == 0).select(F.col("src").alias("url"), F.col("dst").alias("further"))
    stretches = (walk.select("url", F.col("processed").alias("read")).join(nexts, "url", "left")
                 .checkpoint(eager=True))
    length, pages = 1, stretches.count()
    while length <= pages and not stretches.filter(F.col("read") & F.col("further").isNotNull()).isEmpty():
        following = stretches.select(F.col("url").alias("further"), F.col("read").alias("_read"), F.col("further").alias("_further"))
        read = F.col("read") & (F.col("further").isNull() | F.coalesce("_read", F.lit(False)))
        stretches = (stretches.join(following, "further", "left")
                     .select("url", read.alias("read"), F.when(read, F.col("_further")).alias("further"))
                     .checkpoint(eager=True))
        length *= 2
    return stretches.select("url", "read")


def catalog_changes(saved: DataFrame, crawled: DataFrame, pages_read: DataFrame) -> DataFrame:
    """Each series of the saved or the crawled catalog as added, listed, removed or unseen.

    A saved series that the crawl lacks is ``removed`` only if every category
    it was saved under was fully read; otherwise the crawl cannot tell.  Name,
    url and source_category are the crawl's where it has the series.
    """
    columns = ["name", "url", "source_category"]
    under = (saved.filter(_non_empty(F.col("series_id"))).select("series_id", "source_category").distinct()
             .join(pages_read.withColumnRenamed("url", "source_category"), "source_category", "left")
             .groupBy("series_id").agg(F.min(F.coalesce("read", F.lit(False))).alias("read")))
    old = (catalog_dedup(saved).join(under, "series_id")
           .select("series_id", "read", F.struct(*columns).alias("old")))
    new = crawled.select("series_id", F.struct(*columns).alias("new"))
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNotNull(), "listed")
              .when(F.col("read"), "removed").otherwise("unseen"))
    row = F.coalesce("new", "old")
    return (old.join(new, "series_id", "full")
            .select("series_id", status.alias("status"), *[row[c].alias(c) for c in columns]))
