"""Catalog and harvest jobs over a folder of tables: each takes (spark, tables_dir).

The crawl uses the latest crawl run's landed category pages; the harvest
uses the latest landed page of each catalog series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import catalog as C
from almanac.operators import coverage
from almanac.operators import harvest as H
from almanac.operators import pages as P
from almanac.plans.settings import RunSettings, latest_run, runs_of_kind
from almanac.sources import csv_io
from almanac.sources.landed import landed_page_scan
from almanac.sources.tables import read_table
from almanac.sources.workspace import new_folder

SETTINGS = RunSettings()

# Visited pages between two progress snapshots of a crawl.
PROGRESS_EVERY = 10


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _pages(spark, tables_dir):
    return _t(spark, tables_dir, "landed_pages")


# -- catalog file ----------------------------------------------------------------

def catalog_dedup(spark, tables_dir):
    """First sighting of each series in catalog file order."""
    return C.catalog_dedup(_t(spark, tables_dir, "catalog_snapshot"))


def catalog_slice(spark, tables_dir, skip: int = 10, limit: int = 25):
    """Catalog lines after the first ``skip``, at most ``limit`` of them."""
    return C.catalog_slice(_t(spark, tables_dir, "catalog_snapshot"), skip, limit)


def id_column_resolve(spark, tables_dir):
    """The catalog with its id column resolved and id-less rows dropped."""
    return C.id_column_resolve(_t(spark, tables_dir, "catalog_snapshot")).select(
        "line_no", "series_id", "name", "url", "source_category")


def catalog_csv_sink(spark, tables_dir, out_dir: str | None = None):
    """The deduplicated catalog written as a CSV snapshot in a new folder, read back."""
    out = out_dir or new_folder(spark, "catalog_snapshot")
    return csv_io.catalog_csv_sink(C.catalog_dedup(_t(spark, tables_dir, "catalog_snapshot")), out)


# -- category pages --------------------------------------------------------------

def series_link_extract(spark, tables_dir):
    """Series anchors of every usable landed category page."""
    return P.series_link_extract(_pages(spark, tables_dir), SETTINGS.site.base)


def category_link_extract(spark, tables_dir):
    """Subcategory anchors of every usable landed category page."""
    return P.category_link_extract(_pages(spark, tables_dir), SETTINGS.site.base)


def next_page_extract(spark, tables_dir):
    """Pagination link of every usable landed category page."""
    return P.next_page_extract(_pages(spark, tables_dir), SETTINGS.site.base)


def batch_union(spark, tables_dir):
    """Series links of every crawl run's category pages, duplicates kept, with the run id."""
    pages = _pages(spark, tables_dir)
    parts = []
    for run_id in runs_of_kind(spark, tables_dir, "crawl"):
        run_pages = pages.filter(F.col("run_id") == run_id)
        links = P.series_link_extract(run_pages, SETTINGS.site.base)
        parts.append(links.select(F.lit(run_id).cast("bigint").alias("run_id"), "*"))
    return C.batch_union(parts)


def crawl_graph(spark, tables_dir) -> C.CrawlGraph:
    run_id = latest_run(spark, tables_dir, "crawl")
    return C.CrawlGraph(landed_page_scan(_pages(spark, tables_dir), run_id), SETTINGS.site.base)


def frontier_anti_join(spark, tables_dir):
    """Linked category URLs the latest crawl run has not processed."""
    return C.frontier_anti_join(crawl_graph(spark, tables_dir))


def category_reachability(spark, tables_dir):
    """Breadth-first walk of the latest crawl run from the root."""
    return C.category_reachability(crawl_graph(spark, tables_dir), SETTINGS.site.root)


def crawl_progress(spark, tables_dir):
    """Counts of the latest crawl: pages done and pending, links, distinct series."""
    graph = crawl_graph(spark, tables_dir)
    walk = C.category_reachability(graph, SETTINGS.site.root)
    return C.crawl_progress(graph, walk, C.catalog_from_walk(graph, walk))


def catalog_build(spark, tables_dir, out_dir: str | None = None):
    """Crawl the latest crawl run into a catalog; write snapshot, frontier, progress and counts."""
    graph = crawl_graph(spark, tables_dir)
    walk = C.category_reachability(graph, SETTINGS.site.root)
    catalog = C.catalog_from_walk(graph, walk).checkpoint(eager=True)
    out = out_dir or new_folder(spark, "catalog_build")
    csv_io.write_single_csv(catalog.withColumnRenamed("crawl_rank", "line_no"),
                            csv_io.CATALOG_CSV_COLUMNS, ["line_no"], f"{out}/catalog")
    C.frontier_anti_join(graph).write.mode("errorifexists").parquet(f"{out}/frontier")
    (C.progress_snapshots(graph, walk, catalog, PROGRESS_EVERY).repartition("visited_pages")
     .write.mode("errorifexists").partitionBy("visited_pages").parquet(f"{out}/progress"))
    C.crawl_progress(graph, walk, catalog).write.mode("errorifexists").parquet(f"{out}/counts")
    return catalog


def catalog_changes(spark, tables_dir):
    """The saved catalog against the latest crawl: series added, listed, removed or unseen."""
    graph = crawl_graph(spark, tables_dir)
    walk = C.category_reachability(graph, SETTINGS.site.root)
    return C.catalog_changes(_t(spark, tables_dir, "catalog_snapshot"), C.catalog_from_walk(graph, walk),
                             C.fully_read(graph, walk))


def catalog_coverage(spark, tables_dir):
    """Listed, stored and unread per category of the latest crawl, with everything below it."""
    graph = crawl_graph(spark, tables_dir)
    walk = C.category_reachability(graph, SETTINGS.site.root)
    return coverage.catalog_coverage(graph, walk, _t(spark, tables_dir, "series_metadata"), _t(spark, tables_dir, "series_values"))


# -- harvest ---------------------------------------------------------------------

def _catalog_ids(spark, tables_dir, skip: int = 0, limit: int = 0) -> DataFrame:
    sliced = C.catalog_slice(_t(spark, tables_dir, "catalog_snapshot"), skip, limit)
    return C.id_column_resolve(sliced).select("series_id").distinct()


def _harvest(spark, tables_dir, ids: DataFrame, only_frequent: bool = False) -> DataFrame:
    return H.metadata_harvest(ids, _pages(spark, tables_dir), SETTINGS.site.series_page_fmt,
                              SETTINGS.publisher, only_frequent)


def metadata_harvest(spark, tables_dir, only_frequent: bool = False, out_dir: str | None = None):
    """Metadata rows of every catalog series; written as the metadata CSV, defaults quarantined."""
    rows = _harvest(spark, tables_dir, _catalog_ids(spark, tables_dir), only_frequent)
    rows = rows.checkpoint(eager=True)
    out = out_dir or new_folder(spark, "metadata_harvest")
    csv_io.metadata_csv_sink(rows, f"{out}/metadata")
    wanted = rows.filter(F.col("frequency_origin") == "default").select(
        F.format_string(SETTINGS.site.series_page_fmt, F.col("series_id")).alias("url"))
    pages = _pages(spark, tables_dir).join(wanted, "url", "left_semi")
    H.unparsed_page_quarantine(pages).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return rows.select(*H.HARVEST_COLUMNS)


def metadata_csv_sink(spark, tables_dir, out_dir: str | None = None):
    """Harvested metadata written as the eight-column CSV and read back."""
    rows = _harvest(spark, tables_dir, _catalog_ids(spark, tables_dir)).checkpoint(eager=True)
    return csv_io.metadata_csv_sink(rows, out_dir or new_folder(spark, "metadata_csv"))


def per_series_csv_sink(spark, tables_dir, ids: list[str] | None = None, out_dir: str | None = None):
    """One metadata CSV per requested series (default: every catalog id), read back."""
    if ids is None:
        wanted = _catalog_ids(spark, tables_dir)
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "series_id string")
    rows = _harvest(spark, tables_dir, wanted)
    return csv_io.per_series_csv_sink(rows, out_dir or new_folder(spark, "per_series_csv"))


def first_catalog_id(spark, tables_dir) -> str:
    """The non-empty catalog id with the smallest line number."""
    row = (_t(spark, tables_dir, "catalog_snapshot")
           .filter(F.col("series_id").isNotNull() & (F.col("series_id") != ""))
           .agg(F.min_by("series_id", "line_no").alias("id")).first())
    if row is None or row["id"] is None:
        raise ValueError("the catalog has no series id")
    return row["id"]


def single_series_harvest(spark, tables_dir, series_id: str | None = None,
                          out_dir: str | None = None):
    """One series' metadata row, kept and written only if its frequency is refreshed."""
    sid = series_id if series_id is not None else first_catalog_id(spark, tables_dir)
    ids = spark.createDataFrame([(sid,)], "series_id string")
    rows = _harvest(spark, tables_dir, ids, only_frequent=True).checkpoint(eager=True)
    if not rows.isEmpty():
        out = out_dir or new_folder(spark, "single_series")
        csv_io.per_series_csv_sink(rows, out)
    return rows.select(*H.HARVEST_COLUMNS)


def unparsed_page_quarantine(spark, tables_dir, out_dir: str | None = None):
    """Series pages whose frequency fell back to the default, written as a table."""
    rows = H.unparsed_page_quarantine(_pages(spark, tables_dir))
    out = out_dir or new_folder(spark, "quarantine")
    rows.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
