"""Harvest and crawl jobs over a small folder of tables."""

import os

import pytest

from almanac.plans import catalog_jobs as J
from almanac.plans import refresh_jobs as RJ
from almanac.sources.tables import FETCH_RUNS_SCHEMA
from tests.helpers import (BASE, CSV_FMT, PAGE_FMT, T0, catalog, csv_body, log, metadata, pages, series_page_div,
                           series_page_spans, values)

ROOT = BASE + "/categories"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A crawl, a refresh and a retry over pages made up for the tests."""
    root = ('<a href="/series/FULL">Full</a><a href="/series/FULL">Again</a><a href="/series/BARE">Bare</a>'
            '<a href="/categories/1">One</a><a href="/categories/2">Two</a>')
    rows = [(1, 1, ROOT, "category", root, None), (2, 1, ROOT + "/1", "category", '<a href="/series/FULL">Full</a>', None),
            (3, 1, ROOT + "/2", "category", None, "timeout"),
            (4, 2, PAGE_FMT % "FULL", "series", series_page_div("Full &amp; good", "Daily", "Percent", "Dec 1", "Bureau"), None),
            (5, 2, PAGE_FMT % "BARE", "series", "<h1>Bare</h1>", None), (6, 2, PAGE_FMT % "YEAR", "series", series_page_div("y", "Annual"), None),
            (7, 3, PAGE_FMT % "BACK", "series", series_page_spans("back", [("Frequency:", "Daily")]), None),
            (8, 3, CSV_FMT % "BACK", "csv", csv_body("BACK", ["2024-01-01,1", "2024-01-02,NA"]), None)]
    landed = [(i, run, url, kind, 1, T0, body, error) for i, run, url, kind, body, error in rows]
    out = str(tmp_path_factory.mktemp("tables"))
    tables = {"landed_pages": pages(spark, landed), "fetch_runs": spark.createDataFrame(
                  [(1, "crawl", T0, T0, None), (2, "refresh", T0, T0, None), (3, "retry", T0, T0, None)], FETCH_RUNS_SCHEMA),
              "catalog_snapshot": catalog(spark, [(i, s, "n", "u", "c") for i, s in enumerate(["YEAR", "FULL", "BARE", "LOST", "", "FULL"])]),
              "series_metadata": metadata(spark, []), "series_values": values(spark, []),
              "update_log": log(spark, [(5, T0, "BACK", "UPDATE", "ERROR", "made up"), (6, T0, "NONE", "UPDATE", "ERROR", "made up")])}
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}.parquet")
    return out


def test_harvest_gives_a_row_per_catalog_series(spark, folder, tmp_path):
    rows = {r.series_id: r for r in J.metadata_harvest(spark, folder, out_dir=f"{tmp_path}/out").collect()}
    full = rows["FULL"]
    assert (full.title, full.frequency, full.units, full.last_updated, full.data_source) == ("Full & good", "Daily", "Percent", "Dec 1", "Bureau")
    assert (rows["LOST"].title, rows["LOST"].frequency, rows["LOST"].frequency_origin) == ("", "Monthly", "default")
    assert set(rows) == {"YEAR", "FULL", "BARE", "LOST"}
    assert [r.fetch_id for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == [5]
    assert [r.fetch_id for r in J.unparsed_page_quarantine(spark, folder).collect()] == [5]


def test_one_file_per_series(spark, folder, tmp_path):
    rows = J.per_series_csv_sink(spark, folder, ["FULL", "LOST"], f"{tmp_path}/out").collect()
    assert sorted((r.file_id, r.series_id, r.title) for r in rows) == [("FULL", "FULL", "Full & good"), ("LOST", "LOST", None)]
    assert {name for name in os.listdir(f"{tmp_path}/out") if "=" in name} == {"file_id=FULL", "file_id=LOST"}


def test_a_single_series_is_kept_only_if_frequent(spark, folder, tmp_path):
    assert J.single_series_harvest(spark, folder, out_dir=f"{tmp_path}/year").collect() == []
    assert not os.path.exists(f"{tmp_path}/year")
    assert [r.title for r in J.single_series_harvest(spark, folder, "FULL", f"{tmp_path}/full").collect()] == ["Full & good"]


def test_progress_of_a_crawl(spark, folder):
    row = J.crawl_progress(spark, folder).first()
    assert (row.pages_done, row.pages_pending, row.series_links, row.series_distinct, row.subcategory_links) == (2, 1, 4, 2, 2)


def test_a_retry_stores_what_it_recovers(spark, folder):
    store = RJ.open_store(spark, folder)
    assert sorted(map(tuple, RJ.retry_run(spark, folder, store=store).collect())) == [("BACK", "success", 2), ("NONE", "error", None)]
    assert store.values().count() == 2 and [r.series_id for r in store.metadata().collect()] == ["BACK"]
    assert sorted((r.id, r.series_id, r.action, r.status) for r in store.log().where("id > 6").collect()) == [
        (7, "BACK", "RETRY", "SUCCESS"), (8, "NONE", "RETRY", "ERROR"), (9, "BACK", "UPDATE", "SUCCESS")]
