import datetime as dt

import pytest
from pyspark.sql import functions as F
from almanac.plans import monitor_jobs as MJ
from almanac.plans import refresh_jobs as RJ
from almanac.sources.tables import FETCH_RUNS_SCHEMA, read_table
from tests.helpers import CSV_FMT, PAGE_FMT, catalog, csv_body, log, metadata, pages, series_page_spans, values

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def _tables(store):
    failed = "message NOT LIKE 'Daily update failed%'"
    return [sorted(map(tuple, df.collect()), key=repr) for df in (store.values(), store.metadata(), store.log().where(failed))]


def test_a_refresh_writes_only_what_it_changes(spark, small_dir):
    store = RJ.open_store(spark, small_dir)
    before = store.values().collect()
    files = store.committed(RJ.run_refresh(spark, small_dir, store)).files
    written = {(r.series_id, r.date): r.value for r in store.read("series_values", files["series_values"]).collect()}
    stored = {(r.series_id, r.date): r.value for r in before}
    assert written and all(key not in stored or stored[key] != value for key, value in written.items())
    old_ids = {r.id for r in read_table(spark, small_dir, "update_log").select("id").collect()}
    assert not old_ids & {r.id for r in store.read("update_log", files["update_log"]).collect()}
    checked = store.read("series_metadata", files["series_metadata"]).select("last_checked").distinct().collect()
    assert [r[0] for r in checked] == [dt.datetime(2025, 1, 1)]


def test_a_failed_run_logs_one_error_row(spark, small_dir, monkeypatch):
    store = RJ.open_store(spark, small_dir)
    before = store.log().count()

    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(RJ, "refresh_result", broken)
    with pytest.raises(RuntimeError):
        RJ.run_refresh(spark, small_dir, store)
    row = store.log().orderBy(F.desc("id")).first()
    assert (row.series_id, row.action, row.status) == ("SYSTEM", "DAILY_UPDATE", "ERROR")
    assert row.message == "Daily update failed: made-up failure for the test"
    assert store.log().count() == before + 1


def _history_tables(spark, folder):
    """Two refreshes a day apart with a retry between them, and a stopped run, over pages made up for the test."""
    day = [dt.datetime(2024, 12, 1 + i, 1) for i in range(4)]

    def series(n, run, sid, stamp, lines, error=None):
        page = series_page_spans(sid, [("Frequency:", "Daily"), ("Last Updated:", stamp)])
        at = day[0] + dt.timedelta(minutes=n)
        return [(n, run, PAGE_FMT % sid, "series", 1, at, page, None),
                (n + 1, run, CSV_FMT % sid, "csv", 1, at, None if error else csv_body(sid, lines), error)]

    landed = [*series(1, 10, "A", "s1", ["2024-01-01,1"]), *series(3, 10, "B", "s1", [], "HTTP 503"),
              *series(5, 20, "B", "s1", ["2024-01-01,5", "2024-01-02,NA"]),
              *series(7, 25, "A", "s9", ["2024-01-01,99"]),
              *series(9, 30, "A", "s1", ["2024-01-01,7"]), *series(11, 30, "B", "s2", ["2024-01-01,6"])]
    runs = [(10, "refresh", day[0], day[0], None), (20, "retry", day[0] + dt.timedelta(hours=5), day[1], None),
            (25, "refresh", day[2], None, "stopped"), (30, "refresh", day[3], day[3], None), (5, "crawl", day[0], day[0], None)]
    tables = {"landed_pages": pages(spark, landed), "fetch_runs": spark.createDataFrame(runs, FETCH_RUNS_SCHEMA),
              "catalog_snapshot": catalog(spark, [(1, "A", "a", "u", "c"), (2, "B", "b", "u", "c")])}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def test_missing_tables_and_columns_show_in_audit_and_report(spark, small_dir, tmp_path):
    for name in ("series_metadata", "update_log"):
        df = read_table(spark, small_dir, name)
        (df.drop("units") if name == "series_metadata" else df).write.parquet(f"{tmp_path}/{name}.parquet")
    audit = {r.table_name: r for r in MJ.table_integrity_audit(spark, str(tmp_path)).collect()}
    assert not audit["series_values"].present and not audit["series_metadata"].tables_ok
    assert MJ.table_counts(spark, str(tmp_path)).first().values_rows == 0
    report = MJ.daily_report(spark, str(tmp_path)).where("label = 'tables_ok'").collect()
    assert [r.value for r in report] == [0.0]
    store = RJ.open_store(spark, str(tmp_path))
    rows = store.log().count()
    store.init_tables()
    assert store.log().count() == rows > 0 and store.values().isEmpty()
