import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from almanac.plans import refresh_jobs, stream_jobs
from almanac.plans.settings import latest_run
from almanac.sources.tables import FETCH_RUNS_SCHEMA, read_table
from almanac.sources.workspace import new_folder
from almanac.streaming import alerts
from almanac.streaming.refresh import run_stream_refresh
from tests.helpers import CSV_FMT, PAGE_FMT, T0, catalog, csv_body, log, metadata, pages, series_page_spans, values


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_refresh_equals_batch_refresh_across_batches_and_replays(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    run_id = latest_run(spark, folder, "refresh")
    landed = read_table(spark, folder, "landed_pages").filter(F.col("run_id") == run_id)
    feed = new_folder(spark, "test_feed")
    # Three files in landing order; the series page and CSV of a series may fall apart.
    bounds = landed.approxQuantile("fetch_id", [0.33, 0.66], 0.0)
    cuts = [(None, bounds[0]), (bounds[0], bounds[1]), (bounds[1], None)]
    for i, (lo, hi) in enumerate(cuts):
        part = landed
        if lo is not None:
            part = part.filter(F.col("fetch_id") > lo)
        if hi is not None:
            part = part.filter(F.col("fetch_id") <= hi)
        part.coalesce(1).write.mode("append").parquet(feed)
    work = new_folder(spark, "test_stream_refresh")
    outcomes, store = run_stream_refresh(spark, folder, feed, work, run_id, file_glob="*.parquet")
    outcomes = _sorted(outcomes)

    batch_store = refresh_jobs.open_store(spark, folder)
    assert outcomes == _sorted(refresh_jobs.daily_refresh(spark, folder, store=batch_store))
    assert _sorted(store.values()) == _sorted(batch_store.values())
    assert _sorted(store.metadata()) == _sorted(batch_store.metadata())
    assert _sorted(store.log()) == _sorted(batch_store.log())

    # A restart from the checkpoint with nothing new changes nothing.
    again, store2 = run_stream_refresh(spark, folder, feed, work, run_id, file_glob="*.parquet")
    assert _sorted(again) == outcomes
    assert _sorted(store2.log()) == _sorted(batch_store.log())


def test_a_later_failing_attempt_takes_back_the_values_of_an_earlier_batch(spark, tmp_path):
    page = (1, 1, PAGE_FMT % "NEW", "series", 1, T0, series_page_spans("n", [("Frequency:", "Daily")]), None)
    good = (2, 1, CSV_FMT % "NEW", "csv", 1, T0, csv_body("NEW", ["2024-01-01,1"]), None)
    bad = (3, 1, CSV_FMT % "NEW", "csv", 2, T0 + dt.timedelta(hours=1), "observation_date,NEW", None)
    tables = {"landed_pages": pages(spark, [page, good, bad]), "series_values": values(spark, []), "update_log": log(spark, []),
              "series_metadata": metadata(spark, []), "catalog_snapshot": catalog(spark, [(1, "NEW", "n", None, None)]),
              "fetch_runs": spark.createDataFrame([(1, "refresh", T0, T0, None)], FETCH_RUNS_SCHEMA)}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    feed, work = new_folder(spark, "test_feed"), new_folder(spark, "test_stream_refresh")
    pages(spark, [page, good]).coalesce(1).write.mode("append").parquet(feed)
    _, store = run_stream_refresh(spark, str(tmp_path), feed, work, 1, file_glob="*.parquet")
    assert store.values().count() == 1

    pages(spark, [bad]).coalesce(1).write.mode("append").parquet(feed)
    outcomes, store = run_stream_refresh(spark, str(tmp_path), feed, work, 1, file_glob="*.parquet")
    batch_store = refresh_jobs.open_store(spark, str(tmp_path))
    refreshed = refresh_jobs.daily_refresh(spark, str(tmp_path), store=batch_store)
    assert _sorted(outcomes) == _sorted(refreshed) == [("NEW", "failed", None)]
    assert store.values().isEmpty() and batch_store.values().isEmpty()
    assert _sorted(store.metadata()) == _sorted(batch_store.metadata())
    assert _sorted(store.log()) == _sorted(batch_store.log())


def test_stream_alert_windows_match_brute_force(spark):
    base = dt.datetime(2024, 12, 30, 0, 0)
    rows = []
    for i in range(40):
        ts = base + dt.timedelta(minutes=37 * i)
        rows.append((i, ts, f"S{i % 3}", "UPDATE", "ERROR" if i % 4 else "SUCCESS", "made-up"))
    rows.append((99, base + dt.timedelta(minutes=5), None, "UPDATE", "ERROR", "late row"))
    feed = new_folder(spark, "test_alert_feed")
    df = log(spark, rows)
    df.filter("id < 20").coalesce(1).write.mode("append").parquet(feed)
    df.filter("id >= 20").coalesce(1).write.mode("append").parquet(feed)
    got = alerts.stream_error_alert(spark, feed, new_folder(spark, "test_alert"), threshold=10,
                                    file_glob="*.parquet")
    got = {r.window_start: (r.errors, r.total) for r in got.collect()}
    want = {}
    for h in range(-24, 60):
        start = base + dt.timedelta(hours=h)
        inside = [r for r in rows if start <= r[1] < start + dt.timedelta(hours=24)]
        errors = sum(1 for r in inside if r[4] == "ERROR")
        if inside and errors >= 10:
            want[start] = (errors, len(inside))
    assert got == want


def test_stream_alert_reads_a_table_of_one_file_or_many_or_none(spark, tmp_path):
    base = dt.datetime(2024, 12, 30, 0, 30)
    rows = [(i, base + dt.timedelta(hours=i), "A", "UPDATE", "ERROR", "made-up") for i in range(6)]
    log(spark, rows).repartition(3).write.parquet(f"{tmp_path}/many/update_log.parquet")
    log(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/part")
    os.makedirs(f"{tmp_path}/one")
    shutil.copy(next((tmp_path / "part").glob("*.parquet")), f"{tmp_path}/one/update_log.parquet")
    log(spark, []).write.parquet(f"{tmp_path}/none/update_log.parquet")
    want = {dt.datetime(2024, 12, 29, 6) + dt.timedelta(hours=h): 6 for h in range(19)}
    for name, expected in (("many", want), ("one", want), ("none", {})):
        got = stream_jobs.stream_error_alert(spark, f"{tmp_path}/{name}", threshold=6).collect()
        assert {r.window_start: r.errors for r in got} == expected, name


def test_stream_refresh_reads_a_table_of_many_files(spark, small_dir, tmp_path):
    for name in ("catalog_snapshot", "fetch_runs", "landed_pages", "series_metadata", "series_values", "update_log"):
        read_table(spark, small_dir, name).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    want = _sorted(refresh_jobs.daily_refresh(spark, small_dir))
    assert any(r[1] == "updated" for r in want)
    assert _sorted(stream_jobs.stream_refresh(spark, str(tmp_path))) == want
