"""Refresh, retry and extraction jobs over a folder of tables: each takes (spark, tables_dir).

Jobs that change the store take one, or else open a new one under the session's
shared checkpoint folder.  It reads the folder's tables in place and writes
only what the run changes, so the given folder is only ever read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.timeutil import TimeLike, ts_lit
from almanac.operators import ingest as I
from almanac.operators import monitor as M
from almanac.operators import observations as O
from almanac.operators import refresh as R
from almanac.operators import series_pages as S
from almanac.operators import upsert as U
from almanac.operators.pages import blocked_page_flag as _blocked_page_flag
from almanac.plans.settings import STORE_CLOCK, RunSettings, latest_run
from almanac.sources.landed import landed_page_scan as _landed_page_scan
from almanac.sources.store import Store
from almanac.sources.tables import read_table
from almanac.sources.workspace import new_folder

SETTINGS = RunSettings()


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _scan(spark: SparkSession, tables_dir: str, kind: str = "refresh", run_id: int | None = None) -> DataFrame:
    run_id = run_id if run_id is not None else latest_run(spark, tables_dir, kind)
    return _landed_page_scan(_t(spark, tables_dir, "landed_pages"), run_id)


# -- pages -------------------------------------------------------------------

def landed_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One body per URL of the latest refresh run."""
    return _scan(spark, tables_dir, "refresh")


def blocked_page_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-denied flag of every landed body."""
    return _blocked_page_flag(_t(spark, tables_dir, "landed_pages"))


def title_extract(spark, tables_dir):
    """Title of every landed series page."""
    return S.title_extract(_t(spark, tables_dir, "landed_pages"))


def frequency_extract(spark, tables_dir):
    """Frequency of every landed series page, with the rule that gave it."""
    return S.frequency_extract(_t(spark, tables_dir, "landed_pages"))


def units_extract(spark, tables_dir):
    """Units of every landed series page."""
    return S.units_extract(_t(spark, tables_dir, "landed_pages"))


def seasonal_adjustment_extract(spark, tables_dir):
    """Seasonal adjustment class of every landed series page."""
    return S.seasonal_adjustment_extract(_t(spark, tables_dir, "landed_pages"))


def last_updated_extract(spark, tables_dir):
    """Publisher stamp text of every landed series page."""
    return S.last_updated_extract(_t(spark, tables_dir, "landed_pages"))


def data_source_extract(spark, tables_dir):
    """Data source named on every landed series page."""
    return S.data_source_extract(_t(spark, tables_dir, "landed_pages"))


def meta_label_pivot(spark, tables_dir):
    """Label/value spans of every landed series page as columns."""
    return S.meta_label_pivot(_t(spark, tables_dir, "landed_pages"))


def web_stamp_extract(spark, tables_dir):
    """Last-updated stamp shown on every landed series page."""
    return S.web_stamp_extract(_t(spark, tables_dir, "landed_pages"))


def record_defaults(spark, tables_dir):
    """Metadata rows the latest refresh run would store."""
    return S.record_defaults(_scan(spark, tables_dir), SETTINGS.as_of, SETTINGS.publisher)


# -- observations ----------------------------------------------------------------

def payload_unwrap(spark, tables_dir):
    """Every landed CSV body as plain CSV text."""
    return O.payload_unwrap(_t(spark, tables_dir, "landed_pages"))


def observation_csv_parse(spark, tables_dir):
    """Dated lines of every landed CSV payload."""
    return O.observation_csv_parse(_t(spark, tables_dir, "landed_pages"))


def observation_value_coerce(spark, tables_dir):
    """Typed observations of every landed CSV payload."""
    return O.observation_value_coerce(_t(spark, tables_dir, "landed_pages"))


def observation_extract(spark, tables_dir):
    """The latest refresh run's observations, one per series and date."""
    return O.observation_extract(_scan(spark, tables_dir))


def observation_rejects(spark, tables_dir, out_dir: str | None = None):
    """Dropped lines and failed payloads of the latest refresh run, written as a side table."""
    rejects = O.observation_rejects(_scan(spark, tables_dir))
    out = out_dir or new_folder(spark, "observation_rejects")
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def observation_delta(spark, tables_dir):
    """The latest refresh run's new or changed observations against the store."""
    return O.observation_delta(O.observation_extract(_scan(spark, tables_dir)),
                               _t(spark, tables_dir, "series_values"))


def observation_revisions(spark, tables_dir):
    """Every published version of each observation: the stored value, then what each run's downloads showed."""
    return O.observation_revisions(_t(spark, tables_dir, "series_values"), _t(spark, tables_dir, "landed_pages"))


# -- refresh selection -----------------------------------------------------------

def frequency_filter(spark, tables_dir):
    """Whether each stored series is refreshed daily (quarterly or more frequent)."""
    return R.frequency_filter(_t(spark, tables_dir, "series_metadata"))


def refresh_candidates(spark, tables_dir, min_days: int | None = None, literal: bool = False):
    """Stored series whose frequency qualifies for refresh."""
    return R.refresh_candidates(_t(spark, tables_dir, "series_metadata"), SETTINGS.as_of,
                                min_days, literal)


def check_interval(spark, tables_dir):
    """Days between checks for each stored series."""
    return R.check_interval(_t(spark, tables_dir, "series_metadata"))


def due_check(spark, tables_dir):
    """Candidates and catalog ids labelled new, unchecked, not_due or due."""
    meta = _t(spark, tables_dir, "series_metadata")
    ids = R.considered_ids(meta, _t(spark, tables_dir, "catalog_snapshot"))
    return R.due_check(ids, meta, SETTINGS.as_of)


def refresh_priority(spark, tables_dir):
    """Candidates ranked by frequency class, oldest check first."""
    return R.refresh_priority(_t(spark, tables_dir, "series_metadata"))


def refresh_limit(spark, tables_dir, n: int = 100):
    """The first n candidates in priority order."""
    return R.refresh_limit(_t(spark, tables_dir, "series_metadata"), n)


def fetch_manifest(spark, tables_dir):
    """Page and CSV URLs of every known series."""
    site = SETTINGS.site
    return R.fetch_manifest(_t(spark, tables_dir, "catalog_snapshot"),
                            _t(spark, tables_dir, "series_metadata"),
                            site.series_page_fmt, site.series_csv_fmt)


def refresh_fetch_plan(spark, tables_dir, limit: int = 0, out_dir: str | None = None):
    """Pages and CSVs today's refresh needs, written as the fetcher's hand-off table."""
    site = SETTINGS.site
    plan = R.refresh_fetch_plan(_t(spark, tables_dir, "series_metadata"),
                                _t(spark, tables_dir, "catalog_snapshot"), SETTINGS.as_of,
                                site.series_page_fmt, site.series_csv_fmt, limit)
    out = out_dir or new_folder(spark, "refresh_fetch_plan")
    plan.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def latest_date(spark, tables_dir):
    """Latest stored observation date per stored series."""
    return R.latest_date(_t(spark, tables_dir, "series_metadata"),
                         _t(spark, tables_dir, "series_values"))


# -- runs ------------------------------------------------------------------------

def _labelled(spark, tables_dir, metadata: DataFrame, as_of: TimeLike = STORE_CLOCK, limit: int = 0) -> DataFrame:
    """The ids a refresh considers, labelled new, unchecked, not_due or due."""
    ids = R.considered_ids(metadata, _t(spark, tables_dir, "catalog_snapshot"), limit)
    return R.due_check(ids, metadata, as_of)


def change_detect(spark, tables_dir):
    """Update decision of every series the latest refresh run checks."""
    meta = _t(spark, tables_dir, "series_metadata")
    return I.change_detect(_labelled(spark, tables_dir, meta), meta, I.RunPages.parse(_scan(spark, tables_dir)),
                           SETTINGS.site.series_page_fmt)


def series_assemble(spark, tables_dir):
    """Nested documents of the series whose pages the latest refresh run landed."""
    scanned = _scan(spark, tables_dir)
    ids = (scanned.filter(F.col("kind") == "series")
           .select(I.page_series_id(F.col("url")).alias("series_id")))
    site = SETTINGS.site
    return I.series_assemble(ids, I.RunPages.parse(scanned), site.series_page_fmt,
                             site.series_csv_fmt, SETTINGS.publisher)


def refresh_result(spark, tables_dir, metadata: DataFrame | None = None, limit: int = 0, run_id: int | None = None,
                   as_of: TimeLike = STORE_CLOCK, pages: I.RunPages | None = None) -> I.RunResult:
    """What a refresh run (default: the latest) decides and stores, given the stored metadata."""
    meta = metadata if metadata is not None else _t(spark, tables_dir, "series_metadata")
    site = SETTINGS.site
    pages = pages or I.RunPages.parse(_scan(spark, tables_dir, "refresh", run_id))
    return I.refresh_run(_labelled(spark, tables_dir, meta, as_of, limit), meta, pages, as_of,
                         site.series_page_fmt, site.series_csv_fmt, SETTINGS.publisher)


def retry_result(spark, tables_dir, log: DataFrame | None = None, days: int = 1,
                 max_retries: int = M.DEFAULT_MAX_RETRIES, run_id: int | None = None,
                 as_of: TimeLike = STORE_CLOCK, pages: I.RunPages | None = None) -> I.RunResult:
    """What a retry run (default: the latest) decides and stores, given the log.

    Series that failed in the last ``days`` are retried if they were retried
    fewer than ``max_retries`` times.
    """
    log = log if log is not None else _t(spark, tables_dir, "update_log")
    eligible = M.retry_eligible(log, as_of, days, max_retries).select("series_id")
    site = SETTINGS.site
    pages = pages or I.RunPages.parse(_scan(spark, tables_dir, "retry", run_id))
    return I.retry_run(eligible, pages, as_of, site.series_page_fmt, site.series_csv_fmt, SETTINGS.publisher)


def last_checked_touch(spark, tables_dir):
    """Stored metadata with last_checked set on series found unchanged."""
    meta = _t(spark, tables_dir, "series_metadata")
    unchanged = change_detect(spark, tables_dir).filter(F.col("decision") == "unchanged")
    return U.last_checked_touch(meta, unchanged, SETTINGS.as_of)


def run_outcome_counts(spark, tables_dir):
    """Outcome counts of the latest refresh run and the latest retry run."""
    return I.outcome_counts(refresh_result(spark, tables_dir).outcomes,
                            retry_result(spark, tables_dir).outcomes, spark)


# -- store writes ------------------------------------------------------------------

def open_store(spark: SparkSession, tables_dir: str | None = None, root: str | None = None) -> Store:
    """The store under ``root``; a new one starts from the folder's tables, which are read in place."""
    store = Store(spark, root or new_folder(spark, "store"))
    store.init_tables(tables_dir)
    return store


def refresh_log_rows(outcomes: DataFrame, as_of: TimeLike = STORE_CLOCK, with_run_row: bool = True) -> DataFrame:
    """The rows (without ids) a refresh appends to the log."""
    rows = U.update_log_rows(outcomes, as_of)
    if with_run_row:
        rows = rows.unionByName(U.run_log_row(I.outcome_counts(outcomes, None, outcomes.sparkSession), as_of))
    return rows


def retry_log_rows(outcomes: DataFrame, as_of: TimeLike = STORE_CLOCK) -> DataFrame:
    """The RETRY and UPDATE rows (without ids) a retry appends to the log."""
    success = outcomes.filter(F.col("outcome") == "success").withColumn("outcome", F.lit("updated"))
    return U.retry_log_rows(outcomes, as_of).unionByName(U.update_log_rows(success, as_of))


LOG_ORDER = ["action", "series_id"]


def commit_run(store: Store, batch: str, res: I.RunResult, log_rows: Callable[[DataFrame], DataFrame],
               as_of: TimeLike = STORE_CLOCK) -> None:
    """Write what a run changed and commit it: outcomes, changed observations, metadata rows, log rows.

    Outcomes are written first, so that the log states exactly what was
    decided.  Observations that the store already holds with the same value
    are not written again.
    """
    folder = store.changes_folder(batch)
    store.write("outcomes", res.outcomes, f"{folder}/outcomes")
    outcomes = store.read("outcomes", [f"{folder}/outcomes"])
    touched = (store.metadata().join(res.touched.select("series_id"), "series_id", "left_semi")
               .withColumn("last_checked", ts_lit(as_of)))
    stored_ids = outcomes.filter(F.col("points").isNotNull()).select("series_id")
    tables = {"series_values": O.observation_delta(res.values, store.values(stored_ids)),
              "series_metadata": res.metadata.unionByName(touched),
              "update_log": store.with_log_ids(log_rows(outcomes), batch, LOG_ORDER)}
    for name, rows in tables.items():
        store.write(name, rows, f"{folder}/{name}")
    store.commit(batch, {name: [f"{folder}/{name}"] for name in ("outcomes", *tables)})


def refresh_batch(run_id: int, limit: int = 0) -> str:
    """Name of a refresh run's commit."""
    return f"refresh-{run_id}" + (f"-first-{limit}" if limit and limit > 0 else "")


def retry_batch(run_id: int, days: int = 1, max_retries: int = M.DEFAULT_MAX_RETRIES) -> str:
    """Name of a retry run's commit, which holds its parameters."""
    return f"retry-{run_id}-days-{days}-retries-{max_retries}"


def run_refresh(spark: SparkSession, tables_dir: str, store: Store, limit: int = 0, run_id: int | None = None,
                as_of: TimeLike = STORE_CLOCK, pages: I.RunPages | None = None) -> str:
    """Apply a refresh run (default: the latest) to ``store``; return its batch name.

    A run that is committed already is left as it is, so repeating or
    restarting it leaves the same tables.  A run that stops as a whole logs
    one ERROR run row with the whole error, then re-raises.  A limited run
    bypasses the run rows, as a manual partial run should.  ``pages`` are the
    run's pages where they are parsed already.
    """
    limited = bool(limit and limit > 0)
    run_id = run_id if run_id is not None else latest_run(spark, tables_dir, "refresh")
    batch = refresh_batch(run_id, limit)
    if store.committed(batch):
        return batch
    try:
        res = refresh_result(spark, tables_dir, store.metadata(), limit, run_id, as_of, pages)
        commit_run(store, batch, res, lambda outcomes: refresh_log_rows(outcomes, as_of, not limited), as_of)
    except Exception as err:
        if not limited:
            failure = f"{batch}-failure-{uuid.uuid4().hex}"
            row = U.run_failure_row(str(err) or type(err).__name__, as_of, spark)
            store.commit_rows(failure, {"update_log": store.with_log_ids(row, failure, LOG_ORDER)})
        raise
    return batch


def run_retry(spark: SparkSession, tables_dir: str, store: Store, days: int = 1,
              max_retries: int = M.DEFAULT_MAX_RETRIES, run_id: int | None = None,
              as_of: TimeLike = STORE_CLOCK, pages: I.RunPages | None = None) -> str:
    """Apply a retry run (default: the latest) to ``store``; return its batch name."""
    run_id = run_id if run_id is not None else latest_run(spark, tables_dir, "retry")
    batch = retry_batch(run_id, days, max_retries)
    if not store.committed(batch):
        res = retry_result(spark, tables_dir, store.log(), days, max_retries, run_id, as_of, pages)
        commit_run(store, batch, res, lambda outcomes: retry_log_rows(outcomes, as_of), as_of)
    return batch


def daily_refresh(spark, tables_dir, limit: int = 0, store: Store | None = None, run_id: int | None = None,
                  as_of: TimeLike = STORE_CLOCK):
    """Run a refresh on a store (default: a new one over the folder's tables); return one outcome row per series."""
    store = store or open_store(spark, tables_dir)
    return store.outcomes(run_refresh(spark, tables_dir, store, limit, run_id, as_of)).drop("reason")


def retry_run(spark, tables_dir, days: int = 1, max_retries: int = M.DEFAULT_MAX_RETRIES, store: Store | None = None,
              run_id: int | None = None, as_of: TimeLike = STORE_CLOCK):
    """Run a retry on a store (default: a new one over the folder's tables); return one outcome row per series."""
    store = store or open_store(spark, tables_dir)
    return store.outcomes(run_retry(spark, tables_dir, store, days, max_retries, run_id, as_of)).drop("reason")


HISTORY_SCHEMA = "run_id bigint, kind string, started_at timestamp_ntz, series_id string, outcome string, points bigint"


def refresh_history(spark, tables_dir, root: str | None = None):
    """Replay every finished refresh and retry run, oldest first, on one lasting store; return all outcomes.

    The store starts empty and each run works on what the runs before it left,
    with the run's own start as its clock.  Runs are committed one by one:
    called again on the same ``root``, after a stop or when new runs have
    landed, it goes on with the first run that is missing.  The pages of all
    missing runs are read and parsed in one pass.  The driver keeps a list of
    the runs, never their rows.
    """
    store = open_store(spark, root=root)
    runs = (_t(spark, tables_dir, "fetch_runs")
            .filter(F.col("kind").isin("refresh", "retry") & F.col("finished_at").isNotNull())
            .orderBy("started_at", "run_id").collect())
    batches = [(refresh_batch if run["kind"] == "refresh" else retry_batch)(run["run_id"]) for run in runs]
    missing = [run["run_id"] for run, batch in zip(runs, batches, strict=True) if not store.committed(batch)]
    if missing:
        landed = _t(spark, tables_dir, "landed_pages").filter(F.col("run_id").isin(missing))
        parsed = I.LandedRuns(_landed_page_scan(landed, each_run=True), store.changes_folder("pages"))
    history = []
    for run in runs:
        apply = run_refresh if run["kind"] == "refresh" else run_retry
        pages = parsed.run(run["run_id"]) if run["run_id"] in missing else None
        batch = apply(spark, tables_dir, store, run_id=run["run_id"], as_of=run["started_at"], pages=pages)
        history.append(store.outcomes(batch).select(
            F.lit(run["run_id"]).alias("run_id"), F.lit(run["kind"]).alias("kind"),
            ts_lit(run["started_at"]).alias("started_at"), "series_id", "outcome", "points"))
    if not history:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    out = store.changes_folder("history")
    reduce(DataFrame.unionByName, history).write.parquet(out)
    return spark.read.schema(HISTORY_SCHEMA).parquet(out)


def _appended(store: Store, batch: str, action: str) -> DataFrame:
    rows = store.read("update_log", store.committed(batch).files["update_log"])
    return rows.filter(F.col("action") == action)


def update_log_append(spark, tables_dir):
    """UPDATE rows the latest refresh run appends to the log."""
    store = open_store(spark, tables_dir)
    return _appended(store, run_refresh(spark, tables_dir, store), "UPDATE")


def run_log_append(spark, tables_dir):
    """The run-level row the latest refresh run appends to the log."""
    store = open_store(spark, tables_dir)
    return _appended(store, run_refresh(spark, tables_dir, store), "DAILY_UPDATE")


def retry_log_append(spark, tables_dir):
    """RETRY rows the latest retry run appends to the log."""
    store = open_store(spark, tables_dir)
    return _appended(store, run_retry(spark, tables_dir, store), "RETRY")


def metadata_upsert(spark, tables_dir):
    """The full metadata table after upserting the latest refresh run's page rows."""
    store = open_store(spark, tables_dir)
    store.commit_rows("pages", {"series_metadata": S.record_defaults(_scan(spark, tables_dir), SETTINGS.as_of, SETTINGS.publisher)})
    return store.metadata()


def values_upsert(spark, tables_dir):
    """The full values table after upserting the latest refresh run's observations."""
    store = open_store(spark, tables_dir)
    incoming = O.observation_extract(_scan(spark, tables_dir)).checkpoint(eager=True)
    changed = O.observation_delta(incoming, store.values(incoming.select("series_id").distinct()))
    store.commit_rows("payloads", {"series_values": changed})
    return store.values()


def table_init(spark, tables_dir):
    """Declared store schemas, after creating the tables that the folder's store lacks; present ones keep their rows."""
    return open_store(spark, tables_dir).init_tables()


def series_staleness(spark, tables_dir):
    """Lag of each stored series' latest observation behind the store clock, flagged when stale."""
    return R.series_staleness(_t(spark, tables_dir, "series_metadata"),
                              _t(spark, tables_dir, "series_values"), SETTINGS.as_of)
