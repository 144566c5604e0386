import pytest

from almanac.operators import catalog_sql as C
from almanac.operators import monitor_sql as M
from almanac.operators import observations_sql as O
from almanac.operators import pages_sql as P
from almanac.operators import refresh_run_sql as RR
from almanac.operators import refresh_sql as R
from almanac.plans import catalog_jobs, monitor_jobs, refresh_jobs
from tests.oracle import assert_matches_sql, duck

CASES = [
    (refresh_jobs.frequency_filter, R.FREQUENCY_FILTER_SQL),
    (refresh_jobs.refresh_candidates, R.REFRESH_CANDIDATES_SQL),
    (refresh_jobs.check_interval, R.CHECK_INTERVAL_SQL),
    (refresh_jobs.due_check, R.DUE_CHECK_SQL),
    (refresh_jobs.refresh_priority, R.REFRESH_PRIORITY_SQL),
    (refresh_jobs.refresh_limit, R.REFRESH_LIMIT_SQL),
    (refresh_jobs.fetch_manifest, R.FETCH_MANIFEST_SQL),
    (refresh_jobs.refresh_fetch_plan, R.REFRESH_FETCH_PLAN_SQL),
    (refresh_jobs.latest_date, R.LATEST_DATE_SQL),
    (refresh_jobs.series_staleness, R.SERIES_STALENESS_SQL),
    (refresh_jobs.landed_page_scan, R.LANDED_PAGE_SCAN_SQL),
    (refresh_jobs.blocked_page_flag, R.BLOCKED_PAGE_FLAG_SQL),
    (catalog_jobs.catalog_dedup, C.CATALOG_DEDUP_SQL),
    (catalog_jobs.catalog_slice, C.CATALOG_SLICE_SQL),
    (catalog_jobs.id_column_resolve, C.ID_COLUMN_RESOLVE_SQL),
    (catalog_jobs.catalog_csv_sink, C.CATALOG_CSV_SINK_SQL),
    (refresh_jobs.payload_unwrap, O.PAYLOAD_UNWRAP_SQL),
    (refresh_jobs.observation_csv_parse, O.OBSERVATION_CSV_PARSE_SQL),
    (refresh_jobs.observation_value_coerce, O.OBSERVATION_VALUE_COERCE_SQL),
    (refresh_jobs.observation_extract, O.OBSERVATION_EXTRACT_SQL),
    (refresh_jobs.observation_rejects, O.OBSERVATION_REJECTS_SQL),
    (refresh_jobs.observation_delta, O.OBSERVATION_DELTA_SQL),
    (refresh_jobs.observation_revisions, O.OBSERVATION_REVISIONS_SQL),
    (refresh_jobs.values_upsert, O.VALUES_UPSERT_SQL),
    (monitor_jobs.failure_episodes, M.FAILURE_EPISODES_SQL),
    (monitor_jobs.data_integrity_audit, M.DATA_INTEGRITY_AUDIT_SQL),
    (monitor_jobs.monthly_panel, M.MONTHLY_PANEL_SQL),
    (monitor_jobs.observation_gaps, M.OBSERVATION_GAPS_SQL),
    (monitor_jobs.error_causes, M.ERROR_CAUSES_SQL),
    (monitor_jobs.similar_series, M.SIMILAR_SERIES_SQL),
    (monitor_jobs.fetch_pacing, M.FETCH_PACING_SQL),
    (catalog_jobs.series_link_extract, P.SERIES_LINK_EXTRACT_SQL),
    (catalog_jobs.category_link_extract, P.CATEGORY_LINK_EXTRACT_SQL),
    (catalog_jobs.next_page_extract, P.NEXT_PAGE_EXTRACT_SQL),
    (catalog_jobs.batch_union, P.BATCH_UNION_SQL),
    (refresh_jobs.title_extract, P.TITLE_EXTRACT_SQL),
    (refresh_jobs.meta_label_pivot, P.META_LABEL_PIVOT_SQL),
    (refresh_jobs.web_stamp_extract, P.WEB_STAMP_EXTRACT_SQL),
    (refresh_jobs.daily_refresh, RR.DAILY_REFRESH_SQL),
    (refresh_jobs.change_detect, RR.CHANGE_DETECT_SQL),
    (refresh_jobs.record_defaults, RR.RECORD_DEFAULTS_SQL),
    (refresh_jobs.metadata_upsert, RR.METADATA_UPSERT_SQL),
    (refresh_jobs.last_checked_touch, RR.LAST_CHECKED_TOUCH_SQL),
    (refresh_jobs.series_assemble, RR.SERIES_ASSEMBLE_SQL),
    (refresh_jobs.retry_run, RR.RETRY_RUN_SQL),
    (refresh_jobs.run_outcome_counts, RR.RUN_OUTCOME_COUNTS_SQL),
    (refresh_jobs.update_log_append, RR.UPDATE_LOG_APPEND_SQL),
    (refresh_jobs.run_log_append, RR.RUN_LOG_APPEND_SQL),
    (refresh_jobs.retry_log_append, RR.RETRY_LOG_APPEND_SQL),
    (refresh_jobs.table_init, R.TABLE_INIT_SQL),
]


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, con, job, sql):
    assert_matches_sql(job(spark, tables_dir), con, sql)


def test_table_integrity_with_missing_table(spark, tables_dir, tmp_path):
    import shutil
    for t in ("series_metadata", "update_log"):
        shutil.copy(f"{tables_dir}/{t}.parquet", tmp_path / f"{t}.parquet")
    rows = {r.table_name: r for r in monitor_jobs.table_integrity_audit(spark, str(tmp_path)).collect()}
    assert rows["series_values"].present is False and rows["series_values"].row_count == 0
    assert rows["series_values"].missing_columns == []
    assert rows["series_metadata"].present and rows["series_metadata"].row_count > 0
    assert {r.tables_ok for r in rows.values()} == {False}
