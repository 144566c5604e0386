import pytest

from almanac.operators import monitor_sql as S
from almanac.plans import monitor_jobs as J
from tests.oracle import assert_matches_sql, duck

CASES = [
    (J.log_window, S.LOG_WINDOW_SQL),
    (J.error_summary, S.ERROR_SUMMARY_SQL),
    (J.error_trend, S.ERROR_TREND_SQL),
    (J.failed_series, S.FAILED_SERIES_SQL),
    (J.retry_counts, S.RETRY_COUNTS_SQL),
    (J.retry_eligible, S.RETRY_ELIGIBLE_SQL),
    (J.updated_series_count, S.UPDATED_SERIES_COUNT_SQL),
    (J.last_success, S.LAST_SUCCESS_SQL),
    (J.table_counts, S.TABLE_COUNTS_SQL),
    (J.frequency_distribution, S.FREQUENCY_DISTRIBUTION_SQL),
    (J.top_errors, S.TOP_ERRORS_SQL),
    (J.top_error_series, S.TOP_ERROR_SERIES_SQL),
    (J.top_updated_series, S.TOP_UPDATED_SERIES_SQL),
    (J.error_analysis, S.ERROR_ANALYSIS_SQL),
    (J.health_band, S.HEALTH_BAND_SQL),
    (J.series_stats, S.SERIES_STATS_SQL),
    (J.daily_report, S.DAILY_REPORT_SQL),
    (J.series_health, S.SERIES_HEALTH_SQL),
    (J.table_integrity_audit, S.TABLE_INTEGRITY_AUDIT_SQL),
]


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, con, job, sql):
    assert_matches_sql(job(spark, tables_dir), con, sql)
