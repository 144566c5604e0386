"""Plan checks: filters reach the scan, aggregates combine map-side, no row-at-a-time Python."""

import contextlib
import io
import re

import pytest

from almanac.plans import catalog_jobs, monitor_jobs, refresh_jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


LOG_JOBS = [monitor_jobs.retry_eligible, monitor_jobs.error_summary, monitor_jobs.failed_series,
            monitor_jobs.top_errors, monitor_jobs.top_error_series, monitor_jobs.updated_series_count,
            monitor_jobs.error_trend]


@pytest.mark.parametrize("job", LOG_JOBS, ids=[j.__name__ for j in LOG_JOBS])
def test_window_filter_reaches_the_scan(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert "GreaterThanOrEqual(timestamp," in plan
    assert "ReadSchema: struct<timestamp:timestamp_ntz" in plan
    assert "message" not in plan.split("ReadSchema:")[1].split("\n")[0] or job is monitor_jobs.top_errors


def test_per_series_counts_aggregate_map_side(spark, tables_dir):
    plan = plan_of(monitor_jobs.retry_eligible(spark, tables_dir))
    assert "partial_count" in plan
    assert sum(1 for line in plan.splitlines() if re.match(r"\(\d+\) Exchange", line)) == 1


def test_landed_scan_prunes_the_run(spark, tables_dir):
    plan = plan_of(refresh_jobs.landed_page_scan(spark, tables_dir))
    assert "EqualTo(run_id," in plan


ALL_JOBS = [monitor_jobs.daily_report_backfill, refresh_jobs.observation_extract,
            refresh_jobs.due_check, refresh_jobs.refresh_priority, catalog_jobs.catalog_dedup,
            refresh_jobs.title_extract]


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_row_at_a_time_python(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_page_parse_is_the_only_python_step(spark, tables_dir):
    plan = plan_of(refresh_jobs.title_extract(spark, tables_dir))
    assert sum(1 for line in plan.splitlines() if re.match(r"\(\d+\) MapInArrow", line)) == 1
