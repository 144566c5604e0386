"""Monitoring jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import monitor as M
from almanac.operators import pacing, panel, similarity
from almanac.plans.settings import STORE_CLOCK
from almanac.sources.tables import read_table, store_tables, stored_table, table_or_none


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "update_log")


def log_window(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Log rows of the last ``days`` days before the store clock, newest first."""
    return M.log_window(_log(spark, tables_dir), STORE_CLOCK, days)


def error_summary(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Rows, errors, successes and error rate of the trailing window."""
    return M.error_summary(_log(spark, tables_dir), STORE_CLOCK, days)


def error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day and seven-day summaries side by side."""
    return M.error_trend(_log(spark, tables_dir), STORE_CLOCK)


def failed_series(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Series that logged an error in the trailing window."""
    return M.failed_series(_log(spark, tables_dir), STORE_CLOCK, days)


def retry_counts(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Retry rows per series in the trailing window."""
    return M.retry_counts(_log(spark, tables_dir), STORE_CLOCK, days)


def retry_eligible(spark: SparkSession, tables_dir: str, days: int = 1,
                   max_retries: int = M.DEFAULT_MAX_RETRIES) -> DataFrame:
    """Failed series that still have retry budget."""
    return M.retry_eligible(_log(spark, tables_dir), STORE_CLOCK, days, max_retries)


def updated_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series updated successfully in the last day."""
    return M.updated_series_count(_log(spark, tables_dir), STORE_CLOCK, 1)


def last_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of the latest successful log row."""
    return M.last_success(_log(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the metadata and values tables."""
    return M.table_counts(stored_table(spark, tables_dir, "series_metadata"),
                          stored_table(spark, tables_dir, "series_values"), spark)


def frequency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored series per raw frequency text."""
    return M.frequency_distribution(read_table(spark, tables_dir, "series_metadata"))


def health_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health band of the last day's error rate."""
    return M.health_band(M.error_summary(_log(spark, tables_dir), STORE_CLOCK, 1))


def top_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent error messages of the last day."""
    return M.top_errors(_log(spark, tables_dir), STORE_CLOCK, 1)


def top_error_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten series with the most errors in the last day."""
    return M.top_error_series(_log(spark, tables_dir), STORE_CLOCK, 1)


def top_updated_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten series with the most successful rows over all time."""
    return M.top_updated_series(_log(spark, tables_dir))


def error_analysis(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Summary and top lists of the trailing window in one row."""
    return M.error_analysis(_log(spark, tables_dir), STORE_CLOCK, days)


def series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store summary row."""
    return M.series_stats(read_table(spark, tables_dir, "series_metadata"),
                          read_table(spark, tables_dir, "series_values"),
                          _log(spark, tables_dir))


def table_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, missing required columns and size of each store table in the folder."""
    return M.table_integrity_audit(spark, store_tables(spark, tables_dir))


def error_alert(spark: SparkSession, tables_dir: str,
                threshold: int = M.DEFAULT_ALERT_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """The alert row of the last day, written when raised; no row below the threshold."""
    from almanac.sources.workspace import new_folder

    alert = M.error_alert(_log(spark, tables_dir), STORE_CLOCK, threshold).checkpoint(eager=True)
    if not alert.isEmpty():
        alert.write.mode("errorifexists").parquet(out_dir or new_folder(spark, "error_alert"))
    return alert


def daily_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily report rows at the store clock, written partitioned by report_date."""
    from almanac.operators.report import daily_report as report
    from almanac.sources.workspace import new_folder

    rows = report(table_or_none(spark, tables_dir, "series_metadata"),
                  table_or_none(spark, tables_dir, "series_values"), _log(spark, tables_dir), STORE_CLOCK,
                  audit=M.table_integrity_audit(spark, store_tables(spark, tables_dir)))
    out = out_dir or new_folder(spark, "daily_report")
    rows.repartition("report_date").write.mode("errorifexists").partitionBy("report_date").parquet(out)
    return spark.read.parquet(out).select("report_date", "section", "rank", "label", "value")


def daily_report_backfill(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Log-based report sections for every day from the log's second day to the store clock."""
    import datetime as dt

    from almanac.functions.timeutil import to_datetime
    from almanac.operators.report import report_backfill
    from almanac.sources.workspace import new_folder

    log = _log(spark, tables_dir)
    first = log.agg(F.min("timestamp")).first()[0]
    last_day = to_datetime(STORE_CLOCK).date()
    first_day = (first.date() if first is not None else last_day) + dt.timedelta(days=1)
    rows = report_backfill(log, min(first_day, last_day), last_day)
    out = out_dir or new_folder(spark, "daily_report_backfill")
    rows.repartition("report_date").write.mode("errorifexists").partitionBy("report_date").parquet(out)
    return spark.read.parquet(out).select("report_date", "section", "rank", "label", "value")


def series_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series success and error history over the whole log, with errors since the last success."""
    return M.series_health(_log(spark, tables_dir))


def failure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each series' failures lasted and how many failed retries they took, over the whole log."""
    return M.failure_episodes(_log(spark, tables_dir))


def data_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series lacking metadata or values, or holding fewer points than the log says were stored."""
    return M.data_integrity_audit(*[read_table(spark, tables_dir, name)
                                    for name in ("series_metadata", "series_values", "update_log")])


def monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored series by month, with its change over a year."""
    return panel.monthly_panel(read_table(spark, tables_dir, "series_values"), read_table(spark, tables_dir, "series_metadata"))


def error_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged errors by cause, with how many cleared at the next attempt."""
    return M.error_causes(_log(spark, tables_dir))


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches inside each stored series where values are missing."""
    return panel.observation_gaps(read_table(spark, tables_dir, "series_values"), read_table(spark, tables_dir, "series_metadata"))


def similar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored series whose yearly changes are closest to each series' own."""
    return similarity.similar_series(panel.yearly_changes(read_table(spark, tables_dir, "series_values")))


def fetch_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often fetches failed or were blocked at each request rate, over all runs."""
    return pacing.fetch_pacing(read_table(spark, tables_dir, "landed_pages"))
