"""Streaming jobs over a folder of tables: each takes (spark, tables_dir).

The stream sources are the folder's own tables, each one file or a folder of
files, read as file streams to the end of what is available; the outputs and checkpoints live in a
fresh folder under the session's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators.monitor import DEFAULT_ALERT_THRESHOLD
from almanac.plans.settings import latest_run
from almanac.sources.tables import table_path
from almanac.sources.workspace import new_folder
from almanac.streaming import alerts, refresh


def stream_error_alert(spark: SparkSession, tables_dir: str,
                       threshold: int = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Trailing 24-hour windows of the streamed log with at least ``threshold`` errors."""
    return alerts.stream_error_alert(spark, table_path(tables_dir, "update_log"),
                                     new_folder(spark, "stream_error_alert"), threshold, files_per_batch=None)


def stream_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest refresh run applied from the streamed landed pages; one outcome per series."""
    return refresh.stream_refresh(spark, tables_dir, table_path(tables_dir, "landed_pages"),
                                  new_folder(spark, "stream_refresh"), latest_run(spark, tables_dir, "refresh"),
                                  files_per_batch=None)
