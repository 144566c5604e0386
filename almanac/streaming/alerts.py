"""Error alerts over the audit log read as a stream.

Trailing 24-hour windows slide by one hour, so a log row counts in the 24
windows that contain it.  Two queries share the source:

* closed windows: a watermark bounds the state, and append mode emits each
  window once, when it is closed, if it reached the threshold;
* running counts: every window's counts, updated per micro-batch into a
  table, so the final result counts every row, late ones included.  The
  state holds one row per hour of history, which stays small.

Both keep a checkpoint, so a restart resumes where the last batch ended.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.monitor import DEFAULT_ALERT_THRESHOLD
from almanac.sources.tables import UPDATE_LOG_SCHEMA, file_stream

WINDOW = "24 hours"
SLIDE = "1 hour"
COUNTS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, errors bigint, total bigint, epoch int"


def log_stream(spark: SparkSession, folder: str, file_glob: str = "*",
               files_per_batch: int | None = 1) -> DataFrame:
    """The audit log as a stream of the Parquet files in ``folder`` matching ``file_glob``."""
    return file_stream(spark, folder, UPDATE_LOG_SCHEMA, file_glob, files_per_batch)


@contextmanager
def utc_session(spark: SparkSession):
    """Run with the session time zone at UTC, restoring it afterwards.

    Watermarks need a time-zone-aware timestamp, so the naive log times are
    cast to one; under UTC the cast keeps wall-clock hours, and a streaming
    query keeps the settings it was started with.
    """
    key = "spark.sql.session.timeZone"
    previous = spark.conf.get(key)
    spark.conf.set(key, "UTC")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _windowed(stream: DataFrame) -> DataFrame:
    return stream.withColumn("_ts", F.col("timestamp").cast("timestamp"))


def _counts(df: DataFrame) -> DataFrame:
    return (df.groupBy(F.window("_ts", WINDOW, SLIDE).alias("w"))
            .agg(F.count_if(F.col("status") == "ERROR").cast("bigint").alias("errors"),
                 F.count(F.lit(1)).cast("bigint").alias("total"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "errors", "total"))


def closed_window_alerts(stream: DataFrame, out: str, checkpoint: str,
                         threshold: int = DEFAULT_ALERT_THRESHOLD, lateness: str = "2 days"):
    """Start the query writing each closed window at or above the threshold, once."""
    rows = _counts(_windowed(stream).withWatermark("_ts", lateness))
    return (rows.filter(F.col("errors") >= int(threshold)).writeStream.outputMode("append")
            .format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def running_window_counts(stream: DataFrame, out: str, checkpoint: str):
    """Start the query keeping every window's latest counts in a table under ``out``.

    Each micro-batch writes the windows it changed into its own partition,
    replacing that partition on a replay; the newest batch per window wins.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(int(epoch))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(out))

    return (_counts(_windowed(stream)).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest counts of every window written by ``running_window_counts``; none if no log rows came."""
    try:
        rows = spark.read.schema(COUNTS_SCHEMA).parquet(out)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], COUNTS_SCHEMA)
    return (rows.groupBy("window_start")
            .agg(F.max_by(F.struct("window_end", "errors", "total"), "epoch").alias("r"))
            .select("window_start", "r.window_end", "r.errors", "r.total"))


def stream_error_alert(spark: SparkSession, log_folder: str, work_dir: str,
                       threshold: int = DEFAULT_ALERT_THRESHOLD, file_glob: str = "*",
                       files_per_batch: int | None = 1) -> DataFrame:
    """Run both queries to the end of the available log; return windows at the threshold."""
    with utc_session(spark):
        return _stream_error_alert(spark, log_folder, work_dir, threshold, file_glob, files_per_batch)


def _stream_error_alert(spark: SparkSession, log_folder: str, work_dir: str, threshold: int,
                        file_glob: str, files_per_batch: int | None) -> DataFrame:
    alerts = closed_window_alerts(log_stream(spark, log_folder, file_glob, files_per_batch),
                                  f"{work_dir}/closed_alerts",
                                  f"{work_dir}/_checkpoints/closed_alerts", threshold)
    counts = running_window_counts(log_stream(spark, log_folder, file_glob, files_per_batch),
                                   f"{work_dir}/window_counts",
                                   f"{work_dir}/_checkpoints/window_counts")
    alerts.awaitTermination()
    counts.awaitTermination()
    # Materialised while the session is at UTC, so the result does not depend on it.
    return (latest_window_counts(spark, f"{work_dir}/window_counts")
            .filter(F.col("errors") >= int(threshold)).checkpoint(eager=True))
