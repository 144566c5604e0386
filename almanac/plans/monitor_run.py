"""The full monitor run: audit, retry, then report and alert on the tables the retry left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import monitor as M
from almanac.operators.report import daily_report
from almanac.plans import refresh_jobs as RJ
from almanac.plans.settings import STORE_CLOCK
from almanac.sources.tables import store_tables
from almanac.sources.workspace import new_folder


def monitor_full_run(spark: SparkSession, tables_dir: str,
                     threshold: int = M.DEFAULT_ALERT_THRESHOLD,
                     out_dir: str | None = None) -> DataFrame:
    """Audit the store, retry eligible failures, then write the daily report and any alert.

    The retry appends its log rows (stamped at the store clock) before the
    report is computed, so they count in the one- and seven-day figures
    and in the alert.  Returns the report rows.
    """
    out = out_dir or new_folder(spark, "monitor_full_run")
    M.table_integrity_audit(spark, store_tables(spark, tables_dir)).write.mode("errorifexists").parquet(f"{out}/audit")
    audit = spark.read.parquet(f"{out}/audit")
    store = RJ.open_store(spark, tables_dir, f"{out}/store")

    RJ.run_retry(spark, tables_dir, store)

    log = store.log()
    report = daily_report(store.metadata(), store.values(), log, STORE_CLOCK, audit=audit, recount=True)
    report.repartition("report_date").write.mode("errorifexists").partitionBy("report_date").parquet(f"{out}/report")
    alert = M.error_alert(log, STORE_CLOCK, threshold).checkpoint(eager=True)
    if not alert.isEmpty():
        alert.write.mode("errorifexists").parquet(f"{out}/alert")
    return (spark.read.parquet(f"{out}/report")
            .select("report_date", "section", "rank", "label", "value")
            .withColumn("report_date", F.col("report_date").cast("date")))
