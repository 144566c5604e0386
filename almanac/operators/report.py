"""The daily monitoring report as rows, for one day or for every day of the log.

A report is a long table ``(report_date, section, rank, label, value)``:
scalar sections use rank 0, list sections rank 1-10, and a list with no
entries gives no rows.  The backfill computes every day at once from
per-day partial aggregates instead of running one report per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.timeutil import TimeLike, to_datetime
from almanac.functions.rows import single_row
from almanac.operators import monitor as M

REPORT_COLUMNS = ["report_date", "section", "rank", "label", "value"]


def _row(section: str, rank: Column | int, label: Column | str, value: Column) -> list[Column]:
    return [F.lit(section).alias("section"),
            (rank if isinstance(rank, Column) else F.lit(rank)).cast("int").alias("rank"),
            (label if isinstance(label, Column) else F.lit(label)).cast("string").alias("label"),
            value.cast("double").alias("value")]


def _stack(df: DataFrame, entries: list[tuple[str, str, Column]]) -> DataFrame:
    """Turn one-row scalar columns into report rows (section, 0, label, value)."""
    arr = F.array(*[F.struct(*_row(sec, 0, lab, val)) for sec, lab, val in entries])
    return df.select(F.explode(arr).alias("r")).select("r.*")


def daily_report(metadata: DataFrame | None, values: DataFrame | None, log: DataFrame,
                 as_of: TimeLike, k: int = 10, audit: DataFrame | None = None, recount: bool = False) -> DataFrame:
    """Report rows for ``as_of``: integrity, error figures, updated series, health, lists, mix.

    ``audit`` is the integrity audit to report; by default the given tables are audited.
    Table sizes are the audit's, unless ``recount`` says that the tables have changed since.
    """
    spark = log.sparkSession
    report_date = F.lit(to_datetime(as_of).date())
    if audit is None:
        audit = M.table_integrity_audit(spark, {"series_metadata": metadata, "series_values": values,
                                                "update_log": log})
    sizes = {"metadata_rows": "series_metadata", "values_rows": "series_values"}
    integrity = audit.agg(F.min(F.col("tables_ok").cast("int")).alias("ok"), *[
        F.max(F.when(F.col("table_name") == table, F.col("row_count"))).alias(name) for name, table in sizes.items()])
    if recount:
        integrity = single_row([integrity.select("ok"), M.table_counts(metadata, values, spark)])
    parts = [_stack(integrity, [("integrity", "tables_ok", F.col("ok")),
                                ("integrity", "metadata_rows", F.col("metadata_rows")),
                                ("integrity", "values_rows", F.col("values_rows"))])]
    trend = M.error_trend(log, as_of, 1, 7)
    for days, section in ((1, "errors_1d"), (7, "errors_7d")):
        t = trend.filter(F.col("window_days") == days)
        parts.append(_stack(t, [(section, "total", F.col("total")), (section, "errors", F.col("errors")),
                                (section, "successes", F.col("successes")),
                                (section, "error_rate", F.col("error_rate"))]))
    upd = M.updated_series_count(log, as_of, 1)
    parts.append(_stack(upd, [("updated_1d", "series", F.col("updated_series"))]))
    health = M.health_band(trend.filter(F.col("window_days") == 1))
    parts.append(health.select(*_row("health", 0, F.col("band"), F.col("error_rate"))))
    parts.append(M.top_errors(log, as_of, 1, k).select(
        *_row("top_errors", F.col("rank"), F.col("message"), F.col("error_count"))))
    parts.append(M.top_error_series(log, as_of, 1, k).select(
        *_row("top_error_series", F.col("rank"), F.col("series_id"), F.col("error_count"))))
    parts.append(M.top_updated_series(log, k).select(
        *_row("top_updated_series", F.col("rank"), F.col("series_id"), F.col("success_count"))))
    if metadata is not None:
        parts.append(M.frequency_distribution(metadata).select(
            *_row("frequency", F.col("rank"), F.col("label"), F.col("series_count"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(report_date.alias("report_date"), "section", "rank", "label", "value")


def _band(rate: Column) -> Column:
    return (F.when(rate < M.HEALTH_WARNING_RATE, "success")
            .when(rate < M.HEALTH_ERROR_RATE, "warning").otherwise("error"))


def _leaders_per_day(gains: DataFrame, last_day: dt.date, k: int) -> DataFrame:
    """The ``k`` series with the largest running totals on every day: report_date, rank, series_id, total.

    ``gains`` has one row (series_id, report_date, n) per series and day on
    which its total grows.  Totals never shrink, so whoever leads when a month
    starts keeps at least that total all month: a total that ranks behind the
    k-th of that day cannot rank in the month and is dropped before totals
    are spread over days.
    """
    by_series = Window.partitionBy("series_id").orderBy("report_date")
    month, until = F.col("month"), F.col("until")
    totals = gains.select(
        "series_id", "report_date", F.sum("n").over(by_series).alias("total"),
        F.coalesce(F.date_sub(F.lead("report_date").over(by_series), 1), F.lit(last_day)).alias("until"))
    monthly = totals.withColumn("month", F.explode(F.sequence(
        F.trunc("report_date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH")))).select(
        "series_id", "total", "month", F.greatest("report_date", month).alias("since"),
        F.least(until, F.last_day(month)).alias("until"))

    def ranked(df: DataFrame, day: str) -> DataFrame:
        w = Window.partitionBy(day).orderBy(F.col("total").desc(), F.col("series_id").asc())
        return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)

    # One row per month.
    bar = (ranked(monthly.filter(F.col("since") == month), "month").filter(F.col("rank") == k)
           .select("month", F.col("total").alias("bar_total"), F.col("series_id").alias("bar_series")))
    able = monthly.join(F.broadcast(bar), "month", "left").filter(
        F.col("bar_total").isNull() | (F.col("total") > F.col("bar_total"))
        | ((F.col("total") == F.col("bar_total")) & (F.col("series_id") <= F.col("bar_series"))))
    daily = able.select("series_id", "total", F.explode(F.sequence("since", "until")).alias("report_date"))
    return ranked(daily, "report_date")


def report_backfill(log: DataFrame, first_day: dt.date, last_day: dt.date,
                    k: int = 10) -> DataFrame:
    """Log-based report sections for every report date in ``[first_day, last_day]``.

    For report date D only rows stamped before D 00:00 count: the one-day
    window is day D-1, the seven-day window days D-7..D-1, and the all-time
    success ranking every day before D.

    Every figure starts from a per-day partial aggregate of the log (one
    pass, combined map-side), so a hot series or a busy day is reduced
    before any shuffle.  Top lists per day use a windowed rank with a
    limit, which Spark plans as a per-partition top-k ahead of the
    exchange.  For the cumulative success ranking a series' total is a row
    per month and change, and only those that can still rank in their month
    are spread over its days (see ``_leaders_per_day``).
    """
    days = log.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("report_date"))
    rows = log.withColumn("day", F.to_date("timestamp")).filter(F.col("day") < F.lit(last_day))
    daily = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.count_if(F.col("status") == "SUCCESS").alias("successes"))
    # Each day feeds the 1-day figure of the next report date and the 7-day
    # figures of the next seven.
    spread = daily.select(
        F.explode(F.sequence(F.lit(1), F.lit(7))).alias("lag"), "day", "total", "errors", "successes"
    ).withColumn("report_date", F.date_add("day", F.col("lag")))
    windows = spread.groupBy("report_date").agg(
        *[F.sum(F.when(F.col("lag") == 1, F.col(c)).otherwise(0)).alias(f"d1_{c}")
          for c in ("total", "errors", "successes")],
        *[F.sum(F.col(c)).alias(f"d7_{c}") for c in ("total", "errors", "successes")])
    figures = days.join(windows, "report_date", "left").na.fill(0)

    def rate(prefix: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{prefix}_errors").cast("double"),
                                       F.col(f"{prefix}_total").cast("double")), F.lit(0.0))

    entries = []
    for prefix, section in (("d1", "errors_1d"), ("d7", "errors_7d")):
        entries += [(section, "total", F.col(f"{prefix}_total")),
                    (section, "errors", F.col(f"{prefix}_errors")),
                    (section, "successes", F.col(f"{prefix}_successes")),
                    (section, "error_rate", rate(prefix))]
    arr = F.array(*[F.struct(*_row(sec, 0, lab, val)) for sec, lab, val in entries],
                  F.struct(*_row("health", 0, _band(rate("d1")), rate("d1"))))
    scalars = figures.select("report_date", F.explode(arr).alias("r")).select("report_date", "r.*")

    real = M._is_series(F.col("series_id"))
    updated = (rows.filter((F.col("status") == "SUCCESS") & real)
               .select("day", "series_id").distinct()
               .groupBy("day").agg(F.count(F.lit(1)).alias("n"))
               .select(F.date_add("day", 1).alias("report_date"), "n"))
    updated = (days.join(updated, "report_date", "left")
               .select("report_date", *_row("updated_1d", 0, "series", F.coalesce(F.col("n"), F.lit(0)))))

    def top_per_day(filtered: DataFrame, key: str, section: str) -> DataFrame:
        counts = (filtered.groupBy("day", key).agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("report_date", F.date_add("day", 1)))
        w = Window.partitionBy("report_date").orderBy(F.col("n").desc(), F.col(key).asc())
        ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        return ranked.select("report_date", *_row(section, F.col("rank"), F.col(key), F.col("n")))

    errors = rows.filter(F.col("status") == "ERROR")
    top_msgs = top_per_day(errors.filter(F.col("message").isNotNull()), "message", "top_errors")
    top_series = top_per_day(errors.filter(F.col("series_id").isNotNull()), "series_id",
                             "top_error_series")

    successes = (rows.filter((F.col("status") == "SUCCESS") & real)
                 .groupBy("series_id", F.date_add("day", 1).alias("report_date")).agg(F.count(F.lit(1)).alias("n")))
    top_updated = _leaders_per_day(successes, last_day, k).select(
        "report_date", *_row("top_updated_series", F.col("rank"), F.col("series_id"), F.col("total")))
    out = scalars
    for p in (updated, top_msgs, top_series, top_updated):
        out = out.unionByName(p)
    return out.filter((F.col("report_date") >= F.lit(first_day))
                      & (F.col("report_date") <= F.lit(last_day))).select(*REPORT_COLUMNS)
