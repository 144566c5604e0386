"""Which series a refresh looks at, which are due, and which have changed.

The store's metadata is a dimension table (one row per series); catalog
ids and candidates are joined to it by ``series_id`` and Catalyst/AQE pick
broadcast or sort-merge at run time from the actual sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.frequency import (check_interval_days, is_frequent, observation_period_days,
                                         priority_class)
from almanac.functions.ordering import global_rank
from almanac.functions.timeutil import TimeLike, cutoff, ts_lit


def frequency_filter(metadata: DataFrame) -> DataFrame:
    """Every stored series with ``frequent``: quarterly or more frequent."""
    return metadata.select("series_id", "frequency", is_frequent("frequency").alias("frequent"))


def refresh_candidates(metadata: DataFrame, as_of: TimeLike | None = None,
                       min_days: int | None = None, literal: bool = False) -> DataFrame:
    """Stored series whose frequency qualifies for refresh.

    With ``min_days``, only series never checked or checked strictly before
    ``as_of - min_days`` remain.  ``literal=True`` applies that restriction
    to quarterly series only, as the historical unparenthesised condition did.
    """
    rows = metadata.filter(is_frequent("frequency"))
    if min_days is not None:
        if as_of is None:
            raise ValueError("min_days needs as_of")
        stale = F.col("last_checked").isNull() | (F.col("last_checked") < ts_lit(cutoff(as_of, min_days)))
        if literal:
            stale = stale | ~F.lower(F.col("frequency")).contains("quarterly")
        rows = rows.filter(stale)
    return rows.select("series_id", "frequency", "last_checked")


def check_interval(metadata: DataFrame, literal: bool = False) -> DataFrame:
    """Days that must pass between checks, for every stored series."""
    return metadata.select("series_id", "frequency",
                           check_interval_days("frequency", literal).alias("interval_days"))


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Distinct non-empty series ids of a catalog."""
    return (catalog.filter(F.col("series_id").isNotNull() & (F.col("series_id") != ""))
            .select("series_id").distinct())


def due_check(ids: DataFrame, metadata: DataFrame, as_of: TimeLike,
              literal: bool = False) -> DataFrame:
    """Label ids ``new``, ``unchecked``, ``not_due`` or ``due`` from stored state.

    ``not_due`` means fewer whole days than the check interval have passed:
    a check exactly ``interval_days`` ago is due.  The comparison is on
    timestamps, not on calendar-day differences.
    """
    stored = metadata.select("series_id", "frequency", "last_checked",
                             F.lit(True).alias("_known"))
    joined = ids.select("series_id").distinct().join(stored, "series_id", "left")
    interval = F.when(F.col("_known"), check_interval_days("frequency", literal))
    due_at = ts_lit(as_of) - F.make_dt_interval(days=F.col("interval_days"))
    label = (F.when(F.col("_known").isNull(), "new")
             .when(F.col("last_checked").isNull(), "unchecked")
             .when(F.col("last_checked") > due_at, "not_due")
             .otherwise("due"))
    return (joined.withColumn("interval_days", interval)
            .select("series_id", label.alias("label"), "interval_days"))


def considered_ids(metadata: DataFrame, catalog: DataFrame | None,
                   limit: int = 0) -> DataFrame:
    """Ids a refresh considers: limited candidates plus catalog ids."""
    cands = refresh_limit(metadata, limit).select("series_id") if limit and limit > 0 else \
        refresh_candidates(metadata).select("series_id")
    if catalog is None:
        return cands
    return cands.unionByName(catalog_ids(catalog)).distinct()


def refresh_priority(metadata: DataFrame) -> DataFrame:
    """Rank refresh candidates by class (daily, weekly, monthly, quarterly), oldest check first.

    The overall rank comes from a distributed sort; the rank inside a class
    subtracts the size of all earlier classes (at most four rows), so no
    task ever holds a whole class.
    """
    cands = refresh_candidates(metadata).withColumn("priority_class", priority_class("frequency"))
    order = [F.col("priority_class").asc(), F.col("last_checked").asc_nulls_first(),
             F.col("series_id").asc()]
    ranked = global_rank(cands, order, "rank")
    sizes = cands.groupBy("priority_class").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("priority_class")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranked.join(F.broadcast(before.select("priority_class", "_before")), "priority_class")
            .select("series_id", "priority_class",
                    (F.col("rank") - F.col("_before")).cast("bigint").alias("rank_in_class"),
                    F.col("rank").cast("bigint").alias("rank")))


def refresh_limit(metadata: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` candidates in priority order (all when ``n`` <= 0), before any due check."""
    ranked = refresh_priority(metadata)
    if n and n > 0:
        ranked = ranked.filter(F.col("rank") <= int(n))
    return ranked.select("series_id", "rank")


def fetch_manifest(catalog: DataFrame, metadata: DataFrame, page_fmt: str,
                   csv_fmt: str) -> DataFrame:
    """Page and CSV URLs of every known series: the hand-off to an outside fetcher."""
    ids = catalog_ids(catalog).unionByName(metadata.select("series_id")).distinct()
    kinds = F.explode(F.array(
        F.struct(F.lit("page").alias("kind"), F.format_string(page_fmt, F.col("series_id")).alias("url")),
        F.struct(F.lit("csv").alias("kind"), F.format_string(csv_fmt, F.col("series_id")).alias("url")),
    ))
    return ids.select("series_id", kinds.alias("m")).select("series_id", "m.kind", "m.url")


def refresh_fetch_plan(metadata: DataFrame, catalog: DataFrame | None, as_of: TimeLike,
                       page_fmt: str, csv_fmt: str, limit: int = 0) -> DataFrame:
    """Pages and CSVs a refresh needs before anything is fetched.

    New and unchecked series need both; due series need only their page,
    because their CSV is fetched only if the page shows a new release.
    """
    labelled = due_check(considered_ids(metadata, catalog, limit), metadata, as_of)
    need = labelled.filter(F.col("label").isin("new", "unchecked", "due"))
    csv = F.when(F.col("label").isin("new", "unchecked"), F.format_string(csv_fmt, F.col("series_id")))
    return need.select("series_id", "label",
                       F.format_string(page_fmt, F.col("series_id")).alias("page_url"),
                       csv.alias("csv_url"))


def latest_date(metadata: DataFrame, values: DataFrame) -> DataFrame:
    """Latest stored observation date per stored series (NULL-valued points count)."""
    latest = values.groupBy("series_id").agg(F.max("date").alias("latest_date"))
    return metadata.select("series_id").join(latest, "series_id", "left")


def series_staleness(metadata: DataFrame, values: DataFrame, as_of: TimeLike,
                     periods_allowed: int = 2) -> DataFrame:
    """How far each stored series' latest observation lags the store clock.

    lag_days counts calendar days from the latest observation date to the
    clock's date; a series is stale when the lag exceeds ``periods_allowed``
    periods of its frequency, or when it has no observation at all.  Series
    whose frequency names no period get NULL ``period_days`` and are never
    stale by lag.  One grouped max over the values, then a join to the
    dimension.
    """
    latest = values.groupBy("series_id").agg(F.max("date").alias("latest_date"))
    clock = ts_lit(as_of).cast("date")
    period = observation_period_days("frequency")
    rows = (metadata.select("series_id", "frequency", period.alias("period_days"))
            .join(latest, "series_id", "left")
            .withColumn("lag_days", F.datediff(clock, F.col("latest_date")).cast("int")))
    stale = (F.col("latest_date").isNull()
             | (F.col("period_days").isNotNull()
                & (F.col("lag_days") > F.col("period_days") * int(periods_allowed))))
    return rows.select("series_id", "frequency", "period_days", "latest_date", "lag_days",
                       stale.alias("stale"))
