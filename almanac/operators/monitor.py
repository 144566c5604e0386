"""Analyses of the audit log and the store: windows, error figures, top lists.

All figures come from one pass over the log with conditional aggregates,
so partial aggregation runs on the executors before the shuffle.  A hot
series that holds a large share of the log is collapsed map-side to one
partial row per task, so it never lands whole in one reducer.

``SYSTEM`` rows (run-level entries) count in the error summary and the
error top lists, but not in the per-series counts of updated or failed
series: the same split the store's reporting has always used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.ordering import global_rank, sorted_pieces, top_k
from almanac.functions.rows import single_row
from almanac.functions.timeutil import TimeLike, cutoff, to_datetime, ts_lit

SYSTEM_ID = "SYSTEM"
DEFAULT_ALERT_THRESHOLD = 100
DEFAULT_MAX_RETRIES = 3

# Error rate bands of the health indicator: below the first bound is healthy,
# below the second a warning, otherwise an error.
HEALTH_WARNING_RATE = 0.05
HEALTH_ERROR_RATE = 0.2

# Required columns per store table, in the order the audit lists them.
REQUIRED_COLUMNS = {
    "series_metadata": ["series_id", "title", "frequency", "units", "seasonal_adjustment",
                        "last_updated", "last_checked"],
    "series_values": ["series_id", "date", "value"],
    "update_log": ["id", "timestamp", "series_id", "action", "status", "message"],
}


def _is_series(col: Column) -> Column:
    """A real series id: neither NULL nor the run-level marker."""
    return col.isNotNull() & (col != F.lit(SYSTEM_ID))


def in_window(log: DataFrame, as_of: TimeLike, days: int) -> Column:
    """Predicate of a trailing window: ``timestamp >= as_of - days``, no upper bound.

    Rows stamped after ``as_of`` (skewed clocks) stay in.  When the log is
    stored partitioned by ``log_month``, the same bound is stated on the
    partition column so whole months are pruned before any file is opened.
    """
    start = cutoff(as_of, days)
    pred = F.col("timestamp") >= ts_lit(start)
    if "log_month" in log.columns:
        pred = pred & (F.col("log_month") >= F.lit(start.strftime("%Y-%m")))
    return pred


def log_columns(log: DataFrame) -> list[str]:
    """The log's own columns, without storage partition columns."""
    return [c for c in log.columns if c not in ("log_month", "batch")]


def log_window(log: DataFrame, as_of: TimeLike, days: int = 1) -> DataFrame:
    """Log rows of the trailing window, ranked newest first (ties by id descending)."""
    rows = log.filter(in_window(log, as_of, days)).select(*log_columns(log))
    return global_rank(rows, [F.col("timestamp").desc(), F.col("id").desc()], "newest_rank")


def _summary_aggs(pred: Column | None = None) -> list[Column]:
    def when(c: Column) -> Column:
        return c if pred is None else (pred & c)

    keep = F.lit(True) if pred is None else pred
    return [
        F.count_if(keep).cast("bigint").alias("total"),
        F.count_if(when(F.col("status") == "ERROR")).cast("bigint").alias("errors"),
        F.count_if(when(F.col("status") == "SUCCESS")).cast("bigint").alias("successes"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "error_rate",
        F.coalesce(F.try_divide(F.col("errors").cast("double"), F.col("total").cast("double")),
                   F.lit(0.0)))


def error_summary(log: DataFrame, as_of: TimeLike, days: int = 1) -> DataFrame:
    """One row: window length, rows, errors, successes and the error rate (0 when empty)."""
    agg = log.filter(in_window(log, as_of, days)).agg(*_summary_aggs())
    return _with_rate(agg.select(F.lit(int(days)).cast("int").alias("days"), "*"))


def error_trend(log: DataFrame, as_of: TimeLike, short_days: int = 1,
                long_days: int = 7) -> DataFrame:
    """The short and long window summaries side by side, from one scan of the long window."""
    short = F.col("timestamp") >= ts_lit(cutoff(as_of, short_days))
    long_rows = log.filter(in_window(log, as_of, max(short_days, long_days)))
    s = [a.alias(f"s_{n}") for a, n in zip(_summary_aggs(short), ["total", "errors", "successes"])]
    w = [a.alias(f"l_{n}") for a, n in zip(_summary_aggs(), ["total", "errors", "successes"])]
    both = long_rows.agg(*s, *w)
    rows = both.select(F.explode(F.array(
        F.struct(F.lit(int(short_days)).alias("window_days"), F.col("s_total").alias("total"),
                 F.col("s_errors").alias("errors"), F.col("s_successes").alias("successes")),
        F.struct(F.lit(int(long_days)).alias("window_days"), F.col("l_total").alias("total"),
                 F.col("l_errors").alias("errors"), F.col("l_successes").alias("successes")),
    )).alias("r")).select("r.*")
    return _with_rate(rows.withColumn("window_days", F.col("window_days").cast("int")))


def failed_series(log: DataFrame, as_of: TimeLike, days: int = 1) -> DataFrame:
    """Distinct real series with at least one ERROR row in the window."""
    return (log.filter(in_window(log, as_of, days) & (F.col("status") == "ERROR")
                       & _is_series(F.col("series_id")))
            .select("series_id").distinct())


def retry_counts(log: DataFrame, as_of: TimeLike, days: int = 1) -> DataFrame:
    """RETRY rows of any status per series in the window."""
    return (log.filter(in_window(log, as_of, days) & (F.col("action") == "RETRY")
                       & F.col("series_id").isNotNull())
            .groupBy("series_id").agg(F.count(F.lit(1)).cast("bigint").alias("retries")))


def retry_eligible(log: DataFrame, as_of: TimeLike, days: int = 1,
                   max_retries: int | None = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Failed series in the window whose RETRY rows number fewer than the budget.

    Both counts come from a single grouped aggregate instead of one count
    query per failed series.  A budget of 0 or None means the default.
    """
    budget = int(max_retries) if max_retries else DEFAULT_MAX_RETRIES
    per_series = (
        log.filter(in_window(log, as_of, days) & _is_series(F.col("series_id")))
        .groupBy("series_id")
        .agg(F.count_if(F.col("status") == "ERROR").cast("bigint").alias("errors"),
             F.count_if(F.col("action") == "RETRY").cast("bigint").alias("retries"))
    )
    return per_series.filter((F.col("errors") > 0) & (F.col("retries") < budget))


def updated_series_count(log: DataFrame, as_of: TimeLike, days: int = 1) -> DataFrame:
    """Exact number of distinct real series with a SUCCESS row in the window."""
    return (log.filter(in_window(log, as_of, days) & (F.col("status") == "SUCCESS")
                       & _is_series(F.col("series_id")))
            .agg(F.count_distinct("series_id").cast("bigint").alias("updated_series")))


def last_success(log: DataFrame) -> DataFrame:
    """Latest SUCCESS timestamp over the whole log, truncated to the second."""
    return log.filter(F.col("status") == "SUCCESS").agg(
        F.date_trunc("second", F.max("timestamp")).cast("timestamp_ntz").alias("last_success"))


def table_counts(metadata: DataFrame | None, values: DataFrame | None, spark=None) -> DataFrame:
    """Row counts of the metadata and values tables; a missing table counts 0."""
    present = metadata if metadata is not None else values
    if present is None and spark is None:
        raise ValueError("table_counts needs a table or a session")
    spark = spark or present.sparkSession
    parts = []
    for name, df in (("metadata_rows", metadata), ("values_rows", values)):
        if df is None:
            parts.append(spark.range(1).select(F.lit(0).cast("bigint").alias(name)))
        else:
            parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias(name)))
    return single_row(parts)


def frequency_distribution(metadata: DataFrame) -> DataFrame:
    """Series per raw frequency text, largest group first.

    Text is grouped as stored (case and padding kept); NULL and '' are
    separate groups, both labelled 'unknown'.  Ties go by frequency
    ascending, NULL last.
    """
    groups = metadata.groupBy("frequency").agg(F.count(F.lit(1)).cast("bigint").alias("series_count"))
    groups = groups.withColumn(
        "label", F.coalesce(F.nullif(F.col("frequency"), F.lit("")), F.lit("unknown")))
    ranked = global_rank(groups, [F.col("series_count").desc(), F.col("frequency").asc_nulls_last()])
    return ranked.select("frequency", "label", "series_count", F.col("rank").cast("int").alias("rank"))


def health_band(summary: DataFrame) -> DataFrame:
    """Band an error summary row: success below 5%, warning below 20%, else error.

    The band is judged on the unrounded rate; the percentage text is the
    rate times 100 with two decimals, the double's exact value rounded half to even.
    """
    rate = F.col("error_rate")
    band = (F.when(rate < HEALTH_WARNING_RATE, "success")
            .when(rate < HEALTH_ERROR_RATE, "warning").otherwise("error"))
    percent = F.concat(F.format_number(rate * 100.0, 2), F.lit("%"))
    return summary.select("error_rate", band.alias("band"), percent.alias("percent"))


def top_errors(log: DataFrame, as_of: TimeLike, days: int = 1, k: int = 10) -> DataFrame:
    """The k most frequent ERROR messages in the window (NULL messages left out)."""
    counts = (log.filter(in_window(log, as_of, days) & (F.col("status") == "ERROR")
                         & F.col("message").isNotNull())
              .groupBy("message").agg(F.count(F.lit(1)).cast("bigint").alias("error_count")))
    ranked = top_k(counts, [F.col("error_count").desc(), F.col("message").asc()], k)
    return ranked.select("rank", "message", "error_count")


def top_error_series(log: DataFrame, as_of: TimeLike, days: int = 1, k: int = 10) -> DataFrame:
    """The k series with the most ERROR rows in the window; SYSTEM counts, NULL does not."""
    counts = (log.filter(in_window(log, as_of, days) & (F.col("status") == "ERROR")
                         & F.col("series_id").isNotNull())
              .groupBy("series_id").agg(F.count(F.lit(1)).cast("bigint").alias("error_count")))
    ranked = top_k(counts, [F.col("error_count").desc(), F.col("series_id").asc()], k)
    return ranked.select("rank", "series_id", "error_count")


def top_updated_series(log: DataFrame, k: int = 10, before: TimeLike | None = None) -> DataFrame:
    """The k real series with the most SUCCESS rows over the whole log.

    A successful retry logs both an UPDATE and a RETRY row, so it counts
    twice.  ``before`` restricts the log to rows stamped before it.
    """
    rows = log.filter((F.col("status") == "SUCCESS") & _is_series(F.col("series_id")))
    if before is not None:
        rows = rows.filter(F.col("timestamp") < ts_lit(before))
    counts = rows.groupBy("series_id").agg(F.count(F.lit(1)).cast("bigint").alias("success_count"))
    ranked = top_k(counts, [F.col("success_count").desc(), F.col("series_id").asc()], k)
    return ranked.select("rank", "series_id", "success_count")


_MSG_COUNT = T.ArrayType(T.StructType([T.StructField("message", T.StringType()),
                                       T.StructField("count", T.LongType())]))
_SERIES_COUNT = T.ArrayType(T.StructType([T.StructField("series_id", T.StringType()),
                                          T.StructField("count", T.LongType())]))


def _as_array(ranked: DataFrame, key: str, count: str, limit: int, schema: T.ArrayType) -> DataFrame:
    """Fold at most ``limit`` ranked rows into one array in rank order (bounded by ``limit``)."""
    arr = F.transform(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), F.col(key), F.col(count)))),
        lambda s: F.struct(s[key].alias(key), s[count].alias("count")))
    folded = ranked.filter(F.col("rank") <= limit).agg(arr.alias("a"))
    return folded.select(F.coalesce(F.col("a"), F.array().cast(schema)).cast(schema).alias("a"))


def error_analysis(log: DataFrame, as_of: TimeLike, days: int = 1, k: int = 10) -> DataFrame:
    """Summary of the window plus its top messages and series as arrays in rank order."""
    summary = error_summary(log, as_of, days)
    msgs = _as_array(top_errors(log, as_of, days, k), "message", "error_count", k, _MSG_COUNT)
    series = _as_array(top_error_series(log, as_of, days, k), "series_id", "error_count", k,
                       _SERIES_COUNT)
    return single_row([summary, msgs.withColumnRenamed("a", "top_errors"),
                       series.withColumnRenamed("a", "top_error_series")])


def error_alert(log: DataFrame, as_of: TimeLike, threshold: int = DEFAULT_ALERT_THRESHOLD,
                k: int = 5) -> DataFrame:
    """One alert row when the last day's error count reaches the threshold, else none.

    The threshold compares the count of ERROR rows, not the rate.
    """
    analysis = error_analysis(log, as_of, 1, k)
    return (analysis.filter(F.col("errors") >= int(threshold))
            .select(ts_lit(to_datetime(as_of)).alias("as_of"), "total", "errors", "successes",
                    "error_rate", "top_errors", "top_error_series"))


def series_stats(metadata: DataFrame | None, values: DataFrame | None,
                 log: DataFrame | None) -> DataFrame:
    """Store summary: row counts, latest success and the frequency mix as an array."""
    counts = table_counts(metadata, values, log.sparkSession if log is not None else None)
    if log is not None:
        last = last_success(log)
    else:
        last = counts.sparkSession.range(1).select(F.lit(None).cast("timestamp_ntz").alias("last_success"))
    freq_type = T.ArrayType(T.StructType([T.StructField("frequency", T.StringType()),
                                          T.StructField("series_count", T.LongType())]))
    if metadata is not None:
        dist = frequency_distribution(metadata)
        # The number of groups is the number of distinct frequency texts of
        # the dimension table; they are folded into the one summary row.
        freqs = dist.agg(F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "frequency", "series_count"))),
            lambda s: F.struct(s["frequency"].alias("frequency"),
                               s["series_count"].alias("series_count"))).alias("frequencies"))
        freqs = freqs.select(F.coalesce("frequencies", F.array().cast(freq_type)).cast(freq_type)
                             .alias("frequencies"))
    else:
        freqs = counts.sparkSession.range(1).select(F.array().cast(freq_type).alias("frequencies"))
    return single_row([counts, last, freqs])


def table_integrity_audit(spark, tables: dict[str, DataFrame | None]) -> DataFrame:
    """One row per expected store table: present, missing required columns, rows, tables_ok.

    Only names are checked: extra columns and column types are ignored.  A
    missing table is reported with an empty column list and 0 rows without
    hiding the other tables' issues.
    """
    rows = []
    count_frames = []
    for name, required in REQUIRED_COLUMNS.items():
        df = tables.get(name)
        if df is None:
            rows.append((name, False, []))
            count_frames.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                                      F.lit(0).cast("bigint").alias("row_count")))
        else:
            have = set(df.columns)
            rows.append((name, True, [c for c in required if c not in have]))
            count_frames.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                                .select(F.lit(name).alias("table_name"), "row_count"))
    ok = all(present and not missing for _, present, missing in rows)
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("present", T.BooleanType()),
                           T.StructField("missing_columns", T.ArrayType(T.StringType()))])
    issues = spark.createDataFrame(rows, schema)
    counts = count_frames[0]
    for c in count_frames[1:]:
        counts = counts.unionByName(c)
    return (issues.join(counts, "table_name")
            .select("table_name", "present", "missing_columns", "row_count",
                    F.lit(ok).alias("tables_ok")))


def series_health(log: DataFrame) -> DataFrame:
    """Per real series over the whole log: successes, errors, retries, last success and error,
    and the errors logged since its last success (all of them if it never succeeded).

    Counts are first taken per series and day, so that a series holding a
    large part of the log is spread over its days; only errors on the day of
    the last success are compared with it one by one.
    """
    rows = log.filter(_is_series(F.col("series_id"))).withColumn("day", F.col("timestamp").cast("date"))
    days = rows.groupBy("series_id", "day").agg(
        F.count_if(F.col("status") == "SUCCESS").alias("successes"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.count_if(F.col("action") == "RETRY").alias("retries"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("timestamp"))).alias("last_success"),
        F.max(F.when(F.col("status") == "ERROR", F.col("timestamp"))).alias("last_error"))
    latest = F.max("last_success").over(Window.partitionBy("series_id"))
    totals = (days.withColumn("latest", latest).groupBy("series_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("successes", "errors", "retries")],
        F.max("last_success").alias("last_success"), F.max("last_error").alias("last_error"),
        F.sum(F.when(F.col("latest").isNull() | (F.col("day") > F.col("latest").cast("date")), F.col("errors"))
              .otherwise(0)).alias("on_later_days")))
    same_day = (rows.filter(F.col("status") == "ERROR").select("series_id", "day", "timestamp")
                .join(totals.select("series_id", F.col("last_success").cast("date").alias("day"), "last_success"),
                      ["series_id", "day"])
                .filter(F.col("timestamp") > F.col("last_success"))
                .groupBy("series_id").agg(F.count("*").alias("on_same_day")))
    since = F.col("on_later_days") + F.coalesce(F.col("on_same_day"), F.lit(0))
    return (totals.join(same_day, "series_id", "left")
            .select("series_id", "successes", "errors", "retries", "last_success", "last_error",
                    since.cast("bigint").alias("errors_since_success")))


def failure_episodes(log: DataFrame) -> DataFrame:
    """How long each series' failures last: one row per run of ERROR rows up to the next SUCCESS row.

    Rows count in the order of (timestamp, id); SYSTEM and NULL series are
    left out.  ``recovered_at`` is NULL while an episode lasts.  The log is cut
    into sorted pieces, and an episode is numbered within its piece plus what
    earlier pieces of its series hold, so a series with most of the log is
    spread over tasks.
    """
    failed, place = F.col("status") == "ERROR", F.struct("timestamp", "id")
    rows = log.filter(_is_series(F.col("series_id")) & F.col("status").isin("ERROR", "SUCCESS")).select(
        "series_id", "timestamp", "id", "action", failed.alias("failed"))
    piece = ["_piece", "series_id"]
    within = Window.partitionBy(*piece).orderBy("timestamp", "id")
    # NULL on a piece's first row, which only the piece before it can judge.
    begins = F.col("failed") & ~F.lag("failed").over(within)
    rows = sorted_pieces(rows, [F.col("series_id"), F.col("timestamp"), F.col("id")]).withColumn("begins", begins)
    pieces = rows.groupBy(*piece).agg(F.count_if("begins").alias("inside"), F.min_by("failed", place).alias("first"),
                                      F.max_by("failed", place).alias("last"))
    earlier = Window.partitionBy("series_id").orderBy("_piece")
    pieces = pieces.withColumn("opens", (F.col("first") & ~F.lag("last", 1, False).over(earlier)).cast("bigint"))
    opened = F.sum(F.col("inside") + F.col("opens")).over(earlier) - F.col("inside")
    running = F.count_if("begins").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (rows.withColumn("_running", running).join(pieces.select(*piece, opened.alias("_opened")), piece)
                .withColumn("episode", F.col("_opened") + F.col("_running")))
    errors = F.when(F.col("failed"), F.col("timestamp"))
    return (numbered.filter(F.col("episode") > 0).groupBy("series_id", "episode").agg(
        F.min(errors).alias("started_at"), F.max(errors).alias("last_error_at"), F.count(errors).alias("errors"),
        F.count_if(F.col("failed") & (F.col("action") == "RETRY")).alias("retries"),
        F.min(F.when(~F.col("failed"), F.col("timestamp"))).alias("recovered_at")))


# The message of a successful update; the number is the points it stored.
STORED_POINTS_PATTERN = r"^Updated with ([0-9]+) data points\z"


def data_integrity_audit(metadata: DataFrame, values: DataFrame, log: DataFrame) -> DataFrame:
    """Series whose stored data disagree: no_metadata, no_values or points_lost; one row per fault.

    points_lost means that the log says a single update stored more points than
    the series now has.  Each table is counted per series before the three are
    brought together in one grouping, so no series' rows meet in one task.
    """
    def part(rows: DataFrame, known: Column, points: Column, logged: Column) -> DataFrame:
        return rows.select("series_id", known.alias("known"), points.cast("bigint").alias("points"),
                           logged.cast("bigint").alias("logged_points"))

    none = F.lit(None)
    logged = log.filter(_is_series(F.col("series_id")) & (F.col("action") == "UPDATE") & (F.col("status") == "SUCCESS"))
    logged = logged.withColumn("n", F.regexp_extract("message", STORED_POINTS_PATTERN, 1).try_cast("bigint"))
    series = (part(metadata, F.lit(True), none, none)
              .unionByName(part(values.groupBy("series_id").count(), F.lit(False), F.col("count"), none))
              .unionByName(part(logged.groupBy("series_id").agg(F.max("n").alias("n")), F.lit(False), none, F.col("n")))
              .groupBy("series_id").agg(F.max("known").alias("known"), F.coalesce(F.max("points"), F.lit(0)).alias("points"),
                                        F.max("logged_points").alias("logged_points")))
    points, claimed = F.col("points"), F.col("logged_points")
    faults = {"no_metadata": ~F.col("known") & ((points > 0) | claimed.isNotNull()),
              "no_values": F.col("known") & (points == 0), "points_lost": claimed > points}
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in faults.items()]))
    return series.select("series_id", F.explode(found).alias("fault"), "points", "logged_points")


def error_cause(message: Column) -> Column:
    """What an error message says, without its retry prefix, further lines and anything with a digit."""
    first_line = F.split(F.regexp_replace(F.coalesce(message, F.lit("")), "^Retry failed: ", ""), "[\n\r]", 2)[0]
    return F.trim(F.regexp_replace(first_line, "[^ ]*[0-9][^ ]*", "#"))


def error_causes(log: DataFrame) -> DataFrame:
    """All errors by cause, and how many cleared at the series' next attempt.

    The next attempt is all rows of the series at its next later timestamp; one
    success among them clears the error, none repeats it.  Moments of a series
    are followed across sorted pieces, so no series has to fit in one task.
    """
    rows = log.filter(_is_series(F.col("series_id")))
    moments = rows.groupBy("series_id", "timestamp").agg(F.max(F.col("status") == "SUCCESS").alias("good"))
    pieces = sorted_pieces(moments, [F.col("series_id"), F.col("timestamp")])
    firsts = pieces.groupBy("series_id", "_piece").agg(F.min_by("good", "timestamp").alias("first"))
    later = F.lead("first").over(Window.partitionBy("series_id").orderBy("_piece"))
    within = Window.partitionBy("_piece", "series_id").orderBy("timestamp")
    followed = (pieces.withColumn("next", F.lead("good").over(within))
                .join(firsts.select("series_id", "_piece", later.alias("later")), ["_piece", "series_id"])
                .select("series_id", "timestamp", F.coalesce("next", "later").alias("next")))
    errors = (rows.filter(F.col("status") == "ERROR").groupBy("series_id", "timestamp", error_cause(F.col("message")).alias("cause"))
              .agg(F.count(F.lit(1)).alias("n")).join(followed, ["series_id", "timestamp"]))
    return errors.groupBy("cause").agg(
        F.sum("n").alias("errors"), F.countDistinct("series_id").alias("series"), F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"), F.sum(F.when(F.col("next"), F.col("n")).otherwise(0)).alias("cleared"),
        F.sum(F.when(~F.col("next"), F.col("n")).otherwise(0)).alias("repeated"))
