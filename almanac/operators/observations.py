"""Observation CSV payloads: unwrap, split into lines, coerce values, compare with the store.

A payload is one row; its lines are an array inside that row, so a payload
is parsed where it was read, without a shuffle.  Only the last step, one
row per ``(series_id, date)``, groups rows, with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.pages import is_blocked, usable
from almanac.sources.landed import landed_page_scan

# Entities decoded in a payload, in this order, before tags are stripped.
PAYLOAD_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"), ("&quot;", '"'), ("&apos;", "'")]

# Value texts read as a missing observation (kept as a NULL value).
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# A decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _strip(col: Column) -> Column:
    """Trim all white space (tabs and line breaks included), not only spaces."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def unwrap_payload(body: Column) -> Column:
    """Plain CSV text of a landed CSV body.

    An HTML body gives the content of its first ``<pre>``, or else of its
    ``<body>``; a missing closing marker keeps the whole body.  Entities are
    then decoded before tags are stripped, so ``&lt;x&gt;`` disappears and
    ``&amp;lt;`` becomes ``&lt;``.
    """
    pre = r"(?s)<pre[^>]*>(.*?)</pre>"
    inner = r"(?s)<body[^>]*>(.*?)</body>"
    html = (F.when(body.contains("<pre"),
                   F.when(body.rlike(pre), F.regexp_extract(body, pre, 1)).otherwise(body))
            .otherwise(F.when(body.rlike(inner), F.regexp_extract(body, inner, 1)).otherwise(body)))
    text = F.when(body.contains("<html"), html).otherwise(body)
    for entity, char in PAYLOAD_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return _strip(F.regexp_replace(text, r"<[^>]*>", ""))


def payload_unwrap(csv_pages: DataFrame) -> DataFrame:
    """Usable CSV bodies as plain CSV text, keyed by ``fetch_id``."""
    return usable(csv_pages, "csv").select("fetch_id", unwrap_payload(F.col("body")).alias("payload"))


def _split_lines(payload: Column) -> Column:
    lines = F.split(F.regexp_replace(payload, "^\ufeff", ""), r"\r?\n", -1)
    return F.filter(lines, lambda ln: ~ln.rlike(r"^\s*$"))


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``lines`` (data lines), ``payload_error`` and ``payload_ok`` to rows with a ``payload``.

    The first non-blank line is the header whatever it says.  A payload
    fails when it has no data line, when its header has one field, or when
    any data line has more fields than the header; ``payload_error`` says
    which.  Lambdas only see their own line, so a payload is split once and
    each line once, whatever its length.
    """
    widths = F.transform("lines", lambda ln: F.size(_fields(ln)))
    return (payloads.withColumn("_all", _split_lines(F.col("payload")))
            .withColumn("lines", F.when(F.size("_all") > 1, F.slice("_all", 2, F.size("_all")))
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("_hdr", F.size(_fields(F.element_at("_all", 1))))
            .withColumn("_widest", F.array_max(widths))
            .withColumn("payload_error",
                        F.when(F.size("lines") == 0, F.lit("no observations in payload"))
                        .when(F.col("_hdr") <= 1, F.lit("payload has a single column"))
                        .when(F.col("_widest") > F.col("_hdr"),
                              F.lit("payload line has more fields than its header")))
            .withColumn("payload_ok", F.col("payload_error").isNull())
            .drop("_all", "_hdr", "_widest"))


def explode_lines(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per data line of the payloads that parsed: line_no, date_text, value_text.

    A failed payload contributes an empty array instead of being filtered
    out, so the parse is not repeated inside a pushed-down filter.  Lines are
    cut into their cells before they become rows, for the same reason.
    """
    good = F.when(F.col("payload_ok"), F.col("lines")).otherwise(F.array().cast("array<string>"))
    cells = F.transform(F.transform(good, _fields), lambda fields: F.struct(
        _strip(F.element_at(fields, 1)).alias("date_text"),
        _strip(F.try_element_at(fields, F.lit(2))).alias("value_text")))
    return (parsed.select(*keep, F.posexplode(cells).alias("_i", "_cells"))
            .select(*keep, (F.col("_i") + 1).cast("int").alias("line_no"), "_cells.date_text", "_cells.value_text"))


def observation_csv_parse(csv_pages: DataFrame) -> DataFrame:
    """Dated lines of every usable CSV payload, date and value read by position."""
    return explode_lines(parse_payloads(payload_unwrap(csv_pages)), ["fetch_id"])


def coerce_value(text: Column) -> tuple[Column, Column]:
    """(value, kept) of a value text: missing tokens give NULL and are kept; numbers parse."""
    missing = text.isNull() | text.isin(MISSING_TOKENS)
    number = text.rlike(NUMBER_PATTERN)
    value = F.when(~missing & number, text.try_cast("double"))
    return value, missing | number


def parse_date(text: Column) -> Column:
    """A valid yyyy-MM-dd calendar date, else NULL."""
    return F.when(text.rlike(DATE_PATTERN) & (F.length(text) == 10), text.try_cast("date"))


def coerce_lines(lines: DataFrame) -> DataFrame:
    value, kept = coerce_value(F.col("value_text"))
    return lines.withColumn("value", value).withColumn("_kept", kept).withColumn(
        "date", parse_date(F.col("date_text")))


def observation_value_coerce(csv_pages: DataFrame) -> DataFrame:
    """Parsed lines with a double value; lines with other text are dropped."""
    return (coerce_lines(observation_csv_parse(csv_pages)).filter(F.col("_kept"))
            .select("fetch_id", "line_no", "date", "value"))


def series_id_of_csv(url: Column) -> Column:
    """The ``id`` query parameter of a CSV download URL."""
    return F.regexp_extract(url, r"[?&]id=([^&#]*)", 1)


def run_payloads(scanned: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Usable, non-blocked CSV pages of a scanned run, parsed: one row per payload, with the columns ``also``."""
    pages = usable(scanned, "csv").filter(~is_blocked(F.col("body")))
    return parse_payloads(pages.select("fetch_id", *also, series_id_of_csv(F.col("url")).alias("series_id"),
                                       unwrap_payload(F.col("body")).alias("payload")))


def observation_lines(parsed: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Every data line of the parsed payloads with its date, value and keep flag."""
    return coerce_lines(explode_lines(parsed, ["fetch_id", *also, "series_id"]))


def observations_from_lines(lines: DataFrame, also: tuple[str, ...] = (), one_payload: bool = False) -> DataFrame:
    """Stored-shape observations: one per (series_id, date) and ``also``, the last line of a date wins.

    With ``one_payload``, no series has more than one, so line numbers alone
    give the order; Spark then aggregates by hash, without sorting the lines.
    """
    order = F.col("line_no") if one_payload else F.struct("fetch_id", "line_no")
    good = lines.filter(F.col("_kept") & F.col("date").isNotNull())
    return (good.groupBy(*also, "series_id", "date")
            .agg(F.max_by("value", order).alias("value"))
            .select(*also, "series_id", "date", "value"))


def observation_extract(scanned: DataFrame) -> DataFrame:
    """A run's CSV payloads as stored-shape observations, ready to upsert."""
    return observations_from_lines(observation_lines(run_payloads(scanned)))


def observation_rejects(scanned: DataFrame) -> DataFrame:
    """Every dropped line (bad_date, bad_value) and failed payload (line_no 0) of a run."""
    parsed = run_payloads(scanned)
    lines = observation_lines(parsed)
    bad = lines.filter(F.col("date").isNull() | ~F.col("_kept")).select(
        "fetch_id", "series_id", "line_no", "date_text", "value_text",
        F.when(F.col("date").isNull(), "bad_date").otherwise("bad_value").alias("reason"))
    failed = parsed.filter(~F.col("payload_ok")).select(
        "fetch_id", "series_id", F.lit(0).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("date_text"), F.lit(None).cast("string").alias("value_text"),
        F.lit("failed_payload").alias("reason"))
    return bad.unionByName(failed)


def observation_delta(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming points that are new or whose value changed (NULL compared as a value)."""
    old = stored.select("series_id", "date", F.col("value").alias("old_value"),
                        F.lit(True).alias("_stored"))
    joined = incoming.join(old, ["series_id", "date"], "left")
    change = F.when(F.col("_stored").isNull(), "new").when(
        ~F.col("value").eqNullSafe(F.col("old_value")), "changed")
    return (joined.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("series_id", "date", "value", "old_value", "change"))


def observation_revisions(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Every version of each observation: the stored value, then what each run's downloads changed.

    A value equal to the version before it (NULL equals NULL, NaN counts as
    NULL) is no new version; a return to an earlier value is one.  ``run_id``
    is the run that first showed a version, NULL for the stored value.  The
    windows hold one observation each, so at most one row per run.
    """
    run = ("run_id",)
    shown = observations_from_lines(observation_lines(run_payloads(landed_page_scan(pages, each_run=True), run), run), run)
    first = stored.dropDuplicates(["series_id", "date"]).withColumn("run_id", F.lit(None).cast("bigint"))
    rows = shown.unionByName(first.select(*shown.columns)).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))
    order = Window.partitionBy("series_id", "date").orderBy(F.col("run_id").asc_nulls_first())
    before = F.lag(F.struct("value")).over(order)
    versions = (rows.withColumn("_before", before)
                .filter(F.col("_before").isNull() | ~F.col("value").eqNullSafe(F.col("_before.value"))))
    return versions.select("series_id", "date", F.row_number().over(order).alias("version"), "value", "run_id",
                           F.lead(F.lit(True)).over(order).isNull().alias("latest"))
