"""Field extractors of series pages and the metadata row a refresh stores.

Each extractor is a projection of ``series_page_fields``, which reads every
field off a page's parsed elements without a shuffle; fields not asked for
are not computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.timeutil import TimeLike, ts_lit
from almanac.operators.pages import is_blocked, last_segment, series_page_fields, usable


def title_extract(pages: DataFrame) -> DataFrame:
    return series_page_fields(pages).select("fetch_id", "title")


def frequency_extract(pages: DataFrame) -> DataFrame:
    return series_page_fields(pages).select("fetch_id", "frequency", "frequency_origin")


def units_extract(pages: DataFrame) -> DataFrame:
    return series_page_fields(pages).select("fetch_id", "units", "units_origin")


def seasonal_adjustment_extract(pages: DataFrame, literal: bool = False) -> DataFrame:
    return series_page_fields(pages, literal=literal).select("fetch_id", "seasonal_adjustment")


def last_updated_extract(pages: DataFrame) -> DataFrame:
    return series_page_fields(pages).select("fetch_id", "last_updated")


def data_source_extract(pages: DataFrame) -> DataFrame:
    return series_page_fields(pages).select("fetch_id", "data_source")


def meta_label_pivot(pages: DataFrame) -> DataFrame:
    return series_page_fields(pages).select(
        "fetch_id", F.col("meta_frequency").alias("frequency"), F.col("meta_units").alias("units"),
        F.col("meta_seasonal_adjustment").alias("seasonal_adjustment"),
        F.col("meta_last_updated").alias("last_updated"),
        F.col("meta_data_source").alias("data_source"))


def web_stamp_extract(pages: DataFrame) -> DataFrame:
    return series_page_fields(pages).select("fetch_id", "url", "web_stamp")


def usable_series_pages(scanned: DataFrame) -> DataFrame:
    """Series pages that loaded and are not access-denied pages."""
    return usable(scanned, "series").filter(~is_blocked(F.col("body")))


def record_defaults(scanned: DataFrame, as_of: TimeLike, publisher: str) -> DataFrame:
    """The metadata row a refresh stores for each usable series page of a run.

    Title comes from the page heading, the other fields from the label
    pivot (NULL where no label was found); ``source`` is the publisher,
    ``last_checked`` the run clock and ``notes`` NULL.
    """
    fields = series_page_fields(usable_series_pages(scanned))
    return fields.select(
        last_segment(F.col("url")).alias("series_id"), "title",
        F.col("meta_frequency").alias("frequency"), F.col("meta_units").alias("units"),
        F.col("meta_seasonal_adjustment").alias("seasonal_adjustment"),
        F.col("meta_last_updated").alias("last_updated"),
        ts_lit(as_of).alias("last_checked"), F.lit(publisher).alias("source"),
        F.col("meta_data_source").alias("data_source"),
        F.lit(None).cast("string").alias("notes"))
