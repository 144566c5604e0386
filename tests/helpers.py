"""Small hand-built inputs for operator tests.

All page bodies, ids and log messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from almanac.sources.tables import (CATALOG_SCHEMA, LANDED_PAGES_SCHEMA, SERIES_METADATA_SCHEMA,
                                    SERIES_VALUES_SCHEMA, UPDATE_LOG_SCHEMA)

BASE = "https://stats.example"
PAGE_FMT = BASE + "/series/%s"
CSV_FMT = BASE + "/graph/series.csv?id=%s"
AS_OF = "2025-01-01 00:00:00"
T0 = dt.datetime(2024, 12, 31, 1, 0, 0)


def pages(spark, rows):
    """rows: (fetch_id, url, kind, body, fetch_error) or with run_id, attempt, fetched_at."""
    full = []
    for r in rows:
        if len(r) == 5:
            fid, url, kind, body, err = r
            full.append((fid, 1, url, kind, 1, T0 + dt.timedelta(minutes=fid), body, err))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, LANDED_PAGES_SCHEMA)


def metadata(spark, rows):
    """rows: (series_id, frequency, last_checked, last_updated) plus defaults."""
    full = [(sid, f"title {sid}", freq, "", None, stamp, checked, "pub", "", "note")
            for sid, freq, checked, stamp in rows]
    return spark.createDataFrame(full, SERIES_METADATA_SCHEMA)


def values(spark, rows):
    return spark.createDataFrame(rows, SERIES_VALUES_SCHEMA)


def log(spark, rows):
    """rows: (id, timestamp, series_id, action, status, message)."""
    return spark.createDataFrame(rows, UPDATE_LOG_SCHEMA)


def catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def series_page_div(title, freq=None, units=None, updated=None, source=None, extra=""):
    parts = [f"<html><head><title>{title} | portal</title>",
             "<script>var t = '<div>Frequency:</div><div>Annual</div>';</script></head><body>",
             "<!-- <h1>cached header</h1> -->", f"<h1>{title}</h1><div class=\"meta\">"]
    if freq is not None:
        parts.append(f"<div>Frequency:</div><div>{freq}</div>")
    if units is not None:
        parts.append(f"<div>Units:</div><div>{units}</div>")
    if updated is not None:
        parts.append(f"<div>Updated: {updated}</div>")
    if source is not None:
        parts.append(f"<p>Source: {source}</p>")
    parts.append(f"</div>{extra}</body></html>")
    return "\n".join(parts)


def series_page_spans(title, labels, item=None):
    spans = "".join(f'<span class="series-meta-label">{k}</span>'
                    f'<span class="series-meta-value">{v}</span>' for k, v in labels)
    item_html = f'<div class="series-meta-item">{item}</div>' if item else ""
    return (f'<html><body><h1 class="series-title">{title}</h1>'
            f'<div class="series-meta">{spans}</div>{item_html}</body></html>')


def csv_body(sid, lines, header=None):
    head = header if header is not None else f"observation_date,{sid}"
    return "\n".join([head, *lines]) + "\n"
