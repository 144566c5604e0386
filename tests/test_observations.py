import datetime as dt

from pyspark.sql import functions as F

from almanac.operators import observations as O
from almanac.sources.landed import landed_page_scan
from tests.helpers import CSV_FMT, csv_body, pages, values


def _csv(spark, bodies):
    return pages(spark, [(i + 1, CSV_FMT % f"S{i + 1}", "csv", b, None) for i, b in enumerate(bodies)])


def test_unwrap_decodes_before_stripping(spark):
    df = _csv(spark, ["a&lt;x&gt;b", "&amp;quot;", "&amp;lt;",
                      "<html><body><pre>DATE,VALUE\n2024-01-01,1</pre></body></html>",
                      "<html><body>DATE,VALUE<br>\n2024-01-01,2\n</body></html>",
                      "<html><body><pre>DATE,VALUE\n2024-01-01,3"])
    got = {r.fetch_id: r.payload for r in O.payload_unwrap(df).collect()}
    assert got[1] == "ab"
    assert got[2] == '"'
    assert got[3] == "&lt;"
    assert got[4] == "DATE,VALUE\n2024-01-01,1"
    assert got[5] == "DATE,VALUE\n2024-01-01,2"
    assert got[6] == "DATE,VALUE\n2024-01-01,3"


def test_failed_payloads_give_no_lines(spark):
    df = _csv(spark, ["DATE,VALUE\n", "DATE\n2024-01-01\n", "DATE,VALUE\n2024-01-01,1,9\n",
                      "﻿DATE,VALUE\r\n\r\n2024-01-01,5\r\n2024-01-02\r\n"])
    rows = O.observation_csv_parse(df).collect()
    assert {r.fetch_id for r in rows} == {4}
    by_line = {r.line_no: (r.date_text, r.value_text) for r in rows}
    assert by_line == {1: ("2024-01-01", "5"), 2: ("2024-01-02", None)}


def test_value_coercion(spark):
    lines = ["2024-01-01,1.5", "2024-01-02,1e3", "2024-01-03,", "2024-01-04,NA", "2024-01-05,NaN",
             "2024-01-06,.", "2024-01-07,1d", "2024-01-08,-2", "2024-02-30,4", "12/31/2023,5",
             "2024-01-09,#N/A"]
    df = _csv(spark, [csv_body("S1", lines)])
    got = {r.line_no: (r.date, r.value) for r in O.observation_value_coerce(df).collect()}
    assert got[1] == (dt.date(2024, 1, 1), 1.5)
    assert got[2] == (dt.date(2024, 1, 2), 1000.0)
    assert got[3][1] is None and got[4][1] is None and got[5][1] is None and got[11][1] is None
    assert 6 not in got and 7 not in got
    assert got[8][1] == -2.0
    assert got[9] == (None, 4.0) and got[10] == (None, 5.0)


def test_extract_and_rejects(spark):
    body = csv_body("S1", ["2024-01-01,1", "2024-01-01,2", "2024-01-02,", "2024-01-03,x",
                           "2024-02-30,7"])
    df = pages(spark, [(1, CSV_FMT % "S1", "csv", body, None),
                       (2, CSV_FMT % "S2", "csv", "DATE\n2024-01-01\n", None),
                       (3, CSV_FMT % "S3", "csv", "<h1>Access Denied</h1>", None)])
    scanned = landed_page_scan(df)
    obs = {(r.series_id, r.date): r.value for r in O.observation_extract(scanned).collect()}
    assert obs == {("S1", dt.date(2024, 1, 1)): 2.0, ("S1", dt.date(2024, 1, 2)): None}
    rej = {(r.series_id, r.line_no, r.reason) for r in O.observation_rejects(scanned).collect()}
    assert rej == {("S1", 4, "bad_value"), ("S1", 5, "bad_date"), ("S2", 0, "failed_payload")}


def test_delta_compares_null_as_value(spark):
    d = dt.date(2024, 1, 1)
    stored = values(spark, [("A", d, 1.0), ("B", d, None), ("C", d, None), ("D", d, 2.0)])
    incoming = values(spark, [("A", d, 1.0), ("B", d, None), ("C", d, 3.0), ("D", d, None),
                              ("E", d, 5.0)])
    got = {r.series_id: (r.old_value, r.change) for r in O.observation_delta(incoming, stored).collect()}
    assert got == {"C": (None, "changed"), "D": (2.0, "changed"), "E": (None, "new")}


def test_only_whole_calendar_dates_parse(spark):
    texts = ["0000-01-01", "2024-02-29", "2023-02-29", "2024-1-1", "2024-01-01\n", "2024-01-01 00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", O.parse_date(F.col("t")).cast("string").alias("d")).collect()}
    assert {t for t, d in got.items() if d is not None} == {"0000-01-01", "2024-02-29"}
