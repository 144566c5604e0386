"""Revisions, failure episodes, stored-data faults, catalog changes and the monthly panel."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from almanac.operators import catalog as C
from almanac.operators import monitor as M
from almanac.operators import observations as O
from almanac.operators.panel import monthly_panel, observation_gaps
from almanac.sources.landed import landed_page_scan
from tests.helpers import BASE, CSV_FMT, T0, catalog, csv_body, log, metadata, pages, values

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_a_return_to_an_earlier_value_is_a_new_version(spark):
    stored = values(spark, [("A", D1, 1.0), ("A", D1, 1.0), ("A", D2, math.nan), ("a", D1, 4.0)])
    shown = {10: ["2024-01-01,2", "2024-02-01,NA"], 20: ["2024-01-01,2"], 30: ["2024-01-01,1", "2024-02-01,3", "2024-03-01,9"]}
    landed = [(run, run, CSV_FMT % "A", "csv", 1, T0, csv_body("A", lines), None) for run, lines in shown.items()]
    rows = O.observation_revisions(stored, pages(spark, landed)).collect()
    got = sorted((r.series_id, r.date, r.version, r.value, r.run_id, r.latest) for r in rows)
    assert got == [("A", D1, 1, 1.0, None, False), ("A", D1, 2, 2.0, 10, False), ("A", D1, 3, 1.0, 30, True),
                   ("A", D2, 1, None, None, False), ("A", D2, 2, 3.0, 30, True),
                   ("A", dt.date(2024, 3, 1), 1, 9.0, 30, True), ("a", D1, 1, 4.0, None, True)]


def _episodes_by_loop(rows):
    out, state = [], {}
    for _, at, series, action, status, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        if series in (None, "SYSTEM"):
            continue
        count, current = state.get(series, (0, None))
        if status == "ERROR":
            if current is None:
                count, current = count + 1, [series, count + 1, at, at, 0, 0, None]
                out.append(current)
            current[3], current[4], current[5] = at, current[4] + 1, current[5] + (action == "RETRY")
        elif current is not None:
            current[6], current = at, None
        state[series] = (count, current)
    return sorted(map(tuple, out), key=repr)


def test_episodes_equal_a_plain_loop_when_one_series_holds_most_rows(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=draw.randrange(900)), draw.choice(["HOT"] * 8 + ["A", "a", None, "SYSTEM"]),
             draw.choice(["UPDATE", "RETRY"]), draw.choice(["ERROR", "ERROR", "SUCCESS"]), "made up") for i in range(3000)]
    found = M.failure_episodes(log(spark, rows).repartition(6)).collect()
    assert sorted(map(tuple, found), key=repr) == _episodes_by_loop(rows)


def test_each_fault_and_a_series_with_two(spark):
    meta = metadata(spark, [(s, "Daily", None, None) for s in ("SOUND", "EMPTY", "LOST", "NEVER")])
    stored = values(spark, [("SOUND", D1, None), ("LOST", D1, 1.0), ("ALONE", D1, 1.0)])

    def said(i, series, message, action="UPDATE", status="SUCCESS"):
        return (i, T0, series, action, status, message)

    entries = log(spark, [said(1, "SOUND", "Updated with 1 data points"), said(2, "EMPTY", "Updated with 7 data points"),
                          said(3, "LOST", "Updated with 2 data points"), said(4, "LOST", "Updated with 2 data points"),
                          said(5, "GHOST", "Updated with 0 data points"), said(6, "SYSTEM", "Updated with 9 data points"),
                          said(7, "SOUND", "Updated with 9 data points again"), said(8, "SOUND", "Updated with 9 data points\n"),
                          said(9, "SOUND", "Updated with 9 data points", action="RETRY"), said(10, None, "Updated with 9 data points")])
    got = sorted(tuple(r) for r in M.data_integrity_audit(meta, stored, entries).collect())
    assert got == [("ALONE", "no_metadata", 1, None), ("EMPTY", "no_values", 0, 7), ("EMPTY", "points_lost", 0, 7),
                   ("GHOST", "no_metadata", 0, 0), ("LOST", "points_lost", 1, 2), ("NEVER", "no_values", 0, None)]


def test_panel_leaves_out_missing_values_and_divides_by_the_year_before(spark):
    stored = values(spark, [("A", dt.date(2023, 1, 5), 2.0), ("A", dt.date(2023, 1, 9), 4.0), ("A", dt.date(2024, 1, 2), 6.0),
                            ("A", dt.date(2024, 2, 2), 6.0), ("A", dt.date(2024, 1, 3), math.nan), ("A", dt.date(2024, 3, 3), None),
                            ("Z", dt.date(2023, 1, 1), 0.0), ("Z", dt.date(2024, 1, 1), 5.0)])
    rows = monthly_panel(stored, metadata(spark, [("A", "Daily", None, None), ("NONE", "Daily", None, None)])).collect()
    got = sorted((r.series_id, r.month, r.frequency, r.observations, r.value, r.year_ratio) for r in rows)
    assert got == [("A", dt.date(2023, 1, 1), "Daily", 2, 3.0, None), ("A", dt.date(2024, 1, 1), "Daily", 1, 6.0, 2.0),
                   ("A", D2, "Daily", 1, 6.0, None), ("Z", dt.date(2023, 1, 1), None, 1, 0.0, None),
                   ("Z", dt.date(2024, 1, 1), None, 1, 5.0, None)]


def _category(series=(), below=(), further=None):
    links = "".join(f'<a href="/series/{s}">{s}</a>' for s in series) + "".join(f'<a href="/categories/{c}">{c}</a>' for c in below)
    return f"<body>{links}" + (f'<ul class="pagination"><a href="{further}">Next</a></ul>' if further else "") + "</body>"


def test_a_failed_third_page_leaves_its_series_unseen(spark):
    root = BASE + "/categories"
    bodies = {root: _category(below=[1, 2, 3]), root + "/1": _category(["KEPT", "NEW"], further="/categories/1?p=2"),
              root + "/1?p=2": _category(further="/categories/1?p=3"), root + "/1?p=3": None,
              root + "/2": _category(["OTHER"], further="/categories/2?p=2"), root + "/2?p=2": _category(further="/categories/2"),
              root + "/3": _category()}
    landed = pages(spark, [(i, url, "category", body, None if body else "timeout") for i, (url, body) in enumerate(bodies.items(), 1)])
    graph = C.CrawlGraph(landed_page_scan(landed), BASE)
    walk = C.category_reachability(graph, root)
    read = C.fully_read(graph, walk)
    assert {r.url[len(root):]: r.read for r in read.collect()} == {
        "": True, "/1": False, "/1?p=2": False, "/1?p=3": False, "/2": True, "/2?p=2": True, "/3": True}
    saved = catalog(spark, [(1, "KEPT", "old name", "u1", root + "/1"), (2, "LATE", "late", "u2", root + "/1"),
                            (3, "GONE", "gone", "u3", root + "/3"), (4, "BOTH", "both", "u4", root + "/3"),
                            (5, "BOTH", "both", "u4", root + "/1"), (6, "AWAY", "away", "u6", root + "/99"), (7, "", "none", "u7", root)])
    changes = C.catalog_changes(saved, C.catalog_from_walk(graph, walk), read)
    assert {r.series_id: (r.status, r.name) for r in changes.collect()} == {
        "KEPT": ("listed", "KEPT"), "NEW": ("added", "NEW"), "OTHER": ("added", "OTHER"), "GONE": ("removed", "gone"),
        "LATE": ("unseen", "late"), "BOTH": ("unseen", "both"), "AWAY": ("unseen", "away")}
    assert changes.where(F.col("series_id") == "GONE").first().source_category == root + "/3"


def test_gaps_follow_the_calendar_of_each_frequency(spark):
    meta = metadata(spark, [("DAY", "Daily, 7-Day", None, None), ("HALF", "Semiannual", None, None), ("TWO", "BIWEEKLY", None, None),
                            ("OTHER", "5 Year", None, None)])
    def on(series, *days):
        return [(series, dt.date.fromisoformat(day), value) for day, value in days]

    stored = values(spark, [*on("DAY", ("1969-12-22", 1.0), ("1970-01-05", 1.0), ("1970-01-11", None), ("1970-01-12", None), ("1970-01-20", math.nan),
                                ("1970-01-26", 2.0), ("1970-03-01", None)),
                            *on("HALF", ("2020-06-30", 1.0), ("2022-01-01", 1.0)), *on("TWO", ("2020-11-30", 1.0), ("2021-02-01", 1.0)),
                            *on("OTHER", ("2000-01-01", 1.0), ("2020-01-01", 1.0)), *on("ALONE", ("2000-01-01", 1.0), ("2020-01-01", 1.0))])
    got = sorted((r.series_id, str(r.gap_start), str(r.gap_end), r.periods, r.empty_rows) for r in observation_gaps(stored, meta).collect())
    assert got == [("DAY", "1969-12-29", "1970-01-04", 1, 0), ("DAY", "1970-01-12", "1970-01-25", 2, 2),
                   ("HALF", "2020-07-01", "2021-12-31", 3, 0), ("TWO", "2020-12-01", "2021-01-31", 2, 0)]


def test_causes_lose_their_numbers_and_clear_at_the_next_moment(spark):
    def at(i, minute, status, message, series="A"):
        return (i, T0 + dt.timedelta(minutes=minute), series, "UPDATE", status, message)

    rows = [at(1, 0, "ERROR", "HTTP 503 after 3s\n  at x1"), at(2, 1, "ERROR", "Retry failed: HTTP 429 after 9s"), at(3, 1, "ERROR", None),
            at(4, 2, "ERROR", "HTTP 500 after 1s"), at(5, 2, "SUCCESS", "ok"), at(6, 3, "ERROR", "timeout "), at(7, 0, "ERROR", "timeout", "B"),
            at(8, 5, "SUCCESS", "ok", "B"), at(9, 9, "ERROR", "timeout", "SYSTEM"), at(10, 9, "ERROR", "timeout", None)]
    got = {r.cause: (r.errors, r.series, r.cleared, r.repeated) for r in M.error_causes(log(spark, rows).repartition(4)).collect()}
    assert got == {"HTTP # after #": (3, 1, 1, 2), "": (1, 1, 1, 0), "timeout": (2, 2, 1, 0)}
