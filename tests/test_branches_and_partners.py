"""Coverage of category branches, fetch pace and similar series."""

import datetime as dt
import random

import numpy as np

from almanac.operators import catalog as C
from almanac.operators.coverage import catalog_coverage
from almanac.operators.pacing import fetch_pacing
from almanac.operators.similarity import correlations, similar_series
from almanac.sources.landed import landed_page_scan
from tests.helpers import BASE, T0, metadata, pages, values

ROOT = BASE + "/categories"


def _category(series=(), below=(), further=None):
    links = "".join(f'<a href="/series/{s}">{s}</a>' for s in series) + "".join(f'<a href="/categories{c}">{c}</a>' for c in below)
    return f"<body>{links}" + (f'<ul class="pagination"><a href="/categories{further}">Next</a></ul>' if further else "") + "</body>"


def test_branches_count_each_series_once_and_keep_their_first_parent(spark):
    bodies = {"": _category(["TOP"], ["/1", "/2"]), "/1": _category(["A", "B"], ["/3", ""], "/1?p=2"), "/1?p=2": _category(["A", "C"], ["/4"]),
              "/2": _category(["B"], ["/1", "/3", "/5"]), "/3": _category(["A", "a"], ["/1", "/6"]), "/4": None, "/5": _category(),
              "/6": _category(["D"], further="/6?p=2"), "/9": _category(["AWAY"])}
    landed = pages(spark, [(i, ROOT + url, "category", body, None if body else "timeout") for i, (url, body) in enumerate(bodies.items(), 1)])
    graph = C.CrawlGraph(landed_page_scan(landed), BASE)
    day = dt.date(2024, 1, 1)
    found = catalog_coverage(graph, C.category_reachability(graph, ROOT), metadata(spark, [(s, "Daily", None, None) for s in "ABX"]),
                             values(spark, [("a", day, None), ("A", day, 1.0), ("A", dt.date(2024, 2, 1), 1.0)])).collect()
    short = {r.category[len(ROOT):]: (r.parent and r.parent[len(ROOT):], r.depth, r.series, r.stored, r.with_values, r.unread_pages) for r in found}
    assert short == {"": (None, 0, 6, 2, 2, 2), "/1": ("", 1, 5, 2, 2, 2), "/2": ("", 1, 1, 1, 0, 0), "/3": ("/1", 2, 3, 1, 2, 1),
                     "/4": ("/1", 2, 0, 0, 0, 1), "/5": ("/2", 2, 0, 0, 0, 0), "/6": ("/3", 3, 1, 0, 0, 1)}


def test_pace_counts_the_run_s_last_minute_without_its_far_end(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice([1, 1, 1, 2]), f"u{i}", draw.choice(["csv", "series"]), 1, T0 + dt.timedelta(seconds=draw.randrange(400)),
             *draw.choice([("text", None), ("Access Denied", None), (None, None), ("Access Denied", "reset")])) for i in range(300)]
    expected = {}
    for _, run, _, kind, _, at, body, error in rows:
        pace = sum(r[1] == run and at - dt.timedelta(seconds=60) < r[5] <= at for r in rows)
        outcome = 1 if error or body is None else 2 if body == "Access Denied" else 3
        counts = expected.setdefault((kind, pace), [0, 0, 0, 0])
        counts[0] += 1
        counts[outcome] += 1
    got = {(r.kind, r.pace): [r.fetches, r.failed, r.blocked, r.loaded] for r in fetch_pacing(pages(spark, rows).repartition(4)).collect()}
    assert got == expected


def test_partners_over_several_blocks_equal_a_plain_loop(spark):
    draw = np.random.default_rng(2)
    months = [dt.date(2010 + m // 12, m % 12 + 1, 1) for m in range(60)]
    lines = {f"S{i:02}": np.where(draw.random(60) < 0.2, np.nan, draw.normal(1, 0.1, 60).round(6)) for i in range(30)}
    lines["s00"] = lines["S00"]
    lines["FLAT"], lines["STEP"] = np.ones(60), np.r_[np.full(59, 1.0), 5.0]
    lines["SHORT"] = np.r_[np.full(25, np.nan), lines["S01"][25:]]
    lines["HUGE"] = np.r_[lines["S02"][:59], 1e9]
    panel = spark.createDataFrame([(s, m, float(x)) for s, line in lines.items() for m, x in zip(months, line, strict=True)],
                                  "series_id string, month date, year_ratio double")
    expected = {}
    for s, x in lines.items():
        partners = []
        for other, y in lines.items():
            both = ~np.isnan(x) & ~np.isnan(y)
            if s != other and both.sum() >= 36 and np.ptp(x[both]) > 0 and np.ptp(y[both]) > 0:
                partners.append((-round(np.corrcoef(x[both], y[both])[0, 1], 6), other, both.sum()))
        expected |= {(s, rank): (other, n, -c) for rank, (c, other, n) in enumerate(sorted(partners)[:10], 1)}
    for size in (7, 1000):
        got = {(r.series_id, r["rank"]): (r.partner_id, r.months, r.correlation) for r in similar_series(panel, block_series=size).collect()}
        assert got == expected


def test_a_pair_that_is_nearly_flat_in_common_months_is_exact():
    line = np.r_[1 + np.arange(40) * 1e-6, 1e6]
    other = np.r_[np.arange(40.0), np.nan]
    months, found = correlations(line[None], other[None], 36)
    assert months[0, 0] == 40 and found[0, 0] == 1.0
