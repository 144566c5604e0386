import datetime as dt
from almanac.operators import refresh as R
from almanac.sources.landed import landed_page_scan
from tests.helpers import AS_OF, metadata, pages

CLOCK = dt.datetime(2025, 1, 1)


def test_frequency_filter(spark):
    meta = metadata(spark, [(s, f, None, None) for s, f in [
        ("a", "Weekly, Ending Friday"), ("b", " Monthly "), ("c", "WEEKLY"), ("d", "Semiannual"),
        ("e", "Annual, Fiscal Year"), ("f", ""), ("g", None), ("h", "Biweekly")]])
    got = {r.series_id: r.frequent for r in R.frequency_filter(meta).collect()}
    assert got == {"a": True, "b": True, "c": True, "d": False, "e": False, "f": False, "g": False,
                   "h": True}


def test_check_interval_biweekly(spark):
    meta = metadata(spark, [("a", "Biweekly", None, None), ("b", "Quarterly", None, None),
                            ("c", None, None, None), ("d", "Daily, 7-Day", None, None)])
    got = {r.series_id: r.interval_days for r in R.check_interval(meta).collect()}
    assert got == {"a": 2, "b": 7, "c": 1, "d": 1}
    lit = {r.series_id: r.interval_days for r in R.check_interval(meta, literal=True).collect()}
    assert lit["a"] == 1


def test_candidates_min_days(spark):
    meta = metadata(spark, [("a", "Daily", CLOCK - dt.timedelta(hours=1), None),
                            ("b", "Quarterly", CLOCK - dt.timedelta(hours=1), None),
                            ("c", "Monthly", None, None),
                            ("d", "Monthly", CLOCK - dt.timedelta(days=4), None)])
    ids = {r.series_id for r in R.refresh_candidates(meta, AS_OF, min_days=3).collect()}
    assert ids == {"c", "d"}
    lit = {r.series_id for r in R.refresh_candidates(meta, AS_OF, min_days=3, literal=True).collect()}
    assert lit == {"a", "c", "d"}


def test_due_check_whole_days(spark):
    meta = metadata(spark, [("a", "Monthly", CLOCK - dt.timedelta(hours=47, minutes=59), None),
                            ("b", "Monthly", CLOCK - dt.timedelta(hours=48), None),
                            ("c", "Monthly", None, None)])
    ids = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "series_id string")
    got = {r.series_id: (r.label, r.interval_days) for r in R.due_check(ids, meta, AS_OF).collect()}
    assert got == {"a": ("not_due", 2), "b": ("due", 2), "c": ("unchecked", 2), "z": ("new", None)}


def test_priority_ranks(spark):
    meta = metadata(spark, [("q", "Quarterly", None, None), ("d2", "Daily", CLOCK, None),
                            ("d1", "Daily", None, None), ("w", "Biweekly", CLOCK, None),
                            ("m", "monthly", CLOCK, None), ("x", "Annual", None, None)])
    got = {r.series_id: (r.priority_class, r.rank_in_class, r.rank)
           for r in R.refresh_priority(meta).collect()}
    assert got == {"d1": (1, 1, 1), "d2": (1, 2, 2), "w": (2, 1, 3), "m": (3, 1, 4), "q": (4, 1, 5)}
    assert {r.series_id for r in R.refresh_limit(meta, 2).collect()} == {"d1", "d2"}


def test_staleness(spark):
    from tests.helpers import values
    meta = metadata(spark, [("d", "Daily", None, None), ("m", "Monthly", None, None),
                            ("n", "Not Applicable", None, None), ("e", "Weekly", None, None)])
    vals = values(spark, [("d", dt.date(2024, 12, 29), 1.0), ("d", dt.date(2024, 12, 30), None),
                          ("m", dt.date(2024, 11, 30), 2.0), ("n", dt.date(2000, 1, 1), 3.0)])
    got = {r.series_id: (r.period_days, r.lag_days, r.stale)
           for r in R.series_staleness(meta, vals, AS_OF).collect()}
    assert got == {"d": (1, 2, False), "m": (31, 32, False), "n": (None, 9132, False),
                   "e": (7, None, True)}
