import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.functions.ordering import global_rank
from almanac.operators import monitor as M
from almanac.operators.report import _leaders_per_day, daily_report, report_backfill
from tests.helpers import AS_OF, log

CLOCK = dt.datetime(2025, 1, 1)


def _rows(n_err, n_ok, at=CLOCK - dt.timedelta(hours=1), sid="S"):
    rows, i = [], 0
    for _ in range(n_err):
        i += 1
        rows.append((i, at, sid, "UPDATE", "ERROR", f"made-up error {i % 3}"))
    for _ in range(n_ok):
        i += 1
        rows.append((i, at, sid, "UPDATE", "SUCCESS", "ok"))
    return rows


def test_empty_log_gives_zeros_and_success(spark):
    empty = log(spark, [])
    s = M.error_summary(empty, AS_OF, 1).first()
    assert (s.total, s.errors, s.successes, s.error_rate) == (0, 0, 0, 0.0)
    h = M.health_band(M.error_summary(empty, AS_OF, 1)).first()
    assert (h.band, h.percent) == ("success", "0.00%")
    a = M.error_analysis(empty, AS_OF, 1).first()
    assert a.top_errors == [] and a.top_error_series == []


def test_band_edges(spark):
    for n_err, n_ok, band in ((1, 19, "warning"), (1, 4, "error"), (1, 99, "success")):
        h = M.health_band(M.error_summary(log(spark, _rows(n_err, n_ok)), AS_OF, 1)).first()
        assert h.band == band
    h = M.health_band(M.error_summary(log(spark, _rows(1, 19)), AS_OF, 1)).first()
    assert h.percent == "5.00%"


def test_alert_threshold_counts_errors(spark):
    assert M.error_alert(log(spark, _rows(99, 0)), AS_OF, 100).count() == 0
    alert = M.error_alert(log(spark, _rows(100, 5)), AS_OF, 100).collect()
    assert len(alert) == 1 and alert[0].errors == 100
    assert len(alert[0].top_errors) <= 5


def test_window_bounds(spark):
    rows = [(1, CLOCK - dt.timedelta(days=1), "A", "UPDATE", "ERROR", "e"),
            (2, CLOCK + dt.timedelta(hours=5), "B", "UPDATE", "ERROR", "e"),
            (3, CLOCK - dt.timedelta(days=1, microseconds=1), "C", "UPDATE", "ERROR", "e")]
    got = {r.id: r.newest_rank for r in M.log_window(log(spark, rows), AS_OF, 1).collect()}
    assert got == {2: 1, 1: 2}


def test_retry_eligibility(spark):
    t = CLOCK - dt.timedelta(hours=2)
    rows = [(1, t, "A", "UPDATE", "ERROR", "e")] + \
        [(10 + i, t, "A", "RETRY", "ERROR", "e") for i in range(2)] + \
        [(20, t, "B", "UPDATE", "ERROR", "e")] + [(30 + i, t, "B", "RETRY", "SUCCESS", "ok") for i in range(3)] + \
        [(40, t, "C", "UPDATE", "ERROR", "e"), (41, t, "C", "UPDATE", "SUCCESS", "ok"),
         (50, t, "SYSTEM", "DAILY_UPDATE", "ERROR", "e")]
    got = {r.series_id: (r.errors, r.retries) for r in M.retry_eligible(log(spark, rows), AS_OF).collect()}
    assert got == {"A": (3, 2), "C": (1, 0)}
    assert {r.series_id for r in M.retry_eligible(log(spark, rows), AS_OF, max_retries=0).collect()} == {"A", "C"}


def test_backfill_matches_daily_report_per_day(spark):
    start = dt.datetime(2024, 12, 20)
    rows, i = [], 0
    for d in range(12):
        for h in range(0, 24, 5):
            i += 1
            status = "ERROR" if (d + h) % 3 == 0 else "SUCCESS"
            rows.append((i, start + dt.timedelta(days=d, hours=h), f"S{(d * h) % 4}",
                         "UPDATE", status, f"made-up {h % 2}"))
    lg = log(spark, rows)
    first, last = dt.date(2024, 12, 22), dt.date(2025, 1, 1)
    back = report_backfill(lg, first, last).collect()
    sections = {"errors_1d", "errors_7d", "updated_1d", "health", "top_errors", "top_error_series",
                "top_updated_series"}
    for day in (dt.date(2024, 12, 22), dt.date(2024, 12, 27), dt.date(2025, 1, 1)):
        as_of = dt.datetime(day.year, day.month, day.day)
        before = lg.filter(lg.timestamp < as_of)
        live = daily_report(None, None, before, as_of).filter(
            "section in ('" + "','".join(sections) + "')").collect()
        want = sorted((r.section, r.rank, r.label, round(r.value, 9)) for r in live)
        got = sorted((r.section, r.rank, r.label, round(r.value, 9)) for r in back if r.report_date == day)
        assert got == want, day


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000)), min_size=0, max_size=60),
       st.one_of(st.none(), st.integers(1, 7)))
def test_global_rank_matches_sorting(spark, pairs, parts):
    rows = [(a, b, i) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "a int, b int, i int")
    ranked = global_rank(df, [df.a.desc(), df.b.asc(), df.i.asc()], "r", partitions=parts).collect()
    want = {t[2]: pos + 1 for pos, t in enumerate(sorted(rows, key=lambda t: (-t[0], t[1], t[2])))}
    assert {r.i: r.r for r in ranked} == want


def test_series_health_counts_errors_after_the_last_success(spark):
    day = dt.datetime(2024, 12, 1)
    rows = [(day + dt.timedelta(hours=h), sid, status) for sid, h, status in [
        ("A", 1, "ERROR"), ("A", 5, "SUCCESS"), ("A", 5, "ERROR"), ("A", 6, "ERROR"), ("A", 30, "ERROR"), ("A", 31, "ERROR"),
        ("B", 1, "ERROR"), ("B", 50, "ERROR"), ("C", 1, "ERROR"), ("C", 50, "SUCCESS"), ("SYSTEM", 1, "ERROR")]]
    df = log(spark, [(i, ts, sid, "RETRY" if i == 0 else "UPDATE", status, "made-up") for i, (ts, sid, status) in enumerate(rows)])
    got = {r.series_id: (r.successes, r.errors, r.retries, r.errors_since_success) for r in M.series_health(df).collect()}
    assert got == {"A": (1, 5, 1, 3), "B": (0, 2, 0, 2), "C": (1, 1, 0, 0)}


def test_leaders_over_months_match_a_plain_count(spark):
    """Ties, a dominant series, silent months and late starters, ranked day by day."""
    start, end = dt.date(2024, 1, 20), dt.date(2024, 5, 3)
    gains = [("HOT", start + dt.timedelta(days=i), 50) for i in range(0, 90, 7)]
    gains += [(f"T{i}", start + dt.timedelta(days=i % 4), 3) for i in range(8)]
    gains += [("LATE", dt.date(2024, 3, 1), 3), ("LATE", dt.date(2024, 4, 30), 1), ("A", dt.date(2024, 2, 29), 3),
              ("T7", dt.date(2024, 5, 3), 9)]
    got = _leaders_per_day(spark.createDataFrame(gains, "series_id string, report_date date, n long"), end, 3).collect()
    expected = set()
    for i in range((end - start).days + 1):
        day, totals = start + dt.timedelta(days=i), {}
        for sid, at, n in gains:
            if at <= day:
                totals[sid] = totals.get(sid, 0) + n
        for rank, (sid, n) in enumerate(sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:3], 1):
            expected.add((day, rank, sid, n))
    assert {(r.report_date, r["rank"], r.series_id, r.total) for r in got} == expected
    assert len(got) == len(expected)
