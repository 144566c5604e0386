from almanac.functions.dom import parse_page
from almanac.operators import pages as P
from almanac.operators import series_pages as S
from tests.helpers import BASE, pages, series_page_div, series_page_spans

CATEGORY = (
    '<html><head><script>var x = "<a href=\\"/series/NOPE\\">x</a>";</script></head><body>'
    '<a href="https://stats.example/categories">All</a><a href="/categories/">Root</a><a href="/categories/1">Up</a>'
    '<h1><a href="/categories/5">Self</a></h1>'
    '<!-- <a href="/series/OLD">old</a> -->'
    '<ul class="series"><li><a href="/series/A?x=1">First &amp; best</a></li>'
    '<li><a href="https://stats.example/series/A/">  Seasonally   Adjusted </a></li>'
    '<li><a href="/series/B">B</a></li></ul>'
    '<a href="/categories/7">Seven</a>'
    '<ul class="pagination big"><li><a href="/categories/5">Next</a></li>'
    '<li><a href="/categories/5?p=2">Next</a></li></ul>'
    '</body></html>'
)


def _cat(spark):
    return pages(spark, [(1, BASE + "/categories/5", "category", CATEGORY, None),
                         (2, BASE + "/categories/9", "category", None, "timeout")])


def test_element_table_ignores_comments_and_scripts():
    tags = [e.tag for e in parse_page(CATEGORY)[1]]
    assert "script" not in tags
    hrefs = [e.href for e in parse_page(CATEGORY)[1] if e.tag == "a"]
    assert BASE + "/series/NOPE" not in hrefs and "/series/OLD" not in hrefs


def test_unclosed_tags_nest_sensibly():
    text, elements = parse_page("<ul><li>one<li>two</ul><p>a<p>b")
    lis = [e for e in elements if e.tag == "li"]
    assert [text[e.start - 1:e.start - 1 + e.length] for e in lis] == ["one", "two"]
    assert lis[0].parent == lis[1].parent


def test_texts_inside_elements_are_collapsed_and_trimmed():
    text, elements = parse_page("<div> a <b> b\n </b>\t c<i> </i><br/> </div><p>&nbsp;d</p>")
    inside = {e.tag: text[e.start - 1:e.start - 1 + e.length] for e in elements}
    assert inside == {"div": "a b c", "b": "b", "i": "", "br": "", "p": "d"}
    assert {e.tag: e.own_text for e in elements}["div"] == "a c"
    assert [(e.tag, e.last) for e in elements if e.parent == 0] == [("div", 4), ("p", 5)]


def test_series_links(spark):
    rows = P.series_link_extract(_cat(spark), BASE).orderBy("pos").collect()
    assert [r.series_id for r in rows] == ["A?x=1", "", "B"]
    assert [r.pos for r in rows] == [1, 2, 3]
    assert rows[0].name == "First & best"
    assert rows[1].name == "Seasonally Adjusted"
    assert rows[0].url == BASE + "/series/A?x=1"
    assert {r.source_category for r in rows} == {BASE + "/categories/5"}


def test_category_links_skip_root_and_self(spark):
    rows = P.category_link_extract(_cat(spark), BASE).orderBy("pos").collect()
    assert [r.url for r in rows] == [BASE + "/categories/1", BASE + "/categories/7",
                                     BASE + "/categories/5?p=2"]
    assert [r.id for r in rows] == ["1", "7", "5?p=2"]


def test_next_page_skips_own_url(spark):
    rows = P.next_page_extract(_cat(spark), BASE).collect()
    assert len(rows) == 1 and rows[0].next_url == BASE + "/categories/5?p=2"


def test_next_page_outside_pagination_is_ignored(spark):
    body = '<body><a href="/categories/2">Next</a><ul class="nav"><li><a href="/categories/3">Next</a></li></ul></body>'
    rows = P.next_page_extract(pages(spark, [(1, BASE + "/categories/1", "category", body, None)]),
                               BASE).collect()
    assert rows[0].next_url is None


def _fields(spark, bodies, literal=False):
    df = pages(spark, [(i + 1, f"{BASE}/series/S{i}", "series", b, None) for i, b in enumerate(bodies)])
    return {r.fetch_id: r for r in P.series_page_fields(df, literal=literal).collect()}


def test_div_layout(spark):
    body = series_page_div("Rate &amp; more", freq="Weekly, Ending Friday",
                           units="Index, Not Seasonally Adjusted",
                           updated="Dec 3, 2024 7:48 AM CST", source="Central Office")
    r = _fields(spark, [body])[1]
    assert r.title == "Rate & more"
    assert (r.frequency, r.frequency_origin) == ("Weekly, Ending Friday", "label")
    assert (r.units, r.units_origin) == ("Index, Not Seasonally Adjusted", "label")
    assert r.seasonal_adjustment == "Not Seasonally Adjusted"
    assert r.last_updated == "Dec 3, 2024 7:48 AM CST"
    assert r.data_source == "Central Office"
    assert r.web_stamp is None


def test_adjustment_literal_order(spark):
    body = series_page_div("T", freq="Monthly", units="Index, Not Seasonally Adjusted")
    assert _fields(spark, [body], literal=True)[1].seasonal_adjustment == "Seasonally Adjusted"


def test_keyword_goes_by_list_order_not_page_order(spark):
    body = "<html><body><h1>T</h1><span>Daily</span><span>Monthly</span></body></html>"
    r = _fields(spark, [body])[1]
    assert (r.frequency, r.frequency_origin) == ("Monthly", "keyword")


def test_long_elements_are_not_keywords_but_patterns_are(spark):
    long_text = "This text mentions Quarterly but is far longer than thirty characters"
    body = f"<html><body><p>{long_text}</p><i>x</i>>Annual<</body></html>"
    r = _fields(spark, [body])[1]
    assert r.frequency_origin == "pattern" and r.frequency == "Annual"


def test_no_frequency_defaults(spark):
    body = "<html><body><h1>Nothing here</h1><p>No hints at all in this page body.</p></body></html>"
    r = _fields(spark, [body])[1]
    assert (r.frequency, r.frequency_origin) == ("Monthly", "default")
    assert (r.units, r.units_origin) == ("", "none")
    assert r.seasonal_adjustment is None
    assert r.last_updated == "" and r.data_source == ""


def test_units_pattern_and_adjustment_from_body(spark):
    body = "<html><body><h1>T</h1><p>Millions of Dollars, Percent</p><p>Seasonally Adjusted</p></body></html>"
    r = _fields(spark, [body])[1]
    assert (r.units, r.units_origin) == ("Millions of Dollars", "pattern")
    assert r.seasonal_adjustment == "Seasonally Adjusted"


def test_span_layout_with_capitalised_labels(spark):
    body = series_page_spans("Span title", [("Frequency:", "Daily, 7-Day"), ("UNITS:", "Percent"),
                                            ("Seasonal Adjustment:", "Not Seasonally Adjusted"),
                                            ("Last Updated:", "Dec 4, 2024"), ("Source:", "Bureau"),
                                            ("frequency:", "Daily")])
    r = _fields(spark, [body])[1]
    assert r.title == "Span title"
    assert r.meta_frequency == "Daily"  # a later label overwrites
    assert r.meta_units == "Percent"
    assert r.meta_seasonal_adjustment == "Not Seasonally Adjusted"
    assert r.meta_last_updated == "Dec 4, 2024"
    assert r.meta_data_source == "Bureau"
    assert r.web_stamp == "Dec 4, 2024"


def test_stamp_from_meta_item(spark):
    body = series_page_spans("T", [("Frequency:", "Monthly")], item="Last Updated: Dec 22, 2024")
    r = _fields(spark, [body])[1]
    assert r.web_stamp == "Dec 22, 2024"
    assert r.last_updated == "Last  Dec 22, 2024"


def test_removing_a_marker_keeps_the_white_space_it_leaves(spark):
    r = _fields(spark, ["<div>Last Updated: Dec 5, 2024</div><p>Data Source: Bureau</p>"])[1]
    assert r.last_updated == "Last  Dec 5, 2024"
    assert r.data_source == "Data  Bureau"


def test_an_empty_updated_div_gives_way_to_the_next_rule(spark):
    rows = _fields(spark, ["<span>Updated: Jan 1</span><div>Updated:</div>", "<div>Updated:</div>"])
    assert [rows[i].last_updated for i in (1, 2)] == ["Jan 1", ""]


def test_blocked_flag_and_title_of_blocked_page(spark):
    df = pages(spark, [(1, BASE + "/series/X", "series", "<h1>Access Denied</h1>", None),
                       (2, BASE + "/series/Y", "series", "<p>You don't have permission to access</p>", None),
                       (3, BASE + "/series/Z", "series", None, "HTTP 503")])
    flags = {r.fetch_id: r.blocked for r in P.blocked_page_flag(df).collect()}
    assert flags == {1: True, 2: True}
    titles = {r.fetch_id: r.title for r in S.title_extract(df).collect()}
    assert titles == {1: "Access Denied", 2: ""}


def test_fields_of_a_page_need_no_shuffle(spark, capsys):
    df = pages(spark, [(1, BASE + "/series/A", "series", series_page_div("T", freq="Daily"), None)])
    S.frequency_extract(df).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan
