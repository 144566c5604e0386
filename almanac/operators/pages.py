"""Extraction from landed pages: links from category pages, metadata from series pages.

Rules work on the parsed pages of ``almanac.functions.dom``: one row per page
with an array of its elements.  "The first element such that ..." is a filter
over that array, so every extractor is a projection without a shuffle.
Phrases of the raw source are looked for before a page is parsed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.dom import parsed_pages, text_of

# Body markers of an access-denied page served in place of the real one.
BLOCKED_MARKERS = ["Access Denied", "You don't have permission to access"]

# Frequency keywords looked for in short elements, in this order.
FREQUENCY_KEYWORDS = ["Monthly", "Weekly", "Daily", "Quarterly", "Annual", "Biweekly", "Semiannual"]
# Frequencies looked for as raw-source patterns, in this order.
FREQUENCY_PATTERN_WORDS = ["Monthly", "Daily", "Weekly", "Quarterly", "Annual", "Biweekly",
                           "Semiannual"]
# Raw-source shapes of a frequency X.
FREQUENCY_PATTERNS = ["Frequency: {}", "Frequency:</div><div>{}", ">{}<"]
DEFAULT_FREQUENCY = "Monthly"
# Elements with text shorter than this are searched for a frequency keyword.
KEYWORD_ELEMENT_MAX_CHARS = 30

# Unit phrases looked for in the raw source when no Units: label exists, in this order.
UNIT_PHRASES = ["Thousands of Persons", "Billions of Dollars", "Millions of Dollars", "Percent",
                "Index"]

SEASONALLY_ADJUSTED = "Seasonally Adjusted"
NOT_SEASONALLY_ADJUSTED = "Not Seasonally Adjusted"

# Metadata label words and the column each maps to, tested in this order.
META_LABEL_COLUMNS = [("frequency", "frequency"), ("units", "units"),
                      ("adjustment", "seasonal_adjustment"), ("last updated", "last_updated"),
                      ("source", "data_source")]


def usable(pages: DataFrame, kind: str) -> DataFrame:
    """Landed rows of a kind that loaded: a body and no fetch error."""
    return pages.filter((F.col("kind") == kind) & F.col("body").isNotNull()
                        & F.col("fetch_error").isNull())


def is_blocked(body: Column) -> Column:
    """The body is an access-denied page (markers are case-sensitive, markup included)."""
    hit = F.lit(False)
    for marker in BLOCKED_MARKERS:
        hit = hit | body.contains(marker)
    return hit


def blocked_page_flag(pages: DataFrame) -> DataFrame:
    """Every landed body of any kind, run and attempt with its ``blocked`` flag."""
    return (pages.filter(F.col("body").isNotNull())
            .select("fetch_id", "url", is_blocked(F.col("body")).alias("blocked")))


def resolve_url(href: Column, base: str) -> Column:
    """Resolve an href against the site root as a browser reports it."""
    base = base.rstrip("/")
    scheme = base.split("://", 1)[0]
    return (F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
            .when(href.startswith("//"), F.concat(F.lit(f"{scheme}:"), href))
            .when(href.startswith("/"), F.concat(F.lit(base), href))
            .otherwise(F.concat(F.lit(base + "/"), href)))


def last_segment(url: Column) -> Column:
    """Text after the last '/', query string included ('' after a trailing slash)."""
    return F.substring_index(url, "/", -1)


# ---------------------------------------------------------------------------
# Category pages


def parsed_categories(pages: DataFrame) -> DataFrame:
    """Usable category pages, parsed: fetch_id, url, page_text, elements."""
    return parsed_pages(usable(pages, "category").select("fetch_id", "url", "body"))


def _links(parsed: DataFrame, base: str, href_part: str) -> DataFrame:
    """Anchors whose href contains ``href_part``, in document order: fetch_id, page_url, links."""
    anchors = F.filter("elements", lambda e: (e["tag"] == "a") & e["href"].contains(href_part))
    return parsed.select("fetch_id", F.col("url").alias("page_url"), F.transform(anchors, lambda e: F.struct(
        resolve_url(e["href"], base).alias("url"), text_of(e).alias("name"))).alias("links"))


def series_link_extract(pages: DataFrame, base: str, parsed: DataFrame | None = None) -> DataFrame:
    """Series anchors of usable category pages as catalog rows, in document order."""
    parsed = parsed if parsed is not None else parsed_categories(pages)
    return (_links(parsed, base, "/series/")
            .select("fetch_id", "page_url", F.posexplode("links").alias("at", "link"))
            .select("fetch_id", (F.col("at") + 1).alias("pos"), last_segment(F.col("link.url")).alias("series_id"),
                    "link.name", "link.url", F.col("page_url").alias("source_category")))


def category_link_extract(pages: DataFrame, base: str, parsed: DataFrame | None = None) -> DataFrame:
    """Subcategory anchors of usable category pages, without the root and the page itself."""
    parsed = parsed if parsed is not None else parsed_categories(pages)
    root = base.rstrip("/") + "/categories"
    others = F.filter("links", lambda link: ~link["url"].isin(root, root + "/") & (link["url"] != F.col("page_url")))
    return (_links(parsed, base, "/categories/")
            .select("fetch_id", F.posexplode(others).alias("at", "link"))
            .select("fetch_id", (F.col("at") + 1).alias("pos"), last_segment(F.col("link.url")).alias("id"),
                    "link.name", "link.url"))


def next_page_extract(pages: DataFrame, base: str, parsed: DataFrame | None = None) -> DataFrame:
    """Each usable category page's pagination link to its next page, or NULL."""
    parsed = parsed if parsed is not None else parsed_categories(pages)
    lists = F.filter("elements", lambda e: (e["tag"] == "ul") & F.array_contains(e["classes"], "pagination"))
    nexts = F.filter("elements", lambda e: (e["tag"] == "a") & e["href"].isNotNull() & (text_of(e) == "Next")
                     & (resolve_url(e["href"], base) != F.col("url"))
                     & F.exists("_lists", lambda u: (u["pos"] < e["pos"]) & (e["pos"] <= u["last"])))
    return (parsed.withColumn("_lists", lists)
            .select("fetch_id", "url", F.get(nexts, F.lit(0))["href"].alias("_href"))
            .select("fetch_id", "url", resolve_url(F.col("_href"), base).alias("next_url")))


# ---------------------------------------------------------------------------
# Series pages


def _first(cond: Callable[[Column], Column]) -> Column:
    """The first element meeting ``cond``; NULL when none does."""
    return F.get(F.filter("elements", cond), F.lit(0))


def _last(cond: Callable[[Column], Column]) -> Column:
    return F.try_element_at(F.filter("elements", cond), F.lit(-1))


def _next_sibling(element: str, cond: Callable[[Column], Column]) -> Column:
    """The first later sibling of the element in column ``element`` that meets ``cond``."""
    of = F.col(element)
    return _first(lambda e: (e["parent"] == of["parent"]) & (e["pos"] > of["pos"]) & cond(e))


def _first_phrase(phrases: dict[str, list[str]], text: Column) -> Column:
    """The first key one of whose phrases stands in ``text``, or NULL."""
    return F.coalesce(*[F.when(F.greatest(*[text.contains(p) for p in found], F.lit(False)), F.lit(key))
                        for key, found in phrases.items()])


def _after(text: Column, marker: str) -> Column:
    """Trimmed text after the first occurrence of ``marker``."""
    return F.trim(F.substr(text, F.instr(text, marker) + F.lit(len(marker))))


def _removed(text: Column, marker: str) -> Column:
    """Text with every ``marker`` removed and its ends trimmed; white space inside stays as that leaves it."""
    return F.trim(F.replace(text, F.lit(marker), F.lit("")))


def _adjustment(text: Column, literal: bool) -> Column:
    """The adjustment phrase in ``text``; the longer one holds the shorter and is tested first."""
    order = [NOT_SEASONALLY_ADJUSTED, SEASONALLY_ADJUSTED]
    return _first_phrase({phrase: [phrase] for phrase in (order[::-1] if literal else order)}, text)


def series_page_fields(pages: DataFrame, literal: bool = False) -> DataFrame:
    """Every metadata field of usable series pages, one row per page.

    Columns: fetch_id, url, title, frequency, frequency_origin, units,
    units_origin, last_updated, data_source, the five label-pivot columns
    (``meta_*``), web_stamp and seasonal_adjustment.  ``literal=True``
    reproduces the historical test order of the adjustment phrases, which
    never yields 'Not Seasonally Adjusted'.
    """
    body = F.col("body")
    shapes = {word: [shape.format(word) for shape in FREQUENCY_PATTERNS] for word in FREQUENCY_PATTERN_WORDS}
    parsed = parsed_pages(usable(pages, "series").select(
        "fetch_id", "url", _first_phrase(shapes, body).alias("_pattern"),
        _first_phrase({phrase: [phrase] for phrase in UNIT_PHRASES}, body).alias("_unit_phrase"),
        _adjustment(body, literal).alias("_body_adjustment"), "body"))

    def own_text_of(marker: str, tag: str | None = None) -> Column:
        return _first(lambda e: (F.lit(True) if tag is None else e["tag"] == tag) & e["own_text"].contains(marker))

    def is_label(word: str, but: list[str]) -> Callable[[Column], Column]:
        def test(e: Column) -> Column:
            label = F.lower(text_of(e))
            hit = (e["tag"] == "span") & F.array_contains(e["classes"], "series-meta-label") & label.contains(word)
            for other in but:
                hit = hit & ~label.contains(other)
            return hit
        return test

    def is_value(e: Column) -> Column:
        return (e["tag"] == "span") & F.array_contains(e["classes"], "series-meta-value")

    # The first label word a label contains decides its column; a later label overwrites.
    words = [word for word, _ in META_LABEL_COLUMNS]
    labels = {f"meta_{column}": _last(is_label(word, words[:i]))
              for i, (word, column) in enumerate(META_LABEL_COLUMNS)}
    labels["_stamp_label"] = _first(is_label("last updated", []))
    divs = {"_frequency_label": own_text_of("Frequency:", "div"), "_units_label": own_text_of("Units:", "div")}
    elements = {
        "_title": _first(lambda e: (e["tag"] == "h1") | F.array_contains(e["classes"], "series-title")),
        "_updated_div": own_text_of("Updated:", "div"),
        "_updated_any": own_text_of("Updated:"),
        "_source": own_text_of("Source:"),
        "_stamp_item": _first(lambda e: F.array_contains(e["classes"], "series-meta-item")
                              & text_of(e).contains("Last Updated:")),
    }
    short = F.transform(F.filter("elements", lambda e: F.when(e["last"] == e["pos"], F.length(e["own_text"]))
                                 .otherwise(e["length"]) < KEYWORD_ELEMENT_MAX_CHARS), lambda e: e["own_text"])
    keyword = _first_phrase({word: [word] for word in FREQUENCY_KEYWORDS}, F.array_join("_short", "\n"))

    # One step finds the elements, the next their siblings, the third reads the texts.
    found = parsed.withColumns({**labels, **divs, **elements, "_short": short})
    beside = found.withColumns({
        **{name: F.when(F.col(name).isNotNull(), F.struct(_next_sibling(name, is_value).alias("value"))) for name in labels},
        **{name: _next_sibling(name, lambda e: e["tag"] == "div") for name in divs}, "_keyword": keyword})
    texts = beside.withColumns({
        **{name: F.when(F.col(name).isNotNull(), F.coalesce(text_of(F.col(name)["value"]), F.lit(""))) for name in labels},
        **{name: F.nullif(text_of(F.col(name)), F.lit("")) for name in divs},
        **{name: text_of(F.col(name)) for name in elements}})

    frequency, units = F.col("_frequency_label"), F.col("_units_label")
    return texts.select(
        "fetch_id", "url", F.coalesce("_title", F.lit("")).alias("title"),
        F.coalesce(frequency, "_keyword", "_pattern", F.lit(DEFAULT_FREQUENCY)).alias("frequency"),
        F.when(frequency.isNotNull(), "label").when(F.col("_keyword").isNotNull(), "keyword")
        .when(F.col("_pattern").isNotNull(), "pattern").otherwise("default").alias("frequency_origin"),
        F.coalesce(units, "_unit_phrase", F.lit("")).alias("units"),
        F.when(units.isNotNull(), "label").when(F.col("_unit_phrase").isNotNull(), "pattern")
        .otherwise("none").alias("units_origin"),
        F.coalesce(F.nullif(_removed(F.col("_updated_div"), "Updated:"), F.lit("")), _after(F.col("_updated_any"), "Updated:"),
                   F.lit("")).alias("last_updated"),
        F.coalesce(_removed(F.col("_source"), "Source:"), F.lit("")).alias("data_source"),
        *[f"meta_{column}" for _, column in META_LABEL_COLUMNS],
        F.coalesce("_stamp_label", _after(F.col("_stamp_item"), "Last Updated:")).alias("web_stamp"),
        F.when(units.isNotNull(), _adjustment(units, literal)).otherwise(F.col("_body_adjustment"))
        .alias("seasonal_adjustment"))
