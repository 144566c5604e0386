"""How much of each branch of the category tree the store holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators.catalog import CrawlGraph


def _category(url: str) -> Column:
    """A category's further pages differ from its first only after the '?'."""
    return F.substring_index(url, "?", 1)


def category_tree(graph: CrawlGraph, walk: DataFrame) -> DataFrame:
    """category, parent, unread_pages: a category's parent is that of the page which queued it first."""
    visited = walk.where("processed").select(F.col("url").alias("src"), "visit_rank", _category("url").alias("parent"))
    parents = (graph.edges.join(visited, "src").groupBy(_category("dst").alias("category"))
               .agg(F.min_by("parent", F.struct("visit_rank", "link_pos")).alias("parent")))
    categories = walk.groupBy(_category("url").alias("category")).agg(
        F.count_if(~F.col("processed")).alias("unread_pages"), F.min("visit_rank").alias("first_rank"))
    return categories.join(parents, "category", "left").select(
        "category", F.when(F.col("first_rank") > 1, F.col("parent")).alias("parent"), "unread_pages")


def branches_above(tree: DataFrame) -> DataFrame:
    """category, above: the category itself and all categories over it, nearest first.

    Each round appends what the last known category over it has found so far,
    so a tree of n levels takes log2(n) rounds.
    """
    rows = tree.select("category", F.array("category").alias("above"), F.col("parent").alias("next")).checkpoint(eager=True)
    while not rows.where("next is not null").isEmpty():
        over = rows.select(F.col("category").alias("next"), F.col("above").alias("_above"), F.col("next").alias("_next"))
        rows = (rows.join(over, "next", "left")
                .select("category", F.concat("above", F.coalesce("_above", F.array().cast("array<string>"))).alias("above"),
                        F.col("_next").alias("next")).checkpoint(eager=True))
    return rows.select("category", "above")


def catalog_coverage(graph: CrawlGraph, walk: DataFrame, metadata: DataFrame, values: DataFrame) -> DataFrame:
    """Per category and everything below it: listed series, those stored, those with values, pages not read.

    A series counts once in every branch that lists it.  Listings are made
    distinct before and after they are handed to the categories above, so the
    root's count is spread over tasks like any other.
    """
    tree = category_tree(graph, walk).checkpoint(eager=True)
    above = branches_above(tree)
    visited = walk.where("processed").select(F.col("url").alias("src"))
    listed = (graph.series.where("series_id <> ''").join(visited, "src")
              .select(_category("src").alias("category"), "series_id").distinct())
    for table, flag in ((metadata, "stored"), (values, "with_values")):
        listed = listed.join(table.select("series_id", F.lit(True).alias(flag)).distinct(), "series_id", "left")
    series = (listed.join(above, "category").select(F.explode("above").alias("category"), "series_id", "stored", "with_values")
              .distinct().groupBy("category")
              .agg(F.count("*").alias("series"), F.count("stored").alias("stored"), F.count("with_values").alias("with_values")))
    unread = (tree.join(above, "category").select(F.explode("above").alias("category"), "unread_pages")
              .groupBy("category").agg(F.sum("unread_pages").alias("unread_pages")))
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("series", "stored", "with_values")]
    return (tree.select("category", "parent").join(above, "category").join(unread, "category").join(series, "category", "left")
            .select("category", "parent", (F.size("above") - 1).alias("depth"), *counts, "unread_pages"))
