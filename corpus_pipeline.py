"""Turns a table of raw documents into a training mixture, stage by stage.

Documents without a recognisable language go, one of each group of near
copies stays, repeated passages are cut out, documents holding benchmark items
go, and the rest is mixed by source.  Every stage takes (spark, docs,
tables_dir) and works on all that the one before it kept; run() writes each
stage's result to the cluster's shared checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import decontaminate, language_id, repeats, shingle_join, source_mix
from almanac.llm.tables import saved

#: Mean window probability under which a document counts as being in no known language.
LEAST_LANGUAGE_SCORE = 0.4


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose id is (left_semi) or is not (left_anti) among ``ids``; a null id equals a null id."""
    ids = ids.select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["__id"]), how)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters in a language that the network, trained on the labelled ones, recognises."""
    found = language_id.identify(docs, language_id.train(docs))
    return _with_ids(docs, found.where(language_id.clean_enough(F.col("lang_pred"), F.col("score"), LEAST_LANGUAGE_SCORE)), "left_semi")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; repeated rows stay once."""
    groups = shingle_join.similar_groups(docs)
    return _with_ids(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))), "left_semi").dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share; a document of nothing else goes."""
    cut = repeats.without_repeats(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _with_ids(docs, decontaminate.contained_items(docs, items), "left_anti")


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with how often (``mix_passes``) and where (``mix_places``) to read it, so that small sources count for more."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus_" + name.replace(" ", "_"))
    return docs
