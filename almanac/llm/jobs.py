"""Runnable jobs over a folder of tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import (anomaly, decontaminate, language_id, lattice_lm, notices, phrases, repeats, shingle_join, source_mix,
                         token_alignment, url_rules, vantage)
from almanac.llm.texts import bucket


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the three quarters that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = bucket("doc_id", 4) == 2
    network = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, fixed rules and anomaly verdict of every document."""
    return anomaly.quality_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count and subword-lattice likelihood of every document, learnt from those not held out."""
    docs = _table(spark, tables_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = bucket("doc_id", 7) == 2
    scored = lattice_lm.score_texts(docs, vocabulary, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return notices.license_notices(_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every page's URL; rules are mined from the quality labels of the documents that URLs name."""
    pages = _table(spark, tables_dir, "pages")
    labels = _table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    number = F.regexp_extract("url", r"/(\d+)(?:[/.?#]|$)", 1).cast("long")
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return url_rules.url_verdicts(pages, labelled)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and where each document is read when sources are flattened as far as four passes allow."""
    mixed = source_mix.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", F.col("mix_passes").alias("passes"), F.col("mix_places").alias("places"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and with how many others it links."""
    return shingle_join.similar_groups(_table(spark, tables_dir, "documents"), with_links=True)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when all strings of 200 bytes that occur twice are removed."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vantage.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer split every document, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                        os.path.join(folder, "piece_bpe_32k.model"))
