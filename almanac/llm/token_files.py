"""Document lengths in flat token files that have no index.

A flat token file is nothing but token identifiers of fixed width, one
document after the other, each closed by an end-of-document identifier.
Files are cut into blocks, every block is searched for that identifier in one
vectorised comparison, and a prefix scan over the blocks' totals stitches the
documents that cross block borders and numbers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.texts import record_batch

BLOCK_TOKENS = 1 << 19
SCHEMA = pa.schema([("file", pa.string()), ("block", pa.int64()), ("first_token", pa.int64()),
                    ("tokens", pa.int64()), ("ends", pa.list_(pa.int64()))])


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 2,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, doc_no, first_token, n_tokens) for every document of the flat files under ``path``.

    ``width`` is the bytes of one little-endian identifier.  ``n_tokens``
    leaves out the end identifier, so an empty document has 0; tokens after
    the last end form a last, unclosed document.  A file is at most 2 GB, as
    one row holds it while it is cut; an empty file has no documents.  A file
    that is no whole number of identifiers raises an error.
    """
    step = block_tokens * width
    blocks = (spark.read.format("binaryFile").load(path).where("length > 0")
              .select(F.col("path").alias("file"), "content", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.floor((F.col("length") - 1) / step))).alias("block"))
              .select("file", "block", F.expr(f"substring(content, cast(block * {step} + 1 as int), {step})").alias("body")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, body in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "body")), strict=True):
                ids = np.frombuffer(body, f"<u{width}")
                yield record_batch(SCHEMA, [file], [block], [block * block_tokens], [len(ids)],
                                   [np.flatnonzero(ids == end_id) + block * block_tokens])

    found = blocks.mapInArrow(search, "file string, block long, first_token long, tokens long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    stitched = found.select(
        "file", "ends", (F.col("first_token") + F.col("tokens")).alias("stop"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier) + 1, F.lit(0)).alias("open_since"),
        F.count("block").over(later).alias("blocks_after"))
    rest = F.col("stop") > F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("open_since"))
    closed = F.when((F.col("blocks_after") == 0) & rest, F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    return (stitched.withColumn("ends", closed)
            .select("file", "docs_before", F.posexplode(F.arrays_zip(
                F.concat(F.array("open_since"), F.transform("ends", lambda e: e + 1)).alias("start"),
                F.col("ends").alias("end"))).alias("at", "doc"))
            .where("doc.end is not null")
            .select("file", (F.col("docs_before") + F.col("at")).alias("doc_no"), F.col("doc.start").alias("first_token"),
                    (F.col("doc.end") - F.col("doc.start")).alias("n_tokens")))
