"""Distributed global ranking.

A window with no ``partitionBy`` moves every row into one task.  Ranking a
whole table instead range-partitions it on the ordering keys, numbers rows
inside each sorted partition, and adds the row count of all earlier
partitions.  The per-partition counts table has one row per partition, so
it is broadcast with a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage in the session's checkpoint folder.

    The numbered rows are read twice (for the offsets and for the result),
    so they are materialised once; a lost executor then cannot renumber them.
    """
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (break ties explicitly), so the rank is
    a function of the data and not of the partitioning.
    """
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # of a small input; merged ranges stay contiguous, so order is kept.
    ranged = (df.repartitionByRange(int(partitions), *order) if partitions
              else df.repartitionByRange(*order))
    numbered = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_mono", F.monotonically_increasing_id())
    )
    numbered = _checkpointed(numbered)
    counts = numbered.groupBy("_rank_part").agg(
        F.count(F.lit(1)).alias("_rank_rows"), F.min("_rank_mono").alias("_rank_first"))
    # One row per partition: a window over it is tiny by construction.
    offsets = counts.withColumn(
        "_rank_offset",
        F.coalesce(F.sum("_rank_rows").over(
            Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_rank_part", "_rank_first", "_rank_offset")
    return (
        numbered.join(F.broadcast(offsets), "_rank_part")
        .withColumn(name, (F.col("_rank_mono") - F.col("_rank_first") + F.col("_rank_offset") + 1)
                    .cast("bigint"))
        .drop("_rank_part", "_rank_mono", "_rank_first", "_rank_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``name`` column.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so no task sees the whole
    input; numbering the at most ``k`` survivors is then trivial.
    """
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sorted_pieces(df: DataFrame, order: list[Column], name: str = "_piece") -> DataFrame:
    """Number the pieces that a table falls into when it is sorted over all tasks.

    Pieces ascend with ``order``.  A group of any size spreads over several
    pieces, so a running figure over the group is computed piece by piece,
    with one small row per group and piece carrying it on.
    """
    return _checkpointed(df.repartitionByRange(*order).withColumn(name, F.spark_partition_id()))
