"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt over shards, and each shard builds a tree in its task.  A node
picks one of its vectors as the vantage point and splits the others at the median
distance from it.  A coordinate added to every vector makes all of a shard's
vectors equally long, so the nearest one is the one with the largest inner product
and distances obey the triangle inequality: a leaf whose vectors are between
``low`` and ``high`` away from a vantage point is at least ``low - d`` and
``d - high`` away from a query at distance d.  A leaf is skipped when that bound
exceeds ``factor`` times the distance of the worst neighbour found so far; with
factor 1 nothing nearer can be lost.

Queries stream past the trees a batch at a time and are compared leaf by leaf, so
a task holds one shard and one batch, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHARD_ROWS = 65_536
LEAF_ROWS = 1_024
BATCH_ROWS = 1_024


class Tree:
    """A vantage-point tree over vectors, given in the order in which ties are to be broken."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS, seed: int = 17):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = float(norms.max())
        self.lift = np.sqrt(np.maximum(self.reach - norms, 0))
        self.vantage: list[int] = []
        self.leaves: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        rng = np.random.default_rng(seed)
        todo = [(np.arange(len(vectors)), [])]
        while todo:
            rows, path = todo.pop()
            if len(rows) <= leaf_rows:
                self.leaves.append((np.sort(rows), path))
                continue
            node, point = len(self.vantage), int(rng.choice(rows))
            self.vantage.append(point)
            inner = vectors[rows] @ vectors[point] + self.lift[rows] * self.lift[point]
            away = np.sqrt(np.maximum(2 * (self.reach - inner), 0))
            order = np.argpartition(away, len(rows) // 2)
            for half in (order[:len(rows) // 2], order[len(rows) // 2:]):
                todo.append((rows[half], [*path, (node, away[half].min(), away[half].max())]))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Least possible distance of every query, stretched to the vectors' length, from every leaf."""
        away = np.sqrt(np.maximum(2 * (self.reach - queries @ self.vectors[self.vantage].T), 0))
        out = np.zeros((len(queries), len(self.leaves)))
        for i, (_, path) in enumerate(self.leaves):
            for node, low, high in path:
                out[:, i] = np.maximum(out[:, i], np.maximum(low - away[:, node], away[:, node] - high))
        return out

    def search(self, queries: np.ndarray, own: np.ndarray, same: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, ...]:
        """(query, vector, score) of the k best vectors of each query.

        ``same`` numbers the vectors by id; those with a query's number in
        ``own`` are left out.
        """
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        stretch = np.sqrt(self.reach) / lengths
        bounds = self.bounds(queries * stretch[:, None])
        home, slack = bounds.argmin(1), 1e-9 * lengths * np.sqrt(self.reach)
        worst = np.full(len(queries), -np.inf)
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for first_visit in (True, False):
            for i, (rows, _) in enumerate(self.leaves):
                if first_visit:
                    active = np.flatnonzero(home == i)
                else:
                    farthest = np.sqrt(np.maximum(2 * (self.reach - worst * stretch), 0))
                    # The small addition covers rounding near distance 0.
                    active = np.flatnonzero((home != i) & (bounds[:, i] <= factor * farthest + 1e-6 * np.sqrt(self.reach)))
                if not len(active):
                    continue
                scores = queries[active] @ self.vectors[rows].T
                scores[same[rows][None, :] == own[active][:, None]] = -np.inf
                least = worst[active]
                if len(rows) > k:
                    fresh = np.flatnonzero(np.isneginf(least))
                    least[fresh] = np.partition(scores[fresh], len(rows) - k, axis=1)[:, len(rows) - k]
                query, at = np.nonzero((scores >= (least - slack[active])[:, None]) & (scores > -np.inf))
                query, at = active[query], rows[at]
                # Products are added up anew row by row, so that equal vectors get equal scores.
                exact = np.concatenate([np.zeros(0), *[(queries[query[a:a + 65536]] * self.vectors[at[a:a + 65536]]).sum(1)
                                                       for a in range(0, len(at), 65536)]])
                query, at, exact = (np.concatenate(pair) for pair in zip(found, (query, at, exact), strict=True))
                order = np.lexsort((at, -exact, query))
                query, at, exact = query[order], at[order], exact[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                keep = place < k
                found = query[keep], at[keep], exact[keep]
                full = place == k - 1
                worst[query[full]] = exact[full]
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 0.9, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, without those with the query's id.

    Returns query_id, rank (from 1), the id column under its name, and score in
    double precision; ties rank by id.  A vector that is null, empty, zero or
    has a null or non-finite component takes no part, neither as a query nor as
    a candidate; vectors of different lengths are not compared.  Repeated rows
    are candidates of their own.
    """
    columns = [F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("length")]
    points = vectors.where(usable(F.col(vector_col))).select(*columns)
    asked = queries.where(usable(F.col(vector_col))).select(*columns)
    shards = max(-(-points.count() // shard_rows), vectors.sparkSession.sparkContext.defaultParallelism)
    dealt = points.select(F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "*")
    everywhere = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "*")
    id_type = vectors.schema[id_col].dataType
    schema = T.StructType([T.StructField("query_id", id_type), T.StructField(id_col, id_type), T.StructField("score", T.DoubleType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, held, tree = None, [], None
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            edges = np.flatnonzero((np.diff(lengths) != 0) | (np.diff(batch.column("asks").to_numpy(zero_copy_only=False).astype(int)) != 0)) + 1
            for start, stop in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if lengths[start] != length:
                    length, held, tree = lengths[start], [], None
                if not part.column("asks")[0].as_py():
                    held.append(part)
                    continue
                if tree is None and held:
                    table = pa.Table.from_batches(held).combine_chunks()
                    table = table.take(pc.array_sort_indices(table.column("id").combine_chunks()))
                    ids = table.column("id").combine_chunks()
                    names = ids.dictionary_encode()
                    tree, held = Tree(_matrix(table.column("vector").combine_chunks())), []
                    same = pc.fill_null(names.indices, -2).to_numpy()
                if tree is None:
                    continue
                for at in range(0, part.num_rows, BATCH_ROWS):
                    some = part.slice(at, BATCH_ROWS)
                    own = pc.fill_null(pc.index_in(some.column("id"), value_set=names.dictionary), -1).to_numpy()
                    query, vector, score = tree.search(_matrix(some.column("vector")), own, same, k, factor)
                    yield pa.RecordBatch.from_arrays([some.column("id").take(pa.array(query)), ids.take(pa.array(vector)), pa.array(score)],
                                                     names=schema.names)

    found = (dealt.unionByName(everywhere).repartitionById(shards, F.col("shard")).sortWithinPartitions("length", "asks")
             .select("asks", "id", "vector", "length").mapInArrow(search, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
