"""Finds short test items inside long documents by word-shingle containment.

A test item is a few dozen shingles, a document may hold many thousands, so
the Jaccard similarity of the two says little.  Items are therefore grouped
by size, and for each size class documents are cut into windows of that many
shingles: an item and the window holding it are of like size, and MinHash
finds them.  Every document that shares a window minimum with an item is then
checked exactly: the share of the item's distinct shingles it contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from almanac.llm.texts import chunks, keyed, mix, powers, record_batch, shingle_hashes, shingle_sets, with_id_type

#: Independent hash functions; an item contained to 0.8 is missed by all with a probability below 1e-4.
HASHES = 32
LEAST = 0.8
#: Items handled in one pass over the documents.
BLOCK = 20_000
SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64())])


class ItemIndex:
    """Test items by size class, with the minima of their shingles under every hash function."""

    def __init__(self, ids: list, sets: list[np.ndarray]):
        self.ids, self.sets = ids, sets
        self.factors = (powers(0xD1342543DE82EF95, HASHES + 1)[1:] | np.uint64(1))
        self.classes = []
        sizes = np.array([len(s) for s in sets])
        size = 1
        while (sizes > size // 2).any():
            members = np.flatnonzero((sizes <= size) & (sizes > size // 2))
            if len(members):
                tables = []
                for factor in self.factors:
                    minima = np.array([mix(sets[m] * factor).min() for m in members])
                    order = np.argsort(minima)
                    tables.append((minima[order], members[order]))
                self.classes.append((size, tables))
            size *= 2

    def candidates(self, hashes: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs that share a minimum; ``at`` says where each text's shingles start."""
        found: set[tuple[int, int]] = set()
        if not len(hashes) or not self.classes:
            return found
        for k, factor in enumerate(self.factors):
            values = mix(hashes * factor)
            for size, tables in self.classes:
                counts = -(-np.diff(at) // size)
                text = np.repeat(np.arange(len(counts)), counts)
                within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
                minima = np.minimum.reduceat(values, at[text] + within * size)
                keys, members = tables[k]
                low, high = np.searchsorted(keys, minima), np.searchsorted(keys, minima, "right")
                for w in np.flatnonzero(high > low):
                    found.update((int(text[w]), int(m)) for m in members[low[w]:high[w]])
        return found


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least: float = LEAST) -> DataFrame:
    """(doc_id, item_id, containment) for every item whose shingles a document holds to ``least`` or more.

    ``items`` has item_id and text and may be of any length: it is taken in
    blocks of bounded size, each compared with all documents.  Null and empty
    texts and items contain nothing and are found nowhere; an item of fewer
    words than a shingle is found only in documents that are that very
    sequence.  Repeated rows each give their own rows.  Ids keep their type.
    """
    schema = with_id_type(SCHEMA, docs, id_col)
    schema = schema.set(1, pa.field("item_id", to_arrow_type(items.schema["item_id"].dataType)))
    kept = items.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary").alias("body"))
    blocks = -(-kept.count() // BLOCK)
    texts = keyed(docs, id_col, text_col).select("doc_id", "body")
    result = texts.sparkSession.createDataFrame([], from_arrow_schema(schema))
    for block in range(blocks):
        rows = kept.where(F.pmod(F.xxhash64("item_id", "body"), F.lit(blocks)) == block).toArrow()
        sets = list(shingle_sets(rows.column("body").to_pylist()))
        index = ItemIndex(rows.column("item_id").to_pylist(), sets)

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, out = batch.column("doc_id").to_pylist(), []
                for first, part in chunks(batch.column("body").to_pylist()):
                    hashes, at = shingle_hashes(part)
                    for text, item in sorted(index.candidates(hashes, at)):
                        own = index.sets[item]
                        share = float(np.isin(own, hashes[at[text]:at[text + 1]]).mean())
                        if share >= least:
                            out.append((ids[first + text], index.ids[item], share))
                yield record_batch(schema, *(zip(*out, strict=True) if out else ([], [], [])))

        found = texts.mapInArrow(run, from_arrow_schema(schema))
        result = found if block == 0 else result.union(found)
    return result
