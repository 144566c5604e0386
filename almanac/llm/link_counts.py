"""How many documents each document is similar to, without listing the pairs.

The sets of one group of near copies are dealt to blocks, and every two blocks
are compared in a task of their own, so a group of any size is spread out.
Inside a task one set, the most typical, is counted against all others through
an inverted index.  The answers for the others derive from its answers: only
the index lists of shingles that a set has more, or lacks, are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.texts import record_batch, whole_groups

#: Shingles of one block of sets; two blocks are in memory at once.
BLOCK_SHINGLES = 2_000_000

COUNTS = pa.schema([("set_key", pa.int64()), ("links", pa.int64())])
FIRST, SECOND, BOTH = 0, 1, 2


def similar(common, n_a, n_b):
    """100 * intersection >= 80 * union."""
    return 180 * common >= 80 * (n_a + n_b)


class Overlaps:
    """Counts of shared shingles between any set and all sets of a block."""

    def __init__(self, sets: list[np.ndarray]):
        entries = np.concatenate(sets)
        order = np.argsort(entries, kind="stable")
        entries = entries[order]
        self.owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[order]
        first = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
        self.shingles, self.starts = entries[first], first
        self.lengths = np.diff(np.append(first, len(entries)))
        self.size = len(sets)

    def lists_of(self, shingles: np.ndarray) -> np.ndarray:
        """The numbers of the index lists of those shingles that the block holds."""
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return at[self.shingles[at] == shingles]

    def count(self, lists: np.ndarray) -> np.ndarray:
        """How often each set of the block stands in the given lists."""
        lengths = self.lengths[lists]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[lists] - ends + lengths, lengths)
        return np.bincount(self.owners[places], minlength=self.size)

    def of_all(self, sets: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each of ``sets``, the shingles it shares with every set of the block."""
        lists = [self.lists_of(s) for s in sets]
        typical = lists[int(np.argmax([self.lengths[own].sum() / len(s) for own, s in zip(lists, sets, strict=True)]))]
        known = self.count(typical)
        in_typical, in_own = np.zeros(len(self.shingles), bool), np.zeros(len(self.shingles), bool)
        in_typical[typical] = True
        for own in lists:
            in_own[own] = True
            more, lacks = own[~in_typical[own]], typical[~in_own[typical]]
            in_own[own] = False
            if self.lengths[more].sum() + self.lengths[lacks].sum() < self.lengths[own].sum():
                yield known + self.count(more) - self.count(lacks)
            else:
                yield self.count(own)


def linked_rows(one: list[np.ndarray], times_one: np.ndarray, two: list[np.ndarray],
                times_two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every set of each block, the documents whose set in the other block is similar to it."""
    sizes = np.array([len(s) for s in two])
    links_one, links_two = np.zeros(len(one), np.int64), np.zeros(len(two), np.int64)
    for i, common in enumerate(Overlaps(two).of_all(one)):
        linked = similar(common, len(one[i]), sizes)
        links_one[i] = times_two[linked].sum()
        links_two[linked] += times_one[i]
    return links_one, links_two


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task"):
        task, part, keys, times = (table.column(c).to_numpy() for c in ("task", "part", "set_key", "times"))
        shingles = table.column("shingles")
        starts = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1])))
        for start, stop in zip(starts, np.append(starts[1:], len(task)), strict=True):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in shingles.slice(start, stop - start)]
            own, often, names = part[start:stop], times[start:stop], keys[start:stop]
            one, two = np.flatnonzero(own != SECOND), np.flatnonzero(own != FIRST)
            if not len(one) or not len(two):
                continue
            links_one, links_two = linked_rows([sets[i] for i in one], often[one], [sets[i] for i in two], often[two])
            yield record_batch(COUNTS, names[one], links_one)
            if own[0] != BOTH:
                yield record_batch(COUNTS, names[two], links_two)


def count_links(sets: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(set_key, links): the documents with a set similar to each set, those with the set itself included.

    ``sets`` has set_key, component, times (documents with this set),
    group_shingles (the sizes of all sets of its component together) and
    shingles, sorted 64-bit hashes.  Only sets of one component are compared.
    """
    parts = F.ceil(F.col("group_shingles") / block_shingles).cast("int")
    own = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    dealt = (sets.withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    part = F.when(F.col("own") == F.col("other"), BOTH).when(F.col("own") < F.col("other"), FIRST).otherwise(SECOND)
    tasks = dealt.select(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                         part.alias("part"), "set_key", "times", "shingles")
    counted = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_count_blocks, "set_key long, links long")
    return counted.groupBy("set_key").agg(F.sum("links").alias("links"))
