"""Groups of documents linked by the Jaccard similarity of their word shingles, exact at any size.

Equal sets are joined once, as one.  Each set is indexed under the few of its
shingles that any partner must share (a prefix in one global order, rare
shingles first).  Index lists are sorted by set size and hold each shingle's
position, so partners of unfit size or too late a position are skipped in
blocks.  Sets of one list are first compared with their neighbours only; what
is linked then answers for one another, and only sets that are still in
different groups are compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from almanac.llm.components import components
from almanac.llm.keyset import KeyFilter
from almanac.llm.link_counts import count_links, similar
from almanac.llm.tables import saved
from almanac.llm.texts import keyed, mix, record_batch, shingle_sets, whole_groups, with_id_type

#: Shingles found in so many sets are sorted last, so that few sets are indexed under them.
FREQUENT = 10

PROFILE = pa.schema([("row_key", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64()), ("set_key", pa.int64()),
                     ("bits", pa.binary()), ("shingle", pa.int64())])
INDEX = pa.schema([("shingle", pa.int64()), ("n", pa.int32()), ("set_key", pa.int64()), ("pos", pa.int32())])
INDEX_SCHEMA = "shingle long, n int, set_key long, pos int"
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def set_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5DEECE66D)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit per hash slot, at least two slots for each shingle."""
    slots = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    marks = np.zeros(slots, bool)
    marks[(shingles >> np.uint64(20)) & np.uint64(slots - 1)] = True
    return np.packbits(marks).tobytes()


def may_be_similar(bits_a: bytes, n_a: int, bits_b: bytes, n_b: int) -> bool:
    """False only if the bitmaps differ in more slots than similar sets of these sizes can."""
    a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
    while len(a) > len(b):
        a = a[:len(a) // 2] | a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] | b[len(b) // 2:]
    different = int(np.bitwise_count(a ^ b).sum())
    return similar((n_a + n_b - different) // 2, n_a, n_b)


def profiles(texts: DataFrame) -> DataFrame:
    """A row for each text, and rows of shingles that a batch holds twice or more with their counts in ``n``."""
    schema = with_id_type(PROFILE, texts, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bits, every = [], [], [], []
            for shingles in shingle_sets(batch.column("body").to_pylist()):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                bits.append(bitmap(shingles) if len(shingles) else b"")
                every.append(shingles)
            yield record_batch(schema, batch.column("row_key"), batch.column("doc_id"), sizes, keys, bits,
                               pa.nulls(len(keys), pa.int64()))
            every = np.sort(np.concatenate(every)) if every else np.zeros(0, np.uint64)
            starts = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, int)
            counts = np.diff(np.append(starts, len(every)))
            often = counts > 1
            none = pa.nulls(int(often.sum()), pa.int64())
            yield record_batch(schema, none, none.cast(schema.field("doc_id").type), counts[often], none,
                               pa.nulls(len(none), pa.binary()), every[starts[often]].view(np.int64))

    return texts.mapInArrow(run, from_arrow_schema(schema))


def prefixes(texts: DataFrame, frequent) -> DataFrame:
    """Index entries of every distinct set of a batch.

    Shingles that the broadcast filter ``frequent`` answers for come last,
    the others by their hash: any filter gives one order for all sets, and
    the result does not depend on which.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, parts = set(), []
            for shingles in shingle_sets(batch.column("body").to_pylist()):
                n = len(shingles)
                key = set_key(shingles)
                if not n or key in done:
                    continue
                done.add(key)
                last = frequent.value(shingles)
                ordered = np.concatenate((shingles[~last], shingles[last]))[:n - -(-4 * n // 5) + 1]
                parts.append((ordered.view(np.int64), np.full(len(ordered), n, np.int32), np.full(len(ordered), key),
                              np.arange(len(ordered), dtype=np.int32)))
            if parts:
                yield record_batch(INDEX, *map(np.concatenate, zip(*parts, strict=True)))

    return texts.mapInArrow(run, INDEX_SCHEMA)


def shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of entries sorted by shingle, size and set: those whose shingle stands in two sets at least, once each."""
    for table in whole_groups(batches, "shingle"):
        shingle, key = table.column("shingle").to_numpy(), table.column("set_key").to_numpy()
        first = np.ones(len(key), bool)
        first[1:] = (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])
        shingle = shingle[first]
        same = shingle[1:] == shingle[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
        yield from table.take(np.flatnonzero(first)[shared]).to_batches()


def fit(n_a, pos_a, n_b, pos_b):
    """Whether sets can be similar by their sizes and by what is left after a shared shingle's positions."""
    return similar(np.minimum(n_a - pos_a, n_b - pos_b), n_a, n_b)


def _pairs(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.stack([np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b])], 1)
    pairs = np.unique(np.sort(pairs, 1), axis=0)
    return record_batch(PAIRS, pairs[:, 0], pairs[:, 1])


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets that follow one another in an index list sorted by size, and of each set with the list's centre.

    The centre is the set with the most entries in shared lists: of a text
    and its altered copies it is the text itself, to which all are similar
    even where two copies are not.
    """
    for table in whole_groups(batches, "shingle"):
        shingle, n, key, pos, shared = (table.column(c).to_numpy() for c in [*INDEX.names, "shared"])
        n = n.astype(np.int64)
        at = np.flatnonzero((shingle[1:] == shingle[:-1]) & fit(n[1:], pos[1:], n[:-1], pos[:-1]))
        starts = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
        sizes = np.diff(np.append(starts, len(shingle)))
        centre = np.repeat(np.lexsort((key, shared, shingle))[starts + sizes - 1], sizes)
        own = np.flatnonzero((np.arange(len(key)) != centre) & fit(n, pos, n[centre], pos[centre]))
        yield _pairs([key[at], key[own]], [key[at + 1], key[centre[own]]])


def across_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets of one index list that no link joins yet, directly or through others."""
    for table in whole_groups(batches, "shingle"):
        shingle, n, key, pos, group = (table.column(c).to_numpy() for c in [*INDEX.names, "component"])
        n = n.astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
        stops = np.append(starts[1:], len(shingle))
        mixed = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
        left, right = [], []
        for start, stop in zip(starts[mixed], stops[mixed], strict=True):
            own, sizes = group[start:stop], n[start:stop]
            names, counts = np.unique(own, return_counts=True)
            main = names[counts.argmax()]
            low = start + np.searchsorted(sizes, -(-4 * sizes // 5))
            high = start + np.searchsorted(sizes, 5 * sizes // 4, "right")
            for i in np.flatnonzero(own != main):
                other = np.arange(low[i], high[i])
                i += start
                other = other[(group[other] != group[i]) & ((group[other] == main) | (other > i))]
                other = other[fit(n[i], pos[i], n[other], pos[other])]
                left.append(np.full(len(other), key[i]))
                right.append(key[other])
        yield _pairs(left, right)


def sorted_index(index: DataFrame, function, schema: str) -> DataFrame:
    return index.repartition("shingle").sortWithinPartitions("shingle", "n", "set_key").mapInArrow(function, schema)


def links(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) that are similar, first by bitmaps, then exactly; and the whole sets (set_key, shingles) this took."""
    one, two = (sets.select(F.col("set_key").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab")

    def by_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("bits_a", "n_a", "bits_b", "n_b")]
            keep = np.array([may_be_similar(*x) for x in zip(*columns, strict=True)], bool)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    likely = saved(pairs.distinct().join(one, "a").join(two, "b").mapInArrow(by_bitmap, "a long, b long"), "likely_pairs")
    needed = likely.select(F.col("a").alias("set_key")).union(likely.select("b")).distinct()
    rows = needed.join(sets, "set_key").select("row_key")
    wanted = texts.sparkSession.sparkContext.broadcast(KeyFilter(rows, "row_key"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = batch.filter(pa.array(wanted.value(batch.column("row_key").to_numpy())))
            own = {set_key(s): s.tobytes() for s in shingle_sets(hit.column("body").to_pylist())}
            yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.int64()), pa.array(list(own.values()), pa.binary())],
                                             names=["set_key", "shingles"])

    def exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("one").to_pylist(), batch.column("two").to_pylist(), strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = np.sort(np.concatenate((a, b)), kind="stable")
                keep.append(similar(int((both[1:] == both[:-1]).sum()), len(a), len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(np.array(keep, bool)))

    whole = saved(texts.mapInArrow(packed, "set_key long, shingles binary").join(needed, "set_key", "left_semi")
                  .dropDuplicates(["set_key"]), "needed_sets")
    full = (likely.join(whole.select(F.col("set_key").alias("a"), F.col("shingles").alias("one")), "a")
            .join(whole.select(F.col("set_key").alias("b"), F.col("shingles").alias("two")), "b"))
    return saved(full.mapInArrow(exactly, "a long, b long"), "similar_pairs"), whole


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_links: bool = False) -> DataFrame:
    """doc_id, n_shingles and component_id for every document, and n_links if asked for.

    Two documents link when their sets of distinct five-word shingles have a
    Jaccard similarity of 0.8 or more; ``component_id`` is the smallest id
    that links lead to, the document's own included, and ``n_links`` the
    number of other documents that this one links with.  A text of fewer words
    has its whole word sequence as its one shingle; a text that is null or
    has no words has none and stays alone.  Repeated rows each get their row.
    Ids keep their type.  Sets are told apart by 64-bit keys.
    """
    spark = docs.sparkSession
    texts = keyed(docs, id_col, text_col)
    profile = saved(profiles(texts), "shingle_profiles")
    rows = profile.where("set_key is not null")
    counted = profile.where("set_key is null").groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = spark.sparkContext.broadcast(KeyFilter(counted.where(F.col("n") >= FREQUENT), "shingle"))
    sets = saved(rows.where("n > 0").groupBy("set_key").agg(
        F.first("n").alias("n"), F.first("bits").alias("bits"), F.min("row_key").alias("row_key"),
        F.count("*").alias("times"), F.min("doc_id").alias("least")), "shingle_sets")

    index = saved(sorted_index(prefixes(texts.select("body"), frequent), shared_entries, INDEX_SCHEMA), "shingle_index")
    entries = index.groupBy("set_key").agg(F.count("*").alias("shared"))
    near, near_sets = links(sorted_index(index.join(entries, "set_key").select(*INDEX.names, "shared"), neighbours, "a long, b long"),
                            sets, texts)
    groups = components(near)
    labelled = index.join(groups, index.set_key == groups.node, "left").select(
        *INDEX.names, F.coalesce("component", "set_key").alias("component"))
    far, far_sets = links(sorted_index(labelled, across_groups, "a long, b long"), sets, texts)
    groups = components(near.union(far)).withColumnRenamed("node", "set_key")

    # Tables written between the joins let Spark split the rows of a large group over tasks.
    members = saved(groups.join(sets, "set_key").select("set_key", "component", "n", "times", "least"), "similar_sets")
    totals = saved(members.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("n").alias("group_shingles")), "set_groups")
    grouped = members.join(totals, "component").select("set_key", "component", "times", "component_id", "group_shingles")
    if with_links:
        whole = near_sets.union(far_sets.join(near_sets, "set_key", "left_anti"))
        grouped = grouped.join(count_links(grouped.join(whole, "set_key")), "set_key")
    else:
        grouped = grouped.withColumn("links", F.lit(None).cast("long"))
    answers = saved(sets.select("set_key", "times", "least").join(grouped.drop("times"), "set_key", "left").select(
        "set_key", F.when(F.col("component").isNull(), F.col("least")).otherwise(F.col("component_id")).alias("component_id"),
        (F.coalesce("links", "times") - 1).alias("n_links")), "set_answers")

    has_words = F.col("n") > 0
    return rows.join(answers, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(has_words, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        *([F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")] if with_links else []))
