"""Removes every byte of a 200-byte string that also stands anywhere else in the corpus.

Every 200-byte window is filed under one of its 64-byte parts, the one with
the least hash, so equal windows are filed alike.  Neighbouring windows mostly
share that part (their anchor) and travel as one fragment.  Only fragments
whose anchor occurs twice or more are sent on.  A task that receives all
fragments of an anchor sorts what follows the anchors with a suffix array;
neighbours' common prefixes then tell which windows agree to the right of
their anchor, and a hash of the bytes before it tells the rest.  Of fragments
that are equal throughout only one brings its bytes.  Anchors with very many
different fragments would overfill a task; their windows are sent on one by
one, as hashes, and meet under those instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.keyset import KeyFilter
from almanac.llm.suffix_array import suffix_array
from almanac.llm.tables import saved
from almanac.llm.texts import RangeHash, mix, record_batch, whole_groups

LENGTH = 200
ANCHOR = 64
#: Bytes that make one symbol of the sorted text.
SYMBOL = 40
REACH = LENGTH - ANCHOR
#: Bytes cut into fragments at a time; a task holds about 100 times as much.
PORTION_BYTES = 500_000
#: Different fragments of one anchor that a task sorts at most; those of other anchors are compared window by window.
CROWDED = 2_000

FRAGMENTS = pa.schema([("anchor", pa.int64()), ("row_key", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()),
                       ("lead", pa.int32()), ("content", pa.int64()), ("body", pa.binary()), ("many", pa.bool_())])
FRAGMENTS_SCHEMA = "anchor long, row_key long, start long, stop long, lead int, content long, body binary, many boolean"
SPANS = pa.schema([("row_key", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])


def pieces(bodies: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in portions of bounded size: rows, offsets and bytes; cuts overlap so that no window is lost."""
    rows, offsets, parts, size = [], [], [], 0
    for row, body in enumerate(bodies):
        for offset in range(0, len(body) - LENGTH + 1, PORTION_BYTES):
            part = body[offset:offset + PORTION_BYTES + LENGTH - 1]
            if parts and size + len(part) > PORTION_BYTES:
                yield rows, offsets, parts
                rows, offsets, parts, size = [], [], [], 0
            rows.append(row)
            offsets.append(offset)
            parts.append(part)
            size += len(part)
    if parts:
        yield rows, offsets, parts


def fragments(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Fragments of texts of LENGTH bytes or more, joined to one buffer.

    Returns the buffer's range hash and, for each fragment, its part's
    number, first window, last window, anchor position and anchor hash.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    hashes = RangeHash(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = hashes(at, at + ANCHOR)
    low = np.uint64(0xFFFFFFFF)
    least, width = (grams & ~low) | at.astype(np.uint64), 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    anchor = (least & low).astype(np.int64)

    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    part = np.repeat(np.arange(len(parts)), ends - starts - LENGTH + 1)
    window = np.arange(len(part)) + np.repeat(np.arange(len(parts)) * (LENGTH - 1), ends - starts - LENGTH + 1)
    anchor = anchor[window]
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))))
    last = np.append(new[1:], len(window)) - 1
    return hashes, part[new], window[new], window[last], anchor[new], grams[anchor[new]].view(np.int64)


def contents(hashes, first: np.ndarray, last: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash for a fragment's bytes and its anchor's place in them."""
    return mix(hashes(first, last + LENGTH) + (at - first).astype(np.uint64))


def bringer(content: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A key for a row that brings the bytes of a content."""
    return mix(content + mix(rows.view(np.uint64))).view(np.int64)


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor, content and row key of every fragment; of equal contents in a portion, two at most."""
    for batch in batches:
        keys = batch.column("row_key").to_numpy()
        for rows, _, parts in pieces(batch.column("body").to_pylist()):
            hashes, part, first, last, at, anchor = fragments(parts)
            content = contents(hashes, first, last, at)
            order = np.argsort(content, kind="stable")
            third = np.zeros(len(order), bool)
            third[order[2:]] = content[order[2:]] == content[order[:-2]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[~third]), pa.array(bringer(content, keys[np.array(rows)[part]])[~third]),
                 pa.array(content.view(np.int64)[~third])], names=["anchor", "bringer", "content"])


def repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that stand twice or more, with one bringer for each of their contents where these differ, and their number."""
    for table in whole_groups(batches, "anchor"):
        anchor, key, content = (table.column(c).to_numpy() for c in ("anchor", "bringer", "content"))
        _, inverse, counts = np.unique(anchor, return_inverse=True, return_counts=True)
        hit = np.flatnonzero(counts[inverse] > 1)
        _, one = np.unique(content[hit], return_index=True)
        one = hit[one]
        _, group, kinds = np.unique(anchor[one], return_inverse=True, return_counts=True)
        differ = kinds[group] > 1
        yield pa.RecordBatch.from_arrays([pa.array(anchor[one]), pa.array(key[one], mask=~differ), pa.array(kinds[group])],
                                         names=["anchor", "bringer", "kinds"])


def merged(starts: np.ndarray, stops: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping or touching spans of the same row joined; spans come sorted by row and start, and by stop alike."""
    if not len(starts):
        return starts, stops, rows
    new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (starts[1:] > stops[:-1])))
    first = np.flatnonzero(new)
    return starts[first], stops[np.append(first[1:], len(starts)) - 1], rows[first]


def single_windows(hashes, split: np.ndarray, part: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray,
                   anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fragments, in order, with those to ``split`` replaced by their windows.

    A window is filed under the hash of its bytes, and its anchor position is
    the one before it, which no fragment has.
    """
    counts = np.where(split, last - first + 1, 1)
    source = np.repeat(np.arange(len(counts)), counts)
    split = split[source]
    part, first, last, at, anchor = (x[source] for x in (part, first, last, at, anchor))
    first = first + np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
    last, at = np.where(split, first, last), np.where(split, first - 1, at)
    anchor[split] = hashes(first[split], first[split] + LENGTH).view(np.int64)
    return part, first, last, at, anchor


def repeated_fragments(wanted, bringers, crowded, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments with a wanted anchor, those of ``bringers`` with their bytes, and single windows of ``crowded`` anchors.

    Fragments that the same portion holds twice are repeated as a whole: their
    spans are given without bytes, and one copy, of no row, stands for them.
    """
    for batch in batches:
        keys = batch.column("row_key").to_numpy()
        for rows, offsets, parts in pieces(batch.column("body").to_pylist()):
            hashes, part, first, last, at, anchor = fragments(parts)
            hit = np.flatnonzero(wanted(anchor))
            part, first, last, at, anchor = (x[hit] for x in (part, first, last, at, anchor))
            part, first, last, at, anchor = single_windows(hashes, crowded(anchor), part, first, last, at, anchor)
            begin = np.cumsum([0, *map(len, parts)])[part]
            shift = np.array(offsets, np.int64)[part] - begin
            row = keys[np.array(rows)[part]] if len(part) else np.zeros(0, np.int64)
            same = contents(hashes, first, last, at)
            _, one, inverse, counts = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
            many = counts[inverse] > 1
            spans = merged((first + shift)[many], (last + LENGTH + shift)[many], row[many])
            none = pa.nulls(len(spans[0]), pa.int32())
            yield record_batch(FRAGMENTS, mix(spans[2].view(np.uint64)).view(np.int64), spans[2], spans[0], spans[1], none,
                               pa.nulls(len(none), pa.int64()), pa.nulls(len(none), pa.binary()), pa.nulls(len(none), pa.bool_()))
            brings = (np.bincount(inverse, bringers(bringer(same, row)), len(one)) > 0).tolist()
            buffer = b"".join(parts)
            yield record_batch(FRAGMENTS, anchor[one], pa.array(row[one], mask=many[one]), (first + shift)[one],
                               (last + LENGTH + shift)[one], (at - first)[one].astype(np.int32),
                               same[one].view(np.int64),
                               [buffer[a:b + LENGTH] if own else None
                                for a, b, own in zip(first[one].tolist(), last[one].tolist(), brings, strict=True)], many[one])


def right_order(rights: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of byte strings of at most LENGTH bytes, and the common prefix of each with the one before.

    The strings, cut into symbols that are ranked by their bytes, are sorted
    as suffixes of one joined text.
    """
    cut = [[r[i:i + SYMBOL] for i in range(0, len(r), SYMBOL)] for r in rights]
    rank = {s: i for i, s in enumerate(sorted({s for symbols in cut for s in symbols}), 1)}
    text, number = [], {}
    for i, symbols in enumerate(cut):
        number[len(text)] = i
        text += [rank[s] for s in symbols]
        text.append(0)
    order = np.array([number[i] for i in suffix_array(text) if i in number])
    rows = np.frombuffer(b"".join(r.ljust(LENGTH, b"\0") for r in rights), np.uint8).reshape(-1, LENGTH)[order]
    size = np.array([len(r) for r in rights])[order]
    differ = np.concatenate((rows[1:] != rows[:-1], np.ones((len(rows) - 1, 1), bool)), 1).argmax(1)
    return order, np.concatenate(([0], np.minimum(differ, np.minimum(size[1:], size[:-1]))))


def repeated_windows(bodies: list[bytes], leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each fragment that another of these fragments holds too (first > last: none)."""
    order, common = right_order([b[lead:lead + LENGTH] for b, lead in zip(bodies, leads.tolist(), strict=True)])
    leads, count = leads[order], np.array([len(b) - LENGTH + 1 for b in bodies])[order]
    left = np.frombuffer(b"".join(bodies[i][:lead][::-1].ljust(REACH, b"\0") for i, lead in zip(order.tolist(), leads.tolist(), strict=True)),
                         np.uint8).reshape(-1, REACH)
    low, high = np.full(len(order), LENGTH), np.full(len(order), -1)
    before = np.zeros(len(order), np.uint64)
    for back in range(REACH + 1):  # windows that begin so many bytes before their anchor
        if back:
            before = mix(before + left[:, back - 1] + np.uint64(1))
        own = np.flatnonzero((back <= leads) & (back > leads - count))
        agree = np.cumsum(common < LENGTH - back).astype(np.uint64)[own]
        window = mix(before[own] ^ (agree * np.uint64(0x9E3779B97F4A7C15)))
        by = np.argsort(window)
        equal = window[by[1:]] == window[by[:-1]]
        found = own[np.unique(np.concatenate((by[1:][equal], by[:-1][equal])))]
        low[found] = np.minimum(low[found], leads[found] - back)
        high[found] = np.maximum(high[found], leads[found] - back)
    first, last = np.empty_like(low), np.empty_like(high)
    first[order], last[order] = low, high
    return first, last


def spans_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of rows, from fragments sorted by anchor."""
    for table in whole_groups(batches, "anchor"):
        ready = table.filter(pc.is_null(table.column("content")))
        yield record_batch(SPANS, *(ready.column(c).combine_chunks() for c in SPANS.names))
        table = table.filter(pc.is_valid(table.column("content")))
        if not table.num_rows:
            continue
        anchor, start, stop, lead, content, many = (
            table.column(c).to_numpy() for c in ("anchor", "start", "stop", "lead", "content", "many"))
        _, one, same, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
        whole = (times > 1) | (np.bincount(same, many) > 0)
        brought = np.flatnonzero(table.column("body").is_valid().to_numpy())
        source = np.full(len(one), -1)
        source[same[brought]] = brought
        first, last = np.full(len(one), LENGTH), np.full(len(one), -1)
        _, inverse, kinds = np.unique(anchor[one], return_inverse=True, return_counts=True)
        several = np.flatnonzero((kinds[inverse] > 1) & (lead[one] >= 0))  # a single window is repeated as a whole or not at all
        if len(several):
            first[several], last[several] = repeated_windows(
                table.column("body").take(source[several]).to_pylist(), lead[one[several]])
        begin = np.where(whole[same], start, start + first[same])
        end = np.where(whole[same], stop, start + last[same] + LENGTH)
        rows = table.column("row_key").combine_chunks()  # null where a copy stands for others
        keep = rows.is_valid().to_numpy(zero_copy_only=False) & (end > begin)
        yield record_batch(SPANS, rows.fill_null(0).to_numpy()[keep], begin[keep], end[keep])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(row_key, start, stop): byte spans covered by repeated strings, possibly overlapping, of keyed texts."""
    texts = texts.select("row_key", "body")
    repeated = saved(texts.mapInArrow(anchors, "anchor long, bringer long, content long").repartition("anchor")
                     .sortWithinPartitions("anchor").mapInArrow(repeated_anchors, "anchor long, bringer long, kinds long"), "repeated_anchors")
    context = texts.sparkSession.sparkContext
    wanted = context.broadcast(KeyFilter(repeated, "anchor"))
    bringers = context.broadcast(KeyFilter(repeated.where((F.col("kinds") <= CROWDED) & F.col("bringer").isNotNull()), "bringer"))
    crowded = context.broadcast(KeyFilter(repeated.where(F.col("kinds") > CROWDED), "anchor"))
    found = texts.mapInArrow(lambda batches: repeated_fragments(wanted.value, bringers.value, crowded.value, batches), FRAGMENTS_SCHEMA)
    return found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        spans_of_groups, "row_key long, start long, stop long")


def cut(body: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed and the number of maximal removed runs."""
    kept, done, runs = [], 0, 0
    for start, stop in sorted(spans):
        if start > done or not runs:
            kept.append(body[done:start])
            runs += 1
        done = max(done, stop)
    rest = b"".join([*kept, body[done:]])
    return rest, len(body) - len(rest), runs


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated strings, and n_bytes, n_removed, n_spans and kept_sha256 of every text.

    All copies of a repeated string go, the first one too, whether they stand
    in one document or in several, and a repeated row is a copy of the other.
    A null text stays null and counts as empty; characters cut in half are
    left out of the text, while the digest covers all remaining bytes.
    Columns of ``docs`` that have the names of the new ones are replaced.
    """
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}
    docs = docs.drop(*added)
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    spans = repeated_spans(docs.select(key.alias("row_key"), body.alias("body"))).groupBy("row_key").agg(
        F.collect_list(F.struct("start", "stop")).alias("__spans"))
    joined = docs.withColumn("__row", key).join(spans, F.col("__row") == F.col("row_key"), "left").select(*docs.columns, "__spans")

    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, figures = [], []
            for text, found in zip(batch.column(text_col).to_pylist(), batch.column("__spans").to_pylist(), strict=True):
                whole = (text or "").encode()
                rest, removed, runs = cut(whole, [(s["start"], s["stop"]) for s in found or []])
                texts.append(None if text is None else rest.decode("utf-8", "ignore"))
                figures.append((len(whole), removed, runs, hashlib.sha256(rest).hexdigest()))
            columns = [pa.array(texts, pa.string()) if c == text_col else batch.column(c) for c in names]
            columns += [pa.array(c, pa.string() if isinstance(c[0], str) else pa.int64()) for c in zip(*figures, strict=True)] or [
                pa.array([], pa.string() if kind == "string" else pa.int64()) for kind in added.values()]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

    schema = docs.schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return joined.mapInArrow(run, schema)
