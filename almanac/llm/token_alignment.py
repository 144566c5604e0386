"""Token sequences of two tokenizers aligned by the bytes they cover.

Both tokenizers split the same bytes.  Places where tokens of both end cut a
text into groups.  They are found by divide and conquer: in each interval of
tokens a common end near the middle is looked up by bisection in the other
tokenizer's ends, and both halves follow; an interval without one is a group.
All intervals of a portion of texts are handled together, level by level.

Two tokens are linked where their bytes overlap.  How often a pair of token ids
is linked in the whole corpus tells which tokens correspond.  Pairs of ids are
counted by Spark and looked up in blocks of a fixed size, so nothing that is sent
to every task grows with the corpus.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.llm.tables import saved

# Split pattern of byte-level vocabularies: contractions, then letters, numbers, other signs, white space.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PORTION_CHARS = 1_000_000
PAIRS_AT_ONCE = 4_000_000
PROBES = (0, 1, -1, 2, -2, 3, -3)
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from code point 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_level(model: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Encoder and token bytes of a byte-level vocabulary in JSON, without its special tokens."""
    content = json.loads(model)
    special, characters = {t["content"] for t in content["added_tokens"]}, byte_of_character()
    ranks = {bytes(characters[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}), pieces


@lru_cache(maxsize=2)
def sentence_pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """Encoder and token bytes of a piece vocabulary with byte fallback."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    return encoder, [bytes([int(p[3:5], 16)]) if encoder.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in enumerate(pieces)]


def shared_cuts(ends: np.ndarray, others: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the ascending ``ends`` also stand in ``others``, by divide and conquer.

    ``first`` and ``last`` give the first and last token of every text; a
    text's last end is always shared.
    """
    def shared(at: np.ndarray) -> np.ndarray:
        return others[np.searchsorted(others, ends[at])] == ends[at]

    cut = np.zeros(len(ends), bool)
    cut[last] = True
    lo, hi = first, last
    while len(lo := lo[inside := hi > lo]):
        hi = hi[inside]
        middle, found = (lo + hi - 1) // 2, np.full(len(lo), -1)
        todo = np.arange(len(lo))
        for step in PROBES:
            at = middle[todo] + step
            valid = np.flatnonzero((at >= lo[todo]) & (at < hi[todo]))
            hit = valid[shared(at[valid])]
            found[todo[hit]] = at[hit]
            todo = np.delete(todo, hit)
        # Longer intervals without a common end near the middle: the nearest one further out.
        todo = todo[hi[todo] - lo[todo] > len(PROBES)]
        if len(todo):
            sizes = hi[todo] - lo[todo]
            owner = np.repeat(np.arange(len(todo)), sizes)
            at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - lo[todo], sizes)
            hit = np.flatnonzero(shared(at))
            hit = hit[np.lexsort((np.abs(at[hit] - middle[todo][owner[hit]]), owner[hit]))]
            owners, nearest = np.unique(owner[hit], return_index=True)
            found[todo[owners]] = at[hit[nearest]]
        split = found >= 0
        lo, hi, found = lo[split], hi[split], found[split]
        cut[found] = True
        lo, hi = np.concatenate((lo, found + 1)), np.concatenate((found, hi))
        order = np.argsort(lo, kind="stable")
        lo, hi = lo[order], hi[order]
    return cut


class Aligner:
    """Aligns portions of texts; made once per task from the two vocabularies' files."""

    def __init__(self, byte_level_model: bytes, piece_model: bytes):
        (self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b) = byte_level(byte_level_model), sentence_pieces(piece_model)
        self.sizes_a, self.sizes_b = (np.array([len(p) for p in pieces]) for pieces in (self.bytes_a, self.bytes_b))
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        self.words = np.array([mark + str(i) for mark in ("", ",", ";", "|") for i in range(self.ids)], "S")

    def tokens(self, text: str | None) -> tuple[list[int], list[int]] | None:
        """Both tokenizers' ids; None where a tokenizer does not keep the text's bytes."""
        if not text:
            return None
        # Byte-level tokens keep every byte; pieces may not.
        b = self.encode_b.encode(text)
        kept = b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode()
        return (self.encode_a.encode_ordinary(" " + text), b) if kept else None

    def __call__(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], list[str], list[np.ndarray], list[np.ndarray]]:
        """Counts, digest of the groups, linked pairs of ids (ascending, as differences) and their numbers, per text."""
        counts = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
        digests, none = [""] * len(texts), np.zeros(0, np.int64)
        pairs, times = [none] * len(texts), [none] * len(texts)
        tokens = [self.tokens(text) for text in texts]
        rows = np.array([i for i, t in enumerate(tokens) if t], np.int64)
        if not len(rows):
            return counts, digests, pairs, times
        n_a, n_b = (np.array([len(tokens[i][side]) for i in rows]) for side in (0, 1))
        a, b = (np.concatenate([np.array(tokens[i][side], np.int64) for i in rows]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        stop_a, stop_b = np.cumsum(n_a), np.cumsum(n_b)
        cut = shared_cuts(ends_a, ends_b, stop_a - n_a, stop_a - 1)
        upto_a = np.flatnonzero(cut) + 1
        upto_b = np.searchsorted(ends_b, ends_a[cut]) + 1
        group_stop = np.searchsorted(upto_a, stop_a) + 1

        # Groups as text: each group's A ids, then its B ids.
        size_a, size_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
        place_a = np.arange(len(a)) + np.repeat(upto_b - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(upto_a, size_b)
        mark_a, mark_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        mark_a[upto_a - size_a], mark_b[upto_b - size_b], mark_a[stop_a - n_a] = 2, 3, 0
        order = np.empty(len(a) + len(b), np.int64)
        order[place_a], order[place_b] = a + mark_a * self.ids, b + mark_b * self.ids
        written = self.words[order].view(np.uint8).reshape(len(order), -1)
        stops = np.cumsum(np.count_nonzero(written, axis=1))[stop_a + stop_b - 1]
        line = written[written != 0].tobytes()

        # Every stretch between neighbouring ends of either tokenizer is the overlap of one pair of tokens.
        alone = np.ones(len(b), bool)
        alone[upto_b - 1] = False
        stretches = np.sort(np.concatenate((ends_a, ends_b[alone])), kind="stable")
        linked = a[np.searchsorted(ends_a, stretches)] * len(self.bytes_b) + b[np.searchsorted(ends_b, stretches)]
        link_stop = np.searchsorted(stretches, ends_a[stop_a - 1]) + 1
        for name, values in zip(COUNTS, (n_a, n_b, np.diff(group_stop, prepend=0), np.diff(link_stop, prepend=0)), strict=True):
            counts[name][rows] = values
        for i, row in enumerate(rows):
            digests[row] = hashlib.sha256(line[stops[i - 1] if i else 0:stops[i]]).hexdigest()
            own, times[row] = np.unique(linked[link_stop[i - 1] if i else 0:link_stop[i]], return_counts=True)
            pairs[row] = np.diff(own, prepend=0)
        return counts, digests, pairs, times


def portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Where to cut a list of texts so that each part has about PORTION_CHARS characters; a longer text stands alone."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text or "") > PORTION_CHARS:
            yield start, i
            start, held = i, 0
        held += len(text or "")
    if texts:
        yield start, len(texts)


def _lists(values: list[np.ndarray], item: pa.DataType) -> pa.ListArray:
    at = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(values), item))


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of ids, how often each is linked, and where every row's pairs start."""
    column = batch.column("pairs")
    at = column.offsets.to_numpy().astype(np.int64)
    steps, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("pairs", "times"))
    at -= at[0]
    running = np.concatenate(([0], np.cumsum(steps)))
    return running[1:] - np.repeat(running[at[:-1]], np.diff(at)), times, at


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, times, _ = _flat(batch)
        own, inverse = np.unique(pairs, return_inverse=True)
        counts = np.bincount(inverse, times, len(own)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts)], names=["pair", "links"])


def align_tokens(docs: DataFrame, byte_level_model: str, piece_model: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Alignment of every document's tokens under two vocabularies, read from local files on the driver.

    Tokenizer A (byte-level, JSON) reads a space and the text, tokenizer B
    (pieces) the text, before which it puts a space itself.  Returns the id
    column unchanged, then n_a and n_b (tokens), n_groups, n_links (pairs of
    tokens whose bytes overlap), n_best (links whose pair of ids is the most
    frequent one of its B id in all documents, ties included), count_sum (the
    links' frequencies added up) and groups_sha256, the digest of
    ``a1,a2|b1;a3|b2,b3`` with the ids in order.  A text that is null, empty or
    not kept byte for byte by both tokenizers has zeros and an empty digest.
    """
    with open(byte_level_model, "rb") as f, open(piece_model, "rb") as g:
        models = f.read(), g.read()
    b_ids = len(sentence_pieces(models[1])[1])
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("groups_sha256", T.StringType()), T.StructField("pairs", T.ArrayType(T.LongType())),
                           T.StructField("times", T.ArrayType(T.IntegerType()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*models)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in portions(texts):
                counts, digests, pairs, times = aligner(texts[start:stop])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), *[pa.array(counts[c]) for c in COUNTS],
                     pa.array(digests), _lists(pairs, pa.int64()), _lists(times, pa.int32())], names=schema.names)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    aligned = saved(texts.mapInArrow(align, schema), "aligned_tokens", compression="zstd")

    counts = aligned.select("pairs", "times").mapInArrow(_pair_counts, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    counts = saved(counts, "linked_pairs")
    best = counts.groupBy((F.col("pair") % b_ids).alias("b")).agg(F.max("links").alias("most"))
    ranked = counts.withColumn("b", F.col("pair") % b_ids).join(best, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    blocks = max(1, -(-counts.count() // PAIRS_AT_ONCE))
    result = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block in range(blocks):
        known = ranked.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow()
        result = _looked_up(result, *(known.column(c).to_numpy() for c in ("pair", "links", "best")))
        if block < blocks - 1:
            result = saved(result, "aligned_tokens", compression="zstd")
    return result.drop("pairs", "times")


def _looked_up(aligned: DataFrame, pairs: np.ndarray, links: np.ndarray, best: np.ndarray) -> DataFrame:
    """Add what a block of the pairs' frequencies contributes to n_best and count_sum."""
    names = aligned.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, times, at = _flat(batch)
            place = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1) if len(pairs) else np.zeros(len(own), np.int64)
            times = np.where(pairs[place] == own, times, 0) if len(pairs) else times * 0
            columns = {c: batch.column(c) for c in names}
            for name, values in (("n_best", best), ("count_sum", links)):
                sums = np.concatenate(([0], np.cumsum(times * values[place]) if len(pairs) else times))
                columns[name] = pa.array(batch.column(name).to_numpy() + np.diff(sums[at]))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    return aligned.mapInArrow(add, aligned.schema)
