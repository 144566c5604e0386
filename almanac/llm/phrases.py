"""Collocations: phrases of two to four words that stand together more often than their parts suggest.

Texts are parsed into chunks that end at trigger words, chosen by the words'
hashes, so equal passages give equal chunks wherever they stand.  A chunk also
holds the words after it that a phrase starting in it can reach.  Spark counts
each distinct chunk once, with its frequency; phrases are then counted inside
distinct chunks, weighted, and only where they start in a chunk's own words, so
an overlap counts once.

Counting takes two steps.  Words and pairs are counted by hash, which gives a
filter of fixed size; only phrases all of whose pairs may be frequent are then
counted by their text.  The filter saves work and decides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.llm.keyset import KeyFilter
from almanac.llm.tables import saved
from almanac.llm.texts import RangeHash, chunks, mix

MOST_WORDS = 4
# One word in this many ends a chunk.
TRIGGER = np.uint64(32)
PORTION_BYTES = 6_000_000
# Hashes of pairs keep their upper bits only: enough for a filter, and smaller to shuffle.
UPPER_BITS = np.uint64(2**64 - 2**24)

# What a byte is: 0 part of a word, 1 space, 2 the end of a piece that no phrase crosses.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_FACTORS = np.random.default_rng(31).integers(1, 2**62, MOST_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words:
    """The words of some texts: where each starts and ends, its hash, its piece and its text."""

    def __init__(self, bodies: list[bytes]):
        data = LOWER[np.frombuffer(b"\n".join([*bodies, b""]), np.uint8)]
        kind = KIND[data]
        edge = np.diff(np.concatenate(([True], kind > 0, [True])).view(np.int8))
        self.data = data.tobytes()
        self.starts, self.ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        self.hashes = RangeHash(data)(self.starts, self.ends)
        self.pieces = np.cumsum(kind == 2)[self.starts]
        begins = np.cumsum([0, *[len(b) + 1 for b in bodies]])
        self.texts = np.searchsorted(begins, self.starts, "right") - 1
        stop = np.searchsorted(self.pieces, self.pieces, "right")
        #: How many words of its piece follow a word, itself included.
        self.left = stop - np.arange(len(stop))

    def phrase_hashes(self, at: np.ndarray, length: int, salt: np.ndarray) -> np.ndarray:
        """Hashes of the phrases of ``length`` words starting at ``at``, different for each salt."""
        total = salt + np.uint64(length)
        for i, factor in enumerate(_FACTORS[:length]):
            total = total + self.hashes[at + i] * factor
        return mix(total)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's chunks: language, bytes, number of own words."""
    for batch in batches:
        langs = batch.column("lang")
        for first, bodies in chunks(batch.column("body").to_pylist()):
            words = Words(bodies)
            if not len(words.starts):
                continue
            last = np.flatnonzero((words.hashes % TRIGGER == 0) | (words.left == 1))
            start = np.concatenate(([0], last[:-1] + 1))
            reach = last + np.minimum(words.left[last], MOST_WORDS) - 1
            texts = [words.data[a:b] for a, b in zip(words.starts[start].tolist(), words.ends[reach].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(words.texts[start] + first)), pa.array(texts, pa.binary()),
                 pa.array((last - start + 1).astype(np.int32))], names=["lang", "chunk", "own"])


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Portions of the dictionary: words, which of them are a chunk's own, their weights, language salts and languages."""
    def portion(held: list[pa.RecordBatch]):
        table = pa.Table.from_batches(held).combine_chunks()
        words = Words(table.column("chunk").to_pylist())
        first = np.searchsorted(words.texts, words.texts)
        own = table.column("own").to_numpy()[words.texts] > np.arange(len(first)) - first
        langs = table.column("lang").combine_chunks().dictionary_encode()
        names = Words([name.encode().hex().encode() or b"-" for name in langs.dictionary.to_pylist()])
        codes = langs.indices.to_numpy()[words.texts]
        return words, np.flatnonzero(own), table.column("times").to_numpy()[words.texts], names.hashes[codes], langs.dictionary.take(pa.array(codes))

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > PORTION_BYTES:
            yield portion(held)
            held, size = [], 0
    if any(batch.num_rows for batch in held):
        yield portion(held)


def _added_up(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each first stands, and the sum of its weights."""
    own, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    # Sums of whole numbers stay exact in doubles up to 2 ** 53, far above a portion's.
    return own, first, np.bincount(inverse, weights, len(own)).astype(np.int64)


def _hash_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted counts of words and pairs by the upper bits of their hashes."""
    for words, own, weights, salts, _ in _portions(batches):
        for length in (1, 2):
            at = own[words.left[own] >= length]
            keys, _, times = _added_up(words.phrase_hashes(at, length, salts[at]) & UPPER_BITS, weights[at])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "times"])


def phrase_counts(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of one to four words that occur ``least`` times in their language.

    Returns (lang, phrase, words, times) and (lang, n) with the number of all
    word occurrences.  A null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("binary").alias("body")).where(F.col("body").isNotNull())
    dictionary = saved(texts.mapInArrow(_parse, "lang string, chunk binary, own int").groupBy("lang", "chunk", "own")
                       .agg(F.count(F.lit(1)).alias("times")), "phrase_chunks")
    hashed = dictionary.mapInArrow(_hash_counts, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    frequent = KeyFilter(hashed.where(F.col("times") >= least), "key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, own, weights, salts, langs in _portions(batches):
            every = np.arange(len(words.starts))
            known = np.zeros(len(every), bool)
            known[own] = frequent(words.phrase_hashes(own, 1, salts[own]) & UPPER_BITS)
            pair = np.zeros(len(every) + MOST_WORDS, bool)
            at = every[words.left >= 2]
            pair[at] = frequent(words.phrase_hashes(at, 2, salts[at]) & UPPER_BITS)
            for length in range(1, MOST_WORDS + 1):
                at = own[(words.left[own] >= length) & known[own]]
                for step in range(length - 1):
                    at = at[pair[at + step]]
                _, first, times = _added_up(words.phrase_hashes(at, length, salts[at]), weights[at])
                at = at[first]
                phrases = [b" ".join(words.data[a:b].split()) for a, b in
                           zip(words.starts[at].tolist(), words.ends[at + length - 1].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(at)), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(at), length, np.int32)), pa.array(times)], names=["lang", "phrase", "words", "times"])

    counts = (dictionary.mapInArrow(count, "lang string, phrase string, words int, times long")
              .groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where(F.col("times") >= least))
    return saved(counts, "phrase_counts"), dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, absorbed: int = 80, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    A phrase with frequency a, cut into a first part (l) and the rest (r),
    scores floor(2000000 * a / (l + r)) at its lowest-scoring cut.  Phrases that
    occur to ``absorbed`` percent or more inside one longer frequent phrase are
    dropped.  Returns lang, rank, phrase, a, l, r, n (all words of the language)
    and score; ties rank by a, then by the phrase's bytes.  Null and empty texts
    have no words; repeated rows count each time.
    """
    counts, totals = phrase_counts(docs, least, lang_col, text_col)
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("words") > 1).select("lang", "phrase", "words", F.col("times").alias("a"))

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(count))

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = phrases.select("*", cut).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ").alias("rest"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    longer = (phrases.where(F.col("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast(T.DecimalType(20, 0)) * 100 < F.col("a").cast(T.DecimalType(20, 0)) * absorbed)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
