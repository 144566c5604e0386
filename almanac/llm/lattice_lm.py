"""Text likelihood under a unigram model over subwords, summed over all segmentations.

The subwords are those of an existing vocabulary file.  A piece's weight
joins the vocabulary's own ranking with how often the piece is used in the
training texts.  A word's probability is the sum over every way to cut it
into pieces, by a forward recursion in log space, computed once for each
distinct word of the corpus.  Frequent words, whose number is bounded, are
sent to the tasks that score texts; all others reach their texts by a join,
where no word is frequent enough to be a hot key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from almanac.llm.tables import saved
from almanac.llm.texts import keyed, record_batch, with_id_type

#: Words sent to every task, at most.
FREQUENT = 200_000
#: Piece uses that the vocabulary's ranking counts for.
PRIOR_WEIGHT = 100_000.0
ROWS_PER_BATCH = 200_000
MARK = "▁"
END = "</s>"

PARTS = pa.schema([("text_no", pa.int64()), ("doc_id", pa.int64()), ("word", pa.binary()), ("n", pa.int64()),
                   ("known", pa.int64()), ("by_count", pa.float64()), ("by_lattice", pa.float64())])


def load(vocabulary: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary)


class Lattice:
    """Log probabilities of pieces and of whole words."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        #: Every beginning of a piece; 0 where it is no piece itself.
        self.starts = {piece[:i]: 0.0 for piece in pieces for i in range(1, len(piece))} | pieces
        self.longest = max(map(len, pieces))
        self.bytes = [pieces[f"<0x{b:02X}>"] for b in range(256)]
        self.spelt: dict[str, float] = {}

    @classmethod
    def of(cls, model: sentencepiece.SentencePieceProcessor, uses: dict[int, int], ends: int) -> Lattice:
        """Ranks of the vocabulary as a Zipf prior, plus the training texts' uses of each piece."""
        ids = [i for i in range(model.get_piece_size())
               if not model.is_control(i) and not model.is_unknown(i) and model.get_score(i) > -1e8]
        ranked = sorted(ids, key=lambda i: (model.is_byte(i), -model.get_score(i), i))
        prior = {i: 1 / (rank + 2.7) for rank, i in enumerate(ranked)}
        total = sum(prior.values())
        weight = {i: PRIOR_WEIGHT * p / total + uses.get(i, 0) for i, p in prior.items()}
        everything = sum(weight.values()) + ends + 1
        return cls({model.id_to_piece(i): math.log(w / everything) for i, w in weight.items()}
                   | {END: math.log((ends + 1) / everything)})

    def word(self, word: str) -> float:
        """Natural log of the word's probability over all its segmentations.

        Characters that no piece holds are spelt with the byte pieces.  Only as
        many positions are kept as the longest piece has characters.
        """
        text = MARK + word
        size, starts, exp, log = len(text), self.starts, math.exp, math.log
        ring = min(size, self.longest) + 1
        terms: list[list[float]] = [[] for _ in range(ring)]
        here = 0.0
        for at in range(size):
            for end in range(at + 1, size + 1):
                if (p := starts.get(text[at:end])) is None:
                    break
                if p < 0:
                    terms[end % ring].append(here + p)
            if (spelt := self.spelt.get(text[at])) is None:
                spelt = self.spelt[text[at]] = sum(self.bytes[b] for b in text[at].encode("utf-8", "replace"))
            ways = terms[(at + 1) % ring]
            ways.append(here + spelt)
            top = max(ways)
            here = top + log(sum([exp(t - top) for t in ways])) if len(ways) > 1 else top
            ways.clear()
        return here


def word_table(docs: DataFrame, learn: Column, text_col: str) -> DataFrame:
    """word, c: every distinct lower-case word and its count in the training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trained, seen = Counter(), set()
            for body, use in zip(batch.column("body").to_pylist(), batch.column("learn").to_pylist(), strict=True):
                (trained if use else seen).update(body.lower().split())
            words = [*trained, *(seen - trained.keys())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()),
                                              pa.array([trained[w] for w in words], pa.int64())], names=["word", "c"])

    texts = docs.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"), learn.alias("learn"))
    return texts.mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score_texts(docs: DataFrame, vocabulary: str, learn: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per document: tokens, known tokens, training size, base_score and the lattice model's score.

    ``learn`` marks the training documents, ``vocabulary`` is the path of a
    subword model file.  Tokens are lower-case words and one end per text;
    a null or empty text is its end alone.  Ids may have any simple type.  Both scores are log10
    probabilities; the base score counts whole words with add-one smoothing.
    """
    spark = docs.sparkSession
    # Tasks get the file's bytes, as the path may exist on the driver only.
    file = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())
    schema = with_id_type(PARTS, docs, id_col)
    words = saved(word_table(docs, learn, text_col), "word_counts")
    ends = docs.where(learn).count()
    size = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    total, distinct = size[0] + ends, size[1] + (ends > 0)
    base = math.log10(total + distinct + 1)

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(file.value)
        for batch in batches:
            found = Counter()
            texts = [w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            for ids, c in zip(model.encode(texts), batch.column("c").to_pylist(), strict=True):
                for i in ids:
                    found[i] += c
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())],
                                             names=["piece", "n"])

    used = words.where("c > 0").mapInArrow(uses, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect()
    lattice = Lattice.of(load(file.value), dict(map(tuple, used)), ends)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lattice.word(w.decode("utf-8", "replace")) / math.log(10) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=["word", "c", "lp"])

    weighed = saved(words.mapInArrow(weigh, "word binary, c long, lp double"), "word_scores")
    top = weighed.orderBy(F.desc("c"), "word").limit(FREQUENT).toArrow()
    frequent = spark.sparkContext.broadcast(dict(zip(
        top.column("word").to_pylist(),
        zip(top.column("c").to_pylist(), top.column("lp").to_pylist(), strict=True), strict=True)))
    end_base, end_lp = math.log10(ends + 1) - base, lattice.pieces[END] / math.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what its frequent words add, and one for each of its other words."""
        table = {w: (c > 0, math.log10(c + 1) - base, lp) for w, (c, lp) in frequent.value.items()}
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column("body").to_pylist(), strict=True):
                number += 1
                n, known, by_count, by_lattice = 1, int(ends > 0), end_base, end_lp
                for word, times in Counter(body.lower().split()).items():
                    n += times
                    if entry := table.get(word):
                        known += times * entry[0]
                        by_count += times * entry[1]
                        by_lattice += times * entry[2]
                    else:
                        rows.append((number, None, word, times, 0, 0.0, 0.0))
                rows.append((number, doc_id, None, n, known, by_count, by_lattice))
            for i in range(0, len(rows), ROWS_PER_BATCH):
                yield record_batch(schema, *zip(*rows[i:i + ROWS_PER_BATCH], strict=True))

    parts = saved(keyed(docs, id_col, text_col).select("doc_id", "body").mapInArrow(score, from_arrow_schema(schema)), "text_parts")
    sums = ("n", "known", "by_count", "by_lattice")
    rare = parts.where("word is not null").select("text_no", "word", "n").join(weighed, "word").select(
        "text_no", F.lit(None).cast(docs.schema[id_col].dataType).alias("doc_id"), F.lit(0).cast("long").alias("n"),
        F.when(F.col("c") > 0, F.col("n")).otherwise(0).alias("known"),
        (F.col("n") * (F.log10(F.col("c") + 1) - base)).alias("by_count"), (F.col("n") * F.col("lp")).alias("by_lattice"))
    whole = parts.where("word is null").select("text_no", "doc_id", *sums)
    return whole.union(rare).groupBy("text_no").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in sums]).select(
        "doc_id", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.col("by_count").alias("base_score"), F.col("by_lattice").alias("score"))
