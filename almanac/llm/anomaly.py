"""Quality rules over document statistics, and an isolation forest over the same figures.

Each text is counted once (words, symbols, repeated lines and phrases).
Fixed rules reject the plainly bad; an isolation forest finds documents whose
figures are unlike the others', and the score from which a document counts
as an anomaly is the one that best parts labelled good and bad rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from almanac.llm.tables import saved
from almanac.llm.texts import keyed, record_batch, with_id_type

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Steps of the anomaly score between which the limit is chosen.
SCORE_STEPS = 10_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA = ("n_lines", "n_upper", "n_digits")
SCHEMA = pa.schema([("row_key", pa.int64()), ("doc_id", pa.int64())] + [(c, pa.int64()) for c in COUNTS + EXTRA])

_SYMBOLS, _UPPER, _DIGITS = b"#*$%&|<>", bytes(range(65, 91)), b"0123456789"


def count(body: bytes) -> tuple[int, ...]:
    """The counts of one text, in the order of COUNTS and EXTRA."""
    words = body.split()
    lines = [line for line in body.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(seen := set(triples)) < len(triples):
        times, covered = Counter(triples), -1
        for i, t in enumerate(triples):
            if times[t] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    without = [len(body) - len(body.translate(None, x)) for x in (_SYMBOLS, _UPPER, _DIGITS)]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), without[0], len(lines) - len(set(lines)),
            repeated, len(lines), *without[1:])


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """row_key, doc_id and the counts of every text; a null text counts as empty."""
    schema = with_id_type(SCHEMA, docs, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count(body) for body in batch.column("body").to_pylist()]
            yield record_batch(schema, batch.column("row_key"), batch.column("doc_id"),
                               *(list(zip(*rows, strict=True)) or [[] for _ in COUNTS + EXTRA]))

    return keyed(docs, id_col, text_col).mapInArrow(run, from_arrow_schema(schema))


def features(c: dict[str, np.ndarray]) -> np.ndarray:
    """Size-free figures of documents, one row each.

    Shares that a single quoted line or number can move are taken in steps,
    so that such documents stay with the ordinary ones; mean word length is
    taken in steps of a quarter octave.
    """
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    steps = [np.floor(5 * c[part] / np.maximum(c[whole], 1)) for part, whole in (
        ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"), ("n_upper", "word_chars"), ("n_digits", "word_chars"))]
    return np.column_stack([np.round(4 * np.log2(chars / words)), np.log1p(np.floor(100 * c["n_symbols"] / chars)),
                            *steps]).astype(np.float32)


def mean_path(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random binary tree over n points isolates one of them."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, (n == 2) * 1.0)


class IsolationForest:
    """Trees of random splits as flat arrays: feature, threshold, and the children's numbers.

    Splits fall up to a quarter of the points' range outside of it, so that
    figures beyond all those of the sample are isolated too.
    """

    def __init__(self, points: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.sample = min(sample, len(points))
        self.depth = int(np.ceil(np.log2(max(self.sample, 2))))
        self.trees = [self._grow(points[rng.choice(len(points), self.sample, replace=False)], rng)
                      for _ in range(trees)] if len(points) else []

    def _grow(self, points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        feature, threshold, left, path = [], [], [], []
        queue = [(points, 0)]
        for rows, depth in queue:  # grows while it is read: children get the next free numbers
            spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
            if depth >= self.depth or not len(spread):
                feature.append(-1)
                threshold.append(0.0)
                left.append(0)
                path.append(depth + float(mean_path(len(rows))))
                continue
            f = int(rng.choice(spread))
            low, high = float(rows[:, f].min()), float(rows[:, f].max())
            cut = rng.uniform(low - (high - low) / 4, high + (high - low) / 4)
            feature.append(f)
            threshold.append(cut)
            left.append(len(queue))
            path.append(0.0)
            queue += [(rows[rows[:, f] <= cut], depth + 1), (rows[rows[:, f] > cut], depth + 1)]
        return np.array(feature), np.array(threshold, np.float32), np.array(left), np.array(path)

    def score(self, points: np.ndarray) -> np.ndarray:
        """0 to 1 for each point; near 1 where few splits isolate it."""
        if not self.trees:
            return np.zeros(len(points))
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for feature, threshold, left, path in self.trees:
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f >= 0, left[node] + (points[rows, f] > threshold[node]), node)
            total += path[node]
        return 2 ** (-total / len(self.trees) / max(float(mean_path(self.sample)), 1e-9))


def score_limit(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, keep_share: float) -> int | None:
    """The highest score step to keep, from the numbers of good and bad documents at ascending steps.

    It keeps as large a share of the good and as small a share of the bad as
    possible, both counting alike, and lies midway to the next labelled step.
    Without bad documents it keeps ``keep_share`` of the good; without good
    ones there is no limit.
    """
    if not good.sum():
        return None
    kept = np.cumsum(good) / good.sum()
    if not bad.sum():
        return int(steps[np.searchsorted(kept, keep_share)])
    best = int(np.argmax(kept - np.cumsum(bad) / bad.sum()))
    return int(steps[best] + steps[best + 1] - 1) // 2 if best + 1 < len(steps) else int(steps[best])


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fit_rows: int = 25_600, keep_share: float = 0.999) -> DataFrame:
    """doc_id, counts, base_failed, anomaly score and kept for every document.

    ``labels`` has doc_id and quality (1 good, 0 bad).  The forest is fitted
    on at most about ``fit_rows`` documents that pass the fixed rules, drawn
    by a hash of their rows; everything is scored.  The limit is set by all
    labelled documents, see :func:`score_limit`; without good ones only the
    fixed rules reject.  Empty and null texts fail the fixed rules.  Ids keep their type.
    """
    counts = saved(text_counts(docs, id_col, text_col).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))), "text_counts")
    passed = counts.where(~F.col("base_failed"))
    share = min(1.0, fit_rows / max(passed.count(), 1))
    picked = (passed.where(F.pmod(F.xxhash64("row_key"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
              .select(*COUNTS, *EXTRA).limit(2 * fit_rows).toPandas())
    forest = IsolationForest(features({c: picked[c].to_numpy() for c in picked}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = {name: batch.column(name).to_numpy() for name in COUNTS + EXTRA}
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(features(c)))],
                                             names=[*batch.schema.names, "anomaly"])

    figures = counts.select("doc_id", *COUNTS, *EXTRA, "base_failed")
    scored = figures.mapInArrow(run, T.StructType([*figures.schema, T.StructField("anomaly", T.DoubleType())]))
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("label_id"), "quality").distinct()
    steps = (scored.where(~F.col("base_failed")).join(known, F.col("doc_id") == F.col("label_id"))
             .groupBy(F.ceil(F.col("anomaly") * SCORE_STEPS).alias("step"))
             .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).toPandas().sort_values("step"))
    limit = score_limit(*(steps[c].to_numpy() for c in ("step", "good", "bad")), keep_share)
    return scored.select("doc_id", *COUNTS, "base_failed",
                         (~F.col("base_failed") & (F.col("anomaly") * SCORE_STEPS <= F.lit(SCORE_STEPS if limit is None else limit)))
                         .alias("kept"), "anomaly")
