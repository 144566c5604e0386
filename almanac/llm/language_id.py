"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of bytes, each
filter keeps its largest response (max pooling), and a softmax layer gives
the languages' probabilities.  The network is trained in numpy on a bounded
sample of labelled documents and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from almanac.llm.texts import keyed, record_batch, with_id_type

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"
PREDICTIONS = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


def has_letter(body: bytes) -> bool:
    if body.lower() != body.upper():
        return True
    return any(ch.isalpha() for ch in body.decode("utf-8", "replace"))


def windows(body: bytes) -> np.ndarray:
    """All windows of a text, the last one padded with zeros; a text always has at least one."""
    count = max(1, -(-len(body) // WINDOW))
    out = np.zeros(count * WINDOW, np.uint8)
    out[:len(body)] = np.frombuffer(body, np.uint8)
    return out.reshape(count, WINDOW)


class ByteNetwork:
    """Weights: for each width one table per position from byte to filter responses, then a linear layer."""

    def __init__(self, classes: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.classes = classes
        self.tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = rng.normal(0, 0.3, (len(self.bias), len(classes))).astype(np.float32)
        self.out_bias = np.zeros(len(classes), np.float32)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01,
            seed: int = 13) -> ByteNetwork:
        """Adam on the cross entropy; only a filter's largest response passes a gradient back."""
        rng = np.random.default_rng(seed)
        params = [*self.tables, self.bias, self.out, self.out_bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for rows in np.array_split(order, max(1, len(x) // batch)):
                pooled, where = self._pool(x[rows])
                hidden = np.maximum(pooled + self.bias, 0)
                error = softmax(hidden @ self.out + self.out_bias)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (hidden > 0)
                grads = []
                for k, w in enumerate(WIDTHS):
                    part, at = back[:, k * FILTERS:(k + 1) * FILTERS], where[k]
                    grad = np.zeros_like(self.tables[k])
                    for j in range(w):
                        seen = np.take_along_axis(x[rows], at + j, axis=1)
                        np.add.at(grad[j], (seen, np.arange(FILTERS)[None, :]), part)
                    grads.append(grad)
                grads += [back.sum(0), hidden.T @ error, error.sum(0)]
                step += 1
                for p, g, m, v in zip(params, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _pool(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        pooled, where = [], []
        for table, w in zip(self.tables, WIDTHS, strict=True):
            n = WINDOW - w + 1
            response = sum(table[j][x[:, j:j + n]] for j in range(w))
            where.append(response.argmax(1))
            pooled.append(response.max(1))
        return np.concatenate(pooled, 1), where

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        pooled = np.concatenate([self._pool(part)[0] for part in np.array_split(x, len(x) // 256 + 1) if len(part)])
        return softmax(np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          docs_per_lang: int = 600, windows_per_doc: int = 4, docs_in_all: int = 120_000,
          least_per_lang: int = 20) -> ByteNetwork | None:
    """Fit on about ``docs_per_lang`` documents of every language that a labelled text has.

    With many languages each gives fewer documents, so that all together give
    about ``docs_in_all``, but none gives less than ``least_per_lang`` if it has
    them.  The sample is drawn by a hash of each row, and up to
    ``windows_per_doc`` windows spread over the whole of a drawn text are used;
    that bounds what the driver holds.  None when no labelled text has a letter.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().orderBy(lang_col).collect()}
    if not counts:
        return None
    docs_per_lang = min(docs_per_lang, max(least_per_lang, docs_in_all // len(counts)))
    shares = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, docs_per_lang / n))])
    row = F.pmod(F.xxhash64(F.lit("draw"), id_col, text_col), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(row < shares[F.col(lang_col)]).select(F.col(text_col).cast("binary").alias("body"),
                                                              F.col(lang_col).alias("lang"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, langs = [], []
            for body, lang in zip(batch.column("body").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                if has_letter(body):
                    own = windows(body)
                    at = np.unique(np.linspace(0, len(own) - 1, windows_per_doc).astype(int))
                    out += [own[i].tobytes() for i in at]
                    langs += [lang] * len(at)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(langs, pa.string())],
                                             names=["window", "lang"])

    rows = drawn.mapInArrow(cut, "window binary, lang string").toPandas().sort_values(["lang", "window"])
    if rows.empty:
        return None
    classes = sorted(set(rows["lang"]))
    x = np.frombuffer(b"".join(map(bytes, rows["window"])), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(classes).fit(x, np.searchsorted(classes, rows["lang"].to_numpy(str)))


def identify(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score of every document, from its text alone.

    A text's probabilities are its windows' average, weighted by their bytes.
    A text that is null, empty or without a letter is ``und`` with score 1;
    so is every text, with score 0, when there is no network.  Ids keep their type.
    """
    schema = with_id_type(PREDICTIONS, docs, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for body in batch.column("body").to_pylist():
                if network is None or not has_letter(body):
                    langs.append(UNDETERMINED)
                    scores.append(0.0 if has_letter(body) else 1.0)
                    continue
                own = windows(body)
                weight = np.full(len(own), WINDOW, float)
                weight[-1] = len(body) - WINDOW * (len(own) - 1)
                p = weight @ network.predict(own) / weight.sum()
                langs.append(network.classes[int(p.argmax())])
                scores.append(float(min(p.max(), 1.0)))
            yield record_batch(schema, batch.column("doc_id"), langs, scores)

    return keyed(docs, id_col, text_col).select("doc_id", "body").mapInArrow(run, from_arrow_schema(schema))


def clean_enough(lang: Column, score: Column, least: float) -> Column:
    """Whether a document has a language that the network is sure enough of."""
    return (lang != UNDETERMINED) & (score >= least)
