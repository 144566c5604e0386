"""Whole texts as bytes and words, shared by the document operators.

Operators read documents through :func:`keyed`, which keeps only the id and
the text and adds a row key that is the same on every reading.  Inside tasks,
texts are handled as UTF-8 bytes; :func:`chunks` bounds how many bytes are
worked on at once, and :func:`shingle_sets` hashes word shingles in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

CHUNK_BYTES = 2_000_000
SHINGLE_WORDS = 5
WHITE_SPACE = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)

_rng = np.random.default_rng(20240611)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _rng.integers(1, 2**62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row_key, doc_id, body): the text as bytes, null as empty.

    Rows equal in id and text share a key, so what is found for one holds
    for the other; every other column of ``docs`` is left out.
    """
    return docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"),
    )


def bucket(id_col: str, buckets: int):
    """crc32 of the id written as text, modulo ``buckets``: a fixed split of the documents."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % buckets


def chunks(bodies: Iterable[bytes], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first, consecutive bodies) of about ``most`` bytes together; a longer one stands alone."""
    first, held, size = 0, [], 0
    for i, body in enumerate(bodies):
        if held and size + len(body) > most:
            yield first, held
            first, held, size = i, [], 0
        held.append(body)
        size += len(body)
    if held:
        yield first, held


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1) modulo 2 ** 64; the longest table so far is kept."""
    if base not in _powers or len(_powers[base]) < count:
        table = np.full(1 << max(count - 1, 0).bit_length(), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:count]


class RangeHash:
    """64-bit hashes of any byte ranges of one buffer, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = powers(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])


def word_hashes(bodies: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and where each body's words start (one entry more than bodies)."""
    data = np.frombuffer(b"\n".join([*bodies, b""]), np.uint8)
    if lower:
        data = _LOWER[data]
    edge = np.diff(np.concatenate(([True], _IS_SPACE[data], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    begin = np.concatenate(([0], np.cumsum([len(b) + 1 for b in bodies])))
    return RangeHash(data)(starts, ends), np.searchsorted(starts, begin)


def shingle_hashes(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every body's word shingles, repeats kept, and where each body's start.

    A body with fewer words than a shingle has its whole word sequence as
    one; one without words has none.
    """
    words, at = word_hashes(bodies)
    counts = np.diff(at)
    sums = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        sums += words[i:i + len(sums)] * factor
    inside = np.repeat(at[1:], counts)[:len(sums)] - np.arange(len(sums)) >= SHINGLE_WORDS
    full = mix(sums[inside])
    n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, (counts > 0).astype(np.int64))
    out_at = np.concatenate(([0], np.cumsum(n)))
    out = np.empty(out_at[-1], np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    is_short = np.zeros(len(out), bool)
    is_short[out_at[short]] = True
    out[~is_short] = full
    for i in short:
        w = words[at[i]:at[i + 1]]
        out[out_at[i]] = mix(np.array([np.sum(w * _WORD_FACTORS[:len(w)]) + np.uint64(len(w))], np.uint64))[0]
    return out, out_at


def shingle_sets(bodies: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each body."""
    for _, part in chunks(bodies):
        hashes, at = shingle_hashes(part)
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield np.unique(hashes[a:b])


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of ``schema`` from arrays or lists in its order."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema)


def with_id_type(schema: pa.Schema, docs: DataFrame, id_col: str) -> pa.Schema:
    """``schema`` with its doc_id field in the type of the documents' own id."""
    return schema.set(schema.get_field_index("doc_id"), pa.field("doc_id", to_arrow_type(docs.schema[id_col].dataType)))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` as tables that never split the rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
