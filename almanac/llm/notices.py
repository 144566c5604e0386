"""Licence notices in texts, exact and misspelt.

Texts are reduced to lower-case words.  Fixed phrases are located exactly.
Longer notices may hold a few wrong, missing or extra characters: a notice
allowing k edits is cut into k + 1 pieces, one of which must occur unchanged
(pigeonhole), so only the surroundings of such a piece are matched with the
``regex`` library's bounded-error search.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from almanac.llm.texts import keyed, record_batch, with_id_type

#: Phrases whose every place is counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices searched with errors, as lower-case words.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "subject to the terms of the mozilla public license": "mpl",
}

#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

_KEEP = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_TO_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _KEEP else 0x20 for b in range(256))

SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                                  ("edits", pa.int64())]))),
])


@dataclass(frozen=True)
class Notice:
    """A notice ready for searching: its seeds with their offsets, and its error-tolerant pattern."""

    label: str
    text: bytes
    edits: int
    seeds: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern

    @classmethod
    def of(cls, text: str, label: str) -> Notice:
        raw = text.encode()
        edits = len(raw) // CHARS_PER_EDIT
        cuts = [len(raw) * i // (edits + 1) for i in range(edits + 2)]
        seeds = tuple((a, raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        return cls(label, raw, edits, seeds, regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(raw), edits)))

    def find(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of every separate occurrence in ``words``, best match first placed."""
        areas = []
        for offset, seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                start = at - offset - self.edits
                areas.append((max(0, start), start + len(self.text) + 2 * self.edits))
                at = words.find(seed, at + 1)
        done = 0
        for start, end in sorted(areas):
            while (start := max(start, done)) < end and (m := self.pattern.search(words, start, end)):
                yield m.start(), m.end(), sum(m.fuzzy_counts)
                done = m.end()


def places(words: bytes, phrase: bytes) -> Iterator[int]:
    """Where ``phrase`` stands as whole words in space-separated words with a space at either end."""
    at = words.find(b" " + phrase + b" ")
    while at >= 0:
        yield at + 1
        at = words.find(b" " + phrase + b" ", at + 1)


def scan(body: bytes, notices: list[Notice]) -> tuple:
    """The result columns of one text after its id."""
    split = body.translate(_TO_WORDS).split()
    words = b" " + b" ".join(split) + b" "

    starts_of_words: list[int] = []

    def number(at: int) -> int:
        if not starts_of_words:  # only texts that hold something need them
            starts_of_words.extend(accumulate((len(w) + 1 for w in split), initial=1))
        return bisect(starts_of_words, at) - 1

    base = [(number(at), label) for phrase, label in PHRASES.items() for at in places(words, phrase.encode())]
    found = sorted((edits / len(n.text), a, b, edits, n.label) for n in notices for a, b, edits in n.find(words))
    spans, taken = [], []
    for share, a, b, edits, label in found:  # of overlapping notices, the one with the fewest edits
        i = bisect(taken, (a, b))
        if (i == 0 or taken[i - 1][1] <= a) and (i == len(taken) or b <= taken[i][0]):
            taken.insert(i, (a, b))
            spans.append((label, max(0, number(a + 1)), max(0, number(b - 1)), edits, 1 - share))
    starts = [at for at, _ in base]
    base_labels = {label for _, label in base}
    return (len(split), len(base), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(base_labels | {s[0] for s in spans})),
            1.0 if base else max((s[4] for s in spans), default=0.0),
            [dict(zip(("label", "first", "last", "edits"), s, strict=False)) for s in sorted(spans, key=lambda s: s[1:3])])


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: dict[str, str] | None = None) -> DataFrame:
    """One row per document: words, places of the fixed phrases, labels and notice spans.

    A null or empty text has no words, no labels (an empty string) and score
    0.  Repeated rows each get their row.  Ids may have any simple type.  ``score`` is 1 where a fixed phrase
    stands, else 1 less the share of edited characters of the best notice.
    """
    table = dict(NOTICES if notices is None else notices)
    schema = with_id_type(SCHEMA, docs, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [Notice.of(text, label) for text, label in table.items()]
        for batch in batches:
            rows = [scan(body, ready) for body in batch.column("body").to_pylist()]
            columns = list(zip(*rows, strict=True)) or [[] for _ in SCHEMA][1:]
            yield record_batch(schema, batch.column("doc_id"), *columns)

    return keyed(docs, id_col, text_col).select("doc_id", "body").mapInArrow(run, from_arrow_schema(schema))
