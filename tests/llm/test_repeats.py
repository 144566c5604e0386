"""Suffix sorting and repeat removal against brute force.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm import repeats
from almanac.llm.repeats import LENGTH, without_repeats
from almanac.llm.suffix_array import suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_array_sorts_all_suffixes(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("text", [[], [5], [1] * 50, [1, 2] * 30, [2, 1] * 30, list(range(20)), list(range(20, 0, -1))])
def test_suffix_array_of_regular_texts(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def expected(rows):
    """(id, bytes, removed, runs, digest) by looking every window up in a table of all windows."""
    times = {}
    bodies = [(i, (t or "").encode()) for i, t in rows]
    for _, b in bodies:
        for k in range(len(b) - LENGTH + 1):
            times[b[k:k + LENGTH]] = times.get(b[k:k + LENGTH], 0) + 1
    out = []
    for i, b in bodies:
        gone = bytearray(len(b))
        for k in range(len(b) - LENGTH + 1):
            if times[b[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((i, len(b), len(b) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 9))) for _ in range(n))


@pytest.mark.parametrize("crowded", [1, 4, repeats.CROWDED])
def test_every_repeated_string_goes(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rng = random.Random(3)
    passage, short = words(rng, 80), words(rng, 20)
    texts = [words(rng, 60) + passage + words(rng, 70), words(rng, 5) + passage, passage, passage[:230], "x" + passage[3:-4] + "y",
             short + words(rng, 90), short + words(rng, 90), words(rng, 300), None, "", "a" * 199, "b" * 200, "c" * 201, "de" * 400,
             words(rng, 40) + "\0" * 260 + words(rng, 40), words(rng, 30) + "z" * 205 + words(rng, 9) + "z" * 205]
    rows = list(enumerate(texts)) + [(3, passage[:230]), (None, words(rng, 90)), (7, texts[7])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = without_repeats(df.repartition(3)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_fragments_of_a_crowded_anchor_are_spread():
    rng = random.Random(5)
    passage = words(rng, 80)
    bodies = [(passage + words(rng, 60)).encode() for _ in range(300)]
    every, none = (lambda keys: np.ones(len(keys), bool)), (lambda keys: np.zeros(len(keys), bool))

    def largest_group(crowded):
        """Rows under the most frequent key when every text comes in a batch of its own."""
        batches = (pa.RecordBatch.from_pydict({"row_key": [i], "body": [b]}) for i, b in enumerate(bodies))
        found = pa.Table.from_batches(repeats.repeated_fragments(every, every, crowded, batches))
        differ = found.group_by("anchor").aggregate([("content", "count_distinct")])
        return max(differ.column("content_count_distinct").to_pylist())

    assert largest_group(none) > 200 and largest_group(every) == 1


def test_other_columns_stay_and_clashing_ones_are_replaced(spark):
    df = spark.createDataFrame([(1, "k" * 300, "s", 5), (2, None, None, None)], "doc_id long, text string, source string, n_bytes int")
    rows = {r.doc_id: r for r in without_repeats(df).collect()}
    assert rows[1].text == "" and rows[1].source == "s" and rows[1].n_bytes == 300
    assert rows[2].text is None and rows[2].n_removed == 0


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
