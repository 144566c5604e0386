"""Aligned tokens against a plain walk over both sequences."""

import hashlib
import os
from collections import Counter

import pytest

from almanac.llm import token_alignment as A

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the test: signs of many kinds, spaces, markers of both vocabularies, a long text where few tokens end together.
TEXTS = ["The mayor of New York said so.", "Straße, été 12,345.67\n\n  ok", "日本語のテキスト" * 20, "=" * 5000 + "x", " ", "\U0001f600� x",
         "a▁b", "", None, "<|endoftext|> <s> <0x41>", "\x00b", "one two three four " * 80_000, "The mayor of New York said so."]


@pytest.fixture(scope="module")
def aligner():
    models = []
    for name in FILES:
        with open(name, "rb") as f:
            models.append(f.read())
    return A.Aligner(*models)


def plain(aligner, text):
    """Counts and digest of one text, and how often each pair of ids is linked."""
    tokens = aligner.tokens(text)
    if tokens is None:
        return (0, 0, 0, 0), "", Counter()
    a, b = tokens
    groups, own, links, i, j, end_a, end_b = [], ([], []), Counter(), 0, 0, len(aligner.bytes_a[a[0]]), len(aligner.bytes_b[b[0]])
    own[0].append(a[0]), own[1].append(b[0])
    while True:
        links[a[i], b[j]] += 1
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b:
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            own = ([], [])
        i, j = i + step_a, j + step_b
        if i == len(a) and j == len(b):
            break
        if step_a:
            own[0].append(a[i])
            end_a += len(aligner.bytes_a[a[i]])
        if step_b:
            own[1].append(b[j])
            end_b += len(aligner.bytes_b[b[j]])
    return (len(a), len(b), len(groups), links.total()), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


@pytest.mark.parametrize("block", [A.PAIRS_AT_ONCE, 40])
def test_equals_a_plain_walk(spark, aligner, monkeypatch, block):
    monkeypatch.setattr(A, "PAIRS_AT_ONCE", block)
    docs = spark.createDataFrame([(f"d{i}", text, 1) for i, text in enumerate(TEXTS)], "doc_id string, text string, pairs int")
    got = {r.doc_id: r for r in A.align_tokens(docs.repartition(3), *FILES).collect()}
    walked = [plain(aligner, text) for text in TEXTS]
    total = sum((links for _, _, links in walked), Counter())
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    assert len(got) == len(TEXTS)
    for i, (counts, digest, links) in enumerate(walked):
        row = got[f"d{i}"]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == counts and row.groups_sha256 == digest, TEXTS[i]
        assert row.n_best == sum(n for pair, n in links.items() if total[pair] == most[pair[1]])
        assert row.count_sum == sum(n * total[pair] for pair, n in links.items())


def test_empty_table(spark):
    assert A.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
