"""Operators that judge single documents or pages.  All texts, notices and URLs are made up for the tests."""

import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm import anomaly, decontaminate, language_id, lattice_lm, notices, source_mix, token_files

ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "some words")]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_notices_exact_and_misspelt(spark):
    rows = [*ODD, (5, "Released under the MIT License. The MIT license, again."), (6, "Lisensed under the Apache Licence, version 2.0!"),
            (7, "an admit license"), (8, "GNU General-Public LICENSE"), (9, "word " * 3000 + "mit license")]
    found = {r.doc_id: r for r in notices.license_notices(frame(spark, rows)).collect()}
    assert (found[1].n_words, found[1].labels, found[1].score, found[1].first_word) == (0, "", 0.0, None)
    assert (found[5].n_base, found[5].first_word, found[5].last_word, found[5].base_labels) == (2, 3, 6, "mit")
    assert found[6].base_labels == "" and found[6].labels == "apache" and 0.9 < found[6].score < 1
    assert found[7].n_base == 0 and found[8].base_labels == "gpl" and found[9].first_word == 3000
    assert found[None].n_words == 2 and notices.license_notices(frame(spark, [])).collect() == []


def test_text_counts_by_hand():
    body = "one two three\n\none two three\nfoür # one two three\n".encode()
    counts = dict(zip(anomaly.COUNTS, anomaly.count(body), strict=False))
    assert counts == {"n_words": 11, "word_chars": 38, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 9}
    assert anomaly.count(b"")[:5] == (0, 0, 0, 0, 0)
    assert anomaly.count(b"a a a a")[4] == 4


def test_anomalies_and_fixed_rules(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    good = [(i, " ".join(word() for _ in range(80))) for i in range(10, 160)]
    bad = [(500 + i, " ".join(word() + "$$$" for _ in range(80))) for i in range(5)]
    labels = spark.createDataFrame([(i, 1) for i in range(10, 160, 2)], "doc_id long, quality int")
    found = {r.doc_id: r for r in anomaly.quality_verdicts(frame(spark, good + bad + ODD + [(900, "spam spam " * 60)]), labels).collect()}
    assert all(found[i].kept for i, _ in good) and not any(found[i].kept for i, _ in bad)
    assert found[900].base_failed and found[1].base_failed and not found[None].kept
    assert anomaly.quality_verdicts(frame(spark, []), labels).collect() == []


def test_labelled_bad_documents_go_despite_odd_good_ones(spark):
    rng = np.random.default_rng(4)
    text = lambda letters, end="": "\n".join(" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), letters)) + end for _ in range(10)) for _ in range(12))
    good = [(i, text(5)) for i in range(400)]
    odd = [(1000 + i, text(5) + "\n12 34" * 12) for i in range(3)]  # half of their lines are one line
    bad = [(2000 + i, text(5, "$$#"[:1 + i % 3])) for i in range(40)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good + odd] + [(i, 0) for i, _ in bad[::2]], "doc_id long, quality int")
    found = {r.doc_id: r for r in anomaly.quality_verdicts(frame(spark, good + odd + bad + [(3000, text(1))]), labels).collect()}
    assert not any(r.base_failed for r in found.values())
    assert not any(found[i].kept for i, _ in bad) and np.mean([found[i].kept for i, _ in good]) > 0.98
    assert not found[3000].kept  # words of one letter


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(2)
    parts = {"aa": ["tho", "ing", "wha"], "bb": ["sch", "ung", "zü"], "cc": ["eau", "que", "é"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(60)), lang) for i, lang in enumerate(list(parts) * 60)]
    docs = frame(spark, rows, "doc_id long, text string, lang string")
    network = language_id.train(docs.where("doc_id < 120"))
    found = {r.doc_id: r for r in language_id.identify(docs.drop("lang"), network).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[120:]]) > 0.95
    odd = language_id.identify(frame(spark, [*ODD[:3], (4, "12 34 !")]), network).collect()
    assert {r.lang_pred for r in odd} == {"und"}
    assert language_id.train(docs.limit(0)) is None


def test_every_labelled_language_is_learnt(spark):
    rows = [(i, f"word{i} text", f"l{i:03}") for i in range(230)]
    network = language_id.train(frame(spark, rows, "doc_id long, text string, lang string"))
    assert network.classes == [lang for _, _, lang in rows]


def segmentations(word, pieces):
    """Total probability of all ways to cut a word, by recursion."""
    if not word:
        return 1.0
    spelt = math.prod(math.exp(pieces[f"<0x{b:02X}>"]) for b in word[0].encode()) * segmentations(word[1:], pieces)
    return spelt + sum(math.exp(pieces[word[:i]]) * segmentations(word[i:], pieces) for i in range(1, len(word) + 1) if word[:i] in pieces)


def test_lattice_sums_all_segmentations():
    pieces = {"▁": -1.0, "▁a": -2.0, "ab": -2.5, "b": -1.5, "abc": -3.0, "c": -2.0, **{f"<0x{b:02X}>": -6.0 for b in range(256)}}
    for word in ("abc", "b", "aé", "cab"):
        assert lattice_lm.Lattice(pieces).word(word) == pytest.approx(math.log(segmentations("▁" + word, pieces)))


def test_lattice_keeps_few_positions_of_a_long_word():
    lattice = lattice_lm.Lattice({"▁": -1.0, "ab": -2.5, "b": -1.5, **{f"<0x{b:02X}>": -6.0 for b in range(256)}})
    tracemalloc.start()
    score = lattice.word("ab" * 100_000)
    assert tracemalloc.get_traced_memory()[1] < 2_000_000
    tracemalloc.stop()
    assert score == pytest.approx(math.log(math.exp(-1.0) + math.exp(-18.0)) + 100_000 * math.log(
        math.exp(-2.5) + math.exp(-6.0) * (math.exp(-1.5) + math.exp(-6.0))))


def test_text_ids_and_an_empty_table_are_scored(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = frame(spark, [("x1", "a word"), ("x2", None), (None, "word")], "doc_id string, text string")
    found = lattice_lm.score_texts(docs, vocabulary, F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens) for r in found} == {("x1", 3), ("x2", 1), (None, 2)}
    assert lattice_lm.score_texts(docs.limit(0), vocabulary, F.lit(True)).collect() == []
    assert {(r.doc_id, r.n_words) for r in notices.license_notices(docs).collect()} == {("x1", 2), ("x2", 0), (None, 1)}


def test_text_ids_are_kept(spark):
    words = " ".join(f"w{i}" for i in range(60))
    docs = frame(spark, [("x1", words), ("x2", None), (None, words)], "doc_id string, text string")
    labels = frame(spark, [("x1", 1)], "doc_id string, quality int")
    items = frame(spark, [("i1", " ".join(words.split()[10:30])), ("i2", "found in no document at all")], "item_id string, text string")
    assert {r.doc_id: r.kept for r in anomaly.quality_verdicts(docs, labels).collect()} == {"x1": True, "x2": False, None: True}
    assert {r.doc_id: r.lang_pred for r in language_id.identify(docs, None).collect()} == dict.fromkeys(["x1", "x2", None], "und")
    found = decontaminate.contained_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {("x1", "i1"), (None, "i1")}
    assert decontaminate.contained_items(docs, items.limit(0)).collect() == []


def test_base_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 2)  # so that most words take the way of rare ones
    rows = [*ODD, (10, "the cat The dog"), (11, "the bird"), (12, "unseen cat"), (12, "unseen cat")]
    learn = F.coalesce(F.col("doc_id") != 12, F.lit(True))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = lattice_lm.score_texts(frame(spark, rows), vocabulary, learn).collect()
    tokens = [[*(t or "").lower().split(), None] for _, t in rows]
    counts = Counter(w for (i, _), own in zip(rows, tokens, strict=True) if i != 12 for w in own)
    base = math.log10(counts.total() + len(counts) + 1)
    want = sorted((i or -1, len(own), sum(counts[w] > 0 for w in own), round(sum(math.log10(counts[w] + 1) - base for w in own), 6))
                  for (i, _), own in zip(rows, tokens, strict=True))
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert {r.train_tokens for r in found} == {counts.total()} and all(r.score < 0 for r in found)


def test_items_inside_long_documents(spark):
    rng = np.random.default_rng(3)
    words = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    items = [(i, words(n)) for i, n in enumerate((5, 9, 14, 30, 59, 200))] + [(90, None), (91, ""), (92, "two words"), (None, "null id")]
    docs = [(i, words(3000) + " " + text.upper() + " " + words(2000)) for i, text in items[:6]]
    half = items[4][1].split()
    docs += [(20, words(500) + " " + " ".join(half[:30])), (21, "Two  words"), (22, "more than two words here"), *ODD]
    found = decontaminate.contained_items(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((i, i) for i in range(6)), (21, 92)]


def test_items_of_one_shingle_are_never_missed(spark):
    rng = np.random.default_rng(6)
    words = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    docs = [(i, f"{words(40)} the shortest item of all {words(40)}") for i in range(1500)]
    items = frame(spark, [(1, "the shortest item of all")], "item_id long, text string")
    assert decontaminate.contained_items(frame(spark, docs), items).count() == len(docs)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_flat_token_files(spark, tmp_path, block):
    lengths = [3, 0, 0, 7, 1, 12, 0, 5]
    ids = [x for n in lengths for x in [*range(1, n + 1), 0]][:-1]  # the last document is not closed
    (tmp_path / "a.bin").write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "b.bin").write_bytes(b"")
    (tmp_path / "c.bin").write_bytes(np.array([0], "<u2").tobytes())
    found = token_files.document_lengths(spark, str(tmp_path), 0, block_tokens=block).collect()
    own = sorted((r.doc_no, r.n_tokens) for r in found if r.file.endswith("a.bin"))
    assert own == list(enumerate(lengths)) and [r.n_tokens for r in found if r.file.endswith("c.bin")] == [0]


def test_mixing_flattens_within_the_limit(spark):
    rows = [(i, "a b c d", "big") for i in range(900)] + [(1000 + i, "a b c d", "mid") for i in range(90)]
    rows += [(2000 + i, "a b c d", None) for i in range(10)] + [(3000, None, "mid")]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    passes = Counter()
    for r in source_mix.mix_sources(docs, most_passes=4.0).collect():
        assert r.mix_passes >= 1
        passes[r.source] += r.mix_passes
    assert passes["big"] == 900 and passes[None] == pytest.approx(40, abs=3) and 91 < passes["mid"] < 360
    shares = spark.createDataFrame([(0.9,), (0.09,), (0.01,)], "share double")
    exponent = source_mix.find_exponent(shares, entropy=0.8)
    weights = np.array([0.9, 0.09, 0.01]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8, abs=1e-6)
    assert source_mix.mix_sources(docs.limit(0)).collect() == []


def test_a_budget_is_met_and_every_stretch_holds_the_weights(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_TOKENS", 100)
    docs = frame(spark, [(i, "a b c d", "big" if i < 4000 else "small") for i in range(5000)], "doc_id long, text string, source string")
    reads = [(place, r.source) for r in source_mix.mix_sources(docs, most_passes=2.0, budget=30_000).collect() for place in r.mix_places]
    weights = {"big": 2 / 3, "small": 1 / 3}  # shares of 4 to 1, with the small source read twice as often
    for source, weight in weights.items():
        assert sum(s == source for _, s in reads) * 4 == pytest.approx(30_000 * weight, abs=150)
    assert all(0 <= place <= 1.1 for place, _ in reads)
    half = [source for _, source in sorted(reads)[:len(reads) // 2]]
    assert half.count("small") / len(half) == pytest.approx(1 / 3, abs=0.05)
