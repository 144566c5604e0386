"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from almanac.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain(rows, least, most=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, found in counts.items():
        good = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in good.items():
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            if not any(100 * b >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in good.items()):
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_equals_a_plain_count(spark):
    draw = random.Random(5)
    words = ["New", "York", "city", "hall", "é", "été", "a", "b", "Ünder", "x\x1cy", "\xa0", "of"]
    rows = [(i, "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", ", "]) for _ in range(draw.randrange(60))),
             draw.choice(["en", "en", "de", None]), "clash") for i in range(150)]
    # Made up for the test: copies, a very long text without a stop, null and empty texts.
    rows += [(500, "the mayor of New York city hall said so", "en", "")] * 40
    rows += [(501, "again and again " * 30_000, "fr", ""), (502, None, "en", ""), (503, "", "en", ""), (504, " .\n", "en", "")]
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=12)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 12)


def test_only_the_best_of_each_language_and_none_of_an_empty_table(spark):
    rows = [(i, "red fox jumps. blue fox runs. red hat", lang, None) for i in range(4) for lang in ("en", "de")]
    got = collocations(spark.createDataFrame(rows, SCHEMA), least=2, most=2)
    assert sorted(map(tuple, got.collect())) == plain(rows, 2, most=2)
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
