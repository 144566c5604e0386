"""Near-copy groups and components against brute force.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from almanac.llm import link_counts
from almanac.llm.components import components
from almanac.llm.shingle_join import similar_groups


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows, strict=True):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted(((i, len(s), least.get(g), n) for (i, _), s, g, n in zip(rows, sets, group, links, strict=True)), key=repr)


def got(df):
    return sorted(map(tuple, similar_groups(df, with_links=True).select("doc_id", "n_shingles", "component_id", "n_links").collect()), key=repr)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    common = [rng.choice(vocabulary) for _ in range(30)]
    rows = []
    for i in range(60):  # copies with ever more changed words, some on the border of similarity
        own = list(base)
        for _ in range(i // 12):
            own[rng.randrange(len(own))] = "x%d" % rng.randrange(50)
        rows.append((100 - i, " ".join(own)))
    rows += [(200 + i, " ".join(common + [rng.choice(vocabulary) for _ in range(50)])) for i in range(40)]
    rows += [(300, None), (301, ""), (302, "  \n "), (303, "One two"), (304, "one TWO"), (305, "one two three four five"),
             (306, "one two three four five"), (306, "one two three four five"), (None, "one two")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert got(df.repartition(4)) == expected(rows)


def test_similarity_of_exactly_four_fifths_links(spark):
    a = " ".join("a%d" % i for i in range(13))  # 9 shingles, 8 shared of 10: linked; 7 shared of 11: not
    rows = [(1, a), (2, " ".join(a.split()[1:] + ["b"])), (3, " ".join(a.split()[:11] + ["c", "d"]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert got(df) == expected(rows) == [(1, 9, 1, 1), (2, 9, 1, 1), (3, 9, 3, 0)]


def test_text_ids_and_clashing_columns(spark):
    rows = [("b", "one two"), ("a", "One  two"), (None, "three"), ("c", None), ("c", None)]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    for name in ("set_key", "component", "n", "row_key"):
        df = df.withColumn(name, F.lit("x"))
    assert got(df) == expected(rows)


@pytest.mark.parametrize("block_shingles", [10**6, 900])
def test_links_of_a_large_group_are_counted_over_blocks(spark, block_shingles):
    rng = random.Random(8)
    base = rng.sample(range(10**6), 60)
    rows = []
    for key in range(80):
        own = sorted(set(base[:rng.randrange(50, 61)] + rng.sample(range(10**6, 10**6 + 40), rng.randrange(9))))
        rows.append((key, key % 2, rng.randrange(1, 4), own))
    total = {c: sum(len(r[3]) for r in rows if r[1] == c) for c in (0, 1)}
    packed = [(k, c, m, total[c], bytearray(b"".join(x.to_bytes(8, "little") for x in own))) for k, c, m, own in rows]
    df = spark.createDataFrame(packed, "set_key long, component long, times long, group_shingles long, shingles binary")
    found = {r.set_key: r.links for r in link_counts.count_links(df, block_shingles).collect()}
    assert found == {k: sum(m for _, d, m, other in rows if c == d and 100 * len({*own} & {*other}) >= 80 * len({*own} | {*other}))
                     for k, c, _, own in rows}


def test_empty_table(spark):
    assert got(spark.createDataFrame([], "doc_id long, text string")) == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, x) for x in range(60, 90)] + [(95, 95), (91, 92), (92, 91)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys([50, *range(60, 90)], 50), 91: 91, 92: 91}
