"""Vantage-point search against brute force."""

import math

import numpy as np
import pytest

from almanac.llm.vantage import Tree, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, asked, k):
    good = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, v in good:
        if i in asked:
            near = sorted((-float((v * w).sum()), j) for j, w in good if j != i and len(w) == len(v))
            out[i] = [(j, -s) for s, j in near[:k]]
    return out


@pytest.mark.parametrize("factor", [1.0, 0.9])
def test_finds_the_nearest_among_copies_and_odd_vectors(spark, factor):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(0, 12, 1500)] * rng.uniform(0.2, 3, (1500, 1)) + rng.normal(0, 0.2, (1500, 8))
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    # Made up for the test: copies, and vectors that take no part.
    rows += [(2000 + i, rows[3][1]) for i in range(60)]
    rows += [(3000, None), (3020, []), (3040, [0.0] * 8), (3060, [math.nan] * 8), (3080, [1.0, None] * 4), (3100, [math.inf] * 8),
             (3120, [1.0, 2.0]), (3140, [2.0, 1.0]), (3160, [1.0])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).select("vec_id", "embedding")
    found = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), 10, factor, shard_rows=400).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {q: near for q, near in brute(rows, {i for i, _ in rows if i % 20 == 0}, 10).items() if near}
    assert found.keys() == want.keys()
    hits = sum(len({j for j, _ in found[q]} & {j for j, _ in near}) for q, near in want.items())
    assert hits >= 0.99 * sum(map(len, want.values()))
    if factor == 1:
        assert found == {q: [(j, pytest.approx(s, abs=1e-12)) for j, s in near] for q, near in want.items()}


def test_factor_trades_leaves_for_recall():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] + rng.normal(0, 0.1, (4000, 16))
    tree, ids = Tree(points, leaf_rows=64), np.arange(4000)
    want = np.argsort(-(points[:200] @ points.T) + 1e9 * np.eye(200, 4000), axis=1)[:, :5]

    def recall(factor):
        query, vector, _ = tree.search(points[:200], ids[:200], ids, 5, factor)
        return np.mean([len(set(vector[query == q]) & set(want[q])) / 5 for q in range(200)])

    assert recall(1.0) == 1.0 and recall(0.9) >= 0.9 and recall(0.0) < recall(0.9)


def test_text_ids_and_empty_tables(spark):
    df = spark.createDataFrame([("b", [1.0]), ("a", [1.0]), ("c", [2.0]), (None, [3.0])], "name string, v array<double>")
    rows = nearest(df, df.where("name = 'b'"), 5, id_col="name", vector_col="v").collect()
    assert [(r.query_id, r["rank"], r.name, r.score) for r in rows] == [("b", 1, None, 3.0), ("b", 2, "c", 2.0), ("b", 3, "a", 1.0)]
    assert nearest(df.limit(0), df, 5, id_col="name", vector_col="v").collect() == []
