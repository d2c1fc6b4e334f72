import math

import numpy as np
from pyspark.sql import functions as F

from inflow.llm.vector_search import hilbert_keys, nearest_vectors


def test_neighbours_on_the_curve_touch():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def brute(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return {
        q: sorted((-float(usable[q] @ v), i) for i, v in usable.items() if i != q)[:k]
        for q in usable if q % 20 == 0
    }


def test_finds_most_true_neighbours_of_vectors_of_any_length(spark):
    draw = np.random.default_rng(2)
    rows = [(i, (draw.normal(size=16) * draw.uniform(0.5, 2)).tolist()) for i in range(6000)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0).collect()
    want = brute(rows, 20)
    found = {(r.query_id, r.vec_id): r.score for r in got}
    pairs = {(q, i): -s for q, best in want.items() for s, i in best}
    assert len(got) == len(found) == 300 * 20
    assert len(pairs.keys() & found.keys()) >= 0.9 * len(pairs)
    assert all(abs(found[p] - pairs[p]) < 1e-9 for p in pairs.keys() & found.keys())


def test_copies_and_odd_vectors(spark):
    one, other = [1.0, 0.0], [0.5, 0.5]
    rows = [(i, one) for i in range(100)] + [(i, other) for i in range(100, 110)]
    rows += [(200, None), (220, [0.0, 0.0]), (240, [1.0, None]), (260, [float("nan"), 1.0]), (280, [float("inf"), 1.0]), (None, one), (0, one)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit(1)).withColumn("vector", F.lit("x"))
    got = nearest_vectors(vectors, F.col("id") % 20 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    lists = {}
    for r in got.orderBy("query_id", "rank").collect():
        lists.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert lists == brute(rows, 20)
    assert nearest_vectors(vectors.limit(0), F.col("id") % 20 == 0).count() == 0
    few = nearest_vectors(vectors.where("vec_id IN (20, 21, 105)"), F.col("id") % 20 == 0).collect()
    assert [(r.rank, r.vec_id) for r in few] == [(1, 21), (2, 105)]


def test_equally_near_vectors_go_by_id(spark):
    rows = [(i, [1.0, float(i % 7), float(i)]) for i in range(1, 200)] + [(1000, [1.0, 0.0, 0.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 1000)
    assert [(r.rank, r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(i, i, 1.0) for i in range(1, 21)]
