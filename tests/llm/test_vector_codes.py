import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from inflow.llm import vector_codes
from inflow.llm.vector_codes import compress_vectors, nearest_entries, run_vector_codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes of (id, vector, label) by comparing every part with every entry."""
    rows = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = np.array([[math.floor(4096 * x) for x in v] for _, v, _ in rows], np.int64).reshape(len(rows), parts, -1)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, whole[i].ravel().tolist()))
    books = whole[order[:entries]].transpose(1, 0, 2).copy()

    def assign():
        far = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        return far.argmin(2), far.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = whole[codes[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)
    codes, errors = assign()
    by_label = defaultdict(int)
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted(((i, "".join(f"{c:02x}" for c in code), int(e), by_label[label], digest)
                   for (i, _, label), code, e in zip(rows, codes, errors)), key=str)


def test_trie_finds_the_nearest_entries(monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 7)
    rng = np.random.default_rng(5)
    for width, values in ((1, 50), (3, 3), (4, 40)):
        parts = np.unique(rng.integers(-values, values, (200, width)), axis=0)
        entries = rng.integers(-values, values, (16, width))
        far = ((parts[:, None] - entries[None]) ** 2).sum(2)
        codes, errors = nearest_entries(parts, entries)
        assert (codes == far.argmin(1)).all() and (errors == far.min(1)).all()


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.2, 16).round(1).tolist(), i % 3 or None) for i in range(1, 60)]
    rows += [(100 + i, [0.25] * 16, 1) for i in range(30)] + [(7, [0.5] * 16, 9), (None, [-0.1] * 16, 2)]
    odd = [(200, None, 1), (201, [], 1), (202, [None] + [0.0] * 15, 1), (203, [math.nan] * 16, 1), (204, [math.inf] + [0.0] * 15, 2)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    df = df.withColumn("id", F.lit("clash")).withColumn("code", F.lit(1)).withColumn("part", F.lit(1))
    found, books = compress_vectors(df)
    assert sorted((*map(tuple, found.withColumn("books", F.lit(books.sha256())).collect()),), key=str) == plain_codes(rows)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string"
    found, books = compress_vectors(spark.createDataFrame([], schema))
    assert books is None and found.count() == 0 and found.columns == ["vec_id", "code", "error", "label_error"]
    found, _ = compress_vectors(spark.createDataFrame([(3, [0.5] * 8, "a"), (2, [-0.5] * 8, "a")], schema))
    assert sorted(map(tuple, found.collect())) == [(2, "00" * 8, 0, 0), (3, "01" * 8, 0, 0)]


def test_components_beyond_exact_distances_raise(spark):
    with pytest.raises(Exception, match="32768 or more"):
        compress_vectors(spark.createDataFrame([(1, [1e30] * 8, 1)], "vec_id long, embedding array<double>, label int"))


def test_embeddings_match_plain_version(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, run_vector_codes(spark, tables_dir).collect()), key=str) == plain_codes(rows)
