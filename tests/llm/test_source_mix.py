import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from inflow.llm import source_mix
from inflow.llm.source_mix import fit_budget, mix_sources


def test_fit_budget_is_as_near_as_any_choice():
    draw = np.random.default_rng(5)
    for _ in range(60):
        sizes, counts = np.unique(draw.integers(1, 40, 7), return_counts=True)
        budget = int(draw.integers(0, (sizes * counts).sum() + 1))
        taken = fit_budget(sizes, counts, budget, 1)
        assert ((taken >= 0) & (taken <= counts)).all()
        sums = {int(np.dot(c, sizes)) for c in itertools.product(*(range(n + 1) for n in counts))}
        assert abs(int(taken @ sizes) - budget) == min(abs(s - budget) for s in sums)


def test_fit_budget_beyond_the_fitted_part(monkeypatch):
    monkeypatch.setattr(source_mix, "FITTED_WORDS", 100)
    sizes, counts = np.arange(1, 300), np.full(299, 20)
    taken = fit_budget(sizes, counts, 333_333, 1)
    assert taken @ sizes == 333_333 and (taken[150:] > 0).mean() > 0.9


def mixed(docs):
    return mix_sources(docs).toPandas()


def test_targets_repeats_and_reruns(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.expr("repeat('w ', int(5 + id % 97))").alias("text"),
        F.expr("case when id % 3 = 0 then 'hot' when id % 50 = 1 then null when id % 7 = 1 then 'B' else 'a' end").alias("source"),
        F.lit(1).alias("size"), F.lit(1).alias("part"),
    )
    got = mixed(docs).set_index("doc_id").sort_index()
    assert (got["taken"] % got["size"] == 0).all() and (got["taken"] <= 2 * got["size"]).all()
    sources = got.assign(source=docs.select("source").toPandas()["source"]).groupby("source", dropna=False)
    sums = sources.agg(size=("size", "sum"), of=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sums["size"] == sums["of"]).all() and (abs(sums["taken"] - sums["target"]) <= 1).all()
    assert sums["target"].sum() == pytest.approx(1.5 * got["size"].sum())
    # In code-point order: B weighs 3, a 1, hot 2, null 3. B and null are full, so the others share the rest 1 : 2.
    assert sums["target"]["B"] == 2 * sums["size"]["B"]
    assert sums["target"]["hot"] == pytest.approx(min(2 * sums["target"]["a"], 2 * sums["size"]["hot"]))
    assert mixed(docs.repartition(7)).set_index("doc_id").sort_index().equals(got)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (None, "x y", None), (3, "x y z", "a"), (3, "x y z", "a"), (4, "w " * 90_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed(docs)
    assert sorted(got["size"]) == [0, 0, 2, 2, 2, 90_000]
    assert (got["taken"] <= 2 * got["size"]).all()
    assert len(mixed(docs.limit(0))) == 0
    assert mixed(docs.where("text is null"))["taken"].tolist() == [0]
