import random

import numpy as np
from pyspark.sql import functions as F

from inflow.llm.quality import features, fit, fit_quality, quality_filter, quality_score, run_quality


def made_up(good, draw):
    """Made up for the test: prose-like text, or shouting with a repeated word."""
    words = ["".join(draw.choice("aeiounstr") for _ in range(draw.randrange(2, 8))) for _ in range(draw.randrange(8, 60))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_dual_coordinate_descent_reaches_the_optimum():
    draw = random.Random(2)
    labels = np.array([i % 3 > 0 for i in range(90)])
    examples = [features(made_up(x, draw)) for x in labels]
    model = fit(examples, labels, rounds=200)
    scaled = [model.scaled(x) for x in examples]

    def loss(weights, bias):
        margins = [w * (weights[x] @ v + bias) for x, v, w in zip(examples, scaled, np.where(labels, 1, -1))]
        return (weights @ weights + bias**2) / 2 + sum(max(0, 1 - m) for m in margins)

    best, noise = loss(model.weights, model.bias), np.random.default_rng(0)
    for size in (1e-3, 1e-2, 1e-1):
        for _ in range(20):
            step = noise.normal(size=model.weights.shape) * (model.weights != 0) * size
            assert loss(model.weights + step, model.bias + noise.normal() * size) > best - 1e-6


def test_held_out_documents_are_told_apart(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = run_quality(spark, tables_dir).where("held_out").join(labels, "doc_id").where("quality is not null").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95
    assert scored["score"].between(0, 1).all()


def test_odd_rows(spark):
    draw = random.Random(4)
    rows = [(i, made_up(i % 2, draw)) for i in range(200)] + [(None, None), (900, ""), (901, "A!! " * 50_000), (1, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("good", F.lit("clash")).withColumn("score", F.lit(0))
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = docs.select("doc_id", quality_score("text", model).alias("s")).collect()
    assert len(scores) == 204 and all(0 <= r.s <= 1 for r in scores)
    assert all((r.s >= 0.5) == bool(r.doc_id % 2) for r in scores if r.doc_id in range(150, 200))
    assert fit_quality(docs, labels.limit(0)).score("anything") == 0.5


def test_filter_keeps_columns_and_good_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("good", F.lit(1))
    kept = quality_filter(spark, docs, tables_dir)
    assert kept.columns == docs.columns
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rates = kept.join(labels, "doc_id", "right").groupBy("quality").agg(F.count("text") / F.count(F.lit(1))).collect()
    rates = dict(map(tuple, rates))
    assert rates[1] > 0.97 and rates[0] < 0.1
