"""Quality classifier: a linear hinge-loss model over n-gram indicators that are
scaled by their log-count ratio between good and bad documents."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.sources.catalog import read_table

FEATURE_BITS = 18
#: Indicators of byte sequences up to this length, and of runs of one repeated word up to ``LONGEST_RUN``.
LONGEST_GRAM = 3
LONGEST_RUN = 8
#: The model is fitted on at most so many labelled documents, chosen by a hash of their ids.
FITTED_ROWS = 12_000


def features(text: str) -> np.ndarray:
    """Sorted numbers of the n-grams that occur in ``text``, hashed to ``FEATURE_BITS`` bits."""
    raw = text.encode()
    data = np.frombuffer(raw, dtype=np.uint8)
    found, code = [], np.zeros(len(data), dtype=np.uint64)
    for n in range(1, min(LONGEST_GRAM, len(data)) + 1):
        code = code[: len(data) - n + 1] * np.uint64(257) + data[n - 1 :] + np.uint64(1)
        found.append(np.unique(code))
    words = np.array([crc32(w) for w in raw.split()], dtype=np.int64)
    edges = np.flatnonzero(np.r_[True, words[1:] != words[:-1], True])
    longest = min(int(np.diff(edges).max(initial=0)), LONGEST_RUN) if len(words) else 0
    found.append(np.uint64(257) ** np.uint64(LONGEST_GRAM + 1) + np.arange(2, longest + 1, dtype=np.uint64))
    codes = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)
    return np.unique(codes).astype(np.int32)


def norm(values: np.ndarray) -> float:
    return max(float(np.linalg.norm(values)), 1e-12)


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scaled(self, present: np.ndarray) -> np.ndarray:
        values = self.ratios[present]
        return values / norm(values)

    def score(self, text: str) -> float:
        present = features(text)
        margin = float(self.weights[present] @ self.scaled(present)) + self.bias
        return float(1 / (1 + np.exp(-margin)))


def fit(examples: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, rounds: int = 10, seed: int = 7) -> QualityModel:
    """Fit the model to documents given as feature numbers, ``good`` telling their class.

    Dual coordinate descent: one document at a time moves its dual variable, which
    stays in [0, ``penalty``], to the optimum for the others as they are. Documents are
    scaled anew at each visit, so no number is held for each of their n-grams.
    """
    counts = np.ones((2, 1 << FEATURE_BITS))
    for present, label in zip(examples, good):
        counts[int(label), present] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    model = QualityModel(np.log(shares[1] / shares[0]), np.zeros(1 << FEATURE_BITS), 0.0)

    norms = [norm(model.ratios[present]) for present in examples]
    sides = np.where(good, 1.0, -1.0)
    dual = np.zeros(len(examples))
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(examples)):
            present = examples[i]
            values = model.ratios[present] / norms[i]
            slack = sides[i] * (model.weights[present] @ values + model.bias) - 1
            moved = min(max(dual[i] - slack / (values @ values + 1), 0.0), penalty)
            step = (moved - dual[i]) * sides[i]
            if step:
                model.weights[present] += step * values
                model.bias += step
                dual[i] = moved
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality",
    id_col: str = "doc_id", text_col: str = "text", most_rows: int = FITTED_ROWS,
) -> QualityModel:
    """Fit a model to the texts of labelled documents; rows without a label or id are not used.

    At most ``most_rows`` labels take part, those with the smallest hash of their
    id, so their table can be broadcast and no text is shuffled. With one class or
    none, the model knows no difference and scores everything by what it has seen.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("labelled"), (F.col(label_col) > 0).alias("good"))
        .orderBy(F.xxhash64("labelled"), "labelled", "good").limit(most_rows)
    )

    @F.arrow_udf("array<int>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int32()))

    rows = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
        .select("labelled", "good", of_texts("text").alias("present"))
        .toArrow().sort_by("labelled")
    )
    examples = [x.values.to_numpy() for x in rows["present"]]
    return fit(examples, rows["good"].to_numpy().astype(bool))


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of each whole text, higher for better ones; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return of_texts(F.coalesce(text, F.lit("")))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id, is kept from fitting."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def quality_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with their columns as they are."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    model = fit_quality(docs, labels)
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model fitted to the labelled ones outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
