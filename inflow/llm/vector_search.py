"""Nearest vectors by largest inner product, found along shifted space-filling curves.

Vectors are projected to a few dimensions in several random ways, and each
projection is ordered along a Hilbert curve. Spark sorts the curves by ranges and
cuts them into blocks of equal size. A query is compared with the blocks around its
own place on every curve; how large they must be is measured on some of the queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflow.llm.storage import stored
from inflow.sources.catalog import read_table

#: Projected dimensions and bits of each; together at most 63.
DIMENSIONS, BITS = 8, 7
#: So many vectors fit the scale of the projections, and so many queries the size of a block.
FITTED_VECTORS, FITTED_QUERIES = 2_000, 200
LEAST_BLOCK, LARGEST_BLOCK = 256, 8_192


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whole numbers below 2 ** ``bits``.

    Coordinates become Gray-coded digits of the place, highest bits first: each bit
    tells how the cube below it is reflected and turned.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


class Curves:
    """Random projections of vectors to places on ``number`` curves.

    Largest inner product becomes nearest distance by one more coordinate, which
    lifts every vector to the ``longest`` length; queries are stretched to it.
    """

    def __init__(self, sample: np.ndarray, longest: float, number: int, seed: int):
        draw, self.longest = np.random.default_rng(seed), longest
        size = sample.shape[1] + 1
        turns = [np.linalg.qr(draw.normal(size=(size, size)))[0][:, :DIMENSIONS] for _ in range(number)]
        self.turns = np.concatenate(turns, axis=1)
        seen = self.lifted(sample, np.zeros(len(sample), bool)) @ self.turns
        spread = np.maximum(seen.std(axis=0), 1e-9) * 8
        self.scale = (1 << BITS) / spread
        self.shift = (1 << BITS) / 2 + draw.uniform(-0.1, 0.1, len(spread)) * (1 << BITS) - seen.mean(axis=0) * self.scale
        self.width = min(DIMENSIONS, size)

    def lifted(self, vectors: np.ndarray, asks: np.ndarray) -> np.ndarray:
        length = np.linalg.norm(vectors, axis=1)
        rest = np.sqrt(np.maximum(self.longest**2 - length**2, 0))
        stretched = vectors * np.where(asks, self.longest / length, 1.0)[:, None]
        return np.column_stack([stretched, np.where(asks, 0.0, rest)])

    def keys(self, vectors: np.ndarray, asks: np.ndarray) -> np.ndarray:
        cells = np.clip(self.lifted(vectors, asks) @ self.turns * self.scale + self.shift, 0, (1 << BITS) - 1).astype(np.int64)
        return np.stack([hilbert_keys(part) for part in np.split(cells, cells.shape[1] // self.width, axis=1)], axis=1)


def _matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(vectors, pd.Series):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def best_matches(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, row of the vector and inner product of each query's ``k`` best
    vectors, and of all others that are as near as the last of them."""
    rough = queries @ vectors.T
    least = np.partition(rough, -k, axis=1)[:, -k, None] if k < len(vectors) else np.full((len(queries), 1), -np.inf)
    # The product of whole matrices may round the last digits in another way.
    of, chosen = np.nonzero(rough >= least - 1e-12 * np.abs(rough).max(initial=0))
    return of, chosen, np.einsum("ij,ij->i", queries[of], vectors[chosen])


def _top(df: DataFrame, group: str, k: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc("score"), "node")
    return df.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of rows that take part, shorter vectors filled up with zeros."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))


def _placed(nodes: DataFrame, curves: Curves) -> DataFrame:
    """Every node's ``rank`` on each ``curve``; nodes that ask have a second row for that."""
    shared = nodes.sparkSession.sparkContext.broadcast(curves)

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array, asks: pa.Array) -> pa.Array:
        found = shared.value.keys(_matrix(vectors), asks.to_numpy(zero_copy_only=False).astype(bool)) if len(vectors) else np.zeros((0, 1), int)
        return pa.array(list(found), pa.list_(pa.int64()))

    rows = nodes.select("node", "vector", F.explode(F.when(F.col("queried"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("asks"))
    ordered = (
        rows.select("node", "asks", F.posexplode(keys("vector", "asks")).alias("curve", "key"))
        .repartitionByRange("curve", "key", "node", "asks").sortWithinPartitions("curve", "key", "node", "asks")
        .select("curve", "node", "asks", F.monotonically_increasing_id().alias("at"))
    )
    ordered = stored(ordered).withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return ordered.join(F.broadcast(starts), "part").select(
        "curve", "node", "asks", (F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("rank"))


def _needed_gap(nodes: DataFrame, placed: DataFrame, k: int, recall: float) -> int:
    """How far along its best curve a query must look to meet a share of ``recall`` of
    its true neighbours, measured on ``FITTED_QUERIES`` queries against all vectors."""
    asked = nodes.where("queried").orderBy(F.xxhash64("node")).limit(FITTED_QUERIES).select("node", "vector").toPandas()
    numbers, queries = asked["node"].to_numpy(), _matrix(asked["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                of, at, score = best_matches(queries, _matrix(batch["vector"]), k)
                yield pa.RecordBatch.from_arrays([pa.array(numbers[of]), batch["node"].take(pa.array(at)), pa.array(score)], ["query", "node", "score"])

    true = _top(nodes.select("node", "vector").mapInArrow(compare, "query long, node long, score double"), "query", k)
    there = placed.where(~F.col("asks")).select("curve", "node", F.col("rank").alias("there"))
    here = placed.where("asks").select("curve", F.col("node").alias("query"), F.col("rank").alias("here"))
    gaps = true.join(there, "node").join(here, ["curve", "query"]).groupBy("query", "node").agg(F.min(F.abs(F.col("here") - F.col("there"))).alias("gap"))
    return int(gaps.agg(F.percentile("gap", recall)).first()[0])


def nearest_vectors(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
    k: int = 20, curves: int = 12, recall: float = 0.95, seed: int = 11,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``is_query``
    (an expression over ``id``) holds: ``query_id``, ``rank``, ``id_col``, ``score``.

    Scores are exact, in double precision, and ties go to the smaller id. ``recall``
    is the share of true neighbours that the search is fitted to find. Equal vectors
    are searched once; each keeps its ``k`` + 1 smallest ids, as no list can hold
    more. Null, zero and non-finite vectors take no part, nor do null ids; rows that
    repeat id and vector count once.
    """
    rows = stored(_usable(vectors, id_col, vector_col))
    order = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= k + 1)
    asking = rows.where(is_query).select("vector").distinct().withColumn("queried", F.lit(True))
    nodes = stored(
        few.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).join(asking, "vector", "left")
        .orderBy(F.col("ids")[0])  # Then the smaller of two numbers has the smaller id, which decides ties.
        .select(F.monotonically_increasing_id().alias("node"), "vector", "ids", F.coalesce("queried", F.lit(False)).alias("queried"))
    )
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = nodes.where("queried").limit(1).count() and nodes.agg(F.max(F.sqrt(length))).first()[0]
    result = f"query_id {dict(rows.dtypes)['id']}, rank int, {id_col} {dict(rows.dtypes)['id']}, score double"
    if not longest:
        return vectors.sparkSession.createDataFrame([], result)

    sample = _matrix(nodes.orderBy(F.xxhash64("node")).limit(FITTED_VECTORS).select("vector").toPandas()["vector"])
    placed = stored(_placed(nodes, Curves(sample, longest, curves, seed)))
    gap = _needed_gap(nodes, placed, k, recall)
    size = min(max(gap, LEAST_BLOCK), LARGEST_BLOCK)
    reach = -(-gap // size) or 1

    own = F.floor(F.col("rank") / size)
    blocks = F.when(F.col("asks"), F.sequence(own - reach, own + reach)).otherwise(F.array(own))
    members = placed.select("node", "asks", F.explode(blocks).alias("block")).distinct().join(nodes.select("node", "vector"), "node")

    def compare(block: pa.Table) -> pa.Table:
        asks = block["asks"].combine_chunks()
        queries, others = block.filter(asks), block.filter(pa.compute.invert(asks))
        of, at, score = best_matches(*(_matrix(t["vector"].combine_chunks()) for t in (queries, others)), k + 1) if len(queries) and len(others) else ([], [], [])
        return pa.table({
            "query": queries["node"].take(pa.array(of, pa.int64())), "node": others["node"].take(pa.array(at, pa.int64())),
            "score": pa.array(score, pa.float64()),
        })

    matches = members.groupBy("block").applyInArrow(compare, "query long, node long, score double").distinct()
    found = (
        _top(matches, "query", k + 1).join(nodes.select("node", "ids"), "node")
        .select("query", F.explode("ids").alias("id"), "score")
        .groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))).alias("found"))
        .select("query", F.slice("found", 1, k + 1).alias("found"))
        .join(nodes.select(F.col("node").alias("query"), "vector"), "query")
    )
    queries = rows.where(is_query).distinct().withColumnRenamed("id", "query_id").join(found, "vector")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return queries.select("query_id", F.posexplode(others).alias("rank", "other")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("other.id").alias(id_col), (-F.col("other.far")).alias("score"))


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
