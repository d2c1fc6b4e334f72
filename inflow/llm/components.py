"""Connected components of a link table, by alternating star steps in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inflow.llm.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each node ``a``, among its edges (``a``, ``b``)."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links``, whose first two columns are the ends.

    Each round hangs the larger neighbours of a node on its smallest one, then its
    smaller neighbours. Rounds end when every node hangs directly on the smallest of
    its component; their number grows with the logarithm of the longest chain. A
    round reads the stored edges of the one before, so a lost executor costs one
    round at most. Nothing but the number of edges and their hash leaves Spark.

    Returns ``node`` and ``component`` (its smallest node) for nodes with a link to
    another; an empty link table has none.
    """
    one, other = links.columns[:2]
    edges = stored(
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state

        both = edges.union(edges.select("b", "a"))
        larger = (
            both.join(_nearest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        least = _nearest(larger)
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.union(least).distinct())
