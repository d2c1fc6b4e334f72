"""Parallelism for CPU-heavy per-record work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the
    cluster's default parallelism) when it has fewer input splits, so per-record
    decoding of a few large files is not left to a few tasks. An input that
    already has enough splits is returned as it is, without a shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
