"""Reports over a landing area's delivery log (``path, feed, file_format,
arrived_at, size_bytes, content``). File contents are reduced to a hash
map-side, so no content crosses a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.sources.catalog import read_table


def redelivered_files(landed: DataFrame) -> DataFrame:
    """Paths delivered two or more times: deliveries, first and last arrival,
    and whether the contents differ (SHA-256 compared)."""
    digest = F.sha2(F.col("content"), 256)
    per_path = landed.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.min(digest).alias("h0"),
        F.max(digest).alias("h1"),
    )
    return per_path.where(F.col("deliveries") >= 2).select(
        "path", "deliveries", "first_arrived_at", "last_arrived_at", (F.col("h0") != F.col("h1")).alias("content_changed")
    )


def landing_area_inventory(landed: DataFrame) -> DataFrame:
    """Per feed: deliveries, distinct paths, total bytes, empty files and the
    arrival time range."""
    per_path = landed.groupBy("feed", "path").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("size_bytes").alias("bytes"),
        F.sum((F.col("size_bytes") == 0).cast("bigint")).alias("empty"),
        F.min("arrived_at").alias("t0"),
        F.max("arrived_at").alias("t1"),
    )
    return per_path.groupBy("feed").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("paths"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.sum("empty").cast("bigint").alias("empty_files"),
        F.min("t0").alias("first_arrived_at"),
        F.max("t1").alias("last_arrived_at"),
    )


def run_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivered_files(read_table(spark, tables_dir, "landed_files"))


def run_landing_area_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_area_inventory(read_table(spark, tables_dir, "landed_files"))


# Reference SQL (DuckDB dialect) for the two reports.

REDELIVERED_FILES_SQL = """
SELECT path, count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(DISTINCT content) > 1 AS content_changed
FROM landed_files GROUP BY path HAVING count(*) >= 2
"""

LANDING_AREA_INVENTORY_SQL = """
SELECT feed, count(*) AS deliveries, count(DISTINCT path) AS paths, sum(size_bytes) AS total_bytes,
       count(*) FILTER (WHERE content = '') AS empty_files,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM landed_files GROUP BY feed
"""
