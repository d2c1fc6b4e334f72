"""Reports over recorded API requests and responses.

A response row recorded twice counts once: copies collapse in a partial
aggregate per (request, attempt) before the per-request reduction, which is
partial too, so neither many copies nor a request with many attempts ends up
unreduced in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.functions.schema import generated_schema, schema_paths
from inflow.sources.catalog import read_table


def latest_response_per_request(responses: DataFrame) -> DataFrame:
    """One row per request: attempts (highest attempt number), final status,
    fetched time and body of that attempt, whether it succeeded (status 200),
    and elapsed milliseconds summed over its distinct attempts."""
    unique = responses.distinct()
    last = unique.groupBy("request_id").agg(
        F.max("attempt").alias("attempts"),
        F.max_by(F.struct("status", "fetched_at", "body"), "attempt").alias("last"),
        F.sum("elapsed_ms").cast("bigint").alias("total_elapsed_ms"),
    )
    return last.select(
        "request_id",
        "attempts",
        F.col("last.status").alias("final_status"),
        F.col("last.fetched_at").alias("fetched_at"),
        F.col("last.body").alias("body"),
        (F.col("last.status") == F.lit(200)).alias("succeeded"),
        "total_elapsed_ms",
    )


def final_attempts(responses: DataFrame) -> DataFrame:
    """Per request: the highest attempt number and its status. Both are
    unaffected by rows recorded twice, so no de-duplication is needed and the
    aggregate is partial; response bodies are not read."""
    return responses.groupBy("request_id").agg(
        F.max("attempt").alias("attempts"), F.max_by("status", "attempt").alias("final_status")
    )


def endpoint_of(url) -> F.Column:
    """Last path segment of a URL without a ``.json`` suffix."""
    return F.regexp_extract(url, r"([^/?#]*?)(?:\.json)?(?:[?#].*)?$", 1)


def api_status_summary(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Per (endpoint, final status): requests and the mean of their highest
    attempt numbers (0 for a request without any response, whose final status
    is null)."""
    last = final_attempts(responses)
    planned = calls.select("request_id", endpoint_of(F.col("api_url")).alias("endpoint"))
    joined = planned.join(last, "request_id", "left")
    return joined.groupBy("endpoint", "final_status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(F.coalesce(F.col("attempts"), F.lit(0))).alias("mean_attempts"),
    )


def run_latest_response_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_response_per_request(read_table(spark, tables_dir, "api_responses"))


def run_api_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_status_summary(read_table(spark, tables_dir, "api_calls"), read_table(spark, tables_dir, "api_responses"))


# Reference SQL (DuckDB dialect) for the two reports.

LATEST_RESPONSE_PER_REQUEST_SQL = """
WITH u AS (SELECT DISTINCT * FROM api_responses),
m AS (SELECT request_id, max(attempt) AS attempts, sum(elapsed_ms) AS total_elapsed_ms FROM u GROUP BY request_id)
SELECT m.request_id, m.attempts, u.status AS final_status, u.fetched_at, u.body,
       u.status = 200 AS succeeded, m.total_elapsed_ms
FROM m JOIN u ON u.request_id = m.request_id AND u.attempt = m.attempts
"""

API_STATUS_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT * FROM api_responses),
l AS (SELECT request_id, max(attempt) AS attempts, arg_max(status, attempt) AS final_status FROM u GROUP BY request_id),
c AS (SELECT request_id, regexp_extract(api_url, '([^/?#]*?)(\\.json)?([?#].*)?$', 1) AS endpoint FROM api_calls)
SELECT endpoint, final_status, count(*) AS requests, avg(coalesce(attempts, 0)) AS mean_attempts
FROM c LEFT JOIN l USING (request_id) GROUP BY endpoint, final_status
"""


def run_generate_api_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field path in the bodies of successful responses, and its type."""
    bodies = read_table(spark, tables_dir, "api_responses").where(F.col("status") == 200)
    return spark.createDataFrame(schema_paths(generated_schema(bodies, "body")), "path string, type string")
