"""Shuffle shape of the reports: partial aggregates before every exchange, so
copies and hot keys are reduced map-side, and no file content is shuffled."""

import datetime as dt

from inflow.plans.api_reports import latest_response_per_request
from inflow.plans.landing_reports import redelivered_files
from inflow.plans.log_reports import offset_ranges_per_partition, partition_key_skew

RECORDS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def records(spark, scratch):
    rows = [(b"k", b"{}", "t", 0, i, dt.datetime(2026, 3, 1), 0) for i in range(5)]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{scratch}/r")
    return spark.read.parquet(f"{scratch}/r")


def test_offset_ranges(spark, scratch):
    p = plan(offset_ranges_per_partition(records(spark, scratch)))
    assert p.count("Exchange hashpartitioning") == 2
    assert "partial_min(timestamp" in p and "partial_count(1)" in p


def test_key_skew(spark, scratch):
    p = plan(partition_key_skew(records(spark, scratch)))
    assert p.count("Exchange hashpartitioning") == 3
    assert "partial_count(1)" in p
    assert "ReadSchema: struct<key:binary,topic:string,partition:int,offset:bigint>" in p


def test_latest_response(spark, scratch):
    spark.createDataFrame(
        [(1, 1, 500, dt.datetime(2026, 3, 1), 10, "busy"), (1, 2, 200, dt.datetime(2026, 3, 1), 10, "{}")],
        "request_id bigint, attempt int, status int, fetched_at timestamp, elapsed_ms int, body string",
    ).write.parquet(f"{scratch}/a")
    p = plan(latest_response_per_request(spark.read.parquet(f"{scratch}/a")))
    assert p.count("Exchange hashpartitioning") == 2
    assert "partial_first" in p or "partial_max" in p


def test_redelivery_shuffles_hashes_not_contents(spark, scratch):
    spark.createDataFrame(
        [("p", "f", "csv", dt.datetime(2026, 3, 1), 3, "abc")],
        "path string, feed string, file_format string, arrived_at timestamp, size_bytes bigint, content string",
    ).write.parquet(f"{scratch}/l")
    p = plan(redelivered_files(spark.read.parquet(f"{scratch}/l")))
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_min(sha2(cast(content" in p
