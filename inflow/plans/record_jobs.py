"""Jobs applying the message-log operators to a folder of source tables
(``<tables_dir>/<name>.parquet``): the event feed's schema comes from the
feed configuration table, the records from the message-log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inflow.config import feed_spec
from inflow.functions.payload import add_lineage, decode_json_payload
from inflow.functions.schema import declared_fields
from inflow.operators.dedupe import dedupe_replayed_records, dedupe_retried_events
from inflow.operators.partitioning import spread
from inflow.operators.quarantine import split_bad_payloads
from inflow.sources.catalog import read_table

EVENT_FEED = "store_events"


def run_decode_json_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message value decoded by the event feed's schema, copies included."""
    spec = feed_spec(read_table(spark, tables_dir, "feed_specs"), EVENT_FEED)
    return decode_json_payload(spread(read_table(spark, tables_dir, "broker_records")), spec.schema, spec.src_format)


def run_add_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record positions with their lineage columns appended."""
    records = read_table(spark, tables_dir, "broker_records")
    return add_lineage(records.select("partition", "offset", "topic", "timestamp"))


def run_dedupe_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_replayed_records(read_table(spark, tables_dir, "broker_records"))


def run_dedupe_retried_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_retried_events(spread(read_table(spark, tables_dir, "broker_records")))


def run_quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, bad = split_bad_payloads(spread(read_table(spark, tables_dir, "broker_records")))
    return bad


def run_schema_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-level fields of every stored feed schema."""
    return declared_fields(read_table(spark, tables_dir, "feed_specs"))


# Reference SQL (DuckDB dialect) for the jobs whose result SQL states exactly.

ADD_LINEAGE_SQL = """
SELECT "partition", "offset", topic AS kafka_topic, "timestamp" AS row_insert_ts FROM broker_records
"""

DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT DISTINCT * FROM broker_records
"""

DEDUPE_RETRIED_EVENTS_SQL = """
WITH r AS (SELECT topic, "partition", "offset", "timestamp",
                  CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS v
           FROM broker_records),
e AS (SELECT *, v ->> '$.event_id' AS event_id FROM r
      WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.event_id') = 'VARCHAR' AND v ->> '$.event_id' <> '')
SELECT event_id, arg_min(topic, ("partition", "offset", topic)) AS topic,
       arg_min("partition", ("partition", "offset", topic)) AS "partition",
       arg_min("offset", ("partition", "offset", topic)) AS "offset",
       arg_min("timestamp", ("partition", "offset", topic)) AS "timestamp"
FROM e GROUP BY event_id
"""

QUARANTINE_BAD_PAYLOADS_SQL = """
WITH r AS (SELECT topic, "partition", "offset", value,
                  CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS v
           FROM broker_records),
q AS (SELECT topic, "partition", "offset",
             CASE WHEN value IS NULL THEN 'null_value'
                  WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'not_json'
                  WHEN coalesce(json_type(v, '$.event_id'), '') <> 'VARCHAR' THEN 'no_event_id' END AS reason,
             decode(value) AS raw
      FROM r)
SELECT * FROM q WHERE reason IS NOT NULL
"""
