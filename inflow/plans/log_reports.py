"""Reports over a message log held as records with the broker's columns
(``key, value, topic, partition, offset, timestamp, timestampType``).

A record may be read more than once; each (topic, partition, offset) counts
once. Reports de-duplicate only the narrow projection they need, after any
filter, so the shuffle carries a few columns rather than whole payloads, and
they group on keys that include the offset before grouping per partition, so a
partition holding a third of the log is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.config import feed_spec
from inflow.functions.payload import PARSED, computed_once, event_time, json_kind, member, payload_issue_rows, typed_value, with_parsed_payload
from inflow.operators.dedupe import RECORD_KEY
from inflow.operators.partitioning import spread
from inflow.sources.catalog import read_table

MICROS = 1_000_000


def offset_ranges_per_partition(records: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, distinct offsets and time range,
    the positions a consumer checkpoint resumes from."""
    per_offset = records.groupBy(*RECORD_KEY).agg(
        F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
    )


def offset_gap_report(records: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of offsets absent between the least and greatest offset of
    each (topic, partition): ``gap_start, gap_end, missing``.

    Offsets are cut into blocks of ``block_size`` so that the ordered scan
    (``lead``) runs per block, bounding every window group whatever the size
    of a partition; gaps that cross block boundaries come from a second, tiny
    window over per-block minima and maxima.
    """
    block = F.floor(F.col("offset") / F.lit(block_size)).cast("bigint")
    # Copies collapse map-side (partial distinct) before any shuffle, so even a
    # position copied a million times reaches one task as a handful of rows.
    offsets = records.select("topic", "partition", "offset").distinct().withColumn("block", block)
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = (
        offsets.withColumn("next", F.lead("offset").over(in_block))
        .where(F.col("next") - F.col("offset") > 1)
        .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"))
    )
    bounds = offsets.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    across = Window.partitionBy("topic", "partition").orderBy("block")
    crossing = (
        bounds.withColumn("next_lo", F.lead("lo").over(across))
        .where(F.col("next_lo") - F.col("hi") > 1)
        .select("topic", "partition", (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(crossing)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def _lag_seconds(ts, event_ts):
    return (F.unix_micros(ts) - F.unix_micros(event_ts)) / F.lit(float(MICROS))


def late_event_report(records: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Records whose payload ``event_ts`` lies more than ``threshold_seconds``
    before the log time, with the lag in seconds (microseconds as fraction)."""
    v = F.col(PARSED)
    is_object = json_kind(v) == F.lit("OBJECT")
    parsed = with_parsed_payload(records.select("topic", "partition", "offset", "timestamp", "value"))
    decoded = computed_once(
        parsed,
        ["topic", "partition", "offset", "timestamp"],
        {
            "event_id": F.when(is_object, typed_value(member(v, "event_id"), T.StringType())),
            "event_ts": event_time(v),
        },
    )
    late = decoded.where(
        F.col("event_ts").isNotNull()
        & ((F.unix_micros("timestamp") - F.unix_micros("event_ts")) > F.lit(threshold_seconds * MICROS))
    )
    # Copies of a position decode to equal rows, so a plain distinct (a hash
    # aggregate on the narrow late rows only) removes them.
    late = late.distinct()
    return late.select(
        "topic", "partition", "offset", "event_id", "event_ts", "timestamp",
        _lag_seconds(F.col("timestamp"), F.col("event_ts")).alias("lag_seconds"),
    )


def approx_distinct_keys_per_topic(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: estimated distinct non-null keys (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact record count, copies included."""
    return records.groupBy("topic").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_event_lag_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: exact count ``n`` and approximate median, 95th and 99th
    percentile of the lag between event time and log time (negative lags
    count). Rank error is at most n / accuracy."""
    parsed = with_parsed_payload(records.select(*RECORD_KEY, "timestamp", "value"))
    lags = (
        computed_once(parsed, RECORD_KEY, {"lag": _lag_seconds(F.col("timestamp"), event_time(F.col(PARSED)))})
        .where(F.col("lag").isNotNull())
        .distinct()
    )
    q = lags.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return q.select("topic", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def payload_schema_drift(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Per (topic, field, issue): records whose JSON object payload has a
    top-level field the schema lacks (``undeclared``) or a declared field of
    the wrong JSON kind (``wrong_type``). Only issue rows are shuffled."""
    parsed = with_parsed_payload(records.select(*RECORD_KEY, "value"))
    unique = payload_issue_rows(parsed, schema, RECORD_KEY).distinct()
    return unique.groupBy("topic", "field", "issue").agg(F.count(F.lit(1)).alias("records"))


def partition_key_skew(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, distinct non-null keys, the busiest key
    as text (ties to the smallest in byte order) and its share of records.

    Counting per (topic, partition, key) is a partial aggregate, so a hot key
    collapses map-side before the shuffle."""
    # Copies of a position are equal, so a hash distinct on the narrow
    # projection de-duplicates; it spreads a hot key by offset.
    unique = records.select(*RECORD_KEY, "key").distinct()
    per_key = unique.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.count("key").alias("distinct_keys"),
        F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key").alias("k")))).alias("top"),
    )
    return per_part.select(
        "topic",
        "partition",
        "records",
        "distinct_keys",
        F.col("top.k").cast("string").alias("top_key"),
        (-F.col("top.neg") / F.col("records")).alias("top_share"),
    )


# Jobs over a folder of source tables (``<tables_dir>/<name>.parquet``).


def run_offset_ranges_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offset_ranges_per_partition(read_table(spark, tables_dir, "broker_records"))


def run_offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offset_gap_report(read_table(spark, tables_dir, "broker_records"))


def run_late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_event_report(spread(read_table(spark, tables_dir, "broker_records")))


def run_approx_distinct_keys_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_keys_per_topic(read_table(spark, tables_dir, "broker_records"))


def run_approx_event_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_event_lag_quantiles(spread(read_table(spark, tables_dir, "broker_records")))


def run_payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = feed_spec(read_table(spark, tables_dir, "feed_specs"), "store_events")
    return payload_schema_drift(spread(read_table(spark, tables_dir, "broker_records")), spec.schema)


def run_partition_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_key_skew(read_table(spark, tables_dir, "broker_records"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the exact reports return; used to test the jobs above.

OFFSET_RANGES_PER_PARTITION_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM broker_records GROUP BY topic, "partition"
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM broker_records),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

# Payload fields decoded as the jobs do: an object member of the right JSON
# kind; ISO time text without a zone read as UTC.
_DECODED_RECORDS = """
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp",
             CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS v
      FROM broker_records),
j AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS o FROM r),
e AS (SELECT topic, "partition", "offset", "timestamp",
             CASE WHEN json_type(o, '$.event_id') = 'VARCHAR' THEN o ->> '$.event_id' END AS event_id,
             CASE WHEN json_type(o, '$.event_ts') = 'VARCHAR' THEN
                  CASE WHEN regexp_matches(o ->> '$.event_ts', '([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$')
                       THEN TRY_CAST(o ->> '$.event_ts' AS TIMESTAMPTZ)
                       ELSE TRY_CAST(o ->> '$.event_ts' AS TIMESTAMP) AT TIME ZONE 'UTC' END
             END AS event_ts
      FROM j)
"""

LATE_EVENT_REPORT_SQL = (
    "WITH "
    + _DECODED_RECORDS
    + """
SELECT topic, "partition", "offset", event_id, event_ts, "timestamp",
       (epoch_us("timestamp") - epoch_us(event_ts)) / 1e6 AS lag_seconds
FROM e WHERE event_ts IS NOT NULL AND epoch_us("timestamp") - epoch_us(event_ts) > 3600000000
"""
)

PARTITION_KEY_SKEW_SQL = """
WITH u AS (SELECT DISTINCT topic, "partition", "offset", key FROM broker_records),
k AS (SELECT topic, "partition", key, count(*) AS n FROM u GROUP BY ALL),
t AS (SELECT topic, "partition", key, n,
             row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key) AS rk
      FROM k WHERE key IS NOT NULL),
p AS (SELECT topic, "partition", sum(n) AS records, count(key) AS distinct_keys FROM k GROUP BY ALL)
SELECT p.topic, p."partition", p.records, p.distinct_keys, decode(t.key) AS top_key, t.n / p.records AS top_share
FROM p LEFT JOIN t ON p.topic = t.topic AND p."partition" = t."partition" AND t.rk = 1
"""


def committed_offsets(checkpoint_files: DataFrame) -> DataFrame:
    """The position of every stream, from the files of its checkpoint: ``checkpoint``,
    ``topic``, ``partition`` and ``committed_offset`` (the next one to read).

    It is that of the last batch which has both an offsets and a commits file. The
    last line of an offsets file is the position as JSON.
    """
    part = F.regexp_extract("path", r"^(.*)/(?:offsets|commits)/\d+$", 1)
    number = F.regexp_extract("path", r"/(?:offsets|commits)/(\d+)$", 1).try_cast("bigint")
    planned = F.col("path").rlike(r"/offsets/\d+$")
    position = F.regexp_extract("content", r"([^\r\n]*)\s*$", 1)
    batches = (
        checkpoint_files.select(part.alias("checkpoint"), number.alias("batch"), F.when(planned, position).alias("position"), planned.alias("planned"))
        .where(F.col("batch").isNotNull())
        .groupBy("checkpoint", "batch").agg(F.max("position").alias("position"), F.bool_or(~F.col("planned")).alias("committed"))
        .where(F.col("committed") & F.col("position").isNotNull())
    )
    last = batches.groupBy("checkpoint").agg(F.from_json(F.max_by("position", "batch"), "map<string,map<string,bigint>>").alias("topics"))
    return last.select("checkpoint", F.explode("topics").alias("topic", "offsets")).select(
        "checkpoint", "topic", F.explode("offsets").alias("partition", "committed_offset")).withColumn("partition", F.col("partition").cast("int"))


def consumer_lag_per_partition(checkpoint_files: DataFrame, records: DataFrame) -> DataFrame:
    """How far each stream is behind the end of the log, per topic partition.

    ``lag`` counts offsets, gaps included. A partition that the log lacks has no end
    and no lag; one that no stream has read is listed once, with its whole length.
    """
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"), F.min("offset").alias("first_offset"))
    both = committed_offsets(checkpoint_files).join(ends, ["topic", "partition"], "full")
    read_from = F.when(F.col("checkpoint").isNull(), F.col("first_offset")).otherwise(F.col("committed_offset"))
    return both.select("checkpoint", "topic", "partition", "committed_offset", "end_offset", (F.col("end_offset") - read_from).alias("lag"))


def run_consumer_lag_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumer_lag_per_partition(read_table(spark, tables_dir, "checkpoint_files"), read_table(spark, tables_dir, "broker_records"))


CONSUMER_LAG_PER_PARTITION_SQL = r"""
WITH f AS (SELECT regexp_extract(path, '^(.*)/(offsets|commits)/([0-9]+)$', ['checkpoint', 'kind', 'batch']) AS p,
                  string_split(rtrim(content, chr(10)), chr(10))[-1] AS position FROM checkpoint_files),
b AS (SELECT p.checkpoint AS checkpoint, CAST(p.batch AS BIGINT) AS batch, max(position) FILTER (p.kind = 'offsets') AS position
      FROM f WHERE p.batch <> '' GROUP BY ALL HAVING count(DISTINCT p.kind) = 2),
l AS (SELECT checkpoint, arg_max(position, batch) AS position FROM b GROUP BY checkpoint),
t AS (SELECT checkpoint, unnest(json_keys(position)) AS topic, position FROM l),
o AS (SELECT checkpoint, topic, unnest(json_keys(position -> topic)) AS part, position -> topic AS offsets FROM t),
c AS (SELECT checkpoint, topic, CAST(part AS INTEGER) AS "partition", CAST(offsets ->> part AS BIGINT) AS committed_offset FROM o),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, min("offset") AS first_offset FROM broker_records GROUP BY ALL)
SELECT checkpoint, topic, "partition", committed_offset, end_offset,
       end_offset - CASE WHEN checkpoint IS NULL THEN first_offset ELSE committed_offset END AS lag
FROM c FULL JOIN e USING (topic, "partition")
"""
