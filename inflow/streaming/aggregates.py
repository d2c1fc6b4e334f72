"""Streaming aggregates over message records, restartable from a checkpoint.

Each record position (topic, partition, offset) counts once. Counts keep the positions
seen as bitmaps. Totals need the records themselves: a streaming ``dropDuplicates``
keeps an entry for each position in the state store (use the RocksDB provider for
large logs). No watermark is set, so no record is ever dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.functions.payload import decode_json_payload
from inflow.operators.dedupe import RECORD_KEY


def record_positions(records: DataFrame) -> DataFrame:
    """The positions read so far, as one bitmap per topic, partition, UTC hour of record
    time and block of 32,768 offsets.

    A position read again sets the same bit, so state grows by about a bit per record
    where offsets are dense, and no record is dropped as late. A bitmap takes 4 kB however
    few records it holds, which suits partitions with thousands of records an hour."""
    # Spark's bitmap blocks begin at 1, offsets at 0.
    offset = F.col("offset") + 1
    return records.groupBy(
        "topic", "partition", F.window("timestamp", "1 hour"), F.bitmap_bucket_number(offset).alias("block")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(offset)).alias("positions"))


def records_per_topic_hour(positions: DataFrame) -> DataFrame:
    """Distinct records per topic and whole UTC hour of record time, from ``record_positions``."""
    counted = positions.groupBy("topic", "window").agg(F.sum(F.bitmap_count("positions")).alias("records"))
    return counted.select(
        "topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records"
    )


def payment_totals_per_hour(
    records: DataFrame, schema: T.StructType, topic: str = "store.payment"
) -> DataFrame:
    """Captured payments per currency and UTC hour of event time: count and
    exact decimal total, each record position counted once. Payloads are decoded and
    narrowed before copies meet, so that none is shuffled."""
    events = decode_json_payload(records.where(F.col("topic") == F.lit(topic)), schema, carry=RECORD_KEY)
    captured = events.where(
        (F.col("type") == F.lit("payment_captured"))
        & F.col("amount").isNotNull()
        & F.col("currency").isNotNull()
        & F.col("event_ts").isNotNull()
    ).select(*RECORD_KEY, "currency", "event_ts", "amount").dropDuplicates(RECORD_KEY)
    totals = captured.groupBy("currency", F.window("event_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_total")
    )
    return totals.select(
        "currency", F.col("window.start").alias("window_start"), "payments", F.col("amount_total").cast("decimal(19,2)")
    )
