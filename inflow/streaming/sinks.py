"""Checkpointed stream sinks.

A target location holds the table in ``data`` and the stream's checkpoint in
``checkpoint`` beside it, so a restarted query resumes where it stopped: the
file sink's commit log makes each micro-batch land exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from inflow.sinks.tables import register_table
from inflow.streaming.metrics import WRITTEN, counted
from inflow.streaming.triggers import apply_trigger


def data_dir(location: str) -> str:
    return f"{location.rstrip('/')}/data"


def checkpoint_dir(location: str) -> str:
    return f"{location.rstrip('/')}/checkpoint"


def stream_to_table(
    df: DataFrame,
    location: str,
    fmt: str = "parquet",
    output_mode: str = "append",
    trigger: str = "availableNow",
    query_name: str | None = None,
    partition_by: list[str] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start writing stream ``df`` to the table at ``location`` and return the
    running query (the caller decides whether to wait on it). With ``name``
    the table's data folder is registered in the catalog as well."""
    writer = (
        counted(df, WRITTEN).writeStream.format(fmt)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir(location))
        .option("path", data_dir(location))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = apply_trigger(writer, trigger)
    query = writer.start()
    if name:
        register_table(df.sparkSession, name, data_dir(location), fmt, df.schema)
    return query


def stream_to_snapshot(
    df: DataFrame,
    location: str,
    trigger: str = "availableNow",
    fmt: str = "parquet",
    query_name: str | None = None,
    summarized: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Run a streaming aggregation in complete mode and replace the table in
    ``data`` with the full result after each micro-batch (an idempotent
    overwrite, so a retried batch writes the same snapshot). Aggregation state
    lives in the checkpoint beside the table. ``summarized`` turns the full result
    into what the table shows."""

    def write_snapshot(batch: DataFrame, _epoch: int) -> None:
        summarized(batch).write.format(fmt).mode("overwrite").save(data_dir(location))

    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir(location))
        .foreachBatch(write_snapshot)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()
