"""Events joined with the version of a record that was valid when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions_as_of(events: DataFrame, versions: DataFrame, key: str, at: str, since: str, slot: str = "day") -> DataFrame:
    """``events`` with a ``version`` column: the row of ``versions`` with the same ``key``
    and the greatest ``since`` that is not after the event's ``at``.

    ``at`` and ``since`` are timestamps. A null ``since`` is valid from the start.
    Versions that share the greatest time give a row each; an event without a valid
    version, key or time has one row and a null version.

    No range is joined. Versions and events meet in time slots of a key, each with the
    last version from before the slot, and the latest start is carried along the
    slot; it then finds its version by equality. So a busy key is spread over as many
    tasks as it has slots, and what is gathered for a whole key is one row per slot.
    """
    start = F.lit("0001-01-01T00:00:00Z").cast("timestamp")
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    placed = events.where(usable).select(
        F.col(key).alias("key"), F.date_trunc(slot, at).alias("slot"), F.col(at).alias("time"), F.struct("*").alias("event"))
    dated = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.coalesce(since, start).alias("since"), F.struct("*").alias("version"))
    times = dated.select("key", "since").distinct().withColumn("slot", F.date_trunc(slot, "since"))

    slots = times.groupBy("key", "slot").agg(F.max("since").alias("last"), F.lit(False).alias("asked")).unionByName(
        placed.select("key", "slot", F.lit(None).cast("timestamp").alias("last"), F.lit(True).alias("asked")).distinct())
    earlier = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        slots.groupBy("key", "slot").agg(F.max("last").alias("last"), F.bool_or("asked").alias("asked"))
        .withColumn("since", F.max("last").over(earlier)).where("asked AND since IS NOT NULL").select("key", "since", "slot")
    )
    starts = times.unionByName(carried).withColumn("time", F.col("since"))
    # At equal times the version comes first, so it holds for the event.
    so_far = Window.partitionBy("key", "slot").orderBy("time", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = starts.unionByName(placed, allowMissingColumns=True).withColumn("valid", F.max("since").over(so_far)).where("event IS NOT NULL")
    joined = found.select(F.col("key").alias("k"), "valid", "event").join(
        dated, (F.col("k") == F.col("key")) & (F.col("valid") == F.col("since")), "left")
    return joined.select("event.*", "version").unionByName(events.where(~usable), allowMissingColumns=True)
