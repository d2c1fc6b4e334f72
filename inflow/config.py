"""Feed configuration: one row per feed describing source, schema, mapping,
target, load mode, cursor and trigger."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.functions.schema import schema_from_json


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    source_system: str
    src_format: str
    header: bool
    delimiter: str
    schema: T.StructType | None
    mapping: dict | None
    target_table: str
    load_mode: str
    cursor_column: str | None
    cursor_type: str | None
    trigger_type: str | None


def header_on(text: str | None) -> bool:
    """A header is on only for the text ``true``, in any letter case."""
    return text is not None and text.strip().lower() == "true"


def feed_spec(specs: DataFrame, feed: str) -> FeedSpec:
    """Read the configuration row of ``feed`` (a single small row) to the driver."""
    rows = specs.where(F.col("feed") == F.lit(feed)).limit(2).collect()
    if not rows:
        raise KeyError(f"no feed {feed!r} in the feed configuration")
    if len(rows) > 1:
        raise ValueError(f"feed {feed!r} is configured more than once")
    r = rows[0].asDict()
    return FeedSpec(
        feed=r["feed"],
        source_system=r["source_system"],
        src_format=r["src_format"],
        header=header_on(r.get("header")),
        delimiter=r.get("delimiter") or ",",
        schema=schema_from_json(r.get("schema_json")),
        mapping=json.loads(r["mapping_json"]) if r.get("mapping_json") else None,
        target_table=r["target_table"],
        load_mode=r["load_mode"],
        cursor_column=r.get("cursor_column"),
        cursor_type=r.get("cursor_type"),
        trigger_type=r.get("trigger_type"),
    )
