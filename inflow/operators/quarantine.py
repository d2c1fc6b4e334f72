"""Quarantines: divert records that cannot be decoded, keep the rest flowing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.functions.payload import PARSED, computed_once, json_kind, member, with_parsed_payload
from inflow.sources.files import csv_reader, file_path

CORRUPT = "_corrupt_record"


def payload_problem(value: Column, v: Column, id_field: str = "event_id") -> Column:
    """Why a message value cannot be decoded, or null when it can: ``null_value``,
    ``not_json`` (cut-off or non-JSON text, or a JSON value other than an
    object) or ``no_event_id`` (an object without a string ``id_field``); the
    first matching reason counts. ``v`` is the parsed value."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.coalesce(json_kind(v), F.lit("")) != F.lit("OBJECT"), F.lit("not_json"))
        .when(F.coalesce(json_kind(member(v, id_field)), F.lit("")) != F.lit("STRING"), F.lit("no_event_id"))
    )


def split_bad_payloads(records: DataFrame, id_field: str = "event_id", also: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split message records into (good, quarantine).

    The quarantine holds ``topic, partition, offset, reason, raw`` with ``raw``
    the value as UTF-8 text (null for a null value), and the columns named in
    ``also``; records that merely hold wrong-typed or undeclared fields are good.
    Works on streams as well.
    """
    parsed = with_parsed_payload(records)
    tagged = computed_once(parsed, records.columns, {"_problem": payload_problem(F.col("value"), F.col(PARSED), id_field)})
    bad = tagged.where(F.col("_problem").isNotNull()).select(
        "topic", "partition", "offset", F.col("_problem").alias("reason"), F.col("value").cast("string").alias("raw"), *also
    )
    good = tagged.where(F.col("_problem").isNull()).drop("_problem")
    return good, bad


def split_bad_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType,
    header: bool,
    delimiter: str,
    path_of: Callable[[Column], Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read delimited files with ``schema`` and split them into (good typed
    rows, quarantine of ``path, record``).

    A record is bad when its field count differs from the schema or a
    non-empty field does not parse to its declared type; ``record`` is its raw
    text without the line terminator (a multi-line quoted record whole).
    ``path_of`` maps a file location to the path reported (default: as read).
    """
    read_schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    df = (
        csv_reader(spark, header, delimiter)
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(read_schema)
        .csv(list(paths))
        .select("*", file_path().alias("_file"))
    )
    # The parser type-checks only the columns a query needs, so the quarantine
    # references every declared column; for a bad record the raw text is
    # always present and the fallback never applies.
    fields = [F.col(f"`{f.name}`") for f in schema.fields]
    record = F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*fields)))
    bad = df.where(F.col(CORRUPT).isNotNull()).select(
        (path_of(F.col("_file")) if path_of else F.col("_file")).alias("path"), record.alias("record")
    )
    good = df.where(F.col(CORRUPT).isNull()).select(*fields)
    return good, bad
