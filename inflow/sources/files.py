"""File sources: JSON, JSON Lines, CSV, Parquet, Avro and text.

Every reader takes a folder or an explicit list of files (a pinned list for
consume-once loads), an optional declared schema, and returns a DataFrame.
Bad records follow Spark's PERMISSIVE mode: the row is kept and fields that do
not parse become null. Times without a zone are read as UTC whatever the
session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.functions.names import map_columns
from inflow.functions.payload import computed_once, decode_json_payload, json_kind, parse_instant, parse_payload, typed_value
from inflow.operators.flatten import col, flatten_if_nested
from inflow.sinks.paths import uri_path

Paths = str | Sequence[str]

# Avro ships as an external module: the class name works whenever the module's
# classes are present; the short name needs the package registered.
AVRO_FORMATS = ("org.apache.spark.sql.avro.AvroFileFormat", "avro")


def _paths(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _read(spark: SparkSession, options: Mapping[str, str] | None = None):
    """A reader that takes every file below a folder (landing folders nest by
    date), without partition inference. The caller's ``options`` go before others."""
    return spark.read.option("recursiveFileLookup", "true").options(**(options or {}))


def file_path() -> Column:
    """Where a row's file lies, as the file system names it and not as a URL does."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _apply_schema(reader, schema):
    return reader.schema(schema) if schema is not None else reader


def scan_json(
    spark: SparkSession,
    paths: Paths,
    schema: T.StructType | None = None,
    mapping: Mapping[str, str] | None = None,
    multi_line: bool = True,
    flatten: str = "auto",
    options: Mapping[str, str] | None = None,
    observed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read JSON documents.

    ``multi_line=True`` reads whole files: one object, or a top-level array of
    them, each file parsed by one task. ``multi_line=False`` reads JSON Lines,
    splittable, one record per non-blank line; a line that is not valid JSON
    gives a row of nulls. Undeclared fields are dropped and missing ones null.
    Then the frame is flattened by ``flatten`` (``auto``: only when a
    top-level column is a struct) and renamed by ``mapping``. ``observed`` gets
    the records before that, for example to count them.

    With a declared schema, whole files are split into records by Spark's
    streaming JSON parser with every top-level field read as a VARIANT, then
    typed by JSON kind like message payloads (a field of the wrong kind is
    null); one field value of a record may hold up to 16 MiB.
    """
    if not multi_line:
        df = scan_json_lines(spark, paths, schema, options)
    elif schema is None:
        df = _read(spark, {"multiLine": "true", "timeZone": "UTC", **(options or {})}).json(_paths(paths))
    else:
        as_variants = T.StructType([T.StructField(f.name, T.VariantType()) for f in schema.fields])
        raw = _read(spark, {"multiLine": "true", **(options or {})}).schema(as_variants).json(_paths(paths))
        df = computed_once(raw, [], {f.name: typed_value(col(f.name), f.dataType) for f in schema.fields})
    df = flatten_if_nested(observed(df) if observed else df, flatten)
    return map_columns(df, mapping)


#: Names of files that hold one JSON document per line, compressed or not.
LINE_FILES = re.compile(r"\.(jsonl|ndjson)(\.[a-z0-9]+)?$", re.I)
#: Where a first line is longer than this, the file is taken as one document.
LONGEST_FIRST_LINE = 16 << 20


def json_lines_files(spark: SparkSession, files: Sequence[str], options: Mapping[str, str] | None = None) -> set[str]:
    """Those of ``files`` that hold one JSON document per line, whatever their names.

    A name in ``LINE_FILES`` says so. Other files are looked into in Spark tasks: they
    hold JSON Lines if the first line that is not blank is a whole JSON object and
    other lines follow it."""
    named = {f for f in files if LINE_FILES.search(f)}
    others = {unquote(uri_path(f)): f for f in files if f not in named}
    if not others:
        return named
    bounded = {"mapreduce.input.linerecordreader.line.maxlength": str(LONGEST_FIRST_LINE), **(options or {})}
    lines = non_blank_lines(_read(spark, bounded).text(list(others.values()))).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), "value")
    place = F.struct("start", "at")
    first = lines.groupBy("file").agg(F.min_by("value", place).alias("line"), F.count(F.lit(1)).alias("lines"))
    found = first.where((F.col("lines") > 1) & (json_kind(parse_payload(F.col("line"))) == F.lit("OBJECT"))).select("file")
    return named | {others[unquote(uri_path(r.file))] for r in found.collect()}


def non_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("value").rlike(r"^\s*$"))


def scan_json_lines(
    spark: SparkSession, paths: Paths, schema: T.StructType | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """JSON Lines into nested rows, one per non-blank line, without flattening.

    With a declared schema, each line is decoded like a message payload: a
    field of the wrong JSON kind is null (a number in a text field too), and a
    line that is not a JSON object gives a row of nulls. Without a schema,
    Spark's JSON reader infers one."""
    if schema is None:
        return _read(spark, {"timeZone": "UTC", **(options or {})}).json(_paths(paths))
    lines = non_blank_lines(_read(spark, options).text(_paths(paths)))
    return decode_json_payload(lines, schema)


def csv_settings(header: bool, delimiter: str, multi_line: bool = True) -> dict[str, str]:
    """The CSV reader settings shared by typed reads, streams, inference and quarantine:
    records may span lines inside quotes, doubled quotes escape a quote, text
    is kept exactly (no trimming), CRLF and a leading byte-order mark are
    tolerated, and empty fields are null.

    ``multi_line`` parses each file as a whole, which quoted line breaks need
    but which keeps a file in one task; feeds known to have no quoted line
    breaks can turn it off so large files split across tasks."""
    return {
        "header": str(header), "sep": delimiter, "multiLine": str(multi_line),
        "quote": '"', "escape": '"', "mode": "PERMISSIVE", "timeZone": "UTC",
    }


def csv_reader(spark: SparkSession, header: bool, delimiter: str, multi_line: bool = True):
    return _read(spark, csv_settings(header, delimiter, multi_line))


def read_typed_csv(reader, paths: str | list[str], schema: T.StructType, settings: Mapping[str, str]) -> DataFrame:
    """Delimited text with line breaks inside quotes exactly as they are, by a batch or stream ``reader``.

    Spark guesses a file's line separator and writes it as a line feed inside quotes too; a
    wrong guess joins records. So lines end at line feeds here, and a carriage return
    before one is taken off the record's last field. Fields are read as text for that, and
    those of other types then parsed by the same ``settings``. A ``lineSep`` among these
    says how lines end, and nothing is taken off.
    """
    given = {k.lower(): v for k, v in settings.items()}
    reader = reader.options(**settings)
    if "linesep" in given:
        return reader.schema(schema).csv(paths)
    names = [f.name for f in schema.fields]
    raw = reader.option("lineSep", "\n").schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(paths)
    texts, last = {}, F.lit(True)
    for name in reversed(names):
        text = col(name)
        ends_line = last & text.endswith("\r")
        texts[name] = F.when(ends_line, F.nullif(F.regexp_replace(text, r"\r\z", ""), F.lit(given.get("nullvalue", "")))).otherwise(text)
        blank_line = last & (text == "\r")
        last = last & text.isNull()
    lines = raw.where(~F.coalesce(blank_line, F.lit(False))).select(*(texts[n].alias(n) for n in names))
    others = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    if not others:
        return lines
    plain = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **settings, "header": "false"}
    values = F.from_csv(F.to_csv(F.struct(*(col(f.name) for f in others)), plain), T.StructType(others).toDDL(), plain)
    parsed = lines.withColumn("__inflow_values", values)
    return parsed.select(*(
        col(f.name) if isinstance(f.dataType, T.StringType) else F.col("__inflow_values").getField(f.name).alias(f.name) for f in schema.fields))


def scan_csv(
    spark: SparkSession,
    paths: Paths,
    schema: T.StructType | None = None,
    header: bool = False,
    delimiter: str = ",",
    mapping: Mapping[str, str] | None = None,
    corrupt_column: str | None = None,
    multi_line: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delimited text.

    With a declared schema, a value that does not parse, a missing field and
    an empty field are null and extra fields are dropped; ``corrupt_column``
    adds a column holding the raw text of records that did not fit. Without a
    schema, column types are inferred from the data (``infer_csv_types``).
    """
    files = _paths(paths)
    if schema is None:
        raw = csv_reader(spark, header, delimiter, multi_line).options(**(options or {})).csv(files)
        types = infer_csv_types(raw)
        df = raw.select(*[(instant(col(c)) if t == "timestamp" else col(c).cast(t)).alias(c) for c, t in types])
    elif corrupt_column:
        read_schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        df = csv_reader(spark, header, delimiter, multi_line).option(
            "columnNameOfCorruptRecord", corrupt_column
        ).options(**(options or {})).schema(read_schema).csv(files)
    else:
        df = read_typed_csv(_read(spark), files, schema, {**csv_settings(header, delimiter, multi_line), **(options or {})})
    return map_columns(df, mapping)


_INT_TEXT = r"^\s*[+-]?\d+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_DATE_TEXT = r"^\s*\d{4}-\d{1,2}-\d{1,2}"


def instant(text):
    """A date, or a date and time, as a timestamp; without a zone it is in UTC."""
    return F.coalesce(parse_instant(text), parse_instant(F.concat(F.trim(text), F.lit(" 00:00:00"))))


def csv_type_flags(raw: DataFrame) -> DataFrame:
    """One row of flags per column: whether every non-empty value fits int,
    bigint, double and timestamp, and whether any value is non-empty. A single
    distributed aggregation, partial per task."""
    aggs = []
    for i, c in enumerate(raw.columns):
        v = col(c)
        present = v.isNotNull() & (v != F.lit(""))
        is_int = v.rlike(_INT_TEXT)
        fits = {
            "int": is_int & v.try_cast("int").isNotNull(),
            "bigint": is_int & v.try_cast("bigint").isNotNull(),
            "double": v.rlike(_NUMBER_TEXT) & v.try_cast("double").isNotNull(),
            "timestamp": v.rlike(_DATE_TEXT) & instant(v).isNotNull(),
        }
        for t, ok in fits.items():
            aggs.append(F.bool_and(~present | ok).alias(f"{i}_{t}"))
        aggs.append(F.bool_or(present).alias(f"{i}_any"))
    return raw.agg(*aggs)


def infer_csv_types(raw: DataFrame) -> list[tuple[str, str]]:
    """Narrowest of int, bigint, double, timestamp, string holding every
    non-empty value of each column of an all-text frame; a column with no
    non-empty value is string. Returns ``[(column, type)]`` in column order."""
    flags = csv_type_flags(raw).first().asDict()
    out = []
    for i, c in enumerate(raw.columns):
        chosen = "string"
        if flags[f"{i}_any"]:
            for t in ("int", "bigint", "double", "timestamp"):
                if flags[f"{i}_{t}"]:
                    chosen = t
                    break
        out.append((c, chosen))
    return out


def inferred_csv_schema(spark: SparkSession, paths: Paths, header: bool = True, delimiter: str = ",") -> DataFrame:
    """The inferred types as a frame: ``column_name, inferred_type``."""
    raw = csv_reader(spark, header, delimiter).csv(_paths(paths))
    pairs = infer_csv_types(raw)
    return spark.createDataFrame(pairs, "column_name string, inferred_type string")


def scan_parquet(
    spark: SparkSession, paths: Paths, schema: T.StructType | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read Parquet; a declared schema selects (and prunes to) its columns."""
    return _apply_schema(_read(spark, options), schema).parquet(*_paths(paths))


def scan_avro(
    spark: SparkSession, paths: Paths, schema: T.StructType | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read Avro container files, trying the class name, then the short format
    name. A missing Avro reader raises an error naming the format."""
    errors = []
    for fmt in AVRO_FORMATS:
        try:
            return _apply_schema(_read(spark, options).format(fmt), schema).load(_paths(paths))
        except Exception as e:
            if "DATA_SOURCE_NOT_FOUND" not in str(e) and "Failed to find data source" not in str(e):
                raise
            errors.append(fmt)
    raise RuntimeError(f"no Avro reader available (tried formats {errors}); add the spark-avro module")


def scan_text(spark: SparkSession, paths: Paths, options: Mapping[str, str] | None = None) -> DataFrame:
    """One row per line in column ``value``; lines split at line feeds only,
    the terminator excluded, a last line without terminator kept, an empty
    file giving no row."""
    return _read(spark, {"lineSep": "\n", **(options or {})}).text(_paths(paths))


def scan_files(
    spark: SparkSession,
    paths: Paths,
    file_format: str,
    schema: T.StructType | None = None,
    header: bool = False,
    delimiter: str = ",",
    mapping: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files in a format chosen at run time. The known formats get
    their own reader, and any other format name goes straight to Spark; the
    caller's ``options`` reach the reader in either case, so an installed
    connector (such as Delta) works and a missing one fails with Spark's error
    naming it."""
    fmt = (file_format or "").lower()
    if fmt == "json":
        return scan_json(spark, paths, schema, mapping, options=options)
    if fmt == "jsonl":
        return map_columns(scan_json_lines(spark, paths, schema, options), mapping)
    if fmt == "csv":
        return scan_csv(spark, paths, schema, header, delimiter, mapping, options=options)
    if fmt == "parquet":
        return map_columns(scan_parquet(spark, paths, schema, options), mapping)
    if fmt == "avro":
        return map_columns(scan_avro(spark, paths, schema, options), mapping)
    if fmt == "text":
        return scan_text(spark, paths, options)
    reader = _apply_schema(_read(spark).format(file_format).options(**(options or {})), schema)
    return map_columns(reader.load(_paths(paths)), mapping)
