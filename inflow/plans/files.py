"""File feeds to tables: read a pinned list of landed files with the feed's
format, schema and mapping, standardize names, write the target, then archive
exactly the files that were loaded. Also the file-stream variant, where a
checkpoint replaces the archive as the record of what was read."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inflow.config import FeedSpec
from inflow.functions.names import map_columns, standardize_columns
from inflow.functions.payload import decode_json_payload
from inflow.sinks.archive import ArchivedLoad, load_and_archive
from inflow.sinks.tables import LoadSummary, write_table
from inflow.sources.files import csv_settings, json_lines_files, non_blank_lines, read_typed_csv, scan_csv, scan_files, scan_json, scan_text
from inflow.streaming.metrics import READ, counted
from inflow.streaming.sinks import stream_to_table


class RecordCount:
    """Counts the records of the frames it is called on, in the job that reads them."""

    def __init__(self):
        self.parts: list[Observation] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        self.parts.append(Observation())
        return df.observe(self.parts[-1], F.count(F.lit(1)).alias("rows"))

    def total(self) -> int:
        """All records, once the job has ended."""
        return sum(part.get["rows"] for part in self.parts)


def read_feed_files(
    spark: SparkSession,
    files: Sequence[str],
    spec: FeedSpec,
    multi_line: bool | None = None,
    options: Mapping[str, str] | None = None,
    observed: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """The feed's files as a frame: declared schema, flattening (JSON, only
    when a top-level column is a struct) and mapping, not yet standardized.

    ``multi_line`` tells whether a record may span lines. By default CSV records
    may, and a JSON file is read whole unless it holds JSON Lines
    (``json_lines_files``); one load may mix both. ``options`` go to Spark's reader
    of the format and tell what differs from the defaults, such as the encoding.
    ``observed`` gets the source's records, before any flattening."""
    fmt = (spec.src_format or "").lower()
    if fmt == "csv":
        return observed(scan_csv(spark, files, spec.schema, spec.header, spec.delimiter, spec.mapping, multi_line=multi_line is not False, options=options))
    if fmt == "json":
        lines = json_lines_files(spark, files, options) if multi_line is None else set()
        whole = {f: f not in lines if multi_line is None else multi_line for f in files}
        frames = [
            scan_json(spark, [f for f in files if whole[f] == layout], spec.schema, spec.mapping, multi_line=layout, options=options, observed=observed)
            for layout in sorted(set(whole.values()))
        ]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if fmt == "text":
        return observed(map_columns(scan_text(spark, files, options), spec.mapping))
    return observed(scan_files(spark, files, fmt, spec.schema, spec.header, spec.delimiter, spec.mapping, options))


def ingest_files(
    spark: SparkSession,
    files: Sequence[str],
    spec: FeedSpec,
    location: str,
    mode: str | None = None,
    name: str | None = None,
    fmt: str = "parquet",
    multi_line: bool | None = None,
    options: Mapping[str, str] | None = None,
) -> LoadSummary:
    """Load ``files`` into the table at ``location`` by the feed's load mode
    (``incremental`` appends) and, when ``name`` is given (usually the feed's
    target table), register it under that name. Records read (before flattening)
    and rows written are both counted in the writing job itself."""
    read = RecordCount()
    df = read_feed_files(spark, files, spec, multi_line, options, read)
    load_mode = mode or spec.load_mode
    if load_mode == "incremental":
        load_mode = "append"
    summary = write_table(standardize_columns(df), location, load_mode, name, fmt)
    if summary.rows_written is not None:
        summary.rows_read = read.total()
    return summary


def ingest_landing(
    spark: SparkSession,
    landing: str,
    archive: str | None,
    spec: FeedSpec,
    location: str,
    mode: str | None = None,
    name: str | None = None,
    fmt: str = "parquet",
    multi_line: bool | None = None,
    options: Mapping[str, str] | None = None,
) -> ArchivedLoad:
    """Load the files now in ``landing`` and archive exactly those. A run with
    no new files writes nothing, so a rerun after archiving changes nothing."""
    return load_and_archive(
        spark,
        landing,
        archive,
        lambda files: ingest_files(spark, files, spec, location, mode, name, fmt, multi_line, options),
    )


def stream_feed_files(
    spark: SparkSession, folder: str, spec: FeedSpec, archive: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Files arriving in ``folder`` as a stream with the feed's declared schema
    (JSON Lines decoded strictly like ``scan_json_lines``, CSV with the feed's
    header and delimiter); each path is read once. ``options`` go to Spark's reader of
    the format, before the feed's own settings, and may also tune the stream, such as
    ``maxFilesPerTrigger``.

    With ``archive``, Spark moves files it has committed into that folder
    (``cleanSource=archive``); it does so a batch behind, so the last files
    of a run stay in place until the next one."""
    fmt = (spec.src_format or "").lower()
    # Landing folders nest by date; take every file below the folder.
    base = spark.readStream.option("recursiveFileLookup", "true")
    if archive:
        base = base.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    options = dict(options or {})
    if fmt == "json" and spec.schema is not None:
        return decode_json_payload(non_blank_lines(base.options(**options).text(folder)), spec.schema)
    reader = base.option("timeZone", "UTC")
    if spec.schema is not None:
        reader = reader.schema(spec.schema)
    if fmt == "json":
        return reader.options(**options).json(folder)
    if fmt == "csv":
        settings = {**csv_settings(bool(spec.header), spec.delimiter or ",", True), **options}
        return reader.options(**settings).csv(folder) if spec.schema is None else read_typed_csv(base, folder, spec.schema, settings)
    if fmt == "text":
        return reader.option("lineSep", "\n").options(**options).text(folder)
    return reader.format(fmt).options(**options).load(folder)


def ingest_file_stream(
    spark: SparkSession,
    folder: str,
    spec: FeedSpec,
    location: str,
    trigger: str | None = None,
    fmt: str = "parquet",
    archive: str | None = None,
    name: str | None = None,
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Stream the feed's files into the table at ``location`` (append mode,
    checkpoint beside the table), register it as ``name`` if given, and return the
    running query. ``archive`` and ``options`` as for ``stream_feed_files``."""
    df = map_columns(counted(stream_feed_files(spark, folder, spec, archive, options), READ), spec.mapping)
    trigger = trigger or spec.trigger_type or "availableNow"
    return stream_to_table(standardize_columns(df), location, fmt=fmt, trigger=trigger, name=name)
