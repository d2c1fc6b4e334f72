"""Target tables: create, append, overwrite, read back, and CSV export.

A table is data at a location, optionally registered under a catalog name.
The format is a parameter (Parquet by default; Delta or another table format
is passed straight to Spark when its connector is installed). Parquet tables
are not transactional: an overwrite is not atomic and there is no MERGE, so
one writer per table is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from inflow.sinks.paths import holds_data, uri_path

WRITE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")

# CSV settings that make an export read back to the same rows: RFC 4180 quoting
# of delimiters, quotes and line breaks, white space kept, and times with
# microseconds. A null is written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# On reading, a quoted empty field first becomes this marker, then "", so that
# empty strings stay distinct from nulls.
_EMPTY_MARK = "\u0000"


@dataclass
class LoadSummary:
    table: str | None
    location: str
    mode: str
    created: bool
    rows_written: int | None
    rows_read: int | None = None


def _ensure_database(spark: SparkSession, name: str) -> None:
    parts = name.split(".")
    if len(parts) >= 2:
        db = ".".join(parts[:-1])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet", schema=None) -> None:
    """Register the data at ``location`` under ``name`` (two- or three-part)
    unless the name exists; no data is rewritten. ``schema`` is needed only
    when the location holds no data file yet."""
    if spark.catalog.tableExists(name):
        current = table_location(spark, name)
        if current is not None and uri_path(current).rstrip("/") != uri_path(location).rstrip("/"):
            raise ValueError(f"table {name!r} is registered at {current}, not at {location}")
        return
    _ensure_database(spark, name)
    if schema is None:
        spark.catalog.createTable(name, path=location, source=fmt)
    else:
        spark.catalog.createTable(name, path=location, source=fmt, schema=schema)
    find_partitions(spark, name)


def find_partitions(spark: SparkSession, name: str) -> None:
    """Tell the catalog of partition folders written since it last looked."""
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Where a catalog table keeps its data (one metadata row)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == F.lit("Location")).collect()
    return rows[0]["data_type"] if rows else None


def move_table(spark: SparkSession, name: str, location: str) -> None:
    """Let the catalog table ``name`` read the data at ``location`` from now on; no data is moved."""
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped}'")
    spark.catalog.refreshTable(name)


def _same_schema(a, b) -> bool:
    """Whether both have the same columns, whatever their order and whether they may hold nulls."""
    fa, fb = ({f.name.lower(): f.dataType.simpleString() for f in s.fields} for s in (a, b))
    return fa == fb and len(a.fields) == len(b.fields)


def _reads_from(df: DataFrame, location: str) -> bool:
    folder = unquote(uri_path(location)).rstrip("/") + "/"
    return any((unquote(uri_path(f)) + "/").startswith(folder) for f in df.inputFiles())


def write_table(
    df: DataFrame,
    location: str,
    mode: str = "append",
    name: str | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> LoadSummary:
    """Write ``df`` to the table at ``location`` and register ``name``.

    * An absent location is created with the rows and registered.
    * Only a missing table counts as absent: a location that exists but cannot
      be read raises and nothing is replaced.
    * ``append`` refuses a frame whose column names or types differ.
    * ``overwrite`` replaces every row; a frame that reads from the target is
      checkpointed first so the old files are not deleted under it.
    * ``ignore`` leaves an existing table unchanged and ``error`` raises.
    Rows written are counted with an observation, without a second pass.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    spark = df.sparkSession
    exists = holds_data(spark, location)
    if exists:
        try:
            current = spark.read.format(fmt).load(location)
            current_schema = current.schema
        except AnalysisException as e:
            raise RuntimeError(f"target at {location} exists but cannot be read as {fmt}: {e}") from e
        if mode == "append" and not _same_schema(current_schema, df.schema):
            raise ValueError(
                f"refusing to append: frame schema {df.schema.simpleString()} differs from "
                f"table schema {current_schema.simpleString()} at {location}"
            )
        if mode == "overwrite" and _reads_from(df, location):
            df = df.checkpoint(eager=True)
        if mode == "ignore":
            if name:
                register_table(spark, name, location, fmt)
            return LoadSummary(name, location, mode, False, 0)
    elif mode != "overwrite":
        # No data file yet (absent or empty folder): writing is creating.
        mode = "append"
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    rows = obs.get.get("rows")
    if name:
        register_table(spark, name, location, fmt)
        find_partitions(spark, name)
        spark.catalog.refreshTable(name)
    return LoadSummary(name, location, mode, not exists, rows)


def table_create(df: DataFrame, location: str, name: str, fmt: str = "parquet") -> LoadSummary:
    """Create the table when absent; when the location exists but the name does
    not, only register the name again."""
    spark = df.sparkSession
    if holds_data(spark, location):
        try:
            spark.read.format(fmt).load(location).schema
        except AnalysisException as e:
            raise RuntimeError(f"target at {location} exists but cannot be read as {fmt}: {e}") from e
        register_table(spark, name, location, fmt)
        return LoadSummary(name, location, "create", False, 0)
    return write_table(df, location, mode="error", name=name, fmt=fmt)


def table_append(df: DataFrame, location: str, name: str | None = None, fmt: str = "parquet") -> LoadSummary:
    """Append rows without de-duplication; an absent table is created."""
    return write_table(df, location, mode="append", name=name, fmt=fmt)


def table_overwrite(df: DataFrame, location: str, name: str | None = None, fmt: str = "parquet", mode: str = "overwrite") -> LoadSummary:
    """Replace the whole content; ``ignore`` and ``error`` pass through."""
    return write_table(df, location, mode=mode, name=name, fmt=fmt)


def scan_table(spark: SparkSession, location: str | None = None, name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table by location or by catalog name; a missing one raises an
    error naming it."""
    if name is not None:
        if not spark.catalog.tableExists(name):
            raise LookupError(f"table {name!r} does not exist")
        return spark.table(name)
    if location is None:
        raise ValueError("give a location or a table name")
    if not holds_data(spark, location):
        raise LookupError(f"no table at {location!r}")
    return spark.read.format(fmt).load(location)


def export_csv(df: DataFrame, path: str, mode: str = "overwrite", delimiter: str = ",") -> None:
    """Write ``df`` as CSV files with one header line and no index column,
    quoting fields that hold the delimiter, quotes or line breaks. A
    distributed write: each task writes its own part file."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("sep", delimiter).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema, delimiter: str = ",") -> DataFrame:
    """Read an export written by ``export_csv`` back with its schema; empty
    strings and nulls come back as they were written."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("sep", delimiter).option("emptyValue", _EMPTY_MARK).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
