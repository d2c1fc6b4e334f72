"""File-system helpers over Hadoop file systems (local, HDFS, object stores)."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def fs_path(spark: SparkSession, location: str):
    """The Hadoop ``FileSystem`` and ``Path`` of a location."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether anything exists at ``location``."""
    fs, path = fs_path(spark, location)
    return bool(fs.exists(path))


def _hidden(uri_path: str, root_path: str) -> bool:
    rel = uri_path[len(root_path) :] if uri_path.startswith(root_path) else uri_path
    return any(part.startswith((".", "_")) for part in rel.split("/") if part)


def _data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, path = fs_path(spark, folder)
    if not fs.exists(path):
        return
    root = fs.makeQualified(path).toUri().getPath()
    it = fs.listFiles(path, True)
    while it.hasNext():
        p = it.next().getPath()
        if not _hidden(p.toUri().getPath(), root):
            yield p.toString()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """All data files under ``folder`` (recursively), skipping hidden and
    underscore-prefixed names below it as Spark's readers do. Empty when absent."""
    return sorted(_data_files(spark, folder))


def holds_data(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` holds at least one data file (an absent or empty
    folder holds no table); looks no further than the first one."""
    fs, path = fs_path(spark, location)
    if not fs.exists(path):
        return False
    if fs.isFile(path):
        return True
    return next(_data_files(spark, location), None) is not None


def uri_path(location: str) -> str:
    """The path part of a location given as a URI (``file:/x``, ``hdfs://nn/x``) or a plain path."""
    parsed = urlparse(location)
    return parsed.path if parsed.scheme else location


def relative_to(root: str, path: str) -> str:
    """``path`` relative to the folder ``root``, ignoring URI schemes."""
    r = "/" + uri_path(root).strip("/")
    p = "/" + uri_path(path).lstrip("/")
    if not p.startswith(r + "/"):
        raise ValueError(f"{path} is not under {root}")
    return p[len(r) + 1 :]
