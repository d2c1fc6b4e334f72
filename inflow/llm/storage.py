"""Reliable checkpoints in the folder that the session names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables of up to so many bytes, as JSON, are sent to every executor.
LOOKUP_BYTES = 32 << 20
#: Spark removes the shuffle files of a finished query at once if this is set, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Groups of rows are sent to every executor if they are among the so many that can hold such a share of all rows.
GROUPS_SENT = 10_000


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results, which all executors can reach.

    It is ``spark.checkpoint.dir``. A session on one machine that names none gets a
    fresh temporary folder; on a cluster a missing setting raises, because
    executors could not see each other's files.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder:
            if not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files, so the steps of a job do not add up on disk."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps
    neither recompute it nor depend on one executor's disk."""
    shared_folder(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new place in the shared folder and read back."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4()}"
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def lookup(df: DataFrame, hashed: bool = False) -> DataFrame:
    """``df`` stored, and marked for broadcast if its measured size is at most
    ``LOOKUP_BYTES``; a larger one is joined by shuffling both sides.

    If ``hashed``, that join keeps its part of ``df`` in memory and does not sort the
    other side. No key may have very many rows in ``df`` then.
    """
    df = stored(df)
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    if (size or 0) <= LOOKUP_BYTES:
        return F.broadcast(df)
    return df.hint("shuffle_hash") if hashed else df


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group, whose column ``size`` counts its rows.

    Groups that hold over one in ``GROUPS_SENT`` of all rows, so at most that many,
    are sent to the rows; only rows of smaller groups are shuffled by ``keys``. Both
    frames are read more than once and should be stored. ``keys`` are never null.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * GROUPS_SENT > total))
    small = groups.where(F.col(size) * GROUPS_SENT <= total)
    others = rows.join(large.select(*keys), keys, "left_anti")
    return rows.join(large, keys).unionByName(others.join(small, keys))
