"""Exact duplicates by 128-bit content hash, with the bytes compared inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.storage import stored
from inflow.sources.catalog import read_table

ASCII_SPACE = " \t\n\x0b\x0c\r"


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Texts are equal when they are identical without ASCII white space; a null text
    counts as empty. Of a group, the row with the longest original text stays, then
    the smallest id; a null id stays only where its group has no other. Ids name
    documents: rows that repeat an id with an equal text are kept or dropped alike.

    Only ids, lengths and hashes meet in a group, however large it is. Texts move
    once, after equal ones have been merged on the map side, to find hashes that
    stand for more than one text; their groups are told apart by SHA-256.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = docs.select(
        F.col(id_col).alias("id"),
        F.length(text).alias("length"),
        F.translate(text, ASCII_SPACE, "").alias("content"),
    ).withColumn("hash", content_hash(F.col("content")))
    rows = stored(hashed.select("id", "length", "hash", F.sha2("content", 256).alias("text_sha256")))

    shared = hashed.select("hash", "content").distinct().groupBy("hash").count().where("count > 1")
    grouped = rows.join(shared, "hash", "left").withColumn(
        "group", F.when(F.col("count").isNull(), F.col("hash")).otherwise(F.concat("hash", F.lit(" "), "text_sha256"))
    )
    stays = grouped.groupBy("group").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id")).alias("first"),
    )
    return grouped.join(stays, "group").select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(F.col("first.id")).alias("kept"),
        "text_sha256",
    )


#: Reference SQL of ``run_exact_copies``.
EXACT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS kept,
       text_sha256
FROM d
"""


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over all documents, and the document that stays of each."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
