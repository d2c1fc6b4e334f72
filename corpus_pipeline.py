"""From raw documents to encoded training text, in stages that each read what the one before kept.

    run(spark, "<folder with documents.parquet and labels.parquet>")

A stage takes the session, the documents and the folder of tables, and returns the
documents it keeps with their columns; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.line_templates import drop_recurring_lines
from inflow.llm.near_copies import near_copies
from inflow.llm.piece_encoding import default_model, encode_documents
from inflow.llm.quality import quality_filter
from inflow.llm.source_mix import mix_sources
from inflow.llm.storage import lookup, saved
from inflow.sources.catalog import read_table


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across them."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, null ids last.

    Rows are told apart by id and text, so rows that share an id stand for themselves.
    """
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.sha2("text", 256).alias("digest"))
    keyed = docs.select(key.alias("row"), "text")
    found = near_copies(keyed, id_col="row", words=3, distance=3).groupBy("row", "component_id").agg(F.count(F.lit(1)).alias("rows"))
    settled = lookup(found.where("NOT row <=> component_id OR rows > 1").select(
        F.xxhash64("row.none", "row.doc_id", "row.digest").alias("hash"), "row", F.expr("row <=> component_id").alias("repeated")))
    same = (F.xxhash64(key["none"], "doc_id", key["digest"]) == settled["hash"]) & key.eqNullSafe(settled["row"])
    once = docs.join(settled.where("repeated"), same, "left_semi").withColumn("row", key).dropDuplicates(["row"])
    return docs.join(settled, same, "left_anti").union(once.select(*(once[c] for c in docs.columns)))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, which may be never."""
    taken = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("id")).agg(F.max(F.expr("taken div size")).alias("times"))
    taken = lookup(taken)
    repeated = docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"])).withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return repeated.select(*(docs[c] for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality classifier", quality_filter),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
