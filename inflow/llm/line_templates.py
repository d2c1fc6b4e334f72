"""Lines that recur across documents, found by templates that leave variable fields open.

A tree of fixed depth sorts lines by their number of tokens and their first tokens.
Among the lines of a leaf, the tokens that recur most at their places make up a
template and the others are variable fields. Everything here is a DataFrame operation.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.components import components
from inflow.llm.storage import lookup, stored
from inflow.sources.catalog import read_table

LEADING_TOKENS = 3
FIELD = "<*>"
#: Documents are copies of each other if they have this share of their leaves in common.
ALIKE = 0.7
#: Each mask orders the leaves in a way of its own; so many smallest leaves make a band.
MASKS = [int.from_bytes(sha256(bytes([i])).digest()[:8], signed=True) for i in range(24)]
BAND = 3


def _leaf(line: Column) -> Column:
    """Leaf of a line: its number of tokens and its first ones, in which tokens with digits are fields."""
    first = F.regexp_replace(F.substring_index(line, " ", LEADING_TOKENS), r"[^ ]*[0-9][^ ]*", FIELD)
    return F.xxhash64(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))), first)


def _leaves(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``lines``, their ``leaves``, and ``setting``: a hash of the set of leaves, which copies of a document share."""
    leaves = docs.select(F.col(id_col).alias("id"), F.split(text_col, "\n").alias("lines")).withColumn("leaves", F.transform("lines", _leaf))
    return leaves.withColumn("setting", F.xxhash64(F.sort_array(F.array_distinct("leaves"))))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line: ``id``, ``setting``, ``line`` and its ``leaf``."""
    return _leaves(docs, id_col, text_col).select("id", "setting", F.inline(F.arrays_zip("lines", "leaves"))).toDF(
        "id", "setting", "line", "leaf")


def _edited_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Settings that differ by a few edited lines: ``node``, and the ``component`` they belong to.

    Sets of leaves that share ``ALIKE`` of their leaves are linked. Each is compared
    with one set for every band of smallest leaves that it has in common with others.
    """
    sets = stored(
        _leaves(docs, id_col, text_col).where(F.col("lines").isNotNull())
        .groupBy("setting").agg(F.first(F.array_distinct("leaves")).alias("leaves"))
    )
    smallest = [F.array_min(F.transform("leaves", lambda leaf, m=mask: leaf.bitwiseXOR(F.lit(m)))) for mask in MASKS]
    bands = [F.xxhash64(F.lit(i), *smallest[i : i + BAND]) for i in range(0, len(MASKS), BAND)]
    keys = stored(sets.select("setting", F.explode(F.array(*bands)).alias("band")))
    first = keys.groupBy("band").agg(F.min("setting").alias("other"), F.max("setting").alias("last")).where("other < last")
    pairs = keys.join(lookup(first.select("band", "other")), "band").where("setting != other").select("setting", "other").distinct()
    others = lookup(pairs.select("other").distinct().join(sets.toDF("other", "theirs"), "other"))
    alike = F.size(F.array_intersect("leaves", "theirs")) >= ALIKE * F.size(F.array_union("leaves", "theirs"))
    return components(pairs.join(sets, "setting").join(others, "other").where(alike).select("setting", "other"))


def _templates(tokens: DataFrame, places: DataFrame, least_settings: int) -> DataFrame:
    """Templates that recur among the lines of ``tokens``: ``leaf``, ``line``, ``template``, ``first``.

    A template's fixed tokens stand in all of its lines and a field's values in some,
    so the ``needed`` most frequent tokens of a line are its template's, whatever the
    number of lines.
    """
    frequent = tokens.groupBy("leaf", "at", "token").agg(F.sum("settings").alias("n")).where(F.col("n") >= least_settings)
    templates = (
        tokens.join(frequent, ["leaf", "at", "token"])
        .groupBy("leaf", "hash", "needed").agg(F.sort_array(F.collect_list(F.struct(-F.col("n"), "at", "token"))).alias("ranked"))
        .where(F.size("ranked") >= F.col("needed"))
        .select("leaf", F.col("hash").alias("line"), F.xxhash64("leaf", F.slice("ranked", 1, F.col("needed"))).alias("template"))
    )
    recurring = (
        places.select("line", "setting", "first").join(templates, "line")
        .groupBy("template", "setting").agg(F.min("first").alias("first"))
        .groupBy("template").agg(F.count(F.lit(1)).alias("settings"), F.min("first").alias("first"))
        .where(F.col("settings") >= least_settings)
    )
    return templates.join(recurring, "template").select("leaf", "line", "template", "first")


def recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_settings: int = 3, least_fixed: float = 0.8
) -> DataFrame:
    """Lines whose template recurs across documents: their hash as ``line``, ``template``
    and ``first``, the smallest id of a document that holds the template.

    Recurrence counts settings, not documents: documents that are unlike each other
    are settings of their own, while a document and its copies, edited ones
    included, are one, however often it was copied. A template needs ``least_settings`` of them, and
    its lines must agree in ``least_fixed`` of their tokens, which leaves no field in
    lines of few tokens: they recur as they are. Blank lines stay. Lines of found templates
    are set aside and their leaves searched again, so that a frequent template does
    not hide a rare one beside it.
    """
    copies = lookup(_edited_copies(docs, id_col, text_col))
    seen = stored(
        _lines(docs, id_col, text_col).where(F.col("line").rlike(r"\S"))
        .select("id", "leaf", F.xxhash64("line").alias("line"), "setting")
        .join(copies, F.col("setting") == F.col("node"), "left")
        .groupBy("leaf", "line", F.coalesce("component", "setting").alias("setting")).agg(F.min("id").alias("first"))
    )
    shared = lookup(
        seen.select("leaf", "setting").distinct().groupBy("leaf").count().where(F.col("count") >= least_settings).select("leaf")
    )
    places = seen.join(shared, "leaf", "left_semi")
    texts = (
        _lines(docs, id_col, text_col).select("leaf", "line").join(shared, "leaf", "left_semi")
        .groupBy("leaf", F.xxhash64("line").alias("hash")).agg(F.first("line").alias("line"))
    )
    counted = places.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("settings")).withColumnsRenamed({"leaf": "in", "line": "of"})
    size = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    tokens = stored(
        texts.join(counted, (F.col("leaf") == F.col("in")) & (F.col("hash") == F.col("of")))
        .select("leaf", "hash", "settings", F.ceil(F.round(size * least_fixed, 6)).cast("int").alias("needed"),
                F.posexplode(F.split("line", " ")).alias("at", "token"))
        .withColumn("token", F.xxhash64("token"))
    )
    found = latest = stored(_templates(tokens, places, least_settings))
    while not latest.isEmpty():
        leaves, lines = lookup(latest.select("leaf").distinct()), lookup(latest.select(F.col("line").alias("hash")))
        tokens = stored(tokens.join(leaves, "leaf", "left_semi").join(lines, "hash", "left_anti"))
        latest = stored(_templates(tokens, places, least_settings))
        found = found.union(latest)
    return found.select("line", "template", "first")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: float) -> DataFrame:
    """The rows of ``docs`` without lines whose template recurs across documents.

    The document with the smallest id keeps a template's lines, so that no passage is
    lost. A document may end up with an empty text; null texts stay null, and other
    columns as they are. Rows that share an id lose the same lines; where all
    documents with a template have a null id, every one of them loses it.
    """
    found = lookup(recurring_lines(docs, id_col, text_col, **limits).select(F.col("line").alias("hash"), "first"))
    lost = (
        _lines(docs, id_col, text_col).select("id", F.xxhash64("line").alias("hash"))
        .join(found, "hash").where(~F.col("id").eqNullSafe(F.col("first")) | F.col("first").isNull())
        .groupBy("id").agg(F.collect_set("hash").alias("lost_lines"))
        .withColumnRenamed("id", "lost_id")
    )
    kept = F.filter(F.split(docs[text_col], "\n"), lambda line: ~F.array_contains(lost["lost_lines"], F.xxhash64(line)))
    text = F.when(lost["lost_lines"].isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(lost, docs[id_col].eqNullSafe(lost["lost_id"]), "left")
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))


def run_line_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
