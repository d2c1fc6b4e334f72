"""How filters of a corpus overlap, from one relation of failing documents for each filter.

An audit tells what each filter removes after any set of others, what it only
removes again, what it alone removes, and which wanted documents are lost.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflow.llm.storage import saved
from inflow.sources.catalog import read_table


def earlier_copy(docs: DataFrame, id_col: str = "doc_id", hash_col: str = "digest") -> DataFrame:
    """Rows of ``docs`` whose ``hash_col`` stands under a smaller id as well.

    Only the first id of each hash is gathered, after partial aggregation, so any
    number of copies takes one row there. Null ids come last; rows that share the
    smallest id of a hash are not copies of each other.
    """
    firsts = docs.groupBy(F.col(hash_col).alias("of")).agg(F.min(F.struct(F.col(id_col).isNull(), F.col(id_col))).alias("first"))
    place = F.struct(F.col(id_col).isNull(), F.col(id_col))
    return docs.join(firsts, (F.col(hash_col) == F.col("of")) & place.eqNullSafe(F.col("first")), "left_anti")


def filter_interactions(
    rows: DataFrame, failing: dict[str, DataFrame], row: str = "row", part: str = "part", losses: tuple[str, ...] = ()
) -> DataFrame:
    """What every filter does after every set of other filters, in each part of the corpus.

    ``rows`` has one row per document: its unique, non-null key ``row``, its ``part``
    and a boolean column for each of ``losses``, where null counts as false.
    ``failing`` names the filters; each has a table of the keys that fail it.

    Documents that pass everything are left out first, so the work grows with what
    fails. Each filter is then joined once with all prefixes (sets of filters applied
    earlier) that lack it: survivors of a prefix that are not in the filter's table
    (left anti) survive the longer prefix, those that are in it (left semi) are what
    the filter removes. All joins are on the document's key, so no key is hot.

    Returns ``part``, ``before`` (sorted names of the filters applied earlier),
    ``filter``, ``rows`` (documents of the part), ``removed``, ``redundant`` (failing,
    but removed earlier), ``unique_fails`` (failing no other filter) and
    ``<loss>_lost``; one row for every combination, zeros included. Parts without
    documents have none.
    """
    names = sorted(failing)
    bit = {name: 1 << i for i, name in enumerate(names)}
    every = (1 << len(names)) - 1

    any_fail = reduce(DataFrame.union, (failing[name].select(row) for name in names))
    survivors = rows.join(any_fail, row, "left_semi").withColumn("prefix", F.lit(0))
    for name in names:
        longer = survivors.withColumn("more", F.explode(F.array(F.lit(0), F.lit(bit[name]))))
        gone = failing[name].select(F.col(row).alias("gone"))
        survivors = longer.join(gone, (F.col(row) == F.col("gone")) & (F.col("more") != 0), "left_anti")
        survivors = survivors.withColumn("prefix", F.col("prefix") + F.col("more")).drop("more")
    survivors = saved(survivors)

    lost = [F.count_if(loss).alias(f"{loss}_lost") for loss in losses]
    removals = reduce(DataFrame.union, (
        survivors.where(F.col("prefix").bitwiseAND(F.lit(bit[name])) == 0).join(failing[name], row, "left_semi")
        .groupBy(part, "prefix", F.lit(name).alias("filter")).agg(F.count(F.lit(1)).alias("removed"), *lost)
        for name in names
    ))
    combinations = json.dumps([
        {"prefix": mask, "filter": name, "before": [n for n in names if mask & bit[n]], "alone": mask == every - bit[name]}
        for mask in range(every + 1) for name in names if not mask & bit[name]
    ])
    each = F.explode(F.from_json(F.lit(combinations), "array<struct<prefix:int,filter:string,before:array<string>,alone:boolean>>"))
    grid = rows.groupBy(part).agg(F.count(F.lit(1)).alias("rows")).select(part, "rows", each.alias("each")).select(part, "rows", "each.*")
    found = removals.withColumnsRenamed({part: "in", "prefix": "after", "filter": "by"})
    found = grid.join(
        found, grid[part].eqNullSafe(found["in"]) & (grid["prefix"] == found["after"]) & (grid["filter"] == found["by"]), "left"
    ).fillna(0, ["removed", *(f"{loss}_lost" for loss in losses)])

    def removed_where(condition: Column) -> Column:
        """The filter's removals after one given prefix; a part has as many rows here as there are combinations."""
        return F.max(F.when(condition, F.col("removed"))).over(Window.partitionBy(part, "filter"))

    return found.select(
        part, "before", "filter", "rows", "removed",
        (removed_where(F.col("prefix") == 0) - F.col("removed")).alias("redundant"),
        removed_where(F.col("alone")).alias("unique_fails"),
        *(f"{loss}_lost" for loss in losses),
    )


def every_order(interactions: DataFrame, names: list[str], part: str = "part") -> DataFrame:
    """The steps of every order in which the filters may be applied.

    Adds to ``interactions`` the columns ``filter_order`` (the names joined), ``step``
    (from 1), ``kept`` (documents left after the step) and ``shapley``: the filter's
    removals summed over all orders, which shares overlaps fairly between filters.
    """
    steps = json.dumps([
        {"filter_order": "".join(order), "step": i + 1, "by": name, "after": sorted(order[:i])}
        for order in permutations(sorted(names)) for i, name in enumerate(order)
    ])
    orders = interactions.sparkSession.range(1).select(F.explode(F.from_json(
        F.lit(steps), "array<struct<filter_order:string,step:int,by:string,after:array<string>>>")).alias("s")).select("s.*")
    so_far = Window.partitionBy(part, "filter_order").orderBy("step")
    return (
        interactions.join(F.broadcast(orders), (F.col("before") == F.col("after")) & (F.col("filter") == F.col("by")))
        .withColumn("kept", F.col("rows") - F.sum("removed").over(so_far))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy(part, "filter")))
        .drop("after", "by")
    )


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five common filters over whole texts, per source and order of application.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 2% of
    the characters are capital A-Z. D: holds one of ``#$%&*|``. E: the same text
    stands under a smaller id. Words are separated by ASCII white space.

    A null text or source counts as empty. Rows that repeat an id are documents of
    their own, each with the labels of that id: good if any label row has quality 1,
    toxic if any has toxic 1. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    wanted = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words")).select(
        "doc_id", "part",
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 2 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
        F.sha2("text", 256).alias("digest"),
    )
    judged = saved(judged.join(wanted, "doc_id", "left").withColumn("row", F.monotonically_increasing_id()))
    failing = {name: saved(judged.where(name).select("row")) for name in "ABCD"}
    failing["E"] = saved(earlier_copy(judged).select("row"))
    found = filter_interactions(judged.select("row", "part", "good", "toxic"), failing, losses=("good", "toxic"))
    return every_order(saved(found), list(failing))


def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, one row per source, order and step."""
    found = audit_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
