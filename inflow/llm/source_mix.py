"""Mixing sources to target weights by fitting whole documents to each source's word budget."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflow.llm.storage import stored
from inflow.sources.catalog import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Words of a source's budget that are fitted exactly; the rest is taken in proportion from every length.
FITTED_WORDS = 65_536
#: Documents of one source and length are ranked in so many parts, none of which meets another in a task.
PARTS = 256


def source_targets(
    sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2
) -> DataFrame:
    """Word target of each source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words by them. A target ends at ``most_repeats`` times its
    source's size; what exceeds that is divided again among the others.
    Works on one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    totals = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), 1 + (F.row_number().over(order) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * float(most_repeats))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    # Words per unit of weight if all sources that fill up earlier are full: a source is full when it fills up below that.
    earlier = Window.orderBy("full_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    levels = totals.withColumn("level", level).withColumn("full", F.col("full_at") <= F.col("level"))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everyone)
    return levels.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * final).alias("target"),
    )


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each size to take so that their words come nearest to ``budget``.

    Budget beyond ``FITTED_WORDS`` is taken from all sizes in proportion, larger
    sizes first, each passing on what it could not fill. The rest is a bounded
    knapsack: bit ``w`` of a set tells whether ``w`` words can be reached, and the
    sets after each item lead back to the documents.
    """
    taken = np.zeros(len(sizes), dtype=np.int64)
    total = int((sizes * counts).sum())
    if budget <= 0 or not total:
        return taken
    bulk = max(0, budget - FITTED_WORDS)
    carried = 0.0
    for i in np.argsort(-sizes) if bulk else []:
        if sizes[i]:
            wanted = bulk / total * counts[i] * sizes[i] + carried
            taken[i] = min(counts[i], int(wanted // sizes[i]))
            carried = wanted - taken[i] * sizes[i]

    rest = budget - int((taken * sizes).sum())
    width = (1 << (2 * rest + 1)) - 1
    reached, items = [1], []
    for i in np.random.default_rng(seed).permutation(len(sizes)):
        spare, n = int(counts[i] - taken[i]), 1
        while spare and 0 < sizes[i] * min(n, spare) <= 2 * rest and not reached[-1] >> rest & 1:
            n = min(n, spare)
            items.append((i, n))
            reached.append((reached[-1] | reached[-1] << int(sizes[i]) * n) & width)
            spare, n = spare - n, n * 2
    below = (reached[-1] & ((1 << (rest + 1)) - 1)).bit_length() - 1
    above = reached[-1] >> rest
    above = rest + (above & -above).bit_length() - 1 if above else 3 * rest
    at = below if rest - below <= above - rest else above
    for (i, n), before in zip(reversed(items), reversed(reached[:-1])):
        if not before >> at & 1:
            taken[i] += n
            at -= int(sizes[i]) * n
    return taken


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of every row of ``docs``, so that each source comes near its target.

    Each source is taken whole as often as its target allows. What is left is filled
    with whole documents: they are counted by exact length, ``fit_budget`` says how
    many of each length to take, and a seeded draw over the ids says which. A null
    text has no words and is taken zero times; null is a source of its own.

    Returns ``id_col``, ``size``, ``source_size``, ``target`` and ``taken`` (a
    multiple of ``size``, at most ``most_repeats`` times).
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"),
    ).withColumn("part", F.pmod("draw", F.lit(PARTS))))
    targets = source_targets(sized, weights, share, most_repeats)

    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    same_source = lengths["source"].eqNullSafe(targets["source"])

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        total, target = int(rows["source_size"][0]), float(rows["target"][0])
        repeats = min(most_repeats, int(target // total)) if total else 0
        budget = round(target - repeats * total) if repeats < most_repeats else 0
        return rows.assign(repeats=repeats, extra=fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), budget, seed))

    plans = (
        lengths.join(targets, same_source).drop(targets["source"])
        .groupBy("source")
        .applyInPandas(plan, "source string, size long, n long, source_size long, target double, repeats long, extra long")
        .drop("n")
    )
    parts = sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("in_part"))
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("in_part").over(before), F.lit(0)))
    ranked = sized.withColumn("rank", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "id")))

    def matched(left: DataFrame, right: DataFrame, *names: str) -> DataFrame:
        joined = left.join(right, [left[x].eqNullSafe(right[x]) for x in names])
        return joined.select(*(left[x] for x in left.columns), *(right[x] for x in right.columns if x not in names))

    result = matched(ranked, matched(parts, plans, "source", "size"), "source", "size", "part")
    times = F.col("repeats") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    return result.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
