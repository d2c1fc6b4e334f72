"""Near-duplicates by SimHash, found with a generalised pigeonhole over groups of bits.

Two fingerprints that differ in few bits differ in very few bits of some group.
Correlated bits form groups, each group gets a threshold of its own, and pairs
that meet a group's threshold are verified over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.components import components
from inflow.llm.storage import stored
from inflow.sources.catalog import read_table

BITS = 64
#: A row that is shuffled to be probed costs about as much as verifying so many pairs.
PAIRS_PER_PROBE = 20


def fingerprint(text: str, words: int = 3) -> int:
    """A bit is 1 if it is set in over half of the XXH64 hashes (seed 42) of the
    text's shingles of ``words`` words, repeats included; a text without words has 0."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype=np.uint64)
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[start : start + 65_536].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(text: str | Column, words: int = 3) -> Column:
    """The fingerprint of each text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), words) for t in texts), pa.int64())

    return of_texts(F.coalesce(text, F.lit("")))


def bit_counts(values: DataFrame, column: str) -> tuple[np.ndarray, int]:
    """How many values have both bits i and j set, for all i and j, and how many values there are."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, rows = np.zeros((BITS, BITS)), 0
        for frame in frames:
            bits = (frame[column].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(np.float32)
            both, rows = both + bits.T @ bits, rows + len(bits)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), rows).astype(np.int64)})

    cells = values.select(column).mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    n = np.zeros(BITS * BITS + 1)
    for row in cells.collect():
        n[row.cell] = row.n
    return n[:-1].reshape(BITS, BITS), int(n[-1])


def bit_groups(both: np.ndarray, rows: int, groups: int) -> list[list[int]]:
    """Divide the bits into groups of about equal width, each growing by the bit that correlates most with it."""
    share = both / max(rows, 1)
    p = np.diag(share)
    spread = np.sqrt(np.clip(p * (1 - p), 1e-9, None))
    related = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    free, found = set(range(BITS)), []
    for width in (BITS // groups + (i < BITS % groups) for i in range(groups)):
        group: list[int] = []
        while len(group) < width:
            score = related[:, group].sum(1) if group else related[:, sorted(free)].sum(1)
            group.append(max(sorted(free), key=lambda bit: score[bit]))
            free.remove(group[-1])
        found.append(group)
    return found


def candidate_pairs(both: np.ndarray, rows: int, group: list[int], most: int) -> list[float]:
    """Estimated pairs of values that differ in at most 0, 1, .. ``most`` bits of ``group``.

    The chance that a random pair agrees in the whole group follows the chain of its
    bits, each depending on the one before; odds of single bits give the pairs that
    differ in some of them.
    """
    share = both / max(rows, 1)

    def agree(i: int, j: int) -> float:
        x, y, xy = share[i, i], share[j, j], share[i, j]
        return xy**2 + (x - xy) ** 2 + (y - xy) ** 2 + (1 - x - y + xy) ** 2

    equal, ways = agree(group[0], group[0]), [1.0] + [0.0] * most
    for before, bit in zip(group, group[1:]):
        equal *= agree(before, bit) / agree(before, before)
    for bit in group:
        odds = 1 / max(agree(bit, bit), 1e-9) - 1
        ways = [w + odds * (ways[n - 1] if n else 0) for n, w in enumerate(ways)]
    return [rows**2 / 2 * equal * sum(ways[: n + 1]) for n in range(most + 1)]


def allocate(both: np.ndarray, rows: int, distance: int) -> list[tuple[int, list[int], int]]:
    """The cheapest search plan: for each group used, its number, bits and threshold.

    Two values within ``distance`` bits must meet the threshold of some group
    whenever the thresholds, each raised by one, add up to ``distance`` + 1. For
    every number of groups, dynamic programming spends that sum where probes and
    estimated candidates cost least; a group with nothing spent on it is not used.
    """
    best = (float("inf"), [])
    for n in range(1, distance + 2):
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for number, group in enumerate(bit_groups(both, rows, n)):
            pairs, after = candidate_pairs(both, rows, group, distance), {}
            for spent, (cost, chosen) in plans.items():
                for raised in range(distance + 2 - spent):
                    probes = sum(comb(len(group), k) for k in range(raised))
                    total = cost + (PAIRS_PER_PROBE * rows * probes + pairs[raised - 1] if raised else 0)
                    if total < after.get(spent + raised, best)[0]:
                        after[spent + raised] = total, chosen + [(number, group, raised - 1)] * bool(raised)
            plans = after
        best = min(best, plans.get(distance + 1, best), key=lambda plan: plan[0])
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    return int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))


def close_pairs(values: DataFrame, distance: int = 3, column: str = "fingerprint") -> DataFrame:
    """Every pair of ``values`` (distinct longs) that differs in 1 to ``distance`` bits, once: ``a`` < ``b``."""
    both, rows = bit_counts(values, column)
    plan = [(n, _signed(group), group, most) for n, group, most in allocate(both, rows, distance)]
    if not rows:
        return values.select(F.col(column).alias("a"), F.col(column).alias("b")).limit(0)

    def keys(name: str, flips: list[tuple[int, int, int]]) -> DataFrame:
        """One row for each value, group and flip: the value's bits in the group, with the flip's bits turned."""
        each = F.explode(F.array(*(F.struct(F.lit(n).alias("n"), F.lit(m).alias("m"), F.lit(f).alias("f")) for n, m, f in flips)))
        key = F.col(column).bitwiseAND(F.col("each.m")).bitwiseXOR(F.col("each.f"))
        return values.select(column, each.alias("each")).select(F.col(column).alias(name), F.col("each.n").alias("group"), key.alias("key"))

    index = keys("b", [(n, mask, 0) for n, mask, _, _ in plan])
    probes = keys("a", [
        (n, mask, _signed(flip)) for n, mask, group, most in plan for k in range(most + 1) for flip in combinations(group, k)
    ])
    differ = F.col("a").bitwiseXOR(F.col("b"))
    first = F.coalesce(*(F.when(F.bit_count(differ.bitwiseAND(F.lit(mask))) <= most, n) for n, mask, _, most in plan))
    return probes.join(
        index,
        (probes["group"] == index["group"]) & (probes["key"] == index["key"])
        & (F.col("a") < F.col("b")) & (F.bit_count(differ) <= distance) & (first == probes["group"]),
    ).select("a", "b")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3
) -> DataFrame:
    """Groups of near-duplicate documents: one row per row of ``docs``.

    Fingerprints that differ in at most ``distance`` bits are linked; a component
    holds every document reachable over links. Equal fingerprints are searched once,
    whatever number of documents share them. Texts without words have fingerprint
    zero, which is linked like any other. A null id gets a component but names none
    unless its component has no other id.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id`` (smallest id).
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = components(close_pairs(distinct, distance))
    rooted = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 3 differing bits; fingerprints in hexadecimal."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
