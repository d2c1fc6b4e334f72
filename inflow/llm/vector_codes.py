"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so codebooks and errors are exact and every run gives
the same codes. Distances of distinct parts to the entries are summed along a trie:
parts with a common prefix share the distances of that prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.storage import lookup, saved
from inflow.sources.catalog import read_table

#: Components are kept as multiples of 1/4096, rounded down.
STEPS = 4096
#: Components from here on would overflow the exact squared distances.
LARGEST = 1 << 15
#: The traversal moves on by so many leaves of the trie at once.
LEAVES = 2048


@dataclass
class Codebooks:
    """``entries`` holds whole numbers by part, entry and position within the part."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Hash of all entries in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each of ``parts``, which are in lexicographic order, and its squared distance.

    The rows are leaves of a trie with a level for each component, in the order of a
    depth-first traversal. The distances of a prefix to all entries are those of its
    parent plus one more component, summed once for each distinct prefix. The
    traversal moves on by ``LEAVES`` leaves and keeps the path to the last one, so
    memory does not grow with the trie. Ties go to the lower entry.
    """
    codes, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    path, last = np.zeros((parts.shape[1] + 1, len(entries)), np.int64), None
    for start in range(0, len(parts), LEAVES):
        block = parts[start : start + LEAVES]
        # From the first component that differs from the leaf before, a leaf's nodes are new.
        new = np.ones(block.shape, bool)
        new[1:] = block[1:] != block[:-1]
        if last is not None:
            new[0] = block[0] != last
        new = np.logical_or.accumulate(new, axis=1)
        node, sums = np.zeros(len(block), np.int64), path[:1]
        for level in range(block.shape[1]):
            leaf = np.flatnonzero(new[:, level])
            grown = sums[node[leaf]] + (block[leaf, level, None] - entries[:, level]) ** 2
            # Node 0 lies on the path kept from the block before.
            sums, node = np.concatenate([path[level + 1 : level + 2], grown]), np.cumsum(new[:, level])
            path[level + 1] = sums[node[-1]]
        codes[start : start + LEAVES] = sums.argmin(axis=1)[node]
        errors[start : start + LEAVES] = sums.min(axis=1)[node]
        last = block[-1]
    return codes, errors


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column without nulls whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int) -> DataFrame:
    """``id``, ``label`` and ``whole`` (components times 4096, rounded down) of the usable rows.

    Left out are vectors that are null or empty, hold a null or non-finite component,
    or cannot be cut into ``parts`` equal parts. A component of 32768 or more, of
    either sign, is an error.
    """
    vector, infinity = F.col(vector_col), F.lit(float("inf"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinity))
    size = F.size(vector)
    too_large = F.exists(vector, lambda x: F.abs(x) >= LARGEST)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    return df.where(usable & (size > 0) & (size % parts == 0)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        F.when(too_large, F.raise_error(F.lit(f"a component is {LARGEST} or more"))).otherwise(whole).alias("whole"),
    )


def distinct_parts(vectors: DataFrame, parts: int) -> DataFrame:
    """Every distinct part at its ``position`` and how many vectors have it (``n``), in the order of a trie."""
    width = F.size("whole") / parts
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("whole", (i * width + 1).cast("int"), width.cast("int")))
    each = vectors.select(F.posexplode(cut).alias("position", "part"))
    return each.groupBy("position", "part").agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions("position", "part")


def improved(found: DataFrame, books: Codebooks) -> Codebooks:
    """One round: distinct parts go to their nearest entry, which moves to their mean, rounded down.

    Only sums for each entry leave the tasks; an entry without parts stays.
    """
    entries, width = books.entries, books.entries.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch["position"].to_numpy()
            for p in np.unique(position):
                mine = batch.filter(pa.array(position == p))
                parts, n = _matrix(mine["part"]), mine["n"].to_numpy()
                order = np.lexsort(parts.T[::-1])
                codes, _ = nearest_entries(parts[order], entries[p])
                total = np.zeros((len(entries[p]), width + 1), np.int64)
                np.add.at(total, codes, np.column_stack([parts, np.ones_like(n)])[order] * n[order, None])
                yield pa.RecordBatch.from_pydict({
                    "position": pa.array([p] * len(total), pa.int32()), "entry": pa.array(range(len(total)), pa.int32()),
                    "total": pa.array(total.tolist(), pa.list_(pa.int64()))})

    totals = found.mapInArrow(sums, "position int, entry int, total array<bigint>").groupBy("position", "entry").agg(
        *(F.sum(F.col("total")[i]) for i in range(width + 1)))
    after = entries.copy()
    for position, entry, *total, n in totals.collect():
        if n:
            after[position, entry] = np.array(total) // n
    return Codebooks(after)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks for ``whole_vectors``, fitted on all of them; None if there are none.

    They start as the parts of the vectors with the smallest ids, null ids last, and
    are improved ``rounds`` times. Fewer vectors than ``entries`` give smaller books.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "whole").select("whole").limit(entries).collect()
    if not first:
        return None
    if len({len(r.whole) for r in first}) > 1:
        raise ValueError("vectors differ in length")
    books = Codebooks(np.array([r.whole for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2))
    found = saved(distinct_parts(vectors, parts))
    for _ in range(rounds):
        books = improved(found, books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``id``, ``label``, ``code`` (entry numbers in order of the parts, two hexadecimal
    digits each) and ``error`` (squared distances to them, in whole numbers)."""
    entries = books.entries

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch["whole"]).reshape(batch.num_rows, len(entries), -1)
            codes, error = np.empty((batch.num_rows, len(entries)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for p, book in enumerate(entries):
                order = np.lexsort(whole[:, p].T[::-1])
                codes[order, p], errors = nearest_entries(whole[order, p], book)
                error[order] += errors
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array(row.tobytes().hex() for row in codes), pa.array(error)],
                ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error bigint")


def compress_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6,
) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all usable vectors of ``df`` and the codebooks that decode them.

    ``whole_vectors`` says which rows are usable; they must have one length. Rows that
    repeat an id are coded one by one. ``entries`` is at most 256. The frame has
    ``id_col``, ``code``, ``error`` and ``label_error``: the error summed over all
    vectors with the same label, nulls together.
    """
    vectors = saved(whole_vectors(df, id_col, vector_col, label_col, parts))
    books = fit_codebooks(vectors, parts, entries, rounds)
    if books is None:
        none = vectors.select(F.col("id").alias(id_col), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return none.withColumn("label_error", F.col("error")), None
    coded = saved(encode_vectors(vectors, books))
    totals = lookup(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    found = coded.join(totals, coded["label"].eqNullSafe(totals["of"]))
    return found.select(F.col("id").alias(id_col), "code", "error", "label_error"), books


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings: 8 parts, 16 entries each, fitted in 6 rounds."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(books.sha256() if books else ""))
