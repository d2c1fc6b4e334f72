"""Token counts that follow edits without encoding a text again.

The counts of a text are kept in a segment tree over stretches of it, which begin
where a token always begins. An edit encodes only the stretches it touches, with
the characters next to it, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.sources.catalog import read_table

#: How the vocabulary's texts are split before they are encoded.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 1024
#: A space after another kind of character always begins a token.
CUT = re.compile(r"(?<=\S) ")
#: White space as the pattern has it. Such a run is one part of the split but for its last
#: character, which goes with the text that follows; the pattern itself fails on very long runs.
LONG_SPACE = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{STRETCH},}}")

TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, end: int, text: string>>"
Edit = tuple[int, int, str]


def stretches(text: str) -> list[str]:
    """``text`` in pieces of at least ``STRETCH`` characters, but for those before a long
    run of white space, which is a piece of its own, and at the end."""
    found, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [*_between_runs(text, start, run.start()), text[run.start() : end]]
        start = end
    return [*found, *_between_runs(text, start, len(text))] or [""]


def _between_runs(text: str, start: int, end: int) -> Iterator[str]:
    while cut := CUT.search(text, start + STRETCH, end):
        yield text[start : cut.start()]
        start = cut.start()
    if start < end:
        yield text[start:end]


class CountTree:
    """Characters and tokens of a text's stretches, with their sums: node 1 is the
    root, and node n has the children 2n and 2n + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray, encoding: tiktoken.Encoding):
        self.chars, self.tokens, self.encoding = chars, tokens, encoding
        self.leaves = len(chars) // 2
        self.encoded = 0

    @classmethod
    def of(cls, text: str, encoding: tiktoken.Encoding) -> CountTree:
        parts = stretches(text)
        leaves = 1 << (len(parts) - 1).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int32), encoding)
        for leaf, part in enumerate(parts):
            tree._fill(leaf, [part])
        for node in range(leaves - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _fill(self, leaf: int, parts: list[str]) -> None:
        chars = sum(map(len, parts))
        self.chars[self.leaves + leaf] = chars
        self.tokens[self.leaves + leaf] = sum(map(self._count, parts))
        self.encoded += chars

    def _count(self, part: str) -> int:
        if LONG_SPACE.fullmatch(part):
            return len(self.encoding._encode_single_piece(part))
        return len(self.encoding.encode_ordinary(part))

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """Number and start of the stretch that holds character ``place``."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, edits: list[Edit]) -> None:
        """Follow ``edits`` of ``text``, which replace characters start to end; they do not overlap."""
        regions: list[list] = []
        last = max(len(text) - 1, 0)
        for start, end, new in sorted(edits):
            before = start
            while before and text[before - 1].isspace():
                before -= 1
            first, begin = self.leaf_at(min(max(before - 1, 0), last))
            final, at = self.leaf_at(min(end, last))
            stop = at + int(self.chars[self.leaves + final])
            if regions and first <= regions[-1][1]:
                regions[-1][1], regions[-1][3] = max(final, regions[-1][1]), max(stop, regions[-1][3])
                regions[-1][4].append((start, end, new))
            else:
                regions.append([first, final, begin, stop, [(start, end, new)]])
        for first, final, begin, stop, inside in regions:
            parts, at = [], begin
            for start, end, new in inside:
                parts += text[at:start], new
                at = end
            pieces = stretches("".join([*parts, text[at:stop]]))
            room = final - first
            for n in range(room + 1):
                self._fill(first + n, pieces[n : n + 1] if n < room else pieces[room:])
            low, high = (self.leaves + first) // 2, (self.leaves + final) // 2
            while low:
                for node in range(low, high + 1):
                    self._add_up(node)
                low, high = low // 2, high // 2


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a vocabulary file: lines of a token in base64 and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _trees(trees: list[CountTree], **more: pa.Array) -> pa.Array:
    sizes = pa.array(np.cumsum([0, *(len(t.chars) for t in trees)]), pa.int32())
    sums = {
        name: pa.ListArray.from_arrays(sizes, pa.array(np.concatenate([np.zeros(0, np.int32), *(getattr(t, name) for t in trees)])))
        for name in ("chars", "tokens")
    }
    return pa.StructArray.from_arrays([*sums.values(), *more.values()], [*sums, *more])


class TokenCounter:
    """Column functions that count tokens by the vocabulary file at ``ranks_path``,
    which is read here and broadcast; its size is fixed."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as f:
            self.ranks = spark.sparkContext.broadcast(f.read())

    def count(self, text: str | Column) -> Column:
        """The count tree of each whole text; null counts as empty. ``tokens[1]`` is the text's count."""
        ranks = self.ranks

        @F.arrow_udf(TREE)
        def count_texts(texts: pa.Array) -> pa.Array:
            return _trees([CountTree.of(t.as_py(), encoding(ranks.value)) for t in texts])

        return count_texts(F.coalesce(text, F.lit("")))

    def recount(self, text: str | Column, tree: str | Column, edits: str | Column) -> Column:
        """The tree of each text after its ``edits`` (start, end, new text), and how many
        characters were ``encoded`` for it; no edits, or null ones, leave the tree as it is."""
        ranks = self.ranks

        @F.arrow_udf(TREE.replace(">>", ">, encoded: int>"))
        def recount_texts(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
            after = []
            for t, tree, changes in zip(texts, trees, edits):
                sums = (tree[name].values.to_numpy(zero_copy_only=False).copy() for name in ("chars", "tokens"))
                after.append(CountTree(*sums, encoding(ranks.value)))
                if changes.is_valid and len(changes):
                    after[-1].edit(t.as_py(), [(e["start"], e["end"], e["text"] or "") for e in changes.as_py()])
            return _trees(after, encoded=pa.array([t.encoded for t in after], pa.int32()))

        return recount_texts(F.coalesce(text, F.lit("")), tree, edits)


#: E-mail addresses and numbers of ten or more digits, which may be grouped. An address is
#: looked for only where one can begin, as trying every letter of a very long word takes too long.
CONTACTS = r"(?:(?<![\w.+-])|(?<=[\w-])(?=[.+]))[\w.+-]++@[\w-]+(?:\.[\w-]+)+|\+?\d(?:[ ()./-]?\d){9,}"


def masking_edits(text: str | Column, pattern: str = CONTACTS, mask: str = "[removed]") -> Column:
    """Edits that put ``mask`` in the place of every match of ``pattern``."""

    @F.arrow_udf(EDITS)
    def find(texts: pa.Array) -> pa.Array:
        matches = re.compile(pattern).finditer
        rows = [[{"start": m.start(), "end": m.end(), "text": mask} for m in matches(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])))

    return find(F.coalesce(text, F.lit("")))


def count_through_masking(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every row of ``docs`` before and after contact details are masked.

    Returns ``id_col``, ``n_tokens``, ``n_edits``, ``n_tokens_masked`` and
    ``chars_encoded_again``. Null texts count as empty, repeated rows each.
    """
    counter = TokenCounter(docs.sparkSession, ranks_path)
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = rows.select(id_col, "text", counter.count("text").alias("tree"), masking_edits("text").alias("edits"))
    after = counted.withColumn("after", counter.recount("text", "tree", "edits"))
    return after.select(
        id_col,
        F.col("tree.tokens")[1].cast("long").alias("n_tokens"),
        F.size("edits").cast("long").alias("n_edits"),
        F.col("after.tokens")[1].cast("long").alias("n_tokens_masked"),
        F.col("after.encoded").cast("long").alias("chars_encoded_again"),
    )


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document before and after contact details are masked, by the
    50k byte-level vocabulary of the folder in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_through_masking(read_table(spark, tables_dir, "documents"), ranks)
