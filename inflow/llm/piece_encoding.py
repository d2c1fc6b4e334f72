"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut into words at the places that no vocabulary piece spans. The
words of a whole batch lie in one flat symbol array, and every round merges in
each word its pair of best rank, until no word has a pair left. Words already
seen are looked up, so a round works on new words only. Very long words are merged
in stretches that are then joined.
"""

from __future__ import annotations

import os
import re
from collections import ChainMap
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from inflow.sources.catalog import read_table

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes texts exactly as the sentencepiece library does with the same BPE
    model (no begin or end ids, no sampling)."""

    #: Words remembered between batches; beyond it the memory starts anew.
    REMEMBERED_WORDS = 250_000
    #: Longer words, such as runs of spaces or encoded images, are merged in stretches of this length.
    STRETCH = 256

    def __init__(self, model: bytes):
        self.processor = sp = SentencePieceProcessor(model_proto=model)
        size = sp.vocab_size()
        pieces = {
            sp.id_to_piece(i): i
            for i in range(size)
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))
        }
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        long = [p for p in pieces if len(p) > 1]
        if not all(map(sp.is_byte, self.byte_ids)) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in long):
            raise ValueError("the model must have byte fallback and white space at the start of pieces only")

        #: Symbols up to ``size`` are pieces, those above it are single characters outside the vocabulary.
        self.first_character = size
        self.of_character = np.arange(0x110000, dtype=np.int64) + size
        for p, i in pieces.items():
            if len(p) == 1:
                self.of_character[ord(p)] = i
        order = {s: n for n, s in enumerate(sorted({sp.get_score(pieces[p]) for p in long}, reverse=True))}
        rank = {p: order[sp.get_score(pieces[p])] for p in long}
        used = [0] * len(order)
        for r in rank.values():
            used[r] += 1

        # Merging all occurrences of a piece at once equals merging them one after another unless a merge can
        # create a pair that goes before the next occurrence; those pieces, and pieces of equal rank, go singly.
        self.singly = np.zeros(size, dtype=bool)
        self.singly[[pieces[p] for p in long if used[rank[p]] > 1]] = True
        self.span = 0x110000 + size
        pairs = []
        for p in long:
            for cut in range(1, len(p)):
                parts = p[:cut], p[cut:]
                if all(x in pieces or len(x) == 1 for x in parts):
                    a, b = (pieces.get(x, size + ord(x[0])) for x in parts)
                    pairs.append((a * self.span + b, rank[p], pieces[p]))
                    for x in parts:
                        if len(x) > 1 and rank[p] <= rank[x]:
                            self.singly[pieces[x]] = True
        self.pair_keys, self.pair_ranks, self.pair_ids = (np.array(x, dtype=np.int64) for x in zip(*sorted(pairs)))
        inner = "".join(sorted({c for p in long for c in p} - {SPACE}))
        self.words = re.compile(f"{SPACE}*[{re.escape(inner)}]+|{SPACE}+|.", re.DOTALL).findall
        self.known: dict[str, bytes] = {}
        self.symbols_of = lru_cache(1 << 14)(lambda text: self._merged([text])[0])

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair of neighbours makes."""
        key = left * self.span + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR), self.pair_ids[at]

    def _merged(self, words: list[str]) -> list[list[int]]:
        """The symbols of each word, by merge rounds over all of them together."""
        flat = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.of_character[flat]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank, piece = (np.append(x, NO_PAIR) for x in self._pairs(symbols[:-1], symbols[1:]))
        rank[:-1][word[1:] != word[:-1]] = NO_PAIR
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            keep = best < NO_PAIR
            done.append((word[~keep], symbols[~keep]))

            chosen = np.flatnonzero(keep & (rank == best))
            if not len(chosen):
                break
            starts = np.append(True, np.diff(chosen) > 1)
            run = chosen[starts][np.cumsum(starts) - 1]
            leftmost = np.append(True, word[chosen[1:]] != word[chosen[:-1]])
            chosen = chosen[np.where(self.singly[piece[chosen]], leftmost, (chosen - run) % 2 == 0)]
            symbols[chosen] = piece[chosen]
            keep[chosen + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[chosen] = True
            symbols, word, rank, piece, changed = (x[keep] for x in (symbols, word, rank, piece, changed))

            changed[:-1] |= changed[1:]
            last = np.append(word[1:] != word[:-1], True)
            rank[changed & last] = NO_PAIR
            again = np.flatnonzero(changed & ~last)
            rank[again], piece[again] = self._pairs(symbols[again], symbols[again + 1])

        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        found = symbols.tolist()
        return [found[a:b] for a, b in zip([0, *ends], ends)]

    def _text(self, symbols: list[int]) -> str:
        known = self.processor.id_to_piece
        return "".join(known(s) if s < self.first_character else chr(s - self.first_character) for s in symbols)

    def _fit(self, left: int, right: int) -> bool:
        """Whether two symbols stay apart when their joint text is merged. A word's merges give
        a row of symbols exactly if each of them fits the next."""
        return self.symbols_of(self._text([left, right])) == [left, right]

    def _merged_long(self, word: str) -> list[int]:
        """The symbols of a long word, in time that grows with its length: its stretches are merged
        apart, and where two do not fit, the symbols around their border are merged anew,
        from more of the text until they fit what surrounds them."""
        stretches = [word[i : i + self.STRETCH] for i in range(0, len(word), self.STRETCH)]
        apart = list(dict.fromkeys(stretches))
        merged = dict(zip(apart, self._merged(apart)))
        done: list[int] = []
        for following in map(merged.__getitem__, stretches):
            if not done or self._fit(done[-1], following[0]):
                done += following
                continue
            before = after = 1
            while True:
                joint = self.symbols_of(self._text(done[-before:] + following[:after]))
                left = before >= len(done) or self._fit(done[-before - 1], joint[0])
                right = after >= len(following) or self._fit(joint[-1], following[after])
                if left and right:
                    break
                before, after = before if left else 2 * before, after if right else 2 * after
            done[-before:] = joint
            done += following[after:]
        return done

    def _with_bytes(self, symbol: int) -> list[int]:
        """A character outside the vocabulary becomes the ids of its UTF-8 bytes."""
        if symbol < self.first_character:
            return [symbol]
        return [self.byte_ids[b] for b in chr(symbol - self.first_character).encode()]

    def _ids(self, symbols: list[int]) -> bytes:
        if max(symbols) >= self.first_character:
            symbols = list(chain.from_iterable(map(self._with_bytes, symbols)))
        return np.array(symbols, dtype=np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [self.words(self.processor.normalize(t)) if t else [] for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        if new:
            if len(self.known) + len(new) > self.REMEMBERED_WORDS:
                self.known = {}
                new = list(set(chain.from_iterable(split)))
            short = [w for w in new if len(w) <= self.STRETCH]
            if short:
                self.known.update(zip(short, map(self._ids, self._merged(short))))
        long = {w: self._ids(self._merged_long(w)) for w in new if len(w) > self.STRETCH}
        known = ChainMap(long, self.known).__getitem__ if long else self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), dtype=np.int32).tolist() for words in split]

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


#: Rows that are encoded, and passed on, at a time.
ROWS = 256


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``decoded`` (the text of the ids) of every row of ``docs``,
    repeated rows included; a null or empty text has no ids and an empty ``decoded``.

    The model file, of a fixed size, is read here and broadcast.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                ids = pieces.encode(rows["text"].to_pylist())
                decoded = [pieces.decode(i) if i else "" for i in ids]
                columns = [rows["id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = StructType([rows.schema["id"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def digest_encodings(encodings: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of ids, and SHA-256 of the comma-joined ids and of the decoded text."""
    return encodings.select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the 32k SentencePiece model of the
    folder in ``TOKENIZER_DIR``; digests of both results."""
    return digest_encodings(encode_documents(read_table(spark, tables_dir, "documents"), default_model()))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
