import os
import random

import pytest
from pyspark.sql import functions as F

from inflow.llm.piece_encoding import PieceEncoder, default_model, encode_documents


@pytest.fixture(scope="module")
def pieces():
    with open(default_model(), "rb") as f:
        return PieceEncoder(f.read())


def test_ids_equal_those_of_the_library(pieces):
    draw = random.Random(1)
    texts = ["", "  ", "\n\n \t x", "a" * 3000, " " * 2000 + "x", "ab" * 300, "一二三😀 ▁▁ a", "\0x", "<s></s> <0x0A>", "12 345"]
    texts += ["".join(draw.choice("ab thingse.\n1é😀▁-=#/") for _ in range(draw.randrange(80))) for _ in range(3000)]
    assert pieces.encode(texts) == pieces.processor.encode(texts)


def test_long_words_equal_those_of_the_library(pieces):
    draw = random.Random(2)
    texts = [part * (3000 // len(part)) for part in (" ", "...", "=", "ha", "abc", "-=", "\n", "日本", "aab")]
    texts += ["".join(draw.choices(letters, k=2500)) for letters in ("ab", "etaoin", "ACGT", "abcdefghijklmnopqrstuvwxyz0123456789+/", "a=-.") for _ in range(20)]
    assert pieces.encode(texts) == pieces.processor.encode(texts)


def test_millions_of_spaces(pieces):
    text = "a" + " " * 10_000_000 + "b"
    assert pieces.encode([text]) == [pieces.processor.encode(text)]


def test_forgetting_words_changes_nothing(pieces):
    texts = ["one two three", "four five six", "one six"] * 3
    small = PieceEncoder(pieces.processor.serialized_model_proto())
    small.REMEMBERED_WORDS = 4
    assert [small.encode([t])[0] for t in texts] == pieces.processor.encode(texts)


def test_round_trip_over_a_table(spark, pieces, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).limit(200)
    odd = spark.createDataFrame([(None, None, "x"), (-1, None, None), (-2, "", "x"), (-2, "", "x")], "doc_id long, text string, ids string")
    docs = docs.select("doc_id", "text", F.lit("clash").alias("ids")).union(odd)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = encode_documents(docs, default_model()).collect()
    assert len(rows) == 204
    for r in rows:
        assert r.decoded == texts[r.doc_id] and r.ids == pieces.processor.encode(texts[r.doc_id])
    assert encode_documents(docs.limit(0), default_model()).count() == 0
