import os
import random

import pytest
from pyspark.sql import functions as F

from inflow.llm.token_counts import CONTACTS, STRETCH, CountTree, count_through_masking, encoding


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_edited_counts_equal_those_of_the_whole_text(ranks_path):
    with open(ranks_path, "rb") as f:
        words = encoding(f.read())
    draw = random.Random(4)
    for size in (0, 1, 50, 3000, 30_000):
        for _ in range(12):
            text = "".join(draw.choice("ab  th\n\t.1é'sll ") for _ in range(size))
            tree = CountTree.of(text, words)
            for _ in range(3):
                assert tree.tokens[1] == len(words.encode_ordinary(text)) and tree.chars[1] == len(text)
                marks = sorted(draw.randrange(len(text) + 1) for _ in range(2 * draw.randrange(1, 5)))
                edits = [(a, b, draw.choice(["", " ", "x", " new \n ", "y" * 2000, "a b " * 900])) for a, b in zip(marks[::2], marks[1::2])]
                edits = [e for n, e in enumerate(edits) if not n or e[0] > edits[n - 1][1]]
                tree.edit(text, edits)
                for a, b, new in reversed(edits):
                    text = text[:a] + new + text[b:]


def test_only_touched_stretches_are_encoded(spark, ranks_path):
    import re

    # Invented addresses and numbers.
    long = "some words here " * 20_000
    rows = [(1, long + "me@mail.example.org " + long), (2, None), (3, ""), (None, "call +1 555 010 0199 0 now"), (4, "plain"), (4, "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tree", F.lit("x")).withColumn("edits", F.lit(2))
    with open(ranks_path, "rb") as f:
        words = encoding(f.read())
    got = count_through_masking(docs, ranks_path).collect()
    assert len(got) == 6
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        assert r.n_tokens == len(words.encode_ordinary(text))
        assert r.n_tokens_masked == len(words.encode_ordinary(re.sub(CONTACTS, "[removed]", text)))
        assert r.chars_encoded_again <= 3 * STRETCH and (r.chars_encoded_again > 0) == (r.n_edits > 0)
    assert count_through_masking(docs.limit(0), ranks_path).count() == 0


def test_very_long_runs_are_counted(spark, ranks_path):
    docs = spark.createDataFrame([(1,), (2,), (3,)], "doc_id long").withColumn("text", F.expr(
        "CASE doc_id WHEN 1 THEN concat('a', repeat(' ', 10000000), 'b') WHEN 2 THEN repeat('x', 1000000) ELSE repeat('\\n', 2000000) END"))
    with open(ranks_path, "rb") as f:
        words = encoding(f.read())
    got = {r.doc_id: r.n_tokens for r in count_through_masking(docs, ranks_path).collect()}
    spaces = words._encode_single_piece(" " * 9_999_999)
    assert got == {1: 2 + len(spaces), 2: len(words.encode_ordinary("x" * 1_000_000)), 3: len(words._encode_single_piece("\n" * 2_000_000))}


def test_edits_next_to_long_white_space(ranks_path):
    with open(ranks_path, "rb") as f:
        words = encoding(f.read())
    draw = random.Random(5)
    for _ in range(150):
        text = "".join(draw.choice([" " * 1500, "\n" * 1100, " y", "ab", "\n", " ", "word " * 300]) for _ in range(12))
        tree = CountTree.of(text, words)
        for _ in range(3):
            assert tree.tokens[1] == len(words.encode_ordinary(text)) and tree.chars[1] == len(text)
            start = draw.randrange(len(text) + 1)
            end = min(len(text), start + draw.choice([0, 1, 2, 1600]))
            new = draw.choice(["", "x", " ", " " * 1200])
            tree.edit(text, [(start, end, new)])
            text = text[:start] + new + text[end:]
