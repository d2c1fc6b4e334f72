import random

import pytest
from pyspark.sql import functions as F

from inflow.llm.line_templates import drop_recurring_lines


def test_recurring_passages_go_and_copies_stay_whole(spark):
    # Invented log lines, notices and prose.
    own = [f"{c}a stands {c}b alone {c}c here" for c in "defghijklmno"]
    rows = [(i, f"{own[i]}\nAll rights are reserved by us\njob {i} ended after some time on host nine with code zero\n{own[i]} too") for i in range(6)]
    rows += [(i, f"{own[8]}\nthe body of a copied text is long\nand ends so with this") for i in range(20, 30)]
    rows += [(40, None), (41, ""), (42, "x"), (42, "x"), (None, f"{own[9]}\nAll rights are reserved by us")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit(1)).withColumn("first", F.lit("clash"))
    got = drop_recurring_lines(docs)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert got.count() == len(rows)
    assert texts[0] == rows[0][1]
    for i in range(1, 6):
        assert texts[i] == f"{own[i]}\n{own[i]} too"
    assert all(texts[i] == rows[6][1] for i in range(20, 30))
    assert (texts[40], texts[41], texts[42], texts[None]) == (None, "", "x", own[9])
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_one_very_long_line(spark):
    long = " ".join(f"t{i}" for i in range(30_000))
    docs = spark.createDataFrame([(i, f"start {i}\n{long}\nend {i}") for i in range(4)], "doc_id long, text string")
    assert {r.doc_id for r in drop_recurring_lines(docs).collect() if long in r.text} <= {0, 1, 2, 3}


def letters(chance, words):
    return " ".join("".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(words))


def test_passages_in_few_documents_go_and_edited_copies_stay(spark):
    # Invented prose: 30 passages of 1 to 8 lines in 5 documents each, and 5 copies of a document with an edited line each.
    chance, rows, passages = random.Random(1), [], []
    for n in range(30):
        passages.append([letters(chance, 6) for _ in range(n % 8 + 1)])
        rows += [(5 * n + i, "\n".join([letters(chance, 6) for _ in range(6)] + passages[-1])) for i in range(5)]
    copied = [letters(chance, 6) for _ in range(20)]
    rows += [(1000 + i, "\n".join(copied[:i] + [letters(chance, 6)] + copied[i + 1 :])) for i in range(5)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert got[i] == (text if i >= 1000 or i % 5 == 0 else "\n".join(text.split("\n")[:6])), i


@pytest.mark.parametrize("count", [10, 30, 1_000, 30_000, 100_000])
def test_several_fields_at_any_number_of_documents(spark, count):
    # Invented bylines: about 35,000 combinations of day, month and user, and a rare second form beside them.
    chance = random.Random(count)
    users, months = [letters(chance, 1) for _ in range(95)], "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
    rows = []
    for i in range(count + 10):
        end = "in the news section of this site , all rights reserved" if i < count else "for the readers of our letter , please do not copy"
        line = f"Posted on {chance.randint(1, 31)} {chance.choice(months)} 2024 by {chance.choice(users)} {end}"
        rows.append((i, f"{letters(chance, 6)}\n{line}\n{letters(chance, 5)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in drop_recurring_lines(docs).where("text LIKE '%Posted on%'").collect()}
    assert kept == {0, count}


def test_short_lines_go_if_they_recur_as_they_are(spark):
    # Invented prose.
    chance = random.Random(2)
    own = [(letters(chance, 6), letters(chance, 5), letters(chance, 1)) for _ in range(6)]
    rows = [(i, f"{a}\nAdvertisement\n\nRead more\nRead {c}\n{b}\n続きを読むにはこちらを押してください") for i, (a, b, c) in enumerate(own)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: f"{a}\n\nRead {c}\n{b}" if i else rows[0][1] for i, (a, b, c) in enumerate(own)}
