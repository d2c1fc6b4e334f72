from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from inflow.llm.filter_audit import audit_documents, run_filter_audit

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def plain_audit(docs, labels):
    """The audit by applying every order to every document; docs are (doc_id, text, source)."""
    fails, parts, ids = {}, defaultdict(list), defaultdict(list)
    for row, (doc_id, text, source) in enumerate(docs):
        ids[text or ""].append(doc_id)
        parts[source or ""].append(row)
    for row, (doc_id, text, _) in enumerate(docs):
        text = text or ""
        words = text.encode().split()
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any(i is not None and (doc_id is None or i < doc_id) for i in ids[text]),
        }
        fails[row] = {name for name, failed in tests.items() if failed}
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    found = {}
    for part, rows in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = set(rows)
            for step, name in enumerate(order, 1):
                gone = {r for r in left if name in fails[r]}
                failed = [r for r in rows if name in fails[r]]
                redundant = len(failed) - len(gone)
                left -= gone
                shapley[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(fails[r] == {name} for r in rows),
                    sum(docs[r][0] in good for r in gone), sum(docs[r][0] in toxic for r in gone)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {key: tuple(counts) for key, counts in found.items()}


def result(df):
    rows = df.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in rows}
    assert len(found) == len(rows)
    return found


def test_odd_documents(spark):
    clean = " ".join(f"word{i}" for i in range(250))
    docs = [
        (1, clean, "a"), (2, clean, "a"), (3, clean, "b"), (4, None, "b"), (5, "", None), (6, "SHOUT $ " * 300, "a"),
        (7, "same " * 80_000, "a"), (None, clean, "a"), (None, "only here", ""), (8, clean + " |", "b"), (8, clean + " |", "b"),
        (9, clean + "\x0bend\xa0of it", "c"), (1, "another text under a used id", "a"),
    ]
    labels = [(1, 1, 0), (1, 0, 1), (2, 1, None), (6, 0, 1), (7, None, 1), (None, 1, 1), (99, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    frame = frame.withColumn("part", F.lit("clash")).withColumn("digest", F.lit(1)).withColumn("quality", F.lit(1))
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("source", F.lit("clash"))
    got = result(audit_documents(frame, marked))
    assert got == plain_audit(docs, labels)
    assert len(got) == 4 * 600


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_documents(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_documents_match_plain_version(spark, tables_dir):
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()]
    assert result(run_filter_audit(spark, tables_dir)) == plain_audit(docs, labels)
