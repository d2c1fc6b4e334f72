import duckdb
from pyspark.sql import functions as F

from inflow.llm.exact_copies import EXACT_COPIES_SQL, exact_copies, run_exact_copies

#: Made up for the test.
ROWS = [
    (1, "a b\tc"), (2, "abc"), (3, " a  b c "), (4, None), (5, ""), (6, "\n \x0b"), (7, "a bc"), (8, "x" * 50_000),
    (9, "x" * 50_000), (None, "only"), (None, "abc"), (10, "ABC"),
]


def result(df):
    return {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_groups_equal_texts_and_keeps_the_longest(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("hash", F.lit("clash")).withColumn("kept", F.lit(0))
    got = {k[0]: v for k, v in result(exact_copies(docs)).items() if k[0]}
    assert got[3] == (3, 4, True) and got[1] == (3, 4, False) and got[2] == (3, 4, False)
    assert got[4] == (6, 3, False) and got[6] == (6, 3, True)
    assert got[7] == (7, 1, True) and got[10] == (10, 1, True) and got[9] == (8, 2, False)


def test_texts_under_one_hash_are_told_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert result(exact_copies(docs, content_hash=lambda c: F.lit("same"))) == result(exact_copies(docs))


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_match_reference_sql(spark, tables_dir):
    got = sorted(map(tuple, run_exact_copies(spark, tables_dir).collect()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables_dir}/documents.parquet')")
    assert got == sorted(con.execute(EXACT_COPIES_SQL).fetchall())


def test_main_path_runs_without_python(spark, tables_dir):
    plan = run_exact_copies(spark, tables_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
