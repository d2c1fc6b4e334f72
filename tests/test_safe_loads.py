"""Loads that must neither lose records nor damage their target."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.config import FeedSpec
from inflow.functions.payload import decode_json_payload
from inflow.plans.files import read_feed_files
from inflow.sinks.tables import write_table
from inflow.sources.files import infer_csv_types


def test_json_lines_and_whole_files_load_together(spark, scratch):
    for name, text in (("a.jsonl", '{"n": 1}\n{"n": 2}\n'), ("b.json", '[{"n": 3},\n {"n": 4}]')):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    spec = FeedSpec("x", "file", "json", False, ",", T.StructType().add("n", "long"), None, "t", "append", None, None, None)
    rows = read_feed_files(spark, [f"{scratch}/a.jsonl", f"{scratch}/b.json"], spec)
    assert sorted(r.n for r in rows.collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_a_table_can_be_overwritten_from_itself(spark, scratch, prefix):
    location = f"{prefix}{scratch}/table"
    write_table(spark.range(10), location)
    write_table(spark.read.parquet(location).where("id < 4"), location, "overwrite")
    assert spark.read.parquet(location).count() == 4


def test_partitioned_table_by_name_and_second_append(spark, scratch):
    rows = spark.range(10).select((F.col("id") % 2).cast("int").alias("part"), "id", F.array("id").alias("ids"))
    for n in (1, 2):
        write_table(rows, f"{scratch}/table", name="parts_by_name", partition_by=["part"])
        assert spark.table("parts_by_name").count() == 10 * n
    spark.sql("DROP TABLE parts_by_name")


def test_only_complete_json_values_are_decoded(spark):
    texts = ['{"a":"x"} more', '{"a":"x"}', '{"a":"x"},{"a":"y"}', '{"a":"x"}],[1', ' {"a":"x","a":"y"} ', "", None, "[1]"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r.i: r.a for r in decode_json_payload(frame, T.StructType().add("a", "string"), carry=["i"]).collect()}
    assert got == {0: None, 1: "x", 2: None, 3: None, 4: "y", 5: None, 6: None, 7: None}


def test_text_that_only_resembles_numbers_and_times_stays_text(spark):
    raw = spark.createDataFrame([("12d", "10:30", "1.5", "2026-03-01")], "a string, b string, c string, d string")
    assert infer_csv_types(raw) == [("a", "string"), ("b", "string"), ("c", "double"), ("d", "timestamp")]


def test_reader_options_reach_known_formats(spark, scratch):
    from inflow.sources.files import scan_files

    with open(f"{scratch}/a.csv", "wb") as f:
        f.write("é,NULL\n".encode("latin-1"))
    schema = T.StructType().add("a", "string").add("b", "string")
    options = {"encoding": "ISO-8859-1", "nullValue": "NULL"}
    assert [tuple(r) for r in scan_files(spark, f"{scratch}/a.csv", "csv", schema, options=options).collect()] == [("é", None)]
