import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from inflow.sinks.tables import export_csv, read_csv_export, scan_table, table_append, table_create, table_overwrite, write_table

SCHEMA = "id bigint, name string, amount decimal(5,2), ts timestamp_ntz"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_create_register_and_read(spark, scratch):
    df = frame(spark, [(1, "a", Decimal("1.50"), dt.datetime(2026, 3, 1, 1, 2, 3, 456789))])
    loc = f"{scratch}/t1"
    s = table_create(df, loc, "testdb.t_create")
    assert s.created and s.rows_written == 1
    assert spark.table("testdb.t_create").collect() == df.collect()
    spark.sql("DROP TABLE testdb.t_create")
    table_create(df, loc, "testdb.t_create")
    assert spark.table("testdb.t_create").count() == 1


def test_unreadable_target_raises(spark, scratch):
    loc = f"{scratch}/broken"
    os.makedirs(loc)
    with open(f"{loc}/part-0.parquet", "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        write_table(frame(spark, [(1, "a", None, None)]), loc, "append")
    with open(f"{loc}/part-0.parquet") as fh:
        assert fh.read() == "not parquet"


def test_append_keeps_copies_and_refuses_other_schema(spark, scratch):
    loc = f"{scratch}/t2"
    df = frame(spark, [(1, "a", None, None), (1, "a", None, None)])
    table_append(df, loc)
    table_append(df, loc)
    assert spark.read.parquet(loc).count() == 4
    with pytest.raises(ValueError, match="refusing"):
        table_append(df.withColumn("id", F.col("id").cast("int")), loc)
    with pytest.raises(ValueError, match="refusing"):
        table_append(df.withColumnRenamed("name", "title"), loc)
    assert spark.read.parquet(loc).count() == 4


def test_overwrite_ignore_error(spark, scratch):
    loc = f"{scratch}/t3"
    table_overwrite(frame(spark, [(i, "x", None, None) for i in range(5)]), loc)
    table_overwrite(frame(spark, [(9, "y", None, None)]), loc)
    assert [r.id for r in spark.read.parquet(loc).collect()] == [9]
    table_overwrite(frame(spark, [(8, "z", None, None)]), loc, mode="ignore")
    assert [r.id for r in spark.read.parquet(loc).collect()] == [9]
    with pytest.raises(Exception):
        table_overwrite(frame(spark, [(8, "z", None, None)]), loc, mode="error")


def test_overwrite_from_itself(spark, scratch):
    loc = f"{scratch}/t4"
    table_overwrite(frame(spark, [(1, "a", None, None), (2, "b", None, None)]), loc)
    table_overwrite(spark.read.parquet(loc).where("id = 2"), loc)
    assert [r.id for r in spark.read.parquet(loc).collect()] == [2]


def test_scan_missing_raises(spark, scratch):
    with pytest.raises(LookupError, match="nowhere"):
        scan_table(spark, location=f"{scratch}/nowhere")
    with pytest.raises(LookupError, match="no_such"):
        scan_table(spark, name="testdb.no_such")


def test_csv_export_round_trip(spark, scratch):
    # Made-up text with delimiters, quotes, line breaks and edge white space.
    rows = [
        (1, "", Decimal("0.01"), dt.datetime(2026, 3, 1, 0, 0, 0, 1)),
        (2, None, None, None),
        (3, 'say "hi", then\nleave', Decimal("-999.99"), dt.datetime(1999, 12, 31, 23, 59, 59, 999999)),
        (4, "  padded\r\n  ", Decimal("12.30"), dt.datetime(2026, 3, 1)),
        (5, "Москва 東京", Decimal("1.00"), dt.datetime(2026, 3, 1)),
    ]
    df = frame(spark, rows)
    export_csv(df.repartition(3), f"{scratch}/csv")
    back = read_csv_export(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=12))
def test_split_appends_equal_one_write(spark, parts):
    import tempfile

    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = [(i, f"r{i % 3}", None, None) for i in range(len(parts))]
    for k in sorted(set(parts)):
        table_append(frame(spark, [r for r, p in zip(rows, parts) if p == k]), loc)
    assert sorted(spark.read.parquet(loc).collect()) == sorted(frame(spark, rows).collect())


def test_name_bound_to_another_location_raises(spark, scratch):
    df = frame(spark, [(1, "a", None, None)])
    table_create(df, f"{scratch}/first", "testdb.bound")
    with pytest.raises(ValueError, match="registered at"):
        table_create(df, f"{scratch}/second", "testdb.bound")


def test_create_into_an_empty_folder(spark, scratch):
    os.makedirs(f"{scratch}/empty_target")
    s = table_create(frame(spark, [(1, "a", None, None)]), f"{scratch}/empty_target", "testdb.from_empty")
    assert s.created and spark.table("testdb.from_empty").count() == 1
