import datetime as dt
from inflow.streaming.sinks import data_dir


def rec(topic, part, off, hour):
    return (b"k", b"{}", topic, part, off, dt.datetime(2026, 3, 1, hour, 30), 0)


def test_file_stream_reads_nested_folders(spark, scratch):
    import os

    from inflow.config import FeedSpec
    from inflow.plans.files import ingest_file_stream
    from pyspark.sql import types as T

    for day, n in (("01", 1), ("02", 2)):
        os.makedirs(f"{scratch}/landing/2026/03/{day}")
        with open(f"{scratch}/landing/2026/03/{day}/x.jsonl", "w") as fh:
            fh.write('{"n": %d}\n' % n)
    schema = T.StructType([T.StructField("n", T.LongType())])
    spec = FeedSpec("f", "file", "json", False, ",", schema, None, "raw.f", "append", None, None, "availableNow")
    ingest_file_stream(spark, f"{scratch}/landing", spec, f"{scratch}/t").awaitTermination()
    assert sorted(r.n for r in spark.read.parquet(data_dir(f"{scratch}/t")).collect()) == [1, 2]
