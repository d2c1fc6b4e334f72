import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import types as T

from inflow.config import FeedSpec
from inflow.operators.quarantine import split_bad_csv_records
from inflow.plans.files import read_feed_files, stream_feed_files
from inflow.sources.files import inferred_csv_schema, scan_csv, scan_json, scan_json_lines, scan_text

PAYMENTS = T.StructType(
    [
        T.StructField("Payment ID", T.LongType()),
        T.StructField("Amount ($)", T.DecimalType(7, 2)),
        T.StructField("Paid-At", T.TimestampType()),
        T.StructField("Notes", T.StringType()),
    ]
)


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def csv_landing(root):
    # Made-up deliveries: BOM and CRLF, quoted delimiters and line breaks,
    # an unparsable amount, missing and extra fields, an empty file.
    write(f"{root}/2026/03/01/a.csv", "﻿Payment ID,Amount ($),Paid-At,Notes\r\n1,9.98,2026-03-05 02:51:19,\"x, \"\"y\"\"\"\r\n2,N/A,2026-03-05 02:51:19,\r\n".encode())
    write(f"{root}/2026/03/02/b.csv", b"Payment ID,Amount ($),Paid-At,Notes\n3,1.5,2026-03-05 00:00:00,\"two\nlines\"\n4,2\n5,3,2026-03-05 00:00:00,n,EXTRA\n5,3,2026-03-05 00:00:00,n,EXTRA\n")
    write(f"{root}/2026/03/03/empty.csv", b"")
    return root


def test_typed_csv(spark, scratch):
    root = csv_landing(f"{scratch}/landing")
    rows = sorted(scan_csv(spark, root, PAYMENTS, header=True, mapping={"paid_at": "Paid-At"}).collect(), key=lambda r: r[0])
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5, 5]
    assert rows[0]["Notes"] == 'x, "y"' and rows[0]["paid_at"] == dt.datetime(2026, 3, 5, 2, 51, 19)
    assert rows[1]["Amount ($)"] is None and rows[1]["Notes"] is None
    assert rows[2]["Notes"] == "two\nlines" and rows[2]["Amount ($)"] == Decimal("1.50")
    assert rows[3]["paid_at"] is None
    assert rows[4]["Notes"] == "n"


def test_csv_quarantine(spark, scratch):
    root = csv_landing(f"{scratch}/landing")
    good, bad = split_bad_csv_records(spark, [root], PAYMENTS, True, ",")
    assert sorted(r.record for r in bad.collect()) == ["2,N/A,2026-03-05 02:51:19,", "4,2", "5,3,2026-03-05 00:00:00,n,EXTRA", "5,3,2026-03-05 00:00:00,n,EXTRA"]
    assert sorted(r[0] for r in good.collect()) == [1, 3]


def test_inferred_types(spark, scratch):
    root = f"{scratch}/infer"
    write(f"{root}/a.csv", b"i,b,d,t,s,e\n1,3000000000,1.5,2026-03-05 02:51:19,N/A,\n2,4,2,2026-03-06 00:00:00,x,\n")
    got = {r.column_name: r.inferred_type for r in inferred_csv_schema(spark, root).collect()}
    assert got == {"i": "int", "b": "bigint", "d": "double", "t": "timestamp", "s": "string", "e": "string"}
    typed = scan_csv(spark, root, header=True)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["int", "bigint", "double", "timestamp", "string", "string"]


STOCK = T.StructType(
    [
        T.StructField("store", T.StructType([T.StructField("id", T.IntegerType())])),
        T.StructField("films", T.ArrayType(T.StructType([T.StructField("copies", T.IntegerType())]))),
    ]
)


def test_json_array_files_and_lines(spark, scratch):
    write(f"{scratch}/j/a.json", b'[\n {"store": {"id": 1}, "films": [{"copies": 2}, {"copies": 3}], "x": 1},\n {"store": null, "films": []}\n]')
    write(f"{scratch}/j/b.json", b'{"store": {"id": 2}, "films": null}')
    flat = scan_json(spark, f"{scratch}/j", STOCK)
    assert flat.columns == ["store_id", "films_copies"]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r) for r in flat.collect()), key=key) == sorted([(1, 2), (1, 3), (None, None), (2, None)], key=key)
    write(f"{scratch}/l/a.jsonl", b'{"store": {"id": 1}, "films": [{"copies": 2}]}\n\n{"store": {"id": "x"}}\n{"store": {"id": 3}, "fil')
    lines = scan_json_lines(spark, f"{scratch}/l", STOCK).collect()
    assert len(lines) == 3
    assert sum(1 for r in lines if r.store is None and r.films is None) == 1


def test_text_lines(spark, scratch):
    write(f"{scratch}/t/a.log", "one\r\n  two  \n\nüñí\nlast".encode())
    write(f"{scratch}/t/b.log", b"")
    assert sorted(r.value for r in scan_text(spark, f"{scratch}/t").collect()) == sorted(["one\r", "  two  ", "", "üñí", "last"])


def test_json_lines_are_strict_about_kinds(spark, scratch):
    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("at", T.TimestampType()),
            T.StructField("n", T.IntegerType()),
        ]
    )
    write(f"{scratch}/k/a.jsonl", b'{"name": 5, "at": 1772359200, "n": "7"}\r\n{"name": "ok", "at": "2026-03-01 10:00:00", "n": 7}\n   \n[1]\n')
    rows = sorted(scan_json_lines(spark, f"{scratch}/k", schema).collect(), key=lambda r: str(r.name))
    assert len(rows) == 3
    assert rows[0].name is None and rows[0].at is None and rows[0].n is None
    assert rows[2].name == "ok" and rows[2].at == dt.datetime(2026, 3, 1, 10, 0) and rows[2].n == 7


def test_json_array_files_are_strict_about_kinds(spark, scratch):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("at", T.TimestampType())])
    write(f"{scratch}/w/a.json", b'[{"name": 5, "at": 1772359200}, {"name": "ok", "at": "2026-03-01T10:00:00Z", "extra": 1}]')
    rows = sorted(scan_json(spark, f"{scratch}/w", schema).collect(), key=lambda r: str(r.name))
    assert [(r.name, r.at) for r in rows] == [(None, None), ("ok", dt.datetime(2026, 3, 1, 10, 0))]


def test_json_lines_are_read_whole_under_any_name(spark, scratch):
    import bz2

    lines = "\n" + "".join(f'{{"a": {i}}}\n' for i in range(10))
    schema = T.StructType.fromDDL("a bigint")
    files = {"x.jsonl": lines, "x y.json": lines, "x": lines, "one.json": '{"a": 1}', "many.json": '[{"a": 1},\n{"a": 2}\n]', "tall.json": '{\n"a": 1\n}'}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write(text)
    with open(f"{scratch}/x.jsonl.bz2", "wb") as fh:
        fh.write(bz2.compress(lines.encode()))
    spec = FeedSpec("f", "file", "json", False, ",", schema, None, "raw.f", "append", None, None, None)
    rows = {"x.jsonl": 10, "x y.json": 10, "x": 10, "x.jsonl.bz2": 10, "one.json": 1, "many.json": 2, "tall.json": 1}
    for name, n in rows.items():
        assert read_feed_files(spark, [f"{scratch}/{name}"], spec).where("a IS NOT NULL").count() == n, name
    assert read_feed_files(spark, [f"{scratch}/{name}" for name in rows], spec).count() == sum(rows.values())


def test_quarantine_names_files_as_they_are(spark, scratch):
    path = f"{scratch}/a b+é.csv"
    write(path, b"1,x,2026-03-01T00:00:00Z,n\n")
    _, bad = split_bad_csv_records(spark, [path], PAYMENTS, header=False, delimiter=",")
    assert [r.path.removeprefix("file:").lstrip("/") for r in bad.collect()] == [path.lstrip("/")]


def test_csv_line_breaks_inside_quotes_stay_as_they_are(spark, scratch):
    schema = "id bigint, note string, amount decimal(5,2), last string, day date"
    lines = [b'1,"x\r\ny",1.50,"q\n",2026-03-01', b"2,plain , 7,end,", b'3,"a\nb",x,,2026-03-02', b"", b"4,,,,", b"5,short", b'6,"",2,"",2026-03-03,extra', b"7"]
    want = [
        (1, "x\r\ny", Decimal("1.50"), "q\n", dt.date(2026, 3, 1)), (2, "plain ", None, "end", None), (3, "a\nb", None, None, dt.date(2026, 3, 2)),
        (4, None, None, None, None), (5, "short", None, None, None), (6, None, Decimal("2.00"), None, dt.date(2026, 3, 3)), (7, None, None, None, None),
    ]
    for name, end in (("unix", b"\n"), ("windows", b"\r\n")):
        write(f"{scratch}/{name}/a.csv", end.join(lines) + end)
        ddl = spark.createDataFrame([], schema).schema
        batch = scan_csv(spark, f"{scratch}/{name}", ddl)
        feed = FeedSpec("made_up", "file", "csv", False, ",", ddl, None, "raw.x", "append", None, None, None)
        stream = stream_feed_files(spark, f"{scratch}/{name}", feed)
        query = stream.writeStream.format("memory").queryName(f"lines_{name}").trigger(availableNow=True).start()
        query.awaitTermination()
        for df in (batch, spark.table(f"lines_{name}")):
            assert df.schema == ddl and sorted(map(tuple, df.collect())) == want, name
