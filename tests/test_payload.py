import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.functions.payload import add_lineage, decode_json_payload, payload_issue_rows, with_parsed_payload
from inflow.operators.quarantine import split_bad_payloads

SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.DecimalType(9, 2)),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("device", T.StructType([T.StructField("os", T.StringType())])),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("copies", T.IntegerType())]))),
    ]
)

# Payloads made up for the test, including broken and wrongly typed ones.
VALUES = [
    '{"event_id":"e1","customer_id":5,"amount":9.98,"event_ts":"2026-03-01T10:00:00Z","device":{"os":"ios"},"items":[{"copies":2}]}',
    '{"event_id":"e2","customer_id":"5","amount":"9.98","event_ts":1772359200000,"device":{"os":7},"items":[{"copies":"2"},3]}',
    '{"event_id":7,"customer_id":5.5,"amount":3,"event_ts":"2026-03-01 10:00:00","extra":1}',
    '{"event_id":"\\u00e9t\\u00e9","event_ts":"2026-03-01T12:00:00+02:00"}',
    '{"event_id":"cut',
    "null",
    "[1,2]",
    None,
]


@pytest.fixture()
def records(spark):
    rows = [
        (None if v is None else bytearray(v.encode()), "t", i % 2, i, dt.datetime(2026, 3, 1, 12, 0, i))
        for i, v in enumerate(VALUES)
    ]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp")


def test_strict_kinds(spark, records):
    out = {r.offset: r for r in decode_json_payload(records, SCHEMA, carry=["offset"]).collect()}
    good = out[0]
    assert (good.customer_id, good.amount, good.device.os, good.items[0].copies) == (5, Decimal("9.98"), "ios", 2)
    assert good.event_ts == dt.datetime(2026, 3, 1, 10, 0)
    wrong = out[1]
    assert (wrong.customer_id, wrong.amount, wrong.event_ts, wrong.device.os) == (None, None, None, None)
    assert wrong.items[0].copies is None and wrong.items[1] is None
    third = out[2]
    assert (third.event_id, third.customer_id, third.amount) == (None, None, Decimal("3.00"))
    assert third.event_ts == dt.datetime(2026, 3, 1, 10, 0)
    assert out[3].event_id == "été"
    assert out[3].event_ts == dt.datetime(2026, 3, 1, 10, 0)


def test_undecodable_rows_are_all_null(spark, records):
    rows = decode_json_payload(records, SCHEMA, carry=["offset"]).where("offset >= 4").collect()
    assert len(rows) == 4
    assert all(all(v is None for k, v in r.asDict().items() if k != "offset") for r in rows)


def test_zone_less_time_is_utc_in_any_session_zone(spark, records):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = decode_json_payload(records, SCHEMA, carry=["offset"]).where("offset = 2").select(F.unix_micros("event_ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == int(dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_other_formats_raise(records):
    with pytest.raises(ValueError, match="avro"):
        decode_json_payload(records, SCHEMA, "avro")


def test_lineage_after_payload(records):
    out = add_lineage(records.select("offset", "topic", "timestamp"))
    assert out.columns == ["offset", "kafka_topic", "row_insert_ts"]


def test_quarantine_reasons(records):
    good, bad = split_bad_payloads(records)
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert reasons == {2: "no_event_id", 4: "not_json", 5: "not_json", 6: "not_json", 7: "null_value"}
    assert good.count() == 3
    assert bad.where("offset = 4").first().raw == '{"event_id":"cut'


def test_issues(records):
    issues = payload_issue_rows(with_parsed_payload(records), SCHEMA, ["offset"])
    got = {(r.offset, r.field, r.issue) for r in issues.collect()}
    assert (2, "extra", "undeclared") in got
    assert {(1, "customer_id", "wrong_type"), (1, "amount", "wrong_type"), (1, "event_ts", "wrong_type")} <= got
    assert (2, "amount", "wrong_type") not in got
    assert not any(o >= 4 for o, _, _ in got)


def test_value_too_large_to_parse_raises(spark):
    large = spark.range(1).select(F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), 135_000_000), F.lit('"}')).alias("value"))
    with pytest.raises(Exception, match="too large to parse"):
        decode_json_payload(large, T.StructType.fromDDL("a string")).select(F.length("a")).collect()


def test_payload_is_parsed_once_and_not_in_the_generator(spark):
    # Made-up rows; the array field needs a higher-order function, which a generator interprets.
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.ArrayType(T.LongType()))])
    values = spark.createDataFrame([('{"a": 1, "b": [2, "x"]}',), ('{"a": 1} 2',), (None,)], "value string")
    decoded = decode_json_payload(values, schema)
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    generator = next(line for line in plan.splitlines() if "Generate" in line)
    assert "variant" not in generator
    assert [tuple(r) for r in decoded.collect()] == [(1, [2, None]), (None, None), (None, None)]
