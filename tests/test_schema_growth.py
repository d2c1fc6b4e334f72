"""Schemas found in recorded bodies, and event tables whose schema grows."""

from dataclasses import replace

import pytest
from pyspark.sql import types as T
from inflow.functions.schema import generated_schema, schema_from_json, schema_paths

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_generated_schema_settles_kinds(spark):
    bodies = [
        '{"n": 1, "x": 1, "list": [{"k": 1}, {"k": "s"}], "none": null, "OBJECT": {"a b": true}}',
        '{"n": 2, "x": 2.0, "mixed": 1}', '{"mixed": {"below": 1}}', "[1]", '{"cut": ', "", None, '{"n": 3} tail',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    schema = generated_schema(df, "body")
    assert dict(schema_paths(schema)) == {
        "n": "bigint", "x": "double", "list": "array", "list[]": "struct", "list[].k": "string", "none": "string",
        "OBJECT": "struct", "OBJECT.a b": "boolean", "mixed": "string",
    }
    assert schema_from_json(schema.json()) == schema
    assert generated_schema(df.limit(0), "body") == T.StructType()
