"""Strict payload decoding compared with a plain-Python statement of the rules
on generated payloads."""

import decimal
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from inflow.functions.payload import decode_json_payload

SCHEMA = T.StructType(
    [
        T.StructField("s", T.StringType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("l", T.LongType()),
        T.StructField("d", T.DecimalType(9, 2)),
        T.StructField("f", T.DoubleType()),
        T.StructField("b", T.BooleanType()),
        T.StructField("o", T.StructType([T.StructField("x", T.StringType())])),
        T.StructField("a", T.ArrayType(T.LongType())),
    ]
)

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**70), 2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=5),
)
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["x", "y"]), inner, max_size=2)), max_leaves=6)
payloads = st.dictionaries(st.sampled_from(["s", "i", "l", "d", "f", "b", "o", "a", "zz"]), values, max_size=8)


def expected(v, dt):
    if v is None:
        return None
    if isinstance(dt, T.StringType):
        return v if isinstance(v, str) else None
    if isinstance(dt, (T.IntegerType, T.LongType)):
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        lim = 2**31 if isinstance(dt, T.IntegerType) else 2**63
        return v if -lim <= v < lim else None
    if isinstance(dt, T.DecimalType):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        q = decimal.Decimal(repr(v) if isinstance(v, float) else v).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return q if abs(q) < decimal.Decimal("10000000") else None
    if isinstance(dt, T.DoubleType):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if isinstance(dt, T.BooleanType):
        return v if isinstance(v, bool) else None
    if isinstance(dt, T.StructType):
        return (expected(v.get("x"), T.StringType()),) if isinstance(v, dict) else None
    if isinstance(dt, T.ArrayType):
        return tuple(expected(e, dt.elementType) for e in v) if isinstance(v, list) else None


def normal(v):
    if isinstance(v, T.Row):
        return tuple(normal(x) for x in v)
    if isinstance(v, list):
        return tuple(normal(x) for x in v)
    if isinstance(v, float):
        return round(v, 3)
    return v


@settings(max_examples=12, deadline=None)
@given(st.lists(payloads, min_size=1, max_size=20))
def test_decoding_follows_json_kinds(spark, docs):
    rows = [(i, bytearray(json.dumps(d).encode())) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "id int, value binary")
    got = {r.id: r for r in decode_json_payload(df, SCHEMA, carry=["id"]).collect()}
    for i, d in enumerate(docs):
        want = tuple(normal(expected(d.get(f.name), f.dataType)) for f in SCHEMA.fields)
        have = tuple(normal(got[i][f.name]) for f in SCHEMA.fields)
        assert have == want, (d, have, want)
