"""Flattening of generated nested schemas compared with a plain-Python
statement of the rules: leftmost complex column first, struct children
appended at the end, arrays exploded in place, one null row for null or
empty arrays and null structs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from inflow.operators.flatten import flatten_nested

leaf = st.just(T.LongType())


def types(depth):
    if depth == 0:
        return leaf
    sub = types(depth - 1)
    return st.one_of(
        leaf,
        st.builds(T.ArrayType, sub),
        st.lists(sub, min_size=1, max_size=2).map(lambda ts: T.StructType([T.StructField(f"f{i}", t) for i, t in enumerate(ts)])),
    )


schemas = st.lists(types(2), min_size=1, max_size=3).map(
    lambda ts: T.StructType([T.StructField(f"c{i}", t) for i, t in enumerate(ts)])
)


def values(dt, draw):
    if draw(st.integers(0, 5)) == 0:
        return None
    if isinstance(dt, T.ArrayType):
        return [values(dt.elementType, draw) for _ in range(draw(st.integers(0, 2)))]
    if isinstance(dt, T.StructType):
        return tuple(values(f.dataType, draw) for f in dt.fields)
    return draw(st.integers(0, 9))


def python_flatten(fields, rows):
    fields = list(fields)
    while True:
        idx = next((i for i, (_, t) in enumerate(fields) if isinstance(t, (T.StructType, T.ArrayType))), None)
        if idx is None:
            return [n for n, _ in fields], rows
        name, t = fields[idx]
        if isinstance(t, T.StructType):
            kids = t.fields
            fields = fields[:idx] + fields[idx + 1 :] + [(f"{name}_{k.name}", k.dataType) for k in kids]
            rows = [r[:idx] + r[idx + 1 :] + (tuple(None for _ in kids) if r[idx] is None else tuple(r[idx])) for r in rows]
        else:
            fields[idx] = (name, t.elementType)
            rows = [r[:idx] + (e,) + r[idx + 1 :] for r in rows for e in (r[idx] or [None])]


@settings(max_examples=15, deadline=None)
@given(st.data())
def test_flatten_matches_the_rules(spark, data):
    schema = data.draw(schemas)
    rows = [tuple(values(f.dataType, data.draw) for f in schema.fields) for _ in range(data.draw(st.integers(1, 4)))]
    out = flatten_nested(spark.createDataFrame(rows, schema))
    cols, want = python_flatten([(f.name, f.dataType) for f in schema.fields], rows)
    assert out.columns == cols
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r) for r in out.collect()), key=key) == sorted(want, key=key)
