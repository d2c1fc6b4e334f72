import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from inflow.operators.flatten import explode_arrays, flatten_if_nested, flatten_nested, flatten_structs


def test_column_order(spark):
    df = spark.createDataFrame(
        [(1, {"x": 1, "y": {"z": 2}}, ["t"], {"k": 3})],
        "id int, a struct<x:int, y:struct<z:int>>, tags array<string>, b struct<k:int>",
    )
    out = flatten_nested(df)
    assert out.columns == ["id", "tags", "a_x", "b_k", "a_y_z"]
    assert [tuple(r) for r in out.collect()] == [(1, "t", 1, 3, 2)]


def test_sibling_arrays_multiply(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a", "b", "c"])], "id int, p array<int>, q array<string>")
    assert flatten_nested(df).count() == 6


def test_null_and_empty_keep_one_row(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, [], {"v": None}), (3, [7], {"v": 5})],
        "id int, arr array<int>, s struct<v:int>",
    )
    rows = sorted(tuple(r) for r in flatten_nested(df).collect())
    assert rows == [(1, None, None), (2, None, None), (3, 7, 5)]


def test_nested_arrays_and_maps(spark):
    df = spark.createDataFrame([(1, [[1, 2], [3]], {"k": 1})], "id int, a array<array<int>>, m map<string,int>")
    out = flatten_nested(df)
    assert out.count() == 3
    assert isinstance(out.schema["m"].dataType, T.MapType)


def test_name_clash_raises(spark):
    df = spark.createDataFrame([({"b": 1}, 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError, match="a_b"):
        flatten_nested(df)


def test_gate(spark):
    arrays_only = spark.createDataFrame([(1, ["x"])], "id int, tags array<string>")
    assert flatten_if_nested(arrays_only).schema == arrays_only.schema
    with_struct = spark.createDataFrame([({"a": 1}, ["x"])], "s struct<a:int>, tags array<string>")
    assert flatten_if_nested(with_struct).columns == ["tags", "s_a"]
    assert flatten_if_nested(with_struct, "never").columns == ["s", "tags"]
    with pytest.raises(ValueError):
        flatten_if_nested(with_struct, "sometimes")


def test_flatten_structs_once(spark):
    df = spark.createDataFrame(
        [(None, [1]), ({"id": 1, "region": {"code": "R"}}, [])],
        "store struct<id:int, region:struct<code:string>>, films array<int>",
    )
    out = flatten_structs(df)
    assert out.columns == ["films", "store_id", "store_region"]
    got = {r.store_id: r.store_region for r in out.collect()}
    assert got[None] is None and got[1].code == "R"


def test_explode_in_place(spark):
    df = spark.createDataFrame([(1, [1, 2], "x"), (2, None, "y"), (3, [], "z")], "id int, films array<int>, t string")
    out = explode_arrays(df, "films")
    assert out.columns == ["id", "films", "t"]
    assert out.count() == 4
    with pytest.raises(ValueError):
        explode_arrays(df, "t")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=3)), min_size=1, max_size=6))
def test_flatten_law(spark, arrays):
    rows = [(i, a, {"v": i} if i % 2 else None) for i, a in enumerate(arrays)]
    df = spark.createDataFrame(rows, "id int, a array<int>, s struct<v:int>")
    out = flatten_nested(df)
    assert not any(isinstance(f.dataType, (T.StructType, T.ArrayType)) for f in out.schema.fields)
    assert out.count() == sum(max(1, len(a or [])) for a in arrays)
    assert {r.id for r in out.collect()} == set(range(len(arrays)))
    assert flatten_nested(out).collect() == out.collect()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reshaping_adds_no_shuffle_or_python(spark, scratch):
    from inflow.functions.names import map_columns, standardize_columns

    path = f"{scratch}/nested"
    spark.createDataFrame(
        [(1, {"x": 1, "y": {"z": 2}}, ["t"], [{"k": 3}])],
        "id int, a struct<x:int, y:struct<z:int>>, tags array<string>, b array<struct<k:int>>",
    ).write.parquet(path)
    out = standardize_columns(map_columns(flatten_nested(spark.read.parquet(path)), {"A X": "a.x"}))
    plan = _physical(out)
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert out.columns == ["id", "tags", "a_x", "b_k", "a_y_z"]


def test_payload_decoding_adds_no_shuffle_or_python(spark, scratch):
    from inflow.functions.payload import decode_json_payload

    path = f"{scratch}/records"
    spark.createDataFrame([(bytearray(b'{"a": 1}'),)], "value binary").write.parquet(path)
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.ArrayType(T.StringType()))])
    plan = _physical(decode_json_payload(spark.read.parquet(path), schema))
    assert "Exchange" not in plan and "EvalPython" not in plan
