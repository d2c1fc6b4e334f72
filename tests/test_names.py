import pytest
from hypothesis import given
from hypothesis import strategies as st

from inflow.functions.names import map_columns, standardize_columns, standardize_name


def test_examples():
    assert standardize_name("Order ID") == "order_id"
    assert standardize_name("Unit-Price ($)") == "unitprice_"
    assert standardize_name("Größe") == "gre"
    assert standardize_name("﻿Payment ID") == "payment_id"
    assert standardize_name("a\tb") == "a\tb"
    assert standardize_name("a__b") == "a__b"


@given(st.text(max_size=30))
def test_idempotent(name):
    once = standardize_name(name)
    assert standardize_name(once) == once


def test_every_column_is_renamed(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Order ID", "Unit-Price ($)", "Mkt.Segment"])
    assert standardize_columns(df).columns == ["order_id", "unitprice_", "mktsegment"]


def test_clash_and_empty_raise(spark):
    with pytest.raises(ValueError, match="a-b"):
        standardize_columns(spark.createDataFrame([(1, 2)], ["a-b", "ab"]))
    with pytest.raises(ValueError, match="%%"):
        standardize_columns(spark.createDataFrame([(1,)], ["%%"]))


def test_mapping_all_at_once(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", "b", "store_id"])
    out = map_columns(df, {"b": "a", "a": "b", "Store ID": "store.id", "x": "missing.path"})
    assert out.columns == ["b", "a", "Store ID"]
    assert out.first()["b"] == 1


def test_mapping_clash_raises(spark):
    df = spark.createDataFrame([(1, 2)], ["a", "b"])
    with pytest.raises(ValueError):
        map_columns(df, {"b": "a"})
