"""Schemas kept as Spark schema JSON, and their field listings."""

from __future__ import annotations

import json
import re
import sys

import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.functions.payload import json_kind, parse_payload


def schema_from_json(text: str | dict | None) -> T.StructType | None:
    """Parse a schema stored as Spark schema JSON (``StructType.jsonValue()``).

    ``None`` or empty text means "no declared schema".
    """
    if text is None or text == "":
        return None
    value = json.loads(text) if isinstance(text, str) else text
    schema = T.StructType.fromJson(value)
    return schema


def has_struct_column(schema: T.StructType) -> bool:
    """True when some top-level column is a struct (arrays do not count)."""
    return any(isinstance(f.dataType, T.StructType) for f in schema.fields)


FIELD_LISTING = "position int, field_name string, field_type string, nullable boolean"


def _fields_of(batches, key_col: str, schema_col: str):
    # Small per-batch helper: each stored schema document becomes one row per
    # top-level field, in declared order.
    for pdf in batches:
        rows = []
        for key, text in zip(pdf[key_col], pdf[schema_col]):
            schema = T.StructType.fromJson(json.loads(text))
            rows += [(key, i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
        yield pd.DataFrame(rows, columns=[key_col, "position", "field_name", "field_type", "nullable"])


def declared_fields(specs: DataFrame, key_col: str = "feed", schema_col: str = "schema_json") -> DataFrame:
    """One row per top-level field of each stored schema.

    Output: ``key_col, position, field_name, field_type, nullable``, where
    ``field_type`` is the short type form (``bigint``, ``decimal(7,2)``,
    ``array<string>``) and position counts from 1 in declared order.
    """
    stored = specs.where(F.col(schema_col).isNotNull()).select(key_col, schema_col)
    return stored.mapInPandas(
        lambda it: _fields_of(it, key_col, schema_col), f"{key_col} string, {FIELD_LISTING}"
    )


def _settled(dt: T.DataType) -> T.DataType:
    """``dt`` with the types a declared schema uses: numbers with a fraction as
    doubles, and text where no value was seen or values disagree."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _settled(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_settled(dt.elementType))
    if isinstance(dt, (T.DecimalType, T.FloatType)):
        return T.DoubleType()
    return T.StringType() if isinstance(dt, (T.NullType, T.VariantType)) else dt


def generated_schema(df: DataFrame, body_col: str) -> T.StructType:
    """A schema that fits the JSON objects in ``body_col``; other texts are left out.

    Whole numbers are ``bigint``, other numbers ``double``; a field with values of
    different kinds, or with nulls only, is text, and so are the elements of an array
    that is always empty. Fields are in alphabetical order.
    One aggregate merges the schemas of all texts; only the merged one, whose size is
    that of the schema, comes to the driver. ``.json()`` gives the stored form.
    """
    parsed = df.select(parse_payload(F.col(body_col)).alias("body")).where(json_kind(F.col("body")) == "OBJECT")
    merged = parsed.agg(F.schema_of_variant_agg("body")).first()[0]
    # Names that are no plain identifiers stand in backticks and stay as they are.
    ddl = re.sub(r"`(?:[^`]|``)*`|\bOBJECT(?=<)", lambda m: "STRUCT" if m[0] == "OBJECT" else m[0], merged)
    found = T.DataType.fromDDL(ddl)
    return _settled(found) if isinstance(found, T.StructType) else T.StructType()


def schema_paths(dt: T.DataType, path: str = "") -> list[tuple[str, str]]:
    """Path and type of every field below ``dt``, at any depth; ``[]`` marks the elements of an array."""
    if isinstance(dt, T.StructType):
        below = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in dt.fields]
    else:
        below = [(f"{path}[]", dt.elementType)] if isinstance(dt, T.ArrayType) else []
    found = []
    for name, kind in below:
        plain = {T.StructType: "struct", T.ArrayType: "array"}.get(type(kind), kind.simpleString())
        found += [(name, plain), *schema_paths(kind, name)]
    return found


# Functions here run in Python workers; shipping them by value means executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
