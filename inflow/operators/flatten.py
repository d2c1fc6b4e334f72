"""Flattening of nested records into flat rows.

Rules (kept stable because mapping files and downstream tables depend on them):

* the leftmost struct or array column is handled next;
* a struct is replaced by one ``parent_child`` column per field, appended at
  the end of the column list;
* an array is exploded in place, under the same name, one row per element;
  null and empty arrays keep one row holding null (``explode_outer``), so no
  parent row is ever lost; sibling arrays multiply; there is no position column;
* maps, and whatever they contain, are left as they are.

The whole sequence of steps is derived from the schema on the driver; the
data sees only projections and ``Generate`` nodes that Catalyst pipelines
inside one stage, so flattening never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.functions.schema import has_struct_column


def quote(name: str) -> str:
    """Back-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def _is_complex(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StructType, T.ArrayType))


def _check_free(names: list[str], new_names: Iterable[str], parent: str) -> None:
    taken = {n.lower(): n for n in names}
    for n in new_names:
        if n.lower() in taken:
            raise ValueError(f"flattening {parent!r} produces {n!r}, which clashes with column {taken[n.lower()]!r}")
        taken[n.lower()] = n


def _expand_struct(df: DataFrame, fields: list[tuple[str, T.DataType]], idx: int):
    name, dt = fields[idx]
    children = [(f"{name}_{c.name}", c.name, c.dataType) for c in dt.fields]
    rest = fields[:idx] + fields[idx + 1 :]
    _check_free([n for n, _ in rest], [c[0] for c in children], name)
    exprs = [col(n) for n, _ in rest] + [col(name).getField(child).alias(new) for new, child, _ in children]
    return df.select(*exprs), rest + [(new, cdt) for new, _, cdt in children]


def _explode_array(df: DataFrame, fields: list[tuple[str, T.DataType]], idx: int):
    name, dt = fields[idx]
    exprs = [F.explode_outer(col(n)).alias(n) if i == idx else col(n) for i, (n, _) in enumerate(fields)]
    out = list(fields)
    out[idx] = (name, dt.elementType)
    return df.select(*exprs), out


def flatten_nested(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Flatten ``df`` completely: repeat struct expansion and array explosion
    until no struct or array column remains.

    ``keep`` names columns (by their flattened name) to leave nested, for
    callers who must avoid the row multiplication of sibling arrays.
    Raises ``ValueError`` when an expanded name clashes with another column.
    """
    keep = {k.lower() for k in keep}
    fields = [(f.name, f.dataType) for f in df.schema.fields]
    while True:
        idx = next(
            (i for i, (n, dt) in enumerate(fields) if _is_complex(dt) and n.lower() not in keep),
            None,
        )
        if idx is None:
            return df
        if isinstance(fields[idx][1], T.StructType):
            df, fields = _expand_struct(df, fields, idx)
        else:
            df, fields = _explode_array(df, fields, idx)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Expand each top-level struct once into ``parent_child`` columns appended
    at the end, in column order; arrays and deeper structs stay as they are."""
    fields = [(f.name, f.dataType) for f in df.schema.fields]
    structs = [n for n, dt in fields if isinstance(dt, T.StructType)]
    for name in structs:
        idx = next(i for i, (n, _) in enumerate(fields) if n == name)
        df, fields = _expand_struct(df, fields, idx)
    return df


def explode_arrays(df: DataFrame, column: str) -> DataFrame:
    """One row per element of array ``column``, in place and under the same
    name; a null or empty array keeps one row holding null."""
    fields = [(f.name, f.dataType) for f in df.schema.fields]
    idx = next((i for i, (n, _) in enumerate(fields) if n == column), None)
    if idx is None:
        raise ValueError(f"no column {column!r} in {df.columns}")
    if not isinstance(fields[idx][1], T.ArrayType):
        raise ValueError(f"column {column!r} is {fields[idx][1].simpleString()}, not an array")
    out, _ = _explode_array(df, fields, idx)
    return out


def flatten_if_nested(df: DataFrame, mode: str = "auto") -> DataFrame:
    """Flatten according to ``mode``.

    ``auto`` flattens only when a top-level column is a struct (a frame whose
    only nesting is arrays stays as it is); ``always`` and ``never`` force it.
    """
    if mode == "never":
        return df
    if mode == "always":
        return flatten_nested(df)
    if mode == "auto":
        return flatten_nested(df) if has_struct_column(df.schema) else df
    raise ValueError(f"unknown flatten mode {mode!r}; expected 'auto', 'always' or 'never'")
