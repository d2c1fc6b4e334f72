"""Column naming: standardization and user mappings.

Both work on the schema only, so they cost one projection and no data pass.
Renames are applied all at once with ``toDF``; sequential renames would let a
swap of two names or a chain of renames cascade.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

# Characters kept by standardization: ASCII letters, digits, underscore and white space.
_NOT_STANDARD = re.compile(r"[^_a-zA-Z0-9\s]")


def standardize_name(name: str) -> str:
    """Lower-case, turn each space into ``_`` and drop every other character
    that is not an ASCII letter, digit, underscore or white space."""
    return _NOT_STANDARD.sub("", name.lower().replace(" ", "_"))


def standardize_columns(df: DataFrame) -> DataFrame:
    """Standardize every column name of ``df``.

    Raises ``ValueError`` naming the columns when a result is empty or when two
    columns end up with the same name (compared case-insensitively, as Spark
    resolves names).
    """
    old = df.columns
    new = [standardize_name(c) for c in old]
    empty = [o for o, n in zip(old, new) if n == ""]
    if empty:
        raise ValueError(f"standardized name is empty for columns {empty!r}")
    _raise_on_clash(old, new)
    if new == old:
        return df
    return df.toDF(*new)


def map_columns(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Rename columns from ``{new_name: "old.dotted.path"}``.

    A dotted source path names the column that flattening produced, so dots
    are read as underscores. Unmapped columns keep their names and sources
    that are not present are ignored. All renames happen at once.
    """
    if not mapping:
        return df
    by_source = {}
    for new_name, source in mapping.items():
        by_source[source.replace(".", "_")] = new_name
    old = df.columns
    new = [by_source.get(c, c) for c in old]
    _raise_on_clash(old, new)
    if new == old:
        return df
    return df.toDF(*new)


def _raise_on_clash(old: list[str], new: list[str]) -> None:
    seen: dict[str, str] = {}
    for o, n in zip(old, new):
        key = n.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {o!r} would both be named {n!r}")
        seen[key] = o
