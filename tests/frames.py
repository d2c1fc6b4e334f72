"""Comparison of Spark results with DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "broker_records", "rental_rows", "rental_loaded", "film_rows", "api_calls",
    "api_responses", "landed_files", "feed_specs", "checkpoint_files",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v)


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    collected = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([tuple(r) for r in collected], columns=cols, dtype=object)
    return cols, rows(pdf)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cols, got = spark_rows(df)
    ref = con.execute(sql).df()
    assert list(ref.columns) == cols, f"columns {cols} != reference {list(ref.columns)}"
    want = rows(ref.astype(object).where(ref.notna(), None))
    assert len(got) == len(want), f"{len(got)} rows != reference {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} differing rows, first: {diff[0]}"
