"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["invoice_lines", "extract_lines", "country_regions", "category_keywords"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(columns).collect()]


def rows_of_duck(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def assert_same(spark_df, con, sql: str, float_digits: int = 6, ignore=()):
    """Same columns (names, in order) and the same multiset of rows."""
    names, expected = rows_of_duck(con, sql)
    cols = [c for c in spark_df.columns if c not in ignore]
    assert cols == [c for c in names if c not in ignore], (cols, names)
    idx = [names.index(c) for c in cols]
    got = sorted((tuple(_norm(v, float_digits) for v in r) for r in rows_of_spark(spark_df, cols)), key=_key)
    exp = sorted((tuple(_norm(r[i], float_digits) for i in idx) for r in expected), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"\n got {g}\n exp {e}"
