"""Comparing Spark results with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "medical_claims",
    "pharmacy_claims",
    "ndc_codes",
    "diagnosis_codes",
    "member_accounts",
    "chat_inquiries",
]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(df, con, sql: str, digits: int = 6) -> int:
    """Assert the DataFrame and the SQL result hold the same rows with the same multiplicity."""
    got_rows = [tuple(r) for r in df.collect()]
    want_rows = con.sql(sql).fetchall()
    got, want = normalise(got_rows, digits), normalise(want_rows, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: spark={len(got_rows)} duckdb={len(want_rows)}\nmissing={missing}\nextra={extra}"
        )
    return len(got_rows)
