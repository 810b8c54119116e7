"""Comparison helpers for tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

import adsift.plans

SQL_DIR = Path(adsift.plans.__file__).parent
TABLES = (
    "visits category_dim spend_daily leads ads price_tiers legacy_price_tiers primary_ads "
    "segment_effectiveness goals business_plan prior_saves landing_pages"
).split()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def reference_rows(root: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(spark_df, ref_cols: list[str], ref_rows: list[tuple]) -> None:
    assert spark_df.columns == ref_cols, (spark_df.columns, ref_cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(ref_rows)
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:5]
