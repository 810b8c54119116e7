"""Small hand-built warehouse folders for rule tests.

Every value in these tables is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from adsift.schemas import INPUT_SCHEMAS


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each table's rows with its declared schema; missing tables are empty."""
    folder = folder or tempfile.mkdtemp(prefix="adsift-tables-")
    for name, schema in INPUT_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def rows_of(df, order=None):
    df = df.orderBy(*order) if order else df
    return [tuple(r) for r in df.collect()]
