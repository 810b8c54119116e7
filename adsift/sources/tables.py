"""Readers for the warehouse tables, always with declared schemas.

``AuditTables`` opens each table lazily from one folder holding
``<name>.parquet`` files or directories. Fact tables are read once per
call and filtered by literal dates, so Catalyst pushes the date range into
the Parquet scan (row-group skipping, or partition pruning when the table is
stored partitioned by ``date``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.schemas import INPUT_SCHEMAS


def _exists(spark: SparkSession | None, path: str) -> bool:
    if spark is None:
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` or a
    ``<root>/<name>`` folder (such as a date-partitioned table). With a session,
    the check goes through the Hadoop file system, so remote roots work too."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if _exists(spark, candidate) or not _exists(spark, f"{root}/{name}"):
        return candidate
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name, spark))


def date_between(column: str | Column, start: dt.date, end: dt.date) -> Column:
    """Inclusive date filter on literal bounds (pushed down to the scan)."""
    col = F.col(column) if isinstance(column, str) else column
    return col.between(F.lit(start), F.lit(end))


def period_scan(df: DataFrame, start: dt.date, end: dt.date, column: str = "date") -> DataFrame:
    """Rows of a fact table whose ``column`` lies in ``[start, end]``."""
    return df.where(date_between(column, start, end))


class AuditTables:
    """The audit inputs of one warehouse folder, opened on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def optional(self, name: str) -> DataFrame:
        """Table ``name``, or an empty one where the folder lacks it."""
        if _exists(self.spark, table_path(self.root, name, self.spark)):
            return self.table(name)
        return self.spark.createDataFrame([], INPUT_SCHEMAS[name])

    @property
    def visits(self) -> DataFrame:
        return self.table("visits")

    @property
    def category_dim(self) -> DataFrame:
        return self.table("category_dim")

    @property
    def spend_daily(self) -> DataFrame:
        return self.table("spend_daily")

    @property
    def leads(self) -> DataFrame:
        return self.table("leads")

    @property
    def ads(self) -> DataFrame:
        return self.table("ads")

    @property
    def price_tiers(self) -> DataFrame:
        return self.table("price_tiers")

    @property
    def legacy_price_tiers(self) -> DataFrame:
        return self.table("legacy_price_tiers")

    @property
    def primary_ads(self) -> DataFrame:
        return self.table("primary_ads")

    @property
    def segment_effectiveness(self) -> DataFrame:
        return self.table("segment_effectiveness")

    @property
    def goals(self) -> DataFrame:
        return self.table("goals")

    @property
    def business_plan(self) -> DataFrame:
        return self.table("business_plan")

    @property
    def prior_saves(self) -> DataFrame:
        return self.table("prior_saves")
