"""Load raw session exports into a date-partitioned visits table.

The export is read with the declared nested schema (no inference) and a
file whose own schema differs is rejected before anything is written. The
table is written partitioned by ``date`` with dynamic partition overwrite,
so re-ingesting some dates replaces exactly those dates and later jobs read
only the dates they need. Rows are range-partitioned on (date, client,
session) into tasks of about ``target_file_bytes`` each, so a day is spread
over several files instead of one huge task, and each file holds one or a
few adjacent days.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsift.schemas import VISITS

#: Rows that one task sorts. Parquet packs sessions so well that the size of the files says little about it.
TASK_BYTES = 256 * 1024 * 1024
#: About what a session, and each category in it, takes in memory.
_ROW_BYTES, _CATEGORY_BYTES = 176, 64


def _strip_nullability(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_strip_nullability(t.elementType), True)
    if isinstance(t, T.MapType):
        return T.MapType(_strip_nullability(t.keyType), _strip_nullability(t.valueType), True)
    return t


def check_schema(spark: SparkSession, path: str, expected: T.StructType = VISITS) -> None:
    """Raise if any file at ``path`` lacks a declared column, has another one, or another type.

    Only the files' footers are read, several at a time. Files of one Parquet schema
    share one comparison.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def footer(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    files = spark.read.schema(expected).parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        one_of_each = dict(zip(pool.map(footer, map(unquote, files)), files))
    want = _strip_nullability(expected)
    for file in one_of_each.values():
        found = _strip_nullability(spark.read.parquet(unquote(file)).schema)
        if found != want:
            raise ValueError(f"schema of {file} differs from the declared visits schema: {found.simpleString()}")


def _input_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def _row_bytes(visits: DataFrame) -> int:
    """About what all rows take in memory."""
    categories = F.coalesce(F.greatest(F.size("category"), F.lit(0)), F.lit(0))
    return int(visits.agg(F.sum(_ROW_BYTES + _CATEGORY_BYTES * categories.cast("long"))).first()[0] or 0)


def ingest_visits(
    spark: SparkSession,
    source: str,
    target: str,
    target_file_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Write the visits export at ``source`` into ``target`` partitioned by date;
    return the stored table read back."""
    check_schema(spark, source)
    visits = spark.read.schema(VISITS).parquet(source)
    tasks = max(1, math.ceil(_input_bytes(spark, source) / target_file_bytes), math.ceil(_row_bytes(visits) / TASK_BYTES))
    laid_out = visits.repartitionByRange(tasks, "date", "client_id", "visit_id")
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(target)
    )
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The date-partitioned visits table, columns in declared order."""
    return spark.read.schema(VISITS).parquet(target).select(*[f.name for f in VISITS.fields])


def visit_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest the ``visits`` table of ``root``; without ``target`` into a new
    folder under the shared checkpoint folder."""
    from adsift.session import fresh_run_dir
    from adsift.sources.tables import table_path

    target = target or fresh_run_dir(spark, "visits")
    return ingest_visits(spark, table_path(root, "visits", spark), target)

