"""Versioned result tables that rewrite only what changed.

Layout under one root folder, per kind of result (``rolling``, ``monthly``,
``daily``, ``segments``)::

    <root>/<kind>/v000001/<table>/     the rows of a table that this version wrote
    <root>/<kind>/_committed/v000001   the version's listing, created last

A table may consist of parts, such as the days of a history. Its listing says which version
wrote each part. Parts that a run does not change stay where they are, so adding a day
to a history writes that day only. Readers see committed versions alone: a run that
fails or is stopped half way leaves the previous version in force. Listings are
read and written through the Hadoop file system, without a Spark job. Folders that an older
version wrote may still be in use and must not be deleted. A single writer per kind is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_SCHEMA = "version bigint, as_of date, run_time timestamp, tables array<string>"

#: In the files of a table in parts: the version that wrote the row.
WRITTEN_BY = "_version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reaches."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with its whole content at once; an existing file is an error."""
    folder, _, name = path.rpartition("/")
    fs, unfinished = _fs(spark, f"{folder}/.{name}.tmp")
    stream = fs.create(unfinished, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    target = _fs(spark, path)[1]
    if fs.exists(target) or not fs.rename(unfinished, target):
        raise FileExistsError(path)


@dataclass(frozen=True)
class Parts:
    """New rows of a table that is stored in parts, one per value of ``column``.

    ``replaces`` tells by its key (the value as text) whether a recorded part gives way.
    A replaced part without new rows disappears. The column must not be null.
    """

    rows: DataFrame
    column: str
    replaces: Callable[[str], bool]


class ResultStore:
    """Published result tables kept as numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker_dir(self, kind: str) -> str:
        return f"{self.root}/{kind}/_committed"

    def committed(self, kind: str) -> list[int]:
        names = _list_names(self.spark, self._marker_dir(kind))
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def latest_version(self, kind: str) -> int | None:
        versions = self.committed(kind)
        return versions[-1] if versions else None

    def _listing(self, kind: str, version: int | None = None) -> dict:
        """Run record and tables of a version (the latest by default); no tables without one."""
        version = version or self.latest_version(kind)
        if version is None:
            return {"tables": {}}
        return json.loads(_read_text(self.spark, f"{self._marker_dir(kind)}/v{version:06d}"))

    def versions(self, kind: str) -> DataFrame | None:
        """Run records (version, as_of, run_time, tables) of every committed version."""
        found = [(v, self._listing(kind, v)) for v in self.committed(kind)]
        rows = [
            (v, dt.date.fromisoformat(run["as_of"]), dt.datetime.fromisoformat(run["run_time"]), sorted(run["tables"]))
            for v, run in found
        ]
        return self.spark.createDataFrame(rows, RUN_SCHEMA) if rows else None

    def parts(self, kind: str, table: str) -> list[str]:
        """Keys of the latest version's parts of a table, in order; none without the table."""
        return sorted(self._listing(kind)["tables"].get(table, {}).get("parts", {}))

    def _folder(self, kind: str, version: int, table: str) -> str:
        return f"{self.root}/{kind}/v{version:06d}/{table}"

    def read(self, kind: str, table: str, only: Callable[[str], bool] | None = None) -> DataFrame | None:
        """The table of the latest committed version, or None without one.

        ``only`` chooses parts by key; folders that hold none of them are not even listed.
        """
        found = self._listing(kind)["tables"].get(table)
        if found is None:
            return None
        schema = T.StructType.fromJson(found["schema"])
        if "version" in found:
            return self.spark.read.schema(schema).parquet(self._folder(kind, found["version"], table))
        parts = {key: version for key, version in found["parts"].items() if only is None or only(key)}
        if not parts:
            return self.spark.createDataFrame([], schema)
        folders = [self._folder(kind, version, table) for version in sorted(set(parts.values()))]
        rows = self.spark.read.schema(T.StructType([*schema, T.StructField(WRITTEN_BY, T.LongType())])).parquet(*folders)
        # A folder may also hold days that a later version has replaced.
        current = F.create_map(*[F.lit(item) for pair in parts.items() for item in pair])
        return rows.where(current[F.col(found["column"]).cast("string")] == F.col(WRITTEN_BY)).drop(WRITTEN_BY)

    def _next_version(self, kind: str) -> int:
        """One above every version folder present, committed or left by a failed run."""
        names = _list_names(self.spark, f"{self.root}/{kind}")
        numbers = [int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit()]
        return max([0, *numbers, *self.committed(kind)]) + 1

    def _write(self, kind: str, version: int, name: str, table: DataFrame | Parts, before: dict) -> dict:
        """Write a table's new rows and return its entry in the version's listing."""
        path = self._folder(kind, version, name)
        if isinstance(table, DataFrame):
            table.write.mode("errorifexists").parquet(path)
            return {"schema": table.schema.jsonValue(), "version": version}
        if "version" in before:
            raise ValueError(f"{kind}/{name} was published whole and cannot be changed in parts")
        stamped = table.rows.withColumn(WRITTEN_BY, F.lit(version).cast("bigint"))
        stamped.write.mode("errorifexists").parquet(path)
        written = self.spark.read.schema(stamped.schema).parquet(path).select(F.col(table.column).cast("string")).distinct()
        kept = {key: v for key, v in before.get("parts", {}).items() if not table.replaces(key)}
        parts = kept | {row[0]: version for row in written.collect()}
        return {"schema": table.rows.schema.jsonValue(), "column": table.column, "parts": parts}

    def publish(self, kind: str, tables: dict[str, DataFrame | Parts], as_of: dt.date, keep: Sequence[str] = ()) -> int:
        """Write ``tables`` as a new version of ``kind``, then commit it.

        Tables given as ``Parts`` continue those of the latest version, and tables named in
        ``keep`` are taken over from it as they are. Every write goes to new paths; nothing
        already stored is replaced.
        """
        before = self._listing(kind)["tables"]
        version = self._next_version(kind)
        # The tables are independent Spark jobs; submit them together.
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            jobs = {n: pool.submit(self._write, kind, version, n, t, before.get(n, {})) for n, t in tables.items()}
        entries = {n: before[n] for n in keep if n in before} | {n: job.result() for n, job in jobs.items()}
        run = {"as_of": str(as_of), "run_time": dt.datetime.now(dt.timezone.utc).isoformat(), "tables": entries}
        _create_text(self.spark, f"{self._marker_dir(kind)}/v{version:06d}", json.dumps(run))
        return version
