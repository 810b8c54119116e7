"""Exact copies by sorting the texts themselves.

Sampled splitters range-partition the rows by the normalised text: its first
characters, then its digest, then the id. Spark's external sort brings equal texts
next to each other, and neighbours are compared in full. A group of copies that
fills several partitions is cut by the splitters like any other range; its
parts are joined again through the first and last run of each partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

_PREFIX = 32


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    # A single space is left alone, which spares almost every replacement.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted partition, and mark its outer runs."""
    part, run, last, held = TaskContext.get().partitionId(), -1, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("content")
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.invert(pc.equal(texts[1:], texts[:-1])).to_numpy(zero_copy_only=False)
        new[0] = last is None or texts[0].as_py() != last
        last = texts[-1].as_py()
        runs = run + np.cumsum(new)
        run = int(runs[-1])
        if held is not None:
            yield _marked(*held, None)
        held = batch, part, new, runs
    if held is not None:
        yield _marked(*held, run)


def _marked(batch: pa.RecordBatch, part: int, new: np.ndarray, runs: np.ndarray, last: int | None) -> pa.RecordBatch:
    arrays = [
        batch.column("row"),
        batch.column("digest"),
        pa.array(np.full(len(runs), part, np.int32)),
        pa.array(runs),
        pa.array(new),
        pa.array((runs == 0) | (runs == last) if last is not None else runs == 0),
    ]
    return pa.RecordBatch.from_arrays(arrays, names=["row", "digest", "part", "run", "first", "outer"])


def mark_copies(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with its group of equal texts.

    Texts are equal when their ``normalised`` forms are. Returns ``columns`` (all by
    default), then ``text_sha256`` (of the normalised text), ``keep_id`` (the group's smallest
    ``doc_id``), ``group_size`` and ``kept``, which is true for one row of each group: one with
    ``keep_id``. These replace columns of the same name. Null ids come last in
    their group, and of rows that repeat an id and a text only one is kept.

    Needs a checkpoint folder: the sorted rows are written once.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept"]
    carried = [c for c in (columns or docs.columns) if c not in added]
    content = normalised(F.col("text"))
    keyed = docs.select(
        F.struct(*carried).alias("row"),
        F.col("doc_id").alias("id"),
        F.col("text").alias("content"),
        F.sha2(content, 256).alias("digest"),
        F.substring(content, 1, _PREFIX).alias("prefix"),
    )
    order = [F.col("prefix"), F.col("digest"), F.col("id").asc_nulls_last()]
    arranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    fields = [("part", IntegerType()), ("run", LongType()), ("first", BooleanType()), ("outer", BooleanType())]
    schema = StructType([keyed.schema["row"], keyed.schema["digest"], *[StructField(n, t) for n, t in fields]])
    rows = arranged.select("row", "digest", normalised(F.col("content")).alias("content")).mapInArrow(_runs, schema)
    rows = rows.withColumn("id", F.col("row.doc_id") if "doc_id" in carried else F.lit(None)).checkpoint()

    runs = rows.groupBy("part", "run").agg(
        F.min("id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.first("digest").alias("digest"),
        F.max("outer").alias("outer"),
    )
    groups = runs.where((F.col("group_size") > 1) | F.col("outer"))
    place = F.struct("part", "run")
    # At most two runs of each partition: a bounded broadcast.
    spanning = groups.where("outer").groupBy("digest").agg(
        F.min("keep_id").alias("whole_id"), F.sum("group_size").alias("whole_size"), F.min(place).alias("head")
    )
    joined = groups.join(F.broadcast(spanning.withColumn("outer", F.lit(True))), ["digest", "outer"], "left").select(
        "part",
        "run",
        F.coalesce("whole_id", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        F.coalesce(F.col("head") == place, F.lit(True)).alias("leads"),
    )
    return rows.join(joined, ["part", "run"], "left").select(
        "row.*",
        F.col("digest").alias("text_sha256"),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("first") & F.coalesce("leads", F.lit(True))).alias("kept"),
    )
