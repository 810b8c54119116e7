"""Bounded training samples and hold-out rules for the text classifiers."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo ``folds`` (0 for a null id)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int) -> pa.Table:
    """At most ``per_class`` texts of label 0 and as many of label 1, on the driver.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the column
    ``label``. ``learn`` is a condition on ``doc_id`` that says which rows may be
    learnt from. Rows are chosen by a hash of their id, so every source and
    length has its share; null labels and ids are left out. The result has the
    columns ``text`` and ``label``, in hash order.
    """
    allowed = labels.where(F.col("doc_id").isNotNull() & learn).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = reduce(
        DataFrame.union,
        [allowed.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)],
    )
    # At most 2 * per_class rows of two numbers: a bounded broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(order.alias("spread"), "text", "label")
    return rows.toArrow().sort_by([("spread", "ascending"), ("label", "ascending")]).drop_columns(["spread"]).combine_chunks()


def one_array(column: pa.ChunkedArray) -> pa.Array:
    """The column as a single array, also when it has no chunk."""
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
