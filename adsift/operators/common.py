"""Small physical-planning helpers used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else (cond & c)
    joined = left.join(renamed, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` without moving all rows into one task.

    Rows are range-partitioned and sorted on the order keys, each partition
    counts its rows, and a running sum over the (few) partition counts gives
    every partition its offset. The sorted frame is checkpointed so both
    passes see the same partitioning.
    """
    # A hash of the whole row breaks ties, so a large group of equal keys can
    # still be split across range partitions (ties may take either order).
    keys = [*order, F.xxhash64(*[F.col(c) for c in df.columns]).asc()]
    sorted_df = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id holds the partition id in its upper bits and
    # the row's position within the partition in the lower 33 bits.
    sorted_df = sorted_df.withColumn("__pos", F.col("__row") - F.shiftleft(F.col("__part").cast("bigint"), 33))
    counts = sorted_df.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__part", "__offset")
    # One row per partition: a bounded broadcast.
    ranked = sorted_df.join(F.broadcast(offsets), "__part")
    return ranked.withColumn(rank_col, (F.col("__offset") + F.col("__pos") + 1).cast("int")).drop(
        "__part", "__row", "__pos", "__offset"
    )
