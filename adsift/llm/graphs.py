"""Connected components of a graph that only exists as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``u, v``, one comparable type).

    Returns ``node`` and ``component``, the smallest node it can reach. Alternating
    star contractions need about as many rounds as the logarithm of the longest path;
    every round is two aggregations and joins, and ends with a checkpoint. Self
    links and repeated edges are harmless, and rows with a null end are ignored.
    """
    low, high = F.least("u", "v"), F.greatest("u", "v")
    found = edges.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    found = found.select(high.alias("u"), low.alias("v")).where("u != v").distinct().checkpoint()
    before = _fingerprint(found)
    while before[0]:
        # Every link moves down to the smallest neighbour of its lower end. The neighbours are
        # written first, so that a node with very many links can be split in the join.
        nearest = found.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        lower = found.join(nearest.select(F.col("u").alias("v"), "m"), "v", "left")
        found = lower.select("u", F.coalesce("m", "v").alias("v")).distinct()
        # Then a node and its lower neighbours move to the smallest of them.
        nearest = found.groupBy("u").agg(F.min("v").alias("m"))
        moved = found.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        found = nearest.select("u", F.col("m").alias("v")).union(moved).distinct().checkpoint()
        after = _fingerprint(found)
        if after == before:
            break
        before = after
    roots = found.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return found.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
