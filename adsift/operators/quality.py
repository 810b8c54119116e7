"""Data-quality audits of the inputs: what silently drops out of the funnels.

Each check aggregates before it joins: distinct texts, keys and dates are
few compared to the rows that carry them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.functions.expressions import category_number, is_decimal_integer_text, is_paid_human
from adsift.operators.common import null_safe_join


def unmapped_category_ids(visits: DataFrame, category_dim: DataFrame) -> DataFrame:
    """Category texts that map to no audited vertical, with touches and leads lost."""
    per_text = (
        visits.select(F.explode("category").alias("t"))
        .select(F.col("t.category_id").alias("category_id"), F.col("t.lead_count").alias("lead_count"))
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("touches"),
            F.coalesce(F.sum("lead_count"), F.lit(0)).cast("bigint").alias("total_lead"),
        )
    )
    dim = category_dim.groupBy("category").agg(
        F.max(F.col("vertical").isNotNull()).alias("has_vertical")
    )
    parsed = per_text.withColumn("number", category_number("category_id"))
    joined = parsed.join(dim, parsed["number"] == dim["category"], "left")
    reason = (
        F.when(F.col("category_id").isNull(), F.lit("missing"))
        .when(~is_decimal_integer_text("category_id"), F.lit("not_integer"))
        .when(F.col("category").isNull(), F.lit("unknown_category"))
        .when(~F.col("has_vertical"), F.lit("no_vertical"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("category_id", "touches", "total_lead", "reason")
    )


def duplicate_session_keys(visits: DataFrame) -> DataFrame:
    """Session keys on two or more rows: copies and distinct row variants.

    Rows are first counted per key, shuffling only the three key columns.
    Only rows whose key repeats (a small share) are then counted per
    distinct row; adaptive execution broadcasts the repeated keys when their
    runtime size allows. Both counts aggregate map-side first, so a key with
    very many rows or variants is reduced before any exchange.
    """
    key = ["client_id", "visit_id", "date"]
    others = [c for c in visits.columns if c not in key]
    repeated = (
        visits.groupBy(*key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )
    rows = null_safe_join(visits, repeated.select(*key), key, "left_semi")
    variants = (
        rows.groupBy(*key, *others)
        .agg(F.lit(1).alias("_one"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("variants"))
    )
    return null_safe_join(repeated, variants, key, "inner").select(*key, "copies", "variants")


def lead_attribution(leads: DataFrame, visits: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Each lead row's outcome: paid session, unpaid session only, or no session."""
    key = ["client_id", "visit_id", "date"]
    sessions = visits.groupBy(*key).agg(
        F.max(F.coalesce(is_paid_human(channels), F.lit(False))).alias("paid")
    )
    # One row per session key on each side before the join, whatever the repetition.
    lead_keys = leads.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    joined = lead_keys.join(sessions, key, "left")
    outcome = (
        F.when(F.col("paid"), F.lit("paid"))
        .when(F.col("paid").isNotNull(), F.lit("unpaid"))
        .otherwise(F.lit("no_session"))
    )
    counts = joined.groupBy(outcome.alias("outcome")).agg(F.sum("n").cast("bigint").alias("leads"))
    grid = leads.sparkSession.range(1).select(
        F.explode(F.array(F.lit("paid"), F.lit("unpaid"), F.lit("no_session"))).alias("outcome")
    )
    return grid.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads")
    )


def day_gaps(visits_in_range: DataFrame, touch_dates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Dates in start..end with no sessions, or sessions but no audited paid touch."""
    days = visits_in_range.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    )
    seen = visits_in_range.groupBy("date").agg(F.lit(True).alias("has_visits"))
    touched = touch_dates.select("date").distinct().withColumn("has_touch", F.lit(True))
    flagged = days.join(seen, "date", "left").join(touched, "date", "left")
    reason = (
        F.when(F.col("has_visits").isNull(), F.lit("no_visits"))
        .when(F.col("has_touch").isNull(), F.lit("no_paid_touches"))
    )
    return flagged.select("date", reason.alias("reason")).where(F.col("reason").isNotNull())


def freshness(source: str, df: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest date on or before as_of, its row count and the lag in days."""
    per_day = df.where(F.col("date") <= F.lit(as_of)).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    latest = per_day.agg(F.max("date").alias("latest_date"), F.max_by("n", "date").alias("latest_rows"))
    return latest.select(
        F.lit(source).alias("source"),
        "latest_date",
        F.col("latest_rows").cast("bigint").alias("latest_rows"),
        F.datediff(F.lit(as_of), F.col("latest_date")).cast("int").alias("lag_days"),
    )


def name_variants(names: DataFrame) -> DataFrame:
    """Names equal after trimming white space and lower-casing, with their raw variants."""
    normalized = F.lower(F.regexp_replace("name", r"^\s+|\s+$", ""))
    distinct = names.where(F.col("name").isNotNull()).distinct()
    grouped = distinct.groupBy(normalized.alias("normalized")).agg(
        F.array_sort(F.collect_list("name")).alias("variants"),
        F.count(F.lit(1)).cast("bigint").alias("variant_count"),
    )
    return grouped.where(F.col("variant_count") >= 2)


def repeated_keys(lookup: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys of ``df`` on two or more rows; conflicting when other columns differ."""
    others = [c for c in df.columns if c not in key]
    distinct_rest = F.count_distinct(F.struct(*others)) if others else F.lit(1)
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"), distinct_rest.alias("variants")
    )
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return per_key.where(F.col("copies") >= 2).select(
        F.lit(lookup).alias("lookup"),
        text.alias("key"),
        "copies",
        (F.col("variants") > 1).alias("conflicting"),
    )
