"""Input quality reports: unmapped categories, duplicate sessions, lead
attribution, gaps in the history, source freshness, name variants and
repeated lookup keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, PROPERTY_CATEGORY_RANGE, AuditConfig, as_date
from adsift.functions.dates import week_period
from adsift.operators import health, quality
from adsift.operators.funnel import audited, paid_touches
from adsift.sources.tables import AuditTables, period_scan

DEFAULT_WEEK_END = dt.date(2026, 8, 16)


def category_id_quality(spark: SparkSession, root: str) -> DataFrame:
    """Category texts in sessions that map to no vertical, with the traffic lost."""
    tables = AuditTables(spark, root)
    return quality.unmapped_category_ids(tables.visits, tables.category_dim)


def visit_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Session keys on more than one row: exact copies versus conflicting rows."""
    return quality.duplicate_session_keys(AuditTables(spark, root).visits)


def lead_attribution_quality(
    spark: SparkSession, root: str, week_end: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """How the week's property leads attribute: paid, unpaid only, or no session."""
    week = week_period(as_date(week_end, DEFAULT_WEEK_END))
    tables = AuditTables(spark, root)
    low, high = PROPERTY_CATEGORY_RANGE
    leads = period_scan(tables.leads, week.start, week.end).where(F.col("category").between(low, high))
    visits = period_scan(tables.visits, week.start, week.end)
    return quality.lead_attribution(leads, visits, config.channels)


def daily_gap_detection(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Days without sessions, or without audited paid touches, in start..end."""
    start = as_date(start, config.history_start)
    end = as_date(end, DEFAULT_AS_OF - dt.timedelta(days=1))
    tables = AuditTables(spark, root)
    visits = period_scan(tables.visits, start, end).select("date")
    touches = audited(
        paid_touches(tables.visits, tables.category_dim, start, end, config, keep=("date", "client_id", "channel", "campaign")),
        config.verticals,
    )
    return quality.day_gaps(visits, touches, start, end)


def source_freshness(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Latest loaded date of each fact source and its lag behind the run date."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    parts = [
        quality.freshness(name, tables.table(name).select("date"), as_of)
        for name in ("visits", "leads", "spend_daily")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def campaign_name_variants(spark: SparkSession, root: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Campaign names that differ only in case or surrounding white space."""
    tables = AuditTables(spark, root)
    traffic = tables.visits.where(F.col("channel").isin(list(config.channels))).select(
        F.col("campaign").alias("name")
    )
    platform = tables.spend_daily.select(F.col("campaign").alias("name"))
    return quality.name_variants(traffic.unionByName(platform))


def lookup_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys in the lookup tables, which multiply joined rows."""
    tables = AuditTables(spark, root)
    parts = [
        quality.repeated_keys("category_dim", tables.category_dim, ["category"]),
        quality.repeated_keys("price_tiers", tables.price_tiers, ["city_id", "category", "ad_type"]),
        quality.repeated_keys("legacy_price_tiers", tables.legacy_price_tiers, ["city_name", "ad_type", "category"]),
        quality.repeated_keys("primary_ads", tables.primary_ads, ["ad_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def supply_demand_health(spark: SparkSession, root: str) -> DataFrame:
    """Whether each vertical's supply-demand ratios pass, so that weak results are not blamed on traffic alone."""
    return health.supply_demand_health(AuditTables(spark, root).table("supply_demand"))
