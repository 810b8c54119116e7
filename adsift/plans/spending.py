"""Spend reports: per campaign over the rolling window, per month and per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.dates import rolling_period
from adsift.functions.expressions import money_to_long
from adsift.operators.common import null_safe_join
from adsift.operators.spend import campaign_spend as spend_per_campaign
from adsift.plans.funnels import campaigns_from, rolling_rollup
from adsift.sources.tables import AuditTables, period_scan


def rolling_spend(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """Positive net spend per campaign over the rolling window."""
    period = rolling_period(as_of, config.lookback_days)
    return spend_per_campaign(period_scan(tables.spend_daily, period.start, period.end))


def campaign_spend(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Platform leads and net spend per campaign over the rolling window (positive only)."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    return rolling_spend(AuditTables(spark, root), as_of, config)


def month_spend(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """Positive net spend per month and campaign, history start through ``as_of``."""
    spend = period_scan(tables.spend_daily, config.history_start, as_of).withColumn(
        "month", F.trunc("date", "month")
    )
    return spend_per_campaign(spend, ["month"])


def monthly_spend(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Platform leads and net spend per month and campaign (positive only)."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    return month_spend(AuditTables(spark, root), as_of, config).select("month", "campaign", "lead", "spend")


def day_spend(tables: AuditTables, start: dt.date, end: dt.date) -> DataFrame:
    """Positive net spend per day and campaign over ``start``..``end``."""
    return spend_per_campaign(period_scan(tables.spend_daily, start, end), ["date"])


def daily_spend(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Platform leads and net spend per day and campaign (positive days only)."""
    start = as_date(start, config.history_start)
    end = as_date(end, DEFAULT_AS_OF)
    return day_spend(AuditTables(spark, root), start, end).select("date", "campaign", "lead", "spend")


def spend_traffic_reconciliation(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Traffic leads against platform leads and spend per campaign name, rolling window.

    Names are matched exactly (a null name is its own campaign), so names that
    differ only in case or spaces show up as separate one-sided rows.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    traffic = (
        campaigns_from(rolling_rollup(tables, as_of, config), [], 0)
        .groupBy("campaign")
        .agg(F.sum("total_lead").cast("bigint").alias("traffic_leads"), F.lit(True).alias("_in_traffic"))
    )
    period = rolling_period(as_of, config.lookback_days)
    platform = (
        period_scan(tables.spend_daily, period.start, period.end)
        .groupBy("campaign")
        .agg(
            F.sum(F.coalesce(F.col("lead_daily"), F.lit(0))).cast("bigint").alias("spend_leads"),
            money_to_long(F.sum(F.coalesce(F.col("spend"), F.lit(0)))).alias("spend"),
            F.lit(True).alias("_in_spend"),
        )
    )
    joined = null_safe_join(traffic, platform, ["campaign"], "full")
    return joined.select(
        "campaign",
        "traffic_leads",
        "spend_leads",
        "spend",
        F.when(F.col("_in_traffic") & F.col("_in_spend"), F.lit("both"))
        .when(F.col("_in_traffic"), F.lit("traffic_only"))
        .otherwise(F.lit("spend_only"))
        .alias("status"),
    )
