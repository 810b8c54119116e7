"""Rolling campaign audit reports: detail table, CPL, KPI cards, networks, shares."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.expressions import campaign_network as network_of
from adsift.functions.expressions import ratio
from adsift.operators import audit
from adsift.plans.funnels import CELL, _min_dau, campaigns_from, rolling_figures, rolling_rollup
from adsift.plans.spending import rolling_spend
from adsift.schemas import FUNNEL_MEASURES
from adsift.sources.tables import AuditTables


def rolling_campaigns(
    tables: AuditTables, as_of: dt.date, min_dau: int, config: AuditConfig, campaigns: DataFrame | None = None
) -> DataFrame:
    """Rolling campaign funnel rows with dau >= ``min_dau`` (of ``campaigns`` when given)."""
    if campaigns is not None:
        return campaigns.where(F.col("dau") >= min_dau)
    return campaigns_from(rolling_rollup(tables, as_of, config), [], min_dau)


def rolling_detail(
    tables: AuditTables, as_of: dt.date, min_dau: int, config: AuditConfig, campaigns: DataFrame | None = None
) -> DataFrame:
    """Rolling campaign rows with spend, CR and CPL."""
    return audit.campaign_detail(
        rolling_campaigns(tables, as_of, min_dau, config, campaigns), rolling_spend(tables, as_of, config)
    )


def campaign_network(spark: SparkSession, root: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ad network of every paid (campaign, channel) seen in traffic, any date, bots included."""
    visits = AuditTables(spark, root).visits
    pairs = visits.where(F.col("channel").isin(list(config.channels))).select("campaign", "channel").distinct()
    return pairs.withColumn("network", network_of("campaign", "channel"))


def campaign_detail(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rolling campaign rows with CR, whole-campaign spend and cost per lead."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    return rolling_detail(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)


def vertical_average_cpl(
    tables: AuditTables, as_of: dt.date, config: AuditConfig, campaigns: DataFrame | None = None
) -> DataFrame:
    """Average CPL per audited vertical over rows with the configured audience floor."""
    floor = config.min_dau
    return audit.average_cpl(rolling_detail(tables, as_of, floor, config, campaigns), config.verticals, floor)


def average_cpl(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Average CPL per vertical over campaigns with enough audience and spend data."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    return vertical_average_cpl(AuditTables(spark, root), as_of, config)


def kpi_cards(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Headline figures per vertical: audiences, save, leads and average CPL."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    figures, campaigns = rolling_figures(tables, as_of, config)
    cells = audit.with_cell_saves(figures, tables.prior_saves)
    per_vertical = cells.groupBy("vertical").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in ("dau", "save", "dau_w_adview", "dau_w_lead", "total_lead")]
    )
    cpl = vertical_average_cpl(tables, as_of, config, campaigns).select("vertical", "avg_cpl")
    return per_vertical.join(cpl, "vertical", "left").select(
        "vertical", "dau", "save", "dau_w_adview", "dau_w_lead", "total_lead", "avg_cpl"
    )


def network_split(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rolling campaign rows totalled per vertical and ad network."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    detail = rolling_detail(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)
    return audit.network_split(detail)


def campaign_vertical_share(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Share of each campaign's rolling audience per vertical, warning below 0.3."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    rows = rolling_campaigns(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)
    return audit.vertical_share(rows).select("campaign", "vertical", "dau", "share", "inflated_cpl_warning")


def active_campaigns(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    excluded: Sequence[str] = (),
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Campaign rows shown in the audit table."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    rows = rolling_campaigns(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)
    return audit.active_campaigns(rows, excluded).select(*CELL, "campaign", *FUNNEL_MEASURES)


def rolling_campaigns_with_save(
    tables: AuditTables, as_of: dt.date, min_dau: int, config: AuditConfig, campaigns: DataFrame | None = None
) -> DataFrame:
    """Rolling campaign rows with the carried-forward save, in the published column order."""
    rows = rolling_campaigns(tables, as_of, min_dau, config, campaigns)
    return audit.carry_forward_campaigns(rows, tables.prior_saves, config.verticals).select(
        *CELL, "campaign", "dau", "save", "dau_w_adview", "dau_w_lead", "total_lead"
    )


def carry_forward_campaigns(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rolling campaign rows with the previous result's save copied by name."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    return rolling_campaigns_with_save(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)


def campaign_ranking(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    search: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Campaign rows ranked by audience within each vertical, optionally searched by name."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    rows = rolling_campaigns_with_save(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)
    return audit.rank_campaigns(rows, search).select(
        "vertical", "rank", "channel", "campaign", "dau", "save", "dau_w_adview", "dau_w_lead", "total_lead"
    )


def spend_coverage(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """How much of each vertical's rolling paid traffic the cost figures cover.

    CPL can only be computed for campaigns whose name has platform spend in
    the window. Per audited vertical: campaign rows (vertical, channel and
    campaign groups, no floor) and those with spend, their summed audience
    and leads, and the share of leads that comes from campaigns with spend.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    rows = rolling_campaigns(tables, as_of, 0, config)
    spent = rolling_spend(tables, as_of, config).select("campaign", F.lit(True).alias("_spent"))
    marked = rows.join(spent, "campaign", "left")
    has = F.col("_spent").isNotNull()
    per_vertical = marked.groupBy("vertical").agg(
        F.count(F.lit(1)).cast("bigint").alias("campaign_rows"),
        F.count_if(has).cast("bigint").alias("campaign_rows_with_spend"),
        F.sum("dau").cast("bigint").alias("dau"),
        F.sum(F.when(has, F.col("dau")).otherwise(0)).cast("bigint").alias("dau_with_spend"),
        F.sum("total_lead").cast("bigint").alias("total_lead"),
        F.sum(F.when(has, F.col("total_lead")).otherwise(0)).cast("bigint").alias("total_lead_with_spend"),
    )
    grid = spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in config.verticals])).alias("vertical"))
    filled = grid.join(per_vertical, "vertical", "left")
    counts = ["campaign_rows", "campaign_rows_with_spend", "dau", "dau_with_spend", "total_lead", "total_lead_with_spend"]
    return filled.select(
        "vertical",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        ratio("total_lead_with_spend", "total_lead").alias("lead_coverage"),
    )
