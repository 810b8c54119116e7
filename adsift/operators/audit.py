"""Campaign audit measures built from campaign funnel rows and spend.

Campaign rows are aggregates (bounded by the number of campaigns, not by
traffic), so windows partitioned by campaign or vertical here work on small
groups. Spend is never divided across verticals: a campaign shown in two
verticals or channels carries its whole spend on each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.functions.expressions import campaign_network, ratio, vertical_rank
from adsift.operators.common import null_safe_join


def campaign_detail(campaigns: DataFrame, spend: DataFrame) -> DataFrame:
    """Campaign rows with spend (exact-name match; null never matches), CR and CPL."""
    s = spend.select("campaign", F.col("spend"), F.col("lead").alias("spend_leads"))
    joined = campaigns.join(s, "campaign", "left")
    return joined.select(
        "vertical",
        "channel",
        "campaign",
        "dau",
        "dau_w_lead",
        "total_lead",
        ratio("dau_w_lead", "dau").alias("cr"),
        "spend",
        "spend_leads",
        ratio("spend", "total_lead").alias("cpl"),
        ratio("spend", "spend_leads").alias("cpl_platform"),
    )


def average_cpl(detail: DataFrame, verticals: Sequence[str], min_dau: int) -> DataFrame:
    """Spend over leads per vertical, each campaign's spend counted once."""
    rows = detail.where((F.col("dau") >= min_dau) & F.col("spend").isNotNull())
    per_campaign = rows.groupBy("vertical", "campaign").agg(
        F.max("spend").alias("spend"), F.sum("total_lead").alias("total_lead")
    )
    per_vertical = per_campaign.groupBy("vertical").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("spend").alias("spend"),
        F.sum("total_lead").alias("total_lead"),
    )
    grid = detail.sparkSession.range(1).select(F.explode(F.array(*[F.lit(v) for v in verticals])).alias("vertical"))
    filled = grid.join(per_vertical, "vertical", "left")
    return filled.select(
        "vertical",
        F.coalesce("campaigns", F.lit(0)).cast("bigint").alias("campaigns"),
        F.coalesce("spend", F.lit(0)).cast("bigint").alias("spend"),
        F.coalesce("total_lead", F.lit(0)).cast("bigint").alias("total_lead"),
        ratio("spend", "total_lead").alias("avg_cpl"),
    )


def campaign_saves(prior_saves: DataFrame, verticals: Sequence[str]) -> DataFrame:
    """Previous ``save`` per campaign name: the last row in vertical order, then position."""
    rows = prior_saves.where((F.col("level") == "campaign") & F.col("vertical").isin(list(verticals)))
    order = F.struct(vertical_rank(verticals).alias("r"), F.col("position").alias("p"))
    return rows.groupBy("campaign").agg(F.max_by("save", order).alias("save"))


def summary_saves(prior_saves: DataFrame) -> DataFrame:
    """Previous ``save`` per vertical and channel cell."""
    return (
        prior_saves.where(F.col("level") == "summary")
        .groupBy("vertical", "channel")
        .agg(F.max("save").alias("prior_save"))
    )


def with_cell_saves(cells: DataFrame, prior_saves: DataFrame) -> DataFrame:
    """Funnel cells plus ``save``: the previous value, 0 for cells without touches now."""
    joined = cells.join(summary_saves(prior_saves), ["vertical", "channel"], "left")
    return joined.withColumn(
        "save",
        F.when(F.col("has_touches"), F.coalesce(F.col("prior_save"), F.lit(0))).otherwise(F.lit(0)).cast("bigint"),
    ).drop("prior_save")


def carry_forward_campaigns(campaigns: DataFrame, prior_saves: DataFrame, verticals: Sequence[str]) -> DataFrame:
    """Campaign rows plus the stale ``save`` copied by campaign name (null matches null)."""
    joined = null_safe_join(campaigns, campaign_saves(prior_saves, verticals), ["campaign"], "left")
    return joined.withColumn("save", F.coalesce(F.col("save"), F.lit(0)).cast("bigint"))


def vertical_share(campaigns: DataFrame, warn_below: float = 0.3) -> DataFrame:
    """Share of each campaign's audience per vertical (channels summed)."""
    per_vertical = campaigns.groupBy("campaign", "vertical").agg(F.sum("dau").cast("bigint").alias("dau"))
    total = F.sum("dau").over(Window.partitionBy("campaign"))
    shared = per_vertical.withColumn("share", ratio(F.col("dau"), total))
    return shared.withColumn("inflated_cpl_warning", F.col("share") < warn_below)


def campaign_exclusions(rows: DataFrame, excluded: Sequence[str] = (), name_pattern: str = "install") -> DataFrame:
    """Rows minus listed campaign names (exact) and names containing ``name_pattern``
    in lower case (app-install campaigns). A null name is never excluded."""
    name = F.col("campaign")
    dropped = name.isNotNull() & (
        (name.isin(list(excluded)) if excluded else F.lit(False)) | F.lower(name).contains(name_pattern)
    )
    return rows.where(~dropped)


def active_campaigns(
    campaigns: DataFrame,
    excluded: Sequence[str] = (),
    name_pattern: str = "install",
    min_share: float = 0.5,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Campaign rows minus excluded names, app-install names and minority verticals.

    A vertical's share of a campaign is taken within each value of ``keys`` (such as a period).
    """
    here = F.sum("dau").over(Window.partitionBy(*keys, "campaign", "vertical"))
    everywhere = F.sum("dau").over(Window.partitionBy(*keys, "campaign"))
    rows = campaign_exclusions(campaigns.withColumn("share", ratio(here, everywhere)), excluded, name_pattern)
    return rows.where(~F.coalesce(F.col("share") < min_share, F.lit(False))).drop("share")


def rank_campaigns(rows: DataFrame, search: str | None = None) -> DataFrame:
    """Campaign rows numbered per vertical by dau, Display first on ties, then name."""
    if search is not None:
        rows = rows.where(F.lower(F.col("campaign")).contains(search.lower()))
    order = Window.partitionBy("vertical").orderBy(
        F.col("dau").desc(),
        F.when(F.col("channel") == "Display", 0).otherwise(1),
        F.col("channel").asc(),
        F.col("campaign").asc_nulls_last(),
    )
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def with_network(rows: DataFrame) -> DataFrame:
    """Rows plus the ad network inferred from campaign name and channel."""
    return rows.withColumn("network", campaign_network("campaign", "channel"))


def network_split(detail: DataFrame) -> DataFrame:
    """Campaign rows totalled per vertical and ad network; spend once per campaign."""
    per_campaign = (
        with_network(detail)
        .groupBy("vertical", "network", "campaign")
        .agg(
            F.sum("dau").alias("dau"),
            F.sum("dau_w_lead").alias("dau_w_lead"),
            F.sum("total_lead").alias("total_lead"),
            F.max("spend").alias("spend"),
        )
    )
    return per_campaign.groupBy("vertical", "network").agg(
        F.count(F.lit(1)).cast("bigint").alias("campaigns"),
        F.sum("dau").cast("bigint").alias("dau"),
        F.sum("dau_w_lead").cast("bigint").alias("dau_w_lead"),
        F.sum("total_lead").cast("bigint").alias("total_lead"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend"),
    )
