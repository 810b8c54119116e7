"""Trends over months and days, year-to-date rows, month-over-month swings and
the diagnosis of campaigns that miss their goals.

Spend is reported per campaign, not per vertical. For a vertical trend each
campaign's spend goes to its main vertical in that period: the one where the
campaign's audience (channels summed) is largest, ties to the alphabetically
first vertical. Spend of campaigns without traffic rows is left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.functions.expressions import ratio
from adsift.operators.common import null_safe_join


def main_vertical(campaign_funnel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per period keys and campaign: the vertical with the largest summed dau."""
    per_vertical = campaign_funnel.groupBy(*keys, "campaign", "vertical").agg(F.sum("dau").alias("dau"))
    return per_vertical.groupBy(*keys, "campaign").agg(
        F.min_by("vertical", F.struct((-F.col("dau")).alias("neg_dau"), F.col("vertical").alias("v"))).alias(
            "vertical"
        )
    )


def assigned_spend(spend: DataFrame, campaign_funnel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spend per period keys and vertical, each campaign's spend given to its main vertical.

    Traffic and spend without a campaign name count as one more campaign.
    """
    owners = main_vertical(campaign_funnel, keys)
    return (
        null_safe_join(spend, owners, [*keys, "campaign"])
        .groupBy(*keys, "vertical")
        .agg(F.sum("spend").cast("bigint").alias("spend"))
    )


def vertical_trend(funnel_rows: DataFrame, spend_by_vertical: DataFrame, keys: Sequence[str]) -> DataFrame:
    """CR, leads, assigned spend and CPL per period keys and vertical."""
    per_vertical = funnel_rows.groupBy(*keys, "vertical").agg(
        F.sum("dau").alias("_dau"),
        F.sum("dau_w_lead").alias("_dwl"),
        F.sum("total_lead").cast("bigint").alias("total_lead"),
    )
    joined = per_vertical.join(spend_by_vertical, [*keys, "vertical"], "left")
    return joined.select(
        *keys,
        "vertical",
        ratio("_dwl", "_dau").alias("cr"),
        "total_lead",
        "spend",
        ratio("spend", "total_lead").alias("cpl"),
    )


def ytd_campaigns(monthly_campaigns: DataFrame) -> DataFrame:
    """Monthly campaign rows summed per vertical, channel and campaign (client-months)."""
    return monthly_campaigns.groupBy("vertical", "channel", "campaign").agg(
        F.sum("dau").cast("bigint").alias("client_months"),
        F.sum("dau_w_adview").cast("bigint").alias("dau_w_adview"),
        F.sum("dau_w_lead").cast("bigint").alias("dau_w_lead"),
        F.sum("total_lead").cast("bigint").alias("total_lead"),
        F.count(F.lit(1)).cast("bigint").alias("months"),
    )


def swing(change: str, worse_when_up: bool, threshold: float) -> F.Column:
    """'worse', 'better' or 'flat' for a relative change against ``threshold`` (null stays null)."""
    c = F.col(change)
    worse = c >= threshold if worse_when_up else c <= -threshold
    better = c <= -threshold if worse_when_up else c >= threshold
    return F.when(c.isNull(), F.lit(None).cast("string")).when(worse, "worse").when(better, "better").otherwise("flat")


def mom_swing(monthly_campaigns: DataFrame, monthly_spend: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Month-over-month change of CR and CPL per campaign and vertical."""
    per_month = monthly_campaigns.groupBy("month", "campaign", "vertical").agg(
        F.sum("dau").alias("dau"), F.sum("dau_w_lead").alias("dau_w_lead"), F.sum("total_lead").alias("total_lead")
    )
    spend = monthly_spend.select("month", "campaign", "spend")
    valued = null_safe_join(per_month, spend, ["month", "campaign"], "left").select(
        "month",
        "campaign",
        "vertical",
        ratio("dau_w_lead", "dau").alias("cr"),
        ratio("spend", "total_lead").alias("cpl"),
    )
    history = Window.partitionBy("campaign", "vertical").orderBy("month")
    prev_month = F.lag("month").over(history)
    is_previous = prev_month == F.add_months(F.col("month"), -1)
    with_prev = valued.select(
        "*",
        F.when(is_previous, F.lag("cr").over(history)).alias("prev_cr"),
        F.when(is_previous, F.lag("cpl").over(history)).alias("prev_cpl"),
    )
    changed = with_prev.select(
        "month",
        "campaign",
        "vertical",
        "cr",
        "cpl",
        (ratio("cr", "prev_cr") - 1).alias("cr_change"),
        (ratio("cpl", "prev_cpl") - 1).alias("cpl_change"),
    )
    return changed.select(
        "*",
        swing("cr_change", worse_when_up=False, threshold=threshold).alias("cr_swing"),
        swing("cpl_change", worse_when_up=True, threshold=threshold).alias("cpl_swing"),
    )


def diagnosis(red_pairs: DataFrame, swings_of_month: DataFrame) -> DataFrame:
    """A cause code for every red (campaign, vertical), from its latest swing."""
    s = swings_of_month.select("campaign", "vertical", "cr_swing", "cpl_swing", F.lit(True).alias("_has"))
    joined = null_safe_join(red_pairs, s, ["campaign", "vertical"], "left")
    cr_s, cpl_s = F.col("cr_swing"), F.col("cpl_swing")
    cause = (
        F.when(F.col("_has").isNull() | (cr_s.isNull() & cpl_s.isNull()), F.lit("insufficient_history"))
        .when((cr_s == "worse") & (cpl_s == "worse"), F.lit("both_worse"))
        .when(cr_s == "worse", F.lit("cr_worse"))
        .when(cpl_s == "worse", F.lit("cpl_worse"))
        .when((cr_s == "better") | (cpl_s == "better"), F.lit("improving_below_goal"))
        .otherwise(F.lit("persistent_below_goal"))
    )
    return joined.select("campaign", "vertical", cause.alias("cause"), F.lit(True).alias("inferred"))


def red_pairs(status: DataFrame) -> DataFrame:
    """Distinct (campaign, vertical) pairs with a red row."""
    return status.where(F.col("red")).select("campaign", "vertical").distinct()


def diagnosis_coverage(red: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Red pairs and how many of them lack a cause (must be 0)."""
    caused = diagnosed.where(F.col("cause").isNotNull()).select("campaign", "vertical", F.lit(True).alias("_c"))
    joined = null_safe_join(red, caused.distinct(), ["campaign", "vertical"], "left")
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("red_campaigns"),
        F.count_if(F.col("_c").isNull()).cast("bigint").alias("without_cause"),
    )
