"""Ad-platform spend per campaign and period.

The platform export has several rows per campaign and day (sub-accounts),
refunds as negative amounts and its own lead count. Sums are exact
decimals; a group is kept only when its unrounded net spend is positive,
and the published amount is rounded half to even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.functions.expressions import money_to_long


def spend_sums(spend: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Platform leads (nulls as 0) and exact net spend per keys and campaign."""
    return spend.groupBy(*keys, "campaign").agg(
        F.coalesce(F.sum("lead_daily"), F.lit(0)).cast("bigint").alias("lead"),
        F.sum("spend").alias("net_spend"),
    )


def positive_spend(sums: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Groups with positive net spend, the amount rounded to whole units."""
    return sums.where(F.col("net_spend") > 0).select(
        *keys, "campaign", "lead", money_to_long("net_spend").alias("spend")
    )


def campaign_spend(spend: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Leads and net spend per keys and campaign, keeping positive net spend."""
    return positive_spend(spend_sums(spend, keys), keys)
