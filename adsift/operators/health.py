"""Marketplace supply-demand health per vertical.

Four ratios are gated: ad coverage and buyer coverage need at least 0.70,
demand balance 0.50 and supply balance 1.0. A vertical is healthy when all
four pass. The conversion-issue and demand-issue shares are diagnostic and
pass through without a threshold. The ratios themselves come from upstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gated ratios and their minimums.
THRESHOLDS = {
    "ad_coverage": 0.70,
    "buyer_coverage": 0.70,
    "demand_balance": 0.50,
    "supply_balance": 1.0,
}

DIAGNOSTICS = ("conversion_issue_pct", "demand_issue_pct")


def supply_demand_health(ratios: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Per vertical: whether each gated ratio passes, and whether all do.

    A ratio that was not measured (null) neither passes nor fails; ``healthy`` is
    false as soon as one ratio fails, and otherwise null if one is missing.
    """
    limits = thresholds or THRESHOLDS
    passes = {f"{name}_ok": F.col(name) >= minimum for name, minimum in limits.items()}
    return ratios.select(
        "vertical",
        *[check.alias(name) for name, check in passes.items()],
        reduce(Column.__and__, passes.values()).alias("healthy"),
        *DIAGNOSTICS,
    )
