"""Dashboard figures computed from the published result tables.

The refresh jobs are the only readers of raw sessions. Everything the
dashboard shows on top of their tables (KPI cards, trends) can be derived
from the published, aggregated versions, so serving it costs a read of a few
thousand rows instead of another scan of the traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.dates import month_start
from adsift.functions.expressions import ratio
from adsift.operators import audit, goals, trends
from adsift.plans.store import ResultStore

KPI_MEASURES = ("dau", "save", "dau_w_adview", "dau_w_lead", "total_lead")


def _required(store: ResultStore, kind: str, table: str) -> DataFrame:
    df = store.read(kind, table)
    if df is None:
        raise ValueError(f"the store holds no published {kind} results")
    return df


def kpi_cards_from_store(store: ResultStore, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """KPI cards from the latest published rolling version.

    The published campaign rows carry the audience floor of the refresh, so
    the average CPL equals the one computed from the sessions when that
    floor is ``config.min_dau``.
    """
    cells = _required(store, "rolling", "funnel")
    detail = audit.campaign_detail(_required(store, "rolling", "campaigns"), _required(store, "rolling", "spend"))
    cpl = audit.average_cpl(detail, config.verticals, config.min_dau).select("vertical", "avg_cpl")
    per_vertical = cells.groupBy("vertical").agg(*[F.sum(m).cast("bigint").alias(m) for m in KPI_MEASURES])
    return per_vertical.join(cpl, "vertical", "left").select("vertical", *KPI_MEASURES, "avg_cpl")


def monthly_trend_from_store(store: ResultStore, as_of: dt.date | str | None = None) -> DataFrame:
    """CR and CPL per vertical and month from the published monthly history."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    funnel_rows = _required(store, "monthly", "funnel")
    spend = trends.assigned_spend(
        _required(store, "monthly", "spend"), _required(store, "monthly", "campaigns"), ["month"]
    )
    trend = trends.vertical_trend(funnel_rows, spend, ["month"])
    return trend.select(
        "vertical", "month", "cr", "total_lead", "spend", "cpl",
        (F.col("month") == F.lit(month_start(as_of))).alias("is_partial"),
    )


def goal_gap_from_store(
    store: ResultStore,
    goals_table: DataFrame,
    as_of: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Distance of each vertical's rolling CR and average CPL from its goals,
    from the latest published rolling version and the goals table."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    cells = _required(store, "rolling", "funnel")
    cr = cells.groupBy("vertical").agg(ratio(F.sum("dau_w_lead"), F.sum("dau")).alias("cr"))
    detail = audit.campaign_detail(_required(store, "rolling", "campaigns"), _required(store, "rolling", "spend"))
    cpl = audit.average_cpl(detail, config.verticals, config.min_dau).select("vertical", F.col("avg_cpl").alias("cpl"))
    resolved = goals.goal_resolution(goals_table, config.verticals, as_of.year)
    month_goals = goals.goals_for_month(resolved, month_start(as_of))
    joined = cr.join(cpl, "vertical", "left").join(month_goals, "vertical", "left")
    return joined.select(
        "vertical",
        "cr",
        "goal_cr",
        (F.col("cr") - F.col("goal_cr")).alias("cr_gap"),
        "cpl",
        "goal_cpl",
        (ratio("cpl", "goal_cpl") - 1).alias("cpl_gap"),
    )
