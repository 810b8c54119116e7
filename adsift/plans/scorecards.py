"""Results against goals for every month and for the year to date.

Both reports read the sessions once: daily, monthly and campaign figures are counted
together and written to the shared folder as one small table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.expressions import ratio
from adsift.operators import audit, goals, trends
from adsift.operators.funnel import Grain, grain_rows, paid_touches
from adsift.plans.funnels import CELL, _min_dau, stored_funnel
from adsift.plans.performance import resolved_goals
from adsift.plans.spending import month_spend
from adsift.sources.tables import AuditTables

YEAR_TO_DATE = "ytd"

# Goal metrics and the sums (numerator, denominator) that they compare.
METRIC_RATIOS = {
    "cr": ("month_leaders", "month_clients"),
    "cpl": ("spend", "leads"),
    "cost_per_dau": ("spend", "day_clients"),
    "cost_per_dwl": ("spend", "day_leaders"),
    "cost_per_mau": ("spend", "month_clients"),
    "cost_per_mau_w_lead": ("spend", "month_leaders"),
}


def year_figures(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """Funnel of the year through ``as_of``: cells per ``day`` and ``month``, and each month's ``campaign`` rows."""
    start = max(config.history_start, dt.date(as_of.year, 1, 1))
    touches = paid_touches(tables.visits, tables.category_dim, start, as_of, config)
    month = F.trunc("date", "month")
    grains = [Grain("day", F.col("date")), Grain("month", month), Grain("campaign", month, by_campaign=True)]
    return stored_funnel(touches, grains, config)


def month_campaign_rows(figures: DataFrame, min_dau: int) -> DataFrame:
    """Campaign funnel rows per month with at least ``min_dau`` clients."""
    return grain_rows(figures, "campaign", "month").where(F.col("dau") >= min_dau)


def with_year(month: str = "month") -> Column:
    """The two periods a month's figures count towards: the month itself and the year to date."""
    return F.explode(F.array(F.date_format(month, "yyyy-MM"), F.lit(YEAR_TO_DATE))).alias("period")


def period_goals(tables: AuditTables, audience: DataFrame, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """(period, vertical, metric, goal) for every month through ``as_of`` and the year to date.

    The yearly goal averages the months' goals, weighted by the ``month_clients`` of
    ``audience`` (month, vertical). Without any such client it is the annual goal.
    """
    resolved = resolved_goals(tables, as_of.year, config).where(F.col("month") <= F.lit(as_of))
    months = resolved.join(audience.select("month", "vertical", "month_clients"), ["month", "vertical"], "left")
    weight = F.when(F.col("goal").isNotNull(), F.coalesce("month_clients", F.lit(0)))
    blended = months.groupBy("vertical", "metric").agg(
        ratio(F.sum(F.col("goal") * weight), F.sum(weight)).alias("blended")
    )
    annual = goals.valid_goals(tables.goals).where(F.col("period") == str(as_of.year)).drop("period")
    yearly = blended.join(annual, ["vertical", "metric"], "left").select(
        F.lit(YEAR_TO_DATE).alias("period"), "vertical", "metric", F.coalesce("blended", "goal").alias("goal")
    )
    return months.select(F.date_format("month", "yyyy-MM").alias("period"), "vertical", "metric", "goal").unionByName(yearly)


def month_audience(figures: DataFrame) -> DataFrame:
    """Clients, clients with a lead and leads per month and vertical, both channels added up."""
    return grain_rows(figures, "month", "month").groupBy("month", "vertical").agg(
        F.sum("dau").alias("month_clients"), F.sum("dau_w_lead").alias("month_leaders"), F.sum("total_lead").alias("leads")
    )


def goal_scorecard(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """All six goal metrics per vertical, for each month and for the year to date.

    Spend counts for each campaign's main vertical of the month, as in ``monthly_trend``;
    spend without a campaign name is left out.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    figures = year_figures(tables, as_of, config)
    monthly = month_audience(figures)
    daily = (
        grain_rows(figures, "day", "date")
        .groupBy(F.trunc("date", "month").alias("month"), "vertical")
        .agg(F.sum("dau").alias("day_clients"), F.sum("dau_w_lead").alias("day_leaders"))
    )
    named = month_spend(tables, as_of, config).where(F.col("campaign").isNotNull())
    spend = trends.assigned_spend(named, month_campaign_rows(figures, config.min_dau), ["month"])
    facts = monthly.join(daily, ["month", "vertical"], "left").join(spend, ["month", "vertical"], "left")
    sums = ["month_clients", "month_leaders", "leads", "day_clients", "day_leaders", "spend"]
    totals = facts.select(with_year(), "vertical", *sums).groupBy("period", "vertical").agg(*[F.sum(c).alias(c) for c in sums])
    metrics = [
        F.struct(F.lit(name).alias("metric"), ratio(above, below).alias("actual"))
        for name, (above, below) in METRIC_RATIOS.items()
    ]
    actuals = totals.select("period", "vertical", F.inline(F.array(*metrics)))
    rated = period_goals(tables, monthly, as_of, config).join(actuals, ["period", "vertical", "metric"], "left")
    actual, goal = F.col("actual"), F.col("goal")
    status = F.when(F.col("metric") == "cr", goals.cr_status(actual, goal)).otherwise(goals.cpl_status(actual, goal))
    return rated.select("period", "vertical", "metric", "actual", "goal", status.alias("status"))


def campaign_period_table(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    excluded: Sequence[str] = (),
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The audit's campaign table for each month and for the year to date.

    The yearly rows add up the monthly ones, so ``dau`` counts client-months there. Every row carries
    its campaign's whole spend of the period, null where there is none or no name.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    figures = year_figures(tables, as_of, config)
    measures = ["dau", "dau_w_lead", "total_lead"]
    rows = (
        month_campaign_rows(figures, _min_dau(min_dau, config))
        .select(with_year(), *CELL, "campaign", *measures)
        .groupBy("period", *CELL, "campaign")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in measures])
    )
    spend = (
        month_spend(tables, as_of, config)
        .where(F.year("month") == as_of.year)
        .select(with_year(), "campaign", "spend")
        .groupBy("period", "campaign")
        .agg(F.sum("spend").cast("bigint").alias("spend"))
    )
    wanted = period_goals(tables, month_audience(figures), as_of, config).groupBy("period", "vertical").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("goal"))).alias(f"goal_{m}") for m in goals.MONTHLY_GOAL_METRICS]
    )
    shown = audit.with_network(audit.active_campaigns(rows, excluded, keys=["period"]))
    valued = shown.join(spend, ["period", "campaign"], "left").join(wanted, ["period", "vertical"], "left")
    valued = valued.withColumns({"cr": ratio("dau_w_lead", "dau"), "cpl": ratio("spend", "total_lead")})
    return valued.select(
        "period", *CELL, "campaign", "network", *measures, "cr", "spend", "cpl", "goal_cr", "goal_cpl",
        goals.cr_status(F.col("cr"), F.col("goal_cr")).alias("cr_status"),
        goals.cpl_status(F.col("cpl"), F.col("goal_cpl")).alias("cpl_status"),
    )
