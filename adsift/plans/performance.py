"""Goal tracking, trends and campaign diagnosis reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.dates import month_start
from adsift.functions.expressions import ratio
from adsift.operators import audit, goals, trends
from adsift.operators.common import null_safe_join
from adsift.operators.funnel import Grain, filled_per_period, grain_rows, paid_touches
from adsift.plans.audits import rolling_detail, vertical_average_cpl
from adsift.plans.funnels import (
    _min_dau,
    campaigns_from,
    month_figures,
    month_rollup,
    rolling_figures,
    stored_funnel,
)
from adsift.plans.spending import day_spend, month_spend
from adsift.session import ensure_checkpoint_dir
from adsift.sources.tables import AuditTables


def resolved_goals(tables: AuditTables, year: int, config: AuditConfig) -> DataFrame:
    """Goals in force per vertical, month of ``year`` and metric."""
    return goals.goal_resolution(
        tables.goals, config.verticals, year
    )


def goal_resolution(
    spark: SparkSession, root: str, year: int = DEFAULT_AS_OF.year, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The goal in force per vertical, month and metric, following the half-year rules."""
    return resolved_goals(AuditTables(spark, root), year, config)


def status_rows(
    tables: AuditTables, as_of: dt.date, min_dau: int, config: AuditConfig, detail: DataFrame | None = None
) -> DataFrame:
    """Goal ratings of the rolling campaign rows (from ``detail`` when given)."""
    month_goals = goals.goals_for_month(resolved_goals(tables, as_of.year, config), month_start(as_of))
    detail = detail if detail is not None else rolling_detail(tables, as_of, min_dau, config)
    return goals.goal_status(detail, month_goals)


def goal_status(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Green, yellow or red rating of each rolling campaign row's CR and CPL."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    return status_rows(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)


def goal_gap(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Distance of each vertical's rolling CR and average CPL from its goals."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    cells, campaigns = rolling_figures(tables, as_of, config)
    cr = cells.groupBy("vertical").agg(ratio(F.sum("dau_w_lead"), F.sum("dau")).alias("cr"))
    cpl = vertical_average_cpl(tables, as_of, config, campaigns).select("vertical", F.col("avg_cpl").alias("cpl"))
    month_goals = goals.goals_for_month(resolved_goals(tables, as_of.year, config), month_start(as_of))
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


def plan_goals(spark: SparkSession, root: str) -> DataFrame:
    """CR and CPL goals implied by the monthly business plan (months, halves, year)."""
    return goals.plan_goals(AuditTables(spark, root).business_plan)


def goal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard goals that disagree with, or are missing from, the plan's goals."""
    tables = AuditTables(spark, root)
    return goals.goal_reconciliation(tables.goals, goals.plan_goals(tables.business_plan))


def month_campaigns(tables: AuditTables, as_of: dt.date, min_dau: int, config: AuditConfig) -> DataFrame:
    """Monthly campaign funnel rows with dau >= ``min_dau``."""
    return campaigns_from(month_rollup(tables, as_of, config), ["month"], min_dau)


def monthly_trend(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """CR and CPL per vertical and month, spend given to each campaign's main vertical."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    funnel_rows, campaigns = month_figures(tables, as_of, config)
    shown = campaigns.where(F.col("dau") >= config.min_dau)
    spend = trends.assigned_spend(month_spend(tables, as_of, config), shown, ["month"])
    trend = trends.vertical_trend(funnel_rows, spend, ["month"])
    return trend.select(
        "vertical",
        "month",
        "cr",
        "total_lead",
        "spend",
        "cpl",
        (F.col("month") == F.lit(month_start(as_of))).alias("is_partial"),
    )


def budget_pacing(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Spend and leads per vertical and month against the business plan, prorated for the open month.

    Spend goes to each named campaign's main vertical as in ``monthly_trend``. What reaches no
    vertical has a row of its own, ``unassigned``, so a month's rows add up to its spend.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    cells, campaigns = month_figures(tables, as_of, config)
    leads = cells.groupBy("month", "vertical").agg(F.sum("total_lead").alias("leads"))
    spend = month_spend(tables, as_of, config)
    owners = trends.main_vertical(campaigns.where(F.col("dau") >= config.min_dau), ["month"])
    assigned = (
        spend.join(owners, ["month", "campaign"], "left")
        .groupBy("month", F.coalesce("vertical", F.lit("unassigned")).alias("vertical"))
        .agg(F.sum("spend").alias("spend"))
    )
    months = leads.select("month").distinct().select("month", F.lit("unassigned").alias("vertical"), F.lit(None).cast("long").alias("leads"))
    plan = tables.business_plan.select("vertical", "month", "budget", F.col("leads").alias("planned")).distinct()
    joined = leads.union(months).join(assigned, ["month", "vertical"], "left").join(plan, ["month", "vertical"], "left")
    days = F.dayofmonth(F.last_day("month"))
    elapsed = F.least(F.datediff(F.lit(as_of), "month") + 1, days) / days
    due = joined.select(
        "month",
        "vertical",
        F.coalesce("spend", F.lit(0)).cast("bigint").alias("spend"),
        F.col("leads").cast("bigint").alias("leads"),
        elapsed.alias("elapsed"),
        (F.col("budget") * elapsed).alias("budget_due"),
        (F.col("planned") * elapsed).alias("leads_due"),
    )
    return due.select("*", ratio("spend", "budget_due").alias("spend_pace"), ratio("leads", "leads_due").alias("lead_pace"))


def daily_trend(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """CR and CPL per vertical and day, each campaign's daily spend given to its main vertical."""
    start = as_date(start, config.history_start)
    end = as_date(end, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    touches = paid_touches(tables.visits, tables.category_dim, start, end, config)
    day = F.col("date")
    figures = stored_funnel(touches, [Grain("cell", day), Grain("campaign", day, by_campaign=True)], config)
    cells = filled_per_period(grain_rows(figures, "cell", "date"), config.verticals, config.channels, "date")
    spend = trends.assigned_spend(day_spend(tables, start, end), grain_rows(figures, "campaign", "date"), ["date"])
    return trends.vertical_trend(cells, spend, ["date"]).select(
        "date", "vertical", "cr", "total_lead", "spend", "cpl"
    )


def ytd_campaigns(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Year-to-date campaign rows summed from monthly rows (audiences as client-months)."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    rows = month_campaigns(tables, as_of, _min_dau(min_dau, config), config).where(
        F.col("month") >= F.lit(dt.date(as_of.year, 1, 1))
    )
    return trends.ytd_campaigns(rows)


def swing_rows(tables: AuditTables, as_of: dt.date, min_dau: int, config: AuditConfig) -> DataFrame:
    """Month-over-month swings per campaign and vertical."""
    return trends.mom_swing(month_campaigns(tables, as_of, min_dau, config), month_spend(tables, as_of, config))


def campaign_mom_swing(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Month-over-month change of CR and CPL per campaign and vertical, rated at 15%."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    return swing_rows(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)


def diagnosis_rows(
    tables: AuditTables, as_of: dt.date, min_dau: int, config: AuditConfig, status: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Red (campaign, vertical) pairs and their causes."""
    status = status if status is not None else status_rows(tables, as_of, min_dau, config)
    red = trends.red_pairs(status)
    latest = swing_rows(tables, as_of, min_dau, config).where(F.col("month") == F.lit(month_start(as_of)))
    return red, trends.diagnosis(red, latest)


def campaign_diagnosis(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """A cause code for every red campaign and vertical, always marked as inferred."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    return diagnosis_rows(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)[1]


def diagnosis_coverage(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Red campaigns and the number of them without a cause code (must be 0)."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    red, diagnosed = diagnosis_rows(AuditTables(spark, root), as_of, _min_dau(min_dau, config), config)
    return trends.diagnosis_coverage(red, diagnosed)


def campaign_drilldown(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    landing_pages: DataFrame | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One record per campaign and vertical for the campaign drawer.

    Funnel (channels summed), channels, whole-campaign spend and CPL, the
    vertical's share of the campaign's audience with the inflated-CPL
    warning, the goal rating, the inferred cause when the campaign is red,
    and the landing pages registered for that campaign and vertical
    (``landing_pages``: campaign, vertical, url; by default the table of that name, if any).
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    floor = _min_dau(min_dau, config)
    tables = AuditTables(spark, root)
    ensure_checkpoint_dir(spark)
    # The campaign rows (bounded by campaigns x cells) feed four parts of the
    # record; materialize them once instead of rescanning the sessions.
    detail = rolling_detail(tables, as_of, floor, config).checkpoint(eager=True)
    per_vertical = detail.groupBy("campaign", "vertical").agg(
        F.array_sort(F.collect_set("channel")).alias("channels"),
        F.sum("dau").cast("bigint").alias("dau"),
        F.sum("dau_w_lead").cast("bigint").alias("dau_w_lead"),
        F.sum("total_lead").cast("bigint").alias("total_lead"),
        F.max("spend").alias("spend"),
        F.max("spend_leads").alias("spend_leads"),
    )
    funnel_part = per_vertical.select(
        "*",
        ratio("dau_w_lead", "dau").alias("cr"),
        ratio("spend", "total_lead").alias("cpl"),
    )
    shares = audit.vertical_share(detail).select("campaign", "vertical", "share", "inflated_cpl_warning")
    status = status_rows(tables, as_of, floor, config, detail)
    rating = status.groupBy("campaign", "vertical").agg(
        F.max("goal_cr").alias("goal_cr"), F.max("goal_cpl").alias("goal_cpl"), F.max("red").alias("red")
    )
    red, diagnosed = diagnosis_rows(tables, as_of, floor, config, status)
    record = null_safe_join(funnel_part, shares, ["campaign", "vertical"], "left")
    record = null_safe_join(record, rating, ["campaign", "vertical"], "left")
    record = null_safe_join(record, diagnosed, ["campaign", "vertical"], "left")
    landing_pages = tables.optional("landing_pages") if landing_pages is None else landing_pages
    pages = landing_pages.groupBy("campaign", "vertical").agg(F.array_sort(F.collect_set("url")).alias("landing_pages"))
    record = record.join(pages, ["campaign", "vertical"], "left")
    return record.select(
        "campaign",
        "vertical",
        "channels",
        "dau",
        "dau_w_lead",
        "total_lead",
        "cr",
        "spend",
        "spend_leads",
        "cpl",
        "share",
        "inflated_cpl_warning",
        "goal_cr",
        "goal_cpl",
        F.coalesce("red", F.lit(False)).alias("red"),
        "cause",
        F.coalesce("inferred", F.lit(False)).alias("cause_inferred"),
        F.coalesce("landing_pages", F.array().cast("array<string>")).alias("landing_pages"),
    )

