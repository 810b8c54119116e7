"""Goals: which target is in force, how each campaign rates against it, and
how the hand-kept goals compare with the ones a business plan implies.

Goal rules for a year Y:

* January to June: CR and CPL use that month's goal (period ``Y-MM``); the
  other cost goals use the annual goal (period ``Y``).
* July to December: every metric uses the shared half-year goal (``Y-H2``).
* A missing goal falls back to the annual one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsift.functions.expressions import ratio

# Metrics that carry goals, in dashboard order.
GOAL_METRICS = ("cr", "cpl", "cost_per_dau", "cost_per_dwl", "cost_per_mau", "cost_per_mau_w_lead")
# Metrics with their own goal in each month of the first half.
MONTHLY_GOAL_METRICS = ("cr", "cpl")


def valid_goals(goals: DataFrame) -> DataFrame:
    """One non-null goal per (vertical, period, metric)."""
    return (
        goals.where(F.col("goal").isNotNull())
        .groupBy("vertical", "period", "metric")
        .agg(F.max("goal").alias("goal"))
    )


def goal_resolution(
    goals: DataFrame,
    verticals: Sequence[str],
    year: int,
    metrics: Sequence[str] = GOAL_METRICS,
) -> DataFrame:
    """The goal in force per vertical, month of ``year`` and metric, with its source."""
    spark = goals.sparkSession
    grid = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(v) for v in verticals])).alias("vertical"))
        .select("vertical", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
        .select("vertical", "m", F.explode(F.array(*[F.lit(x) for x in metrics])).alias("metric"))
    )
    first_half = F.col("m") <= 6
    monthly_metric = F.col("metric").isin(list(MONTHLY_GOAL_METRICS))
    month_label = F.format_string(f"{year}-%02d", F.col("m"))
    preferred = (
        F.when(first_half & monthly_metric, month_label)
        .when(first_half, F.lit(str(year)))
        .otherwise(F.lit(f"{year}-H2"))
    )
    preferred_source = (
        F.when(first_half & monthly_metric, F.lit("month"))
        .when(first_half, F.lit("annual"))
        .otherwise(F.lit("h2"))
    )
    valid = valid_goals(goals)
    chosen = valid.select(
        "vertical", F.col("period").alias("preferred"), "metric", F.col("goal").alias("preferred_goal")
    )
    annual = valid.where(F.col("period") == str(year)).select(
        "vertical", "metric", F.col("goal").alias("annual_goal")
    )
    resolved = (
        grid.withColumn("preferred", preferred)
        .withColumn("preferred_source", preferred_source)
        .join(chosen, ["vertical", "preferred", "metric"], "left")
        .join(annual, ["vertical", "metric"], "left")
    )
    return resolved.select(
        "vertical",
        F.make_date(F.lit(year), F.col("m"), F.lit(1)).alias("month"),
        "metric",
        F.coalesce("preferred_goal", "annual_goal").alias("goal"),
        F.when(F.col("preferred_goal").isNotNull(), F.col("preferred_source"))
        .when(F.col("annual_goal").isNotNull(), F.lit("annual"))
        .alias("source"),
    )


def goals_for_month(resolved: DataFrame, month: dt.date) -> DataFrame:
    """(vertical, goal_cr, goal_cpl) in force in ``month``."""
    return (
        resolved.where(F.col("month") == F.lit(month))
        .groupBy("vertical")
        .agg(
            F.max(F.when(F.col("metric") == "cr", F.col("goal"))).alias("goal_cr"),
            F.max(F.when(F.col("metric") == "cpl", F.col("goal"))).alias("goal_cpl"),
        )
    )


def cr_status(cr: Column, goal: Column, yellow_band: float = 0.2) -> Column:
    """green at or above goal, yellow within the band below it, else red."""
    return (
        F.when(cr.isNull() | goal.isNull(), F.lit(None).cast("string"))
        .when(cr >= goal, F.lit("green"))
        .when(cr >= (1 - yellow_band) * goal, F.lit("yellow"))
        .otherwise(F.lit("red"))
    )


def cpl_status(cpl: Column, goal: Column, yellow_band: float = 0.2) -> Column:
    """green at or below goal, yellow within the band above it, else red."""
    return (
        F.when(cpl.isNull() | goal.isNull(), F.lit(None).cast("string"))
        .when(cpl <= goal, F.lit("green"))
        .when(cpl <= (1 + yellow_band) * goal, F.lit("yellow"))
        .otherwise(F.lit("red"))
    )


def goal_status(detail: DataFrame, month_goals: DataFrame) -> DataFrame:
    """Rating of each campaign row's CR and CPL against its vertical's goals."""
    rated = detail.join(month_goals, "vertical", "left")
    cr_s = cr_status(F.col("cr"), F.col("goal_cr"))
    cpl_s = cpl_status(F.col("cpl"), F.col("goal_cpl"))
    return rated.select(
        "vertical",
        "channel",
        "campaign",
        "cr",
        "cpl",
        "goal_cr",
        "goal_cpl",
        cr_s.alias("cr_status"),
        cpl_s.alias("cpl_status"),
        F.coalesce((cr_s == "red") | (cpl_s == "red"), F.lit(False)).alias("red"),
    )


def plan_goals(plan: DataFrame) -> DataFrame:
    """CR and CPL goals implied by the monthly plan, per month, half and year.

    Monthly CR is DwL / DAU and monthly CPL is the plan's own; half-year and
    annual goals are ratios of sums over their months.
    """
    year = F.year("month").cast("string")
    monthly = plan.select(
        "vertical",
        F.date_format("month", "yyyy-MM").alias("period"),
        ratio("dau_w_lead", "dau").alias("cr"),
        F.col("cpl").cast("double").alias("cpl"),
    )
    tagged = plan.withColumn("year", year).withColumn(
        "half", F.when(F.month("month") <= 6, F.lit("H1")).otherwise(F.lit("H2"))
    )
    sums = tagged.groupingSets(
        [["vertical", "year", "half"], ["vertical", "year"]], "vertical", "year", "half"
    ).agg(
        F.sum("dau").alias("dau"),
        F.sum("dau_w_lead").alias("dau_w_lead"),
        F.sum("leads").alias("leads"),
        F.sum("budget").alias("budget"),
        F.grouping("half").alias("g_half"),
    )
    periods = sums.select(
        "vertical",
        F.when(F.col("g_half") == 1, F.col("year")).otherwise(F.concat_ws("-", "year", "half")).alias("period"),
        ratio("dau_w_lead", "dau").alias("cr"),
        ratio("budget", "leads").alias("cpl"),
    )
    both = monthly.unionByName(periods)
    return both.select(
        "vertical",
        "period",
        F.inline(
            F.array(
                F.struct(F.lit("cr").alias("metric"), F.col("cr").alias("goal")),
                F.struct(F.lit("cpl").alias("metric"), F.col("cpl").alias("goal")),
            )
        ),
    )


def goal_reconciliation(goals: DataFrame, planned: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Goals rows (CR and CPL) that the plan does not support within ``tolerance``."""
    plan_side = planned.distinct().select(
        "vertical", "period", "metric", F.col("goal").alias("plan_goal")
    )
    rows = goals.where(F.col("metric").isin("cr", "cpl") & F.col("goal").isNotNull())
    joined = rows.join(plan_side, ["vertical", "period", "metric"], "left")
    differs = F.abs(F.col("goal") - F.col("plan_goal")) > F.lit(tolerance) * F.abs(F.col("plan_goal"))
    return joined.where(F.col("plan_goal").isNull() | differs).select(
        "vertical", "period", "metric", "goal", "plan_goal"
    )
