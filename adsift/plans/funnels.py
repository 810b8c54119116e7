"""Funnel reports over rolling, monthly, daily and trailing periods.

Every function takes a Spark session and the folder holding the warehouse
tables, reads only the dates its period needs and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.dates import months_through, rolling_period
from adsift.functions.expressions import is_paid_human
from adsift.operators.funnel import (
    Grain,
    audited,
    cell_grid,
    client_rollup,
    combined_funnel,
    filled_per_period,
    funnel,
    funnel_measures,
    grain_rows,
    paid_touches,
    zero_filled,
)
from adsift.operators.trailing import trailing_funnel
from adsift.schemas import FUNNEL_MEASURES
from adsift.session import fresh_run_dir
from adsift.sources.tables import AuditTables, period_scan

CELL = ["vertical", "channel"]


def _min_dau(min_dau: int | None, config: AuditConfig) -> int:
    return config.min_dau if min_dau is None else min_dau


# ---------------------------------------------------------------- rolling


def rolling_touches(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """Paid touches (any vertical) of the rolling window ending ``as_of``."""
    period = rolling_period(as_of, config.lookback_days)
    return paid_touches(tables.visits, tables.category_dim, period.start, period.end, config)


def campaign_rollup(touches: DataFrame, keys: list[str], config: AuditConfig) -> DataFrame:
    """Per-client rollup of audited touches per keys, cell and campaign.

    Reports that need cell figures as well count them together (``combined_funnel``).
    """
    return client_rollup(audited(touches, config.verticals), [*keys, *CELL, "campaign"])


def stored_funnel(touches: DataFrame, grains: Sequence[Grain], config: AuditConfig) -> DataFrame:
    """The combined funnel of audited touches, written as Parquet for reports that read it several times.

    It has a row per period, cell and campaign, however large the traffic is. Column
    pruning trims each use differently, so without it Spark would scan the sessions once per use.
    """
    figures = combined_funnel(audited(touches, config.verticals), grains)
    path = f"{fresh_run_dir(touches.sparkSession, 'funnel')}/rows"
    figures.write.parquet(path)
    return touches.sparkSession.read.schema(figures.schema).parquet(path)


def campaigns_from(rollup: DataFrame, keys: list[str], min_dau: int) -> DataFrame:
    """Campaign funnel rows (per keys) with dau >= min_dau from a campaign-grain rollup."""
    grain = [*keys, *CELL, "campaign"]
    return funnel_measures(rollup, grain).where(F.col("dau") >= min_dau)


def rolling_rollup(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """Campaign-grain client rollup of the rolling window."""
    return campaign_rollup(rolling_touches(tables, as_of, config), [], config)


def rolling_figures(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> tuple[DataFrame, DataFrame]:
    """The 8 rolling cells (with ``has_touches``) and all campaign rows, from one scan of the sessions."""
    grains = [Grain("cell"), Grain("campaign", by_campaign=True)]
    figures = stored_funnel(rolling_touches(tables, as_of, config), grains, config)
    cells = zero_filled(grain_rows(figures, "cell"), config.verticals, config.channels)
    return cells, grain_rows(figures, "campaign")


def rolling_funnel_cells(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """The 8 rolling cells with a ``has_touches`` flag (before dropping it)."""
    grid = cell_grid(tables.spark, config.verticals, config.channels)
    touches = audited(rolling_touches(tables, as_of, config), config.verticals)
    return funnel(touches, CELL, fill=grid)


def funnel_summary(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Paid funnel of the rolling window by vertical and channel: always 8 rows."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    cells = rolling_funnel_cells(AuditTables(spark, root), as_of, config)
    return cells.select(*CELL, *FUNNEL_MEASURES)


def campaign_funnel(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rolling paid funnel per vertical, channel and campaign with enough audience."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    rollup = rolling_rollup(AuditTables(spark, root), as_of, config)
    return campaigns_from(rollup, [], _min_dau(min_dau, config)).select(*CELL, "campaign", *FUNNEL_MEASURES)


def audience_total(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Headline audience: the sum of the 8 rolling cells' dau (not a distinct count)."""
    return funnel_summary(spark, root, as_of, config).agg(
        F.coalesce(F.sum("dau"), F.lit(0)).cast("bigint").alias("audience")
    )


def multi_vertical_audience(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rolling paid clients per channel by how many audited verticals they touched."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    touches = audited(rolling_touches(AuditTables(spark, root), as_of, config), config.verticals)
    per_client = (
        touches.where(F.col("client_id").isNotNull())
        .groupBy("channel", "client_id", "vertical")
        .agg(F.lit(1).alias("_one"))
        .groupBy("channel", "client_id")
        .agg(F.count(F.lit(1)).cast("int").alias("verticals"))
    )
    return per_client.groupBy("channel", "verticals").agg(F.count(F.lit(1)).cast("bigint").alias("clients"))


# Sketch size of the audience estimates: 2**14 buckets, about 0.8% relative
# standard error, so a 5% error is more than six standard errors away.
SKETCH_LG_K = 14


def distinct_estimate(c: F.Column, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated number of distinct non-null values (Apache DataSketches HLL).

    Each task builds a fixed-size, mergeable sketch, so the shuffle carries
    one sketch per group and task instead of one row per distinct value.
    """
    # Hashed first: a sketch skips empty text, which is a value like any other.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k))


def approx_rolling_funnel(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    lg_k: int = SKETCH_LG_K,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rolling funnel with sketch-based audience estimates in one shuffle.

    The three audiences are HyperLogLog sketches (``distinct_estimate``);
    leads stay exact. An empty group estimates exactly 0.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    touches = audited(rolling_touches(AuditTables(spark, root), as_of, config), config.verticals)
    client = F.col("client_id")
    est = touches.groupBy(*CELL).agg(
        distinct_estimate(client, lg_k).alias("dau"),
        distinct_estimate(F.when(F.col("adview_count") > 0, client), lg_k).alias("dau_w_adview"),
        distinct_estimate(F.when(F.col("lead_count") > 0, client), lg_k).alias("dau_w_lead"),
        F.coalesce(F.sum("lead_count"), F.lit(0)).cast("bigint").alias("total_lead"),
    )
    filled = zero_filled(est, config.verticals, config.channels)
    return filled.select(
        *CELL,
        F.col("dau").cast("double").alias("dau"),
        F.col("dau_w_adview").cast("double").alias("dau_w_adview"),
        F.col("dau_w_lead").cast("double").alias("dau_w_lead"),
        "total_lead",
    )


def approx_campaign_reach(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    lg_k: int = SKETCH_LG_K,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Estimated distinct paid, non-bot clients per campaign over the whole history."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    visits = AuditTables(spark, root).visits
    sessions = period_scan(visits, config.history_start, as_of).where(is_paid_human(config.channels))
    return sessions.groupBy("campaign").agg(distinct_estimate(F.col("client_id"), lg_k).cast("double").alias("reach"))


# ---------------------------------------------------------------- monthly


def month_touches(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """Touches from the history start through as_of, tagged with their month."""
    touches = paid_touches(tables.visits, tables.category_dim, config.history_start, as_of, config)
    return touches.withColumn("month", F.trunc("date", "month"))


def month_rollup(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """Campaign-grain client rollup per month, history start through ``as_of``."""
    return campaign_rollup(month_touches(tables, as_of, config), ["month"], config)


def month_figures(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> tuple[DataFrame, DataFrame]:
    """8 cells per month (zeros where empty) and all campaign rows per month, from one scan of the sessions."""
    month = F.col("month")
    grains = [Grain("cell", month), Grain("campaign", month, by_campaign=True)]
    figures = stored_funnel(month_touches(tables, as_of, config), grains, config)
    months = months_through(config.history_start, as_of)
    cells = zero_filled(grain_rows(figures, "cell", "month"), config.verticals, config.channels, "month", months)
    return cells, grain_rows(figures, "campaign", "month")


def monthly_cells(tables: AuditTables, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """8 cells per month from the history start through as_of's month (zeros where empty)."""
    months = months_through(config.history_start, as_of)
    grid = cell_grid(tables.spark, config.verticals, config.channels, "month", months)
    touches = audited(month_touches(tables, as_of, config), config.verticals)
    return funnel(touches, ["month", *CELL], fill=grid)


def monthly_funnel(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Paid funnel per calendar month, vertical and channel; the open month to date."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    return monthly_cells(AuditTables(spark, root), as_of, config).select("month", *CELL, *FUNNEL_MEASURES)


def monthly_campaign_funnel(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Paid funnel per month, vertical, channel and campaign; the floor applies per month."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    rollup = month_rollup(AuditTables(spark, root), as_of, config)
    return campaigns_from(rollup, ["month"], _min_dau(min_dau, config)).select(
        "month", *CELL, "campaign", *FUNNEL_MEASURES
    )


# ---------------------------------------------------------------- weekly


def week_ending(date_col: str = "date") -> F.Column:
    """The Sunday that ends the (Monday to Sunday) week of a date."""
    return F.next_day(F.date_sub(F.col(date_col), 1), "Sun")


def weeks_through(start: dt.date, end: dt.date) -> list[dt.date]:
    """Sundays ending the weeks from the week of ``start`` through the week of ``end``."""
    first = start + dt.timedelta(days=(6 - start.weekday()) % 7)
    weeks = []
    while first <= end + dt.timedelta(days=(6 - end.weekday()) % 7):
        weeks.append(first)
        first += dt.timedelta(days=7)
    return weeks


def weekly_funnel(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Paid funnel per week (Monday to Sunday, labelled by its Sunday), vertical and channel.

    Weeks run from the one holding the history start through the one holding
    as_of (counted to date), 8 cells each, zeros where empty; the weeks line
    up with the weekly property segment table.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    touches = audited(
        paid_touches(tables.visits, tables.category_dim, config.history_start, as_of, config), config.verticals
    ).withColumn("week_ending", week_ending())
    grid = cell_grid(spark, config.verticals, config.channels, "week_ending", weeks_through(config.history_start, as_of))
    return funnel(touches, ["week_ending", *CELL], fill=grid).select("week_ending", *CELL, *FUNNEL_MEASURES)


# ---------------------------------------------------------------- daily


def daily_cells(touches: DataFrame, config: AuditConfig) -> DataFrame:
    """8 rows for every date with an audited touch, zeros where a cell is empty."""
    per_day = funnel(audited(touches, config.verticals), ["date", *CELL])
    return filled_per_period(per_day, config.verticals, config.channels, "date")


def daily_funnel(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Paid funnel per day, vertical and channel for days with audited traffic."""
    start = as_date(start, config.history_start)
    end = as_date(end, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    touches = paid_touches(tables.visits, tables.category_dim, start, end, config)
    return daily_cells(touches, config).select("date", *CELL, *FUNNEL_MEASURES)


def campaign_daily_funnel(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Paid funnel per day, vertical, channel and campaign; no floor, no zero rows."""
    start = as_date(start, config.history_start)
    end = as_date(end, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    touches = paid_touches(tables.visits, tables.category_dim, start, end, config)
    rollup = campaign_rollup(touches, ["date"], config)
    return campaigns_from(rollup, ["date"], 0).select("date", *CELL, "campaign", *FUNNEL_MEASURES)


def trailing_window_funnel(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The rolling funnel as of every day start..end (8 rows per day)."""
    start = as_date(start, dt.date(2026, 1, 31))
    end = as_date(end, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    first = start - dt.timedelta(days=config.lookback_days)
    touches = audited(paid_touches(tables.visits, tables.category_dim, first, end, config), config.verticals)
    rollup = client_rollup(touches, ["date", *CELL])
    return trailing_funnel(rollup, start, end, config.lookback_days + 1, config.verticals, config.channels)

