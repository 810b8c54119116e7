"""Paid-traffic funnel: touches, per-client rollups and exact audience counts.

A *touch* is one element of a session's ``category`` array on a paid,
non-bot session, mapped to the vertical of its category. Funnel measures
per grain are:

* ``dau``: distinct non-null clients,
* ``dau_w_adview`` / ``dau_w_lead``: distinct non-null clients with a touch
  whose ad-view / lead count is above 0,
* ``total_lead``: sum of lead counts (0 when none).

Three conditional distinct counts would make Spark expand every row three
times. Instead the touches are first rolled up to one row per
(grain, client) with ``max`` flags and summed leads — a partial aggregation
that also absorbs very hot clients map-side — and then counted per grain.
The per-client rollup is associative, so a fine rollup (per day) can be
coarsened to any longer period without returning to the raw sessions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import AuditConfig
from adsift.functions.expressions import category_number, grid_of, is_paid_human
from adsift.schemas import FUNNEL_MEASURES
from adsift.sources.tables import period_scan

TOUCH_COLUMNS = ("date", "client_id", "channel", "campaign")


def paid_traffic(visits: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Sessions on a paid channel whose bot flag is false or null."""
    return visits.where(is_paid_human(channels))


def category_touches(visits: DataFrame, keep: Sequence[str] = TOUCH_COLUMNS) -> DataFrame:
    """One row per element of ``category``; a null or empty array gives none."""
    return visits.select(*keep, F.explode("category").alias("__t")).select(
        *keep,
        F.col("__t.category_id").alias("category_id"),
        F.col("__t.adview_count").alias("adview_count"),
        F.col("__t.lead_count").alias("lead_count"),
    )


def touch_verticals(touches: DataFrame, category_dim: DataFrame) -> DataFrame:
    """Vertical of each touch; touches whose id does not map are dropped.

    The category id is read as decimal text; repeated dimension rows repeat
    the touch, as a plain lookup join does.
    """
    dim = category_dim.where(F.col("vertical").isNotNull()).select(
        F.col("category").alias("__category"), "vertical"
    )
    return touches.join(
        dim,
        category_number("category_id") == F.col("__category"),
        "inner",
    ).drop("__category")


def paid_touches(
    visits: DataFrame,
    category_dim: DataFrame,
    start: dt.date,
    end: dt.date,
    config: AuditConfig,
    keep: Sequence[str] = TOUCH_COLUMNS,
) -> DataFrame:
    """Touches of paid, non-bot sessions dated start..end, with a non-null vertical."""
    sessions = paid_traffic(period_scan(visits, start, end), config.channels)
    return touch_verticals(category_touches(sessions, keep), category_dim)


def client_rollup(touches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per grain and client: any ad view, any lead, summed leads."""
    return touches.groupBy(*keys, "client_id").agg(
        F.max(F.col("adview_count") > 0).alias("has_adview"),
        F.max(F.col("lead_count") > 0).alias("has_lead"),
        F.sum("lead_count").alias("leads"),
    )


def coarsen_rollup(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-roll a finer client rollup to a coarser grain."""
    return rollup.groupBy(*keys, "client_id").agg(
        F.max("has_adview").alias("has_adview"),
        F.max("has_lead").alias("has_lead"),
        F.sum("leads").alias("leads"),
    )


def funnel_measures(rollup: DataFrame, keys: Sequence[str], fill: DataFrame | None = None) -> DataFrame:
    """Exact funnel measures per grain from a client rollup.

    ``fill`` holds grain keys that must appear even without touches; they
    join the same aggregation (no extra shuffle) and come out as zeros. The
    result then carries ``has_touches``, telling real cells from filled ones.
    """
    rows = rollup
    extra = []
    if fill is not None:
        blanks = fill.select(
            *keys,
            F.lit(None).cast("string").alias("client_id"),
            F.lit(None).cast("boolean").alias("has_adview"),
            F.lit(None).cast("boolean").alias("has_lead"),
            F.lit(None).cast("bigint").alias("leads"),
            F.lit(False).alias("_real"),
        )
        rows = rollup.select(*keys, "client_id", "has_adview", "has_lead", "leads", F.lit(True).alias("_real"))
        rows = rows.unionByName(blanks)
        extra = [F.max("_real").alias("has_touches")]
    known = F.col("client_id").isNotNull()
    return rows.groupBy(*keys).agg(
        F.count("client_id").alias("dau"),
        F.count_if(known & F.col("has_adview")).alias("dau_w_adview"),
        F.count_if(known & F.col("has_lead")).alias("dau_w_lead"),
        F.coalesce(F.sum("leads"), F.lit(0)).cast("bigint").alias("total_lead"),
        *extra,
    )


def funnel(touches: DataFrame, keys: Sequence[str], fill: DataFrame | None = None) -> DataFrame:
    """Funnel measures of ``touches`` per ``keys`` (zero rows for ``fill`` keys)."""
    return funnel_measures(client_rollup(touches, keys), keys, fill)


@dataclass(frozen=True)
class Grain:
    """One of several funnels that are counted together: per ``period``, cell and maybe campaign.

    ``period`` is a date column (none: all touches are one period); touches that do not
    meet ``where`` are left out of this grain only. Without ``clients`` only leads are counted,
    which spares the shuffle one row per client.
    """

    name: str
    period: Column | None = None
    by_campaign: bool = False
    where: Column | None = None
    clients: bool = True


GRAIN_KEYS = ["grain", "period", "vertical", "channel", "campaign"]


def combined_funnel(touches: DataFrame, grains: Sequence[Grain]) -> DataFrame:
    """Funnel measures of several grains from one pass over the touches.

    Distinct clients of a cell are not the sum of its campaigns' clients, so each touch
    counts once towards every grain that it belongs to. The partial aggregation absorbs
    the copies before the shuffle. Rows have ``GRAIN_KEYS`` and the measures; a grain
    without campaigns has a null ``campaign``.
    """

    def entry(g: Grain) -> Column:
        own = F.struct(
            F.lit(g.name).alias("grain"),
            (F.lit(None) if g.period is None else g.period).cast("date").alias("period"),
            (F.col("campaign") if g.by_campaign else F.lit(None)).cast("string").alias("campaign"),
            (F.col("client_id") if g.clients else F.lit(None)).cast("string").alias("client_id"),
        )
        return own if g.where is None else F.when(g.where, own)

    entries = F.inline(F.array(*[entry(g) for g in grains]))
    spread = touches.select("vertical", "channel", "adview_count", "lead_count", entries)
    return funnel(spread.where(F.col("grain").isNotNull()), GRAIN_KEYS)


def grain_rows(combined: DataFrame, name: str, period: str | None = None) -> DataFrame:
    """One grain of a ``combined_funnel``, its period named ``period`` (or dropped)."""
    rows = combined.where(F.col("grain") == name).drop("grain")
    return rows.withColumnRenamed("period", period) if period else rows.drop("period")


def audited(df: DataFrame, verticals: Sequence[str]) -> DataFrame:
    """Rows of the audited verticals only."""
    return df.where(F.col("vertical").isin(list(verticals)))


def cell_grid(
    spark: SparkSession,
    verticals: Sequence[str],
    channels: Sequence[str],
    period_col: str | None = None,
    periods: Sequence | None = None,
) -> DataFrame:
    """Every vertical and channel cell (per listed period), expanded from literals."""
    cells = F.inline(grid_of({"vertical": list(verticals), "channel": list(channels)}))
    base = spark.range(1)
    if period_col is None:
        return base.select(cells)
    return base.select(F.explode(F.array(*[F.lit(p) for p in periods])).alias(period_col)).select(period_col, cells)


def zero_filled(
    funnel_df: DataFrame,
    verticals: Sequence[str],
    channels: Sequence[str],
    period_col: str | None = None,
    periods: Sequence | None = None,
) -> DataFrame:
    """Funnel rows completed to every cell (per listed period), zeros where empty."""
    keys = ([period_col] if period_col else []) + ["vertical", "channel"]
    grid = cell_grid(funnel_df.sparkSession, verticals, channels, period_col, periods)
    real = funnel_df.select(*keys, *FUNNEL_MEASURES, F.lit(True).alias("_real"))
    blank = grid.select(
        *keys, *[F.lit(0).cast("bigint").alias(m) for m in FUNNEL_MEASURES], F.lit(False).alias("_real")
    )
    return (
        real.unionByName(blank)
        .groupBy(*keys)
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in FUNNEL_MEASURES], F.max("_real").alias("has_touches"))
    )


def filled_per_period(
    funnel_df: DataFrame, verticals: Sequence[str], channels: Sequence[str], period_col: str
) -> DataFrame:
    """All cells for every period present in ``funnel_df``, zeros where a cell is empty.

    Rows are gathered per period (a handful each) and the cell grid is
    expanded from a literal array, so no join or cross join is planned.
    """
    cell = F.struct(F.col("vertical"), F.col("channel"))
    per_period = funnel_df.groupBy(period_col).agg(
        F.map_from_entries(F.collect_list(F.struct(cell, F.struct(*FUNNEL_MEASURES)))).alias("_m")
    )
    grid = grid_of({"vertical": list(verticals), "channel": list(channels)})

    def fill(c):
        found = F.col("_m")[c]
        return F.struct(
            c["vertical"].alias("vertical"),
            c["channel"].alias("channel"),
            *[F.coalesce(found[m], F.lit(0)).cast("bigint").alias(m) for m in FUNNEL_MEASURES],
            found.isNotNull().alias("has_touches"),
        )

    return per_period.select(period_col, F.inline(F.transform(grid, fill)))
