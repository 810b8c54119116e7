"""Rolling-window funnels for every as-of day at once.

Recomputing a 31-date window per day would scan each day 31 times. Instead,
for each (vertical, channel, client) the active dates are sorted and every
active date ``d`` contributes the as-of days ``d .. min(d + window - 1,
next active date - 1)``: the windows in which ``d`` is the latest active
date. These intervals are disjoint, so a +1 at the start and a -1 after the
end, summed per day and accumulated over the days, give the exact number
of distinct clients per window. Lead totals are plain sums and use the same
+/- trick. The only wide shuffles are the daily client rollup and the
per-client ordering; the running sums work on one row per cell and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.functions.expressions import grid_of


def trailing_funnel(
    daily_rollup: DataFrame,
    start: dt.date,
    end: dt.date,
    window_days: int,
    verticals: Sequence[str],
    channels: Sequence[str],
) -> DataFrame:
    """Funnel measures of the ``window_days``-date window ending on every day start..end.

    ``daily_rollup`` is a client rollup keyed by (date, vertical, channel,
    client_id) covering at least ``start - (window_days - 1)`` through ``end``.
    """
    cell = ["vertical", "channel"]
    # Latest day first: the later active days of a client are the rows already
    # passed, a frame that grows row by row (linear per client, one sort).
    # Rows without a client stay in (one small partition per cell): they add
    # leads but no audience.
    newest_first = Window.partitionBy(*cell, "client_id").orderBy(F.col("date").desc())
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    with_next = daily_rollup.select(
        *cell,
        "date",
        "leads",
        F.col("client_id").isNotNull().alias("known"),
        F.coalesce(F.col("has_adview"), F.lit(False)).alias("adview"),
        F.coalesce(F.col("has_lead"), F.lit(False)).alias("lead"),
        F.lag("date").over(newest_first).alias("next_any"),
        F.min(F.when(F.col("has_adview"), F.col("date"))).over(later).alias("next_adview"),
        F.min(F.when(F.col("has_lead"), F.col("date"))).over(later).alias("next_lead"),
    )

    def stop(next_col: str):
        # First as-of day no longer covered by this active date.
        limit = F.date_add(F.col("date"), window_days)
        return F.when(F.col(next_col).isNull(), limit).otherwise(F.least(limit, F.col(next_col)))

    event = "struct<day:date,d_dau:int,d_adview:int,d_lead:int,d_total:bigint>"
    known, adview, lead, leads = F.col("known"), F.col("adview"), F.col("lead"), F.col("leads")
    zero = F.lit(0)
    deltas = (
        with_next.select(
            *cell,
            F.explode(
                F.filter(
                    F.array(
                        F.struct(
                            F.col("date"),
                            known.cast("int"),
                            (known & adview).cast("int"),
                            (known & lead).cast("int"),
                            F.coalesce(leads, F.lit(0)),
                        ).cast(event),
                        F.when(known, F.struct(stop("next_any"), F.lit(-1), zero, zero, zero).cast(event)),
                        F.when(known & adview, F.struct(stop("next_adview"), zero, F.lit(-1), zero, zero).cast(event)),
                        F.when(known & lead, F.struct(stop("next_lead"), zero, zero, F.lit(-1), zero).cast(event)),
                        F.when(
                            leads.isNotNull(),
                            F.struct(F.date_add(F.col("date"), window_days), zero, zero, zero, -leads).cast(event),
                        ),
                    ),
                    lambda e: e.isNotNull() & (e["day"] <= F.lit(end)),
                )
            ).alias("e"),
        )
        .select(*cell, "e.*")
        .groupBy(*cell, "day")
        .agg(*[F.sum(c).alias(c) for c in ("d_dau", "d_adview", "d_lead", "d_total")])
    )

    first_day = start - dt.timedelta(days=window_days - 1)
    days = (
        daily_rollup.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(first_day), F.lit(end))).alias("day"))
        .select("day", F.inline(grid_of({"vertical": list(verticals), "channel": list(channels)})))
    )
    running = Window.partitionBy(*cell).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    series = days.join(deltas, ["day", *cell], "left").select(
        F.col("day").alias("as_of"),
        *cell,
        *[
            F.coalesce(F.sum(F.coalesce(F.col(d), F.lit(0))).over(running), F.lit(0)).cast("bigint").alias(m)
            for d, m in (
                ("d_dau", "dau"),
                ("d_adview", "dau_w_adview"),
                ("d_lead", "dau_w_lead"),
                ("d_total", "total_lead"),
            )
        ],
    )
    return series.where(F.col("as_of") >= F.lit(start))
