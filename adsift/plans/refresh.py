"""Refresh jobs that publish the dashboard's result tables behind row-count gates.

* ``rolling_refresh``: rebuilds the rolling funnel, campaign and spend tables
  and carries the costly ``save`` audience forward from the previous result.
* ``monthly_refresh``: replaces one month of the monthly history.
* ``daily_history_append``: adds the days after the latest recorded day.
* ``weekly_segment_refresh``: replaces the property segment entry when a new
  upstream week arrives.
* ``full_refresh_run``: runs the four in that order and reports each outcome.

Each job scans only the dates it changes. Within a run the paid touches are
rolled up once to one row per day, cell, campaign and client; that cube is
checkpointed to the cluster's shared checkpoint folder and every table and
gate count of the run is derived from it. Only gate counts and high-water
marks reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, PublishGates, as_date
from adsift.functions.dates import month_period, month_start, rolling_period
from adsift.operators import audit, segments
from adsift.operators.funnel import (
    Grain,
    audited,
    client_rollup,
    coarsen_rollup,
    combined_funnel,
    filled_per_period,
    funnel_measures,
    paid_touches,
    zero_filled,
)
from adsift.operators.spend import campaign_spend
from adsift.plans.segment_reports import latest_week, week_paid_segments
from adsift.plans.store import Parts, ResultStore
from adsift.schemas import FUNNEL_MEASURES
from adsift.session import ensure_checkpoint_dir, fresh_run_dir
from adsift.sources.tables import AuditTables, period_scan

CELL = ["vertical", "channel"]
CAMPAIGN = ["vertical", "channel", "campaign"]

WRITTEN, SKIPPED, FAILED, NOT_RUN = "written", "skipped", "failed", "not_run"

SEGMENT_DEMAND_DDL = (
    "segment_full string, domain string, category_name string, region string, tier string, "
    "is_focus_segment boolean, distinct_ads bigint, dau_w_lead double, total_leads bigint, "
    "total_lead_need double, lead_gap double, dwl_gap double, quadrant_demand_supply string, "
    "digital_leads bigint, digital_pct double"
)


@dataclass
class RefreshResult:
    """Outcome of one refresh: status, the rows it published, and their count."""

    status: str
    rows: DataFrame
    count: int
    detail: str = ""
    cube: DataFrame | None = None


def _empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema)


def touch_cube(tables: AuditTables, start: dt.date, end: dt.date, config: AuditConfig) -> DataFrame:
    """Paid touches (any vertical) rolled up per date, cell, campaign and client.

    Several results and gate counts of a run read it, so it is checkpointed
    and the sessions are scanned once.
    """
    ensure_checkpoint_dir(tables.spark)
    touches = paid_touches(tables.visits, tables.category_dim, start, end, config)
    return client_rollup(touches, ["date", *CAMPAIGN]).checkpoint(eager=True)


def count_rows(*frames: DataFrame) -> list[int]:
    """Row counts of several DataFrames, computed in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).withColumn("i", F.lit(i)) for i, df in enumerate(frames)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r["i"]: r["n"] for r in union.collect()}
    return [int(found[i]) for i in range(len(frames))]


def cube_funnel(cube: DataFrame, keys: list[str]) -> DataFrame:
    """Funnel measures per ``keys`` (any vertical) from the touch cube."""
    return funnel_measures(coarsen_rollup(cube, keys), keys)


def _store(spark: SparkSession, store_root: str | None, label: str) -> ResultStore:
    return ResultStore(spark, store_root or fresh_run_dir(spark, label))


# ---------------------------------------------------------------- gates


def publish_gates(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Row counts of every publishable result against its minimum: pass, fail or skip."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    gates = config.gates
    rolling = rolling_period(as_of, config.lookback_days)
    month = month_period(as_of, as_of)

    # One scan of the sessions serves all traffic counts. Days need no clients, only the cells that have touches.
    first = min(rolling.start, month.start, config.history_start)
    day = F.col("date")
    grains = [
        Grain("rolling", by_campaign=True, where=day >= F.lit(rolling.start)),
        Grain("monthly", by_campaign=True, where=day >= F.lit(month.start)),
        Grain("daily", day, where=day >= F.lit(config.history_start), clients=False),
    ]
    figures = combined_funnel(paid_touches(tables.visits, tables.category_dim, first, as_of, config), grains)
    per_cell = figures.groupBy("grain", "period", *CELL).agg(F.count_if(F.col("dau") >= config.min_dau).alias("campaigns"))

    def cells(grain: str) -> Column:
        return F.count_if(F.col("grain") == grain)

    def campaigns(grain: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("grain") == grain, F.col("campaigns"))), F.lit(0))

    counted = {
        "rolling_funnel": cells("rolling"),
        "rolling_campaigns": campaigns("rolling"),
        "monthly_funnel": cells("monthly"),
        "monthly_campaigns": campaigns("monthly"),
        "daily_funnel": cells("daily"),
    }
    totals = per_cell.agg(*[count.cast("bigint").alias(name) for name, count in counted.items()])
    rows = [
        F.struct(F.lit(n).alias("result"), F.col(n).alias("row_count"), F.lit(getattr(gates, n)).cast("bigint").alias("minimum"))
        for n in counted
    ]
    traffic_rows = totals.select(F.inline(F.array(*rows)))

    def count_row(result: str, df: DataFrame, minimum: int) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(result).alias("result"), "row_count", F.lit(minimum).cast("bigint").alias("minimum")
        )

    week = latest_week(tables)
    segment_rows = tables.segment_effectiveness.where(
        F.col("week_ending") == F.lit(week) if week is not None else F.lit(False)
    )
    spend_rows = campaign_spend(period_scan(tables.spend_daily, rolling.start, rolling.end))
    counts = traffic_rows.unionByName(count_row("rolling_spend", spend_rows, gates.rolling_spend)).unionByName(
        count_row("segments", segment_rows, gates.segments)
    )
    daily_range_days = (as_of - config.history_start).days + 1
    one_day = daily_range_days == 1
    status = (
        F.when(F.col("row_count") >= F.col("minimum"), F.lit("pass"))
        .when((F.col("result") == "daily_funnel") & F.lit(one_day), F.lit("skip"))
        .otherwise(F.lit("fail"))
    )
    return counts.withColumn("status", status)


# ---------------------------------------------------------------- rolling


def run_rolling_refresh(
    spark: SparkSession,
    root: str,
    store: ResultStore,
    as_of: dt.date,
    min_dau: int,
    gates: PublishGates,
    config: AuditConfig,
    prior_saves: DataFrame | None = None,
) -> RefreshResult:
    """``prior_saves`` overrides the ``prior_saves`` table, for example with the
    saves of a previously published rolling document
    (``sources.snapshots.prior_saves_from_rolling``). So do the saves of a store that
    was seeded from earlier documents; they stay with its rolling results."""
    tables = AuditTables(spark, root)
    seeded = store.read("rolling", "saves")
    saves = next(rows for rows in (prior_saves, seeded, tables.prior_saves) if rows is not None)
    window = rolling_period(as_of, config.lookback_days)
    cube = touch_cube(tables, window.start, window.end, config)
    cells_all = cube_funnel(cube, CELL)
    campaigns_all = cube_funnel(cube, CAMPAIGN).where(F.col("dau") >= min_dau)
    spend = campaign_spend(period_scan(tables.spend_daily, window.start, window.end))

    counts = tuple(count_rows(cells_all, campaigns_all, spend))
    needed = (gates.rolling_funnel, gates.rolling_campaigns, gates.rolling_spend)
    cells = zero_filled(audited(cells_all, config.verticals), config.verticals, config.channels)
    funnel_rows = audit.with_cell_saves(cells, saves).select(*CELL, *FUNNEL_MEASURES, "save")
    if any(c < n for c, n in zip(counts, needed)):
        return RefreshResult(FAILED, _empty_like(funnel_rows), 0, f"gate counts {counts} below {needed}", cube)

    campaign_rows = audit.carry_forward_campaigns(audited(campaigns_all, config.verticals), saves, config.verticals).select(*CAMPAIGN, "dau", "save", "dau_w_adview", "dau_w_lead", "total_lead")
    store.publish("rolling", {"funnel": funnel_rows, "campaigns": campaign_rows, "spend": spend}, as_of, keep=["saves"])
    published = store.read("rolling", "funnel")
    return RefreshResult(WRITTEN, published, published.count(), cube=cube)


def rolling_refresh(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    as_of: dt.date | str | None = None,
    min_dau: int | None = None,
    gates: PublishGates | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rebuild and publish the rolling tables; returns the published funnel rows
    (none when a gate fails). Without ``store_root`` the run starts from an
    empty store in a new folder under the shared checkpoint folder."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    floor = config.min_dau if min_dau is None else min_dau
    store = _store(spark, store_root, "rolling")
    return run_rolling_refresh(spark, root, store, as_of, floor, gates or config.gates, config).rows


# ---------------------------------------------------------------- monthly


def run_monthly_refresh(
    spark: SparkSession,
    root: str,
    store: ResultStore,
    as_of: dt.date,
    month: dt.date,
    min_dau: int,
    gates: PublishGates,
    config: AuditConfig,
    window_cube: DataFrame | None = None,
) -> RefreshResult:
    """``window_cube``: a touch cube already covering the month's period (such as
    the rolling window's), reused instead of scanning the sessions again."""
    tables = AuditTables(spark, root)
    period = month_period(month, as_of)
    first = period.start
    if window_cube is not None:
        cube = window_cube.where(F.col("date").between(F.lit(period.start), F.lit(period.end)))
    else:
        cube = touch_cube(tables, period.start, period.end, config)
    cells_all = cube_funnel(cube, CELL)
    campaigns_all = cube_funnel(cube, CAMPAIGN).where(F.col("dau") >= min_dau)
    month_col = F.lit(first).alias("month")
    cells = zero_filled(audited(cells_all, config.verticals), config.verticals, config.channels)
    funnel_rows = cells.select(month_col, *CELL, *FUNNEL_MEASURES)
    counts = tuple(count_rows(cells_all, campaigns_all))
    if counts[0] < gates.monthly_funnel or counts[1] < gates.monthly_campaigns:
        return RefreshResult(FAILED, _empty_like(funnel_rows), 0, f"gate counts {counts}")

    campaign_rows = audited(campaigns_all, config.verticals).select(month_col, *CAMPAIGN, *FUNNEL_MEASURES)
    spend_rows = campaign_spend(period_scan(tables.spend_daily, period.start, period.end)).select(
        month_col, "campaign", "lead", "spend"
    )
    marks = cube.agg(F.max("date").alias("data_through")).select(
        month_col, F.lit(as_of).alias("run_date"), "data_through"
    )
    new = {"funnel": funnel_rows, "campaigns": campaign_rows, "spend": spend_rows, "months": marks}

    def this_month(key: str) -> bool:
        return key == str(first)

    store.publish("monthly", {name: Parts(rows, "month", this_month) for name, rows in new.items()}, as_of)
    published = store.read("monthly", "funnel", only=this_month)
    return RefreshResult(WRITTEN, published, published.count())


def monthly_refresh(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    as_of: dt.date | str | None = None,
    month: dt.date | str | None = None,
    min_dau: int | None = None,
    gates: PublishGates | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Replace one month (default: the month of as_of) in the monthly history;
    returns that month's published funnel rows (none when a gate fails)."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    month = month_start(as_date(month, as_of))
    floor = config.min_dau if min_dau is None else min_dau
    store = _store(spark, store_root, "monthly")
    return run_monthly_refresh(spark, root, store, as_of, month, floor, gates or config.gates, config).rows


# ---------------------------------------------------------------- daily


def daily_marks(spark: SparkSession, last_day: dt.date | None, as_of: dt.date, config: AuditConfig) -> DataFrame:
    """The daily history's latest day with traffic, its start and the run date."""
    return spark.createDataFrame([(last_day, config.history_start, as_of)], "last_day date, history_start date, run_date date")


def run_daily_append(
    spark: SparkSession,
    root: str,
    store: ResultStore,
    as_of: dt.date,
    config: AuditConfig,
    lookback_days: int = 0,
) -> RefreshResult:
    """Append the days after the latest recorded day through ``as_of``.

    ``lookback_days`` re-reads that many recorded days before the mark as
    well (for days loaded partly or late); their rows are replaced. With the
    default 0, recorded days are never rewritten.
    """
    tables = AuditTables(spark, root)
    recorded = [dt.date.fromisoformat(day) for day in store.parts("daily", "funnel")]
    start = config.history_start
    if recorded:
        start = max(start, recorded[-1] + dt.timedelta(days=1 - lookback_days))
    empty = tables.spark.createDataFrame(
        [], "date date, vertical string, channel string, dau bigint, dau_w_adview bigint, dau_w_lead bigint, total_lead bigint"
    )
    if start > as_of:
        return RefreshResult(SKIPPED, empty, 0, "history already current")
    new_days = (as_of - start).days + 1
    ensure_checkpoint_dir(spark)
    touches = paid_touches(tables.visits, tables.category_dim, start, as_of, config)
    per_day_all = funnel_measures(client_rollup(touches, ["date", *CELL]), ["date", *CELL]).checkpoint(eager=True)
    shown = F.col("vertical").isin(list(config.verticals))
    found = per_day_all.agg(F.count("*").alias("rows"), F.max(F.when(shown, F.col("date"))).alias("last_day")).first()
    if found["rows"] == 0:
        if new_days == 1:
            return RefreshResult(SKIPPED, empty, 0, f"no data yet for {start}")
        return RefreshResult(FAILED, empty, 0, f"no data for {start}..{as_of}")

    per_day = audited(per_day_all, config.verticals)
    added = filled_per_period(per_day, config.verticals, config.channels, "date").select(
        "date", *CELL, *FUNNEL_MEASURES
    )
    new_spend = campaign_spend(period_scan(tables.spend_daily, start, as_of), ["date"]).select(
        "date", "campaign", "lead", "spend"
    )

    def read_now(day: str) -> bool:
        return str(start) <= day <= str(as_of)

    # Every day read is replaced as a whole: spend refunded since then has no new row.
    tables_out = {"funnel": Parts(added, "date", read_now), "spend": Parts(new_spend, "date", read_now)}
    kept_days = [day for day in recorded if not read_now(str(day))]
    last_day = max([day for day in (*kept_days, found["last_day"]) if day is not None], default=None)
    store.publish("daily", tables_out | {"marks": daily_marks(spark, last_day, as_of, config)}, as_of)
    published = store.read("daily", "funnel", only=read_now)
    return RefreshResult(WRITTEN, published, published.count())


def daily_history_append(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    as_of: dt.date | str | None = None,
    lookback_days: int = 0,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Append the days after the latest recorded day through as_of; returns the
    added funnel rows (none when skipped or failed)."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    store = _store(spark, store_root, "daily")
    return run_daily_append(spark, root, store, as_of, config, lookback_days).rows


# ---------------------------------------------------------------- segments


def run_segment_refresh(
    spark: SparkSession,
    root: str,
    store: ResultStore,
    as_of: dt.date,
    gates: PublishGates,
    config: AuditConfig,
    vertical: str = "pty",
) -> RefreshResult:
    """Publish the newest upstream week's segment rows for ``vertical`` unless already stored or gated."""
    tables = AuditTables(spark, root)
    week = latest_week(tables)
    if week is None:
        return RefreshResult(SKIPPED, spark.createDataFrame([], SEGMENT_DEMAND_DDL), 0, "no upstream week")
    week_rows = segments.week_segments(tables.segment_effectiveness, week)
    entries = store.read("segments", "entries")
    if entries is not None:
        stored = entries.where(F.col("vertical") == vertical).agg(F.max("week_ending").alias("w")).first()["w"]
        if stored == week:
            return RefreshResult(
                SKIPPED, spark.createDataFrame([], SEGMENT_DEMAND_DDL), 0, f"week {week} already stored"
            )
    count = week_rows.count()
    if count < gates.segments:
        return RefreshResult(FAILED, spark.createDataFrame([], SEGMENT_DEMAND_DDL), 0, f"{count} segment rows")

    paid = week_paid_segments(tables, week, config).checkpoint(eager=True)
    demand = segments.segment_demand(week_rows, paid)
    total = segments.segment_grand_total(week_rows, paid)
    run_time = dt.datetime.now(dt.timezone.utc)
    new = {
        "entries": spark.createDataFrame(
            [(vertical, week, run_time)], "vertical string, week_ending date, generated_at timestamp"
        ),
        "segments": demand.select(F.lit(vertical).alias("vertical"), "*"),
        "grand_total": total.select(F.lit(vertical).alias("vertical"), "*"),
    }

    def this_vertical(key: str) -> bool:
        return key == vertical

    store.publish("segments", {name: Parts(rows, "vertical", this_vertical) for name, rows in new.items()}, as_of)
    published = store.read("segments", "segments", only=this_vertical).drop("vertical")
    return RefreshResult(WRITTEN, published, published.count())


def weekly_segment_refresh(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    as_of: dt.date | str | None = None,
    gates: PublishGates | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the newest upstream week's property segment demand; returns its
    rows (none when skipped or failed)."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    store = _store(spark, store_root, "segments")
    return run_segment_refresh(spark, root, store, as_of, gates or config.gates, config).rows


# ---------------------------------------------------------------- full run

STAGES = ("rolling_refresh", "monthly_refresh", "daily_history_append", "weekly_segment_refresh")


def run_all(
    spark: SparkSession,
    root: str,
    store: ResultStore,
    as_of: dt.date,
    config: AuditConfig = DEFAULT_CONFIG,
    lookback_days: int = 0,
) -> list[tuple[int, str, str, int, str]]:
    """Run the four refreshes in order, stopping after the first failure.

    ``lookback_days`` is passed to the daily append (re-read recent days)."""
    gates = config.gates
    shared: dict[str, DataFrame | None] = {}
    covered = rolling_period(as_of, config.lookback_days).start <= month_start(as_of)

    def rolling() -> RefreshResult:
        result = run_rolling_refresh(spark, root, store, as_of, config.min_dau, gates, config)
        shared["cube"] = result.cube
        return result

    jobs = {
        "rolling_refresh": rolling,
        # A window that covers the month to date has its touches already.
        "monthly_refresh": lambda: run_monthly_refresh(
            spark, root, store, as_of, month_start(as_of), config.min_dau, gates, config, shared["cube"] if covered else None
        ),
        "daily_history_append": lambda: run_daily_append(spark, root, store, as_of, config, lookback_days),
        "weekly_segment_refresh": lambda: run_segment_refresh(spark, root, store, as_of, gates, config),
    }
    report = []
    failed = False
    for position, stage in enumerate(STAGES, start=1):
        if failed:
            report.append((position, stage, NOT_RUN, 0, ""))
            continue
        result = jobs[stage]()
        failed = result.status == FAILED
        report.append((position, stage, result.status, result.count if result.status == WRITTEN else 0, result.detail))
    return report


def full_refresh_run(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    as_of: dt.date | str | None = None,
    lookback_days: int = 0,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the rolling, monthly, daily and segment refreshes; one row per stage."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    report = run_all(spark, root, _store(spark, store_root, "refresh"), as_of, config, lookback_days)
    return spark.createDataFrame(
        [r[:4] for r in report], "position int, stage string, status string, rows bigint"
    )
