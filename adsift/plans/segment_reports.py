"""Weekly property segment reports: paid leads per listing and segment,
listing classification, segment demand and its totals, bands and gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_CONFIG, PROPERTY_CATEGORY_RANGE, AuditConfig, as_date
from adsift.functions.dates import week_period
from adsift.functions.expressions import is_paid_human, ratio
from adsift.operators import segments
from adsift.operators.common import global_rank
from adsift.session import ensure_checkpoint_dir
from adsift.sources.tables import AuditTables, period_scan


def latest_week(tables: AuditTables, through: dt.date | None = None) -> dt.date | None:
    """Greatest ``week_ending`` upstream, or that up to ``through`` (a single value read by the driver)."""
    weeks = tables.segment_effectiveness
    if through is not None:
        weeks = weeks.where(F.col("week_ending") <= F.lit(through))
    row = weeks.agg(F.max("week_ending").alias("w")).first()
    return row["w"] if row else None


def _week_end(tables: AuditTables, week_end: dt.date | str | None) -> dt.date:
    if week_end is not None:
        return as_date(week_end)
    found = latest_week(tables)
    if found is None:
        raise ValueError("segment_effectiveness holds no week")
    return found


def priced_ads(
    tables: AuditTables, config: AuditConfig, ads: DataFrame | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Property listings with thresholds and price tier (all, or the given ``ads``)."""
    tz = tables.spark.conf.get("spark.sql.session.timeZone")
    return segments.ad_price_tier(
        tables.ads if ads is None else ads, tables.price_tiers, tables.legacy_price_tiers, tz, carried
    )


def week_paid_leads(tables: AuditTables, week_end: dt.date, config: AuditConfig) -> DataFrame:
    """Paid leads per listing for the week ending ``week_end``."""
    return segments.paid_leads_per_ad(tables.leads, tables.visits, week_period(week_end), config.channels)


def classified_leads(
    tables: AuditTables, per_ad: DataFrame, config: AuditConfig, carried: Sequence[str] = ("n_leads",)
) -> DataFrame:
    """The listings of ``per_ad`` with their segment; the lead counts ride along.

    Leads and sessions are joined once, and only listings that received a paid
    lead are classified.
    """
    priced = priced_ads(tables, config, tables.ads.join(per_ad, "ad_id"), carried)
    return segments.ad_segments(priced, tables.primary_ads, carried)


def week_paid_segments(tables: AuditTables, week_end: dt.date, config: AuditConfig) -> DataFrame:
    """Paid leads per segment for the week ending ``week_end``."""
    return segments.paid_leads_per_segment(classified_leads(tables, week_paid_leads(tables, week_end, config), config))


def paid_leads_per_ad(
    spark: SparkSession, root: str, week_end: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Paid, non-bot lead events of one week per property listing."""
    tables = AuditTables(spark, root)
    return week_paid_leads(tables, _week_end(tables, week_end), config)


def ad_price_tier(spark: SparkSession, root: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Price tier of every approved property listing."""
    priced = priced_ads(AuditTables(spark, root), config)
    return priced.select("ad_id", "mid_tier", "high_tier", "price_segment", "tier")


def ad_segment_classification(spark: SparkSession, root: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Market segment of every approved property listing."""
    tables = AuditTables(spark, root)
    return segments.ad_segments(priced_ads(tables, config), tables.primary_ads)


def paid_leads_per_segment(
    spark: SparkSession, root: str, week_end: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Paid leads of one week per property market segment."""
    tables = AuditTables(spark, root)
    return week_paid_segments(tables, _week_end(tables, week_end), config)


def demand_rows(tables: AuditTables, week_end: dt.date, config: AuditConfig) -> DataFrame:
    """Segment demand rows of the week ending ``week_end``."""
    week_rows = segments.week_segments(tables.segment_effectiveness, week_end)
    return segments.segment_demand(week_rows, week_paid_segments(tables, week_end, config))


def segment_demand(
    spark: SparkSession, root: str, week_end: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The week's upstream segments with paid leads and the paid share of their leads."""
    tables = AuditTables(spark, root)
    return demand_rows(tables, _week_end(tables, week_end), config)


def grand_total_row(tables: AuditTables, week_end: dt.date, config: AuditConfig) -> DataFrame:
    """The grand-total row of the week ending ``week_end``."""
    week_rows = segments.week_segments(tables.segment_effectiveness, week_end)
    return segments.segment_grand_total(week_rows, week_paid_segments(tables, week_end, config))


def segment_grand_total(
    spark: SparkSession, root: str, week_end: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One total row over the week's segments with the overall paid share."""
    tables = AuditTables(spark, root)
    return grand_total_row(tables, _week_end(tables, week_end), config)


def segment_deficit_ranking(
    spark: SparkSession, root: str, week_end: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The week's segments ranked by unrounded lead deficit, largest first."""
    tables = AuditTables(spark, root)
    ensure_checkpoint_dir(spark)
    rows = segments.week_segments(tables.segment_effectiveness, _week_end(tables, week_end)).select(
        "segment_full", "lead_deficit"
    )
    ranked = global_rank(rows, [F.col("lead_deficit").desc_nulls_last(), F.col("segment_full").asc()])
    return ranked.select("rank", "segment_full", "lead_deficit")


def digital_share_band(
    spark: SparkSession, root: str, week_end: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Colour band of each segment's paid share: green from 30%, yellow from 15%."""
    return segments.digital_share_band(segment_demand(spark, root, week_end, config))


def every_week_paid_leads(tables: AuditTables, config: AuditConfig, keys: Sequence[str] = ()) -> DataFrame:
    """Paid leads per listing for every upstream week, split by ``keys`` of the session.

    Lead events are paired with their paid sessions on the same date and reduced to
    one row per listing and day; each day then counts toward the upstream weeks
    ending 0 to 6 days later. The work grows with the history, not with weeks times history.
    """
    low, high = PROPERTY_CATEGORY_RANGE
    weeks = tables.segment_effectiveness.select("week_ending").distinct()
    first, last = weeks.agg(F.min("week_ending"), F.max("week_ending")).first()
    if first is None:  # no week upstream: nothing to date, and no row to report
        first = last = config.history_start
    start = first - dt.timedelta(days=6)
    lead_keys = (
        period_scan(tables.leads, start, last).where(F.col("category").between(low, high))
        .groupBy(*segments.SESSION_KEY, "ad_id")
        .agg(F.count(F.lit(1)).alias("lead_rows"))
    )
    sessions = (
        period_scan(tables.visits, start, last).where(is_paid_human(config.channels))
        .groupBy(*segments.SESSION_KEY, *keys)
        .agg(F.count(F.lit(1)).alias("session_rows"))
    )
    per_ad_day = (
        lead_keys.join(sessions, segments.SESSION_KEY, "inner")
        .groupBy("date", "ad_id", *keys)
        .agg(F.sum(F.col("lead_rows") * F.col("session_rows")).alias("n_leads"))
    )
    return (
        per_ad_day.select(
            "ad_id", *keys, "n_leads", F.explode(F.sequence(F.col("date"), F.date_add("date", 6))).alias("week_ending")
        )
        .join(weeks, "week_ending", "left_semi")
        .groupBy("week_ending", "ad_id", *keys)
        .agg(F.sum("n_leads").cast("bigint").alias("n_leads"))
    )


def segment_weekly_history(spark: SparkSession, root: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Segment demand for every upstream week: the trend of paid share per segment."""
    tables = AuditTables(spark, root)
    classified = classified_leads(tables, every_week_paid_leads(tables, config), config, ("week_ending", "n_leads"))
    paid = segments.paid_leads_per_segment(classified, ("week_ending", "segment_full"))
    rows = tables.segment_effectiveness.join(paid, ["week_ending", "segment_full"], "left")
    total = F.coalesce(F.col("total_leads"), F.lit(0))
    digital = F.coalesce(F.col("digital_leads"), F.lit(0)).cast("bigint")
    return rows.select(
        "week_ending",
        "segment_full",
        total.cast("bigint").alias("total_leads"),
        digital.alias("digital_leads"),
        F.when(total > 0, F.bround(digital / total, 4)).alias("digital_pct"),
    )


def campaign_segment_fit(spark: SparkSession, root: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether each paid campaign's property leads reach segments that lack leads.

    Over all upstream weeks, a lead is ``short`` when its segment had a lead deficit
    that week, ``served`` when the segment is listed without one, and ``unlisted`` otherwise.
    """
    tables = AuditTables(spark, root)
    per_ad = every_week_paid_leads(tables, config, ["campaign"])
    classified = classified_leads(tables, per_ad, config, ("week_ending", "campaign", "n_leads"))
    paid = segments.paid_leads_per_segment(classified, ("week_ending", "segment_full", "campaign"))
    lacking = F.coalesce(F.max(F.col("lead_deficit") > 0), F.lit(False))
    upstream = tables.segment_effectiveness.groupBy("week_ending", "segment_full").agg(lacking.alias("short"))
    short = F.col("short")
    counts = paid.join(upstream, ["week_ending", "segment_full"], "left").groupBy("campaign").agg(
        F.sum("digital_leads").alias("paid_leads"),
        *[
            F.sum(F.when(rule, F.col("digital_leads")).otherwise(0)).alias(f"{name}_leads")
            for name, rule in {"short": short, "served": ~short, "unlisted": short.isNull()}.items()
        ],
    )
    return counts.withColumn("short_share", ratio("short_leads", F.col("short_leads") + F.col("served_leads")))


def segment_coverage_gaps(
    spark: SparkSession, root: str, week_end: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Paid leads of the week that reach no upstream segment row, and why."""
    tables = AuditTables(spark, root)
    week = _week_end(tables, week_end)
    paid = week_paid_segments(tables, week, config)
    upstream = segments.week_segments(tables.segment_effectiveness, week).select("segment_full").distinct()
    missing = paid.join(upstream, "segment_full", "left_anti")
    return missing.select(
        "segment_full",
        "digital_leads",
        F.when(F.col("segment_full").isNull(), F.lit("no_key")).otherwise(F.lit("not_upstream")).alias("reason"),
    )
