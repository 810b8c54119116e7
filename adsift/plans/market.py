"""Weekly demand and supply of the verticals whose segments nobody computes upstream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.expressions import is_paid_human, ratio
from adsift.operators.segments import SESSION_KEY, region
from adsift.plans.funnels import week_ending, weeks_through
from adsift.plans.store import Parts, ResultStore
from adsift.session import fresh_run_dir
from adsift.sources.tables import AuditTables, period_scan

SEGMENT = ["vertical", "category", "region"]
KIND, TABLE = "vertical_segments", "demand"


def week_demand(tables: AuditTables, weeks: Sequence[dt.date], verticals: Sequence[str], config: AuditConfig) -> DataFrame:
    """Listings, leads and paid leads per segment for each of these weeks (their Sundays)."""
    spark = tables.spark
    zone = spark.conf.get("spark.sql.session.timeZone")
    lookup = tables.category_dim.where(F.col("vertical").isin(list(verticals))).distinct()
    approved = F.to_date(F.to_utc_timestamp("first_approved_time", zone))
    listings = tables.ads.join(lookup, "category").select(
        "ad_id", *SEGMENT[:2], region("city_name").alias("region"), approved.alias("approved")
    )
    # Listings are counted by the first week that has them before the weeks are laid out.
    all_weeks = F.array(*[F.lit(week) for week in weeks])
    since = F.array_min(F.filter(all_weeks, lambda week: week >= F.col("approved")))
    supply = listings.groupBy(*SEGMENT, since.alias("since")).agg(F.count("*").alias("ads")).where(F.col("since").isNotNull())
    supply = supply.select(*SEGMENT, "ads", F.explode(F.filter(all_weeks, lambda week: week >= F.col("since"))).alias("week_ending"))
    supply = supply.groupBy("week_ending", *SEGMENT).agg(F.sum("ads").alias("distinct_ads"))

    first, last = min(weeks) - dt.timedelta(days=6), max(weeks)
    events = period_scan(tables.leads, first, last).groupBy(*SESSION_KEY, "ad_id").agg(F.count("*").alias("n"))
    sessions = period_scan(tables.visits, first, last).where(is_paid_human(config.channels))
    sessions = sessions.groupBy(*SESSION_KEY).agg(F.count("*").alias("sessions"))
    sent = events.join(sessions, SESSION_KEY, "left").withColumn("week_ending", week_ending())
    sent = sent.where(F.col("week_ending").isin(list(weeks))).join(listings, "ad_id").where("approved <= week_ending")
    per_client = sent.groupBy("week_ending", *SEGMENT, "client_id").agg(
        F.sum("n").alias("leads"), F.sum(F.col("n") * F.col("sessions")).alias("digital")
    )
    demand = per_client.groupBy("week_ending", *SEGMENT).agg(
        F.sum("leads").alias("leads"), F.count("client_id").alias("clients"), F.sum("digital").alias("digital")
    )
    rows = supply.join(demand, ["week_ending", *SEGMENT], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    rows = rows.withColumns({"total_leads": count("leads"), "dau_w_lead": count("clients"), "digital_leads": count("digital")})
    market = Window.partitionBy("week_ending", "vertical")
    need = F.col("distinct_ads") * ratio(F.sum("total_leads").over(market), F.sum("distinct_ads").over(market))
    return rows.select(
        "week_ending", *SEGMENT, "distinct_ads", "total_leads", "dau_w_lead", "digital_leads",
        ratio("digital_leads", "total_leads").alias("digital_pct"), need.alias("total_lead_need"),
    )


def vertical_segment_demand(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    as_of: dt.date | str | None = None,
    verticals: Sequence[str] = ("veh", "gds", "jobs"),
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Weekly demand and supply per vertical, category and region, with the leads that paid traffic supplied.

    ``total_lead_need`` is what a segment would receive if every listing of its vertical had as many leads.
    Rows are kept in the result store, and a run adds the closed weeks that it lacks, reading only
    their dates. Returns all stored weeks. Without ``store_root`` the run starts from an empty store.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    store = ResultStore(spark, store_root or fresh_run_dir(spark, "market"))
    stored = store.parts(KIND, TABLE)
    weeks = [week for week in weeks_through(config.history_start, as_of) if week <= as_of and str(week) not in stored]
    if weeks:
        rows = week_demand(AuditTables(spark, root), weeks, verticals, config)
        store.publish(KIND, {TABLE: Parts(rows, "week_ending", lambda _: False)}, as_of)
    return store.read(KIND, TABLE)
