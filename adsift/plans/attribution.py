"""Which paid campaigns helped to bring a lead, beyond the session that sent it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.config import DEFAULT_CONFIG, AuditConfig
from adsift.functions.expressions import is_paid_human
from adsift.operators.common import null_safe_join
from adsift.sources.tables import AuditTables


def campaign_assisted_leads(
    spark: SparkSession, root: str, window_days: int = 30, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Leads each paid campaign assisted, beside those of the same session.

    A campaign assists a lead when the client had a paid session of it in the
    ``window_days`` before the lead or on its day. ``credit`` splits every lead evenly among its
    campaigns. Leads and sessions are reduced to one row per client and day
    (and campaign) before they meet, and meet only within neighbouring stretches of
    ``window_days`` + 1 days. A client shared by many people so costs a row per day, not one per
    event, and is spread over tasks by date.
    """
    tables = AuditTables(spark, root)
    known = F.col("client_id").isNotNull()
    leads = tables.leads.where(known)
    paid = tables.visits.where(known & is_paid_human(config.channels))

    lead_days = leads.groupBy("client_id", "date").agg(F.count("*").alias("n"))
    campaign_days = paid.select("client_id", "campaign", F.col("date").alias("seen")).distinct()
    near = F.col("seen").between(F.date_sub("date", window_days), F.col("date"))
    stretch = lambda day: F.floor(F.unix_date(day) / (window_days + 1))
    lead_days = lead_days.withColumn("stretch", F.explode(F.array(stretch(F.col("date")), stretch(F.col("date")) - 1)))
    campaign_days = campaign_days.withColumn("stretch", stretch(F.col("seen")))
    assists = lead_days.join(campaign_days, ["client_id", "stretch"]).where(near).select("client_id", "date", "n", "campaign").distinct()
    rivals = F.count("*").over(Window.partitionBy("client_id", "date"))
    totals = assists.withColumn("rivals", rivals).groupBy("campaign").agg(
        F.sum("n").alias("assisted_leads"),
        F.sum(F.when(F.col("rivals") == 1, F.col("n")).otherwise(0)).alias("sole_leads"),
        F.sum(F.col("n") / F.col("rivals")).alias("credit"),
    )

    session = ["client_id", "date", "visit_id"]
    same = leads.groupBy(*session).agg(F.count("*").alias("n")).join(paid.select(*session, "campaign").distinct(), session)
    same = same.groupBy("campaign").agg(F.sum("n").alias("session_leads"))
    return null_safe_join(totals, same, ["campaign"], "left").select(
        "campaign", "assisted_leads", "sole_leads", F.coalesce("session_leads", F.lit(0)).alias("session_leads"), "credit"
    )
