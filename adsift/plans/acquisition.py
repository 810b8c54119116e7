"""Where paid traffic leads and whom it reaches: landing pages, new clients, shared audiences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.dates import rolling_period
from adsift.functions.expressions import is_paid_human, ratio
from adsift.operators.funnel import audited, client_rollup, coarsen_rollup, funnel_measures
from adsift.plans.funnels import rolling_touches
from adsift.plans.spending import month_spend, rolling_spend
from adsift.sources.tables import AuditTables, period_scan


def landing_page_performance(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rolling audience, leads and cost of each landing page over the campaigns that lead to it.

    Sessions do not record the page. A campaign with several pages counts in full for each,
    with its whole spend, and a client of several campaigns counts once per page.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    page = ["url", "vertical"]
    pages = audited(tables.table("landing_pages"), config.verticals).where(F.col("url").isNotNull()).distinct()
    clients = client_rollup(audited(rolling_touches(tables, as_of, config), config.verticals), ["vertical", "campaign"])
    reached = coarsen_rollup(clients.join(pages, ["vertical", "campaign"]), page)
    figures = funnel_measures(reached, page, fill=pages.select(*page).distinct())
    costs = pages.join(rolling_spend(tables, as_of, config), "campaign", "left").groupBy(*page).agg(
        F.count("*").alias("campaigns"), F.sum("spend").alias("spend")
    )
    return figures.join(costs, page).select(
        *page,
        "campaigns",
        "dau",
        "dau_w_lead",
        "total_lead",
        ratio("dau_w_lead", "dau").alias("cr"),
        "spend",
        ratio("spend", "total_lead").alias("cpl"),
    )


def campaign_acquisition(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """What each paid campaign pays for a client not seen before, and the leads those clients have sent since.

    A campaign wins a client with a paid session on the first day that the client is seen at
    all since the history start. Several campaigns may win the same client.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    sessions = period_scan(tables.visits, config.history_start, as_of).where(
        F.col("client_id").isNotNull() & ~F.col("is_bot").eqNullSafe(F.lit(True))
    )
    leads = F.expr("aggregate(category.lead_count, 0L, (total, n) -> total + coalesce(n, 0L))")
    paid = F.when(F.col("channel").isin(list(config.channels)), F.struct("campaign"))
    # One row per client and day first, so that a client with very many sessions is reduced in every task.
    days = sessions.groupBy("client_id", "date").agg(F.collect_set(paid).alias("campaigns"), F.sum(leads).alias("leads"))
    clients = days.groupBy("client_id").agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.sum("leads").alias("leads"),
        F.min_by("campaigns", "date").alias("campaigns"),
    )
    won = clients.select(F.trunc("first", "month").alias("month"), (F.col("last") > F.col("first")).alias("returned"), "leads", F.inline("campaigns"))
    totals = won.groupBy("month", "campaign").agg(
        F.count("*").alias("new_clients"),
        F.count_if("returned").alias("returned_clients"),
        F.coalesce(F.sum("leads"), F.lit(0)).alias("total_lead"),
    )
    spend = month_spend(tables, as_of, config).select("month", "campaign", "spend")
    return totals.join(spend, ["month", "campaign"], "left").select(
        "*", ratio("spend", "new_clients").alias("cost_per_client"), ratio("spend", "total_lead").alias("cpl")
    )


def campaign_audience_overlap(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pairs of paid campaigns that reached the same clients in the rolling window.

    Clients with the same set of campaigns are counted together before any pair is formed,
    so the work follows the number of different sets and not the traffic.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    window = rolling_period(as_of, config.lookback_days)
    sessions = period_scan(AuditTables(spark, root).visits, window.start, window.end)
    named = sessions.where(is_paid_human(config.channels) & F.col("client_id").isNotNull() & F.col("campaign").isNotNull())
    sets = named.groupBy("client_id").agg(F.array_sort(F.collect_set("campaign")).alias("campaigns"))
    sets = sets.groupBy("campaigns").agg(F.count("*").alias("clients"))
    # Each campaign with itself and the later ones of the set; the pairs with itself give the audiences.
    first = sets.select("clients", "campaigns", F.posexplode("campaigns").alias("at", "campaign_a"))
    pairs = first.select("clients", "campaign_a", F.explode(F.expr("slice(campaigns, at + 1, size(campaigns))")).alias("campaign_b"))
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("clients").alias("shared"))
    audiences = shared.where("campaign_a = campaign_b").select(F.col("campaign_a").alias("campaign"), F.col("shared").alias("clients"))
    a, b = (audiences.select(F.col("campaign").alias(f"campaign_{s}"), F.col("clients").alias(f"clients_{s}")) for s in "ab")
    both = shared.where("campaign_a != campaign_b").join(a, "campaign_a").join(b, "campaign_b")
    overlap = ratio("shared", F.least("clients_a", "clients_b"))
    return both.select("campaign_a", "campaign_b", "clients_a", "clients_b", "shared", overlap.alias("overlap"))
