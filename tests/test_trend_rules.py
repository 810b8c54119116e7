"""Spend assignment to a campaign's main vertical, and vertical trends."""

from __future__ import annotations

import datetime as dt

from adsift.config import AuditConfig
from adsift.operators import trends
from adsift.plans import performance
from tests.builders import d, money, write_tables

# Campaign rows below are made up for the tests.
ROWS = "month date, vertical string, channel string, campaign string, dau bigint, dau_w_adview bigint, dau_w_lead bigint, total_lead bigint"


def test_main_vertical_ties_and_channel_sums(spark):
    m = dt.date(2026, 8, 1)
    campaigns = spark.createDataFrame(
        [
            (m, "veh", "Display", "a", 60, 0, 0, 0), (m, "veh", "Paid Search", "a", 60, 0, 0, 0),  # veh: 120 over channels
            (m, "pty", "Display", "a", 100, 0, 0, 0),
            (m, "jobs", "Display", "tie", 50, 0, 0, 0), (m, "gds", "Display", "tie", 50, 0, 0, 0),
        ],
        ROWS,
    )
    spend = spark.createDataFrame(
        [(m, "a", 0, 1000), (m, "tie", 0, 10), (m, "no_traffic", 0, 99)], "month date, campaign string, lead bigint, spend bigint"
    )
    got = {r["vertical"]: r["spend"] for r in trends.assigned_spend(spend, campaigns, ["month"]).collect()}
    assert got == {"veh": 1000, "gds": 10}


def test_vertical_trend_ratios(spark):
    m = dt.date(2026, 8, 1)
    funnel = spark.createDataFrame(
        [(m, "pty", "Display", 100, 0, 10, 20), (m, "pty", "Paid Search", 300, 0, 30, 60), (m, "veh", "Display", 0, 0, 0, 0)],
        "month date, vertical string, channel string, dau bigint, dau_w_adview bigint, dau_w_lead bigint, total_lead bigint",
    )
    spend = spark.createDataFrame([(m, "pty", 800)], "month date, vertical string, spend bigint")
    got = {r["vertical"]: (r["cr"], r["total_lead"], r["spend"], r["cpl"]) for r in trends.vertical_trend(funnel, spend, ["month"]).collect()}
    assert got == {"pty": (0.1, 80, 800, 10.0), "veh": (None, 0, None, None)}


def _visits(day, campaign, clients, leads, category="1010"):
    return [(d(day), f"c{n}", n, "Display", campaign, False, [(category, 1, leads if n == 0 else 0)]) for n in range(clients)]


def test_the_unnamed_campaign_keeps_its_spend(spark, scratch):
    # Made-up traffic: a campaign without a name, mostly in vehicles, beside a named one.
    visits = [
        *_visits("2026-01-05", None, 3, 2, "2010"), *_visits("2026-01-05", None, 1, 1), *_visits("2026-01-05", "x", 2, 4),
        *_visits("2026-02-03", None, 3, 1, "2010"),
    ]
    spend = [
        (d("2026-01-05"), None, 0, money("60")), (d("2026-01-05"), "x", 0, money("80")), (d("2026-02-03"), None, 0, money("90")),
    ]
    plan = [("veh", d("2026-01-01"), 1, 1, 10, 100, 1.0)]
    dim = [(1010, "pty"), (2010, "veh")]
    folder = write_tables(spark, {"visits": visits, "spend_daily": spend, "category_dim": dim, "business_plan": plan}, scratch)
    config = AuditConfig(min_dau=1)
    months = {(r.month.month, r.vertical): (r.spend, r.cpl) for r in performance.monthly_trend(spark, folder, "2026-02-10", config).collect()}
    assert months[1, "veh"] == (60, 30.0) and months[1, "pty"] == (80, 16.0) and months[2, "veh"] == (90, 90.0)
    days = {(str(r.date), r.vertical): r.spend for r in performance.daily_trend(spark, folder, config=config).collect()}
    assert days["2026-01-05", "veh"] == 60 and days["2026-01-05", "pty"] == 80 and days["2026-02-03", "veh"] == 90
    swings = {(r.month.month, r.campaign, r.vertical): r for r in performance.campaign_mom_swing(spark, folder, "2026-02-10", config=config).collect()}
    latest = swings[2, None, "veh"]
    assert (latest.cpl, latest.cpl_change, latest.cpl_swing) == (90.0, 2.0, "worse")
    # Pacing shows spend without a name as unassigned.
    pace = {(r.month.month, r.vertical): r.spend for r in performance.budget_pacing(spark, folder, "2026-02-10", config).collect()}
    assert pace[1, "veh"] == 0 and pace[1, "unassigned"] == 60 and pace[1, "pty"] == 80


def test_drilldown_of_a_red_campaign(spark, scratch):
    # Made-up rows: "x" is expensive and works mostly in vehicles; the other campaign has no name.
    visits = [*_visits("2026-08-03", "x", 3, 1, "2010"), *_visits("2026-08-03", "x", 1, 1), *_visits("2026-08-04", None, 2, 1)]
    pages = [("x", "veh", "https://m.example/b"), ("x", "veh", "https://m.example/a"), ("x", "veh", "https://m.example/a"), ("x", "veh", None)]
    tables = {
        "visits": visits, "spend_daily": [(d("2026-08-03"), "x", 5, money("100"))], "category_dim": [(1010, "pty"), (2010, "veh")],
        "goals": [("veh", "2026-H2", "cpl", 10.0), ("veh", "2026-H2", "cr", 0.1)], "landing_pages": pages,
    }
    folder = write_tables(spark, tables, scratch)
    found = {(r.campaign, r.vertical): r for r in performance.campaign_drilldown(spark, folder, min_dau=1).collect()}
    assert set(found) == {("x", "veh"), ("x", "pty"), (None, "pty")}
    red = found["x", "veh"]
    assert (red.channels, red.dau, red.dau_w_lead, red.total_lead, red.spend, red.spend_leads, red.cpl) == (["Display"], 3, 1, 1, 100, 5, 100.0)
    assert (red.red, red.cause, red.cause_inferred, red.share, red.inflated_cpl_warning) == (True, "insufficient_history", True, 0.75, False)
    assert red.landing_pages == ["https://m.example/a", "https://m.example/b"]
    assert found["x", "pty"].inflated_cpl_warning and found["x", "pty"].landing_pages == [] and not found["x", "pty"].red
    unnamed = found[None, "pty"]
    assert (unnamed.dau, unnamed.spend, unnamed.cpl, unnamed.cause, unnamed.share) == (2, None, None, None, 1.0)
