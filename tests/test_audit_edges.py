"""Edge cases of the audit operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adsift.config import AuditConfig, PublishGates
from adsift.operators import audit, segments
from adsift.plans import refresh
from adsift.plans.store import ResultStore
from tests.builders import d, write_tables

# Campaign rows below are made up for the tests.
CAMPAIGN_ROWS = "vertical string, channel string, campaign string, dau bigint, dau_w_adview bigint, dau_w_lead bigint, total_lead bigint"


def test_carry_forward_takes_the_last_row_by_vertical_order(spark):
    rows = spark.createDataFrame(
        [("pty", "Display", "x", 10, 0, 0, 0), ("gds", "Paid Search", "x", 10, 0, 0, 0), ("veh", "Display", None, 5, 0, 0, 0),
         ("jobs", "Display", "new", 5, 0, 0, 0)],
        CAMPAIGN_ROWS,
    )
    prior = spark.createDataFrame(
        [
            ("campaign", "gds", "Display", "x", 3, 30),
            ("campaign", "pty", "Paid Search", "x", 9, 90),
            ("campaign", "gds", "Display", "x", 1, 10),
            ("campaign", "svc", "Display", "x", 99, 999),  # unaudited vertical: ignored
            ("campaign", "veh", "Display", None, 0, 7),  # a null name matches a null campaign
            ("summary", "pty", "Display", None, None, 5000),
        ],
        "level string, vertical string, channel string, campaign string, position bigint, save bigint",
    )
    got = {(r["vertical"], r["campaign"]): r["save"] for r in audit.carry_forward_campaigns(rows, prior, ("pty", "veh", "gds", "jobs")).collect()}
    assert got == {("pty", "x"): 30, ("gds", "x"): 30, ("veh", None): 7, ("jobs", "new"): 0}


def test_share_thresholds(spark):
    rows = spark.createDataFrame(
        [
            ("pty", "Display", "a", 30, 0, 0, 0), ("veh", "Display", "a", 70, 0, 0, 0),
            ("pty", "Display", "b", 50, 0, 0, 0), ("gds", "Paid Search", "b", 50, 0, 0, 0),
            ("pty", "Display", "c_install", 100, 0, 0, 0),
            ("pty", "Display", None, 10, 0, 0, 0),
            ("veh", "Display", "gone", 1, 0, 0, 0),
        ],
        CAMPAIGN_ROWS,
    )
    shares = {(r["campaign"], r["vertical"]): (r["share"], r["inflated_cpl_warning"]) for r in audit.vertical_share(rows).collect()}
    assert shares[("a", "pty")] == (0.3, False)  # exactly 0.3 is not below 0.3
    assert shares[("b", "gds")] == (0.5, False)
    kept = {(r["campaign"], r["vertical"]) for r in audit.active_campaigns(rows, excluded=["gone"]).collect()}
    assert kept == {("a", "veh"), ("b", "pty"), ("b", "gds"), (None, "pty")}


def test_segment_shares_zero_totals_and_overflow(spark):
    week = dt.date(2026, 8, 16)
    rows = spark.createDataFrame(
        [
            (week, "s0", "d", "c", "r", "t", True, None, None, 0, None, None, None, "q"),
            (week, "s1", "d", "c", "r", "t", False, 3, 1.25, 2, 4.35, 2.05, None, "q"),
            (week, "s1", "d", "c", "r", "t", False, 3, 1.25, 2, 4.35, 2.05, 7.75, "q"),  # repeated segment row
        ],
        "week_ending date, segment_full string, domain string, category_name string, region string, tier string, "
        "is_focus_segment boolean, distinct_ads bigint, dau_w_lead double, total_leads bigint, total_lead_need double, "
        "lead_deficit double, additional_dau_needed double, quadrant_demand_supply string",
    )
    paid = spark.createDataFrame([("s0", 4), ("s1", 5)], "segment_full string, digital_leads bigint")
    demand = {(r["segment_full"], r["dwl_gap"]): r for r in segments.segment_demand(rows, paid).collect()}
    assert demand[("s0", None)]["digital_pct"] is None  # zero total leads
    assert demand[("s1", None)]["digital_pct"] == 2.5  # paid above total: not capped
    assert demand[("s1", 7.8)]["lead_gap"] == 2.0
    total = segments.segment_grand_total(rows, paid).first()
    assert (total["total_leads"], total["digital_leads"], total["dwl_gap"], total["dwl_gap_total"]) == (4, 14, 0.0, 7.8)
    assert total["digital_pct"] == 3.5
    assert total["dau_w_lead"] == 2.5 and total["total_lead_need"] == 8.7


def _segment_rows(n: int):
    return [(d("2026-08-16"), f"s{i}", "d", "c", "r", "t", False, 1, 1.0, 1, 1.0, 1.0, 1.0, "q") for i in range(n)]


def test_segment_gate_at_ten_rows(spark, scratch):
    config = AuditConfig(gates=PublishGates())
    nine = write_tables(spark, {"segment_effectiveness": _segment_rows(9)}, f"{scratch}/nine")
    ten = write_tables(spark, {"segment_effectiveness": _segment_rows(10)}, f"{scratch}/ten")
    as_of = dt.date(2026, 8, 22)
    failed = refresh.run_segment_refresh(spark, nine, ResultStore(spark, f"{scratch}/s9"), as_of, config.gates, config)
    written = refresh.run_segment_refresh(spark, ten, ResultStore(spark, f"{scratch}/s10"), as_of, config.gates, config)
    assert (failed.status, written.status, written.count) == ("failed", "written", 10)


def test_audience_floor_boundary(spark, scratch):
    from adsift.plans import funnels

    visits = [
        (d("2026-08-20"), f"c{i}", i, "Display", "hundred", False, [("1010", 1, 0)]) for i in range(100)
    ] + [(d("2026-08-20"), f"k{i}", 1000 + i, "Display", "ninety_nine", False, [("1010", 1, 0)]) for i in range(99)]
    tables = write_tables(spark, {"visits": visits, "category_dim": [(1010, "pty")]}, scratch)
    names = [r["campaign"] for r in funnels.campaign_funnel(spark, tables).collect()]
    assert names == ["hundred"]
    first_of_month = funnels.monthly_funnel(spark, tables, as_of="2026-08-01").where(F.col("month") == d("2026-08-01"))
    assert first_of_month.agg(F.sum("dau")).first()[0] == 0  # the 1st counts only itself
