"""Segment demand of one week worked out by hand, and one scan per fact table."""

from __future__ import annotations

import pytest

from adsift.plans import segment_reports
from tests.builders import d, rows_of, ts, write_tables

SUNDAY = d("2026-08-16")
MID, ROOMS = "primary_sale-Apartments-HN-mid", "rental-Rooms-other-unknown"


@pytest.fixture(scope="module")
def tables(spark):
    # Every row is made up for the test.
    visits = [(d("2026-08-15"), "a", 1, "Display", "c", None, [])] * 2 + [(SUNDAY, "b", 2, "Paid Search", None, False, [])]
    leads = [(d("2026-08-15"), "a", 1, 100, 1010)] * 2  # two events, two session rows: 4 pairs
    leads += [(SUNDAY, "b", 2, 101, 1050), (SUNDAY, "b", 2, 102, 1010), (SUNDAY, None, 2, 100, 1010), (SUNDAY, "b", 2, 999, 1010)]
    day = ts("2025-06-01 00:00:00")
    ads = [
        (100, 1010, 1, "Hà Nội", "sell", 150, day),
        (101, 1050, None, None, "let", None, day),
        (102, 1010, 1, "Hà Nội", "buy", 150, day),  # no domain, so no key
        (103, 1010, 1, "Hà Nội", "sell", 150, day),  # no lead
    ]
    week = lambda end, key, total: (end, key, "x", "x", "x", "x", True, 3, 1.0, total, 2.0, 1.0, None, "q")
    upstream = [week(SUNDAY, MID, 40), week(SUNDAY, "quiet", 0), week(SUNDAY, "quiet", 0), week(d("2026-08-09"), MID, 5)]
    return write_tables(
        spark,
        {
            "visits": visits,
            "leads": leads,
            "ads": ads,
            "price_tiers": [(1, 1010, "sell", 100, 200)],
            "primary_ads": [(100,), (100,)],  # listed twice: counts twice
            "segment_effectiveness": upstream,
        },
    )


def test_paid_leads_per_segment(spark, tables):
    assert set(rows_of(segment_reports.paid_leads_per_segment(spark, tables))) == {(MID, 8), (ROOMS, 1), (None, 1)}


def test_demand_total_and_band(spark, tables):
    demand = segment_reports.segment_demand(spark, tables).collect()
    assert sorted((r.segment_full, r.total_leads, r.digital_leads, r.digital_pct) for r in demand) == [
        (MID, 40, 8, 0.2), ("quiet", 0, 0, None), ("quiet", 0, 0, None)
    ]
    total = segment_reports.segment_grand_total(spark, tables).first()
    assert (total.distinct_ads, total.total_leads, total.digital_leads, total.digital_pct) == (9, 40, 8, 0.2)
    bands = {r.segment_full: r.band for r in segment_reports.digital_share_band(spark, tables).collect()}
    assert bands == {MID: "yellow", "quiet": None}


def test_leads_without_an_upstream_row(spark, tables):
    gaps = set(rows_of(segment_reports.segment_coverage_gaps(spark, tables)))
    assert gaps == {(ROOMS, 1, "not_upstream"), (None, 1, "no_key")}


def test_every_week_of_the_history(spark, tables):
    rows = set(rows_of(segment_reports.segment_weekly_history(spark, tables)))
    assert rows == {(SUNDAY, MID, 40, 8, 0.2), (SUNDAY, "quiet", 0, 0, None), (d("2026-08-09"), MID, 5, 0, 0.0)}


@pytest.mark.parametrize(
    "report", [segment_reports.segment_demand, segment_reports.segment_grand_total, segment_reports.segment_weekly_history]
)
def test_sessions_and_leads_are_scanned_once(spark, tables, report):
    plan = report(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("/visits.parquet") == plan.count("/leads.parquet") == 1
