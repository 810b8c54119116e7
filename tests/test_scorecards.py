"""Goals per month and year, the campaign table per period, and segment fit."""

from __future__ import annotations

from collections import defaultdict

import pytest

from adsift.config import AuditConfig
from adsift.plans import funnels, performance, scorecards, segment_reports
from tests.builders import d, money, ts, write_tables


def visit(day, client, campaign, leads, category="1010", channel="Display", number=1):
    return (d(day), client, number, channel, campaign, None, [(category, 1, leads)])


def test_goals_and_results_by_hand(spark, scratch):
    # Every row is made up for the test.
    visits = [
        visit("2026-01-05", "a", "x", 1), visit("2026-01-06", "a", "x", 0), visit("2026-01-06", "b", "x", 0),
        visit("2026-02-01", "a", "x", 1), visit("2026-02-01", "c", "install", 0), visit("2026-02-02", "d", None, 2),
        visit("2026-02-01", "a", "x", 0, "2010"),
    ]
    spend = [
        (d("2026-01-05"), "x", 1, money("30")), (d("2026-02-01"), "x", 1, money("50")), (d("2026-02-01"), None, 1, money("7")),
    ]
    goals = [("pty", "2026-01", "cr", 0.5), ("pty", "2026-02", "cr", 0.9), ("pty", "2026", "cpl", 20.0), ("veh", "2026", "cr", 0.1)]
    folder = write_tables(
        spark, {"visits": visits, "spend_daily": spend, "goals": goals, "category_dim": [(1010, "pty"), (2010, "veh")]}, scratch
    )
    config = AuditConfig(min_dau=1)
    card = {tuple(r)[:3]: tuple(r)[3:] for r in scorecards.goal_scorecard(spark, folder, "2026-02-10", config).collect()}
    assert len(card) == 3 * 4 * 6
    assert card["2026-01", "pty", "cr"] == (0.5, 0.5, "green")
    assert card["2026-01", "pty", "cpl"] == (30.0, 20.0, "red")
    assert card["2026-01", "pty", "cost_per_dau"] == (10.0, None, None)  # three client days
    assert card["2026-02", "pty", "cpl"] == (pytest.approx(50 / 3), 20.0, "green")
    assert card["ytd", "pty", "cr"] == (0.6, pytest.approx((0.5 * 2 + 0.9 * 3) / 5), "yellow")
    assert card["ytd", "pty", "cpl"] == (20.0, 20.0, "green")
    assert card["ytd", "veh", "cr"] == (0.0, 0.1, "red")
    assert card["ytd", "gds", "cr"] == (None, None, None)

    table = {tuple(r)[:4]: tuple(r)[4:] for r in scorecards.campaign_period_table(spark, folder, "2026-02-10", config=config).collect()}
    assert set(table) == {
        ("2026-01", "pty", "Display", "x"), ("2026-02", "pty", "Display", "x"), ("2026-02", "veh", "Display", "x"),
        ("2026-02", "pty", "Display", None), ("ytd", "pty", "Display", "x"), ("ytd", "pty", "Display", None),
    }
    assert table["ytd", "pty", "Display", "x"] == (
        "Other", 3, 2, 2, pytest.approx(2 / 3), 80, 40.0, pytest.approx(0.74), 20.0, "yellow", "red",
    )
    assert table["ytd", "pty", "Display", None][5] is None  # spend without a name belongs to no campaign


def test_scorecard_agrees_with_the_plain_reports(spark, sf001):
    card = {tuple(r)[:3]: r.actual for r in scorecards.goal_scorecard(spark, sf001).collect()}
    spend = {(r.month, r.vertical): r.spend for r in performance.monthly_trend(spark, sf001).collect()}
    sums = defaultdict(lambda: [0] * 5)
    for r in funnels.monthly_funnel(spark, sf001).collect():
        for i, v in enumerate((r.dau, r.dau_w_lead, r.total_lead)):
            sums[r.month, r.vertical][i] += v
    for r in funnels.daily_funnel(spark, sf001).collect():
        for i, v in enumerate((r.dau, r.dau_w_lead), 3):
            sums[r.date.replace(day=1), r.vertical][i] += v
    for (month, vertical), (m, l, t, day, w) in sums.items():
        s = spend[month, vertical]
        expected = {"cr": l / m, **{k: None if s is None else s / v for k, v in
                    {"cpl": t, "cost_per_dau": day, "cost_per_dwl": w, "cost_per_mau": m, "cost_per_mau_w_lead": l}.items()}}
        for metric, value in expected.items():
            assert card[f"{month:%Y-%m}", vertical, metric] == (None if value is None else pytest.approx(value))


def test_leads_go_to_segments_that_lack_them_or_not(spark, scratch):
    # Every row is made up for the test.
    week, day = d("2026-08-16"), "2026-08-12"
    segment = lambda name, deficit, end=week: (end, name, "secondary_sale", "Apartments", "HN", "unknown", True, 1, 1.0, 1, 1.0, deficit, 1.0, "q")
    ads = [(n, category, 1, "Hà Nội", "sell", None, ts("2025-01-01")) for n, category in ((1, 1010), (2, 1020), (3, 1030), (4, 1060))]
    visits = [visit(day, "a", "x", 1), visit(day, "a", "x", 1), visit(day, "b", None, 1)]
    leads = [(d(day), "a", 1, n, 1010) for n in (1, 2, 3, 4)] + [(d(day), "b", 1, 3, 1010)]
    names = [f"secondary_sale-{c}-HN-unknown" for c in ("Apartments", "Houses", "Offices")]
    upstream = [segment(names[0], None), segment(names[0], 2.0), segment(names[1], None), segment(names[2], 5.0, d("2026-08-09"))]
    folder = write_tables(spark, {"visits": visits, "leads": leads, "ads": ads, "segment_effectiveness": upstream}, scratch)
    got = {r.campaign: tuple(r)[1:] for r in segment_reports.campaign_segment_fit(spark, folder).collect()}
    assert got == {"x": (6, 2, 2, 2, 0.5), None: (1, 0, 0, 1, None)}
