"""Physical-plan properties that keep the reports scalable."""

from __future__ import annotations

import pytest

from adsift.plans import audits, funnels, performance, quality_reports, refresh, scorecards, segment_reports, spending

REPORTS = [
    funnels.funnel_summary, funnels.campaign_funnel, funnels.monthly_funnel, funnels.daily_funnel,
    funnels.campaign_daily_funnel, funnels.trailing_window_funnel, funnels.approx_rolling_funnel,
    funnels.multi_vertical_audience, funnels.weekly_funnel, spending.campaign_spend,
    spending.spend_traffic_reconciliation, audits.kpi_cards, audits.network_split, audits.campaign_ranking,
    performance.goal_status, performance.monthly_trend, performance.daily_trend, performance.campaign_mom_swing,
    segment_reports.segment_demand, segment_reports.segment_weekly_history, segment_reports.ad_segment_classification,
    quality_reports.visit_duplicate_report, quality_reports.category_id_quality, quality_reports.lead_attribution_quality,
    refresh.publish_gates,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_cross_products_or_python(spark, sf001, report):
    plan = plan_of(report(spark, sf001))
    assert not [name for name in FORBIDDEN if name in plan]


@pytest.mark.parametrize(
    "report",
    [
        audits.kpi_cards, performance.goal_gap, performance.monthly_trend, performance.daily_trend,
        performance.budget_pacing, scorecards.goal_scorecard, scorecards.campaign_period_table,
    ],
    ids=lambda f: f.__name__,
)
def test_sessions_are_scanned_once(spark, sf001, report):
    # Everything comes from the stored rollup; its one scan is over by now.
    assert "is_bot" not in plan_of(report(spark, sf001))


def test_gates_scan_the_sessions_once(spark, sf001):
    plan = plan_of(refresh.publish_gates(spark, sf001))
    assert sum("FileScan" in line and "visits.parquet" in line for line in plan.splitlines()) == 1


def test_rolling_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_of(funnels.funnel_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-07-23), LessThanOrEqual(date,2026-08-22)" in plan
    assert "ReadSchema: struct<date:date,client_id:string,channel:string,is_bot:boolean,category:" in plan
    assert "Expand" not in plan  # distinct counts without row expansion
    assert "BroadcastHashJoin" in plan  # the category lookup


def test_weekly_attribution_reads_one_week(spark, sf001):
    plan = plan_of(segment_reports.paid_leads_per_ad(spark, sf001))
    assert "GreaterThanOrEqual(date,2026-08-10), LessThanOrEqual(date,2026-08-16)" in plan
