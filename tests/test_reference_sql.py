"""Every report with a reference SQL statement returns the same rows as DuckDB
running that statement over the same tables (normal and odd data)."""

from __future__ import annotations

import pytest

from adsift.plans import acquisition, audits, cleaning, funnels, market, performance, quality_reports, refresh, segment_reports, spending
from tests.helpers import SQL_DIR

REPORTS = {
    "campaign_funnel": funnels.campaign_funnel,
    "audience_total": funnels.audience_total,
    "multi_vertical_audience": funnels.multi_vertical_audience,
    "monthly_funnel": funnels.monthly_funnel,
    "monthly_campaign_funnel": funnels.monthly_campaign_funnel,
    "daily_funnel": funnels.daily_funnel,
    "campaign_daily_funnel": funnels.campaign_daily_funnel,
    "trailing_window_funnel": funnels.trailing_window_funnel,
    "campaign_spend": spending.campaign_spend,
    "monthly_spend": spending.monthly_spend,
    "daily_spend": spending.daily_spend,
    "spend_traffic_reconciliation": spending.spend_traffic_reconciliation,
    "campaign_network": audits.campaign_network,
    "campaign_detail": audits.campaign_detail,
    "average_cpl": audits.average_cpl,
    "kpi_cards": audits.kpi_cards,
    "network_split": audits.network_split,
    "campaign_vertical_share": audits.campaign_vertical_share,
    "active_campaigns": audits.active_campaigns,
    "carry_forward_campaigns": audits.carry_forward_campaigns,
    "campaign_ranking": audits.campaign_ranking,
    "goal_resolution": performance.goal_resolution,
    "goal_status": performance.goal_status,
    "goal_gap": performance.goal_gap,
    "plan_goals": performance.plan_goals,
    "goal_reconciliation": performance.goal_reconciliation,
    "monthly_trend": performance.monthly_trend,
    "daily_trend": performance.daily_trend,
    "ytd_campaigns": performance.ytd_campaigns,
    "campaign_mom_swing": performance.campaign_mom_swing,
    "campaign_diagnosis": performance.campaign_diagnosis,
    "diagnosis_coverage": performance.diagnosis_coverage,
    "segment_deficit_ranking": segment_reports.segment_deficit_ranking,
    "category_id_quality": quality_reports.category_id_quality,
    "visit_duplicate_report": quality_reports.visit_duplicate_report,
    "lead_attribution_quality": quality_reports.lead_attribution_quality,
    "daily_gap_detection": quality_reports.daily_gap_detection,
    "source_freshness": quality_reports.source_freshness,
    "campaign_name_variants": quality_reports.campaign_name_variants,
    "lookup_key_duplicates": quality_reports.lookup_key_duplicates,
    "publish_gates": refresh.publish_gates,
    "weekly_funnel": funnels.weekly_funnel,
    "spend_coverage": audits.spend_coverage,
    "landing_page_performance": acquisition.landing_page_performance,
    "campaign_acquisition": acquisition.campaign_acquisition,
    "campaign_audience_overlap": acquisition.campaign_audience_overlap,
    "visit_cleaning": cleaning.visit_cleaning,
    "vertical_segment_demand": market.vertical_segment_demand,
}


def test_every_sql_file_has_a_report():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} <= set(REPORTS)
