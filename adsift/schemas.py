"""Declared schemas of the warehouse inputs.

Jobs never infer schemas: every read names its columns and types, so a
producer that changes a type fails loudly instead of silently shifting
results.
"""

from __future__ import annotations

from pyspark.sql import types as T

TOUCH_ELEMENT = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("adview_count", T.LongType()),
        T.StructField("lead_count", T.LongType()),
    ]
)

VISITS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("visit_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("category", T.ArrayType(TOUCH_ELEMENT)),
    ]
)

CATEGORY_DIM = T.StructType(
    [
        T.StructField("category", T.LongType()),
        T.StructField("vertical", T.StringType()),
    ]
)

SPEND_DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("lead_daily", T.LongType()),
        T.StructField("spend", T.DecimalType(20, 2)),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("visit_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("category", T.LongType()),
    ]
)

ADS = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("category", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("ad_type", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("first_approved_time", T.TimestampType()),
    ]
)

PRICE_TIERS = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("category", T.LongType()),
        T.StructField("ad_type", T.StringType()),
        T.StructField("mid_tier", T.LongType()),
        T.StructField("high_tier", T.LongType()),
    ]
)

LEGACY_PRICE_TIERS = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("ad_type", T.StringType()),
        T.StructField("category", T.LongType()),
        T.StructField("price_segment", T.LongType()),
    ]
)

PRIMARY_ADS = T.StructType([T.StructField("ad_id", T.LongType())])

SEGMENT_EFFECTIVENESS = T.StructType(
    [
        T.StructField("week_ending", T.DateType()),
        T.StructField("segment_full", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("is_focus_segment", T.BooleanType()),
        T.StructField("distinct_ads", T.LongType()),
        T.StructField("dau_w_lead", T.DoubleType()),
        T.StructField("total_leads", T.LongType()),
        T.StructField("total_lead_need", T.DoubleType()),
        T.StructField("lead_deficit", T.DoubleType()),
        T.StructField("additional_dau_needed", T.DoubleType()),
        T.StructField("quadrant_demand_supply", T.StringType()),
    ]
)

GOALS = T.StructType(
    [
        T.StructField("vertical", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("goal", T.DoubleType()),
    ]
)

BUSINESS_PLAN = T.StructType(
    [
        T.StructField("vertical", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("dau", T.LongType()),
        T.StructField("dau_w_lead", T.LongType()),
        T.StructField("leads", T.LongType()),
        T.StructField("budget", T.LongType()),
        T.StructField("cpl", T.DoubleType()),
    ]
)

PRIOR_SAVES = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("save", T.LongType()),
    ]
)

LANDING_PAGES = T.StructType(
    [
        T.StructField("campaign", T.StringType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

SUPPLY_DEMAND = T.StructType(
    [T.StructField("vertical", T.StringType())]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
            "ad_coverage", "buyer_coverage", "demand_balance", "supply_balance", "conversion_issue_pct", "demand_issue_pct"
        )
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "supply_demand": SUPPLY_DEMAND,
    "visits": VISITS,
    "category_dim": CATEGORY_DIM,
    "spend_daily": SPEND_DAILY,
    "leads": LEADS,
    "ads": ADS,
    "price_tiers": PRICE_TIERS,
    "legacy_price_tiers": LEGACY_PRICE_TIERS,
    "primary_ads": PRIMARY_ADS,
    "segment_effectiveness": SEGMENT_EFFECTIVENESS,
    "goals": GOALS,
    "business_plan": BUSINESS_PLAN,
    "prior_saves": PRIOR_SAVES,
    "landing_pages": LANDING_PAGES,
}

# Shape of the funnel measures every funnel grain returns.
FUNNEL_MEASURES = ("dau", "dau_w_adview", "dau_w_lead", "total_lead")
