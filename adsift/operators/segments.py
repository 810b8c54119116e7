"""Property segments: paid-lead attribution, listing classification, demand.

A property market segment is ``domain-category-region-tier``. Paid leads of
a week are lead events whose session (same client, session number and date)
came from a paid, non-bot channel. Every joined pair counts, so repeated
lead or session rows multiply, exactly as a plain join would.

To keep the wide join small, each side is first reduced to one row per join
key with a multiplicity, and only listings that received a paid lead are
classified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.config import PROPERTY_CATEGORY_RANGE
from adsift.functions.dates import Period
from adsift.functions.expressions import is_paid_human, utc_year
from adsift.sources.tables import period_scan

SESSION_KEY = ["client_id", "visit_id", "date"]

# Property category numbers and their segment names.
CATEGORY_NAMES = {
    1010: "Apartments",
    1020: "Houses",
    1030: "Offices",
    1040: "Land",
    1050: "Rooms",
}

# City names (exact text) and their segment regions; any other city is "other".
REGIONS = {
    "Tp Hồ Chí Minh": "HCM",
    "Bình Dương": "BD",
    "Hà Nội": "HN",
    "Đà Nẵng": "DN",
}

# Price threshold uplift by approval year; 2026 uplift depends on the city.
CAPITAL_CITY = "Hà Nội"
UPLIFT_2026_CAPITAL = "1.3225"
UPLIFT_2026_OTHER = "1.265"
UPLIFT_2025 = "1.10"
UPLIFT_2024 = "1"


def paid_leads_per_ad(
    leads: DataFrame, visits: DataFrame, week: Period, channels: Sequence[str]
) -> DataFrame:
    """(ad_id, n_leads): pairs of property lead events and paid sessions of the week."""
    low, high = PROPERTY_CATEGORY_RANGE
    lead_keys = (
        period_scan(leads, week.start, week.end)
        .where(F.col("category").between(low, high))
        .groupBy(*SESSION_KEY, "ad_id")
        .agg(F.count(F.lit(1)).alias("lead_rows"))
    )
    session_keys = (
        period_scan(visits, week.start, week.end)
        .where(is_paid_human(channels))
        .groupBy(*SESSION_KEY)
        .agg(F.count(F.lit(1)).alias("session_rows"))
    )
    pairs = lead_keys.join(session_keys, SESSION_KEY, "inner")
    return pairs.groupBy("ad_id").agg(
        F.sum(F.col("lead_rows") * F.col("session_rows")).cast("bigint").alias("n_leads")
    )


def _dec(text: str) -> F.Column:
    return F.lit(text).cast("decimal(10,4)")


def ad_price_tier(
    ads: DataFrame,
    price_tiers: DataFrame,
    legacy_price_tiers: DataFrame,
    session_time_zone: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Property listings with their thresholds and price tier.

    Thresholds are multiplied by exact decimal uplifts, so a price on a
    threshold always lands on the same side. ``carried`` columns of ``ads`` come along.
    """
    low, high = PROPERTY_CATEGORY_RANGE
    listed = ads.where(F.col("category").between(low, high) & F.col("first_approved_time").isNotNull())
    tiers = price_tiers.select("city_id", "category", "ad_type", "mid_tier", "high_tier")
    legacy = legacy_price_tiers.select("city_name", "ad_type", "category", "price_segment")
    joined = listed.join(tiers, ["city_id", "category", "ad_type"], "left").join(
        legacy, ["city_name", "ad_type", "category"], "left"
    )
    y = utc_year("first_approved_time", session_time_zone)
    city = F.col("city_name")
    uplift = (
        F.when((y == 2026) & (city == CAPITAL_CITY), _dec(UPLIFT_2026_CAPITAL))
        .when((y == 2026) & city.isNotNull(), _dec(UPLIFT_2026_OTHER))
        .when(y == 2025, _dec(UPLIFT_2025))
        .when(y == 2024, _dec(UPLIFT_2024))
    )
    price = F.col("price").cast("decimal(38,4)")
    mid = F.col("mid_tier").cast("decimal(20,0)") * uplift
    top = F.col("high_tier").cast("decimal(20,0)") * uplift
    segment = F.col("price_segment").cast("decimal(38,4)")
    tier = (
        F.when(price < mid, F.lit("low"))
        .when(price < top, F.lit("mid"))
        .when(price >= top, F.lit("high"))
        .when((y < 2024) & (price < segment), F.lit("low"))
        .when((y < 2024) & (price >= segment), F.lit("high_mid"))
    )
    return joined.select(
        "ad_id",
        "category",
        "city_name",
        "ad_type",
        "mid_tier",
        "high_tier",
        "price_segment",
        tier.alias("tier"),
        *carried,
    )


def _lookup(column: str, mapping: dict) -> F.Column:
    expr = None
    for key, value in mapping.items():
        expr = F.when(F.col(column) == key, F.lit(value)) if expr is None else expr.when(F.col(column) == key, value)
    return expr


def region(city: str) -> F.Column:
    """The region of a city name (exact text); ``other`` for any that is not listed."""
    return F.coalesce(_lookup(city, REGIONS), F.lit("other"))


def ad_segments(priced: DataFrame, primary_ads: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Listings with domain, category name, region, tier and segment key.

    Each listing pairs with every ``primary_ads`` row of its id (repeated ids
    repeat it); a listing on no list keeps one row. ``carried`` columns come along.
    """
    marked = priced.join(
        primary_ads.select("ad_id", F.lit(True).alias("is_primary")), "ad_id", "left"
    )
    domain = (
        F.when((F.col("ad_type") == "sell") & F.col("is_primary").isNotNull(), F.lit("primary_sale"))
        .when(F.col("ad_type") == "sell", F.lit("secondary_sale"))
        .when(F.col("ad_type") == "let", F.lit("rental"))
    )
    classified = marked.select(
        "ad_id",
        domain.alias("domain"),
        _lookup("category", CATEGORY_NAMES).alias("category_name"),
        region("city_name").alias("region"),
        "tier",
        *carried,
    )
    return classified.withColumn(
        "segment_full",
        F.concat(
            "domain", F.lit("-"), "category_name", F.lit("-"), "region", F.lit("-"),
            F.coalesce("tier", F.lit("unknown")),
        ),
    )


def paid_leads_per_segment(classified: DataFrame, keys: Sequence[str] = ("segment_full",)) -> DataFrame:
    """``n_leads`` of classified listings summed per segment key (a null key forms its own row)."""
    return classified.groupBy(*keys).agg(F.sum("n_leads").cast("bigint").alias("digital_leads"))


def week_segments(effectiveness: DataFrame, week_end) -> DataFrame:
    """Upstream segment rows of the week ending ``week_end``."""
    return effectiveness.where(F.col("week_ending") == F.lit(week_end))


def segment_demand(week_rows: DataFrame, paid: DataFrame) -> DataFrame:
    """Upstream segment rows with paid leads and the paid share of their leads."""
    joined = week_rows.join(paid, "segment_full", "left")
    total = F.coalesce(F.col("total_leads"), F.lit(0))
    digital = F.coalesce(F.col("digital_leads"), F.lit(0)).cast("bigint")
    return joined.select(
        "segment_full",
        "domain",
        "category_name",
        "region",
        "tier",
        "is_focus_segment",
        F.coalesce("distinct_ads", F.lit(0)).cast("bigint").alias("distinct_ads"),
        F.bround(F.coalesce("dau_w_lead", F.lit(0.0)), 1).alias("dau_w_lead"),
        total.cast("bigint").alias("total_leads"),
        F.bround(F.coalesce("total_lead_need", F.lit(0.0)), 1).alias("total_lead_need"),
        F.bround(F.coalesce("lead_deficit", F.lit(0.0)), 1).alias("lead_gap"),
        F.bround("additional_dau_needed", 1).alias("dwl_gap"),
        "quadrant_demand_supply",
        digital.alias("digital_leads"),
        F.when(total > 0, F.bround(digital / total, 4)).alias("digital_pct"),
    )


def segment_grand_total(week_rows: DataFrame, paid: DataFrame) -> DataFrame:
    """One row of totals over the week's segments, summed before rounding.

    Paid leads count only where they reach an upstream segment row, the same
    rows ``segment_demand`` reports.
    """
    joined = week_rows.join(paid, "segment_full", "left")
    sums = joined.agg(
        F.coalesce(F.sum("distinct_ads"), F.lit(0)).cast("bigint").alias("distinct_ads"),
        F.coalesce(F.sum("dau_w_lead"), F.lit(0.0)).alias("dau_w_lead"),
        F.coalesce(F.sum("total_leads"), F.lit(0)).cast("bigint").alias("total_leads"),
        F.coalesce(F.sum("total_lead_need"), F.lit(0.0)).alias("total_lead_need"),
        F.coalesce(F.sum("lead_deficit"), F.lit(0.0)).alias("lead_gap"),
        F.coalesce(F.sum("additional_dau_needed"), F.lit(0.0)).alias("dwl_gap_total"),
        F.coalesce(F.sum("digital_leads"), F.lit(0)).cast("bigint").alias("digital_leads"),
    )
    return sums.select(
        "distinct_ads",
        F.bround("dau_w_lead", 1).alias("dau_w_lead"),
        "total_leads",
        F.bround("total_lead_need", 1).alias("total_lead_need"),
        F.bround("lead_gap", 1).alias("lead_gap"),
        F.lit(0.0).alias("dwl_gap"),
        F.bround("dwl_gap_total", 1).alias("dwl_gap_total"),
        "digital_leads",
        F.when(F.col("total_leads") > 0, F.bround(F.col("digital_leads") / F.col("total_leads"), 4)).alias(
            "digital_pct"
        ),
    )


def digital_share_band(demand: DataFrame, green_from: float = 0.30, yellow_from: float = 0.15) -> DataFrame:
    """Colour band of each segment's paid share: green from 30%, yellow from 15%, red below."""
    pct = F.col("digital_pct")
    band = (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct >= green_from, F.lit("green"))
        .when(pct >= yellow_from, F.lit("yellow"))
        .otherwise(F.lit("red"))
    )
    return demand.select("segment_full", "digital_pct", band.alias("band"))
