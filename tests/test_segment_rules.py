"""Listing tiers, segment keys and paid-lead attribution on hand-built listings."""

from __future__ import annotations

import pytest

from adsift.plans import segment_reports
from tests.builders import d, rows_of, ts, write_tables

# Made-up listings and thresholds for the test.
TIERS = [(1, 1010, "sell", 100, 200), (1, 1020, "let", 100, 200)]
LEGACY = [("Hà Nội", "sell", 1010, 150)]
ADS = [
    # ad, category, city id, city name, type, price, first approval (UTC)
    (1, 1010, 1, "Hà Nội", "sell", 132, ts("2026-03-01 00:00:00")),   # below 100 * 1.3225
    (2, 1010, 1, "Hà Nội", "sell", 133, ts("2026-03-01 00:00:00")),   # mid
    (3, 1010, 1, "Hà Nội", "sell", 265, ts("2026-03-01 00:00:00")),   # at or above 200 * 1.3225 = 264.5
    (4, 1010, 1, "Đà Nẵng", "sell", 126, ts("2026-03-01 00:00:00")),  # below 126.5
    (5, 1010, 1, "Đà Nẵng", "sell", 127, ts("2026-03-01 00:00:00")),  # mid
    (6, 1010, 1, None, "sell", 10, ts("2026-03-01 00:00:00")),        # 2026 without a city: no tier
    (7, 1010, 1, "Hà Nội", "sell", 110, ts("2025-06-01 00:00:00")),   # exactly 100 * 1.10: mid
    (8, 1010, 1, "Hà Nội", "sell", 100, ts("2024-06-01 00:00:00")),   # on the 2024 threshold: mid
    (9, 1010, 1, "Hà Nội", "sell", 200, ts("2024-06-01 00:00:00")),   # high
    (10, 1010, 1, "Hà Nội", "sell", 149, ts("2023-06-01 00:00:00")),  # legacy: low
    (11, 1010, 1, "Hà Nội", "sell", 150, ts("2023-06-01 00:00:00")),  # legacy: high_mid
    (12, 1010, 1, "Hà Nội", "sell", 150, ts("2027-01-02 00:00:00")),  # clock error year: no tier
    (13, 1050, 9, "Hà Nội", "sell", 150, ts("2025-06-01 00:00:00")),  # no threshold row: no tier
    (14, 1010, 1, "Hà Nội", "sell", None, ts("2025-06-01 00:00:00")),  # no price: no tier
    (15, 1010, 1, "Hà Nội", "sell", 150, None),                         # never approved: not classified
    (16, 1060, 1, "Hà Nội", "sell", 150, ts("2025-06-01 00:00:00")),  # outside the property range
    (17, 1010, 1, "Hà Nội", "sell", 110, ts("2025-12-31 23:30:00")),  # late 2025 in UTC, 2026 in UTC+7
    (18, 1020, 1, "Tp Hồ Chí Minh", "let", 150, ts("2025-06-01 00:00:00")),
    (19, 1000, 1, "Hà Nội", "sell", 150, ts("2025-06-01 00:00:00")),  # parent category: no key
    (20, 1010, 1, "Ha Noi", "buy", 150, ts("2025-06-01 00:00:00")),   # other type: no domain
]
PRIMARY = [(2,), (2,)]

EXPECTED_TIER = {
    1: "low", 2: "mid", 3: "high", 4: "low", 5: "mid", 6: None, 7: "mid", 8: "mid", 9: "high",
    10: "low", 11: "high_mid", 12: None, 13: None, 14: None, 17: "mid", 18: "mid", 19: None, 20: None,
}


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(
        spark, {"ads": ADS, "price_tiers": TIERS, "legacy_price_tiers": LEGACY, "primary_ads": PRIMARY}
    )


def test_price_tiers(spark, tables):
    got = {r["ad_id"]: r["tier"] for r in segment_reports.ad_price_tier(spark, tables).collect()}
    assert got == EXPECTED_TIER


def test_price_tier_uses_utc_year_in_any_session_zone(spark, tables):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        got = {r["ad_id"]: r["tier"] for r in segment_reports.ad_price_tier(spark, tables).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got[17] == "mid"


def test_segment_keys(spark, tables):
    rows = segment_reports.ad_segment_classification(spark, tables).collect()
    keys = {}
    for r in rows:
        keys.setdefault(r["ad_id"], []).append(r["segment_full"])
    assert keys[2] == ["primary_sale-Apartments-HN-mid"] * 2  # listed twice as primary
    assert keys[1] == ["secondary_sale-Apartments-HN-low"]
    assert keys[6] == ["secondary_sale-Apartments-other-unknown"]
    assert keys[18] == ["rental-Houses-HCM-mid"]
    assert keys[19] == [None]
    assert keys[20] == [None]


def test_paid_attribution_counts_every_pair(spark, scratch):
    visits = [
        (d("2026-08-15"), "a", 1, "Display", "c", None, []),
        (d("2026-08-15"), "a", 1, "Display", "c", None, []),  # repeated session row
        (d("2026-08-15"), "b", 2, "Paid Search", "c", True, []),  # bot
        (d("2026-08-14"), "c", 3, "Direct", None, False, []),  # unpaid
        (d("2026-08-16"), None, 4, "Display", "c", False, []),
        (d("2026-08-16"), "e", 5, "Display", "c", False, []),
    ]
    leads = [
        (d("2026-08-15"), "a", 1, 100, 1010),
        (d("2026-08-15"), "a", 1, 100, 1010),  # repeated lead row
        (d("2026-08-15"), "b", 2, 101, 1010),
        (d("2026-08-14"), "c", 3, 102, 1010),
        (d("2026-08-16"), None, 4, 103, 1010),  # null client never matches
        (d("2026-08-17"), "e", 5, 104, 1010),  # logged a day after its session
        (d("2026-08-16"), "e", 5, 105, 2010),  # not property
        (d("2026-08-16"), "e", 5, 106, 1050),
    ]
    effectiveness = [(d("2026-08-16"), "x", "d", "c", "r", "t", False, 1, 1.0, 1, 1.0, 1.0, 1.0, "q")]
    tables = write_tables(
        spark, {"visits": visits, "leads": leads, "segment_effectiveness": effectiveness}, scratch
    )
    got = rows_of(segment_reports.paid_leads_per_ad(spark, tables), ["ad_id"])
    assert got == [(100, 4), (106, 1)]
