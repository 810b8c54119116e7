"""Input-quality reports on hand-built rows (all values made up for the tests)."""

from __future__ import annotations

from adsift.plans import quality_reports, spending
from tests.builders import d, money, write_tables


def test_name_variants_and_reconciliation(spark, scratch):
    visits = [
        (d("2026-08-10"), "a", 1, "Paid Search", "GG_Search_x", False, [("1010", 1, 2)]),
        (d("2026-08-10"), "b", 2, "Display", "gg_search_x ", False, [("1010", 1, 1)]),
        (d("2026-08-10"), "c", 3, "Organic Search", "GG_SEARCH_X", False, [("1010", 1, 1)]),  # unpaid: not a name source
        (d("2026-08-10"), "e", 5, "Display", None, False, [("1010", 1, 4)]),
        (d("2026-08-10"), "f", 6, "Display", "Ưu_đãi", False, [("1010", 1, 0)]),
    ]
    spend = [
        (d("2026-08-10"), "  gg_search_X", 1, money("5.00")),
        (d("2026-08-10"), None, 2, money("3.00")),
        (d("2026-08-10"), "ưu_đÃi", 0, money("1.00")),
        (d("2026-08-10"), "install_app", None, None),
    ]
    tables = write_tables(spark, {"visits": visits, "category_dim": [(1010, "pty")], "spend_daily": spend}, scratch)
    got = {r["normalized"]: (r["variants"], r["variant_count"]) for r in quality_reports.campaign_name_variants(spark, tables).collect()}
    assert got == {
        "gg_search_x": (["  gg_search_X", "GG_Search_x", "gg_search_x "], 3),
        "ưu_đãi": (["Ưu_đãi", "ưu_đÃi"], 2),
    }
    rec = {r["campaign"]: (r["traffic_leads"], r["spend_leads"], r["spend"], r["status"])
           for r in spending.spend_traffic_reconciliation(spark, tables).collect()}
    assert rec[None] == (4, 2, 3, "both")  # a null name matches a null name
    assert rec["GG_Search_x"] == (2, None, None, "traffic_only")
    assert rec["  gg_search_X"] == (None, 1, 5, "spend_only")
    assert rec["install_app"] == (None, 0, 0, "spend_only")


def test_category_id_reasons(spark, scratch):
    elements = [
        (" 1010", 1, 1), ("01010", 1, 1), ("+5", 1, 1), ("n/a", 1, 2), ("", 1, None), (None, 1, 1),
        ("9000", 1, 1), ("0x3F2", 1, 1), ("99999999999999999999999", 1, 1), ("10.5", 1, 1),
    ]
    visits = [
        (d("2026-03-10"), "a", 1, "Direct", None, True, elements),
        (d("2026-03-11"), "a", 2, None, None, None, [("n/a", 0, 3)]),
    ]
    dim = [(1010, "pty"), (9000, None), (9000, None)]
    tables = write_tables(spark, {"visits": visits, "category_dim": dim}, scratch)
    got = {r["category_id"]: (r["touches"], r["total_lead"], r["reason"]) for r in quality_reports.category_id_quality(spark, tables).collect()}
    assert got == {
        "+5": (1, 1, "unknown_category"),
        "n/a": (2, 5, "not_integer"),
        "": (1, 0, "not_integer"),
        None: (1, 1, "missing"),
        "9000": (1, 1, "no_vertical"),
        "0x3F2": (1, 1, "not_integer"),
        "99999999999999999999999": (1, 1, "unknown_category"),
        "10.5": (1, 1, "not_integer"),
    }


def test_lookup_duplicates_and_freshness(spark, scratch):
    tables = write_tables(
        spark,
        {
            "category_dim": [(1030, "pty"), (1030, "pty"), (5, "a"), (5, "b")],
            "price_tiers": [(1, 1010, "sell", 1, 2), (1, 1010, "sell", 1, 3)],
            "legacy_price_tiers": [("Hà Nội", "sell", 1010, 5), ("Hà Nội", "sell", 1010, None)],
            "primary_ads": [(7,), (7,), (8,)],
            "visits": [(d("2026-08-21"), "a", 1, "Display", None, None, []), (d("2026-08-21"), "a", 1, "Display", None, None, [])],
            "spend_daily": [(d("2026-08-23"), "x", 1, money("1.00"))],
        },
        scratch,
    )
    got = {(r["lookup"], r["key"]): (r["copies"], r["conflicting"]) for r in quality_reports.lookup_key_duplicates(spark, tables).collect()}
    assert got == {
        ("category_dim", "1030"): (2, False),
        ("category_dim", "5"): (2, True),
        ("price_tiers", "1|1010|sell"): (2, True),
        ("legacy_price_tiers", "Hà Nội|sell|1010"): (2, True),
        ("primary_ads", "7"): (2, False),
    }
    fresh = {r["source"]: (r["latest_date"], r["latest_rows"], r["lag_days"]) for r in quality_reports.source_freshness(spark, tables).collect()}
    assert fresh == {"visits": (d("2026-08-21"), 2, 1), "leads": (None, None, None), "spend_daily": (None, None, None)}
