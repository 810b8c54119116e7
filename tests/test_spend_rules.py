"""Spend rules: refunds net off, halves round to even, null groups."""

from __future__ import annotations

from adsift.plans import spending
from tests.builders import d, money, rows_of, write_tables

# Made-up spend rows for the test.
SPEND = [
    (d("2026-08-10"), "half_down", 1, money("2.50")),
    (d("2026-08-10"), "half_up", None, money("3.50")),
    (d("2026-08-10"), "netted", 2, money("5.00")),
    (d("2026-08-11"), "netted", 1, money("-5.00")),
    (d("2026-08-10"), "unknown", 1, None),
    (d("2026-08-10"), None, 3, money("1.00")),
    (d("2026-08-12"), "refunded", None, money("10.00")),
    (d("2026-08-13"), "refunded", None, money("-3.25")),
    (d("2026-08-13"), "refunded", None, money("-3.25")),
    (d("2026-07-22"), "old", 1, money("99.00")),
]


def test_campaign_spend(spark, scratch):
    tables = write_tables(spark, {"spend_daily": SPEND}, scratch)
    got = rows_of(spending.campaign_spend(spark, tables), ["campaign"])
    assert sorted(got, key=lambda r: r[0] or "") == sorted(
        [("half_down", 1, 2), ("half_up", 0, 4), (None, 3, 1), ("refunded", 0, 4)], key=lambda r: r[0] or ""
    )


def test_daily_spend_positive_days(spark, scratch):
    tables = write_tables(spark, {"spend_daily": SPEND}, scratch)
    got = {(r["date"], r["campaign"]): r["spend"] for r in spending.daily_spend(spark, tables).collect()}
    assert got[(d("2026-08-10"), "netted")] == 5
    assert (d("2026-08-11"), "netted") not in got
    assert (d("2026-08-13"), "refunded") not in got
    assert got[(d("2026-07-22"), "old")] == 99
