"""Funnel rules on hand-built sessions: window edges, bots, null clients,
category id parsing, repeated rows and the 8-cell grid."""

from __future__ import annotations

import pytest

from adsift.plans import funnels
from tests.builders import d, rows_of, write_tables

DIM = [
    (1010, "pty"), (1030, "pty"), (1030, "pty"), (5010, "gds"), (2010, "veh"),
    (13010, "jobs"), (9000, None), (12010, "svc"),
]

# Made-up sessions for the test.
VISITS = [
    # client a: property and goods touches on the run date, bot flag unknown
    (d("2026-08-22"), "a", 1, "Paid Search", "c1", None, [(" 1010", 1, 0), ("5010", 0, 2)]),
    # exact copy of the row above: leads count again, audiences do not
    (d("2026-08-22"), "a", 1, "Paid Search", "c1", None, [(" 1010", 1, 0), ("5010", 0, 2)]),
    # first date of the window, zero-padded id, null lead count, null campaign
    (d("2026-07-23"), "b", 2, "Display", None, False, [("01010", 0, None)]),
    # one day before the window
    (d("2026-07-22"), "c", 3, "Display", "c1", False, [("1010", 5, 5)]),
    # bot
    (d("2026-08-01"), "z", 4, "Paid Search", "c1", True, [("1010", 5, 5)]),
    # unknown client: leads count, audiences do not
    (d("2026-08-02"), None, 5, "Paid Search", "c1", False, [("1010", 2, 3)]),
    # empty and null arrays
    (d("2026-08-03"), "f", 6, "Paid Search", "c1", False, []),
    (d("2026-08-03"), "g", 7, "Paid Search", "c1", False, None),
    # unpaid channel, and a paid channel in other letter case
    (d("2026-08-04"), "h", 8, "Organic Search", "c1", False, [("1010", 1, 1)]),
    (d("2026-08-04"), "i", 9, "paid search", "c1", False, [("1010", 1, 1)]),
    # ids that map nowhere
    (d("2026-08-05"), "j", 10, "Display", "c2", False,
     [("n/a", 1, 1), ("", 1, 1), (None, 1, 1), ("0x3F2", 1, 1), ("7777", 1, 1), ("10.5", 1, 1), ("9000", 1, 1)]),
    # a category listed twice in the dimension: the touch counts twice
    (d("2026-08-06"), "k", 11, "Paid Search", "C1", False, [("1030", 1, 1)]),
    # explicit sign; an unaudited vertical
    (d("2026-08-07"), "e", 12, "Display", "c3", False, [("+1010", 0, 0), ("12010", 4, 4)]),
]


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, {"visits": VISITS, "category_dim": DIM})


def test_funnel_summary_rules(spark, tables):
    got = rows_of(funnels.funnel_summary(spark, tables), ["vertical", "channel"])
    expected = {
        ("pty", "Paid Search"): (2, 2, 1, 5),
        ("pty", "Display"): (2, 0, 0, 0),
        ("gds", "Paid Search"): (1, 0, 1, 4),
    }
    want = sorted(
        (v, c, *expected.get((v, c), (0, 0, 0, 0)))
        for v in ("pty", "veh", "gds", "jobs")
        for c in ("Display", "Paid Search")
    )
    assert got == want


def test_campaign_funnel_groups_names_exactly(spark, tables):

    def key(r):
        return (r[0], r[1], r[2] is None, r[2] or "")

    got = sorted(rows_of(funnels.campaign_funnel(spark, tables, min_dau=0)), key=key)
    assert got == sorted(
        [
            ("gds", "Paid Search", "c1", 1, 0, 1, 4),
            ("pty", "Display", None, 1, 0, 0, 0),
            ("pty", "Display", "c3", 1, 0, 0, 0),
            ("pty", "Paid Search", "C1", 1, 1, 1, 2),
            ("pty", "Paid Search", "c1", 1, 1, 0, 3),
        ],
        key=key,
    )


def test_audience_floor(spark, tables):
    assert funnels.campaign_funnel(spark, tables, min_dau=2).count() == 0


def test_audience_total_is_a_sum_of_cells(spark, tables):
    assert funnels.audience_total(spark, tables).first()["audience"] == 2 + 2 + 1


def test_multi_vertical_audience(spark, tables):
    got = rows_of(funnels.multi_vertical_audience(spark, tables), ["channel", "verticals"])
    assert got == [("Display", 1, 2), ("Paid Search", 1, 1), ("Paid Search", 2, 1)]


def test_daily_funnel_only_days_with_audited_touches(spark, tables):
    days = {r["date"] for r in funnels.daily_funnel(spark, tables).collect()}
    assert days == {d("2026-07-22"), d("2026-07-23"), d("2026-08-02"), d("2026-08-06"), d("2026-08-07"), d("2026-08-22")}
    assert funnels.daily_funnel(spark, tables).count() == 8 * len(days)
