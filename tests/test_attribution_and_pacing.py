"""Assisted leads and budget pacing on hand-made rows."""

from __future__ import annotations

from adsift.config import AuditConfig
from adsift.plans import attribution, performance, spending
from tests.builders import d, write_tables


def test_assisted_leads_share_credit(spark, scratch):
    # Every row is made up for the test.
    paid = lambda day, client, visit, campaign: (d(day), client, visit, "Display", campaign, None, [])
    visits = [
        paid("2026-07-01", "a", 1, "x"), paid("2026-07-01", "a", 1, "x"), paid("2026-07-20", "a", 2, None),
        paid("2026-08-02", "a", 3, "late"), (d("2026-07-20"), "a", 4, "Direct", "free", None, []),
        (d("2026-07-20"), "a", 5, "Display", "bot", True, []), paid("2026-07-20", None, 6, "nobody"),
    ]
    leads = [(d("2026-07-20"), "a", 2, 1, 1), (d("2026-07-20"), "a", 2, 1, 1), (d("2026-08-01"), "a", 9, 1, 1), (d("2026-07-20"), None, 6, 1, 1)]
    folder = write_tables(spark, {"visits": visits, "leads": leads}, scratch)
    got = {r.campaign: tuple(r)[1:] for r in attribution.campaign_assisted_leads(spark, folder).collect()}
    assert got == {"x": (2, 0, 0, 1.0), None: (3, 1, 2, 2.0)}


def test_pacing_rows_add_up_to_the_months_spend(spark, sf001):
    config = AuditConfig(min_dau=1)
    rows = performance.budget_pacing(spark, sf001, config=config).collect()
    spent = {}
    for r in spending.monthly_spend(spark, sf001).collect():
        spent[r.month] = spent.get(r.month, 0) + r.spend
    for month in {r.month for r in rows}:
        own = {r.vertical: r for r in rows if r.month == month}
        assert set(own) == {"pty", "veh", "gds", "jobs", "unassigned"}
        assert sum(r.spend for r in own.values()) == spent.get(month, 0)
        assert own["unassigned"].leads is None and own["unassigned"].budget_due is None
        assert own["pty"].elapsed == (22 / 31 if month == d("2026-08-01") else 1.0)
