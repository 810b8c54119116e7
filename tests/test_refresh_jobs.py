"""Refresh jobs: gates, versions, reruns, the daily high-water mark and merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adsift.config import AuditConfig, PublishGates
from adsift.plans import funnels, refresh, spending
from adsift.plans.store import ResultStore
from tests.builders import d, money, write_tables

SMALL = AuditConfig(min_dau=5, gates=PublishGates(rolling_campaigns=3, rolling_spend=3, monthly_campaigns=2))
AS_OF = dt.date(2026, 8, 22)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failed_gate_writes_nothing(spark, sf001, scratch):
    store = ResultStore(spark, scratch)
    result = refresh.run_rolling_refresh(spark, sf001, store, AS_OF, 100, PublishGates(), SMALL)
    assert result.status == refresh.FAILED and result.rows.count() == 0
    assert store.latest_version("rolling") is None


def test_rolling_refresh_publishes_and_reruns_identically(spark, sf001, scratch):
    store = ResultStore(spark, scratch)
    first = refresh.run_rolling_refresh(spark, sf001, store, AS_OF, SMALL.min_dau, SMALL.gates, SMALL)
    assert first.status == refresh.WRITTEN and first.count == 8
    tables = {t: store.read("rolling", t) for t in ("funnel", "campaigns", "spend")}
    refresh.run_rolling_refresh(spark, sf001, store, AS_OF, SMALL.min_dau, SMALL.gates, SMALL)
    assert store.latest_version("rolling") == 2
    for name, before in tables.items():
        assert same(store.read("rolling", name), before)
    assert same(tables["spend"], spending.campaign_spend(spark, sf001))
    funnel = tables["funnel"].drop("save")
    assert same(funnel, funnels.funnel_summary(spark, sf001))
    versions = store.versions("rolling").collect()
    assert {r["as_of"] for r in versions} == {AS_OF}


def test_monthly_backfill_keeps_other_months(spark, sf001, scratch):
    store = ResultStore(spark, scratch)
    for month in (dt.date(2026, 7, 1), dt.date(2026, 8, 1)):
        result = refresh.run_monthly_refresh(spark, sf001, store, AS_OF, month, SMALL.min_dau, SMALL.gates, SMALL)
        assert result.status == refresh.WRITTEN
    july_before = store.read("monthly", "funnel").where(F.col("month") == d("2026-07-01"))
    refresh.run_monthly_refresh(spark, sf001, store, AS_OF, dt.date(2026, 8, 1), SMALL.min_dau, SMALL.gates, SMALL)
    assert same(store.read("monthly", "funnel").where(F.col("month") == d("2026-07-01")), july_before)
    expected = funnels.monthly_funnel(spark, sf001, AS_OF).where(F.col("month") >= d("2026-07-01"))
    assert same(store.read("monthly", "funnel"), expected)
    marks = {r["month"]: r for r in store.read("monthly", "months").collect()}
    assert marks[d("2026-08-01")]["data_through"] == d("2026-08-22")
    assert marks[d("2026-08-01")]["run_date"] == AS_OF


def test_daily_append_from_empty_history_then_current(spark, sf001, scratch):
    store = ResultStore(spark, scratch)
    first = refresh.run_daily_append(spark, sf001, store, AS_OF, SMALL)
    assert first.status == refresh.WRITTEN
    assert same(first.rows, funnels.daily_funnel(spark, sf001))
    again = refresh.run_daily_append(spark, sf001, store, AS_OF, SMALL)
    assert again.status == refresh.SKIPPED
    marks = store.read("daily", "marks").first()
    assert (marks["last_day"], marks["history_start"]) == (d("2026-08-22"), d("2026-01-01"))


def _visit(day: str, client: str):
    return (d(day), client, 1, "Paid Search", "c1", False, [("1010", 1, 1)])


@pytest.fixture()
def lagged(spark, scratch):
    """Made-up traffic through 2026-08-20 and spend through 2026-08-22."""
    visits = [_visit(f"2026-08-{day:02d}", "a") for day in range(18, 21)]
    spend = [(d("2026-08-20"), "c1", 1, 10), (d("2026-08-22"), "c1", 1, 7)]
    from decimal import Decimal

    spend = [(a, b, c, Decimal(e)) for a, b, c, e in spend]
    return write_tables(spark, {"visits": visits, "category_dim": [(1010, "pty")], "spend_daily": spend}, scratch)


def test_daily_mark_is_the_latest_day_with_data(spark, lagged, scratch):
    config = AuditConfig(history_start=dt.date(2026, 8, 18))
    store = ResultStore(spark, f"{scratch}/store")
    assert refresh.run_daily_append(spark, lagged, store, dt.date(2026, 8, 22), config).status == refresh.WRITTEN
    assert store.read("daily", "marks").first()["last_day"] == d("2026-08-20")
    spend = {r["date"]: r["spend"] for r in store.read("daily", "spend").collect()}
    assert spend == {d("2026-08-20"): 10, d("2026-08-22"): 7}  # spend ahead of traffic is kept
    # the next run retries from 2026-08-21: a two-day range without traffic fails
    failed = refresh.run_daily_append(spark, lagged, store, dt.date(2026, 8, 22), config)
    assert failed.status == refresh.FAILED
    # an empty one-day range is skipped
    skipped = refresh.run_daily_append(spark, lagged, store, dt.date(2026, 8, 21), config)
    assert skipped.status == refresh.SKIPPED
    assert store.latest_version("daily") == 1


def test_segment_refresh_skips_a_stored_week(spark, sf001, scratch):
    store = ResultStore(spark, scratch)
    first = refresh.run_segment_refresh(spark, sf001, store, AS_OF, SMALL.gates, SMALL)
    assert first.status == refresh.WRITTEN
    second = refresh.run_segment_refresh(spark, sf001, store, AS_OF, SMALL.gates, SMALL)
    assert second.status == refresh.SKIPPED
    entries = store.read("segments", "entries").collect()
    assert [(r["vertical"], r["week_ending"]) for r in entries] == [("pty", d("2026-08-16"))]


def test_full_run_stops_after_a_failure(spark, sf001, scratch):
    report = refresh.run_all(spark, sf001, ResultStore(spark, scratch), AS_OF)
    assert [(r[1], r[2]) for r in report] == [
        ("rolling_refresh", "failed"),
        ("monthly_refresh", "not_run"),
        ("daily_history_append", "not_run"),
        ("weekly_segment_refresh", "not_run"),
    ]
    report = refresh.run_all(spark, sf001, ResultStore(spark, f"{scratch}/b"), AS_OF, SMALL)
    assert [r[2] for r in report] == ["written"] * 4
    assert [r[3] for r in report][:2] == [8, 8]


def test_lookback_replaces_recent_days(spark, scratch):
    config = AuditConfig(history_start=dt.date(2026, 8, 18))
    dim = [(1010, "pty")]
    spent = [(d("2026-08-19"), "c", 1, money("10"))]
    first = write_tables(spark, {"visits": [_visit("2026-08-18", "a"), _visit("2026-08-19", "a")], "category_dim": dim, "spend_daily": spent}, f"{scratch}/t1")
    store = ResultStore(spark, f"{scratch}/store")
    assert refresh.run_daily_append(spark, first, store, dt.date(2026, 8, 19), config).status == refresh.WRITTEN
    # 2026-08-19 was loaded partly: a second client arrives late, and 2026-08-20 lands.
    later = write_tables(
        spark,
        {"visits": [_visit("2026-08-18", "a"), _visit("2026-08-19", "a"), _visit("2026-08-19", "b"), _visit("2026-08-20", "c")],
         "category_dim": dim, "spend_daily": [*spent, (d("2026-08-19"), "c", 0, money("-10"))]},
        f"{scratch}/t2",
    )
    plain = ResultStore(spark, f"{scratch}/plain")
    refresh.run_daily_append(spark, first, plain, dt.date(2026, 8, 19), config)
    refresh.run_daily_append(spark, later, plain, dt.date(2026, 8, 20), config)
    refresh.run_daily_append(spark, later, store, dt.date(2026, 8, 20), config, lookback_days=1)

    def dau(s, day):
        return (
            s.read("daily", "funnel")
            .where((F.col("date") == d(day)) & (F.col("vertical") == "pty") & (F.col("channel") == "Paid Search"))
            .first()["dau"]
        )

    assert (dau(plain, "2026-08-19"), dau(store, "2026-08-19")) == (1, 2)
    assert dau(store, "2026-08-18") == 1 and dau(store, "2026-08-20") == 1
    assert store.read("daily", "funnel").count() == 3 * 8
    assert (plain.read("daily", "spend").count(), store.read("daily", "spend").count()) == (1, 0)  # refunded since


def test_a_short_window_still_counts_the_whole_month(spark, sf001, scratch):
    config = AuditConfig(lookback_days=6, min_dau=1, gates=PublishGates(0, 0, 0, 0, 0, 0, 0))
    store = ResultStore(spark, scratch)
    refresh.run_all(spark, sf001, store, d("2026-08-22"), config)
    month = F.col("month") == "2026-08-01"
    stored = store.read("monthly", "funnel").where(month)
    expected = funnels.monthly_funnel(spark, sf001).where(month)
    assert sorted(map(tuple, stored.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    counts = {r.result: r.row_count for r in refresh.publish_gates(spark, sf001, config=config).collect()}
    campaigns = funnels.monthly_campaign_funnel(spark, sf001, min_dau=1).where(month).count()
    assert counts["monthly_campaigns"] >= campaigns  # the gate also counts other verticals
