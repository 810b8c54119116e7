"""Published store export, save carry-forward from a document, health checks, scale settings."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from adsift.config import AuditConfig, PublishGates
from adsift.operators.health import supply_demand_health
from adsift.plans import funnels, refresh
from adsift.plans.store import Parts, ResultStore
from adsift.session import scale_conf
from adsift.sources import snapshots

SMALL = AuditConfig(min_dau=5, gates=PublishGates(rolling_campaigns=3, rolling_spend=3, monthly_campaigns=2))
AS_OF = dt.date(2026, 8, 22)


def test_store_export_and_save_carry_forward_from_the_document(spark, sf001, scratch):
    store = ResultStore(spark, f"{scratch}/store")
    report = refresh.run_all(spark, sf001, store, AS_OF, SMALL)
    assert [r[2] for r in report] == ["written"] * 4
    documents = snapshots.export_documents(store, AS_OF, "2026-08-22T03:00:00+00:00")
    snapshots.write_documents(documents, f"{scratch}/docs")
    docs = {(r["document"], r["part"]): json.loads(r["json"]) for r in documents.collect()}
    assert {name for name, _ in docs} == {"rolling", "monthly", "daily", "segments"}
    assert docs["daily", "2026-08-22"]["last_day"] == "2026-08-22"
    assert docs["monthly", "2026-08"]["current_month"] == "2026-08"
    # The saves of the published document, fed back, reproduce the published tables.
    previous = snapshots.prior_saves_from_rolling(snapshots.import_rolling(spark, f"{scratch}/docs/document=rolling"))
    before = {t: store.read("rolling", t) for t in ("funnel", "campaigns")}
    again = refresh.run_rolling_refresh(spark, sf001, store, AS_OF, SMALL.min_dau, SMALL.gates, SMALL, previous)
    assert again.status == refresh.WRITTEN
    for name, df in before.items():
        after = store.read("rolling", name)
        assert after.exceptAll(df).count() == 0 and df.exceptAll(after).count() == 0


def test_export_of_an_empty_store(spark, scratch):
    assert snapshots.export_documents(ResultStore(spark, scratch), AS_OF, "t").count() == 0


def test_supply_demand_health(spark):
    # Ratios made up for the test.
    ratios = spark.createDataFrame(
        [("pty", 0.7, 0.7, 0.5, 1.0, 0.2, 0.1), ("veh", 0.69, 0.9, 0.9, 2.0, None, None), ("gds", None, 0.9, 0.9, 2.0, 0.1, 0.1)],
        "vertical string, ad_coverage double, buyer_coverage double, demand_balance double, supply_balance double, "
        "conversion_issue_pct double, demand_issue_pct double",
    )
    got = {r["vertical"]: (r["ad_coverage_ok"], r["healthy"]) for r in supply_demand_health(ratios).collect()}
    assert got == {"pty": (True, True), "veh": (False, False), "gds": (None, None)}


def test_scale_settings():
    conf = scale_conf(100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)
    assert int(scale_conf(1)["spark.sql.shuffle.partitions"]) == 200


def test_dashboard_figures_from_the_store_equal_the_raw_reports(spark, sf001, scratch):
    from adsift.plans import audits, dashboard, performance

    store = ResultStore(spark, f"{scratch}/store")
    assert refresh.run_rolling_refresh(spark, sf001, store, AS_OF, SMALL.min_dau, SMALL.gates, SMALL).status == "written"
    for month in range(1, 9):
        result = refresh.run_monthly_refresh(
            spark, sf001, store, AS_OF, dt.date(2026, month, 1), SMALL.min_dau, SMALL.gates, SMALL
        )
        assert result.status == "written", month
    from adsift.sources.tables import read_table

    goals_table = read_table(spark, sf001, "goals")
    pairs = [
        (dashboard.goal_gap_from_store(store, goals_table, AS_OF, SMALL), performance.goal_gap(spark, sf001, config=SMALL)),
        (dashboard.kpi_cards_from_store(store, SMALL), audits.kpi_cards(spark, sf001, config=SMALL)),
        (dashboard.monthly_trend_from_store(store, AS_OF), performance.monthly_trend(spark, sf001, config=SMALL)),
    ]
    for from_store, from_raw in pairs:
        assert from_store.exceptAll(from_raw).count() == 0 and from_raw.exceptAll(from_store).count() == 0


def _days(spark, *rows):
    return spark.createDataFrame([(dt.date(2026, 1, day), n) for day, n in rows], "date date, n bigint")


def test_a_version_writes_only_the_days_it_changes(spark, scratch):
    store = ResultStore(spark, scratch)
    found = lambda only=None: sorted((r.date.day, r.n) for r in store.read("daily", "t", only).collect())
    store.publish("daily", {"t": Parts(_days(spark, (1, 10), (2, 20), (3, 30)), "date", lambda _: True), "w": _days(spark, (9, 9))}, AS_OF)
    store.publish("daily", {"t": Parts(_days(spark, (4, 40)), "date", lambda day: day >= "2026-01-04")}, AS_OF, keep=["w"])
    assert found() == [(1, 10), (2, 20), (3, 30), (4, 40)]
    assert [r.n for r in spark.read.parquet(f"{scratch}/daily/v000002/t").collect()] == [40]
    assert store.read("daily", "w").count() == 1 and not (Path(scratch) / "daily/v000002/w").exists()
    # Day 2 is counted again, and day 3 has lost its rows.
    store.publish("daily", {"t": Parts(_days(spark, (2, 21), (2, 22)), "date", lambda day: "2026-01-02" <= day <= "2026-01-03")}, AS_OF)
    assert found() == [(1, 10), (2, 21), (2, 22), (4, 40)]
    assert found(lambda day: day == "2026-01-02") == [(2, 21), (2, 22)] and found(lambda _: False) == []
    assert store.parts("daily", "t") == ["2026-01-01", "2026-01-02", "2026-01-04"]
    assert store.read("daily", "w") is None  # neither written nor kept
    store.publish("other", {"t": _days(spark, (1, 1))}, AS_OF)
    with pytest.raises(ValueError):
        store.publish("other", {"t": Parts(_days(spark, (1, 1)), "date", lambda _: True)}, AS_OF)
    assert store.committed("other") == [1]


def test_appending_a_day_to_the_history_writes_that_day(spark, sf001, scratch):
    store = ResultStore(spark, scratch)
    for as_of in (dt.date(2026, 8, 20), dt.date(2026, 8, 21)):
        assert refresh.run_daily_append(spark, sf001, store, as_of, SMALL).status == refresh.WRITTEN
    for name in ("funnel", "spend"):
        days = spark.read.parquet(f"{scratch}/daily/v000002/{name}").select("date").distinct().collect()
        assert [r.date for r in days] == [dt.date(2026, 8, 21)]
    whole = funnels.daily_funnel(spark, sf001, end="2026-08-21")
    stored = store.read("daily", "funnel")
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
