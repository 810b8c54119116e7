"""Month-end forecast, clean sessions and the weekly segment table beyond their reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adsift.plans import cleaning, forecasts, funnels, market
from adsift.plans.store import ResultStore
from tests.builders import d, write_tables


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_forecast_of_closed_months_is_close(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    real = {}
    for row in funnels.monthly_funnel(spark, root).collect():
        real[row.month.month, row.vertical] = real.get((row.month.month, row.vertical), 0) + row.total_lead
    for month in (3, 5, 7):
        rows = forecasts.month_end_forecast(spark, root, f"2026-{month:02d}-15").collect()
        assert sum(abs(r.leads_expected - real[month, r.vertical]) for r in rows) <= 0.1 * sum(real[month, r.vertical] for r in rows)
        assert all(r.leads_expected >= r.leads_to_date for r in rows)


def test_forecast_by_hand(spark, scratch):
    # Made-up traffic: 10 leads on every Monday to Friday, none on weekends, and an outage on 2026-08-05.
    days = [d(f"2026-{month:02d}-{day:02d}") for month, last in ((7, 31), (8, 16)) for day in range(1, last + 1)]
    visit = lambda day, leads, category="1010": (day, "a", 1, "Display", "x", None, [(category, 1, leads)])
    visits = [visit(day, 10 if day.weekday() < 5 else 0) for day in days if day != d("2026-08-05")]
    plan = [("pty", d("2026-08-01"), 1, 1, 420, 1, 1.0)] * 2
    tables = {"visits": visits, "category_dim": [(1010, "pty")], "business_plan": plan}
    rows = {r.vertical: r for r in forecasts.month_end_forecast(spark, write_tables(spark, tables, scratch), "2026-08-14").collect()}
    # Nine working days are over but for the outage; twelve more follow, today among them.
    assert (rows["pty"].leads_to_date, rows["pty"].leads_expected) == (90, 80 + 120)
    assert (rows["pty"].plan_leads, rows["pty"].expected_share) == (420, pytest.approx(200 / 420))
    assert tuple(rows["veh"])[2:] == (0, 0.0, None, None)
    nothing = forecasts.month_end_forecast(spark, write_tables(spark, {}, f"{scratch}/none")).collect()
    assert [(r.leads_to_date, r.leads_expected) for r in nothing] == [(0, 0.0)] * 4


def test_clean_sessions_take_the_place_of_the_source(spark, odd, scratch):
    first = cleaning.visit_cleaning(spark, odd, f"{scratch}/a")
    assert first.where("rows_dropped > 0").count() and first.where("rows_quarantined > 0").count()
    clean = spark.read.parquet(f"{scratch}/a/visits")
    assert clean.groupBy(*cleaning.SESSION_KEY).count().where("count > 1").isEmpty()
    again = cleaning.visit_cleaning(spark, f"{scratch}/a", f"{scratch}/b")
    assert again.where("rows_in != rows_clean or leads_in != leads_clean").isEmpty()
    assert same(spark.read.parquet(f"{scratch}/b/visits"), clean)


def test_segment_weeks_are_added_once(spark, sf001, scratch):
    earlier = market.vertical_segment_demand(spark, sf001, scratch, "2026-08-10")
    assert earlier.agg(F.max("week_ending")).first()[0] == d("2026-08-09")
    both = market.vertical_segment_demand(spark, sf001, scratch, "2026-08-22")
    assert same(both, market.vertical_segment_demand(spark, sf001, f"{scratch}/fresh", "2026-08-22"))
    assert [r[0] for r in spark.read.parquet(f"{scratch}/{market.KIND}/v000002/{market.TABLE}").select("week_ending").distinct().collect()] == [d("2026-08-16")]
    market.vertical_segment_demand(spark, sf001, scratch, "2026-08-22")
    assert ResultStore(spark, scratch).committed(market.KIND) == [1, 2]
    totals = both.groupBy("week_ending", "vertical").agg(F.sum("total_lead_need").alias("need"), F.sum("total_leads").alias("leads"))
    assert totals.where("abs(need - leads) > 1e-6").isEmpty()
