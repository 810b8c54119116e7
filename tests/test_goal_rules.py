"""Goal resolution, ratings, plan goals, swings and diagnosis codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adsift.operators import goals, trends
from adsift.plans import performance
from tests.builders import d, write_tables

# Made-up goals for the test.
GOALS = [
    ("pty", "2026-03", "cr", 0.30),
    ("pty", "2026-03", "cpl", 1000.0),
    ("pty", "2026", "cr", 0.25),
    ("pty", "2026", "cpl", 1200.0),
    ("pty", "2026", "cost_per_dau", 50.0),
    ("pty", "2026-H2", "cr", 0.28),
    ("pty", "2026-H2", "cost_per_dau", 45.0),
    ("pty", "2026-04", "cr", None),  # a null goal never counts
]


def test_goal_resolution(spark, scratch):
    tables = write_tables(spark, {"goals": GOALS}, scratch)
    got = {
        (r["month"].month, r["metric"]): (r["goal"], r["source"])
        for r in performance.goal_resolution(spark, tables).where(F.col("vertical") == "pty").collect()
    }
    assert got[(3, "cr")] == (0.30, "month")
    assert got[(4, "cr")] == (0.25, "annual")  # month missing: annual
    assert got[(3, "cost_per_dau")] == (50.0, "annual")
    assert got[(6, "cpl")] == (1200.0, "annual")
    assert got[(7, "cr")] == (0.28, "h2")
    assert got[(7, "cost_per_dau")] == (45.0, "h2")
    assert got[(8, "cpl")] == (1200.0, "annual")  # H2 missing: annual
    assert got[(8, "cost_per_mau")] == (None, None)


def test_status_bands(spark):
    rows = spark.createDataFrame(
        [(0.30, 0.30, 100.0, 100.0), (0.24, 0.30, 120.0, 100.0), (0.2399, 0.30, 120.01, 100.0), (None, 0.3, None, 1.0)],
        "cr double, goal_cr double, cpl double, goal_cpl double",
    )
    got = rows.select(
        goals.cr_status(F.col("cr"), F.col("goal_cr")).alias("a"), goals.cpl_status(F.col("cpl"), F.col("goal_cpl")).alias("b")
    ).collect()
    assert [(r["a"], r["b"]) for r in got] == [("green", "green"), ("yellow", "yellow"), ("red", "red"), (None, None)]


def test_plan_goals_are_ratios_of_sums(spark, scratch):
    plan = [
        ("pty", d("2026-01-01"), 100, 10, 20, 2000, 100.0),
        ("pty", d("2026-02-01"), 300, 90, 80, 4000, 50.0),
        ("pty", d("2026-07-01"), 0, 0, 0, 0, None),
    ]
    tables = write_tables(spark, {"business_plan": plan}, scratch)
    got = {(r["period"], r["metric"]): r["goal"] for r in performance.plan_goals(spark, tables).collect()}
    assert got[("2026-01", "cr")] == 0.1
    assert got[("2026-H1", "cr")] == 100 / 400
    assert got[("2026-H1", "cpl")] == 6000 / 100
    assert got[("2026-H2", "cr")] is None
    assert got[("2026", "cpl")] == 6000 / 100
    assert got[("2026-07", "cpl")] is None


def test_every_swing_combination_gets_a_cause(spark):
    swings = ["worse", "better", "flat", None]
    combos = [(c, p) for c in swings for p in swings]
    month = dt.date(2026, 8, 1)
    red = spark.createDataFrame([(f"c{i}", "pty") for i in range(len(combos) + 1)], "campaign string, vertical string")
    rows = spark.createDataFrame(
        [(month, f"c{i}", "pty", c, p) for i, (c, p) in enumerate(combos)],
        "month date, campaign string, vertical string, cr_swing string, cpl_swing string",
    )
    got = {r["campaign"]: r["cause"] for r in trends.diagnosis(red, rows).collect()}
    expect = {}
    for i, (c, p) in enumerate(combos):
        if c is None and p is None:
            expect[f"c{i}"] = "insufficient_history"
        elif c == "worse" and p == "worse":
            expect[f"c{i}"] = "both_worse"
        elif c == "worse":
            expect[f"c{i}"] = "cr_worse"
        elif p == "worse":
            expect[f"c{i}"] = "cpl_worse"
        elif "better" in (c, p):
            expect[f"c{i}"] = "improving_below_goal"
        else:
            expect[f"c{i}"] = "persistent_below_goal"
    expect[f"c{len(combos)}"] = "insufficient_history"  # no swing row at all
    assert got == expect
    coverage = trends.diagnosis_coverage(red, trends.diagnosis(red, rows)).first()
    assert (coverage["red_campaigns"], coverage["without_cause"]) == (len(combos) + 1, 0)


def test_mom_swing_needs_the_previous_calendar_month(spark):
    months = [dt.date(2026, 5, 1), dt.date(2026, 6, 1), dt.date(2026, 8, 1)]
    campaigns = spark.createDataFrame(
        [(m, "pty", "Display", "c", 100, 0, 10, 10) for m in months]
        + [(dt.date(2026, 6, 1), "pty", "Paid Search", "c", 100, 0, 20, 10)],
        "month date, vertical string, channel string, campaign string, dau bigint, dau_w_adview bigint, "
        "dau_w_lead bigint, total_lead bigint",
    )
    spend = spark.createDataFrame([(m, "c", 0, 1000) for m in months], "month date, campaign string, lead bigint, spend bigint")
    got = {r["month"]: r for r in trends.mom_swing(campaigns, spend).collect()}
    june = got[dt.date(2026, 6, 1)]
    assert abs(june["cr_change"] - (30 / 200 / (10 / 100) - 1)) < 1e-12
    assert june["cr_swing"] == "better"
    assert june["cpl_swing"] == "better"  # 1000/20 against 1000/10
    assert got[dt.date(2026, 8, 1)]["cr_change"] is None  # July is missing
    assert got[dt.date(2026, 5, 1)]["cr_swing"] is None
