"""Sketch estimates stay within 5% of exact counts; ranks and trailing windows
equal brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adsift.operators.common import global_rank
from adsift.plans import funnels
from adsift.sources.tables import read_table
from tests.builders import write_tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_rolling_funnel_within_five_percent(spark, folder, request):
    root = request.getfixturevalue(folder)
    exact = {(r["vertical"], r["channel"]): r for r in funnels.funnel_summary(spark, root).collect()}
    for r in funnels.approx_rolling_funnel(spark, root).collect():
        e = exact[(r["vertical"], r["channel"])]
        for m in ("dau", "dau_w_adview", "dau_w_lead"):
            assert abs(r[m] - e[m]) <= 0.05 * e[m], (m, r[m], e[m])
        assert r["total_lead"] == e["total_lead"]


def test_approx_campaign_reach_within_five_percent(spark, sf001):
    visits = read_table(spark, sf001, "visits").where(
        F.col("channel").isin("Display", "Paid Search") & ~F.col("is_bot").eqNullSafe(True)
    )
    exact = {r["campaign"]: r["n"] for r in visits.groupBy("campaign").agg(F.count_distinct("client_id").alias("n")).collect()}
    got = {r["campaign"]: r["reach"] for r in funnels.approx_campaign_reach(spark, sf001).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n


def test_global_rank_matches_row_number(spark):
    # Random made-up segment rows.
    rng = random.Random(7)
    rows = [(f"s{rng.randint(0, 40)}", rng.choice([None, 1.5, 2.0, float(rng.randint(-5, 5))])) for _ in range(300)]
    df = spark.createDataFrame(rows, "segment_full string, lead_deficit double").repartition(5)
    order = [F.col("lead_deficit").desc_nulls_last(), F.col("segment_full").asc()]
    got = [(r["rank"], r["segment_full"], r["lead_deficit"]) for r in global_rank(df, order).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == want


def test_trailing_window_equals_brute_force(spark, scratch):
    # Random made-up sessions.
    rng = random.Random(11)
    start = dt.date(2026, 1, 1)
    clients = [f"c{i}" for i in range(12)] + [None]
    cats = ["1010", "5010", " 2010", "13010", "n/a"]
    visits = []
    for k in range(400):
        day = start + dt.timedelta(days=rng.randint(0, 80))
        elements = [(rng.choice(cats), rng.choice([0, 1, None]), rng.choice([0, 1, 2, None])) for _ in range(rng.randint(0, 3))]
        visits.append((day, rng.choice(clients), k, rng.choice(["Display", "Paid Search"]), "c", None, elements))
    dim = [(1010, "pty"), (5010, "gds"), (2010, "veh"), (13010, "jobs")]
    tables = write_tables(spark, {"visits": visits, "category_dim": dim}, scratch)
    verticals = {"1010": "pty", "5010": "gds", " 2010": "veh", "13010": "jobs"}
    got = {
        (r["as_of"], r["vertical"], r["channel"]): (r["dau"], r["dau_w_adview"], r["dau_w_lead"], r["total_lead"])
        for r in funnels.trailing_window_funnel(spark, tables, "2026-02-10", "2026-03-25").collect()
    }
    day = dt.date(2026, 2, 10)
    while day <= dt.date(2026, 3, 25):
        for v in ("pty", "veh", "gds", "jobs"):
            for ch in ("Display", "Paid Search"):
                dau, adv, lead, total = set(), set(), set(), 0
                for (vd, client, _, channel, _, _, elements) in visits:
                    if channel != ch or not (day - dt.timedelta(days=30) <= vd <= day):
                        continue
                    for cid, a, lc in elements:
                        if verticals.get(cid) != v:
                            continue
                        total += lc or 0
                        if client is not None:
                            dau.add(client)
                            if (a or 0) > 0:
                                adv.add(client)
                            if (lc or 0) > 0:
                                lead.add(client)
                assert got[(day, v, ch)] == (len(dau), len(adv), len(lead), total), (day, v, ch)
        day += dt.timedelta(days=1)
    assert len(got) == 8 * 44


def test_campaign_ranking_order(spark, sf001):
    from adsift.plans import audits

    ranked = audits.campaign_ranking(spark, sf001, min_dau=5)
    w = Window.partitionBy("vertical").orderBy("rank")
    checked = ranked.withColumn("prev", F.lag("dau").over(w)).where(F.col("prev") < F.col("dau"))
    assert checked.count() == 0
    searched = audits.campaign_ranking(spark, sf001, min_dau=5, search="GG").collect()
    assert searched and all("gg" in r["campaign"].lower() for r in searched)
