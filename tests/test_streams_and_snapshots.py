"""Streams equal batch results after restarts and late files; documents round-trip."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from adsift.config import AuditConfig
from adsift.plans import audits, funnels, snapshot_jobs, spending
from adsift.sources import ingest, snapshots
from adsift.sources.tables import read_table
from adsift.streaming import daily


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_funnel_stream_matches_batch_with_late_files(spark, sf001, scratch):
    visits = read_table(spark, sf001, "visits")
    dim = read_table(spark, sf001, "category_dim")
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    visits.where(F.month("date") >= 7).write.parquet(f"{landing}/a")
    daily.daily_funnel_stream(spark, landing, dim, work)
    visits.where(F.month("date") < 7).write.parquet(f"{landing}/b")  # late files for earlier dates
    result = daily.daily_funnel_stream(spark, landing, dim, work, max_files_per_trigger=1)
    assert same(result, funnels.daily_funnel(spark, sf001))
    # a restart with nothing new changes nothing
    assert same(daily.daily_funnel_stream(spark, landing, dim, work), result)


def test_spend_stream_applies_refunds_to_earlier_days(spark, sf001, scratch):
    spend = read_table(spark, sf001, "spend_daily")
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    refund = F.coalesce(F.col("spend") < 0, F.lit(False))
    spend.where(~refund).write.parquet(f"{landing}/a")
    daily.daily_spend_stream(spark, landing, work)
    spend.where(refund).write.parquet(f"{landing}/b")
    result = daily.daily_spend_stream(spark, landing, work)
    assert same(result, spending.daily_spend(spark, sf001))


def test_ingest_keeps_every_row_and_partitions_by_date(spark, odd, scratch):
    stored = ingest.visit_ingest(spark, odd, f"{scratch}/visits")
    source = read_table(spark, odd, "visits")
    assert same(stored, source)
    assert sorted(p.name for p in __import__("pathlib").Path(f"{scratch}/visits").iterdir() if p.name.startswith("date="))


def test_ingest_spreads_rows_that_parquet_packs_well(spark, scratch):
    # Made up for the test: one day of equal visits, a small file that takes some 400 MB in memory.
    rows = spark.range(150_000).selectExpr(
        "date '2026-08-01' as date", "'c' as client_id", "id as visit_id", "'paid' as channel", "'x' as campaign", "false as is_bot",
        "array_repeat(named_struct('category_id', '7', 'adview_count', 1L, 'lead_count', 0L), 40) as category",
    )
    rows.write.parquet(f"{scratch}/packed")
    stored = ingest.ingest_visits(spark, f"{scratch}/packed", f"{scratch}/out")
    files = stored.groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and sum(r["count"] for r in files) == 150_000
    assert max(r["count"] for r in files) < 120_000


def test_ingest_rejects_a_different_schema(spark, scratch):
    spark.createDataFrame([(1, "x")], "date int, client_id string").write.parquet(f"{scratch}/bad")
    try:
        ingest.ingest_visits(spark, f"{scratch}/bad", f"{scratch}/out")
    except ValueError:
        return
    raise AssertionError("a different schema was accepted")


def test_rolling_document_round_trip(spark, sf001, scratch):
    config = AuditConfig(min_dau=5)
    docs = {r["document"]: json.loads(r["json"]) for r in snapshot_jobs.snapshot_export(spark, sf001, scratch, config=config).collect()}
    assert set(docs) == {"rolling", "monthly", "daily", "segments"}
    assert docs["rolling"]["window_days"] == 30
    imported = snapshots.import_rolling(spark, f"{scratch}/document=rolling")
    campaigns = imported["campaigns"].select(
        "vertical", "channel", "campaign", "dau", "save",
        F.col("adview").alias("dau_w_adview"), F.col("lead").alias("dau_w_lead"), F.col("totalLead").alias("total_lead"),
    )
    expected = audits.carry_forward_campaigns(spark, sf001, min_dau=5).select(*campaigns.columns)
    assert same(campaigns, expected)
    positions = imported["campaigns"].groupBy("vertical").agg(F.max("position").alias("p"), F.count("*").alias("n"))
    assert all(r["p"] == r["n"] - 1 for r in positions.collect())
    daily_rows = snapshots.import_daily(spark, f"{scratch}/document=daily")
    assert same(daily_rows["funnel"], funnels.daily_funnel(spark, sf001))


def test_import_of_a_missing_document_is_empty(spark, scratch):
    imported = snapshots.import_rolling(spark, f"{scratch}/nothing-here")
    assert all(df.count() == 0 for df in imported.values())


def test_reports_read_an_ingested_date_partitioned_table(spark, sf001, scratch):
    from pathlib import Path

    ingest.visit_ingest(spark, sf001, f"{scratch}/visits")
    for name in ("category_dim", "spend_daily", "prior_saves"):
        read_table(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    assert not Path(f"{scratch}/visits.parquet").exists()
    got = funnels.funnel_summary(spark, scratch)
    assert same(got, funnels.funnel_summary(spark, sf001))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_reingesting_a_date_replaces_that_date_only(spark, odd, scratch):
    target = f"{scratch}/visits"
    ingest.visit_ingest(spark, odd, target)
    source = read_table(spark, odd, "visits")
    day = source.agg(F.min("date")).first()[0]
    # A corrected export of one day: the same sessions with the campaign blanked.
    fix = source.where(F.col("date") == day).withColumn("campaign", F.lit("corrected"))
    fix.write.parquet(f"{scratch}/fix")
    stored = ingest.ingest_visits(spark, f"{scratch}/fix", target)
    assert same(stored.where(F.col("date") == day), fix)
    assert same(stored.where(F.col("date") != day), source.where(F.col("date") != day))


def test_monthly_and_segment_documents_round_trip(spark, sf001, scratch):
    from adsift.plans import segment_reports

    config = AuditConfig(min_dau=5)
    snapshot_jobs.snapshot_export(spark, sf001, scratch, config=config)
    monthly = snapshots.import_monthly(spark, f"{scratch}/document=monthly")
    assert same(monthly["funnel"], funnels.monthly_funnel(spark, sf001))
    expected = funnels.monthly_campaign_funnel(spark, sf001, min_dau=5)
    assert same(monthly["campaigns"].drop("position").select(*expected.columns), expected)
    assert same(monthly["spend"], spending.monthly_spend(spark, sf001))
    segs = snapshots.import_segments(spark, f"{scratch}/document=segments")
    demand = segment_reports.segment_demand(spark, sf001)
    assert same(segs["segments"].drop("vertical", "week_ending"), demand)
    total = segs["grand_total"].drop("vertical", "week_ending")
    assert same(total, segment_reports.segment_grand_total(spark, sf001))
    assert snapshots.import_monthly(spark, f"{scratch}/missing")["funnel"].count() == 0
    rows = snapshot_jobs.snapshot_import(spark, sf001, scratch)
    months = rows.where("document = 'monthly' and part = 'funnel'").select(*monthly["funnel"].columns)
    assert same(months.withColumn("dau_w_lead", F.col("dau_w_lead").cast("long")), monthly["funnel"])
    assert {r.document for r in rows.select("document").distinct().collect()} == {"rolling", "monthly", "daily", "segments"}
    assert snapshot_jobs.snapshot_import(spark, sf001, f"{scratch}/missing").isEmpty()


def test_funnel_stream_survives_a_file_without_paid_traffic(spark, sf001, scratch):
    visits = read_table(spark, sf001, "visits")
    dim = read_table(spark, sf001, "category_dim")
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    visits.where("channel = 'Direct'").write.parquet(f"{landing}/a")
    assert daily.daily_funnel_stream(spark, landing, dim, work).count() == 0
    visits.where("channel != 'Direct' or channel is null").write.parquet(f"{landing}/b")
    result = daily.daily_funnel_stream(spark, landing, dim, work)
    assert same(result, funnels.daily_funnel(spark, sf001))


@pytest.mark.parametrize("change", ["missing", "extra", "retyped"])
@pytest.mark.parametrize("name", ["a", "z"])
def test_ingest_checks_every_file(spark, odd, scratch, change, name):
    visits = read_table(spark, odd, "visits").limit(5)
    other = {
        "missing": visits.drop("campaign"),
        "extra": visits.withColumn("more", F.lit(1)),
        "retyped": visits.withColumn("visit_id", F.col("visit_id").cast("string")),
    }[change]
    visits.write.parquet(f"{scratch}/in/m")
    other.write.parquet(f"{scratch}/in/{name}")
    with pytest.raises(ValueError):
        ingest.ingest_visits(spark, f"{scratch}/in/*", f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_spend_keys_tell_no_name_from_the_name_null(spark):
    names = [None, "null", '"null"', "x", '"null']
    rows = spark.createDataFrame([(n,) for n in names], "campaign string")
    keys = rows.select(snapshots._key("campaign").alias("campaign"))
    assert len({r[0] for r in keys.collect()}) == len(names)
    assert [r[0] for r in keys.select(snapshots._unkey("campaign")).collect()] == names


def test_a_batch_opens_only_the_dates_it_touches(spark, sf001, scratch):
    visits = read_table(spark, sf001, "visits")
    dim = read_table(spark, sf001, "category_dim")
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    visits.where("date = '2026-03-02'").write.parquet(f"{landing}/a")
    daily.daily_funnel_stream(spark, landing, dim, work)
    # A file that no reader could open lies among the rollups of an earlier date.
    with open(f"{work}/clients/date=2026-03-02/batch=0/part-broken.parquet", "w") as broken:
        broken.write("not a Parquet file")
    visits.where("date = '2026-03-03'").write.parquet(f"{landing}/b")
    result = daily.daily_funnel_stream(spark, landing, dim, work)
    assert same(result, funnels.daily_funnel(spark, sf001, "2026-03-02", "2026-03-03"))


def test_documents_are_written_by_period_and_merge_into_one(spark, sf001, scratch):
    config = AuditConfig(min_dau=5)
    rows = snapshot_jobs.snapshot_export(spark, sf001, f"{scratch}/parts", config=config).collect()
    days = {str(r.date) for r in funnels.daily_funnel(spark, sf001).collect()}
    assert days <= {r.part for r in rows if r.document == "daily"}
    assert sorted(r.part for r in rows if r.document == "monthly") == [f"2026-{m:02d}" for m in range(1, 9)]
    assert len({(r.document, r.part) for r in rows}) == len(rows)
    # An earlier system writes each document in one piece, over several lines.
    os.makedirs(f"{scratch}/whole")
    for name in ("monthly", "daily"):
        whole = {}
        for part in (json.loads(r.json) for r in rows if r.document == name):
            assert all(len(value) == 1 for value in part.values() if isinstance(value, dict))
            for key, value in part.items():
                if isinstance(value, dict):
                    whole.setdefault(key, {}).update(value)
                elif value is not None:
                    whole[key] = max(whole.get(key, value), value)
        with open(f"{scratch}/whole/{name}.json", "w") as file:
            json.dump(whole, file, indent=1)
        read = snapshots.TABLE_READERS[name]
        one, parts = read(spark, f"{scratch}/whole/{name}.json"), read(spark, f"{scratch}/parts/document={name}")
        for table in one:
            assert same(one[table], parts[table]), table
