"""The command line runs reports, the refresh chain and exports."""

from __future__ import annotations

from pathlib import Path

from adsift.cli import main, reports


def test_every_report_is_offered():
    names = set(reports())
    assert {"funnel_summary", "segment_demand", "publish_gates", "weekly_funnel"} <= names


def test_report_refresh_and_export(spark, sf001, scratch):
    assert main(["report", "source_freshness", "--tables", sf001, "--out", f"{scratch}/fresh"]) == 0
    assert spark.read.parquet(f"{scratch}/fresh").count() == 3
    # Default gates fail at this size: the command reports the failure.
    assert main(["refresh", "--tables", sf001, "--store", f"{scratch}/store"]) == 1
    assert main(["export", "--tables", sf001, "--out", f"{scratch}/docs"]) == 0
    assert sorted(p.name for p in Path(f"{scratch}/docs").iterdir() if p.name.startswith("document=")) == [
        "document=daily", "document=monthly", "document=rolling", "document=segments"
    ]
    assert main(["export", "--store", f"{scratch}/store", "--out", f"{scratch}/none"]) == 0
