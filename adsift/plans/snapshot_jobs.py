"""Export the audit results as the dashboard's JSON documents, and read them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.dates import months_through, rolling_period
from adsift.operators import audit
from adsift.operators.funnel import Grain, filled_per_period, grain_rows, paid_touches, zero_filled
from adsift.plans import funnels, spending
from adsift.plans.audits import rolling_campaigns_with_save
from adsift.plans.segment_reports import grand_total_row, demand_rows, latest_week
from adsift.session import fresh_run_dir
from adsift.sources import snapshots
from adsift.sources.tables import AuditTables


def result_documents(
    spark: SparkSession, root: str, as_of: dt.date, config: AuditConfig, generated_at: str
) -> DataFrame:
    """(document, part, json) for the rolling, monthly, daily and segment results as of ``as_of``.

    All traffic figures come from one scan of the sessions.
    """
    tables = AuditTables(spark, root)
    window = rolling_period(as_of, config.lookback_days)
    touches = paid_touches(tables.visits, tables.category_dim, min(window.start, config.history_start), as_of, config)
    day, month = F.col("date"), F.trunc("date", "month")
    recent, recorded = day >= F.lit(window.start), day >= F.lit(config.history_start)
    grains = [
        Grain("window cell", where=recent),
        Grain("window campaign", by_campaign=True, where=recent),
        Grain("month cell", month, where=recorded),
        Grain("month campaign", month, by_campaign=True, where=recorded),
        Grain("day cell", day, where=recorded),
    ]
    figures = funnels.stored_funnel(touches, grains, config)

    window_cells = zero_filled(grain_rows(figures, "window cell"), config.verticals, config.channels)
    rolling = snapshots.rolling_document(
        audit.with_cell_saves(window_cells, tables.prior_saves),
        rolling_campaigns_with_save(tables, as_of, config.min_dau, config, grain_rows(figures, "window campaign")),
        spending.rolling_spend(tables, as_of, config),
        as_of,
        generated_at,
        config.lookback_days,
    )
    days = grain_rows(figures, "day cell", "date")
    months = days.groupBy(month.alias("month")).agg(F.max("date").alias("data_through")).select(
        "month", F.lit(as_of).alias("run_date"), "data_through"
    )
    all_months = months_through(config.history_start, as_of)
    monthly = snapshots.monthly_document(
        zero_filled(grain_rows(figures, "month cell", "month"), config.verticals, config.channels, "month", all_months),
        grain_rows(figures, "month campaign", "month").where(F.col("dau") >= config.min_dau),
        spending.monthly_spend(spark, root, as_of, config),
        months,
        as_of,
        generated_at,
    )
    daily = snapshots.daily_document(
        filled_per_period(days, config.verticals, config.channels, "date"),
        spending.daily_spend(spark, root, config.history_start, as_of, config),
        config.history_start,
        generated_at,
    )
    documents = rolling.unionByName(monthly).unionByName(daily)
    week = latest_week(tables, as_of)
    if week is not None:
        entries = spark.createDataFrame(
            [("pty", week, dt.datetime.fromisoformat(generated_at))],
            "vertical string, week_ending date, generated_at timestamp",
        )
        seg = demand_rows(tables, week, config).withColumn("vertical", F.lit("pty"))
        total = grand_total_row(tables, week, config).withColumn("vertical", F.lit("pty"))
        documents = documents.unionByName(snapshots.segment_document(entries, seg, total))
    return documents


def snapshot_export(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    as_of: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the four dashboard documents under ``folder``, one file per period, and return
    them as (document, part, json) rows read back from the written files."""
    as_of = as_date(as_of, DEFAULT_AS_OF)
    folder = folder or fresh_run_dir(spark, "snapshots")
    generated_at = dt.datetime.now(dt.timezone.utc).isoformat()
    snapshots.write_documents(result_documents(spark, root, as_of, config, generated_at), folder)
    return snapshots.written_documents(spark, folder)


def snapshot_import(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    as_of: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The rows of all documents in ``folder``, as ``snapshots.document_rows`` describes them.

    Without ``folder`` the documents are first exported from the tables in
    ``root`` to a new folder, so the result is the round trip of the export.
    """
    if folder is None:
        folder = fresh_run_dir(spark, "snapshots")
        snapshot_export(spark, root, folder, as_of, config)
    return snapshots.document_rows(spark, {kind: f"{folder}/document={kind}" for kind in snapshots.TABLE_READERS})
