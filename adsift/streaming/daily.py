"""Streaming upkeep of the daily history as export files land.

Both jobs use Structured Streaming's file source with the declared schema,
``trigger(availableNow=True)`` (process what has arrived, then stop) and a
checkpoint folder, so a restart resumes after the last committed batch.

* ``daily_funnel_stream``: distinct audiences cannot be updated from
  partial counts, so each micro-batch stores its per-client rollup (one row
  per date, cell and client) under ``date=D/batch=N``, then recounts the dates
  it touched from the folders of those dates and overwrites their partitions
  of the result. No other date's folder is opened or listed, however long the
  stream has run. A replayed batch rewrites its own folders, so nothing is
  counted twice.
* ``daily_spend_stream``: sums are additive, so a stateful streaming
  aggregation per (date, campaign) keeps running totals; each micro-batch
  merges the updated keys into the affected month partitions. Keys whose
  net spend is not positive are filtered out when the result is read.
  There is no watermark on purpose: a refund may arrive for any earlier day
  and must still change it. The state is one entry per day and campaign,
  small enough to keep; sessions from ``adsift.session.build_session`` keep
  it in RocksDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adsift.config import DEFAULT_CONFIG, AuditConfig
from adsift.functions.expressions import money_to_long
from adsift.operators.common import null_safe_join
from adsift.operators.funnel import (
    audited,
    category_touches,
    client_rollup,
    coarsen_rollup,
    filled_per_period,
    funnel_measures,
    paid_traffic,
    touch_verticals,
)
from adsift.plans.store import path_exists
from adsift.schemas import FUNNEL_MEASURES, SPEND_DAILY, VISITS
from adsift.session import ensure_checkpoint_dir

CELL = ["vertical", "channel"]

# A backlog of files is processed in micro-batches of at most this many files.
DEFAULT_FILES_PER_BATCH = 1000


def _source(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _months_of(df: DataFrame) -> list:
    """The months present in a (small) batch result, read by the Spark driver."""
    return [r["month"] for r in df.select("month").distinct().collect()]


def _client_rollups(spark: SparkSession, clients: str, schema: StructType, dates: list[dt.date]) -> DataFrame | None:
    """The stored rollups of ``dates``, read by path; None if there are none."""
    folders = [path for path in (f"{clients}/date={date}" for date in dates) if path_exists(spark, path)]
    return spark.read.schema(schema).option("basePath", clients).parquet(*folders) if folders else None


def daily_funnel_stream(
    spark: SparkSession,
    landing: str,
    category_dim: DataFrame,
    work_dir: str,
    config: AuditConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Process the visit files that have landed, then return the daily funnel.

    ``work_dir`` holds the stream checkpoint, the per-batch rollups
    (``clients/date=D/batch=N``) and the result table (partitioned by date);
    reuse it to resume. A batch without audited paid traffic changes nothing.
    """
    ensure_checkpoint_dir(spark)
    clients, result = f"{work_dir}/clients", f"{work_dir}/result"
    dim = category_dim.cache()

    def process(batch: DataFrame, batch_id: int) -> None:
        sessions = paid_traffic(batch.where(F.col("date") >= F.lit(config.history_start)), config.channels)
        touches = touch_verticals(category_touches(sessions), dim)
        rollup = client_rollup(audited(touches, config.verticals), ["date", *CELL]).withColumn("batch", F.lit(batch_id))
        (
            rollup.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "batch")
            .parquet(clients)
        )
        stored = _client_rollups(spark, clients, rollup.schema, [r["date"] for r in sessions.select("date").distinct().collect()])
        if stored is None:
            return
        per_day = funnel_measures(coarsen_rollup(stored, ["date", *CELL]), ["date", *CELL])
        filled = filled_per_period(per_day, config.verticals, config.channels, "date")
        (
            filled.select("date", *CELL, *FUNNEL_MEASURES)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(result)
        )

    query = (
        _source(spark, landing, VISITS, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        dim.unpersist()
    if not path_exists(spark, result):
        return spark.createDataFrame([], "date date, vertical string, channel string, dau bigint, "
                                         "dau_w_adview bigint, dau_w_lead bigint, total_lead bigint")
    return spark.read.parquet(result).select("date", *CELL, *FUNNEL_MEASURES)


def _merge_spend(spark: SparkSession, result: str, updates: DataFrame) -> None:
    """Replace the updated (date, campaign) totals inside their month partitions."""
    fresh = updates.select("date", "campaign", "lead", "net_spend", "rows", F.trunc("date", "month").alias("month"))
    fresh = fresh.checkpoint(eager=True)
    months = _months_of(fresh)
    if not months:
        return
    if path_exists(spark, result):
        current = spark.read.parquet(result).where(F.col("month").isin(months))
        kept = null_safe_join(current, fresh.select("date", "campaign"), ["date", "campaign"], "left_anti")
        fresh = kept.select(*fresh.columns).unionByName(fresh)
    # Cut the lineage to the files about to be replaced before overwriting them.
    merged = fresh.checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(result)


def daily_spend_stream(
    spark: SparkSession,
    landing: str,
    work_dir: str,
    config: AuditConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Process the spend files that have landed, then return positive daily spend."""
    ensure_checkpoint_dir(spark)
    result = f"{work_dir}/result"
    totals = (
        _source(spark, landing, SPEND_DAILY, max_files_per_trigger)
        .where(F.col("date") >= F.lit(config.history_start))
        .groupBy("date", "campaign")
        .agg(
            F.sum("lead_daily").alias("lead"),
            F.sum("spend").alias("net_spend"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: _merge_spend(spark, result, batch))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_spend(spark, result)


def read_daily_spend(spark: SparkSession, result: str) -> DataFrame:
    """Positive daily spend from the streamed running totals."""
    if not path_exists(spark, result):
        return spark.createDataFrame([], "date date, campaign string, lead bigint, spend bigint")
    totals = spark.read.parquet(result).drop("month")
    return totals.where(F.col("net_spend") > 0).select(
        "date",
        "campaign",
        F.coalesce(F.col("lead"), F.lit(0)).cast("bigint").alias("lead"),
        money_to_long("net_spend").alias("spend"),
    )

