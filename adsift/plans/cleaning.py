"""A sessions table in which no session counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.operators.common import null_safe_join
from adsift.schemas import VISITS
from adsift.session import fresh_run_dir
from adsift.sources.tables import read_table

SESSION_KEY = ["client_id", "visit_id", "date"]
CLEAN, QUARANTINE = "visits", "quarantine"


def write_clean_visits(visits: DataFrame, target: str) -> None:
    """Write ``visits`` to the folders ``visits`` and ``quarantine`` of ``target``.

    Sessions are told apart by client, number and date, where a missing client is a value like any other. Of equal
    rows of a session one is clean and the rest are dropped. If rows of a session differ, all of them
    go to quarantine as they are. The result does not depend on the order of the rows.
    """
    counts = visits.groupBy(*SESSION_KEY).agg(F.count("*").alias("copies"))
    repeated = counts.where("copies > 1").select(*SESSION_KEY)
    single = null_safe_join(visits, repeated, SESSION_KEY, "left_anti")
    # Only sessions with several rows are compared in full, after equal rows have become one.
    contents = null_safe_join(visits, repeated, SESSION_KEY, "left_semi").groupBy(*visits.columns).agg(F.count("*").alias("copies"))
    conflicts = contents.groupBy(*SESSION_KEY).agg(F.count("*").alias("variants")).where("variants > 1").select(*SESSION_KEY)
    merged = null_safe_join(contents, conflicts, SESSION_KEY, "left_anti").select(*visits.columns)
    disputed = null_safe_join(contents, conflicts, SESSION_KEY, "left_semi")
    disputed = disputed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
    single.select(*visits.columns).unionByName(merged).write.parquet(f"{target}/{CLEAN}")
    disputed.select(*visits.columns).write.parquet(f"{target}/{QUARANTINE}")


def visit_cleaning(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the sessions of ``root`` and return per day where their rows went and how leads change.

    The clean table has the columns of ``visits`` and can take its place: reports read
    ``<target>/visits``. Without ``target`` a new folder under the shared checkpoint folder is used.
    ``root`` stays as it is.
    """
    target = target or fresh_run_dir(spark, "clean-visits")
    visits = read_table(spark, root, "visits")
    write_clean_visits(visits, target)
    leads = F.expr("aggregate(category.lead_count, 0L, (total, n) -> total + coalesce(n, 0L))")

    def per_day(rows: DataFrame, name: str) -> DataFrame:
        days = rows.groupBy("date").agg(F.count("*").alias("n"), F.coalesce(F.sum(leads), F.lit(0)).alias("leads"))
        return days.select("date", F.lit(name).alias("of"), "n", "leads")

    written = [per_day(spark.read.schema(VISITS).parquet(f"{target}/{name}"), name) for name in (CLEAN, QUARANTINE)]
    every = per_day(visits, "in").unionByName(written[0]).unionByName(written[1])
    only = lambda column, name: F.coalesce(F.sum(F.when(F.col("of") == name, F.col(column))), F.lit(0))
    days = every.groupBy("date").agg(
        only("n", "in").alias("rows_in"),
        only("n", CLEAN).alias("rows_clean"),
        only("n", QUARANTINE).alias("rows_quarantined"),
        only("leads", "in").alias("leads_in"),
        only("leads", CLEAN).alias("leads_clean"),
    )
    dropped = F.col("rows_in") - F.col("rows_clean") - F.col("rows_quarantined")
    return days.select("date", "rows_in", "rows_clean", dropped.alias("rows_dropped"), "rows_quarantined", "leads_in", "leads_clean")
