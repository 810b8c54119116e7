"""Care for the recorded histories: take them over from earlier documents, and repair them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.plans.funnels import CELL, daily_funnel
from adsift.plans.refresh import daily_marks, run_daily_append
from adsift.plans.store import Parts, ResultStore
from adsift.schemas import FUNNEL_MEASURES
from adsift.session import ensure_checkpoint_dir
from adsift.sources import snapshots

DAY_CELL = ["date", *CELL]

# The column by which the refreshes replace parts of each kind of result.
PART_COLUMNS = {"monthly": "month", "daily": "date", "segments": "vertical"}


def seed_store(spark: SparkSession, store: ResultStore, documents: Mapping[str, str], as_of: dt.date) -> list[str]:
    """Publish earlier JSON documents as the first version of every result that ``store`` lacks.

    ``documents`` names the path of the ``rolling``, ``monthly``, ``daily`` and ``segments``
    document. One that is not named or does not exist is empty state, as is a missing
    key. Results that the store holds stay as they are, so a second run changes
    nothing. The rolling document's save figures serve the following rolling refreshes.
    Returns the kinds of result that were seeded.
    """
    seeded = []
    for kind, read in snapshots.TABLE_READERS.items():
        path = documents.get(kind)
        if path and snapshots.document_exists(spark, path) and store.latest_version(kind) is None:
            column = PART_COLUMNS.get(kind)
            tables = read(spark, path)
            in_parts = {n: Parts(rows, column, lambda _: True) for n, rows in tables.items() if column in rows.columns}
            store.publish(kind, tables | in_parts, as_of)
            seeded.append(kind)
    return seeded


def take_over(
    spark: SparkSession,
    root: str,
    documents: Mapping[str, str],
    store_root: str,
    as_of: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Seed the store from earlier documents, then add the days since.

    Returns the daily funnel history with the ``origin`` of each date: ``document`` if
    the daily document held it, else ``run``. Recorded dates keep the document's values.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    store = ResultStore(spark, store_root)
    seed_store(spark, store, documents, as_of)
    added = run_daily_append(spark, root, store, as_of, config).rows
    history = store.read("daily", "funnel")
    history = (added if history is None else history).select(*DAY_CELL, *FUNNEL_MEASURES)
    held = snapshots.import_daily(spark, documents.get("daily"))["funnel"].select("date", F.lit("document").alias("held"))
    return history.join(held.distinct(), "date", "left").select(
        *DAY_CELL, *FUNNEL_MEASURES, F.coalesce("held", F.lit("run")).alias("origin")
    )


def repair_history(
    spark: SparkSession,
    root: str,
    store_root: str,
    as_of: dt.date | str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Correct recorded days of the daily funnel that late traffic has changed.

    Every day from the history start through ``as_of`` is counted again and compared. Returns
    the corrected cells beside their recorded values (null for a day that was not
    recorded); a new version is published only if there are any, and only their days are
    written. Recorded days of which the
    source holds no traffic any more are kept, since sources expire.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    store = ResultStore(spark, store_root)
    ensure_checkpoint_dir(spark)
    counted = daily_funnel(spark, root, config.history_start, as_of, config)
    history = store.read("daily", "funnel")
    if history is None:
        history = counted.limit(0)
    recorded = history.select(*DAY_CELL, *[F.col(m).alias(f"old_{m}") for m in FUNNEL_MEASURES])
    same = F.lit(True)
    for m in FUNNEL_MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"old_{m}"))
    changes = counted.join(recorded, DAY_CELL, "left").where(~same).checkpoint(eager=True)
    days = {str(r["date"]) for r in changes.select("date").distinct().collect()}
    if days:
        same_days = store.read("daily", "funnel", only=days.__contains__)
        kept = (history.limit(0) if same_days is None else same_days).join(changes, DAY_CELL, "left_anti")
        funnel = kept.unionByName(changes.select(*DAY_CELL, *FUNNEL_MEASURES))
        last_day = dt.date.fromisoformat(max([*days, *store.parts("daily", "funnel")]))
        tables = {"funnel": Parts(funnel, "date", days.__contains__), "marks": daily_marks(spark, last_day, as_of, config)}
        store.publish("daily", tables, as_of, keep=["spend"])
    return changes
