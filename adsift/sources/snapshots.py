"""The dashboard's JSON documents: export from result tables, import back to rows.

Four documents are produced, matching what the dashboard reads:

* rolling: ``generated_at``, ``window_days``, ``summary{vertical}{channel}``
  = ``{dau, save, adview, lead, totalLead}``, ``campaigns{vertical}`` = list of
  ``[campaign, channel, dau, save, adview, lead, totalLead]`` ordered by dau,
  ``spend_last30{campaign}`` = ``{lead, spend}``;
* monthly: ``monthly_summary{month}``, ``monthly_campaigns{month}`` (rows without
  save), ``spend_by_month{month}``, ``current_month``, ``current_month_through``,
  ``generated_at``;
* daily: ``daily_summary{date}{vertical}{channel}``, ``spend_by_day{date}``,
  ``last_day``, ``history_start``, ``generated_at``;
* segments: ``{vertical: {week_ending, generated_at, segments[], grand_total}}``.

In funnel cells ``lead`` counts clients with a lead; in spend entries it counts
leads. A null campaign is written under the key ``"null"`` and read back as
null; a campaign literally named ``null`` is written in quotes.

A document is written as one JSON object per period (month, day) or vertical, each in a
file of its own. Each object has the keys above and holds that period only, so a history
of any length is spread over tasks, and objects merged by key give the whole document. The
import reads both forms: such parts, and an earlier system's document in one piece.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.plans.store import ResultStore, path_exists

JSON_OPTIONS = {"ignoreNullFields": "false"}

CELL_STRUCT = ["dau", "save", "adview", "lead", "totalLead"]


def _key(c: str | Column) -> Column:
    """A map key for a name: ``null`` for no name, in quotes for one that reads like it."""
    col = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(col.isNull(), F.lit("null")).when(col.rlike('^"*null"*$'), F.concat(F.lit('"'), col, F.lit('"'))).otherwise(col)


def _unkey(c: str) -> Column:
    """The name that ``_key`` turned into a map key."""
    col = F.col(c)
    quoted = F.when(col.rlike('^"+null"+$'), F.substring(col, F.lit(2), F.length(col) - 2)).otherwise(col)
    return F.when(col != "null", quoted).alias(c)


def _cell(with_save: bool) -> Column:
    fields = [F.col("dau").alias("dau")]
    if with_save:
        fields.append(F.col("save").alias("save"))
    fields += [
        F.col("dau_w_adview").alias("adview"),
        F.col("dau_w_lead").alias("lead"),
        F.col("total_lead").alias("totalLead"),
    ]
    return F.struct(*fields)


def _summary(funnel: DataFrame, keys: list[str], with_save: bool) -> DataFrame:
    """Nest funnel cells as {key...}{vertical}{channel} maps, one row per outer key."""
    per_vertical = funnel.groupBy(*keys, "vertical").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", _cell(with_save)))).alias("cells")
    )
    return per_vertical.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("vertical", "cells"))).alias("summary")
    )


def _campaign_lists(campaigns: DataFrame, keys: list[str], with_save: bool) -> DataFrame:
    """Per vertical, positional campaign rows ordered by dau descending."""
    values = [F.col("campaign"), F.col("channel"), F.col("dau")]
    if with_save:
        values.append(F.col("save"))
    values += [F.col("dau_w_adview"), F.col("dau_w_lead"), F.col("total_lead")]
    row = F.to_json(F.array(*[v.cast("variant") for v in values]))
    ordered = F.struct(
        (-F.col("dau")).alias("k1"),
        F.when(F.col("channel") == "Display", 0).otherwise(1).alias("k2"),
        F.col("campaign").isNull().alias("k3"),
        F.col("campaign").alias("k4"),
        row.alias("row"),
    )
    per_vertical = campaigns.groupBy(*keys, "vertical").agg(F.array_sort(F.collect_list(ordered)).alias("rows"))
    as_json = F.parse_json(F.concat(F.lit("["), F.array_join(F.transform("rows", lambda r: r["row"]), ","), F.lit("]")))
    return per_vertical.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("vertical", as_json))).alias("campaigns")
    )


def _spend_map(spend: DataFrame, keys: list[str]) -> DataFrame:
    return spend.groupBy(*keys).agg(
        F.map_from_entries(
            F.collect_list(F.struct(_key("campaign"), F.struct(F.col("lead"), F.col("spend"))))
        ).alias("spend")
    )


def _one(key: str, value: str) -> Column:
    """A map with one entry, or null without a value."""
    return F.when(F.col(value).isNotNull(), F.create_map(F.col(key), F.col(value)))


def _document(name: str, rows: DataFrame, part: Column, fields: list[Column]) -> DataFrame:
    return rows.select(
        F.lit(name).alias("document"), part.cast("string").alias("part"), F.to_json(F.struct(*fields), JSON_OPTIONS).alias("json")
    )


def rolling_document(
    funnel: DataFrame, campaigns: DataFrame, spend: DataFrame, as_of: dt.date, generated_at: str, window_days: int = 30
) -> DataFrame:
    """The rolling document: one row, the window that ends ``as_of``."""
    summary = _summary(funnel.withColumn("_k", F.lit(1)), ["_k"], True)
    lists = _campaign_lists(campaigns.withColumn("_k", F.lit(1)), ["_k"], True)
    spent = _spend_map(spend.withColumn("_k", F.lit(1)), ["_k"])
    doc = summary.join(lists, "_k", "full").join(spent, "_k", "full")
    times = [F.lit(generated_at).alias("generated_at"), F.lit(window_days).alias("window_days")]
    fields = [*times, F.col("summary"), F.col("campaigns"), F.col("spend").alias("spend_last30")]
    return _document("rolling", doc, F.lit(str(as_of)), fields)


def monthly_document(
    funnel: DataFrame, campaigns: DataFrame, spend: DataFrame, months: DataFrame, as_of: dt.date, generated_at: str
) -> DataFrame:
    """The monthly document, one row per month; the row of ``as_of``'s month names it as the current one."""
    label = F.date_format("month", "yyyy-MM")
    summary = _summary(funnel.withColumn("m", label), ["m"], False)
    lists = _campaign_lists(campaigns.withColumn("m", label), ["m"], False)
    spent = _spend_map(spend.withColumn("m", label), ["m"])
    current = months.where(F.col("month") == F.lit(as_of.replace(day=1))).select(
        label.alias("m"),
        label.alias("current_month"),
        F.col("run_date").cast("string").alias("current_month_through"),
        F.col("data_through").cast("string").alias("current_month_data_through"),
    )
    doc = summary.join(lists, "m", "full").join(spent, "m", "full").join(current, "m", "left")
    fields = [
        _one("m", "summary").alias("monthly_summary"),
        _one("m", "campaigns").alias("monthly_campaigns"),
        _one("m", "spend").alias("spend_by_month"),
        *[F.col(c) for c in ("current_month", "current_month_through", "current_month_data_through")],
        F.lit(generated_at).alias("generated_at"),
    ]
    return _document("monthly", doc, F.col("m"), fields)


def daily_document(funnel: DataFrame, spend: DataFrame, history_start: dt.date | None, generated_at: str) -> DataFrame:
    """The daily document, one row per day; ``last_day`` is the row's own day if it has traffic."""
    day = F.col("date").cast("string")
    doc = _summary(funnel.withColumn("d", day), ["d"], False).join(_spend_map(spend.withColumn("d", day), ["d"]), "d", "full")
    fields = [
        _one("d", "summary").alias("daily_summary"),
        _one("d", "spend").alias("spend_by_day"),
        F.when(F.col("summary").isNotNull(), F.col("d")).alias("last_day"),
        F.lit(None if history_start is None else str(history_start)).cast("string").alias("history_start"),
        F.lit(generated_at).alias("generated_at"),
    ]
    return _document("daily", doc, F.col("d"), fields)


def segment_document(entries: DataFrame, segments_rows: DataFrame, grand_total: DataFrame) -> DataFrame:
    """The segment document, one row per vertical with its latest week."""
    rows = segments_rows.groupBy("vertical").agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct((-F.col("lead_gap")).alias("k"), F.struct(*[c for c in segments_rows.columns if c != "vertical"]).alias("s")))
            ),
            lambda x: x["s"],
        ).alias("segments")
    )
    total = grand_total.select("vertical", F.struct(*[c for c in grand_total.columns if c != "vertical"]).alias("grand_total"))
    entry = F.struct(
        F.col("week_ending").cast("string").alias("week_ending"),
        F.date_format("generated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("generated_at"),
        "segments",
        "grand_total",
    )
    doc = entries.join(rows, "vertical", "left").join(total, "vertical", "left")
    return doc.select(
        F.lit("segments").alias("document"),
        F.col("vertical").alias("part"),
        F.to_json(F.create_map("vertical", entry), JSON_OPTIONS).alias("json"),
    )


def export_documents(store: ResultStore, as_of: dt.date, generated_at: str) -> DataFrame:
    """(document, part, json) rows for every result kind the store holds."""

    def tables(kind: str, *names: str) -> list[DataFrame]:
        return [store.read(kind, name) for name in names]

    parts = [store.spark.createDataFrame([], "document string, part string, json string")]
    if store.latest_version("rolling") is not None:
        parts.append(rolling_document(*tables("rolling", "funnel", "campaigns", "spend"), as_of, generated_at))
    if store.latest_version("monthly") is not None:
        parts.append(monthly_document(*tables("monthly", "funnel", "campaigns", "spend", "months"), as_of, generated_at))
    if store.latest_version("daily") is not None:
        marks = store.read("daily", "marks").first()
        parts.append(daily_document(*tables("daily", "funnel", "spend"), marks and marks["history_start"], generated_at))
    if store.latest_version("segments") is not None:
        parts.append(segment_document(*tables("segments", "entries", "segments", "grand_total")))
    return reduce(DataFrame.unionByName, parts)


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each row as a file of its own, ``<folder>/document=<name>/part=<part>/part-*.txt``."""
    documents.write.mode("overwrite").partitionBy("document", "part").text(folder)


def written_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The (document, part, json) rows that ``write_documents`` left in ``folder``."""
    rows = spark.read.schema("value string, document string, part string").text(folder)
    return rows.select("document", "part", F.col("value").alias("json"))


# ---------------------------------------------------------------- import

ROLLING_SCHEMA = (
    "generated_at string, window_days int, "
    "summary map<string, map<string, struct<dau: bigint, save: bigint, adview: bigint, lead: bigint, totalLead: bigint>>>, "
    "campaigns map<string, array<array<string>>>, "
    "spend_last30 map<string, struct<lead: bigint, spend: bigint>>"
)

DAILY_SCHEMA = (
    "daily_summary map<string, map<string, map<string, struct<dau: bigint, adview: bigint, lead: bigint, totalLead: bigint>>>>, "
    "spend_by_day map<string, map<string, struct<lead: bigint, spend: bigint>>>, "
    "last_day string, history_start string, generated_at string"
)


def document_exists(spark: SparkSession, path: str | None) -> bool:
    """Whether there is a document at ``path`` (a file, or a folder that Spark wrote)."""
    return path is not None and path_exists(spark, path)


def _read_document(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    if not document_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path, multiLine=True)


def import_rolling(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Flatten a rolling document into summary, campaign and spend rows.

    A missing file or key gives empty tables. Campaign rows keep their
    position within the vertical, which the save carry-forward depends on.
    """
    doc = _read_document(spark, path, ROLLING_SCHEMA)
    summary = doc.select(F.explode("summary").alias("vertical", "cells")).select(
        "vertical", F.explode("cells").alias("channel", "c")
    ).select("vertical", "channel", "c.dau", "c.save", "c.adview", "c.lead", "c.totalLead")
    campaigns = doc.select(F.explode("campaigns").alias("vertical", "rows")).select(
        "vertical", F.posexplode("rows").alias("position", "r")
    )
    campaigns = campaigns.select(
        "vertical",
        F.col("position").cast("bigint").alias("position"),
        F.col("r")[0].alias("campaign"),
        F.col("r")[1].alias("channel"),
        F.col("r")[2].cast("bigint").alias("dau"),
        F.col("r")[3].cast("bigint").alias("save"),
        F.col("r")[4].cast("bigint").alias("adview"),
        F.col("r")[5].cast("bigint").alias("lead"),
        F.col("r")[6].cast("bigint").alias("totalLead"),
    )
    spend = doc.select(F.explode("spend_last30").alias("campaign", "s")).select(_unkey("campaign"), "s.lead", "s.spend")
    return {"summary": summary, "campaigns": campaigns, "spend": spend}


def prior_saves_from_rolling(imported: dict[str, DataFrame]) -> DataFrame:
    """The ``prior_saves`` shape (level, vertical, channel, campaign, position, save) of an imported rolling document."""
    summary = imported["summary"].select(
        F.lit("summary").alias("level"), "vertical", "channel", F.lit(None).cast("string").alias("campaign"),
        F.lit(None).cast("bigint").alias("position"), "save",
    )
    campaigns = imported["campaigns"].select(
        F.lit("campaign").alias("level"), "vertical", "channel", "campaign", "position", "save"
    )
    return summary.unionByName(campaigns)


def import_daily(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Flatten a daily document into funnel and spend rows plus its marks."""
    doc = _read_document(spark, path, DAILY_SCHEMA)
    funnel = (
        doc.select(F.explode("daily_summary").alias("date", "verticals"))
        .select("date", F.explode("verticals").alias("vertical", "cells"))
        .select(F.col("date").cast("date").alias("date"), "vertical", F.explode("cells").alias("channel", "c"))
        .select(
            "date", "vertical", "channel",
            F.col("c.dau").alias("dau"), F.col("c.adview").alias("dau_w_adview"),
            F.col("c.lead").alias("dau_w_lead"), F.col("c.totalLead").alias("total_lead"),
        )
    )
    spend = (
        doc.select(F.explode("spend_by_day").alias("date", "campaigns"))
        .select(F.col("date").cast("date").alias("date"), F.explode("campaigns").alias("campaign", "s"))
        .select("date", _unkey("campaign"), F.col("s.lead").alias("lead"), F.col("s.spend").alias("spend"))
    )
    marks = doc.agg(
        F.max("last_day").cast("date").alias("last_day"), F.min("history_start").cast("date").alias("history_start")
    ).where("last_day IS NOT NULL OR history_start IS NOT NULL")
    return {"funnel": funnel, "spend": spend, "marks": marks}


MONTHLY_SCHEMA = (
    "monthly_summary map<string, map<string, map<string, struct<dau: bigint, adview: bigint, lead: bigint, totalLead: bigint>>>>, "
    "monthly_campaigns map<string, map<string, array<array<string>>>>, "
    "spend_by_month map<string, map<string, struct<lead: bigint, spend: bigint>>>, "
    "current_month string, current_month_through string, current_month_data_through string, generated_at string"
)

SEGMENT_SCHEMA = (
    "map<string, struct<week_ending: string, generated_at: string, "
    "segments: array<struct<segment_full: string, domain: string, category_name: string, region: string, "
    "tier: string, is_focus_segment: boolean, distinct_ads: bigint, dau_w_lead: double, total_leads: bigint, "
    "total_lead_need: double, lead_gap: double, dwl_gap: double, quadrant_demand_supply: string, "
    "digital_leads: bigint, digital_pct: double>>, "
    "grand_total: struct<distinct_ads: bigint, dau_w_lead: double, total_leads: bigint, total_lead_need: double, "
    "lead_gap: double, dwl_gap: double, dwl_gap_total: double, digital_leads: bigint, digital_pct: double>>>"
)


def import_monthly(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Flatten a monthly document into funnel, campaign and spend rows per month."""
    doc = _read_document(spark, path, MONTHLY_SCHEMA)
    month = F.to_date(F.concat(F.col("m"), F.lit("-01")))
    funnel = (
        doc.select(F.explode("monthly_summary").alias("m", "verticals"))
        .select(month.alias("month"), F.explode("verticals").alias("vertical", "cells"))
        .select("month", "vertical", F.explode("cells").alias("channel", "c"))
        .select(
            "month", "vertical", "channel",
            F.col("c.dau").alias("dau"), F.col("c.adview").alias("dau_w_adview"),
            F.col("c.lead").alias("dau_w_lead"), F.col("c.totalLead").alias("total_lead"),
        )
    )
    campaigns = (
        doc.select(F.explode("monthly_campaigns").alias("m", "verticals"))
        .select(month.alias("month"), F.explode("verticals").alias("vertical", "rows"))
        .select("month", "vertical", F.posexplode("rows").alias("position", "r"))
        .select(
            "month", "vertical", F.col("position").cast("bigint").alias("position"),
            F.col("r")[0].alias("campaign"), F.col("r")[1].alias("channel"),
            F.col("r")[2].cast("bigint").alias("dau"), F.col("r")[3].cast("bigint").alias("dau_w_adview"),
            F.col("r")[4].cast("bigint").alias("dau_w_lead"), F.col("r")[5].cast("bigint").alias("total_lead"),
        )
    )
    spend = (
        doc.select(F.explode("spend_by_month").alias("m", "campaigns"))
        .select(month.alias("month"), F.explode("campaigns").alias("campaign", "s"))
        .select("month", _unkey("campaign"), F.col("s.lead").alias("lead"), F.col("s.spend").alias("spend"))
    )
    return {"funnel": funnel, "campaigns": campaigns, "spend": spend}


def import_segments(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Flatten a segment document into per-vertical segment rows and grand totals."""
    text = _read_text(spark, path)
    doc = text.select(F.explode(F.from_json("value", SEGMENT_SCHEMA)).alias("vertical", "e"))
    rows = doc.select(
        "vertical", F.col("e.week_ending").cast("date").alias("week_ending"), F.inline("e.segments")
    )
    totals = doc.select("vertical", F.col("e.week_ending").cast("date").alias("week_ending"), "e.grand_total.*")
    return {"segments": rows, "grand_total": totals}


def _read_text(spark: SparkSession, path: str | None) -> DataFrame:
    if not document_exists(spark, path):
        return spark.createDataFrame([], "value string")
    return spark.read.text(path, wholetext=True)


# ---------------------------------------------------------------- as published tables

CELL_NAMES = {"adview": "dau_w_adview", "lead": "dau_w_lead", "totalLead": "total_lead"}


def rolling_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """A rolling document as the store's rolling tables, with its save figures in ``saves``."""
    doc = import_rolling(spark, path)
    return {
        "funnel": doc["summary"].withColumnsRenamed(CELL_NAMES),
        "campaigns": doc["campaigns"].drop("position").withColumnsRenamed(CELL_NAMES),
        "spend": doc["spend"],
        "saves": prior_saves_from_rolling(doc),
    }


def monthly_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """A monthly document as the store's monthly tables; run dates are known for its open month only."""
    tables = import_monthly(spark, path)
    doc = _read_document(spark, path, MONTHLY_SCHEMA)
    is_open = F.col("m") == F.col("current_month")
    months = doc.select("*", F.explode(F.map_keys("monthly_summary")).alias("m")).select(
        F.to_date(F.concat("m", F.lit("-01"))).alias("month"),
        F.when(is_open, F.col("current_month_through")).cast("date").alias("run_date"),
        F.when(is_open, F.col("current_month_data_through")).cast("date").alias("data_through"),
    )
    return {**tables, "campaigns": tables["campaigns"].drop("position"), "months": months}


def segment_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """A segment document as the store's segment tables."""
    tables = import_segments(spark, path)
    doc = _read_text(spark, path).select(F.explode(F.from_json("value", SEGMENT_SCHEMA)).alias("vertical", "e"))
    entries = doc.select(
        "vertical", F.col("e.week_ending").cast("date").alias("week_ending"), F.col("e.generated_at").cast("timestamp").alias("generated_at")
    )
    return {"entries": entries, **{name: rows.drop("week_ending") for name, rows in tables.items()}}


TABLE_READERS = {"rolling": rolling_tables, "monthly": monthly_tables, "daily": import_daily, "segments": segment_tables}


def document_rows(spark: SparkSession, documents: Mapping[str, str]) -> DataFrame:
    """All tables of the documents at these paths as one table of rows.

    ``document`` and ``part`` say where a row is from (such as ``monthly`` and ``spend``); columns that
    its part lacks are null. A missing document or key has no rows.
    """
    parts = [
        rows.select(F.lit(kind).alias("document"), F.lit(part).alias("part"), "*")
        for kind, read in TABLE_READERS.items()
        for part, rows in read(spark, documents.get(kind)).items()
    ]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
