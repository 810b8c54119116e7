"""Where the open month is heading."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.config import DEFAULT_AS_OF, DEFAULT_CONFIG, AuditConfig, as_date
from adsift.functions.dates import month_start, next_month
from adsift.functions.expressions import ratio
from adsift.operators.funnel import paid_touches
from adsift.sources.tables import AuditTables

#: Complete weeks before the run date from which the coming days are estimated.
WEEKS = 4


def month_end_forecast(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Paid leads per vertical expected for the whole month of ``as_of``, against the business plan.

    Days before ``as_of`` count as they are. ``as_of`` itself, whose traffic is still arriving, and the days
    after it are expected to bring what their weekday brought on average in the last ``WEEKS`` weeks,
    split among the verticals as in those weeks. Days without any traffic, such as an outage of the
    source, do not lower the average.
    """
    as_of = as_date(as_of, DEFAULT_AS_OF)
    tables = AuditTables(spark, root)
    first = month_start(as_of)
    recent = as_of - dt.timedelta(days=7 * WEEKS)
    touches = paid_touches(tables.visits, tables.category_dim, min(first, recent), as_of, config)

    in_month, complete = F.col("date") >= F.lit(first), F.col("date") < F.lit(as_of)
    known = (F.col("date") >= F.lit(recent)) & complete
    sums = {}
    for v in config.verticals:
        sums[f"{v}_date"] = F.sum(F.when(in_month, F.col(v)))
        sums[f"{v}_done"] = F.sum(F.when(in_month & complete, F.col(v)))
        sums[f"{v}_recent"] = F.sum(F.when(known, F.col(v)))
    # A row per day, then per weekday, then one for all: each step is a few dozen rows at most.
    leads = {v: F.coalesce(F.sum(F.when(F.col("vertical") == v, F.col("lead_count"))), F.lit(0)).alias(v) for v in config.verticals}
    per_day = touches.groupBy("date").agg(*leads.values())
    every = sum((F.col(v) for v in config.verticals), F.lit(0))
    per_weekday = per_day.groupBy(F.weekday("date").alias("weekday")).agg(
        *[total.alias(name) for name, total in sums.items()], F.sum(F.when(known, every)).alias("leads"), F.count_if(known).alias("days")
    )
    ahead = Counter((as_of + dt.timedelta(days=n)).weekday() for n in range((next_month(first) - as_of).days))
    coming = F.element_at(F.create_map(*[F.lit(x) for day in range(7) for x in (day, ahead[day])]), F.col("weekday"))
    total = per_weekday.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums],
        F.sum("leads").alias("leads"),
        F.sum("days").alias("days"),
        F.coalesce(F.sum(F.when(F.col("days") > 0, coming)), F.lit(0)).alias("covered"),
        F.coalesce(F.sum(ratio("leads", "days") * coming), F.lit(0.0)).alias("coming"),
    )
    # Weekdays without any recent traffic are taken as average days.
    missing = F.coalesce(ratio("leads", "days"), F.lit(0.0)) * (F.lit(sum(ahead.values())) - F.col("covered"))
    rest = F.col("coming") + missing
    rows = [
        F.struct(
            F.lit(v).alias("vertical"),
            F.col(f"{v}_date").cast("bigint").alias("leads_to_date"),
            F.greatest(
                F.col(f"{v}_done") + F.coalesce(ratio(f"{v}_recent", "leads"), F.lit(0.0)) * rest, F.col(f"{v}_date").cast("double")
            ).alias("leads_expected"),
        )
        for v in config.verticals
    ]
    forecast = total.select(F.inline(F.array(*rows))).withColumn("month", F.lit(first))
    plan = tables.business_plan.select("vertical", "month", F.col("leads").alias("plan_leads")).distinct()
    return forecast.join(plan, ["vertical", "month"], "left").select(
        "vertical", "month", "leads_to_date", "leads_expected", "plan_leads", ratio("leads_expected", "plan_leads").alias("expected_share")
    )
