"""Waiting report requests answered in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import shop_sums
from spendlens.operators.scalars import with_scalars
from spendlens.plans import jobs, windows
from spendlens.plans.commerce import event_date

FIGURES = {"ads": ["cost_eur", "conversion_value_eur"], "shop": ["revenue", "orders"], "auction": ["domains"]}


def requested_windows(spark: SparkSession, source_dir: str, overview: DataFrame) -> DataFrame:
    """request_id, report, and the dates that the request gets; NULL dates if it is rejected.

    Presets of every report end on the overview's newest date.
    """
    requests = jobs.context(spark, source_dir).raw("report_requests")
    newest = overview.agg(F.max("report_date").alias("anchor"))
    start, end = windows.preset_range(F.col("preset"), F.col("anchor"))
    named = F.col("preset").isNotNull() & (F.col("preset") != "custom")
    dated = with_scalars(requests, newest).withColumns(
        {"date_from": F.when(named, start).otherwise(F.col("date_from")), "date_to": F.when(named, end).otherwise(F.col("date_to"))}
    )
    none = F.lit(None).cast("string")
    plain = dated.select("request_id", F.col("report").alias("family"), *[none.alias(c) for c in ("client_id", "account_id", "preset")], "date_from", "date_to")
    found = jobs.report_windows(spark, source_dir, plain)
    return found.select("request_id", F.col("family").alias("report"), "date_from", "date_to")


def requested_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The window that each waiting request gets, and its headline figures.

    Figures are computed once per different window, from the days that it
    covers, and then handed to every request for it.
    """
    ctx = jobs.context(spark, source_dir)
    overview = ctx.mart("overview_daily")
    asked = requested_windows(spark, source_dir, overview)
    window = ["report", "date_from", "date_to"]
    days = asked.where("date_from is not null").select(*window).distinct().select("*", F.explode(F.sequence("date_from", "date_to")).alias("day"))
    domain = F.when(F.col("display_url_domain") != "", F.col("display_url_domain"))
    events = ctx.raw("shop_item_events").select("*", event_date().alias("day"))
    sources = {
        "ads": (overview.withColumnRenamed("report_date", "day"), [F.sum(c).alias(c) for c in FIGURES["ads"]]),
        "shop": (events, shop_sums()),
        "auction": (ctx.raw("auction_shares").withColumnRenamed("date", "day"), [F.count_distinct(domain).alias("domains")]),
    }
    figures = [
        days.where(F.col("report") == report).join(df, "day").groupBy(*window).agg(*sums).select(*window, *FIGURES[report])
        for report, (df, sums) in sources.items()
    ]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    accepted = F.col("date_from").isNotNull()
    counted = lambda c, report: F.when(accepted & (F.col("report") == report), F.coalesce(c, F.lit(0))).alias(c)
    return asked.join(found, window, "left").select(
        "request_id", "report", accepted.alias("accepted"), "date_from", "date_to", *FIGURES["ads"], "revenue",
        counted("orders", "shop"), counted("domains", "auction"),
    )
