"""Daily builds that read each day's statistics once (see ``stored``)."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import instant
from spendlens.plans import jobs
from spendlens.plans.context import BuildContext
from spendlens.plans.settings import Settings
from spendlens.plans.stored import ENTITIES, STATISTICS, add_snapshots, add_statistics
from spendlens.sources.store import TableStore

DAILY_MARTS = [
    "overview_daily", "hourly_performance", "campaign_daily", "ad_group_daily", "keyword_daily", "search_terms_daily",
    "ad_performance_daily", "ad_group_daypart",
]


def build_marts(ctx: BuildContext, store: TableStore, date_from: dt.date, loaded_from: dt.datetime | None = None) -> dict[str, DataFrame]:
    """One build over new statistics and all stored ones; the daily marts, published together with the dimensions.

    ``date_from`` is the first date that earlier builds haven't stored (or that
    was delivered anew), ``loaded_from`` the instant of the build before.
    """
    ctx.build_only()
    add_statistics(ctx, store, date_from)
    staged = add_snapshots(ctx, store, loaded_from)
    _, calendar = store.stage(ctx.currency_calendar, "currency_calendar")
    _, healthy = store.stage(ctx.freshness, "account_freshness")
    ctx.use_published(currency_calendar=calendar, freshness=healthy)
    marts = {}
    for name in DAILY_MARTS:
        staged[name], marts[name] = jobs.stage(ctx, name, ctx.mart(name), store)
    store.release(staged)
    return marts


SUMMED = ["clicks", "conversions", "cost_eur", "conversion_value_eur"]
FIRST_DATE = dt.date(1900, 1, 1)  # before any statistics
FIRST_BUILD = dt.datetime(2024, 5, 31, 6, tzinfo=dt.timezone.utc)


def incremental_mart_build(
    spark: SparkSession, source_dir: str, first_build: dt.datetime = FIRST_BUILD, as_of: dt.datetime | None = None
) -> DataFrame:
    """Two builds into one store, the second over new statistics only: rows and sums per mart and month.

    The first knows what was there on its day. What the second publishes
    equals a build over the whole history.
    """
    settings = Settings.for_session(spark)
    store = TableStore.for_run(spark, "incremental")
    boundary = first_build.astimezone(dt.timezone.utc).date()
    before = jobs.context(spark, source_dir, replace(settings, as_of=first_build))
    for name in STATISTICS:
        before.raw.provide(name, before.raw(name).where(F.col("segments_date") < F.lit(boundary)))
    for _, table, _ in ENTITIES.values():
        known = F.col("loaded_at").isNull() | (F.col("loaded_at") < instant(first_build))
        before.raw.provide(table, before.raw(table).where(known))
    build_marts(before, store, FIRST_DATE)
    now = jobs.context(spark, source_dir, replace(settings, as_of=as_of or settings.as_of))
    marts = build_marts(now, store, boundary, first_build)
    out = None
    for name, df in marts.items():
        monthly = df.groupBy(F.lit(name).alias("mart_name"), F.trunc("report_date", "month").alias("report_month")).agg(
            F.count("*").alias("row_count"), *[F.sum(c).alias(c) for c in SUMMED]
        )
        out = monthly if out is None else out.unionByName(monthly)
    return out
