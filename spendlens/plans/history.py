"""What stayed the same for how long: accounts left out of reports, and the state of every entity."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_zone, days_between, instant
from spendlens.operators.latest import newest_per_key
from spendlens.plans import jobs
from spendlens.plans.freshness import NO_ACCOUNT, RUN_STATE
from spendlens.plans.settings import Settings
from spendlens.sources.store import TableStore

# --- spells of exclusion ---------------------------------------------------------------


def skipped_rows_of_runs(
    accounts: DataFrame, hourly: DataFrame, runs: list[dt.datetime], zone: str, max_lag: int = 3
) -> DataFrame:
    """The rows that each run appends to the history of skipped accounts, for many runs at once.

    A run sees only statistics dated before its day in the report zone. The
    statistics are read once and reduced to each account's dates with data.
    """
    spark = accounts.sparkSession
    times = spark.createDataFrame([(r, date_in_zone(r, zone)) for r in runs], "run_ts timestamp, today date")
    seen = hourly.groupBy(F.col("customer_id").cast("string").alias("account_id")).agg(F.collect_set("segments_date").alias("dates"))
    listed = F.array(*[F.struct(instant(r).alias("run_ts"), F.lit(date_in_zone(r, zone)).alias("today")) for r in runs])
    pairs = accounts.where("is_active").join(seen, "account_id", "left").select("*", F.explode(listed).alias("run")).select(
        "run.*", "account_id", "client_id", "account_name",
        F.array_max(F.filter("dates", lambda d: d < F.col("run.today"))).alias("last_raw_date"),
    )
    rows = pairs.withColumn("days_lag", days_between(F.col("today"), F.col("last_raw_date"))).where(
        F.col("days_lag").isNull() | (F.col("days_lag") > max_lag)
    ).drop("today")
    healthy = times.join(rows.select("run_ts").distinct(), "run_ts", "left_anti").select("run_ts", F.lit(NO_ACCOUNT).alias("account_id"))
    return rows.unionByName(healthy, allowMissingColumns=True)


def spells(history: DataFrame) -> DataFrame:
    """Unbroken series of runs that name an account, with what its last run said.

    ``history`` holds the rows of ``skipped_rows_of_runs``; a run without the account ends its spell.
    """
    numbered = history.select("run_ts").distinct().select(
        "run_ts", F.row_number().over(Window.orderBy("run_ts")).alias("run"), F.max("run_ts").over(Window.partitionBy()).alias("newest")
    )  # one row per run
    named = history.where(F.col("account_id") != NO_ACCOUNT).dropDuplicates(["account_id", "run_ts"]).join(numbered, "run_ts")
    # Within a series both numbers rise by one from run to run, so their difference names it.
    series = F.col("run") - F.row_number().over(Window.partitionBy("account_id").orderBy("run"))
    said = ["client_id", "account_name", "last_raw_date", "days_lag"]
    found = named.withColumn("series", series).groupBy("account_id", "series").agg(
        F.min("run_ts").alias("first_run_ts"), F.max("run_ts").alias("last_run_ts"), F.count("*").alias("run_count"),
        F.max_by(F.struct(*said), "run_ts").alias("said"), F.first("newest").alias("newest"),
    )
    return found.select(
        "account_id", "first_run_ts", "last_run_ts", "run_count", "said.*", (F.col("last_run_ts") == F.col("newest")).alias("is_open")
    )


def exclusion_spells(
    spark: SparkSession, source_dir: str, first_day: dt.date = dt.date(2024, 4, 1), last_day: dt.date = dt.date(2024, 7, 1),
    store: TableStore | None = None,
) -> DataFrame:
    """How long each account was left out of reports, over the history that a run every day at 06:00 UTC leaves.

    Runs that the store's history already holds are not added again. Without a
    store the history starts empty.
    """
    ctx = jobs.context(spark, source_dir)
    days = [first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)]
    runs = [dt.datetime.combine(d, dt.time(6), dt.timezone.utc) for d in days]
    rows = skipped_rows_of_runs(
        ctx.raw("ad_accounts"), ctx.raw("campaign_hourly_stats"), runs, ctx.settings.report_zone, ctx.settings.max_raw_lag_days
    )
    return spells((store or TableStore.for_run(spark, "exclusions")).append_runs(rows, RUN_STATE, "run_ts"))


# --- periods of unchanged state ----------------------------------------------------------

# Family: (its snapshots, the entity's id).
FAMILIES = {
    "Campaign": ("campaign_snapshots", "campaign_id"),
    "AdGroup": ("ad_group_snapshots", "ad_group_id"),
    "Keyword": ("keyword_snapshots", "ad_group_criterion_criterion_id"),
    "Ad": ("ad_snapshots", "ad_group_ad_ad_id"),
}
PERIOD = ["valid_from", "valid_to", "snapshot_days", "is_current", "changed_columns"]


def state_periods(snapshots: DataFrame, entity_id: str) -> DataFrame:
    """Daily snapshots condensed to periods in which no attribute of an entity changed.

    All columns but the ids and dates are attributes; NULL equals NULL. Of
    several snapshots of a day the one loaded last counts, then the one with the
    smallest attributes. Days without a snapshot don't end a period. One row per
    period: ids and attributes as in the snapshots, its first and last date,
    number of snapshot days, whether it is the newest, and which attributes
    differ from the period before.
    """
    keys = ["transfer_source", "customer_id", *dict.fromkeys(c for c in ("campaign_id", "ad_group_id", entity_id) if c in snapshots.columns)]
    attributes = [c for c in snapshots.columns if c not in [*keys, "snapshot_date", "loaded_at"]]
    together = snapshots.repartition(*keys)  # both windows below work on this one shuffle
    order = [F.col("loaded_at").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in attributes]]
    daily = newest_per_key(together, [*keys, "snapshot_date"], order)
    by_day = Window.partitionBy(*keys).orderBy("snapshot_date")
    state = F.struct(*attributes)
    seen = daily.select(*keys, "snapshot_date", state.alias("state"), F.lag(state).over(by_day).alias("before"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col("state")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(attributes)
    ]))
    marked = seen.withColumn("changed", F.when(F.col("before").isNotNull(), changed).otherwise(F.array().cast("array<string>")))
    period = F.sum(F.when(F.size("changed") > 0, 1).otherwise(0)).over(by_day)
    found = marked.withColumn("period", period).groupBy(*keys, "period").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"), F.count("*").alias("snapshot_days"),
        F.min_by("changed", "snapshot_date").alias("changed_columns"), F.first("state").alias("state"),
    )
    newest = F.max("period").over(Window.partitionBy(*keys))
    return found.withColumn("is_current", F.col("period") == newest).select(*keys, "state.*", *PERIOD)


def snapshot_periods(spark: SparkSession, source_dir: str, store: TableStore, families: list[str]) -> dict[str, DataFrame]:
    """Each family's periods with all attribute values, written to the store."""
    raw = jobs.context(spark, source_dir).raw
    return {f: store.publish(state_periods(raw(FAMILIES[f][0]), FAMILIES[f][1]), f"{f}_periods") for f in families}


def snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods of unchanged state of every campaign, ad group, keyword and ad."""
    out = []
    for family, periods in snapshot_periods(spark, source_dir, TableStore.for_run(spark, "periods"), list(FAMILIES)).items():
        group = F.col("ad_group_id") if "ad_group_id" in periods.columns else F.lit(None)
        out.append(periods.select(
            F.lit(family).alias("family"), "transfer_source", F.col("customer_id").cast("string").alias("account_id"),
            F.col("campaign_id").cast("string").alias("campaign_id"), group.cast("string").alias("ad_group_id"),
            F.col(FAMILIES[family][1]).cast("string").alias("entity_id"), *PERIOD,
        ))
    return reduce(DataFrame.unionByName, out)
