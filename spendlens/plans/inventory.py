"""What was delivered: shards of every export, and the registry of accounts against the exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import MICROS_PER_UNIT
from spendlens.plans import jobs
from spendlens.plans.stored import ENTITIES, STATISTICS
from spendlens.sources.shards import FAMILIES, read_family, write_shards
from spendlens.sources.store import TableStore


def shard_contents(df: DataFrame, family: str) -> DataFrame:
    """Rows, accounts and dates of each source of a family."""
    date = "snapshot_date" if "snapshot_date" in df.columns else "segments_date"
    return df.groupBy(F.lit(family).alias("family"), "transfer_source").agg(
        F.count("*").alias("row_count"), F.count_distinct("customer_id").alias("account_count"),
        F.min(date).alias("first_date"), F.max(date).alias("last_date"),
    )


def raw_export_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export laid out as one shard per source, found again by its family's name, and counted."""
    raw = jobs.context(spark, source_dir).raw
    root = TableStore.for_run(spark, "shards").root
    for family, table in FAMILIES.items():
        write_shards(raw(table), root, family)
    return reduce(DataFrame.unionByName, [shard_contents(read_family(spark, root, family), family) for family in FAMILIES])


def account_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account that is registered or has data: its state, the exports that have it, its dates and cost.

    Each export is reduced to one row per account before anything is joined.
    """
    raw = jobs.context(spark, source_dir).raw
    per_table = []
    for name in [*(table for _, table, _ in ENTITIES.values()), *STATISTICS, "auction_shares"]:
        dated = name in STATISTICS
        cost = F.sum("metrics_cost_micros") if name == "campaign_hourly_stats" else F.lit(None).cast("long")
        per_table.append(
            raw(name).groupBy(F.col("customer_id").cast("string").alias("account_id")).agg(
                (F.min("segments_date") if dated else F.lit(None).cast("date")).alias("first_date"),
                (F.max("segments_date") if dated else F.lit(None).cast("date")).alias("last_date"),
                cost.alias("micros"),
            ).withColumn("export", F.lit(name))
        )
    found = reduce(DataFrame.unionByName, per_table).where("account_id is not null").groupBy("account_id").agg(
        F.array_sort(F.collect_set("export")).alias("exports"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"), F.sum("micros").alias("micros"),
    )
    accounts = raw("ad_accounts").select("account_id", "client_id", "is_active", "has_auction_insights", F.lit(True).alias("registered"))
    exports = F.coalesce("exports", F.array().cast("array<string>"))
    status = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(~F.col("is_active"), "inactive")
        .when(F.size(exports) == 0, "no_data")
        .otherwise("ok")
    )
    wrong = F.coalesce("has_auction_insights", F.lit(False)) != F.array_contains(exports, "auction_shares")
    return accounts.join(found, "account_id", "full").select(
        "account_id", "client_id", status.alias("status"), exports.alias("exports"), "first_date", "last_date",
        (F.coalesce("micros", F.lit(0)) / MICROS_PER_UNIT).alias("cost_original"),
        F.when(F.col("registered"), wrong).alias("auction_flag_wrong"),
    )
