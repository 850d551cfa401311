"""Declared schemas and readers for the raw exports and configuration tables.

Every raw table is read with a declared schema, so no inference pass runs and a
changed export fails loudly instead of silently retyping a column. Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spendlens.sources.store import is_missing_path


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, B, DT, TS, NTZ = StringType(), LongType(), DoubleType(), BooleanType(), DateType(), TimestampType(), TimestampNTZType()

_FACT_MEASURES = [
    ("metrics_cost_micros", L),
    ("metrics_clicks", L),
    ("metrics_impressions", L),
    ("metrics_conversions", D),
    ("metrics_conversions_value", D),
]

RAW_SCHEMAS: dict[str, StructType] = {
    "ad_accounts": _schema(
        ("account_id", S), ("client_id", S), ("account_name", S), ("timezone", S), ("currency", S),
        ("is_active", B), ("has_auction_insights", B), ("has_ga4", B), ("notes", S),
    ),
    "fx_feed": _schema(("CURRENCY", S), ("TIME_PERIOD", S), ("OBS_VALUE", S)),
    "fx_seed_rates": _schema(
        ("currency", S), ("valid_from", DT), ("eur_exchange_rate", D), ("rate_source", S), ("notes", S),
    ),
    "app_grants": _schema(
        ("email", S), ("client_id", S), ("account_id", S), ("role", S), ("is_active", B), ("telegram_chat_id", L),
    ),
    "campaign_snapshots": _schema(
        ("transfer_source", S), ("snapshot_date", DT), ("customer_id", L), ("campaign_id", L),
        ("campaign_name", S), ("campaign_status", S), ("campaign_serving_status", S),
        ("campaign_advertising_channel_type", S), ("campaign_advertising_channel_sub_type", S),
        ("campaign_bidding_strategy_type", S), ("campaign_budget_amount_micros", L), ("loaded_at", TS),
    ),
    "ad_group_snapshots": _schema(
        ("transfer_source", S), ("snapshot_date", DT), ("customer_id", L), ("campaign_id", L),
        ("ad_group_id", L), ("ad_group_name", S), ("ad_group_status", S), ("ad_group_type", S), ("loaded_at", TS),
    ),
    "keyword_snapshots": _schema(
        ("transfer_source", S), ("snapshot_date", DT), ("customer_id", L), ("campaign_id", L),
        ("ad_group_id", L), ("ad_group_criterion_criterion_id", L),
        ("ad_group_criterion_keyword_text", S), ("ad_group_criterion_keyword_match_type", S),
        ("ad_group_criterion_negative", B), ("ad_group_criterion_status", S),
        ("ad_group_criterion_quality_info_quality_score", L),
        ("ad_group_criterion_quality_info_creative_quality_score", S),
        ("ad_group_criterion_quality_info_post_click_quality_score", S),
        ("ad_group_criterion_quality_info_search_predicted_ctr", S),
        ("ad_group_criterion_position_estimates_first_page_cpc_micros", L),
        ("ad_group_criterion_position_estimates_top_of_page_cpc_micros", L),
        ("loaded_at", TS),
    ),
    "keyword_stats": _schema(
        ("transfer_source", S), ("customer_id", L), ("segments_date", DT), ("campaign_id", L),
        ("ad_group_id", L), ("ad_group_criterion_criterion_id", L), *_FACT_MEASURES,
    ),
    "campaign_hourly_stats": _schema(
        ("transfer_source", S), ("customer_id", L), ("segments_date", DT), ("campaign_id", L),
        ("segments_hour", L), *_FACT_MEASURES,
    ),
    "search_term_stats": _schema(
        ("transfer_source", S), ("customer_id", L), ("segments_date", DT), ("campaign_id", L),
        ("ad_group_id", L), ("segments_keyword_ad_group_criterion", S), ("search_term_view_search_term", S),
        ("search_term_view_status", S), ("segments_search_term_match_type", S), *_FACT_MEASURES,
    ),
    "shop_item_events": _schema(
        ("dateHourMinute", NTZ), ("sessionSourceMedium", S), ("sessionCampaignName", S), ("transactionId", S),
        ("itemId", S), ("itemName", S), ("itemBrand", S), ("itemCategory", S), ("itemsViewed", L),
        ("itemsAddedToCart", L), ("itemsPurchased", L), ("itemRevenue", D),
    ),
    "auction_shares": _schema(
        ("account_name", S), ("customer_id", S), ("date", DT), ("grain", S), ("campaign_name", S),
        ("display_url_domain", S), ("search_impr_share", D), ("search_overlap_rate", D),
        ("search_outranking_share", D),
    ),
    "ad_stats": _schema(
        ("transfer_source", S), ("customer_id", L), ("segments_date", DT), ("segments_hour", L), ("campaign_id", L),
        ("campaign_name", S), ("campaign_status", S), ("campaign_budget_id", L), ("ad_group_id", L),
        ("ad_group_ad_ad_id", L), *_FACT_MEASURES,
    ),
    "ad_snapshots": _schema(
        ("transfer_source", S), ("snapshot_date", DT), ("customer_id", L), ("campaign_id", L),
        ("ad_group_id", L), ("ad_group_ad_status", S), ("ad_group_ad_policy_summary_approval_status", S),
        ("ad_group_ad_ad_id", L), ("ad_group_ad_ad_type", S), ("ad_group_ad_ad_strength", S),
        ("ad_group_ad_ad_name", S), ("ad_group_ad_ad_text_ad_headline", S),
        ("ad_group_ad_ad_text_ad_description1", S), ("ad_group_ad_ad_expanded_text_ad_headline_part1", S),
        ("ad_group_ad_ad_expanded_text_ad_description", S), ("ad_group_ad_ad_responsive_search_ad_headlines", S),
        ("ad_group_ad_ad_responsive_search_ad_descriptions", S), ("ad_group_ad_ad_final_urls", S),
        ("loaded_at", TS),
    ),
    "load_ledger": _schema(
        ("source_date", DT), ("status", S), ("attempt_count", L), ("transfer_run_name", S), ("submitted_at", TS),
        ("completed_at", TS), ("last_error", S), ("updated_at", TS),
        ("runs", ArrayType(_schema(("run_name", S), ("schedule_time", TS), ("state", S), ("error_message", S)))),
    ),
    "report_requests": _schema(("request_id", S), ("report", S), ("preset", S), ("date_from", DT), ("date_to", DT)),
}


class RawTables:
    """Lazy readers over a folder holding one Parquet table per raw export."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def provide(self, name: str, df: DataFrame) -> None:
        """Use df as the raw table ``name`` (an export delivered elsewhere, or a staged copy)."""
        self._cache[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[name].fields])

    def has(self, name: str) -> bool:
        """Whether the table was provided or exists in the folder."""
        if name in self._cache:
            return True
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as error:
            if is_missing_path(error):
                return False
            raise
        return True

    def __call__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))
        return self._cache[name]


def read_sharded(spark: SparkSession, paths_by_shard: dict[str, str], schema: StructType) -> DataFrame:
    """Union one export family delivered as one folder per manager shard.

    Each shard is read on its own (a glob over differently partitioned shard
    folders does not resolve) and tagged with its shard name as
    ``transfer_source``; columns missing in an older shard become NULL.
    """
    frames = [
        spark.read.schema(schema).parquet(path).withColumn("transfer_source", F.lit(shard))
        for shard, path in sorted(paths_by_shard.items())
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_recent_snapshots(snapshots: DataFrame, cutoff) -> DataFrame:
    """Snapshot rows dated on or after the cutoff (an incremental run's input).

    The filter is on the snapshot partition column, so a table laid out by
    ``snapshot_date`` reads only the lookback partitions.
    """
    return snapshots.where(F.col("snapshot_date") >= F.lit(cutoff))


CONFIG_TABLES = ["ad_accounts", "fx_seed_rates", "app_grants"]


def load_config(spark: SparkSession, folder: str, fmt: str = "csv") -> dict[str, DataFrame]:
    """The typed configuration tables of a folder (CSV with a header row, or Parquet).

    Each is read with its declared schema, so a changed file fails loudly.
    """
    out = {}
    for name in CONFIG_TABLES:
        reader = spark.read.schema(RAW_SCHEMAS[name])
        path = f"{folder.rstrip('/')}/{name}.{fmt}"
        out[name] = reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
    return out


EXTERNAL_KINDS = ["shop_item_events", "auction_shares"]


def read_external(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Commerce events or auction shares delivered outside the ad exports, with declared types."""
    if kind not in EXTERNAL_KINDS:
        raise ValueError(f"unknown external table {kind!r}; expected one of {EXTERNAL_KINDS}")
    return spark.read.schema(RAW_SCHEMAS[kind]).parquet(path)
