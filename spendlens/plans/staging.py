"""Staging rollups: raw statistics summed to their entity grain.

Each rollup keeps the transfer source and the bigint ids of its grain, names
the date ``report_date`` and sums the five measures (money divided once, from
integer micros). The daily rollups of accounts, campaigns, ads and keywords
also carry the native ratios. Marts pass facts that were already reduced to
active, healthy accounts, so the semi join runs before the shuffle of the
aggregation and only rows that reach a mart are summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.measures import fact_sums, native_ratios

ACCOUNT_GRAIN = ["transfer_source", "customer_id"]
CAMPAIGN_GRAIN = ACCOUNT_GRAIN + ["campaign_id"]
AD_GROUP_GRAIN = CAMPAIGN_GRAIN + ["ad_group_id"]


def _report_date() -> Column:
    return F.col("segments_date").alias("report_date")


def _rollup(facts: DataFrame, keys: list[str | Column], with_ratios: bool) -> DataFrame:
    agg = facts.groupBy(*keys).agg(*fact_sums())
    return agg.select("*", *native_ratios()) if with_ratios else agg


def account_stats_daily(facts: DataFrame, with_ratios: bool = True) -> DataFrame:
    """Account x day over all campaigns (per transfer source)."""
    return _rollup(facts, [*ACCOUNT_GRAIN, _report_date()], with_ratios)


def campaign_stats_daily(facts: DataFrame, with_ratios: bool = True) -> DataFrame:
    """Campaign x day."""
    return _rollup(facts, [*CAMPAIGN_GRAIN, _report_date()], with_ratios)


def campaign_stats_hourly(facts: DataFrame) -> DataFrame:
    """Campaign x day x hour."""
    return _rollup(facts, [*CAMPAIGN_GRAIN, _report_date(), F.col("segments_hour").alias("report_hour")], False)


def ad_group_stats_daily(facts: DataFrame) -> DataFrame:
    """Ad group x day."""
    return _rollup(facts, [*AD_GROUP_GRAIN, _report_date()], False)


def ad_group_stats_hourly(facts: DataFrame) -> DataFrame:
    """Ad group x day x hour."""
    return _rollup(facts, [*AD_GROUP_GRAIN, _report_date(), F.col("segments_hour").alias("report_hour")], False)


def ad_stats_daily(facts: DataFrame, with_ratios: bool = True) -> DataFrame:
    """Ad x day."""
    return _rollup(facts, [*AD_GROUP_GRAIN, F.col("ad_group_ad_ad_id").alias("ad_id"), _report_date()], with_ratios)


def keyword_stats_daily(facts: DataFrame, with_ratios: bool = True) -> DataFrame:
    """Keyword x day; also keeps the summed integer cost micros."""
    keys = [*AD_GROUP_GRAIN, F.col("ad_group_criterion_criterion_id").alias("keyword_id"), _report_date()]
    agg = facts.groupBy(*keys).agg(F.sum("metrics_cost_micros").alias("cost_micros"), *fact_sums())
    return agg.select("*", *native_ratios()) if with_ratios else agg


def search_term_keyword_id(criterion: Column) -> Column:
    """The keyword id inside 'customers/C/adGroupCriteria/G~K' (the text after the last '~')."""
    return F.substring_index(criterion, "~", -1)


def search_query_stats_daily(facts: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Keyword x search term x day; rows without a search term are dropped.

    The keyword id comes from the criterion resource name, not from a
    keyword id column. ``extra`` adds aggregate columns (the marts collapse
    status and match type per group).
    """
    keys = [
        *AD_GROUP_GRAIN, search_term_keyword_id(F.col("segments_keyword_ad_group_criterion")).alias("keyword_id"),
        F.col("search_term_view_search_term").alias("search_term"), _report_date(),
    ]
    return facts.where(F.col("search_term_view_search_term").isNotNull()).groupBy(*keys).agg(*fact_sums(), *(extra or []))
