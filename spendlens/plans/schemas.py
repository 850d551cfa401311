"""Declared output schemas of the published marts and dimension tables.

A mart is checked against its schema before it is written and again after;
adding a column is a schema change made here first.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "array<string>": ArrayType(StringType()),
}


def columns(spec: str) -> StructType:
    """A schema from 'name type, name type, ...' with the types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)


_DAILY = (
    "cost_original double, cost_eur double, clicks bigint, impressions bigint, conversions double, "
    "conversion_value_original double, conversion_value_eur double, ctr double, cpc_original double, "
    "cpc_eur double, cpa_original double, cpa_eur double, roas double"
)

MARTS: dict[str, StructType] = {
    "overview_daily": columns(
        "client_id string, account_id string, account_name string, timezone string, currency string, "
        "report_date date, " + _DAILY
    ),
    "overview_monthly": columns(
        "client_id string, account_id string, account_name string, currency string, report_month date, " + _DAILY
    ),
    "campaign_daily": columns(
        "client_id string, account_id string, account_name string, currency string, campaign_id string, "
        "campaign_name string, campaign_status string, campaign_serving_status string, "
        "campaign_channel_type string, campaign_channel_sub_type string, bidding_strategy_type string, "
        "campaign_budget_original double, campaign_budget_eur double, report_date date, " + _DAILY
    ),
    "ad_group_daily": columns(
        "client_id string, account_id string, account_name string, currency string, campaign_id string, "
        "campaign_name string, ad_group_id string, ad_group_name string, report_date date, " + _DAILY
    ),
    "keyword_daily": columns(
        "client_id string, account_id string, account_name string, currency string, campaign_id string, "
        "campaign_name string, ad_group_id string, ad_group_name string, keyword_id string, keyword_text string, "
        "match_type string, keyword_status string, quality_score bigint, report_date date, " + _DAILY
    ),
    "search_terms_daily": columns(
        "client_id string, account_id string, account_name string, currency string, campaign_id string, "
        "campaign_name string, ad_group_id string, ad_group_name string, keyword_id string, search_term string, "
        "search_term_status string, search_term_match_type string, report_date date, " + _DAILY
    ),
    "hourly_performance": columns(
        "client_id string, account_id string, account_name string, timezone string, currency string, "
        "report_date date, weekday_number bigint, weekday_name string, report_hour bigint, " + _DAILY
    ),
    "budget_exhaustion": columns(
        "client_id string, account_id string, account_name string, currency string, campaign_id string, "
        "campaign_name string, report_date date, total_cost_original double, total_cost_eur double, "
        "first_active_hour bigint, last_active_hour bigint, budget_exhausted_flag boolean"
    ),
    "keyword_audit": columns(
        "client_id string, account_id string, account_name string, currency string, campaign_id string, "
        "campaign_name string, ad_group_id string, ad_group_name string, keyword_id string, "
        "report_date_start date, report_date_end date, keyword_text string, match_type string, "
        "keyword_status string, quality_score bigint, first_page_cpc_original double, first_page_cpc_eur double, "
        "top_of_page_cpc_original double, top_of_page_cpc_eur double, cost_original double, cost_eur double, "
        "clicks bigint, impressions bigint, conversions double, conversion_value_original double, "
        "conversion_value_eur double, cpa_original double, cpa_eur double, audit_reason string"
    ),
    "alerts": columns(
        "client_id string, account_id string, account_name string, report_date date, alert_type string, "
        "severity string, alert_message string"
    ),
    "auction_insights_monthly": columns(
        "client_id string, account_id string, report_month date, competitor_domain string, "
        "impression_share double, overlap_rate double, position_above_rate double, outranking_share double"
    ),
    "ad_group_daypart": columns(
        "client_id string, account_id string, account_name string, currency string, campaign_id string, "
        "ad_group_id string, ad_group_name string, report_date date, daypart string, cost_original double, "
        "cost_eur double, clicks bigint, impressions bigint, conversions double, conversion_value_original double, "
        "conversion_value_eur double, cpa_original double, cpa_eur double, roas double"
    ),
    "ad_performance_daily": columns(
        "client_id string, account_id string, account_name string, currency string, campaign_id string, "
        "campaign_name string, ad_group_id string, ad_group_name string, ad_id string, ad_type string, "
        "ad_status string, approval_status string, ad_strength string, ad_name string, ad_label string, "
        "headline_primary string, description_primary string, landing_page_url string, final_urls string, "
        "report_date date, " + _DAILY
    ),
    "budget_stats_daily": columns(
        "transfer_source string, account_id string, campaign_id string, campaign_budget_id string, "
        "campaign_name string, campaign_status string, report_date date, cost_original double, clicks bigint, "
        "impressions bigint, conversions double, conversion_value_original double"
    ),
    "skipped_accounts": columns(
        "client_id string, account_id string, account_name string, last_raw_date date, days_lag bigint, "
        "freshness_status string, exclusion_reason string, evaluated_at timestamp"
    ),
    "data_freshness": columns(
        "client_id string, account_id string, account_name string, last_data_date date, "
        "hours_since_last_data bigint, freshness_status string, checked_at timestamp"
    ),
}

DIMENSIONS: dict[str, StructType] = {
    "campaign_latest": columns(
        "transfer_source string, account_id string, campaign_id string, campaign_name string, "
        "campaign_status string, campaign_serving_status string, campaign_channel_type string, "
        "campaign_channel_sub_type string, bidding_strategy_type string, campaign_budget double, "
        "loaded_at timestamp"
    ),
    "ad_group_latest": columns(
        "transfer_source string, account_id string, campaign_id string, ad_group_id string, "
        "ad_group_name string, ad_group_status string, ad_group_type string, loaded_at timestamp"
    ),
    "keyword_latest": columns(
        "transfer_source string, account_id string, campaign_id string, ad_group_id string, keyword_id string, "
        "keyword_text string, match_type string, is_negative boolean, keyword_status string, "
        "quality_score bigint, creative_quality string, post_click_quality string, predicted_ctr string, "
        "first_page_cpc double, top_of_page_cpc double, loaded_at timestamp"
    ),
    "ad_latest": columns(
        "transfer_source string, account_id string, campaign_id string, ad_group_id string, ad_id string, "
        "ad_type string, ad_status string, approval_status string, ad_strength string, ad_name string, "
        "ad_label string, headline_primary string, description_primary string, landing_page_url string, "
        "final_urls string, loaded_at timestamp"
    ),
    "account_fx_daily": columns(
        "client_id string, account_id string, currency string, report_date date, eur_exchange_rate double, "
        "rate_source string, rate_date date"
    ),
    "fx_rates": columns(
        "currency string, report_date date, ecb_rate double, eur_exchange_rate double, rate_source string, "
        "loaded_at timestamp"
    ),
    "skipped_run_state": columns(
        "run_ts timestamp, account_id string, client_id string, account_name string, last_raw_date date, "
        "days_lag bigint"
    ),
}
