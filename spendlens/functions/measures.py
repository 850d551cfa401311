"""The shared measures of every advertising mart and report.

Ratios are ratios of sums and are NULL when the divisor is zero or NULL.
Money arrives in micros (millionths of the account currency); micros are
summed as integers and divided once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1e6


def safe_div(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL on a zero or NULL divisor."""
    return F.try_divide(_col(numerator), _col(denominator))


def zero_div(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, 0 on a zero or NULL divisor (re-grained trends)."""
    return F.coalesce(safe_div(numerator, denominator), F.lit(0.0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fact_sums() -> list[Column]:
    """Sums of the five raw measures, named as in the marts (native money)."""
    return [
        (F.sum("metrics_cost_micros") / MICROS_PER_UNIT).alias("cost_original"),
        F.sum("metrics_clicks").alias("clicks"),
        F.sum("metrics_impressions").alias("impressions"),
        F.sum("metrics_conversions").alias("conversions"),
        F.sum("metrics_conversions_value").alias("conversion_value_original"),
    ]


def mart_sums() -> list[Column]:
    """Sums of a mart's measures in both currencies (NULL euro values skipped)."""
    return [
        F.sum("cost_original").alias("cost_original"),
        F.sum("cost_eur").alias("cost_eur"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value_original").alias("conversion_value_original"),
        F.sum("conversion_value_eur").alias("conversion_value_eur"),
    ]


def eur_sums() -> list[Column]:
    """The euro report sums: cost, clicks, impressions, conversions and value."""
    return [
        F.sum("cost_eur").alias("cost_eur"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value_eur").alias("conversion_value_eur"),
    ]


def native_ratios() -> list[Column]:
    """ctr, cpc_original, cpa_original and native roas from summed columns."""
    return [
        safe_div("clicks", "impressions").alias("ctr"),
        safe_div("cost_original", "clicks").alias("cpc_original"),
        safe_div("cost_original", "conversions").alias("cpa_original"),
        safe_div("conversion_value_original", "cost_original").alias("roas"),
    ]


def daily_mart_measures(rate: Column) -> list[Column]:
    """Measures of a daily mart row: native sums, ratios and their euro values.

    Every euro column is the native amount times the day's rate, so a missing
    rate gives NULL euro values and the native figures stay.
    """
    cost = F.col("cost_original")
    value = F.col("conversion_value_original")
    cpc = safe_div(cost, "clicks")
    cpa = safe_div(cost, "conversions")
    return [
        cost.alias("cost_original"),
        (cost * rate).alias("cost_eur"),
        F.col("clicks"),
        F.col("impressions"),
        F.col("conversions"),
        value.alias("conversion_value_original"),
        (value * rate).alias("conversion_value_eur"),
        safe_div("clicks", "impressions").alias("ctr"),
        cpc.alias("cpc_original"),
        (cpc * rate).alias("cpc_eur"),
        cpa.alias("cpa_original"),
        (cpa * rate).alias("cpa_eur"),
        safe_div(value, cost).alias("roas"),
    ]


DAILY_MEASURE_COLUMNS = [
    "cost_original", "cost_eur", "clicks", "impressions", "conversions",
    "conversion_value_original", "conversion_value_eur", "ctr", "cpc_original",
    "cpc_eur", "cpa_original", "cpa_eur", "roas",
]


def rollup_ratios() -> list[Column]:
    """Ratios of a rollup recomputed from its sums; ROAS from the euro sums."""
    return [
        safe_div("clicks", "impressions").alias("ctr"),
        safe_div("cost_original", "clicks").alias("cpc_original"),
        safe_div("cost_eur", "clicks").alias("cpc_eur"),
        safe_div("cost_original", "conversions").alias("cpa_original"),
        safe_div("cost_eur", "conversions").alias("cpa_eur"),
        safe_div("conversion_value_eur", "cost_eur").alias("roas"),
    ]


def shop_sums() -> list[Column]:
    """Commerce sums: revenue, item counters and distinct orders.

    An order is a distinct transaction id on a row with purchases, other than
    the '(not set)' placeholder; one order spans several item rows.
    """
    order_id = F.when(
        (F.col("itemsPurchased") > 0)
        & F.col("transactionId").isNotNull()
        & (F.col("transactionId") != "(not set)"),
        F.col("transactionId"),
    )
    return [
        F.sum("itemRevenue").alias("revenue"),
        F.sum("itemsViewed").alias("items_viewed"),
        F.sum("itemsAddedToCart").alias("items_added_to_cart"),
        F.sum("itemsPurchased").alias("items_purchased"),
        F.count_distinct(order_id).alias("orders"),
    ]


SHOP_COLUMNS = ["revenue", "items_viewed", "items_added_to_cart", "items_purchased", "orders"]


def funnel_rates() -> list[Column]:
    """Funnel rates as ratios of totals (not a per-user sequence)."""
    return [
        safe_div("items_added_to_cart", "items_viewed").alias("view_to_atc_rate"),
        safe_div("orders", "items_viewed").alias("view_to_order_rate"),
        safe_div("orders", "items_added_to_cart").alias("atc_to_order_rate"),
    ]


def two_decimals(c: Column | str) -> Column:
    """A number printed with two decimals, as alert messages show it."""
    return F.format_string("%.2f", _col(c))
