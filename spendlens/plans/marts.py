"""The reporting marts: raw facts rolled up, gated, converted to euro, named.

Every mart follows the same plan shape:

1. semi-join the raw facts to the active, healthy accounts (a broadcast of
   configuration, so the fact scan is not shuffled for it);
2. aggregate to the mart grain (partial aggregation before the shuffle);
3. attach account attributes (broadcast) and the day's euro rate from the
   currency calendar (broadcast; bounded by currencies x days);
4. left-join the latest-state dimensions on the full id path plus the
   transfer source, after aggregation, so the dimension join sees one row per
   grain key instead of one per raw row.

Ids stay bigint until the final projection, where they become text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import (
    MICROS_PER_UNIT,
    daily_mart_measures,
    fact_sums,
    mart_sums,
    rollup_ratios,
    safe_div,
    two_decimals,
)
from spendlens.functions.text import collapse_single
from spendlens.operators.broadcast import bounded
from spendlens.plans import fx, staging
from spendlens.plans.dimensions import AD_GROUP_KEYS, AD_KEYS, CAMPAIGN_KEYS, KEYWORD_KEYS

ACCOUNT_COLS = ["client_id", "account_id", "account_name", "currency"]


def _gated(ctx, facts: DataFrame) -> DataFrame:
    """Fact rows of active, healthy accounts only (a broadcast semi join once the gate is checked small)."""
    return facts.join(ctx.gate_side.select("customer_id"), "customer_id", "left_semi")


def enrich_facts(ctx, df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Attach account attributes and the day's euro rate (``_rate``, NULL if none).

    Shared by every mart: the inner join to the gate keeps active, healthy
    accounts only (a stale account loses its whole history); a day without a
    rate keeps its native figures and gets NULL euro values.
    """
    out = df.join(ctx.gate_side, "customer_id", "inner")
    return out.join(ctx.rate_side, fx.rate_join_condition(F.trim(F.col("currency")), F.col(date_col)), "left")


def _with_latest_rate(ctx, df: DataFrame) -> DataFrame:
    """Attach the newest euro rate of the account's currency (``_latest_rate``)."""
    return df.join(ctx.latest_rate_side, F.trim(F.col("currency")) == F.col("_lr_currency"), "left")


def _text_ids(*names: str) -> list[Column]:
    return [F.col(n).cast("string").alias(n) for n in names]


def _measures() -> list[Column]:
    return daily_mart_measures(F.col("_rate"))


def _campaign_names(ctx) -> DataFrame:
    return ctx.campaign_dim.select(*CAMPAIGN_KEYS, "campaign_name")


def _ad_group_names(ctx) -> DataFrame:
    return ctx.ad_group_dim.select(*AD_GROUP_KEYS, "ad_group_name")


# --- account grain -----------------------------------------------------------

def build_overview_daily(ctx) -> DataFrame:
    """Account x day (per transfer source, which is not output)."""
    agg = staging.account_stats_daily(_gated(ctx, ctx.raw("campaign_hourly_stats")), with_ratios=False)
    out = enrich_facts(ctx, agg)
    return out.select(
        "client_id", "account_id", "account_name", "timezone", "currency", "report_date", *_measures()
    )


def build_overview_monthly(ctx) -> DataFrame:
    """Account x month rollup of the daily overview; ratios from the sums."""
    daily = ctx.mart("overview_daily")
    month = F.trunc("report_date", "month").alias("report_month")
    agg = daily.groupBy("client_id", "account_id", "account_name", "currency", month).agg(*mart_sums())
    return agg.select(
        "client_id", "account_id", "account_name", "currency", "report_month",
        "cost_original", "cost_eur", "clicks", "impressions", "conversions",
        "conversion_value_original", "conversion_value_eur", *rollup_ratios(),
    )


def _hour_sums(ctx) -> DataFrame:
    return _gated(ctx, ctx.raw("campaign_hourly_stats")).groupBy(
        "customer_id", F.col("segments_date").alias("report_date"), F.col("segments_hour").alias("report_hour")
    ).agg(*fact_sums())


def build_hourly_performance(ctx) -> DataFrame:
    """Account x day x hour over all campaigns and both sources."""
    out = enrich_facts(ctx, summed(ctx, "hourly_performance"))
    return out.select(
        "client_id", "account_id", "account_name", "timezone", "currency", "report_date",
        (F.weekday("report_date") + 1).cast("bigint").alias("weekday_number"),
        F.date_format("report_date", "EEEE").alias("weekday_name"),
        "report_hour", *_measures(),
    )


# --- campaign grain ------------------------------------------------------------

def build_campaign_daily(ctx) -> DataFrame:
    """Campaign x day with current attributes; budget at the newest rate."""
    agg = staging.campaign_stats_daily(_gated(ctx, ctx.raw("campaign_hourly_stats")), with_ratios=False)
    out = enrich_facts(ctx, agg)
    out = out.join(ctx.campaign_dim.drop("loaded_at"), CAMPAIGN_KEYS, "left")
    out = _with_latest_rate(ctx, out)
    return out.select(
        *ACCOUNT_COLS, *_text_ids("campaign_id"), "campaign_name", "campaign_status", "campaign_serving_status",
        "campaign_channel_type", "campaign_channel_sub_type", "bidding_strategy_type",
        F.col("campaign_budget").alias("campaign_budget_original"),
        (F.col("campaign_budget") * F.col("_latest_rate")).alias("campaign_budget_eur"),
        "report_date", *_measures(),
    )


HOURS = range(24)


def _cost_by_hour(facts: DataFrame) -> DataFrame:
    """Campaign x day with ``hours``: hour and cost micros of each hour that has rows, in order."""
    sums = [F.sum(F.when(F.col("segments_hour") == h, F.col("metrics_cost_micros"))).alias(f"h{h}") for h in HOURS]
    days = facts.groupBy(*CAMPAIGN_KEYS, F.col("segments_date").alias("report_date")).agg(*sums)
    hours = F.array(*[F.struct(F.lit(h).cast("bigint").alias("hour"), F.col(f"h{h}").alias("micros")) for h in HOURS])
    return days.select(*CAMPAIGN_KEYS, "report_date", F.filter(hours, lambda x: x["micros"].isNotNull()).alias("hours"))


def build_budget_exhaustion(ctx) -> DataFrame:
    """Campaign x day: did spend stop early after reaching the minimum cost?

    The hourly rows are shuffled once, into one row per campaign and day that
    holds its hours. The day's total is the peak of the running hourly sum (it
    differs from the plain sum only when a cost is negative), kept in integer
    micros. An hour is active from 07:00 when its euro cost exceeds 0.01; the
    day is flagged when the total reaches the minimum and the last active hour
    leaves the idle gap.
    """
    t = ctx.settings.thresholds
    days = enrich_facts(ctx, _cost_by_hour(_gated(ctx, ctx.raw("campaign_hourly_stats"))))
    start = F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(None).cast("bigint").alias("peak"))

    def add(so_far: Column, x: Column) -> Column:
        now = so_far["sum"] + x["micros"]
        return F.struct(now.alias("sum"), F.greatest(so_far["peak"], now).alias("peak"))

    active = F.transform(
        F.filter("hours", lambda x: (x["hour"] >= 7) & (x["micros"] / MICROS_PER_UNIT * F.col("_rate") > 0.01)), lambda x: x["hour"]
    )
    days = days.select(
        *CAMPAIGN_KEYS, "report_date", *ACCOUNT_COLS, "_rate",
        (F.aggregate("hours", start, add, lambda x: x["peak"]) / MICROS_PER_UNIT).alias("total_cost_original"),
        F.array_min(active).alias("first_active_hour"), F.array_max(active).alias("last_active_hour"),
    )
    total_eur = F.col("total_cost_original") * F.col("_rate")
    last_allowed = 23 - t.budget_exhausted_zero_spend_hours
    flag = F.coalesce(
        (total_eur >= t.budget_exhausted_min_cost_eur) & (F.col("last_active_hour") <= last_allowed), F.lit(False)
    )
    out = days.join(_campaign_names(ctx), CAMPAIGN_KEYS, "left")
    return out.select(
        *ACCOUNT_COLS, *_text_ids("campaign_id"), "campaign_name", "report_date",
        "total_cost_original", total_eur.alias("total_cost_eur"),
        "first_active_hour", "last_active_hour",
        flag.alias("budget_exhausted_flag"),
    )


# --- ad group and keyword grain ------------------------------------------------

def _ad_group_sums(ctx) -> DataFrame:
    return staging.ad_group_stats_daily(_gated(ctx, ctx.raw("keyword_stats")))


def build_ad_group_daily(ctx) -> DataFrame:
    """Ad group x day with campaign and ad group names."""
    out = enrich_facts(ctx, summed(ctx, "ad_group_daily"))
    out = out.join(_campaign_names(ctx), CAMPAIGN_KEYS, "left").join(_ad_group_names(ctx), AD_GROUP_KEYS, "left")
    return out.select(
        *ACCOUNT_COLS, *_text_ids("campaign_id"), "campaign_name", *_text_ids("ad_group_id"), "ad_group_name",
        "report_date", *_measures(),
    )


def daypart(hour: Column, last_night_hour: int = 6) -> Column:
    """'night' for hours 0 to 6, else 'day'."""
    return F.when(hour.between(0, last_night_hour), "night").otherwise("day")


def _daypart_sums(ctx) -> DataFrame:
    """Ad group x day x daypart sums.

    The hours are bucketed before the shuffle, so the aggregation carries at
    most two rows per ad group, day and task.
    """
    return _gated(ctx, ctx.raw("ad_stats")).groupBy(
        *AD_GROUP_KEYS, F.col("segments_date").alias("report_date"), daypart(F.col("segments_hour")).alias("daypart")
    ).agg(*fact_sums())


def build_ad_group_daypart(ctx) -> DataFrame:
    """Ad group x day x daypart from the hourly ad statistics."""
    out = enrich_facts(ctx, summed(ctx, "ad_group_daypart")).join(_ad_group_names(ctx), AD_GROUP_KEYS, "left")
    cost_eur = F.col("cost_original") * F.col("_rate")
    value_eur = F.col("conversion_value_original") * F.col("_rate")
    return out.select(
        *ACCOUNT_COLS, *_text_ids("campaign_id", "ad_group_id"), "ad_group_name", "report_date", "daypart",
        "cost_original", cost_eur.alias("cost_eur"), "clicks", "impressions", "conversions",
        "conversion_value_original", value_eur.alias("conversion_value_eur"),
        safe_div("cost_original", "conversions").alias("cpa_original"),
        safe_div(cost_eur, "conversions").alias("cpa_eur"),
        safe_div(value_eur, cost_eur).alias("roas"),
    )


def _ad_sums(ctx) -> DataFrame:
    """Ad x day sums, dealt by ad, so that the ad's text joins them where they lie."""
    facts = _gated(ctx, ctx.raw("ad_stats")).repartition(*AD_GROUP_KEYS, "ad_group_ad_ad_id")
    return staging.ad_stats_daily(facts, with_ratios=False)


def _ad_text(ctx) -> DataFrame:
    return ctx.ad_dim.drop("loaded_at")


def build_ad_performance_daily(ctx) -> DataFrame:
    """Ad x day with campaign and ad group names and the ad's creative text."""
    out = enrich_facts(ctx, summed(ctx, "ad_performance_daily"))
    out = out.join(_campaign_names(ctx), CAMPAIGN_KEYS, "left").join(_ad_group_names(ctx), AD_GROUP_KEYS, "left")
    return out.select(
        *ACCOUNT_COLS, *_text_ids("campaign_id"), "campaign_name", *_text_ids("ad_group_id"), "ad_group_name",
        *_text_ids("ad_id"), "ad_type", "ad_status", "approval_status", "ad_strength", "ad_name", "ad_label",
        "headline_primary", "description_primary", "landing_page_url", "final_urls", "report_date", *_measures(),
    )


def build_budget_stats_daily(ctx) -> DataFrame:
    """Campaign x budget x day rollup of the ad statistics (native money)."""
    facts = ctx.raw("ad_stats")
    agg = facts.groupBy(
        "transfer_source", "customer_id", "campaign_id", "campaign_budget_id", "campaign_name", "campaign_status",
        F.col("segments_date").alias("report_date"),
    ).agg(*fact_sums())
    return agg.select(
        "transfer_source", F.col("customer_id").cast("string").alias("account_id"),
        *_text_ids("campaign_id", "campaign_budget_id"), "campaign_name", "campaign_status", "report_date",
        "cost_original", "clicks", "impressions", "conversions", "conversion_value_original",
    )


def _keyword_sums(ctx) -> DataFrame:
    """Keyword x day sums, dealt by keyword, so that the keyword dimension joins them where they lie."""
    facts = _gated(ctx, ctx.raw("keyword_stats")).repartition(*AD_GROUP_KEYS, "ad_group_criterion_criterion_id")
    return staging.keyword_stats_daily(facts, with_ratios=False)


def _keyword_text(ctx) -> DataFrame:
    return ctx.keyword_dim.select(*KEYWORD_KEYS, "keyword_text", "match_type", "keyword_status", "quality_score")


def build_keyword_day(ctx) -> DataFrame:
    """Keyword x day per transfer source with euro measures (internal grain).

    Behind the lifetime keyword audit; keeps bigint
    ids, the transfer source and the integer cost micros.
    """
    agg = staging.keyword_stats_daily(_gated(ctx, ctx.raw("keyword_stats")), with_ratios=False)
    out = enrich_facts(ctx, agg)
    return out.select(*KEYWORD_KEYS, "report_date", *ACCOUNT_COLS, "cost_micros", *_measures())


def build_keyword_daily(ctx) -> DataFrame:
    """Keyword x day with names, text, match type, status and quality score.

    The keyword's text is joined to the bare sums; names, rates and ratios, which widen a row, follow.
    """
    out = enrich_facts(ctx, summed(ctx, "keyword_daily"))
    out = out.join(_campaign_names(ctx), CAMPAIGN_KEYS, "left").join(_ad_group_names(ctx), AD_GROUP_KEYS, "left")
    return out.select(
        *ACCOUNT_COLS, *_text_ids("campaign_id"), "campaign_name", *_text_ids("ad_group_id"), "ad_group_name",
        *_text_ids("keyword_id"), "keyword_text", "match_type", "keyword_status", "quality_score",
        "report_date", *_measures(),
    )


def _search_term_sums(ctx) -> DataFrame:
    return staging.search_query_stats_daily(_gated(ctx, ctx.raw("search_term_stats")), [
        collapse_single("search_term_view_status").alias("search_term_status"),
        collapse_single("segments_search_term_match_type").alias("search_term_match_type"),
    ])


def build_search_terms_daily(ctx) -> DataFrame:
    """Keyword x search term x day; status and match type collapse to one value or MULTIPLE."""
    out = enrich_facts(ctx, summed(ctx, "search_terms_daily"))
    out = out.join(_campaign_names(ctx), CAMPAIGN_KEYS, "left").join(_ad_group_names(ctx), AD_GROUP_KEYS, "left")
    return out.select(
        *ACCOUNT_COLS, *_text_ids("campaign_id"), "campaign_name", *_text_ids("ad_group_id"), "ad_group_name",
        "keyword_id", "search_term", "search_term_status", "search_term_match_type", "report_date", *_measures(),
    )


def build_keyword_audit(ctx) -> DataFrame:
    """Lifetime audit per keyword: totals, euro bid estimates and a reason.

    Reasons, first match: waste with poor quality 'low_qs'; waste with enough
    clicks 'intent_or_offer'; waste 'low_volume'; converting with poor quality
    'scale_but_fix_qs'; else 'ok'. Waste is euro cost at or above the minimum
    with no conversion; poor quality is a score below the threshold (a
    missing score counts as 10). A NULL euro cost is never waste.
    """
    t = ctx.settings.thresholds
    day = ctx.mart("keyword_day")
    life = day.groupBy(*KEYWORD_KEYS, *ACCOUNT_COLS).agg(
        F.min("report_date").alias("report_date_start"),
        F.max("report_date").alias("report_date_end"),
        *mart_sums(),
    )
    kw = ctx.keyword_dim.select(
        *KEYWORD_KEYS, "keyword_text", "match_type", "keyword_status", "quality_score", "first_page_cpc", "top_of_page_cpc"
    )
    out = (
        life.join(_campaign_names(ctx), CAMPAIGN_KEYS, "left")
        .join(_ad_group_names(ctx), AD_GROUP_KEYS, "left")
        .join(kw, KEYWORD_KEYS, "left")
    )
    out = _with_latest_rate(ctx, out)
    waste = (F.col("cost_eur") >= t.min_keyword_spend_eur) & (F.col("conversions") == 0)
    poor = F.coalesce(F.col("quality_score"), F.lit(10)) < t.low_quality_score
    reason = (
        F.when(waste & poor, "low_qs")
        .when(waste & (F.col("clicks") >= t.min_keyword_clicks), "intent_or_offer")
        .when(waste, "low_volume")
        .when((F.col("conversions") > 0) & poor, "scale_but_fix_qs")
        .otherwise("ok")
    )
    return out.select(
        *ACCOUNT_COLS, *_text_ids("campaign_id"), "campaign_name", *_text_ids("ad_group_id"), "ad_group_name",
        *_text_ids("keyword_id"), "report_date_start", "report_date_end",
        "keyword_text", "match_type", "keyword_status", "quality_score",
        F.col("first_page_cpc").alias("first_page_cpc_original"),
        (F.col("first_page_cpc") * F.col("_latest_rate")).alias("first_page_cpc_eur"),
        F.col("top_of_page_cpc").alias("top_of_page_cpc_original"),
        (F.col("top_of_page_cpc") * F.col("_latest_rate")).alias("top_of_page_cpc_eur"),
        "cost_original", "cost_eur", "clicks", "impressions", "conversions",
        "conversion_value_original", "conversion_value_eur",
        safe_div("cost_original", "conversions").alias("cpa_original"),
        safe_div("cost_eur", "conversions").alias("cpa_eur"),
        reason.alias("audit_reason"),
    )


# --- sums that builds can share ----------------------------------------------------

# Mart: its statistics summed to its grain; the text that joins them where they lie, and by which keys.
SUMS = {
    "hourly_performance": (_hour_sums, None, None),
    "ad_group_daily": (_ad_group_sums, None, None),
    "ad_group_daypart": (_daypart_sums, None, None),
    "ad_performance_daily": (_ad_sums, _ad_text, AD_KEYS),
    "keyword_daily": (_keyword_sums, _keyword_text, KEYWORD_KEYS),
    "search_terms_daily": (_search_term_sums, None, None),
}


def summed(ctx, name: str) -> DataFrame:
    """The sums behind a mart, with the text of its ad or keyword: as stored for the build, else from the exports."""
    if name in ctx.stored_sums:
        return ctx.stored_sums[name]
    sums, text, keys = SUMS[name]
    return sums(ctx).join(text(ctx), keys, "left") if text else sums(ctx)


# --- alerts ----------------------------------------------------------------------

ALERT_COLUMNS = ["client_id", "account_id", "account_name", "report_date", "alert_type", "severity", "alert_message"]


def build_conversion_drop_alerts(ctx) -> DataFrame:
    """High alert when an account's conversions fall to 75% or less of its previous row.

    The previous row is the account's previous date with data, even across a
    gap; both sources are summed first.
    """
    keep = 1.0 - ctx.settings.thresholds.anomaly_drop_pct
    daily = ctx.mart("overview_daily").groupBy("client_id", "account_id", "account_name", "report_date").agg(
        F.sum("conversions").alias("conversions")
    )
    prev = F.lag("conversions").over(Window.partitionBy("account_id").orderBy("report_date"))
    with_prev = daily.withColumn("prev", prev)
    alerting = with_prev.where((F.col("prev") > 0) & (F.col("conversions") <= F.col("prev") * keep))
    return alerting.select(
        "client_id", "account_id", "account_name", "report_date",
        F.lit("conversion_drop").alias("alert_type"), F.lit("high").alias("severity"),
        F.concat(F.lit("Conversions dropped from "), two_decimals("prev"), F.lit(" to "), two_decimals("conversions")).alias("alert_message"),
    )


def build_alerts(ctx) -> DataFrame:
    """Conversion drops, budget-exhausted days and keyword issues, with messages.

    Messages name the campaign (the keyword text for keywords) and fall back
    to the id when the name is missing.
    """
    drops = ctx.mart("conversion_drop_alerts")
    budget = ctx.mart("budget_exhaustion").where(F.col("budget_exhausted_flag")).select(
        "client_id", "account_id", "account_name", "report_date",
        F.lit("budget_exhausted").alias("alert_type"), F.lit("medium").alias("severity"),
        F.concat(F.lit("Campaign "), F.coalesce("campaign_name", "campaign_id"), F.lit(" likely exhausted budget early")).alias("alert_message"),
    )
    keywords = ctx.mart("keyword_audit").where(F.col("audit_reason") != "ok").select(
        "client_id", "account_id", "account_name", F.col("report_date_end").alias("report_date"),
        F.lit("keyword_issue").alias("alert_type"), F.lit("medium").alias("severity"),
        F.concat(F.lit('Keyword "'), F.coalesce("keyword_text", "keyword_id"), F.lit('" flagged as '), F.col("audit_reason")).alias("alert_message"),
    )
    return drops.unionByName(budget).unionByName(keywords)


# --- auction -------------------------------------------------------------------

def build_auction_insights_monthly(ctx) -> DataFrame:
    """Account x month x competitor shares as fractions, from monthly rows only.

    Daily and weekly rows are never rolled into months; repeated rows stay.
    """
    accounts = bounded(ctx.raw("ad_accounts").select("account_id", "client_id"))
    monthly = ctx.raw("auction_shares").where(F.col("grain") == "monthly")
    out = monthly.join(accounts, monthly["customer_id"] == accounts["account_id"], "inner")
    return out.select(
        "client_id", "account_id", F.col("date").alias("report_month"),
        F.col("display_url_domain").alias("competitor_domain"),
        (F.col("search_impr_share") / 100).alias("impression_share"),
        (F.col("search_overlap_rate") / 100).alias("overlap_rate"),
        F.lit(None).cast("double").alias("position_above_rate"),
        (F.col("search_outranking_share") / 100).alias("outranking_share"),
    )
