"""Advertising reports over the published marts.

Each report takes mart DataFrames and a ``Scope`` and returns a DataFrame; it
collects nothing to the driver but single dates. Ratios are recomputed from sums. Top-k
reports order by the report's key and then by unique tie-breakers, so the kept
rows do not depend on partitioning; Spark plans ``orderBy().limit()`` as a
distributed top-k (each partition keeps its best k, one task merges them).
Totals that every row needs (shares of a total) come from a one-row aggregate
joined back, never from a window without a partition key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import eur_sums, mart_sums, safe_div
from spendlens.functions.scope import Scope, apply_scope
from spendlens.operators.asof import date_spine
from spendlens.operators.grids import hour_grid
from spendlens.operators.scalars import with_scalars

AUDIT_ORDER = ["low_qs", "intent_or_offer", "scale_but_fix_qs", "low_volume"]
TIMING_METRICS = ["cost_eur", "clicks", "impressions", "conversions", "conversion_value_eur", "roas", "conversion_rate", "ctr"]


def _rank_of(c: Column, values: list[str]) -> Column:
    """Position of c in values (0-based); anything else sorts after them."""
    out = F.lit(len(values))
    for i, v in reversed(list(enumerate(values))):
        out = F.when(c == v, F.lit(i)).otherwise(out)
    return out


def _eur_ratios(*names: str) -> list[Column]:
    """Named ratios of the euro report sums."""
    formulas = {
        "ctr": ("clicks", "impressions"),
        "cpc": ("cost_eur", "clicks"),
        "cpa": ("cost_eur", "conversions"),
        "roas": ("conversion_value_eur", "cost_eur"),
        "conversion_rate": ("conversions", "clicks"),
    }
    return [safe_div(*formulas[n]).alias(n) for n in names]


EUR_SUM_COLUMNS = ["cost_eur", "clicks", "impressions", "conversions", "conversion_value_eur"]


# --- headline ------------------------------------------------------------------

def kpi_summary(overview: DataFrame, scope: Scope) -> DataFrame:
    """One row: data range, distinct days and accounts, sums and ratios of the scope.

    ``currency`` is the smallest currency seen; native sums may mix currencies.
    """
    d = apply_scope(overview, scope)
    agg = d.agg(
        F.min("report_date").alias("date_from"),
        F.max("report_date").alias("date_to"),
        F.count_distinct("report_date").alias("days"),
        F.count_distinct("account_id").alias("accounts"),
        F.min("currency").alias("currency"),
        *mart_sums(),
    )
    return agg.select(
        "date_from", "date_to", "days", "accounts", "currency",
        "cost_original", "cost_eur", "clicks", "impressions", "conversions",
        "conversion_value_original", "conversion_value_eur",
        *_eur_ratios("ctr"),
        safe_div("cost_eur", "clicks").alias("cpc_eur"),
        safe_div("cost_eur", "conversions").alias("cpa_eur"),
        *_eur_ratios("roas", "conversion_rate"),
    )


KPI_METRICS = ["cost_eur", "clicks", "impressions", "conversions", "conversion_value_eur", "ctr", "cpc_eur", "cpa_eur", "roas", "conversion_rate"]


def kpi_period_change(overview: DataFrame, scope: Scope) -> DataFrame:
    """Per headline metric: current, previous and relative change.

    Both periods come from one scan of the spanning range with conditional
    sums. NULL values count as 0; a zero previous value gives a NULL change.
    """
    d = apply_scope(overview, scope.spanning_previous())
    cur = scope.in_current()
    sums = []
    for period, cond in (("cur", cur), ("prev", ~cur)):
        for m in EUR_SUM_COLUMNS:
            sums.append(F.sum(F.when(cond, F.col(m))).alias(f"{period}_{m}"))
    agg = d.agg(*sums)

    def ratios(p: str) -> dict[str, Column]:
        c = {m: F.col(f"{p}_{m}") for m in EUR_SUM_COLUMNS}
        return {
            "cost_eur": c["cost_eur"],
            "clicks": c["clicks"],
            "impressions": c["impressions"],
            "conversions": c["conversions"],
            "conversion_value_eur": c["conversion_value_eur"],
            "ctr": safe_div(c["clicks"], c["impressions"]),
            "cpc_eur": safe_div(c["cost_eur"], c["clicks"]),
            "cpa_eur": safe_div(c["cost_eur"], c["conversions"]),
            "roas": safe_div(c["conversion_value_eur"], c["cost_eur"]),
            "conversion_rate": safe_div(c["conversions"], c["clicks"]),
        }

    now, before = ratios("cur"), ratios("prev")
    pairs = F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.coalesce(now[m].cast("double"), F.lit(0.0)).alias("current_value"),
            F.coalesce(before[m].cast("double"), F.lit(0.0)).alias("previous_value"),
        )
        for m in KPI_METRICS
    ])
    rows = agg.select(F.inline(pairs))
    change = F.when(F.col("previous_value") != 0, (F.col("current_value") - F.col("previous_value")) / F.col("previous_value"))
    return rows.select("metric", "current_value", "previous_value", change.alias("change"))


# --- trends and tables -----------------------------------------------------------

def daily_trend(campaign_daily: DataFrame, scope: Scope, campaign_regex: str | None = None) -> DataFrame:
    """Per date with data: euro sums, CPC, ROAS and conversion rate."""
    d = apply_scope(campaign_daily, scope, campaign_regex=campaign_regex)
    return d.groupBy("report_date").agg(*eur_sums()).select(
        "report_date", *EUR_SUM_COLUMNS, *_eur_ratios("cpc", "roas", "conversion_rate")
    )


def _unknown(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("Unknown"))


def _or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _count_or_zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _newest_first(date_col: str = "report_date") -> Column:
    """A sort key that is smallest for the newest date."""
    return F.datediff(F.lit(dt.date(9999, 12, 31)), F.col(date_col))


def campaign_table(campaign_daily: DataFrame, scope: Scope, campaign_regex: str | None = None, limit: int = 250) -> DataFrame:
    """Top campaigns of the scope by euro cost with totals, ratios and newest attributes.

    Attributes come from the campaign's newest row in range (ties: smallest
    name); NULL text reads 'Unknown'. More than one bidding strategy in range
    reads 'Mixed (latest: X)'.
    """
    d = apply_scope(campaign_daily, scope, campaign_regex=campaign_regex)
    newest = F.min(F.struct(
        _newest_first().alias("k"),
        _unknown("campaign_name").alias("campaign_name"),
        _unknown("campaign_status").alias("campaign_status"),
        _unknown("campaign_channel_type").alias("campaign_channel_type"),
        _unknown("bidding_strategy_type").alias("bidding_strategy_type"),
        F.col("campaign_budget_eur").alias("campaign_budget_eur"),
    )).alias("_newest")
    agg = d.groupBy("account_id", "campaign_id").agg(
        *eur_sums(),
        newest,
        F.min("bidding_strategy_type").alias("_bst_min"),
        F.max("bidding_strategy_type").alias("_bst_max"),
    )
    latest_bst = F.col("_newest.bidding_strategy_type")
    bst = F.when(F.col("_bst_min") != F.col("_bst_max"), F.concat(F.lit("Mixed (latest: "), latest_bst, F.lit(")"))).otherwise(latest_bst)
    out = agg.select(
        "account_id", "campaign_id",
        F.col("_newest.campaign_name").alias("campaign_name"),
        F.col("_newest.campaign_status").alias("campaign_status"),
        F.col("_newest.campaign_channel_type").alias("campaign_channel_type"),
        bst.alias("bidding_strategy_type"),
        F.col("_newest.campaign_budget_eur").alias("campaign_budget_eur"),
        *EUR_SUM_COLUMNS, *_eur_ratios("ctr", "cpc", "cpa", "roas", "conversion_rate"),
    )
    return out.orderBy(
        F.col("cost_eur").desc_nulls_last(), F.col("conversions").desc_nulls_last(), "account_id", "campaign_id"
    ).limit(limit)


KEYWORD_ISSUE_COLUMNS = [
    "account_id", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "keyword_id", "keyword_text",
    "match_type", "quality_score", "cost_eur", "clicks", "conversions", "conversion_value_eur",
    "report_date_start", "report_date_end", "audit_reason",
]


def keyword_issues(keyword_audit: DataFrame, scope: Scope, limit: int = 250) -> DataFrame:
    """Audited keywords whose lifetime overlaps the scope, worst reason first.

    The figures stay lifetime totals; filter the daily keyword facts first for
    an exact window.
    """
    d = keyword_audit.where(
        (F.col("report_date_start") <= F.lit(scope.date_to))
        & (F.col("report_date_end") >= F.lit(scope.date_from))
        & scope.entity_condition()
    )
    return d.select(*KEYWORD_ISSUE_COLUMNS).orderBy(
        _rank_of(F.col("audit_reason"), AUDIT_ORDER), F.col("cost_eur").desc_nulls_last(),
        "account_id", "campaign_id", "ad_group_id", "keyword_id",
    ).limit(limit)


SEARCH_TERM_KEYS = ["account_id", "campaign_name", "ad_group_name", "search_term", "search_term_status", "search_term_match_type"]


def search_term_table(search_terms_daily: DataFrame, scope: Scope, limit: int = 250) -> DataFrame:
    """Top search terms of the scope by euro cost, with CPA and ROAS."""
    d = apply_scope(search_terms_daily, scope)
    agg = d.groupBy(*SEARCH_TERM_KEYS).agg(*eur_sums())
    out = agg.select(*SEARCH_TERM_KEYS, *EUR_SUM_COLUMNS, *_eur_ratios("cpa", "roas"))
    return out.orderBy(
        F.col("cost_eur").desc_nulls_last(), F.col("conversions").asc_nulls_first(),
        *[F.col(k).asc_nulls_first() for k in SEARCH_TERM_KEYS],
    ).limit(limit)


# --- alerts --------------------------------------------------------------------

def alert_feed(alerts: DataFrame, scope: Scope, types: list[str] | None = None, limit: int = 250) -> DataFrame:
    """Newest alerts of the scope, high severity first within a day."""
    d = apply_scope(alerts, scope)
    if types:
        d = d.where(F.col("alert_type").isin(*types))
    return d.orderBy(
        F.col("report_date").desc(), _rank_of(F.col("severity"), ["high", "medium"]), "alert_type", "account_id", "alert_message"
    ).limit(limit)


def alert_category(alert_type: Column, message: Column) -> Column:
    """performance, budget, a keyword theme read from the message, or other."""
    msg = F.lower(message)
    keyword = (
        F.when(msg.contains("intent") | msg.contains("offer"), "intent_offer")
        .when(msg.contains("quality"), "quality_score")
        .when(msg.contains("low volume"), "low_volume")
        .when(msg.contains("scale"), "scale_opportunity")
        .otherwise("keyword_other")
    )
    return (
        F.when(alert_type == "conversion_drop", "performance")
        .when(alert_type == "budget_exhausted", "budget")
        .when(alert_type == "keyword_issue", keyword)
        .otherwise("other")
    )


def alert_categories(alerts: DataFrame) -> DataFrame:
    """Every alert with its category."""
    return alerts.select(
        "account_id", "report_date", "alert_type", "severity", "alert_message",
        alert_category(F.col("alert_type"), F.col("alert_message")).alias("category"),
    )


# --- timing ----------------------------------------------------------------------

def _timing(hourly: DataFrame, scope: Scope, keys: list[Column | str], ratios: list[str]) -> DataFrame:
    d = apply_scope(hourly, scope)
    agg = d.groupBy(*keys).agg(*eur_sums())
    names = [k if isinstance(k, str) else None for k in keys]
    key_cols = [n for n in names if n] or agg.columns[: len(keys)]
    return agg.select(*key_cols, *EUR_SUM_COLUMNS, *_eur_ratios(*ratios))


def hour_of_day(hourly: DataFrame, scope: Scope) -> DataFrame:
    """Per hour of day: sums, CTR, conversion rate, CPA, ROAS."""
    return _timing(hourly, scope, ["report_hour"], ["ctr", "conversion_rate", "cpa", "roas"])


def weekday_profile(hourly: DataFrame, scope: Scope) -> DataFrame:
    """Per weekday (1 Monday .. 7 Sunday): sums, CTR, conversion rate, CPA, ROAS."""
    return _timing(hourly, scope, ["weekday_number", "weekday_name"], ["ctr", "conversion_rate", "cpa", "roas"])


def weekpart_comparison(hourly: DataFrame, scope: Scope) -> DataFrame:
    """Weekend (weekday 6, 7) against weekday totals."""
    seg = F.when(F.col("weekday_number").isin(6, 7), "Weekend").otherwise("Weekday")
    return _timing(hourly.withColumn("segment", seg), scope, ["segment"], ["conversion_rate", "roas"])


def business_hours_comparison(hourly: DataFrame, scope: Scope, first_hour: int = 8, last_hour: int = 19) -> DataFrame:
    """Business hours (8 to 19 inclusive) against off-hours totals."""
    seg = F.when(F.col("report_hour").between(first_hour, last_hour), "Business hours").otherwise("Off hours")
    return _timing(hourly.withColumn("segment", seg), scope, ["segment"], ["conversion_rate", "roas"])


def _metric_of_sums(metric: str) -> tuple[list[Column], Column]:
    """Aggregates and the cell value of a timing metric."""
    if metric not in TIMING_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {TIMING_METRICS}")
    sums = eur_sums()
    ratio = {
        "roas": safe_div("conversion_value_eur", "cost_eur"),
        "conversion_rate": safe_div("conversions", "clicks"),
        "ctr": safe_div("clicks", "impressions"),
    }
    value = ratio.get(metric, F.col(metric))
    return sums, value.cast("double")


def _newest_date(hourly: DataFrame, scope: Scope, last: dt.date) -> dt.date | None:
    """The newest date with data up to ``last``: looked for in one month, and in all history only if that is empty."""
    newest = F.max("report_date")
    recent = apply_scope(hourly, replace(scope, date_from=last - dt.timedelta(days=30), date_to=last)).agg(newest).first()[0]
    if recent is not None:
        return recent
    return hourly.where(scope.entity_condition() & (F.col("report_date") <= F.lit(last))).agg(newest).first()[0]


def timing_matrix(
    hourly: DataFrame, scope: Scope, as_of: dt.datetime, days: int = 7, metric: str = "cost_eur"
) -> DataFrame:
    """Dense date x hour grid of one metric over the newest days of data.

    The grid ends on the newest date with data on or before both the scope's
    end and the day before as_of; it spans ``days`` dates (1..90), even before
    the scope's start. Cells without rows or with a zero divisor are NULL.
    The end date is looked up first, so that the grid reads its own dates only.
    """
    days = max(1, min(90, int(days)))
    limit_date = min(scope.date_to, as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=1))
    end = _newest_date(hourly, scope, limit_date)
    last = end or limit_date
    first = last - dt.timedelta(days=days - 1)
    in_span = apply_scope(hourly, replace(scope, date_from=first, date_to=last))
    sums, value = _metric_of_sums(metric)
    cells = in_span.groupBy("report_date", F.col("report_hour").alias("hour")).agg(*sums).select(
        "report_date", "hour", value.alias("value")
    )
    spine = date_spine(hourly.sparkSession, first, last if end else first - dt.timedelta(days=1))
    grid = hour_grid(cells, spine, "report_date")
    return grid.select("report_date", F.date_format("report_date", "yyyy-MM-dd EEE").alias("label"), *[c for c in grid.columns if c.startswith("h")])


def budget_flags(budget_exhaustion: DataFrame, scope: Scope, limit: int = 250) -> DataFrame:
    """Campaign-days of the scope, flagged first, then newest, then costliest."""
    d = apply_scope(budget_exhaustion, scope)
    return d.select(
        "account_id", "campaign_id", "campaign_name", "report_date", "total_cost_eur",
        "first_active_hour", "last_active_hour", "budget_exhausted_flag",
    ).orderBy(
        F.col("budget_exhausted_flag").desc(), F.col("report_date").desc(), F.col("total_cost_eur").desc_nulls_last(),
        "account_id", "campaign_id",
    ).limit(limit)


# --- efficiency ------------------------------------------------------------------

def _zero_conversion(d: DataFrame, keys: list[str], limit: int) -> DataFrame:
    agg = d.groupBy(*keys).agg(
        F.sum("cost_eur").alias("cost_eur"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"), F.sum("conversions").alias("conversions"),
    )
    kept = agg.where((F.col("cost_eur") > 0) & (F.col("conversions") == 0))
    return kept.select(*keys, "cost_eur", "clicks", "impressions", *_eur_ratios("ctr")).orderBy(
        F.col("cost_eur").desc(), *[F.col(k).asc_nulls_first() for k in keys]
    ).limit(limit)


def zero_conv_campaigns(campaign_daily: DataFrame, scope: Scope, limit: int = 100) -> DataFrame:
    """Campaign names that spent in the scope with no conversions (same names merge)."""
    return _zero_conversion(apply_scope(campaign_daily, scope), ["campaign_name"], limit)


def zero_conv_ad_groups(ad_group_daily: DataFrame, scope: Scope, limit: int = 100) -> DataFrame:
    """Campaign and ad group names that spent with no conversions."""
    return _zero_conversion(apply_scope(ad_group_daily, scope), ["campaign_name", "ad_group_name"], limit)


def zero_conv_keywords(keyword_daily: DataFrame, scope: Scope, limit: int = 100) -> DataFrame:
    """Keywords (by names, text and match type) that spent with no conversions."""
    keys = ["campaign_name", "ad_group_name", "keyword_text", "match_type"]
    return _zero_conversion(apply_scope(keyword_daily, scope), keys, limit)


def zero_conv_search_terms(search_terms_daily: DataFrame, scope: Scope, limit: int = 100) -> DataFrame:
    """Search terms (with names and status) that spent with no conversions."""
    keys = ["campaign_name", "ad_group_name", "search_term", "search_term_status"]
    return _zero_conversion(apply_scope(search_terms_daily, scope), keys, limit)


DELTA_COLUMNS = [
    "campaign_id", "campaign_name", "current_cost_eur", "previous_cost_eur", "current_value_eur",
    "previous_value_eur", "current_roas", "previous_roas", "value_delta", "cost_delta", "roas_delta",
]


def campaign_comparison(campaign_daily: DataFrame, scope: Scope) -> DataFrame:
    """Every campaign id of either period, compared (no cut).

    One scan of both periods with conditional sums gives the full comparison
    without a join; missing or NULL figures count as 0.
    """
    d = apply_scope(campaign_daily, scope.spanning_previous())
    cur = scope.in_current()
    agg = d.groupBy("campaign_id").agg(
        _or_zero(F.sum(F.when(cur, F.col("cost_eur")))).alias("current_cost_eur"),
        _or_zero(F.sum(F.when(~cur, F.col("cost_eur")))).alias("previous_cost_eur"),
        _or_zero(F.sum(F.when(cur, F.col("conversion_value_eur")))).alias("current_value_eur"),
        _or_zero(F.sum(F.when(~cur, F.col("conversion_value_eur")))).alias("previous_value_eur"),
        F.min(F.struct(_newest_first().alias("k"), F.col("campaign_name").isNull().alias("n"), F.col("campaign_name").alias("v"))).alias("_name"),
    )
    out = agg.where((F.col("current_cost_eur") > 0) | (F.col("previous_cost_eur") > 0)).select(
        "campaign_id", F.col("_name.v").alias("campaign_name"),
        "current_cost_eur", "previous_cost_eur", "current_value_eur", "previous_value_eur",
        safe_div("current_value_eur", "current_cost_eur").alias("current_roas"),
        safe_div("previous_value_eur", "previous_cost_eur").alias("previous_roas"),
    )
    return out.select(
        "*",
        (F.col("current_value_eur") - F.col("previous_value_eur")).alias("value_delta"),
        (F.col("current_cost_eur") - F.col("previous_cost_eur")).alias("cost_delta"),
        (F.col("current_roas") - F.col("previous_roas")).alias("roas_delta"),
    ).select(*DELTA_COLUMNS)


def campaign_delta(campaign_daily: DataFrame, scope: Scope, limit: int = 120) -> DataFrame:
    """Top campaigns by value change against the previous period."""
    return campaign_comparison(campaign_daily, scope).orderBy(
        F.col("value_delta").desc(), F.col("current_cost_eur").desc(), "campaign_id"
    ).limit(limit)


def winners_losers(comparison: DataFrame, k: int = 20, id_col: str = "campaign_id") -> DataFrame:
    """The k largest gains and k largest losses of a full (uncut) comparison.

    Each side is a distributed top-k; only the 2k kept rows are ranked.
    """
    def side(name: str, cond: Column, order: Column) -> DataFrame:
        top = comparison.where(cond).orderBy(order, F.col(id_col)).limit(k)
        rank = F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(order, F.col(id_col)))
        return top.select(F.lit(name).alias("side"), rank.cast("bigint").alias("rank"), "*")

    cols = ["side", "rank", id_col, "campaign_name", "current_value_eur", "previous_value_eur", "value_delta", "current_cost_eur", "roas_delta"]
    cols = [c for c in cols if c in comparison.columns or c in ("side", "rank")]
    win = side("winner", F.col("value_delta") > 0, F.col("value_delta").desc())
    lose = side("loser", F.col("value_delta") < 0, F.col("value_delta").asc())
    return win.select(*cols).unionByName(lose.select(*cols))


def campaign_concentration(campaign_daily: DataFrame, scope: Scope) -> DataFrame:
    """Per campaign name: spend, value, conversions, ROAS and shares of the totals."""
    d = apply_scope(campaign_daily, scope)
    agg = d.groupBy("campaign_name").agg(
        F.sum("cost_eur").alias("cost_eur"), F.sum("conversion_value_eur").alias("conversion_value_eur"),
        F.sum("conversions").alias("conversions"),
    )
    totals = agg.agg(F.sum("cost_eur").alias("_total_cost"), F.sum("conversion_value_eur").alias("_total_value"))
    out = with_scalars(agg, totals)
    return out.select(
        "campaign_name", "cost_eur", "conversion_value_eur", "conversions",
        safe_div("conversion_value_eur", "cost_eur").alias("roas"),
        safe_div("cost_eur", "_total_cost").alias("cost_share"),
        safe_div("conversion_value_eur", "_total_value").alias("value_share"),
    )


SEARCH_TERM_GROUP = ["campaign_name", "ad_group_name", "search_term", "search_term_status"]


def _search_term_groups(search_terms_daily: DataFrame, scope: Scope) -> DataFrame:
    d = apply_scope(search_terms_daily, scope)
    return d.groupBy(*SEARCH_TERM_GROUP).agg(*eur_sums()).select(
        *SEARCH_TERM_GROUP, *EUR_SUM_COLUMNS, *_eur_ratios("cpa", "roas")
    )


def coverage_opportunities(search_terms_daily: DataFrame, scope: Scope) -> DataFrame:
    """Converting search terms not yet added as keywords, by value."""
    g = _search_term_groups(search_terms_daily, scope)
    kept = g.where(
        (F.col("conversions") > 0) & F.col("search_term_status").isNotNull()
        & ~F.col("search_term_status").isin("ADDED", "ADDED_EXCLUDED")
    )
    return kept.orderBy(
        F.col("conversion_value_eur").desc_nulls_last(), F.col("conversions").desc(),
        *[F.col(k).asc_nulls_first() for k in SEARCH_TERM_GROUP],
    )


def negative_candidates(search_terms_daily: DataFrame, scope: Scope, min_cost_eur: float = 15.0, min_clicks: int = 10) -> DataFrame:
    """Search terms that spent with enough clicks and no conversion: candidates to exclude."""
    g = _search_term_groups(search_terms_daily, scope)
    kept = g.where(
        (F.col("conversions") == 0) & (F.col("cost_eur") >= min_cost_eur) & (F.col("clicks") >= min_clicks)
        & F.col("search_term_status").isNotNull() & (F.col("search_term_status") != "ADDED_EXCLUDED")
    )
    return kept.orderBy(
        F.col("cost_eur").desc(), F.col("clicks").desc(), *[F.col(k).asc_nulls_first() for k in SEARCH_TERM_GROUP]
    )


# --- per-account summaries -----------------------------------------------------------

def timing_highlights(hourly: DataFrame, budget_exhaustion: DataFrame, scope: Scope) -> DataFrame:
    """Per account: best hour and best weekday by value then ROAS, and exhausted days."""
    d = apply_scope(hourly, scope)

    def best(key: str, out_name: str) -> DataFrame:
        per = d.groupBy("account_id", key).agg(
            F.sum("conversion_value_eur").alias("v"), F.sum("cost_eur").alias("c")
        )
        order = F.struct(
            F.coalesce(F.col("v"), F.lit(0.0)).alias("v"),
            F.coalesce(safe_div("v", "c"), F.lit(0.0)).alias("r"),
            (-F.col(key)).alias("k"),
        )
        pick = F.max_by(F.struct(F.col(key).alias("key"), F.col("v").alias("v")), order)
        return per.groupBy("account_id").agg(pick.alias("_b")).select(
            "account_id", F.col("_b.key").cast("bigint").alias(out_name), F.col("_b.v").alias(f"{out_name}_value_eur")
        )

    exhausted = apply_scope(budget_exhaustion, scope).groupBy("account_id").agg(
        F.count_if(F.col("budget_exhausted_flag")).alias("exhausted_days")
    )
    out = best("report_hour", "best_hour").join(best("weekday_number", "best_weekday"), "account_id", "inner")
    out = out.join(exhausted, "account_id", "left")
    return out.select(
        "account_id", "best_hour", "best_hour_value_eur", "best_weekday", "best_weekday_value_eur",
        F.coalesce(F.col("exhausted_days"), F.lit(0)).cast("bigint").alias("exhausted_days"),
    )


def account_catalog(accounts: DataFrame, overview: DataFrame) -> DataFrame:
    """Active accounts with data: first and last dates and feature flags.

    A client has a feature when any of its active accounts with data has it.
    """
    bounds = overview.groupBy("account_id").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date")
    )
    acc = accounts.where(F.col("is_active")).join(bounds, "account_id", "inner").select(
        "client_id", "account_id", "account_name", "currency", "first_date", "last_date",
        F.coalesce("has_auction_insights", F.lit(False)).alias("has_auction_insights"),
        F.coalesce("has_ga4", F.lit(False)).alias("has_ga4"),
    )
    client = acc.groupBy("client_id").agg(
        F.bool_or("has_auction_insights").alias("client_has_auction_insights"),
        F.bool_or("has_ga4").alias("client_has_ga4"),
    )
    return acc.join(client, "client_id", "left").select(
        "client_id", "account_id", "account_name", "currency", "first_date", "last_date",
        "has_auction_insights", "has_ga4", "client_has_auction_insights", "client_has_ga4",
    )


def account_scorecard(
    overview: DataFrame,
    campaign_daily: DataFrame,
    keyword_audit: DataFrame,
    budget_exhaustion: DataFrame,
    alerts: DataFrame,
    auction_monthly: DataFrame,
    scope: Scope,
    roas_drop: float = 0.10,
    competitor_share_warning: float = 0.2,
) -> DataFrame:
    """Per account: period changes in conversions and ROAS, issue counts and verdicts.

    Every count is over all rows of the scope (not a cut list). Efficiency is
    'negative' when ROAS fell by more than ``roas_drop``, 'positive' when it
    rose, else 'neutral'. A warning is raised for any budget flag, any high
    alert, or a competitor impression share at or above the threshold in the
    months the scope touches.
    """
    cur = scope.in_current()
    span = apply_scope(overview, scope.spanning_previous())
    perf = span.groupBy("client_id", "account_id", "account_name").agg(
        F.coalesce(F.sum(F.when(cur, F.col("conversions"))), F.lit(0.0)).alias("conversions"),
        F.coalesce(F.sum(F.when(~cur, F.col("conversions"))), F.lit(0.0)).alias("previous_conversions"),
        F.sum(F.when(cur, F.col("conversion_value_eur"))).alias("_v"),
        F.sum(F.when(cur, F.col("cost_eur"))).alias("_c"),
        F.sum(F.when(~cur, F.col("conversion_value_eur"))).alias("_pv"),
        F.sum(F.when(~cur, F.col("cost_eur"))).alias("_pc"),
    ).select(
        "client_id", "account_id", "account_name", "conversions", "previous_conversions",
        safe_div("_v", "_c").alias("roas"), safe_div("_pv", "_pc").alias("previous_roas"),
    )
    campaigns = apply_scope(campaign_daily, scope).groupBy("account_id").agg(
        F.count_distinct("campaign_id").alias("campaigns")
    )
    flagged_kw = keyword_audit.where(
        (F.col("report_date_start") <= F.lit(scope.date_to)) & (F.col("report_date_end") >= F.lit(scope.date_from))
        & (F.col("audit_reason") != "ok") & scope.entity_condition()
    ).groupBy("account_id").agg(F.count(F.lit(1)).alias("flagged_keywords"))
    budget = apply_scope(budget_exhaustion, scope).groupBy("account_id").agg(
        F.count_if(F.col("budget_exhausted_flag")).alias("budget_flags")
    )
    alert_counts = apply_scope(alerts, scope).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("severity") == "high").alias("high_alerts")
    )
    first_month = scope.date_from.replace(day=1)
    last_month = scope.date_to.replace(day=1)
    comp = auction_monthly.where(F.col("report_month").between(F.lit(first_month), F.lit(last_month)) & scope.entity_condition())
    own = F.lower(F.trim(F.col("competitor_domain")))
    comp = comp.where(F.col("competitor_domain").isNotNull() & (own != "") & (own != "you") & ~F.isnan("impression_share"))
    top_comp = comp.groupBy("account_id").agg(F.max("impression_share").alias("top_competitor_share"))
    out = perf
    for extra in (campaigns, flagged_kw, budget, alert_counts, top_comp):
        out = out.join(extra, "account_id", "left")
    roas_change = safe_div(F.col("roas") - F.col("previous_roas"), F.col("previous_roas"))
    efficiency = (
        F.when(roas_change < -roas_drop, "negative").when(roas_change > 0, "positive").otherwise("neutral")
    )
    warning = (
        (_count_or_zero("budget_flags") > 0) | (_count_or_zero("high_alerts") > 0)
        | F.coalesce(F.col("top_competitor_share") >= competitor_share_warning, F.lit(False))
    )
    return out.select(
        "client_id", "account_id", "account_name", "conversions", "previous_conversions",
        safe_div(F.col("conversions") - F.col("previous_conversions"), F.col("previous_conversions")).alias("conversions_change"),
        "roas", "previous_roas", roas_change.alias("roas_change"),
        _count_or_zero("campaigns").alias("campaigns"), _count_or_zero("flagged_keywords").alias("flagged_keywords"),
        _count_or_zero("budget_flags").alias("budget_flags"), _count_or_zero("alerts").alias("alerts"), _count_or_zero("high_alerts").alias("high_alerts"),
        "top_competitor_share", efficiency.alias("efficiency"),
        F.when(warning, "warning").otherwise("ok").alias("status"),
    )


# --- dayparts ------------------------------------------------------------------

def _daypart_sums() -> list[Column]:
    return [
        F.sum("cost_eur").alias("cost_eur"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value_eur").alias("conversion_value_eur"),
    ]


def daypart_summary(ad_group_daypart: DataFrame, scope: Scope) -> DataFrame:
    """Per daypart (night, day): cost, conversions, value, CPA and ROAS of the scope."""
    d = apply_scope(ad_group_daypart, scope)
    return d.groupBy("daypart").agg(*_daypart_sums()).select(
        "daypart", "cost_eur", "conversions", "conversion_value_eur", *_eur_ratios("cpa", "roas")
    ).withColumnsRenamed({"cpa": "cpa_eur"}).orderBy("daypart")


def _newest_campaign_names(campaign_daily: DataFrame, scope: Scope) -> DataFrame:
    """Each campaign's name on its newest day in the scope (ties: smallest name)."""
    d = apply_scope(campaign_daily, scope)
    newest = F.min(F.struct(_newest_first().alias("k"), F.col("campaign_name").isNull().alias("n"), F.col("campaign_name").alias("v")))
    return d.groupBy("client_id", "account_id", "campaign_id").agg(newest.alias("_c")).select(
        "client_id", "account_id", "campaign_id", F.col("_c.v").alias("campaign_name")
    )


def daypart_ad_groups(ad_group_daypart: DataFrame, campaign_daily: DataFrame, scope: Scope, limit: int = 250) -> DataFrame:
    """Per campaign name, ad group name and daypart: totals, CPA and ROAS; top by cost.

    The campaign name is the campaign's newest name in the scope. Names are
    attached to the daypart rows after those are summed per campaign id, so
    the join sees one row per campaign, ad group name and daypart.
    """
    d = apply_scope(ad_group_daypart, scope)
    per_id = d.groupBy("client_id", "account_id", "campaign_id", "ad_group_name", "daypart").agg(*eur_sums())
    named = per_id.join(_newest_campaign_names(campaign_daily, scope), ["client_id", "account_id", "campaign_id"], "left")
    out = named.groupBy("campaign_name", "ad_group_name", "daypart").agg(*eur_sums()).select(
        "campaign_name", "ad_group_name", "daypart", *EUR_SUM_COLUMNS, *_eur_ratios("cpa", "roas")
    ).withColumnsRenamed({"cpa": "cpa_eur"})
    return out.orderBy(
        F.col("cost_eur").desc_nulls_last(), F.col("conversions").desc_nulls_last(),
        F.col("campaign_name").asc_nulls_first(), F.col("ad_group_name").asc_nulls_first(), "daypart",
    ).limit(limit)


# --- ads -----------------------------------------------------------------------

AD_DELTA_COLUMNS = [
    "ad_id", "campaign_name", "ad_group_name", "ad_label", "current_cost_eur", "previous_cost_eur",
    "current_conversions", "previous_conversions", "current_conversion_value_eur", "previous_conversion_value_eur",
    "current_roas", "previous_roas", "value_delta_eur", "roas_delta",
]


def ad_delta(ad_performance_daily: DataFrame, scope: Scope, limit: int = 160) -> DataFrame:
    """Per ad id: value and ROAS change against the previous period, for ads that spent now.

    One scan of both periods with conditional sums; an ad with no previous
    rows compares against zeros. Each name is the smallest of the ad's current
    rows; the label is such an ad name (an empty one kept), else such a
    primary headline, else the id.
    """
    d = apply_scope(ad_performance_daily, scope.spanning_previous())
    cur = scope.in_current()

    def period_sum(c: str, current: bool) -> Column:
        return _or_zero(F.sum(F.when(cur if current else ~cur, F.col(c))))

    def smallest(c: str) -> Column:
        return F.min(F.when(cur, F.col(c)))

    agg = d.groupBy("ad_id").agg(
        period_sum("cost_eur", True).alias("current_cost_eur"),
        period_sum("cost_eur", False).alias("previous_cost_eur"),
        period_sum("conversions", True).alias("current_conversions"),
        period_sum("conversions", False).alias("previous_conversions"),
        period_sum("conversion_value_eur", True).alias("current_conversion_value_eur"),
        period_sum("conversion_value_eur", False).alias("previous_conversion_value_eur"),
        smallest("campaign_name").alias("campaign_name"),
        smallest("ad_group_name").alias("ad_group_name"),
        F.coalesce(smallest("ad_name"), smallest("headline_primary"), F.col("ad_id")).alias("ad_label"),
    ).where(F.col("current_cost_eur") > 0)
    out = agg.select(
        "ad_id", "campaign_name", "ad_group_name", "ad_label",
        "current_cost_eur", "previous_cost_eur", "current_conversions", "previous_conversions",
        "current_conversion_value_eur", "previous_conversion_value_eur",
        _or_zero(safe_div("current_conversion_value_eur", "current_cost_eur")).alias("current_roas"),
        _or_zero(safe_div("previous_conversion_value_eur", "previous_cost_eur")).alias("previous_roas"),
    ).select(
        "*",
        (F.col("current_conversion_value_eur") - F.col("previous_conversion_value_eur")).alias("value_delta_eur"),
        (F.col("current_roas") - F.col("previous_roas")).alias("roas_delta"),
    )
    return out.select(*AD_DELTA_COLUMNS).orderBy(
        F.col("value_delta_eur").desc(), F.col("current_cost_eur").desc(), "ad_id"
    ).limit(limit)
