"""Runnable jobs: one function per report, mart or check, taking (spark, source_dir).

``source_dir`` is a folder holding one Parquet table per raw export (see
``spendlens.sources.raw``). Every job builds the marts it needs from those
tables through a ``BuildContext``, applies the report with its default
parameters, and returns a lazy DataFrame. Mart and dimension jobs publish
their table (checked against the declared schema, written as a new version,
partitioned by month where the mart has a date) and return the published
table. Parameters are keyword arguments with the defaults the reports were
designed for. The session setting ``spendlens.as_of`` (an ISO 8601 instant)
sets the day and hour that a job runs for.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.scope import MONTH, Scope, month_of
from spendlens.operators import checks, tables
from spendlens.plans import access, auction, commerce, digest, dimensions, freshness, fx, loads, reports, windows
from spendlens.plans.commerce import ShopScope
from spendlens.plans.context import STORE_ROOT_SETTING, BuildContext
from spendlens.plans.schemas import DIMENSIONS, MARTS
from spendlens.plans.settings import Settings, thresholds_from
from spendlens.plans.stored import ENTITIES, add_statistics
from spendlens.sources.raw import read_recent_snapshots
from spendlens.sources.store import TableStore, shared_folder

# Default report windows: the last 30 days (28 for commerce) up to the day before the run's as_of,
# the newest complete day of a daily load.
AD_WINDOW_DAYS, SHOP_WINDOW_DAYS = 30, 28


def context(
    spark: SparkSession, source_dir: str, settings: Settings | None = None, provided: dict[str, DataFrame] | None = None
) -> BuildContext:
    """A build over the raw tables in source_dir; ``provided`` replaces or adds raw tables by name."""
    ctx = BuildContext(spark, source_dir, settings or Settings.for_session(spark))
    for name, df in (provided or {}).items():
        ctx.raw.provide(name, df)
    return ctx


def _window(spark: SparkSession, date_from, date_to, days: int) -> tuple[dt.date, dt.date]:
    """A missing end is the day before the session's as_of, a missing start the window before the end."""
    end = date_to or Settings.for_session(spark).as_of_date_utc - dt.timedelta(days=1)
    return date_from or end - dt.timedelta(days=days - 1), end


def ad_scope(spark: SparkSession, date_from=None, date_to=None, client_id=None, account_id=None) -> Scope:
    """The scope of an advertising report."""
    return Scope(*_window(spark, date_from, date_to, AD_WINDOW_DAYS), client_id, account_id)


def shop_scope(spark: SparkSession, date_from=None, date_to=None) -> ShopScope:
    """The scope of a commerce report."""
    return ShopScope(*_window(spark, date_from, date_to, SHOP_WINDOW_DAYS))


def _store(spark: SparkSession, job: str) -> TableStore:
    """The store that the session names, else a fresh one for this run."""
    root = spark.conf.get(STORE_ROOT_SETTING, None)
    return TableStore(spark, root) if root else TableStore.for_run(spark, job)


# --- publishing ----------------------------------------------------------------------

MONTH_PARTITION = {
    "overview_daily": "report_date", "campaign_daily": "report_date", "ad_group_daily": "report_date",
    "keyword_daily": "report_date", "search_terms_daily": "report_date", "hourly_performance": "report_date",
    "budget_exhaustion": "report_date", "overview_monthly": "report_month", "alerts": "report_date",
    "auction_insights_monthly": "report_month", "account_fx_daily": "report_date",
    "ad_group_daypart": "report_date", "ad_performance_daily": "report_date", "budget_stats_daily": "report_date",
}


def stage(ctx: BuildContext, name: str, df: DataFrame, store: TableStore) -> tuple[str, DataFrame]:
    """Check df against its declared schema and write it, laid out by month, as a version that readers don't see yet."""
    contract = MARTS.get(name) or DIMENSIONS.get(name)
    date_col = MONTH_PARTITION.get(name)
    parts = {MONTH: month_of(date_col)} if date_col else None
    ids = [c for c in df.columns if c.endswith("_id")]  # equal ids and names side by side take little room
    return store.stage(df, name, contract, parts, [date_col, *ids] if date_col else None)


def publish(ctx: BuildContext, name: str, df: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Stage df (see ``stage``) and publish it at once."""
    store = store or _store(ctx.spark, "build")
    path, written = stage(ctx, name, df, store)
    store.release({name: path})
    return written


def _mart_job(name: str):
    def job(
        spark: SparkSession, source_dir: str, publish_table: bool = True, provided: dict[str, DataFrame] | None = None
    ) -> DataFrame:
        ctx = context(spark, source_dir, provided=provided)
        ctx.build_only()
        df = ctx.mart(name)
        return publish(ctx, name, df) if publish_table else df

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} mart, built from the raw exports and published."
    return job


overview_daily = _mart_job("overview_daily")
overview_monthly = _mart_job("overview_monthly")
campaign_daily = _mart_job("campaign_daily")
ad_group_daily = _mart_job("ad_group_daily")
keyword_daily = _mart_job("keyword_daily")
search_terms_daily = _mart_job("search_terms_daily")
hourly_performance = _mart_job("hourly_performance")
budget_exhaustion = _mart_job("budget_exhaustion")
keyword_audit = _mart_job("keyword_audit")
alerts = _mart_job("alerts")
auction_insights_monthly = _mart_job("auction_insights_monthly")
ad_group_daypart = _mart_job("ad_group_daypart")
ad_performance_daily = _mart_job("ad_performance_daily")
budget_stats_daily = _mart_job("budget_stats_daily")
ad_group_daypart.__doc__ = "Ad group x day x daypart mart (night is hours 0-6), from the hourly ad statistics."
ad_performance_daily.__doc__ = "Ad x day mart with names and creative text, from the ad statistics and ad snapshots."
budget_stats_daily.__doc__ = "Campaign x budget x day rollup of the ad statistics."


def conversion_drop_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-severity alerts for accounts whose conversions fell to 75% or less of the previous row."""
    return context(spark, source_dir).mart("conversion_drop_alerts")


# --- dimensions, rates and freshness ---------------------------------------------------

def campaign_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current attributes of every campaign, published as the campaign dimension."""
    ctx = context(spark, source_dir)
    return publish(ctx, "campaign_latest", dimensions.as_published(ctx.campaign_dim))


def ad_group_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current name, status and type of every ad group, published as the ad group dimension."""
    ctx = context(spark, source_dir)
    return publish(ctx, "ad_group_latest", dimensions.as_published(ctx.ad_group_dim))


def keyword_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current text, status, quality and bids of every keyword, published as the keyword dimension."""
    ctx = context(spark, source_dir)
    return publish(ctx, "keyword_latest", dimensions.as_published(ctx.keyword_dim))


def ad_latest_creative(spark: SparkSession, source_dir: str, provided: dict[str, DataFrame] | None = None) -> DataFrame:
    """Current attributes and creative text of every ad, published as the ad dimension."""
    ctx = context(spark, source_dir, provided=provided)
    return publish(ctx, "ad_latest", dimensions.as_published(ctx.ad_dim)).drop("loaded_at")


def keyword_dimension_merge(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, lookback_days: int = 7) -> DataFrame:
    """An incremental keyword dimension run over the lookback partitions, merged into stored state.

    The stored state stands for earlier runs: the dimension over snapshots
    before the cutoff. The batch reads only snapshots from the cutoff on.
    The merged table is published; rerunning with the same batch is a no-op.
    """
    ctx = context(spark, source_dir)
    cutoff = (as_of or ctx.settings.as_of_date_utc) - dt.timedelta(days=lookback_days)
    snaps = ctx.raw("keyword_snapshots")
    store = TableStore.for_run(spark, "keyword-dimension")
    state = store.publish(
        dimensions.as_published(dimensions.keyword_latest(snaps.where(F.col("snapshot_date") < F.lit(cutoff)))),
        "keyword_latest", DIMENSIONS["keyword_latest"],
    )
    merged = dimensions.incremental_dimension(
        "keyword_latest", state, read_recent_snapshots(snaps, cutoff), dimensions.keyword_latest
    )
    return store.publish(merged, "keyword_latest", DIMENSIONS["keyword_latest"])


def fx_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed loaded into the stored rate table, checked and published.

    Stored rates outside the feed's dates and currencies are kept.
    """
    ctx = context(spark, source_dir)
    store = _store(spark, "fx")
    ctx.rates_before = store.read("fx_rates")
    return store.publish(ctx.fx_rates, "fx_rates", DIMENSIONS["fx_rates"])


LOAD_DAYS = [dt.date(2024, m, d) for m, d in [(1, 31), (2, 29), (3, 31), (4, 30), (5, 31), (6, 30)]]


def fx_load_replay(spark: SparkSession, source_dir: str, run_dates: list[dt.date] = LOAD_DAYS) -> DataFrame:
    """The rate history that a series of scheduled loads leaves, each fetching only its own window.

    Every load publishes a checked version of the stored table, from which the next one goes on.
    """
    feed = context(spark, source_dir).raw("fx_feed")
    store = TableStore.for_run(spark, "rate-loads")
    stored = spark.createDataFrame([], DIMENSIONS["fx_rates"])
    for day in run_dates:
        run_ts = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        stored = store.publish(fx.load_window_rates(stored, feed, run_ts, day), "fx_rates", DIMENSIONS["fx_rates"])
    load_date = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return stored.select("currency", "report_date", "ecb_rate", "eur_exchange_rate", "rate_source", load_date.alias("load_date"))


def fx_pegged_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored rates plus the fixed euro and lev rates when no euro row exists."""
    return fx.add_pegged_rates(context(spark, source_dir).fx_rates)


def fx_refresh_window(spark: SparkSession, source_dir: str, today: dt.date | None = None) -> DataFrame:
    """Per managed currency, the window the next rate load must fetch."""
    ctx = context(spark, source_dir)
    today = today or ctx.settings.as_of_date_utc
    return fx.refresh_window(ctx.fx_rates, fx.managed_currencies(ctx.raw("fx_feed")), today)


def fx_table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per currency: stored row count and first and last rate date."""
    return fx.table_summary(context(spark, source_dir).fx_rates)


def fx_weekday_gaps(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date | None = None) -> DataFrame:
    """Monday-to-Friday dates with no stored rate, per managed currency."""
    ctx = context(spark, source_dir)
    end = end or ctx.settings.as_of_date_utc
    return fx.weekday_gaps(ctx.fx_rates, fx.managed_currencies(ctx.raw("fx_feed")), start, end)


def fx_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest euro rate per currency: feed first, seed for currencies the feed lacks."""
    return context(spark, source_dir).latest_rates


def account_fx_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily euro rate calendar of every active account, written as a table for the marts."""
    ctx = context(spark, source_dir)
    return publish(ctx, "account_fx_daily", ctx.account_calendar)


def account_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active account: days since its last raw data; healthy or stale gates the marts."""
    return context(spark, source_dir).freshness


def skipped_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart of active accounts excluded from reporting because their raw data is stale."""
    ctx = context(spark, source_dir)
    return publish(ctx, "skipped_accounts", freshness.skipped_accounts(ctx.freshness, ctx.settings.as_of))


def run_state_store(spark: SparkSession, source_dir: str) -> TableStore:
    """Where runs over a source folder keep their history: the session's store, else one for that folder."""
    root = spark.conf.get(STORE_ROOT_SETTING, None)
    own = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, root or f"{shared_folder(spark)}/spendlens/run-state-{own}")


def skipped_run_state_append(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """This run's rows of the skipped-account history, appended once per run instant."""
    ctx = context(spark, source_dir)
    skipped = freshness.skipped_accounts(ctx.freshness, ctx.settings.as_of)
    store = store or run_state_store(spark, source_dir)
    history = freshness.append_run_state(store, skipped, ctx.settings.as_of)
    return history.where(F.col("run_ts") == F.lit(ctx.settings.as_of))


def skipped_account_changes(spark: SparkSession, source_dir: str, history: DataFrame | None = None) -> DataFrame:
    """This run's skipped accounts against the newest run recorded in ``history``.

    ``history`` is the appended skipped-account run state (see
    ``skipped_run_state_append``); without it the run is a baseline.
    """
    ctx = context(spark, source_dir)
    current = freshness.skipped_accounts(ctx.freshness, ctx.settings.as_of)
    return freshness.skipped_account_changes(current, history)


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active account: hours since the last published mart date and a label."""
    ctx = context(spark, source_dir)
    df = freshness.data_freshness(ctx.raw("ad_accounts"), ctx.mart("overview_daily"), ctx.settings.as_of)
    return publish(ctx, "data_freshness", df)


def raw_readiness(spark: SparkSession, source_dir: str, max_lag: int = 0) -> DataFrame:
    """Per active account: did raw data reach yesterday in its own zone; ready and failing counts."""
    ctx = context(spark, source_dir)
    return freshness.raw_readiness(ctx.raw("ad_accounts"), ctx.raw("campaign_hourly_stats"), ctx.settings.as_of, max_lag)


def freshness_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active account: why raw data and published marts disagree on freshness."""
    ctx = context(spark, source_dir)
    return freshness.freshness_diagnosis(
        ctx.raw("ad_accounts"), ctx.raw("campaign_hourly_stats"), ctx.mart("overview_daily"), ctx.settings.as_of
    )


def missing_dates(spark: SparkSession, source_dir: str, end_exclusive: dt.date | None = None, days: int = 30) -> DataFrame:
    """Per dated export, the expected dates of the recent window with no rows."""
    ctx = context(spark, source_dir)
    dated = {
        "keyword_stats": ctx.raw("keyword_stats").select(F.col("segments_date").alias("d")),
        "campaign_hourly_stats": ctx.raw("campaign_hourly_stats").select(F.col("segments_date").alias("d")),
        "search_term_stats": ctx.raw("search_term_stats").select(F.col("segments_date").alias("d")),
        "shop_item_events": ctx.raw("shop_item_events").select(F.to_date("dateHourMinute").alias("d")),
    }
    return freshness.missing_dates(dated, end_exclusive or ctx.settings.as_of_date_utc, days)


# --- advertising reports -------------------------------------------------------------------

def kpi_summary(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """One-row headline of the scope: range, day and account counts, sums and ratios."""
    return reports.kpi_summary(context(spark, source_dir).dated_mart("overview_daily"), ad_scope(spark, **scope))


def kpi_period_change(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Relative change of each headline metric against the previous equal-length period."""
    return reports.kpi_period_change(context(spark, source_dir).dated_mart("overview_daily"), ad_scope(spark, **scope))


def daily_trend(spark: SparkSession, source_dir: str, campaign_regex: str | None = None, **scope) -> DataFrame:
    """Per-date totals of the campaign mart with CPC, ROAS and conversion rate."""
    return reports.daily_trend(context(spark, source_dir).dated_mart("campaign_daily"), ad_scope(spark, **scope), campaign_regex)


def campaign_table(spark: SparkSession, source_dir: str, campaign_regex: str | None = None, **scope) -> DataFrame:
    """Top 250 campaigns of the scope by euro cost, with newest attributes and budget."""
    return reports.campaign_table(context(spark, source_dir).dated_mart("campaign_daily"), ad_scope(spark, **scope), campaign_regex)


def keyword_issues(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 250 audited keywords whose lifetime overlaps the scope, worst reason first."""
    return reports.keyword_issues(context(spark, source_dir).mart("keyword_audit"), ad_scope(spark, **scope))


def search_term_table(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 250 search terms of the scope by cost, with CPA and ROAS."""
    return reports.search_term_table(context(spark, source_dir).dated_mart("search_terms_daily"), ad_scope(spark, **scope))


def alert_feed(spark: SparkSession, source_dir: str, types: list[str] | None = None, limit: int = 250, **scope) -> DataFrame:
    """Newest alerts of the scope, optionally of some types, high severity first within a day."""
    return reports.alert_feed(context(spark, source_dir).dated_mart("alerts"), ad_scope(spark, **scope), types, limit)


def alert_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every alert with its category: performance, budget or a keyword theme."""
    return reports.alert_categories(context(spark, source_dir).mart("alerts"))


def hour_of_day(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Per hour of day totals with CTR, conversion rate, CPA and ROAS."""
    return reports.hour_of_day(context(spark, source_dir).dated_mart("hourly_performance"), ad_scope(spark, **scope))


def weekday_profile(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Per weekday totals with CTR, conversion rate, CPA and ROAS."""
    return reports.weekday_profile(context(spark, source_dir).dated_mart("hourly_performance"), ad_scope(spark, **scope))


def weekpart_comparison(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Weekend against weekday totals."""
    return reports.weekpart_comparison(context(spark, source_dir).dated_mart("hourly_performance"), ad_scope(spark, **scope))


def business_hours_comparison(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Business hours (8 to 19) against off-hours totals."""
    return reports.business_hours_comparison(context(spark, source_dir).dated_mart("hourly_performance"), ad_scope(spark, **scope))


def timing_matrix(spark: SparkSession, source_dir: str, days: int = 7, metric: str = "cost_eur", **scope) -> DataFrame:
    """Dense date x hour grid of one metric over the newest days of data."""
    ctx = context(spark, source_dir)
    return reports.timing_matrix(ctx.dated_mart("hourly_performance"), ad_scope(spark, **scope), ctx.settings.as_of, days, metric)


def budget_flags(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 250 campaign-days of the budget mart, flagged first, then newest, then costliest."""
    return reports.budget_flags(context(spark, source_dir).dated_mart("budget_exhaustion"), ad_scope(spark, **scope))


def zero_conv_campaigns(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 100 campaign names that spent with no conversions."""
    return reports.zero_conv_campaigns(context(spark, source_dir).dated_mart("campaign_daily"), ad_scope(spark, **scope))


def zero_conv_ad_groups(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 100 ad groups (by campaign and ad group name) that spent with no conversions."""
    return reports.zero_conv_ad_groups(context(spark, source_dir).dated_mart("ad_group_daily"), ad_scope(spark, **scope))


def zero_conv_keywords(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 100 keywords (by names, text and match type) that spent with no conversions."""
    return reports.zero_conv_keywords(context(spark, source_dir).dated_mart("keyword_daily"), ad_scope(spark, **scope))


def zero_conv_search_terms(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 100 search terms (with names and status) that spent with no conversions."""
    return reports.zero_conv_search_terms(context(spark, source_dir).dated_mart("search_terms_daily"), ad_scope(spark, **scope))


def campaign_delta(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 120 campaigns by value change against the previous period."""
    return reports.campaign_delta(context(spark, source_dir).dated_mart("campaign_daily"), ad_scope(spark, **scope))


def winners_losers(spark: SparkSession, source_dir: str, k: int = 20, **scope) -> DataFrame:
    """The 20 largest gains and 20 largest losses in conversion value over all campaigns."""
    comparison = reports.campaign_comparison(context(spark, source_dir).dated_mart("campaign_daily"), ad_scope(spark, **scope))
    return reports.winners_losers(comparison, k)


def campaign_concentration(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Per campaign name: spend and value with shares of the scope's totals."""
    return reports.campaign_concentration(context(spark, source_dir).dated_mart("campaign_daily"), ad_scope(spark, **scope))


def coverage_opportunities(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Converting search terms not yet added as keywords, by value."""
    return reports.coverage_opportunities(context(spark, source_dir).dated_mart("search_terms_daily"), ad_scope(spark, **scope))


def negative_candidates(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Search terms that spent at least 15 euro over 10+ clicks with no conversion."""
    return reports.negative_candidates(context(spark, source_dir).dated_mart("search_terms_daily"), ad_scope(spark, **scope))


def timing_highlights(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Per account: best hour and weekday by value then ROAS, and exhausted campaign-days."""
    ctx = context(spark, source_dir)
    return reports.timing_highlights(ctx.dated_mart("hourly_performance"), ctx.dated_mart("budget_exhaustion"), ad_scope(spark, **scope))


def daypart_summary(spark: SparkSession, source_dir: str, provided: dict[str, DataFrame] | None = None, **scope) -> DataFrame:
    """Per daypart (night, day): cost, conversions, value, CPA and ROAS of the scope."""
    ctx = context(spark, source_dir, provided=provided)
    return reports.daypart_summary(ctx.dated_mart("ad_group_daypart"), ad_scope(spark, **scope))


def daypart_ad_groups(spark: SparkSession, source_dir: str, provided: dict[str, DataFrame] | None = None, **scope) -> DataFrame:
    """Per campaign name, ad group name and daypart: totals, CPA and ROAS, top 250 by cost."""
    ctx = context(spark, source_dir, provided=provided)
    return reports.daypart_ad_groups(ctx.dated_mart("ad_group_daypart"), ctx.dated_mart("campaign_daily"), ad_scope(spark, **scope))


def ad_delta(spark: SparkSession, source_dir: str, provided: dict[str, DataFrame] | None = None, **scope) -> DataFrame:
    """Per ad: value and ROAS change against the previous period for ads that spent now, top 160."""
    ctx = context(spark, source_dir, provided=provided)
    return reports.ad_delta(ctx.dated_mart("ad_performance_daily"), ad_scope(spark, **scope))


def account_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts with data: first and last dates and account and client feature flags."""
    ctx = context(spark, source_dir)
    return reports.account_catalog(ctx.raw("ad_accounts"), ctx.mart("overview_daily"))


def account_scorecard(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Per account: period changes, issue counts, and efficiency and warning verdicts."""
    ctx = context(spark, source_dir)
    return reports.account_scorecard(
        ctx.dated_mart("overview_daily"), ctx.dated_mart("campaign_daily"), ctx.mart("keyword_audit"),
        ctx.dated_mart("budget_exhaustion"), ctx.dated_mart("alerts"), ctx.mart("auction_insights_monthly"), ad_scope(spark, **scope),
    )


# --- report-table operators ------------------------------------------------------------------

def regrain_trend(spark: SparkSession, source_dir: str, grain: str = "week", **scope) -> DataFrame:
    """The daily ad trend re-grained to Monday weeks or months."""
    return tables.regrain_trend(daily_trend(spark, source_dir, **scope), grain)


def align_periods(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Buckets of the current trend paired by position with those of the previous period."""
    s = ad_scope(spark, **scope)
    cd = context(spark, source_dir).mart("campaign_daily")
    return tables.align_periods(reports.daily_trend(cd, s), reports.daily_trend(cd, s.previous()))


def table_totals(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Totals row of the campaign table with ratios recomputed from sums."""
    return tables.table_totals(campaign_table(spark, source_dir, **scope))


def heatmap_intensity(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Colour intensity of each positive cell of the timing grid."""
    return tables.heatmap_intensity(timing_matrix(spark, source_dir, **params))


def filter_table(spark: SparkSession, source_dir: str, search: str | None = "a", regex: bool = False,
                 exclude: bool = False, equals=None, in_sets=None, bounds=None) -> DataFrame:
    """The account-day overview filtered like an interactive table (default: text search 'a', cost >= 1 EUR)."""
    bounds = bounds if bounds is not None else {"cost_eur": (1.0, None)}
    return tables.filter_table(context(spark, source_dir).mart("overview_daily"), search, regex, exclude, equals, in_sets, bounds)


def facet_values(spark: SparkSession, source_dir: str, facets: list[str] | None = None, selected=None) -> DataFrame:
    """Facet values of the account-day overview under the other facets' selections."""
    facets = facets or ["client_id", "account_name", "currency", "timezone"]
    return tables.facet_values(context(spark, source_dir).mart("overview_daily"), facets, selected)


def sort_table(spark: SparkSession, source_dir: str, key: str = "account_name", descending: bool = False) -> DataFrame:
    """The account-day overview in typed sort order (text ignoring case and accents)."""
    return tables.sort_table(context(spark, source_dir).mart("overview_daily"), key, descending)


# --- commerce ---------------------------------------------------------------------------

def _events(spark, source_dir):
    return context(spark, source_dir).raw("shop_item_events")


def channel_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel of every commerce event row."""
    return commerce.channel_of_events(_events(spark, source_dir))


def item_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per item over all history: best name, brand and category."""
    return commerce.item_catalog(_events(spark, source_dir))


def shop_summary(spark: SparkSession, source_dir: str, previous: bool = False, **scope) -> DataFrame:
    """Commerce headline of the scope."""
    return commerce.shop_summary(_events(spark, source_dir), shop_scope(spark, **scope), previous)


def shop_trend(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Per event date commerce totals."""
    return commerce.shop_trend(_events(spark, source_dir), shop_scope(spark, **scope))


def shop_sources(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 30 channel and source/medium pairs by revenue."""
    return commerce.shop_sources(_events(spark, source_dir), shop_scope(spark, **scope))


def shop_campaigns(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 30 channel and campaign pairs by revenue."""
    return commerce.shop_campaigns(_events(spark, source_dir), shop_scope(spark, **scope))


def top_products(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 30 products by revenue with catalog attributes."""
    ev = _events(spark, source_dir)
    return commerce.top_products(ev, commerce.item_catalog(ev), shop_scope(spark, **scope))


def channel_mix_monthly(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Month x channel revenue and orders with shares of the month."""
    return commerce.channel_mix_monthly(_events(spark, source_dir), shop_scope(spark, **scope))


def shop_hourly(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Per hour of day commerce totals."""
    return commerce.shop_hourly(_events(spark, source_dir), shop_scope(spark, **scope))


def shop_day_night(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Night against day commerce totals."""
    return commerce.shop_day_night(_events(spark, source_dir), shop_scope(spark, **scope))


def shop_matrix(spark: SparkSession, source_dir: str, metric: str = "revenue", **scope) -> DataFrame:
    """Dense date x hour grid of revenue or orders for the last 28 days of the scope."""
    return commerce.shop_matrix(spark, _events(spark, source_dir), shop_scope(spark, **scope), metric)


def funnel_by_channel(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Funnel totals and rates per channel."""
    return commerce.funnel_by_channel(_events(spark, source_dir), shop_scope(spark, **scope))


def funnel_by_source(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Funnel per channel and source/medium with views."""
    return commerce.funnel_by_source(_events(spark, source_dir), shop_scope(spark, **scope))


def funnel_by_entity(spark: SparkSession, source_dir: str, entity: str = "brand", **scope) -> DataFrame:
    """Funnel per catalog brand (or category) with views."""
    ev = _events(spark, source_dir)
    return commerce.funnel_by_entity(ev, commerce.item_catalog(ev), shop_scope(spark, **scope), entity)


def funnel_channel_category_brand(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Funnel per channel, catalog category and brand."""
    ev = _events(spark, source_dir)
    return commerce.funnel_channel_category_brand(ev, commerce.item_catalog(ev), shop_scope(spark, **scope))


def shop_impact(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Revenue and orders by driver (source/medium, campaign) x entity (item, category, brand)."""
    ev = _events(spark, source_dir)
    return commerce.shop_impact(ev, commerce.item_catalog(ev), shop_scope(spark, **scope))


def shop_highlights(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Commerce headline facts of the scope."""
    ev = _events(spark, source_dir)
    return commerce.shop_highlights(ev, commerce.item_catalog(ev), shop_scope(spark, **scope))


def regrain_shop_trend(spark: SparkSession, source_dir: str, grain: str = "week", **scope) -> DataFrame:
    """The daily commerce trend re-grained to Monday weeks or months."""
    return tables.regrain_shop_trend(shop_trend(spark, source_dir, **scope), grain)


# --- auction ----------------------------------------------------------------------------

def _auction(spark, source_dir):
    return context(spark, source_dir).raw("auction_shares")


def auction_rows(spark: SparkSession, source_dir: str, grain: str = "daily", date_from=None, date_to=None) -> DataFrame:
    """Auction share rows of one grain, with a common bucket date."""
    return auction.auction_rows(_auction(spark, source_dir), grain, date_from, date_to)


def auction_coverage(spark: SparkSession, source_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Date bounds of auction data and per-grain distinct counts within the range."""
    return auction.auction_coverage(_auction(spark, source_dir), date_from, date_to)


def competitor_stats(spark: SparkSession, source_dir: str, grain: str = "daily") -> DataFrame:
    """Per competitor domain: rows and mean impression share."""
    return auction.competitor_stats(auction_rows(spark, source_dir, grain))


def competitor_newcomers(spark: SparkSession, source_dir: str, grain: str = "weekly") -> DataFrame:
    """Competitors in the newest bucket absent from the previous observed one."""
    return auction.competitor_newcomers(auction_rows(spark, source_dir, grain))


def competitor_exits(spark: SparkSession, source_dir: str, grain: str = "weekly") -> DataFrame:
    """Competitors of the previous observed bucket gone from the newest one."""
    return auction.competitor_exits(auction_rows(spark, source_dir, grain))


def major_competitors(spark: SparkSession, source_dir: str, grain: str = "daily") -> DataFrame:
    """The most visible and the strongest competitor."""
    return auction.major_competitors(competitor_stats(spark, source_dir, grain))


def auction_trend(spark: SparkSession, source_dir: str, grain: str = "daily") -> DataFrame:
    """Per bucket: row count and mean of each share."""
    return auction.auction_trend(auction_rows(spark, source_dir, grain))


def competition(spark: SparkSession, source_dir: str, **scope) -> DataFrame:
    """Top 60 monthly competitor rows of the months the scope touches."""
    return auction.competition(context(spark, source_dir).mart("auction_insights_monthly"), ad_scope(spark, **scope))


# --- entitlements ---------------------------------------------------------------------------

def user_entitlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: role, admin flag, clients and accounts of active grants."""
    return access.user_entitlements(context(spark, source_dir).raw("app_grants"))


def visible_rows(spark: SparkSession, source_dir: str, email: str = "ana.k@agency.example") -> DataFrame:
    """The daily overview rows one user may see, denying by default."""
    ctx = context(spark, source_dir)
    rows = access.visible_rows(ctx.mart("overview_daily"), ctx.raw("app_grants"), email)
    return rows.select("client_id", "account_id", "report_date", "cost_eur", "clicks", "conversions")


def digest_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """One digest profile per chat id, admins first."""
    return access.digest_recipients(context(spark, source_dir).raw("app_grants"))


def health_digest(spark: SparkSession, source_dir: str, alert_days: int = 1) -> DataFrame:
    """Per digest recipient: accounts per freshness status, unhealthy accounts, recent alerts by type."""
    ctx = context(spark, source_dir)
    fresh = freshness.data_freshness(ctx.raw("ad_accounts"), ctx.mart("overview_daily"), ctx.settings.as_of)
    grants = ctx.raw("app_grants")
    return digest.health_digest(
        fresh, ctx.mart("alerts"), access.digest_recipients(grants), grants, ctx.settings.as_of_date_utc, alert_days
    )


def account_detail(spark: SparkSession, source_dir: str, severity: str = "high", page: int = 0) -> DataFrame:
    """Per account: its newest seven daily rows and one page of its recent alerts."""
    ctx = context(spark, source_dir)
    return digest.account_detail(ctx.mart("overview_daily"), ctx.mart("alerts"), ctx.settings.as_of_date_utc, severity, page)


# --- report windows and load audits -----------------------------------------------------------

def report_windows(spark: SparkSession, source_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Resolve report date requests (by default the exported ones) against the bounds of the ads, commerce and auction data."""
    ctx = context(spark, source_dir)
    overview = ctx.mart("overview_daily")
    families = (
        windows.family_bounds("ads", overview, "report_date")
        .unionByName(windows.family_bounds("shop", ctx.raw("shop_item_events").select(F.to_date("dateHourMinute").alias("d")), "d"))
        .unionByName(windows.family_bounds("auction", ctx.raw("auction_shares"), "date"))
    )
    if requests is None:
        no_text = F.lit(None).cast("string")
        requests = ctx.raw("report_requests").select(
            "request_id", F.col("report").alias("family"), no_text.alias("client_id"), no_text.alias("account_id"),
            F.nullif(F.col("preset"), F.lit("custom")).alias("preset"), "date_from", "date_to",
        )
    return windows.report_windows(requests, families, windows.account_bounds(overview))


def load_window_status(spark: SparkSession, source_dir: str, end_exclusive: dt.date | None = None, days: int = 30) -> DataFrame:
    """Per expected load date up to yesterday, the state of its most recently scheduled transfer run."""
    ctx = context(spark, source_dir)
    return loads.load_window_status(ctx.raw("load_ledger"), end_exclusive or ctx.settings.as_of_date_utc, days)


HISTORY_START, HISTORY_BOUNDARY = dt.date(2024, 1, 1), dt.date(2024, 6, 1)


def backfill_candidates(
    spark: SparkSession, source_dir: str, start: dt.date = HISTORY_START, boundary: dt.date = HISTORY_BOUNDARY
) -> DataFrame:
    """Dates before the boundary that a historical load may still submit, newest first."""
    ctx = context(spark, source_dir)
    return loads.backfill_candidates(ctx.raw("load_ledger"), start, boundary, ctx.settings.as_of)


def historical_load_run(
    spark: SparkSession, source_dir: str, start: dt.date = HISTORY_START, boundary: dt.date = HISTORY_BOUNDARY
) -> DataFrame:
    """One scheduler run: settle ended loads in the ledger, submit the next date, publish the ledger."""
    ctx = context(spark, source_dir)
    after = loads.historical_load_run(ctx.raw("load_ledger"), start, boundary, ctx.settings.as_of)
    return TableStore.for_run(spark, "load-ledger").publish(after, "load_ledger")


def keyed_upserts(
    spark: SparkSession, writes: list[tuple[str, DataFrame, DataFrame, list[str], str]], store: TableStore | None = None
) -> DataFrame:
    """Apply keyed writes, each (table name, target, changes, keys, mode), and publish the results.

    Each result is written as a new version of its table, so a failed run
    leaves the previous version in place. Returns one summary row per write.
    """
    store = store or TableStore.for_run(spark, "keyed-writes")
    summaries = []
    for name, target, changes, keys, mode in writes:
        written = store.publish(loads.keyed_write(target, changes, keys, mode), name)
        summary = loads.write_summary(target, changes, written, keys, mode)
        summaries.append(summary.select(F.lit(name).alias("table_name"), "*"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# --- data-quality checks -------------------------------------------------------------------

OVERVIEW_REQUIRED = ["client_id", "account_id", "account_name", "currency", "report_date", "cost_original", "cost_eur", "clicks", "impressions"]
STATUS_VALUES = ["ENABLED", "PAUSED", "REMOVED"]
SEARCH_TERM_STATUS_VALUES = ["NONE", "ADDED", "EXCLUDED", "ADDED_EXCLUDED"]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overview rows with NULL in required columns, naming them."""
    ov = context(spark, source_dir).mart("overview_daily")
    return checks.check_not_null(ov, OVERVIEW_REQUIRED, ["account_id", "report_date"])


def check_unique_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword-day grain keys of the keyword mart occurring more than once."""
    kd = context(spark, source_dir).mart("keyword_daily")
    return checks.check_unique_grain(kd, ["account_id", "campaign_id", "ad_group_id", "keyword_id", "report_date"])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status values in the raw exports outside their allowed sets."""
    ctx = context(spark, source_dir)
    parts = [
        checks.check_accepted_values(ctx.raw("campaign_snapshots"), "campaign_snapshots", "campaign_status", STATUS_VALUES),
        checks.check_accepted_values(ctx.raw("ad_group_snapshots"), "ad_group_snapshots", "ad_group_status", STATUS_VALUES),
        checks.check_accepted_values(ctx.raw("keyword_snapshots"), "keyword_snapshots", "ad_group_criterion_status", STATUS_VALUES),
        checks.check_accepted_values(ctx.raw("search_term_stats"), "search_term_stats", "search_term_view_status", SEARCH_TERM_STATUS_VALUES),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword mart keys with no row in the keyword dimension."""
    ctx = context(spark, source_dir)
    keys = ["account_id", "campaign_id", "ad_group_id", "keyword_id"]
    return checks.check_relationship(ctx.mart("keyword_daily"), dimensions.as_published(ctx.keyword_dim), keys)


def check_currency_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies of active accounts found in neither the feed nor the seed rates."""
    ctx = context(spark, source_dir)
    return checks.check_currency_coverage(ctx.raw("ad_accounts"), ctx.fx_rates, ctx.raw("fx_seed_rates"))


def check_fx_date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active account-days with activity but no euro rate, except before the currency's first rate."""
    ctx = context(spark, source_dir)
    return checks.check_fx_date_coverage(
        ctx.raw("campaign_hourly_stats"), ctx.raw("ad_accounts"), ctx.account_calendar, ctx.fx_rates, ctx.raw("fx_seed_rates")
    )


CONTRACT_MARTS = [
    "overview_daily", "overview_monthly", "campaign_daily", "ad_group_daily", "keyword_daily", "search_terms_daily",
    "hourly_performance", "budget_exhaustion", "keyword_audit", "alerts", "auction_insights_monthly",
]


FRESHNESS_MARTS = ["skipped_accounts", "data_freshness"]


def produced_mart(ctx: BuildContext, name: str) -> DataFrame:
    """A mart by name, those about freshness included."""
    if name == "skipped_accounts":
        return freshness.skipped_accounts(ctx.freshness, ctx.settings.as_of)
    if name == "data_freshness":
        return freshness.data_freshness(ctx.raw("ad_accounts"), ctx.mart("overview_daily"), ctx.settings.as_of)
    return ctx.mart(name)


def check_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the marts, as written, whose name or type differs from the declared schema.

    The marts that the session's store publishes are checked as they lie
    there; others are built and written first.
    """
    ctx = context(spark, source_dir)
    published, store = ctx.published_store, TableStore.for_run(spark, "contracts")
    ctx.build_only()
    schemas = {}
    for name in [*CONTRACT_MARTS, *FRESHNESS_MARTS]:
        path = published.latest_path(name) if published else None
        if path is None:
            path = store.write_version(produced_mart(ctx, name), name)
            ctx.use_published_mart(name, spark.read.parquet(path))
        schemas[name] = spark.read.parquet(path).drop(MONTH).schema
    return checks.contract_report(spark, schemas, MARTS)


# --- the daily build -------------------------------------------------------------------------

# Marts over exports that not every account set delivers: built when their raw tables are present.
OPTIONAL_MARTS = {
    "ad_group_daypart": ["ad_stats"],
    "ad_performance_daily": ["ad_stats", "ad_snapshots"],
    "budget_stats_daily": ["ad_stats"],
}


def daily_mart_build(
    spark: SparkSession,
    source_dir: str,
    store_root: str | None = None,
    provided: dict[str, DataFrame] | None = None,
    incremental: bool = True,
    new_from: dt.date | None = None,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """The whole daily build: rates, calendar, dimensions, gate, every mart, then checks and one release.

    Marts over optional exports (ad snapshots and statistics) are built when those tables are in the folder or ``provided``.
    ``thresholds`` are configured rows (client_id, threshold_key, threshold_value) for the audit and alert marts.

    When the store already holds published dimensions and ``incremental`` is
    set, each dimension is an incremental run: only snapshots of the
    lookback window are read and merged into the stored version; otherwise
    the dimensions are rebuilt from all snapshots. With ``new_from``, only
    statistics from that date on are read; the store adds the earlier ones.

    Every table is written and checked against its schema first, and each mart
    is built from the written copies of its inputs, so everything is computed
    once. The tables then go live together, unless a required column of the
    overview is NULL somewhere: the tables of the build before stay live then.
    Returns one row per table with its path, row count, failing rows of its
    check and whether it was released.
    """
    settings = Settings.for_session(spark)
    if thresholds is not None:
        settings = replace(settings, thresholds=thresholds_from(thresholds))
    ctx = context(spark, source_dir, settings, provided)
    ctx.build_only()
    store = TableStore(spark, store_root) if store_root else TableStore.for_run(spark, "daily-build")
    paths: dict[str, str] = {}
    built: dict[str, DataFrame] = {}

    def add(name: str, df: DataFrame) -> DataFrame:
        paths[name], built[name] = stage(ctx, name, df, store)
        return built[name]

    if new_from is not None:
        add_statistics(ctx, store, new_from)
    ctx.rates_before = store.read("fx_rates")  # a feed of a few days adds to the history
    ctx.use_published(fx_rates=add("fx_rates", ctx.fx_rates))
    ctx.use_published(currency_calendar=add("currency_calendar", ctx.currency_calendar))
    add("account_fx_daily", ctx.account_calendar)
    cutoff = ctx.settings.as_of_date_utc - dt.timedelta(days=ctx.settings.snapshot_lookback_days)
    for name, (latest, table, attribute) in ENTITIES.items():
        if not ctx.raw.has(table):
            continue
        state = store.read(name) if incremental else None
        snapshots = ctx.raw(table) if state is None else read_recent_snapshots(ctx.raw(table), cutoff)
        dim = add(name, dimensions.incremental_dimension(name, state, snapshots, latest))
        ctx.use_published(**{attribute: dimensions.from_published(dim)})
    ctx.use_published(freshness=add("account_freshness", ctx.freshness))
    optional = [name for name, needs in OPTIONAL_MARTS.items() if all(ctx.raw.has(n) for n in needs)]
    for name in [*CONTRACT_MARTS, *optional]:
        # Built only now, so it reads the written copies of the marts before it.
        ctx.use_published_mart(name, add(name, ctx.mart(name)))
    for name in FRESHNESS_MARTS:
        add(name, produced_mart(ctx, name))
    failing = {
        "overview_daily": checks.check_not_null(built["overview_daily"], OVERVIEW_REQUIRED, ["account_id", "report_date"]).count(),
        "keyword_daily": checks.count_repeated_keys(
            built["keyword_daily"], ["account_id", "campaign_id", "ad_group_id", "keyword_id", "report_date"]
        ),
    }
    released = failing["overview_daily"] == 0
    if released:
        store.release(paths)
    rows = [(name, paths[name], df.count(), failing.get(name, 0), released) for name, df in built.items()]
    return spark.createDataFrame(
        rows, "table_name string, path string, row_count bigint, failing_check_rows bigint, released boolean"
    )
