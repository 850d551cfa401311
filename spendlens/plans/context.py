"""A build context: the raw tables of one run and the frames derived from them.

Derived frames (stored rates, rate calendar, freshness gate, dimensions and
marts) are defined once per context and reused by every job of the run, so a
report that needs three marts plans each shared input once; Spark then
reuses identical exchanges within a query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.scope import MONTH
from spendlens.operators.broadcast import DEFAULT_MAX_ROWS, fits
from spendlens.plans import dimensions, fx, freshness
from spendlens.plans.settings import Settings
from spendlens.sources.raw import RawTables


STORE_ROOT_SETTING = "spendlens.store.root"


class BuildContext:
    """Raw inputs plus lazily defined shared results of one build."""

    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings or Settings()
        self.raw = RawTables(spark, source_dir)
        self.rates_before: DataFrame | None = None
        self.stored_sums: dict[str, DataFrame] = {}

    def build_only(self) -> None:
        """Build every mart from the raw tables, also when the session names a store of published ones."""
        self.__dict__["published_store"] = None

    # --- rates -----------------------------------------------------------
    @cached_property
    def fx_rates(self) -> DataFrame:
        """The stored feed-rate table after loading the feed into ``rates_before`` (nothing by default)."""
        return fx.refresh_rates(self.rates_before, self.raw("fx_feed"), self.settings.as_of)

    @cached_property
    def currency_calendar(self) -> DataFrame:
        s = self.settings
        return fx.currency_calendar(
            self.fx_rates, self.raw("fx_seed_rates"), s.fx_spine_start, s.fx_spine_end, s.fx_carry_days
        )

    @cached_property
    def account_calendar(self) -> DataFrame:
        return fx.account_calendar(self.raw("ad_accounts"), self.currency_calendar)

    @cached_property
    def latest_rates(self) -> DataFrame:
        return fx.latest_rates(self.fx_rates, self.raw("fx_seed_rates"))

    @cached_property
    def currency_count(self) -> int:
        return fx.currency_count(self.fx_rates, self.raw("fx_seed_rates"))

    @cached_property
    def rate_side(self) -> DataFrame:
        """The day-rate lookup as a join side, broadcast when currencies x days is checked small."""
        s = self.settings
        days = (s.fx_spine_end - s.fx_spine_start).days + 1
        return fx.rate_lookup(self.currency_calendar, broadcast=self.currency_count * days <= DEFAULT_MAX_ROWS)

    @cached_property
    def latest_rate_side(self) -> DataFrame:
        """The newest rate per currency as a join side (one row per currency, checked)."""
        side = self.latest_rates.select(
            F.col("currency").alias("_lr_currency"), F.col("eur_exchange_rate").alias("_latest_rate")
        )
        return F.broadcast(side) if self.currency_count <= DEFAULT_MAX_ROWS else side

    # --- freshness gate ----------------------------------------------------
    @cached_property
    def freshness(self) -> DataFrame:
        s = self.settings
        return freshness.account_freshness(
            self.raw("ad_accounts"), self.raw("campaign_hourly_stats"), s.as_of, s.report_zone, s.max_raw_lag_days
        )

    @cached_property
    def gate(self) -> DataFrame:
        """Active, healthy accounts with their attributes, keyed by bigint customer id.

        Only accounts whose text id is the canonical form of a customer id can
        match facts (the facts' id as text must equal it), so the key is the
        id parsed back and checked to print the same.
        """
        healthy = self.freshness.where(F.col("freshness_status") == freshness.HEALTHY).select("account_id")
        acc = self.raw("ad_accounts").where(F.col("is_active")).join(healthy, "account_id", "left_semi")
        cid = F.expr("try_cast(account_id AS BIGINT)")
        return acc.where(cid.cast("string") == F.col("account_id")).select(
            cid.alias("customer_id"),
            "client_id",
            "account_id",
            "account_name",
            "timezone",
            "currency",
        )

    @cached_property
    def gate_side(self) -> DataFrame:
        """The gate as a join side: broadcast when the account table is checked to be small.

        The gate holds at most one row per configured account, so the size
        check counts the account table (configuration, read in one small
        scan) instead of evaluating the gate twice.
        """
        return F.broadcast(self.gate) if fits(self.raw("ad_accounts")) else self.gate

    # --- dimensions --------------------------------------------------------
    @cached_property
    def campaign_dim(self) -> DataFrame:
        return dimensions.campaign_latest(self.raw("campaign_snapshots"))

    @cached_property
    def ad_group_dim(self) -> DataFrame:
        return dimensions.ad_group_latest(self.raw("ad_group_snapshots"))

    @cached_property
    def keyword_dim(self) -> DataFrame:
        return dimensions.keyword_latest(self.raw("keyword_snapshots"))

    @cached_property
    def ad_dim(self) -> DataFrame:
        return dimensions.ad_latest(self.raw("ad_snapshots"))

    # --- marts (defined in plans.marts, cached here) -----------------------
    @cached_property
    def published_store(self):
        """The store named by the session setting ``spendlens.store.root``, if any.

        When a daily build has published its marts there, reports read those
        tables instead of rebuilding marts from the raw exports.
        """
        from spendlens.sources.store import TableStore

        root = self.spark.conf.get(STORE_ROOT_SETTING, None)
        return TableStore(self.spark, root) if root else None

    def _mart(self, name: str) -> DataFrame:
        from spendlens.plans import marts

        cache = self.__dict__.setdefault("_marts", {})
        if name not in cache:
            stored = self.published_store.read(name) if self.published_store is not None else None
            cache[name] = stored if stored is not None else getattr(marts, f"build_{name}")(self)
        return cache[name]

    def mart(self, name: str) -> DataFrame:
        return self._mart(name).drop(MONTH)

    def dated_mart(self, name: str) -> DataFrame:
        """The mart for ``apply_scope``: a published one keeps the column that its folders are named by."""
        return self._mart(name)

    # --- reuse of published tables -----------------------------------------
    def use_published(self, **frames: DataFrame) -> None:
        """Replace shared inputs (rates, dimensions) by their published copies.

        Later marts then read the written tables, so each shared input is
        computed once per build and every mart's lineage starts at a table.
        """
        for name, df in frames.items():
            self.__dict__[name] = df
        if {"fx_rates", "currency_calendar"} & set(frames):
            for derived in ("rate_side", "latest_rate_side", "currency_count", "account_calendar"):
                if derived not in frames:
                    self.__dict__.pop(derived, None)
        if "freshness" in frames:
            self.__dict__.pop("gate", None)
            self.__dict__.pop("gate_side", None)

    def use_published_mart(self, name: str, df: DataFrame) -> None:
        """Let later marts and checks read a mart from its published copy."""
        self.__dict__.setdefault("_marts", {})[name] = df
