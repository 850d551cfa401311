"""Jobs over whole builds: checks before a release, builds of two days compared, other thresholds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_zone
from spendlens.operators import checks
from spendlens.plans import dimensions, jobs, marts
from spendlens.plans.context import STORE_ROOT_SETTING, BuildContext
from spendlens.plans.settings import Settings, Thresholds, thresholds_from
from spendlens.plans.stored import ENTITIES, STATISTICS, share_sums
from spendlens.sources.store import TableStore

# --- checks before a release ---------------------------------------------------------

GRAIN_PARTS = ["transfer_source", "report_date", "search_term", "report_hour", "daypart"]
GRAIN_MARTS = [
    "ad_group_daily", "ad_performance_daily", "ad_group_daypart", "hourly_performance", "keyword_daily", "search_terms_daily",
]


def _grain(df: DataFrame) -> list[str]:
    """The key of a built table: all its ids and whatever else splits its rows."""
    return [c for c in df.columns if c.endswith("_id") or c in GRAIN_PARTS]


# Table whose grain is checked: the name it is stored under.
DIMENSION_TABLES = {"ad_group_latest": "ad_group_latest", "keyword_latest": "keyword_latest", "ad_latest_creative": "ad_latest"}
GRAIN_TABLES = [*GRAIN_MARTS, "account_fx_daily", *DIMENSION_TABLES]


def stage_build(ctx: BuildContext, store: TableStore, names: list[str]) -> tuple[dict[str, str], dict[str, DataFrame]]:
    """Write the tables of a release as versions that readers don't see yet: paths and written tables by name."""
    ctx.build_only()
    paths: dict[str, str] = {}
    built: dict[str, DataFrame] = {}
    for name in sorted(names, key=lambda n: n not in DIMENSION_TABLES):  # marts read the written dimensions
        if name in DIMENSION_TABLES:
            _, _, attribute = ENTITIES[DIMENSION_TABLES[name]]
            df = dimensions.as_published(getattr(ctx, attribute))
        else:
            df = ctx.account_calendar if name == "account_fx_daily" else ctx.mart(name)
        stored = DIMENSION_TABLES.get(name, name)
        paths[stored], built[name] = jobs.stage(ctx, stored, df, store)
        if name in DIMENSION_TABLES:
            ctx.use_published(**{attribute: dimensions.from_published(built[name])})
    return paths, built


def repeated_keys(built: dict[str, DataFrame]) -> dict[str, int]:
    """Per table of the release with a grain check: key values that occur more than once."""
    keys = {name: _grain(built[name]) for name in GRAIN_TABLES} | {"account_fx_daily": ["account_id", "report_date"]}
    return {name: checks.count_repeated_keys(built[name], keys[name]) for name in GRAIN_TABLES}


def release_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data check over one build: what fails, and whether the release passed it.

    The tables are written first and checked as written. Only when all checks
    pass are they published, so that a bad build leaves the versions before it in place.
    """
    ctx = jobs.context(spark, source_dir)
    root = spark.conf.get(STORE_ROOT_SETTING, None)
    store = TableStore(spark, root) if root else TableStore.for_run(spark, "release")
    paths, built = stage_build(ctx, store, ["overview_daily", *GRAIN_TABLES])
    counts = repeated_keys(built)
    others = {
        "check_not_null": checks.check_not_null(built["overview_daily"], jobs.OVERVIEW_REQUIRED, ["account_id", "report_date"]),
        "check_accepted_values": jobs.check_accepted_values(spark, source_dir),
        "check_relationship": checks.check_relationship(
            built["keyword_daily"], built["keyword_latest"], ["account_id", "campaign_id", "ad_group_id", "keyword_id"]
        ),
        "check_currency_coverage": jobs.check_currency_coverage(spark, source_dir),
        "check_fx_date_coverage": jobs.check_fx_date_coverage(spark, source_dir),
    }
    counts |= {name: rows.count() for name, rows in others.items()}
    if not any(counts.values()):
        store.release(paths)
    rows = [(name, n, n == 0) for name, n in counts.items()]
    return spark.createDataFrame(rows, "check_name string, failing_rows bigint, passed boolean")


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Read files in parts of 8 MB: stored sums take little room, but the mart rows that a task makes of them are wide."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8m")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


RELEASES = [dt.datetime(2024, month, 1, 6, tzinfo=dt.timezone.utc) for month in (3, 4, 5)]
RELEASED = (
    "release_ts timestamp, table_name string, failing_rows bigint, released boolean, live_release_ts timestamp, "
    "live_row_count bigint"
)


def gated_release(
    spark: SparkSession, source_dir: str, releases: list[dt.datetime] = RELEASES, store: TableStore | None = None
) -> DataFrame:
    """Successive releases of the report tables: what their checks found, and what readers see after each.

    A release is built for its instant, from statistics and snapshots dated
    before its day. All its tables are written and checked before any goes
    live. If no check fails they replace the live ones together, else those stay.
    The releases share the sums of their days, which are made once.
    """
    store = store or TableStore.for_run(spark, "gated-release")
    builds = [build_as_of(spark, source_dir, release_ts) for release_ts in releases]
    entities = [stage_build(ctx, store, [n for n in GRAIN_TABLES if n in DIMENSION_TABLES]) for ctx in builds]
    share_sums(builds, store, [n for n in GRAIN_TABLES if n in marts.SUMS])
    rows = []
    for release_ts, ctx, (paths, built) in zip(releases, builds, entities):
        with small_reads(spark):
            others = stage_build(ctx, store, [n for n in GRAIN_TABLES if n not in DIMENSION_TABLES])
        paths, built = paths | others[0], built | others[1]
        failing = repeated_keys(built)
        released = not any(failing.values())
        if released:
            store.release(paths, built_for=release_ts)
        for name in GRAIN_TABLES:
            live = store.latest(DIMENSION_TABLES.get(name, name))
            count = spark.read.schema(built[name].schema).parquet(live["path"]).count() if live else None
            rows.append((release_ts, name, failing[name], released, live["built_for"] if live else None, count))
    return spark.createDataFrame(rows, RELEASED)


# --- builds of two days ----------------------------------------------------------------

def build_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime, snapshots: bool = True) -> BuildContext:
    """A build for another instant, which sees only what is dated before its day in the report zone.

    This holds for all statistics, and for snapshots unless they are left whole.
    """
    ctx = jobs.context(spark, source_dir, replace(Settings.for_session(spark), as_of=as_of))
    ctx.build_only()
    today = date_in_zone(as_of, ctx.settings.report_zone)
    dated = {name: "segments_date" for name in STATISTICS}
    if snapshots:
        dated |= {table: "snapshot_date" for _, table, _ in ENTITIES.values()}
    for name, date_col in dated.items():
        if ctx.raw.has(name):
            ctx.raw.provide(name, ctx.raw(name).where(F.col(date_col) < F.lit(today)))
    return ctx


COMPARED = ["cost_eur", "conversions", "conversion_value_eur"]


def build_comparison(
    spark: SparkSession, source_dir: str,
    as_of_before: dt.datetime = dt.datetime(2024, 5, 31, 6, tzinfo=dt.timezone.utc), as_of_after: dt.datetime | None = None,
) -> DataFrame:
    """Monthly account figures as built on two days: added, dropped or kept months with both figures."""
    sides = {"before": as_of_before, "after": as_of_after or Settings.for_session(spark).as_of}
    monthly = {
        side: build_as_of(spark, source_dir, as_of, snapshots=False).mart("overview_monthly").select(
            "account_id", "report_month", F.lit(True).alias(f"_{side}"), *[F.col(c).alias(f"{c}_{side}") for c in COMPARED]
        )
        for side, as_of in sides.items()
    }
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "dropped").otherwise("kept")
    return monthly["before"].join(monthly["after"], ["account_id", "report_month"], "full").select(
        "account_id", "report_month", *[f"{c}_{side}" for c in COMPARED for side in sides], change.alias("change")
    )


# --- other thresholds --------------------------------------------------------------------

THRESHOLD_SETS = {
    "current": Thresholds(),
    "strict": Thresholds(1.0, 10, 7, 2, 10.0, 0.125),
    "loose": Thresholds(10.0, 50, 3, 5, 50.0, 0.5),
}
COUNTED = ["keyword_issues", "exhausted_days", "conversion_drops"]


def threshold_rows(spark: SparkSession, sets: dict[str, Thresholds]) -> DataFrame:
    """Named threshold sets as configuration rows."""
    rows = [(name, key, float(value)) for name, t in sets.items() for key, value in asdict(t).items()]
    return spark.createDataFrame(rows, "client_id string, threshold_key string, threshold_value double")


def threshold_impact(spark: SparkSession, source_dir: str, config: DataFrame | None = None) -> DataFrame:
    """Issues, exhausted days and conversion drops per account under each configured set of thresholds.

    ``config`` holds rows (client_id, threshold_key, threshold_value), one
    client_id per set. The keyword days and the daily overview behind the
    counts are written once and shared by all sets.
    """
    config = threshold_rows(spark, THRESHOLD_SETS) if config is None else config
    ctx = jobs.context(spark, source_dir)
    ctx.build_only()
    store = TableStore.for_run(spark, "thresholds")
    for name in ("keyword_day", "overview_daily"):
        ctx.use_published_mart(name, store.publish(ctx.mart(name), name))
    out = None
    for row in config.select("client_id").distinct().orderBy("client_id").collect():
        ctx.settings = replace(ctx.settings, thresholds=thresholds_from(config, row["client_id"]))
        found = {
            "keyword_issues": marts.build_keyword_audit(ctx).where(F.col("audit_reason") != "ok"),
            "exhausted_days": marts.build_budget_exhaustion(ctx).where("budget_exhausted_flag"),
            "conversion_drops": marts.build_conversion_drop_alerts(ctx),
        }
        rows = ctx.mart("overview_daily").select("account_id").distinct().withColumn("kind", F.lit(None).cast("string"))
        for kind, df in found.items():
            rows = rows.unionByName(df.select("account_id", F.lit(kind).alias("kind")))
        counts = rows.groupBy(F.lit(row["client_id"]).alias("threshold_set"), "account_id").agg(
            *[F.count_if(F.coalesce(F.col("kind") == kind, F.lit(False))).alias(kind) for kind in COUNTED]
        )
        out = counts if out is None else out.unionByName(counts)
    return out
