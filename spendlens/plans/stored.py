"""Statistics and dimensions that a store keeps between daily builds.

Statistics are stored as exported, without current names, euro rates or any
judgement of the account. So what is stored stays true when a campaign is
renamed, a rate arrives late or an account turns stale or healthy again; the
marts take these from the day of the build. They also sum the rows, so storing
them moves nothing between tasks.
"""

from __future__ import annotations

import datetime as dt
from copy import copy
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_zone, instant
from spendlens.operators.broadcast import bounded
from spendlens.plans import dimensions, marts
from spendlens.plans.context import BuildContext
from spendlens.plans.schemas import DIMENSIONS
from spendlens.sources.raw import RAW_SCHEMAS
from spendlens.sources.store import TableStore

STATISTICS = ["campaign_hourly_stats", "keyword_stats", "search_term_stats", "ad_stats"]
# Dimension: (how it is made, its snapshots, where a build keeps it).
ENTITIES = {
    "campaign_latest": (dimensions.campaign_latest, "campaign_snapshots", "campaign_dim"),
    "ad_group_latest": (dimensions.ad_group_latest, "ad_group_snapshots", "ad_group_dim"),
    "keyword_latest": (dimensions.keyword_latest, "keyword_snapshots", "keyword_dim"),
    "ad_latest": (dimensions.ad_latest, "ad_snapshots", "ad_dim"),
}


def add_statistics(ctx: BuildContext, store: TableStore, date_from: dt.date) -> None:
    """Store the statistics dated from ``date_from`` on and let the build read the stored tables.

    Statistics that were stored for these dates before are replaced, so a
    repeated or corrected delivery leaves no trace of the earlier one.
    """
    for name in STATISTICS:
        if ctx.raw.has(name):
            new = ctx.raw(name).where(F.col("segments_date") >= F.lit(date_from))
            store.append_dates(new, name, "segments_date", date_from)
            ctx.raw.provide(name, store.read_dates(name, "segments_date", RAW_SCHEMAS[name]))


def add_snapshots(ctx: BuildContext, store: TableStore, loaded_from: dt.datetime | None) -> dict[str, str]:
    """Bring the stored dimensions up to date; the new versions' paths by name, not yet released.

    Only snapshots loaded since ``loaded_from`` (the build before) are read: the
    newest load of an entity counts, so they replace its stored row whatever
    day they describe. Without stored dimensions all snapshots are read.
    """
    staged = {}
    for name, (latest, table, attribute) in ENTITIES.items():
        if not ctx.raw.has(table):
            continue
        state = store.read(name) if loaded_from else None
        snapshots = ctx.raw(table)
        if state is not None:
            snapshots = snapshots.where(F.col("loaded_at") >= instant(loaded_from))
        merged = dimensions.incremental_dimension(name, state, snapshots, latest)
        staged[name], written = store.stage(merged, name, DIMENSIONS.get(name))
        ctx.use_published(**{attribute: dimensions.from_published(written)})
    return staged


def share_sums(builds: list[BuildContext], store: TableStore, names: list[str]) -> None:
    """Sum the statistics behind the named marts once for builds of several days.

    A day's sums are the same in every build that sees the day. So they are
    made from the latest build's exports, for accounts that are healthy in any
    build, and stored with the ad or keyword text of each; a build then reads
    its days and its text, and moves nothing between tasks.
    """
    if not builds:
        return
    accounts = reduce(DataFrame.unionByName, [ctx.gate.withColumn("_build", F.lit(i)) for i, ctx in enumerate(builds)])
    _, accounts = store.stage(accounts, "healthy_accounts")
    for i, ctx in enumerate(builds):
        ctx.use_published(gate_side=bounded(accounts.where(F.col("_build") == i).drop("_build")))
    latest = max(builds, key=lambda ctx: ctx.settings.as_of)
    every = copy(latest)
    every.use_published(gate_side=bounded(accounts.select("customer_id").distinct()))
    for name in names:
        sums, text, keys = marts.SUMS[name]
        df = sums(every)
        columns = df.columns
        df = df.sortWithinPartitions(*columns[: columns.index("report_date") + 1])  # equal ids side by side take little room
        for i, ctx in enumerate(builds if text else []):
            of_build = text(ctx)
            values = F.struct(*[c for c in of_build.columns if c not in keys])
            df = df.join(of_build.select(*keys, values.alias(f"_text_{i}")), keys, "left")
        _, written = store.stage(df, f"{name}_sums")
        for i, ctx in enumerate(builds):
            today = date_in_zone(ctx.settings.as_of, ctx.settings.report_zone)
            seen = written.where(F.col("report_date") < F.lit(today))
            ctx.stored_sums[name] = seen.select(*columns, *([f"_text_{i}.*"] if text else []))
