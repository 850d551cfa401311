"""Spells of exclusion, periods of state, shards, and builds that add only new days.

Rows written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from spendlens.plans import freshness, history, incremental, inventory, jobs, releases
from spendlens.plans.settings import Settings
from spendlens.sources import shards
from spendlens.sources.raw import RAW_SCHEMAS
from spendlens.sources.store import TableStore

D, UTC = dt.date, dt.timezone.utc


def _run(day: int) -> dt.datetime:
    return dt.datetime(2024, 6, day, 6, tzinfo=UTC)


def test_many_runs_at_once_append_what_single_runs_do(spark, data_root):
    folder = f"{data_root}/sf0.001"
    accounts = spark.read.parquet(f"{folder}/ad_accounts.parquet")
    hourly = spark.read.parquet(f"{folder}/campaign_hourly_stats.parquet")
    runs = [_run(d) for d in (1, 20, 22, 25)]
    want = []
    for run in runs:
        known = hourly.where(F.col("segments_date") < F.lit(run.date()))
        gate = freshness.account_freshness(accounts, known, run, "Europe/Sofia")
        want += freshness.skipped_run_rows(freshness.skipped_accounts(gate, run), run).collect()
    got = history.skipped_rows_of_runs(accounts, hourly, runs, "Europe/Sofia").select(*want[0].__fields__).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_a_run_without_the_account_ends_its_spell(spark, tmp_path):
    named = {1: "ab", 2: "a", 3: "", 4: "b", 5: "ab"}
    rows = [(_run(d), x, f"client {d}", d) for d, accounts in named.items() for x in accounts or [freshness.NO_ACCOUNT]]
    made = spark.createDataFrame(rows, "run_ts timestamp, account_id string, client_id string, days_lag long").withColumns(
        {"account_name": F.lit("n"), "last_raw_date": F.lit(None).cast("date")}
    )
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):  # repeating runs changes nothing
        kept = store.append_runs(made.where(F.col("run_ts") <= F.lit(_run(3))), "runs", "run_ts")
        kept = store.append_runs(made, "runs", "run_ts")
    assert kept.count() == len(rows)
    got = {
        (r["account_id"], r["first_run_ts"].day, r["last_run_ts"].day, r["run_count"], r["client_id"], r["days_lag"], r["is_open"])
        for r in history.spells(kept).collect()
    }
    assert got == {
        ("a", 1, 2, 2, "client 2", 2, False), ("a", 5, 5, 1, "client 5", 5, True),
        ("b", 1, 1, 1, "client 1", 1, False), ("b", 4, 5, 2, "client 5", 5, True),
    }


def test_periods_of_unchanged_state(spark):
    rng = random.Random(4)
    rows = []
    for entity in range(12):
        for day in sorted(rng.sample(range(1, 29), 12)):
            for _ in range(rng.choice([1, 1, 2])):
                rows.append(("s", D(2024, 1, day), 1, entity, rng.choice(["x", "X", None]), rng.choice([None, 5]), _run(rng.randint(1, 3))))
    rows += rows[:30]
    schema = "transfer_source string, snapshot_date date, customer_id long, campaign_id long, name string, budget long, loaded_at timestamp"
    want = set()
    smallest = lambda v: (v is not None, v or "")
    for entity, mine in groupby(sorted(rows[:-30], key=lambda r: (r[3], r[1])), key=lambda r: r[3]):
        days = []
        for day, same in groupby(mine, key=lambda r: r[1]):
            same = list(same)
            newest = max(r[6] for r in same)
            days.append((day, min((r[4:6] for r in same if r[6] == newest), key=lambda s: (smallest(s[0]), smallest(s[1])))))
        periods = [list(g) for _, g in groupby(days, key=lambda d: d[1])]
        for k, p in enumerate(periods):
            before = periods[k - 1][0][1] if k else p[0][1]
            changed = tuple(n for n, i in (("budget", 1), ("name", 0)) if p[0][1][i] != before[i])
            want.add((entity, *p[0][1], p[0][0], p[-1][0], len(p), k == len(periods) - 1, changed))
    out = history.state_periods(spark.createDataFrame(rows, schema), "campaign_id").collect()
    got = [(r["campaign_id"], r["name"], r["budget"], *[tuple(r[c]) if c == "changed_columns" else r[c] for c in history.PERIOD]) for r in out]
    assert len(got) == len(want) and set(got) == want


def test_a_family_takes_its_own_shards_only(spark, tmp_path):
    source = "odd/næme 100%"
    sizes = {"Ad": 3, "AdGroup": 5, "AdStats": 7}
    for family, n in sizes.items():
        schema = RAW_SCHEMAS[shards.FAMILIES[family]]
        empty = spark.createDataFrame([], schema)
        rows = spark.range(n).select(F.col("id").alias("customer_id"), F.when(F.col("id") % 2 == 0, source).otherwise("north").alias("transfer_source"))
        shards.write_shards(empty.unionByName(rows, allowMissingColumns=True), str(tmp_path), family)
    for family, n in sizes.items():
        read = shards.read_family(spark, str(tmp_path), family)
        assert read.dtypes == spark.createDataFrame([], RAW_SCHEMAS[shards.FAMILIES[family]]).dtypes and read.count() == n
        assert {r["transfer_source"] for r in read.collect()} == {source, "north"}
    assert set(shards.read_families(spark, str(tmp_path))) == {shards.FAMILIES[f] for f in sizes}
    with pytest.raises(FileNotFoundError):
        shards.read_family(spark, str(tmp_path), "Keyword")


def test_no_row_is_lost_between_shards(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = defaultdict(int)
    for r in inventory.raw_export_inventory(spark, folder).collect():
        found[r["family"]] += r["row_count"]
    assert found == {f: spark.read.parquet(f"{folder}/{t}.parquet").count() for f, t in shards.FAMILIES.items()}


def test_every_account_is_listed_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {r["account_id"]: r for r in inventory.account_inventory(spark, folder).collect()}
    registered = {r["account_id"]: r for r in spark.read.parquet(f"{folder}/ad_accounts.parquet").collect()}
    spent = {str(r[0]): r[1] for r in spark.read.parquet(f"{folder}/campaign_hourly_stats.parquet").groupBy("customer_id").agg(F.sum("metrics_cost_micros")).collect()}
    assert registered.keys() | spent.keys() <= rows.keys()
    for i, r in rows.items():
        assert (r["status"] == "unregistered") == (i not in registered) == (r["auction_flag_wrong"] is None)
        assert r["cost_original"] == pytest.approx(spent.get(i, 0) / 1e6) and ("campaign_hourly_stats" in r["exports"]) == (i in spent)


def test_a_second_build_needs_only_new_statistics(spark, data_root):
    folder = f"{data_root}/sf0.001"
    settings = Settings()
    store = TableStore.for_run(spark, "two-builds")
    day = D(2024, 5, 31)
    first = releases.build_as_of(spark, folder, dt.datetime(2024, 5, 31, 6, tzinfo=UTC), snapshots=False)
    incremental.build_marts(first, store, incremental.FIRST_DATE)
    full = jobs.context(spark, folder)
    new = {n: full.raw(n).where(F.col("segments_date") >= F.lit(day)) for n in incremental.STATISTICS}
    for _ in range(2):  # repeating the build changes nothing
        second = jobs.context(spark, folder, replace(settings), new)
        marts = incremental.build_marts(second, store, day)
    full.build_only()
    for name in ("overview_daily", "keyword_daily", "ad_group_daypart"):
        sums = [F.count("*"), *[F.sum(c) for c in incremental.SUMMED]]
        key = ["account_id", "report_date"]
        got, want = ({r[:2]: r[2:] for r in df.groupBy(*key).agg(*sums).collect()} for df in (store.read(name), full.mart(name)))
        assert got.keys() == want.keys() and marts[name].count() == full.mart(name).count()
        for k in want:
            assert got[k] == pytest.approx(want[k]), (name, k)


def test_a_faulty_release_leaves_the_live_tables(spark, data_root, monkeypatch):
    monkeypatch.setattr(releases, "GRAIN_TABLES", ["account_fx_daily", "ad_group_latest", "hourly_performance"])
    found = iter([{}, {"hourly_performance": 2}, {}])
    clean = {"account_fx_daily": 0, "ad_group_latest": 0, "hourly_performance": 0}
    monkeypatch.setattr(releases, "repeated_keys", lambda built: clean | next(found))
    days = [dt.datetime(2024, m, 1, 6, tzinfo=UTC) for m in (3, 4, 5)]
    rows = releases.gated_release(spark, f"{data_root}/sf0.001", days).collect()
    live = {(r["release_ts"].month, r["released"], r["live_release_ts"].month) for r in rows}
    assert len(rows) == 9 and live == {(3, True, 3), (4, False, 3), (5, True, 5)}
    counts = {(r["release_ts"].month, r["table_name"]): r["live_row_count"] for r in rows}
    assert counts[3, "hourly_performance"] == counts[4, "hourly_performance"] < counts[5, "hourly_performance"]
