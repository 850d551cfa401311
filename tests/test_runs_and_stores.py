"""Runs for other days, rates that keep their history, and what a store does with empty, broken and repeated input.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlens.operators.merge import upsert_rows
from spendlens.plans import auction, fx, jobs
from spendlens.plans.settings import AS_OF_SETTING, Settings
from spendlens.sources.store import TableStore

D = dt.date


@pytest.fixture
def as_of(spark):
    yield lambda text: spark.conf.set(AS_OF_SETTING, text)
    spark.conf.unset(AS_OF_SETTING)


def test_a_job_runs_for_the_day_that_the_session_names(spark, as_of, data_root):
    accounts = spark.createDataFrame(
        [("1", "c", "three days behind", "UTC", "EUR", True), ("2", "c", "four days behind", "UTC", "EUR", True)],
        "account_id string, client_id string, account_name string, timezone string, currency string, is_active boolean",
    )
    stats = spark.createDataFrame([(1, D(2026, 7, 29)), (2, D(2026, 7, 28))], "customer_id long, segments_date date")
    as_of("2026-08-01T03:30:00+00:00")
    made = {"ad_accounts": accounts, "campaign_hourly_stats": stats}
    full = {n: spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet").limit(0).unionByName(df, allowMissingColumns=True) for n, df in made.items()}
    ctx = jobs.context(spark, "unused", provided=full)
    assert {r["account_id"]: r["freshness_status"] for r in ctx.freshness.collect()} == {"1": "healthy", "2": "stale"}
    assert (jobs.ad_scope(spark).date_from, jobs.ad_scope(spark).date_to) == (D(2026, 7, 2), D(2026, 7, 31))
    as_of("2024-03-02")
    assert jobs.shop_scope(spark).date_to == D(2024, 3, 1)


def test_as_of_without_an_offset_is_utc(spark, as_of):
    as_of("2026-08-01T03:30:00")
    assert Settings.for_session(spark).as_of == dt.datetime(2026, 8, 1, 3, 30, tzinfo=dt.timezone.utc)


def test_a_short_feed_keeps_older_rates(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/fx_feed.parquet")
    as_of = Settings().as_of
    full = fx.refresh_rates(None, feed, as_of)
    last = full.agg(F.max("report_date")).first()[0]
    week = feed.where(F.expr("try_cast(trim(TIME_PERIOD) AS date)") > F.lit(last - dt.timedelta(days=7)))
    assert 0 < week.count() < feed.count()
    again = fx.refresh_rates(full, week, as_of)
    assert again.count() == full.count()
    assert fx.refresh_rates(full, feed.limit(0), as_of).count() == full.count()


def test_an_empty_partitioned_table_can_be_published(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "k string, report_date date")
    out = store.publish(empty, "alerts", partition_by={"month": F.date_format("report_date", "yyyy-MM")})
    assert out.columns == ["k", "report_date"] and out.count() == 0


def test_an_unreadable_pointer_table_is_an_error_not_an_empty_store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("rates") is None
    (tmp_path / "_published").mkdir()
    (tmp_path / "_published" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        store.read("rates")


def test_several_changes_for_one_key_give_one_row(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v long")
    changes = spark.createDataFrame([("a", 2), ("a", 5), ("b", 7), ("b", None)], "k string, v long")
    expected = {"upsert": {"a": 5, "b": 7}, "insert_missing": {"a": 1, "b": 7}, "update_only": {"a": 5}}
    for mode, table in expected.items():
        rows = upsert_rows(target, changes, ["k"], mode).collect()
        assert len(rows) == len(table) and {r["k"]: r["v"] for r in rows} == table, mode


def test_means_skip_infinite_shares(spark):
    rows = spark.createDataFrame([(0.2,), (0.4,), (float("inf"),), (float("nan"),), (None,)], "x double")
    assert rows.agg(F.avg(auction._finite("x"))).first()[0] == pytest.approx(0.3)


def test_run_histories_of_two_sources_stay_apart(spark, data_root):
    folders = [f"{data_root}/{f}" for f in ("sf0.001", "odd")]
    first = [sorted(map(tuple, jobs.skipped_run_state_append(spark, f).collect()), key=repr) for f in folders]
    again = [sorted(map(tuple, jobs.skipped_run_state_append(spark, f).collect()), key=repr) for f in folders]
    alone = [jobs.skipped_run_state_append(spark, f, TableStore.for_run(spark, "alone")).count() for f in folders]
    assert first == again and [len(rows) for rows in first] == alone


def test_a_dated_table_reads_each_date_from_its_newest_segment(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("spendlens.sources.store.SEGMENTS", 3)
    store = TableStore(spark, str(tmp_path))
    want = {}
    schema = "d date, v long"
    for v, first in enumerate([1, 10, 10, 5, 20, 12, 12]):
        rows = {D(2024, 1, d): v for d in range(first, 25)}
        want = {d: x for d, x in want.items() if d < D(2024, 1, first)} | rows
        store.append_dates(spark.createDataFrame(list(rows.items()), schema), "t", "d", D(2024, 1, first))
        got = store.read_dates("t", "d", spark.createDataFrame([], schema).schema).collect()
        assert len(got) == len(want) and dict(map(tuple, got)) == want


def test_a_release_shows_all_its_tables_or_none(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    old = spark.createDataFrame([(1,)], "v long")
    new = spark.createDataFrame([(2,)], "v long")
    store.release({name: store.stage(old, name)[0] for name in ("a", "b")})
    staged = {name: store.stage(new, name)[0] for name in ("a", "b")}
    assert [store.read(n).first()[0] for n in ("a", "b")] == [1, 1]
    pointers = len(list((tmp_path / "_published").glob("*.parquet")))
    store.release(staged)
    assert [store.read(n).first()[0] for n in ("a", "b")] == [2, 2]
    assert len(list((tmp_path / "_published").glob("*.parquet"))) == pointers + 1
