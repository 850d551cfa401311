"""What a build moves between tasks to write and check its tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlens.operators import checks
from spendlens.plans import releases
from spendlens.plans.jobs import context
from spendlens.plans.stored import share_sums
from spendlens.sources.raw import RAW_SCHEMAS
from spendlens.sources.store import TableStore


def test_finished_rows_are_written_by_the_tasks_that_made_them(spark, tmp_path):
    df = spark.range(0, 400, 1, 4).select("id", F.lit(dt.date(2024, 5, 1)).alias("day"))
    path, written = TableStore(spark, str(tmp_path)).stage(df, "t", partition_by={"month": F.trunc("day", "month")}, sort_by=["day"])
    files = {r["name"]: r["n"] for r in spark.read.parquet(path).groupBy(F.input_file_name().alias("name")).agg(F.count("*").alias("n")).collect()}
    assert sorted(files.values()) == [100] * 4 and written.count() == 400


def test_repeated_keys_are_counted_by_value(spark):
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "c"), (None, None), (None, None), ("d", "e")]
    df = spark.createDataFrame(rows, "x string, y string")
    assert checks.count_repeated_keys(df, ["x", "y"]) == checks.check_unique_grain(df, ["x", "y"]).count() == 2
    assert checks.count_repeated_keys(df.distinct(), ["x", "y"]) == 0


def test_builds_of_several_days_share_their_sums(spark, tmp_path):
    # Made-up exports: account 2 has no data after February, and the keyword's text changes in March.
    ids = {"transfer_source": "s", "campaign_id": 3, "ad_group_id": 4}
    keyword = ids | {"ad_group_criterion_criterion_id": 5}
    sums = {"metrics_cost_micros": 2_000_000, "metrics_clicks": 2, "metrics_impressions": 9, "metrics_conversions": 1.0, "metrics_conversions_value": 4.0}
    seen = [(1, dt.date(2024, 2, 28)), (1, dt.date(2024, 2, 28)), (1, dt.date(2024, 3, 31)), (2, dt.date(2024, 2, 29))]
    texts = [("old", dt.date(2024, 2, 1)), ("new", dt.date(2024, 3, 15))]
    dated = [{"customer_id": c, "segments_date": d} | sums for c, d in seen]
    rows = {
        "ad_accounts": [{"account_id": a, "client_id": "c", "account_name": a, "timezone": "UTC", "currency": "EUR", "is_active": True} for a in "12"],
        "fx_feed": [{"CURRENCY": "USD", "TIME_PERIOD": "2024-01-02", "OBS_VALUE": "1.1"}],
        "fx_seed_rates": [{"currency": "EUR", "valid_from": dt.date(2020, 1, 1), "eur_exchange_rate": 1.0}],
        "campaign_hourly_stats": [r | ids | {"segments_hour": 8} for r in dated],
        "keyword_stats": [r | keyword for r in dated],
        "campaign_snapshots": [ids | {"customer_id": 1, "snapshot_date": dt.date(2024, 2, 1), "campaign_name": "n"}],
        "ad_group_snapshots": [ids | {"customer_id": 1, "snapshot_date": dt.date(2024, 2, 1), "ad_group_name": "g"}],
        "keyword_snapshots": [
            keyword | {"customer_id": 1, "snapshot_date": d, "loaded_at": dt.datetime(d.year, d.month, d.day), "ad_group_criterion_keyword_text": t}
            for t, d in texts
        ],
    }
    for name, made in rows.items():
        spark.createDataFrame(made, RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    days = [dt.datetime(2024, m, 1, 6, tzinfo=dt.timezone.utc) for m in (3, 4)]
    plain, shared = ([releases.build_as_of(spark, str(tmp_path), day) for day in days] for _ in range(2))
    names = ["keyword_daily", "ad_group_daily", "hourly_performance"]
    share_sums(shared, TableStore(spark, f"{tmp_path}/store"), names)
    for name in names:
        for own, common in zip(plain, shared):
            assert sorted(map(repr, common.mart(name).collect())) == sorted(map(repr, own.mart(name).collect()))
            assert "segments_date" not in common.mart(name)._jdf.queryExecution().optimizedPlan().toString()  # no export is summed again
    found = [{(r["account_id"], r["keyword_text"], r["clicks"]) for r in ctx.mart("keyword_daily").collect()} for ctx in shared]
    assert found == [{("1", "old", 4), ("2", None, 2)}, {("1", "new", 4), ("1", "new", 2)}]
