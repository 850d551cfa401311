"""Builds of two days, thresholds, release checks, and rates loaded window by window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlens.plans import fx, jobs, releases
from spendlens.plans.schemas import DIMENSIONS

UTC = dt.timezone.utc


def test_equal_days_give_equal_builds(spark, data_root):
    day = dt.datetime(2024, 5, 31, 6, tzinfo=UTC)
    rows = releases.build_comparison(spark, f"{data_root}/sf0.001", day, day).collect()
    assert rows and {r["change"] for r in rows} == {"kept"}
    assert all(r["conversions_before"] == r["conversions_after"] for r in rows)


def test_current_thresholds_count_what_the_marts_flag(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = releases.threshold_impact(spark, folder).where("threshold_set = 'current'").agg(F.sum("keyword_issues")).first()[0]
    audit = jobs.keyword_audit(spark, folder, publish_table=False)
    assert got == audit.where("audit_reason <> 'ok'").count() > 0


def test_release_checks_always_name_every_check(spark, data_root):
    rows = releases.release_checks(spark, f"{data_root}/sf0.001").collect()
    assert len({r["check_name"] for r in rows}) == len(rows) == 15
    assert all(r["passed"] == (r["failing_rows"] == 0) for r in rows)


def test_a_lagging_currency_keeps_the_others_history(spark):
    # Made-up rates: A stops in January, B goes on.
    feed = spark.createDataFrame(
        [("A", "2024-01-05", "2"), ("B", "2024-01-05", "4"), ("B", "2024-02-20", "5"), ("B", "2024-03-01", "8")],
        "CURRENCY string, TIME_PERIOD string, OBS_VALUE string",
    )
    stored = spark.createDataFrame([], DIMENSIONS["fx_rates"])
    for today in (dt.date(2024, 1, 6), dt.date(2024, 3, 2), dt.date(2024, 3, 2)):
        run_ts = dt.datetime.combine(today, dt.time(), UTC)
        stored = fx.load_window_rates(stored, feed, run_ts, today)
    got = sorted((r["currency"], str(r["report_date"]), r["ecb_rate"]) for r in stored.collect())
    assert got == [("A", "2024-01-05", 2.0), ("B", "2024-01-05", 4.0), ("B", "2024-02-20", 5.0), ("B", "2024-03-01", 8.0)]
