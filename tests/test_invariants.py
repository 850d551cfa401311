"""Invariants over whole tables, and properties of the physical plans.

Run on the sf0.01 tables: months add up to days, shares add up to one, a
longer carry-forward never changes a rate the feed resolves, incremental
dimension runs are idempotent, reports plan without Python, and the rate
calendar never reads a fact table.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spendlens.plans import fx, jobs, reports
from spendlens.operators.checks import check_not_null


@pytest.fixture(scope="module")
def src(data_root):
    return f"{data_root}/sf0.01"


def test_months_add_up_to_days(spark, src):
    ctx = jobs.context(spark, src)
    days = ctx.mart("overview_daily").groupBy("account_id", F.trunc("report_date", "month").alias("m")).agg(
        F.sum("cost_original").alias("cost"), F.sum("clicks").alias("clicks"), F.sum("conversion_value_eur").alias("value")
    )
    months = ctx.mart("overview_monthly").select(
        "account_id", F.col("report_month").alias("m"), F.col("cost_original").alias("cost_m"),
        F.col("clicks").alias("clicks_m"), F.col("conversion_value_eur").alias("value_m"),
    )
    rows = days.join(months, ["account_id", "m"], "full").collect()
    assert rows
    for r in rows:
        assert r["clicks"] == r["clicks_m"]
        assert math.isclose(r["cost"], r["cost_m"], rel_tol=1e-9, abs_tol=1e-9)
        assert (r["value"] is None) == (r["value_m"] is None)
        if r["value"] is not None:
            assert math.isclose(r["value"], r["value_m"], rel_tol=1e-9, abs_tol=1e-9)


def test_shares_add_up_to_one(spark, src):
    ctx = jobs.context(spark, src)
    conc = reports.campaign_concentration(ctx.mart("campaign_daily"), jobs.ad_scope(spark))
    total = conc.agg(F.sum("cost_share"), F.sum("value_share")).first()
    assert math.isclose(total[0], 1.0, rel_tol=1e-9) and math.isclose(total[1], 1.0, rel_tol=1e-9)
    mix = jobs.channel_mix_monthly(spark, src)
    share_cols = [c for c in mix.columns if c.endswith("share")]
    assert share_cols
    for r in mix.groupBy("month").agg(*[F.sum(c).alias(c) for c in share_cols]).collect():
        for c in share_cols:
            if r[c] is not None:
                assert math.isclose(r[c], 1.0, rel_tol=1e-9), (r["month"], c)


def test_longer_carry_forward_keeps_feed_resolved_rates(spark, src):
    ctx = jobs.context(spark, src)
    s = ctx.settings
    seeds = ctx.raw("fx_seed_rates")
    short = fx.currency_calendar(ctx.fx_rates, seeds, s.fx_spine_start, s.fx_spine_end, 30)
    long = fx.currency_calendar(ctx.fx_rates, seeds, s.fx_spine_start, s.fx_spine_end, 90)
    fed = short.where(F.col("rate_source") == fx.FEED_SOURCE).alias("a").join(
        long.alias("b"), ["currency", "report_date"], "left"
    )
    changed = fed.where(
        ~F.col("a.eur_exchange_rate").eqNullSafe(F.col("b.eur_exchange_rate"))
        | ~F.col("a.rate_date").eqNullSafe(F.col("b.rate_date"))
    )
    assert fed.count() > 0 and changed.count() == 0
    # A longer carry only fills days: every day the short calendar answers, the long one answers too.
    assert long.count() >= short.count()


PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "name", ["overview_daily", "keyword_daily", "search_terms_daily", "alerts", "campaign_table", "shop_impact", "health_digest"]
)
def test_reports_plan_without_python(spark, src, name):
    fn = getattr(jobs, name)
    df = fn(spark, src, publish_table=False) if name in ("overview_daily", "keyword_daily", "search_terms_daily", "alerts") else fn(spark, src)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(p in plan for p in PYTHON_NODES)


def test_rate_calendar_reads_no_fact_table(spark, src):
    ctx = jobs.context(spark, src)
    plan = ctx.currency_calendar._jdf.queryExecution().executedPlan().toString()
    for fact in ("keyword_stats", "campaign_hourly_stats", "search_term_stats", "shop_item_events"):
        assert f"{fact}.parquet" not in plan
    assert "fx_feed.parquet" in plan


def test_not_null_check_scans_the_mart_once(spark, src):
    ctx = jobs.context(spark, src)
    daily = jobs.publish(ctx, "overview_daily", ctx.mart("overview_daily"))
    plan = check_not_null(daily, jobs.OVERVIEW_REQUIRED, ["account_id", "report_date"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
