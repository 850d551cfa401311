"""Staging rollups against plain sums, and the configuration readers.

Every frame and file here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from spendlens.plans import fx, staging
from spendlens.plans.settings import Thresholds, pivot_thresholds, thresholds_from
from spendlens.sources.raw import load_config, read_external

D = dt.date

FACT_SCHEMA = (
    "transfer_source string, customer_id bigint, segments_date date, campaign_id bigint, ad_group_id bigint, "
    "ad_group_criterion_criterion_id bigint, segments_hour bigint, metrics_cost_micros bigint, metrics_clicks bigint, "
    "metrics_impressions bigint, metrics_conversions double, metrics_conversions_value double"
)
FACTS = [
    ("n", 1, D(2024, 1, 1), 10, 100, 1000, 0, 1_500_000, 3, 30, 0.5, 2.0),
    ("n", 1, D(2024, 1, 1), 10, 100, 1000, 0, 1_500_000, 3, 30, 0.5, 2.0),  # an exact repeat counts twice
    ("n", 1, D(2024, 1, 1), 10, 100, 1001, 5, 0, 0, 0, 0.0, None),
    ("s", 1, D(2024, 1, 1), 10, 100, 1000, 5, 250_000, 1, 0, 0.0, 0.0),
    ("n", 1, D(2024, 1, 2), 11, 101, 1002, 23, 2_000_000, 4, 8, 1.0, 8.0),
]


def _brute(keys):
    sums = defaultdict(lambda: [0, 0, 0, 0.0, None])
    for r in FACTS:
        row = dict(zip([c.split()[0] for c in FACT_SCHEMA.split(", ")], r))
        k = tuple(row[c] for c in keys)
        s = sums[k]
        s[0] += row["metrics_cost_micros"]
        s[1] += row["metrics_clicks"]
        s[2] += row["metrics_impressions"]
        s[3] += row["metrics_conversions"]
        v = row["metrics_conversions_value"]
        s[4] = s[4] if v is None else (v if s[4] is None else s[4] + v)
    return {k: (v[0] / 1e6, v[1], v[2], v[3], v[4]) for k, v in sums.items()}


@pytest.mark.parametrize(
    "fn, keys, out_keys",
    [
        (staging.account_stats_daily, ["transfer_source", "customer_id", "segments_date"], ["transfer_source", "customer_id", "report_date"]),
        (staging.campaign_stats_daily, ["transfer_source", "customer_id", "campaign_id", "segments_date"], ["transfer_source", "customer_id", "campaign_id", "report_date"]),
        (staging.campaign_stats_hourly, ["transfer_source", "campaign_id", "segments_date", "segments_hour"], ["transfer_source", "campaign_id", "report_date", "report_hour"]),
        (staging.ad_group_stats_daily, ["transfer_source", "ad_group_id", "segments_date"], ["transfer_source", "ad_group_id", "report_date"]),
        (staging.ad_group_stats_hourly, ["transfer_source", "ad_group_id", "segments_date", "segments_hour"], ["transfer_source", "ad_group_id", "report_date", "report_hour"]),
        (staging.keyword_stats_daily, ["transfer_source", "ad_group_criterion_criterion_id", "segments_date"], ["transfer_source", "keyword_id", "report_date"]),
    ],
)
def test_rollups_equal_plain_sums(spark, fn, keys, out_keys):
    df = spark.createDataFrame(FACTS, FACT_SCHEMA)
    out = fn(df).collect()
    measures = ["cost_original", "clicks", "impressions", "conversions", "conversion_value_original"]
    got = {tuple(r[c] for c in out_keys): tuple(r[m] for m in measures) for r in out}
    assert got == _brute(keys)
    if "ctr" in fn(df).columns:
        for r in out:
            assert r["ctr"] == (r["clicks"] / r["impressions"] if r["impressions"] else None)


def test_search_query_rollup_drops_missing_terms_and_reads_the_keyword_from_the_criterion(spark):
    rows = [
        ("n", 1, D(2024, 1, 1), 10, 100, "customers/1/adGroupCriteria/100~555", "shoes", 1_000_000, 1, 2, 0.0, 0.0),
        ("n", 1, D(2024, 1, 1), 10, 100, "customers/1/adGroupCriteria/100~555", "shoes", 1_000_000, 1, 2, 1.0, 5.0),
        ("n", 1, D(2024, 1, 1), 10, 100, None, "boots", 1, 0, 0, 0.0, 0.0),
        ("n", 1, D(2024, 1, 1), 10, 100, "customers/1/adGroupCriteria/100~556", None, 9, 9, 9, 9.0, 9.0),
    ]
    schema = (
        "transfer_source string, customer_id bigint, segments_date date, campaign_id bigint, ad_group_id bigint, "
        "segments_keyword_ad_group_criterion string, search_term_view_search_term string, metrics_cost_micros bigint, "
        "metrics_clicks bigint, metrics_impressions bigint, metrics_conversions double, metrics_conversions_value double"
    )
    out = {(r["keyword_id"], r["search_term"]): (r["cost_original"], r["conversions"])
           for r in staging.search_query_stats_daily(spark.createDataFrame(rows, schema)).collect()}
    assert out == {("555", "shoes"): (2.0, 1.0), (None, "boots"): (1e-6, 0.0)}


def test_thresholds_from_configuration_rows(spark):
    cfg = spark.createDataFrame(
        [
            ("default", "min_keyword_spend_eur", 4.5),
            ("default", "min_keyword_clicks", 30.0),
            ("other", "low_quality_score", 9.0),
            ("default", "unknown_key", 1.0),
        ],
        "client_id string, threshold_key string, threshold_value double",
    )
    wide = pivot_thresholds(cfg).first()
    assert wide["min_keyword_spend_eur"] == 4.5 and wide["low_quality_score"] is None
    t = thresholds_from(cfg)
    assert t == Thresholds(min_keyword_spend_eur=4.5, min_keyword_clicks=30)


def test_configuration_and_feed_files(spark, tmp_path):
    folder = tmp_path / "cfg"
    folder.mkdir()
    (folder / "ad_accounts.csv").write_text(
        "account_id,client_id,account_name,timezone,currency,is_active,has_auction_insights,has_ga4,notes\n"
        "123,cl_a,Shop A ,Europe/Sofia,BGN,true,,false,\n"
    )
    (folder / "fx_seed_rates.csv").write_text("currency,valid_from,eur_exchange_rate,rate_source,notes\nBGN,2020-01-01,0.511292,pegged,\n")
    (folder / "app_grants.csv").write_text("email,client_id,account_id,role,is_active,telegram_chat_id\na@x.example,__all__,__all__,admin,true,\n")
    cfg = load_config(spark, str(folder))
    acc = cfg["ad_accounts"].first()
    assert acc["is_active"] is True and acc["has_auction_insights"] is None and acc["account_name"] == "Shop A "
    assert cfg["fx_seed_rates"].first()["valid_from"] == D(2020, 1, 1)
    feed = tmp_path / "feed.csv"
    feed.write_text("CURRENCY,TIME_PERIOD,OBS_VALUE\nUSD, 2024-01-02 ,1.25\nUSD,2024-01-03,NaN\n,2024-01-03,1.0\n")
    parsed = fx.parse_fx_feed(spark, str(feed), dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)).collect()
    assert [(r["currency"], r["report_date"], r["ecb_rate"]) for r in parsed] == [("USD", D(2024, 1, 2), 1.25)]
    with pytest.raises(ValueError):
        read_external(spark, "erp_orders", str(tmp_path))
