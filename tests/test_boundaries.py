"""Boundary tests on small hand-built frames, including awkward rows.

Every frame here is made up for the test; the values are chosen so sums are
exact binary fractions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlens.functions.text import channel_group, collapse_single
from spendlens.operators.merge import merge_dimension, replace_date_range, upsert_rows
from spendlens.plans import access, auction, commerce, freshness, fx, reports
from spendlens.plans.commerce import ShopScope
from spendlens.functions.scope import Scope

D = dt.date
UTC = dt.timezone.utc


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_feed_parsing_drops_blank_nan_and_bad_rows(spark):
    feed = spark.createDataFrame(
        [
            (" USD ", " 2024-01-02 ", " 1.25 "),
            ("USD", "2024-01-02", "1.5"),
            ("", "2024-01-02", "1.0"),
            ("GBP", "2024-01-02", "NaN"),
            ("GBP", "2024-01-02", ""),
            ("GBP", "02/01/2024", "0.5"),
            ("GBP", "2024-01-03", "-2"),
            ("JPY", "2024-01-03", "160"),
        ],
        "CURRENCY string, TIME_PERIOD string, OBS_VALUE string",
    )
    out = fx.parse_feed(feed, dt.datetime(2024, 7, 1, 6, tzinfo=UTC))
    got = rows(out.select("currency", "report_date", "ecb_rate"), ["currency", "ecb_rate"])
    assert got == [("JPY", D(2024, 1, 3), 160.0), ("USD", D(2024, 1, 2), 1.25), ("USD", D(2024, 1, 2), 1.5)]
    assert out.where("currency = 'JPY'").first()["eur_exchange_rate"] == round(1 / 160, 15)


def test_rate_refresh_is_idempotent_and_keeps_rows_outside_the_batch(spark):
    schema = "currency string, report_date date, ecb_rate double"
    stored = spark.createDataFrame(
        [("USD", D(2024, 1, 1), 1.0), ("USD", D(2024, 1, 5), 2.0), ("GBP", D(2024, 1, 3), 0.5)], schema
    )
    batch = spark.createDataFrame([("USD", D(2024, 1, 4), 3.0), ("USD", D(2024, 1, 6), 4.0)], schema)
    once = replace_date_range(stored, batch)
    twice = replace_date_range(once, batch)
    want = [("GBP", D(2024, 1, 3), 0.5), ("USD", D(2024, 1, 1), 1.0), ("USD", D(2024, 1, 4), 3.0), ("USD", D(2024, 1, 6), 4.0)]
    assert rows(once, ["currency", "report_date"]) == want
    assert rows(twice, ["currency", "report_date"]) == want
    empty = batch.limit(0)
    assert rows(replace_date_range(stored, empty), ["currency", "report_date"]) == rows(stored, ["currency", "report_date"])


def test_pegged_rates_added_once(spark):
    rates = spark.createDataFrame(
        [("USD", D(2024, 1, 2), 1.1, 0.9, "ecb_daily", None)],
        "currency string, report_date date, ecb_rate double, eur_exchange_rate double, rate_source string, loaded_at timestamp",
    )
    once = fx.add_pegged_rates(rates)
    assert sorted(r["currency"] for r in once.collect()) == ["BGN", "EUR", "USD"]
    twice = fx.add_pegged_rates(once.withColumn("loaded_at", F.lit(None).cast("timestamp")))
    assert twice.count() == 3


def test_refresh_window_examples(spark):
    rates = spark.createDataFrame(
        [("AAA", D(2026, 8, 1)), ("BBB", D(2026, 6, 8)), ("CCC", D(2020, 1, 1))], "currency string, report_date date"
    )
    cur = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",)], "currency string")
    out = {r["currency"]: (r["start_date"], r["reason"]) for r in fx.refresh_window(rates, cur, D(2026, 8, 2)).collect()}
    assert out["AAA"] == (D(2026, 7, 26), "steady_state")
    assert out["BBB"] == (D(2026, 6, 6), "watermark_catchup")
    assert out["CCC"] == (D(2026, 8, 2) - dt.timedelta(days=400), "catchup_capped")
    assert out["DDD"] == (D(2026, 7, 26), "no_existing_rows")


def test_freshness_lag_example(spark):
    accounts = spark.createDataFrame(
        [("c", "1", "one", True), ("c", "2", "two", True), ("c", "3", "three", True), ("c", "4", "off", False)],
        "client_id string, account_id string, account_name string, is_active boolean",
    )
    hourly = spark.createDataFrame([(1, D(2026, 7, 29)), (2, D(2026, 7, 28))], "customer_id bigint, segments_date date")
    out = freshness.account_freshness(accounts, hourly, dt.datetime(2026, 8, 1, 3, 30, tzinfo=UTC), "Europe/Sofia")
    got = {r["account_id"]: (r["days_lag"], r["freshness_status"]) for r in out.collect()}
    assert got == {"1": (3, "healthy"), "2": (4, "stale"), "3": (None, "stale")}


def test_skipped_run_rows_sentinel(spark):
    empty = spark.createDataFrame(
        [], "client_id string, account_id string, account_name string, last_raw_date date, days_lag bigint"
    )
    out = freshness.skipped_run_rows(empty, dt.datetime(2024, 7, 1, 6, tzinfo=UTC)).collect()
    assert len(out) == 1 and out[0]["account_id"] == "__none__" and out[0]["client_id"] is None


def test_channel_groups(spark):
    df = spark.createDataFrame(
        [("Google / CPC",), ("(direct) / (none)",), ("(DIRECT) / (NONE)",), ("bing / Organic",), ("x / referral",),
         ("news / email",), (None,), ("google / cpc ",)],
        "sm string",
    )
    got = [r[0] for r in df.select(channel_group("sm")).collect()]
    assert got == ["Google Ads", "Direct", "Other", "Organic", "Referral", "Email", "Other", "Other"]


def test_collapse_single_value_or_multiple(spark):
    df = spark.createDataFrame(
        [("a", "X"), ("a", None), ("b", "X"), ("b", "Y"), ("c", None)], "k string, v string"
    )
    got = dict(rows(df.groupBy("k").agg(collapse_single("v").alias("v"))))
    assert got == {"a": "X", "b": "MULTIPLE", "c": "MULTIPLE"}


def test_merge_dimension_keeps_absent_keys_and_is_null_safe(spark):
    schema = "k1 string, k2 string, v string"
    state = spark.createDataFrame([("a", None, "old"), ("b", "x", "keep")], schema)
    batch = spark.createDataFrame([("a", None, "new"), ("c", "y", "added")], schema)
    once = merge_dimension(state, batch, ["k1", "k2"])
    twice = merge_dimension(once, batch, ["k1", "k2"])
    want = [("a", None, "new"), ("b", "x", "keep"), ("c", "y", "added")]
    assert rows(once, ["k1"]) == want
    assert rows(twice, ["k1"]) == want


def test_upsert_modes(spark):
    schema = "k string, v string"
    target = spark.createDataFrame([("a", "1"), ("b", "2")], schema)
    changes = spark.createDataFrame([("b", "20"), ("c", "30")], schema)
    assert rows(upsert_rows(target, changes, ["k"], "upsert"), ["k"]) == [("a", "1"), ("b", "20"), ("c", "30")]
    assert rows(upsert_rows(target, changes, ["k"], "insert_missing"), ["k"]) == [("a", "1"), ("b", "2"), ("c", "30")]
    assert rows(upsert_rows(target, changes, ["k"], "update_only"), ["k"]) == [("a", "1"), ("b", "20")]


def _events(spark, data):
    return spark.createDataFrame(
        data,
        "dateHourMinute timestamp_ntz, sessionSourceMedium string, sessionCampaignName string, transactionId string, "
        "itemId string, itemName string, itemBrand string, itemCategory string, itemsViewed bigint, "
        "itemsAddedToCart bigint, itemsPurchased bigint, itemRevenue double",
    )


def test_one_order_over_several_rows_counts_once(spark):
    t = dt.datetime(2024, 6, 10, 12, 0)
    ev = _events(spark, [
        (t, "google / cpc", "c", "T1", "i1", "A", None, None, 0, 0, 1, 10.0),
        (t, "google / cpc", "c", "T1", "i2", "B", None, None, 0, 0, 1, 5.0),
        (t, "google / cpc", "c", "T1", "i3", "C", None, None, 0, 0, 2, 2.5),
        (t, "google / cpc", "c", "(not set)", "i1", "A", None, None, 0, 0, 1, 4.0),
        (t, "google / cpc", "c", None, "i1", "A", None, None, 8, 2, 0, 0.0),
    ])
    s = commerce.shop_summary(ev, ShopScope(D(2024, 6, 3), D(2024, 6, 30))).first()
    assert s["orders"] == 1 and s["revenue"] == 21.5 and s["aov"] == 21.5
    assert s["view_to_order_rate"] == 1 / 8 and s["atc_to_order_rate"] == 0.5


def test_item_catalog_branches(spark):
    t = dt.datetime(2024, 6, 10, 12, 0)
    ev = _events(spark, [
        (t, "s", "c", None, "i1", "Shoe", "Acme", "Shoes", 5, 0, 0, 0.0),
        (t, "s", "c", None, "i1", "shoe ", "(not set)", "Boots", 1, 0, 1, 3.0),
        (t, "s", "c", None, "i2", "Hat", "Brim", " ", 1, 0, 0, 0.0),
        (t, "s", "c", None, "i2", "Hat", "Cap Co", None, 3, 0, 0, 0.0),
        (t, "s", "c", None, "i3", "Sock", None, "Socks", 1, 0, 0, 0.0),
        (t, "s", "c", None, "", "Blank", "X", "Y", 1, 0, 0, 0.0),
        (t, "s", "c", None, "i4", "  ", "X", "Y", 1, 0, 0, 0.0),
    ])
    got = {r["item_id"]: tuple(r)[1:] for r in commerce.item_catalog(ev).collect()}
    assert got == {
        "i1": ("shoe ", "Acme", "high", None, "missing"),
        "i2": ("Hat", "Cap Co", "derived_from_view_item", None, "missing"),
        "i3": ("Sock", None, "missing", "Socks", "ga4_single"),
    }


def test_shop_matrix_fills_orders_with_zero_and_revenue_with_null(spark):
    ev = _events(spark, [(dt.datetime(2024, 6, 29, 3, 0), "s", "c", "T", "i", "n", None, None, 0, 0, 1, 2.0)])
    scope = ShopScope(D(2024, 6, 28), D(2024, 6, 30))
    rev = rows(commerce.shop_matrix(spark, ev, scope, "revenue").select("event_date", "h03", "h04"), ["event_date"])
    orders = rows(commerce.shop_matrix(spark, ev, scope, "orders").select("event_date", "h03", "h04"), ["event_date"])
    assert rev == [(D(2024, 6, 28), None, None), (D(2024, 6, 29), 2.0, None), (D(2024, 6, 30), None, None)]
    assert orders == [(D(2024, 6, 28), 0.0, 0.0), (D(2024, 6, 29), 1.0, 0.0), (D(2024, 6, 30), 0.0, 0.0)]


def test_winners_losers_rank_the_uncut_comparison(spark):
    comp = spark.createDataFrame(
        [(str(i), f"c{i}", 0.0, 0.0, float(d), 1.0, None) for i, d in enumerate([5, -3, 5, 0, -7, 2])],
        "campaign_id string, campaign_name string, current_value_eur double, previous_value_eur double, "
        "value_delta double, current_cost_eur double, roas_delta double",
    )
    got = rows(reports.winners_losers(comp, k=2).select("side", "rank", "campaign_id"), ["side", "rank"])
    assert got == [("loser", 1, "4"), ("loser", 2, "1"), ("winner", 1, "0"), ("winner", 2, "2")]


def test_major_competitors_fall_back_without_shares(spark):
    stats = spark.createDataFrame([("b.com", 3, None), ("a.com", 3, None), ("c.com", 1, None)],
                                  "domain string, row_count bigint, mean_impr_share double")
    got = rows(auction.major_competitors(stats), ["kind"])
    assert got == [("most_visible", "a.com", 3, None), ("strongest", "a.com", 3, None)]


def test_competitor_newcomers_need_two_buckets(spark):
    schema = ("account_name string, customer_id string, bucket_date date, campaign_name string, "
              "display_url_domain string, search_impr_share double, search_overlap_rate double, search_outranking_share double")
    one = spark.createDataFrame([("a", "1", D(2024, 6, 3), "c", "x.com", 10.0, None, None)], schema)
    assert auction.competitor_newcomers(one).count() == 0
    two = spark.createDataFrame([
        ("a", "1", D(2024, 6, 3), "c", "x.com", 10.0, None, None),
        ("a", "1", D(2024, 6, 10), "c", " y.com ", float("nan"), None, None),
        ("a", "1", D(2024, 6, 10), "c", "y.com", 20.0, None, None),
        ("a", "1", D(2024, 6, 10), "c", "You", 50.0, None, None),
    ], schema)
    assert rows(auction.competitor_newcomers(two)) == [("y.com", D(2024, 6, 10), 20.0)]
    assert rows(auction.competitor_exits(two)) == [("x.com", D(2024, 6, 3), 10.0)]


def _grants(spark, data):
    return spark.createDataFrame(
        data, "email string, client_id string, account_id string, role string, is_active boolean, telegram_chat_id bigint"
    )


def test_visible_rows_deny_by_default_and_apply_every_grant(spark):
    # Addresses are made up for the test.
    grants = _grants(spark, [
        (" Ann@X.example ", "c1", "__all__", "viewer", True, 1),
        ("ann@x.example", "c2", "a21", "viewer", True, 1),
        ("ann@x.example", "c3", "__all__", "viewer", False, 1),
        ("boss@x.example", "__all__", "__all__", "viewer", True, None),
    ])
    data = spark.createDataFrame(
        [("c1", "a11"), ("c1", "a11"), ("c2", "a21"), ("c2", "a22"), ("c3", "a31")], "client_id string, account_id string"
    )
    assert sorted(rows(access.visible_rows(data, grants, "ANN@x.example"))) == [("c1", "a11"), ("c1", "a11"), ("c2", "a21")]
    assert access.visible_rows(data, grants, "boss@x.example").count() == 5
    assert access.visible_rows(data, grants, "nobody@x.example").count() == 0


def test_digest_recipients_prefer_admins(spark):
    # Addresses are made up for the test.
    grants = _grants(spark, [
        ("zed@x.example", "c1", "__all__", "admin", True, 7),
        ("amy@x.example", "c1", "a1", "viewer", True, 7),
        ("amy@x.example", "c1", "a1", "viewer", True, 7),
        ("bob@x.example", "c2", "a2", "editor", True, None),
    ])
    got = rows(access.digest_recipients(grants).select("telegram_chat_id", "email", "is_admin", "emails_sharing"))
    assert got == [(7, "zed@x.example", True, 2)]
    roles = dict(rows(access.user_entitlements(grants).select("email", "role")))
    assert roles == {"zed@x.example": "admin", "amy@x.example": "viewer", "bob@x.example": "editor"}


def test_kpi_period_change_counts_missing_as_zero(spark):
    ov = spark.createDataFrame(
        [("a", D(2024, 6, 5), 10.0, 4, 100, 1.0, 20.0, "EUR"), ("a", D(2024, 6, 6), 10.0, 4, 100, 1.0, 20.0, "EUR")],
        "account_id string, report_date date, cost_eur double, clicks bigint, impressions bigint, conversions double, "
        "conversion_value_eur double, currency string",
    ).withColumn("client_id", F.lit("c"))
    got = {r["metric"]: (r["current_value"], r["previous_value"], r["change"])
           for r in reports.kpi_period_change(ov, Scope(D(2024, 6, 1), D(2024, 6, 30))).collect()}
    assert got["cost_eur"] == (20.0, 0.0, None)
    assert got["roas"] == (2.0, 0.0, None)
