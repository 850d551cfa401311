"""Digests, account detail pages, creative text, dayparts and ad deltas on small frames.

Every frame here is made up for the test (accounts, grants, chat ids, ads and
alerts are invented), with NULLs, empty strings, repeated grants and ties.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlens.functions.scope import Scope
from spendlens.plans import access, digest, reports

D = dt.date


def _freshness(spark):
    return spark.createDataFrame(
        [
            ("c1", "a1", "Acc 1", D(2024, 6, 30), 30, "ok"),
            ("c1", "a2", "Acc 2", D(2024, 6, 20), 270, "error"),
            ("c2", "a3", "Acc 3", None, None, "backfilling"),
            ("c2", "a4", "Acc 4", D(2024, 6, 29), 50, "stale"),
        ],
        "client_id string, account_id string, account_name string, last_data_date date, hours_since_last_data bigint, freshness_status string",
    )


def _grants(spark):
    return spark.createDataFrame(
        [
            ("Boss@X.example ", "__all__", "__all__", "viewer", True, 10),
            ("ann@x.example", "c1", "a2", "viewer", True, 20),
            ("ann@x.example", "c1", "a2", "viewer", True, 20),
            ("ann@x.example", "c2", "__all__", "viewer", False, 20),
            ("bob@x.example", "c2", "__all__", "editor", True, 30),
            ("nobody@x.example", "c1", "__all__", "viewer", True, None),
        ],
        "email string, client_id string, account_id string, role string, is_active boolean, telegram_chat_id bigint",
    )


def _alerts(spark):
    return spark.createDataFrame(
        [
            ("c1", "a2", "Acc 2", D(2024, 6, 30), "keyword_issue", "medium", "k1"),
            ("c1", "a2", "Acc 2", D(2024, 6, 29), "budget_exhausted", "medium", "b1"),
            ("c1", "a2", "Acc 2", D(2024, 6, 20), "conversion_drop", "high", "old"),
            ("c2", "a4", "Acc 4", D(2024, 6, 30), "conversion_drop", "high", "d1"),
            ("c1", "a1", "Acc 1", D(2024, 6, 30), "keyword_issue", "medium", "k2"),
        ],
        "client_id string, account_id string, account_name string, report_date date, alert_type string, severity string, alert_message string",
    )


def test_health_digest_per_recipient(spark):
    grants = _grants(spark)
    out = digest.health_digest(_freshness(spark), _alerts(spark), access.digest_recipients(grants), grants, D(2024, 7, 1))
    got = {}
    for r in out.collect():
        got.setdefault(r["telegram_chat_id"], {}).setdefault(r["section"], {})[r["item"]] = (r["accounts"], r["alerts"])
    assert set(got) == {10, 20, 30}
    assert got[10]["status"] == {"ok": (1, None), "stale": (1, None), "error": (1, None), "backfilling": (1, None)}
    assert got[10]["account"] == {"a2": (None, 1), "a3": (None, 0), "a4": (None, 1)}
    # Recent means on or after 2024-06-30: the budget alert of the 29th is not counted.
    assert got[10]["alert"] == {"keyword_issue": (None, 2), "conversion_drop": (None, 1)}
    assert got[20]["status"] == {"ok": (0, None), "stale": (0, None), "error": (1, None), "backfilling": (0, None)}
    assert got[20]["account"] == {"a2": (None, 1)}
    assert got[20]["alert"] == {"keyword_issue": (None, 1)}
    assert got[30]["account"] == {"a3": (None, 0), "a4": (None, 1)}
    assert "alert" in got[30] and got[30]["alert"] == {"conversion_drop": (None, 1)}


def test_account_detail_pages_and_hidden_counts(spark):
    overview = spark.createDataFrame(
        [("c1", "a2", "Acc 2", D(2024, 6, d), float(d), d, d * 10, 1.0, 2.0, 0.1, 1.0, 1.0, 2.0) for d in range(1, 11)],
        "client_id string, account_id string, account_name string, report_date date, cost_eur double, clicks bigint, "
        "impressions bigint, conversions double, conversion_value_eur double, ctr double, cpc_eur double, cpa_eur double, roas double",
    )
    alerts = spark.createDataFrame(
        [("c1", "a2", "Acc 2", D(2024, 6, 30 - i % 5), "conversion_drop" if i % 2 else "keyword_issue", "high" if i % 3 else "medium", f"m{i:02d}") for i in range(45)],
        "client_id string, account_id string, account_name string, report_date date, alert_type string, severity string, alert_message string",
    )
    everything = alerts.collect()
    high = sorted(
        [a for a in everything if a["severity"] == "high"],
        key=lambda a: (-a["report_date"].toordinal(), a["severity"], a["alert_type"], a["alert_message"]),
    )
    for page in (0, 1, 2):
        out = digest.account_detail(overview, alerts, D(2024, 7, 1), "high", page).collect()
        daily = sorted((r for r in out if r["row_kind"] == "daily"), key=lambda r: r["position"])
        assert [r["report_date"] for r in daily] == [D(2024, 6, d) for d in range(10, 3, -1)]
        shown = sorted((r for r in out if r["row_kind"] == "alert"), key=lambda r: r["position"])
        assert [r["alert_message"] for r in shown] == [a["alert_message"] for a in high[page * 20:(page + 1) * 20]]
        assert all(r["alerts_matching"] == len(high) for r in out)
        assert all(r["alerts_hidden_by_severity"] == len(everything) - len(high) for r in out)
        assert all(r["alerts_after_page"] == max(len(high) - (page + 1) * 20, 0) for r in out)
    every = digest.account_detail(overview, alerts, D(2024, 7, 1), "all", 0).collect()
    assert sum(1 for r in every if r["row_kind"] == "alert") == 20
    assert all(r["alerts_hidden_by_severity"] == 0 for r in every)


def test_daypart_reports_and_ad_delta(spark):
    mart = spark.createDataFrame(
        [
            ("c1", "a1", "1", "AG", D(2024, 6, 2), "night", 2.0, 1, 10, 1.0, 4.0),
            ("c1", "a1", "1", "AG", D(2024, 6, 2), "day", 6.0, 3, 30, 0.0, 0.0),
            ("c1", "a1", "2", "AG", D(2024, 6, 3), "day", 2.0, 1, 10, 2.0, 8.0),
            ("c1", "a1", "2", "AG", D(2024, 5, 3), "day", 100.0, 1, 10, 2.0, 8.0),
        ],
        "client_id string, account_id string, campaign_id string, ad_group_name string, report_date date, daypart string, "
        "cost_eur double, clicks bigint, impressions bigint, conversions double, conversion_value_eur double",
    )
    scope = Scope(D(2024, 6, 1), D(2024, 6, 30))
    summary = {r["daypart"]: (r["cost_eur"], r["cpa_eur"], r["roas"]) for r in reports.daypart_summary(mart, scope).collect()}
    assert summary == {"night": (2.0, 2.0, 2.0), "day": (8.0, 4.0, 1.0)}
    campaigns = spark.createDataFrame(
        [("c1", "a1", "1", D(2024, 6, 1), "Old"), ("c1", "a1", "1", D(2024, 6, 2), "New"), ("c1", "a1", "2", D(2024, 6, 3), None)],
        "client_id string, account_id string, campaign_id string, report_date date, campaign_name string",
    )
    groups = [(r["campaign_name"], r["daypart"], r["cost_eur"]) for r in reports.daypart_ad_groups(mart, campaigns, scope).collect()]
    # Equal cost: more conversions first.
    assert groups == [("New", "day", 6.0), (None, "day", 2.0), ("New", "night", 2.0)]

    perf = spark.createDataFrame(
        [
            ("1", "C", "G", None, "Head", D(2024, 6, 5), 10.0, 1.0, 30.0),
            ("1", "C", "G", None, "Head", D(2024, 5, 5), 10.0, 1.0, 10.0),
            ("2", "C", "G", "", "Head", D(2024, 6, 5), 5.0, 0.0, 0.0),
            ("3", "C", "G", None, None, D(2024, 5, 5), 5.0, 1.0, 50.0),
            ("4", "C", "G", None, None, D(2024, 6, 6), None, 0.0, 1.0),
            ("5", "C", "G", None, None, D(2024, 6, 7), 1.0, 0.0, 0.0),
        ],
        "ad_id string, campaign_name string, ad_group_name string, ad_name string, headline_primary string, report_date date, "
        "cost_eur double, conversions double, conversion_value_eur double",
    ).withColumns({"client_id": F.lit("c1"), "account_id": F.lit("a1")})
    out = [(r["ad_id"], r["ad_label"], r["value_delta_eur"], r["roas_delta"]) for r in reports.ad_delta(perf, scope).collect()]
    assert out == [("1", "Head", 20.0, 2.0), ("2", "", 0.0, 0.0), ("5", "5", 0.0, 0.0)]
