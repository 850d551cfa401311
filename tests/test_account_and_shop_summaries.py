"""Account scorecard and shop highlights on a few rows made up for these tests, with written answers."""

from __future__ import annotations

import datetime as dt

import pytest

from spendlens.functions.scope import Scope
from spendlens.plans import commerce, reports

D = dt.date
SCOPE = Scope(D(2024, 6, 11), D(2024, 6, 20))
KEYS = "client_id string, account_id string"


@pytest.fixture(scope="module")
def scorecard(spark):
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), f"{KEYS}, {schema}")

    a, b, c = ("c1", "a"), ("c1", "b"), ("c2", "c")
    days = "account_name string, report_date date, conversions double, conversion_value_eur double, cost_eur double"
    overview = table(
        days,
        (*a, "A", D(2024, 6, 11), 6.0, 60.0, 50.0), (*a, "A", D(2024, 6, 20), 3.0, 30.0, 50.0),  # ROAS 0.9
        (*a, "A", D(2024, 6, 1), 4.0, 100.0, 40.0), (*a, "A", D(2024, 6, 10), 2.0, 20.0, 60.0),  # ROAS 1.2
        (*a, "A", D(2024, 5, 31), 99.0, 99.0, 99.0), (*a, "A", D(2024, 6, 21), 99.0, 99.0, 99.0),  # outside both periods
        (*b, "B", D(2024, 6, 15), 5.0, 95.0, 100.0), (*b, "B", D(2024, 6, 5), 5.0, 100.0, 100.0),  # 5 % down: within the tolerance
        (*c, "C", D(2024, 6, 15), 1.0, 10.0, 5.0),  # nothing before
    )
    campaigns = table(
        "report_date date, campaign_id string",
        (*a, D(2024, 6, 11), "1"), (*a, D(2024, 6, 12), "1"), (*a, D(2024, 6, 12), "2"), (*a, D(2024, 6, 10), "3"),
    )
    audit = table(
        "report_date_start date, report_date_end date, audit_reason string",
        (*a, D(2024, 6, 20), D(2024, 7, 1), "no_conversions"), (*a, D(2024, 6, 1), D(2024, 6, 11), "no_conversions"),
        (*a, D(2024, 6, 12), D(2024, 6, 13), "ok"), (*a, D(2024, 6, 1), D(2024, 6, 10), "no_conversions"),
    )
    budget = table(
        "report_date date, budget_exhausted_flag boolean",
        (*a, D(2024, 6, 12), False), (*a, D(2024, 6, 13), None), (*c, D(2024, 6, 13), True), (*c, D(2024, 6, 14), False),
    )
    alerts = table("report_date date, severity string", (*a, D(2024, 6, 12), "medium"), (*b, D(2024, 6, 12), "high"), (*b, D(2024, 6, 13), "low"))
    auction = table(
        "report_month date, competitor_domain string, impression_share double",
        (*a, D(2024, 6, 1), "rival.example", 0.19), (*a, D(2024, 6, 1), " You ", 0.9), (*a, D(2024, 5, 1), "old.example", 0.8),
        (*a, D(2024, 6, 1), "odd.example", float("nan")), (*a, D(2024, 6, 1), None, 0.7),
    )
    out = reports.account_scorecard(overview, campaigns, audit, budget, alerts, auction, SCOPE)
    return {r["account_id"]: r.asDict() for r in out.collect()}


def test_scorecard_compares_with_the_period_before(scorecard):
    a, b, c = (scorecard[k] for k in "abc")
    assert (a["conversions"], a["previous_conversions"], a["conversions_change"]) == (9.0, 6.0, 0.5)
    assert (a["roas"], a["previous_roas"]) == (0.9, 1.2) and a["roas_change"] == pytest.approx(-0.25)
    assert [x["efficiency"] for x in (a, b, c)] == ["negative", "neutral", "neutral"]
    assert (c["previous_conversions"], c["conversions_change"], c["previous_roas"], c["roas_change"]) == (0.0, None, None, None)


def test_scorecard_counts_issues_of_the_scope_and_warns(scorecard):
    counts = ["campaigns", "flagged_keywords", "budget_flags", "alerts", "high_alerts", "top_competitor_share", "status"]
    got = {k: tuple(r[x] for x in counts) for k, r in scorecard.items()}
    assert got == {
        "a": (2, 2, 0, 1, 0, 0.19, "ok"), "b": (0, 0, 0, 2, 1, None, "warning"), "c": (0, 0, 1, 0, 0, None, "warning"),
    }


EVENT = (
    "dateHourMinute timestamp, sessionSourceMedium string, sessionCampaignName string, itemId string, itemName string, itemBrand string, "
    "itemCategory string, itemRevenue double, itemsViewed long, itemsAddedToCart long, itemsPurchased long, transactionId string"
)


def _sale(day: int, hour: int, source: str, campaign: str | None, item: str, revenue: float, order: str) -> tuple:
    return (dt.datetime(2024, 6, day, hour, 30), source, campaign, item, f"Name {item}", None, None, revenue, 1, 1, 1, order)


def test_shop_highlights_name_the_best_of_each_kind(spark):
    rows = [
        _sale(11, 3, "google / cpc", "spring", "i1", 70.0, "t1"), _sale(11, 3, "google / cpc", "spring", "i2", 30.0, "t1"),
        _sale(12, 14, "news / email", "summer", "i2", 20.0, "t2"), _sale(13, 14, "news / email", "summer", "i2", 25.0, "t3"),
        _sale(20, 15, "news / email", None, "i3", 15.0, "t4"),
        _sale(10, 9, "google / cpc", "spring", "i3", 200.0, "t5"), _sale(1, 9, "google / cpc", "spring", "i3", 120.0, "t6"),
        _sale(21, 9, "google / cpc", "spring", "i3", 999.0, "t7"),
    ]
    events = spark.createDataFrame(rows, EVENT)
    scope = commerce.ShopScope(SCOPE.date_from, SCOPE.date_to)
    got = {r["fact"]: tuple(r)[1:] for r in commerce.shop_highlights(events, commerce.item_catalog(events), scope).collect()}
    assert got == {
        "revenue_change": (None, 160.0, 320.0, -0.5), "orders_change": (None, 4.0, 2.0, 1.0),
        "top_source": ("google / cpc", 100.0, None, None), "top_campaign": ("spring", 100.0, None, None),
        "top_product": ("Name i2", 75.0, None, None),
        "best_hour_by_revenue": ("3", 100.0, None, None), "best_hour_by_orders": ("14", 2.0, None, None),
        "stronger_day_part": ("Night 00-06h", 100.0, None, None),
    }


def test_shop_highlights_of_an_empty_shop(spark):
    events = spark.createDataFrame([], EVENT)
    scope = commerce.ShopScope(SCOPE.date_from, SCOPE.date_to)
    got = {r["fact"]: r for r in commerce.shop_highlights(events, commerce.item_catalog(events), scope).collect()}
    assert (got["revenue_change"]["value"], got["revenue_change"]["change"]) == (0.0, None)
    assert all(r["label"] is None for r in got.values())
