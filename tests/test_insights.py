"""Phrases, blocked terms, changes and shop returns against plain versions; search terms here are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendlens.plans import insights, jobs

WORDS = ["red", "Shoes", "near", "me", "über", "42,", "sale"]
TERM = "account_id string, campaign_id string, ad_group_id string, search_term string, cost_eur double, clicks long, impressions long, conversions double, conversion_value_eur double"


def _terms(rng: random.Random, n: int) -> list[tuple]:
    spaces = [" ", "  ", " ", "　 "]
    rows = []
    for _ in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(0, 5))]
        text = "".join(w + rng.choice(spaces) for w in words)
        rows.append((rng.choice("ab"), "1", rng.choice("xy"), text, rng.choice([None, 1.5]), rng.randint(0, 3), 9, rng.choice([0.0, 2.0]), 4.0))
    return [*rows, ("a", "1", "x", None, 1.0, 1, 1, 1.0, 1.0), ("a", "1", "x", "long " * 3000, 1.0, 1, 1, 1.0, 1.0)]


def test_phrases_count_each_term_once(spark):
    rows = _terms(random.Random(1), 150)
    want = defaultdict(lambda: [set(), None, 0])
    for account, _, _, text, cost, clicks, *_ in rows:
        words = (text or "").lower().split()
        for p in {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}:
            found = want[account, p]
            found[0].add(" ".join(words))
            found[1] = found[1] if cost is None else (found[1] or 0) + cost
            found[2] += clicks
    got = insights.phrase_totals(spark.createDataFrame(rows, TERM)).collect()
    assert len(got) == len(want)
    for r in got:
        terms, cost, clicks = want[r["account_id"], r["phrase"]]
        assert (r["term_count"], r["cost_eur"], r["clicks"], r["word_count"]) == (len(terms), cost, clicks, r["phrase"].count(" ") + 1)


def test_a_keyword_blocks_what_its_match_type_says(spark):
    rng = random.Random(2)
    rows = _terms(rng, 150)
    keywords = [
        ("a" if i % 2 else "b", "1", rng.choice("xy"), str(i), " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 3))) + " ", rng.choice(["EXACT", "PHRASE", "BROAD"]))
        for i in range(60)
    ]
    keywords += keywords[:5]
    sold = defaultdict(float)
    for account, campaign, group, text, _, _, _, conversions, _ in rows:
        if text is not None:
            sold[account, campaign, group, tuple(text.lower().split())] += conversions
    want = set()
    for *ids, keyword, text, kind in keywords:
        k = text.lower().split()
        for (*at, term), conversions in sold.items():
            n = len(k)
            hit = {
                "EXACT": list(term) == k, "PHRASE": any(list(term[i : i + n]) == k for i in range(len(term) - n + 1)), "BROAD": set(k) <= set(term),
            }[kind]
            if k and at == ids and conversions > 0 and hit:
                want.add((*ids, keyword, " ".join(k), kind, " ".join(term)))
    schema = "account_id string, campaign_id string, ad_group_id string, keyword_id string, keyword_text string, match_type string"
    got = [tuple(r[:7]) for r in insights.blocked_terms(spark.createDataFrame(rows, TERM), spark.createDataFrame(keywords, schema)).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_results_around_a_change_are_those_of_its_days(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/campaign_hourly_stats.parquet").select(
        "transfer_source", "customer_id", "campaign_id", "segments_date", "metrics_conversions"
    ).collect()
    per_day = defaultdict(float)
    for source, account, campaign, day, conversions in rows:
        per_day[source, str(account), str(campaign), day] += conversions
    first, last = min(r[3] for r in rows), max(r[3] for r in rows)
    found = insights.change_impact(spark, folder).collect()
    assert found
    changes = defaultdict(list)
    for r in found:
        changes[r[:3]].append(r["change_date"])
    for r in found:
        day = r["change_date"]
        for side, offsets in (("before", range(-14, 0)), ("after", range(14))):
            days = [d for d in (day + dt.timedelta(days=n) for n in offsets) if first <= d <= last]
            assert r[f"days_{side}"] == len(days)
            assert r[f"conversions_{side}"] == pytest.approx(sum(per_day[(*r[:3], d)] for d in days))
        assert r["is_isolated"] == all(abs((d - day).days) >= 14 for d in changes[r[:3]] if d != day)
        assert (r["budget_before"], r["bidding_before"]) != (r["budget_after"], r["bidding_after"])


def test_shop_and_ads_keep_their_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = insights.campaign_shop_return(spark, folder)
    assert out.count() == out.select("report_date", "campaign").distinct().count()
    clicks, revenue = out.agg(F.sum("clicks"), F.sum("revenue")).first()
    assert clicks == jobs.ad_performance_daily(spark, folder, publish_table=False).agg(F.sum("clicks")).first()[0]
    events = spark.read.parquet(f"{folder}/shop_item_events.parquet")
    channel = jobs.channel_group(spark, folder).where("channel = 'Google Ads'").select("sessionSourceMedium").distinct()
    assert revenue == pytest.approx(events.join(channel, "sessionSourceMedium").agg(F.sum("itemRevenue")).first()[0])
