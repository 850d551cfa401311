"""Questions across marts: wording that wastes money, keywords that block sales, what changes and campaigns brought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import MICROS_PER_UNIT, daily_mart_measures, fact_sums, safe_div, shop_sums
from spendlens.functions.text import channel_group
from spendlens.operators.scalars import with_scalars
from spendlens.plans import dimensions, jobs, marts, staging
from spendlens.plans.commerce import event_date
from spendlens.plans.dimensions import CAMPAIGN_KEYS
from spendlens.plans.history import FAMILIES, state_periods

AMOUNTS = ["cost_eur", "clicks", "impressions", "conversions", "conversion_value_eur"]


def words_of_term(text: str | Column) -> Column:
    """Words in lower case between any Unicode white space; punctuation belongs to the word."""
    return F.array_remove(F.split(F.lower(text), r"(?U)\s+", -1), "")


def _plain(text: str) -> Column:
    return F.array_join(words_of_term(text), " ")


# --- phrases -----------------------------------------------------------------------------


def phrase_totals(terms: DataFrame, longest: int = 3) -> DataFrame:
    """Totals per account and phrase of up to ``longest`` successive words.

    ``terms`` has account_id, search_term and the amounts. Terms that differ
    only in case or spacing are summed first, so a phrase meets each term once;
    it counts once per term, however often it occurs there.
    """
    whole = terms.groupBy("account_id", _plain("search_term").alias("term")).agg(*[F.sum(c).alias(c) for c in AMOUNTS])
    words = whole.where("term <> ''").withColumn("words", F.split("term", " ", -1))

    def phrases(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.array_join(F.slice("words", i, n), " ").alias("phrase"), F.lit(n).cast("bigint").alias("word_count")))

    found = words.select("account_id", *AMOUNTS, F.explode(F.array_distinct(F.concat(*[phrases(n) for n in range(1, longest + 1)]))).alias("p"))
    totals = found.groupBy("account_id", "p.phrase", "p.word_count").agg(F.count("*").alias("term_count"), *[F.sum(c).alias(c) for c in AMOUNTS])
    return totals.select("*", safe_div("cost_eur", "conversions").alias("cpa_eur"), safe_div("conversion_value_eur", "cost_eur").alias("roas"))


def search_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per word and short phrase over all search terms."""
    return phrase_totals(jobs.context(spark, source_dir).mart("search_terms_daily"))


# --- negative keywords ---------------------------------------------------------------------

GROUP = ["account_id", "campaign_id", "ad_group_id"]


def blocked_terms(terms: DataFrame, keywords: DataFrame) -> DataFrame:
    """Converting search terms with each negative keyword of their ad group that blocks them.

    ``keywords`` has the ad group's ids, keyword_id, keyword_text and
    match_type. A blocked term contains every word of the keyword, so the two
    meet on the keyword's first word; then the match type decides.
    """
    summed = ["cost_eur", "clicks", "conversions", "conversion_value_eur"]
    sold = terms.groupBy(*GROUP, _plain("search_term").alias("search_term")).agg(*[F.sum(c).alias(c) for c in summed]).where("conversions > 0")
    by_word = sold.select("*", F.explode(F.array_distinct(F.split("search_term", " ", -1))).alias("word"))
    negative = keywords.select(*GROUP, "keyword_id", _plain("keyword_text").alias("keyword_text"), "match_type").distinct()
    negative = negative.where("keyword_text <> ''").withColumn("word", F.split("keyword_text", " ", -1)[0])
    padded = lambda c: F.concat(F.lit(" "), F.col(c), F.lit(" "))
    blocks = (
        F.when(F.col("match_type") == "EXACT", F.col("search_term") == F.col("keyword_text"))
        .when(F.col("match_type") == "PHRASE", padded("search_term").contains(padded("keyword_text")))
        .when(F.col("match_type") == "BROAD", F.size(F.array_except(F.split("keyword_text", " ", -1), F.split("search_term", " ", -1))) == 0)
    )
    return by_word.join(negative, [*GROUP, "word"]).where(blocks).select(*GROUP, "keyword_id", "keyword_text", "match_type", "search_term", *summed)


def negative_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative keywords that block search terms which brought conversions in the same ad group."""
    ctx = jobs.context(spark, source_dir)
    active = dimensions.as_published(ctx.keyword_dim).where("is_negative and keyword_status = 'ENABLED'")
    return blocked_terms(ctx.mart("search_terms_daily"), active)


# --- changes of budget and bidding -----------------------------------------------------------

CHANGES = {"campaign_budget_amount_micros": "budget", "campaign_bidding_strategy_type": "bidding"}
RESULTS = ["cost_eur", "conversions", "conversion_value_eur"]


def change_impact(spark: SparkSession, source_dir: str, window_days: int = 14) -> DataFrame:
    """What each change of a campaign's budget or bidding strategy was followed by.

    Results of the ``window_days`` before the change and from it on, cut to the
    dates that have statistics. Each change names the days it needs, which then
    join to the campaign's daily results; overlapping windows both count a day.
    """
    ctx = jobs.context(spark, source_dir)
    table, entity = FAMILIES["Campaign"]
    history = Window.partitionBy(*CAMPAIGN_KEYS).orderBy("valid_from")
    periods = state_periods(ctx.raw(table), entity).select(
        *CAMPAIGN_KEYS, F.col("valid_from").alias("change_date"), "changed_columns",
        *[f(c).alias(f"{a}_{side}") for c, a in CHANGES.items() for side, f in (("before", lambda c: F.lag(c).over(history)), ("after", F.col))],
    )
    changes = periods.where(F.arrays_overlap("changed_columns", F.array(*[F.lit(c) for c in CHANGES])))
    gap = lambda other: F.coalesce(F.abs(F.datediff("change_date", other.over(history.orderBy("change_date")))) >= window_days, F.lit(True))
    changes = changes.withColumn("is_isolated", gap(F.lag("change_date")) & gap(F.lead("change_date")))
    changes = changes.join(ctx.gate_side.select("customer_id"), "customer_id", "left_semi")

    facts = ctx.raw("campaign_hourly_stats")
    bounds = facts.agg(F.min("segments_date").alias("first"), F.max("segments_date").alias("last"))
    bounded = with_scalars(changes, bounds)
    edges = {"before": (F.date_sub("change_date", window_days), F.date_sub("change_date", 1)), "after": (F.col("change_date"), F.date_add("change_date", window_days - 1))}
    cut = {side: (F.greatest(a, F.col("first")), F.least(b, F.col("last"))) for side, (a, b) in edges.items()}
    length = {side: F.greatest(F.datediff(b, a) + 1, F.lit(0)).cast("bigint") for side, (a, b) in cut.items()}
    bounded = bounded.select("*", *[n.alias(f"days_{side}") for side, n in length.items()]).drop("first", "last")

    daily = marts.enrich_facts(ctx, staging.campaign_stats_daily(facts, with_ratios=False)).select(
        *CAMPAIGN_KEYS, "report_date", *daily_mart_measures(F.col("_rate"))
    ).select(*CAMPAIGN_KEYS, "report_date", *RESULTS)
    days = F.sequence(F.date_sub("change_date", window_days), F.date_add("change_date", window_days - 1))
    needed = changes.select(*CAMPAIGN_KEYS, "change_date", F.explode(days).alias("report_date"))
    after = F.col("report_date") >= F.col("change_date")
    sums = needed.join(daily, [*CAMPAIGN_KEYS, "report_date"]).groupBy(*CAMPAIGN_KEYS, "change_date").agg(
        *[F.count_if(when).alias(f"rows_{side}") for side, when in (("before", ~after), ("after", after))],
        *[F.sum(F.when(when, F.col(c))).alias(f"{c}_{side}") for c in RESULTS for side, when in (("before", ~after), ("after", after))],
    )
    out = bounded.join(sums, [*CAMPAIGN_KEYS, "change_date"], "left")
    amount = lambda c, side: F.when(F.coalesce(f"rows_{side}", F.lit(0)) == 0, 0.0).otherwise(F.col(f"{c}_{side}")).alias(f"{c}_{side}")
    sides = ("before", "after")
    return out.select(
        "transfer_source", F.col("customer_id").cast("string").alias("account_id"), F.col("campaign_id").cast("string").alias("campaign_id"),
        "change_date", *[(F.col(f"budget_{s}") / MICROS_PER_UNIT).alias(f"budget_{s}") for s in sides],
        *[f"bidding_{s}" for s in sides], *[f"days_{s}" for s in sides], *[amount(c, s) for c in RESULTS for s in sides], "is_isolated",
    )


# --- advertising against the shop --------------------------------------------------------------


def campaign_shop_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and campaign name, what its ads cost and what their visitors bought in the web shop.

    Both sides are summed to one row per day and name before they meet; a side
    without rows stays NULL.
    """
    ctx = jobs.context(spark, source_dir)
    name = lambda c: F.lower(F.trim(c)).alias("campaign")
    spent = ctx.raw("ad_stats").groupBy("customer_id", F.col("segments_date").alias("report_date"), name("campaign_name")).agg(*fact_sums())
    ads = marts.enrich_facts(ctx, spent).select("report_date", "campaign", *daily_mart_measures(F.col("_rate"))).groupBy("report_date", "campaign").agg(
        *[F.sum(c).alias(c) for c in ("cost_eur", "clicks", "conversion_value_eur")]
    )
    visits = ctx.raw("shop_item_events").where(channel_group("sessionSourceMedium") == "Google Ads")
    shop = visits.groupBy(event_date().alias("report_date"), name("sessionCampaignName")).agg(*shop_sums())
    return ads.join(shop.select("report_date", "campaign", "revenue", "orders"), ["report_date", "campaign"], "full").select(
        "report_date", "campaign", "cost_eur", "clicks", "conversion_value_eur", "revenue", "orders",
        safe_div("revenue", "cost_eur").alias("shop_roas"), safe_div("cost_eur", "orders").alias("cost_per_order"),
    )
