"""Web-shop (commerce) reports over raw item events.

Events are item rows per minute; an order is a distinct transaction id on a
row with purchases (see ``shop_sums``). Event time carries no zone and is used
as delivered. The item catalog is built once over all history and joined to
the scoped events; every report is one aggregation over the scoped scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import SHOP_COLUMNS, funnel_rates, safe_div, shop_sums
from spendlens.functions.text import blank_to_null, channel_group
from spendlens.operators.grids import hour_grid
from spendlens.operators.latest import first_of, nulls_last_text
from spendlens.operators.scalars import with_scalars



def event_date() -> Column:
    """The event's calendar date (event time carries no zone)."""
    return F.to_date("dateHourMinute")


def event_hour() -> Column:
    return F.hour("dateHourMinute").cast("bigint")


@dataclass(frozen=True)
class ShopScope:
    """Inclusive event-date range of a commerce report."""

    date_from: dt.date
    date_to: dt.date

    @property
    def days(self) -> int:
        return (self.date_to - self.date_from).days + 1

    def previous(self) -> "ShopScope":
        end = self.date_from - dt.timedelta(days=1)
        return replace(self, date_from=end - dt.timedelta(days=self.days - 1), date_to=end)

    def condition(self) -> Column:
        return event_date().between(F.lit(self.date_from), F.lit(self.date_to))


def scoped(events: DataFrame, scope: ShopScope, previous: bool = False) -> DataFrame:
    """Event rows of the scope (or of the previous period), with date, hour and channel."""
    s = scope.previous() if previous else scope
    return events.where(s.condition()).select(
        "*",
        event_date().alias("event_date"),
        event_hour().alias("hour"),
        channel_group("sessionSourceMedium").alias("channel"),
    )


def _with_aov() -> list[Column]:
    return [*SHOP_COLUMNS, safe_div("revenue", "orders").alias("aov")]


def _rollup(d: DataFrame, keys: list[Column | str]) -> DataFrame:
    return d.groupBy(*keys).agg(*shop_sums())


# --- classification and catalog -------------------------------------------------

def channel_of_events(events: DataFrame) -> DataFrame:
    """Every event row with its channel, repeats kept."""
    return events.select(
        F.col("dateHourMinute").alias("event_time"), "sessionSourceMedium",
        channel_group("sessionSourceMedium").alias("channel"),
    )


def item_catalog(events: DataFrame) -> DataFrame:
    """One record per item over all history: best name, brand and category.

    Each event counts for its name, its brand and its category; their totals
    are summed in one pass over the events and then compared per item. Name:
    most revenue, then views, purchases, smallest text. Brand: most views,
    purchases, revenue, smallest text; confidence 'high' for a single brand,
    'derived_from_view_item' for several, 'missing' for none. Category: the
    only one seen ('ga4_single'), else none ('missing'). Blank and
    '(not set)' brands and categories are ignored.
    """
    item_id, name = F.col("itemId"), F.col("itemName")
    valid = events.where(
        item_id.isNotNull() & (F.trim(item_id) != "") & name.isNotNull() & (F.trim(name) != "")
    )
    kinds = {"name": name, "brand": blank_to_null("itemBrand"), "category": blank_to_null("itemCategory")}
    labels = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in kinds.items()])
    totals = (
        valid.select(item_id.alias("item_id"), "itemRevenue", "itemsViewed", "itemsPurchased", F.explode(labels).alias("_l"))
        .where("_l.value is not null")
        .groupBy("item_id", "_l.kind", "_l.value")
        .agg(*[
            F.coalesce(F.sum(c), F.lit(0)).alias(a)
            for c, a in (("itemRevenue", "rev"), ("itemsViewed", "views"), ("itemsPurchased", "purch"))
        ])
    )

    def best(kind: str, *order: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(*[(-F.col(c)).alias(c) for c in order], "value")))["value"]

    out = totals.groupBy("item_id").agg(
        best("name", "rev", "views", "purch").alias("item_name"), best("brand", "views", "purch", "rev").alias("item_brand"),
        best("category").alias("_c"), F.count_if(F.col("kind") == "brand").alias("_nb"), F.count_if(F.col("kind") == "category").alias("_nc"),
    )
    confidence = (
        F.when(F.col("_nb") == 1, "high").when(F.col("_nb") > 1, "derived_from_view_item").otherwise("missing")
    )
    single = F.col("_nc") == 1
    return out.select(
        "item_id", "item_name", "item_brand", confidence.alias("brand_confidence"),
        F.when(single, F.col("_c")).alias("item_category"),
        F.when(single, "ga4_single").otherwise("missing").alias("category_source"),
    )


def _with_catalog(d: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Scoped rows with the catalog's name, brand and category of their item."""
    cat = catalog.select(
        F.col("item_id").alias("_item_id"),
        F.col("item_name").alias("catalog_name"),
        F.col("item_brand").alias("catalog_brand"),
        F.col("item_category").alias("catalog_category"),
    )
    return d.join(cat, d["itemId"] == cat["_item_id"], how)


# --- summaries -------------------------------------------------------------------

def shop_summary(events: DataFrame, scope: ShopScope, previous: bool = False) -> DataFrame:
    """One row: data range, sums, distinct orders, order value and conversion rates."""
    d = scoped(events, scope, previous)
    agg = d.agg(F.min("event_date").alias("date_from"), F.max("event_date").alias("date_to"), *shop_sums())
    return agg.select(
        "date_from", "date_to", *_with_aov(),
        safe_div("orders", "items_viewed").alias("view_to_order_rate"),
        safe_div("orders", "items_added_to_cart").alias("atc_to_order_rate"),
    )


def shop_trend(events: DataFrame, scope: ShopScope) -> DataFrame:
    """Per event date: sums, distinct orders and order value."""
    return _rollup(scoped(events, scope), ["event_date"]).select("event_date", *_with_aov())


def _top(df: DataFrame, keys: list[str], limit: int) -> DataFrame:
    return df.orderBy(
        F.col("revenue").desc_nulls_last(), F.col("orders").desc(), *[F.col(k).asc_nulls_first() for k in keys]
    ).limit(limit)


def shop_sources(events: DataFrame, scope: ShopScope, limit: int = 30) -> DataFrame:
    """Top channel and source/medium pairs by revenue."""
    agg = _rollup(scoped(events, scope), ["channel", F.col("sessionSourceMedium").alias("source_medium")])
    return _top(agg.select("channel", "source_medium", *_with_aov()), ["channel", "source_medium"], limit)


def shop_campaigns(events: DataFrame, scope: ShopScope, limit: int = 30) -> DataFrame:
    """Top channel and campaign pairs by revenue."""
    agg = _rollup(scoped(events, scope), ["channel", F.col("sessionCampaignName").alias("campaign_name")])
    return _top(agg.select("channel", "campaign_name", *_with_aov()), ["channel", "campaign_name"], limit)


def top_products(events: DataFrame, catalog: DataFrame, scope: ShopScope, limit: int = 30) -> DataFrame:
    """Top products by revenue (item id, or name when the id is NULL) with catalog attributes.

    The catalog join runs after the aggregation and the cut, on 30 rows.
    """
    key = F.coalesce(F.col("itemId"), F.col("itemName")).alias("product_key")
    agg = _rollup(scoped(events, scope), [key]).select("product_key", *_with_aov())
    top = _top(agg, ["product_key"], limit)
    cat = catalog.select(F.col("item_id").alias("product_key"), "item_name", "item_brand", "item_category")
    out = _top(top.join(cat, "product_key", "left"), ["product_key"], limit)  # a join doesn't keep the order
    return out.select("product_key", "item_name", "item_brand", "item_category", *_with_aov())


def channel_mix_monthly(events: DataFrame, scope: ShopScope) -> DataFrame:
    """Month x channel revenue and orders with each channel's share of the month."""
    d = scoped(events, scope)
    agg = d.groupBy(F.trunc("event_date", "month").alias("month"), "channel").agg(
        F.sum("itemRevenue").alias("revenue"), shop_sums()[-1]
    )
    month = Window.partitionBy("month")
    return agg.select(
        "month", "channel", "revenue", "orders",
        safe_div(F.col("revenue"), F.sum("revenue").over(month)).alias("revenue_share"),
        safe_div(F.col("orders"), F.sum("orders").over(month)).alias("order_share"),
    )


def shop_hourly(events: DataFrame, scope: ShopScope) -> DataFrame:
    """Per hour of day: sums, distinct orders and order value."""
    return _rollup(scoped(events, scope), ["hour"]).select("hour", *_with_aov())


def shop_day_night(events: DataFrame, scope: ShopScope, last_night_hour: int = 6) -> DataFrame:
    """Night (hours 0..6) against day (7..23) totals."""
    seg = F.when(F.col("hour") <= last_night_hour, "Night 00-06h").otherwise("Day 07-23h").alias("segment")
    return _rollup(scoped(events, scope), [seg]).select("segment", *_with_aov())


def shop_matrix(spark, events: DataFrame, scope: ShopScope, metric: str = "revenue", days: int = 28) -> DataFrame:
    """Dense event date x hour grid for the last 28 days inside the scope.

    Empty revenue cells are NULL; empty order cells are 0.
    """
    if metric not in ("revenue", "orders"):
        raise ValueError("metric must be 'revenue' or 'orders'")
    start = max(scope.date_from, scope.date_to - dt.timedelta(days=days - 1))
    window = ShopScope(start, scope.date_to)
    sums = shop_sums()
    value = sums[0] if metric == "revenue" else sums[-1]
    cells = scoped(events, window).groupBy("event_date", "hour").agg(value.alias("value"))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(scope.date_to))).alias("event_date"))
    fill = F.lit(0.0) if metric == "orders" else None
    return hour_grid(cells, spine, "event_date", fill)


# --- funnels -------------------------------------------------------------------------

def _funnel(d: DataFrame, keys: list[Column | str], names: list[str], views_only: bool) -> DataFrame:
    agg = d.groupBy(*keys).agg(*shop_sums())
    if views_only:
        agg = agg.where(F.col("items_viewed") > 0)
    return agg.select(*names, *SHOP_COLUMNS, *funnel_rates())


def funnel_by_channel(events: DataFrame, scope: ShopScope) -> DataFrame:
    """Per channel: view, cart and order totals with funnel rates (ratios of totals)."""
    return _funnel(scoped(events, scope), ["channel"], ["channel"], views_only=False)


def funnel_by_source(events: DataFrame, scope: ShopScope) -> DataFrame:
    """Funnel per channel and source/medium, for pairs with views."""
    keys = ["channel", F.col("sessionSourceMedium").alias("source_medium")]
    return _funnel(scoped(events, scope), keys, ["channel", "source_medium"], views_only=True)


def funnel_by_entity(events: DataFrame, catalog: DataFrame, scope: ShopScope, entity: str = "brand") -> DataFrame:
    """Funnel per catalog brand or category, for values with views."""
    col = {"brand": "catalog_brand", "category": "catalog_category"}[entity]
    d = _with_catalog(scoped(events, scope), catalog).where(F.col(col).isNotNull())
    return _funnel(d, [F.col(col).alias("entity_value")], ["entity_value"], views_only=True)


def funnel_channel_category_brand(events: DataFrame, catalog: DataFrame, scope: ShopScope) -> DataFrame:
    """Funnel per channel, catalog category and catalog brand, both known."""
    d = _with_catalog(scoped(events, scope), catalog).where(
        F.col("catalog_category").isNotNull() & F.col("catalog_brand").isNotNull()
    )
    keys = ["channel", F.col("catalog_category").alias("item_category"), F.col("catalog_brand").alias("item_brand")]
    return _funnel(d, keys, ["channel", "item_category", "item_brand"], views_only=True)


IMPACT_DRIVERS = {"source_medium": "sessionSourceMedium", "campaign": "sessionCampaignName"}
IMPACT_ENTITIES = {"item": "catalog_name", "category": "catalog_category", "brand": "catalog_brand"}


def shop_impact(events: DataFrame, catalog: DataFrame, scope: ShopScope) -> DataFrame:
    """Revenue and orders by driver x entity, all six tables in one aggregation.

    Each scoped row is exploded into its (driver, entity) pairs with both
    values known, then one groupBy computes every table; map-side partial
    aggregation collapses the six-fold rows before the shuffle. Rows without a
    known item belong to no entity, so the catalog join drops them.
    """
    d = _with_catalog(scoped(events, scope), catalog, "inner")
    pairs = []
    for drv, dcol in IMPACT_DRIVERS.items():
        for ent, ecol in IMPACT_ENTITIES.items():
            pairs.append(F.when(
                F.col(dcol).isNotNull() & F.col(ecol).isNotNull(),
                F.struct(F.lit(drv).alias("driver"), F.lit(ent).alias("entity"),
                         F.col(dcol).alias("driver_value"), F.col(ecol).alias("entity_value")),
            ))
    exploded = d.select(
        "itemRevenue", "itemsViewed", "itemsAddedToCart", "itemsPurchased", "transactionId",
        F.explode(F.filter(F.array(*pairs), lambda x: x.isNotNull())).alias("_p"),
    ).select("_p.*", "itemRevenue", "itemsViewed", "itemsAddedToCart", "itemsPurchased", "transactionId")
    keys = ["driver", "entity", "driver_value", "entity_value"]
    return _rollup(exploded, keys).select(*keys, *_with_aov())


# --- highlights and re-graining ----------------------------------------------------

def _neg_revenue() -> Column:
    return -F.coalesce(F.col("revenue"), F.lit(0.0))


def shop_highlights(events: DataFrame, catalog: DataFrame, scope: ShopScope) -> DataFrame:
    """Headline facts of the scope as rows (fact, label, value, previous_value, change).

    Revenue and order change against the previous period; top source/medium,
    campaign and product by revenue; best hour by (revenue, orders) and by
    (orders, revenue); the stronger of day and night by revenue.
    """
    now = shop_summary(events, scope).select("revenue", "orders")
    before = shop_summary(events, scope, previous=True).select(
        F.col("revenue").alias("p_revenue"), F.col("orders").alias("p_orders")
    )
    both = with_scalars(now, before)

    def change_row(fact: str, cur: str, prev: str) -> DataFrame:
        c, p = F.coalesce(F.col(cur).cast("double"), F.lit(0.0)), F.coalesce(F.col(prev).cast("double"), F.lit(0.0))
        return both.select(
            F.lit(fact).alias("fact"), F.lit(None).cast("string").alias("label"), c.alias("value"),
            p.alias("previous_value"), F.when(p != 0, (c - p) / p).alias("change"),
        )

    def best_row(fact: str, df: DataFrame, label: Column, order: list[Column], value: str) -> DataFrame:
        pick = df.agg(first_of(order, [label.cast("string").alias("label"), F.col(value).cast("double").alias("value")]).alias("_b"))
        return pick.where(F.col("_b").isNotNull()).select(
            F.lit(fact).alias("fact"), "_b.label", "_b.value",
            F.lit(None).cast("double").alias("previous_value"), F.lit(None).cast("double").alias("change"),
        )

    sources = shop_sources(events, scope, limit=1)
    campaigns = shop_campaigns(events, scope, limit=1)
    products = top_products(events, catalog, scope, limit=1)
    hours = shop_hourly(events, scope)
    seg = shop_day_night(events, scope)
    rows = [
        change_row("revenue_change", "revenue", "p_revenue"),
        change_row("orders_change", "orders", "p_orders"),
        best_row("top_source", sources, F.col("source_medium"), [_neg_revenue(), *nulls_last_text(F.col("source_medium"))], "revenue"),
        best_row("top_campaign", campaigns, F.col("campaign_name"), [_neg_revenue(), *nulls_last_text(F.col("campaign_name"))], "revenue"),
        best_row("top_product", products, F.coalesce("item_name", "product_key"), [_neg_revenue(), *nulls_last_text(F.col("product_key"))], "revenue"),
        best_row("best_hour_by_revenue", hours, F.col("hour"), [_neg_revenue(), -F.col("orders"), F.col("hour")], "revenue"),
        best_row("best_hour_by_orders", hours, F.col("hour"), [-F.col("orders"), _neg_revenue(), F.col("hour")], "orders"),
        best_row("stronger_day_part", seg, F.col("segment"), [_neg_revenue(), F.col("segment")], "revenue"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
