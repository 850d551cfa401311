"""Euro rates: parse the daily feed, keep the stored rate table, build calendars.

The feed quotes units of currency per euro; marts need euro per unit. The
calendar never reads a fact table: it is a date spine per currency, so its
size is currencies x days no matter how much advertising data there is, which
is what makes it safe to broadcast into every mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import instant
from spendlens.operators.asof import expand_validity
from spendlens.operators.merge import replace_date_range

FEED_SOURCE = "ecb_daily"
# Fixed euro rates added when the feed carries no euro rows: the euro itself
# and the Bulgarian lev's currency-board peg (1.95583 BGN per EUR).
PEGGED_RATES = [("EUR", 1.0), ("BGN", 1.95583)]
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

RATE_COLUMNS = ["currency", "report_date", "ecb_rate", "eur_exchange_rate", "rate_source", "loaded_at"]


def parse_feed(feed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Feed rows as stored rates; blank, NaN and unparsable rows are dropped.

    Fields are trimmed. A row needs a currency, an ISO yyyy-mm-dd date and a
    positive finite quote. Repeated rows are all kept.
    """
    cur = F.trim(F.col("CURRENCY"))
    day_text = F.trim(F.col("TIME_PERIOD"))
    value_text = F.trim(F.col("OBS_VALUE"))
    value = F.expr("try_cast(trim(OBS_VALUE) AS DOUBLE)")
    day = F.expr("try_cast(trim(TIME_PERIOD) AS DATE)")
    keep = (
        cur.isNotNull()
        & (cur != "")
        & day_text.rlike(ISO_DATE)
        & day.isNotNull()
        & value_text.isNotNull()
        & (value_text != "")
        & value.isNotNull()
        & ~F.isnan(value)
        & (value > 0)
        & (value < F.lit(float("inf")))
    )
    return feed.where(keep).select(
        cur.alias("currency"),
        day.alias("report_date"),
        value.alias("ecb_rate"),
        F.round(F.lit(1.0) / value, 15).alias("eur_exchange_rate"),
        F.lit(FEED_SOURCE).alias("rate_source"),
        instant(run_ts).alias("loaded_at"),
    )


def parse_fx_feed(spark, csv_path: str, run_ts: dt.datetime) -> DataFrame:
    """Read a delivered rate feed (CSV with CURRENCY, TIME_PERIOD, OBS_VALUE) and parse it.

    Every field is read as text, so padding and placeholders reach the
    parser unchanged instead of failing the read.
    """
    schema = "CURRENCY string, TIME_PERIOD string, OBS_VALUE string"
    feed = spark.read.schema(schema).option("header", True).csv(csv_path)
    return parse_feed(feed, run_ts)


def refresh_rates(stored: DataFrame | None, feed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The stored rate table after loading one feed batch (idempotent).

    Stored rows of the batch's currencies dated inside the batch's date range
    are replaced by the batch; everything else is kept.
    """
    return replace_date_range(stored, parse_feed(feed, run_ts), "currency", "report_date")


def add_pegged_rates(rates: DataFrame) -> DataFrame:
    """Add fixed EUR and BGN rates on every stored date when no EUR row exists.

    Applying it twice is the same as once: after the first run EUR rows exist.
    """
    cols = ["currency", "report_date", "ecb_rate", "eur_exchange_rate", "rate_source"]
    base = rates.select(*cols)
    has_euro = rates.where(F.col("currency") == "EUR").select(F.lit(1).alias("_k")).limit(1)
    pegs = F.array(*[
        F.struct(F.lit(c).alias("currency"), F.lit(q).alias("ecb_rate"), F.round(F.lit(1.0) / F.lit(q), 15).alias("eur_exchange_rate"))
        for c, q in PEGGED_RATES
    ])
    dates = rates.select("report_date").distinct().withColumn("_k", F.lit(1))
    # The guard is one row at most, so the anti join broadcasts a bounded side.
    dates = dates.join(F.broadcast(has_euro), "_k", "left_anti")
    added = dates.select("report_date", F.explode(pegs).alias("p")).select(
        F.col("p.currency").alias("currency"),
        "report_date",
        F.col("p.ecb_rate").alias("ecb_rate"),
        F.col("p.eur_exchange_rate").alias("eur_exchange_rate"),
        F.lit("pegged").alias("rate_source"),
    )
    return base.unionByName(added)


def managed_currencies(feed: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty currencies of the feed."""
    cur = F.trim(F.col("CURRENCY"))
    return feed.where(cur.isNotNull() & (cur != "")).select(cur.alias("currency")).distinct()


def refresh_window(rates: DataFrame, currencies: DataFrame, today: dt.date,
                   lookback_days: int = 7, overlap_days: int = 2, max_catchup_days: int = 400) -> DataFrame:
    """Per managed currency, the date window the next load must fetch.

    With no stored rows the window is the last week; otherwise it starts at
    min(today - 7, watermark - 2), but never more than 400 days back.
    """
    marks = rates.groupBy("currency").agg(F.max("report_date").alias("watermark"))
    steady = F.lit(today - dt.timedelta(days=lookback_days))
    floor = F.lit(today - dt.timedelta(days=max_catchup_days))
    wm = F.col("watermark")
    raw_start = F.least(steady, F.date_sub(wm, overlap_days))
    start = (
        F.when(wm.isNull(), steady).when(raw_start < floor, floor).otherwise(raw_start)
    )
    reason = (
        F.when(wm.isNull(), "no_existing_rows")
        .when(raw_start < floor, "catchup_capped")
        .when(raw_start == steady, "steady_state")
        .otherwise("watermark_catchup")
    )
    return currencies.join(marks, "currency", "left").select(
        "currency", "watermark", start.alias("start_date"), F.lit(today).alias("end_date"), reason.alias("reason")
    )


def load_window_rates(stored: DataFrame, feed: DataFrame, run_ts: dt.datetime, today: dt.date) -> DataFrame:
    """The stored rates after one scheduled load that fetches each currency's refresh window.

    Per currency, stored rows between the first and last date of its own batch
    are replaced; all others stay, so a currency that lags behind never costs
    another one its history.
    """
    window = refresh_window(stored, managed_currencies(feed), today).select("currency", "start_date", "end_date")
    batch = parse_feed(feed, run_ts).join(window, "currency").where(
        F.col("report_date").between(F.col("start_date"), F.col("end_date"))
    ).select(*RATE_COLUMNS)
    spans = batch.groupBy("currency").agg(F.min("report_date").alias("_first"), F.max("report_date").alias("_last"))
    replaced = F.coalesce(F.col("report_date").between(F.col("_first"), F.col("_last")), F.lit(False))
    return stored.join(spans, "currency", "left").where(~replaced).select(*RATE_COLUMNS).unionByName(batch)


def table_summary(rates: DataFrame) -> DataFrame:
    """Per currency: stored row count and first and last rate date."""
    return rates.groupBy("currency").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )


def weekday_gaps(rates: DataFrame, currencies: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monday-to-Friday dates in [start, end] with no stored rate, per currency."""
    days = F.filter(F.sequence(F.lit(start), F.lit(end)), lambda d: F.weekday(d) < 5)
    expected = currencies.select("currency", F.explode(days).alias("missing_date"))
    have = rates.select("currency", F.col("report_date").alias("missing_date")).distinct()
    return expected.join(have, ["currency", "missing_date"], "left_anti")


def latest_rates(rates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Newest euro rate per currency: the feed's, else the newest seed row.

    Feed rates have no age limit; several rows on the newest date give the
    largest rate. Seed rows count only for currencies absent from the feed,
    and their newest row wins even when it is dated in the future.
    """
    newest_feed = rates.groupBy("currency").agg(
        F.max(F.struct("report_date", "eur_exchange_rate")).alias("_r")
    ).select(
        "currency",
        F.col("_r.eur_exchange_rate").alias("eur_exchange_rate"),
        F.lit(FEED_SOURCE).alias("rate_source"),
        F.col("_r.report_date").alias("rate_date"),
    )
    seed = seeds.select(
        F.trim("currency").alias("currency"), "valid_from", "eur_exchange_rate", "rate_source"
    )
    newest_seed = seed.groupBy("currency").agg(
        F.max(F.struct("valid_from", "eur_exchange_rate", "rate_source")).alias("_r")
    ).select(
        "currency",
        F.col("_r.eur_exchange_rate").alias("eur_exchange_rate"),
        F.col("_r.rate_source").alias("rate_source"),
        F.col("_r.valid_from").alias("rate_date"),
    )
    return newest_feed.unionByName(newest_seed.join(newest_feed.select("currency"), "currency", "left_anti"))


def currency_calendar(rates: DataFrame, seeds: DataFrame, start: dt.date, end: dt.date, carry_days: int = 30) -> DataFrame:
    """Euro rate per currency and day in [start, end].

    A day takes the feed rate with the newest date in [day - carry_days, day]
    (the largest on that date); else the seed rate with the newest valid_from
    on or before the day; else the day has no rate. Columns: currency,
    report_date, eur_exchange_rate, rate_source, rate_date.
    """
    feed = rates.groupBy(F.trim("currency").alias("currency"), "report_date").agg(
        F.max("eur_exchange_rate").alias("rate")
    )
    feed_days = expand_validity(feed, "currency", "report_date", start, end, carry_days).select(
        "currency", F.col("day").alias("report_date"), F.col("rate").alias("feed_rate"),
        F.col("report_date").alias("feed_date"),
    )
    seed = seeds.groupBy(F.trim("currency").alias("currency"), "valid_from").agg(
        F.max(F.struct("eur_exchange_rate", "rate_source")).alias("_s")
    )
    seed_days = expand_validity(seed, "currency", "valid_from", start, end).select(
        "currency", F.col("day").alias("report_date"),
        F.col("_s.eur_exchange_rate").alias("seed_rate"), F.col("_s.rate_source").alias("seed_source"),
        F.col("valid_from").alias("seed_date"),
    )
    both = feed_days.join(seed_days, ["currency", "report_date"], "full")
    from_feed = F.col("feed_rate").isNotNull()
    return both.select(
        "currency",
        "report_date",
        F.when(from_feed, F.col("feed_rate")).otherwise(F.col("seed_rate")).alias("eur_exchange_rate"),
        F.when(from_feed, F.lit(FEED_SOURCE)).otherwise(F.col("seed_source")).alias("rate_source"),
        F.when(from_feed, F.col("feed_date")).otherwise(F.col("seed_date")).alias("rate_date"),
    )


def active_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("is_active"))


def account_calendar(accounts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily euro rate per active account, from its currency's calendar.

    Accounts are configuration (bounded), and the calendar is bounded by
    currencies x days; the join multiplies them, which is the output itself.
    """
    acc = active_accounts(accounts).select("client_id", "account_id", F.trim("currency").alias("currency"))
    return acc.join(calendar, "currency", "inner").select(
        "client_id", "account_id", "currency", "report_date", "eur_exchange_rate", "rate_source", "rate_date"
    )


def currency_count(rates: DataFrame, seeds: DataFrame) -> int:
    """Distinct currencies with any feed or seed rate (one small aggregate)."""
    cur = rates.select(F.trim("currency").alias("c")).unionByName(seeds.select(F.trim("currency").alias("c")))
    return cur.agg(F.count_distinct("c")).first()[0]


def rate_lookup(calendar: DataFrame, broadcast: bool = True) -> DataFrame:
    """The calendar shaped for joining to facts on (currency, report_date).

    The calendar has at most currencies x spine days rows; the caller checks
    that bound (see ``BuildContext.rate_side``) and asks for a broadcast only
    when it holds, so the fact side is never shuffled for the rate.
    """
    out = calendar.select(
        F.col("currency").alias("_rate_currency"),
        F.col("report_date").alias("_rate_date"),
        F.col("eur_exchange_rate").alias("_rate"),
    )
    return F.broadcast(out) if broadcast else out


def rate_join_condition(currency: Column, report_date: Column) -> Column:
    return (F.col("_rate_currency") == currency) & (F.col("_rate_date") == report_date)
