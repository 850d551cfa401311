"""Report date windows: requests and presets resolved against the data's bounds.

A request names a report family (``ads``, ``shop`` or ``auction``), an
optional client or account, and either a preset or an optional date range.
Bounds are the first and last date with data, from a one-row-per-key
aggregate of the published tables, so resolving any number of requests is a
map-side join against a table the size of the account list.

Rules, per family:

* a missing end is the last data date; a missing start is the default window
  before the end (30 days for ads, 28 for commerce, everything for auctions),
  never before the first data date;
* a start after the end is rejected (for ads also a computed one: an end
  before the first data date with no start);
* a range entirely outside the data is rejected for ads and falls back to the
  default window for commerce and auctions;
* otherwise the range is clamped to the data.

Presets anchor on the newest data date of the requested account, else of the
requested client, else of all data: the last 7, 14 or 30 days, the current
month, the past month and the year to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DEFAULT_DAYS = {"ads": 30, "shop": 28}
PRESETS = ["last_7_days", "last_14_days", "last_30_days", "current_month", "past_month", "ytd"]
WINDOW_COLUMNS = [
    "request_id", "family", "client_id", "account_id", "preset", "requested_from", "requested_to",
    "date_from", "date_to", "days", "status",
]


def account_bounds(daily: DataFrame, date_col: str = "report_date") -> DataFrame:
    """First and last data date per client and account of a daily table."""
    return daily.groupBy("client_id", "account_id").agg(
        F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date")
    )


def family_bounds(family: str, dates: DataFrame, date_col: str) -> DataFrame:
    """One row: the family's first and last data date."""
    return dates.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date")).select(
        F.lit(family).alias("family"), "min_date", "max_date"
    )


def preset_range(preset: Column, anchor: Column) -> tuple[Column, Column]:
    """(start, end) of a named preset anchored on a date; NULLs for an unknown name."""
    month_start = F.trunc(anchor, "month")
    start = (
        F.when(preset == "last_7_days", F.date_sub(anchor, 6))
        .when(preset == "last_14_days", F.date_sub(anchor, 13))
        .when(preset == "last_30_days", F.date_sub(anchor, 29))
        .when(preset == "current_month", month_start)
        .when(preset == "past_month", F.add_months(month_start, -1))
        .when(preset == "ytd", F.trunc(anchor, "year"))
    )
    end = (
        F.when(preset == "past_month", F.date_sub(month_start, 1))
        .when(preset.isin(*PRESETS), anchor)
    )
    return start, end


def report_windows(requests: DataFrame, families: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each request to a clamped window with a status.

    ``requests``: request_id, family, client_id, account_id, preset,
    date_from, date_to. ``families``: family, min_date, max_date.
    ``accounts``: client_id, account_id, min_date, max_date of the ads data,
    used to anchor presets. Status is ``ok``, ``default`` (the family's
    default window replaced an out-of-range request), ``inverted_range``,
    ``outside_data`` or ``unknown_preset``; rejected requests have NULL dates.
    """
    by_account = accounts.groupBy("account_id").agg(F.max("max_date").alias("_acc_max"))
    by_client = accounts.groupBy("client_id").agg(F.max("max_date").alias("_cli_max"))
    r = (
        requests.join(F.broadcast(families), "family", "left")
        .join(by_account, "account_id", "left")
        .join(by_client, "client_id", "left")
    )
    lo, hi = F.col("min_date"), F.col("max_date")
    anchor = F.when(F.col("family") == "ads", F.coalesce("_acc_max", "_cli_max", hi)).otherwise(hi)
    p_start, p_end = preset_range(F.col("preset"), anchor)
    has_preset = F.col("preset").isNotNull()
    req_from = F.when(has_preset, p_start).otherwise(F.col("date_from"))
    req_to = F.when(has_preset, p_end).otherwise(F.col("date_to"))
    r = r.withColumns({"_from": req_from, "_to": req_to})

    default_days = F.coalesce(
        F.when(F.col("family") == "ads", F.lit(DEFAULT_DAYS["ads"])).when(F.col("family") == "shop", F.lit(DEFAULT_DAYS["shop"])),
        F.datediff(hi, lo) + 1,
    )
    end = F.coalesce(F.col("_to"), hi)
    start = F.coalesce(F.col("_from"), F.greatest(lo, F.date_sub(end, F.greatest(default_days - 1, F.lit(0)))))
    default_start = F.greatest(lo, F.date_sub(hi, F.greatest(default_days - 1, F.lit(0))))
    both_given = F.col("_from").isNotNull() & F.col("_to").isNotNull()
    inverted = (both_given & (F.col("_from") > F.col("_to"))) | ((F.col("family") == "ads") & (start > end))
    outside = (end < lo) | (start > hi)
    status = (
        F.when(has_preset & ~F.col("preset").isin(*PRESETS), "unknown_preset")
        .when(lo.isNull(), "outside_data")
        .when(inverted, "inverted_range")
        .when(outside & (F.col("family") == "ads"), "outside_data")
        .when(outside, "default")
        .otherwise("ok")
    )
    r = r.withColumn("status", status)
    out_from = F.when(F.col("status") == "ok", F.greatest(start, lo)).when(F.col("status") == "default", default_start)
    out_to = F.when(F.col("status") == "ok", F.least(end, hi)).when(F.col("status") == "default", hi)
    r = r.withColumns({"_out_from": out_from, "_out_to": out_to})
    return r.select(
        "request_id", "family", "client_id", "account_id", "preset",
        F.col("_from").alias("requested_from"), F.col("_to").alias("requested_to"),
        F.col("_out_from").alias("date_from"), F.col("_out_to").alias("date_to"),
        (F.datediff("_out_to", "_out_from") + 1).cast("bigint").alias("days"),
        "status",
    )
