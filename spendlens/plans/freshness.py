"""Freshness gates and audits of raw exports and published marts.

Three clocks exist on purpose: the account gate uses the report zone's date,
mart freshness counts hours from UTC midnight, and readiness expects
yesterday in each account's own zone. ``freshness_diagnosis`` explains where
they disagree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.scalars import with_scalars
from spendlens.functions.dates import date_in_zone, date_in_zone_column, days_between, instant, whole_hours_since_midnight

HEALTHY, STALE = "healthy", "stale"
# The stored history of accounts left out for stale data, and the account that stands for a run without any.
RUN_STATE, NO_ACCOUNT = "skipped_run_state", "__none__"


def last_raw_dates(hourly: DataFrame) -> DataFrame:
    """Newest fact date per account (customer id as text)."""
    return hourly.groupBy(F.col("customer_id").cast("string").alias("account_id")).agg(
        F.max("segments_date").alias("last_raw_date")
    )


def account_freshness(accounts: DataFrame, hourly: DataFrame, as_of: dt.datetime, zone: str, max_lag: int = 3) -> DataFrame:
    """Per active account: last raw date, lag in days and healthy or stale.

    The lag counts from as_of's date in the report zone. No data, or a lag
    above ``max_lag``, is stale; a stale account is left out of every mart.
    """
    today = date_in_zone(as_of, zone)
    lag = days_between(today, F.col("last_raw_date"))
    status = F.when(F.col("last_raw_date").isNull() | (lag > max_lag), STALE).otherwise(HEALTHY)
    return (
        accounts.where(F.col("is_active"))
        .join(last_raw_dates(hourly), "account_id", "left")
        .select("client_id", "account_id", "account_name", "last_raw_date", lag.alias("days_lag"), status.alias("freshness_status"))
    )


def skipped_accounts(freshness: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stale accounts, each with the exclusion reason and the evaluation instant."""
    return freshness.where(F.col("freshness_status") == STALE).select(
        "*", F.lit("lag_exceeds_threshold").alias("exclusion_reason"), instant(as_of).alias("evaluated_at")
    )


def skipped_run_rows(skipped: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows one run appends to the skipped-account history.

    One row per stale account; when none is stale, a single ``NO_ACCOUNT`` row,
    so that an all-healthy run differs from a run that never happened.
    """
    run_ts = instant(as_of)
    rows = skipped.select(
        run_ts.alias("run_ts"), "account_id", "client_id", "account_name", "last_raw_date", "days_lag"
    )
    # The sentinel is derived from the (bounded) count of this run's rows:
    # a one-row aggregate that yields a row only when nothing is stale.
    sentinel = rows.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0).select(
        run_ts.alias("run_ts"),
        F.lit(NO_ACCOUNT).alias("account_id"),
        F.lit(None).cast("string").alias("client_id"),
        F.lit(None).cast("string").alias("account_name"),
        F.lit(None).cast("date").alias("last_raw_date"),
        F.lit(None).cast("bigint").alias("days_lag"),
    )
    return rows.unionByName(sentinel)


def append_run_state(store, skipped: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Append this run's skipped-account rows to the store's history, once per run instant.

    Returns the whole history; rerunning the same instant appends nothing.
    """
    return store.append_runs(skipped_run_rows(skipped, as_of), RUN_STATE, "run_ts")


def skipped_account_changes(current: DataFrame, history: DataFrame | None) -> DataFrame:
    """Against the newest recorded run: newly skipped, still skipped, recovered.

    ``current`` is this run's skipped accounts; ``history`` the appended run
    rows. With no history every current account is 'still_skipped' and the
    run is marked as a baseline. Worst lag first, accounts without data on top.
    """
    now = current.select("account_id", "client_id", "account_name", "last_raw_date", "days_lag")
    if history is None:
        return now.select(
            "*", F.lit("still_skipped").alias("change"), F.lit(True).alias("is_baseline")
        ).orderBy(F.col("days_lag").desc_nulls_first(), "account_id")
    newest = history.agg(F.max("run_ts").alias("_ts"))
    before = (
        history.join(F.broadcast(newest), F.col("run_ts") == F.col("_ts"), "inner")
        .where(F.col("account_id") != NO_ACCOUNT)
        .select(
            "account_id",
            F.col("client_id").alias("_p_client"),
            F.col("account_name").alias("_p_name"),
            F.col("last_raw_date").alias("_p_last"),
            F.col("days_lag").alias("_p_lag"),
            F.lit(True).alias("_was"),
        )
    )
    both = now.withColumn("_is", F.lit(True)).join(before, "account_id", "full")
    change = (
        F.when(F.col("_is") & F.col("_was"), "still_skipped")
        .when(F.col("_is"), "newly_skipped")
        .otherwise("recovered")
    )
    return both.select(
        "account_id",
        F.coalesce("client_id", "_p_client").alias("client_id"),
        F.coalesce("account_name", "_p_name").alias("account_name"),
        F.when(F.col("_is"), F.col("last_raw_date")).otherwise(F.col("_p_last")).alias("last_raw_date"),
        F.when(F.col("_is"), F.col("days_lag")).otherwise(F.col("_p_lag")).alias("days_lag"),
        change.alias("change"),
        F.lit(False).alias("is_baseline"),
    ).orderBy(F.col("days_lag").desc_nulls_first(), "account_id")


def data_freshness(accounts: DataFrame, overview: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per active account: whole hours since the last mart date and a label.

    No mart date is 'backfilling' (this includes accounts the gate dropped);
    more than 72 hours 'error'; more than 36 'stale'; else 'ok'.
    """
    last = overview.groupBy("account_id").agg(F.max("report_date").alias("last_data_date"))
    hours = whole_hours_since_midnight(F.col("last_data_date"), as_of)
    status = (
        F.when(F.col("last_data_date").isNull(), "backfilling")
        .when(hours > 72, "error")
        .when(hours > 36, "stale")
        .otherwise("ok")
    )
    return (
        accounts.where(F.col("is_active"))
        .join(last, "account_id", "left")
        .select(
            "client_id", "account_id", "account_name", "last_data_date",
            hours.alias("hours_since_last_data"), status.alias("freshness_status"),
            instant(as_of).alias("checked_at"),
        )
    )


def raw_readiness(accounts: DataFrame, hourly: DataFrame, as_of: dt.datetime, max_lag: int = 0) -> DataFrame:
    """Per active account: did raw data reach yesterday in the account's zone?

    Lag is floored at 0 and NULL without data (which is an error). The ready
    and failing counts repeat on every row.
    """
    expected = F.date_sub(date_in_zone_column(as_of, F.col("timezone")), 1)
    lag = F.when(
        F.col("last_raw_date").isNotNull(),
        F.greatest(F.lit(0).cast("bigint"), days_between(F.col("expected_date"), F.col("last_raw_date"))),
    )
    per_account = (
        accounts.where(F.col("is_active"))
        .join(last_raw_dates(hourly), "account_id", "left")
        .select("account_id", "timezone", expected.alias("expected_date"), "last_raw_date")
        .withColumn("lag_days", lag)
        .withColumn("status", F.when(F.col("lag_days") <= max_lag, "healthy").otherwise("error"))
    )
    counts = per_account.agg(
        F.count_if(F.col("status") == "healthy").alias("ready_count"),
        F.count_if(F.col("status") == "error").alias("failing_count"),
    )
    return with_scalars(per_account, counts)


def freshness_diagnosis(accounts: DataFrame, hourly: DataFrame, overview: DataFrame, as_of: dt.datetime, max_lag: int = 3) -> DataFrame:
    """Per active account: why raw data and published marts disagree."""
    today = as_of.astimezone(dt.timezone.utc).date()
    mart_last = overview.groupBy("account_id").agg(F.max("report_date").alias("mart_last_date"))
    raw_lag = days_between(today, F.col("raw_last_date"))
    mart_lag = days_between(today, F.col("mart_last_date"))
    diagnosis = (
        F.when(F.col("raw_last_date").isNull(), "NO_RAW_DATA")
        .when(F.col("mart_last_date").isNull(), "RAW_OK_MART_MISSING")
        .when(F.col("raw_last_date") > F.col("mart_last_date"), "RAW_AHEAD_OF_MART")
        .when(raw_lag > max_lag, "RAW_STALE")
        .otherwise("OK")
    )
    return (
        accounts.where(F.col("is_active"))
        .join(last_raw_dates(hourly).withColumnRenamed("last_raw_date", "raw_last_date"), "account_id", "left")
        .join(mart_last, "account_id", "left")
        .select(
            "account_id", "raw_last_date", "mart_last_date",
            raw_lag.alias("raw_lag_days"), mart_lag.alias("mart_lag_days"), diagnosis.alias("diagnosis"),
        )
    )


def missing_dates(tables: dict[str, DataFrame], end_exclusive: dt.date, days: int = 30) -> DataFrame:
    """Per dated table: the expected dates of the window with no row at all.

    Each value of ``tables`` is a one-column DataFrame of its row dates
    (named ``d``); the window is the ``days`` dates before ``end_exclusive``.
    """
    start = end_exclusive - dt.timedelta(days=days)
    last = end_exclusive - dt.timedelta(days=1)
    out = None
    for name, dates in tables.items():
        present = dates.where(F.col("d").between(F.lit(start), F.lit(last))).distinct()
        spine = dates.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(last))).alias("d"))
        gaps = spine.join(present, "d", "left_anti").select(F.lit(name).alias("table_name"), F.col("d").alias("missing_date"))
        out = gaps if out is None else out.unionByName(gaps)
    return out
