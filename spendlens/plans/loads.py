"""Load audits over transfer-run logs and the historical-load ledger, and keyed writes.

Run logs and ledgers hold one row per attempt or per date, so they are small
next to the facts; still, every step here is a grouped aggregate or a join on
the date key, and the expected-date spine is generated per key with
``sequence``, never by pairing tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import instant
from spendlens.operators.merge import upsert_rows

SUCCEEDED = "SUCCEEDED"
FAILED_STATES = ["FAILED", "CANCELLED"]
ACTIVE_STATES = ["PENDING", "RUNNING"]


def _spine(start: dt.date, end_exclusive: dt.date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end_exclusive - dt.timedelta(days=1)))).alias("run_date")


def load_window_status(ledger: DataFrame, end_exclusive: dt.date, days: int = 30) -> DataFrame:
    """Per expected load date, the state of its most recently scheduled run.

    Only the run with the greatest schedule time counts (ties: the greatest
    run name), even when an earlier one succeeded. A date is ``succeeded`` when
    that run succeeded, ``failed`` when it failed or was cancelled, otherwise
    ``incomplete``: no run, or one in any other state.
    """
    if days <= 0:
        raise ValueError("days must be positive")
    expected = ledger.sparkSession.range(1).select(_spine(end_exclusive - dt.timedelta(days=days), end_exclusive))
    latest = F.array_max(F.transform("runs", lambda r: F.struct(r.schedule_time, r.run_name, r.state)))
    by_date = ledger.select(F.col("source_date").alias("run_date"), latest.alias("_l"))
    state = F.col("_l.state")
    status = F.when(state == SUCCEEDED, "succeeded").when(state.isin(*FAILED_STATES), "failed").otherwise("incomplete")
    return expected.join(by_date, "run_date", "left").select(
        "run_date", state.alias("latest_state"), F.col("_l.schedule_time").alias("latest_schedule_time"),
        status.alias("load_status"),
    )


def backfill_candidates(
    ledger: DataFrame,
    start: dt.date,
    boundary: dt.date,
    as_of: dt.datetime,
    attempt_cap: int = 3,
    retry_delay_hours: int = 24,
) -> DataFrame:
    """Dates in [start, boundary), newest first, that a historical load may still submit.

    ``ledger``: source_date, status, attempt_count, updated_at (one row per
    date). A date is a candidate with no ledger row; or when its load failed
    or was cancelled, fewer than ``attempt_cap`` attempts were made and it was
    last updated at least ``retry_delay_hours`` ago (or never); ``attempt_count`` says how many so far. Active and
    succeeded loads are not candidates, nor are states the ledger does not
    know, which need a person to look at them.
    """
    if start >= boundary:
        return ledger.sparkSession.createDataFrame(
            [], "source_date date, reason string, attempt_count bigint"
        )
    spine = ledger.sparkSession.range(1).select(_spine(start, boundary).alias("source_date"))
    rows = spine.join(
        ledger.select("source_date", F.upper(F.col("status")).alias("status"), "attempt_count", "updated_at"),
        "source_date", "left",
    )
    waited = (F.col("updated_at").isNull()) | (
        instant(as_of) - F.col("updated_at") >= F.expr(f"INTERVAL {int(retry_delay_hours)} HOURS")
    )
    reason = (
        F.when(F.col("status").isNull(), "missing")
        .when(F.col("status").isin(*ACTIVE_STATES, SUCCEEDED), None)
        .when(F.coalesce(F.col("attempt_count"), F.lit(0)) >= attempt_cap, None)
        .when(F.col("status").isin(*FAILED_STATES) & waited, "retry")
    )
    attempts = F.coalesce(F.col("attempt_count"), F.lit(0)).cast("bigint").alias("attempt_count")
    return rows.select("source_date", reason.alias("reason"), attempts).where(
        F.col("reason").isNotNull()
    ).orderBy(F.col("source_date").desc())


LEDGER_COLUMNS = [
    "source_date", "status", "attempt_count", "transfer_run_name", "submitted_at", "completed_at", "last_error", "updated_at",
]


def _settled(ledger: DataFrame, in_range: Column, as_of: dt.datetime) -> DataFrame:
    """The ledger with each open load in range taking the state of its run, once that run has ended."""
    ended = F.filter("runs", lambda r: (r.run_name == F.col("transfer_run_name")) & ~F.upper(r.state).isin(*ACTIVE_STATES))
    run = F.array_max(F.transform(ended, lambda r: F.struct(r.schedule_time, r.state, r.error_message)))
    rows = ledger.withColumn("_run", F.when(in_range & F.upper("status").isin(*ACTIVE_STATES), run))
    settled, now = F.col("_run").isNotNull(), instant(as_of)
    final = F.upper(F.col("_run.state")).isin(SUCCEEDED, *FAILED_STATES)
    return rows.withColumns({
        "status": F.when(settled, F.col("_run.state")).otherwise(F.col("status")),
        "updated_at": F.when(settled, now).otherwise(F.col("updated_at")),
        "completed_at": F.when(settled, F.when(final, now)).otherwise(F.col("completed_at")),
        "last_error": F.when(settled, F.col("_run.error_message")).otherwise(F.col("last_error")),
    }).select(*LEDGER_COLUMNS)


def historical_load_run(ledger: DataFrame, start: dt.date, boundary: dt.date, as_of: dt.datetime) -> DataFrame:
    """The ledger after one scheduler run: ended loads settled, then at most one new date submitted.

    A date is submitted only when no load in [start, boundary) is still open: the
    newest backfill candidate becomes PENDING with one more attempt.
    """
    in_range = (F.col("source_date") >= F.lit(start)) & (F.col("source_date") < F.lit(boundary))
    settled = _settled(ledger, in_range, as_of)
    still_open = settled.agg(F.count_if(in_range & F.upper("status").isin(*ACTIVE_STATES)).alias("_open"))
    newest = backfill_candidates(settled, start, boundary, as_of).agg(F.max("source_date").alias("_date"))
    # One row at most: both sides are aggregates of the whole ledger.
    chosen = newest.crossJoin(still_open).where((F.col("_open") == 0) & F.col("_date").isNotNull()).select("_date")
    rows = settled.join(chosen, F.col("source_date") == F.col("_date"), "full")
    new, now = F.col("_date").isNotNull(), instant(as_of)
    values = {
        "source_date": F.coalesce("source_date", "_date"),
        "status": F.when(new, "PENDING").otherwise(F.col("status")),
        "attempt_count": F.when(new, F.coalesce("attempt_count", F.lit(0)) + 1).otherwise(F.col("attempt_count")).cast("bigint"),
        "submitted_at": F.when(new, now).otherwise(F.col("submitted_at")),
        "updated_at": F.when(new, now).otherwise(F.col("updated_at")),
        **{c: F.when(~new, F.col(c)) for c in ("transfer_run_name", "completed_at", "last_error")},
    }
    return rows.select(*[values[c].alias(c) for c in LEDGER_COLUMNS])


def keyed_write(target: DataFrame, changes: DataFrame, keys: list[str], mode: str) -> DataFrame:
    """The target after a keyed write of changes (see ``upsert_rows`` for the modes)."""
    return upsert_rows(target, changes, keys, mode)


def write_summary(target: DataFrame, changes: DataFrame, after: DataFrame, keys: list[str], mode: str) -> DataFrame:
    """One row describing a keyed write.

    Keys before and after, keys inserted, keys whose values changed, and
    change keys that altered nothing (existing keys under insert-if-missing,
    new keys under update-only, or identical values).
    """
    value_cols = [c for c in target.columns if c not in keys]

    def keyed(df: DataFrame, tag: str, *extra: Column) -> DataFrame:
        return df.select(*[F.col(k).alias(f"_{tag}_{k}") for k in keys], *extra).dropDuplicates([f"_{tag}_{k}" for k in keys])

    t = keyed(target, "t", F.struct(*value_cols).alias("_old"), F.lit(True).alias("_in_t"))
    a = keyed(after, "a", F.struct(*value_cols).alias("_new"))
    c = keyed(changes, "c", F.lit(True).alias("_in_c"))
    both = t.join(a, [F.col(f"_t_{k}").eqNullSafe(F.col(f"_a_{k}")) for k in keys], "full").select(
        *[F.coalesce(F.col(f"_t_{k}"), F.col(f"_a_{k}")).alias(f"_b_{k}") for k in keys], "_old", "_new", "_in_t"
    )
    both = both.join(c, [F.col(f"_b_{k}").eqNullSafe(F.col(f"_c_{k}")) for k in keys], "full").select(
        "_old", "_new", F.coalesce(F.col("_in_t"), F.lit(False)).alias("_in_t"),
        F.coalesce(F.col("_in_c"), F.lit(False)).alias("_in_c"),
    )
    summary = both.agg(
        F.count_if(F.col("_in_t")).alias("keys_before"),
        F.count_if(F.col("_new").isNotNull()).alias("keys_after"),
        F.count_if(~F.col("_in_t") & F.col("_new").isNotNull()).alias("inserted"),
        F.count_if(F.col("_in_t") & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("updated"),
        F.count_if(F.col("_in_c") & (
            (F.col("_in_t") & F.col("_old").eqNullSafe(F.col("_new"))) | F.col("_new").isNull()
        )).alias("ignored_or_unchanged"),
    ).select(F.lit(mode).alias("mode"), "*")
    return summary
