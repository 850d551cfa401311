"""Report windows, load audits and keyed writes against written answers.

Every frame here is made up for the test: small grids of requests, run logs
and ledger rows, with ties, NULLs, unknown states and empty inputs.
"""

from __future__ import annotations

import datetime as dt

from spendlens.plans import loads, windows

D = dt.date
UTC = dt.timezone.utc


# --- report windows --------------------------------------------------------------------

# Advertising data covers 10 January to 20 March 2024, the shop's 1 February to 5 March, auctions all of January and February.
WINDOWS = [
    # family, account, preset, asked from, asked to, expected from, expected to, status
    ("ads", None, None, None, None, D(2024, 2, 20), D(2024, 3, 20), "ok"),
    ("ads", None, None, None, D(2024, 1, 20), D(2024, 1, 10), D(2024, 1, 20), "ok"),
    ("ads", None, None, D(2024, 1, 1), D(2024, 4, 30), D(2024, 1, 10), D(2024, 3, 20), "ok"),
    ("ads", None, None, D(2024, 3, 2), D(2024, 3, 1), None, None, "inverted_range"),
    ("ads", None, None, D(2023, 12, 1), D(2024, 1, 9), None, None, "outside_data"),
    ("ads", None, None, D(2024, 4, 1), D(2024, 4, 30), None, None, "outside_data"),
    ("shop", None, None, None, None, D(2024, 2, 7), D(2024, 3, 5), "ok"),
    ("shop", None, None, D(2024, 4, 1), D(2024, 4, 30), D(2024, 2, 7), D(2024, 3, 5), "default"),
    ("shop", None, None, D(2024, 3, 2), D(2024, 3, 1), None, None, "inverted_range"),
    ("auction", None, None, None, None, D(2024, 1, 1), D(2024, 2, 29), "ok"),
    ("ads", None, "last_7_days", None, None, D(2024, 3, 14), D(2024, 3, 20), "ok"),
    ("ads", "a1", "last_7_days", None, None, D(2024, 3, 4), D(2024, 3, 10), "ok"),
    ("ads", "a1", "current_month", None, None, D(2024, 3, 1), D(2024, 3, 10), "ok"),
    ("ads", "a1", "past_month", None, None, D(2024, 2, 1), D(2024, 2, 29), "ok"),
    ("ads", "a1", "ytd", None, None, D(2024, 1, 10), D(2024, 3, 10), "ok"),
    ("ads", None, "next_quarter", None, None, None, None, "unknown_preset"),
]


def test_report_windows_by_example(spark):
    families = spark.createDataFrame(
        [("ads", D(2024, 1, 10), D(2024, 3, 20)), ("shop", D(2024, 2, 1), D(2024, 3, 5)), ("auction", D(2024, 1, 1), D(2024, 2, 29))],
        "family string, min_date date, max_date date",
    )
    accounts = spark.createDataFrame(
        [("c1", "a1", D(2024, 1, 10), D(2024, 3, 10))], "client_id string, account_id string, min_date date, max_date date"
    )
    requests = spark.createDataFrame(
        [(i, w[0], None, *w[1:5]) for i, w in enumerate(WINDOWS)],
        "request_id int, family string, client_id string, account_id string, preset string, date_from date, date_to date",
    )
    for row in windows.report_windows(requests, families, accounts).collect():
        assert (row["date_from"], row["date_to"], row["status"]) == WINDOWS[row["request_id"]][5:], row


# --- load window status ------------------------------------------------------------------

LEDGER = (
    "source_date date, status string, attempt_count bigint, transfer_run_name string, submitted_at timestamp, "
    "completed_at timestamp, last_error string, updated_at timestamp, "
    "runs array<struct<run_name string, schedule_time timestamp, state string, error_message string>>"
)


def test_load_window_status_takes_the_latest_scheduled_run(spark):
    def ts(day, hour=0):
        return dt.datetime(2024, 8, day, hour, tzinfo=UTC)

    runs = {
        1: [("a", ts(2), "SUCCEEDED", None), ("b", ts(3), "RUNNING", None)],  # an earlier success doesn't count
        2: [("a", ts(3), "FAILED", None), ("b", ts(3), "SUCCEEDED", None)],  # same instant: the greater name
        3: [("a", ts(4), "CANCELLED", None)],
        4: [("a", ts(5), "succeeded", None)],  # states are compared exactly
        5: [],
        6: None,
    }
    rows = [(D(2024, 8, day), "SUCCEEDED", 1, None, None, None, None, None, log) for day, log in runs.items()]
    out = loads.load_window_status(spark.createDataFrame(rows, LEDGER), D(2024, 8, 8), days=7).collect()
    got = {r["run_date"].day: (r["latest_state"], r["load_status"]) for r in out}
    assert got == {
        1: ("RUNNING", "incomplete"), 2: ("SUCCEEDED", "succeeded"), 3: ("CANCELLED", "failed"),
        4: ("succeeded", "incomplete"), 5: (None, "incomplete"), 6: (None, "incomplete"), 7: (None, "incomplete"),
    }


def test_a_scheduler_run_settles_ended_loads_and_submits_one_date(spark):
    now, before = dt.datetime(2024, 3, 10, 12, tzinfo=UTC), dt.datetime(2024, 3, 9, 1, tzinfo=UTC)
    ended = [("r1", before, "FAILED", "quota"), ("r0", before, "SUCCEEDED", None)]
    going = [("r2", before, "RUNNING", None)]
    rows = [
        (D(2024, 3, 1), "running", 1, "r1", before, None, None, before, ended),
        (D(2024, 3, 2), "SUCCEEDED", 1, "r9", before, before, None, before, None),
        (D(2024, 3, 3), "FAILED", 2, "r8", before, before, "old", before, []),
    ]
    after = loads.historical_load_run(spark.createDataFrame(rows, LEDGER), D(2024, 3, 1), D(2024, 3, 4), now)
    got = {r["source_date"].day: (r["status"], r["attempt_count"], r["transfer_run_name"], r["last_error"]) for r in after.collect()}
    assert got == {1: ("FAILED", 1, "r1", "quota"), 2: ("SUCCEEDED", 1, "r9", None), 3: ("PENDING", 3, None, None)}

    rows[0] = (D(2024, 3, 1), "PENDING", 1, "r2", before, None, None, before, going)  # still open: nothing is submitted
    after = loads.historical_load_run(spark.createDataFrame(rows, LEDGER), D(2024, 3, 1), D(2024, 3, 5), now)
    assert {r["source_date"].day: r["status"] for r in after.collect()} == {1: "PENDING", 2: "SUCCEEDED", 3: "FAILED"}


# --- backfill candidates --------------------------------------------------------------------

def test_backfill_candidates_by_example(spark):
    now = dt.datetime(2024, 3, 10, 12, tzinfo=UTC)
    ledger_rows = [
        (D(2024, 3, 1), "SUCCEEDED", 1, now - dt.timedelta(days=3)),
        (D(2024, 3, 2), "FAILED", 1, now - dt.timedelta(hours=24)),
        (D(2024, 3, 3), "FAILED", 1, now - dt.timedelta(hours=23)),
        (D(2024, 3, 4), "cancelled", 2, None),
        (D(2024, 3, 5), "FAILED", 3, now - dt.timedelta(days=9)),
        (D(2024, 3, 6), "RUNNING", 1, now - dt.timedelta(days=9)),
        (D(2024, 3, 7), "PAUSED", 0, now - dt.timedelta(days=9)),
        (D(2024, 3, 8), "PENDING", 0, None),
        (D(2024, 2, 1), "FAILED", 1, None),  # before the start
    ]
    ledger = spark.createDataFrame(ledger_rows, "source_date date, status string, attempt_count bigint, updated_at timestamp")
    start, boundary = D(2024, 2, 27), D(2024, 3, 9)
    out = loads.backfill_candidates(ledger, start, boundary, now).collect()
    want = [
        (D(2024, 3, 4), "retry"),  # cancelled, never updated
        (D(2024, 3, 2), "retry"),  # failed exactly a day ago
        (D(2024, 2, 29), "missing"), (D(2024, 2, 28), "missing"), (D(2024, 2, 27), "missing"),
    ]
    assert [(r["source_date"], r["reason"]) for r in out] == want
    assert loads.backfill_candidates(ledger, boundary, start, now).count() == 0


# --- keyed writes ----------------------------------------------------------------------------

def test_keyed_write_summaries(spark):
    schema = "k string, v bigint"
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], schema)
    changes = spark.createDataFrame([("a", 1), ("b", 5), ("c", 7), (None, 9)], schema)
    expected = {
        "upsert": ({"a": 1, "b": 5, "c": 7, None: 9}, (3, 4, 1, 2, 1)),
        "insert_missing": ({"a": 1, "b": 2, "c": 7, None: 3}, (3, 4, 1, 0, 3)),
        "update_only": ({"a": 1, "b": 5, None: 9}, (3, 3, 0, 2, 2)),
    }
    for mode, (table, counts) in expected.items():
        after = loads.keyed_write(target, changes, ["k"], mode)
        assert {r["k"]: r["v"] for r in after.collect()} == table, mode
        assert after.count() == len(table), mode
        s = loads.write_summary(target, changes, after, ["k"], mode).first()
        assert (s["keys_before"], s["keys_after"], s["inserted"], s["updated"], s["ignored_or_unchanged"]) == counts, mode
