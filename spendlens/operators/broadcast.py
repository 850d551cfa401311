"""Broadcast a join side only after checking its size.

Configuration tables and the rate calendar are small by construction, but a
misconfigured source (a calendar spine over centuries, an account table
loaded with history) must not be shipped to every executor. ``bounded``
counts at most ``max_rows + 1`` rows of the side (a limited scan that stops
early) and hints a broadcast only when it fits; otherwise the side is
returned unhinted and Spark picks the join from its size estimates, with
adaptive execution able to switch at run time.

Use it for sides that are cheap to evaluate (configuration, rate tables).
An aggregate of the facts is left unhinted instead: counting it would run
its whole plan twice, and adaptive execution already broadcasts it at run
time when its shuffle output turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 64 MiB of narrow rows; well under the driver and executor memory of any cluster.
DEFAULT_MAX_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    """True when df has at most max_rows rows (reads no more than max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """df with a broadcast hint when it has at most max_rows rows, else df unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df
