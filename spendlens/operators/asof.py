"""As-of lookups by expanding each value's validity into days.

An as-of join (the newest value dated on or before each day, optionally no
older than N days) becomes an equi-join: every value is exploded over the days
it is the answer for, [its date, the next value's date - 1], capped by the
maximum age and the requested span. The expansion has exactly one row per
group and answered day, so it is bounded by groups x days, never by the facts
that later join to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def expand_validity(
    df: DataFrame,
    group_col: str,
    date_col: str,
    start: dt.date,
    end: dt.date,
    max_age_days: int | None = None,
    day_col: str = "day",
) -> DataFrame:
    """One row per (group, day) in [start, end] that a row of df answers.

    df must hold at most one row per (group, date). Each row answers the days
    from its date up to the day before the group's next date, and no more than
    ``max_age_days`` after its own date.
    """
    w = Window.partitionBy(group_col).orderBy(date_col)
    nxt = F.lead(F.col(date_col)).over(w)
    last = F.coalesce(F.date_sub(nxt, 1), F.lit(end))
    if max_age_days is not None:
        last = F.least(last, F.date_add(F.col(date_col), max_age_days))
    last = F.least(last, F.lit(end))
    first = F.greatest(F.col(date_col), F.lit(start))
    days: Column = F.when(first <= last, F.sequence(first, last))
    return df.withColumn("_days", days).select("*", F.explode("_days").alias(day_col)).drop("_days")


def date_spine(spark, start: dt.date, end: dt.date, col: str = "report_date") -> DataFrame:
    """A one-column DataFrame of every date from start to end inclusive."""
    n = (end - start).days + 1
    if n <= 0:
        return spark.range(0).select(F.lit(start).alias(col)).limit(0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(col))
