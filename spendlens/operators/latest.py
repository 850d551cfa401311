"""Newest row per key, and newest value per group inside an aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (row_number = 1).

    Catalyst plans this as a window group limit: each task keeps only the top
    row per key before the shuffle, so the exchange carries at most one row per
    key and task instead of the whole snapshot history.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_of(order_keys: list[Column], values: list[Column]) -> Column:
    """Aggregate: the values of the row that sorts first under ``order_keys``.

    ``order_keys`` must sort ascending and be NULL-free (negate numbers and
    dates for "newest first"; pair a text key with an is-NULL flag for NULLs
    last). The minimum of a struct compares field by field, so this is an
    ordinary aggregate with map-side partial aggregation: no window, no sort
    of the whole group, and it works on a skewed key.
    """
    fields = [k.alias(f"_k{i}") for i, k in enumerate(order_keys)] + values
    return F.min(F.struct(*fields))


def nulls_last_text(c: Column) -> list[Column]:
    """Sort keys for ascending text with NULLs last, usable in ``first_of``."""
    return [c.isNull(), F.coalesce(c, F.lit(""))]


def newest_date_key(c: Column) -> Column:
    """An ascending sort key that puts the newest date first."""
    return -F.unix_date(c)
