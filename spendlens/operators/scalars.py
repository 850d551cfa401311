"""Attach a one-row aggregate (totals, bounds) to every row of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every row of df with the columns of a one-row frame.

    ``one_row`` must be a global aggregate (at most one row by construction).
    It is broadcast, so df is not shuffled and keeps its number of rows.
    """
    return df.crossJoin(F.broadcast(one_row))
