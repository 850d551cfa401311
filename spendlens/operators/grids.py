"""Dense date x hour grids.

A grid is the pivot of (date, hour, value) cells onto 24 hour columns, joined
to a spine of dates so that days without data still get a row. The pivot
values are listed explicitly, so Spark needs no extra pass to find them, and
the pivot is an aggregation keyed by date, which shuffles only the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS = list(range(24))


def hour_column(h: int) -> str:
    return f"h{h:02d}"


def hour_grid(cells: DataFrame, spine: DataFrame, date_col: str, fill: Column | None = None) -> DataFrame:
    """One row per spine date with columns h00..h23 from (date_col, hour, value) cells.

    Cells are expected unique per date and hour; an empty cell is NULL, or
    ``fill`` when given.
    """
    pivoted = cells.groupBy(date_col).pivot("hour", HOURS).agg(F.max("value"))
    grid = spine.join(pivoted, date_col, "left")
    out = []
    for h in HOURS:
        v = F.col(f"`{h}`").cast("double")
        if fill is not None:
            v = F.coalesce(v, fill.cast("double"))
        out.append(v.alias(hour_column(h)))
    return grid.select(date_col, *out)


def grid_cells(grid: DataFrame, date_col: str) -> DataFrame:
    """The inverse of ``hour_grid``: one (date, hour, value) row per cell."""
    cells = F.array(*[
        F.struct(F.lit(h).cast("bigint").alias("hour"), F.col(hour_column(h)).alias("value")) for h in HOURS
    ])
    return grid.select(date_col, F.inline(cells))
