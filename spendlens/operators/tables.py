"""Report-table operators: re-graining, period alignment, totals, filters, facets, sorting.

They run on whole report tables as Spark jobs. Re-grained ratios are 0 (not
NULL) on a zero divisor, as trend charts show them; totals recompute every
ratio from the summed columns instead of adding up row ratios.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import safe_div, zero_div
from spendlens.operators.grids import grid_cells
from spendlens.operators.scalars import with_scalars

GRAINS = {"week": "week", "month": "month"}


def _bucket(date_col: str, grain: str) -> Column:
    if grain not in GRAINS:
        raise ValueError("grain must be 'week' or 'month'")
    return F.date_trunc(GRAINS[grain], F.col(date_col)).cast("date")


def regrain(df: DataFrame, date_col: str, grain: str, sums: dict[str, str], ratios: dict[str, tuple[str, str]]) -> DataFrame:
    """Daily rows to Monday weeks or months: observed bounds, ISO week, sums and ratios.

    ``sums`` maps output names to their type; NULL counts as 0. ``ratios``
    maps names to (numerator, denominator) over the sums, 0 on a zero divisor.
    """
    agg = df.groupBy(_bucket(date_col, grain).alias("bucket_start")).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in sums.items()],
    )
    return agg.select(
        "bucket_start", "first_date", "last_date",
        F.extract(F.lit("YEAROFWEEK"), F.col("bucket_start")).cast("bigint").alias("iso_year"),
        F.weekofyear("bucket_start").cast("bigint").alias("iso_week"),
        *sums.keys(),
        *[zero_div(n, d).alias(name) for name, (n, d) in ratios.items()],
    )


def regrain_trend(trend: DataFrame, grain: str = "week") -> DataFrame:
    """The daily ad trend re-grained, with CPC, ROAS and conversion rate recomputed."""
    sums = {"cost_eur": "double", "clicks": "bigint", "impressions": "bigint", "conversions": "double", "conversion_value_eur": "double"}
    ratios = {"cpc": ("cost_eur", "clicks"), "roas": ("conversion_value_eur", "cost_eur"), "conversion_rate": ("conversions", "clicks")}
    return regrain(trend, "report_date", grain, sums, ratios)


def regrain_shop_trend(trend: DataFrame, grain: str = "week") -> DataFrame:
    """The daily commerce trend re-grained; daily order counts add up."""
    sums = {"revenue": "double", "items_viewed": "bigint", "items_added_to_cart": "bigint", "items_purchased": "bigint", "orders": "bigint"}
    return regrain(trend, "event_date", grain, sums, {"aov": ("revenue", "orders")})


def align_periods(current: DataFrame, previous: DataFrame, date_col: str = "report_date",
                  values: tuple[str, ...] = ("cost_eur", "conversion_value_eur"),
                  previous_names: tuple[str, ...] = ("previous_cost_eur", "previous_value_eur")) -> DataFrame:
    """Pair the n-th bucket of the current period with the n-th of the previous one.

    Pairing is by position, not by date offset. Trend tables hold one row
    per bucket, so numbering them is cheap.
    """
    def numbered(df: DataFrame) -> DataFrame:
        w = Window.partitionBy(F.lit(1)).orderBy(date_col)
        return df.withColumn("position", F.row_number().over(w).cast("bigint"))

    cur = numbered(current).select("position", date_col, *values)
    prev = numbered(previous).select(
        "position", F.col(date_col).alias("previous_date"),
        *[F.col(v).alias(p) for v, p in zip(values, previous_names)],
    )
    return cur.join(prev, "position", "left").select("position", date_col, *values, "previous_date", *previous_names)


def table_totals(df: DataFrame, flag_columns: tuple[str, ...] = ()) -> DataFrame:
    """Totals row of a report table: row count, true flags, sums and recomputed ratios."""
    sums = [c for c in ("cost_eur", "clicks", "impressions", "conversions", "conversion_value_eur", "campaign_budget_eur") if c in df.columns]
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(f)).alias(f"{f}_count") for f in flag_columns],
        *[F.sum(c).alias(c) for c in sums],
    )
    return agg.select(
        "*",
        safe_div("clicks", "impressions").alias("ctr"),
        safe_div("conversions", "clicks").alias("conversion_rate"),
        safe_div("cost_eur", "clicks").alias("cpc"),
        safe_div("cost_eur", "conversions").alias("cpa"),
        safe_div("conversion_value_eur", "cost_eur").alias("roas"),
    )


def heatmap_intensity(grid: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Colour intensity of each positive cell, scaled between the grid's min and max."""
    cells = grid_cells(grid, date_col).where(F.col("value") > 0)
    bounds = cells.agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    out = with_scalars(cells, bounds)
    scaled = (F.col("value") - F.col("_lo")) / F.greatest(F.col("_hi") - F.col("_lo"), F.lit(1.0))
    return out.select(date_col, "hour", "value", F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)).alias("intensity"))


def filter_table(
    df: DataFrame,
    search: str | None = None,
    regex: bool = False,
    exclude: bool = False,
    equals: dict[str, str] | None = None,
    in_sets: dict[str, list[str]] | None = None,
    bounds: dict[str, tuple[float | None, float | None]] | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    """Filter a report table like its interactive view does.

    ``search`` is a case-insensitive substring (or, with ``regex``, pattern)
    over the space-joined text of ``fields`` (all string columns by default);
    ``exclude`` negates it. ``equals`` compares case-insensitively,
    ``in_sets`` is a multi-select, ``bounds`` are inclusive (min, max) on
    numbers with NULL read as 0.
    """
    out = df
    if search:
        text_cols = fields or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        hay = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in text_cols]))
        if regex:
            hit = hay.rlike("(?iu)" + search)
        else:
            hit = F.instr(hay, search.lower()) > 0
        out = out.where(~hit if exclude else hit)
    for c, v in (equals or {}).items():
        out = out.where(F.lower(F.col(c)) == F.lit(v.lower()))
    for c, vs in (in_sets or {}).items():
        out = out.where(F.col(c).isin(*vs))
    for c, (lo, hi) in (bounds or {}).items():
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        if lo is not None:
            out = out.where(v >= lo)
        if hi is not None:
            out = out.where(v <= hi)
    return out


def facet_values(df: DataFrame, facets: list[str], selected: dict[str, list[str]] | None = None) -> DataFrame:
    """Per facet, the values left by every other facet's selection, plus its own selected values.

    One pass: each row emits a (facet, value) pair for every facet whose
    other selections it satisfies; one distinct collapses them.
    """
    selected = selected or {}

    def passes(c: str) -> Column:
        vs = selected.get(c)
        return F.col(c).isin(*vs) if vs else F.lit(True)

    pairs = []
    for f in facets:
        others = F.lit(True)
        for g in facets:
            if g != f:
                others = others & passes(g)
        v = F.col(f).cast("string")
        pairs.append(F.when(others & v.isNotNull() & (F.trim(v) != ""), F.struct(F.lit(f).alias("facet"), v.alias("value"))))
    from_rows = df.select(F.explode(F.filter(F.array(*pairs), lambda x: x.isNotNull())).alias("p")).select("p.*")
    own = [(f, v) for f, vs in selected.items() if f in facets for v in vs]
    out = from_rows
    if own:
        spark = df.sparkSession
        out = out.unionByName(spark.createDataFrame(own, "facet string, value string"))
    return out.distinct()


def sort_table(df: DataFrame, key: str, descending: bool = False) -> DataFrame:
    """Typed sort: booleans, numbers with NULL as 0, text ignoring case and accents."""
    t = df.schema[key].dataType.simpleString()
    if t in ("string",):
        k = F.collate(F.col(key), "UNICODE_CI_AI")
    elif t == "boolean":
        k = F.coalesce(F.col(key), F.lit(False))
    else:
        k = F.coalesce(F.col(key).cast("double"), F.lit(0.0))
    order = k.desc() if descending else k.asc()
    return df.orderBy(order, *[F.col(c).asc_nulls_first() for c in df.columns if c != key and df.schema[c].dataType.simpleString() in ("string", "date", "bigint")])
