"""Data-quality checks. Each returns the offending rows; an empty result passes.

All checks are single scans (or one anti join), so running them after every
build costs one pass per table rather than one per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from spendlens.operators.broadcast import bounded, fits


def _type_name(t: DataType) -> str:
    return t.simpleString()


def contract_problems(actual: StructType, expected: StructType) -> list[tuple[str, str | None, str | None, str]]:
    """(column, expected type, actual type, problem) for every mismatch.

    Names and types must match the declared schema; nullability is ignored.
    """
    exp = {f.name: f.dataType for f in expected.fields}
    act = {f.name: f.dataType for f in actual.fields}
    out = []
    for name, t in exp.items():
        if name not in act:
            out.append((name, _type_name(t), None, "missing"))
        elif _type_name(act[name]) != _type_name(t):
            out.append((name, _type_name(t), _type_name(act[name]), "retyped"))
    for name, t in act.items():
        if name not in exp:
            out.append((name, None, _type_name(t), "extra"))
    return out


def check_not_null(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Rows with a NULL in any of the columns, listing which in column order.

    One pass over the table: a row fails when any column is NULL, and
    ``null_columns`` names the NULL ones joined by single spaces.
    """
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    names = F.concat_ws(" ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.where(any_null).select(*keep, names.alias("null_columns"))


def check_unique_grain(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Grain values that occur more than once, with their count (NULLs equal)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def count_repeated_keys(df: DataFrame, keys: list[str]) -> int:
    """How many rows ``check_unique_grain`` finds in a stored table, without shuffling all of its keys.

    Equal keys have equal hashes, so only the hashes move. Keys whose hash
    occurs again are then compared as they are.
    """
    hashed = df.select(*keys, F.xxhash64(*keys).alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").persist()
    try:
        suspects = hashed.join(F.broadcast(again), "_hash", "left_semi") if fits(again) else df
        return check_unique_grain(suspects, keys).count()
    finally:
        again.unpersist()


def check_accepted_values(df: DataFrame, table_name: str, column: str, values: list[str]) -> DataFrame:
    """Values of a column outside an allowed set, with their row count; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            "row_count",
        )
    )


def check_relationship(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL child keys with no parent row."""
    kids = child.select(*keys).where(F.col(keys[-1]).isNotNull()).distinct()
    return kids.join(parent.select(*keys).distinct(), on=keys, how="left_anti")


def contract_report(spark, produced: dict[str, StructType], declared: dict[str, StructType]) -> DataFrame:
    """One row per missing, extra or retyped column of each produced table.

    Only schemas are compared (no data is read); a correct build gives no rows.
    """
    rows = [
        (name, col, exp, act, problem)
        for name, schema in produced.items()
        if name in declared
        for col, exp, act, problem in contract_problems(schema, declared[name])
    ]
    return spark.createDataFrame(
        rows, "mart_name string, column_name string, expected_type string, actual_type string, problem string"
    )


def _known_currencies(rates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trimmed currency and first known rate date over the feed and the seed rates."""
    feed = rates.select(F.trim("currency").alias("currency"), F.col("report_date").alias("d"))
    seed = seeds.select(F.trim("currency").alias("currency"), F.col("valid_from").alias("d"))
    return feed.unionByName(seed).groupBy("currency").agg(F.min("d").alias("first_rate_date"))


def check_currency_coverage(accounts: DataFrame, rates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Currencies of active accounts found in neither rate source (trimmed)."""
    used = accounts.where(F.col("is_active")).select(F.trim("currency").alias("currency")).distinct()
    return used.join(_known_currencies(rates, seeds).select("currency"), "currency", "left_anti")


def check_fx_date_coverage(facts: DataFrame, accounts: DataFrame, calendar: DataFrame, rates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Active account-days with activity and no euro rate, except days before the currency's first rate.

    A currency with no rate at all is always reported. Account-days are
    distinct (account, date) pairs of the facts; the calendar side is an
    anti join on the same pair.
    """
    active = bounded(accounts.where(F.col("is_active")).select("account_id", F.trim("currency").alias("currency")))
    days = facts.select(F.col("customer_id").cast("string").alias("account_id"), F.col("segments_date").alias("report_date")).distinct()
    days = days.join(active, "account_id", "inner")
    missing = days.join(calendar.select("account_id", "report_date"), ["account_id", "report_date"], "left_anti")
    first = bounded(_known_currencies(rates, seeds))
    out = missing.join(first, "currency", "left")
    return out.where(F.col("first_rate_date").isNull() | (F.col("report_date") >= F.col("first_rate_date"))).select(
        "account_id", "report_date", "currency"
    )
