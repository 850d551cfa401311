"""Keyed state changes expressed as DataFrame-to-DataFrame operators.

Plain Parquet has no MERGE, so each operator returns the new state; the caller
writes it as a new version. All are idempotent: applying the same batch twice
gives the same state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.latest import newest_per_key
from spendlens.operators.scalars import with_scalars


def _null_safe_on(left: str, right: str, keys: list[str]):
    """Null-safe equality of keys between two aliased frames."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def merge_dimension(state: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Accumulating upsert: batch rows replace matching keys, absent keys are kept.

    Keys compare null-safely, so a NULL key is replaced instead of duplicated
    on every run. Columns follow the batch; state columns the batch lacks are
    dropped and new batch columns are NULL for kept state rows.
    """
    if state is None:
        return batch
    kept = state.alias("s").join(batch.alias("b"), _null_safe_on("s", "b", keys), "left_anti")
    kept = kept.select(*[F.col(c) if c in state.columns else F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in batch.columns])
    return kept.unionByName(batch)


def replace_date_range(
    target: DataFrame | None,
    batch: DataFrame,
    group_col: str = "currency",
    date_col: str = "report_date",
) -> DataFrame:
    """Idempotent range load: drop target rows the batch covers, then append it.

    Covered rows are those of the batch's groups (currencies) dated between
    the batch's smallest and largest date. Rows outside that range, and rows
    of other groups, are kept. An empty batch changes nothing.
    """
    if target is None:
        return batch
    per_group = batch.groupBy(F.col(group_col).alias("_g")).agg(
        F.min(date_col).alias("_glo"), F.max(date_col).alias("_ghi")
    )
    # One row per batch group, with the date range of the whole batch.
    span = per_group.agg(F.min("_glo").alias("_lo"), F.max("_ghi").alias("_hi"))
    covered = with_scalars(per_group.select("_g"), span)
    flagged = target.join(covered, target[group_col] == F.col("_g"), "left")
    in_range = F.col("_g").isNotNull() & F.col(date_col).between(F.col("_lo"), F.col("_hi"))
    kept = flagged.where(~in_range).select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def upsert_rows(target: DataFrame, changes: DataFrame, keys: list[str], mode: str) -> DataFrame:
    """Keyed write of ``changes`` into ``target``.

    mode 'upsert': changed keys take the change row, new keys are inserted;
    'insert_missing': only keys absent from target are inserted;
    'update_only': keys present in target take the change's non-key columns,
    new keys are ignored. Columns of target are kept in order. Of several
    changes for one key the greatest wins, compared by the other columns in
    their order, NULL lowest.
    """
    cols = target.columns
    rest = [F.col(c).desc_nulls_last() for c in cols if c not in keys]
    changes = newest_per_key(changes.select(*cols), keys, rest or [F.lit(1)])
    if mode == "upsert":
        return merge_dimension(target, changes, keys).select(*cols)
    if mode == "insert_missing":
        new = changes.alias("c").join(target.alias("t"), _null_safe_on("c", "t", keys), "left_anti")
        return target.unionByName(new)
    if mode == "update_only":
        hits = changes.withColumn("_hit", F.lit(True)).alias("c")
        t = target.alias("t")
        joined = t.join(hits, _null_safe_on("t", "c", keys), "left")
        hit = F.coalesce(F.col("c._hit"), F.lit(False))
        return joined.select(
            *[
                F.col(f"t.{c}").alias(c) if c in keys else F.when(hit, F.col(f"c.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                for c in cols
            ]
        )
    raise ValueError(f"unknown upsert mode {mode!r}")
