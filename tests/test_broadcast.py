"""The size-checked broadcast hint."""

from __future__ import annotations

from spendlens.operators.broadcast import bounded, fits


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_small_sides_are_hinted_and_large_ones_are_not(spark):
    df = spark.range(5)
    assert fits(df, 5) and not fits(df, 4)
    assert _hinted(bounded(df, 5))
    assert not _hinted(bounded(df, 4))
    big = spark.range(10).join(bounded(spark.range(20), 3), "id")
    assert big.count() == 10
