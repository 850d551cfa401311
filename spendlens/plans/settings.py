"""Run settings and thresholds, with the defaults the reports were designed for."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AS_OF_SETTING = "spendlens.as_of"


@dataclass(frozen=True)
class Thresholds:
    """Audit and alert thresholds (the 'default' client's values)."""

    min_keyword_spend_eur: float = 3.0
    min_keyword_clicks: int = 20
    low_quality_score: int = 5
    budget_exhausted_zero_spend_hours: int = 3
    budget_exhausted_min_cost_eur: float = 25.0
    anomaly_drop_pct: float = 0.25


@dataclass(frozen=True)
class Settings:
    """Everything a build needs besides its input tables.

    ``as_of`` replaces the wall clock: every "today", lag and run instant is
    derived from it, so a rerun of the same day gives the same tables.
    """

    as_of: dt.datetime = dt.datetime(2024, 7, 1, 6, 0, tzinfo=dt.timezone.utc)
    report_zone: str = "Europe/Sofia"
    fx_spine_start: dt.date = dt.date(2019, 1, 1)
    fx_carry_days: int = 30
    snapshot_lookback_days: int = 7
    max_raw_lag_days: int = 3
    thresholds: Thresholds = Thresholds()

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Settings":
        """Defaults, with ``as_of`` from the session setting ``spendlens.as_of`` where it is set.

        The setting is an ISO 8601 instant such as 2026-08-01T03:30:00+00:00; without an offset it is UTC.
        """
        text = spark.conf.get(AS_OF_SETTING, None)
        if not text:
            return cls()
        as_of = dt.datetime.fromisoformat(text)
        return cls(as_of=as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc))

    @property
    def as_of_date_utc(self) -> dt.date:
        return self.as_of.astimezone(dt.timezone.utc).date()

    @property
    def fx_spine_end(self) -> dt.date:
        """The rate calendar runs to the day after as_of."""
        return self.as_of_date_utc + dt.timedelta(days=1)


def pivot_thresholds(cfg: DataFrame, client_id: str = "default") -> DataFrame:
    """One wide row of thresholds from (client_id, threshold_key, threshold_value) rows.

    Only the given client's rows count; a key without a row is NULL.
    """
    rows = cfg.where(F.col("client_id") == client_id)
    return rows.agg(*[
        F.max(F.when(F.col("threshold_key") == f.name, F.col("threshold_value"))).cast("double").alias(f.name)
        for f in fields(Thresholds)
    ])


def thresholds_from(cfg: DataFrame, client_id: str = "default") -> Thresholds:
    """Thresholds from configuration rows (one row is collected), defaults where a key is missing."""
    row = pivot_thresholds(cfg, client_id).first().asDict()
    default = Thresholds()
    values = {}
    for f in fields(Thresholds):
        v = row.get(f.name)
        kind = type(getattr(default, f.name))
        values[f.name] = getattr(default, f.name) if v is None else kind(v)
    return Thresholds(**values)


def cluster_conf(executor_cores_total: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Spark settings the jobs are planned for on a large cluster.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones (a customer may hold a large share of the keyword rows), so the
    initial shuffle width only needs to be generous: a few tasks per core.
    File splits of ``target_partition_mb`` keep scan tasks in memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.shuffle.partitions": str(max(200, 3 * executor_cores_total)),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.session.timeZone": "UTC",
    }
