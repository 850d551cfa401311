"""Versioned Parquet tables for marts, dimensions and run state.

Plain Parquet has no MERGE, UPDATE or DELETE, and overwriting a folder that a
running query reads corrupts it. So every write goes to a new version folder;
the version is checked, then published by appending to a small pointer table.
The versions of a whole build are published by one file, so readers see all of
its tables or none. They always resolve the newest published version: a failed
or restarted run leaves no half-written table behind, since its version folders
are simply never published.

Dated tables grow by segments: each holds the rows from its own first date on
and replaces what earlier segments say about those dates.

The store root must be a folder every executor sees (the cluster's shared
checkpoint folder by default).
"""

from __future__ import annotations

import datetime as dt
import tempfile
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from spendlens.operators.checks import contract_problems

# Appends to a dated table until its segments are joined into one.
SEGMENTS = 31
_POINTER_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("version", StringType()),
    StructField("path", StringType()),
    StructField("published_seq", LongType()),
    StructField("date_from", DateType()),
    StructField("built_for", TimestampType()),
])


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and must be
    set; only a local session without it (tests, a laptop) gets a new
    temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="spendlens-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there; every other failure is an error."""
    return error.getCondition() == "PATH_NOT_FOUND"


class TableStore:
    """Versioned tables under one root folder, with a pointer table of publications."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "run") -> "TableStore":
        """A fresh store for one run, inside the session's shared folder."""
        return cls(spark, f"{shared_folder(spark)}/spendlens/{name}-{uuid.uuid4().hex[:12]}")

    @property
    def pointer_path(self) -> str:
        return f"{self.root}/_published"

    def _new_version(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write_version(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None
    ) -> str:
        """Write df as a new, unpublished version and return its folder.

        Each task writes its own rows, so a partition has at most one file per
        task: gathering the finished rows first would move a wide table once
        more. Rows are sorted by ``sort_by`` (a date first), whose row-group
        statistics let scoped reads skip most of a file.
        """
        path = f"{self.root}/{name}/v{self._new_version()}"
        order = [*(partition_by or []), *(sort_by or [])]
        if order:
            df = df.sortWithinPartitions(*order)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def release(self, staged: dict[str, str], date_from: dt.date | None = None, built_for: dt.datetime | None = None) -> None:
        """Publish staged versions, their paths by table name, all at once.

        The pointers are rows of one file, which a reader sees whole or not at
        all. ``built_for`` notes the instant that a build stands for.
        """
        now = time.time_ns()
        rows = [(name, path.rsplit("/", 1)[-1], path, now, date_from, built_for) for name, path in staged.items()]
        self.spark.createDataFrame(rows, _POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(self.pointer_path)

    def _pointers(self, name: str) -> list:
        """Publications of a table, oldest first."""
        try:
            pointers = self.spark.read.schema(_POINTER_SCHEMA).parquet(self.pointer_path)
        except AnalysisException as error:
            if is_missing_path(error):
                return []
            raise
        return pointers.where(F.col("table_name") == name).orderBy("published_seq", "version").collect()

    def latest(self, name: str):
        """The newest publication of a table: ``path``, ``built_for``; None if there is none."""
        found = self._pointers(name)
        return found[-1] if found else None

    def latest_path(self, name: str) -> str | None:
        found = self.latest(name)
        return found["path"] if found else None

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame | None:
        """The newest published version of a table, or None if never published."""
        path = self.latest_path(name)
        if path is None:
            return None
        df = self.spark.read.parquet(path)
        return df.select(*columns) if columns else df

    def stage(
        self,
        df: DataFrame,
        name: str,
        contract: StructType | None = None,
        partition_by: dict[str, object] | None = None,
        sort_by: list[str] | None = None,
    ) -> tuple[str, DataFrame]:
        """Check, write and re-check df as a version that readers don't see yet; its path and the written table.

        ``partition_by`` maps extra partition column names to Column
        expressions (such as the month of the report date); they lay out the
        files for pruning and are not part of the returned columns.
        """
        columns = df.columns
        if contract is not None:
            problems = contract_problems(df.schema, contract)
            if problems:
                raise ValueError(f"{name} does not match its contract: {problems}")
        out = df.withColumns(partition_by or {})
        path = self.write_version(out, name, list(partition_by or {}), sort_by)
        written = self.spark.read.schema(out.schema).parquet(path)  # an empty table has no file
        if contract is not None:
            problems = contract_problems(written.select(*columns).schema, contract)
            if problems:
                raise ValueError(f"written {name} does not match its contract: {problems}")
        return path, written.select(*columns)

    def publish(self, df: DataFrame, name: str, *layout, **options) -> DataFrame:
        """Stage df (see ``stage``) and release it at once; return the published table."""
        path, written = self.stage(df, name, *layout, **options)
        self.release({name: path})
        return written

    def append_dates(self, df: DataFrame, name: str, date_col: str, date_from: dt.date) -> None:
        """Add a segment to a dated table: df holds all its rows from ``date_from`` on.

        Every ``SEGMENTS`` times the earlier dates are copied along, which
        keeps a table that grows daily in few folders.
        """
        stored = self._pointers(f"{name}/dates")
        if len(stored) % SEGMENTS == SEGMENTS - 1:
            before = self.read_dates(name, date_col, df.schema).where(F.col(date_col) < F.lit(date_from))
            df, date_from = before.unionByName(df), min(date_from, *[r["date_from"] for r in stored])
        self.release({f"{name}/dates": self.write_version(df, f"{name}/dates")}, date_from)

    def read_dates(self, name: str, date_col: str, schema: StructType) -> DataFrame:
        """A dated table: each segment up to the first date of any later one."""
        frames, end = [self.spark.createDataFrame([], schema)], None
        for row in reversed(self._pointers(f"{name}/dates")):
            if end is None or row["date_from"] < end:
                part = self.spark.read.schema(schema).parquet(row["path"])
                frames.append(part if end is None else part.where(F.col(date_col) < F.lit(end)))
                end = row["date_from"]
        return reduce(DataFrame.unionByName, frames)

    def append_runs(self, df: DataFrame, name: str, run_key: str) -> DataFrame:
        """Append the runs in df that an append-only history lacks; return the whole history.

        ``run_key`` names a run: the rows of one whose key is already stored
        are left out, so a repeated or restarted job never adds a run twice.
        """
        stored = self.history(name, df.schema)
        if stored is not None:
            df = df.join(stored.select(run_key).distinct(), run_key, "left_anti").select(*df.columns)
        path = self.write_version(df, f"{name}/runs")
        if stored is None or not self.spark.read.schema(df.schema).parquet(path).isEmpty():
            self.release({f"{name}/runs": path})
        return self.history(name, df.schema)

    def history(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        paths = [r["path"] for r in self._pointers(f"{name}/runs")]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)
