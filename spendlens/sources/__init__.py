"""Readers for the raw exports and the versioned table store."""

from spendlens.sources.raw import RAW_SCHEMAS, RawTables, read_recent_snapshots, read_sharded
from spendlens.sources.store import TableStore, shared_folder

__all__ = ["RAW_SCHEMAS", "RawTables", "TableStore", "read_recent_snapshots", "read_sharded", "shared_folder"]
