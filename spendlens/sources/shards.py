"""Exports that arrive as one table per manager account: shards under a common root.

A shard is a folder named ``p_ads_FAMILY_SOURCE``. Its rows don't name their
source; the folder does. Characters that can't stand in a folder's name are
percent-encoded.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.raw import RAW_SCHEMAS, read_sharded

# Family: the raw table that its shards make up.
FAMILIES = {
    "Campaign": "campaign_snapshots", "AdGroup": "ad_group_snapshots", "Keyword": "keyword_snapshots", "Ad": "ad_snapshots",
    "KeywordStats": "keyword_stats", "AdStats": "ad_stats", "HourlyCampaignStats": "campaign_hourly_stats",
    "SearchQueryStats": "search_term_stats",
}


def shard_name(family: str, source: str) -> str:
    return f"p_ads_{family}_{quote(source, safe='')}"


def write_shards(df: DataFrame, root: str, family: str) -> None:
    """Lay a table out as one shard per ``transfer_source``; sources are few, rows may be many."""
    for row in df.select("transfer_source").distinct().collect():
        source = row["transfer_source"]
        df.where(F.col("transfer_source") == F.lit(source)).drop("transfer_source").write.parquet(f"{root}/{shard_name(family, source)}")


def find_shards(spark: SparkSession, root: str, family: str) -> dict[str, str]:
    """Folder of each source of a family, as found under the root now.

    Other families are not touched, also if their name starts the same.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    start = shard_name(family, "")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in found if f.isDirectory()]
    return {unquote(n.removeprefix(start)): f"{root}/{n}" for n in sorted(names) if n.startswith(start)}


def read_family(spark: SparkSession, root: str, family: str) -> DataFrame:
    """The raw table that a family's shards make up, with declared types; ``transfer_source`` names the shard."""
    schema = RAW_SCHEMAS[FAMILIES[family]]
    shards = find_shards(spark, root, family)
    if not shards:
        raise FileNotFoundError(f"no shard of {family} under {root}")
    return read_sharded(spark, shards, schema).select(*schema.names)


def read_families(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every raw table that has shards under the root, by name: ``provided`` for a job."""
    return {table: read_family(spark, root, family) for family, table in FAMILIES.items() if find_shards(spark, root, family)}
