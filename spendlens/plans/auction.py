"""Auction and competitor reports over the competitor auction-share export.

Shares are percent points in the export (fractions only in the monthly mart);
daily, weekly and monthly rows are kept apart by the ``grain`` column and are
never rolled into each other. NaN and NULL shares are skipped by the means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.scope import Scope
from spendlens.operators.latest import first_of
from spendlens.operators.scalars import with_scalars

SHARES = ["search_impr_share", "search_overlap_rate", "search_outranking_share"]


def _finite(c: str) -> Column:
    """The value, or NULL when it is NULL, NaN or infinite (so means skip it)."""
    return F.when(F.abs(F.col(c)) < float("inf"), F.col(c))


def _date_range(date_col: str, date_from: dt.date | None, date_to: dt.date | None) -> Column:
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col(date_col) >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (F.col(date_col) <= F.lit(date_to))
    return cond


def auction_rows(auction: DataFrame, grain: str = "daily", date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Rows of one grain in the date range, with a common ``bucket_date``."""
    d = auction.where((F.col("grain") == grain) & _date_range("date", date_from, date_to))
    return d.select(
        "account_name", "customer_id", F.col("date").alias("bucket_date"), "campaign_name", "display_url_domain",
        *[F.col(s).cast("double").alias(s) for s in SHARES],
    )


def auction_coverage(auction: DataFrame, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Per grain: overall date bounds and, within range, distinct accounts, campaigns, domains and rows.

    One scan with conditional aggregates; the overall bounds are a one-row
    aggregate attached to every grain row.
    """
    inside = _date_range("date", date_from, date_to)

    def distinct_nonempty(c: str) -> Column:
        return F.count_distinct(F.when(inside & F.col(c).isNotNull() & (F.col(c) != ""), F.col(c)))

    per_grain = auction.groupBy("grain").agg(
        distinct_nonempty("customer_id").alias("accounts"),
        distinct_nonempty("campaign_name").alias("campaigns"),
        distinct_nonempty("display_url_domain").alias("domains"),
        F.count_if(inside).alias("row_count"),
    )
    bounds = auction.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    return with_scalars(per_grain, bounds).select(
        "grain", "min_date", "max_date", "accounts", "campaigns", "domains", "row_count"
    )


def competitor_rows(rows: DataFrame) -> DataFrame:
    """Rows of competitors only: trimmed domain, leaving out blanks and the account itself ('you')."""
    domain = F.trim(F.col("display_url_domain"))
    return rows.where(domain.isNotNull() & (domain != "") & (F.lower(domain) != "you")).withColumn("domain", domain)


def competitor_stats(rows: DataFrame) -> DataFrame:
    """Per competitor domain: row count and mean of finite impression shares."""
    return competitor_rows(rows).groupBy("domain").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(_finite("search_impr_share")).alias("mean_impr_share")
    )


def _last_two_buckets(rows: DataFrame) -> DataFrame:
    """Per domain seen in the newest or the previous observed bucket: its mean share in each.

    ``newest`` and ``previous`` are structs of bucket_date and mean_impr_share,
    NULL where the domain is absent. Empty with fewer than two buckets.
    """
    means = competitor_rows(rows).groupBy("bucket_date", "domain").agg(
        F.avg(_finite("search_impr_share")).alias("mean_impr_share")
    )
    observed = means.agg(F.sort_array(F.collect_set("bucket_date"), asc=False).alias("_buckets"))
    last = with_scalars(means, observed).where(
        (F.size("_buckets") > 1) & (F.col("bucket_date") >= F.get("_buckets", F.lit(1)))
    )

    def seen(n: int) -> Column:
        here = F.col("bucket_date") == F.get("_buckets", F.lit(n))
        return F.max(F.when(here, F.struct("bucket_date", "mean_impr_share")))

    return last.groupBy("domain").agg(seen(0).alias("newest"), seen(1).alias("previous"))


def competitor_newcomers(rows: DataFrame) -> DataFrame:
    """Domains in the newest bucket that were absent from the previous observed one."""
    return _last_two_buckets(rows).where(F.col("previous").isNull()).select("domain", "newest.*")


def competitor_exits(rows: DataFrame) -> DataFrame:
    """Domains in the previous observed bucket that are gone from the newest one."""
    return _last_two_buckets(rows).where(F.col("newest").isNull()).select("domain", "previous.*")


def major_competitors(stats: DataFrame) -> DataFrame:
    """The most visible competitor (rows, then share) and the strongest (share, then rows).

    Without any share, the strongest is the most visible one.
    """
    has_share = F.col("mean_impr_share").isNotNull()
    share = F.coalesce(F.col("mean_impr_share"), F.lit(0.0))
    payload = [F.col("domain"), F.col("row_count"), F.col("mean_impr_share")]
    picks = stats.agg(
        first_of([-F.col("row_count"), ~has_share, -share, F.col("domain")], payload).alias("most_visible"),
        first_of([~has_share, -share, -F.col("row_count"), F.col("domain")], payload).alias("strongest"),
    )
    def pick(kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.col(f"{kind}.domain").alias("domain"),
            F.col(f"{kind}.row_count").alias("row_count"), F.col(f"{kind}.mean_impr_share").alias("mean_impr_share"),
        )

    kinds = F.array(pick("most_visible"), pick("strongest"))
    return picks.select(F.inline(kinds)).where(F.col("domain").isNotNull())


def auction_trend(rows: DataFrame) -> DataFrame:
    """Per bucket: row count and unweighted means of the three shares (account rows included)."""
    return rows.groupBy("bucket_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(_finite("search_impr_share")).alias("mean_impr_share"),
        F.avg(_finite("search_overlap_rate")).alias("mean_overlap_rate"),
        F.avg(_finite("search_outranking_share")).alias("mean_outranking_share"),
    )


def competition(auction_monthly: DataFrame, scope: Scope, limit: int = 60) -> DataFrame:
    """Monthly competitor rows of the months the scope touches, newest first, top 60."""
    first = scope.date_from.replace(day=1)
    last = scope.date_to.replace(day=1)
    d = auction_monthly.where(F.col("report_month").between(F.lit(first), F.lit(last)) & scope.entity_condition())
    return d.select(
        "client_id", "account_id", "report_month", "competitor_domain", "impression_share", "overlap_rate", "outranking_share"
    ).orderBy(
        F.col("report_month").desc(), F.col("impression_share").desc_nulls_last(),
        F.col("account_id").asc_nulls_first(), F.col("competitor_domain").asc_nulls_first(),
    ).limit(limit)
