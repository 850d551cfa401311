"""Per-recipient health digests and per-account detail pages.

Both read published tables only: the data-freshness table (one row per
active account), the alerts mart and the access grants. Alerts grow with the
data, so they are counted per account (and type) before any join; the joins
then see at most one row per account, type and recipient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.scalars import with_scalars
from spendlens.plans.access import ALL, user_key

FRESHNESS_STATUSES = ["ok", "stale", "error", "backfilling"]
DIGEST_COLUMNS = [
    "telegram_chat_id", "email", "is_admin", "section", "item", "account_name", "freshness_status",
    "last_data_date", "accounts", "alerts",
]


HEAD = ["telegram_chat_id", "email", "is_admin"]


def granted_accounts(recipients: DataFrame, grants: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts that each recipient who is no admin may see, one row per recipient and account.

    These are the accounts of their active grants' clients where the grant
    names the account or ``__all__``.
    """
    mine = grants.where(F.col("is_active")).select(user_key().alias("email"), "client_id", F.col("account_id").alias("_granted")).join(
        recipients.where(~F.col("is_admin")).select(*HEAD), "email", "inner"
    ).distinct()
    seen = accounts.join(mine, "client_id", "inner").where((F.col("_granted") == ALL) | (F.col("_granted") == F.col("account_id")))
    return seen.drop("_granted").dropDuplicates(["telegram_chat_id", "account_id"])


def for_admins(df: DataFrame, recipients: DataFrame) -> DataFrame:
    """Every row of df for each admin; the admins are few and travel as one row."""
    admins = recipients.where(F.col("is_admin")).agg(F.collect_list(F.struct(*HEAD)).alias("_admins"))
    return with_scalars(df, admins).select(F.explode("_admins").alias("_a"), *df.columns).select("_a.*", *df.columns)


def _sections(accounts: DataFrame, alerts_by_type: DataFrame, head: list[str]) -> DataFrame:
    """Status counts, accounts not ok and alerts by type, per value of the head columns."""
    per_account = alerts_by_type.groupBy("account_id").agg(F.sum("alerts").alias("alerts"))
    statuses = accounts.groupBy(*head).agg(
        *[F.count_if(F.col("freshness_status") == s).alias(s) for s in FRESHNESS_STATUSES]
    )
    status_rows = statuses.select(
        *head, F.explode(F.array(*[
            F.struct(F.lit(s).alias("item"), F.col(s).cast("bigint").alias("accounts")) for s in FRESHNESS_STATUSES
        ])).alias("_s")
    ).select(
        *head, F.lit("status").alias("section"), "_s.item", F.lit(None).cast("string").alias("account_name"),
        F.col("_s.item").alias("freshness_status"), F.lit(None).cast("date").alias("last_data_date"),
        "_s.accounts", F.lit(None).cast("bigint").alias("alerts"),
    )
    account_rows = accounts.where(F.col("freshness_status") != "ok").join(per_account, "account_id", "left").select(
        *head, F.lit("account").alias("section"), F.col("account_id").alias("item"), "account_name",
        "freshness_status", "last_data_date", F.lit(None).cast("bigint").alias("accounts"),
        F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
    )
    alert_rows = accounts.select(*head, "account_id").join(alerts_by_type, "account_id", "inner").groupBy(
        *head, "alert_type"
    ).agg(F.sum("alerts").cast("bigint").alias("alerts")).select(
        *head, F.lit("alert").alias("section"), F.col("alert_type").alias("item"),
        F.lit(None).cast("string").alias("account_name"), F.lit(None).cast("string").alias("freshness_status"),
        F.lit(None).cast("date").alias("last_data_date"), F.lit(None).cast("bigint").alias("accounts"), "alerts",
    )
    return status_rows.unionByName(account_rows).unionByName(alert_rows)


def health_digest(
    freshness: DataFrame, alerts: DataFrame, recipients: DataFrame, grants: DataFrame, as_of: dt.date, alert_days: int = 1
) -> DataFrame:
    """Per digest recipient: accounts per freshness status, unhealthy accounts, alerts by type.

    Sections (one row each): ``status`` rows count the recipient's accounts in
    each of ok, stale, error and backfilling (zeros included); ``account``
    rows list each account not ``ok`` with its recent alert count; ``alert``
    rows count recent alerts per type. Recent means dated on or after
    ``as_of - alert_days``. Admins see every account, so what they get is
    counted once and handed to each of them.
    """
    since = as_of - dt.timedelta(days=alert_days)
    recent = alerts.where(F.col("report_date") >= F.lit(since))
    by_type = recent.groupBy("account_id", "alert_type").agg(F.count(F.lit(1)).alias("alerts"))
    granted = _sections(granted_accounts(recipients, grants, freshness), by_type, HEAD)
    return for_admins(_sections(freshness, by_type, []), recipients).unionByName(granted).select(*DIGEST_COLUMNS)


DETAIL_COLUMNS = [
    "account_id", "client_id", "account_name", "row_kind", "position", "report_date", "cost_eur", "clicks",
    "impressions", "conversions", "conversion_value_eur", "ctr", "cpc_eur", "cpa_eur", "roas", "alert_type",
    "severity", "alert_message", "page", "alerts_matching", "alerts_after_page", "alerts_hidden_by_severity",
]

_DAILY_FIELDS = ["cost_eur", "clicks", "impressions", "conversions", "conversion_value_eur", "ctr", "cpc_eur", "cpa_eur", "roas"]


def _nulls(names: list[str], types: dict[str, str]) -> list[Column]:
    return [F.lit(None).cast(types[n]).alias(n) for n in names]


def account_detail(
    overview: DataFrame,
    alerts: DataFrame,
    as_of: dt.date,
    severity: str = "high",
    page: int = 0,
    page_size: int = 20,
    days: int = 7,
    alert_days: int = 7,
) -> DataFrame:
    """Per account: its newest daily rows and one page of its recent alerts.

    ``daily`` rows are the account's newest ``days`` overview rows, newest
    first. ``alert`` rows are page ``page`` (0-based, ``page_size`` per page)
    of its alerts dated on or after ``as_of - alert_days``, newest first,
    then by severity and type; with severity 'high' only high alerts count
    and the others are reported as hidden. Every row carries the account's
    matching-alert total and how many follow the page. Both rankings filter
    on the rank, so Spark keeps only the top rows per account in each task
    before the shuffle.
    """
    if severity not in ("high", "all"):
        raise ValueError("severity must be 'high' or 'all'")
    types = {
        "report_date": "date", "cost_eur": "double", "clicks": "bigint", "impressions": "bigint",
        "conversions": "double", "conversion_value_eur": "double", "ctr": "double", "cpc_eur": "double",
        "cpa_eur": "double", "roas": "double", "alert_type": "string", "severity": "string",
        "alert_message": "string",
    }
    order_days = Window.partitionBy("account_id").orderBy(
        F.col("report_date").desc(), *[F.col(c).desc_nulls_last() for c in _DAILY_FIELDS[:5]]
    )
    daily = overview.select(
        "account_id", "client_id", "account_name", "report_date", *_DAILY_FIELDS,
        F.row_number().over(order_days).alias("position"),
    ).where(F.col("position") <= days)

    recent = alerts.where(F.col("report_date") >= F.lit(as_of - dt.timedelta(days=alert_days)))
    matching = F.col("severity") == "high" if severity == "high" else F.lit(True)
    counts = recent.groupBy("account_id").agg(
        F.count_if(matching).alias("alerts_matching"),
        F.count_if(~matching).alias("alerts_hidden_by_severity"),
    )
    order_alerts = Window.partitionBy("account_id").orderBy(
        F.col("report_date").desc(), "severity", "alert_type", "alert_message"
    )
    first, last = page * page_size + 1, (page + 1) * page_size
    ranked = recent.where(matching).select(
        "account_id", "client_id", "account_name", "report_date", "alert_type", "severity", "alert_message",
        F.row_number().over(order_alerts).alias("_rank"),
    ).where(F.col("_rank") <= last).where(F.col("_rank") >= first)
    alert_rows = ranked.select(
        "account_id", "client_id", "account_name", F.lit("alert").alias("row_kind"),
        (F.col("_rank") - first + 1).alias("position"), "report_date",
        *_nulls(_DAILY_FIELDS, types), "alert_type", "severity", "alert_message",
    )
    daily_rows = daily.select(
        "account_id", "client_id", "account_name", F.lit("daily").alias("row_kind"), "position", "report_date",
        *_DAILY_FIELDS, *_nulls(["alert_type", "severity", "alert_message"], types),
    )
    rows = daily_rows.unionByName(alert_rows).join(counts, "account_id", "left")
    matching_total = F.coalesce(F.col("alerts_matching"), F.lit(0))
    return rows.select(
        "account_id", "client_id", "account_name", "row_kind", F.col("position").cast("bigint").alias("position"),
        "report_date", *_DAILY_FIELDS, "alert_type", "severity", "alert_message", F.lit(page).alias("page"),
        matching_total.cast("bigint").alias("alerts_matching"),
        F.greatest(matching_total - F.lit(last), F.lit(0)).cast("bigint").alias("alerts_after_page"),
        F.coalesce(F.col("alerts_hidden_by_severity"), F.lit(0)).cast("bigint").alias("alerts_hidden_by_severity"),
    ).select(*DETAIL_COLUMNS)
