"""Text classification helpers built from Spark's string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def channel_group(source_medium: Column | str = "sessionSourceMedium") -> Column:
    """Marketing channel of a session's source / medium, first match wins.

    'google / cpc' in any case is Google Ads; exactly '(direct) / (none)' is
    Direct; a ' / organic', ' / referral' or ' / email' suffix in any case is
    Organic, Referral or Email; anything else, NULL included, is Other.
    """
    sm = F.col(source_medium) if isinstance(source_medium, str) else source_medium
    low = F.lower(sm)
    return (
        F.when(low == "google / cpc", "Google Ads")
        .when(sm == "(direct) / (none)", "Direct")
        .when(low.endswith(" / organic"), "Organic")
        .when(low.endswith(" / referral"), "Referral")
        .when(low.endswith(" / email"), "Email")
        .otherwise("Other")
    )


def blank_to_null(c: Column | str, placeholders: tuple[str, ...] = ("(not set)",)) -> Column:
    """NULL for NULL, blank or placeholder values; the value otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(col)
    return F.when(col.isNull() | (trimmed == "") | trimmed.isin(*placeholders), F.lit(None)).otherwise(col)


def collapse_single(c: Column | str, multiple: str = "MULTIPLE") -> Column:
    """Aggregate: the group's single non-NULL value, else a marker.

    min = max of the non-NULL values means one distinct value; an all-NULL
    group has no single value and also gets the marker.
    """
    col = F.col(c) if isinstance(c, str) else c
    lo, hi = F.min(col), F.max(col)
    return F.when(lo.isNotNull() & (lo == hi), lo).otherwise(F.lit(multiple))
