"""Date and instant helpers that never read the wall clock.

``as_of`` is always an explicit, zone-aware instant; dates of it in a zone
are computed from the literal so that results do not depend on the session
time zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(as_of: dt.datetime) -> dt.datetime:
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def instant(as_of: dt.datetime) -> Column:
    """as_of as a TIMESTAMP literal (an exact instant)."""
    return F.lit(utc(as_of))


def date_in_zone(as_of: dt.datetime, zone: str) -> dt.date:
    """The calendar date of as_of in a named zone."""
    return utc(as_of).astimezone(ZoneInfo(zone)).date()


def date_in_zone_column(as_of: dt.datetime, zone: Column) -> Column:
    """The calendar date of as_of in a per-row zone column (IANA names)."""
    wall_utc = F.lit(utc(as_of).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit("UTC"), zone, wall_utc))


def epoch_seconds(as_of: dt.datetime) -> int:
    return int(utc(as_of).timestamp())


def whole_hours_since_midnight(date_col: Column, as_of: dt.datetime) -> Column:
    """Whole hours from UTC midnight starting date_col to as_of, truncated."""
    seconds = F.lit(epoch_seconds(as_of)) - F.unix_date(date_col).cast("bigint") * F.lit(86400)
    return (seconds / F.lit(3600)).cast("bigint")


def days_between(later: dt.date | Column, earlier: Column) -> Column:
    """later - earlier in days, as bigint."""
    later_col = F.lit(later) if isinstance(later, dt.date) else later
    return F.datediff(later_col, earlier).cast("bigint")
