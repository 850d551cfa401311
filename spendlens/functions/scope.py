"""Report scope: an inclusive date range with optional client and account.

The previous period has the same length and ends the day before the scope
starts. A scope yields a Column, so Catalyst pushes it into the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


# Published marts are laid out in one folder per month, named yyyy-MM by this column.
MONTH = "month"


def month_of(date_col: str | Column) -> Column:
    return F.date_format(date_col, "yyyy-MM")


@dataclass(frozen=True)
class Scope:
    date_from: dt.date
    date_to: dt.date
    client_id: str | None = None
    account_id: str | None = None

    @property
    def days(self) -> int:
        return (self.date_to - self.date_from).days + 1

    def previous(self) -> "Scope":
        """The same-length period just before this one, same filters."""
        end = self.date_from - dt.timedelta(days=1)
        return replace(self, date_from=end - dt.timedelta(days=self.days - 1), date_to=end)

    def spanning_previous(self) -> "Scope":
        """The previous period and this one as one range (for one-scan comparisons)."""
        return replace(self, date_from=self.previous().date_from)

    def entity_condition(self) -> Column:
        cond = F.lit(True)
        if self.client_id is not None:
            cond = cond & (F.col("client_id") == F.lit(self.client_id))
        if self.account_id is not None:
            cond = cond & (F.col("account_id") == F.lit(self.account_id))
        return cond

    def date_condition(self, date_col: str | Column = "report_date") -> Column:
        d = F.col(date_col) if isinstance(date_col, str) else date_col
        return d.between(F.lit(self.date_from), F.lit(self.date_to))

    def condition(self, date_col: str | Column = "report_date") -> Column:
        return self.date_condition(date_col) & self.entity_condition()

    def in_current(self, date_col: str | Column = "report_date") -> Column:
        """True for rows of this period, false for the previous one."""
        return self.date_condition(date_col)


def apply_scope(df, scope: Scope, date_col: str = "report_date", campaign_regex: str | None = None):
    """Rows of df inside the scope; optionally campaign names matching a regex.

    The regex is case-sensitive and unanchored; NULL names never match. A
    published mart that still has its folders' month is read in those months
    only, and loses the column.
    """
    out = df.where(scope.condition(date_col))
    if MONTH in df.columns:
        out = out.where(F.col(MONTH).between(*[d.strftime("%Y-%m") for d in (scope.date_from, scope.date_to)])).drop(MONTH)
    if campaign_regex:
        out = out.where(F.col("campaign_name").rlike(campaign_regex))
    return out
