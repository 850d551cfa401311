"""Column expressions shared by the operators: words, lines and ASCII case folding."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"[\x20\x09-\x0D]"


def text_of(column: str | Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """Words between blanks; empty array for a text without any."""
    return F.array_remove(F.split(text, f"{BLANK_CLASS}+", -1), "")


def lines_of(text: Column) -> Column:
    """Lines between line feeds; an empty text is one empty line."""
    return F.split(text, "\n", -1)


def fold_case(text: Column) -> Column:
    """A-Z in lower case, every other character as it is.

    ``lower`` does the same for pure ASCII and is much faster there.
    """
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
