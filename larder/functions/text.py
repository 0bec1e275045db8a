"""Text normalisation for join keys, names and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: ColumnOrName) -> Column:
    """Upper case after stripping surrounding spaces: the place-name join key."""
    return F.upper(F.trim(col(c)))


def lower_trim(c: ColumnOrName) -> Column:
    return F.lower(F.trim(col(c)))


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def blank_to_null(c: ColumnOrName) -> Column:
    c = col(c)
    return F.when(F.length(c) > 0, c)


def search_term(c: ColumnOrName) -> Column:
    """Lower case, inner white-space runs made one space, trimmed; empty gives NULL."""
    collapsed = F.trim(F.regexp_replace(F.lower(col(c)), r"\s+", " "))
    return blank_to_null(collapsed)


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, a space and last name; NULL if either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))
