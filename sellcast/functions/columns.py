"""Small column helpers shared by the rest of the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name, a Column or a Python literal."""
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def let(value, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def clamp_non_negative(c) -> Column:
    """Negative and NaN values become 0; NULL stays NULL.

    ``greatest(x, 0)`` is not the same: it keeps NaN and turns NULL into 0.
    """
    x = as_col(c)
    return F.when(F.isnan(x) | (x < 0), F.lit(0.0)).otherwise(x)


def abs_error(actual, forecast) -> Column:
    """Absolute forecast error."""
    return F.abs(as_col(actual) - as_col(forecast))


def normalize_category(c) -> Column:
    """Canonical spelling of a category: trimmed, inner white space collapsed,
    lower-cased.  Accents are kept.  NULL stays NULL."""
    x = as_col(c)
    trimmed = F.regexp_replace(x, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))
