"""Month arithmetic on ``yyyyMM`` integers.

Months travel through the tables as ``yyyyMM`` integers.  Adding months to
such a number directly is wrong (201912 + 2 is not a month), so every shift
goes through a *month index*: ``year * 12 + month - 1``, a plain integer in
which consecutive months are consecutive numbers.  All helpers are built-in
column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellcast.functions.columns import as_col

#: First and last month of the sell-in history.
FIRST_PERIOD = 201701
LAST_PERIOD = 201912


def period_index(period) -> Column:
    """Month index ``year * 12 + month - 1`` of a ``yyyyMM`` integer."""
    p = as_col(period)
    return (F.floor(p / 100) * 12 + p % 100 - 1).cast("int")


def index_to_period(index) -> Column:
    """Inverse of :func:`period_index`."""
    i = as_col(index)
    return (F.floor(i / 12) * 100 + i % 12 + 1).cast("int")


def add_months(period, n) -> Column:
    """The ``yyyyMM`` month ``n`` calendar months after ``period``."""
    return index_to_period(period_index(period) + as_col(n))


def months_between(later, earlier) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both ``yyyyMM``)."""
    return (period_index(later) - period_index(earlier)).cast("int")


def is_well_formed(period) -> Column:
    """True when the value has six digits and a month from 1 to 12."""
    p = as_col(period)
    return p.between(100000, 999999) & (p % 100).between(1, 12)


def is_valid_period(period, lo: int = FIRST_PERIOD, hi: int = LAST_PERIOD) -> Column:
    """True for a well-formed month inside ``[lo, hi]``; NULL input gives false."""
    p = as_col(period)
    return F.coalesce(p.between(lo, hi) & (p % 100).between(1, 12), F.lit(False))


def period_to_date(period) -> Column:
    """First day of the month as a DATE, NULL when the value is malformed."""
    p = as_col(period)
    return F.when(
        is_well_formed(p),
        F.make_date(F.floor(p / 100).cast("int"), (p % 100).cast("int"), F.lit(1)),
    )


def period_to_timestamp(period) -> Column:
    """Midnight of the first day of the month as TIMESTAMP_NTZ, or NULL."""
    return period_to_date(period).cast("timestamp_ntz")


def epoch_days(period) -> Column:
    """Days from 1970-01-01 to the first day of the month (regression x axis)."""
    return F.unix_date(period_to_date(period)).cast("double")


def month_end_instant(period) -> Column:
    """First instant (UTC) of the month after ``period``: the end of the month."""
    nxt = add_months(period, 1)
    return F.when(
        is_well_formed(period),
        F.make_timestamp(
            F.floor(nxt / 100).cast("int"), (nxt % 100).cast("int"), F.lit(1),
            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
        ),
    )
