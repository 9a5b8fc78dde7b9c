"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where Catalyst can push them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that do not count as a purchase. Compared exactly: 'cancelled' or
# 'Cancelled ' with a trailing space are different values and do count.
EXCLUDED_STATUSES = ("Cancelled", "Returned")


def ts_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime, date or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def not_excluded(status: Column | str = "status", excluded=EXCLUDED_STATUSES) -> Column:
    """Status present and not one of the excluded values (NULL is excluded)."""
    col = F.col(status) if isinstance(status, str) else status
    return col.isNotNull() & ~col.isin(*excluded)


def valid_purchase(start, end, created_at: str = "created_at", status: str = "status",
                   excluded=EXCLUDED_STATUSES) -> Column:
    """An item bought in ``[start, end]`` (both inclusive) with a counted status."""
    return (F.col(created_at).between(ts_literal(start), ts_literal(end))
            & not_excluded(status, excluded))


def whole_days(start: Column, end: Column) -> Column:
    """Completed 24-hour days from ``start`` to ``end`` (90 days 23 h is 90).

    The day field of the zone-less interval ``end - start``: no session time
    zone or daylight-saving shift enters the count.
    """
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def rate_half_up(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """``scale * n / d`` rounded half up to two decimals, as a double.

    Computed in exact integer arithmetic, ``floor((200*scale*n + d) / (2*d))``
    hundredths, so 57/200 gives 0.29 and 23/160 as a percentage 14.38 -- a
    double division would give 0.28 and 14.37. A zero denominator gives NULL.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    hundredths = F.floor(F.try_divide(n * F.lit(200 * scale) + d, d * F.lit(2)))
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("double")


def fraction_half_up(numerator: Column, denominator: Column) -> Column:
    """``n / d`` as a fraction rounded half up to two decimals."""
    return rate_half_up(numerator, denominator, scale=1)


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """``100 * n / d`` rounded half up to two decimals."""
    return rate_half_up(numerator, denominator, scale=100)


def band(col: Column, edges, labels, default) -> Column:
    """First band whose inclusive upper edge holds the value; else ``default``.

    NULL compares false with every edge and so falls into ``default``.
    """
    expr = None
    for edge, label in zip(edges, labels):
        cond = col <= F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def any_null(cols) -> Column:
    return reduce(operator.or_, [F.col(c).isNull() for c in cols])


def all_not_null(cols) -> Column:
    return reduce(operator.and_, [F.col(c).isNotNull() for c in cols])


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(col, F.lit(" \t"))


def month_label(ts: Column) -> Column:
    """'yyyy-MM' label of a timestamp (upper-case MM is the month)."""
    return F.date_format(ts, "yyyy-MM")


def month_index(ts: Column, first: Column) -> Column:
    """Calendar months from ``first`` to ``ts``, counting the first month as 1."""
    return ((F.year(ts) - F.year(first)) * 12 + (F.month(ts) - F.month(first)) + 1).cast("int")
