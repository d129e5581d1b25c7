"""Arithmetic on measured values: the load's rounding rule, changes, means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(value: Column | str) -> Column:
    """Round to two decimals the way the loader does.

    The value is multiplied by 100 in double precision, rounded half away
    from zero to a whole number and divided by 100.  So 1.005 gives 1.0
    (1.005 * 100 is just under 100.5), 2.675 gives 2.68 and -0.125 gives
    -0.13.  ``F.round(x, 2)`` would round the decimal expansion instead and
    turn 1.005 into 1.01.  NULL stays NULL.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.round(col * F.lit(100.0)) / F.lit(100.0)


def abs_change(current: Column | str, previous: Column | str) -> Column:
    """Absolute difference; rises and falls count alike, NULL if either is NULL."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.abs(cur - prev)


def mean_from_parts(total: Column | str, count: Column | str) -> Column:
    """Mean from a sum and a count of non-NULL values; NULL when there are none."""
    tot = F.col(total) if isinstance(total, str) else total
    cnt = F.col(count) if isinstance(count, str) else count
    return F.try_divide(tot.cast("double"), cnt.cast("double"))


def mean_of(value: Column | str) -> Column:
    """Arithmetic mean of the non-NULL values in double precision; NaN if any is NaN."""
    return F.avg(value)
