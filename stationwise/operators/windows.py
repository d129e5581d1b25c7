"""Trailing windows and previous-reading lookups.

``previous_values`` is the window function behind every "change between
consecutive readings" answer.  A plain ``lag`` over
``Window.partitionBy("station_id")`` sends all readings of a station to one
task, so one busy station (a third of all rows, say) would become one huge
task; a lag with no partition at all is worse and runs in a single task.

Instead rows are cut into ranges of time: the lag runs within each
(key, range) group, which spreads a busy station over many tasks, and the
first row of every range is then given the last row of the key's range
before.  That stitch works on a table with one row per (key, range), far
smaller than the data.  ``time_ranges`` makes the ranges: intervals of
equal width, of which those that hold too many rows are cut again at
quantiles of their times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.timestamps import epoch_micros

DEFAULT_DAYS = 7


def as_date(value: dt.date | dt.datetime | str | None) -> dt.date:
    """Normalise a date parameter; ``None`` means today in UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def midnight(day: dt.date) -> Column:
    """Literal ``timestamp_ntz`` for 00:00 of ``day`` (constant-folded)."""
    return F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")


def trailing_window(df: DataFrame, as_of, days: int = DEFAULT_DAYS,
                    time_col: str = "observation_timestamp") -> DataFrame:
    """Rows with ``as_of - days`` 00:00 <= time <= ``as_of`` 00:00.

    Both ends are included, later readings of the ``as_of`` day are not,
    and NULL times drop out.  The bounds are literals, so the filter reaches
    the Parquet scan as pushed predicates (row groups outside are skipped),
    and on a table partitioned by ``obs_date`` the date bounds prune folders.
    """
    if days <= 0:
        raise ValueError("days must be a positive number of days")
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    cond = F.col(time_col).between(midnight(start), midnight(end))
    if "obs_date" in df.columns:
        cond = cond & F.col("obs_date").between(F.lit(start), F.lit(end))
    return df.where(cond)


def minute_bucket(time_col: str, width_minutes: int) -> Column:
    """Whole ``width_minutes`` intervals since the epoch, from a UTC wall clock.

    Monotone in time, so ordering by bucket then time is ordering by time.
    """
    t = F.col(time_col)
    minutes = (F.unix_date(F.to_date(t)).cast("long") * 1440
               + F.hour(t) * 60 + F.minute(t))
    return F.floor(minutes / F.lit(width_minutes)).cast("long")


# Rows of a key that one task may hold in a range: few enough to sort
# comfortably, enough that the stitch table stays far smaller than the data.
RANGE_ROWS = 200_000
_RANGE_BITS = 20  # room for the ranges within one interval
_BLOCK_BITS = 11  # intervals whose last rows are put in order together


def time_ranges(df: DataFrame, keys: Sequence[str], time_col: str, minutes: int,
                most: int = RANGE_ROWS) -> tuple[DataFrame, Column]:
    """Attach what tells each row's range, and return the range's column.

    Ranges are intervals of ``minutes``.  Where a key has more than ``most``
    rows in one, as in a burst of readings, the interval is cut at quantiles
    of their times, down to single microseconds.  The rows are counted when
    this is called; only crowded intervals are read once more for their cuts.
    The column grows with time, so ordering by it then time is ordering by time.
    """
    interval = minute_bucket(time_col, minutes)
    on = [*keys, "_interval"]
    crowded = (df.groupBy(*keys, interval.alias("_interval")).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > most))
    largest = crowded.agg(F.max("_n")).first()[0]
    start = F.shiftleft(interval, _RANGE_BITS)
    if largest is None:
        return df, start
    parts = min(-(-2 * largest // most), 1 << 12)
    at = epoch_micros(time_col)
    rows = df.withColumn("_interval", interval)
    cuts = (rows.join(crowded, on, "left_semi").groupBy(*on)
            .agg(F.percentile_approx(at, [k / parts for k in range(1, parts)], 4 * parts)
                 .alias("_cuts")))
    place = F.size(F.filter("_cuts", lambda cut: cut < F.col("_at")))
    ranged = (rows.withColumn("_at", at).join(cuts, on, "left")
              .withColumn("_within", F.when(F.col("_cuts").isNull(), 0).otherwise(place))
              .drop("_interval", "_cuts", "_at"))
    return ranged, start + F.col("_within")


def _carried(tails: DataFrame, keys: list[str]) -> DataFrame:
    """For every range the last row of the key's range before, as ``_carry``.

    Without keys, all ranges form one sequence.  It is handed on in two levels,
    within blocks of intervals and between them, so that no task sees all ranges.
    """
    if keys:
        before = Window.partitionBy(*keys).orderBy("_range")
        return tails.select(*keys, "_range", F.lag("_tail").over(before).alias("_carry"))
    blocks = tails.withColumn("_block", F.shiftright("_range", _RANGE_BITS + _BLOCK_BITS))
    ends = blocks.groupBy("_block").agg(F.max_by("_tail", "_range").alias("_tail"))
    ends = ends.select("_block", F.lag("_tail").over(Window.orderBy("_block")).alias("_earlier"))
    before = F.lag("_tail").over(Window.partitionBy("_block").orderBy("_range"))
    return blocks.withColumn("_carry", before).join(ends, "_block").select(
        "_range", F.coalesce("_carry", "_earlier").alias("_carry"))


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    values: Sequence[str], ranges: Column,
                    prefix: str = "previous_") -> DataFrame:
    """Add ``<prefix><v>`` = value ``v`` of the row just before, per ``keys``.

    ``order`` is the sort (ascending, NULLs first); rows it leaves tied may
    come in any order, as with any window.  ``ranges`` must not decrease along
    that order within a key (see :func:`time_ranges`).  The first row of a key
    gets NULL; a NULL value is passed on as it is, never skipped.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "_range").orderBy(*order)
    with_lag = df.withColumn("_range", ranges).withColumn(
        "_pos", F.row_number().over(w)).withColumn(
        "_last", F.lead(F.lit(True)).over(w).isNull())
    for v in values:
        with_lag = with_lag.withColumn(prefix + v, F.lag(v).over(w))

    # The last row of every (key, range) is taken from the same windowed rows, so
    # both uses share one scan and one shuffle.
    tails = with_lag.where(F.col("_last")).select(
        *keys, "_range", F.struct(*[F.col(v).alias("v_" + v) for v in values]).alias("_tail"))
    joined = with_lag.join(_carried(tails, keys), on=[*keys, "_range"], how="left")
    first = F.col("_pos") == 1
    for v in values:
        joined = joined.withColumn(
            prefix + v,
            F.when(first, F.col("_carry")["v_" + v]).otherwise(F.col(prefix + v)))
    return joined.drop("_range", "_pos", "_last", "_carry", "_within")
