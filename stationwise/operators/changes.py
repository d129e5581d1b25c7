"""Changes of a measure between consecutive readings.

Readings are put in time order, ties broken by the measure ascending with
NULL first, as the weekly wind question defines it.  Repeated rows are
consecutive readings with a change of 0, and a NULL value voids the change
on both of its sides instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.measures import abs_change
from stationwise.operators.windows import previous_values, time_ranges

TIME = "observation_timestamp"

# A station reporting every few minutes has a few hundred readings a day.
# Intervals with too many are cut further (:func:`stationwise.operators.windows.time_ranges`).
STATION_BUCKET_MINUTES = 24 * 60
# The global sequence mixes all stations, so its intervals are short.
GLOBAL_BUCKET_MINUTES = 1


def station_changes(readings: DataFrame, measure: str = "wind_speed",
                    key: str = "station_id",
                    bucket_minutes: int = STATION_BUCKET_MINUTES,
                    keep_previous_time: bool = False) -> DataFrame:
    """Each reading with the previous reading's value within its station.

    Rows with NULL time are dropped.  ``bucket_minutes`` is the width of
    the intervals in which the readings are put in order.  Adds ``previous_<measure>`` and
    ``change`` (absolute, unrounded, NULL on a station's first row or when
    either value is NULL).  With ``keep_previous_time`` also adds
    ``previous_observation_timestamp``.
    """
    rows = readings.where(F.col(TIME).isNotNull())
    values = [measure] + ([TIME] if keep_previous_time else [])
    rows, ranges = time_ranges(rows, [key], TIME, bucket_minutes)
    out = previous_values(
        rows, keys=[key],
        order=[F.col(TIME).asc(), F.col(measure).asc_nulls_first()],
        values=values, ranges=ranges)
    return out.withColumn("change", abs_change(measure, "previous_" + measure))


def largest_changes(readings: DataFrame, measure: str = "wind_speed", key: str = "station_id",
                    bucket_minutes: int = STATION_BUCKET_MINUTES) -> DataFrame:
    """Per station, the largest ``change`` of :func:`station_changes` and its readings.

    Every (station, range) is reduced to its first and last reading and its largest
    change; only these rows are put in order to add the changes between ranges, so the
    readings are scanned and shuffled once.  ``readings`` counts the rows, and for every
    other measure column ``<name>_sum`` and ``<name>_count`` are added for its mean.
    """
    rows = readings.where(F.col(TIME).isNotNull())
    rows, ranges = time_ranges(rows, [key], TIME, bucket_minutes)
    others = [c for c in readings.columns if c not in (key, TIME, measure)]
    order = Window.partitionBy(key, "_range").orderBy(F.col(TIME), F.col(measure))
    edge = F.struct(TIME, measure)
    parts = (rows.withColumn("_range", ranges)
               .withColumn("change", abs_change(measure, F.lag(measure).over(order)))
               .groupBy(key, "_range")
               .agg(F.max("change").alias("change"), F.count(F.lit(1)).alias("readings"),
                    F.min(edge)[measure].alias("_first"), F.max(edge)[measure].alias("_last"),
                    *[F.sum(c).alias(c + "_sum") for c in others],
                    *[F.count(c).alias(c + "_count") for c in others]))
    between = abs_change("_first", F.lag("_last").over(Window.partitionBy(key).orderBy("_range")))
    return (parts.withColumn("change", F.greatest("change", between)).groupBy(key)
            .agg(F.max("change").alias("change"), F.sum("readings").alias("readings"),
                 *[F.sum(c + part).alias(c + part) for c in others for part in ("_sum", "_count")]))


def global_changes(readings: DataFrame, measure: str = "wind_speed",
                   key: str = "station_id",
                   bucket_minutes: int = GLOBAL_BUCKET_MINUTES) -> DataFrame:
    """Each reading with the previous reading of any station, in global order.

    The sequence is ordered by time, then station, then the measure
    ascending with NULL first.  Adds ``previous_<key>``,
    ``previous_<measure>`` and ``change``.
    """
    rows, ranges = time_ranges(readings.where(F.col(TIME).isNotNull()), [], TIME, bucket_minutes)
    out = previous_values(
        rows, keys=[],
        order=[F.col(TIME).asc(), F.col(key).asc_nulls_first(),
               F.col(measure).asc_nulls_first()],
        values=[key, measure], ranges=ranges)
    return out.withColumn("change", abs_change(measure, "previous_" + measure))
