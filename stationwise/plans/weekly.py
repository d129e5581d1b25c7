"""Trailing-window answers over the loaded observations.

The two questions the station network is run for:

* the mean temperature per station over the week that ends at midnight of
  a given day, and
* the largest absolute change in wind speed between consecutive readings
  of each station over that week,

plus their building blocks, generalisations (any measure, any number of
days, a daily series) and whole-table versions.  Only stations of the
station table are answered for; readings of unknown stations and stations
without readings give no row.

``bucket_minutes`` sets the intervals that split each station's
readings for the consecutive-reading lag (see
:mod:`stationwise.operators.windows`); answers do not depend on it, only
how finely a busy station is spread over tasks.

Plan shape: the week filter is pushed into the Parquet scan; aggregation
runs per station with a map-side partial aggregate; the station table is
joined after aggregating, when only one row per station is left, so the
join never sees the reading volume.  Consecutive-reading changes use the
lag within ranges of :mod:`stationwise.operators.windows`, which keeps a busy
station from collapsing into one task.

Each ``*_SQL`` constant states the same answer as plain SQL over tables
named like the inputs, with ``$``-placeholders for the parameters; tests
run it on an independent engine and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.measures import mean_from_parts, mean_of, round2
from stationwise.functions.timestamps import epoch_micros
from stationwise.operators.changes import (
    STATION_BUCKET_MINUTES,
    TIME,
    global_changes,
    largest_changes,
    station_changes,
)
from stationwise.operators.windows import DEFAULT_DAYS, as_date, midnight, trailing_window
from stationwise.schemas import MEASURES, OBS_COLUMNS

STATION_COLUMNS = ["station_id", "station_name"]


def _check_measure(measure: str) -> None:
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")


# --- building blocks ---------------------------------------------------------

READINGS_IN_WEEK_SQL = """
SELECT station_id, latitude, longitude, observation_timestamp, temperature,
       wind_speed, humidity, batch_id
FROM weather_obs
WHERE observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL 7 DAY AS TIMESTAMP)
                                AND CAST(DATE '$as_of' AS TIMESTAMP)
"""


def readings_in_week(obs: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """The readings of the trailing window ending at ``as_of`` 00:00, unchanged."""
    return trailing_window(obs, as_of, days).select(*OBS_COLUMNS)


NAMED_READINGS_SQL = """
SELECT o.station_id, o.latitude, o.longitude, o.observation_timestamp, o.temperature,
       o.wind_speed, o.humidity, o.batch_id, s.station_name, s.station_timezone
FROM weather_obs o JOIN stations s ON o.station_id = s.station_id
"""


def named_readings(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Every reading of a known station with the station's name and time zone.

    An inner equi-join on the exact station id.  The station table is a
    small dimension; Spark broadcasts it when its measured size is under the
    broadcast threshold and falls back to a sort-merge join otherwise.
    """
    dim = stations.select("station_id", "station_name", "station_timezone")
    return obs.select(*OBS_COLUMNS).join(dim, "station_id", "inner").select(
        *OBS_COLUMNS, "station_name", "station_timezone")


WIND_SPEED_CHANGES_SQL = """
SELECT station_id, observation_timestamp, wind_speed,
       LAG(wind_speed) OVER w AS previous_wind_speed,
       ABS(wind_speed - LAG(wind_speed) OVER w) AS wind_speed_change
FROM weather_obs
WHERE observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL 7 DAY AS TIMESTAMP)
                                AND CAST(DATE '$as_of' AS TIMESTAMP)
WINDOW w AS (PARTITION BY station_id ORDER BY observation_timestamp, wind_speed NULLS FIRST)
"""


def wind_speed_changes(obs: DataFrame, as_of, days: int = DEFAULT_DAYS,
                       bucket_minutes: int = STATION_BUCKET_MINUTES) -> DataFrame:
    """Each week reading with its station's previous wind speed and the change."""
    week = trailing_window(obs, as_of, days).select("station_id", TIME, "wind_speed")
    return station_changes(week, bucket_minutes=bucket_minutes).select(
        "station_id", TIME, "wind_speed", "previous_wind_speed",
        F.col("change").alias("wind_speed_change"))


WIND_SPEED_CHANGES_UNPARTITIONED_SQL = """
SELECT station_id, observation_timestamp, wind_speed,
       LAG(station_id) OVER w AS previous_station_id,
       LAG(wind_speed) OVER w AS previous_wind_speed,
       ABS(wind_speed - LAG(wind_speed) OVER w) AS wind_speed_change
FROM weather_obs
WHERE observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL 7 DAY AS TIMESTAMP)
                                AND CAST(DATE '$as_of' AS TIMESTAMP)
WINDOW w AS (ORDER BY observation_timestamp, station_id, wind_speed NULLS FIRST)
"""


def wind_speed_changes_unpartitioned(obs: DataFrame, as_of,
                                     days: int = DEFAULT_DAYS) -> DataFrame:
    """Each week reading with the previous reading of any station, in time order.

    The global sequence is computed in ranges of time with a stitch, so
    it never funnels the week into a single task; the per-minute table has
    at most ``days * 1440 + 1`` rows and is broadcast.
    """
    week = trailing_window(obs, as_of, days).select("station_id", TIME, "wind_speed")
    return global_changes(week).select(
        "station_id", TIME, "wind_speed", "previous_station_id", "previous_wind_speed",
        F.col("change").alias("wind_speed_change"))


# --- weekly answers ----------------------------------------------------------

WEEKLY_MEAN_TEMPERATURE_SQL = """
SELECT o.station_id, s.station_name,
       AVG(o.temperature)
           AS average_temperature
FROM weather_obs o JOIN stations s ON o.station_id = s.station_id
WHERE o.observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL 7 DAY AS TIMESTAMP)
                                  AND CAST(DATE '$as_of' AS TIMESTAMP)
GROUP BY o.station_id, s.station_name
"""


def trailing_window_mean(obs: DataFrame, stations: DataFrame, as_of,
                         days: int = DEFAULT_DAYS, measure: str = "temperature",
                         value_name: str = "average_value") -> DataFrame:
    """Mean of ``measure`` per known station over the trailing window.

    Repeats count as often as they occur; NULL values are skipped; NULL
    when a station's values are all NULL.
    """
    _check_measure(measure)
    window = trailing_window(obs, as_of, days)
    per_station = window.groupBy("station_id").agg(mean_of(measure).alias(value_name))
    return (per_station.join(stations.select(*STATION_COLUMNS), "station_id", "inner")
            .select("station_id", "station_name", value_name))


TRAILING_WINDOW_MEAN_SQL = """
SELECT o.station_id, s.station_name,
       AVG(o.$measure)
           AS average_value
FROM weather_obs o JOIN stations s ON o.station_id = s.station_id
WHERE o.observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL ($days) DAY AS TIMESTAMP)
                                  AND CAST(DATE '$as_of' AS TIMESTAMP)
GROUP BY o.station_id, s.station_name
"""


def weekly_mean_temperature(obs: DataFrame, stations: DataFrame, as_of=None) -> DataFrame:
    """Mean temperature per known station over the week ending ``as_of`` 00:00."""
    return trailing_window_mean(obs, stations, as_of, DEFAULT_DAYS, "temperature",
                                "average_temperature")


TRAILING_WINDOW_MAX_CHANGE_SQL = """
WITH changes AS (
  SELECT station_id,
         ABS($measure - LAG($measure) OVER (PARTITION BY station_id
             ORDER BY observation_timestamp, $measure NULLS FIRST)) AS change
  FROM weather_obs
  WHERE observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL ($days) DAY AS TIMESTAMP)
                                  AND CAST(DATE '$as_of' AS TIMESTAMP))
SELECT c.station_id, s.station_name, ROUND(MAX(c.change) * 100) / 100 + 0.0 AS max_change
FROM changes c JOIN stations s ON c.station_id = s.station_id
GROUP BY c.station_id, s.station_name
"""


def trailing_window_max_change(obs: DataFrame, stations: DataFrame, as_of,
                               days: int = DEFAULT_DAYS, measure: str = "wind_speed",
                               value_name: str = "max_change",
                               bucket_minutes: int = STATION_BUCKET_MINUTES) -> DataFrame:
    """Largest absolute change of ``measure`` between consecutive readings.

    Consecutive within each station's window rows (earlier rows never act as
    previous), rounded to two decimals by the load's rule, NULL for a lone
    reading or when every change touches a NULL.
    """
    _check_measure(measure)
    window = trailing_window(obs, as_of, days).select("station_id", TIME, measure)
    per_station = (largest_changes(window, measure, bucket_minutes=bucket_minutes)
                   .select("station_id", round2("change").alias(value_name)))
    return (per_station.join(stations.select(*STATION_COLUMNS), "station_id", "inner")
            .select("station_id", "station_name", value_name))


WEEKLY_MAX_WIND_CHANGE_SQL = """
WITH changes AS (
  SELECT station_id,
         ABS(wind_speed - LAG(wind_speed) OVER (PARTITION BY station_id
             ORDER BY observation_timestamp, wind_speed NULLS FIRST)) AS change
  FROM weather_obs
  WHERE observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL 7 DAY AS TIMESTAMP)
                                  AND CAST(DATE '$as_of' AS TIMESTAMP))
SELECT c.station_id, s.station_name,
       ROUND(MAX(c.change) * 100) / 100 + 0.0 AS max_wind_speed_change
FROM changes c JOIN stations s ON c.station_id = s.station_id
GROUP BY c.station_id, s.station_name
"""


def weekly_max_wind_change(obs: DataFrame, stations: DataFrame, as_of=None,
                           bucket_minutes: int = STATION_BUCKET_MINUTES) -> DataFrame:
    """Largest wind-speed change between consecutive readings per known station."""
    return trailing_window_max_change(obs, stations, as_of, DEFAULT_DAYS, "wind_speed",
                                      "max_wind_speed_change", bucket_minutes)


WEEKLY_MAX_WIND_CHANGE_UNPARTITIONED_SQL = """
WITH changes AS (
  SELECT station_id,
         ABS(wind_speed - LAG(wind_speed) OVER (
             ORDER BY observation_timestamp, station_id, wind_speed NULLS FIRST)) AS change
  FROM weather_obs
  WHERE observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL 7 DAY AS TIMESTAMP)
                                  AND CAST(DATE '$as_of' AS TIMESTAMP))
SELECT c.station_id, s.station_name,
       ROUND(MAX(c.change) * 100) / 100 + 0.0 AS max_wind_speed_change
FROM changes c JOIN stations s ON c.station_id = s.station_id
GROUP BY c.station_id, s.station_name
"""


def weekly_max_wind_change_unpartitioned(obs: DataFrame, stations: DataFrame,
                                         as_of=None) -> DataFrame:
    """The wind question with one time-ordered sequence across all stations.

    Neighbours may belong to different stations, as in a lag without a
    partition; each change is then credited to the later reading's station.
    On data from one station it equals :func:`weekly_max_wind_change`.
    """
    week = trailing_window(obs, as_of).select("station_id", TIME, "wind_speed")
    per_station = (global_changes(week)
                   .groupBy("station_id")
                   .agg(round2(F.max("change")).alias("max_wind_speed_change")))
    return (per_station.join(stations.select(*STATION_COLUMNS), "station_id", "inner")
            .select("station_id", "station_name", "max_wind_speed_change"))


WEEKLY_STATION_REPORT_SQL = """
WITH week AS (
  SELECT station_id, temperature,
         ABS(wind_speed - LAG(wind_speed) OVER (PARTITION BY station_id
             ORDER BY observation_timestamp, wind_speed NULLS FIRST)) AS change
  FROM weather_obs
  WHERE observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL 7 DAY AS TIMESTAMP)
                                  AND CAST(DATE '$as_of' AS TIMESTAMP))
SELECT w.station_id, s.station_name, s.station_timezone, COUNT(*) AS readings,
       AVG(w.temperature)
           AS average_temperature,
       ROUND(MAX(w.change) * 100) / 100 + 0.0 AS max_wind_speed_change
FROM week w JOIN stations s ON w.station_id = s.station_id
GROUP BY w.station_id, s.station_name, s.station_timezone
"""


def weekly_station_report(obs: DataFrame, stations: DataFrame, as_of=None,
                          bucket_minutes: int = STATION_BUCKET_MINUTES) -> DataFrame:
    """Reading count, mean temperature and largest wind change per known station.

    One scan and one shuffle of the readings give all three figures.
    """
    week = trailing_window(obs, as_of).select("station_id", TIME, "temperature",
                                              "wind_speed")
    per_station = largest_changes(week, bucket_minutes=bucket_minutes).select(
        "station_id", "readings",
        mean_from_parts("temperature_sum", "temperature_count").alias("average_temperature"),
        round2("change").alias("max_wind_speed_change"))
    dim = stations.select("station_id", "station_name", "station_timezone")
    return per_station.join(dim, "station_id", "inner").select(
        "station_id", "station_name", "station_timezone", "readings",
        "average_temperature", "max_wind_speed_change")


# --- whole-table answers -----------------------------------------------------

STATION_MEAN_TEMPERATURE_SQL = """
SELECT station_id, COUNT(*) AS readings, COUNT(temperature) AS temperature_readings,
       AVG(temperature)
           AS average_temperature
FROM weather_obs
GROUP BY station_id
"""


def station_mean_temperature(obs: DataFrame) -> DataFrame:
    """Reading counts and mean temperature per station id over the whole table."""
    return obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("temperature").alias("temperature_readings"),
        mean_of("temperature").alias("average_temperature"))


STATION_MAX_WIND_CHANGE_SQL = """
WITH changes AS (
  SELECT station_id,
         ABS(wind_speed - LAG(wind_speed) OVER (PARTITION BY station_id
             ORDER BY observation_timestamp, wind_speed NULLS FIRST)) AS change
  FROM weather_obs
  WHERE observation_timestamp IS NOT NULL)
SELECT station_id, ROUND(MAX(change) * 100) / 100 + 0.0 AS max_wind_speed_change
FROM changes
GROUP BY station_id
"""


def station_max_wind_change(obs: DataFrame, bucket_minutes: int = STATION_BUCKET_MINUTES) -> DataFrame:
    """Largest consecutive wind-speed change per station over the whole table."""
    rows = obs.select("station_id", TIME, "wind_speed")
    return largest_changes(rows, bucket_minutes=bucket_minutes).select(
        "station_id", round2("change").alias("max_wind_speed_change"))


# --- daily series ------------------------------------------------------------

def _day_span(first_day: dt.date, last_day: dt.date):
    if last_day < first_day:
        raise ValueError("last_day must not be before first_day")
    return F.lit(first_day), F.lit(last_day)


def _days_between(lo, hi):
    """Dates lo..hi inclusive; empty when lo > hi."""
    return F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))))


def _first_covering_day(time_col: str):
    """First as_of day whose window reaches back to this time: its day, or the
    next day unless the time is exactly midnight."""
    day = F.to_date(F.col(time_col))
    return F.when(F.col(time_col) == day.cast("timestamp_ntz"), day).otherwise(
        F.date_add(day, 1))


DAILY_TRAILING_WEEK_MEAN_TEMPERATURE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM range(DATE '$first_day', DATE '$last_day' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT d.as_of, o.station_id, s.station_name,
       AVG(o.temperature)
           AS average_temperature
FROM days d
JOIN weather_obs o
  ON o.observation_timestamp BETWEEN CAST(d.as_of - INTERVAL 7 DAY AS TIMESTAMP)
                                 AND CAST(d.as_of AS TIMESTAMP)
JOIN stations s ON o.station_id = s.station_id
GROUP BY d.as_of, o.station_id, s.station_name
"""


def daily_trailing_week_mean_temperature(obs: DataFrame, stations: DataFrame,
                                         first_day, last_day,
                                         days: int = DEFAULT_DAYS) -> DataFrame:
    """The weekly mean for every ``as_of`` day of a range, per known station.

    A reading at time t lies in the week of every day d with
    ceil_day(t) <= d <= day(t) + 7.  Readings are first reduced to exact
    partial sums per (station, day, at-midnight), and only those partials
    are fanned out to the days they cover, so the fan-out is per station
    and day, not per reading.
    """
    first, last = as_date(first_day), as_date(last_day)
    lo_lit, hi_lit = _day_span(first, last)
    rows = obs.where(F.col(TIME).between(midnight(first - dt.timedelta(days=days)),
                                         midnight(last)))
    parts = (rows.groupBy("station_id",
                          _first_covering_day(TIME).alias("from_day"),
                          F.to_date(F.col(TIME)).alias("obs_day"))
             .agg(F.sum("temperature").alias("total"),
                  F.count("temperature").alias("n")))
    lo = F.greatest(F.col("from_day"), lo_lit)
    hi = F.least(F.date_add(F.col("obs_day"), days), hi_lit)
    fanned = parts.select("station_id", "total", "n", _days_between(lo, hi).alias("as_of"))
    per_day = fanned.groupBy("as_of", "station_id").agg(
        mean_from_parts(F.sum("total"), F.sum("n")).alias("average_temperature"))
    return (per_day.join(stations.select(*STATION_COLUMNS), "station_id", "inner")
            .select("as_of", "station_id", "station_name", "average_temperature"))


DAILY_TRAILING_WEEK_MAX_WIND_CHANGE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM range(DATE '$first_day', DATE '$last_day' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
changes AS (
  SELECT d.as_of, o.station_id,
         ABS(o.wind_speed - LAG(o.wind_speed) OVER (PARTITION BY d.as_of, o.station_id
             ORDER BY o.observation_timestamp, o.wind_speed NULLS FIRST)) AS change
  FROM days d
  JOIN weather_obs o
    ON o.observation_timestamp BETWEEN CAST(d.as_of - INTERVAL 7 DAY AS TIMESTAMP)
                                   AND CAST(d.as_of AS TIMESTAMP))
SELECT c.as_of, c.station_id, s.station_name,
       ROUND(MAX(c.change) * 100) / 100 + 0.0 AS max_wind_speed_change
FROM changes c JOIN stations s ON c.station_id = s.station_id
GROUP BY c.as_of, c.station_id, s.station_name
"""


def daily_trailing_week_max_wind_change(obs: DataFrame, stations: DataFrame,
                                        first_day, last_day,
                                        days: int = DEFAULT_DAYS,
                                        bucket_minutes: int = STATION_BUCKET_MINUTES) -> DataFrame:
    """The weekly largest wind change for every ``as_of`` day of a range.

    The per-station lag is computed once over the whole range.  A change
    between readings at times p <= t belongs to the week of day d exactly
    when both readings lie in it: ceil_day(t) <= d <= day(p) + 7.  The first
    reading of a week has its predecessor outside and contributes nothing,
    as required.  Changes are reduced per (station, first day, last day)
    before being fanned out over their days.
    """
    first, last = as_date(first_day), as_date(last_day)
    lo_lit, hi_lit = _day_span(first, last)
    rows = (obs.where(F.col(TIME).between(midnight(first - dt.timedelta(days=days)),
                                          midnight(last)))
            .select("station_id", TIME, "wind_speed"))
    changes = station_changes(rows, keep_previous_time=True, bucket_minutes=bucket_minutes)
    prev_time = "previous_" + TIME
    contrib = (changes.where(F.col("change").isNotNull())
               .groupBy("station_id",
                        _first_covering_day(TIME).alias("from_day"),
                        F.date_add(F.to_date(F.col(prev_time)), days).alias("to_day"))
               .agg(F.max("change").alias("change")))
    presence = (rows.groupBy("station_id",
                             _first_covering_day(TIME).alias("from_day"),
                             F.date_add(F.to_date(F.col(TIME)), days).alias("to_day"))
                .agg(F.max(F.lit(None).cast("double")).alias("change")))
    spans = contrib.unionByName(presence)
    lo = F.greatest(F.col("from_day"), lo_lit)
    hi = F.least(F.col("to_day"), hi_lit)
    fanned = spans.select("station_id", "change", _days_between(lo, hi).alias("as_of"))
    per_day = fanned.groupBy("as_of", "station_id").agg(
        round2(F.max("change")).alias("max_wind_speed_change"))
    return (per_day.join(stations.select(*STATION_COLUMNS), "station_id", "inner")
            .select("as_of", "station_id", "station_name", "max_wind_speed_change"))


# --- extremes ------------------------------------------------------------------

WEEKLY_TEMPERATURE_EXTREMES_SQL = """
WITH week AS (
  SELECT station_id, observation_timestamp, temperature FROM weather_obs
  WHERE observation_timestamp BETWEEN CAST(DATE '$as_of' - INTERVAL 7 DAY AS TIMESTAMP)
                                  AND CAST(DATE '$as_of' AS TIMESTAMP)),
lo AS (
  SELECT station_id, temperature AS min_temperature, observation_timestamp AS min_temperature_at
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id
                                     ORDER BY temperature, observation_timestamp) AS rn
        FROM week WHERE temperature IS NOT NULL) WHERE rn = 1),
hi AS (
  SELECT station_id, temperature AS max_temperature, observation_timestamp AS max_temperature_at
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id
                                     ORDER BY temperature DESC, observation_timestamp) AS rn
        FROM week WHERE temperature IS NOT NULL) WHERE rn = 1)
SELECT s.station_id, s.station_name, lo.min_temperature, lo.min_temperature_at,
       hi.max_temperature, hi.max_temperature_at
FROM (SELECT DISTINCT station_id FROM week) w
JOIN stations s ON s.station_id = w.station_id
LEFT JOIN lo ON lo.station_id = w.station_id
LEFT JOIN hi ON hi.station_id = w.station_id
"""


def weekly_temperature_extremes(obs: DataFrame, stations: DataFrame, as_of=None,
                                days: int = DEFAULT_DAYS) -> DataFrame:
    """Lowest and highest temperature per known station over the trailing week.

    Each extreme comes with the first time it was reached (UTC wall clock).
    NULL temperatures are skipped; a station whose week readings all lack a
    temperature gets NULLs.  One aggregate with map-side combining: the
    extremes are picked with ``min_by``/``max_by`` over (temperature, time)
    keys, so ties resolve to the earliest reading whatever the row order.
    """
    week = trailing_window(obs, as_of, days).select("station_id", TIME, "temperature")
    micros = epoch_micros(TIME)
    has_value = F.col("temperature").isNotNull()
    low_key = F.when(has_value, F.struct(F.col("temperature"), micros))
    high_key = F.when(has_value, F.struct(F.col("temperature"), -micros))
    per_station = week.groupBy("station_id").agg(
        F.min("temperature").alias("min_temperature"),
        F.min_by(TIME, low_key).alias("min_temperature_at"),
        F.max("temperature").alias("max_temperature"),
        F.max_by(TIME, high_key).alias("max_temperature_at"))
    return (per_station.join(stations.select(*STATION_COLUMNS), "station_id", "inner")
            .select("station_id", "station_name", "min_temperature", "min_temperature_at",
                    "max_temperature", "max_temperature_at"))


# --- local calendar days ----------------------------------------------------------

# Zone offsets are whole multiples of 15 minutes, so a 15-minute UTC slot
# lies entirely within one local calendar day in every zone.
_SLOT_MINUTES = 15
# The furthest any zone is from UTC, used to widen the scan bounds.
_MAX_ZONE_OFFSET = dt.timedelta(hours=14)

DAILY_LOCAL_SUMMARY_SQL = """
WITH dim AS (
  SELECT station_id, station_name,
         COALESCE(CASE WHEN station_timezone IN (SELECT name FROM pg_timezone_names())
                       THEN station_timezone END, 'UTC') AS time_zone_used
  FROM stations),
local AS (
  SELECT o.station_id, d.station_name, d.time_zone_used, o.temperature,
         CAST(timezone(d.time_zone_used, timezone('UTC', o.observation_timestamp)) AS DATE)
             AS local_date
  FROM weather_obs o JOIN dim d ON o.station_id = d.station_id
  WHERE o.observation_timestamp IS NOT NULL)
SELECT station_id, station_name, time_zone_used, local_date, COUNT(*) AS readings,
       AVG(temperature)
           AS average_temperature,
       MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature
FROM local
WHERE local_date BETWEEN DATE '$first_day' AND DATE '$last_day'
GROUP BY station_id, station_name, time_zone_used, local_date
"""


def known_zones(spark) -> DataFrame:
    """The time-zone names the JVM knows (a fixed list of about 600)."""
    names = sorted(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    return spark.createDataFrame([(n,) for n in names], "zone string")


def daily_local_summary(obs: DataFrame, stations: DataFrame, first_day, last_day) -> DataFrame:
    """Per known station and local calendar day: readings and temperature figures.

    Days are calendar days in the station's own time zone, from ``first_day``
    to ``last_day`` inclusive.  A station whose zone is missing or unknown
    is summarised in UTC; ``time_zone_used`` says which zone applied.
    Readings are first reduced to exact partial sums per (station,
    15-minute UTC slot), and only those partials meet the station table and
    the zone conversion.
    """
    first, last = as_date(first_day), as_date(last_day)
    if last < first:
        raise ValueError("last_day must not be before first_day")
    spark = obs.sparkSession
    lo = midnight(first) - F.expr(f"INTERVAL {int(_MAX_ZONE_OFFSET.total_seconds())} SECONDS")
    hi = (midnight(last + dt.timedelta(days=1))
          + F.expr(f"INTERVAL {int(_MAX_ZONE_OFFSET.total_seconds())} SECONDS"))
    rows = obs.where((F.col(TIME) >= lo) & (F.col(TIME) < hi))
    slot_start = F.timestamp_add(
        "MICROSECOND", F.lit(0) - (epoch_micros(TIME) % F.lit(_SLOT_MINUTES * 60_000_000)),
        F.col(TIME))
    slots = rows.groupBy("station_id", slot_start.alias("slot")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("total"),
        F.count("temperature").alias("n"), F.min("temperature").alias("low"),
        F.max("temperature").alias("high"))
    dim = (stations.select("station_id", "station_name", "station_timezone")
           .join(F.broadcast(known_zones(spark)),
                 F.col("station_timezone") == F.col("zone"), "left")
           .select("station_id", "station_name",
                   F.coalesce(F.col("zone"), F.lit("UTC")).alias("time_zone_used")))
    local = slots.join(dim, "station_id", "inner").withColumn(
        "local_date",
        F.to_date(F.convert_timezone(F.lit("UTC"), F.col("time_zone_used"), F.col("slot"))))
    return (local.where(F.col("local_date").between(F.lit(first), F.lit(last)))
            .groupBy("station_id", "station_name", "time_zone_used", "local_date")
            .agg(F.sum("readings").alias("readings"),
                 mean_from_parts(F.sum("total"), F.sum("n")).alias("average_temperature"),
                 F.min("low").alias("min_temperature"), F.max("high").alias("max_temperature")))
