"""Data-quality checks and cursor reports over the loaded tables.

These answer "can the weekly numbers be trusted?": stations that never
report, readings of unknown stations, repeated or conflicting rows, late
arrivals a cursor-based ingest would never fetch, sub-second neighbours a
one-second resume step would skip, and cursors that disagree with the data.

All of them are grouped aggregations or joins over small per-station or
per-batch summaries: the reading volume is reduced by a map-side partial
aggregate before anything is shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.timestamps import micros_between
from stationwise.functions.urls import GEOJSON_ACCEPT, observations_url, station_url
from stationwise.operators import cursors as cur
from stationwise.operators.changes import STATION_BUCKET_MINUTES, TIME
from stationwise.operators.windows import (
    previous_values,
    time_ranges,
)
from stationwise.schemas import OBS_COLUMNS

STATIONS_WITHOUT_READINGS_SQL = """
SELECT s.station_id, s.station_name, s.station_timezone
FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM weather_obs o WHERE o.station_id = s.station_id)
"""


def stations_without_readings(stations: DataFrame, obs: DataFrame) -> DataFrame:
    """Stations of the station table with no reading at all (any time, even NULL)."""
    seen = obs.select("station_id").distinct()
    return stations.select("station_id", "station_name", "station_timezone").join(
        seen, "station_id", "left_anti")


ORPHAN_READINGS_SQL = """
SELECT o.station_id, COUNT(*) AS readings, MIN(o.observation_timestamp) AS first_observation,
       MAX(o.observation_timestamp) AS last_observation
FROM weather_obs o
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = o.station_id)
GROUP BY o.station_id
"""


def orphan_readings(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station id unknown to the station table: readings and time span."""
    per_station = obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(TIME).alias("first_observation"),
        F.max(TIME).alias("last_observation"))
    return per_station.join(stations.select("station_id"), "station_id", "left_anti")


BATCH_LOAD_SUMMARY_SQL = """
SELECT batch_id, station_id, COUNT(*) AS rows, MIN(observation_timestamp) AS oldest_observation,
       MAX(observation_timestamp) AS newest_observation
FROM weather_obs
GROUP BY batch_id, station_id
"""


def batch_load_summary(obs: DataFrame) -> DataFrame:
    """Rows and oldest/newest observation time per (batch, station)."""
    return obs.groupBy("batch_id", "station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(TIME).alias("oldest_observation"),
        F.max(TIME).alias("newest_observation"))


LATE_READINGS_SQL = """
WITH batches AS (
  SELECT station_id, batch_id, MAX(observation_timestamp) AS newest
  FROM weather_obs GROUP BY station_id, batch_id),
earlier AS (
  SELECT b.station_id, b.batch_id,
         (SELECT MAX(e.newest) FROM batches e
          WHERE e.station_id = b.station_id AND e.batch_id < b.batch_id) AS previous_newest
  FROM batches b)
SELECT o.station_id, o.batch_id, o.observation_timestamp, e.previous_newest
FROM weather_obs o JOIN earlier e ON o.station_id = e.station_id AND o.batch_id = e.batch_id
WHERE o.observation_timestamp <= e.previous_newest
"""


def late_readings(obs: DataFrame) -> DataFrame:
    """Readings loaded after a batch that already held newer readings of the station.

    The newest time per (station, batch) is a small table; a running maximum
    over each station's earlier batches on that table gives
    ``previous_newest``, which is joined back to the readings.
    """
    rows = obs.where(F.col(TIME).isNotNull()).select("station_id", "batch_id", TIME)
    per_batch = rows.groupBy("station_id", "batch_id").agg(F.max(TIME).alias("newest"))
    earlier = Window.partitionBy("station_id").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    marks = (per_batch.select("station_id", "batch_id",
                              F.max("newest").over(earlier).alias("previous_newest"))
             .where(F.col("previous_newest").isNotNull()))
    return (rows.join(marks, ["station_id", "batch_id"], "inner")
            .where(F.col(TIME) <= F.col("previous_newest"))
            .select("station_id", "batch_id", TIME, "previous_newest"))


SUB_SECOND_GAPS_SQL = """
WITH times AS (SELECT DISTINCT station_id, observation_timestamp FROM weather_obs
               WHERE observation_timestamp IS NOT NULL),
pairs AS (
  SELECT station_id, observation_timestamp,
         LAG(observation_timestamp) OVER (PARTITION BY station_id
             ORDER BY observation_timestamp) AS previous_timestamp
  FROM times)
SELECT station_id, observation_timestamp, previous_timestamp,
       date_diff('microsecond', previous_timestamp, observation_timestamp) AS gap_microseconds
FROM pairs
WHERE date_diff('microsecond', previous_timestamp, observation_timestamp) BETWEEN 1 AND 999999
"""


def _reading_times(obs: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct reading times of every station, with the range that each is in."""
    rows, ranges = time_ranges(obs, ["station_id"], TIME, STATION_BUCKET_MINUTES)
    return rows.select(*keys, TIME, ranges.alias("range")).distinct()


def sub_second_gaps(obs: DataFrame) -> DataFrame:
    """Consecutive distinct reading times of a station less than a second apart."""
    times = _reading_times(obs.where(F.col(TIME).isNotNull()), ["station_id"])
    paired = previous_values(times, keys=["station_id"], order=[F.col(TIME).asc()],
                             values=[TIME], ranges=F.col("range"))
    gap = micros_between("previous_" + TIME, TIME)
    return (paired.select("station_id", TIME,
                          F.col("previous_" + TIME).alias("previous_timestamp"),
                          gap.alias("gap_microseconds"))
            .where(F.col("gap_microseconds").between(1, 999_999)))


DUPLICATE_READINGS_SQL = """
SELECT station_id, latitude, longitude, observation_timestamp, temperature, wind_speed,
       humidity, batch_id, COUNT(*) AS copies
FROM weather_obs
GROUP BY ALL
HAVING COUNT(*) > 1
"""


def duplicate_readings(obs: DataFrame) -> DataFrame:
    """Rows that occur more than once (all eight columns equal, NULL equal to NULL)."""
    return (obs.groupBy(*OBS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


CONFLICTING_READINGS_SQL = """
SELECT station_id, observation_timestamp, COUNT(*) AS rows,
       COUNT(DISTINCT (latitude, longitude, temperature, wind_speed, humidity)) AS variants
FROM weather_obs
WHERE observation_timestamp IS NOT NULL
GROUP BY station_id, observation_timestamp
HAVING COUNT(DISTINCT (latitude, longitude, temperature, wind_speed, humidity)) > 1
"""


def conflicting_readings(obs: DataFrame) -> DataFrame:
    """(station, time) pairs carrying more than one distinct set of values.

    Counted in two map-side-combined steps, per (station, time, values) and
    then per (station, time), so repeats are merged before they are shuffled.
    """
    values = ["latitude", "longitude", "temperature", "wind_speed", "humidity"]
    variants = obs.where(F.col(TIME).isNotNull()).groupBy("station_id", TIME, *values).agg(
        F.count(F.lit(1)).alias("n"))
    return (variants.groupBy("station_id", TIME)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1))


# --- cursors ----------------------------------------------------------------

# Reference SQL pieces: a stored cursor or run start as a UTC wall clock,
# and a UTC wall clock as cursor text.
_AS_INSTANT = "CAST(timezone('UTC', CAST(replace({0}, 'Z', '+00:00') AS TIMESTAMPTZ)) AS TIMESTAMP)"
_AS_TEXT = ("strftime({0}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN strftime({0}, '%f') <> '000000' "
            "THEN '.' || strftime({0}, '%f') ELSE '' END || '+00:00'")

PLAN_EXTRACTION_STARTS_SQL = """
WITH c AS (
  SELECT s.station_id,
         CASE WHEN cu.last_observed_at IS NULL OR cu.last_observed_at IN ('', 'null') THEN NULL
              ELSE """ + _AS_INSTANT.format("cu.last_observed_at") + """ END AS cursor_at,
         """ + _AS_INSTANT.format("'$run_start'") + """ AS run_at
  FROM stations s LEFT JOIN cursors cu ON cu.station_id = s.station_id),
p AS (
  SELECT station_id,
         CASE WHEN cursor_at IS NOT NULL AND run_at < cursor_at THEN 'skip' ELSE 'load' END
             AS action,
         CASE WHEN cursor_at IS NULL THEN run_at - INTERVAL 7 DAY
              WHEN run_at < cursor_at THEN NULL
              ELSE cursor_at + INTERVAL 1 SECOND END AS start
  FROM c)
SELECT station_id, action, start, """ + _AS_TEXT.format("start") + """ AS start_text
FROM p
"""

def plan_extraction_starts(stations: DataFrame, cursors: DataFrame, run_start) -> DataFrame:
    """For every known station: load or skip, and from which start."""
    return cur.plan_starts(stations, cursors, run_start).select(
        "station_id", "action", "start", "start_text")


BUILD_REQUEST_URLS_SQL = """
SELECT station_id, '$base/stations/' || station_id AS station_url,
       '$base/stations/' || station_id || '/observations?start=' || url_encode(start_text)
           AS observations_url,
       'application/geo+json' AS accept
FROM (""" + PLAN_EXTRACTION_STARTS_SQL + """) plan
WHERE action = 'load'
"""


def build_request_urls(stations: DataFrame, cursors: DataFrame, base: str,
                       run_start) -> DataFrame:
    """Station and observations request for every station a run fetches."""
    plan = cur.plan_starts(stations, cursors, run_start).where(F.col("action") == "load")
    return plan.select(
        "station_id",
        station_url(base, "station_id").alias("station_url"),
        observations_url(base, "station_id", "start_text").alias("observations_url"),
        F.lit(GEOJSON_ACCEPT).alias("accept"))


COMMIT_CURSORS_SQL = """
WITH batch AS (
  SELECT station_id, MAX(observation_timestamp) AS newest
  FROM weather_obs
  WHERE batch_id = (SELECT MAX(batch_id) FROM weather_obs)
    AND observation_timestamp IS NOT NULL
  GROUP BY station_id),
j AS (
  SELECT COALESCE(c.station_id, b.station_id) AS station_id, c.last_observed_at, b.newest,
         CASE WHEN c.last_observed_at IS NULL OR c.last_observed_at IN ('', 'null') THEN NULL
              ELSE """ + _AS_INSTANT.format("c.last_observed_at") + """ END AS cursor_at
  FROM cursors c FULL OUTER JOIN batch b ON c.station_id = b.station_id)
SELECT station_id,
       CASE WHEN newest IS NULL THEN last_observed_at
            WHEN cursor_at IS NULL OR cursor_at < newest THEN """ + _AS_TEXT.format("newest") + """
            ELSE last_observed_at END AS last_observed_at
FROM j
"""


def newest_per_station(batch_rows: DataFrame) -> DataFrame:
    """High-water mark of a batch: newest observation time per station."""
    return (batch_rows.where(F.col(TIME).isNotNull()).groupBy("station_id")
            .agg(F.max(TIME).alias("newest_observation")))


CURSOR_CONSISTENCY_SQL = """
WITH c AS (
  SELECT station_id, last_observed_at AS text,
         CASE WHEN regexp_full_match(last_observed_at,
                '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?([+-]\\d{2}:\\d{2}|Z)')
              THEN CAST(timezone('UTC', TRY_CAST(replace(last_observed_at, 'Z', '+00:00')
                                        AS TIMESTAMPTZ)) AS TIMESTAMP) END AS cursor_at
  FROM cursors),
o AS (SELECT station_id, MAX(observation_timestamp) AS newest_loaded
      FROM weather_obs GROUP BY station_id)
SELECT COALESCE(c.station_id, o.station_id) AS station_id, c.cursor_at, o.newest_loaded,
       CASE WHEN c.text IS NOT NULL AND c.text NOT IN ('', 'null') AND c.cursor_at IS NULL
              THEN 'unparsable'
            WHEN c.cursor_at IS NULL AND o.newest_loaded IS NULL THEN 'none'
            WHEN c.cursor_at IS NULL THEN 'no_cursor'
            WHEN o.newest_loaded IS NULL THEN 'no_rows'
            WHEN c.cursor_at > o.newest_loaded THEN 'ahead'
            WHEN c.cursor_at < o.newest_loaded THEN 'behind'
            ELSE 'equal' END AS status
FROM c FULL OUTER JOIN o ON c.station_id = o.station_id
"""


def cursor_consistency(cursors: DataFrame, obs: DataFrame) -> DataFrame:
    """Each station's stored cursor against the newest reading actually loaded."""
    newest = obs.groupBy("station_id").agg(F.max(TIME).alias("newest_loaded"))
    joined = (cursors.select("station_id", "last_observed_at")
              .join(newest, "station_id", "full_outer"))
    at = cur.cursor_instant("last_observed_at", fail_on_bad=False)
    return joined.select(
        "station_id", at.alias("cursor_at"), "newest_loaded",
        cur.cursor_status(F.col("last_observed_at"), at, F.col("newest_loaded"))
        .alias("status"))



DAILY_STATION_COVERAGE_SQL = """
WITH t AS (
  SELECT DISTINCT station_id, observation_timestamp FROM weather_obs
  WHERE observation_timestamp IS NOT NULL),
g AS (
  SELECT station_id, CAST(observation_timestamp AS DATE) AS obs_date,
         date_diff('microsecond',
                   LAG(observation_timestamp) OVER (
                       PARTITION BY station_id, CAST(observation_timestamp AS DATE)
                       ORDER BY observation_timestamp),
                   observation_timestamp) / 1e6 AS gap
  FROM t),
gg AS (
  SELECT station_id, obs_date, COUNT(*) AS distinct_times, MAX(gap) AS max_gap_seconds
  FROM g GROUP BY station_id, obs_date),
r AS (
  SELECT station_id, CAST(observation_timestamp AS DATE) AS obs_date, COUNT(*) AS readings,
         MIN(observation_timestamp) AS first_observation,
         MAX(observation_timestamp) AS last_observation
  FROM weather_obs WHERE observation_timestamp IS NOT NULL
  GROUP BY station_id, CAST(observation_timestamp AS DATE))
SELECT r.station_id, r.obs_date, r.readings, gg.distinct_times, r.first_observation,
       r.last_observation, gg.max_gap_seconds
FROM r JOIN gg ON r.station_id = gg.station_id AND r.obs_date = gg.obs_date
"""


def daily_station_coverage(obs: DataFrame) -> DataFrame:
    """Per station and UTC day: how completely the station reported.

    ``readings`` counts rows (repeats included), ``distinct_times`` the
    distinct reading times, ``first_observation``/``last_observation`` the
    day's span, and ``max_gap_seconds`` the longest time between consecutive
    distinct readings within the day (NULL for a single reading).  A long
    gap means the weekly mean leans on the hours that were reported.
    Rows with NULL time are not on any day and are left out.
    """
    rows = obs.where(F.col(TIME).isNotNull()).withColumn("obs_date", F.to_date(TIME))
    counts = rows.groupBy("station_id", "obs_date").agg(
        F.count(F.lit(1)).alias("readings"), F.min(TIME).alias("first_observation"),
        F.max(TIME).alias("last_observation"))
    times = _reading_times(rows, ["station_id", "obs_date"])
    paired = previous_values(times, keys=["station_id", "obs_date"], order=[F.col(TIME).asc()],
                             values=[TIME], ranges=F.col("range"))
    gap = micros_between("previous_" + TIME, TIME) / F.lit(1e6)
    gaps = paired.groupBy("station_id", "obs_date").agg(
        F.count(F.lit(1)).alias("distinct_times"), F.max(gap).alias("max_gap_seconds"))
    return counts.join(gaps, ["station_id", "obs_date"], "inner").select(
        "station_id", "obs_date", "readings", "distinct_times", "first_observation",
        "last_observation", "max_gap_seconds")
