"""Curated readings, station history, staged-batch audit and an hourly series.

These jobs give analysts tables they can use without knowing how the data was loaded:
replays and corrections are settled, renamed stations keep their past, and irregular
readings become one value an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.functions.timestamps import epoch_micros, parse_iso_instant
from stationwise.operators import documents as docs
from stationwise.operators.changes import STATION_BUCKET_MINUTES
from stationwise.operators.windows import previous_values, time_ranges
from stationwise.schemas import MEASURES, STAGED_READINGS, WEATHER_OBS
from stationwise.sources.warehouse import ORIGIN, Warehouse

TIME = "observation_timestamp"
VALUES = ["temperature", "wind_speed", "humidity", "latitude", "longitude"]
HOUR_MICROS = 3_600_000_000
ABSOLUTE_ZERO = -273.15
TASK_ROWS = 200_000  # readings that one task groups and sorts at once

CURATE_WEATHER_OBS_SQL = """
WITH ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY station_id, observation_timestamp) AS merged_rows,
         RANK() OVER (PARTITION BY station_id, observation_timestamp
                      ORDER BY batch_id DESC) AS load_rank,
         ROW_NUMBER() OVER (
           PARTITION BY station_id, observation_timestamp
           ORDER BY batch_id DESC, temperature DESC NULLS LAST, wind_speed DESC NULLS LAST,
                    humidity DESC NULLS LAST, latitude DESC NULLS LAST,
                    longitude DESC NULLS LAST) AS n
  FROM weather_obs WHERE observation_timestamp IS NOT NULL),
variants AS (
  SELECT station_id, observation_timestamp, COUNT(*) > 1 AS ambiguous
  FROM (SELECT DISTINCT station_id, observation_timestamp, temperature, wind_speed, humidity,
               latitude, longitude FROM ranked WHERE load_rank = 1)
  GROUP BY station_id, observation_timestamp)
SELECT r.station_id, r.observation_timestamp, latitude, longitude, temperature, wind_speed,
       humidity, batch_id, merged_rows, ambiguous
FROM ranked r JOIN variants v ON r.station_id = v.station_id
  AND r.observation_timestamp = v.observation_timestamp
WHERE n = 1
"""


def curate_weather_obs(obs: DataFrame) -> DataFrame:
    """One reading per station and time, taken whole from the latest load.

    Within the latest load the row with the greatest values counts, NULL below all
    others; ``ambiguous`` says that it held different ones.  The first and the last row
    come out of one aggregation that combines before the shuffle, so thousands of repeats
    of a reading cost no more than a few.  Rows with NULL time are left out.
    """
    last = F.max(F.struct("batch_id", *VALUES)).alias("last")
    first = F.min(F.struct((-F.col("batch_id")).alias("load"), *VALUES)).alias("first")
    merged = (obs.where(F.col(TIME).isNotNull()).groupBy("station_id", TIME)
              .agg(last, first, F.count(F.lit(1)).alias("merged_rows")))
    same = F.lit(True)
    for name in VALUES:
        same = same & F.col("last")[name].eqNullSafe(F.col("first")[name])
    return merged.select("station_id", TIME, *[
        F.col("last")[c].alias(c) for c in ("latitude", "longitude", *MEASURES, "batch_id")],
        "merged_rows", (~same).alias("ambiguous"))


def latest_loads(wh: Warehouse) -> DataFrame:
    """One reading per station and time, taken whole from the load that counts, and its run.

    Runs correct what streams have loaded, and later runs earlier ones.  Within a run or
    among all streamed readings the response fetched last counts, then the greatest
    response id, then the first feature; so it does not matter how a stream was cut.
    ``run_id`` is NULL where only streams have loaded the reading.
    """
    loaded = wh.own_observations(T.StructType([*WEATHER_OBS.fields, *ORIGIN.fields]))
    by_run = F.col("run_id").isNotNull()
    order = F.struct(by_run, F.when(by_run, F.col("batch_id")), "fetched_at", "response_id",
                     -F.col("feature_index"))
    values = ["latitude", "longitude", *MEASURES, "run_id"]
    return (loaded.where(F.col(TIME).isNotNull())
            .join(F.broadcast(wh.run_batches()), "batch_id", "left").groupBy("station_id", TIME)
            .agg(F.max_by(F.struct(*values), order).alias("row"))
            .select("station_id", TIME, "row.*"))


def station_history(station_docs: DataFrame) -> DataFrame:
    """Every name and time zone a station has had, with the period each was valid.

    A version is a run of consecutive accepted documents with the same name and zone;
    refused documents neither start nor end one.  ``valid_to`` is NULL for the newest.
    """
    names = ["station_name", "station_timezone"]
    seen = (docs.parse_station_docs(station_docs).where(F.col("reason").isNull())
            .groupBy("station_id", "fetched_at")
            .agg(F.max_by(F.struct(*names), "doc_id").alias("doc"))
            .select("station_id", "fetched_at", "doc.*"))
    day = F.floor(F.unix_seconds("fetched_at") / 86_400)
    paired = previous_values(seen, ["station_id"], [F.col("fetched_at").asc()],
                             [*names, "fetched_at"], day)
    unchanged = F.col("previous_fetched_at").isNotNull()
    for name in names:
        unchanged = unchanged & F.col(name).eqNullSafe(F.col("previous_" + name))
    versions = paired.where(~unchanged).select("station_id", "fetched_at", *names)
    # Read backwards in time, the row before a version is the one that follows it.
    ended = previous_values(versions, ["station_id"], [F.col("fetched_at").desc()],
                            ["fetched_at"], -day, prefix="next_")
    return ended.select("station_id", F.col("fetched_at").alias("valid_from"),
                        F.col("next_fetched_at").alias("valid_to"), *names)


AUDIT_STAGED_BATCHES_SQL = """
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(observation_timestamp,
                '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?([+-]\\d{2}:\\d{2}|Z)?')
              THEN CAST(timezone('UTC', TRY_CAST(
                   CASE WHEN regexp_full_match(observation_timestamp, '.*([+-]\\d{2}:\\d{2}|Z)')
                        THEN observation_timestamp ELSE observation_timestamp || '+00:00' END
                   AS TIMESTAMPTZ)) AS TIMESTAMP) END AS instant,
         ROW_NUMBER() OVER (PARTITION BY batch_id, station_id, latitude, longitude,
                            observation_timestamp, temperature, wind_speed, humidity) AS n
  FROM staged_readings),
flags AS (
  SELECT batch_id, instant IS NULL AS bad_time,
         station_id NOT IN (SELECT station_id FROM stations) AS unknown_station,
         temperature IS NULL AND wind_speed IS NULL AND humidity IS NULL AS no_measures,
         COALESCE(humidity < 0, FALSE) OR COALESCE(humidity > 100, FALSE)
           OR COALESCE(wind_speed < 0, FALSE)
           OR COALESCE(temperature < -273.15, FALSE) AS impossible_value,
         n > 1 AS repeated,
         EXISTS (SELECT 1 FROM weather_obs o WHERE o.station_id = p.station_id
                 AND o.observation_timestamp = p.instant AND o.batch_id <> p.batch_id)
           AS already_loaded
  FROM parsed p),
checks AS (
  UNPIVOT (SELECT batch_id, COUNT(*) AS rows_checked,
                  COUNT(*) FILTER (bad_time) AS bad_time,
                  COUNT(*) FILTER (unknown_station) AS unknown_station,
                  COUNT(*) FILTER (no_measures) AS no_measures,
                  COUNT(*) FILTER (impossible_value) AS impossible_value,
                  COUNT(*) FILTER (repeated) AS repeated,
                  COUNT(*) FILTER (already_loaded) AS already_loaded
           FROM flags GROUP BY batch_id)
  ON bad_time, unknown_station, no_measures, impossible_value, repeated, already_loaded
  INTO NAME check_name VALUE rows_failed)
SELECT batch_id, check_name, rows_checked, rows_failed FROM checks
"""


def audit_staged_batches(staged: DataFrame, stations: DataFrame, obs: DataFrame) -> DataFrame:
    """Per staged batch and check: the rows checked and the rows that fail it.

    Repeated rows are first counted once and carry their number through the joins.
    A NULL measure never fails a value check, and a row with a bad time is never counted
    as already loaded.
    """
    rows = (staged.groupBy(*STAGED_READINGS.names).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("_at", parse_iso_instant(TIME, offset_required=False)))
    known = stations.select("station_id", F.lit(True).alias("_known"))
    loaded = (obs.where(F.col(TIME).isNotNull()).groupBy("station_id", F.col(TIME).alias("_at"))
              .agg(F.min("batch_id").alias("_first"), F.max("batch_id").alias("_last")))
    rows = rows.join(known, "station_id", "left").join(loaded, ["station_id", "_at"], "left")
    batch = F.col("batch_id")
    impossible = ((F.col("humidity") < 0) | (F.col("humidity") > 100)
                  | (F.col("wind_speed") < 0) | (F.col("temperature") < ABSOLUTE_ZERO))
    failed = {
        "bad_time": F.when(F.col("_at").isNull(), F.col("n")),
        "unknown_station": F.when(F.col("_known").isNull(), F.col("n")),
        "no_measures": F.when(F.coalesce(*MEASURES).isNull(), F.col("n")),
        "impossible_value": F.when(impossible, F.col("n")),
        "repeated": F.col("n") - 1,
        "already_loaded": F.when((F.col("_first") != batch) | (F.col("_last") != batch),
                                 F.col("n")),
    }
    counts = rows.groupBy("batch_id").agg(
        F.sum("n").alias("rows_checked"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in failed.items()])
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("rows_failed"))
                       for name in failed])
    return (counts.select("batch_id", "rows_checked", F.inline(checks))
            .select("batch_id", "check_name", "rows_checked", "rows_failed"))


HOURLY_STATION_SERIES_SQL = """
WITH points AS (
  SELECT station_id, observation_timestamp AS t, AVG(DISTINCT $measure) AS v
  FROM weather_obs
  WHERE observation_timestamp IS NOT NULL AND $measure IS NOT NULL
    AND station_id IN (SELECT station_id FROM stations)
  GROUP BY station_id, observation_timestamp),
paired AS (
  SELECT *, LAG(t) OVER (PARTITION BY station_id ORDER BY t) AS t0,
         LAG(v) OVER (PARTITION BY station_id ORDER BY t) AS v0
  FROM points),
hours AS (
  SELECT *, UNNEST(generate_series(
    CASE WHEN t0 IS NOT NULL THEN date_trunc('hour', t0) + INTERVAL 1 HOUR
         WHEN date_trunc('hour', t) = t THEN t
         ELSE date_trunc('hour', t) + INTERVAL 1 HOUR END,
    date_trunc('hour', t), INTERVAL 1 HOUR)) AS hour
  FROM paired)
SELECT station_id, hour,
       CASE WHEN hour = t THEN v
            ELSE v0 + (v - v0) * date_diff('microsecond', t0, hour)
                      / date_diff('microsecond', t0, t) END AS value,
       CASE WHEN hour = t THEN 0.0 ELSE date_diff('microsecond', t0, t) / 1e6 END AS gap_seconds
FROM hours
"""


def _dealt(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Bring rows with equal keys together, about TASK_ROWS in a task at most.

    A few rows go to as many tasks as the session likes.  Grouping and ordering within
    the keys need no other shuffle, and no task groups rows before this one.
    """
    spark = rows.sparkSession
    tasks = -(-count // TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def hourly_station_series(obs: DataFrame, stations: DataFrame,
                          measure: str = "temperature") -> DataFrame:
    """One value per known station and full UTC hour between its first and last reading.

    The value is the reading at that hour, else the straight line between the readings
    around it, whose distance is ``gap_seconds``.  Different values of one station and
    time count as their mean, repeats once.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")
    rows, ranges = time_ranges(obs.where(F.col(TIME).isNotNull() & F.col(measure).isNotNull()),
                               ["station_id"], TIME, STATION_BUCKET_MINUTES)
    known = (rows.join(stations.select("station_id"), "station_id", "left_semi")
             .select("station_id", TIME, measure, ranges.alias("range")))
    points = (_dealt(known, ["station_id", "range"], obs.count()).distinct()
              .groupBy("station_id", TIME, "range").agg(F.avg(measure).alias("v"))
              .withColumn("at", epoch_micros(TIME)))
    paired = previous_values(points, ["station_id"], [F.col(TIME).asc()], ["at", "v"],
                             F.col("range"))
    at, before = F.col("at"), F.col("previous_at")
    first = F.coalesce(F.floor(before / HOUR_MICROS) + 1, F.ceil(at / HOUR_MICROS))
    last = F.floor(at / HOUR_MICROS)
    hours = paired.withColumn("n", F.explode(F.when(first <= last, F.sequence(first, last))))
    moment = F.col("n") * HOUR_MICROS
    line = F.col("previous_v") + (F.col("v") - F.col("previous_v")) * (
        (moment - before) / (at - before))
    epoch = F.lit("1970-01-01").cast("date").cast("timestamp_ntz")
    return hours.select(
        "station_id", F.timestamp_add("HOUR", F.col("n").cast("int"), epoch).alias("hour"),
        F.when(moment == at, F.col("v")).otherwise(line).alias("value"),
        F.when(moment == at, F.lit(0.0)).otherwise((at - before) / 1e6).alias("gap_seconds"))
