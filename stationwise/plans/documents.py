"""Jobs over landed raw documents and staged batches.

Observation responses become flat readings plus a quarantine of refused
responses and features; station documents become station rows plus a
primary-key check; staged batches are conformed to the observation table's
types.  Parsing is per row (``from_json`` on each body, then
``posexplode`` of its features), so the work spreads with the number of
responses and never gathers a station in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.measures import round2
from stationwise.functions.timestamps import parse_iso_instant
from stationwise.operators import documents as docs
from stationwise.schemas import MEASURES

# Shared pieces of the reference SQL: the valid features of every accepted
# response, decoded once with DuckDB's JSON functions.
FEATURES_CTE = """
typed AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type,
         CASE WHEN json_valid(body) THEN json_type(body, '$.features') END AS features_type
  FROM obs_responses),
accepted AS (
  SELECT response_id, station_id, body FROM typed
  WHERE http_status = 200 AND body_type = 'OBJECT' AND features_type = 'ARRAY'),
feats AS (
  SELECT response_id, station_id,
         unnest(json_extract(body, '$.features[*]')) AS feat,
         unnest(generate_series(0, CAST(json_array_length(body, '$.features') AS BIGINT) - 1)) AS feature_index
  FROM accepted),
checked AS (
  SELECT *, json_extract_string(feat, '$.properties.timestamp') AS ts,
         CASE WHEN json_type(feat, '$.geometry') IS DISTINCT FROM 'OBJECT'
                   OR json_type(feat, '$.geometry.coordinates') IS DISTINCT FROM 'ARRAY'
                THEN 'no_geometry'
              WHEN json_array_length(feat, '$.geometry.coordinates') <> 2
                THEN 'coordinate_count'
              WHEN json_extract_string(feat, '$.properties.timestamp') IS NULL
                   OR json_extract_string(feat, '$.properties.timestamp') = ''
                THEN 'no_timestamp'
              WHEN NOT regexp_full_match(json_extract_string(feat, '$.properties.timestamp'),
                     '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?([+-]\\d{2}:\\d{2}|Z)')
                   OR TRY_CAST(json_extract_string(feat, '$.properties.timestamp')
                               AS TIMESTAMPTZ) IS NULL
                THEN 'bad_timestamp' END AS reason
  FROM feats)
"""

FLATTEN_OBSERVATIONS_SQL = "WITH " + FEATURES_CTE + """
SELECT response_id, CAST(feature_index AS INTEGER) AS feature_index, station_id,
       TRY_CAST(json_extract(feat, '$.geometry.coordinates[0]') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract(feat, '$.geometry.coordinates[1]') AS DOUBLE) AS longitude,
       ts AS observation_timestamp,
       TRY_CAST(json_extract(feat, '$.properties.temperature.value') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract(feat, '$.properties.windSpeed.value') AS DOUBLE) AS wind_speed,
       TRY_CAST(json_extract(feat, '$.properties.relativeHumidity.value') AS DOUBLE) AS humidity
FROM checked WHERE reason IS NULL
"""


def flatten_observations(responses: DataFrame) -> DataFrame:
    """Flat readings, one per valid feature, values exactly as received."""
    return docs.flatten_observations(responses)


QUARANTINE_BAD_OBSERVATIONS_SQL = "WITH " + FEATURES_CTE + """
SELECT response_id, CAST(NULL AS INTEGER) AS feature_index, station_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
            WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            ELSE 'no_features' END AS reason
FROM typed
WHERE http_status IS DISTINCT FROM 200 OR body_type IS DISTINCT FROM 'OBJECT'
   OR features_type IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT response_id, CAST(feature_index AS INTEGER), station_id, reason
FROM checked WHERE reason IS NOT NULL
"""


def quarantine_bad_observations(responses: DataFrame) -> DataFrame:
    """Every refused response and feature with its reason."""
    return docs.quarantine(responses)


REJECT_SUMMARY_SQL = ("SELECT station_id, reason, COUNT(*) AS rejects FROM ("
                      + QUARANTINE_BAD_OBSERVATIONS_SQL + ") q GROUP BY station_id, reason")


def reject_summary(responses: DataFrame) -> DataFrame:
    """Refused responses and features per requested station and reason."""
    return (docs.quarantine(responses).groupBy("station_id", "reason")
            .agg(F.count(F.lit(1)).alias("rejects")))


GEOJSON_COORDINATES_SQL = "WITH " + FEATURES_CTE + """
SELECT response_id, CAST(feature_index AS INTEGER) AS feature_index, station_id,
       TRY_CAST(json_extract(feat, '$.geometry.coordinates[0]') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract(feat, '$.geometry.coordinates[1]') AS DOUBLE) AS longitude,
       TRY_CAST(json_extract(feat, '$.geometry.coordinates[0]') AS DOUBLE) AS true_longitude,
       TRY_CAST(json_extract(feat, '$.geometry.coordinates[1]') AS DOUBLE) AS true_latitude
FROM checked WHERE reason IS NULL
"""


def geojson_coordinates(responses: DataFrame) -> DataFrame:
    """Coordinates of every valid feature, positional and in GeoJSON order."""
    return docs.geojson_coordinates(responses)


FLATTEN_STATION_DOCS_SQL = """
SELECT doc_id, run_id, station_id,
       json_extract_string(body, '$.properties.name') AS station_name,
       json_extract_string(body, '$.properties.timeZone') AS station_timezone
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type,
             CASE WHEN json_valid(body) THEN json_type(body, '$.properties') END AS props_type
      FROM station_docs) d
WHERE http_status = 200 AND body_type = 'OBJECT' AND props_type = 'OBJECT'
"""


def flatten_station_docs(station_docs: DataFrame) -> DataFrame:
    """One station row per accepted station document."""
    return docs.flatten_station_docs(station_docs)


CHECK_STATION_KEYS_SQL = """
WITH flat AS (""" + FLATTEN_STATION_DOCS_SQL + """)
SELECT run_id, station_id, COUNT(*) AS documents,
       COUNT(DISTINCT (station_name, station_timezone)) AS variants
FROM flat
GROUP BY run_id, station_id
HAVING COUNT(DISTINCT (station_name, station_timezone)) > 1 OR station_id IS NULL
"""


def check_station_keys(station_docs: DataFrame) -> DataFrame:
    """Per run, the stations whose snapshot rows would break the primary key."""
    flat = docs.flatten_station_docs(station_docs)
    return docs.station_key_violations(flat, ["run_id"]).select(
        "run_id", "station_id", "documents", "variants")


# --- staged batches -----------------------------------------------------------

_STAGED_INSTANT = """
CASE WHEN regexp_full_match(observation_timestamp,
       '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?([+-]\\d{2}:\\d{2}|Z)?')
     THEN CAST(timezone('UTC', TRY_CAST(
          CASE WHEN regexp_full_match(observation_timestamp, '.*([+-]\\d{2}:\\d{2}|Z)')
               THEN observation_timestamp ELSE observation_timestamp || '+00:00' END
          AS TIMESTAMPTZ)) AS TIMESTAMP) END"""

CONFORM_STAGED_READINGS_SQL = """
SELECT batch_id, station_id, latitude, longitude, """ + _STAGED_INSTANT + """ AS observation_timestamp,
       ROUND(temperature * 100) / 100 + 0.0 AS temperature,
       ROUND(wind_speed * 100) / 100 + 0.0 AS wind_speed,
       ROUND(humidity * 100) / 100 + 0.0 AS humidity
FROM staged_readings
WHERE """ + _STAGED_INSTANT + """ IS NOT NULL
"""


def conform_staged(staged: DataFrame) -> DataFrame:
    """Staged rows with their time parsed (rows that do not parse are dropped)."""
    with_time = staged.withColumn(
        "instant", parse_iso_instant("observation_timestamp", offset_required=False))
    return with_time


def conform_staged_readings(staged: DataFrame) -> DataFrame:
    """Staged readings in the observation table's types.

    Times become UTC wall clocks (no offset means UTC), the three measures
    are rounded by the load's rule, coordinates stay as they are.  Rows
    whose time is NULL, empty or unparsable give no row.
    """
    rows = conform_staged(staged).where(F.col("instant").isNotNull())
    return rows.select("batch_id", "station_id", "latitude", "longitude",
                       F.col("instant").alias("observation_timestamp"),
                       *[round2(m).alias(m) for m in MEASURES])


PARSE_OBSERVATION_TIMESTAMPS_SQL = """
SELECT DISTINCT observation_timestamp AS timestamp_text,
       """ + _STAGED_INSTANT + """ AS observation_timestamp,
       (""" + _STAGED_INSTANT + """) IS NOT NULL AS parsed
FROM staged_readings
WHERE observation_timestamp IS NOT NULL
"""


def parse_observation_timestamps(staged: DataFrame) -> DataFrame:
    """Every distinct staged time text with its UTC instant, or NULL if unparsable."""
    texts = (staged.select(F.col("observation_timestamp").alias("timestamp_text"))
             .where(F.col("timestamp_text").isNotNull()).distinct())
    instant = parse_iso_instant("timestamp_text", offset_required=False)
    return (texts.withColumn("observation_timestamp", instant)
            .withColumn("parsed", F.col("observation_timestamp").isNotNull()))


ROUND_MEASURES_SQL = """
SELECT value, ROUND(value * 100) / 100 + 0.0 AS rounded
FROM (SELECT DISTINCT value + 0.0 AS value FROM (
        SELECT temperature AS value FROM staged_readings
        UNION ALL SELECT wind_speed FROM staged_readings
        UNION ALL SELECT humidity FROM staged_readings) v
      WHERE value IS NOT NULL) d
"""


def round_measures(staged: DataFrame) -> DataFrame:
    """Every distinct staged measure value with its two-decimal rounding."""
    values = staged.select(F.explode(F.array(*[F.col(m) for m in MEASURES])).alias("value"))
    distinct = values.where(F.col("value").isNotNull()).select(
        (F.col("value") + F.lit(0.0)).alias("value")).distinct()
    return distinct.withColumn("rounded", round2("value"))
