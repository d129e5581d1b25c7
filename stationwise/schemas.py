"""Declared schemas of the tables and of the consumed parts of documents.

Tables are always read with these schemas, never inferred: station ids
such as ``0007W`` must stay text, and an empty partitioned table has no
files to infer from.
"""

from pyspark.sql import types as T

WEATHER_OBS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("observation_timestamp", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

OBS_COLUMNS = [f.name for f in WEATHER_OBS.fields]
MEASURES = ("temperature", "wind_speed", "humidity")

STAGED_READINGS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("observation_timestamp", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_timezone", T.StringType()),
])

CURSORS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("last_observed_at", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

INGEST_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_start", T.StringType()),
    T.StructField("logical_date", T.TimestampType()),
    T.StructField("run_type", T.StringType()),
])

OBS_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("request_start", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STATION_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feature_index", T.IntegerType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])

TABLE_SCHEMAS = {
    "weather_obs": WEATHER_OBS,
    "staged_readings": STAGED_READINGS,
    "stations": STATIONS,
    "cursors": CURSORS,
    "ingest_runs": INGEST_RUNS,
    "obs_responses": OBS_RESPONSES,
    "obs_archive": OBS_RESPONSES,
    "station_docs": STATION_DOCS,
}

# Consumed fields of an observation collection; every other field of the
# weather service's payload is ignored by the parser.
_MEASURE = T.StructType([T.StructField("value", T.DoubleType())])
OBSERVATION_DOCUMENT = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("geometry", T.StructType([
            T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        ])),
        T.StructField("properties", T.StructType([
            T.StructField("timestamp", T.StringType()),
            T.StructField("temperature", _MEASURE),
            T.StructField("windSpeed", _MEASURE),
            T.StructField("relativeHumidity", _MEASURE),
        ])),
    ]))),
])

# Consumed fields of a station document.
STATION_DOCUMENT = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("timeZone", T.StringType()),
    ])),
])
