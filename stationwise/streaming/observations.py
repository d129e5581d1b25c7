"""Stream ingest of landed observation responses.

Every micro-batch is parsed once; refused responses and features go to the
quarantine table and valid features are appended to ``weather_obs`` as a
batch of its own.  Its id comes from the numbers that all loads share, so
whatever is loaded later has a higher one.  A micro-batch that is replayed
after a failure replaces what it wrote before instead of adding rows twice.
Unlike the cursor-based ingest there is no start filter: every valid feature
of every response is loaded, however old, so late readings are accepted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.functions.timestamps import parse_iso_instant
from stationwise.operators import documents as docs
from stationwise.plans.documents import FEATURES_CTE as _FEATURES_CTE
from stationwise.plans.documents import QUARANTINE_BAD_OBSERVATIONS_SQL
from stationwise.sources.warehouse import ORIGIN, Warehouse

STREAMED = "stream-"  # begins the quarantine's source name of every stream
KEEP = ["response_id", "station_id", "fetched_at"]


def _stream_name(checkpoint: str) -> str:
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def _write_micro_batch(wh: Warehouse, checkpoint: str):
    stream = _stream_name(checkpoint)

    def write(batch: DataFrame, micro_batch: int) -> None:
        batch_id = wh.streamed_batch(stream, micro_batch) or wh.new_batch()
        with wh.staged(docs.classify(batch, KEEP)) as classified:
            wh.write_quarantine(docs.rejects(classified, KEEP), STREAMED + stream, micro_batch)
            wh.write_batch(docs.load_rows(docs.valid(classified), ORIGIN.names), batch_id)
        wh.finish_streamed(stream, micro_batch, batch_id)
    return write


def quarantine_stream(stream: DataFrame, wh: Warehouse, checkpoint: str,
                      available_now: bool = True):
    """Start a stream that keeps refused responses and features aside and loads nothing."""
    def write(batch: DataFrame, micro_batch: int) -> None:
        wh.write_quarantine(docs.quarantine(batch), STREAMED + _stream_name(checkpoint), micro_batch)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_stream(stream: DataFrame, wh: Warehouse, checkpoint: str,
                  available_now: bool = True):
    """Start the ingest of a stream of responses; returns the running query."""
    writer = (stream.writeStream.foreachBatch(_write_micro_batch(wh, checkpoint))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def drain(query) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- high-water marks ----------------------------------------------------------

def response_marks(responses: DataFrame) -> DataFrame:
    """Per response: its station, valid-feature count and newest valid time.

    Computed on the features array with higher-order functions, so no
    per-feature rows are produced and the stream needs only one stateful
    aggregation (per station) afterwards.
    """
    parsed = docs.parse_responses(responses, ["station_id"])

    def instant_if_valid(f):
        coords = f["geometry"]["coordinates"]
        geometry_ok = f.isNotNull() & f["geometry"].isNotNull() & coords.isNotNull() & (
            F.size(coords) == 2)
        return F.when(geometry_ok, parse_iso_instant(f["properties"]["timestamp"]))

    instants = F.transform(F.col("features"), instant_if_valid)
    return (parsed.where(F.col("response_reason").isNull())
            .select("station_id",
                    F.size(F.filter(instants, lambda x: x.isNotNull())).alias("valid"),
                    F.array_max(instants).alias("newest")))


def high_water_marks(marks: DataFrame) -> DataFrame:
    """Per station: responses with a valid feature, valid features, newest time."""
    return marks.groupBy("station_id").agg(
        F.sum(F.when(F.col("valid") > 0, 1).otherwise(0)).cast("long").alias("responses"),
        F.sum("valid").cast("long").alias("features"),
        F.max("newest").alias("newest_observation"))


def high_water_marks_stream(stream: DataFrame, out_path: str, checkpoint: str,
                            available_now: bool = True):
    """Keep the per-station marks of a response stream in a table.

    The aggregation state is checkpointed; after every micro-batch the
    complete current result replaces the table.
    """
    agg = high_water_marks(response_marks(stream))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.where(F.col("features") > 0).write.mode("overwrite").parquet(out_path)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_marks(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(
        "station_id string, responses long, features long, newest_observation timestamp_ntz"
    ).parquet(out_path)


# Reference SQL over the landed responses (DuckDB JSON functions): the rows
# a drained stream has appended, the rejects it quarantined, and the marks.
STREAM_REJECT_QUARANTINE_SQL = QUARANTINE_BAD_OBSERVATIONS_SQL

_INSTANT = "CAST(timezone('UTC', TRY_CAST(ts AS TIMESTAMPTZ)) AS TIMESTAMP)"

STREAM_OBSERVATION_INGEST_SQL = "WITH " + _FEATURES_CTE + """
SELECT station_id,
       TRY_CAST(json_extract(feat, '$.geometry.coordinates[0]') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract(feat, '$.geometry.coordinates[1]') AS DOUBLE) AS longitude,
       """ + _INSTANT + """ AS observation_timestamp,
       ROUND(TRY_CAST(json_extract(feat, '$.properties.temperature.value') AS DOUBLE) * 100)
           / 100 + 0.0 AS temperature,
       ROUND(TRY_CAST(json_extract(feat, '$.properties.windSpeed.value') AS DOUBLE) * 100)
           / 100 + 0.0 AS wind_speed,
       ROUND(TRY_CAST(json_extract(feat, '$.properties.relativeHumidity.value') AS DOUBLE) * 100)
           / 100 + 0.0 AS humidity
FROM checked WHERE reason IS NULL
"""

STREAM_STATION_HIGH_WATER_MARKS_SQL = "WITH " + _FEATURES_CTE + """
SELECT station_id, COUNT(DISTINCT response_id) AS responses, COUNT(*) AS features,
       MAX(""" + _INSTANT + """) AS newest_observation
FROM checked WHERE reason IS NULL
GROUP BY station_id
"""
