"""The weekly mean temperature kept up to date over a stream of loaded rows.

Running exact sums and counts per station are the streaming state; after
every micro-batch the current answer (sums joined to the station table,
turned into means) replaces the result table.  Arrival order and
micro-batch boundaries cannot change the answer because the state is a
sum, and late rows simply add to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.functions.measures import mean_from_parts
from stationwise.operators.windows import trailing_window
from stationwise.plans.weekly import WEEKLY_MEAN_TEMPERATURE_SQL

# A drained stream gives exactly the batch answer.
STREAM_WEEKLY_MEAN_TEMPERATURE_SQL = WEEKLY_MEAN_TEMPERATURE_SQL


def weekly_sums(stream: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per station: exact temperature sum and count over the week's rows."""
    week = trailing_window(stream, as_of, days)
    return week.groupBy("station_id").agg(F.sum("temperature").alias("total"),
                                          F.count("temperature").alias("n"))


def weekly_mean_stream(stream: DataFrame, stations: DataFrame, as_of, out_path: str,
                       checkpoint: str, available_now: bool = True):
    """Start the running weekly mean; the result table is rewritten per micro-batch."""
    sums = weekly_sums(stream, as_of)

    def write(batch: DataFrame, epoch_id: int) -> None:
        answer = (batch.join(stations.select("station_id", "station_name"), "station_id")
                  .select("station_id", "station_name",
                          mean_from_parts("total", "n").alias("average_temperature")))
        answer.write.mode("overwrite").parquet(out_path)

    writer = (sums.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_weekly_mean(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(
        "station_id string, station_name string, average_temperature double").parquet(out_path)
