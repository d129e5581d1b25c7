"""Fetching from the remote weather service on the executors.

The requests of a run are a DataFrame (one row per station: its station
URL and its observations URL with the encoded ``start``), built from the
station and cursor tables.  ``mapInPandas`` sends them from the executors,
so the number of partitions of the request DataFrame bounds how many
requests run at once.  Every answer, error statuses included, is landed
once as Parquet with the time it arrived; the ingest then reads only the
landed files.  The landing is also the record of what was asked: requests go
out in parts, each landed before the next, and only those without a good answer
there are sent again, after a failure of the service, a lost executor or a stop.

The transport is any picklable callable
``(url, headers, timeout) -> (status, body)``, so tests and backfills can
substitute the network.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.functions.urls import GEOJSON_ACCEPT, observations_url, station_url
from stationwise.sources.tables import table_exists

Transport = Callable[[str, dict, float], tuple[int, str]]

FETCHED_SCHEMA = ("request_id string, station_id string, request_start string, "
                  "url string, fetched_at timestamp, http_status int, body string")


# Status of an answer that never arrived; the ingest refuses it like any error status.
NO_ANSWER = 0
ATTEMPTS = 5
TOGETHER = 10_000


class HttpTransport:
    """GET over HTTPS with a timeout; an error status is returned, not raised."""

    def __init__(self, user_agent: str = "stationwise"):
        self.user_agent = user_agent

    def __call__(self, url: str, headers: dict, timeout: float) -> tuple[int, str]:
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent, **headers})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def _fetch_partition(transport: Transport, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                try:
                    status, body = transport(row.url, {"accept": row.accept}, timeout)
                except (OSError, http.client.HTTPException) as err:
                    status, body = NO_ANSWER, str(err)
                # One answer at a time, so a worker never holds more than one body.
                yield pd.DataFrame({
                    "request_id": [row.request_id], "station_id": [row.station_id],
                    "request_start": [row.request_start], "url": [row.url],
                    "fetched_at": [pd.Timestamp(dt.datetime.now(dt.timezone.utc))],
                    "http_status": [int(status)], "body": [body]})
    return run


def fetch(requests: DataFrame, transport: Transport, timeout: float = 30.0,
          concurrency: int | None = None) -> DataFrame:
    """Send every request (columns ``request_id``, ``station_id``,
    ``request_start``, ``url``, ``accept``) from the executors.

    ``concurrency`` repartitions the requests so that at most that many are
    in flight at once across the cluster.
    """
    if concurrency:
        requests = requests.repartition(concurrency)
    return requests.mapInPandas(_fetch_partition(transport, timeout), FETCHED_SCHEMA)


def run_requests(stations: DataFrame, plan: DataFrame, base: str, run_id: int) -> DataFrame:
    """The requests of one run.

    Every station's metadata is requested (the station table is refreshed
    even when a station's observations are skipped); observations only for
    stations the plan loads, from their start.
    """
    common = [F.lit(run_id).cast("long").alias("run_id"), "station_id",
              F.lit(GEOJSON_ACCEPT).alias("accept")]
    station = stations.select(*common, F.lit("station").alias("kind"),
                              station_url(base, "station_id").alias("url"),
                              F.lit(None).cast("string").alias("request_start"))
    obs = plan.where(F.col("action") == "load").select(
        *common, F.lit("observations").alias("kind"),
        observations_url(base, "station_id", "start_text").alias("url"),
        F.col("start_text").alias("request_start"))
    out = station.unionByName(obs)
    return out.withColumn("request_id", F.concat_ws(":", F.col("run_id").cast("string"),
                                                   "kind", "station_id"))


def _to_repeat(status: Column) -> Column:
    """Whether the same request may succeed later: no answer, too many requests, server errors."""
    return (status == NO_ANSWER) | (status == 429) | (status >= 500)


def fetch_landed(requests: DataFrame, transport: Transport, path: str, timeout: float = 30.0,
                 concurrency: int | None = None, attempts: int = ATTEMPTS,
                 together: int = TOGETHER) -> DataFrame:
    """Send every request until it succeeds or has failed ``attempts`` times; land all answers.

    Returns each request's last answer.  About ``together`` requests form a part that is landed
    at once, so a lost executor repeats at most its share of one part.  Calling this again with
    the same requests and ``path`` goes on where an earlier call has stopped.
    """
    spark = requests.sparkSession
    parts = max(1, -(-requests.count() // together))
    part_of = F.pmod(F.xxhash64("request_id"), F.lit(parts))
    for attempt in range(attempts):
        if attempt and _last_answers(spark, path).where(_to_repeat(F.col("http_status"))).isEmpty():
            break
        for part in range(parts):
            folder = f"{path}/attempt={attempt}/part={part}"
            if table_exists(spark, f"{folder}/_SUCCESS"):
                continue
            waiting = requests.where(part_of == part)
            if attempt:
                failed = _last_answers(spark, path).where(_to_repeat(F.col("http_status")))
                waiting = waiting.join(failed.select("request_id"), "request_id", "left_semi")
            (fetch(waiting, transport, timeout, concurrency).write.mode("overwrite")
             .option("compression", "snappy").parquet(folder))
    return _last_answers(spark, path)


def _last_answers(spark: SparkSession, path: str) -> DataFrame:
    landed = spark.read.schema(FETCHED_SCHEMA + ", attempt int").parquet(path)
    last = landed.groupBy("request_id").agg(F.max("attempt").alias("attempt"))
    return landed.join(last, ["request_id", "attempt"], "left_semi").drop("attempt")


def as_landed_tables(landed: DataFrame, run_id: int) -> tuple[DataFrame, DataFrame]:
    """Split a landing into (observation responses, station documents).

    Both get a numeric id from a hash of the request id, and the columns of
    the landed-response tables the ingest reads.
    """
    rid = F.xxhash64("request_id")
    obs = landed.where(F.col("request_id").contains(":observations:")).select(
        rid.alias("response_id"), F.lit(run_id).cast("long").alias("run_id"), "station_id",
        "request_start", "fetched_at", "http_status", "body")
    stations = landed.where(F.col("request_id").contains(":station:")).select(
        rid.alias("doc_id"), F.lit(run_id).cast("long").alias("run_id"), "station_id",
        "fetched_at", "http_status", "body")
    return obs, stations
