"""Streaming jobs: drained results, several micro-batches and restarts."""

from __future__ import annotations

import os

from conftest import assert_same_rows, duckdb_rows, spark_rows, tables_dir
from stationwise import jobs
from stationwise.schemas import OBS_RESPONSES, WEATHER_OBS
from stationwise.sources.landing import landed_stream
from stationwise.sources.tables import read_table
from stationwise.sources.warehouse import Warehouse
from stationwise.streaming import observations, weekly

AS_OF = "2026-04-30"


def test_stream_ingest_matches_reference(spark):
    folder = tables_dir("odd")
    got = jobs.stream_observation_ingest(spark, folder)
    assert_same_rows(spark_rows(got),
                     duckdb_rows(folder, observations.STREAM_OBSERVATION_INGEST_SQL))


def test_stream_quarantine_and_marks(spark):
    folder = tables_dir("sf0.01")
    assert_same_rows(spark_rows(jobs.stream_reject_quarantine(spark, folder)),
                     duckdb_rows(folder, observations.STREAM_REJECT_QUARANTINE_SQL))
    assert_same_rows(spark_rows(jobs.stream_station_high_water_marks(spark, folder)),
                     duckdb_rows(folder, observations.STREAM_STATION_HIGH_WATER_MARKS_SQL))


def _split_landing(spark, folder, table, parts, dest):
    """Write a table as several files so the stream sees several micro-batches."""
    df = read_table(spark, folder, table).repartition(parts)
    df.write.parquet(dest)
    return sorted(f for f in os.listdir(dest) if f.endswith(".parquet"))


def test_stream_restart_neither_loses_nor_repeats(spark, scratch_dir):
    folder = tables_dir("odd")
    staging = os.path.join(scratch_dir, "all")
    files = _split_landing(spark, folder, "obs_responses", 4, staging)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for name in files[:2]:
        os.link(os.path.join(staging, name), os.path.join(landing, name))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    stream = landed_stream(spark, landing, OBS_RESPONSES, files_per_trigger=1)
    observations.drain(observations.ingest_stream(stream, wh, checkpoint))
    first = wh.observations().count()
    for name in files[2:]:
        os.link(os.path.join(staging, name), os.path.join(landing, name))
    stream = landed_stream(spark, landing, OBS_RESPONSES, files_per_trigger=1)
    observations.drain(observations.ingest_stream(stream, wh, checkpoint))
    got = wh.observations().select("station_id", "latitude", "longitude",
                                   "observation_timestamp", "temperature", "wind_speed",
                                   "humidity")
    want = duckdb_rows(folder, observations.STREAM_OBSERVATION_INGEST_SQL)
    assert 0 < first < len(want)
    assert_same_rows(spark_rows(got), want)
    assert wh.observations().select("batch_id").distinct().count() == 4


def test_stream_weekly_mean_over_micro_batches(spark, scratch_dir):
    folder = tables_dir("odd")
    landing = os.path.join(scratch_dir, "landing")
    _split_landing(spark, folder, "weather_obs", 5, landing)
    stream = landed_stream(spark, landing, WEATHER_OBS, files_per_trigger=2)
    out = os.path.join(scratch_dir, "weekly.parquet")
    observations.drain(weekly.weekly_mean_stream(
        stream, read_table(spark, folder, "stations"), AS_OF, out,
        os.path.join(scratch_dir, "checkpoint")))
    assert_same_rows(spark_rows(weekly.read_weekly_mean(spark, out)),
                     duckdb_rows(folder, weekly.STREAM_WEEKLY_MEAN_TEMPERATURE_SQL, as_of=AS_OF))


def _land(files, staging, landing):
    os.makedirs(landing, exist_ok=True)
    for name in files:
        os.link(os.path.join(staging, name), os.path.join(landing, name))


def test_weekly_mean_stream_restart_counts_nothing_twice(spark, scratch_dir):
    folder = tables_dir("odd")
    staging = os.path.join(scratch_dir, "all")
    files = _split_landing(spark, folder, "weather_obs", 4, staging)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "weekly.parquet")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    stations = read_table(spark, folder, "stations")
    _land(files[:1], staging, landing)
    observations.drain(weekly.weekly_mean_stream(
        landed_stream(spark, landing, WEATHER_OBS), stations, AS_OF, out, checkpoint))
    _land(files[1:], staging, landing)
    observations.drain(weekly.weekly_mean_stream(
        landed_stream(spark, landing, WEATHER_OBS), stations, AS_OF, out, checkpoint))
    assert_same_rows(spark_rows(weekly.read_weekly_mean(spark, out)),
                     duckdb_rows(folder, weekly.STREAM_WEEKLY_MEAN_TEMPERATURE_SQL, as_of=AS_OF))


def test_high_water_marks_restart_counts_nothing_twice(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    staging = os.path.join(scratch_dir, "all")
    files = _split_landing(spark, folder, "obs_responses", 3, staging)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "marks.parquet")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _land(files[:2], staging, landing)
    observations.drain(observations.high_water_marks_stream(
        landed_stream(spark, landing, OBS_RESPONSES, files_per_trigger=1), out, checkpoint))
    _land(files[2:], staging, landing)
    observations.drain(observations.high_water_marks_stream(
        landed_stream(spark, landing, OBS_RESPONSES, files_per_trigger=1), out, checkpoint))
    assert_same_rows(spark_rows(observations.read_marks(spark, out)),
                     duckdb_rows(folder, observations.STREAM_STATION_HIGH_WATER_MARKS_SQL))
