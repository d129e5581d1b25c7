"""Loads that mix, stop part way or start over; and strict reading of bodies."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from conftest import assert_same_rows, spark_rows, tables_dir
from pyspark.sql import functions as F

from stationwise.functions.measures import mean_of
from stationwise.functions.timestamps import parse_iso_instant
from stationwise.operators import documents
from stationwise.plans import curation, ingest
from stationwise.schemas import OBS_RESPONSES
from stationwise.sources.landing import landed_stream
from stationwise.sources.tables import read_table
from stationwise.sources.warehouse import Warehouse
from stationwise.streaming import observations


@pytest.fixture()
def landed(spark):
    folder = tables_dir("sf0.001")
    responses, runs = (read_table(spark, folder, t) for t in ("obs_responses", "ingest_runs"))
    return responses, runs, [run for run, _ in ingest.ordered_runs(runs, only=responses)]


def _loaded(wh):
    return spark_rows(wh.observations().drop("batch_id"))


def test_stream_and_cursor_loads_keep_each_others_rows(spark, landed, scratch_dir):
    responses, runs, order = landed
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    first = ingest.ingest_run(wh, responses, runs, order[0])
    path = os.path.join(scratch_dir, "landing")
    responses.write.parquet(path)
    observations.drain(observations.ingest_stream(
        landed_stream(spark, path, OBS_RESPONSES), wh, os.path.join(scratch_dir, "checkpoint")))
    last = ingest.ingest_run(wh, responses, runs, order[-1])
    streamed = documents.valid_features(responses).count()
    assert first.rows and last.rows
    assert wh.observations().count() == first.rows + streamed + last.rows


def _responses(spark, rows):
    """Responses made up for the test: (id, run, fetched minute, [(time, temperature), ...])."""
    return spark.createDataFrame([
        (k, run, "S", "2026-03-01T00:00:00+00:00", dt.datetime(2026, 3, 9, 0, minute), 200, json.dumps(
            {"features": [{"geometry": {"coordinates": [1.0, 2.0]}, "properties": {
                "timestamp": f"2026-03-0{day}T12:00:00+00:00", "temperature": {"value": value}}}
                for day, value in readings]})) for k, run, minute, readings in rows], OBS_RESPONSES)


def test_runs_correct_streamed_readings(spark, scratch_dir):
    runs = spark.createDataFrame([(70, "2026-03-04T00:00:00+00:00"), (71, "2026-03-06T00:00:00+00:00")],
                                 "run_id long, run_start string")
    streamed = [_responses(spark, rows) for rows in (
        [(1, 5, 30, [(1, 1.0), (2, 1.0), (3, 1.0)])],
        [(2, 5, 20, [(1, 2.0), (1, 3.0)]), (3, 5, 40, [(5, 4.0), (5, 5.0), (2, 4.0)])])]
    corrections = _responses(spark, [(10, 70, 1, [(2, 20.0), (3, 20.0)]), (11, 71, 0, [(5, 30.0)])])
    path, wh = os.path.join(scratch_dir, "landing"), Warehouse(spark, os.path.join(scratch_dir, "wh"))
    numbers = []
    for part in streamed:
        part.coalesce(1).write.mode("append").parquet(path)
        observations.drain(observations.ingest_stream(
            landed_stream(spark, path, OBS_RESPONSES), wh, os.path.join(scratch_dir, "checkpoint")))
        numbers.append(wh.observations().agg(F.max("batch_id")).first()[0])
    ingest.load_run_sequence(wh, corrections, runs)
    numbers.append(wh.observations().where("temperature = 20").agg(F.min("batch_id")).first()[0])
    assert numbers == sorted(set(numbers))
    want = {1: (1.0, None), 2: (20.0, 70), 3: (20.0, 70), 5: (30.0, 71)}
    assert {r.observation_timestamp.day: (r.temperature, r.run_id)
            for r in curation.latest_loads(wh).collect()} == want
    assert {r.observation_timestamp.day: r.temperature for r in curation.curate_weather_obs(
        wh.observations()).where("observation_timestamp > '2026-03-02'").collect()} == {
        day: value for day, (value, _) in want.items() if day > 1}


def test_catch_up_takes_runs_older_than_the_newest_committed(spark, landed, scratch_dir):
    responses, runs, order = landed
    one, all_ = (Warehouse(spark, os.path.join(scratch_dir, name)) for name in ("one", "all"))
    for run in (order[-1], *order[:-1]):
        ingest.ingest_run(one, responses, runs, run)
    ingest.ingest_run(all_, responses, runs, order[-1])
    ingest.ingest_run_sequence(all_, responses, runs)
    assert {run for _, run, _ in all_.cursor_versions()} == set(order)
    assert_same_rows(_loaded(all_), _loaded(one))


def test_stopped_catch_up_shows_no_rows_and_leaves_none(spark, landed, scratch_dir, monkeypatch):
    responses, runs, order = landed
    wh, clean = (Warehouse(spark, os.path.join(scratch_dir, name)) for name in ("wh", "clean"))
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "commit_sequence", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.ingest_run_sequence(wh, responses, runs)
    assert wh.managed_batches() and wh.observations().count() == 0
    for each in (wh, clean):
        ingest.ingest_run(each, responses, runs, order[0])
    assert_same_rows(_loaded(wh), _loaded(clean))


def test_reset_loads_everything_again(spark, landed, scratch_dir):
    responses, runs, order = landed
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    before = ingest.ingest_run(wh, responses, runs, order[0]).rows
    wh.reset()
    again = Warehouse(spark, wh.home)
    assert not again.observations().count() and not again.cursors().count()
    assert not again.stations().count()
    assert ingest.ingest_run(again, responses, runs, order[0]).rows == before


def test_bodies_are_read_strictly_and_by_feature(spark):
    # Bodies are made up for the test.
    good = {"geometry": {"coordinates": [1.5, 2.5]},
            "properties": {"timestamp": "2025-01-02T03:04:05+00:00"}}
    whole = json.dumps({"features": [good]})
    bodies = [whole, json.dumps({"features": [7, good]}), whole + " tail", whole + whole, "",
              whole.replace("1.5", "NaN"), whole + "," + whole, "[" + whole + "]"]
    table = spark.createDataFrame([(k, "S", 200, b) for k, b in enumerate(bodies)],
                                  "response_id long, station_id string, http_status int, body string")
    assert sorted((r.response_id, r.feature_index) for r in documents.valid_features(table).collect()
                  ) == [(0, 0), (1, 1)]
    refused = {(r.response_id, r.feature_index): r.reason for r in documents.quarantine(table).collect()}
    assert refused == {(1, 0): "no_geometry", **{(k, None): "not_json" for k in range(2, 8)}}


def test_times_end_with_the_text_and_means_are_whole(spark):
    times = spark.createDataFrame([("2025-01-02T03:04:05Z",), ("2025-01-02T03:04:05Z\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_iso_instant("t")).collect()] == [False, True]

    def mean(*values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(mean_of("v")).first()[0]
    assert mean(1e-7, 3e-7, None) == pytest.approx(2e-7, rel=1e-12)
    assert mean(1e12, 3e12) == 2e12 and str(mean(float("nan"), 1.0)) == "nan"
    assert mean(None) is None
