"""Ingest jobs against plain-Python statements of the rules, plus replays."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import assert_same_rows, duckdb_rows, spark_rows, tables_dir
from stationwise import jobs
from stationwise.plans import ingest
from stationwise.sources.tables import read_table
from stationwise.sources.warehouse import Warehouse

SCALES = ["sf0.001", "odd"]


def _landed(spark, folder):
    responses = [r.asDict() for r in read_table(spark, folder, "obs_responses").collect()]
    cursors = {r.station_id: r.last_observed_at
               for r in read_table(spark, folder, "cursors").collect()}
    runs = {r.run_id: r.run_start for r in read_table(spark, folder, "ingest_runs").collect()}
    return responses, cursors, runs


def _ordered(runs, responses):
    landed = {r["run_id"] for r in responses}
    return sorted((bf.parse_instant(runs[r]), r) for r in landed)


def _fresh(spark, folder, scratch):
    wh = Warehouse(spark, scratch)
    wh.adopt(folder)
    return wh


@pytest.mark.parametrize("scale", SCALES)
def test_one_run_matches_rules(spark, scale, scratch_dir):
    folder = tables_dir(scale)
    responses, cursors, runs = _landed(spark, folder)
    run_id = _ordered(runs, responses)[-1][1]
    expected, _ = bf.ingest_run([r for r in responses if r["run_id"] == run_id], cursors,
                                runs[run_id])
    wh = _fresh(spark, folder, scratch_dir)
    got = ingest.ingest_observations_incremental(
        wh, read_table(spark, folder, "obs_responses"),
        read_table(spark, folder, "ingest_runs"), run_id)
    assert_same_rows(spark_rows(got), expected)
    assert expected


def test_rerun_after_stop_before_cursor_commit(spark, scratch_dir):
    folder = tables_dir("odd")
    responses = read_table(spark, folder, "obs_responses")
    runs = read_table(spark, folder, "ingest_runs")
    run_id = ingest.ordered_runs(runs, only=responses)[-1][0]
    wh = _fresh(spark, folder, scratch_dir)
    before = wh.observations().count()
    # Simulate a stop after the load: stage and load, but do not commit cursors.
    stopped = wh.new_batch()
    staged, n = ingest.stage_run(wh, responses, run_id, ingest.run_start_of(runs, run_id), stopped)
    wh.write_batch(ingest.conform(staged), stopped)
    assert n and wh.observations().count() == before
    # The rerun loads the same rows under a higher number; the partial batch stays hidden.
    result = ingest.ingest_run(wh, responses, runs, run_id)
    assert result.batch_id > stopped
    assert wh.observations().count() == before + n
    moved = {r.station_id: r.last_observed_at for r in wh.cursors().collect()}
    cursors = {r.station_id: r.last_observed_at
               for r in read_table(spark, folder, "cursors").collect()}
    _, expected = bf.ingest_run(
        [r.asDict() for r in responses.where(F.col("run_id") == run_id).collect()], cursors,
        ingest.run_start_of(runs, run_id))
    assert moved == expected


def test_run_sequence_matches_sequential_rules(spark, scratch_dir):
    folder = tables_dir("odd")
    responses, cursors, runs = _landed(spark, folder)
    expected = []
    for _, run_id in _ordered(runs, responses):
        rows, cursors = bf.ingest_run([r for r in responses if r["run_id"] == run_id],
                                      cursors, runs[run_id])
        expected += [(run_id,) + row for row in rows]
    wh = _fresh(spark, folder, scratch_dir)
    got = ingest.ingest_run_sequence(wh, read_table(spark, folder, "obs_responses"),
                                     read_table(spark, folder, "ingest_runs"))
    assert_same_rows(spark_rows(got), expected)
    final = {r.station_id: r.last_observed_at for r in wh.cursors().collect()}
    assert final == cursors
    # Resuming a finished sequence repeats nothing.
    again = ingest.ingest_run_sequence(wh, read_table(spark, folder, "obs_responses"),
                                       read_table(spark, folder, "ingest_runs"))
    assert again.count() == len(expected)


def test_run_station_outcomes(spark):
    folder = tables_dir("odd")
    responses, cursors, runs = _landed(spark, folder)
    run_id = _ordered(runs, responses)[-1][1]
    run_at = bf.parse_instant(runs[run_id])
    expected = {}
    for resp in (r for r in responses if r["run_id"] == run_id):
        sid = resp["station_id"]
        action, start = bf.start_for(cursors.get(sid), run_at)
        e = expected.setdefault(sid, [action, 0, 0, 0])
        e[1] += 1
        for _, reason, row in bf.classify(resp):
            if reason is not None:
                e[3] += 1
            elif action == "load" and row["instant"] >= start:
                e[2] += 1
    want = [(sid, "skipped" if a == "skip" else ("loaded" if n else "empty"), resp_n, n, rej)
            for sid, (a, resp_n, n, rej) in expected.items()]
    got = jobs.run_station_outcomes(spark, folder, run_id)
    assert_same_rows(spark_rows(got), want)


def test_stage_batch_is_time_ordered_and_matches(spark, scratch_dir):
    folder = tables_dir("odd")
    responses, cursors, runs = _landed(spark, folder)
    run_id = _ordered(runs, responses)[-1][1]
    rows, _ = bf.ingest_run([r for r in responses if r["run_id"] == run_id], cursors,
                            runs[run_id])
    wh = _fresh(spark, folder, scratch_dir)
    staged = ingest.stage_observation_batch(wh, read_table(spark, folder, "obs_responses"),
                                            read_table(spark, folder, "ingest_runs"), run_id)
    got = staged.collect()
    instants = [bf.parse_instant(r.observation_timestamp) for r in got]
    assert instants == sorted(instants)
    assert len({r.batch_id for r in got}) == 1
    assert len(got) == len(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_load_staged_batches_and_replay(spark, scale, scratch_dir):
    folder = tables_dir(scale)
    wh = _fresh(spark, folder, scratch_dir)
    staged = read_table(spark, folder, "staged_readings")
    once = spark_rows(ingest.load_staged_batches(wh, staged))
    assert_same_rows(once, duckdb_rows(folder, ingest.LOAD_STAGED_BATCHES_SQL))
    twice = spark_rows(ingest.load_staged_batches(wh, staged))
    assert_same_rows(twice, once)


def test_write_by_date_twice(spark, scratch_dir):
    folder = tables_dir("odd")
    obs = read_table(spark, folder, "weather_obs")
    path = scratch_dir + "/by_date"
    ingest.write_weather_obs_by_date(spark, obs, path)
    got = spark_rows(ingest.write_weather_obs_by_date(spark, obs, path))
    assert_same_rows(got, duckdb_rows(folder, ingest.WRITE_WEATHER_OBS_BY_DATE_SQL))
    zero = read_table(spark, folder, "weather_obs").where(F.col("station_id") == "0007W")
    assert zero.count() > 0


def _snapshot_expected(docs, start_table):
    """Apply one run's station documents to a table by the refresh rules."""
    rows = set()
    for d in docs:
        if d["http_status"] != 200:
            continue
        try:
            body = json.loads(d["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("properties"), dict):
            continue
        p = body["properties"]
        name, tz = p.get("name"), p.get("timeZone")
        rows.add((d["station_id"], name if isinstance(name, str) else None,
                  tz if isinstance(tz, str) else None))
    ids = [r[0] for r in rows]
    if len(ids) != len(set(ids)):
        return start_table, False
    return (sorted(rows) if rows else start_table), True





def test_refresh_all_runs_matches_sequential_rules(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    docs = [r.asDict() for r in read_table(spark, folder, "station_docs").collect()]
    runs = {r.run_id: r.run_start for r in read_table(spark, folder, "ingest_runs").collect()}
    table = [tuple(r) for r in read_table(spark, folder, "stations").collect()]
    for _, run_id in sorted((bf.parse_instant(s), r) for r, s in runs.items()):
        table, _ = _snapshot_expected([d for d in docs if d["run_id"] == run_id], table)
    wh = _fresh(spark, folder, scratch_dir)
    got = ingest.refresh_stations_all_runs(wh, read_table(spark, folder, "station_docs"),
                                           read_table(spark, folder, "ingest_runs"))
    assert_same_rows(spark_rows(got), table)


def test_station_snapshot_conflict_keeps_old_table(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    wh = _fresh(spark, folder, scratch_dir)
    before = sorted(spark_rows(wh.stations()))
    conflicting = (jobs.check_station_keys(spark, folder).select("run_id").first())
    with pytest.raises(ingest.StationKeyConflict):
        ingest.ingest_station_snapshot(wh, read_table(spark, folder, "station_docs"),
                                       conflicting.run_id)
    assert sorted(spark_rows(wh.stations())) == before


def test_station_snapshot_replaces_table(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    docs = [r.asDict() for r in read_table(spark, folder, "station_docs").collect()]
    candidates = []
    for run_id in sorted({d["run_id"] for d in docs}):
        rows, ok = _snapshot_expected([d for d in docs if d["run_id"] == run_id], [])
        if ok and len(rows) > 1:
            candidates.append((run_id, rows))
    run_id, expected = candidates[-1]
    wh = _fresh(spark, folder, scratch_dir)
    got = ingest.ingest_station_snapshot(wh, read_table(spark, folder, "station_docs"), run_id)
    assert_same_rows(spark_rows(got), expected)


def test_commit_cursors_job(spark):
    folder = tables_dir("odd")
    obs = read_table(spark, folder, "weather_obs")
    batch = obs.agg(F.max("batch_id")).first()[0]
    newest = {}
    for r in obs.where((F.col("batch_id") == batch)
                       & F.col("observation_timestamp").isNotNull()).collect():
        newest[r.station_id] = max(newest.get(r.station_id, r.observation_timestamp),
                                   r.observation_timestamp)
    cursors = {r.station_id: r.last_observed_at
               for r in read_table(spark, folder, "cursors").collect()}
    want = dict(cursors)
    for sid, n in newest.items():
        c = bf.cursor_instant(cursors.get(sid))
        if c is None or c < n:
            want[sid] = bf.fmt(n)
    got = {r.station_id: r.last_observed_at for r in jobs.commit_cursors(spark, folder).collect()}
    assert got == want
    assert isinstance(next(iter(newest.values())), dt.datetime)
