"""The warehouse's storage rules, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stationwise.schemas import WEATHER_OBS
from stationwise.sources import warehouse
from stationwise.sources.warehouse import Warehouse


def _obs(spark, batch, station, n, day=1):
    rows = [(station, 1.0, 2.0, dt.datetime(2026, 3, day, 0, i), 10.0 + i, 1.0, None, batch)
            for i in range(n)]
    return spark.createDataFrame(rows, WEATHER_OBS)


def _cursors(spark, rows):
    return spark.createDataFrame(
        [(s, t, dt.datetime(2026, 3, 1)) for s, t in rows],
        "station_id string, last_observed_at string, updated_at timestamp")


def test_batches_replace_only_themselves(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.write_batch(_obs(spark, 1, "A", 3), 1)
    wh.write_batch(_obs(spark, 2, "B", 2), 2)
    wh.write_batch(_obs(spark, 1, "C", 1, day=2), 1)
    got = sorted((r.batch_id, r.station_id) for r in wh.observations().collect())
    assert got == [(1, "C"), (2, "B"), (2, "B")]
    assert wh.managed_batches() == [1, 2]


def test_attached_table_is_hidden_by_rewritten_batches(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    _obs(spark, 7, "A", 2).unionByName(_obs(spark, 8, "B", 3)).write.parquet(
        os.path.join(tables, "weather_obs.parquet"))
    _cursors(spark, [("A", "2026-03-01T00:01:00+00:00")]).write.parquet(
        os.path.join(tables, "cursors.parquet"))
    spark.createDataFrame([("A", "a", "UTC")], "station_id string, station_name string, "
                          "station_timezone string").write.parquet(
        os.path.join(tables, "stations.parquet"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.adopt(tables)
    assert wh.commit_state() == (None, 8)
    assert wh.observations().count() == 5
    wh.write_batch(_obs(spark, 8, "Z", 1), 8)
    wh.write_batch(_obs(spark, 9, "Y", 1), 9)
    got = sorted((r.batch_id, r.station_id) for r in wh.observations()
                 .select("batch_id", "station_id").distinct().collect())
    assert got == [(7, "A"), (8, "Z"), (9, "Y")]
    # Nothing was copied: the attached rows are read where they are.
    assert not os.path.exists(os.path.join(wh.obs_path, "batch_id=7"))


def test_cursor_versions_record_run_and_batch(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    assert wh.commit_state() == (None, None)
    wh.move_cursors(_cursors(spark, [("A", "null")]), None, 5)
    wh.move_cursors(_cursors(spark, [("A", "2026-03-01T00:02:00+00:00")]), 41, 6)
    assert [r.last_observed_at for r in wh.cursors().collect()] == [
        "2026-03-01T00:02:00+00:00"]
    assert wh.cursor_versions() == [(1, None, 5), (2, 41, 6)]
    assert wh.commit_state() == (41, 6)
    # A version whose write never committed does not count.
    os.makedirs(os.path.join(scratch_dir, "cursors", "version=00000003-r42-b7"))
    assert wh.commit_state() == (41, 6)
    seq = _cursors(spark, [("A", "x"), ("B", "y")]).withColumn("seq", F.lit(0)).unionByName(
        _cursors(spark, [("A", "z")]).withColumn("seq", F.lit(1)))
    wh.move_cursors_of_runs(seq, [(0, 50, 7), (1, 51, 7)])
    assert wh.cursor_versions()[-2:] == [(3, 50, 7), (4, 51, 7)]
    assert {r.station_id: r.last_observed_at for r in wh.cursors().collect()} == {"A": "z", "B": "y"}


def test_cursor_snapshots_change_nothing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warehouse, "SNAPSHOT_AFTER", 3)
    wh = Warehouse(spark, scratch_dir)
    for k in range(5):
        wh.move_cursors(_cursors(spark, [("A", f"a{k}"), (f"S{k}", f"s{k}")]), k, None)
        wh.move_cursors(None, 100 + k, None)
    assert len(os.listdir(os.path.join(scratch_dir, "cursor_snapshots"))) == 3
    assert {r.station_id: r.last_observed_at for r in wh.cursors().collect()} == {
        "A": "a4", **{f"S{k}": f"s{k}" for k in range(5)}}


def test_loads_share_one_numbering(spark, scratch_dir):
    wh, other = Warehouse(spark, scratch_dir), Warehouse(spark, scratch_dir)
    assert [w.new_batch() for w in (wh, other, wh)] == [1, 2, 3]
    wh.move_cursors(None, 7, 41)
    assert other.new_batch() == 42
    assert Warehouse(spark, scratch_dir).new_batch() == 43
