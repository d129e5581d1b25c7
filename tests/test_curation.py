"""Curated tables, station history, backfill and a full reload."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from conftest import assert_same_rows, duckdb_rows, spark_rows, tables_dir
from stationwise import jobs
from stationwise.plans import curation, ingest, neighbours
from stationwise.schemas import STATION_DOCS, WEATHER_OBS
from stationwise.sources.tables import read_table
from stationwise.sources.warehouse import Warehouse

CASES = [
    ("curate_weather_obs", curation.CURATE_WEATHER_OBS_SQL, {}),
    ("audit_staged_batches", curation.AUDIT_STAGED_BATCHES_SQL, {}),
    ("hourly_station_series", curation.HOURLY_STATION_SERIES_SQL, {"measure": "humidity"}),
    ("neighbour_temperature_check", neighbours.NEIGHBOUR_TEMPERATURE_CHECK_SQL, {}),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,params", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, params):
    folder = tables_dir(scale)
    got = spark_rows(getattr(jobs, name)(spark, folder, **params))
    assert got
    assert_same_rows(got, duckdb_rows(folder, sql, **params))


def test_more_readings_give_more_tasks_not_larger_ones(spark, monkeypatch):
    """Readings made up for the test: one busy station and one with repeats."""
    start = dt.datetime(2026, 1, 1, 0, 10)
    rows = [("A", 1.0, 2.0, start + dt.timedelta(minutes=17 * k), k % 7 / 2, 4.0, 5.0, 1)
            for k in range(2800)]
    rows += [("B", 1.0, 2.0, start + dt.timedelta(hours=k // 2), k / 4, 4.0, 5.0, 1)
             for k in range(200)]
    obs = spark.createDataFrame(rows, WEATHER_OBS)
    stations = spark.createDataFrame([("A",), ("B",)], "station_id string")
    want = spark_rows(curation.hourly_station_series(obs, stations))
    monkeypatch.setattr(curation, "TASK_ROWS", 100, raising=False)
    many = curation.hourly_station_series(obs, stations)
    assert many.rdd.getNumPartitions() == 30
    assert len(want) > 800 and sorted(spark_rows(many)) == sorted(want)


def test_station_history_keeps_returning_names(spark):
    """Documents made up for the test: a rename, a refused document, the old name again."""
    days = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 7)]
    names = ["Hill", "Hill", "Dale", None, "Hill"]
    rows = [(i, i, "A", days[i], 500 if name is None else 200,
             json.dumps({"properties": {"name": name}})) for i, name in enumerate(names)]
    rows.append((9, 9, "A", days[4], 200, json.dumps({"properties": {"name": "Peak"}})))
    rows.append((10, 9, "B", days[5], 200, json.dumps({"properties": {}})))
    got = curation.station_history(spark.createDataFrame(rows, STATION_DOCS)).select(
        "station_id", "station_name", "valid_from", "valid_to").orderBy("station_id", "valid_from")
    at = [d.astimezone().replace(tzinfo=None) for d in days]
    assert spark_rows(got) == [("A", "Hill", at[0], at[2]), ("A", "Dale", at[2], at[4]),
                               ("A", "Peak", at[4], None), ("B", None, at[5], None)]


def test_backfill_appends_once_and_keeps_cursors(spark, scratch_dir):
    folder = tables_dir("odd")
    wh = Warehouse(spark, scratch_dir)
    wh.adopt(folder)
    before, cursors = wh.observations().count(), spark_rows(wh.cursors())
    responses = read_table(spark, folder, "obs_responses")
    added = ingest.backfill_missing_readings(wh, responses).count()
    assert added > 0
    assert wh.observations().count() == before + added
    assert_same_rows(spark_rows(wh.cursors()), cursors)
    assert ingest.backfill_missing_readings(wh, responses).count() == 0


def test_reload_twice_gives_the_same_rows(spark, scratch_dir):
    folder = tables_dir("odd")
    wh = Warehouse(spark, scratch_dir)
    wh.adopt(folder)
    tables = [read_table(spark, folder, t) for t in ("obs_archive", "station_docs", "ingest_runs")]
    once = spark_rows(ingest.reset_and_reload(wh, *tables))
    assert once and wh.observations().count() == len(once)
    assert_same_rows(spark_rows(ingest.reset_and_reload(wh, *tables)), once)


def test_nearest_stations_equal_all_distances(spark):
    """Crowded, shared, lonely and polar positions, and both sides of the date line."""
    draw = random.Random(7)
    spots = [(draw.gauss(40, 0.01), draw.gauss(-75, 0.01)) for _ in range(60)]
    spots += [(48.0, 11.0)] * 9 + [(0.0, 179.99), (0.0, -179.99), (90.0, 0.0), (-90.0, 5.0)]
    rows = [(f"S{i:02}", *spot) for i, spot in enumerate(spots)]

    def apart(a, b):
        north, other = math.radians(a[1]), math.radians(b[1])
        return (math.sin((other - north) / 2) ** 2 + math.cos(north) * math.cos(other)
                * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)

    expected = {(a[0], b[0]) for a in rows for b in sorted(
        (b for b in rows if b != a), key=lambda b: (apart(a, b), b[0]))[:5]}
    positions = spark.createDataFrame(rows, "station_id string, north double, east double")
    assert set(spark_rows(neighbours.nearest_stations(positions))) == expected
    few = set(spark_rows(neighbours.nearest_stations(positions.limit(3))))
    assert len(few) == 6


def test_rewritten_batch_leaves_no_rows_on_its_old_dates(spark, scratch_dir):
    def readings(*rows):
        return spark.createDataFrame(
            [("A", 1.0, 2.0, at, 3.0, 4.0, 5.0, batch) for at, batch in rows], WEATHER_OBS)

    first, second = dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 2, 9)
    path = scratch_dir + "/by-date"
    ingest.write_weather_obs_by_date(
        spark, readings((first, 1), (None, 1), (second, 1), (first, 2)), path)
    got = ingest.write_weather_obs_by_date(spark, readings((second, 1)), path)
    assert_same_rows(spark_rows(got.select("observation_timestamp", "batch_id")),
                     [(second, 1), (first, 2)])
