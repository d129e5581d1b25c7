"""Answers must not depend on the session time zone.

The rows are made up for the test; several fall in the hour that does not
exist in New York on 2026-03-08 (clocks jump from 02:00 to 03:00).
"""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows, spark_rows
from stationwise.functions.timestamps import epoch_micros
from stationwise.plans import quality, weekly


def _rows(spark):
    t = dt.datetime
    readings = [("A", t(2026, 3, 8, 1, 59, 59, 900000), 1.0, 3.0),
                ("A", t(2026, 3, 8, 2, 0, 0, 100000), 2.0, 5.0),
                ("A", t(2026, 3, 8, 2, 30), 9.5, 1.0),
                ("A", t(2026, 3, 8, 3, 10), 9.5, 7.0),
                ("A", t(2026, 3, 8, 7, 0), -4.0, None),
                ("B", t(2026, 3, 7, 23, 45), 5.0, 2.0),
                ("B", t(2026, 3, 8, 2, 15), 6.0, 2.5)]
    obs = spark.createDataFrame(
        [(s, 0.0, 0.0, ts, temp, wind, None, 1) for s, ts, temp, wind in readings],
        "station_id string, latitude double, longitude double, "
        "observation_timestamp timestamp_ntz, temperature double, wind_speed double, "
        "humidity double, batch_id bigint")
    stations = spark.createDataFrame(
        [("A", "a", "America/New_York"), ("B", "b", "Not/AZone")],
        "station_id string, station_name string, station_timezone string")
    return obs, stations


def _answers(spark):
    obs, stations = _rows(spark)
    return {
        "gaps": spark_rows(quality.sub_second_gaps(obs)),
        "coverage": spark_rows(quality.daily_station_coverage(obs)),
        "extremes": spark_rows(weekly.weekly_temperature_extremes(obs, stations, "2026-03-09")),
        "local": spark_rows(weekly.daily_local_summary(obs, stations, "2026-03-07",
                                                       "2026-03-08")),
        "wind": spark_rows(weekly.weekly_max_wind_change(obs, stations, "2026-03-09")),
        "micros": spark_rows(obs.select(epoch_micros("observation_timestamp"))),
    }


def test_same_answers_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _answers(spark)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        new_york = _answers(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for name in utc:
        assert_same_rows(new_york[name], utc[name])
    assert len(utc["gaps"]) == 1
    assert utc["micros"][2][0] == int(dt.datetime(2026, 3, 8, 2, 30).replace(
        tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
