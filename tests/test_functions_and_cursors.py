"""Timestamp parsing, rounding and cursor rules on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationwise.functions import format_iso_utc, parse_iso_instant, round2
from stationwise.operators import cursors as cur
from stationwise.plans import quality


def test_round2_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,), (22.0,), (None,), (0.0,)],
                               "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [1.0, 2.68, -0.13, 22.0, None, 0.0]


def test_parse_iso_instant_forms(spark):
    texts = ["2024-03-01T10:00:00-05:00", "2024-03-01 15:00:00+00:00",
             "2024-03-01T15:00:00Z", "2024-03-01T15:00:00.5+00:00",
             "2024-03-01T15:00:00", "2024-02-30T00:00:00+00:00", "not a time", "",
             "2024-03-01", "2024-03-01T15:00:00.1234567+00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_iso_instant("t").alias("a"),
                     parse_iso_instant("t", offset_required=False).alias("b")).collect()
    a = [r.a for r in rows]
    b = [r.b for r in rows]
    same = dt.datetime(2024, 3, 1, 15, 0)
    assert a[:3] == [same, same, same]
    assert a[3] == dt.datetime(2024, 3, 1, 15, 0, 0, 500000)
    assert a[4] is None and b[4] == same
    assert all(x is None for x in a[5:])
    assert all(x is None for x in b[5:])


def test_format_iso_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 22, 3, 11, 13, 230100),),
                                (dt.datetime(2024, 8, 29, 2, 40, 1),), (None,)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(format_iso_utc("t")).collect()]
    assert got == ["2024-08-22T03:11:13.230100+00:00", "2024-08-29T02:40:01+00:00", None]


def _stations(spark, ids):
    return spark.createDataFrame([(i, f"name {i}", "UTC") for i in ids],
                                 "station_id string, station_name string, station_timezone string")


def _cursors(spark, rows):
    return spark.createDataFrame([(s, t, dt.datetime(2024, 1, 1)) for s, t in rows],
                                 "station_id string, last_observed_at string, updated_at timestamp")


def test_plan_starts_examples(spark):
    stations = _stations(spark, ["A", "B", "C", "D", "E"])
    cursors = _cursors(spark, [("B", "2024-08-29T02:40:00+00:00"), ("C", "null"),
                               ("D", ""), ("E", "2024-08-30T00:00:00+00:00")])
    plan = {r.station_id: r for r in quality.plan_extraction_starts(
        stations, cursors, "2024-08-29 03:11:13.230100+00:00").collect()}
    assert plan["A"].action == "load"
    assert plan["A"].start_text == "2024-08-22T03:11:13.230100+00:00"
    assert plan["B"].start_text == "2024-08-29T02:40:01+00:00"
    assert plan["C"].start_text == "2024-08-22T03:11:13.230100+00:00"
    assert plan["D"].action == "load"
    assert plan["E"].action == "skip" and plan["E"].start is None


def test_plan_starts_equal_cursor_loads(spark):
    plan = quality.plan_extraction_starts(
        _stations(spark, ["B"]), _cursors(spark, [("B", "2024-08-29T02:40:00+00:00")]),
        "2024-08-29T02:40:00+00:00").collect()[0]
    assert (plan.action, plan.start_text) == ("load", "2024-08-29T02:40:01+00:00")


def test_plan_starts_fails_on_bad_cursor(spark):
    import pytest
    with pytest.raises(Exception):
        quality.plan_extraction_starts(
            _stations(spark, ["B"]), _cursors(spark, [("B", "yesterday")]),
            "2024-08-29T02:40:00+00:00").collect()


def test_commit_cursors_never_go_back(spark):
    cursors = _cursors(spark, [("A", "2024-08-29T02:40:00-05:00"), ("B", "null"),
                               ("C", None), ("D", "2024-08-01T00:00:00+00:00")])
    newest = spark.createDataFrame(
        [("A", dt.datetime(2024, 8, 29, 7, 0)), ("B", dt.datetime(2024, 8, 2, 1, 2, 3, 4)),
         ("E", dt.datetime(2024, 8, 3))],
        "station_id string, newest_observation timestamp_ntz")
    once = cur.commit_cursors(cursors, newest)
    got = {r.station_id: r.last_observed_at for r in once.collect()}
    assert got == {"A": "2024-08-29T02:40:00-05:00",  # 07:40 UTC is after 07:00
                   "B": "2024-08-02T01:02:03.000004+00:00",
                   "C": None, "D": "2024-08-01T00:00:00+00:00",
                   "E": "2024-08-03T00:00:00+00:00"}
    twice = {r.station_id: r.last_observed_at
             for r in cur.commit_cursors(once.withColumn("updated_at", F.current_timestamp()),
                                         newest).collect()}
    assert twice == got


def test_build_request_urls(spark):
    urls = quality.build_request_urls(
        _stations(spark, ["0112W", "X"]), _cursors(spark, [("X", "2030-01-01T00:00:00Z")]),
        "https://wx.example.net", "2024-08-29 03:11:13.230100+00:00").collect()
    assert len(urls) == 1
    row = urls[0]
    assert row.station_url == "https://wx.example.net/stations/0112W"
    assert row.observations_url == ("https://wx.example.net/stations/0112W/observations"
                                    "?start=2024-08-22T03%3A11%3A13.230100%2B00%3A00")
    assert row.accept == "application/geo+json"
