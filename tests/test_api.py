"""The remote-service fetch with a fake transport instead of the network."""

from __future__ import annotations

import datetime as dt
import json

from stationwise.plans import ingest
from stationwise.sources import api


def fake_service():
    """A transport answering like the weather service; payloads are made up for the test.

    Built inside a function so that it is pickled by value for the workers.
    """
    def answer(url, headers, timeout):
        assert headers == {"accept": "application/geo+json"}
        if url.endswith("/stations/0404W"):
            return 404, '{"status": 404}'
        if "/observations?start=" in url:
            feature = {"geometry": {"coordinates": [11.58, 48.14]},
                       "properties": {"timestamp": "2025-03-11T06:45:00+00:00",
                                      "temperature": {"value": 7.4},
                                      "windSpeed": {"value": 14},
                                      "relativeHumidity": {"value": None}}}
            return 200, json.dumps({"features": [feature]})
        return 200, json.dumps({"properties": {"name": "Harbour Mast",
                                               "timeZone": "Europe/Oslo"}})
    return answer


def test_fetch_lands_every_answer(spark, scratch_dir):
    stations = spark.createDataFrame(
        [("0112W", "x", "UTC"), ("0404W", "y", "UTC"), ("0999W", "z", "UTC")],
        "station_id string, station_name string, station_timezone string")
    cursors = spark.createDataFrame(
        [("0999W", "2030-01-01T00:00:00+00:00", dt.datetime(2024, 1, 1))],
        "station_id string, last_observed_at string, updated_at timestamp")
    landed = ingest.fetch_run(spark, stations, cursors, 7, "2024-08-30T10:00:00+00:00",
                              "https://wx.example.net", fake_service(),
                              scratch_dir + "/landing", concurrency=2)
    rows = {r.request_id: r for r in landed.collect()}
    # Station documents for all three; observations only for stations not skipped.
    assert sorted(rows) == ["7:observations:0112W", "7:observations:0404W",
                            "7:station:0112W", "7:station:0404W", "7:station:0999W"]
    assert rows["7:station:0404W"].http_status == 404
    assert rows["7:observations:0112W"].request_start == "2024-08-23T10:00:00+00:00"
    assert rows["7:observations:0112W"].url.endswith(
        "/stations/0112W/observations?start=2024-08-23T10%3A00%3A00%2B00%3A00")
    obs, docs = api.as_landed_tables(landed, 7)
    from stationwise.operators import documents
    flat = documents.flatten_observations(obs).collect()
    assert sorted((r.station_id, r.latitude, r.wind_speed, r.humidity) for r in flat) == [
        ("0112W", 11.58, 14.0, None), ("0404W", 11.58, 14.0, None)]
    names = {r.station_id: r.station_name for r in documents.flatten_station_docs(docs).collect()}
    assert names == {"0112W": "Harbour Mast", "0999W": "Harbour Mast"}


def test_only_open_requests_are_repeated(spark, scratch_dir):
    calls = scratch_dir + "/calls"

    def answer(url, headers, timeout):
        """Succeeds at the request's own number of tries; each try leaves a line in a file."""
        import os
        os.makedirs(calls, exist_ok=True)
        name, needed = url.rsplit("/", 1)[1].split("-")
        with open(os.path.join(calls, name), "a+") as file:
            file.write("x")
            file.seek(0)
            tries = len(file.read())
        if name == "gone":
            return 404, "{}"
        if tries < int(needed):
            if name == "b":
                raise ConnectionError("reset")
            return 503, "busy"
        return 200, str(tries)

    needed = {"a": 1, "b": 2, "c": 4, "never": 99, "gone": 1}
    requests = spark.createDataFrame(
        [(name, "S", None, f"https://wx.example.net/{name}-{n}", "x") for name, n in needed.items()],
        "request_id string, station_id string, request_start string, url string, accept string")
    for _ in range(2):  # the second call finds everything landed
        last = api.fetch_landed(requests, answer, scratch_dir + "/landing", together=2)
        assert {r.request_id: (r.http_status, r.body) for r in last.collect()} == {
            "a": (200, "1"), "b": (200, "2"), "c": (200, "4"), "never": (503, "busy"),
            "gone": (404, "{}")}
        sent = {name: len(open(f"{calls}/{name}").read()) for name in needed}
        assert sent == {"a": 1, "b": 2, "c": 4, "never": 5, "gone": 1}


def test_network_error_is_landed_as_an_answer(spark):
    def broken(url, headers, timeout):
        if url.endswith("/down"):
            raise TimeoutError("timed out")
        return 200, "{}"
    requests = spark.createDataFrame(
        [(u, "A", None, "https://wx.example.net/" + u, "x") for u in ("up", "down")],
        "request_id string, station_id string, request_start string, url string, accept string")
    rows = {r.request_id: (r.http_status, r.body) for r in api.fetch(requests, broken).collect()}
    assert rows == {"up": (200, "{}"), "down": (api.NO_ANSWER, "timed out")}
