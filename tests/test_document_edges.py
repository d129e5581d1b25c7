"""Edge-case bodies through the parser, against the plain-Python rules.

All bodies below are made up for the test.
"""

from __future__ import annotations

import json

import bruteforce as bf
from conftest import assert_same_rows
from stationwise.operators import documents

FEATURE = {"geometry": {"coordinates": [11.58, 48.14]},
           "properties": {"timestamp": "2025-03-11T06:45:00+00:00",
                          "temperature": {"value": 7.4}, "windSpeed": {"value": 14},
                          "relativeHumidity": {"value": None}}}


def _feature(**changes):
    f = json.loads(json.dumps(FEATURE))
    for path, value in changes.items():
        node = f
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if value is KeyError:
            node.pop(keys[-1], None)
        else:
            node[keys[-1]] = value
    return f


BODIES = [
    (503, json.dumps({"status": 503, "detail": "unavailable"})),
    (200, '{"features": [{"geometry": {"coordi'),
    (200, "[1, 2, 3]"),
    (200, '"just text"'),
    (200, '{"features": []}]'),
    (200, '{"features": []}] tail'),
    (200, '{"features": []}, {"features": []}'),
    (200, '{"features": []}, "more": 1'),
    (200, json.dumps({"type": "FeatureCollection"})),
    (200, json.dumps({"features": None})),
    (200, json.dumps({"features": {"a": 1}})),
    (200, json.dumps({"features": []})),
    (200, json.dumps({"features": [
        FEATURE,
        None,
        _feature(geometry=None),
        _feature(geometry__coordinates=KeyError),
        _feature(geometry__coordinates=[1.0]),
        _feature(geometry__coordinates=[1, 2, 3]),
        _feature(geometry__coordinates=[7, 8]),
        _feature(properties__timestamp=KeyError),
        _feature(properties__timestamp=None),
        _feature(properties__timestamp=""),
        _feature(properties__timestamp="not a time"),
        _feature(properties__timestamp="2024-08-30T09:20:00"),
        _feature(properties__timestamp="2024-08-30T04:20:00Z"),
        _feature(properties__timestamp="2024-08-30 04:20:00.5-05:00"),
        _feature(properties__temperature=None),
        _feature(properties__windSpeed=KeyError),
        _feature(properties__relativeHumidity={"value": 55}),
        _feature(properties__temperature={"value": 1.23456789}),
    ]})),
]


def _responses(spark):
    rows = [(i, 1, f"S{i % 3}", "2024-08-23T00:00:00+00:00", None, status, body)
            for i, (status, body) in enumerate(BODIES)]
    return spark.createDataFrame(rows, "response_id long, run_id long, station_id string, "
                                       "request_start string, fetched_at timestamp, "
                                       "http_status int, body string"), rows


def test_rejects_match_rules(spark):
    df, rows = _responses(spark)
    expected = []
    for rid, _, sid, _, _, status, body in rows:
        for idx, reason, _ in bf.classify({"http_status": status, "body": body,
                                           "station_id": sid}):
            if reason is not None:
                expected.append((rid, idx, sid, reason))
    got = [tuple(r) for r in documents.quarantine(df).collect()]
    assert_same_rows(got, expected)
    assert {r[3] for r in expected} == {"http_status", "not_json", "no_features",
                                        "no_geometry", "coordinate_count", "no_timestamp",
                                        "bad_timestamp"}


def test_valid_rows_match_rules(spark):
    df, rows = _responses(spark)
    expected = []
    for rid, _, sid, _, _, status, body in rows:
        for idx, reason, row in bf.classify({"http_status": status, "body": body,
                                             "station_id": sid}):
            if reason is None:
                expected.append((sid, row["latitude"], row["longitude"], row["instant"],
                                 bf.round2(row["temperature"]), bf.round2(row["wind_speed"]),
                                 bf.round2(row["humidity"])))
    got = [tuple(r) for r in documents.load_rows(documents.valid_features(df)).collect()]
    assert_same_rows(got, expected)
    assert len(expected) == 8
