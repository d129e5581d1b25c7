"""Ingest outages and their alerts."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duckdb_rows, spark_rows, tables_dir

from stationwise import jobs
from stationwise.plans import alerts
from stationwise.schemas import OBS_RESPONSES


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_alerts_match_reference(spark, scale):
    folder = tables_dir(scale)
    got = spark_rows(jobs.ingest_failure_alerts(spark, folder))
    assert got
    assert_same_rows(got, duckdb_rows(folder, alerts.INGEST_FAILURE_ALERTS_SQL))


def test_a_repeated_check_closes_alerts_and_raises_none_twice(spark, scratch_dir):
    # Responses made up for the test; run 9 is not in the calendar.
    runs = [(k, f"2026-03-0{k}T00:00:00+00:00") for k in range(1, 7)]
    good, bad = (200, '{"features": []}'), (503, "busy")
    landed = {("A", 1): good, ("A", 2): bad, ("A", 4): good, ("A", 9): bad, ("B", 3): bad,
              ("C", 2): good, ("C", 3): good, ("C", 4): good}

    def check(upto):
        rows = [(k, run, station, "", dt.datetime(2026, 3, 9), *answer)
                for k, ((station, run), answer) in enumerate(landed.items()) if run <= upto or run == 9]
        calendar = spark.createDataFrame(runs[:upto], "run_id long, run_start string")
        found = alerts.outages(spark.createDataFrame(rows, OBS_RESPONSES), calendar)
        return sorted(tuple(r) for r in alerts.raise_alerts(spark, found, scratch_dir).collect())

    assert check(3) == [("A", 2, None, 2, 1), ("B", 3, None, 1, 0)]
    assert check(4) == [("A", 2, 4, 2, 1), ("B", 3, None, 2, 1)]
    assert check(6) == [("A", 2, 4, 2, 1), ("A", 5, None, 2, 2), ("B", 3, None, 4, 3),
                        ("C", 5, None, 2, 2)]
