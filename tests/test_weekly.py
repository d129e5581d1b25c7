"""Weekly answers and their building blocks against reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_rows, spark_rows, tables_dir
from stationwise import jobs
from stationwise.plans import weekly

AS_OF = "2026-04-30"
SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("readings_in_week", weekly.READINGS_IN_WEEK_SQL, {"as_of": AS_OF}),
    ("named_readings", weekly.NAMED_READINGS_SQL, {}),
    ("wind_speed_changes", weekly.WIND_SPEED_CHANGES_SQL, {"as_of": AS_OF}),
    ("wind_speed_changes_unpartitioned", weekly.WIND_SPEED_CHANGES_UNPARTITIONED_SQL,
     {"as_of": AS_OF}),
    ("weekly_mean_temperature", weekly.WEEKLY_MEAN_TEMPERATURE_SQL, {"as_of": AS_OF}),
    ("weekly_max_wind_change", weekly.WEEKLY_MAX_WIND_CHANGE_SQL, {"as_of": AS_OF}),
    ("weekly_max_wind_change_unpartitioned",
     weekly.WEEKLY_MAX_WIND_CHANGE_UNPARTITIONED_SQL, {"as_of": AS_OF}),
    ("weekly_station_report", weekly.WEEKLY_STATION_REPORT_SQL, {"as_of": AS_OF}),
    ("trailing_window_mean", weekly.TRAILING_WINDOW_MEAN_SQL,
     {"as_of": AS_OF, "days": 3, "measure": "humidity"}),
    ("trailing_window_max_change", weekly.TRAILING_WINDOW_MAX_CHANGE_SQL,
     {"as_of": "2026-03-15", "days": 10, "measure": "temperature"}),
    ("weekly_temperature_extremes", weekly.WEEKLY_TEMPERATURE_EXTREMES_SQL, {"as_of": AS_OF}),
    ("daily_local_summary", weekly.DAILY_LOCAL_SUMMARY_SQL,
     {"first_day": "2026-04-20", "last_day": "2026-04-30"}),
    ("station_mean_temperature", weekly.STATION_MEAN_TEMPERATURE_SQL, {}),
    ("station_max_wind_change", weekly.STATION_MAX_WIND_CHANGE_SQL, {}),
    ("daily_trailing_week_mean_temperature",
     weekly.DAILY_TRAILING_WEEK_MEAN_TEMPERATURE_SQL,
     {"first_day": "2026-04-20", "last_day": "2026-04-30"}),
    ("daily_trailing_week_max_wind_change",
     weekly.DAILY_TRAILING_WEEK_MAX_WIND_CHANGE_SQL,
     {"first_day": "2026-04-20", "last_day": "2026-04-30"}),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql,params", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, params):
    folder = tables_dir(scale)
    df = getattr(jobs, name)(spark, folder, **params)
    assert_same_rows(spark_rows(df), duckdb_rows(folder, sql, **params))
