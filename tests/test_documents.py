"""Document parsing and staged-batch conforming against reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_rows, spark_rows, tables_dir
from stationwise import jobs
from stationwise.plans import documents

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("flatten_observations", documents.FLATTEN_OBSERVATIONS_SQL),
    ("quarantine_bad_observations", documents.QUARANTINE_BAD_OBSERVATIONS_SQL),
    ("reject_summary", documents.REJECT_SUMMARY_SQL),
    ("geojson_coordinates", documents.GEOJSON_COORDINATES_SQL),
    ("flatten_station_docs", documents.FLATTEN_STATION_DOCS_SQL),
    ("check_station_keys", documents.CHECK_STATION_KEYS_SQL),
    ("conform_staged_readings", documents.CONFORM_STAGED_READINGS_SQL),
    ("parse_observation_timestamps", documents.PARSE_OBSERVATION_TIMESTAMPS_SQL),
    ("round_measures", documents.ROUND_MEASURES_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = tables_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(spark_rows(df), duckdb_rows(folder, sql))
