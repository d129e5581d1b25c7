"""Data-quality checks against reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_rows, spark_rows, tables_dir
from stationwise import jobs
from stationwise.plans import quality

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("stations_without_readings", quality.STATIONS_WITHOUT_READINGS_SQL),
    ("orphan_readings", quality.ORPHAN_READINGS_SQL),
    ("batch_load_summary", quality.BATCH_LOAD_SUMMARY_SQL),
    ("late_readings", quality.LATE_READINGS_SQL),
    ("sub_second_gaps", quality.SUB_SECOND_GAPS_SQL),
    ("duplicate_readings", quality.DUPLICATE_READINGS_SQL),
    ("conflicting_readings", quality.CONFLICTING_READINGS_SQL),
    ("cursor_consistency", quality.CURSOR_CONSISTENCY_SQL),
    ("daily_station_coverage", quality.DAILY_STATION_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = tables_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(spark_rows(df), duckdb_rows(folder, sql))


def test_results_are_not_trivially_empty(spark):
    folder = tables_dir("sf0.01")
    for name in ("late_readings", "duplicate_readings", "conflicting_readings",
                 "orphan_readings", "sub_second_gaps"):
        assert getattr(jobs, name)(spark, folder).count() > 0, name


RUN_START = "2026-05-01T06:01:12.473182+00:00"


@pytest.mark.parametrize("scale", SCALES)
def test_cursor_jobs_match_reference_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(spark_rows(jobs.plan_extraction_starts(spark, folder, RUN_START)),
                     duckdb_rows(folder, quality.PLAN_EXTRACTION_STARTS_SQL,
                                 run_start=RUN_START))
    base = "https://wx.example.net"
    assert_same_rows(spark_rows(jobs.build_request_urls(spark, folder, base, RUN_START)),
                     duckdb_rows(folder, quality.BUILD_REQUEST_URLS_SQL, run_start=RUN_START,
                                 base=base))
    assert_same_rows(spark_rows(jobs.commit_cursors(spark, folder)),
                     duckdb_rows(folder, quality.COMMIT_CURSORS_SQL))
