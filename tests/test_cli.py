"""The command-line entry runs a job and writes its whole result."""

from __future__ import annotations

from conftest import tables_dir
from stationwise import jobs
from stationwise.__main__ import main


def test_cli_writes_result(spark, scratch_dir):
    out = scratch_dir + "/weekly"
    main(["weekly_station_report", tables_dir("sf0.001"), "as_of=2026-04-30",
          "--output", out])
    written = spark.read.parquet(out)
    expected = jobs.weekly_station_report(spark, tables_dir("sf0.001"), as_of="2026-04-30")
    assert written.count() == expected.count() > 0
    assert written.columns == expected.columns
