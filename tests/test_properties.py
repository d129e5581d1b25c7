"""Properties that must hold whatever the data layout: bucket width and
partition count do not change answers, per-station and global orders agree
on one station, and plans keep filters at the scan and avoid funnelling
readings into one task."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows, tables_dir
from stationwise.operators.changes import global_changes, station_changes
from stationwise.operators.windows import previous_values, time_ranges
from stationwise.plans import weekly
from stationwise.sources.tables import read_table

AS_OF = "2026-04-30"


def _obs(spark, scale="odd"):
    return read_table(spark, tables_dir(scale), "weather_obs")


def test_changes_do_not_depend_on_bucket_width(spark):
    rows = _obs(spark).select("station_id", "observation_timestamp", "wind_speed")
    results = []
    for width in (1, 60, 1440, 10**7):
        out = station_changes(rows, bucket_minutes=width).select(
            "station_id", "observation_timestamp", "wind_speed", "previous_wind_speed")
        results.append(spark_rows(out))
    for other in results[1:]:
        assert_same_rows(other, results[0])


def test_global_changes_do_not_depend_on_bucket_width(spark):
    week = weekly.readings_in_week(_obs(spark), AS_OF).select(
        "station_id", "observation_timestamp", "wind_speed")
    base = spark_rows(global_changes(week, bucket_minutes=1))
    for width in (5, 1440):
        assert_same_rows(spark_rows(global_changes(week, bucket_minutes=width)), base)


def test_answers_do_not_depend_on_partition_count(spark):
    obs, stations = _obs(spark), read_table(spark, tables_dir("odd"), "stations")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(weekly.weekly_station_report(obs, stations, AS_OF))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = spark_rows(weekly.weekly_station_report(obs.repartition(17), stations, AS_OF))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(many, one, rel=0.0)


def test_per_station_and_global_lag_agree_on_one_station(spark):
    obs, stations = _obs(spark), read_table(spark, tables_dir("odd"), "stations")
    one = obs.where(F.col("station_id") == "0007W")
    assert_same_rows(spark_rows(weekly.weekly_max_wind_change(one, stations, AS_OF)),
                     spark_rows(weekly.weekly_max_wind_change_unpartitioned(one, stations,
                                                                            AS_OF)))


def test_hand_worked_week(spark):
    # Readings made up for the test: week bounds, NULLs, an unknown station X
    # and interleaved stations.
    t = dt.datetime
    rows = [("A", t(2024, 8, 22, 23, 59, 59), 99.0, 100.0),
            ("A", t(2024, 8, 23), 10.0, 5.0), ("B", t(2024, 8, 24), 20.0, 50.0),
            ("A", t(2024, 8, 25), 11.0, 8.0), ("X", t(2024, 8, 26), 70.0, 200.0),
            ("B", t(2024, 8, 27), None, 44.0), ("B", t(2024, 8, 27, 6), 23.0, None),
            ("B", t(2024, 8, 27, 12), 26.0, 10.0), ("C", t(2024, 8, 28), 15.0, 7.0),
            ("E", t(2024, 8, 28, 12), None, None), ("A", t(2024, 8, 30), 13.0, 1.0),
            ("A", t(2024, 8, 30, 0, 0, 1), 99.0, 90.0)]
    obs = spark.createDataFrame(
        [(s, 0.0, 0.0, ts, temp, wind, None, 1) for s, ts, temp, wind in rows],
        "station_id string, latitude double, longitude double, "
        "observation_timestamp timestamp_ntz, temperature double, wind_speed double, "
        "humidity double, batch_id bigint")
    stations = spark.createDataFrame([(s, s.lower(), "UTC") for s in "ABCDE"],
                                     "station_id string, station_name string, "
                                     "station_timezone string")
    mean = {r.station_id: r.average_temperature
            for r in weekly.weekly_mean_temperature(obs, stations, "2024-08-30").collect()}
    assert mean == {"A": 34 / 3, "B": 23.0, "C": 15.0, "E": None}
    per = {r.station_id: r.max_wind_speed_change
           for r in weekly.weekly_max_wind_change(obs, stations, "2024-08-30").collect()}
    assert per == {"A": 7.0, "B": 6.0, "C": None, "E": None}
    glob = {r.station_id: r.max_wind_speed_change
            for r in weekly.weekly_max_wind_change_unpartitioned(obs, stations,
                                                                 "2024-08-30").collect()}
    assert glob == {"A": 42.0, "B": 156.0, "C": 3.0, "E": None}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_week_filter_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = weekly.weekly_mean_temperature(_obs(spark, "sf0.01"),
                                        read_table(spark, tables_dir("sf0.01"), "stations"),
                                        AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines()
            if "FileScan parquet" in line and "observation_timestamp" in line][0]
    assert "GreaterThanOrEqual(observation_timestamp,2026-04-23T00:00)" in scan
    assert "LessThanOrEqual(observation_timestamp,2026-04-30T00:00)" in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "humidity" not in read_schema and "latitude" not in read_schema


def test_no_single_partition_exchange_of_readings(spark):
    df = weekly.weekly_max_wind_change_unpartitioned(
        _obs(spark, "sf0.01"), read_table(spark, tables_dir("sf0.01"), "stations"), AS_OF)
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The one single-partition step puts blocks of about a day and a half in order,
    # each reduced to its last reading before.
    assert len(single) == 1
    i = single[0]
    assert any("lag(_tail" in line for line in lines[max(0, i - 3):i])
    assert any("Aggregate(key" in line and "[_block" in line for line in lines[i + 1:i + 4])
    assert any("Exchange hashpartitioning(_range" in line for line in lines)


def test_station_windows_are_split_by_time(spark):
    df = weekly.weekly_max_wind_change(_obs(spark, "sf0.01"),
                                       read_table(spark, tables_dir("sf0.01"), "stations"),
                                       AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Readings are shuffled on (station, range), never on the station alone,
    # so a busy station spreads over many tasks.
    assert "Exchange hashpartitioning(station_id" in plan
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("_range" in line for line in shuffles)


def test_a_burst_spreads_over_ranges(spark):
    # Made-up readings: one station sends 4,000 within a second, many of them at equal times.
    second = dt.datetime(2026, 4, 29, 12)
    rows = [("A", second + dt.timedelta(microseconds=k * 7919 % 999_000 // 50 * 50), float(k % 13))
            for k in range(4000)]
    rows += [("A", second - dt.timedelta(hours=3), 5.0), ("B", second, None), ("B", second, 2.0)]
    obs = spark.createDataFrame(
        rows, "station_id string, observation_timestamp timestamp_ntz, wind_speed double")
    for keys in (["station_id"], []):
        ranged, ranges = time_ranges(obs, keys, "observation_timestamp", 60, most=100)
        sizes = [r["count"] for r in ranged.groupBy(*keys, ranges.alias("r")).count().collect()]
        assert len(sizes) > 40 and max(sizes) <= 200
        order = [F.col(c).asc_nulls_first() for c in ("observation_timestamp", "station_id",
                                                      "wind_speed")]
        split = previous_values(ranged, keys, order, ["wind_speed"], ranges)
        whole = previous_values(obs, keys, order, ["wind_speed"], F.lit(0))
        assert split.columns == whole.columns
        assert_same_rows(spark_rows(split), spark_rows(whole))


def test_temperature_extremes_ties_and_nulls(spark):
    # Readings made up for the test: a tie on the maximum, a station with no
    # temperature at all, and a NULL that must not count as the minimum.
    t = dt.datetime
    rows = [("A", t(2024, 8, 25, 6), 30.0), ("A", t(2024, 8, 24, 6), 30.0),
            ("A", t(2024, 8, 26, 6), None), ("A", t(2024, 8, 27, 6), -1.5),
            ("B", t(2024, 8, 25), None)]
    obs = spark.createDataFrame(
        [(s, 0.0, 0.0, ts, temp, None, None, 1) for s, ts, temp in rows],
        "station_id string, latitude double, longitude double, "
        "observation_timestamp timestamp_ntz, temperature double, wind_speed double, "
        "humidity double, batch_id bigint")
    stations = spark.createDataFrame([("A", "a", "UTC"), ("B", "b", "UTC")],
                                     "station_id string, station_name string, "
                                     "station_timezone string")
    got = {r.station_id: tuple(r)[2:]
           for r in weekly.weekly_temperature_extremes(obs, stations, "2024-08-30").collect()}
    assert got == {"A": (-1.5, t(2024, 8, 27, 6), 30.0, t(2024, 8, 24, 6)),
                   "B": (None, None, None, None)}
