"""Ready-to-run jobs: read the tables under a folder, return the answer.

Every function takes the session and the folder holding the tables
(``<folder>/<table>.parquet``) plus the job's own parameters, and returns a
lazy DataFrame.  Jobs that write (ingest, refresh, streaming) keep their
state in a fresh sub-folder of the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.plans import alerts, curation, documents, ingest, neighbours, quality, weekly
from stationwise.session import working_dir
from stationwise.schemas import OBS_RESPONSES, WEATHER_OBS
from stationwise.sources.landing import landed_stream
from stationwise.sources.tables import read_table, table_path
from stationwise.sources.warehouse import Warehouse
from stationwise.streaming import observations
from stationwise.streaming import weekly as stream_weekly


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_obs")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


# --- weekly answers and their building blocks --------------------------------

def readings_in_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Readings of the week ending at ``as_of`` 00:00 (default: today, UTC)."""
    return weekly.readings_in_week(_obs(spark, tables_dir), as_of)


def named_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of a known station with its name and time zone."""
    return weekly.named_readings(_obs(spark, tables_dir), _stations(spark, tables_dir))


def wind_speed_changes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Week readings with their station's previous wind speed and the change."""
    return weekly.wind_speed_changes(_obs(spark, tables_dir), as_of)


def wind_speed_changes_unpartitioned(spark: SparkSession, tables_dir: str,
                                     as_of=None) -> DataFrame:
    """Week readings with the previous reading of any station and the change."""
    return weekly.wind_speed_changes_unpartitioned(_obs(spark, tables_dir), as_of)


def weekly_mean_temperature(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Mean temperature per known station over the trailing week."""
    return weekly.weekly_mean_temperature(_obs(spark, tables_dir),
                                          _stations(spark, tables_dir), as_of)


def weekly_max_wind_change(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Largest consecutive wind-speed change per known station over the week."""
    return weekly.weekly_max_wind_change(_obs(spark, tables_dir),
                                         _stations(spark, tables_dir), as_of)


def weekly_max_wind_change_unpartitioned(spark: SparkSession, tables_dir: str,
                                         as_of=None) -> DataFrame:
    """The wind question over one time-ordered sequence of all stations."""
    return weekly.weekly_max_wind_change_unpartitioned(
        _obs(spark, tables_dir), _stations(spark, tables_dir), as_of)


def weekly_station_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Weekly reading count, mean temperature and largest wind change."""
    return weekly.weekly_station_report(_obs(spark, tables_dir),
                                        _stations(spark, tables_dir), as_of)


def trailing_window_mean(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7,
                         measure: str = "temperature") -> DataFrame:
    """Mean of a measure per known station over a trailing window of days."""
    return weekly.trailing_window_mean(_obs(spark, tables_dir),
                                       _stations(spark, tables_dir), as_of, days, measure)


def trailing_window_max_change(spark: SparkSession, tables_dir: str, as_of=None,
                               days: int = 7, measure: str = "wind_speed") -> DataFrame:
    """Largest consecutive change of a measure over a trailing window of days."""
    return weekly.trailing_window_max_change(
        _obs(spark, tables_dir), _stations(spark, tables_dir), as_of, days, measure)


def station_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading counts and mean temperature per station over the whole table."""
    return weekly.station_mean_temperature(_obs(spark, tables_dir))


def station_max_wind_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest consecutive wind-speed change per station over the whole table."""
    return weekly.station_max_wind_change(_obs(spark, tables_dir))


def daily_trailing_week_mean_temperature(spark: SparkSession, tables_dir: str,
                                         first_day, last_day) -> DataFrame:
    """Weekly mean temperature for every day of a range, per known station."""
    return weekly.daily_trailing_week_mean_temperature(
        _obs(spark, tables_dir), _stations(spark, tables_dir), first_day, last_day)


def daily_trailing_week_max_wind_change(spark: SparkSession, tables_dir: str,
                                        first_day, last_day) -> DataFrame:
    """Weekly largest wind change for every day of a range, per known station."""
    return weekly.daily_trailing_week_max_wind_change(
        _obs(spark, tables_dir), _stations(spark, tables_dir), first_day, last_day)


# --- data quality and cursors -------------------------------------------------

def stations_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations of the station table that have no reading at all."""
    return quality.stations_without_readings(_stations(spark, tables_dir),
                                             _obs(spark, tables_dir))


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per station id unknown to the station table, with their span."""
    return quality.orphan_readings(_obs(spark, tables_dir), _stations(spark, tables_dir))


def batch_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and oldest/newest time per load batch and station."""
    return quality.batch_load_summary(_obs(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after newer readings of the same station."""
    return quality.late_readings(_obs(spark, tables_dir))


def sub_second_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive reading times of a station less than one second apart."""
    return quality.sub_second_gaps(_obs(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of weather_obs that occur more than once, with their copy count."""
    return quality.duplicate_readings(_obs(spark, tables_dir))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station and time pairs that carry different measured values."""
    return quality.conflicting_readings(_obs(spark, tables_dir))


def cursor_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cursors against the newest reading actually loaded."""
    return quality.cursor_consistency(read_table(spark, tables_dir, "cursors"),
                                      _obs(spark, tables_dir))


def plan_extraction_starts(spark: SparkSession, tables_dir: str,
                           run_start: str) -> DataFrame:
    """Load or skip, and the start time, for every known station in a run."""
    return quality.plan_extraction_starts(_stations(spark, tables_dir),
                                          read_table(spark, tables_dir, "cursors"),
                                          run_start)


def build_request_urls(spark: SparkSession, tables_dir: str, base: str,
                       run_start: str) -> DataFrame:
    """Station and observations requests for every station a run fetches."""
    return quality.build_request_urls(_stations(spark, tables_dir),
                                      read_table(spark, tables_dir, "cursors"),
                                      base, run_start)


# --- landed documents and staged batches --------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "obs_responses")


def _responses_to_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _responses(spark, tables_dir)


def flatten_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat readings from every landed observation response, values as received."""
    return documents.flatten_observations(_responses_to_parse(spark, tables_dir))


def quarantine_bad_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused landed response and feature, written to a quarantine table."""
    path = working_dir(spark, "quarantine") + "/rejects.parquet"
    rejects = documents.quarantine_bad_observations(_responses_to_parse(spark, tables_dir))
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused responses and features per requested station and reason."""
    return documents.reject_summary(_responses_to_parse(spark, tables_dir))


def geojson_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every valid feature, positional and in GeoJSON order."""
    return documents.geojson_coordinates(_responses_to_parse(spark, tables_dir))


def flatten_station_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One station row per accepted raw station document, across all runs."""
    return documents.flatten_station_docs(read_table(spark, tables_dir, "station_docs"))


def check_station_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, stations whose snapshot rows would break the primary key."""
    return documents.check_station_keys(read_table(spark, tables_dir, "station_docs"))


def conform_staged_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings in the observation table's types."""
    return documents.conform_staged_readings(read_table(spark, tables_dir, "staged_readings"))


def parse_observation_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct staged time text with its UTC instant."""
    return documents.parse_observation_timestamps(
        read_table(spark, tables_dir, "staged_readings"))


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct staged measure value with its two-decimal rounding."""
    return documents.round_measures(read_table(spark, tables_dir, "staged_readings"))


# --- ingest ---------------------------------------------------------------------

def _warehouse(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    """A fresh managed warehouse, under the shared checkpoint folder, that has
    taken over the tables found in ``tables_dir``."""
    wh = Warehouse(spark, working_dir(spark, purpose))
    wh.adopt(tables_dir)
    return wh


def _latest_landed_run(spark: SparkSession, tables_dir: str) -> int:
    """The run with landed responses that started last."""
    runs = read_table(spark, tables_dir, "ingest_runs")
    order = ingest.ordered_runs(runs, only=_responses(spark, tables_dir))
    return order[-1][0]


def ingest_observations_incremental(spark: SparkSession, tables_dir: str,
                                    run_id: int | None = None) -> DataFrame:
    """One observation ingest run (default: the latest landed run)."""
    run_id = run_id or _latest_landed_run(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "ingest")
    return ingest.ingest_observations_incremental(
        wh, _responses(spark, tables_dir), read_table(spark, tables_dir, "ingest_runs"), run_id)


def ingest_run_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up over every landed run in start order."""
    wh = _warehouse(spark, tables_dir, "ingest-sequence")
    return ingest.ingest_run_sequence(wh, _responses(spark, tables_dir),
                                      read_table(spark, tables_dir, "ingest_runs"))


def run_station_outcomes(spark: SparkSession, tables_dir: str,
                         run_id: int | None = None) -> DataFrame:
    """Per requested station of a run: skipped, empty or loaded, with counts."""
    run_id = run_id or _latest_landed_run(spark, tables_dir)
    return ingest.run_station_outcomes(_responses(spark, tables_dir),
                                       read_table(spark, tables_dir, "cursors"),
                                       read_table(spark, tables_dir, "ingest_runs"), run_id)


def stage_observation_batch(spark: SparkSession, tables_dir: str,
                            run_id: int | None = None) -> DataFrame:
    """Stage one run's new readings as a batch (default: the latest landed run)."""
    run_id = run_id or _latest_landed_run(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "stage")
    return ingest.stage_observation_batch(wh, _responses(spark, tables_dir),
                                          read_table(spark, tables_dir, "ingest_runs"), run_id)


def load_staged_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged batches into weather_obs; returns the whole table."""
    wh = _warehouse(spark, tables_dir, "load-staged")
    return ingest.load_staged_batches(wh, read_table(spark, tables_dir, "staged_readings"))


def write_weather_obs_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """weather_obs rewritten partitioned by UTC date and batch, read back."""
    path = working_dir(spark, "obs-by-date") + "/weather_obs.parquet"
    return ingest.write_weather_obs_by_date(spark, _obs(spark, tables_dir), path)


def commit_cursors(spark: SparkSession, tables_dir: str,
                   batch_id: int | None = None) -> DataFrame:
    """Cursor store after the given (default: newest) loaded batch, committed."""
    obs = _obs(spark, tables_dir)
    if batch_id is None:
        batch_id = obs.agg(F.max("batch_id")).first()[0]
    wh = Warehouse(spark, working_dir(spark, "cursors"))
    cursors = read_table(spark, tables_dir, "cursors")
    wh.move_cursors(cursors, None, None)
    newest = quality.newest_per_station(obs.where(F.col("batch_id") == F.lit(batch_id)))
    wh.move_cursors(ingest.cursor_moves(wh.cursors(), newest), None, batch_id)
    return wh.cursors().select("station_id", "last_observed_at")


def ingest_station_snapshot(spark: SparkSession, tables_dir: str, run_id: int) -> DataFrame:
    """Refresh the station table from one run's station documents."""
    wh = _warehouse(spark, tables_dir, "stations")
    return ingest.ingest_station_snapshot(wh, read_table(spark, tables_dir, "station_docs"),
                                          run_id)


def refresh_stations_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station table after replaying the refresh over every run in order."""
    wh = _warehouse(spark, tables_dir, "stations-all")
    return ingest.refresh_stations_all_runs(wh, read_table(spark, tables_dir, "station_docs"),
                                            read_table(spark, tables_dir, "ingest_runs"))


def backfill_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed readings that were never loaded, appended once."""
    wh = _warehouse(spark, tables_dir, "backfill")
    return ingest.backfill_missing_readings(wh, _responses(spark, tables_dir))


def reset_and_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tables emptied and loaded again from the archive of every run."""
    wh = _warehouse(spark, tables_dir, "reload")
    return ingest.reset_and_reload(wh, read_table(spark, tables_dir, "obs_archive"),
                                   read_table(spark, tables_dir, "station_docs"),
                                   read_table(spark, tables_dir, "ingest_runs"))


def ingest_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per station outage in the archive, written to a table of alerts."""
    found = alerts.outages(read_table(spark, tables_dir, "obs_archive"),
                           read_table(spark, tables_dir, "ingest_runs"))
    return alerts.raise_alerts(spark, found, working_dir(spark, "alerts"))


# --- curated tables ---------------------------------------------------------------

def curate_weather_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per station and time, written and read back."""
    path = working_dir(spark, "curated") + "/weather_obs.parquet"
    curation.curate_weather_obs(_obs(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name and time zone a station has had, with its period."""
    return curation.station_history(read_table(spark, tables_dir, "station_docs"))


def audit_staged_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch and check: rows checked and rows failed."""
    return curation.audit_staged_batches(read_table(spark, tables_dir, "staged_readings"),
                                         _stations(spark, tables_dir), _obs(spark, tables_dir))


def hourly_station_series(spark: SparkSession, tables_dir: str,
                          measure: str = "temperature") -> DataFrame:
    """One value per known station and full hour."""
    return curation.hourly_station_series(_obs(spark, tables_dir),
                                          _stations(spark, tables_dir), measure)


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature per station beside that of its nearest stations."""
    path = working_dir(spark, "positions") + "/positions.parquet"
    obs = _obs(spark, tables_dir)
    neighbours.station_positions(obs, _stations(spark, tables_dir)).write.parquet(path)
    return neighbours.neighbour_temperature_check(obs, spark.read.parquet(path))


# --- streaming ------------------------------------------------------------------

def _drained(spark: SparkSession, tables_dir: str, table: str, start) -> Warehouse:
    """A new warehouse after ``start`` has taken in all landed responses as a stream."""
    root = working_dir(spark, "stream-ingest")
    wh = Warehouse(spark, root + "/warehouse")
    source = landed_stream(spark, table_path(tables_dir, table), OBS_RESPONSES)
    observations.drain(start(source, wh, root + "/checkpoint"))
    return wh


def stream_observation_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpointed stream ingest of the landed responses; the rows appended."""
    wh = _drained(spark, tables_dir, "obs_responses", observations.ingest_stream)
    return wh.observations().select(*ingest.LOADED_COLUMNS)


def correct_streamed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive loaded by stream, then corrected by every landed run.

    One reading per station and time, with the run that loaded it.
    """
    wh = _drained(spark, tables_dir, "obs_archive", observations.ingest_stream)
    wh.move_cursors(read_table(spark, tables_dir, "cursors"), None, None)
    ingest.load_run_sequence(wh, _responses(spark, tables_dir),
                             read_table(spark, tables_dir, "ingest_runs"))
    return curation.latest_loads(wh)


def stream_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused responses and features, quarantined as the responses stream in."""
    wh = _drained(spark, tables_dir, "obs_responses", observations.quarantine_stream)
    return (wh.quarantine().where(F.col("source").startswith(observations.STREAMED))
            .select("response_id", "feature_index", "station_id", "reason"))


def stream_station_high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid reading time and valid-reading counts per station, streamed."""
    root = working_dir(spark, "stream-marks")
    source = landed_stream(spark, table_path(tables_dir, "obs_responses"), OBS_RESPONSES)
    observations.drain(observations.high_water_marks_stream(
        source, root + "/marks.parquet", root + "/checkpoint"))
    return observations.read_marks(spark, root + "/marks.parquet")


def stream_weekly_mean_temperature(spark: SparkSession, tables_dir: str,
                                   as_of=None) -> DataFrame:
    """The weekly mean temperature maintained over a stream of loaded rows."""
    root = working_dir(spark, "stream-weekly")
    source = landed_stream(spark, table_path(tables_dir, "weather_obs"), WEATHER_OBS)
    observations.drain(stream_weekly.weekly_mean_stream(
        source, _stations(spark, tables_dir), as_of, root + "/weekly.parquet",
        root + "/checkpoint"))
    return stream_weekly.read_weekly_mean(spark, root + "/weekly.parquet")


def daily_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: readings, distinct times, span and longest gap."""
    return quality.daily_station_coverage(_obs(spark, tables_dir))


def weekly_temperature_extremes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Lowest and highest weekly temperature per known station, with when."""
    return weekly.weekly_temperature_extremes(_obs(spark, tables_dir),
                                              _stations(spark, tables_dir), as_of)


def daily_local_summary(spark: SparkSession, tables_dir: str, first_day,
                        last_day) -> DataFrame:
    """Per known station and local calendar day: readings and temperatures."""
    return weekly.daily_local_summary(_obs(spark, tables_dir), _stations(spark, tables_dir),
                                      first_day, last_day)
