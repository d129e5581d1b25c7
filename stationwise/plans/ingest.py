"""Incremental ingest of landed observation responses and station documents.

One run of the observation ingest:

1. choose each requested station's start from its cursor (no cursor: seven
   days before the run start; run start before the cursor: skip; else the
   cursor plus one second);
2. parse the run's responses once, keeping refused responses and features
   aside in the quarantine table;
3. stage the new readings (valid features at or after the start, values as
   received) as the run's batch, written once;
4. load the staged batch into ``weather_obs`` under a new batch id, higher
   than that of any load before (times to UTC, measures rounded);
5. only then commit the batch together with its cursor moves: each loaded
   station moves to its newest loaded time.

A stop anywhere before step 5 leaves the cursors in force and the batch out of
sight; the rerun loads the same rows under a new id, so nothing is lost or
repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.functions.measures import round2
from stationwise.functions.timestamps import format_iso_utc, parse_iso_instant
from stationwise.operators import cursors as cur
from stationwise.operators import documents as docs
from stationwise.schemas import MEASURES, STAGED_READINGS, STATIONS, WEATHER_OBS
from stationwise.sources import api
from stationwise.sources.tables import table_exists
from stationwise.sources.warehouse import ORIGIN, Warehouse

LOADED_COLUMNS = [c for c in WEATHER_OBS.names if c != "batch_id"]


class StationKeyConflict(RuntimeError):
    """A station snapshot holds two different rows for one station id."""


@dataclass
class RunResult:
    run_id: int
    batch_id: int | None
    rows: int


# --- run calendar ------------------------------------------------------------

def ordered_runs(runs: DataFrame, only: DataFrame | None = None) -> list[tuple[int, str]]:
    """(run_id, run_start) of the runs in start order (ties by run id).

    ``only`` restricts to run ids present in that DataFrame's ``run_id``.
    The calendar has one row per run, so the list is small.
    """
    cal = runs.select("run_id", "run_start",
                      parse_iso_instant("run_start").alias("_at"))
    if only is not None:
        cal = cal.join(only.select("run_id").distinct(), "run_id", "left_semi")
    rows = cal.orderBy("_at", "run_id").collect()
    return [(r.run_id, r.run_start) for r in rows]


def run_start_of(runs: DataFrame, run_id: int) -> str:
    row = runs.where(F.col("run_id") == F.lit(run_id)).select("run_start").first()
    if row is None:
        raise ValueError(f"run {run_id} is not in the run calendar")
    return row.run_start


# --- one run -----------------------------------------------------------------

def plan_for_run(run_responses: DataFrame, cursors: DataFrame, run_start) -> DataFrame:
    """Start decision for every station requested in the run."""
    requested = run_responses.select("station_id").distinct()
    return cur.plan_starts(requested, cursors, run_start)


def staged_rows(valid: DataFrame, plan: DataFrame, batch_id: int) -> DataFrame:
    """Valid features of loaded stations at or after their start, as staged rows.

    Values are as received (time as text, measures unrounded); ``instant``
    is kept for ordering and the side outputs.
    """
    starts = plan.where(F.col("action") == "load").select("station_id", "start")
    values = docs.feature_values(rounded=False)
    rows = valid.join(starts, "station_id", "inner").where(F.col("instant") >= F.col("start"))
    return rows.select(F.lit(batch_id).cast("long").alias("batch_id"), "station_id",
                       *values[:2], F.col("timestamp_text").alias("observation_timestamp"),
                       *values[2:], "instant")


def conform(staged: DataFrame) -> DataFrame:
    """Staged rows in the observation table's types; unparsable times drop out."""
    instant = parse_iso_instant("observation_timestamp", offset_required=False)
    return (staged.withColumn("_at", instant).where(F.col("_at").isNotNull())
            .select("batch_id", "station_id", "latitude", "longitude",
                    F.col("_at").alias("observation_timestamp"),
                    *[round2(m).alias(m) for m in MEASURES]))


def cursor_moves(cursors: DataFrame, newest: DataFrame) -> DataFrame:
    """The cursors that a load moves: none goes back or stays where it is.

    ``newest`` has a loaded station's ``station_id`` and ``newest_observation``.
    """
    old = cursors.select("station_id", cur.cursor_instant("last_observed_at").alias("_old"))
    return (newest.join(old, "station_id", "left")
            .where(F.col("_old").isNull() | (F.col("_old") < F.col("newest_observation")))
            .select("station_id", format_iso_utc("newest_observation").alias("last_observed_at"),
                    F.current_timestamp().alias("updated_at")))


def stage_run(wh: Warehouse, responses: DataFrame, run_id: int, run_start: str,
              batch_id: int) -> tuple[DataFrame, int]:
    """Quarantine and stage one run; return (staged batch as read back, rows).

    Rewriting the same run replaces its staged batch and its rejects; an
    empty batch writes nothing.
    """
    run_responses = responses.where(F.col("run_id") == F.lit(run_id))
    keep = ["response_id", "station_id"]
    with wh.staged(docs.classify(run_responses, keep)) as classified:
        wh.write_quarantine(docs.rejects(classified, keep), "observations", run_id)
        plan = plan_for_run(run_responses, wh.cursors(), run_start)
        staged = staged_rows(docs.valid(classified), plan, batch_id)
        if staged.isEmpty():
            return wh.spark.createDataFrame([], STAGED_READINGS), 0
        (staged.sortWithinPartitions("instant").drop("instant")
         .write.mode("overwrite").option("compression", "snappy")
         .parquet(wh.staging_path(run_id)))
    back = wh.spark.read.schema(STAGED_READINGS).parquet(wh.staging_path(run_id))
    return back, back.count()


def staged_summary(staged: DataFrame) -> DataFrame:
    """Side output of a staged batch: rows and newest instant per station."""
    instant = parse_iso_instant("observation_timestamp", offset_required=False)
    return staged.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"),
                                            F.max(instant).alias("newest_observation"))


def ingest_run(wh: Warehouse, responses: DataFrame, runs: DataFrame,
               run_id: int) -> RunResult:
    """Run the observation ingest for one run against the warehouse."""
    run_start = run_start_of(runs, run_id)
    batch_id = wh.new_batch()
    staged, n = stage_run(wh, responses, run_id, run_start, batch_id)
    if n == 0:
        wh.move_cursors(None, run_id, wh.commit_state()[1])
        return RunResult(run_id, None, 0)
    wh.write_batch(conform(staged), batch_id)
    newest = (wh.batch(batch_id).groupBy("station_id")
              .agg(F.max("observation_timestamp").alias("newest_observation")))
    wh.move_cursors(cursor_moves(wh.cursors(), newest), run_id, batch_id)
    return RunResult(run_id, batch_id, n)


def ingest_observations_incremental(wh: Warehouse, responses: DataFrame, runs: DataFrame,
                                    run_id: int) -> DataFrame:
    """One ingest run; returns the rows it appended to weather_obs."""
    result = ingest_run(wh, responses, runs, run_id)
    rows = wh.observations().limit(0) if result.batch_id is None else wh.batch(result.batch_id)
    return rows.select(*LOADED_COLUMNS)


_DECISION = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("start", T.TimestampNTZType()),
    T.StructField("loads", T.BooleanType()),
    T.StructField("cursor_after", T.TimestampNTZType()),
])


def sequence_decisions(requested: DataFrame, newest: DataFrame, cursors: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Per (station, run) of a sequence: action, start, whether it loads, and
    the station's cursor after the run.

    ``requested`` has (station_id, run_id) for every station a run asked
    for; ``newest`` the newest valid feature time per (station_id, run_id);
    ``calendar`` (run_id, run_at, seq) numbers the runs in start order.  The
    runs of each station are folded in that order from its stored cursor:
    a run loads when the station is not skipped and its newest valid time
    is at or after the start, and then the cursor moves to that time.  The
    folded array has one entry per run a station was requested in, so its
    size is bounded by the run calendar, not by the data.
    """
    steps = (requested.join(newest, ["station_id", "run_id"], "left")
             .join(F.broadcast(calendar), "run_id", "inner")
             .groupBy("station_id")
             .agg(F.array_sort(F.collect_list(F.struct("seq", "run_id", "run_at", "newest")))
                  .alias("steps")))
    stored = cursors.select("station_id",
                            cur.cursor_instant("last_observed_at").alias("c0"))
    per_station = steps.join(stored, "station_id", "left")

    def merge(acc, x):
        c = acc["c"]
        skip = c.isNotNull() & (x["run_at"] < c)
        action, start = cur.decide_start(c, x["run_at"])
        loads = ~skip & x["newest"].isNotNull() & (x["newest"] >= start)
        moved = F.when(loads, x["newest"]).otherwise(c)
        record = F.struct(x["seq"].alias("seq"), x["run_id"].alias("run_id"),
                          action.alias("action"), start.alias("start"),
                          F.coalesce(loads, F.lit(False)).alias("loads"),
                          moved.alias("cursor_after"))
        return F.struct(moved.alias("c"), F.concat(acc["out"], F.array(record)).alias("out"))

    zero = F.struct(F.col("c0").alias("c"),
                    F.array().cast(T.ArrayType(_DECISION)).alias("out"))
    folded = F.aggregate(F.col("steps"), zero, merge)
    return per_station.select("station_id", F.inline(folded["out"]))


def load_run_sequence(wh: Warehouse, responses: DataFrame, runs: DataFrame) -> set[int]:
    """Catch up over every landed run not committed yet, in start order.

    Every landed body is parsed once, to shared storage.  All remaining runs are
    decided in one pass (:func:`sequence_decisions`) from the committed cursors.
    Rejects of all runs are quarantined and every loading run's rows are written
    as its own batch in one job; then, run by run in start order, the batch and the
    cursors that it moved are committed.  Runs that are committed already, as
    after an interrupted sequence, are not repeated.  Returns the ids of all runs in the sequence.
    """
    spark = wh.spark
    order = ordered_runs(runs, only=responses)
    committed = {run for _, run, _ in wh.cursor_versions() if run is not None}
    remaining = [(rid, start) for rid, start in order if rid not in committed]
    if remaining:
        calendar = spark.createDataFrame(
            [(rid, start, i) for i, (rid, start) in enumerate(remaining)],
            "run_id long, run_start string, seq int").select(
            "run_id", parse_iso_instant("run_start").alias("run_at"), "seq")
        todo = responses.join(F.broadcast(calendar.select("run_id")), "run_id", "left_semi")
        keep = ["response_id", "station_id", "run_id", "fetched_at"]
        with wh.staged(docs.classify(todo, keep)) as classified:
            _load_sequence(wh, todo, classified, calendar, remaining)
    return {run_id for run_id, _ in order}


def ingest_run_sequence(wh: Warehouse, responses: DataFrame, runs: DataFrame) -> DataFrame:
    """:func:`load_run_sequence`; returns every row that its runs appended, with the run."""
    wanted = load_run_sequence(wh, responses, runs)
    batches = wh.run_batches().where(F.col("run_id").isin(*wanted))
    rows = wh.own_observations() if table_exists(wh.spark, wh.obs_path) else wh.observations()
    return rows.join(F.broadcast(batches), "batch_id").select("run_id", *LOADED_COLUMNS)


def _load_sequence(wh: Warehouse, todo: DataFrame, classified: DataFrame, calendar: DataFrame,
                   remaining: list[tuple[int, str]]) -> None:
    """Load the runs of a sequence from their parsed features and commit them in order."""
    wh.write_quarantine_runs(docs.rejects(classified, ["response_id", "station_id", "run_id"]),
                             "observations")
    valid = docs.valid(classified)
    newest = valid.groupBy("station_id", "run_id").agg(F.max("instant").alias("newest"))
    requested = todo.select("station_id", "run_id").distinct()
    with wh.staged(sequence_decisions(requested, newest, wh.cursors(), calendar)
                   .where("loads")) as loads:
        last_batch = wh.commit_state()[1]
        loading = sorted(r.seq for r in loads.select("seq").distinct().collect())
        batch_of = {seq: wh.new_batch() for seq in loading}
        if loading:
            batches = wh.spark.createDataFrame(list(batch_of.items()), "seq int, batch_id long")
            starts = (loads.join(F.broadcast(batches), "seq")
                      .select("station_id", "run_id", "start", "batch_id"))
            values = docs.feature_values(rounded=True)
            wh.write_observations(
                valid.join(starts, ["station_id", "run_id"], "inner")
                .where(F.col("instant") >= F.col("start"))
                .select("batch_id", "station_id", *values[:2],
                        F.col("instant").alias("observation_timestamp"), *values[2:],
                        *ORIGIN.names))
        marks, batch = [], last_batch
        for seq, (run_id, _) in enumerate(remaining):
            batch = batch_of.get(seq, batch)
            marks.append((seq, run_id, batch))
        commit_sequence(wh, loads, marks)


def commit_sequence(wh: Warehouse, loads: DataFrame, marks) -> None:
    """Commit every run with the cursors that it moved, in start order, after all loads."""
    wh.move_cursors_of_runs(
        loads.select("station_id", "seq", F.current_timestamp().alias("updated_at"),
                     format_iso_utc("cursor_after").alias("last_observed_at")), marks)


def run_station_outcomes(responses: DataFrame, cursors: DataFrame, runs: DataFrame,
                         run_id: int) -> DataFrame:
    """What one run does per requested station: skipped, empty or loaded.

    Counts responses, rows that would be loaded and rejects, without writing.
    """
    run_responses = responses.where(F.col("run_id") == F.lit(run_id))
    plan = plan_for_run(run_responses, cursors, run_start_of(runs, run_id))
    keep = ["response_id", "station_id"]
    classified = docs.classify(run_responses, keep).join(
        plan.select("station_id", "action", "start"), "station_id", "left")
    loadable = ((F.col("reason").isNull()) & (F.col("action") == "load")
                & (F.col("instant") >= F.col("start")))
    per_station = classified.groupBy("station_id").agg(
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("rejects"),
        F.sum(F.when(loadable, 1).otherwise(0)).cast("long").alias("rows"))
    counts = run_responses.groupBy("station_id").agg(F.count(F.lit(1)).alias("responses"))
    out = (counts.join(per_station, "station_id", "left")
           .join(plan.select("station_id", "action"), "station_id", "left"))
    rows = F.coalesce(F.col("rows"), F.lit(0).cast("long"))
    outcome = (F.when(F.col("action") == "skip", F.lit("skipped"))
               .when(rows > 0, F.lit("loaded")).otherwise(F.lit("empty")))
    return out.select("station_id", outcome.alias("outcome"), "responses",
                      F.when(F.col("action") == "skip", F.lit(0).cast("long"))
                      .otherwise(rows).alias("rows"),
                      F.coalesce(F.col("rejects"), F.lit(0).cast("long")).alias("rejects"))


def stage_observation_batch(wh: Warehouse, responses: DataFrame, runs: DataFrame,
                            run_id: int) -> DataFrame:
    """Stage one run's new readings as a batch; returns the batch in time order.

    The side output, rows and newest instant per station, is written next
    to the staged batch (``staging_summary/run_id=<run>``).
    """
    staged, n = stage_run(wh, responses, run_id, run_start_of(runs, run_id), wh.new_batch())
    if n:
        (staged_summary(staged).write.mode("overwrite")
         .parquet(f"{wh.root}/staging_summary/run_id={run_id}"))
    instant = parse_iso_instant("observation_timestamp", offset_required=False)
    return staged.orderBy(instant)


BACKFILLED = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("observation_timestamp", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    T.StructField("response_id", T.LongType()),
])


def backfill_missing_readings(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Append valid landed readings that never reached weather_obs, each once.

    A reading is missing when no loaded row has its station and time.  Of several landed
    ones the latest fetched counts, then the greatest response id, then the first in its
    response.  The rows form one new batch and the cursors keep their values.  A second
    run finds nothing to append.  Returns the appended rows.
    """
    features = docs.valid(docs.classify(responses, ["response_id", "station_id", "fetched_at"]))
    latest = F.max(F.struct("fetched_at", "response_id", (-F.col("feature_index")).alias("place"),
                            *docs.feature_values(rounded=True))).alias("row")
    landed = (features.groupBy("station_id", F.col("instant").alias("observation_timestamp"))
              .agg(latest))
    loaded = wh.observations().select("station_id", "observation_timestamp")
    missing = landed.join(loaded, ["station_id", "observation_timestamp"], "left_anti")
    batch_id = wh.new_batch()
    path = f"{wh.root}/backfill/batch_id={batch_id}"
    missing.select("station_id", "observation_timestamp", *[
        F.col("row")[c].alias(c) for c in BACKFILLED.names[2:]]).write.mode(
        "overwrite").parquet(path)
    rows = wh.spark.read.schema(BACKFILLED).parquet(path)
    if not rows.isEmpty():
        wh.write_batch(rows, batch_id)
        wh.move_cursors(None, None, batch_id)
    return rows.select(*BACKFILLED.names)


def reset_and_reload(wh: Warehouse, archive: DataFrame, station_docs: DataFrame,
                     runs: DataFrame) -> DataFrame:
    """Empty all tables and cursors, then load every archived run again in start order.

    Returns the readings with the run that appended each.
    """
    wh.reset()
    refresh_stations_all_runs(wh, station_docs, runs)
    return ingest_run_sequence(wh, archive, runs)


# --- staged batches ------------------------------------------------------------

LOAD_STAGED_BATCHES_SQL = """
WITH staged AS (
  SELECT batch_id, station_id, latitude, longitude,
         CASE WHEN regexp_full_match(observation_timestamp,
                '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?([+-]\\d{2}:\\d{2}|Z)?')
              THEN CAST(timezone('UTC', TRY_CAST(
                   CASE WHEN regexp_full_match(observation_timestamp, '.*([+-]\\d{2}:\\d{2}|Z)')
                        THEN observation_timestamp ELSE observation_timestamp || '+00:00' END
                   AS TIMESTAMPTZ)) AS TIMESTAMP) END AS observation_timestamp,
         ROUND(temperature * 100) / 100 + 0.0 AS temperature,
         ROUND(wind_speed * 100) / 100 + 0.0 AS wind_speed,
         ROUND(humidity * 100) / 100 + 0.0 AS humidity
  FROM staged_readings)
SELECT station_id, latitude, longitude, observation_timestamp, temperature, wind_speed,
       humidity, batch_id
FROM weather_obs WHERE batch_id NOT IN (SELECT batch_id FROM staged_readings)
UNION ALL
SELECT station_id, latitude, longitude, observation_timestamp, temperature, wind_speed,
       humidity, batch_id
FROM staged WHERE observation_timestamp IS NOT NULL
"""


def load_staged_batches(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Load staged batches: new batches are appended, loaded ones replaced.

    Rows whose time is NULL, empty or unparsable are quarantined.  All
    batches are written in one job, each to its own folder, so a replay
    changes nothing; a batch without a good row is emptied.
    Returns the whole weather_obs afterwards.
    """
    instant = parse_iso_instant("observation_timestamp", offset_required=False)
    checked = staged.withColumn("_at", instant)
    bad = checked.where(F.col("_at").isNull()).drop("_at")
    (bad.withColumn("reason", F.lit("bad_timestamp"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{wh.root}/quarantine_staged.parquet"))
    good = conform(staged)
    wh.write_observations(good)
    emptied = checked.groupBy("batch_id").agg(F.count("_at").alias("n")).where("n = 0")
    for row in emptied.select("batch_id").collect():
        wh.write_batch(good.limit(0), row.batch_id)
    return wh.observations().select(*WEATHER_OBS.names)


# --- layout --------------------------------------------------------------------

OBS_BY_DATE = T.StructType(list(WEATHER_OBS.fields) + [T.StructField("obs_date", T.DateType())])

WRITE_WEATHER_OBS_BY_DATE_SQL = """
SELECT station_id, latitude, longitude, observation_timestamp, temperature, wind_speed,
       humidity, batch_id, CAST(observation_timestamp AS DATE) AS obs_date
FROM weather_obs
"""


def write_weather_obs_by_date(spark: SparkSession, obs: DataFrame, path: str) -> DataFrame:
    """Rewrite observations partitioned by UTC date and batch; read back.

    Each (date, batch) folder written is replaced (dynamic overwrite), so
    writing the same input again leaves the same rows.  Range partitioning
    on (date, batch, time) spreads a large day over several tasks and files,
    each covering a narrow time range, so row-group statistics prune time
    filters too.  Dates on which a rewritten batch has no rows any more are
    emptied.
    """
    rewriting = table_exists(spark, path)
    out = (obs.select(*WEATHER_OBS.names)
           .withColumn("obs_date", F.to_date("observation_timestamp"))
           .repartitionByRange("obs_date", "batch_id", "observation_timestamp")
           .sortWithinPartitions("obs_date", "batch_id", "observation_timestamp"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy("obs_date", "batch_id").parquet(path))
    if rewriting:
        _empty_old_dates(spark, obs, path)
    return spark.read.schema(OBS_BY_DATE).parquet(path).select(*OBS_BY_DATE.names)


def _empty_old_dates(spark: SparkSession, obs: DataFrame, path: str) -> None:
    """Empty the partitions of batches in ``obs`` on dates where these have no rows."""
    new = obs.select(F.to_date("observation_timestamp").alias("_date"),
                     F.col("batch_id").alias("_batch")).distinct()
    same_batch = F.col("batch_id") == F.col("_batch")
    old = (spark.read.schema(OBS_BY_DATE).parquet(path).select("obs_date", "batch_id").distinct()
           .join(new, same_batch, "left_semi")
           .join(new, same_batch & F.col("obs_date").eqNullSafe(F.col("_date")), "left_anti"))
    nothing = obs.select(*LOADED_COLUMNS).limit(0)
    for day, batch in old.collect():
        folder = f"obs_date={day or '__HIVE_DEFAULT_PARTITION__'}/batch_id={batch}"
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")


# --- station snapshots -----------------------------------------------------------

def snapshot_rows(station_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted distinct station rows, rejected documents) of some documents."""
    parsed = docs.parse_station_docs(station_docs)
    accepted = (parsed.where(F.col("reason").isNull())
                .select("station_id", "station_name", "station_timezone").distinct())
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "run_id", "doc_id", "station_id", "reason")
    return accepted, rejected


def ingest_station_snapshot(wh: Warehouse, station_docs: DataFrame, run_id: int) -> DataFrame:
    """Replace the station table with one run's documents, after validation.

    Rejected documents are quarantined.  A station with two different rows
    fails the run (:class:`StationKeyConflict`) and keeps the old table; a
    run with no accepted document keeps it too.
    """
    run_docs = station_docs.where(F.col("run_id") == F.lit(run_id))
    accepted, rejected = snapshot_rows(run_docs)
    wh.write_station_rejects(rejected)
    accepted = accepted.persist()
    try:
        conflicts = docs.station_key_violations(
            accepted.withColumn("_run", F.lit(run_id)), ["_run"])
        bad = conflicts.count()
        if bad:
            path = f"{wh.root}/station_conflicts.parquet/run_id={run_id}"
            conflicts.drop("_run").write.mode("overwrite").parquet(path)
            raise StationKeyConflict(
                f"run {run_id}: conflicting rows for {bad} stations, listed in {path}")
        if not accepted.isEmpty():
            wh.write_stations(accepted)
    finally:
        accepted.unpersist()
    return wh.stations()


def refresh_stations_all_runs(wh: Warehouse, station_docs: DataFrame,
                              runs: DataFrame) -> DataFrame:
    """Replay the station refresh over every run in start order.

    Each successful run replaces the whole table with its rows, as a version
    of its own, so the table after the sequence is the snapshot of the last
    successful run, or the starting table if none succeeded.  Documents are
    parsed once; rejected ones and every failed run's conflicting stations
    are kept aside.
    """
    path = f"{wh.root}/staging/station_docs"
    (docs.parse_station_docs(station_docs).drop("body", "fetched_at", "http_status")
     .write.mode("overwrite").parquet(path))
    parsed = wh.spark.read.parquet(path)
    wh.write_station_rejects(parsed.where(F.col("reason").isNotNull()).select(
        "run_id", "doc_id", "station_id", "reason"))
    accepted = (parsed.where(F.col("reason").isNull())
                .select("run_id", *STATIONS.names).distinct())
    violations = docs.station_key_violations(accepted, ["run_id"])
    (violations.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(f"{wh.root}/station_conflicts.parquet"))
    good = accepted.join(violations.select("run_id").distinct(), "run_id", "left_anti")
    order = [run_id for run_id, _ in ordered_runs(runs, only=good)]
    if order:
        wh.write_station_versions(good, order)
    return wh.stations()


# --- fetching ---------------------------------------------------------------------

def fetch_run(spark: SparkSession, stations: DataFrame, cursors: DataFrame, run_id: int,
              run_start: str, base: str, transport, landing_path: str,
              concurrency: int | None = None, timeout: float = 30.0) -> DataFrame:
    """Fetch one run's station documents and new observations and land every answer.

    Starts come from the cursors exactly as the ingest computes them, so the
    service is asked only for readings the ingest will keep.  Requests that fail
    are repeated; a second call sends only those without a good answer.  Returns
    the last answer to every request.
    """
    plan = cur.plan_starts(stations, cursors, run_start)
    requests = api.run_requests(stations, plan, base, run_id)
    return api.fetch_landed(requests, transport, landing_path, timeout, concurrency)
