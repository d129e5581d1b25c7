"""The managed tables an ingest writes to, under one root folder.

Layout under ``root``:

* ``weather_obs.parquet/batch_id=<b>/``  the observations.  A batch is
  written to its own folder with a static overwrite, so writing a batch
  again replaces exactly that batch and nothing else.  Files are sorted by
  observation time, so the row-group statistics let a week filter skip
  most of every batch without a folder per day (a batch holds mostly one
  day plus a few late readings, and a day folder per late reading would
  mean many tiny files).
* ``loads/<thousands>/<batch>``  the numbers given out so far.  Streams and
  runs draw their batch ids here, so a later load always has a higher one.
* ``streamed/<stream>/<micro-batch>=<batch>``  finished micro-batches.
* ``cursors/version=<n>-r<run>-b<batch>/``  the cursors that a run moved.  A
  version counts only once its ``_SUCCESS`` marker is there.  The folder
  name records the run and its batch, or that of the run before if it loaded
  nothing, so one listing tells which runs and batches are complete.
* ``cursor_snapshots/upto=<n>/``  all cursors after version n, written now and
  then, so that reading the store never takes more than a few versions.
* ``stations/version=<n>/``  complete station-table snapshots, same rule.
* ``quarantine.parquet/source=<s>/run_id=<r>/``  refused responses per run.
* ``station_rejects.parquet/run_id=<r>/``  refused station documents per run.
* ``staging/run_id=<r>/``  staged batches, written once per run.
* ``attached.parquet``  the path of an existing weather_obs taken over
  read-only (see :meth:`Warehouse.adopt`).

Several streams and one scheduled ingest may write at a time.  A batch that
was numbered here shows up once its load is complete: a stopped load leaves no
visible rows, and its repetition draws a new number.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.schemas import CURSORS, STATIONS, WEATHER_OBS
from stationwise.sources.tables import (
    create_new,
    delete_folder,
    glob_paths,
    list_children,
    mark_done,
    read_table,
    table_exists,
    table_path,
)

OBS_STORED = WEATHER_OBS
QUARANTINE_STORED = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feature_index", T.IntegerType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("run_id", T.LongType()),
])


def _version_name(n: int, run_id: int | None, batch_id: int | None) -> str:
    """Folder of a snapshot version: its number, the run and the highest batch."""
    run = "" if run_id is None else str(run_id)
    batch = "" if batch_id is None else str(batch_id)
    return f"version={n:08d}-r{run}-b{batch}"


def _parse_version(name: str) -> tuple[int, int | None, int | None]:
    number, run, batch = name.split("=", 1)[1].split("-")
    return int(number), (int(run[1:]) if run[1:] else None), (int(batch[1:]) if batch[1:] else None)


# Where a loaded reading came from, kept beside the table's columns.
ORIGIN = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("feature_index", T.IntegerType()),
])
_NUMBERS_TOGETHER = 1000
SNAPSHOT_AFTER = 50  # cursor versions


def _cursor_rows(cursors: DataFrame) -> DataFrame:
    cols = ["station_id", "last_observed_at",
            F.coalesce(F.col("updated_at"), F.current_timestamp()).alias("updated_at")]
    if "seq" in cursors.columns:
        cols.append("seq")
    return cursors.select(*cols)


def _stored_columns(rows: DataFrame) -> list[str]:
    return [*WEATHER_OBS.names, *[c for c in ORIGIN.names if c in rows.columns]]


class Warehouse:
    """Paths and read/write rules of the managed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.home = root.rstrip("/")
        resets = [int(p.rsplit("=", 1)[1].split("/")[0])
                  for p in glob_paths(spark, f"{self.home}/reset=*/_SUCCESS")]
        self._resets = max(resets, default=0)
        self._base = None

    @property
    def root(self) -> str:
        """The folder in use; each reset starts a new one."""
        return f"{self.home}/reset={self._resets}" if self._resets else self.home

    def reset(self) -> None:
        """Start over with empty tables and no cursors, so that every run loads again.

        What was loaded before stays in its folder, out of use.
        """
        self._resets += 1
        self._base = None
        mark_done(self.spark, self.root)

    # --- paths ---------------------------------------------------------------
    @property
    def obs_path(self) -> str:
        return f"{self.root}/weather_obs.parquet"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine.parquet"

    def staging_path(self, run_id: int) -> str:
        return f"{self.root}/staging/run_id={run_id}"

    # --- observations --------------------------------------------------------
    def observations(self) -> DataFrame:
        """weather_obs: the attached table's rows, except batches rewritten
        here, and this warehouse's own batches; empty when nothing is loaded."""
        own = None
        if table_exists(self.spark, self.obs_path):
            own = self.own_observations()
        base_path = self.attached()
        if base_path is None:
            return own if own is not None else self.spark.createDataFrame([], OBS_STORED)
        base = self._without(self.spark.read.schema(OBS_STORED).parquet(base_path),
                             self.managed_batches())
        return base if own is None else base.unionByName(own)

    def _without(self, rows: DataFrame, batches: list[int]) -> DataFrame:
        if not batches:
            return rows
        hidden = self.spark.createDataFrame([(b,) for b in batches], "batch_id long")
        return rows.join(hidden, "batch_id", "left_anti").select(*rows.columns)

    def own_observations(self, schema: T.StructType = OBS_STORED) -> DataFrame:
        """The batches written here, without those of a load that never finished."""
        return self._without(self.spark.read.schema(schema).parquet(self.obs_path),
                             self.unfinished_batches())

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch as written, read from its folder alone."""
        return self.spark.read.schema(T.StructType(
            [f for f in OBS_STORED.fields if f.name != "batch_id"])).parquet(
            f"{self.obs_path}/batch_id={batch_id}")

    # --- load numbers --------------------------------------------------------
    def new_batch(self) -> int:
        """The next load's batch id, higher than any given out or taken over before."""
        blocks = list_children(self.spark, f"{self.root}/loads")
        newest = list_children(self.spark, f"{self.root}/loads/{blocks[-1]}") if blocks else []
        number = max([self.commit_state()[1] or 0, *map(int, newest)]) + 1
        while not create_new(self.spark, self._number_path(number)):
            number += 1
        return number

    def _number_path(self, number: int) -> str:
        return f"{self.root}/loads/{number // _NUMBERS_TOGETHER:09d}/{number:012d}"

    def streamed_batch(self, stream: str, micro_batch: int) -> int | None:
        """Batch id under which a stream's micro-batch was loaded before, if it was."""
        found = glob_paths(self.spark, f"{self.root}/streamed/{stream}/{micro_batch}=*")
        return int(found[0].rsplit("=", 1)[1]) if found else None

    def finish_streamed(self, stream: str, micro_batch: int, batch_id: int) -> None:
        create_new(self.spark, f"{self.root}/streamed/{stream}/{micro_batch}={batch_id}")

    def unfinished_batches(self) -> list[int]:
        """Numbered batches whose load has not been completed."""
        numbered = {int(p.rsplit("/", 1)[1])
                    for p in glob_paths(self.spark, f"{self.root}/loads/*/*")}
        done = {batch for _, _, batch in self.cursor_versions()}
        done |= {int(p.rsplit("=", 1)[1])
                 for p in glob_paths(self.spark, f"{self.root}/streamed/*/*")}
        return [b for b in self.managed_batches() if b in numbered and b not in done]

    # --- writing observations ------------------------------------------------
    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write (or rewrite) one batch, rows sorted by time within files."""
        out = (rows.select(*[c for c in _stored_columns(rows) if c != "batch_id"])
               .sortWithinPartitions("observation_timestamp"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("compression", "snappy")
         .parquet(f"{self.obs_path}/batch_id={batch_id}"))

    def write_observations(self, rows: DataFrame) -> None:
        """Write rows of any number of batches in one job.

        Each batch folder written is replaced, others are left alone.  Rows
        are range-partitioned on (batch, time), so a large batch spreads over
        several tasks and every file holds a narrow time range.
        """
        out = (rows.select(*_stored_columns(rows))
               .repartitionByRange("batch_id", "observation_timestamp")
               .sortWithinPartitions("batch_id", "observation_timestamp"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "snappy").partitionBy("batch_id")
         .parquet(self.obs_path))

    # --- versioned snapshots -------------------------------------------------
    def _versions(self, table: str) -> list[tuple[int, int | None, int | None]]:
        """Committed versions as (number, run id, highest batch id).

        A version counts once its folder holds Spark's ``_SUCCESS`` marker;
        the run and batch are part of the folder name, so the whole history
        is one listing and no data is read.
        """
        markers = glob_paths(self.spark, f"{self.root}/{table}/version=*/_SUCCESS")
        return sorted(_parse_version(m.rsplit("/", 2)[-2]) for m in markers)

    def _latest(self, table: str) -> str | None:
        versions = self._versions(table)
        return f"{self.root}/{table}/{_version_name(*versions[-1])}" if versions else None

    def _next_number(self, table: str) -> int:
        versions = self._versions(table)
        return (versions[-1][0] + 1) if versions else 1

    def cursor_versions(self) -> list[tuple[int, int | None, int | None]]:
        """(version, run id, highest batch id) of every committed cursor version."""
        return self._versions("cursors")

    def cursors(self) -> DataFrame:
        """The cursor store: every station's latest move, from the last snapshot on."""
        start, snapshot = self._cursor_snapshot()
        rows = [] if snapshot is None else [snapshot.withColumn("version", F.lit(""))]
        moves = [f"{self.root}/cursors/{_version_name(*v)}" for v in self.cursor_versions()
                 if v[0] > start]
        if moves:
            rows.append(self.spark.read.schema(T.StructType(
                [*CURSORS.fields, T.StructField("version", T.StringType())]))
                .option("basePath", f"{self.root}/cursors").parquet(*moves))
        if not rows:
            return self.spark.createDataFrame([], CURSORS)
        every = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
        latest = F.max_by(F.struct("last_observed_at", "updated_at"), "version").alias("last")
        return every.groupBy("station_id").agg(latest).select("station_id", "last.*")

    def _cursor_snapshot(self) -> tuple[int, DataFrame | None]:
        """The version after which the newest snapshot was taken, and its rows."""
        done = glob_paths(self.spark, f"{self.root}/cursor_snapshots/upto=*/_SUCCESS")
        if not done:
            return 0, None
        folder = done[-1].rsplit("/", 1)[0]
        return int(folder.rsplit("=", 1)[1]), self.spark.read.schema(CURSORS).parquet(folder)

    def _snapshot_cursors(self) -> None:
        newest = self.cursor_versions()[-1][0]
        if newest - self._cursor_snapshot()[0] >= SNAPSHOT_AFTER:
            self.cursors().write.mode("overwrite").parquet(
                f"{self.root}/cursor_snapshots/upto={newest:08d}")

    def run_batches(self) -> DataFrame:
        """The run that loaded each batch: run_id and batch_id."""
        pairs, previous = [], None
        for _, run, batch in self.cursor_versions():
            if run is not None and batch is not None and batch != previous:
                pairs.append((run, batch))
            previous = batch
        return self.spark.createDataFrame(pairs, "run_id long, batch_id long")

    def commit_state(self) -> tuple[int | None, int | None]:
        """(run id, highest batch id) recorded by the latest committed cursor version."""
        versions = self._versions("cursors")
        return versions[-1][1:] if versions else (None, None)

    def move_cursors(self, moves: DataFrame | None, run_id: int | None,
                     batch_id: int | None) -> None:
        """Commit a run's batch together with the cursors that it moves, if any."""
        name = _version_name(self._next_number("cursors"), run_id, batch_id)
        if moves is None:
            mark_done(self.spark, f"{self.root}/cursors/{name}")
        else:
            (_cursor_rows(moves).write.mode("errorifexists")
             .parquet(f"{self.root}/cursors/{name}"))
        self._snapshot_cursors()

    def move_cursors_of_runs(self, moves: DataFrame,
                             marks: list[tuple[int, int | None, int | None]]) -> None:
        """Commit several runs' cursor moves, written in one job.

        ``moves`` has a ``seq`` column (0, 1, ...); ``marks`` gives (seq, run id,
        batch id) of every run, in commit order.  All files are written first;
        each version then counts once its ``_SUCCESS`` marker is created, in
        order, so a stop part way leaves a prefix of the runs committed.
        """
        first = self._next_number("cursors")
        names = {seq: _version_name(first + seq, run, batch) for seq, run, batch in marks}
        folders = self.spark.createDataFrame(
            [(seq, name.split("=", 1)[1]) for seq, name in names.items()], "seq int, version string")
        (_cursor_rows(moves).join(folders, "seq").drop("seq")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(f"{self.root}/cursors"))
        for seq, _, _ in marks:
            mark_done(self.spark, f"{self.root}/cursors/{names[seq]}")
        self._snapshot_cursors()

    def stations(self) -> DataFrame:
        path = self._latest("stations")
        if path is None:
            return self.spark.createDataFrame([], STATIONS)
        return self.spark.read.schema(STATIONS).parquet(path)

    def write_stations(self, stations: DataFrame) -> None:
        name = _version_name(self._next_number("stations"), None, None)
        (stations.select(*STATIONS.names).write.mode("errorifexists")
         .parquet(f"{self.root}/stations/{name}"))

    def write_station_versions(self, snapshots: DataFrame, runs: list[int]) -> None:
        """Commit one station table per run, written in one job.

        ``snapshots`` holds the station rows with their ``run_id``.  The
        versions are marked committed in the order of ``runs``.
        """
        first = self._next_number("stations")
        names = [_version_name(first + i, run, None) for i, run in enumerate(runs)]
        folders = self.spark.createDataFrame(
            [(run, name.split("=", 1)[1]) for run, name in zip(runs, names)],
            "run_id long, version string")
        (snapshots.join(folders, "run_id").select(*STATIONS.names, "version")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(f"{self.root}/stations"))
        for name in names:
            mark_done(self.spark, f"{self.root}/stations/{name}")

    # --- quarantine and staging ----------------------------------------------
    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Rows written to shared storage while they are in use.

        A lost executor then costs no second pass over their source.
        """
        path = f"{self.root}/staging/rows-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        try:
            yield self.spark.read.schema(rows.schema).parquet(path)
        finally:
            delete_folder(self.spark, path)

    def write_quarantine(self, rejects: DataFrame, source: str, run_id: int) -> None:
        """Keep refused input aside; rewriting a run replaces its rejects."""
        out = rejects.select(
            "response_id", "feature_index", "station_id", "reason",
            F.lit(source).alias("source"), F.lit(run_id).cast("long").alias("run_id"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source", "run_id").parquet(self.quarantine_path))

    def write_quarantine_runs(self, rejects: DataFrame, source: str) -> None:
        """Quarantine rejects of several runs (a ``run_id`` column) in one job."""
        out = rejects.select("response_id", "feature_index", "station_id", "reason",
                             F.lit(source).alias("source"), F.col("run_id").cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source", "run_id").parquet(self.quarantine_path))

    def write_station_rejects(self, rejects: DataFrame) -> None:
        """Keep refused station documents aside; rewriting a run replaces its own."""
        (rejects.select("doc_id", "station_id", "reason", "run_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(f"{self.root}/station_rejects.parquet"))

    def quarantine(self) -> DataFrame:
        if not table_exists(self.spark, self.quarantine_path):
            return self.spark.createDataFrame([], QUARANTINE_STORED)
        return self.spark.read.schema(QUARANTINE_STORED).parquet(self.quarantine_path)

    # --- adopting existing tables --------------------------------------------
    def adopt(self, tables_dir: str, copy_observations: bool = False) -> None:
        """Take over existing weather_obs, cursors and stations tables.

        By default the existing weather_obs is attached read-only: reads see
        its rows except those of batches this warehouse has written since,
        plus the warehouse's own batches, so nothing is copied.  With
        ``copy_observations`` it is rewritten into the warehouse's layout
        instead.  The cursor and station tables become version 1 of their
        stores, the cursor version recording the highest batch id loaded.
        """
        obs = read_table(self.spark, tables_dir, "weather_obs")
        if copy_observations:
            self.write_observations(obs)
        else:
            (self.spark.createDataFrame([(table_path(tables_dir, "weather_obs"),)],
                                        "path string")
             .coalesce(1).write.mode("errorifexists").parquet(self._attached_path))
            self._base = None
        last_batch = obs.agg(F.max("batch_id")).first()[0]
        self.move_cursors(read_table(self.spark, tables_dir, "cursors"), None, last_batch)
        self.write_stations(read_table(self.spark, tables_dir, "stations"))

    @property
    def _attached_path(self) -> str:
        return f"{self.root}/attached.parquet"

    def attached(self) -> str | None:
        """Path of the attached read-only weather_obs, if any."""
        if getattr(self, "_base", None) is None:
            if not table_exists(self.spark, self._attached_path):
                return None
            self._base = self.spark.read.schema("path string").parquet(
                self._attached_path).first().path
        return self._base

    def managed_batches(self) -> list[int]:
        """Batch ids this warehouse has written (one folder each)."""
        return sorted(int(n.split("=", 1)[1])
                      for n in list_children(self.spark, self.obs_path)
                      if n.startswith("batch_id="))
