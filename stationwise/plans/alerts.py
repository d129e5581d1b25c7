"""Alerts on stations whose ingest keeps failing.

A run fails for a station when none of its responses is a readable observation
collection.  An outage is an unbroken series of failed runs, from a station's
first response on; a run that got no response counts as failed too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.functions.timestamps import parse_iso_instant
from stationwise.operators.documents import parse_responses
from stationwise.sources.tables import glob_paths

ALERTS = ("station_id string, opened_run_id long, closed_run_id long, failed_runs long, "
          "unanswered_runs long")

INGEST_FAILURE_ALERTS_SQL = """
WITH calendar AS (
  SELECT run_id, ROW_NUMBER() OVER (ORDER BY CAST(run_start AS TIMESTAMPTZ), run_id) AS seq
  FROM ingest_runs),
landed AS (
  SELECT station_id, seq, BOOL_OR(http_status = 200 AND COALESCE(
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                     AND json_type(body, '$.features') = 'ARRAY' END, FALSE)) AS good
  FROM obs_archive JOIN calendar USING (run_id) GROUP BY ALL),
grid AS (
  SELECT s.station_id, c.seq, c.run_id, l.good IS NULL AS unanswered, COALESCE(l.good, FALSE) AS good
  FROM (SELECT station_id, MIN(seq) AS first FROM landed GROUP BY ALL) s
  JOIN calendar c ON c.seq >= s.first
  LEFT JOIN landed l ON l.station_id = s.station_id AND l.seq = c.seq),
numbered AS (
  SELECT *, COUNT(*) FILTER (good) OVER (PARTITION BY station_id ORDER BY seq) AS goods,
         LEAD(run_id) OVER (PARTITION BY station_id ORDER BY seq) AS next_run
  FROM grid)
SELECT station_id, ARG_MIN(run_id, seq) AS opened_run_id,
       ARG_MAX(COALESCE(next_run, -1), seq) AS closed, COUNT(*) AS failed_runs,
       COUNT(*) FILTER (unanswered) AS unanswered_runs
FROM numbered WHERE NOT good GROUP BY station_id, goods
"""
INGEST_FAILURE_ALERTS_SQL = f"""
SELECT station_id, opened_run_id, NULLIF(closed, -1) AS closed_run_id, failed_runs, unanswered_runs
FROM ({INGEST_FAILURE_ALERTS_SQL})
"""


def outages(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per outage: the runs that opened and closed it, and how many failed.

    ``closed_run_id`` is NULL while an outage lasts; ``unanswered_runs`` had no
    response at all.  Only runs with responses are put in order, between a mark
    before each station's first run and one after the last run of the calendar.
    """
    order = Window.orderBy(parse_iso_instant("run_start"), "run_id")  # one row per run
    calendar = runs.select("run_id", F.row_number().over(order).cast("long").alias("seq"))
    known = responses.join(F.broadcast(calendar), "run_id")
    good = F.col("response_reason").isNull()
    landed = (parse_responses(known, ["station_id", "seq"]).groupBy("station_id", "seq")
              .agg(F.max(good.cast("int")).alias("good")))
    first = landed.groupBy("station_id").agg((F.min("seq") - 1).alias("seq"))
    last = first.select("station_id", F.lit(runs.count() + 1).cast("long").alias("seq"))
    marked = landed.unionByName(first.unionByName(last).withColumn("good", F.lit(1)))
    by_run = Window.partitionBy("station_id").orderBy("seq")
    series = (marked.withColumn("series", F.sum("good").over(by_run))
              .groupBy("station_id", "series")
              .agg(F.min("seq").alias("before"), (F.count("*") - 1).alias("answered")))
    after = F.lead("before").over(Window.partitionBy("station_id").orderBy("series"))
    found = (series.withColumn("after", after)
             .withColumn("failed_runs", F.col("after") - F.col("before") - 1)
             .where(F.col("failed_runs") > 0))
    opened = F.broadcast(calendar.select(F.col("run_id").alias("opened_run_id"),
                                         (F.col("seq") - 1).alias("before")))
    closed = F.broadcast(calendar.select(F.col("run_id").alias("closed_run_id"),
                                         F.col("seq").alias("after")))
    return (found.join(opened, "before").join(closed, "after", "left")
            .select("station_id", "opened_run_id", "closed_run_id", "failed_runs",
                    (F.col("failed_runs") - F.col("answered")).alias("unanswered_runs")))


def raise_alerts(spark: SparkSession, found: DataFrame, folder: str) -> DataFrame:
    """Bring the table of alerts up to date with the outages found; returns all alerts.

    An alert is known by its station and first run, so checking again raises none
    twice; it takes over what has changed, such as the run that ended the outage.
    Each check writes a complete new version of the table.
    """
    versions = glob_paths(spark, f"{folder}/version=*/_SUCCESS")
    if versions:
        old = spark.read.schema(ALERTS).parquet(versions[-1].rsplit("/", 1)[0])
        found = found.unionByName(old.join(found, ["station_id", "opened_run_id"], "left_anti"))
    path = f"{folder}/version={len(versions) + 1:08d}"
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(ALERTS).parquet(path)
