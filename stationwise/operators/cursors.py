"""Ingest cursors: where each station's next extraction starts.

A cursor is the newest observation time loaded for a station, stored as
ISO-8601 text with an offset.  A missing row, NULL, empty text or the text
``null`` mean "nothing loaded yet"; any other text that is not ISO-8601 with
an offset is an error, because guessing would either reload or skip data.

Every function works on whole tables of stations at once: the start of
every station is one projection over a join of stations and cursors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.functions.timestamps import format_iso_utc, is_no_cursor, parse_iso_instant

FIRST_LOAD_DAYS = 7
RESUME_STEP_SECONDS = 1


def cursor_instant(text: Column | str, fail_on_bad: bool = True) -> Column:
    """The stored cursor as a UTC wall clock; NULL when there is no cursor.

    With ``fail_on_bad`` the query fails on text that is neither a no-cursor
    marker nor ISO-8601 with an offset.
    """
    s = F.col(text) if isinstance(text, str) else text
    parsed = parse_iso_instant(s, offset_required=True)
    if not fail_on_bad:
        return F.when(~is_no_cursor(s), parsed)
    bad = ~is_no_cursor(s) & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparsable cursor text: "), s))
                  .cast("timestamp_ntz")).when(~is_no_cursor(s), parsed)


def run_start_instant(run_start: str | Column) -> Column:
    """A run's start (ISO-8601 text with offset) as a UTC wall clock."""
    col = F.lit(run_start) if isinstance(run_start, str) else run_start
    return parse_iso_instant(col, offset_required=True)


def decide_start(cursor_at: Column, run_at: Column,
                 first_load_days: int = FIRST_LOAD_DAYS,
                 step_seconds: int = RESUME_STEP_SECONDS) -> tuple[Column, Column]:
    """(action, start) for one station.

    No cursor: load from ``first_load_days`` before the run start.  A run
    that starts strictly before the cursor skips the station.  Otherwise
    (equal included) load from the cursor plus ``step_seconds``.
    """
    action = F.when(cursor_at.isNull(), F.lit("load")).when(
        run_at < cursor_at, F.lit("skip")).otherwise(F.lit("load"))
    start = F.when(cursor_at.isNull(),
                   F.timestamp_add("DAY", F.lit(-first_load_days), run_at)).when(
        run_at < cursor_at, F.lit(None).cast("timestamp_ntz")).otherwise(
        F.timestamp_add("SECOND", F.lit(step_seconds), cursor_at))
    return action, start


def plan_starts(stations: DataFrame, cursors: DataFrame, run_start,
                first_load_days: int = FIRST_LOAD_DAYS,
                step_seconds: int = RESUME_STEP_SECONDS) -> DataFrame:
    """Per station: ``action`` ('load' or 'skip'), ``start`` and ``start_text``.

    ``run_start`` is ISO-8601 text with an offset, or a Column holding it
    (for instance from a join with the run calendar).  ``step_seconds`` is
    how far past the cursor a resume starts; readings closer than that to
    the cursor are never requested (see the sub-second gap check).
    """
    run_at = run_start_instant(run_start)
    joined = (stations.select("station_id")
              .join(cursors.select("station_id", "last_observed_at"), "station_id", "left"))
    action, start = decide_start(cursor_instant("last_observed_at"), run_at,
                                 first_load_days, step_seconds)
    return (joined.select("station_id", action.alias("action"), start.alias("start"))
            .withColumn("start_text", format_iso_utc("start")))


def commit_cursors(cursors: DataFrame, newest: DataFrame) -> DataFrame:
    """The cursor store after a load.

    ``newest`` has one row per loaded station: ``station_id`` and
    ``newest_observation`` (UTC wall clock).  A station moves to its newest
    loaded time unless its cursor is already at or after it, so cursors
    never go back; stations without new rows keep their text unchanged.
    Applying the same batch twice gives the same store.
    """
    old = cursors.select("station_id", "last_observed_at")
    joined = old.join(newest.select("station_id", "newest_observation"), "station_id",
                      "full_outer")
    cur = cursor_instant("last_observed_at")
    new_text = format_iso_utc("newest_observation")
    moved = F.when(F.col("newest_observation").isNull(), F.col("last_observed_at")).when(
        cur.isNull() | (cur < F.col("newest_observation")), new_text).otherwise(
        F.col("last_observed_at"))
    return joined.select("station_id", moved.alias("last_observed_at"))


def cursor_status(cursor_text: Column, cursor_at: Column, newest: Column) -> Column:
    """Compare a stored cursor with the newest loaded reading."""
    unparsable = cursor_text.isNotNull() & ~is_no_cursor(cursor_text) & cursor_at.isNull()
    return (F.when(unparsable, F.lit("unparsable"))
            .when(cursor_at.isNull() & newest.isNull(), F.lit("none"))
            .when(cursor_at.isNull(), F.lit("no_cursor"))
            .when(newest.isNull(), F.lit("no_rows"))
            .when(cursor_at > newest, F.lit("ahead"))
            .when(cursor_at < newest, F.lit("behind"))
            .otherwise(F.lit("equal")))
