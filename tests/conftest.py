"""Shared fixtures: one local Spark session and access to the sample tables.

The folder holding the sample tables (``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from stationwise.session import build_session
from stationwise.sqltext import render


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


# Python workers import the package the same way the tests do.
_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (_ROOT, os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stationwise-tests-")
    session = build_session(
        "local[4]", "stationwise-tests",
        {"spark.sql.shuffle.partitions": "8",
         "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
         "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="stationwise-run-")


TABLES = ("weather_obs", "staged_readings", "obs_responses", "station_docs",
          "stations", "cursors", "ingest_runs", "obs_archive")


def duckdb_rows(folder: str, sql: str, **params) -> list[tuple]:
    """Run reference SQL on DuckDB with every sample table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    text = render(sql, **params)
    return [tuple(r) for r in con.execute(text).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, rel: float = 1e-12) -> None:
    """Compare two bags of rows; doubles may differ in the last few digits."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
