"""Whitened principal components of embeddings, by contour integration.

Spark sums up the covariance.  Its eigenvalues are counted by inertia, which cuts the upper end of
the spectrum into intervals with a few of them each.  For each interval, a quadrature of shifted
solves around it projects random vectors onto its eigenvectors, and a Rayleigh-Ritz step takes them
apart.  An interval is done when it has as many components as the inertia counts say.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.vectors import matrix

COMPONENTS = 32
UNITS = 64  # steps of a component's grid for each 1.0
_MOST = 12  # eigenvalues of an interval that is not cut further, unless they are alike
_NODES = 8
_TURNS = 60


# --- eigenvectors --------------------------------------------------------------------

def negatives(a: np.ndarray) -> int:
    """Number of negative eigenvalues of a symmetric matrix, from its inertia."""
    if len(a) == 1:
        return int(a[0, 0] < 0)
    half = len(a) // 2
    top, side = a[:half, :half], a[:half, half:]
    rest = a[half:, half:] - side.T @ np.linalg.solve(top, side)
    return negatives(top) + negatives((rest + rest.T) / 2)


def _above(a: np.ndarray, bar: float) -> int:
    return len(a) - negatives(a - bar * np.eye(len(a)))


def _intervals(a: np.ndarray, count: int, least: float, most: float) -> list[tuple]:
    """Intervals (low, high, eigenvalues) that hold the greatest ``count`` above ``least``."""
    low, n_low = least, _above(a, least)
    high = most
    while n_low > count and high - low > 1e-9 * most:  # raise the lower end as far as it goes
        middle = (low + high) / 2
        n = _above(a, middle)
        if n >= count:
            low, n_low = middle, n
        else:
            high = middle
    # The last steps may stand next to an eigenvalue: go back to the middle of the gap below.
    if low > least:
        floor, top = least, low
        while top - floor > 1e-9 * most:
            middle = (floor + top) / 2
            floor, top = (floor, middle) if _above(a, middle) == n_low else (middle, top)
        low = (low + top) / 2
    done, todo = [], [(low, most, n_low, 0)]
    while todo:
        low, high, n_low, n_high = todo.pop()
        n = n_low - n_high
        if n <= _MOST or high - low < 1e-6 * most:
            done += [(low, high, n)] if n else []
            continue
        middle = (low + high) / 2
        gap = 1e-3 * (high - low)
        for _ in range(20):  # step aside where an eigenvalue is near
            n_middle = _above(a, middle)
            if _above(a, middle - gap) == n_middle == _above(a, middle + gap):
                break
            middle += 2.7 * gap
        todo += [(low, middle, n_low, n_middle), (middle, high, n_middle, n_high)]
    return done


def _ritz(a: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    basis, _ = np.linalg.qr(basis)
    values, turned = np.linalg.eigh(basis.T @ a @ basis)
    return values, basis @ turned


def project(a: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues between low and high."""
    nodes, weights = np.polynomial.legendre.leggauss(_NODES)
    turn = np.exp(1j * np.pi / 2 * (nodes + 1))
    shifts = (low + high) / 2 + (high - low) / 2 * turn
    solved = np.linalg.inv(shifts[:, None, None] * np.eye(len(a)) - a)
    filtered = np.einsum("k,kij->ij", weights * turn * (high - low) / 4, solved).real
    basis = np.random.default_rng(1).normal(size=(len(a), min(len(a), 2 * count + 8)))
    for _ in range(_TURNS):
        values, basis = _ritz(a, filtered @ basis)
        inside = (values > low) & (values <= high)
        found = basis[:, inside]
        error = np.abs(a @ found - found * values[inside]).max(initial=0)
        if inside.sum() == count and error <= 1e-13 * np.abs(a).max() * len(a):
            return found
    raise ArithmeticError(f"{inside.sum()} of {count} components between {low} and {high}")


def leading(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``count`` eigenvalues in falling order and their unit eigenvectors.

    Eigenvalues that can't be told from zero are left out.
    """
    total = np.trace(a)
    if not len(a) or total <= 0:
        return np.zeros(0), np.zeros((len(a), 0))
    parts = [project(a, *interval) for interval in
             _intervals(a, min(count, len(a)), 1e-12 * total, total * (1 + 1e-9))]
    values, vectors = _ritz(a, np.concatenate(parts, axis=1))
    return values[::-1][:count], vectors[:, ::-1][:, :count]


# --- Spark ---------------------------------------------------------------------------

def _grid(column) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows and their components in whole steps."""
    good, values = matrix(column)
    steps = np.floor(values * UNITS)
    if np.abs(steps).max(initial=0) >= 1 << 53:
        raise OverflowError("an embedding has a component too large for exact sums")
    return good, steps.astype(np.int64)


def _sums(batches):
    """For each dimension the sum of steps; -1 stands for the number of vectors."""
    for batch in batches:
        good, steps = _grid(batch.column("embedding"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, steps.shape[1]), pa.int32()),
             pa.array([len(good), *steps.sum(axis=0).tolist()], pa.int64())], ["at", "total"])


def _centred(column, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    good, steps = _grid(column)
    steps = np.pad(steps, ((0, 0), (0, len(mean) - steps.shape[1])))
    return good, steps, steps - mean


def _products(batches, mean: np.ndarray, basis: np.ndarray):
    total = np.zeros((basis.shape[1], basis.shape[1]))
    for batch in batches:
        turned = _centred(batch.column("embedding"), mean)[2] @ basis
        total += turned.T @ turned
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
        ["at", "products"])


def _added(table: pa.Table) -> pa.Table:
    rows = np.stack([np.asarray(x.values) for x in table.column("products")])
    return pa.table({"at": table.column("at")[:1],
                     "products": pa.array([rows.sum(axis=0)], pa.list_(pa.float64()))})


def _covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the centred vectors on the columns of ``basis``."""
    kinds = "at int, products array<double>"
    rows = (vectors.mapInArrow(partial(_products, mean=mean, basis=basis), kinds)
            .groupBy("at").applyInArrow(lambda table: _added(table), kinds).collect())
    out = np.array([r.products for r in sorted(rows)]).reshape(len(rows), -1) / n
    return (out + out.T) / 2


def _whitened(batches, mean: np.ndarray, sums: np.ndarray, n: int, basis: np.ndarray):
    count = basis.shape[1]
    for batch in batches:
        for first in range(0, batch.num_rows, 2048):
            part = batch.slice(first, 2048)
            good, steps, centred = _centred(part.column("embedding"), mean)
            wide = np.abs(n * centred).max(initial=0) ** 2 * len(mean) >= 1 << 62
            apart = n * steps.astype(object if wide else np.int64) - sums
            deviation = pa.array((apart * apart).sum(axis=1), None if not wide else
                                 pa.decimal128(38, 0)).cast(pa.decimal128(38, 0))
            at = np.repeat(np.arange(len(good)), count)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(pa.array(good[at])),
                 pa.array(np.tile(np.arange(1, count + 1), len(good)), pa.int32()),
                 deviation.take(pa.array(at)), pa.array((centred @ basis).ravel())],
                ["vec_id", "component", "deviation", "whitened"])


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector on the leading components, with unit variance and no correlation.

    Components of a vector are taken in steps of 1/64, rounded down.  Returns for every usable
    vector and component: vec_id, component (from 1), n (usable vectors), deviation (squared
    distance from the mean, times n squared, exact), whitened, explained (the component's share
    of all variance) and identity_error (how far the covariance of ``whitened`` is from the
    identity at most).  Null and empty vectors and those with null or non-finite entries are
    dropped, shorter ones filled up with zeros, repeated rows count each.  Components without
    variance are left out, so equal vectors and empty tables give no rows.  Other columns are
    not read.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    totals = {r.at: r.total for r in vectors.mapInArrow(_sums, "at int, total long")
              .groupBy("at").agg(F.sum("total").alias("total")).collect()}
    n = totals.pop(-1, 0)
    sums = np.array([totals[k] for k in range(len(totals))], np.int64)
    mean = sums / max(n, 1)
    values, basis = np.zeros(0), np.zeros((len(sums), 0))
    error = 0.0
    if n and len(sums):
        covariance = _covariance(vectors, mean, np.eye(len(sums)), n)
        values, basis = leading(covariance, components)
        basis = basis / np.sqrt(values)
    if len(values):
        error = float(np.abs(_covariance(vectors, mean, basis, n) - np.eye(len(values))).max())
        explained = F.element_at(F.array(*map(F.lit, (values / np.trace(covariance)).tolist())),
                                 F.col("component"))
    else:
        explained = F.lit(None).cast("double")
    return vectors.mapInArrow(
        partial(_whitened, mean=mean, sums=sums, n=n, basis=basis),
        "vec_id long, component int, deviation decimal(38,0), whitened double").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of all ``embeddings`` on 32 components.

    A deviation beyond the range of a long is null.
    """
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
