"""Embedding columns as numpy matrices inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors and their components as doubles.

    Null and empty vectors and those with null or non-finite components are left out.
    Shorter vectors are filled up with zeros.
    """
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array(
            [], pa.list_(pa.float32()))
    sizes = np.asarray(column.value_lengths().fill_null(0), np.int64)
    flat = column.flatten().cast(pa.float64())
    values = np.asarray(flat.fill_null(np.nan))
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        full = values.reshape(len(sizes), width)
    else:
        full = np.zeros((len(sizes), width))
        rows = np.repeat(np.arange(len(sizes)), sizes)
        full[rows, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    good = np.flatnonzero((sizes > 0) & np.isfinite(full).all(axis=1))
    return good, full[good]
