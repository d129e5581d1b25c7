"""Near-duplicate vectors through spherical filters.

Filter directions are structured: each is a pair of code words, one for either half of a
rotated vector, so a few code words span many directions.  Every vector is decoded to the list
of all directions that it exceeds, vectors that share a direction meet, and each meeting pair
is checked by its cosine.  Equal vectors are one class and meet once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.shared import components, join_hot, stored
from stationwise.llm.textblocks import ids_of
from stationwise.llm.vectors import matrix

ROTATIONS = 8
BUCKET = 256  # vectors that a direction should hold
BLOCK = 512  # vectors of a fuller direction that meet at once
PAIRS = 1 << 15


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-300)


def filter_bank(width: int, share: float) -> list[tuple]:
    """Rotations, their code words and the bar that ``share`` of random vectors exceed.

    The number of directions makes pairs with a cosine of 0.93 share about twenty of them.
    """
    rng = np.random.default_rng(7)
    lists = 29 * (0.1 / share) ** 0.18
    codes = int(np.ceil(np.sqrt(lists / ROTATIONS / share)))
    half = (width + 1) // 2
    bank = []
    for _ in range(ROTATIONS):
        turn, _r = np.linalg.qr(rng.normal(size=(2 * half, 2 * half)))
        left, right = (_unit(rng.normal(size=(codes, half))) for _ in range(2))
        probe = _unit(rng.normal(size=(4096, 2 * half)))
        near = probe[:, :half] @ left.T, probe[:, half:] @ right.T
        some = rng.integers(0, codes, (2, 256))
        bar = np.quantile(near[0][:, some[0]] + near[1][:, some[1]], 1 - share)
        bank.append((turn, left, right, float(bar)))
    return bank


def decode(vectors: np.ndarray, bank: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every filter direction that a vector exceeds, in order."""
    rows, found, first = [], [], 0
    for turn, left, right, bar in bank:
        half = left.shape[1]
        turned = np.pad(vectors, ((0, 0), (0, 2 * half - vectors.shape[1]))) @ turn
        one, two = turned[:, :half] @ left.T, turned[:, half:] @ right.T
        # Only these words of the first half can reach the bar with any of the second.
        row, word = np.nonzero(one + two.max(axis=1, keepdims=True) > bar)
        at, other = np.nonzero(two[row] > (bar - one[row, word])[:, None])
        rows.append(row[at])
        found.append(first + word[at] * len(right) + other)
        first += len(left) * len(right)
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, rows))
    return rows[order], found[order].astype(np.int32)


def _listed(batches, bank):
    for batch in batches:
        good, values = matrix(batch.column("embedding"))
        for first in range(0, len(good), 1024):
            part = slice(first, first + 1024)
            rows, found = decode(_unit(values[part]), bank)
            cuts = np.searchsorted(rows, np.arange(len(good[part]) + 1))
            lists = [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            raw = [v.tobytes() for v in values[part]]
            own = batch.take(pa.array(good[part][rows]))
            yield pa.RecordBatch.from_arrays(
                [own.column("label"), pa.array(found), own.column("vec_id"), own.column("copies"),
                 pa.array([lists[r] for r in rows], pa.binary()),
                 pa.array([raw[r] for r in rows], pa.binary())],
                ["label", "filter", "vec_id", "copies", "filters", "vector"])


def _links(group: pa.Table, least: float) -> pa.Table:
    """Links within a block, or between its two blocks, of one filter direction.

    A pair is counted at the first direction that it shares, and connects everywhere.
    """
    ids, copies = ids_of(group.column("vec_id")), np.asarray(group.column("copies"))
    side, here = np.asarray(group.column("side")), group.column("filter")[0].as_py()
    vectors = _unit(np.stack([np.frombuffer(v) for v in group.column("vector").to_pylist()]))
    lists = [np.frombuffer(x, np.int32) for x in group.column("filters").to_pylist()]
    earlier = np.full((len(ids), max(map(len, lists))), -1, np.int32)
    for k, one in enumerate(lists):
        one = one[one < here]
        earlier[k, :len(one)] = one
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= least - 1e-9, 1))
    if side.min() != side.max():
        apart = side[a] != side[b]
        a, b = a[apart], b[apart]
    links, kept = np.zeros(len(ids), np.int64), []
    for first in range(0, len(a), PAIRS):
        i, j = a[first:first + PAIRS], b[first:first + PAIRS]
        near = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= least
        i, j = i[near], j[near]
        kept.append(np.stack([i, j]))
        new = np.ones(len(i), bool)
        for column in earlier.T:
            new &= ~((column[i, None] == earlier[j]) & (earlier[j] >= 0)).any(axis=1)
        np.add.at(links, i[new], copies[j[new]])
        np.add.at(links, j[new], copies[i[new]])
    root = np.arange(len(ids))
    if kept:
        i, j = np.concatenate(kept, axis=1)
        while True:
            before = root.copy()
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
            root = root[root]
            if (root == before).all():
                break
    told = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
    return pa.table({"vec_id": ids[told], "links": links[told], "root": ids[root[told]]})


def near_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``least``.

    Returns vec_id, n_links, component_id (the smallest vec_id reachable) and kept
    (the vector is that one) for every row.  Null labels, null, zero or empty vectors and those
    with null or non-finite components link with nothing.  A repeated row counts as
    another vector.  Further columns are not read.  Filters find pairs at the bar with a
    chance above 0.999 each.
    """
    parts = F.col("embedding")
    usable = (F.col("label").isNotNull() & (F.size(parts) > 0)
              & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf")))
              & F.exists(parts, lambda x: x != 0))
    keyed = embeddings.select("vec_id", "label", "embedding", F.when(F.coalesce(
        usable, F.lit(False)), F.struct(F.xxhash64("label", "embedding").alias("a"),
                                        F.xxhash64(F.lit(1), "embedding", "label").alias("b"))
    ).alias("key"))
    classes = stored(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding")))
    most = classes.groupBy("label").agg(F.count("*").alias("n"), F.max(
        F.size("embedding")).alias("width")).agg(F.max("n").alias("n"),
                                                 F.max("width").alias("width")).first()
    bank = filter_bank(most.width or 2, min(0.1, BUCKET / (most.n or 1)))
    listed = classes.repartition("key").mapInArrow(
        partial(_listed, bank=bank), "label int, filter int, vec_id long, copies long, "
        "filters binary, vector binary")
    full = stored(listed.groupBy("label", "filter").count().where(F.col("count") > BLOCK)
                  .select("label", "filter", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    met = (listed.join(full, ["label", "filter"], "left")
           .withColumn("side", F.pmod(F.xxhash64("vec_id"), blocks))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
           .groupBy("label", "filter", F.least("side", "other").alias("low"),
                    F.greatest("side", "other").alias("high"))
           .applyInArrow(lambda group: _links(group, least), "vec_id long, links long, root long"))
    met = stored(met)
    reached = components(met.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    known = (classes.select("key", "copies", F.col("vec_id").alias("id"))
             .join(met.groupBy(F.col("vec_id").alias("id")).agg(F.sum("links").alias("links")),
                   "id", "left").join(reached, "id", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    return join_hot(keyed.select("vec_id", "key"), known, "key", "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of all ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
