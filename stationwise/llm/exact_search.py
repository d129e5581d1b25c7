"""Exact nearest vectors by integer inner product, found through score histograms.

Every query meets every vector in blocks.  A round counts each query's scores in bins
over all blocks, finds the bin with the k-th best score and looks only into that bin
in the next round, until the bin is one score wide.  A last pass keeps the scores from there
on and breaks ties by the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.llm.shared import stored
from stationwise.llm.textblocks import ids_of
from stationwise.llm.vectors import matrix

BINS = 1024
BLOCK = 8192  # vectors that meet at once
LIMIT = float(1 << 59)


def _packed(batches):
    """Vectors as rounded integers, one row each: id and components."""
    for batch in batches:
        good, values = matrix(batch.column("embedding"))
        values = np.clip(np.floor(256 * values), -LIMIT, LIMIT)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids_of(batch.column("vec_id"))[good]),
             pa.array([row.tobytes() for row in values], pa.binary()),
             pa.array(np.sqrt((values * values).sum(axis=1)))], ["vec_id", "whole", "norm"])


def _unpack(column) -> np.ndarray:
    rows = [np.frombuffer(x) for x in column.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 2 ** 59 are cut to it."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    if most < 1 << 53:
        kind = np.float32 if most < 1 << 24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = a.astype(np.int64).astype(object) @ b.astype(np.int64).astype(object).T
    return np.clip(whole, -(1 << 59), 1 << 59).astype(np.int64)


def _meet(queries: pa.Table, vectors: pa.Table):
    """Scores of a few queries at a time against one block, own vectors masked out."""
    order = np.argsort(ids_of(vectors.column("vec_id")), kind="stable")
    ids = ids_of(vectors.column("vec_id"))[order]
    block = _unpack(vectors.column("whole"))[order]
    asked = ids_of(queries.column("query_id"))
    wanted = _unpack(queries.column("whole"))
    for first in range(0, len(asked), 128):
        part = slice(first, first + 128)
        yield part, asked[part], ids, inner_products(wanted[part], block), (
            asked[part][:, None] != ids[None, :])


def _histograms(k: int):
    def count(_, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        low, width = (np.asarray(queries.column(c)) for c in ("low", "width"))
        for part, asked, _ids, scores, other in _meet(queries, vectors):
            bins = (scores - low[part][:, None]) // width[part][:, None]
            rows, cols = np.nonzero(other & (bins >= 0) & (bins < BINS))
            seen = np.bincount(rows * BINS + bins[rows, cols], minlength=len(asked) * BINS
                               ).reshape(-1, BINS)
            above = np.cumsum(seen[:, ::-1], axis=1)[:, ::-1] - seen
            # Bins below this block's own k-th score can't hold the k-th of all.
            q, b = np.nonzero((seen > 0) & (above < k))
            found.append(np.stack([asked[q], b, seen[q, b]]))
        ids, bins, counts = np.concatenate(found, axis=1)
        return pa.table({"query_id": ids, "bin": bins, "n": counts})
    return count


def _best(k: int):
    def pick(_, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        low = np.asarray(queries.column("low"))
        for part, asked, ids, scores, other in _meet(queries, vectors):
            rows, cols = np.nonzero(other & (scores >= low[part][:, None]))
            order = np.lexsort((cols, -scores[rows, cols], rows))
            rows, cols = rows[order], cols[order]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            rows, cols = rows[rank < k], cols[rank < k]
            found.append(np.stack([asked[rows], ids[cols], scores[rows, cols]]))
        query, vec, score = np.concatenate(found, axis=1)
        return pa.table({"query_id": query, "vec_id": vec, "score": score})
    return pick


def top_matches(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k best other vectors of each query, a row whose vec_id ``every`` divides.

    Components count as floor(256 x).  Returns query_id, rank, vec_id and score; fewer than k
    rows where fewer vectors exist.  Null vectors and those with null or non-finite components
    take no part; vectors of other lengths are compared over the shared components.  Rows
    with the query's own id aren't its matches.  A repeated row asks once, but each of its
    copies can be a match.  Further columns are not read.
    """
    whole = stored(embeddings.select("vec_id", "embedding").where("vec_id is not null")
                   .mapInArrow(_packed, "vec_id long, whole binary, norm double"))
    sizes = whole.agg(F.count("*").alias("n"), F.max("norm").alias("norm"),
                      F.count_if(F.col("vec_id") % every == 0).alias("asked")).first()
    blocks = max(12, -(-sizes.n // BLOCK))
    asked_blocks = -(-sizes.asked // BLOCK) or 1

    def block(column: str, count: int):
        return F.pmod(F.xxhash64(column), F.lit(count))

    def all_of(count: int):
        return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))

    vectors = whole.select("vec_id", "whole", block("vec_id", blocks).alias("b"),
                           all_of(asked_blocks).alias("q")).groupBy("b", "q")
    reach = int(min((sizes.norm or 0.0) ** 2 * 1.001 + 1, LIMIT))
    width = 1  # a power of BINS, so that a bin is cut into whole bins
    while width * BINS <= 2 * reach:
        width *= BINS
    queries = whole.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("query_id"), "whole", F.lit(-reach).cast("long").alias("low"),
        F.lit(width).cast("long").alias("width"), F.lit(0).cast("long").alias("above")).distinct()

    def dealt(table: DataFrame):
        return table.select("*", block("query_id", asked_blocks).alias("q"),
                            all_of(blocks).alias("b")).groupBy("b", "q")

    while True:
        counts = (dealt(queries).cogroup(vectors)
                  .applyInArrow(_histograms(k), "query_id long, bin long, n long")
                  .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = (counts.withColumn("down_to", F.sum("n").over(down))
                   .join(queries.select("query_id", "above"), "query_id")
                   .where(F.col("above") + F.col("down_to") >= k)
                   .groupBy("query_id").agg(F.max(F.struct(
                       "bin", (F.col("down_to") - F.col("n")).alias("before"))).alias("at")))
        # A query with fewer than k matches keeps its lower end and so takes them all.
        queries = stored(queries.join(reached, "query_id", "left").select(
            "query_id", "whole",
            (F.col("low") + F.coalesce("at.bin", F.lit(0)) * F.col("width")).alias("low"),
            F.lit(max(1, width // BINS)).cast("long").alias("width"),
            (F.col("above") + F.coalesce("at.before", F.lit(0))).alias("above")))
        if width == 1:
            break
        width //= BINS
    best = dealt(queries).cogroup(vectors).applyInArrow(
        _best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings``."""
    return top_matches(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
