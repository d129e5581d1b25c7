"""Shared storage for intermediate tables, skew-safe joins and connected components."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALTS = 16
_MOST_BITS = 29  # of a bitmap's places, so 64 MB at most
_PIECE = 1 << 15  # bits in each piece that Spark puts together


def scratch(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint folder, which all executors share.

    Where no checkpoint folder is set, the warehouse folder takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        held = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = held.get() if held.isDefined() else spark.conf.get("spark.sql.warehouse.dir")
    return f"{root}/text-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write a table to shared storage and read it back, so that nothing recomputes it.

    The files outlive the executors that wrote them.
    """
    path = scratch(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bitmap(numbers: DataFrame, column: str) -> np.ndarray:
    """Bits at the places of all numbers, 32 for each but never more than a fixed size.

    :func:`holds` finds every number again, and some that are not there.
    """
    bits = min(max(numbers.count() * 32, _PIECE).bit_length(), _MOST_BITS)
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    pieces = (numbers.select(F.shiftright(place, 15).alias("piece"),
                             place.bitwiseAND(F.lit(_PIECE - 1)).alias("bit"))
              .groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits")))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in pieces.toLocalIterator():
        out[row.piece * _PIECE // 8:(row.piece + 1) * _PIECE // 8] = np.frombuffer(
            row.bits, np.uint8)
    return out


def holds(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the unsigned numbers may be in a :func:`bitmap`."""
    place = numbers & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def join_hot(many: DataFrame, one: DataFrame, key: str, spread: str,
             how: str = "inner") -> DataFrame:
    """Join rows to a table with one row per key, where a key may hold a third of all rows.

    Each key's rows are dealt over SALTS groups by the ``spread`` column.
    """
    salted = one.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = many.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, [key, "_salt"], how).drop("_salt")


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id that has a link.

    A node may have a third of all links; adaptive execution splits such a join.

    ``links`` has the long columns a and b.  Returns id and component_id.  Alternates
    the large-star and small-star steps: every node points its neighbours at the
    smallest one, until each component is a star.  Work grows with the links alone.
    """
    tidy = links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                        F.least("a", "b").alias("v")).distinct()
    edges, before = stored(tidy), None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stored(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")).distinct())
        edges = stored(small)
        sign = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                         F.sum(F.shiftright(F.xxhash64("v", "u"), 24))).first()
        if sign == before:
            break
        before = sign
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select("v", "v").distinct())
