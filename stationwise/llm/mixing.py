"""Mixing sources to target weights over a tree of domains, languages and sources.

The token budget is handed down the tree by weight.  What a branch can't supply goes to its
siblings first and only then, through the parent, to other branches.  A leaf supplies whole
seeded passes over its documents and the first tokens of one more pass.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.llm.shared import stored

LEVELS = ("domain", "lang", "source")
ORDER_BITS, STEP_BITS = 30, 10
CRAWLED = tuple(f"src{k}" for k in range(10))
WEIGHTS = {("crawl",): 0.6, ("curated",): 0.4, ("en",): 0.5, ("de",): 0.2, ("fr",): 0.2,
           ("es",): 0.1}


def share_out(amount: float, weights: list[float], most: list[float]) -> list[float]:
    """Split an amount by weight; what one part can't take goes to the others by weight."""
    got, open_ = [0.0] * len(most), [k for k, w in enumerate(weights) if w > 0 and most[k] > 0]
    while open_ and amount > 1e-9:
        total = sum(weights[k] for k in open_)
        full = [k for k in open_ if most[k] - got[k] <= amount * weights[k] / total]
        if not full:
            for k in open_:
                got[k] += amount * weights[k] / total
            break
        for k in full:
            amount -= most[k] - got[k]
            got[k] = most[k]
        open_ = [k for k in open_ if k not in full]
    return got


def leaf_budgets(supply: dict[tuple, float], amount: float, weights: dict[tuple, float],
                 depth: int = 0) -> dict[tuple, float]:
    """Budget of every leaf (a path of names) under ``supply``.

    ``weights`` holds a branch's weight among its siblings under its whole path or its
    last name alone, else 1.
    """
    if not supply or depth == len(next(iter(supply))):
        return {path: min(amount, most) for path, most in supply.items()}
    branches: dict[tuple, dict] = {}
    for path, most in supply.items():
        branches.setdefault(path[:depth + 1], {})[path] = most
    names = sorted(branches, key=str)
    parts = share_out(amount, [weights.get(n, weights.get(n[-1:], 1.0)) for n in names],
                      [sum(branches[n].values()) for n in names])
    out = {}
    for name, part in zip(names, parts, strict=True):
        out |= leaf_budgets(branches[name], part, weights, depth + 1)
    return out


def mix_sources(documents: DataFrame, levels: dict[str, Column], weights: dict[tuple, float],
                share: float = 0.5, passes: int = 4, seed: int = 0) -> DataFrame:
    """Select documents so that their tokens follow the weights.

    ``levels`` are the tree's columns from the top; the tree's leaves must be few enough to list.
    The budget is ``share`` of all tokens (words between white space).  A leaf gives at most
    ``passes`` times its tokens.  Returns the rows of ``documents`` with all columns and
    ``epoch``, the number of the pass (replacing a column of that name).  Null names are branches
    of their own.  Null and empty texts have no tokens and go with their neighbours in the
    order.  Rows that repeat a doc_id are taken or left together.
    """
    path = F.to_json(F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()]))
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))

    def order(doc: Column, epoch: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(doc, epoch, F.lit(seed)), 64 - ORDER_BITS)

    narrow = stored(documents.select(key.alias("id"), path.alias("leaf"), words.alias("n")))
    supply = {row.leaf: row.n for row in narrow.groupBy("leaf").agg(F.sum("n").alias("n")).collect()}
    tuples = {leaf: tuple(json.loads(leaf)) for leaf in supply}
    budgets = leaf_budgets({tuples[leaf]: passes * n for leaf, n in supply.items()},
                           share * sum(supply.values()), weights)
    spark = documents.sparkSession
    # Per leaf: whole passes, then the place in the seeded order where the last one stops.
    stops = {leaf: {"whole": int(budgets[tuples[leaf]] // n) if n else 0, "low": 0,
                    "rest": int(budgets[tuples[leaf]] % n) if n else 0}
             for leaf, n in supply.items()}

    def table():
        return F.broadcast(spark.createDataFrame(  # a row per leaf, as few as the tree has
            [(leaf, s["whole"], s["low"], s["rest"]) for leaf, s in stops.items()],
            "leaf string, whole int, low long, rest long"))

    for bits in range(ORDER_BITS - STEP_BITS, -1, -STEP_BITS):
        place = F.shiftright(order(F.col("id"), "whole") - F.col("low"), bits)
        bins = (narrow.join(table(), "leaf").withColumn("bin", place)
                .where(F.col("bin").between(0, (1 << STEP_BITS) - 1))
                .groupBy("leaf", "rest", "bin").agg(F.sum("n").alias("n")))
        run = F.sum("n").over(Window.partitionBy("leaf").orderBy("bin"))
        past = bins.withColumn("to", run).where("to > rest").groupBy("leaf").agg(
            F.min(F.struct("bin", (F.col("to") - F.col("n")).alias("before"))).alias("at"))
        found = {row.leaf: row["at"] for row in past.collect()}
        for leaf, stop in stops.items():
            if leaf in found:
                stop["low"] += found[leaf].bin << bits
                stop["rest"] -= found[leaf].before
            elif supply[leaf] == 0:
                stop["low"] = 1 << ORDER_BITS  # a leaf without tokens costs nothing
    # Documents at the very same place go by id.
    tied = narrow.join(table(), "leaf").where(order(F.col("id"), "whole") == F.col("low")).groupBy(
        "leaf", "rest", "id").agg(F.sum("n").alias("n"))
    run = F.sum("n").over(Window.partitionBy("leaf").orderBy("id"))
    last = {row.leaf: row.id for row in tied.withColumn("to", run).where("to <= rest").groupBy(
        "leaf").agg(F.max("id").alias("id")).collect()}
    ends = F.broadcast(spark.createDataFrame(
        [(leaf, s["whole"], s["low"], last.get(leaf, -(1 << 63))) for leaf, s in stops.items()],
        "_leaf string, _whole int, _low long, _last long"))
    place = order(key, "_whole")
    extra = (place < F.col("_low")) | ((place == F.col("_low")) & (key <= F.col("_last")))
    epochs = F.col("_whole") + extra.cast("int")
    return (documents.withColumn("_leaf", path).join(ends, "_leaf").where(epochs > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
            .drop("_leaf", "_whole", "_low", "_last"))


def source_tree() -> dict[str, Column]:
    """Domain, language and source of ``documents``."""
    domain = F.when(F.col("source").isin(*CRAWLED), "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture drawn from all ``documents``: one row per document and pass."""
    tree = source_tree()
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), tree, WEIGHTS).select(
        "doc_id", *[c.alias(name) for name, c in tree.items()], "epoch", "n_chars")
