"""Near-duplicate documents by the overlap of their word shingles.

A sketch has COORDINATES bins.  In each round every shingle is hashed into one bin, which keeps
its smallest value; rounds go on until no bin is empty, so short documents get full sketches
too and the estimate is as concentrated as with independent hashes.  Bands of bins propose
pairs; sketches rule out the hopeless ones; the shingle sets decide.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.shared import bitmap, components, holds, stored
from stationwise.llm.textblocks import ids_of, mix, slices, word_hashes

BANDS, ROWS = 32, 5
COORDINATES = BANDS * ROWS
# An estimate at or under this share has a true similarity of 0.8 with a chance below 1e-9.
HOPELESS = 0.6
BLOCK = 1024  # documents of a crowded band that meet others at once
_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_STEP = np.uint64(0x9FB21C651E98DF25)
_DOC_BITS = 20


def shingles(column, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``length`` words; a shorter text is one run."""
    rows, hashes = word_hashes(column)
    joined = hashes.copy()
    whole = np.zeros(len(rows), bool)
    for k in range(1, length):
        same = rows[k:] == rows[:-k]
        joined[:-k][same] = mix(joined[:-k][same] * _STEP + hashes[k:][same])
    if len(rows) >= length:
        whole[:len(rows) - length + 1] = rows[length - 1:] == rows[:len(rows) - length + 1]
    whole[1:] |= rows[1:] != rows[:-1]
    whole[:1] = True
    return rows[whole], joined[whole]


def sketch(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Full sketches of ``count`` sets given as (row, element) pairs; empty sets stay blank."""
    blank = np.iinfo(np.uint64).max
    out = np.full(count * COORDINATES, blank, np.uint64)
    low = np.uint64((1 << 40) - 1)
    for turn in range(2 * COORDINATES):
        value = mix(hashes ^ _SEEDS[turn])
        if turn < COORDINATES:
            place = ((value >> np.uint64(40)) * np.uint64(COORDINATES)) >> np.uint64(24)
        else:  # a few elements may miss a bin for long: now each bin takes them all
            place = np.uint64(turn - COORDINATES)
        np.minimum.at(out, rows * COORDINATES + np.int64(1) * place.astype(np.int64),
                      (np.uint64(turn) << np.uint64(40)) | (value & low))
        open_ = (out.reshape(count, COORDINATES) == blank).any(axis=1)[rows]
        rows, hashes = rows[open_], hashes[open_]
        if not len(rows):
            break
    return out.reshape(count, COORDINATES)


def _distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs in order of their rows."""
    leading = (rows.astype(np.uint64) << np.uint64(64 - _DOC_BITS)) | (hashes >> np.uint64(_DOC_BITS))
    order = np.argsort(leading)
    leading, whole = leading[order], hashes[order]
    new = np.diff(leading, prepend=~leading[:1]) != 0
    if (whole[1:] != whole[:-1])[~new[1:]].any():  # hashes that differ in their last bits alone
        order = np.lexsort((hashes, rows))
        whole = hashes[order]
        new = (np.diff(whole, prepend=~whole[:1]) != 0) | (np.diff(rows[order], prepend=-1) != 0)
    return rows[order][new], whole[new]


def _profiles(batches, length: int):
    """Per document: set size, a key that equal sets share, band hashes, short sketch."""
    for batch in batches:
        for part in slices(batch):
            count = part.num_rows
            rows, hashes = shingles(part.column("text"), length)
            rows, hashes = _distinct(rows, hashes)
            cuts = np.searchsorted(rows, np.arange(count + 1))
            sums = np.zeros((2, len(rows) + 1), np.uint64)
            np.cumsum(hashes, out=sums[0, 1:])
            np.cumsum(mix(hashes), out=sums[1, 1:])
            equal = (sums[:, cuts[1:]] - sums[:, cuts[:-1]]).astype(np.int64)
            drawn = sketch(rows, hashes, count)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (count, 1))
            for k in range(ROWS):
                bands = mix(bands * _STEP + drawn[:, k::ROWS])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(cuts)), pa.array(equal[0]),
                 pa.array(equal[1]), pa.ListArray.from_arrays(
                     pa.array(np.arange(0, count * BANDS + 1, BANDS, dtype=np.int32)),
                     pa.array(bands.astype(np.int64).ravel())),
                 pa.array([row.tobytes() for row in drawn.astype(np.uint8)], pa.binary())],
                ["doc_id", "n_shingles", "key_a", "key_b", "bands", "sketch"])


def _fold(ids: np.ndarray) -> np.ndarray:
    """Ids with their higher bits mixed into the lower ones, as :func:`_folded` does."""
    ids = ids.astype(np.uint64)
    return ids ^ (ids >> np.uint64(21)) ^ (ids >> np.uint64(42))


def _folded(name: str) -> Column:
    ids = F.col(name)
    return ids.bitwiseXOR(F.shiftrightunsigned(ids, 21)).bitwiseXOR(F.shiftrightunsigned(ids, 42))


def _sets(batches, length: int, wanted):
    for batch in batches:
        batch = batch.filter(pa.array(holds(wanted.value, _fold(ids_of(batch.column("doc_id"))))))
        for part in slices(batch):
            rows, hashes = shingles(part.column("text"), length)
            cuts = np.searchsorted(rows, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([np.unique(hashes[a:b]).tobytes() for a, b in zip(
                    cuts, cuts[1:], strict=False)], pa.binary())], ["doc_id", "elements"])


def _hopeful(batches):
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(
            -1, COORDINATES) for c in ("sketch_a", "sketch_b"))
        good = (one == two).mean(axis=1) > HOPELESS
        yield batch.select(["a", "b"]).filter(pa.array(good))


def _similar(batches, percent: int):
    for batch in batches:
        good = []
        for one, two in zip(*(batch.column(c).to_pylist() for c in ("set_a", "set_b")),
                            strict=True):
            total = (len(one) + len(two)) // 8
            union = len(np.unique(np.frombuffer(one + two, np.uint64)))
            good.append(100 * (total - union) >= percent * union)
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _joining(new: pa.Table, others: pa.Table, percent: int) -> pa.Table:
    """Links between a band's documents of different components; only links are put out."""
    none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    if not new.num_rows or not others.num_rows:
        return none
    sets = [np.frombuffer(x, np.uint64) for x in others.column("elements").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    known, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    ids, own = (np.asarray(others.column(c)) for c in ("doc_id", "own"))
    found = []
    for doc, group, elements in zip(*(new.column(c).to_pylist() for c in (
            "doc_id", "own", "elements")), strict=True):
        mine = np.frombuffer(elements, np.uint64)
        has = np.isin(known, mine, assume_unique=True).astype(np.int32)
        common = np.add.reduceat(has[place], starts)
        near = (100 * common >= percent * (len(mine) + sizes - common)) & (own != group)
        found += [(min(doc, x), max(doc, x)) for x in ids[near].tolist()]
    if not found:
        return none
    a, b = zip(*set(found), strict=True)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _with_both(pairs: DataFrame, table: DataFrame, column: str, name: str) -> DataFrame:
    for end in "ab":
        pairs = pairs.join(table.select(F.col("doc_id").alias(end),
                                        F.col(column).alias(f"{name}_{end}")), end)
    return pairs.select("a", "b", f"{name}_a", f"{name}_b")


def near_documents(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``length``-word shingles overlap by ``percent``.

    Words are parted by ASCII white space, with A-Z lower-cased.  A text with fewer words is one
    shingle.  Null and blank texts have no shingle and link with nothing.  Returns for every row
    doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept
    (it is that one).  Rows that repeat a doc_id count as copies.  Further columns are not read.
    Two documents at the bar share a band with a chance above 0.99999.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = stored(texts.mapInArrow(
        partial(_profiles, length=length), "doc_id long, n_shingles long, key_a long, key_b long, "
        "bands array<long>, sketch binary").withColumn("key", F.struct("key_a", "key_b"))
        .drop("key_a", "key_b"))
    filled = profile.where("n_shingles > 0 and doc_id is not null")
    firsts = stored(filled.groupBy("key").agg(F.min("doc_id").alias("first")))
    alone = stored(filled.join(firsts, (filled.key == firsts.key) & (filled.doc_id == F.col("first")),
                               "left_semi").select("doc_id", "bands", "sketch")
                   .dropDuplicates(["doc_id"]))

    banded = alone.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("doc_id").alias("center"),
                                               F.count("*").alias("n")).where("n > 1"))
    members = stored(banded.join(shared, "band"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        """Shingle sets of the documents in ``wanted`` and few others; texts are read again.

        A bitmap of fixed size tells them, so that no text is shuffled.
        """
        ids = wanted.distinct().select(_folded("doc_id").alias("id"))
        bits = documents.sparkSession.sparkContext.broadcast(bitmap(ids, "id"))
        return stored(texts.mapInArrow(partial(_sets, length=length, wanted=bits),
                                       "doc_id long, elements binary").dropDuplicates(["doc_id"]))

    # First, every member of a band meets the smallest one.
    pairs = members.where("doc_id <> center").select(
        F.col("center").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = stored(_with_both(pairs, alone, "sketch", "sketch").mapInArrow(
        _hopeful, "a long, b long"))
    sets = sets_of(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")))
    links = stored(_with_both(likely, sets, "elements", "set").mapInArrow(
        partial(_similar, percent=percent), "a long, b long"))
    reached = stored(components(links))
    # Then, those that this left outside the smallest one's component meet all the others.  They
    # meet in blocks that put out links alone, so crowded bands make no flood of pairs.
    ids = reached.select(F.col("id").alias("doc_id"), F.col("component_id").alias("own"))
    at = (members.where("n > 2").join(ids, "doc_id", "left")
          .join(ids.toDF("center", "main"), "center", "left").where("doc_id <> center")
          .select("band", "doc_id", F.coalesce("own", "doc_id").alias("own"),
                  F.coalesce("main", "center").alias("main"),
                  F.ceil(F.col("n") / BLOCK).alias("blocks")))
    at = stored(at)
    left = at.where("own <> main")
    at = at.join(left.select("band").distinct(), "band", "left_semi")
    sets = sets_of(at.select("doc_id"))
    columns = ["doc_id", "own", "elements", "band", "block"]
    others = at.join(sets, "doc_id").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")).select(columns)
    new = left.join(sets, "doc_id").withColumn("block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("blocks") - 1))).select(columns).toDF(*columns)
    more = stored(new.groupBy("band", "block").cogroup(others.groupBy("band", "block")).applyInArrow(
        lambda mine, theirs: _joining(mine, theirs, percent), "a long, b long").distinct())
    if not more.isEmpty():
        reached = stored(components(links.union(more)))
    classes = firsts.join(reached, F.col("first") == F.col("id"), "left").select(
        "key", F.coalesce("component_id", "first").alias("component_id"))
    found = profile.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key"))
                           .alias("key")).join(classes, "key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` on two-word shingles."""
    return near_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), length=2)
