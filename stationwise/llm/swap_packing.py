"""Packing documents into as few sequences as possible by local search.

A first packing is improved by moving a document, exchanging one for one or two for one
between bins that aren't full.  Every step makes the fuller bin fuller, so the sum of squared
fills grows until the lightest bin is empty or no step is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.shared import stored
from stationwise.llm.textblocks import slices
from stationwise.llm.tokens import encode, tokenizer_path

CAPACITY = 4096
GROUP = 2048  # pieces packed together
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def first_packing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items by falling size, each into the fullest bin that still takes it."""
    bins, with_gap, gaps = [], {}, 0  # gaps: bit g is set where a bin has room g
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        fitting = gaps >> sizes[item]
        gap = (fitting & -fitting).bit_length() - 1 + sizes[item] if fitting else capacity
        if fitting:
            chosen = with_gap[gap].pop()
            if not with_gap[gap]:
                gaps ^= 1 << gap
        else:
            chosen = len(bins)
            bins.append([])
        bins[chosen].append(item)
        left = gap - sizes[item]
        with_gap.setdefault(left, []).append(chosen)
        gaps |= 1 << left
    return bins


def _step(donor: list[int], taker: list[int], gap: int, sizes: list[int]):
    """The exchange that fills the taker most: items that leave either bin, or None."""
    best, found = 0, None
    donor = sorted(donor, key=sizes.__getitem__)
    rising = [sizes[x] for x in donor]
    for a, x in enumerate(donor):
        if best < sizes[x] <= gap:
            best, found = sizes[x], ([x], [])
        for y in taker:
            if best < sizes[x] - sizes[y] <= gap:
                best, found = sizes[x] - sizes[y], ([x], [y])
            b = bisect_right(rising, gap - sizes[x] + sizes[y]) - 1  # the largest that fits beside x
            b -= b == a
            if b >= 0 and best < sizes[x] + rising[b] - sizes[y]:
                best, found = sizes[x] + rising[b] - sizes[y], ([x, donor[b]], [y])
        if best == gap:
            break
    return found


def empty_bins(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Empty the lightest bins into the gaps of the others, as far as steps allow."""
    fill = [sum(sizes[x] for x in items) for items in bins]
    while len(bins) > 1:
        low = min(range(len(bins)), key=fill.__getitem__)
        room = sum(capacity - f for f in fill) - (capacity - fill[low])
        if room < fill[low]:
            break  # no arrangement saves a bin
        moved = True
        while moved and bins[low]:
            moved = False
            for k in sorted(range(len(bins)), key=lambda k: fill[k]):
                gap = capacity - fill[k]
                if k == low or not gap or fill[k] < fill[low]:
                    continue
                if step := _step(bins[low], bins[k], gap, sizes):
                    given, taken = step
                    bins[low] = [x for x in bins[low] if x not in given] + taken
                    bins[k] = [x for x in bins[k] if x not in taken] + given
                    change = sum(sizes[x] for x in given) - sum(sizes[x] for x in taken)
                    fill[low] -= change
                    fill[k] += change
                    moved = True
                    if not bins[low]:
                        break
        if bins[low]:
            break
        del bins[low], fill[low]
    return bins


def _pieces(batches, path: str, capacity: int):
    number = TaskContext.get().partitionId() << 40  # of the next piece; rows may share a doc_id
    for batch in batches:
        for part in slices(batch):
            rows = []
            for doc, ids in zip(part.column("doc_id").to_pylist(),
                                encode(part.column("text"), path), strict=True):
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.arange(number, number + len(rows)))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "number"])
            number += len(rows)


def _packed(group: pa.Table, level: int, capacity: int) -> pa.Table:
    group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending"),
                           ("number", "ascending")])
    sizes = group.column("length").to_pylist()
    bins = empty_bins(first_packing(sizes, capacity), sizes, capacity)
    first = (level << 60) + (group.column("dealt")[0].as_py() << 12)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    light = np.zeros(len(sizes), bool)
    for k, items in enumerate(bins):
        own = np.array([sizes[x] for x in items])
        sequence[items] = first + k
        offset[items] = np.cumsum(own) - own
        light[items] = own.sum() < 0.97 * capacity
    return group.drop_columns(["dealt"]).append_column("sequence_id", pa.array(sequence)).append_column(
        "offset", pa.array(offset)).append_column("light", pa.array(light))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document's ids end with id 1; only longer ones are cut, into full pieces and a rest.  Null
    and empty texts are that one id.  Returns a row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset.  Repeated rows are packed each.  Pieces are packed in
    groups of about 2048; what then lies in bins that aren't nearly full is packed once more
    across groups.  Further columns are not read.
    """
    pieces = stored(documents.select("doc_id", "text").mapInArrow(
        partial(_pieces, path=tokenizer, capacity=capacity), PIECE_COLUMNS + ", number long"))

    def packed(table: DataFrame, level: int) -> DataFrame:
        groups = -(-table.count() // GROUP) or 1
        return stored(table.withColumn("dealt", F.pmod(
            F.xxhash64("number", F.lit(level)), F.lit(groups))).groupBy("dealt").applyInArrow(
            lambda group: _packed(group, level, capacity),
            PIECE_COLUMNS + ", number long, sequence_id long, offset long, light boolean"))

    once = packed(pieces, 0)
    again = packed(once.where("light").select(pieces.columns), 1)
    return once.where("not light").union(again).drop("light", "number")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
                     ) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          tokenizer_path(tokenizer_dir))
