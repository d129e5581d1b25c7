"""Packed token-id matrices for training, by best-fit decreasing.

Each task packs the documents that it reads, a few million tokens at a time, so token ids
never cross the network.  A segment tree over the bins' free room finds the tightest bin.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stationwise.llm.textblocks import slices
from stationwise.llm.tokens import encode, tokenizer_path

CAPACITY = 4096
BUFFER = 4_000_000  # tokens packed at once


class RoomTree:
    """Segment tree over free room: finds the least room that still takes a size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def tightest(self, size: int) -> int | None:
        node = self.leaves + size
        if self.count[node]:
            return size
        while node > 1:  # up to the first subtree on the right that has a bin
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers; items by falling size, each into the tightest bin."""
    tree, with_room, bins = RoomTree(capacity), {}, []
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        room = tree.tightest(sizes[item])
        if room is None:
            room, chosen = capacity, len(bins)
            bins.append([])
        else:
            chosen = with_room[room].pop()
            tree.add(room, -1)
        bins[chosen].append(item)
        left = room - sizes[item]
        with_room.setdefault(left, []).append(chosen)
        tree.add(left, 1)
    return bins


SCHEMA = ("sequence_id long, n_tokens int, token_ids binary, segment_ends array<int>, "
          "position_resets array<int>, doc_ids array<long>, doc_starts array<long>")


def _matrices(batches, path: str, capacity: int):
    held: list[tuple] = []
    waiting, made = 0, TaskContext.get().partitionId() << 32

    def packed(last: bool):
        nonlocal held, made, waiting
        bins = best_fit([len(ids) // 4 for _, _, ids in held], capacity)
        rows, kept = [], []
        for items in bins:
            parts = [held[k] for k in items]
            ends = np.cumsum([len(ids) // 4 for _, _, ids in parts])
            if not last and ends[-1] < 0.99 * capacity:
                kept += parts  # packed again with the next documents
                continue
            rows.append((made, int(ends[-1]), b"".join(ids for _, _, ids in parts).ljust(
                4 * capacity, b"\0"), ends.tolist(), [0, *ends[:-1].tolist()],
                [doc for doc, _, _ in parts], [start for _, start, _ in parts]))
            made += 1
        held, waiting = kept, sum(len(ids) // 4 for _, _, ids in kept)
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                 pa.list_(pa.int64()), pa.list_(pa.int64()))
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for first in range(0, len(rows), 512):
            columns = zip(*rows[first:first + 512], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for part in slices(batch):
            for doc, ids in zip(part.column("doc_id").to_pylist(),
                                encode(part.column("text"), path), strict=True):
                held += [(doc, at // 4, ids[at:at + 4 * capacity])
                         for at in range(0, len(ids), 4 * capacity)]
                waiting += len(ids) // 4
            if waiting >= BUFFER:
                yield from packed(last=False)
    yield from packed(last=True)


def token_matrices(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Fixed-length rows of token ids with the segments that they hold.

    token_ids are ``capacity`` little-endian 32-bit ids, zeros after the first n_tokens.
    segment_ends are cumulative lengths; positions restart at position_resets.  doc_ids
    and doc_starts name each segment's document and its first token there, so longer
    documents, cut every ``capacity`` tokens, can be put together again.  Null and empty
    texts are the closing id alone; repeated rows are packed each; no rows give no sequence.
    """
    return documents.select("doc_id", "text").mapInArrow(
        partial(_matrices, path=tokenizer, capacity=capacity), SCHEMA)


def document_matrices(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
                      ) -> DataFrame:
    """Token-id rows of 4096 for all ``documents``."""
    return token_matrices(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          tokenizer_path(tokenizer_dir))
