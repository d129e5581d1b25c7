"""Removal of byte strings that an earlier document already has.

A sorted list of all suffixes would show every repeated string, but most suffixes stand
alone.  So only anchored suffixes are sorted: each 50-byte window picks one of its 24-byte cores
by hash, and equal windows pick the same core.  The steps, each an exchange:

1. Cores that occur once are ruled out by their hashes.
2. The text around each remaining core becomes a suffix record.  Every block of documents sends
   its records as sorted, prefix-coded runs.
3. Runs are merged by a loser tree that knows how long a prefix two heads share and
   compares only what follows.  Neighbours with a common core show which windows are repeated.
4. The repeated bytes are cut out of each block's texts.

Equal records of a block travel once, and windows around very frequent cores are dealt out
by their whole text, so no passage burdens one task, however many documents have it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stationwise.llm.textblocks import flat, ids_of, mix, prefix_sums, span_hashes

LENGTH, CORE = 50, 24
REACH = LENGTH - CORE  # a core starts at most so far into its window
WIDTH = LENGTH + REACH + 2  # record: text from the core on, text before it, both lengths
BLOCK_BYTES, PART_BYTES = 1 << 20, 16 << 20
FREQUENT = 4096


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Core position, first window and number of windows of every anchor, in text order.

    Each window belongs to the core with the least hash in it, the leftmost among equals.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.astype(np.uint64)
    sums = prefix_sums(data, False)
    place = np.arange(len(data) - CORE + 1)
    cores = span_hashes(sums, place, place + CORE)
    least = (cores & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:len(data) - LENGTH + 1], least[REACH - 15:])
    own = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)
    long = np.flatnonzero(np.diff(at) >= LENGTH)
    inside[at[long]] += 1
    inside[at[long + 1] - LENGTH + 1] -= 1
    windows = np.flatnonzero(np.cumsum(inside)[:len(own)])
    new = np.flatnonzero(np.diff(own[windows], prepend=-1))
    core = own[windows[new]]
    return core, windows[new], np.diff(np.append(new, len(windows))), cores[core]


def _ordered(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A block's rows in a fixed order, its bytes and bounds."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block, *flat(block.column("text"))


def _core_hashes(block: pa.Table, parts: int) -> pa.Table:
    """The block's distinct cores for each part, with how often they occur (up to 255)."""
    _, data, at = _ordered(block)
    found, counts = np.unique(anchors(data, at)[3], return_counts=True)
    part = ((found >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(ends))
    short, counts = found[order].astype(np.uint32), np.minimum(counts[order], 255).astype(np.uint8)
    return pa.table({
        "part": pa.array(used, pa.int64()),
        "block": pa.array([block.column("block")[0].as_py()] * len(used), pa.int64()),
        "hashes": pa.array([short[ends[k]:ends[k + 1]].tobytes() for k in used], pa.binary()),
        "counts": pa.array([counts[ends[k]:ends[k + 1]].tobytes() for k in used], pa.binary())})


def _repeats(part: pa.Table, frequent: int) -> pa.Table:
    """For each core sent: 0 if it occurs once, 1 if repeated, 2 if very frequent."""
    sent = [np.frombuffer(x, np.uint32) for x in part.column("hashes").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint8) for x in part.column("counts").to_pylist()])
    found, which = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(which, counts, minlength=len(found))
    codes = ((total > 1).astype(np.uint8) + (total > frequent))[which].astype(np.uint8)
    ends = np.cumsum([len(x) for x in sent])
    return pa.table({"block": part.column("block"), "part": part.column("part"), "codes": pa.array(
        [codes[b - len(x):b].tobytes() for x, b in zip(sent, ends, strict=True)], pa.binary())})


def _records(data, core, first, windows) -> np.ndarray:
    """Suffix records as rows of bytes; the last byte is never zero."""
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    right = first + windows - 1 + LENGTH - core
    left = core - first
    out = np.zeros((len(core), WIDTH), np.uint8)
    for k in range(LENGTH):
        out[:, k] = padded[core + k] * (k < right)
    for k in range(REACH):
        out[:, LENGTH + k] = padded[np.minimum(first + k, core)] * (k < left)
    out[:, -2], out[:, -1] = left, right
    return out


RUN = "part long, block long, shared binary, tails binary, docs binary, starts binary, sizes binary"


def _runs(block: pa.Table, replies: pa.Table, parts: int) -> pa.Table:
    """The block's records for each part, sorted and prefix-coded.

    Rows without ``docs`` are spans already known to be repeats of this very block.
    """
    columns = [pa.array([], pa.int64())] * 2 + [pa.array([], pa.binary())] * 5
    names = ["part", "block", "shared", "tails", "docs", "starts", "sizes"]
    if not block.num_rows or not replies.num_rows:
        return pa.table(columns, names)
    block, data, at = _ordered(block)
    core, first, windows, hashes = anchors(data, at)
    found, which = np.unique(hashes, return_inverse=True)
    part = ((found >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    codes = np.zeros(len(found), np.uint8)
    codes[np.argsort(part, kind="stable")] = np.frombuffer(
        b"".join(replies.sort_by("part").column("codes").to_pylist()), np.uint8)
    code, part = codes[which], part[which]
    often = np.flatnonzero(code == 2)
    single = np.repeat(first[often], windows[often])
    single += np.arange(len(single)) - np.repeat(np.cumsum(windows[often]) - windows[often],
                                                 windows[often])
    kept = np.flatnonzero(code == 1)
    whole = span_hashes(prefix_sums(data, False), single, single + LENGTH)
    core, first, windows, part = (np.concatenate(x) for x in (
        (core[kept], single), (first[kept], single), (windows[kept], np.ones_like(single)),
        (part[kept], (mix(whole) % np.uint64(parts)).astype(np.int64))))
    if not len(core):
        return pa.table(columns, names)
    docs = ids_of(block.column("doc_id"))[np.searchsorted(at, first, "right") - 1]
    rows = _records(data, core, first, windows)
    order = np.lexsort((first, docs))
    order = order[np.argsort(rows[order].view(f"S{WIDTH}").ravel(), kind="stable")]
    order = order[np.argsort(part[order], kind="stable")]
    rows, docs, first, windows, part = (x[order] for x in (rows, docs, first, windows, part))
    new = np.concatenate([[True], part[1:] != part[:-1]])
    equal = np.concatenate([[False], (rows[1:] == rows[:-1]).all(axis=1)]) & ~new
    leader = docs[np.maximum.accumulate(np.where(equal, 0, np.arange(len(rows))))]
    repeated = docs > leader
    sizes = (windows + LENGTH - 1).astype(np.uint8)
    number = block.column("block")[0].as_py()
    out = [(number % parts, b"", b"", None, first[repeated].astype("<i4").tobytes(),
            sizes[repeated].tobytes())] if repeated.any() else []
    rows, docs, first, sizes, part = (x[~repeated] for x in (rows, docs, first, sizes, part))
    differ = np.ones((len(rows), WIDTH + 1), bool)
    differ[1:, :-1] = rows[1:] != rows[:-1]
    shared = differ.argmax(axis=1)
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    shared[cuts] = 0
    for a, b in zip(cuts, np.append(cuts[1:], len(rows)), strict=True):
        tails = rows[a:b][np.arange(WIDTH) >= shared[a:b, None]]
        out.append((int(part[a]), shared[a:b].astype(np.uint8).tobytes(),
                    pa.compress(tails.tobytes(), "zstd", asbytes=True),
                    docs[a:b].astype("<i8").tobytes(), first[a:b].astype("<i4").tobytes(),
                    sizes[a:b].tobytes()))
    columns = list(zip(*[(p, number, *rest) for p, *rest in out], strict=True))
    return pa.table([pa.array(c, t) for c, t in zip(
        columns, [pa.int64()] * 2 + [pa.binary()] * 5, strict=True)], names)


def decode_run(shared: bytes, tails: bytes) -> list[bytes]:
    """The records of a prefix-coded run."""
    tails = pa.decompress(tails, WIDTH * len(shared) - sum(shared), "zstd", asbytes=True)
    out, last, at = [], b"", 0
    for common in shared:
        end = at + WIDTH - common
        last = last[:common] + tails[at:end]
        out.append(last)
        at = end
    return out


def merge_runs(runs: list[tuple[list[bytes], bytes]]):
    """Merge sorted runs of equally long records; yields run, place and shared prefix.

    ``runs`` hold records and the prefix that each shares with the one before.  A node of the loser
    tree keeps the run that lost there and the prefix it shares with the winner.  Of two
    heads, the one that shares more with the last record put out is the smaller; only at a tie are
    bytes compared, from the shared prefix on.
    """
    count = len(runs)
    heads = [records[0] for records, _ in runs]
    places = [0] * count
    losers, prefix = [-1] * max(count, 2), [0] * max(count, 2)

    def play(run: int, common: int, first: bool) -> tuple[int, int]:
        node = (run + count) >> 1
        while node:
            other = losers[node]
            if other < 0 and first:
                losers[node], prefix[node] = run, common
                return -1, 0
            theirs = prefix[node]
            if common == theirs:
                if common >= 0:
                    a, b, k = heads[run], heads[other], common
                    if a[k:] == b[k:]:
                        prefix[node] = WIDTH
                    else:
                        while a[k] == b[k]:
                            k += 1
                        prefix[node] = k
                        if a[k] > b[k]:
                            losers[node], run = run, other
            elif common < theirs:
                losers[node], prefix[node], run, common = run, common, other, theirs
            node >>= 1
        return run, common

    winner = -1
    for run in range(count):
        found, common = play(run, 0, first=True)
        winner = found if found >= 0 else winner
    common = 0
    while common >= 0:
        place = places[winner]
        yield winner, place, common
        records, shared = runs[winner]
        place += 1
        places[winner] = place
        if place < len(records):
            heads[winner] = records[place]
            winner, common = play(winner, shared[place], first=False)
        else:
            winner, common = play(winner, -1, first=False)


def _resolve(group: list[tuple], found: list[list]) -> None:
    """Note the repeated spans among records with a common core.

    ``group`` has record, document, start, size, run and whether it equals the one before.
    """
    low = min(g[1] for g in group)
    if all(g[1] == low for g in group):
        return
    if all(g[5] for g in group[1:]):
        for _, doc, start, size, run, _ in group:
            if doc > low:
                found[run].append((start, size))
        return
    first: dict[bytes, int] = {}
    texts = []
    for record, doc, _, _, _, equal in group:
        if not equal:
            text = record[LENGTH:LENGTH + record[-2]] + record[:record[-1]]
            windows = [text[k:k + LENGTH] for k in range(len(text) - LENGTH + 1)]
        texts.append(windows)
        for window in windows:
            if first.get(window, doc) >= doc:
                first[window] = doc
    for (_, doc, start, _, run, _), windows in zip(group, texts, strict=True):
        begin = None
        for k, repeated in enumerate([*[first[window] < doc for window in windows], False]):
            if repeated and begin is None:
                begin = k
            elif not repeated and begin is not None:
                found[run].append((start + begin, k - begin + LENGTH - 1))
                begin = None


def _merged(part: pa.Table) -> pa.Table:
    """Repeated spans of each block, from all runs of one part."""
    rows = part.to_pylist()
    blocks, spans = [], []
    runs, values = [], []
    for row in rows:
        if row["docs"] is None:
            blocks.append(row["block"])
            spans.append((row["starts"], row["sizes"]))
        else:
            runs.append((decode_run(row["shared"], row["tails"]), row["shared"]))
            values.append((np.frombuffer(row["docs"], "<i8").tolist(), np.frombuffer(
                row["starts"], "<i4").tolist(), list(row["sizes"]), row["block"]))
    found: list[list] = [[] for _ in runs]
    group: list[tuple] = []
    if runs:
        for run, place, common in merge_runs(runs):
            if common < CORE and group:
                if len(group) > 1:
                    _resolve(group, found)
                group = []
            docs, starts, sizes, _ = values[run]
            group.append((runs[run][0][place], docs[place], starts[place], sizes[place], run,
                          common == WIDTH))
        if len(group) > 1:
            _resolve(group, found)
    for own, (_, _, _, block) in zip(found, values, strict=True):
        if own:
            starts, sizes = np.array(own, "<i4").T
            blocks.append(block)
            spans.append((starts.tobytes(), sizes.astype(np.uint8).tobytes()))
    return pa.table({"block": pa.array(blocks, pa.int64()),
                     "starts": pa.array([s for s, _ in spans], pa.binary()),
                     "sizes": pa.array([s for _, s in spans], pa.binary())})


def _cut(block: pa.Table, spans: pa.Table, schema: pa.Schema) -> pa.Table:
    """The block's rows with what is left of each text, and the spans taken out."""
    if not block.num_rows:
        return schema.empty_table()
    block, data, at = _ordered(block)
    change = np.zeros(len(data) + 1, np.int64)
    for starts, sizes in zip(*(spans.column(c).to_pylist() for c in ("starts", "sizes")), strict=True):
        first, size = np.frombuffer(starts, "<i4"), np.frombuffer(sizes, np.uint8)
        np.add.at(change, first, 1)
        np.add.at(change, first + size, -1)
    gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begin = np.flatnonzero(gone[1:] & (~gone[:-1] | edge))
    end = np.flatnonzero(gone[:-1] & (~gone[1:] | edge))
    cuts = np.searchsorted(begin, at)
    left = data[~gone[1:-1]].tobytes()
    bounds = (at - np.concatenate([[0], np.cumsum(gone[1:-1])])[at]).tolist()
    rows = np.repeat(np.arange(block.num_rows), np.diff(cuts))
    removed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(begin - at[rows]), pa.array(end - begin)], ["start", "length"]))
    block = block.drop_columns(["block"]).append_column("kept", pa.array(
        [left[a:b] for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()))
    return block.append_column("removed", removed)


def remove_repeats(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Cut out of each text every byte of a 50-byte string that starts in an earlier document.

    Earlier means a smaller doc_id; strings are judged on the texts as given, never across
    documents.  Returns the rows of ``documents`` with all columns and ``kept``, the remaining
    UTF-8 bytes in order, and ``removed``, the spans taken out (start and length in bytes).
    Columns of the names kept, removed and block are replaced.  Null texts are empty; texts
    under 50 bytes stay whole; a null doc_id comes after all others; rows with the same doc_id
    don't cut each other.  Windows around cores that occur more than ``frequent`` times are dealt
    out one by one; this changes the work, never the result.
    """
    documents = documents.drop("kept", "removed", "block")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(64, -(-size // BLOCK_BYTES))
    parts = max(64, -(-size // PART_BYTES))
    held = documents.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    replies = (held.groupBy("block").applyInArrow(
        lambda block: _core_hashes(block, parts), "part long, block long, hashes binary, counts binary")
        .groupBy("part").applyInArrow(lambda part: _repeats(part, frequent),
                                      "block long, part long, codes binary"))
    spans = (held.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        lambda block, codes: _runs(block, codes, parts), RUN)
        .groupBy("part").applyInArrow(lambda part: _merged(part),
                                      "block long, starts binary, sizes binary"))
    span = T.StructType().add("start", "long").add("length", "long")
    result = T.StructType(list(documents.schema)).add("kept", "binary").add(
        "removed", T.ArrayType(span))
    schema = to_arrow_schema(result)
    return held.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        lambda block, found: _cut(block, found, schema), result)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings take from each of all ``documents``, with a digest of the rest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["length"])
    return remove_repeats(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
