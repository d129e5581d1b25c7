"""Phrases whose words keep company, from exact counts in counting quotient filters.

A phrase is a row of word ids.  An invertible permutation turns its first id into an even number:
the leading bits say in which shard and slot of a filter the phrase stands, the other bits and ids
are kept whole as its remainder, so no two phrases ever share a counter.  Tasks count their texts
in sorted filters and the filters of a shard are merged.  Longer phrases are only counted where
both shorter ones inside are frequent, which a bitmap of fixed size tells without missing any.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.llm.shared import bitmap, holds, stored
from stationwise.llm.textblocks import flat, mix, prefix_sums, slices, span_hashes, unmix, words

LEAST, LONGEST, KEPT = 30, 4, 2000
CONTAINED = 80  # percent of a phrase's occurrences that a longer one may hold
_BREAKS = b".,;:!?\n\v\f\r"
_STEP = np.uint64(0x9FB21C651E98DF25)
_SHARD_BYTES = 1 << 24  # text for each shard of the filters
_HELD = 2_000_000  # phrases counted before a task hands on its filters


# --- filters -----------------------------------------------------------------------

def permute(ids: list[np.ndarray]) -> list[np.ndarray]:
    """Replace the first ids by even numbers that depend on all; the others stay."""
    turned = np.zeros(len(ids[0]), np.uint64)
    for column in ids[:0:-1]:
        turned = mix(turned * _STEP + column)
    return [mix(ids[0] ^ turned), *ids[1:]]


def restore(ids: list[np.ndarray]) -> list[np.ndarray]:
    """Undo :func:`permute`."""
    turned = np.zeros(len(ids[0]), np.uint64)
    for column in ids[:0:-1]:
        turned = mix(turned * _STEP + column)
    return [unmix(ids[0]) ^ turned, *ids[1:]]


def merged(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct permuted phrases in order with their summed counts."""
    order = np.argsort(columns[0], kind="stable")
    first = columns[0][order]
    if not len(first):
        return columns, counts
    rest = [c[order] for c in columns[1:]]
    new = np.diff(first, prepend=~first[:1]) != 0
    if any((c[1:] != c[:-1])[~new[1:]].any() for c in rest):  # equal first parts, different rests
        order = np.lexsort(columns[::-1])
        first, rest = columns[0][order], [c[order] for c in columns[1:]]
        new = np.diff(first, prepend=~first[:1]) != 0
        for c in rest:
            new[1:] |= c[1:] != c[:-1]
    at = np.flatnonzero(new)
    return [c[at] for c in (first, *rest)], np.add.reduceat(counts[order], at)


def pack_filter(columns: list[np.ndarray], counts: np.ndarray, shard_bits: int) -> bytes:
    """Compact bytes of sorted phrases of one shard.

    Slots are written as a one for each phrase and a zero after each slot.  Remainders take as
    many whole bytes as they need.  Counts above 254 follow apart.
    """
    slot_bits = min(max(len(counts) - 1, 1).bit_length(), 63 - shard_bits)
    inner = columns[0] << np.uint64(shard_bits)
    slots = (inner >> np.uint64(64 - slot_bits)).astype(np.int64)
    marks = np.zeros(len(counts) + (1 << slot_bits), np.uint8)
    marks[slots + np.arange(len(counts))] = 1
    wide = -(-(64 - shard_bits - slot_bits) // 8)
    remainder = (inner << np.uint64(slot_bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :wide]
    small = np.minimum(counts, 255).astype(np.uint8)
    head = np.array([len(counts), slot_bits, len(columns)], "<i8")
    return b"".join([head.tobytes(), np.packbits(marks).tobytes(), remainder.tobytes(),
                     *(c.astype("<u8").tobytes() for c in columns[1:]), small.tobytes(),
                     counts[small == 255].astype("<i8").tobytes()])


def unpack_filter(packed: bytes, shard: int, shard_bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The phrases and counts of :func:`pack_filter`."""
    count, slot_bits, width = np.frombuffer(packed, "<i8", 3).tolist()
    at = 24

    def take(kind: str, many: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(packed, kind, many, at)
        at += part.nbytes
        return part

    bits = count + (1 << slot_bits)
    places = np.flatnonzero(np.unpackbits(take("u1", -(-bits // 8)), count=bits))
    slots = (places - np.arange(count)).astype(np.uint64)
    wide = -(-(64 - shard_bits - slot_bits) // 8)
    remainder = np.zeros((count, 8), np.uint8)
    remainder[:, :wide] = take("u1", count * wide).reshape(count, wide)
    inner = (slots << np.uint64(64 - slot_bits)) | (
        remainder.view(">u8").ravel().astype(np.uint64) >> np.uint64(slot_bits))
    first = (inner >> np.uint64(shard_bits)) | (
        np.uint64(shard << (64 - shard_bits)) if shard_bits else np.uint64(0))
    columns = [first, *(take("<u8", count).astype(np.uint64) for _ in range(width - 1))]
    counts = take("u1", count).astype(np.int64)
    counts[counts == 255] = take("<i8", int((counts == 255).sum()))
    return columns, counts


# --- counting ----------------------------------------------------------------------

def _language_keys(column: pa.Array) -> np.ndarray:
    """A number for each row's language."""
    data, at = flat(column)
    return span_hashes(prefix_sums(data, False), at[:-1], at[1:])


def _words(part: pa.RecordBatch):
    """Row, id, start and end of every word, and the number of breaks before it.

    The same word has different ids in different languages.  Words are mixed once more than
    languages, so that a word named like a language and its mirror image (``de`` in ``und``,
    ``und`` in ``de``) keep apart.
    """
    data, at = flat(part.column("text"))
    rows, starts, ends = words(data, at, b" \t" + _BREAKS)
    ids = span_hashes(prefix_sums(data, True), starts, ends)
    breaks = np.zeros(256, np.int64)
    breaks[list(_BREAKS)] = 1
    before = np.cumsum(breaks[data])[starts] if len(starts) else starts
    return rows, mix(mix(ids) ^ _language_keys(part.column("lang"))[rows]), starts, ends, before, data


def _count(batches, size: int, shard_bits: int, frequent):
    """Filters of the phrases of ``size`` words in a task's texts."""
    held, waiting = [], 0

    def joined():
        return merged([np.concatenate(c) for c in zip(*(h[0] for h in held), strict=True)],
                      np.concatenate([h[1] for h in held]))

    def packed():
        columns, counts = joined()
        shards = columns[0] >> np.uint64(64 - shard_bits)
        cuts = np.searchsorted(shards, np.arange((1 << shard_bits) + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(cuts))
        for some in np.array_split(full, -(-len(full) // 64)):
            filters = [pack_filter([c[cuts[k]:cuts[k + 1]] for c in columns],
                                   counts[cuts[k]:cuts[k + 1]], shard_bits) for k in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.array(filters, pa.binary())], ["shard", "filter"])

    for batch in batches:
        for part in slices(batch):
            rows, ids, _, _, before, _ = _words(part)
            most = max(len(ids) - size + 1, 0)
            whole = (rows[:most] == rows[size - 1:]) & (before[:most] == before[size - 1:])
            if size > 1:
                good = holds(frequent.value, permute(
                    [ids[k:len(ids) - size + 2 + k] for k in range(size - 1)])[0])
                whole &= good[:most] & good[1:most + 1]
            at = np.flatnonzero(whole)
            if len(at):
                held.append(merged(permute([ids[at + k] for k in range(size)]),
                                   np.ones(len(at), np.int64)))
                waiting += len(held[-1][1])
            if waiting > _HELD:
                held = [joined()]
                waiting = len(held[0][1])
                if waiting > _HELD // 2:
                    yield from packed()
                    held, waiting = [], 0
    if held:
        yield from packed()


def _merge(table: pa.Table, shard_bits: int, least: int) -> pa.Table:
    """Frequent phrases of one shard."""
    shard = table.column("shard")[0].as_py()
    parts = [unpack_filter(x, shard, shard_bits) for x in table.column("filter").to_pylist()]
    columns, counts = merged([np.concatenate(c) for c in zip(*(p[0] for p in parts), strict=True)],
                             np.concatenate([p[1] for p in parts]))
    good = counts >= least
    columns = [c[good] for c in columns]
    ids = np.stack(restore(columns), axis=1).astype(np.int64)
    return pa.table({"words": pa.ListArray.from_arrays(
        pa.array(np.arange(0, ids.size + 1, ids.shape[1], dtype=np.int32)), pa.array(ids.ravel())),
        "place": pa.array(columns[0].astype(np.int64)), "n": pa.array(counts[good])})


def _name(batches, frequent):
    """Language and text of frequent words, once a slice, and each language's number of words."""
    for batch in batches:
        for part in slices(batch):
            rows, ids, starts, ends, _, data = _words(part)
            langs, which = np.unique(np.asarray(part.column("lang"), object), return_inverse=True)
            sums = np.bincount(which[rows], minlength=len(langs))
            ids, first = np.unique(ids, return_index=True)
            good = holds(frequent.value, permute([ids])[0])
            ids, first = ids[good], first[good]
            raw = data.tobytes()
            texts = [raw[a:b].decode().translate(_SMALL) for a, b in zip(
                starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*langs[which[rows[first]]], *langs], pa.string()),
                 pa.array([*ids.astype(np.int64).tolist(), *[None] * len(langs)], pa.int64()),
                 pa.array([*texts, *[None] * len(langs)], pa.string()),
                 pa.array([*[0] * len(ids), *sums.tolist()], pa.int64())],
                ["lang", "id", "word", "n"])


_SMALL = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST
                     ) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language.

    Returns their word ids with the count n, and the names of the ids: lang, id and word; rows
    without an id hold the number of all words of their language.
    """
    spark = documents.sparkSession
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = min(max((size // _SHARD_BYTES).bit_length(), 4), 20)
    levels, frequent, named = [], None, None
    for length in range(1, longest + 1):
        filters = texts.mapInArrow(partial(_count, size=length, shard_bits=shard_bits,
                                           frequent=frequent), "shard int, filter binary")
        levels.append(stored(filters.groupBy("shard").applyInArrow(
            lambda table: _merge(table, shard_bits, least),
            "words array<long>, place long, n long")))
        if length < longest or length == 1:
            frequent = spark.sparkContext.broadcast(bitmap(levels[-1], "place"))
        if length == 1:
            names = texts.mapInArrow(partial(_name, frequent=frequent),
                                     "lang string, id long, word string, n long")
            same = F.when(F.min("word") != F.max("word"), F.raise_error(
                F.lit("two words share an id"))).otherwise(F.min("word"))
            named = stored(names.groupBy("lang", "id").agg(same.alias("word"),
                                                           F.sum("n").alias("n")))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return phrases.drop("place"), named


# --- phrases -----------------------------------------------------------------------

def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST,
                 kept: int = KEPT) -> DataFrame:
    """Each language's best phrases of two to ``longest`` words.

    A-Z are lower-cased.  Words are parted by blanks and tabs, and no phrase crosses one of
    ``.,;:!?`` or a line end.  a counts the phrase and n all words of the language.  A phrase is
    cut in two where the parts hold together least: l and r count the parts, and the score is
    2,000,000 * a / (l + r), rounded down.  Phrases that mostly occur within a longer frequent one
    are left out.  Null texts are empty, a null language is ``und``, repeated rows count again,
    and no rows give no phrase.  Other columns are not read.
    """
    phrases, names = frequent_phrases(documents, longest, least)
    whole = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"),
        F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    both = (cuts.join(phrases.toDF("first", "l"), "first").join(phrases.toDF("rest", "r"), "rest"))
    exact = F.col("a").cast("decimal(18,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    score = F.call_function("div", exact, (F.col("l") + F.col("r")).cast("decimal(19,0)"))
    scored = (both.withColumn("score", score).groupBy("words", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("words", "a", "cut.l", "cut.r", "cut.score"))

    inner = [F.slice("words", at, size) for size in range(2, longest)
             for at in range(1, longest - size + 2)]
    inside = (whole.select("a", "words", F.explode(F.array(*inner)).alias("part"))
              .where((F.size("part") > 1) & (F.size("part") < F.size("words")))
              .groupBy(F.col("part").alias("words")).agg(F.max("a").alias("held")))
    free = scored.join(inside, "words", "left").where(
        F.coalesce(F.col("held") * 100 < F.col("a") * CONTAINED, F.lit(True))).drop("held")

    # Equal scores at the end of a list are kept until the phrases can be compared as texts.
    tongues = names.where("id is not null").select("id", "lang")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    top = stored(free.withColumn("id", F.col("words")[0]).join(tongues, "id").drop("id")
                 .withColumn("rank", F.rank().over(best)).where(F.col("rank") <= kept))
    texts = (top.select("words", F.posexplode("words").alias("at", "id"))
             .join(names.select("id", "word"), "id").groupBy("words")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))),
                                           lambda x: x["word"]), " ").alias("phrase")))
    total = names.where("id is null").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (top.drop("rank").join(texts, "words").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= kept).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                    "score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2000 phrases of each language in all ``documents``."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
