"""Language of a text by letter n-grams and a filter that answers for all languages at once.

For each language, the n-grams that make up at least ``least_share`` of its training text are
put into a Bloom filter.  The filters are stored bit-sliced: a slot holds one bit per
language, so the slots of an n-gram, combined by AND, name every language that has it.  A text
goes to the language with the most n-grams after the expected false hits are taken off.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.llm.textblocks import flat, mix, slices

GRAM = 4
SLOTS = 1 << 20
UNKNOWN = "und"
# Letters keep a code of their own, bytes of other scripts share 37; all else is a gap.
_CODES = np.zeros(256, np.uint32)
_CODES[ord("a"):ord("z") + 1] = _CODES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 37


def grams(column) -> tuple[np.ndarray, np.ndarray]:
    """Bounds per row and code of every n-gram; those with two gaps or more don't count.

    The second result holds -1 where an n-gram doesn't count.
    """
    data, at = flat(column)
    codes = _CODES[data]
    out = np.zeros(max(len(data) - GRAM + 1, 0), np.int32)
    gaps = np.zeros(len(out), np.int8)
    for k in range(GRAM):
        part = codes[k:k + len(out)]
        out = (out << 6) | part.astype(np.int32)
        gaps += part == 0
    out[gaps > 1] = -1
    ends = at[1:-1]
    for k in range(1, GRAM):  # n-grams never cross rows
        crossing = ends - k
        out[crossing[(crossing >= 0) & (crossing < len(out))]] = -1
    return np.minimum(at, len(out)), out


def _counts(batches):
    """N-grams per language, summed over the task's rows."""
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            for part in slices(batch.filter(pa.array(langs == lang)), most=1 << 21):
                _, codes = grams(part.column("text"))
                found, counts = np.unique(codes[codes >= 0], return_counts=True)
                if lang in sums:
                    found, which = np.unique(np.concatenate([sums[lang][0], found]),
                                             return_inverse=True)
                    counts = np.bincount(which, np.concatenate([sums[lang][1], counts]),
                                         minlength=len(found))
                sums[lang] = found, counts
    for lang, (found, counts) in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)),
             pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, least_share: float = 2e-5) -> dict:
    """Filters from all rows of ``labelled`` (text, lang); null languages teach nothing.

    At most 1 / least_share n-grams a language reach the driver, as shares add up to one.
    """
    counted = (labelled.select("text", "lang").where("lang is not null")
               .mapInArrow(_counts, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = {row.lang: row.n for row in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    names = sorted(totals)
    bar = F.create_map(*[F.lit(x) for lang in names for x in (lang, totals[lang] * least_share)]
                       ) if names else F.create_map(F.lit(""), F.lit(0.0))
    table = counted.where(F.col("n") >= F.try_element_at(bar, F.col("lang"))).toPandas()
    slots = np.zeros((SLOTS, -(-len(names) // 64) or 1), np.uint64)
    for k, lang in enumerate(names):
        for place in _places(table.gram[table.lang == lang].to_numpy(np.int64)):
            slots[place, k // 64] |= np.uint64(1) << np.uint64(k % 64)
    full = [float(((slots[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean())
            for k in range(len(names))]
    if len(names) <= 8:
        slots = slots.astype(np.uint8)
    return {"names": names, "slots": slots, "false_hits": [x * x for x in full]}


def _places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    drawn = mix(codes.astype(np.uint64))
    return (drawn % np.uint64(SLOTS)).astype(np.int64), (drawn >> np.uint64(40)).astype(
        np.int64) % SLOTS


def _judged(batches, model, carried):
    names, slots = model["names"], model["slots"]
    # One mask per possible n-gram: the AND of its slots, looked up instead of hashed anew.
    masks = [np.zeros(1 << 6 * GRAM, slots.dtype) for _ in range(slots.shape[1])] if names else []
    for first in range(0, 1 << 6 * GRAM, SLOTS):
        one, two = _places(np.arange(first, first + SLOTS))
        for word, mask in enumerate(masks):
            mask[first:first + SLOTS] = slots[one, word] & slots[two, word]
    for batch in batches:
        for part in slices(batch, most=1 << 21):
            at, codes = grams(part.column("text"))
            counts = codes >= 0
            total = np.diff(np.concatenate([[0], np.cumsum(counts)])[at])
            best = np.full(part.num_rows, -1)
            score = np.zeros(part.num_rows)
            found = [mask[np.maximum(codes, 0)] * counts for mask in masks]
            for k, false in enumerate(model["false_hits"]):
                bit = (found[k // 64] >> found[k // 64].dtype.type(k % 64)) & found[0].dtype.type(1)
                hits = np.diff(np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])[at])
                share = (hits / np.maximum(total, 1) - false) / max(1 - false, 1e-9)
                share = np.clip(share, 0, 1)
                better = (share > score) | (best < 0)
                best[better], score[better] = k, share[better]
            worded = np.array(part.column("worded").to_pylist(), bool)
            told = [names[k] if k >= 0 and ok else UNKNOWN
                    for k, ok in zip(best, worded, strict=True)]
            rest = part.select([c for c in part.schema.names if c in carried])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(told, pa.string()), pa.array(np.where(worded, score, 0))],
                [*rest.schema.names, "lang_pred", "score"])


def held_out(key: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Whether a row is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part,
                      F.lit(False))


def languages(documents: DataFrame, model: dict, carried: list[str] | None = None) -> DataFrame:
    """Predicted language and score (share of n-grams, 0 to 1) of every row's text.

    ``und`` with score 0 for null texts, texts without a letter, and where nothing was learned.
    Ties go to the first name in order.  Returns the ``carried`` columns (doc_id alone by
    default), lang_pred and score; repeated rows stay and other columns are not read.
    Carried columns named lang_pred, score or worded are left out.
    """
    carried = [c for c in carried or ["doc_id"] if c not in ("lang_pred", "score", "worded")]
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = T.StructType([documents.schema[c] for c in carried]).add("lang_pred", "string").add(
        "score", "double")
    return documents.select(*dict.fromkeys([*carried, "text"]), lettered.alias("worded")).mapInArrow(
        partial(_judged, model=model, carried=carried), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all ``documents``, learned from three quarters of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(documents.where(~held_out()))
    return languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
