"""Phrase mining, merge coding and whitening against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationwise.llm import collocations, merge_coding, whitening
from stationwise.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, word string, n int"


def _documents():
    draw = random.Random(11)
    vocabulary = [a + b for a in ("Ka", "mé", "ß", "to", "X") for b in ("n", "ri", "", "lö", "'s")]
    phrases = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(2, 5))) for _ in range(12)]
    texts = [draw.choice([" ", ", ", "\t", ". ", " ", "\n", "  "]).join(
        draw.choice(phrases if draw.random() < 0.6 else vocabulary) for _ in range(draw.randint(0, 60)))
        for _ in range(250)]
    rows = [(k, text, ("en", "de", None)[k % 3], "x", 1) for k, text in enumerate(texts)]
    return [*rows, rows[0], rows[0], (900, None, "en", None, None), (901, "", None, None, None),
            (902, " \n\t", "empty", None, None), (903, "far " * 50_000, "long", None, None)]


def _plain_phrases(rows, least, kept):
    """The ranking stated with plain counters over all rows."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        small = (text or "").translate({k: k + 32 for k in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[k:k + size])] += 1
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(
                    q[k:k + len(p)] == p for k in range(len(q))) for q, b in found.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, text.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:kept], 1)]
    return sorted(out)


@pytest.mark.parametrize("kept", [2000, 7])
def test_phrases_match_plain_counts(spark, kept):
    documents = spark.createDataFrame(_documents(), SCHEMA)
    got = sorted(tuple(r) for r in collocations.collocations(documents, kept=kept).collect())
    want = _plain_phrases(_documents(), 30, kept)
    assert len(want) > 20 and got == want


def test_words_named_like_languages_keep_apart(spark):
    """Texts made up for the test."""
    texts = [("de haus und de boot", "en"), ("en haus en boot", "de"), ("de und de x", "de"),
             ("und de und x", None)]
    rows = [(k, *texts[k % 4], "x", 1) for k in range(160)]
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _plain_phrases(rows, 30, 2000)
    assert len(want) > 4 and sorted(tuple(r) for r in got) == want


def test_no_rows_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_lose_nothing():
    rng = np.random.default_rng(3)
    for width, count, bits in ((1, 1, 0), (1, 700, 4), (3, 5000, 6), (4, 2, 20)):
        ids = [rng.integers(0, 1 << 63, count, dtype=np.uint64) for _ in range(width)]
        ids[0][1:3] = ids[0][:1]
        turned = collocations.permute(ids)
        assert all((a == b).all() for a, b in zip(collocations.restore(turned), ids, strict=True))
        columns, counts = collocations.merged(turned, rng.integers(1, 600, count))
        shards = columns[0] >> np.uint64(64 - bits) if bits else np.zeros(len(counts), np.uint64)
        for shard in np.unique(shards)[:3].tolist():
            own = [c[shards == shard] for c in columns]
            packed = collocations.pack_filter(own, counts[shards == shard], bits)
            back, numbers = collocations.unpack_filter(packed, shard, bits)
            assert all((a == b).all() for a, b in zip(back, own, strict=True))
            assert (numbers == counts[shards == shard]).all()


def test_equal_leading_numbers_keep_apart():
    columns, counts = collocations.merged(
        [np.array([5, 5, 5, 1], np.uint64), np.array([2, 1, 2, 9], np.uint64)], np.ones(4, np.int64))
    assert [c.tolist() for c in columns] == [[1, 5, 5], [9, 1, 2]] and counts.tolist() == [1, 1, 2]


def test_codes_match_the_tokenizer_library(spark):
    library = Tokenizer.from_file(tokenizer_path())
    texts = [r[1] for r in _documents()]
    texts += ["Hello, WORLD's  3 don't ñandú\x00 café.", "end <|endoftext|>x <|ENDOFTEXT|>",
              "a≠b İΑΣ ΣΑΣ 漢字かな\U0001f600‍", "abababababa" * 40 + " aaaaaaa",
              "\x0b\x0c\x1c\x85 x", "x" * 4000]
    documents = spark.createDataFrame(list(enumerate(texts)), "decoded long, text string").selectExpr(
        "decoded as doc_id", "text", "'own' as decoded")
    path = tokenizer_path()
    got = {r.doc_id: r for r in merge_coding.decode_ids(
        merge_coding.encode_texts(documents, path), path).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k].token_ids, "<u4").tolist() == ids, text
        assert got[k].decoded == library.decode(ids, skip_special_tokens=False)
    none = merge_coding.encode_texts(documents.limit(0), path)
    assert merge_coding.decode_ids(none, path).count() == 0


def test_registered_digests(spark, scratch_dir):
    texts = [None, "", "Some Words, here.", "Some Words, here."]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    library = Tokenizer.from_file(tokenizer_path())
    want = []
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((k, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(tuple(r) for r in merge_coding.document_codes(spark, scratch_dir).collect()) == want


@pytest.mark.parametrize("kind", ["spread", "equal pairs", "low rank"])
def test_leading_components_match_a_full_solver(kind):
    rng = np.random.default_rng(7)
    turned, _ = np.linalg.qr(rng.normal(size=(48, 48)))
    values = {"spread": np.geomspace(1e-3, 900, 48), "equal pairs": np.repeat(np.arange(1.0, 25), 2),
              "low rank": np.maximum(np.arange(-30.0, 18), 0)}[kind]
    a = turned * values @ turned.T
    a = (a + a.T) / 2
    found, vectors = whitening.leading(a, 32)
    want = np.sort(values[values > 0])[::-1][:32]
    assert np.allclose(found, want, rtol=1e-9)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-9 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert whitening.negatives(a - 5.5 * np.eye(48)) == (values < 5.5).sum()


def _vectors():
    rng = np.random.default_rng(9)
    base = rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) / 8
    rows = [(k, [float(np.float32(x)) for x in v], 1, 2.0) for k, v in enumerate(base)]
    return [*rows, rows[0], (900, None, 1, None), (901, [1.0, None], 1, None), (902, [], None, None),
            (903, [float("nan")] * 40, 1, None), (904, [float("inf")] * 40, 1, None)]


def test_whitened_vectors_match_a_full_solver(spark):
    table = spark.createDataFrame(_vectors(), "vec_id long, embedding array<float>, n int, component double")
    got = sorted(whitening.whiten(table).collect())
    rows = [r for r in _vectors() if r[0] < 900]
    x = np.floor(64 * np.array([v for _, v, *_ in rows])).astype(np.int64) + 1_000_000
    n = len(x)
    centred = x - x.sum(axis=0) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    want = centred @ vectors / np.sqrt(values)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == 32 * n
    table = {}
    for r in got:
        table.setdefault((r.vec_id, r.component), r)
    for at, (vec, *_) in enumerate(rows):
        assert {int(table[vec, c].deviation) for c in (1, 32)} == {int(deviation[at])}
    mine = np.array([[table[r[0], c].whitened for c in range(1, 33)] for r in rows])
    assert np.abs(np.abs(mine) - np.abs(want)).max() < 1e-8
    assert np.abs(mine.T @ mine / n - np.eye(32)).max() < 1e-9 and got[0].identity_error < 1e-9
    shares = [table[0, c].explained for c in range(1, 33)]
    assert np.allclose(shares, values / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_vectors_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0
