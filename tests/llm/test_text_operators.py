"""Text operators against brute force, on small rows that are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stationwise.llm import (language, mixing, near_documents, recurrent_lm, repeated_text,
                             swap_packing, token_matrices)
from stationwise.llm.tokens import encode, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int"


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioustnrlé") for _ in range(draw.randint(2, 8)))
                    for _ in range(words))


def _rows():
    base, passage = _prose(1, 120), _prose(2, 20)
    texts = [base, base, base.replace(base.split()[60], "changed"), None, "", " \n\t", "Hi", "a",
             "x" * 300, "x" * 120, _prose(3, 6000), passage + " " + _prose(4, 80),
             _prose(5, 90) + " " + passage, "12 34 !!", _prose(6, 50).upper(), _prose(6, 50)]
    rows = [(k, t, "en" if k % 3 else "de", f"src{k % 4}", len(t or ""), 1)
            for k, t in enumerate(texts)]
    return [*rows, (20, base, None, None, None, None), (20, base, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    small = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                 "abcdefghijklmnopqrstuvwxyz"))
    return re.findall(r"[^\x20\x09-\x0D]+", small)


def test_repeated_strings_are_cut(documents, empty):
    first = {}
    for doc, text, *_ in _rows():
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k:k + 50], doc)
    expected = []
    for doc, text, *_ in _rows():
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 49):
            if first[raw[k:k + 50]] < doc:
                gone[k:k + 50] = True
        left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        expected.append((doc, int(gone.sum()), hashlib.sha256(left).hexdigest()))
    got = repeated_text.remove_repeats(documents)
    assert got.columns == [*[c for c in documents.columns if c != "block"], "kept", "removed"]
    assert sorted((r.doc_id, sum(s.length for s in r.removed), hashlib.sha256(r.kept).hexdigest())
                  for r in got.collect()) == sorted(expected)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_very_frequent_passages_are_cut_alike(documents):
    plain, dealt = (sorted((r.doc_id, bytes(r.kept)) for r in repeated_text.remove_repeats(
        documents, frequent).collect()) for frequent in (4096, 1))
    assert plain == dealt


def test_runs_merge_in_order():
    draw = random.Random(3)
    runs, everything = [], []
    for size in (1, 7, 40, 3):
        own = sorted(bytes(draw.choice(b"ab") for _ in range(repeated_text.WIDTH)) for _ in range(size))
        own[1:2] = own[:1] if size > 1 else []
        shared = [0] + [next((k for k in range(len(a)) if a[k] != b[k]), len(a))
                        for a, b in zip(own, own[1:], strict=False)]
        runs.append((own, bytes(shared)))
        everything += own
    merged = [(runs[r][0][k], common) for r, k, common in repeated_text.merge_runs(runs)]
    assert [m[0] for m in merged] == sorted(everything)
    for (a, _), (b, common) in zip(merged, merged[1:], strict=False):
        assert a[:common] == b[:common] and (common == len(a) or a[common] != b[common])


def test_hashes_that_end_differently_are_two():
    rows, hashes = np.array([0, 0, 0, 1, 1]), np.array([8, 9, 8, 8, 8], np.uint64)
    got = near_documents._distinct(rows, hashes)
    assert [x.tolist() for x in got] == [[0, 0, 1], [8, 9, 8]]


@pytest.mark.parametrize("length", [2, 5])
def test_near_documents_match_all_pairs(documents, empty, length):
    sets = []
    for _, text, *_ in _rows():
        w = _words(text)
        sets.append({tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))} if w else set())
    ids = [r[0] for r in _rows()]
    root = {d: d for d in ids}
    for _ in ids:
        for a, x in zip(ids, sets, strict=True):
            for b, y in zip(ids, sets, strict=True):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_documents.near_documents(documents, length).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == sorted(
        (d, len(s), root[d], root[d] == d) for d, s in zip(ids, sets, strict=True))
    if length == 2:
        assert near_documents.near_documents(empty).count() == 0


def test_sketch_estimates_similarity():
    draw = np.random.default_rng(0)
    both = draw.integers(0, 1 << 63, 900, dtype=np.uint64)
    one, two = both[:800], both[100:]
    rows = np.repeat([0, 1, 2], [800, 800, 1])
    drawn = near_documents.sketch(rows, np.concatenate([one, two, both[:1]]), 4)
    assert abs((drawn[0] == drawn[1]).mean() - 700 / 900) < 0.15
    assert (drawn[2] < np.iinfo(np.uint64).max).all() and (drawn[3] == np.iinfo(np.uint64).max).all()


def test_languages_are_told_apart(spark, empty):
    stems = {"de": ["schlich", "keit", "ung", "ein"], "fr": ["eaux", "tion", "ique", "les"]}
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choice(stems[lang]) + draw.choice(stems[lang]) for _ in range(40)), lang)
            for k in range(80) for lang in ("de", "fr")]
    learned = language.learn_languages(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([*rows[120:], (900, None, "de"), (901, "12 !", "fr"), (902, "", None)],
                                  "doc_id long, text string, lang string")
    found = language.languages(asked, learned, asked.columns).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in found)
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 43
    nothing = language.learn_languages(empty)
    assert {r.lang_pred for r in language.languages(asked, nothing).collect()} == {"und"}


def _ids(text):
    return [*Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids, 1]


def test_ids_of_word_parts_are_those_of_the_text():
    """Texts made up for the test: contractions, capitals, marks, odd white space and
    the tokenizer's own tokens.
    """
    draw = random.Random(3)
    letters = "abIsStTrReVmMlLdD019 \t\n\v'’,.;<=>(-_\"éñÄΣσİ\u0338\u0307ſ中😀"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(3000)]
    own = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "<|endof", "text|>"]
    texts += ["".join(draw.choices([*own, *letters], [9] * len(own) + [1] * len(letters),
                                   k=draw.randint(0, 12))) for _ in range(3000)]
    texts += ["end <|endoftext|> next", "END<|endoftext|>next,", "end<|endoftext|>Next,"]
    found = [np.frombuffer(x, "<u4").tolist() for x in encode(pa.array([None, *texts]),
                                                              tokenizer_path())]
    whole = Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)
    assert found == [[1], *[[*x.ids, 1] for x in whole]]


def test_packing_places_every_token_once(documents, empty):
    whole = swap_packing.pack_documents(documents, tokenizer_path(), 512).collect()
    bins = {}
    for r in whole:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(r.length for r in whole)
    assert len(bins) <= -(-total // 512) + 1
    sums = Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in whole)
    want = Counter()
    for doc, text, *_ in _rows():
        ids = _ids(text)
        for k in range(0, len(ids), 512):
            raw = np.array(ids[k:k + 512], "<u4").tobytes()
            want[doc, k, len(raw) // 4, zlib.crc32(raw)] += 1
    assert sums == want
    assert swap_packing.pack_documents(empty, tokenizer_path()).count() == 0


def test_steps_empty_a_bin():
    sizes = [6, 3, 6, 3, 5, 4, 3]  # 30 in all: three bins of ten
    bins = swap_packing.empty_bins([[0, 1], [2, 3], [4, 5], [6]], sizes, 10)
    assert sorted(x for b in bins for x in b) == list(range(7))
    assert all(sum(sizes[x] for x in b) <= 10 for b in bins)


def test_matrices_give_the_texts_back(documents, empty):
    pieces = {}
    for r in token_matrices.token_matrices(documents.where("doc_id < 20"), tokenizer_path(), 256).collect():
        ids = np.frombuffer(r.token_ids, "<u4")
        assert len(ids) == 256 and not ids[r.n_tokens:].any()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.position_resets, r.segment_ends, strict=True):
            pieces.setdefault(doc, {})[start] = ids[a:b].tolist()
    assert {d: [x for k in sorted(p) for x in p[k]] for d, p in pieces.items()} == {
        d: _ids(t) for d, t, *_ in _rows() if d < 20}
    assert token_matrices.token_matrices(empty, tokenizer_path()).count() == 0


def test_budgets_go_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert mixing.leaf_budgets(supply, 80, {}) == {("a", "x"): 10, ("a", "y"): 30, ("b", "z"): 40}
    supply[("a", "y")] = 10
    assert mixing.leaf_budgets(supply, 80, {}) == {("a", "x"): 10, ("a", "y"): 10, ("b", "z"): 60}


def test_mixture_keeps_to_the_budget(spark, documents, empty):
    rows = [(k, "w " * 10, f"s{k % 2}") for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.mix_sources(table, {"source": table.source}, {("s0",): 3, ("s1",): 1}, 1.0, 2)
    counts = Counter(r.source for r in drawn.collect())
    assert counts == {"s0": 300, "s1": 100}
    assert {(r.doc_id, r.epoch) for r in drawn.collect() if r.epoch == 0 and r.source == "s0"} == {
        (k, 0) for k in range(0, 400, 2)}
    mixed = mixing.mix_sources(documents, mixing.source_tree(), mixing.WEIGHTS)
    assert mixed.columns == [*documents.columns, "epoch"]
    assert mixing.mix_sources(empty, mixing.source_tree(), mixing.WEIGHTS).count() == 0


def test_pipeline_mixture_meets_its_weights(spark):
    """German and French are short of their shares, and so are curated sources."""
    langs = ["en"] * 12 + ["de"] * 3 + ["fr"] * 3 + ["es"] * 2
    rows = [(k, "w " * 10, langs[k % 20], "src1" if k // 20 % 10 < 7 else "books", 20, 1)
            for k in range(4000)]
    drawn = corpus_pipeline.weighted_mixture(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    by_lang = Counter(r.lang for r in drawn)
    assert len(drawn) == pytest.approx(4000, abs=8)
    assert {k: n / len(drawn) for k, n in by_lang.items()} == pytest.approx(
        {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}, abs=0.005)
    assert sum(r.source == "src1" for r in drawn) / len(drawn) == pytest.approx(0.6, abs=0.005)


def test_word_counts_and_scores(documents, empty):
    held = documents.withColumn("held_out", documents.doc_id % 5 == 1)
    got = recurrent_lm.score_documents(held).collect()
    texts = [(r[0], [*_words(r[1]), "\n"]) for r in _rows()]
    counts = Counter(w for doc, ws in texts if doc % 5 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((doc, len(ws), sum(counts[w] > 0 for w in ws), sum(math.log10(
        (counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)) for doc, ws in texts)
    for r, (doc, n, known, base) in zip(sorted(got, key=lambda r: r.doc_id), want, strict=True):
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (doc, n, known, total)
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0
    assert recurrent_lm.score_documents(empty.withColumn("held_out", empty.doc_id > 0)).count() == 0


@pytest.mark.parametrize("shard", [1 << 16, 1 << 22])
def test_one_text_among_many_teaches_the_network(spark, monkeypatch, shard):
    """One long text has words that the other 20,000, as short as can be, have not."""
    monkeypatch.setattr(recurrent_lm, "SHARD_BYTES", shard)
    rows = [(k, "so it is", False) for k in range(20_000)]
    rows += [(-1, "zig zag " * 20_000, False), (-2, "zig zag " * 50, True)]
    scores = recurrent_lm.score_documents(spark.createDataFrame(
        rows, "doc_id long, text string, held_out boolean"))
    asked = scores.where("doc_id = -2").first()
    assert asked.score > 1.1 * asked.base_score


def test_rows_that_share_an_id_fill_sequences_alike(spark):
    rows = spark.range(9000).selectExpr("if(id < 6000, 1, id) as doc_id", "'a b c' as text")
    fill = Counter()
    for r in swap_packing.pack_documents(rows, tokenizer_path(), capacity=6).collect():
        fill[r.sequence_id] += r.length
    assert len(fill) == 9000 and set(fill.values()) == {4}


def test_two_for_one_exchanges_look_at_all_documents():
    sizes = [30] + [2] * 40 + [1, 5]
    given, taken = swap_packing._step([*range(42)], [42], 26, sizes)
    assert sorted(given) == [0, 41] and taken == [42]
    assert swap_packing._step([0, 40], [42], 0, sizes) is None
