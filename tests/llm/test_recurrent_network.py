"""The language model's network: gradients, probabilities and the words it learns."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from stationwise.llm import recurrent_lm as lm


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(3)
    return {k: v.astype(float) + rng.normal(0, 0.2, v.shape)
            for k, v in lm.new_network(np.ones((lm.CLASSES, lm.MEMBERS))).items()}


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(4)
    text = rng.integers(0, lm.END, (7, 5))
    text[3, 2] = text[0, 1] = text[6, 4] = lm.END
    state = rng.normal(0, 0.3, (lm.HIDDEN, 5))
    _, grads, _ = lm.gradients(text, state, network)
    for name, weights in network.items():
        flat = weights.ravel()
        for place in np.argsort(-np.abs(grads[name]).ravel())[:4]:
            held, losses = flat[place], []
            for change in (1e-5, -1e-5):
                flat[place] = held + change
                losses.append(lm.gradients(text, state, network)[0])
            flat[place] = held
            assert grads[name].ravel()[place] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, rel=1e-4)


def _shares(before: list[int], network) -> np.ndarray:
    """Probability of each possible next word after the given ones, the end included."""
    read = np.array([lm.END, *before])[:, None]
    last = lm.run_network(read, np.zeros((lm.HIDDEN, 1)), network)[0][:, -1]
    wanted = np.arange(lm.END + 1)
    by_class, by_member, _, order, _ = lm.predict(np.repeat(last, len(wanted), axis=1), wanted, network)
    out = by_class[wanted // lm.MEMBERS, wanted]
    out[order] *= by_member[wanted[order] % lm.MEMBERS, np.arange(len(order))]
    return out


def test_texts_have_the_product_of_shares_that_add_up_to_one(network, monkeypatch):
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, lm.END, n).tolist() for n in (3, 0, 11, 1, 3)]
    want = []
    for text in texts:
        shares = [_shares(text[:k], network) for k in range(len(text) + 1)]
        assert [x.sum() for x in shares] == pytest.approx([1.0] * len(shares))
        want.append(sum(math.log10(x[w]) for x, w in zip(shares, [*text, lm.END], strict=True)))
    cuts = np.cumsum([0, *map(len, texts)])
    for together, step in ((512, 4096), (2, 3)):
        monkeypatch.setattr(lm, "TOGETHER", together)
        monkeypatch.setattr(lm, "STEP_WORDS", step)
        got = lm.text_scores(cuts, np.array(sum(texts, [])), network)
        assert got.tolist() == pytest.approx(want, rel=1e-5)


def test_the_words_before_tell_words_of_one_class_apart(spark):
    """"ta" and "sta" share a class; only the word before says which comes next."""
    rows = [(k, ("one ta " if k % 2 else "two sta ") * 500, False) for k in range(600)]
    rows += [(-1, "one ta " * 9, True), (-2, "one sta " * 9, True)]
    score = {r.doc_id: r.score for r in lm.score_documents(spark.createDataFrame(
        rows, "doc_id long, text string, held_out boolean")).where("doc_id < 0").collect()}
    keys = lm.encode_words(pa.array(["ta", "sta"]))[1]
    assert lm.class_of(keys)[0] == lm.class_of(keys)[1]
    assert score[-1] > score[-2] + 2


def test_shares_of_rare_and_new_words_add_up(spark, monkeypatch):
    """With two words known to the network, all one-word texts and a new word share one whole."""
    monkeypatch.setattr(lm, "FREQUENT", 2)
    words = ["ab", "ab", "ab", "xab", "xab", "yab", "zab", "zab"]  # one class
    rows = [(k, w, False) for k, w in enumerate(words)] + [(-1, "newab", True), (-2, "ab", True),
            (-3, "xab", True), (-4, "yab", True), (-5, "zab", True)]
    got = {r.doc_id: r.score for r in lm.score_documents(spark.createDataFrame(
        rows, "doc_id long, text string, held_out boolean")).where("doc_id < 0").collect()}
    rare = {k: 10 ** got[k] for k in (-1, -4, -5)}
    # Rare words differ only by their counts: 0, 1 and 2, each with half a token more.
    assert rare[-4] / rare[-1] == pytest.approx(3) and rare[-5] / rare[-1] == pytest.approx(5)
    assert got[-2] > got[-4] and sum(10 ** x for x in got.values()) < 1
