"""A small gated recurrent language model over words, and the words' counts.

The output is factored by class: the network gives the next word's class, and within the class
the word, both from all words before it.  A word's ending decides its class.  The most frequent
words of each class are members of their own; one more member stands for the class's rare words, whose
number grows with the corpus, and each of them has the part of it that its count in the whole
training corpus gives it.  Texts are scored whole, with the network's state carried from window
to window.

All training texts fit the network.  They are dealt into shards of like size, and each round
fits a copy of the network to every shard of its own and averages the copies by their words.  Rounds double,
from one shard on, so that their number grows with the logarithm of the corpus.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.language import held_out
from stationwise.llm.shared import stored
from stationwise.llm.textblocks import flat, prefix_sums, slices, span_hashes, words

ENDINGS, MEMBERS = 31, 32  # classes of words; a class's members, the first for its rare words
CLASSES = ENDINGS + 1  # the last is the end of a text
END = ENDINGS * MEMBERS
HIDDEN, INPUT, WINDOW, STREAMS = 16, 16, 16, 256
FREQUENT = 4096  # words that tasks count in place; all others are counted by exchange
SHARD_BYTES = 6 << 20  # text that one copy of the network learns from in a round
AVERAGERS = 64  # tasks that add up a round's copies
BUCKET_BYTES = 16 << 20
TOGETHER, STEP_WORDS = 256, 1 << 11  # texts and words that are scored at once
_CLASS_BITS = np.uint64(31)


# --- words and classes ---------------------------------------------------------------------

def encode_words(column) -> tuple[np.ndarray, np.ndarray]:
    """Bounds per row and the key of every word; the key's low bits are the word's class."""
    data, at = flat(column)
    rows, starts, ends = words(data, at)
    keys = span_hashes(prefix_sums(data, True), starts, ends)
    last, before = (np.where((x >= 65) & (x <= 90), x + 32, x).astype(np.uint64) for x in (
        data[ends - 1], data[np.maximum(ends - 2, starts)]))
    classes = (last * np.uint64(7) + before * np.uint64(3)) % np.uint64(ENDINGS)
    return np.searchsorted(rows, np.arange(len(at))), (keys & ~_CLASS_BITS) | classes


def class_of(keys: np.ndarray) -> np.ndarray:
    return (keys & _CLASS_BITS).astype(np.int64)


def look_up(found: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word among the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(found), np.int64), np.zeros(len(found), bool)
    place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    return place, keys[place] == found


def members_of(found: np.ndarray, place: np.ndarray, common: np.ndarray,
               members: np.ndarray) -> np.ndarray:
    """The network's number for each word: its own or that of its class's rare words."""
    out = class_of(found) * MEMBERS
    out[common] = members[place[common]]
    return out


def _tallied(batches):
    """Keys and counts of the words of a few million at a time."""
    held, waiting = [], 0

    def told():
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)],
                                          ["key", "n"])

    for batch in batches:
        for part in slices(batch, most=1 << 21):
            held.append(encode_words(part.column("text"))[1])
            waiting += len(held[-1])
            if waiting > 1 << 22:
                yield told()
                held, waiting = [], 0
    if held:
        yield told()


def frequent_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The FREQUENT most frequent words of all texts: sorted keys and the network's numbers.

    Also returns how often each of the network's numbers was seen.
    """
    tally = stored(texts.select("text").mapInArrow(_tallied, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")))
    often = tally.orderBy(F.desc("n"), "key").limit(FREQUENT).collect()
    seen = np.zeros((CLASSES, MEMBERS))
    for r in tally.groupBy(F.col("key").bitwiseAND(int(_CLASS_BITS)).alias("at")).agg(
            F.sum("n").alias("n")).collect():
        seen[r["at"], 0] = r.n
    keys = np.array([r.key for r in often], np.int64).view(np.uint64)
    members, named = class_of(keys) * MEMBERS, np.zeros(CLASSES, np.int64)
    for k, at in enumerate(class_of(keys)):
        if named[at] < MEMBERS - 1:
            named[at] += 1
            members[k] += named[at]
            seen[at, named[at]] = often[k].n
            seen[at, 0] -= often[k].n
    order = np.argsort(keys)
    return keys[order], members[order], seen


# --- counting over all documents -------------------------------------------------------------

def _packets(batches, keys: np.ndarray, buckets: int):
    """Words of each slice of documents, dealt out by key; frequent words only as sums."""
    names = ["bucket", "piece", "sizes", "keys"]
    sums, made = np.zeros(len(keys), np.int64), TaskContext.get().partitionId() << 32

    def row(bucket, piece, sizes, found):
        return bucket, piece, sizes.astype("<i8").tobytes(), found.tobytes()

    def sent(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()),
            strict=True)], names)

    for batch in batches:
        for part in slices(batch, most=1 << 21):
            cuts, found = encode_words(part.column("text"))
            training = ~np.array(part.column("held_out").to_pylist(), bool)
            rows = np.repeat(np.arange(part.num_rows), np.diff(cuts))
            place, common = look_up(found, keys)
            sums += np.bincount(place[common & training[rows]], minlength=len(keys))[:len(sums)]
            rows, found = rows[~common], found[~common]
            bucket = ((found >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            out = [(made % buckets, ~made, training.astype("<i8").tobytes(),
                    np.asarray(part.column("mark")).tobytes())]
            for b in np.flatnonzero(np.diff(ends)):
                own = order[ends[b]:ends[b + 1]]
                sizes = np.bincount(rows[own], minlength=part.num_rows)
                out.append(row(int(b), made, np.where(training, sizes, -sizes), found[own]))
            yield sent(out)
            made += 1
    seen = np.flatnonzero(sums)
    bucket = ((keys[seen] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    if len(seen):
        yield sent([row(int(b), -(1 << 62), sums[seen[bucket == b]], keys[seen[bucket == b]])
                    for b in np.unique(bucket)])


COUNTED = "kind int, at long, value double, logs binary, known binary"
_LOGS, _MARKS, _MASS, _FREQUENT, _TOTAL, _DISTINCT = range(6)


def _counted(group: pa.Table) -> pa.Table:
    """Counts of one bucket's words, and what they add to each document that has them."""
    pieces = group.column("piece").to_pylist()
    sizes = [np.frombuffer(x, "<i8") for x in group.column("sizes").to_pylist()]
    found = group.column("keys").to_pylist()
    out = []
    held = [k for k, piece in enumerate(pieces) if piece >= 0]
    summed = [k for k, piece in enumerate(pieces) if piece == -(1 << 62)]
    for k, piece in enumerate(pieces):
        if piece < 0 and k not in summed:
            out.append((_MARKS, ~piece, None, found[k], b""))
    keys = np.concatenate([np.frombuffer(found[k], np.uint64) for k in held + summed]
                          or [np.zeros(0, np.uint64)])
    weights = np.concatenate([np.repeat(sizes[k] > 0, np.abs(sizes[k])) for k in held]
                             + [sizes[k] for k in summed] or [np.zeros(0)]).astype(np.float64)
    distinct, which = np.unique(keys, return_inverse=True)
    counts = np.bincount(which, weights, minlength=len(distinct))
    logs, known, first = np.log10(counts + 0.5)[which], (counts > 0)[which], 0
    for k in held:
        each = np.abs(sizes[k])
        last = first + int(each.sum())
        ends = np.concatenate([[0], np.cumsum(each)])
        parts = [np.concatenate([[0], np.cumsum(x[first:last])])[ends] for x in (logs, known)]
        out.append((_LOGS, pieces[k], None, np.diff(parts[0]).tobytes(),
                    np.diff(parts[1]).astype("<i4").tobytes()))
        first = last
    often = np.unique(which[first:])
    out += [(_FREQUENT, int(distinct[k].astype(np.int64)), counts[k], None, None) for k in often]
    seen = counts > 0
    mass = np.bincount(class_of(distinct[seen]), counts[seen] + 0.5,
                       minlength=CLASSES)
    out += [(_MASS, k, mass[k], None, None) for k in np.flatnonzero(mass)]
    out += [(_TOTAL, 0, counts.sum(), None, None), (_DISTINCT, 0, float(seen.sum()), None, None)]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
        pa.int32(), pa.int64(), pa.float64(), pa.binary(), pa.binary()), strict=True)],
        names=["kind", "at", "value", "logs", "known"])


def _added(group: pa.Table) -> pa.Table:
    """Sums per document of one slice over all buckets."""
    rows = group.to_pylist()
    marks = np.frombuffer(next(r["logs"] for r in rows if r["kind"] == _MARKS), np.int64)
    logs, known = np.zeros(len(marks)), np.zeros(len(marks), np.int64)
    # In a fixed order, so that sums don't depend on how the shuffle delivered them.
    for r in sorted((r for r in rows if r["kind"] == _LOGS), key=lambda r: r["logs"]):
        logs += np.frombuffer(r["logs"])
        known += np.frombuffer(r["known"], "<i4")
    return pa.table({"mark": marks, "rare_logs": logs, "rare_known": known})


# --- the network -----------------------------------------------------------------------------

def run_network(read: np.ndarray, h: np.ndarray, p: dict, learning: bool = False) -> tuple:
    """States after each of the words read, one row of words a step and one column a text.

    Also returns what each step had before it, its gates, recurrent part and candidate, which only
    ``learning`` needs; else one step's room serves all.  The end of a text clears the state.
    """
    steps, texts = read.shape
    given = (p["in"] @ p["embedding"][read.ravel()].T).reshape(-1, steps, texts)
    goes_on = (read != END).astype(h.dtype)
    kept = steps if learning else 1
    before, recurrent, new = (np.empty((kept, HIDDEN, texts), h.dtype) for _ in range(3))
    gates = np.empty((kept, 2 * HIDDEN, texts), h.dtype)
    states = np.ones((HIDDEN + 1, steps, texts), h.dtype)  # the last row is for the bias
    for t in range(steps):
        k = t % kept
        np.multiply(h, goes_on[t], out=before[k])
        held = p["h"] @ before[k]
        held[:2 * HIDDEN] += given[:2 * HIDDEN, t]
        np.tanh(held[:2 * HIDDEN], out=gates[k])
        gates[k] *= 0.5
        gates[k] += 0.5
        recurrent[k] = held[2 * HIDDEN:]
        np.tanh(given[2 * HIDDEN:, t] + gates[k, HIDDEN:] * recurrent[k], out=new[k])
        h = new[k] + gates[k, :HIDDEN] * (before[k] - new[k])
        states[:-1, t] = h
    return states, before, gates, recurrent, new


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


def predict(states: np.ndarray, wanted: np.ndarray, p: dict) -> tuple:
    """Shares of all classes after each state, and of the members of the wanted word's class.

    The latter are ordered by class, without ends; ``order`` and ``cuts`` tell where they belong.
    """
    classes = (wanted // MEMBERS).astype(np.uint8)
    order = np.argsort(classes, kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(CLASSES))
    order = order[:cuts[-1]]
    by_class, own = _softmax(p["class"] @ states), np.take(states, order, axis=1)
    members = np.empty((MEMBERS, len(order)), states.dtype)
    for c in range(ENDINGS):
        part = slice(cuts[c], cuts[c + 1])
        np.matmul(p["member"][c], own[:, part], out=members[:, part])
    return by_class, _softmax(members), own, order, cuts


def new_network(seen: np.ndarray, seed: int = 1) -> dict:
    """Small random weights; the biases hold how often each class and member was seen."""
    rng = np.random.default_rng(seed)
    p = {"embedding": rng.normal(0, 0.3, (CLASSES * MEMBERS, INPUT)),
         "in": rng.normal(0, 0.2, (3 * HIDDEN, INPUT)), "h": rng.normal(0, 0.2, (3 * HIDDEN, HIDDEN)),
         "class": rng.normal(0, 0.1, (CLASSES, HIDDEN + 1)),
         "member": rng.normal(0, 0.1, (ENDINGS, MEMBERS, HIDDEN + 1))}
    each, within = seen.sum(axis=1) + 0.5, seen[:ENDINGS] + 1e-6
    within[:, 0] += 0.5  # a class always has room for new words
    p["class"][:, -1] = np.log(each / each.sum())
    p["member"][:, :, -1] = np.log(within / within.sum(axis=1, keepdims=True))
    return {k: v.astype(np.float32) for k, v in p.items()}


def gradients(text: np.ndarray, h: np.ndarray, p: dict) -> tuple[float, dict, np.ndarray]:
    """Mean loss over one window of texts, its gradients, and the state to go on from.

    Each row of ``text`` predicts the next one; nothing flows back beyond the first.
    """
    read, wanted = text[:-1], text[1:].ravel()
    steps, texts = read.shape
    states, before, gates, recurrent, new = run_network(read, h, p, learning=True)
    h, flat_states = states[:-1, -1], states.reshape(HIDDEN + 1, -1)
    by_class, by_member, own, order, cuts = predict(flat_states, wanted, p)
    right = wanted // MEMBERS, np.arange(len(wanted))
    right_member = wanted[order] % MEMBERS, np.arange(len(order))
    loss = -(np.log(by_class[right]).sum() + np.log(by_member[right_member]).sum()) / len(wanted)
    by_class[right] -= 1
    by_member[right_member] -= 1
    grads = {"class": by_class @ flat_states.T, "member": np.empty_like(p["member"])}
    back, inner = p["class"][:, :-1].T @ by_class, np.empty((HIDDEN, len(order)), h.dtype)
    for c in range(ENDINGS):
        part = slice(cuts[c], cuts[c + 1])
        np.matmul(p["member"][c, :, :-1].T, by_member[:, part], out=inner[:, part])
        np.matmul(by_member[:, part], own[:, part].T, out=grads["member"][c])
    back[:, order] += inner
    back = np.ascontiguousarray(back.reshape(HIDDEN, steps, texts).transpose(1, 0, 2))

    # How much each gate's input moves the new state, for all steps at once.
    update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    to_new = (1 - update) * (1 - new * new)
    slopes = np.empty((steps, 3, HIDDEN, texts), h.dtype)
    slopes[:, 0] = 2 * (before - new) * update * (1 - update)
    slopes[:, 1] = 2 * to_new * recurrent * reset * (1 - reset)
    slopes[:, 2] = to_new * reset
    down, home, goes_on = np.zeros_like(h), np.ascontiguousarray(p["h"].T), read != END
    for t in range(steps - 1, -1, -1):
        back[t] += down
        slopes[t] *= back[t]
        down = back[t] * update[t]
        down += home @ slopes[t].reshape(3 * HIDDEN, texts)
        down *= goes_on[t]
    held = slopes.reshape(steps, 3 * HIDDEN, texts)
    grads["h"] = sum(held[t] @ before[t].T for t in range(steps))
    slopes[:, 2] = to_new * back
    held = np.ascontiguousarray(held.transpose(1, 0, 2)).reshape(3 * HIDDEN, -1)
    ids = read.ravel()
    grads["in"] = held @ p["embedding"][ids]
    order = np.argsort(ids.astype(np.uint16), kind="stable")
    firsts = np.flatnonzero(np.diff(ids[order], prepend=-1))
    grads["embedding"] = np.zeros_like(p["embedding"])
    grads["embedding"][ids[order[firsts]]] = np.add.reduceat((held.T @ p["in"])[order], firsts, axis=0)
    return loss, {k: grads[k] / len(wanted) for k in p}, h


def train_network(stream: np.ndarray, network: dict, passes: int = 2,
                  done: float = 0.0, part: float = 1.0) -> dict:
    """Fit by truncated backpropagation: gradients end with a window, the state goes on.

    ``stream`` holds the words of whole texts, each closed by END, which clears the
    state.  ``done`` is the share of the whole fit that came before and ``part`` this call's;
    steps get smaller over the whole fit.
    """
    p = {k: v.copy() for k, v in network.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    windows = -(-len(stream) // (STREAMS * WINDOW))
    steps = windows * WINDOW
    # The last window is filled up from the start, so that no word is left out.
    text = np.resize(stream, steps * STREAMS).reshape(STREAMS, steps).T.astype(np.int64)
    text = np.concatenate([np.full((1, STREAMS), END), text])
    turn, turns = 0, passes * windows
    for _ in range(passes):
        h = np.zeros((HIDDEN, STREAMS), np.float32)
        for first in range(0, steps, WINDOW):
            _, grads, h = gradients(text[first:first + WINDOW + 1], h, p)
            turn += 1
            rate = 0.01 * (1 - 0.95 * (done + part * turn / (turns + 1)))
            for k, g in grads.items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                p[k] -= rate / (1 - 0.9 ** turn) * mean / (
                    np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return p


def _streams(batches, keys: np.ndarray, members: np.ndarray):
    """Every text's words as the network's numbers, closed by END."""
    for batch in batches:
        for part in slices(batch, most=1 << 19):
            cuts, found = encode_words(part.column("text"))
            numbers = members_of(found, *look_up(found, keys), members)
            closed = np.insert(numbers, cuts[1:], END).astype("<u2").tobytes()
            ends = (2 * (cuts + np.arange(len(cuts)))).tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column("shard"), part.column("mark"),
                 pa.array([closed[a:b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary())],
                ["shard", "mark", "words"])


def _fitted(group: pa.Table, network: dict, turn: int, turns: int) -> pa.Table:
    """The network after it has learned from one shard, times the shard's words."""
    texts = group.sort_by("mark").column("words").to_pylist()
    stream = np.frombuffer(b"".join(texts), "<u2")
    fitted = train_network(stream, network, 1 if turn else 2, turn / turns, 1 / turns)
    flat_weights = np.concatenate([v.ravel() for v in fitted.values()]).astype(np.float64)
    return pa.table({"shard": group.column("shard")[:1], "n": pa.array([len(stream)], pa.int64()),
                     "weights": [(flat_weights * len(stream)).tobytes()]})


def _summed(group: pa.Table) -> pa.Table:
    """Sum of some copies' weights, in a fixed order."""
    group = group.sort_by("shard")
    total = sum(np.frombuffer(x) for x in group.column("weights").to_pylist())
    return pa.table({"shard": group.column("shard")[:1], "n": pa.array([sum(group.column("n").to_pylist())], pa.int64()),
                     "weights": [total.tobytes()]})


def _round(streams: DataFrame, network: dict, turn: int, turns: int) -> list:
    """Weights after one round, as a few sums over the copies of its shards."""
    first, form = (1 << turn) - 1, "shard long, n long, weights binary"
    copies = (streams.where(F.col("shard").between(first, 2 * first))
              .repartition(1 << turn, "shard").groupBy("shard").applyInArrow(
                  lambda group: _fitted(group, network, turn, turns), form))
    return sorted(copies.groupBy(F.pmod("shard", F.lit(AVERAGERS))).applyInArrow(
        lambda group: _summed(group), form).collect(), key=lambda r: r.shard)


def fit_network(texts: DataFrame, size: int, keys: np.ndarray, members: np.ndarray,
                network: dict) -> dict:
    """Fit a new network to all ``texts`` (text and mark), which have ``size`` bytes."""
    turns = (-(-size // SHARD_BYTES) or 1).bit_length()
    shard = F.pmod(F.xxhash64("mark"), F.lit((1 << turns) - 1))
    streams = stored(texts.select("text", "mark", shard.alias("shard")).mapInArrow(
        partial(_streams, keys=keys, members=members), "shard long, mark long, words binary"))
    for turn in range(turns):
        if sums := _round(streams, network, turn, turns):
            mean = sum(np.frombuffer(r.weights) for r in sums) / sum(r.n for r in sums)
            cuts = np.cumsum([v.size for v in network.values()])[:-1]
            network = {k: x.reshape(v.shape).astype(np.float32) for (k, v), x in zip(
                network.items(), np.split(mean, cuts), strict=True)}
    return network


def text_scores(cuts: np.ndarray, numbers: np.ndarray, p: dict) -> np.ndarray:
    """Log10 probability of each text's words as the network numbers them, its end included."""
    # Every text follows an end, the first one too.
    stream = np.concatenate([[END], np.insert(numbers, cuts[1:], END)])
    out = np.zeros(len(cuts) - 1)
    by_length = np.argsort(-np.diff(cuts), kind="stable")
    for first in range(0, len(out), TOGETHER):
        rows = by_length[first:first + TOGETHER]
        starts, sizes = cuts[rows] + rows, np.diff(cuts)[rows] + 1
        h, t = np.zeros((HIDDEN, len(rows)), np.float32), 0
        while t < sizes[0]:
            active = int(np.searchsorted(-sizes, -t))
            at = np.arange(t, min(sizes[0], t + max(1, STEP_WORDS // active)))[:, None]
            inside = at < sizes[:active]
            places = np.where(inside, starts[:active] + at, 0)
            states = run_network(stream[places], h[:, :active], p)[0]
            h, t = states[:-1, -1], t + len(at)
            wanted = stream[places + 1][inside]
            by_class, by_member, _, order, _ = predict(states[:, inside], wanted, p)
            found = np.log10(by_class[wanted // MEMBERS, np.arange(len(wanted))])
            found[order] += np.log10(by_member[wanted[order] % MEMBERS, np.arange(len(order))])
            out[rows[:active]] += np.bincount(np.nonzero(inside)[1], found, minlength=active)
    return out


# --- scoring ---------------------------------------------------------------------------------

def _scored(batches, model: dict):
    keys, logs, known = model["keys"], model["logs"], model["known"]
    names = ["doc_id", "mark", "held_out", "n_tokens", "often_logs", "often_known", "word_score"]

    def told(parts):
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
        *plain, shares, sizes, numbers = columns
        scores = text_scores(np.concatenate([[0], np.cumsum(sizes)]), numbers, model["network"])
        doc, mark, held, often, seen = plain
        return pa.RecordBatch.from_arrays([
            pa.array(doc, pa.int64(), from_pandas=True), pa.array(mark), pa.array(held),
            pa.array(sizes + 1), pa.array(often), pa.array(seen), pa.array(scores + shares)], names)

    held, waiting = [], 0
    for batch in batches:
        for part in slices(batch, most=1 << 19):
            cuts, found = encode_words(part.column("text"))
            place, common = look_up(found, keys)
            numbers = members_of(found, place, common, model["members"])
            each, seen = np.zeros(len(found)), np.zeros(len(found), bool)
            each[common], seen[common] = logs[place[common]], known[place[common]]
            # Rare words share their member by count; the counts of the rarest are added later.
            shares = np.where(numbers % MEMBERS == 0, each - model["mass"][numbers // MEMBERS], 0)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[cuts]) for x in (each, seen, shares)]
            docs = np.array(part.column("doc_id").to_pylist(), object)
            held.append((docs, np.asarray(part.column("mark")),
                         np.array(part.column("held_out").to_pylist(), bool), sums[0],
                         sums[1].astype(np.int64), sums[2], np.diff(cuts), numbers.astype(np.int16)))
            waiting += len(numbers)
            if waiting > 1 << 23:
                yield told(held)
                held, waiting = [], 0
    if held:
        yield told(held)


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under the network and under word counts alone.

    ``documents`` has doc_id, text and held_out; rows held out teach nothing.  Words are parted by
    ASCII white space, A-Z lower-cased, and every text closes with an end token.  Null texts
    are empty.  Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (counts with half a token added to each) and score, for every row.

    The counts, the choice of frequent words and the network all come from all training rows.
    """
    rows = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"),
                            F.xxhash64("doc_id", "text").alias("mark"))
    sizes = rows.agg(F.sum(F.octet_length("text")).alias("bytes"),
                     F.sum(F.when(~F.col("held_out"), F.octet_length("text"))).alias("taught"),
                     F.count_if(~F.col("held_out")).alias("training")).first()
    training = rows.where(~F.col("held_out"))
    keys, members, seen = frequent_words(training)
    seen[-1, 0] = sizes.training
    network = fit_network(training, sizes.taught or 0, keys, members, new_network(seen))

    buckets = max(64, -(-(sizes.bytes or 0) // BUCKET_BYTES))
    counted = stored(rows.mapInArrow(partial(_packets, keys=keys, buckets=buckets),
                                     "bucket long, piece long, sizes binary, keys binary")
                     .groupBy("bucket").applyInArrow(lambda group: _counted(group), COUNTED))
    sums = {(r.kind, r["at"]): r.value for r in counted.where(F.col("kind") >= _MASS).groupBy(
        "kind", "at").agg(F.sum("value").alias("value")).collect()}
    ending = float(sizes.training)
    total = sums.get((_TOTAL, 0), 0.0) + ending
    distinct = sums.get((_DISTINCT, 0), 0.0) + (ending > 0)
    often = np.array([sums.get((_FREQUENT, int(k)), 0.0) for k in keys.astype(np.int64)])
    # A class's rare words also hold half a token for words never seen.
    mass = np.array([sums.get((_MASS, k), 0.0) + 0.5 for k in range(CLASSES)])
    named = (members % MEMBERS > 0) & (often > 0)
    mass -= np.bincount(class_of(keys[named]), often[named] + 0.5, minlength=CLASSES)
    model = {"keys": keys, "members": members, "logs": np.log10(often + 0.5), "known": often > 0,
             "mass": np.log10(np.maximum(mass, 0.5)), "network": network}
    rare = (counted.where(F.col("kind") < _MASS).groupBy("at").applyInArrow(
        lambda group: _added(group), "mark long, rare_logs double, rare_known long")
        .groupBy("mark").agg(F.first("rare_logs").alias("rare_logs"),
                             F.first("rare_known").alias("rare_known")))
    scored = rows.mapInArrow(
        partial(_scored, model=model), "doc_id long, mark long, held_out boolean, n_tokens long, "
        "often_logs double, often_known long, word_score double")
    logs = F.col("often_logs") + F.col("rare_logs")
    floor = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(rare, "mark").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("often_known") + F.col("rare_known") + int(ending > 0)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (logs + float(np.log10(ending + 0.5)) - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("word_score") + F.col("rare_logs")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``, with a fifth of them held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(documents.withColumn("held_out", held_out(parts=5, part=1)))
