"""Token ids of whole texts, with each distinct word encoded once per worker.

The word-level tokenizers in use lower-case texts and never join characters across blanks, tabs
and line ends, or a letter and a comma.  So a text's ids are those of its parts in order, and
"Rain," needs no entry beside "rain".  The tokenizer's own tokens, such as <|endoftext|>, count only
as they are written, so a word that has one is encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

import numpy as np

from stationwise.llm.textblocks import flat, prefix_sums, span_hashes, words

TOKENIZER = "word_bpe_49k.json"
END = 1
_GAPS = b" \t\n\r"
# Plain letters and digits are 1 and punctuation is 2, but for the apostrophe, which may join.
_KINDS = np.full(256, 4, np.uint8)
_KINDS[33:127] = [1 if chr(c).isalnum() else 4 if chr(c) == "'" else 2 for c in range(33, 127)]
_WORDS_KEPT = 1_200_000
_loaded: dict[str, PartCoder] = {}


class PartCoder:
    """Remembers the ids of distinct text parts; ``batch`` gives those of new ones.

    ``own`` are the tokenizer's own tokens.
    """

    def __init__(self, batch: Callable[[list[str]], Iterable[list[int]]], own: Iterable[str]):
        self.batch = batch
        self.known: dict[int, bytes] = {}
        self.added = re.compile(b"|".join(re.escape(t.encode()) for t in own) or b"(?!)")


def _library(path: str) -> PartCoder:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    batch = getattr(tokenizer, "encode_batch_fast", tokenizer.encode_batch)
    return PartCoder(lambda texts: (x.ids for x in batch(texts, add_special_tokens=False)),
                     [t.content for t in tokenizer.get_added_tokens_decoder().values()])


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def encode(column, path: str, end: int = END) -> list[bytes]:
    """Little-endian 32-bit ids of every text, closed by ``end``; null is an empty text."""
    if path not in _loaded:
        _loaded[path] = _library(path)
    closing = np.array([end], "<u4").tobytes()
    return [ids + closing for ids in encode_parts(column, _loaded[path])]


def encode_parts(column, coder: PartCoder) -> list[bytes]:
    """Little-endian 32-bit ids of every text, from those of its distinct parts."""
    known = coder.known
    data, at = flat(column)
    raw = data.tobytes()
    kinds = _KINDS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    edge[1:-1] |= kinds[1:] + kinds[:-1] == 3
    whole = [m.start() for m in coder.added.finditer(raw)]
    if whole:
        _, starts, ends = words(data, at, _GAPS)
        held = np.unique(np.searchsorted(starts, whole, "right") - 1)
        whole = starts[held]
        for a, b in zip(whole.tolist(), ends[held].tolist(), strict=True):
            edge[a + 1:b] = False
    _, starts, ends = words(data, np.flatnonzero(edge), _GAPS)
    hashes = span_hashes(prefix_sums(data, True), starts, ends)
    if len(whole):
        held = np.searchsorted(starts, whole)
        hashes[held] = ~span_hashes(prefix_sums(data, False), starts[held], ends[held])
    hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    keys = hashes.tolist()
    if len(known) > _WORDS_KEPT:
        known.clear()
    new = [k for k, key in enumerate(keys) if key not in known]
    if new:
        texts = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(),
                                                   ends[first[new]].tolist(), strict=True)]
        for k, found in zip(new, coder.batch(texts), strict=True):
            known[keys[k]] = np.array(found, "<u4").tobytes()
    ids = [known[key] for key in keys]
    sizes = np.array([len(x) // 4 for x in ids], np.int64)
    lengths = sizes[which]
    upto = np.concatenate([[0], np.cumsum(lengths)])
    place = np.repeat((np.cumsum(sizes) - sizes)[which] - upto[:-1], lengths)
    tokens = np.frombuffer(b"".join(ids), "<u4")[place + np.arange(len(place))].tobytes()
    cuts = (4 * upto[np.searchsorted(starts, at)]).tolist()
    return [tokens[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
