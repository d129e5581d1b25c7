"""Exact byte-pair encoding by longest matches, and decoding from an offset table.

An Aho-Corasick automaton reads a word's longest tokens from left to right.  Two neighbours stand
in the merged word only if no merge rule would have joined their edges earlier; a table of token
pairs holds the answers.  Where a pair fails, the word is taken back to a shorter token.  A word
has one sequence of tokens in which all neighbours agree, the one that the merge rules give.
"""

from __future__ import annotations

import json
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.llm.textblocks import SLICE_BYTES, slices
from stationwise.llm.tokens import PartCoder, encode_parts, tokenizer_path

_LAST = 0x1000  # added to the code point of a word's last character, which merges differently
_PAIRS_KEPT = 1_000_000
_NEVER = 1 << 30


def _closed(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _LAST)


class MergeCoder:
    """Tokens and merge rules of a tokenizer file with word ends and no decoder of its own."""

    def __init__(self, path: str):
        import ahocorasick
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        model = held["model"]
        suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix or held["decoder"]:
            raise ValueError(f"{path}: needs byte-pair merges with word ends and no decoder")
        tokenizer = Tokenizer.from_file(path)
        self.normal, self.parts = tokenizer.normalizer, tokenizer.pre_tokenizer
        vocabulary = model["vocab"]
        self.own = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.cut = self.own and re.compile(f"({'|'.join(map(re.escape, self.own))})")
        self.rank, self.halves, self.made_at = {}, {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.rank[pair] = rank
            self.halves[token], self.made_at[token] = pair, rank
        self.id = {(_closed(text.removesuffix(suffix)) if text.endswith(suffix) else text): token
                   for text, token in vocabulary.items()}
        self.size = {token: len(text) for text, token in self.id.items()}
        self.longest = ahocorasick.Automaton()
        for text, token in self.id.items():
            self.longest.add_word(text, token)
        self.longest.make_automaton()
        self.agreed: dict[int, bool] = {}

        # Where each id's text starts; a blank comes before every token.
        texts = {**{token: text for text, token in vocabulary.items()},
                 **{token: text for text, token in self.own.items()}}
        texts = [(" " + texts.get(k, "")).encode() for k in range(max(texts) + 1)]
        self.texts = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.cumsum([0, *map(len, texts)])

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stood at that edge while the token was made, and when each was merged."""
        out, until = [(token, _NEVER)], _NEVER
        while token in self.halves:
            token, until = self.halves[token][side], self.made_at[token]
            out.append((token, until))
        return out

    def agree(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart under the merge rules."""
        key = left << 32 | right
        if key not in self.agreed:
            if len(self.agreed) > _PAIRS_KEPT:
                self.agreed.clear()
            # Of equal merges the leftmost comes first, so it beats one within the right token.
            self.agreed[key] = not any(
                self.rank.get((a, b), _NEVER) < a_until and self.rank.get((a, b), _NEVER) <= b_until
                and (a, b) in self.rank
                for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))
        return self.agreed[key]

    def _shorter(self, text: str) -> str:
        """The longest token that is a proper beginning of this one, or nothing."""
        size = len(text) - 1
        while size > 0 and text[:size] not in self.id:
            size -= 1
        return text[:size]

    def backtrack(self, word: str) -> list[int]:
        """Tokens of one closed word; a position that has failed once is not tried again."""
        found, at, dead, text = [], 0, set(), None
        while at < len(word):
            if text is None:
                end, _ = next(self.longest.iter_long(word, at))
                text = word[at:end + 1]
            while text and (at + len(text) in dead
                            or found and not self.agree(found[-1], self.id[text])):
                text = self._shorter(text)
            if text:
                found.append(self.id[text])
                at, text = at + len(text), None
            else:  # nothing fits here, so the token before must be shorter
                dead.add(at)
                size = self.size[found.pop()]
                at -= size
                text = self._shorter(word[at:at + size])
        return found

    def _merged(self, words: list[str]) -> list[list[int]]:
        """Tokens of closed words: longest matches of all at once, mended where pairs disagree."""
        matches = list(self.longest.iter_long("".join(words)))
        ends, tokens = np.array(matches, np.int64).reshape(-1, 2).T
        cuts = np.searchsorted(ends, np.cumsum([0, *map(len, words)]))
        pairs, place = np.unique(tokens[:-1] << 32 | tokens[1:], return_inverse=True)
        good = np.array([self.agree(key >> 32, key & 0xFFFFFFFF) for key in pairs.tolist()], bool)
        apart = np.zeros(len(tokens), bool)
        apart[cuts[1:-1]] = True  # a word's first token has no neighbour before it
        wrong = np.flatnonzero(~good[place] & ~apart[1:]) + 1
        tokens = tokens.tolist()
        out = [tokens[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        for k in np.unique(np.searchsorted(cuts, wrong, "right") - 1).tolist():
            out[k] = self.backtrack(words[k])
        return out

    def _words(self, part: str) -> list[str]:
        """Closed words of a text without own tokens."""
        if part.isascii() and part.isalpha():
            return [_closed(part.lower())]
        return [_closed(word) for word, _ in
                self.parts.pre_tokenize_str(self.normal.normalize_str(part))]

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Ids of text parts that hold whole words."""
        words, plans = {}, []
        for part in parts:
            plan = []
            for piece in self.cut.split(part) if self.cut else [part]:
                if piece in self.own:
                    plan.append(~self.own[piece])
                elif piece:
                    plan += [words.setdefault(word, len(words)) for word in self._words(piece)]
            plans.append(plan)
        merged = self._merged(list(words)) if words else []
        return [[x for k in plan for x in (merged[k] if k >= 0 else [~k])] for plan in plans]

    def decode(self, ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
        """Texts of runs of ids; run k lies between cuts k and k + 1."""
        starts, ends = self.offsets[ids], self.offsets[ids + 1]
        first = cuts[:-1][cuts[:-1] < cuts[1:]]
        starts[first] += 1  # no blank before a text's first token
        sizes = ends - starts
        upto = np.concatenate([[0], np.cumsum(sizes)])
        data = self.texts[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [
            None, pa.py_buffer(upto[cuts].astype(np.int64)), pa.py_buffer(data)])


_loaded: dict[str, tuple[MergeCoder, PartCoder]] = {}


def _coder(path: str) -> tuple[MergeCoder, PartCoder]:
    if path not in _loaded:
        merges = MergeCoder(path)
        _loaded[path] = merges, PartCoder(merges.encode, merges.own)
    return _loaded[path]


def _with(batch: pa.RecordBatch, column: pa.Array, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def _encoded(batches, path: str):
    for batch in batches:
        for part in slices(batch):
            ids = encode_parts(part.column("text"), _coder(path)[1])
            yield _with(part.drop_columns(["text"]), pa.array(ids, pa.binary()), "token_ids")


def _decoded(batches, path: str):
    for batch in batches:
        column = batch.column("token_ids").fill_null(b"")
        upto = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(column), np.int64))])
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(upto, upto[first] + SLICE_BYTES)) - 1)
            ids = np.frombuffer(b"".join(column[first:last].to_pylist()), "<u4").astype(np.int64)
            texts = _coder(path)[0].decode(ids, (upto[first:last + 1] - upto[first]) // 4)
            yield _with(batch.slice(first, last - first), texts.cast(pa.string()), "decoded")
            first = last


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` by ``token_ids``: its ids as little-endian unsigned 32-bit integers.

    Every row keeps its other columns, also rows that repeat.  A null, empty or blank text has
    no ids.  The tokenizer's own tokens count where a text holds them as they are written.
    """
    rest = [c for c in documents.columns if c not in ("text", "token_ids")]
    schema = T.StructType([*[documents.schema[c] for c in rest],
                           T.StructField("token_ids", T.BinaryType())])
    return documents.select(*rest, "text").mapInArrow(partial(_encoded, path=tokenizer), schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``: the tokens of ``token_ids`` joined by blanks, as the tokenizer writes them.

    Null ids give an empty text.
    """
    rows = encoded.drop("decoded")
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(partial(_decoded, path=tokenizer), schema)


def document_codes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
                   ) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of all ``documents``."""
    path = tokenizer_path(tokenizer_dir)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(documents, path), path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
