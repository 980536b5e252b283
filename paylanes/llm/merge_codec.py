"""Byte-level BPE encoding and decoding with the merges applied here, not by a tokenizer library.

The symbols of a word stand in a row. A segment tree over the ranks of all adjacent pairs has
the lowest rank, the leftmost of equal ones, at its root. Merging that pair changes three
leaves, each in logarithmic time, until no pair can be merged. So a word of ``n`` symbols takes
``n log n`` steps, and a text without a blank is no slower than others. The trees of many short
words are rows of one array and take their steps together; a task merges a word once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylanes.llm.piece_encoder import encoder
from paylanes.llm.tables import schema_with

NONE = 1 << 62  # the rank of a pair that can't be merged
ADDED = "\0"  # marks added tokens; no symbol of a word is this character
SPACE = "\u0120"  # the symbol of a blank
SHARED_SYMBOLS = 65
CACHED_WORDS = 200_000


class MergeCodec:
    """Token ids of texts by the vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer: str):
        """``tokenizer`` is the content of a tokenizers file; one that needs more than merges is refused."""
        file = json.loads(tokenizer)
        model, added = file["model"], file["added_tokens"]
        kinds = [(file[part] or {}).get("type") for part in ("normalizer", "pre_tokenizer", "decoder")]
        options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
        if kinds != [None, "ByteLevel", "ByteLevel"] or any(model.get(o) for o in options) \
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.vocabulary = model["vocab"]
        self.added = {t["content"]: t["id"] for t in added}
        self.size = max([*self.vocabulary.values(), *self.added.values()]) + 1
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        keys = np.array([self.vocabulary[a] * self.size + self.vocabulary[b] for a, b in pairs], np.int64)
        self.made = np.array([self.vocabulary[a + b] for a, b in pairs], np.int64)
        self.pairs, self.ranks = np.unique(keys, return_index=True)
        self.split_words = Tokenizer.from_str(tokenizer).pre_tokenizer.pre_tokenize_str
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") \
            if self.added else None
        self.added_words = any(t.strip().isalpha() for t in self.added)
        self.words: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; words that are new to the cache are merged together."""
        texts = [self._split(t) for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list({w for words in texts for w in words if w not in self.words})
        self.words.update(zip(new, self._merge([
            [self.added[w[1:]]] if w[0] == ADDED else [self.vocabulary[symbol] for symbol in w] for w in new])))
        return [[i for w in words for i in self.words[w]] for words in texts]

    def _split(self, text: str) -> list[str]:
        """The words of a text, one symbol for each byte, and added tokens with a mark before them."""
        if text[1:].isalpha() and text.isascii() and text[0] == " " and not self.added_words:
            return [SPACE + text[1:]]  # the most frequent kind of text here: a blank and a plain word
        words = []
        for k, part in enumerate(self.split_added.split(text) if self.split_added else [text]):
            if k % 2:
                words.append(ADDED + part)
            elif part:
                words += [word for word, _ in self.split_words(part)]
        return words

    def _merge(self, words: list[list[int]]) -> list[list[int]]:
        """Apply all merges; words with trees of one size share arrays, one row for each word."""
        found = list(words)
        groups = defaultdict(list)
        for k, ids in enumerate(words):
            if len(ids) > SHARED_SYMBOLS:
                found[k] = self._merge_alone(ids)
            elif len(ids) > 1:
                groups[1 << (len(ids) - 2).bit_length()].append(k)
        for leaves, members in groups.items():
            rows = np.full((len(members), leaves + 2), -1, np.int64)
            length = np.array([len(words[k]) for k in members])
            rows[np.arange(leaves + 2) < length[:, None]] = [i for k in members for i in words[k]]
            self._merge_rows(rows, leaves)
            ends = np.cumsum((rows >= 0).sum(1)).tolist()
            ids = rows[rows >= 0].tolist()
            for k, a, b in zip(members, [0, *ends], ends):
                found[k] = ids[a:b]
        return found

    def _rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """What a leaf holds: the pair's rank, then its place, so that the leftmost of equal ranks is the least."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at] * width + place, NONE)

    def _merge_rows(self, ids: np.ndarray, leaves: int) -> None:
        """Merge the symbols of each row in place, all rows at once; merged symbols leave -1 behind."""
        tree = np.full((len(ids), 2 * leaves), NONE, np.int64)
        tree[:, leaves:] = self._rank(ids[:, :leaves], ids[:, 1 : leaves + 1], np.arange(leaves), leaves)
        for k in (leaves >> d for d in range(1, leaves.bit_length())):
            tree[:, k : 2 * k] = np.minimum(tree[:, 2 * k : 4 * k : 2], tree[:, 2 * k + 1 : 4 * k : 2])
        after = np.tile(np.minimum(np.arange(1, leaves + 3), leaves + 1), (len(ids), 1))
        before = np.tile(np.arange(-1, leaves + 1), (len(ids), 1))
        while len(row := np.flatnonzero(tree[:, 1] < NONE)):
            rank, i = np.divmod(tree[row, 1], leaves)
            gone = after[row, i]
            then = after[row, gone]
            ids[row, i], ids[row, gone] = self.made[rank], -1
            after[row, i], before[row, then] = then, i
            ahead = before[row, i]
            changed = [(row, i, self._rank(ids[row, i], ids[row, then], i, leaves))]
            for some, at, left, right in ((gone < leaves, gone, gone, gone), (ahead >= 0, ahead, ahead, i)):
                r, at = row[some], at[some]
                changed.append((r, at, self._rank(ids[r, left[some]], ids[r, right[some]], at, leaves)))
            for r, at, value in changed:
                tree[r, at + leaves] = value
            for r, at, _ in changed:
                at = at + leaves
                for _ in range(leaves.bit_length() - 1):
                    at >>= 1
                    tree[r, at] = np.minimum(tree[r, 2 * at], tree[r, 2 * at + 1])

    def _merge_alone(self, ids: list[int]) -> list[int]:
        """The same for one long word, with plain lists, which are faster for a single tree."""
        n, size, ids = len(ids), self.size, list(ids)
        ranks = self.rank_of
        leaves = 1 << (n - 2).bit_length()
        tree = [NONE] * (2 * leaves)
        for i in range(n - 1):
            tree[leaves + i] = ranks.get(ids[i] * size + ids[i + 1], NONE) * n + i
        for i in range(leaves - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] < NONE:
            rank, i = divmod(tree[1], n)
            gone = after[i]
            ids[i], ids[gone] = int(self.made[rank]), -1
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            for at in (gone, i, before[i]):
                if 0 <= at < n - 1:
                    mergeable = at != gone and after[at] < n
                    value = ranks.get(ids[at] * size + ids[after[at]], NONE) * n + at if mergeable else NONE
                    at += leaves
                    tree[at] = value
                    while at > 1:
                        value = min(value, tree[at ^ 1])
                        at >>= 1
                        if tree[at] == value:
                            break
                        tree[at] = value
        return [i for i in ids if i >= 0]

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))


def token_bytes(tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens one after another, and the offsets of each id."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    file = json.loads(tokenizer)
    found = {i: bytes(byte_of[c] for c in token) for token, i in file["model"]["vocab"].items()} \
        | {t["id"]: t["content"].encode() for t in file["added_tokens"]}
    tokens = [found.get(i, b"") for i in range(max(found) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def _encode_with(tokenizer: str):
    return MergeCodec(tokenizer).encode


Batches = Iterator[pa.RecordBatch]


def _encoded(batches: Batches, tokenizer: str) -> Batches:
    pieces = encoder(tokenizer, _encode_with)
    for batch in batches:
        for a, b, ids, bounds in pieces.encode(batch.column("text")):
            tokens = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), b - a, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), tokens.cast(pa.binary())], ["id", "tokens"])


def _decoded(batches: Batches, tokenizer: str, tokens_col: str) -> Batches:
    data, start = token_bytes(tokenizer)
    length = np.diff(start)
    for batch in batches:
        texts = []
        for tokens in batch.column(tokens_col):
            ids = np.frombuffer(tokens.as_py() or b"", "<u4")
            ends = np.cumsum(length[ids])
            at = np.repeat(start[ids] - ends + length[ids], length[ids]) + np.arange(ends[-1] if len(ids) else 0)
            texts.append(data[at].tobytes().decode("utf-8", "replace"))
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text of ``docs``: (id_col, tokens), the ids as little-endian unsigned 32-bit integers.

    Strings of added tokens within a text become those tokens; none are added. A null or empty text
    has no ids. Returns one row per input row, repeated ones too; other columns are ignored.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    rows = _texts(docs, id_col, text_col)
    return rows.mapInArrow(lambda batches: _encoded(batches, tokenizer), schema_with(rows.select("id"), "tokens binary")) \
        .withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_path: str, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids, added tokens included.

    Bytes that are no valid UTF-8 become replacement characters; no ids, or null, give an empty text.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    return encoded.mapInArrow(lambda batches: _decoded(batches, tokenizer, tokens_col), schema_with(encoded, "decoded string"))


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass: (id_col, n_tokens, ids_sha256, decoded_sha256).

    The first digest is that of the decimal ids joined by commas, the other that of the decoded text.
    Texts are read as by ``encode``.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    rows = _texts(docs, id_col, text_col)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Batches) -> Batches:
        for batch in _decoded(_encoded(batches, tokenizer), tokenizer, "tokens"):
            found = [np.frombuffer(t.as_py(), "<u4") for t in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(ids) for ids in found], pa.int64()),
                pa.array([digest(",".join(map(str, ids.tolist()))) for ids in found], pa.string()),
                pa.array([digest(t.as_py()) for t in batch.column("decoded")], pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return rows.mapInArrow(run, schema_with(rows.select("id"), "n_tokens long, ids_sha256 string, decoded_sha256 string")) \
        .withColumnRenamed("id", id_col)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
