"""Tokenise whole texts, encoding each distinct piece of text once.

Tokenizers that split text at blanks give the same ids for a text and for its pieces cut
before each run of blanks, in turn. Text repeats its words, so a task looks up most pieces. A text
where a cut is not safe, because a piece ends in another kind of blank, is encoded as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from paylanes.llm import text_arrays as ta

CACHED_PIECES = 1_000_000  # about 40 bytes each


class PieceEncoder:
    """Token ids of texts; pieces are told apart by a 64-bit hash.

    The cache holds plain arrays: sorted hashes with the place of each piece's ids in ``flat``.
    """

    def __init__(self, encode_texts: Callable[[list[str]], Sequence[Sequence[int]]]):
        self.encode_texts = encode_texts
        self._clear()

    def _clear(self) -> None:
        self.keys, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.flat, self.start = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.whole = np.zeros(0, bool)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For runs of rows: the first and last row, all token ids and each text's offset in them."""
        for a, b, data, offsets in ta.chunks(column):
            found = ta.pieces(data, offsets)
            codes = self._codes(found)
            length = np.diff(self.start)[codes]
            bounds = np.concatenate([[0], np.cumsum(length)])
            ids = self.flat[np.repeat(self.start[codes] - bounds[:-1], length) + np.arange(bounds[-1])]
            bounds = bounds[found.first]
            bad = self.whole[codes]
            last = found.first[1:][found.first[1:] > found.first[:-1]] - 1
            bad[last] = False  # a blank may end a text
            if bad.any():
                rows = np.unique(np.searchsorted(found.first, np.flatnonzero(bad), "right") - 1)
                again = self.encode_texts([data[offsets[i] : offsets[i + 1]].tobytes().decode() for i in rows])
                parts = np.split(ids, bounds[1:-1])
                for i, new in zip(rows.tolist(), again):
                    parts[i] = np.array(new, np.uint32)
                ids, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            yield a, b, ids, bounds

    def _codes(self, found: ta.Words) -> np.ndarray:
        """The place of each piece in the cache, after encoding those that are new."""
        if len(self.keys) > CACHED_PIECES:
            self._clear()
        keys, at, inverse = np.unique(found.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        held = place < len(self.keys)
        held[held] = self.keys[place[held]] == keys[held]
        new = np.flatnonzero(~held)
        if len(new):
            texts = [found.data[found.start[j] : found.end[j]].tobytes().decode() for j in at[new]]
            ids = self.encode_texts(texts)
            codes = np.arange(len(self.whole), len(self.whole) + len(new), dtype=np.int32)
            self.flat = np.concatenate([self.flat, np.array([i for x in ids for i in x], np.uint32)])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum([len(x) for x in ids])])
            self.whole = np.concatenate([self.whole, np.array([t[-1].isspace() for t in texts], bool)])
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.codes = np.insert(self.codes, place[new], codes)
            place = np.searchsorted(self.keys, keys)
        return self.codes[place][inverse] if len(keys) else np.zeros(0, np.int32)


_kept: dict[tuple[Callable, int], PieceEncoder] = {}


def library_encoder(tokenizer: str) -> Callable[[list[str]], list[list[int]]]:
    """Encode with the tokenizers library; ``tokenizer`` is the file's content."""
    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()
    return lambda texts: [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def encoder(tokenizer: str, make: Callable = library_encoder) -> PieceEncoder:
    """This process's encoder for a tokenizer: tasks that follow each other share its cache."""
    key = make, hash(tokenizer)
    if key not in _kept:
        _kept.clear()
        _kept[key] = PieceEncoder(make(tokenizer))
    return _kept[key]
