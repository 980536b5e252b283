"""Words and word shingles of many texts at once, as numpy arrays over Arrow string data.

A word is a run of characters other than the ASCII blanks (space, tab, line feed, vertical
tab, form feed, carriage return). Words and shingles are represented by 64-bit hashes: a
word's bytes are read as digits of a number modulo 2**64, which prefix sums give for all
words of a chunk at once. Such numbers are weak for long words, so these have a digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
LONG_RUN = 32  # bytes; longer runs are hashed by a digest

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_DIGIT = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # of each word in data
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of texts of about ``CHUNK_BYTES``, each whole.

    Gives the first and last row, the bytes and each text's offset in them. Nulls are empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        to = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        to = min(max(to, row + 1), len(column))
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, between: np.ndarray = _BLANK) -> Words:
    """Find and hash the words of one chunk, A-Z read as a-z if ``lower``.

    ``between`` tells for each of the 256 bytes whether it separates words.
    """
    n = len(data)
    if lower:
        data = _LOWER[data]
    blank = between[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= blank[:-1]
    after[:-1] |= blank[1:]
    start, end = np.flatnonzero(before & ~blank), np.flatnonzero(after & ~blank) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), hash_runs(data, start, end))


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each run of bytes from ``start`` up to ``end``."""
    n = len(data)
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_DIGIT[data] * power[:n], out=total[1:])
    value = mix((total[end] - total[start]) * inverse[start])
    for i in np.flatnonzero(end - start > LONG_RUN).tolist():
        value[i] = int.from_bytes(blake2b(data[start[i] : end[i]], digest_size=8).digest(), "little")
    return value


def packed(data: np.ndarray, start: np.ndarray, end: np.ndarray, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Copy runs of bytes one after another, ``gap`` spaces after each; also gives their offsets."""
    length = end - start + gap
    bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)])
    out = data[np.minimum(np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], length), len(data) - 1)]
    for k in range(1, gap + 1):
        out[bounds[1:] - k] = 32
    return out, bounds


def strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Runs of bytes as strings."""
    out, bounds = packed(data, start, end)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(out)).cast(pa.string())


def pieces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut one chunk's texts before each run of ASCII blanks, which stays with the word after it."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _BLANK[data[1:]] & ~_BLANK[data[:-1]]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    cut[len(data)] = False
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data)) if len(start) else start
    return Words(data, start, end, np.searchsorted(start, offsets), hash_runs(data, start, end))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``size`` words of each text, sorted, and their offsets.

    A text with fewer words has its whole word sequence as its only shingle, and a text
    without words has none.
    """
    h, first = found.hash, found.first
    n_words = np.diff(first)
    odd = [np.uint64(2 * k * 0x632BE59BD9B4E019 + 1 & 2**64 - 1) for k in range(1, size + 1)]
    value = np.zeros(len(h), np.uint64)
    for k in range(min(size, len(h))):
        value[: len(h) - k] += h[k:] * odd[k]
    keep = np.ones(len(h), bool)
    for k in range(1, size):
        keep[first[1:][n_words >= k] - k] = False
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = n_words[short] > k
        whole[has] += h[first[short][has] + k] * odd[k]
    value[first[short]] = whole + n_words[short].astype(np.uint64)
    keep[first[short]] = True
    value = mix(value[keep])
    offsets = np.concatenate([[0], np.cumsum(np.where(n_words >= size, n_words - size + 1, n_words > 0))])
    return distinct(value, offsets)


def distinct(value: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment in place and drop its repeated values."""
    sort_segments(value, offsets)
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    new[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return value[new], kept[offsets]


def sort_segments(value: np.ndarray, offsets: np.ndarray) -> None:
    bounds = offsets.tolist()
    for a, b in zip(bounds, bounds[1:]):
        value[a:b].sort()


def segment_sums(value: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, value.dtype), np.cumsum(value, dtype=value.dtype)])
    return total[offsets[1:]] - total[offsets[:-1]]
