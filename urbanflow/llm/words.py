"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a maximal run of bytes other than space and the controls 9 to 13.
Equal words have equal hashes, wherever they stand. The chance that two given
words of a table share a hash is about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = bytes([32, *range(9, 14)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 18
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


class Words(NamedTuple):
    """hashes: one per word. bounds: text i has the words bounds[i] to bounds[i + 1]. sizes: bytes.

    begins: where each word begins in the bytes of all texts, end to end.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    begins: np.ndarray | None = None

    def room(self) -> np.ndarray:
        """Per word, the number of words from it to the end of its text, itself included."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hashes))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def portions(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts in portions of about so many bytes, or one text that is longer."""
    _, starts = utf8(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + size, side="right")) - 1)
        yield texts[low:high]
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that each output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_STEP to the powers 0 to n - 1, and their inverses modulo 2^64."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    up, down = np.full(n, _STEP), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """Hashes of all words; fold_case makes A-Z equal to a-z. Long texts go in slices."""
    data, starts = utf8(texts)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    inside = _IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = starts[(starts > 0) & (starts < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    del inside, begins, ends
    hashes, at = np.empty(len(first), np.uint64), 0
    while at < len(first):
        low = first[at]
        to = max(at + 1, int(np.searchsorted(last, low + _SLICE, side="right")))
        n = int(last[to - 1] - low)
        up, down = _powers(max(_SLICE, 1 << (n - 1).bit_length() if n > 1 else 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data[low : low + n]] * up[:n], out=sums[1:])
        begin, end = first[at:to] - low, last[at:to] - low
        hashes[at:to] = (sums[end] - sums[begin]) * down[begin]
        at = to
    return Words(mix(hashes), np.searchsorted(first, starts), last - first, first)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of size consecutive words, ignoring where texts end."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= _STEP
        out += words[i : i + n]
    return mix(out)
