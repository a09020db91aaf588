"""Fingerprints of texts that stay alike when parts of a text stay the same.

Every window of 32 bytes has an entropy. Windows whose entropy is far from that
of running text are rare. A feature is the rarest window of enough of its
neighbourhoods, so an edit changes only the features near it. Features are
hashed into Bloom filters of 2048 bits; a filter that has taken 160 features is
full, and the next one follows. Two fingerprints are alike by the bits that
their filters share, less those expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import mix, portions, utf8

WINDOW = 32  # bytes of a feature, and windows of a neighbourhood
POPULARITY = 6  # neighbourhoods in which a feature must be the rarest window
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
TYPICAL_BITS = 3.5  # entropy of a window of running text
LEAST_BITS = 1.0  # windows below it, such as blank space, say nothing
_SLICE = 1 << 14
_PORTION = 1 << 19  # bytes of text read at once
_COMMON = 4095
_SCALE = 1 << 10
_COUNTS = np.arange(WINDOW + 2)
#: n * log2(n), as a whole number so that running sums are exact.
_N_LOG_N = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * _SCALE).astype(np.int32)
_STEPS = np.diff(_N_LOG_N)
_WEIGHTS = np.random.default_rng(32).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def _rarity(data: np.ndarray) -> np.ndarray:
    """Per window start, the distance of its entropy from the typical: low for rare windows."""
    n = len(data) - WINDOW + 1
    later = np.zeros(len(data), np.uint8)  # equal bytes among those of its window that follow
    earlier = np.zeros(len(data), np.uint8)  # and that precede
    for lag in range(1, WINDOW):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        later[:-lag] += equal
        earlier[lag:] += equal
    sums = np.empty(n, np.int32)  # of n * log2(n) over the counts n of a window's bytes
    sums[0] = _N_LOG_N[np.bincount(data[:WINDOW])].sum()
    np.take(_STEPS, earlier[WINDOW:], out=sums[1:])
    sums[1:] -= np.take(_STEPS, later[: n - 1])
    np.cumsum(sums, out=sums)
    # The entropy is log2(WINDOW) - sums / WINDOW.
    weak = sums > (np.log2(WINDOW) - LEAST_BITS) * WINDOW * _SCALE
    sums -= int((np.log2(WINDOW) - TYPICAL_BITS) * WINDOW * _SCALE)
    rare = _COMMON - 1 - np.minimum(np.abs(sums) >> 5, _COMMON - 1)
    rare[weak] = _COMMON
    return rare


def _features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the texts' features start, in order."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    n = len(data) - WINDOW + 1
    rarity = np.full(len(data) + WINDOW, _COMMON, np.int32)
    for low in range(0, n, _SLICE):
        high = min(n, low + _SLICE)
        rarity[low:high] = _rarity(data[low : high + WINDOW - 1])
    # Windows that reach over the end of their text are none.
    over = starts[1:][np.diff(starts) > 0]
    valid = np.ones(len(data), bool)
    for back in range(1, WINDOW):
        at = over - back
        valid[at[at >= 0]] = False
    rarity[: len(data)][~valid] = _COMMON
    votes = np.zeros(len(data) + WINDOW, np.int32)
    for low in range(0, n, _SLICE):
        high = min(n, low + _SLICE)
        # The least value is the rarest window, the leftmost at ties.
        least = rarity[low : high + WINDOW - 1].astype(np.int64) << 20
        least += np.arange(len(least))
        for width in (1, 2, 4, 8, 16):
            least = np.minimum(least[:-width], least[width:])
        voted = least[valid[low:high] & (least >> 20 < _COMMON)] & (1 << 20) - 1
        votes[low : high + WINDOW] += np.bincount(
            voted, minlength=high - low + WINDOW).astype(np.int32)
    return np.flatnonzero(votes >= POPULARITY)


def _filters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All Bloom filters, and where those of each text begin."""
    data, starts = utf8(texts)
    at = _features(data, starts)
    owner = np.searchsorted(starts, at, side="right") - 1
    hashes = np.zeros(len(at), np.uint64)
    for i in range(WINDOW):
        hashes += data[at + i] * _WEIGHTS[i]
    # A text without features, such as a very short one, is one feature itself.
    alone = np.setdiff1d(np.flatnonzero(np.diff(starts)), owner)
    whole = [int.from_bytes(sha256(data[starts[i] : starts[i + 1]]).digest()[:8]) for i in alone.tolist()]
    owner = np.concatenate([owner, alone])
    hashes = np.concatenate([mix(hashes), np.array(whole, np.uint64)])
    order = np.lexsort((np.arange(len(owner)), owner))
    owner, hashes = owner[order], hashes[order]
    # A feature that its text has already had adds nothing.
    _, first = np.unique(mix(hashes ^ mix(owner.astype(np.uint64))), return_index=True)
    first.sort()
    owner, hashes = owner[first], hashes[first]
    counts = np.bincount(owner, minlength=len(starts) - 1)
    begins = np.concatenate([[0], np.cumsum(-(-counts // FILTER_FEATURES))])
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    row = begins[owner] + place // FILTER_FEATURES
    bits = np.zeros((begins[-1], FILTER_BITS), bool)
    for i in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1), begins


def fingerprint(text: Column) -> Column:
    """A text's fingerprint: its Bloom filters in base64; empty for a null or empty text.

    Equal texts have equal fingerprints.
    """

    @F.arrow_udf("string")
    def make(texts: pa.Array) -> pa.Array:
        out = []
        for some in portions(texts, _PORTION):
            filters, begins = _filters(some)
            out += (base64.b64encode(filters[a:b].tobytes()).decode() for a, b in
                    zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True))
        return pa.array(out, pa.string())

    return make(text)


def _alike(one: str, other: str) -> float:
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = sorted((np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, FILTER_BITS // 8)
                        for x in (one, other)), key=len)
    sizes = np.bitwise_count(many).sum(1, dtype=np.int64)
    total = 0.0
    for bloom in few:
        size = int(np.bitwise_count(bloom).sum())
        shared = np.bitwise_count(many & bloom).sum(1, dtype=np.int64)
        chance, most = size * sizes / FILTER_BITS, np.minimum(size, sizes)
        total += float(np.max((shared - chance) / np.maximum(most - chance, 1e-9)))
    return min(1.0, max(0.0, total / len(few)))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are: 0 (by chance) to 1 (the same).

    Each filter of the shorter fingerprint counts with its best match in the
    other. A null fingerprint is like an empty one: only like its equal.
    """

    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array((_alike(a.as_py() or "", b.as_py() or "")
                         for a, b in zip(ones, others, strict=True)), pa.float64())

    return compare(one, other)
