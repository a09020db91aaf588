"""Byte-level BPE: encodes texts to ids and decodes ids to bytes.

The vocabulary is a file of base64 tokens with their ranks. A split pattern
cuts each text into pieces that are encoded apart. Within a piece, the pair of
neighbours with the lowest rank merges first, the leftmost at ties. A segment
tree over the byte positions holds the lowest pair rank of each range: a merge
costs a few updates of logarithmic depth, and a piece of n bytes n log n steps.
The trees of many short pieces advance together in NumPy arrays. Pieces repeat
a lot, so each task remembers those it has met, up to a fixed size.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 100 << 20  # bytes of words and pieces with their ids
_ENTRY = 160  # bytes of an entry beside its text and ids
SHORT = 64  # bytes of the longest piece that is merged together with others
_CHARS = 2_000_000  # characters handled at once
_NO_PAIR = (1 << 62) - 1
_AT = (1 << 30) - 1


class ByteBpe:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        # White space is what Unicode calls so, without the separators 28 to 31.
        white = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self.split = regex.compile(white).findall
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([*map(pairs.get, self.pairs.tolist()), _NO_PAIR], np.int64)
        self.bytes = np.array([ranks.get(bytes([i]), 0) for i in range(256)], np.int64)
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece of any length."""
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        size = 1 << (n - 1).bit_length()
        # Leaf i stands for the pair whose left half starts at byte i: its rank,
        # then i, so that the least value is the leftmost pair of lowest rank.
        tree = [_NO_PAIR] * (2 * size)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(i: int) -> int:
            middle = after[i]
            rank = ranks.get(piece[i : after[middle]]) if middle < n else None
            return _NO_PAIR if rank is None else rank << 30 | i

        def put(i: int, value: int) -> None:
            i += size
            tree[i] = value
            while i > 1:
                value = min(tree[i], tree[i ^ 1])
                i >>= 1
                if tree[i] == value:
                    break
                tree[i] = value

        tree[size : size + n] = map(pair, range(n))
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while tree[1] != _NO_PAIR:
            i = tree[1] & _AT
            gone = after[i]
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            put(gone, _NO_PAIR)
            put(i, pair(i))
            if i:
                put(before[i], pair(before[i]))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def _merge_together(self, pieces: list[bytes], size: int) -> list[bytes]:
        """What merge() gives, for many pieces of at most size bytes; size is a power of 2."""
        m, at = len(pieces), np.arange(size)
        lengths = np.fromiter(map(len, pieces), np.int64, m)
        data = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8)
        # Per piece, one more place than bytes: what comes after the last live token.
        ids = np.full((m, size + 1), -1, np.int64)
        ids[:, :size] = np.where(at < lengths[:, None], self.bytes[data].reshape(m, size), -1)
        after = np.minimum(np.arange(1, size + 2), size)[None, :].repeat(m, 0)
        before = np.maximum(np.arange(-1, size), 0)[None, :].repeat(m, 0)

        def pair(row: np.ndarray, i: np.ndarray) -> np.ndarray:
            left, right = ids[row, i], ids[row, after[row, i]]
            key = left << 32 | right
            found = np.searchsorted(self.pairs, key)
            found[found == len(self.pairs)] = 0
            known = (right >= 0) & (left >= 0) & (self.pairs[found] == key)
            return np.where(known, self.pair_ranks[found] << 30 | i, _NO_PAIR)

        def put(row: np.ndarray, i: np.ndarray, value: np.ndarray | int) -> None:
            i = i + size
            tree[row, i] = value
            for _ in range(size.bit_length() - 1):
                least = np.minimum(tree[row, i], tree[row, i ^ 1])
                i >>= 1
                tree[row, i] = least

        tree = np.full((m, 2 * size), _NO_PAIR, np.int64)
        if len(self.pairs):
            tree[:, size:] = pair(np.arange(m).repeat(size), np.tile(at, m)).reshape(m, size)
        for i in range(size - 1, 0, -1):
            tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])
        while len(row := np.flatnonzero(tree[:, 1] != _NO_PAIR)):
            i = tree[row, 1] & _AT
            gone = after[row, i]
            ids[row, i] = tree[row, 1] >> 30
            ids[row, gone] = -1
            after[row, i] = after[row, gone]
            before[row, after[row, i]] = i
            put(row, gone, _NO_PAIR)
            put(row, i, pair(row, i))
            earlier = i > 0
            row, i = row[earlier], before[row, i][earlier]
            put(row, i, pair(row, i))
        live = ids >= 0
        flat, ends = ids[live].astype("<u4").tobytes(), np.cumsum(live.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, texts: Iterable[str]) -> list[list[str]]:
        """Splits the texts, and remembers the ids of all their pieces."""
        split = [self.split(text) for text in texts]
        groups: dict[int, list[str]] = {}
        for piece in set(chain.from_iterable(split)) - self.pieces.keys():
            data = piece.encode()
            self.held += 2 * len(data) + _ENTRY
            if data in self.ranks:
                self.pieces[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > SHORT:
                self.pieces[piece] = np.array(self.merge(data), "<u4").tobytes()
            else:
                groups.setdefault(1 << (len(data) - 1).bit_length(), []).append(piece)
        for size, pieces in groups.items():
            for k in range(0, len(pieces), 20_000):
                part = pieces[k : k + 20_000]
                ids = self._merge_together([p.encode() for p in part], size)
                self.pieces.update(zip(part, ids, strict=True))
        return split

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        if self.held > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
            self.held = 0
        # A space with no other white space beside it always begins a piece, so
        # texts without such neighbours are looked up by the words between spaces.
        spaced = [text.split(" ") if not _WIDE.search(text) else None for text in texts]
        new = [*(set(chain.from_iterable(x[1:] for x in spaced if x)) - self.words.keys())]
        for word, split in zip(new, self._learn(" " + word for word in new), strict=True):
            ids = self.words[word] = b"".join(map(self.pieces.__getitem__, split))
            self.held += len(word) + len(ids) + _ENTRY
        whole = self._learn(x[0] if x else text for x, text in zip(spaced, texts, strict=True))
        return [b"".join(chain(map(self.pieces.__getitem__, first),
                               map(self.words.__getitem__, words[1:] if words else ())))
                for first, words in zip(whole, spaced, strict=True)]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        out, some, chars = [], [], 0
        for text in texts:
            some.append(text)
            chars += len(text)
            if chars > _CHARS:
                out += self._encode_some(some)
                some, chars = [], 0
        return out + self._encode_some(some)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_WIDE = re.compile(r" \s|\s ")


@lru_cache(maxsize=1)
def load_byte_bpe(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The encoder of a vocabulary file that every executor can read."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return ByteBpe(ranks, pattern)


def encode_texts(text: Column, path: str) -> Column:
    """The ids of each text, as little-endian unsigned 32-bit integers.

    Special tokens get no treatment: their strings are ordinary text. A null or
    empty text has no ids.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(load_byte_bpe(path).encode(x.as_py() or "" for x in texts), pa.binary())

    return encode(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The bytes that the ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = load_byte_bpe(path)
        return pa.array((bpe.decode(x.as_py() or b"") for x in ids), pa.binary())

    return decode(ids)


def round_trip(text: Column, path: str) -> Column:
    """A struct of each text's ids and the bytes that they decode to.

    It does both in one step, so that texts are encoded once and each worker
    holds one vocabulary. Odd texts are treated as by the two functions above.
    """

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = load_byte_bpe(path)
        ids = bpe.encode(x.as_py() or "" for x in texts)
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
            ["ids", "decoded"])

    return both(text)
