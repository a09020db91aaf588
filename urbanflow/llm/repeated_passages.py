"""Removes word passages that occur more than once, within or across texts.

A window is a run of consecutive words in one text. Each word goes that lies in
a window whose words also start anywhere else; all places lose it alike. Every
window contains one of the blocks that start at fixed places of its text, each
half a window long. So the fixed blocks of all texts are the index, and the
rolling windows of the same length are its probes. A hit is extended: windows
around it are compared whole, and those that repeat join to maximal repeats.
Texts are read in three passes over one shuffle; only hashes move in between.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .keyed_arrays import (BLOCK, PART, ROW, answered, arrays, beside, column, in_blocks,
                           parts_of, ranges)
from .words import Words, hash_windows, hash_words

WINDOW = 35
_SENT = f"{PART} int, {BLOCK} int, keys binary, counts binary"
_ADDED = "n_words bigint, n_removed bigint, kept_text string"
_BACK = f"{BLOCK} int, {PART} int, keys binary"
#: What a probe's count byte says besides a number up to 2: a fixed block has it.
_ANCHOR = 4


def _send(block: int, keys: np.ndarray, counts: np.ndarray, parts: int, kind: str) -> pa.Table:
    found = [(part, block, keys[at].astype(kind).tobytes(), counts[at].tobytes())
             for part, at in ranges(keys, parts)]
    columns = list(zip(*found, strict=True)) or [[]] * 4
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=[PART, BLOCK, "keys", "counts"])


def _probes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all texts and where they start."""
    windows = hash_windows(words.hashes, size)
    starts = np.flatnonzero(words.room()[: len(windows)] >= size)
    return windows[starts], starts


def _repeated(rows: pa.Table, kind: str) -> pa.Table:
    """For each block, which of its keys occur twice in all blocks, if one is a fixed block's."""
    keys, counts = arrays(rows["keys"], kind), arrays(rows["counts"], np.uint8)
    every, which = np.unique(np.concatenate(keys), return_inverse=True)
    count = np.concatenate(counts)
    total = np.bincount(which, count & 3, len(every))
    anchored = np.bincount(which, count >> 2, len(every))
    hit = ((total > 1) & (anchored > 0))[which]
    ends = np.cumsum([len(x) for x in keys])[:-1]
    found = [x[h].tobytes() for x, h in zip(keys, np.split(hit, ends), strict=True)]
    return pa.table({BLOCK: rows[BLOCK], PART: rows[PART], "keys": pa.array(found, pa.binary())})


def _keys(rows: pa.Table, kind: str) -> np.ndarray:
    found = arrays(rows["keys"], kind)
    return np.sort(np.concatenate(found)) if found else np.zeros(0, kind)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    return known[at] == values


def _covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a run of size words that begins at one of the starts."""
    edges = np.zeros(n + 1, np.int32)
    edges[starts] += 1
    np.subtract.at(edges, starts + size, 1)
    return np.cumsum(edges[:n]) > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Adds n_words, n_removed and kept_text, the words that stay joined by one space.

    Words are runs of anything but space and the controls 9 to 13, compared as
    they are. A null or empty text has no words, and an empty kept_text. Texts
    shorter than a window stay whole. Repeated rows repeat each other's
    passages. Columns of ``docs`` that have one of the added names are replaced;
    the others, whatever their names, stay.
    """
    parts, anchor = parts_of(docs), (window + 1) // 2
    blocks = in_blocks(docs, id_column, 2 * parts)

    def probe(rows: pa.Table) -> pa.Table:
        """Sends a block's rolling windows, marking those at fixed places."""
        words = hash_words(column(rows, text_column))
        keys, starts = _probes(words, anchor)
        fixed = (starts - np.repeat(words.bounds[:-1], np.diff(words.bounds))[starts]) % anchor == 0
        every, counts = np.unique(keys, return_counts=True)
        counts = np.minimum(counts, 2).astype(np.uint8)
        counts[np.searchsorted(every, np.unique(keys[fixed]))] |= _ANCHOR
        return _send(rows[BLOCK][0].as_py(), every, counts, parts, "<u4")

    def extend(rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Sends the whole windows around hits, to be compared in full."""
        words = hash_words(column(rows, text_column))
        keys, starts = _probes(words, anchor)
        at = starts[_among(keys.astype("<u4"), _keys(hits, "<u4"))]
        hit = np.zeros(len(words.hashes) + 1, np.int64)
        hit[at + 1] = 1
        before = np.cumsum(hit)
        whole, starts = _probes(words, window)
        near = before[starts + window - anchor + 1] > before[starts]
        every, counts = np.unique(whole[near], return_counts=True)
        counts = np.minimum(counts, 2).astype(np.uint8) | _ANCHOR
        return _send(rows[BLOCK][0].as_py(), every, counts, parts, "<u8")

    def remove(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        texts = column(rows, text_column)
        words = hash_words(texts)
        whole, starts = _probes(words, window)
        gone = _covered(starts[_among(whole, _keys(repeated, "<u8"))], window, len(words.hashes))
        removed = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
        kept = []
        for i, text in enumerate(texts):
            split = (text.as_py() or "").encode().split()
            if removed[i + 1] > removed[i]:
                stays = ~gone[words.bounds[i] : words.bounds[i + 1]]
                split = [split[j] for j in np.flatnonzero(stays).tolist()]
            kept.append(b" ".join(split).decode())
        return pa.table({ROW: rows[ROW], "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                         "n_removed": pa.array(np.diff(removed), pa.int64()),
                         "kept_text": pa.array(kept, pa.string())})

    hits = (blocks.groupBy(BLOCK).applyInArrow(probe, _SENT)
            .groupBy(PART).applyInArrow(lambda rows: _repeated(rows, "<u4"), _BACK))
    repeats = (blocks.groupBy(BLOCK).cogroup(hits.groupBy(BLOCK)).applyInArrow(extend, _SENT)
               .groupBy(PART).applyInArrow(lambda rows: _repeated(rows, "<u8"), _BACK))
    return beside(blocks.groupBy(BLOCK).cogroup(repeats.groupBy(BLOCK)).applyInArrow(
        remove, answered(blocks, _ADDED)), docs.columns, _ADDED)
