"""Scores texts with a smoothed n-gram language model learnt from the same table.

The model is a weighted automaton. A state is a run of words seen in training.
Where a state has an arc for the next word, following it adds that n-gram's log
probability; where it has none, its failure arc adds the back-off weight and
leads to the state without the first word. One pass from left to right carries
the state and adds up the score.

The model grows with the corpus and is never in one place. Documents are dealt
into blocks; each block asks for the counts of its own n-grams and builds just
the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keyed_arrays import (BLOCK, PART, ROW, answered, beside, column, dense, in_blocks, parts_of,
                           ranges, undense)
from .words import Words, hash_words, mix

ORDER = 2
BACKOFF = 64.0  # imagined occurrences of each context, spread as the shorter context says
LEARN = "_learn"
_END = np.uint64(0x243F6A8885A308D3)  # stands after the last word of each text
_SENT = f"{PART} int, {BLOCK} int, keys array<binary>, counts array<binary>"
_ADDED = ("n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
          "score double")
_BACK = f"{BLOCK} int, {PART} int, counts array<binary>, tokens bigint, words bigint"


def _tokens(texts: pa.Array) -> Words:
    """The texts' words, A-Z lower-cased, each text followed by its end."""
    words = hash_words(texts, fold_case=True)
    hashes = np.insert(words.hashes, words.bounds[1:], _END)
    return Words(hashes, words.bounds + np.arange(len(words.bounds)),
                 np.insert(words.sizes, words.bounds[1:], 0))


def spelling(sizes: np.ndarray) -> np.ndarray:
    """The log10 chance of an unknown word, of so many bytes, among all unknown words.

    Each of its bytes, and its end, is one of 251 signs that are equally likely; a word
    has one byte at least. The end of a text is no word and is not spelt.
    """
    return np.where(sizes > 0, -sizes * np.log10(251) - np.log10(250), 0.0)


def _ngrams(tokens: Words, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, where each n-gram ends, its hash) for the sizes 1 to order."""
    place = np.arange(len(tokens.hashes)) - np.repeat(tokens.bounds[:-1], np.diff(tokens.bounds))
    hashes = tokens.hashes
    for size in range(1, order + 1):
        ends = np.flatnonzero(place >= size - 1)
        yield size, ends, hashes[ends]
        hashes = np.concatenate([hashes[:1], mix(hashes[:-1] * np.uint64(3) + tokens.hashes[1:])])


def _ask(rows: pa.Table, text: str, order: int, parts: int) -> pa.Table:
    """A block's distinct n-grams, with how often its training texts have them.

    One row for each range of hashes, with a list entry for each size of n-gram.
    """
    tokens = _tokens(column(rows, text))
    learn = np.asarray(column(rows, LEARN)).astype(bool)
    weight = np.repeat(learn, np.diff(tokens.bounds))
    found = {part: ([b""] * order, [b""] * order) for part in range(parts)}
    for size, ends, hashes in _ngrams(tokens, order):
        keys, which = np.unique(hashes, return_inverse=True)
        counts = np.bincount(which, weight[ends], len(keys))
        for part, at in ranges(keys, parts):
            found[part][0][size - 1] = dense(np.diff(keys[at], prepend=np.uint64(0)))
            found[part][1][size - 1] = dense(counts[at])
    found = {part: x for part, x in found.items() if any(x[0])}
    keys, counts = zip(*found.values(), strict=True) if found else ((), ())
    return pa.table({PART: pa.array(found, pa.int32()),
                     BLOCK: pa.array([rows[BLOCK][0].as_py()] * len(found), pa.int32()),
                     "keys": pa.array(keys, pa.list_(pa.binary())),
                     "counts": pa.array(counts, pa.list_(pa.binary()))})


def _answer(rows: pa.Table, blocks: int, order: int) -> pa.Table:
    """The counts over all blocks, in each block's order; and to every block, the sums."""
    told: dict[int, list[bytes]] = {block: [] for block in range(blocks)}
    sums = 0, 0
    asked = rows[BLOCK].to_pylist()
    for size in range(order):
        keys = [np.cumsum(undense(x[size].as_buffer()), dtype=np.uint64) for x in rows["keys"]]
        counts = np.concatenate([undense(x[size].as_buffer()) for x in rows["counts"]])
        every, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, counts, len(every))
        if not size:
            sums = int(total.sum()), int((total > 0).sum())
        ends = np.cumsum([len(x) for x in keys])[:-1]
        for block, one in zip(asked, np.split(total[which], ends), strict=True):
            told[block].append(dense(one))
    return pa.table({BLOCK: pa.array(told, pa.int32()),
                     PART: pa.array([rows[PART][0].as_py()] * blocks, pa.int32()),
                     "counts": pa.array(told.values(), pa.list_(pa.binary())),
                     "tokens": pa.array([sums[0]] * blocks, pa.int64()),
                     "words": pa.array([sums[1]] * blocks, pa.int64())})


class Automaton:
    """The states and arcs that the texts of one block can reach.

    State 0 has seen nothing, and an arc for every word, the unknown included.
    """

    def __init__(self, tokens: Words, counts: dict[int, np.ndarray], total: int, distinct: int,
                 order: int, backoff: float):
        self.arcs: dict[int, tuple[float, int]] = {}
        self.back: list[tuple[float, int]] = [(0.0, 0)]
        n = len(tokens.hashes)
        # Per token and size: the state of the n-gram ending there, and its probability.
        context = np.zeros(n, np.int64)
        shorter = np.zeros(n)
        seen_before, lower = np.full(n, float(total)), np.zeros(n, np.int64)
        for size, ends, hashes in _ngrams(tokens, order):
            keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            count = counts[size].astype(float)
            at = ends[first]
            if size == 1:
                words = which
                # Every distinct word is once more taken for an unknown one.
                chance = np.where(count > 0, count, distinct or 1) / max(1, total + distinct)
                known, begin = np.ones(len(keys), bool), np.zeros(len(keys), np.int64)
            else:
                begin = context[at - 1]
                chance = (count + backoff * shorter[at]) / (seen_before[at - 1] + backoff)
                known = count > 0
            state = np.zeros(len(keys), np.int64)
            if size < order:
                own = np.flatnonzero(count > 0)
                state[own] = len(self.back) + np.arange(len(own))
                weights = np.log10(backoff / (count[own] + backoff))
                self.back += zip(weights.tolist(), lower[at[own]].tolist(), strict=True)
            after = np.where(state > 0, state, lower[at])
            word, log = words[at], np.log10(chance)
            if size == 1:
                log = np.where(count > 0, log, log + spelling(tokens.sizes[at]))
            arc = (begin << 32 | word)[known].tolist()
            self.arcs.update(zip(arc, zip(log[known].tolist(), after[known].tolist(),
                                          strict=True), strict=True))
            # What the next size needs to know of the n-gram that ends at each token.
            context, seen_before = np.zeros(n, np.int64), np.zeros(n)
            context[ends], seen_before[ends] = state[which], count[which]
            shorter[ends] = chance[which]
            lower[ends] = after[which]
        self.words: list[int] = words.tolist()

    def score(self, begin: int, end: int) -> float:
        """The log10 probability of the tokens from begin to end."""
        arcs, back, state, total = self.arcs, self.back, 0, 0.0
        for word in self.words[begin:end]:
            arc = arcs.get(state << 32 | word)
            while arc is None:
                weight, state = back[state]
                total += weight
                arc = arcs.get(state << 32 | word)
            total += arc[0]
            state = arc[1]
        return total


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, backoff: float = BACKOFF,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds n_tokens, n_known, train_tokens, base_score and score to all rows.

    The model learns from the rows where ``learn`` is true. Tokens are words
    between white space, A-Z lower-cased, and one end of text. n_known counts
    those that training texts have, and train_tokens all of the latter's tokens.
    ``score`` is the log10 probability of the whole text; unknown words share
    what is left for them by their spelling. ``base_score`` is that of single words with
    one added to each count. A null or empty text is just its end. Without any
    training text, every word is unknown. Columns of ``docs`` that have one of
    the added names are replaced; repeated rows count as often as they occur.
    """
    parts = parts_of(docs)
    blocks = 4 * parts
    dealt = in_blocks(docs.withColumn(LEARN, F.coalesce(learn, F.lit(False))), id_column, blocks)

    def ask(rows: pa.Table) -> pa.Table:
        return _ask(rows, text_column, order, parts)

    def answer(rows: pa.Table) -> pa.Table:
        return _answer(rows, blocks, order)

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        tokens = _tokens(column(rows, text_column))
        told = told.sort_by(PART)
        total, distinct = (sum(told[x].to_pylist()) for x in ("tokens", "words"))
        counts = {size: np.concatenate([np.zeros(0), *(
            undense(x[size - 1].as_buffer()) for x in told["counts"] if len(x))])
            for size in range(1, order + 1)}
        model = Automaton(tokens, counts, total, distinct, order, backoff)
        known = counts[1][model.words] if model.words else np.zeros(0)
        base = np.log10((known + 1) / (total + distinct + 1))
        n_known = np.diff(np.concatenate([[0], np.cumsum(known > 0)])[tokens.bounds])
        scores = [model.score(a, b) for a, b in pairwise(tokens.bounds.tolist())]
        plain = np.add.reduceat(base, tokens.bounds[:-1]) if len(base) else base
        return pa.table({
            ROW: rows[ROW], "n_tokens": pa.array(np.diff(tokens.bounds), pa.int64()),
            "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array([total] * len(rows), pa.int64()),
            "base_score": pa.array(plain, pa.float64()), "score": pa.array(scores, pa.float64())})

    told = dealt.groupBy(BLOCK).applyInArrow(ask, _SENT).groupBy(PART).applyInArrow(answer, _BACK)
    return beside(dealt.groupBy(BLOCK).cogroup(told.groupBy(BLOCK)).applyInArrow(
        score, answered(dealt, _ADDED)), docs.columns, _ADDED)
