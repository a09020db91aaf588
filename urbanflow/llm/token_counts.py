"""Counts the tokens of texts under a unigram model of scored pieces.

A text's words, each with the spaces before it, are its pre-tokens. The best
way to cut a pre-token into pieces has the highest sum of scores. Forward
scores go from left to right, so pre-tokens with a common beginning share them:
the distinct new pre-tokens of many texts are put into a trie whose nodes hold
the best score and its number of pieces, computed once per prefix, for all nodes
of one depth together. The count at a pre-token's last node is remembered.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the lowest piece
REMEMBERED_WORDS, SHORT = 500_000, 64
_CHARS = 2_000_000  # characters handled at once
_SPACED = re.compile(" *[^ ]+| +")


class PieceCounts(dict):
    """Maps a pre-token to the number of pieces in its best segmentation.

    An unknown character costs one piece for each of its UTF-8 bytes. Of equal
    scores, the one with the longer last piece wins.
    """

    def __init__(self, scores: dict[str, float]):
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.longest = max(map(len, scores), default=1)
        # Every beginning of a piece has a number, and the score of those that are pieces.
        begun = {"": 0}
        for piece in scores:
            for end in range(1, len(piece) + 1):
                begun.setdefault(piece[:end], len(begun))
        self.scores = np.array([scores.get(part, -np.inf) for part in begun])
        arcs = sorted((begun[part[:-1]] << 21 | ord(part[-1]), i) for part, i in begun.items() if i)
        self.arcs, self.ends = np.array([*arcs, (np.iinfo(np.int64).max, 0)], np.int64).T.copy()

    def _follow(self, begun: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The beginnings that are one character longer; 0 where no piece goes on so."""
        arcs = begun << 21 | chars
        found = np.searchsorted(self.arcs, arcs)
        return np.where(self.arcs[found] == arcs, self.ends[found], 0)

    def _learn(self, words: list[str]) -> None:
        """Puts words into a trie, level by level, and remembers the counts at their ends."""
        words.sort()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.int64)
        shared = np.zeros(len(words), np.int64)  # characters in common with the word before
        shared[1:] = np.minimum.accumulate(chars[1:] == chars[:-1], axis=1).sum(1)
        shared[1:] = np.minimum(shared[1:], np.minimum(sizes[1:], sizes[:-1]))
        node, counts = np.zeros((2, len(words)), np.int64)
        score, pieces = np.zeros(1), np.zeros(1, np.int64)
        # What may become a piece of each node's prefix, from the longest such part to the
        # shortest: its number, and the score and pieces of the node that it begins after.
        parts = starts = begins = np.zeros((1, self.longest), np.int64)
        for depth in range(int(sizes.max())):
            new = (sizes > depth) & (shared <= depth)
            above, char = node[new], chars[new, depth]
            each = np.arange(len(above))
            parts = np.hstack([parts[above, 1:], np.zeros((len(above), 1), np.int64)])
            starts = np.hstack([starts[above, 1:], score[above, None]])
            begins = np.hstack([begins[above, 1:], pieces[above, None]])
            going = parts > 0
            going[:, -1] = True
            row, place = np.nonzero(going)
            parts[row, place] = self._follow(parts[row, place], char[row])
            sums = np.full((len(above), self.longest + 1), -np.inf)
            sums[:, 0] = score[above] + self.unknown
            sums[row, place + 1] = starts[row, place] + self.scores[parts[row, place]]
            best = sums.argmax(1)
            size = 1 + (char >= 1 << 7) + (char >= 1 << 11) + (char >= 1 << 16)
            pieces = np.where(best > 0, begins[each, best - 1] + 1, pieces[above] + size)
            score, node = sums[each, best], np.cumsum(new) - 1
            ended = sizes == depth + 1
            counts[ended] = pieces[node[ended]]
        self.update(zip(words, counts.tolist(), strict=True))

    def _count_long(self, word: str) -> int:
        """The count of one word of any length, which shares no prefix and is not remembered."""
        score, pieces = [0.0], [0]
        parts: list[tuple[int, int]] = []  # where each begins, and its number
        arcs, ends, scores = self.arcs, self.ends, self.scores
        for end, char in enumerate(word):
            best, count = score[end] + self.unknown, pieces[end] + len(char.encode())
            going = []
            for start, part in (*parts, (end, 0)):
                arc = part << 21 | ord(char)
                found = arcs.searchsorted(arc)
                if arcs[found] == arc:
                    part = int(ends[found])
                    going.append((start, part))
                    if score[start] + scores[part] > best:
                        best, count = float(score[start] + scores[part]), pieces[start] + 1
            parts = going
            score.append(best)
            pieces.append(count)
        return pieces[-1]

    def count(self, texts: list[str]) -> list[int]:
        """The number of pieces of each text; none for an empty one."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        split = []
        for text in texts:
            if "  " in text or text[-1:] == " ":
                split.append([x.replace(" ", SPACE) for x in _SPACED.findall(" " + text)])
            else:
                split.append((SPACE + text.replace(" ", " " + SPACE)).split(" ") if text else [])
        new = set(chain.from_iterable(split)) - self.keys()
        long = {word: self._count_long(word) for word in new if len(word) > SHORT}
        if len(long) < len(new):
            self._learn([*(new - long.keys())])
        return [sum(map(self.__getitem__, words)) if long.keys().isdisjoint(words) else
                sum(long[word] if word in long else self[word] for word in words)
                for words in split]


@lru_cache(maxsize=1)
def load_pieces(path: str) -> PieceCounts:
    """The pieces of a vocabulary file that every executor can read.

    The file lists its pieces from common to rare and has no probabilities. By
    Zipf's law, the piece in place r is given the score -ln(r + 1). Single
    characters end the list whatever their use; that makes them a last resort.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return PieceCounts({piece: -math.log(r + 1) for r, piece in enumerate(pieces, 1)})


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of each text; 0 where it is null or empty."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(path)
        for texts in batches:
            out, some, chars = [], [], 0
            for text in texts:
                some.append(text.as_py() or "")
                chars += len(some[-1])
                if chars > _CHARS:
                    out += pieces.count(some)
                    some, chars = [], 0
            yield pa.array(out + pieces.count(some), pa.int64())

    return count(text)
