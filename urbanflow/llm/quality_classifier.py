"""Classifies texts by supervised subword embeddings.

Every word and every run of a few bytes in or at the edge of a word has a
learned vector, found by its hash. A text is the mean of its vectors, and a
softmax layer tells the two classes apart. Stochastic gradient descent learns
both in NumPy, from a sample of labelled texts of bounded size. Once learned,
the difference between the classes is one number per hash, and that is all
that scoring needs: each text's score costs one look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import _IS_WORD, hash_words, mix, utf8

BUCKETS = 1 << 17
RUNS = (3, 4)  # bytes of a subword
DIMENSIONS = 8
SAMPLE = 4000  # labelled texts learnt from at most
EPOCHS = 8
RATE = 60.0  # falls to 0 over the epochs
_SLICE = 1 << 18
_CODES = np.random.default_rng(3).integers(1, 2**63, (max(RUNS), 256), dtype=np.uint64)


class Quality(NamedTuple):
    """What scoring needs: the weight of each feature for class 1, and that of none."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's probability of class 1."""
        total = np.zeros(len(texts))
        count = np.zeros(len(texts), np.int64)
        for owner, buckets in features(texts):
            total += np.bincount(owner, self.weights[buckets], len(texts))
            count += np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of every feature, in portions."""
    words = hash_words(texts)
    shift = np.uint64(64 - (BUCKETS.bit_length() - 1))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    yield owner, words.hashes >> shift
    # A word said again at once is a feature of its own, whatever the word.
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))
    yield owner[again], np.full(len(again), BUCKETS, np.uint64)
    del words
    data, starts = utf8(texts)
    for low in range(0, len(data), _SLICE):
        part = data[low : low + _SLICE + max(RUNS) - 1]
        owner = np.searchsorted(starts, np.arange(low, low + len(part)), side="right") - 1 \
            if len(starts) > 2 else np.zeros(len(part), np.int64)
        inside = _IS_WORD[part]
        for size in RUNS:
            n = min(_SLICE, len(part) - size + 1)
            if n < 1:
                continue
            own = owner[:n] == owner[size - 1 : size - 1 + n]
            for i in range(1, size - 1):  # white space may stand at the edges only
                own &= inside[i : i + n]
            at = np.flatnonzero(own)
            hashes = np.full(len(at), size, np.uint64)
            for i in range(size):
                hashes += _CODES[i][part[at + i]]
            yield owner[at], mix(hashes) >> shift


def learn(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE,
          dimensions: int = DIMENSIONS, seed: int = 1) -> Quality:
    """Learns from texts and their labels, 0 or 1. Without any, the score is always 0.5."""
    if not len(labels):
        return Quality(np.zeros(BUCKETS + 1, np.float32), 0.0)
    found = []
    for i in range(len(texts)):
        buckets = np.concatenate([b for _, b in features(texts[i : i + 1])])
        known, counts = np.unique(buckets.astype(np.int32), return_counts=True)
        found.append((known, (counts / max(1, len(buckets))).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS + 1, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    step, steps = 0, epochs * len(found)
    for _ in range(epochs):
        for i in random.permutation(len(found)).tolist():
            known, share = found[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[known]
            logits = mean @ layer + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            vectors[known] -= now * np.outer(share, layer @ wrong)
            layer -= now / 100 * np.outer(mean, wrong)
            bias -= now / 1000 * wrong
    weights = vectors @ (layer[:, 1] - layer[:, 0])
    return Quality(weights, float(bias[1] - bias[0]))


def learn_from(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE) -> Quality:
    """Learns from at most ``sample`` labelled documents, those of lowest hashed id.

    ``labels`` has doc_id and the label column; null ids and labels are left out.
    """
    some = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
            .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "text").limit(sample).toArrow())
    return learn(rows["text"].combine_chunks(), np.asarray(rows["label"], np.int64))


def quality_score(text: Column, model: Quality) -> Column:
    """The probability of class 1 for each whole text; a null or empty one gets the bias's."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(
                model.score(texts[low : low + 500]) for low in range(0, len(texts), 500))]))

    return score(text)
