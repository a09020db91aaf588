"""Packs documents into sequences whose token mixture follows given proportions.

Each source is a queue of documents, served by deficit round-robin: in every
round, which is one window long, a source is credited its share of the window
and gives as many tokens as its credit allows. Small credits wait until they
are worth a piece, and what a source gave too much or too little counts in the
next window. All tokens are packed; the default proportions are those of the
whole table. Documents are packed in blocks on all executors; a block starts
with the credits that the blocks before it leave, known from token counts alone.
Windows follow each other without gaps. What remains at the end of a block is
cut into sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import new_run_dir
from .words import hash_words, portions, utf8

WINDOW = 4096
LEAST_PIECE = 128  # tokens that a source's credit must reach before it is served
REMEMBERED_WORDS = 600_000
_PORTION = 1 << 21  # bytes of text encoded at once
PIECES = ("doc_id bigint, source string, start bigint, length bigint, ids_crc32 bigint, "
          "doc_tokens bigint, sequence_id bigint, offset bigint")


class WordIds(dict):
    """Maps the bytes of a word between white space to its ids, of 16 or 32 unsigned bits."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")

    def _learn(self, words: set[bytes]) -> None:
        """Remembers the ids of new words.

        Words of letters are encoded many at a time, and told apart again by the
        tokens that end a word.
        """
        plain, others = [], []
        for word in map(bytes.decode, words):
            alone = word.isalpha() and word.lower().isalpha() and "Σ" not in word
            (plain if alone else others).append(word)
        for at in range(0, len(plain), 2000):
            some = plain[at : at + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast(
                [" ".join(some)], add_special_tokens=False)[0].ids, self.type)
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize).tolist()
            if len(cuts) != len(some):  # a letter that the tokenizer does not know as one
                others += some
                continue
            data = ids.tobytes()
            self.update(zip(map(str.encode, some), map(data.__getitem__, map(
                slice, [0, *cuts[:-1]], cuts)), strict=True))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(
                others, add_special_tokens=False), strict=True):
            self[word.encode()] = np.array(found.ids, self.type).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text with the end id. White space separates words and has no ids.

        Each distinct word of the texts is looked up once. Case makes no
        difference, and a comma or full stop after a word is one of its own.
        """
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        texts = pc.replace_substring_regex(pc.ascii_lower(texts.fill_null("")),
                                           r"([a-z0-9])([,.])(\s|$)", r"\1 \2\3")
        words, data = hash_words(texts), utf8(texts)[0].tobytes()
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        begins = words.begins[first]
        distinct = [*map(data.__getitem__, map(
            slice, begins.tolist(), (begins + words.sizes[first]).tolist()))]
        self._learn(set(distinct) - self.keys())
        found = [*map(self.__getitem__, distinct), np.array([end_id], self.type).tobytes()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // np.dtype(self.type).itemsize
        ids = np.frombuffer(b"".join(found), self.type)
        # The words of all texts in order, each text followed by the end id.
        which = np.insert(which, words.bounds[1:], len(found) - 1)
        sized, starts = sizes[which], np.cumsum(sizes) - sizes
        ends = np.cumsum(sized)
        at = np.repeat(starts[which] - ends + sized, sized)
        at += np.arange(len(at))
        cuts = np.append(0, ends[words.bounds[1:] + np.arange(len(texts))])
        cuts = (cuts * ids.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(ids[at].tobytes())])


@lru_cache(maxsize=1)
def load_word_ids(path: str) -> WordIds:
    """The encoder of a vocabulary file that every executor can read."""
    return WordIds(path)


def encode_words(text: Column, path: str, end_id: int) -> Column:
    """The ids of each text and the end id, in 2 bytes each, or 4 for a large vocabulary."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = load_word_ids(path)
        for texts in batches:
            some = [words.encode(part, end_id) for part in portions(texts, _PORTION)]
            yield pa.concat_arrays(some) if some else pa.array([], pa.binary())

    return encode(text)


def _rounds(sizes: dict[str, list[int]], shares: dict[str, float], credits: dict[str, float],
            window: int, least: int) -> Iterator[tuple[str, int, int, int]]:
    """Deficit round-robin: (source, document, start, length) of each piece, in order."""
    at = {source: [0, 0] for source, docs in sizes.items() if docs}
    left = {source: sum(docs) for source, docs in sizes.items()}
    while at:
        served = False
        for source in [*at]:
            credits[source] += shares[source] * window
            give = min(left[source], int(credits[source]))
            if give < min(least, left[source]):
                continue
            served = True
            credits[source] -= give
            left[source] -= give
            while give:
                doc, start = at[source]
                length = min(give, sizes[source][doc] - start)
                yield source, doc, start, length
                give -= length
                at[source] = [doc, start + length] if start + length < sizes[source][doc] \
                    else [doc + 1, 0]
            if not left[source]:
                del at[source]
        if at and not served:  # as many rounds as the first source to be served needs
            rounds = min((min(least, left[x]) - credits[x]) / (shares[x] * window) for x in at)
            for source in at:
                credits[source] += max(0, int(rounds) - 1) * shares[source] * window


def _sequences(total: int, window: int) -> Iterator[int]:
    """Sequence lengths for so many tokens: whole windows, then falling powers of two."""
    for _ in range(total // window):
        yield window
    rest = total % window
    while rest:
        yield (size := 1 << rest.bit_length() - 1)
        rest -= size


def _pack_block(docs: pa.Table, mixture: pa.Table, window: int, least: int,
                width: int) -> dict[str, list]:
    queues: dict[str, list[int]] = {}
    ids, keys = docs["ids"], docs["doc_id"].to_pylist()
    for i, source in enumerate(docs["source"].to_pylist()):
        queues.setdefault(source, []).append(i)
    counts = [len(x.as_buffer()) // width for x in ids]
    sizes = {source: [counts[i] for i in rows] for source, rows in queues.items()}
    known = {x["source"]: x for x in mixture.to_pylist()}
    pieces = _rounds(sizes, {x: max(known[x]["share"], 1e-9) for x in queues},
                     {x: known[x]["credit"] for x in queues}, window, least)
    block = docs["block"][0].as_py() << 32 if len(docs) else 0
    out: dict[str, list] = {name.split()[0]: [] for name in PIECES.split(", ")}
    lengths = _sequences(sum(counts), window)
    number, offset, room = -1, 0, 0
    for source, doc, start, length in pieces:
        row = queues[source][doc]
        data = np.frombuffer(ids[row].as_buffer(), f"<u{width}")
        while length:
            if not room:
                number, offset, room = number + 1, 0, next(lengths)
            size = min(room, length)
            crc = zlib.crc32(data[start : start + size].astype("<u4").tobytes())
            for name, value in zip(out, (keys[row], source, start, size, crc, counts[row],
                                         block + number, offset), strict=True):
                out[name].append(value)
            start, length, offset, room = start + size, length - size, offset + size, room - size
    return out


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW,
         least_piece: int = LEAST_PIECE, proportions: dict[str, float] | None = None) -> DataFrame:
    """One row per piece of a document and the sequence that holds it.

    Needs doc_id, text and source; other columns are ignored. A null or empty
    text is the end id alone. A null source is a source of its own. Repeated
    rows are packed as often as they occur. ``proportions`` are target weights
    by source, for all sources; by default each has its part of all tokens.
    ``ids_crc32`` is taken over the piece's ids as little-endian unsigned 32-bit
    integers. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = int(np.dtype(load_word_ids(tokenizer).type).itemsize)
    path = new_run_dir(spark, "packing")
    docs.select("doc_id", "source", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
                encode_words(F.col("text"), tokenizer, end_id).alias("ids")) \
        .withColumn("tokens", (F.octet_length("ids") / width).cast("long")).write.parquet(path)
    counts = spark.read.parquet(path).groupBy("block", "source").agg(F.sum("tokens").alias("tokens"))
    # One row per block and source; only sums over blocks meet in one task.
    whole = counts.groupBy("source").agg(F.sum("tokens").alias("weight"))
    if proportions is not None:
        given = F.create_map(*(F.lit(x) for pair in proportions.items() for x in pair))
        whole = whole.withColumn("weight", given[F.col("source")].cast("double"))
    total = whole.agg(F.sum("weight").alias("all")).first()["all"] or 1
    shares = whole.select(F.col("source").alias("of"), (F.col("weight") / total).alias("share"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy("block").agg(F.sum("tokens").alias("all")).select(
        F.col("block").alias("at"), F.coalesce(F.sum("all").over(before), F.lit(0)).alias("past"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    mixture = (counts.withColumn("given", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
               .join(shares, F.col("source").eqNullSafe(F.col("of")))
               .join(sums, F.col("block") == F.col("at"))
               .select("block", "source", "share",
                       (F.col("share") * F.col("past") - F.col("given")).alias("credit")))

    def pack_block(docs: pa.Table, mixture: pa.Table) -> pa.Table:
        docs = docs.combine_chunks().sort_by([("doc_id", "ascending")])
        out = _pack_block(docs, mixture, window, least_piece, width)
        types = {"source": pa.string()}
        return pa.table({k: pa.array(v, types.get(k, pa.int64())) for k, v in out.items()})

    ids = spark.read.parquet(path).drop("tokens")
    return ids.groupBy("block").cogroup(mixture.groupBy("block")).applyInArrow(
        pack_block, PIECES)
