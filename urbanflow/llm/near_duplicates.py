"""Groups texts that are nearly the same, by b-bit MinHash.

A text's set holds its word shingles. Under many hash functions the set's
minima are taken; two sets agree on a minimum as often as they are alike.
Minima in bands give candidates: sets that agree on a whole band. Of each
minimum only the lowest bit is kept; the bits that two sets share, corrected for
those that agree by chance, estimate their likeness and weed out candidates.
The rest is confirmed on the full sets.

Equal sets are one class from the start, so copies cost nothing further. In a
bucket, members are first compared with one of them: links need only connect a
group. Where this leaves several groups in a bucket, members of different groups
meet once more, first with their bits alone, then those that may be alike with
their full sets. Only links that join groups are written, so the output follows
the number of texts, not of pairs. Links and groups stay distributed all the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .words import hash_windows, hash_words

SHINGLE, PERCENT = 5, 80
BANDS, ROWS = 40, 5  # sets that are 80 % alike miss each other once in 7 million cases
MINIMA = BANDS * ROWS
SLACK = 25  # percent by which an estimate may be too low: six standard deviations
BLOCK_BITS = 20_000  # members of a bucket whose bits are compared in one go with as many others
BLOCK_SHINGLES = 400_000  # shingles of members whose sets are; a set counts as 400 at least
FILTER_BITS = 1 << 26  # 8 MB; ids that share a bit only let some texts travel in vain
_PORTION = 200_000
_COLUMNS = 4096
_random = np.random.default_rng(8)
_FACTORS = _random.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_SIGNATURE = pa.struct([("n", pa.int64()), ("key", pa.binary()), ("bands", pa.list_(pa.int64())),
                        ("bits", pa.list_(pa.int64()))])
_PAIRS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's shingles as sorted distinct hashes; A-Z are lower-cased."""
    words = hash_words(texts, fold_case=True)
    shingles, out = hash_windows(words.hashes, size), []
    for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - begin < size:  # one shingle of all words
            out.append(hash_windows(words.hashes[begin:end], end - begin)[: end > begin])
        else:
            out.append(np.unique(shingles[begin : end - size + 1]))
    return out


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(bands, bits) of some sets, none of them empty."""
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.empty((MINIMA, len(sets)), np.uint32)
    for i in range(MINIMA):
        np.minimum.reduceat((items ^ _MASKS[i]) * _FACTORS[i], starts, out=minima[i])
    bands = np.zeros((BANDS, len(sets)), np.uint64)
    for i in range(ROWS):
        bands = bands * np.uint64(0x9E3779B97F4A7C15) + minima[i::ROWS] + np.uint64(1)
        bands ^= bands >> np.uint64(29)
    # The lowest bits of a product are weak; one from the middle is as good as random.
    bits = np.zeros((-(-MINIMA // 64) * 64, len(sets)), np.uint8)
    bits[:MINIMA] = minima >> np.uint32(9) & np.uint32(1)
    packed = np.packbits(bits, axis=0).T.copy().view(np.int64)
    return bands.T.view(np.int64), packed


def _may_be_alike(sizes: np.ndarray, groups: np.ndarray, bits: np.ndarray,
                  percent: int) -> np.ndarray:
    """Which sets have one in another group that they may be alike with, by their bits."""
    names, own, counts = np.unique(groups, return_inverse=True, return_counts=True)
    found = np.zeros(len(sizes), bool)
    # Two sets of different groups are not both in the largest one.
    for i in np.flatnonzero(own != counts.argmax()).tolist():
        differ = np.bitwise_count(bits ^ bits[i]).sum(1, np.int64)
        near = (100 - differ * (200 / MINIMA) >= percent - SLACK) & (groups != groups[i])
        near &= np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent
        if near.any():
            found |= near
            found[i] = True
    return found


def candidates(members: Column, percent: int) -> Column:
    """Ids of the members (n, id, root, bits) that may be alike with one of another group."""

    @F.arrow_udf("array<bigint>")
    def compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            out = []
            for row in rows:
                some = row.values
                n, ids, groups = (some.field(k).to_numpy() for k in range(3))
                bits = some.field(3).flatten().to_numpy().reshape(len(n), -1)
                out.append(ids[_may_be_alike(n, groups, bits, percent)])
            yield pa.array(out, pa.list_(pa.int64()))

    return compare(members)


def in_common(sets: list[np.ndarray]) -> np.ndarray:
    """How many items every two sets share."""
    _, item, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    place = np.cumsum(counts > 1) - 1  # items of one set alone are not counted
    several = counts[item] > 1
    item, owner = place[item[several]], owner[several]
    order = np.argsort(item, kind="stable")
    item, owner = item[order], owner[order]
    shared = np.zeros((len(sets),) * 2, np.float32)
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, _COLUMNS):
        begin, end = np.searchsorted(item, [low, low + _COLUMNS])
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[owner[begin:end], item[begin:end] - low] = 1
        shared += holds @ holds.T
    return shared.astype(np.int64)


def joining(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets that are alike, as few as join all groups that any links do."""
    sizes, both = np.array([len(x) for x in sets]), in_common(sets)
    alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
    groups = groups.copy()
    for i in range(1, len(sets)):
        others = np.flatnonzero(alike[i, :i] & (groups[:i] != groups[i]))
        for group, at in zip(*np.unique(groups[others], return_index=True), strict=True):
            yield i, int(others[at])
            groups[groups == group] = groups[i]


def _all_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's shingles, worked out for some texts at a time."""
    return [x for low in range(0, len(texts), 200) for x in _sets(texts[low : low + 200], size)]


def links_between(members: Column, size: int, percent: int) -> Column:
    """Links (a, b) that join the groups of members (id, root, text)."""

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            out = []
            for row in rows:
                some = row.values
                ids, groups = (some.field(k).to_numpy() for k in range(2))
                sets = _all_sets(some.field(2), size)
                out.append([{"a": ids[i], "b": ids[j]} for i, j in joining(sets, groups, percent)])
            yield pa.array(out, _PAIRS)

    return compare(members)


def signature(text: Column, size: int) -> Column:
    """n (distinct shingles), key (equal for equal sets), bands and bits of each text."""

    @F.arrow_udf("struct<n:bigint,key:binary,bands:array<bigint>,bits:array<bigint>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out, some, total = [], [], 0
            for low in range(0, len(texts), 200):
                for one in _sets(texts[low : low + 200], size):
                    key = blake2b(one.tobytes(), digest_size=16).digest()
                    out.append({"n": len(one), "key": key, "bands": [], "bits": []})
                    if len(one):
                        some.append((out[-1], one))
                        total += len(one)
                    if total > _PORTION:
                        _sign(some)
                        some, total = [], 0
            _sign(some)
            yield pa.array(out, _SIGNATURE)

    return sign(text)


def _sign(some: list[tuple[dict, np.ndarray]]) -> None:
    if some:
        bands, bits = _signatures([one for _, one in some])
        for (row, _), band, bit in zip(some, bands.tolist(), bits.tolist(), strict=True):
            row["bands"], row["bits"] = band, bit


def estimate(one: Column, other: Column) -> Column:
    """Likeness in percent from the bits of two sets: half of all bits agree by chance."""
    differ = F.aggregate(F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                         F.lit(0), lambda sum, x: sum + x)
    return 100 - differ * F.lit(200.0 / MINIMA)


class _Saved:
    """Writes steps to the shared folder, so that a lost executor costs no earlier step."""

    def __init__(self, docs: DataFrame):
        self.spark, self.path, self.count = docs.sparkSession, new_run_dir(
            docs.sparkSession, "near-duplicates"), 0

    def __call__(self, step: DataFrame) -> DataFrame:
        self.count += 1
        step.write.parquet(path := f"{self.path}/{self.count}")
        return self.spark.read.parquet(path)


def _likely_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose _id is among ``ids``, and a few others.

    The ids are sent to all rows as a bitmap of fixed size, so no row is moved.
    """
    place = F.pmod(F.xxhash64("_id"), F.lit(FILTER_BITS))
    at = F.bitmap_bit_position(place)
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(
        F.bitmap_construct_agg(at).alias("_map"))
    byte = F.conv(F.hex(F.substring("_map", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    there = F.getbit(byte.cast("int"), at.bitwiseAND(F.lit(7)).cast("int")) == 1
    return docs.withColumn("_part", F.bitmap_bucket_number(place)).join(
        F.broadcast(maps), "_part").where(there).select(docs.columns)


def _full_texts(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """(_id, text) for each id in the only column of ``wanted``, and a few others.

    Texts travel in place of their sets, which take about twice the room; nearly
    all texts that are not wanted stay where they are. Callers join the rest away:
    a semi join here would be moved before the bitmap, and every text with it.
    """
    texts = _likely_in(docs, wanted.toDF("_id")).dropDuplicates(["_id"])
    return texts.select("_id", F.col("_text").alias("text"))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""

    @F.arrow_udf("boolean")
    def alike(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ones, others in batches:
            out = []
            for low in range(0, len(ones), 200):
                for a, b in zip(_sets(ones[low : low + 200], size),
                                _sets(others[low : low + 200], size), strict=True):
                    union = len(np.union1d(a, b))
                    out.append(100 * (len(a) + len(b) - union) >= percent * union)
            yield pa.array(out, pa.bool_())

    texts = _full_texts(pairs.select(F.explode(F.array("a", "b"))).distinct(), docs)
    first = texts.select(F.col("_id").alias("a"), F.col("text").alias("one"))
    second = texts.select(F.col("_id").alias("b"), F.col("text").alias("other"))
    return pairs.join(first, "a").join(second, "b").where(alike("one", "other")).select("a", "b")


def components(links: DataFrame, saved) -> DataFrame:
    """(id, root) of every linked id; the root is the smallest id that links lead to.

    In each round an id takes the smallest of its neighbours if that is smaller
    than itself, and then follows such steps to their end; links between the
    ends go on to the next round.
    """
    left, found = saved(links.where("a != b")), []
    while not left.isEmpty():
        both = left.union(left.select("b", "a")).toDF("id", "next")
        steps = saved(both.groupBy("id").agg(F.min("next").alias("next"))
                      .select("id", F.least("id", "next").alias("root")))
        while True:
            ends = steps.select(F.col("id").alias("root"), F.col("root").alias("end"))
            further = steps.join(ends, "root").select("id", F.col("end").alias("root"), (
                F.col("end") != F.col("root")).alias("moved"))
            further = saved(further)
            steps = further.select("id", "root")
            if further.where("moved").isEmpty():
                break
        found.append(steps)
        to_a, to_b = steps.toDF("a", "x"), steps.toDF("b", "y")
        left = saved(left.join(to_a, "a").join(to_b, "b").where("x != y")
                     .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())

    def later(earlier: DataFrame, steps: DataFrame) -> DataFrame:
        """A root of one round may itself have a smaller one in the next."""
        ends = steps.select(F.col("id").alias("root"), F.col("root").alias("end"))
        return earlier.join(ends, "root", "left").select(
            "id", F.coalesce("end", "root").alias("root"))

    return saved(reduce(later, found)) if found else links.select(
        F.col("a").alias("id"), F.col("b").alias("root")).limit(0)


def _meetings(placed: DataFrame, members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Arrays of members in which all of one bucket meet that are in different groups.

    ``placed`` has a, a_root, band and value; ``members`` has a and member. A bucket
    that weighs more than ``most`` is dealt into blocks, and each block meets each
    other one; those of the bucket's largest group do not meet each other.
    """
    bucket = ["band", "value"]
    sizes = placed.groupBy(*bucket, "a_root").agg(F.sum(weight).alias("w")).groupBy(bucket).agg(
        F.max(F.struct("w", "a_root")).alias("main"), F.sum("w").alias("w"),
        F.count("*").alias("groups")).where("groups > 1")
    large = F.col("w") > most
    sizes = sizes.select(
        *bucket, F.when(large, F.col("main.a_root")).alias("main"),
        F.when(large, F.ceil(F.col("main.w") / most)).otherwise(0).alias("mains"),
        F.when(large, F.ceil((F.col("w") - F.col("main.w")) / most)).otherwise(1).alias("others"))
    in_main = F.coalesce(F.col("a_root") == F.col("main"), F.lit(False))
    spread, last = F.xxhash64("a"), F.col("mains") + F.col("others") - 1
    dealt = placed.join(sizes, bucket).select(
        *bucket, "a", "a_root", F.when(in_main, F.pmod(spread, "mains")).otherwise(
            F.col("mains") + F.pmod(spread, "others")).alias("block"),
        F.explode(F.sequence(F.when(in_main, F.col("mains")).otherwise(0), last)).alias("with"))
    return dealt.join(members, "a").groupBy(
        *bucket, F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")
    ).agg(F.collect_list("member").alias("members"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    Two texts are linked if their sets of ``size``-word shingles have at least
    ``percent`` of their union in common. component_id is the smallest id that
    links lead to, and kept marks the row that has it. A text of fewer words is
    one shingle; a null or empty one has none and no links, and is kept. Ids are
    whole numbers; a row without one has no links. Rows with the same id and
    text get the same result, once for each. Other columns are ignored.
    """
    saved = _Saved(docs)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    signed = saved(texts.select("_id", signature(F.col("_text"), size).alias("s"))
                   .select("_id", "s.*"))
    classes = saved(signed.where("n > 0 AND _id IS NOT NULL").groupBy("key").agg(
        F.min("_id").alias("id"), *(F.first(x).alias(x) for x in ("n", "bands", "bits"))))
    places = classes.select("id", F.posexplode("bands").alias("band", "value"))
    bits = classes.select("id", "bits")
    firsts = places.groupBy("band", "value").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = saved(places.join(firsts, ["band", "value"]))

    def rooted(table: DataFrame, name: str, groups: DataFrame) -> DataFrame:
        return table.join(groups.toDF(name, f"{name}_root"), name, "left").withColumn(
            f"{name}_root", F.coalesce(f"{name}_root", name))

    # Members and the first of their bucket, where bits say they may be alike.
    pairs = shared.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    pairs = saved(pairs.distinct().join(bits.toDF("a", "x"), "a").join(bits.toDF("b", "y"), "b")
                  .withColumn("alike", estimate(F.col("x"), F.col("y")))
                  .where(F.col("alike") >= percent - SLACK).select("a", "b", "alike"))
    # First each text's best candidate; then only what is still in different groups.
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("alike", -F.col("b"))).alias("b"))
    links = saved(_confirmed(best, texts, size, percent))
    groups = components(links, saved)
    placed = saved(rooted(shared.select(F.col("id").alias("a"), "band", "value"), "a", groups)
                   .join(classes.select(F.col("id").alias("a"), "n"), "a"))
    known = rooted(classes.select(F.col("id").alias("a"), "n", "bits"), "a", groups)
    known = known.select("a", F.struct("n", "a", "a_root", "bits").alias("member"))
    met = _meetings(placed, known, F.lit(1), BLOCK_BITS)
    near = saved(met.select("band", "value", F.explode(candidates(F.col("members"), percent))
                            .alias("a")).distinct())
    full = _full_texts(near.select("a").distinct(), texts).withColumnRenamed("_id", "a")
    full = rooted(full, "a", groups).select("a", F.struct("a", "a_root", "text").alias("member"))
    met = _meetings(placed.join(near, ["band", "value", "a"], "left_semi"), full,
                    F.greatest("n", F.lit(400)), BLOCK_SHINGLES)
    more = saved(met.select(F.explode(links_between(F.col("members"), size, percent)).alias("link"))
                 .select("link.*").distinct())
    groups = components(links.union(more), saved)

    of_class = rooted(classes.select("key", F.col("id").alias("a")), "a", groups)
    result = signed.join(of_class.select("key", "a_root"), "key", "left").select(
        F.col("_id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("a_root")).otherwise(F.col("_id")).alias("component_id"))
    return result.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
