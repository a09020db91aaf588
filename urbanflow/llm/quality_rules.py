"""Keeps texts that read more like trusted ones than like the whole corpus.

Words and pairs of neighbouring words are hashed into buckets. Two multinomial
distributions over the buckets are counted, one over trusted texts and one over
all. Each language has the same share in both, so that a text is not judged by
how many trusted texts its language has. A text's score is the mean, over its
n-grams, of the logarithm of the ratio of the two chances; every text whose score
is below a threshold goes. Simple counts come first: texts that are very short or
repeat themselves go anyway.

All of it is built-in Spark functions. Each text is one row throughout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 14
SMOOTHING = 1.0 * BUCKETS  # n-grams added to a language's trusted ones, spread as in all its texts
LEAST_RATIO = -0.08
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
RUN = 8  # words of a run that counts as repeated when it occurs twice

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def _with(value: Column, use) -> Column:
    """use(value), with value computed once, also where ``use`` has it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    return F.transform(words, lambda word: F.xxhash64(word))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a run of RUN words that occurs twice or more in the text."""
    def runs(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (RUN - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(
            x, *(F.get(h, i + k) for k in range(1, RUN))))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))

        def twice(s: Column) -> Column:
            same = F.filter(s, lambda x, i: F.coalesce(x["run"] == F.get(s, i - 1)["run"], F.lit(False))
                            | F.coalesce(x["run"] == F.get(s, i + 1)["run"], F.lit(False)))
            return F.sort_array(F.transform(same, lambda x: x["at"]))

        # Each run adds the words that the one before it has not covered.
        start = F.struct(F.lit(0).alias("words"), F.lit(-RUN).alias("last"))
        return F.aggregate(_with(placed, twice), start, lambda sum, at: F.struct(
            (sum["words"] + F.least(F.lit(RUN), at - sum["last"])).alias("words"),
            at.alias("last")), lambda sum: sum["words"])

    return _with(_with(hashes, runs), lambda r: F.when(
        F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))


def buckets(hashes: Column) -> Column:
    """The buckets of all words and pairs of neighbours."""
    def both(h: Column) -> Column:
        pairs = F.transform(F.slice(h, F.lit(2), F.greatest(F.size(h) - 1, F.lit(0))),
                            lambda x, i: F.pmod(F.xxhash64(F.get(h, i), x), F.lit(BUCKETS)))
        return F.concat(F.transform(h, lambda x: F.pmod(x, F.lit(BUCKETS))), pairs)

    return _with(hashes, both)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, ln of its chance in trusted texts over that in all texts.

    ``trusted`` has the doc_id of trusted documents. Trusted counts are weighted so
    that each ``lang`` has its share of all texts; null is a language of its own, and
    without the column all texts are one. A language without trusted texts counts as
    it is. Only the sums of the buckets, whose number is fixed, come to the driver.
    """
    good = trusted.select("doc_id").dropna().distinct().withColumn("good", F.lit(1))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    # Labels grow with the documents, so neither side is sent to all executors.
    grams = docs.select("doc_id", "text", lang.alias("lang")).join(
        good.hint("merge"), "doc_id", "left").select(
        "lang", F.explode(buckets(word_hashes(F.col("text")))).alias("bucket"), "good")
    counts = grams.groupBy("lang", "bucket").agg(F.count("*").alias("all"),
                                                 F.count("good").alias("good"))
    total, of_good = (F.sum(x).over(Window.partitionBy("lang")) for x in ("all", "good"))
    weighted = (total * F.col("good") + SMOOTHING * F.col("all")) / (of_good + SMOOTHING)
    sums = counts.select("bucket", "all", weighted.alias("good")).groupBy("bucket").agg(
        F.sum("all").alias("all"), F.sum("good").alias("good"))
    # Rounded, as the order in which fractions are added up may change the last digits.
    known = {r.bucket: round(math.log(r.good / r["all"]), 9) for r in sums.collect()}
    return [known.get(i, 0.0) for i in range(BUCKETS)]


def judge_texts(docs: DataFrame, trusted: DataFrame, least: float = LEAST_RATIO) -> DataFrame:
    """Adds word and symbol counts, base_failed, ratio and kept to all rows.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with
    a word that are equal to an earlier one) and n_repeat_words describe a text;
    base_failed marks those of fewer than 20 words or with over 30 percent in
    repeated runs. ``ratio`` is the mean log ratio of the text's n-grams. A null
    or empty text has counts of 0, a ratio of 0 and fails. Without trusted
    documents the ratios say nothing, so all that pass the counts are kept.
    Columns of ``docs`` that have one of the added names are replaced; repeated
    rows get equal results.
    """
    ratios = log_ratios(docs, trusted)
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                      text.alias("text"), word_hashes(text).alias("hashes"))
    # One constant, made when the query is planned.
    weights = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    mean = _with(buckets(F.col("hashes")), lambda b: F.aggregate(
        b, F.lit(0.0), lambda sum, x: sum + F.get(weights, x.cast("int")))
        / F.greatest(F.size(b), F.lit(1)))
    long = {
        "n_words": F.size("hashes"),
        "word_chars": F.char_length("text") - F.regexp_count("text", F.lit(SPACE)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": _with(F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)),
                             lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(F.col("hashes")),
    }
    judged = row.select("row", *(c.cast("long").alias(name) for name, c in long.items()),
                        mean.alias("ratio"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))
    added = (*long, "ratio", "base_failed", "kept")
    return judged.select(*(f"row.`{c}`" for c in docs.columns if c not in added), *added)
