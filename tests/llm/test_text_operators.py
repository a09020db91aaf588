"""Text operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import itertools
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from urbanflow.llm import byte_bpe, packing, token_counts
from urbanflow.llm import near_duplicates as nd
from urbanflow.llm.fingerprints import fingerprint, likeness
from urbanflow.llm.near_duplicates import components, near_duplicates
from urbanflow.llm.ngram_scores import BACKOFF, score_texts
from urbanflow.llm.quality_classifier import learn_from, quality_score
from urbanflow.llm.quality_rules import judge_texts
from urbanflow.llm.repeated_passages import remove_repeats
from urbanflow.llm.url_filter import judge_urls
from urbanflow.session import new_run_dir

WORDS = "river stone lamp quiet early morning carry letter window garden paper north".split()
ODD = [None, "", " \n ", "one", "two words", "x" * 5000, "Épée 日本 \x1c tab\tend\n", "a  b   c \n\n d "]


def prose(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(
        random.integers(0, len(WORDS), words), random.integers(0, 40, words), strict=True))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, near copies and shared passages; extra columns with clashing names."""
    passage, long = prose(99, 60), prose(1, 400)
    texts = [*ODD, long, long, long.replace(long.split()[7], "changed"), prose(2, 3000),
             f"{prose(3, 50)} {passage} {prose(4, 50)}", f"{passage} {prose(5, 30)}",
             f"{passage} {passage}", prose(6, 35), prose(6, 35).upper()]
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, -1, "old") for i, text in enumerate(texts)]
    rows.append(rows[9])  # a repeated row
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_words long, block string").cache()


def pairs(docs) -> list[tuple[int, str]]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_byte_bpe_gives_the_ids_of_the_public_library_and_decodes_them(spark, docs):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.load_byte_bpe(path)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks,
                              special_tokens={})
    ids = docs.select("doc_id", "text", byte_bpe.encode_texts(F.col("text"), path).alias("ids"))
    ids = ids.withColumn("back", byte_bpe.decode_ids(F.col("ids"), path))
    for row in ids.withColumn("both", byte_bpe.round_trip(F.col("text"), path)).collect():
        assert (row.both.ids, row.both.decoded) == (row.ids, row.back)
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "")
    for piece in ("aaaaaaa", "überraschend", "x" * 63, " the"):
        together = bpe._merge_together([piece.encode()], 64)[0]
        assert np.frombuffer(together, "<u4").tolist() == known.encode_ordinary(piece)


def test_token_counts_are_those_of_the_best_of_all_segmentations():
    random = np.random.default_rng(5)
    parts = ["▁", "a", "b", "ab", "▁a", "ba", "bab", "aab", "▁abb", "bbbb"]
    scores = dict(zip(parts, (-3 * random.random(len(parts)) - 1).tolist(), strict=True))
    counts = token_counts.PieceCounts(scores)

    def best(word):
        found = []
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
            cut = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            if all(x in scores for x in cut):
                found.append((sum(map(scores.get, cut)), len(cut)))
        return max(found)[1]

    words = ["".join(x) for n in range(1, 9) for x in itertools.product("ab", repeat=n)]
    expected = [best("▁" + word) for word in words]
    assert counts.count(words[::-1]) == expected[::-1]
    assert counts.count([" ".join(words)]) == [sum(expected)]
    assert [counts._count_long("▁" + word) for word in words] == expected
    # The space, and two bytes; with a zero byte, one.
    assert counts.count(["", "é", "\0", "ab ab", "ab"]) == [
        0, 3, 2, 2 * expected[words.index("ab")], expected[words.index("ab")]]


def test_of_equal_scores_the_longer_last_piece_counts():
    scores = {"▁": -1.0, "a": -1.0, "aa": -2.0, "▁a": -2.0}
    assert token_counts.PieceCounts(scores).count(["a", "aa", "aaa", "a" * 99]) == [1, 2, 2, 50]


def test_token_counts_of_odd_texts(docs):
    path = vocabulary("piece_bpe_32k.model")
    rows = docs.select("text", token_counts.count_tokens(F.col("text"), path).alias("n")).collect()
    assert all((row.n > 0) == bool(row.text) for row in rows)


def test_packing_holds_each_token_once_without_padding(docs):
    path = vocabulary("word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    ids = {i: np.array(own.encode(t, add_special_tokens=False).ids + [2], "<u4")
           for i, t in pairs(docs)}
    pieces = packing.pack(docs, path, 2, window=256, least_piece=16).collect()
    held = Counter()
    for p in pieces:
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        held.update((p.doc_id, i) for i in range(p.start, p.start + p.length))
    times = Counter(i for i, _ in pairs(docs))
    assert held == Counter({(i, at): times[i] for i in ids for at in range(len(ids[i]))})
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)),
                                      lambda p: p.sequence_id):
        end = 0
        for p in group:
            assert p.offset == end
            end += p.length
        assert end <= 256 and end & end - 1 == 0


def test_repeated_passages_match_a_count_of_all_windows(docs):
    words = [(i, t.encode().split()) for i, t in pairs(docs)]
    seen = Counter(tuple(w[i : i + 35]) for _, w in words for i in range(len(w) - 34))
    expected = []
    for doc, w in words:
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1
                for j in range(35)}
        expected.append((doc, len(w), len(gone),
                         b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    out = remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "source", "block", "n_words", "n_removed", "kept_text"]
    got = out.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_language_model_is_the_smoothed_bigram_model(docs):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    tokens = [(i, [*t.encode().translate(lower).split(), None]) for i, t in pairs(docs)]
    one = Counter(x for i, t in tokens if i % 2 for x in t)
    two = Counter(x for i, t in tokens if i % 2 for x in itertools.pairwise(t))
    total, distinct = sum(one.values()), len(one)

    def score(t):
        out = 0.0
        for i, word in enumerate(t):
            chance = (one[word] or distinct) / (total + distinct)
            if not one[word]:
                chance *= 251.0 ** -len(word) / 250
            if i and one[t[i - 1]]:
                chance = (two[t[i - 1], word] + BACKOFF * chance) / (one[t[i - 1]] + BACKOFF)
            out += math.log10(chance)
        return out

    expected = {i: (len(t), sum(one[x] > 0 for x in t), score(t)) for i, t in tokens}
    for row in score_texts(docs, F.col("doc_id") % 2 == 1).collect():
        assert (row.n_tokens, row.n_known, pytest.approx(row.score)) == expected[row.doc_id]
        assert row.train_tokens == total
    nothing = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert all(row.n_known == 0 and (row.score < 0) == (row.n_tokens > 1) for row in nothing)


def test_random_letters_are_less_likely_than_unseen_prose(spark):
    random = np.random.default_rng(7)
    noise = " ".join("".join(map(chr, random.integers(97, 123, 7))) for _ in range(80))
    rows = [(i, prose(i, 80)) for i in range(200)] + [(200, noise)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 150).collect()}
    assert scores[200] < min(scores[i] for i in range(150, 200))


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, t in pairs(docs):
        w = t.lower().encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root[row.doc_id])
        assert row.kept == (row.doc_id == root[row.doc_id])


def test_only_wanted_texts_are_moved(spark):
    docs = spark.range(-5000, 5000).select(F.col("id").alias("_id"), F.lit("text").alias("_text"))
    wanted = docs.where("_id % 10 = 0").select("_id")
    left = nd._likely_in(docs.union(docs), wanted)
    assert left.columns == docs.columns
    assert left.where("_id % 10 = 0").count() == 2000
    assert left.where("_id % 10 != 0").count() < 100
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # that of the bitmap


def test_near_duplicates_are_found_among_texts_that_share_a_template(spark):
    """Made-up texts, 75 % alike; 60 pairs with the highest ids share a little more."""
    template = prose(50, 300)
    texts = [f"{template} {prose(1000 + i, 50)}" for i in range(600)]
    for i in range(60):
        texts += [f"{template} {prose(5000 + i, 13)} {prose(k + i, 37)}" for k in (6000, 7000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: i - (i >= 600 and i % 2) for i in range(720)}


def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch):
    """Many made-up near copies around the threshold, compared in small blocks."""
    monkeypatch.setattr(nd, "BLOCK_BITS", 25)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 8000)
    random, base = np.random.default_rng(11), prose(60, 150).split()
    texts = []
    for _ in range(160):
        words = [*base]
        for at in random.integers(0, 150, random.integers(2, 9)):
            words[at] = f"new{random.integers(1000)}"
        texts.append(words)
    sets = [{tuple(w[k : k + 5]) for k in range(146)} for w in texts]
    root = [*range(160)]
    for i, j in itertools.combinations(range(160), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if x == b else x for x in root]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)],
                                 "doc_id long, text string")
    assert 2 < len(set(root)) < 150
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(root))


def test_components_follow_long_chains(spark):
    path, count = new_run_dir(spark, "test"), itertools.count()

    def saved(step):
        step.write.parquet(at := f"{path}/{next(count)}")
        return spark.read.parquet(at)

    order = np.random.default_rng(0).permutation(60).tolist()
    links = spark.createDataFrame([*itertools.pairwise(order[:40]), *itertools.pairwise(order[40:])],
                                  "a long, b long")
    roots = {r.id: r.root for r in components(links, saved).collect()}
    assert roots == {i: min(part) for part in (order[:40], order[40:]) for i in part}


def test_fingerprints_tell_edits_from_other_texts(spark):
    one, other = prose(1, 900), prose(2, 900)
    rows = [("same", one, one), ("edited", one, one[: len(one) // 2] + other[len(one) // 2 :]),
            ("other", one, other), ("empty", None, ""), ("none", "", one), ("short", "ab", "ab")]
    df = spark.createDataFrame(rows, "kind string, a string, b string")
    df = df.select("kind", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    near = {r.kind: r.near for r in df.select("kind", likeness("a", "b").alias("near")).collect()}
    assert near["same"] == near["empty"] == near["short"] == 1
    assert near["none"] == 0
    assert near["other"] < 0.2 < 0.35 < near["edited"] < 0.8


def test_quality_rules_count_exactly_and_keep_trusted_prose(spark, docs):
    rows = [(i, prose(i, 200) if i % 4 else " ".join(f"{w}###" for w in prose(i, 200).split()))
            for i in range(200)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string")
    judged = judge_texts(mixed, mixed.where("doc_id % 4 > 0")).collect()
    assert all(row.kept == bool(row.doc_id % 4) for row in judged)
    for row in judge_texts(docs, docs).collect():
        text = row.text or ""
        words = text.encode().split()
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1
                 for j in range(8)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert row.n_words == len(words) and row.n_repeat_words == len(again)
        assert row.word_chars == len(b"".join(words).decode())
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_quality_rules_keep_clean_texts_of_a_language_with_few_labels(spark):
    """Made-up texts in two languages, one of them with a null name; every tenth is spoilt."""
    def text(i):
        words = [f"{w[::-1]}" if i % 2 else w for w in (x.rstrip("0123456789") for x in
                                                        prose(i, 200).split())]
        return " ".join(f"{w}###" if i % 20 < 2 else w for w in words)

    docs = spark.createDataFrame([(i, text(i), None if i % 2 else "en") for i in range(400)],
                                 "doc_id long, text string, lang string")
    clean = docs.where("doc_id % 20 >= 2")
    thin = clean.where("doc_id % 2 = 0 OR doc_id % 20 = 3")
    for row in judge_texts(docs, thin).collect():
        assert row.kept == (row.doc_id % 20 >= 2)
    unlabelled = judge_texts(docs, clean.where("lang = 'en'")).where("lang IS NULL")
    assert unlabelled.where("kept").count() == 200


def test_classifier_finds_held_out_labels(spark):
    rows = [(i, prose(i, 60).upper() + "!!" if i % 3 == 0 else prose(i, 60)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1)],
                                   "doc_id long, quality int")
    model = learn_from(docs, labels, "quality")
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score")).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if 200 <= r.doc_id < 300]
    assert sum(right) >= 98
    assert all(0 <= r.score <= 1 for r in scored)
    unlearnt = learn_from(docs, labels.limit(0), "quality")
    assert docs.select(quality_score(F.col("text"), unlearnt)).first()[0] == 0.5


def test_urls_are_judged_by_rule_then_by_terms(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    cases = {
        "http://a.example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://casino.org/x?y": ("casino.org", "/x", "org/", "allow"),
        "https://example.com/de/1#top": ("example.com", "/de/1", "com/de/", "block"),
        "http://my-casino.example.net/": ("my-casino.example.net", "/", None, "block"),
        "http://casinos.net/occasino": ("casinos.net", "/occasino", None, "allow"),
        "http://free.example.net/": ("free.example.net", "/", None, "allow"),
        "http://free-poker.example.net": ("free-poker.example.net", "", None, "block"),
        "http://free-free.example.net": ("free-free.example.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in cases], "url string, host string")
    for row in judge_urls(pages, rules).collect():
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.url]


def test_empty_tables_give_empty_results(docs):
    none, path = docs.limit(0), vocabulary("word_bpe_49k.json")
    for out in (remove_repeats(none), score_texts(none, F.lit(True)), near_duplicates(none),
                judge_texts(none, none), packing.pack(none, path, 2)):
        assert out.count() == 0


def test_digest_of_equal_texts_is_equal(docs):
    prints = docs.select("text", fingerprint(F.col("text")).alias("f")).collect()
    by_text = {hashlib.sha256((r.text or "").encode()).digest(): r.f for r in prints}
    assert all(by_text[hashlib.sha256((r.text or "").encode()).digest()] == r.f for r in prints)
