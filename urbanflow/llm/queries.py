"""The operators as jobs over the tables of a folder.

Every function takes (spark, folder); the folder holds documents, labels, pages
and embeddings as Parquet tables. Tokenizer files lie in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import round_trip
from .near_duplicates import near_duplicates
from .ngram_scores import score_texts
from .packing import pack
from .quality_classifier import learn_from, quality_score
from .quality_rules import judge_texts
from .repeated_passages import remove_repeats
from .secret_scan import KINDS, secrets
from .token_counts import count_tokens
from .url_filter import judge_urls
from .vector_codes import encode
from .whitening import whiten

#: Sites that are always taken or always left out.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
              "com/fr/": "allow", "com/de/": "block"}
SEQUENCE_END = 2
LEAST_QUALITY = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each page's URL, and the rule or terms behind it."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"),
                      SITE_RULES).drop("url")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of what they decode to."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, folder, "documents").select(
        "doc_id", round_trip(F.col("text"), path).alias("of"))
    return docs.select("doc_id", (F.octet_length("of.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("of.ids", 256).alias("ids_sha256"),
                       F.sha2("of.decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    return table(spark, folder, "documents").select(
        "doc_id", count_tokens(F.col("text"), vocabulary("piece_bpe_32k.model")).alias("n_tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of up to 4096 tokens, mixed by source."""
    return pack(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), SEQUENCE_END)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that lie in no passage of 35 words found elsewhere."""
    docs = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed",
                       F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability, learnt from all but one fold of seven."""
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out")).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learnt from the labels of all but one fold of five."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = learn_from(docs, table(spark, folder, "labels").where(~held_out), "quality")
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep; those labelled good are trusted."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return judge_texts(table(spark, folder, "documents").select("doc_id", "text", "lang"),
                       trusted).drop("text", "lang")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates by word pairs, and whether it stands for it."""
    return near_duplicates(table(spark, folder, "documents"), size=2)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's place along the four directions in which embeddings vary most."""
    return whiten(table(spark, folder, "embeddings"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as 16 codebook entries, with the error of its code and of its label's codes."""
    codes, books = encode(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    by_label = by_label.withColumnRenamed("label", "of_label")
    entries = ",".join(map(str, books.entries.ravel().tolist()))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind each document holds, and where all of them are."""
    docs = table(spark, folder, "documents").select("doc_id", secrets(F.col("text")).alias("found"))
    plain = F.filter("found", lambda x: x["layers"] == "")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long")

    return docs.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))
