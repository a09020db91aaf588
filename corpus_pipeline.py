"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it
has kept and sf_dir holds the tables, and returns what it keeps. All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.near_duplicates import near_duplicates
from urbanflow.llm.packing import pack
from urbanflow.llm.quality_classifier import learn_from, quality_score
from urbanflow.llm.quality_rules import judge_texts
from urbanflow.llm.queries import LEAST_QUALITY, SEQUENCE_END, table, vocabulary
from urbanflow.llm.repeated_passages import remove_repeats
from urbanflow.session import new_run_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are too short, repeat themselves or read unlike good ones."""
    trusted = table(spark, sf_dir, "labels").where("quality = 1")
    return judge_texts(docs, trusted).where("kept").select(docs.columns)


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that a classifier, learnt from the labelled documents, finds bad."""
    model = learn_from(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), "quality")
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that several documents share; texts without any stay as they are."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = remove_repeats(docs).withColumn("text", text)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all that is left into sequences, mixed by source."""
    return pack(docs, vocabulary("word_bpe_49k.json"), SEQUENCE_END)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", classify_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored."""
    docs, path = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
