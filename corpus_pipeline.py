"""From raw documents to packed training sequences, in five stages that each work on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.llm.packing import pack_documents
from timecask.llm.personal_data import find_personal_data, redact
from timecask.llm.quality import quality_scores
from timecask.llm.shingle_join import similar_groups
from timecask.llm.toxicity import toxicity_scores
from timecask.plans.tables import read_table, write_and_read

#: Columns of a document besides its id; others are dropped by the first stage.
COLUMNS = ["text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is not predicted to be toxic."""
    scored = toxicity_scores(docs, read_table(spark, sf_dir, "labels"), COLUMNS)
    return scored.filter("predicted = 0").select("doc_id", *COLUMNS)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is predicted to be good."""
    scored = quality_scores(docs, read_table(spark, sf_dir, "labels"), COLUMNS)
    return scored.filter("predicted = 1").select("doc_id", *COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, that with the smallest id; a repeated row stays once.

    Documents without an id are told apart by their text, and give way to similar ones with an id.
    """
    unnamed = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    docs = docs.withColumn("key", F.coalesce(F.col("doc_id").cast("bigint"), unnamed))
    later = similar_groups(docs, "key").filter("component_id != doc_id").select(F.col("doc_id").alias("key")).distinct()
    kept = docs.join(later, "key", "left_anti")
    repeated = docs.groupBy("key").count().filter("count > 1").select("key")
    if not repeated.isEmpty():
        once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key", "text"])
        kept = kept.join(repeated, "key", "left_anti").unionByName(once)
    return kept.select("doc_id", *COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    found = find_personal_data(docs, COLUMNS)
    clean = found.withColumn("text", redact(F.col("text"), F.col("personal")))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select("doc_id", *COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_and_read(spark, stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
