"""Sharding of records by weighted rendezvous hashing of their keys, in DataFrame expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.llm.numbering import number_rows
from timecask.plans.tables import read_table


def _bids(key: Column, weights: Sequence[float], first: int = 0) -> list[Column]:
    """Each shard's bid for a key: an exponential variate with the weight as its rate; the lowest bid wins."""
    bids = []
    for shard, weight in enumerate(weights, first):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        bids.append(F.struct((-F.ln(uniform) / float(weight)).alias("bid"), F.lit(shard).alias("shard")))
    return bids


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a key among `len(weights)` shards, each getting keys in proportion to its weight.

    The shard depends only on the key and the weights. Adding a shard moves only the keys that it wins; removing one
    moves only its own. A null key counts as one more key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    bids = _bids(key, weights)
    return (F.array_min(F.array(*bids)) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the gapless place within the shard, to every row of `docs`.

    Rows that repeat a key share its shard and get places of their own. A shard is numbered in many pieces, so that no
    task holds all of it. Existing columns of these names are replaced.
    """
    rows = docs.drop("shard", "slot").withColumn("shard", rendezvous_shard(F.col(key), weights))
    return number_rows(rows, "shard", [key], "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """The shard and place of every document, and the shard it would have if there were one more.

    `size` is the text's UTF-8 bytes plus 16 for the record's header; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    grown = rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1))
    return (assign_shards(docs, [1.0] * shards).withColumn("slot", F.col("slot").cast("bigint"))
            .withColumn("grown_shard", grown)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
