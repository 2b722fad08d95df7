"""Labelled documents to learn from, and the split that keeps a fifth of the ids for testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

#: Labelled documents that a classifier learns from, at most.
TRAINING_ROWS = 10_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: the CRC-32 of its id as text is a multiple of 5. False without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row per labelled document that is not held out: `doc_id` and `label` (0 or 1). Null labels and ids are left out."""
    return (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most `rows` labelled documents that are not held out, as `label` (0 or 1) and `text`.

    All are taken where there are fewer; else the choice follows a hash of the id and so is the same in every run. Null
    labels, ids and texts are left out.
    """
    known = training_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(known), "doc_id").select("label", "text")


def kept_with_score(batch: pa.RecordBatch, keep: list[str], score: np.ndarray) -> pa.RecordBatch:
    """The named columns of a batch and the scores of its rows."""
    return pa.RecordBatch.from_arrays([*(batch[name] for name in keep), pa.array(score, pa.float64())], [*keep, "score"])


def score_texts(docs: DataFrame, keep: Sequence[str],
                score: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Apply a scoring function to doc_id, text and the kept columns; it returns all but an unkept text, and `score`."""
    rows = docs.select("doc_id", "text", *[name for name in keep if name != "text"])
    schema = StructType([rows.schema[name] for name in ("doc_id", *keep)]).add("score", DoubleType())
    return rows.mapInArrow(score, schema)
