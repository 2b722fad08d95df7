"""Watching payload quality: the rejected records of a topic stream, by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from timecask.functions.payloads import check_values
from timecask.sources.topic import RECORD_ID
from timecask.streaming.delivered import mark_delivered, not_delivered
from timecask.streaming.ingest import batch_names
from timecask.views import FeatureView

_REJECTED = T.StructType().add("topic", "string").add("partition", "integer").add("offset", "long").add("timestamp", "timestamp") \
    .add("reason", "string").add("batch_id", "long")


def start_quarantine(stream: DataFrame, view: FeatureView, run: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a named query that writes each rejected record once, with its reason and the number of its batch.

    Started again over the same run folder, it goes on from its checkpoint. A repeated batch replaces its own records.
    """
    checkpoint, offsets = f"{run}/checkpoint", f"{run}/offsets"
    named = batch_names(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        own = named(batch, batch_id)
        records = not_delivered(batch.select(*RECORD_ID, "timestamp", "value"), offsets, own)
        checked = check_values(records, "value", view, rows=None).drop("value").dropDuplicates(RECORD_ID)
        rejected = checked.where(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rejected.select(*_REJECTED.names).write.mode("overwrite").parquet(f"{run}/rejected/batch={own}")
        mark_delivered(batch, offsets, own)

    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_quarantine(spark: SparkSession, run: str) -> DataFrame:
    """The rejected records of all batches of a run."""
    return spark.read.schema(_REJECTED).parquet(f"{run}/rejected")
