"""Running newest version per key over a stream, kept in Spark's state store.

The aggregation is a max over a struct ordered by the version order, run in update mode with no
watermark: late rows are legitimate input and still compete, and state keeps one row per key.
Each micro-batch emits the keys whose winner may have changed; they are written to a folder per
batch (overwritten on replay), and the current state is the newest row per key over those
folders, which equals the same reduction over all input at once. For very many keys, the
RocksDB state store provider keeps state off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timecask.operators.latest import latest_per_key, version_struct
from timecask.streaming.ingest import batch_names

_W = "__winner"


def running_latest(stream: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Streaming aggregate: per key, the row greatest by `order` (all columns carried)."""
    rest = [c for c in stream.columns if c not in keys and c not in order]
    src = stream
    for c in [*keys, order[0]]:
        src = src.where(F.col(c).isNotNull())
    agg = src.groupBy(*keys).agg(F.max(version_struct(order, rest)).alias(_W))
    return agg.select(*keys, *[F.col(f"{_W}.{c}").alias(c) for c in order + rest]).select(*stream.columns)


def start_latest_state(
    stream: DataFrame,
    keys: list[str],
    order: list[str],
    out: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a named query that keeps the running newest row per key and writes its updates."""
    named = batch_names(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={named(batch, batch_id)}")

    writer = (running_latest(stream, keys, order).writeStream.queryName(name)
              .outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(per_batch))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_latest_state(spark: SparkSession, out: str, keys: list[str], order: list[str]) -> DataFrame:
    """The current state: newest row per key over every batch of updates."""
    return latest_per_key(spark.read.parquet(out).drop("batch"), keys, order)
