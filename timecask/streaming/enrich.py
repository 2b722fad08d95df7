"""Enriching a stream of keyed rows with current online features as each row arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from timecask.operators.retrieval import online_features
from timecask.streaming.ingest import batch_names
from timecask.views import FeatureView

BATCH = "batch"


def start_enrich_stream(
    stream: DataFrame,
    online: DataFrame,
    view: FeatureView,
    out: str,
    checkpoint: str,
    name: str,
    features: list[str] | None = None,
    matched_time: str | None = "feature_ts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Left-join each micro-batch of arriving rows with the online table and write the result.

    Every arriving row yields one output row (null features on a miss or a null key). Each batch
    first narrows the online table to the keys it carries, so a small batch never shuffles a
    large table; the batch is bounded by the source's per-trigger limits. Each batch writes its
    own folder under out, replaced on replay, and the checkpoint records finished batches, so a
    restart neither drops nor repeats rows.
    """
    named = batch_names(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = online_features(batch, online, view, features, matched_time=matched_time, prefilter=True)
        enriched.write.mode("overwrite").parquet(f"{out}/{BATCH}={named(batch, batch_id)}")

    writer = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .foreachBatch(per_batch))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_enriched(spark, out: str) -> DataFrame:
    """Rows written by an enrichment stream, over all its batches."""
    return spark.read.parquet(out).drop(BATCH)
