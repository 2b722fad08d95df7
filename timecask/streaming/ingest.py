"""Continuous ingestion of the update topic into the offline and online stores.

Each micro-batch is decoded and validated with the view schema; invalid records go to a
quarantine with their reason, valid rows go to the chosen stores:

- offline: appended to the view's history, partitioned by event date, under a folder per batch
  that a replay of the batch overwrites, so replays add nothing;
- online: reduced to the newest row per key and upserted into the online table (one folder per
  batch, overwritten on replay).

A record (topic, partition, offset) counts once: repeats within a batch are dropped, and with an
offsets folder so are records that an earlier batch handled, also one of an earlier checkpoint
over the same stores. The checkpoint keeps source offsets, so a restart neither loses nor repeats
work. Batches are named by the query's own id, so a new checkpoint never writes over the output of
an earlier one. A failed write raises and fails the batch, and the query stops rather than
skipping data.

One source can feed several views. Views with the same columns share one check of each record.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timecask.functions.payloads import check_values, explode_rows
from timecask.sources.history import EVENT_DATE
from timecask.sources.push import STREAM_BATCH, StorePaths, push
from timecask.sources.records import read_text
from timecask.sources.topic import RECORD_ID
from timecask.streaming.delivered import mark_delivered, not_delivered
from timecask.views import FeatureView

__all__ = ["Route", "StorePaths", "batch_names", "check_batch", "decode_batch", "ingest", "ingest_routes", "push", "read_stream_history"]


@dataclass(frozen=True)
class Route:
    """A view that a stream feeds, the direction of its rows and its stores."""

    view: FeatureView
    to: str
    paths: StorePaths


def batch_names(checkpoint: str) -> Callable[[DataFrame, int], str]:
    """Names for the batches of the query with this checkpoint: its own id and the batch number.

    Batch numbers start anew with every checkpoint, also with a new one at the same path; the id in it does not repeat.
    """
    known: list[str] = []

    def name(batch: DataFrame, batch_id: int) -> str:
        if not known:
            known.append(json.loads(read_text(batch.sparkSession, f"{checkpoint}/metadata"))["id"].replace("-", ""))
        return f"{known[0]}-{batch_id}"
    return name


def check_batch(records: DataFrame, view: FeatureView) -> DataFrame:
    """Distinct records of one batch with value, reason (null when valid), n_rows and rows."""
    distinct = records.dropDuplicates(RECORD_ID).select(*RECORD_ID, "timestamp", "value")
    return check_values(distinct.withColumn("__value", F.col("value")), "__value", view).drop("__value")


def decode_batch(records: DataFrame, view: FeatureView) -> tuple[DataFrame, DataFrame]:
    """Valid typed rows (with record id and position) and rejected records of one batch."""
    checked = check_batch(records, view).drop("value")
    rejected = checked.where(F.col("reason").isNotNull()).select(*RECORD_ID, "timestamp", "reason")
    rows = explode_rows(checked.where(F.col("reason").isNull()).drop("reason", "n_rows"), "rows", view)
    return rows, rejected


def _apply(records: DataFrame, routes: list[Route], quarantine: str | None, name: str) -> None:
    """Check the records once for all views with the same columns, and write what each view is to get."""
    by_columns: dict[tuple, list[Route]] = {}
    for route in routes:
        by_columns.setdefault(tuple((n, t.simpleString()) for n, t in route.view.column_types()), []).append(route)
    for group in by_columns.values():
        view = group[0].view
        # Several stores read one micro-batch, which the source's limits bound, so keeping it for the batch is safe.
        checked = check_batch(records, view).drop("value").persist()
        try:
            rejected = checked.where(F.col("reason").isNotNull()).select(*RECORD_ID, "timestamp", "reason")
            if quarantine:
                rejected.write.mode("overwrite").parquet(f"{quarantine}/{STREAM_BATCH}={name}-{group[0].view.name}")
            valid = checked.where(F.col("reason").isNull()).drop("reason", "n_rows")
            rows = explode_rows(valid, "rows", view).select(*RECORD_ID, "pos", *view.view_columns)
            for route in group:
                push(rows, None, route.view, route.to, route.paths, name)
        finally:
            checked.unpersist()


def ingest_routes(
    stream: DataFrame,
    routes: list[Route],
    checkpoint: str,
    name: str,
    quarantine: str | None = None,
    offsets: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a named query that pushes every valid topic row to the stores of each route.

    stream has the topic record columns (key, value, topic, partition, offset, timestamp). trigger is passed to
    DataStreamWriter.trigger, e.g. {"availableNow": True} to drain the backlog and stop, or {"processingTime": "10 seconds"}.
    """
    named = batch_names(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"{name}-{named(batch, batch_id)}"
        records = not_delivered(batch, offsets, own) if offsets else batch
        _apply(records, routes, quarantine, own)
        if offsets:
            mark_delivered(batch, offsets, own)

    writer = (stream.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(per_batch))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def ingest(
    stream: DataFrame,
    view: FeatureView,
    to: str,
    paths: StorePaths,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a named query pushing every valid topic row to the chosen stores of one view."""
    return ingest_routes(stream, [Route(view, to, paths)], checkpoint, name, paths.quarantine, paths.offsets, trigger)


def read_stream_history(spark, path: str, view: FeatureView) -> DataFrame:
    """History rows a stream appended (view columns, record id and position)."""
    df = spark.read.parquet(path)
    return df.drop(STREAM_BATCH, EVENT_DATE)
