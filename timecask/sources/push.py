"""Directed pushes: writing rows to the online store, the offline store, or both."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from timecask.sources.history import write_history
from timecask.sources.online import upsert_online
from timecask.views import DIRECTIONS, FeatureView

STREAM_BATCH = "stream_batch"


@dataclass(frozen=True)
class StorePaths:
    """Where pushes write: history, online table updates and quarantine.

    offsets is where a stream remembers the records it has handled. Without it a record that the topic delivers again in a
    later batch is written again.
    """

    history: str | None = None
    online: str | None = None
    quarantine: str | None = None
    offsets: str | None = None


def push(rows: DataFrame, rejected: DataFrame | None, view: FeatureView, to: str,
         paths: StorePaths, batch_name: str) -> None:
    """Write one batch of view rows to the stores chosen by `to` (online, offline or both).

    Offline rows go under the batch's own folder of the history, partitioned by event date;
    online rows are reduced and upserted under the batch's own update folder; rejected records
    (if given) go to the quarantine. Every write replaces its batch folder, so replaying a batch
    with the same name adds nothing. When both stores are written the rows are kept for the
    duration of the call.
    """
    if to not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {to!r}")
    if rejected is not None and paths.quarantine:
        rejected.write.mode("overwrite").parquet(f"{paths.quarantine}/{STREAM_BATCH}={batch_name}")
    both = to == "online_and_offline"
    if both:
        rows = rows.persist()
    try:
        if to in ("offline", "online_and_offline"):
            if not paths.history:
                raise ValueError("an offline push needs a history path")
            write_history(rows, view, f"{paths.history}/{STREAM_BATCH}={batch_name}")
        if to in ("online", "online_and_offline"):
            if not paths.online:
                raise ValueError("an online push needs an online table path")
            upsert_online(rows, view, paths.online, batch_name)
    finally:
        if both:
            rows.unpersist()
