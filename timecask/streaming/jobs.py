"""Continuous ingestion jobs started by name from settings.

A job says which topic it reads, which push source its records stand for and in which direction they go. The push source
decides the views: each of them gets the rows in its own history and online table below one root, whichever job they come
from. Checkpoint, quarantine and handled offsets lie under the job's name, so starting a stopped job again goes on where
it ended.

    root/views/<view>/history, root/views/<view>/online
    root/jobs/<name>/checkpoint, root/jobs/<name>/quarantine, root/jobs/<name>/offsets
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timecask.sources.online import path_exists, read_online
from timecask.sources.push import STREAM_BATCH, StorePaths
from timecask.streaming.ingest import Route, ingest_routes
from timecask.views import DIRECTIONS, FeatureView


@dataclass(frozen=True)
class TopicJob:
    """One continuous job: the records of a topic go to the views fed by a push source."""

    name: str
    topic: str
    push_source: str
    to: str

    def __post_init__(self) -> None:
        if self.to not in DIRECTIONS:
            raise ValueError(f"job {self.name!r}: direction must be one of {DIRECTIONS}, not {self.to!r}")


def read_jobs(settings: Iterable[dict[str, str]]) -> dict[str, TopicJob]:
    """Jobs by name from settings with name (default the topic), topic, push_source and to."""
    jobs: dict[str, TopicJob] = {}
    for entry in settings:
        job = TopicJob(**{"name": entry.get("topic"), **entry})
        if job.name in jobs:
            raise ValueError(f"two jobs are named {job.name!r}; their checkpoints would be one")
        jobs[job.name] = job
    return jobs


def store_paths(root: str, view: FeatureView) -> StorePaths:
    """Where the jobs below a root keep a view."""
    return StorePaths(history=f"{root}/views/{view.name}/history", online=f"{root}/views/{view.name}/online")


def job_routes(job: TopicJob, views: Iterable[FeatureView], root: str) -> list[Route]:
    """The views that a job feeds and their directions; a view that is not served online gets no online rows."""
    fed = [view for view in views if view.push_source_name == job.push_source]
    if not fed:
        raise ValueError(f"job {job.name!r}: no view is fed by {job.push_source!r}")
    online = {True: job.to, False: "offline" if job.to == "online_and_offline" else None}
    routes = [(view, online[view.online or job.to == "offline"]) for view in fed]
    return [Route(view, to, store_paths(root, view)) for view, to in routes if to]


def start_job(job: TopicJob, stream: DataFrame, views: Iterable[FeatureView], root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a job, or go on with one that was stopped, over a stream of topic records.

    The stream may hold other topics as well, which are passed over. Invalid records go to the job's quarantine with their
    reason. A record is handled once, also where the topic delivers it again later.
    """
    own = f"{root}/jobs/{job.name}"
    return ingest_routes(stream.where(F.col("topic") == job.topic), job_routes(job, views, root), f"{own}/checkpoint", job.name,
                         quarantine=f"{own}/quarantine", offsets=f"{own}/offsets", trigger=trigger)


def appended_rows(spark: SparkSession, root: str, view: FeatureView) -> DataFrame:
    """All rows that jobs have appended to a view's history; none if there is no history yet."""
    path = store_paths(root, view).history
    schema = view.schema()
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema.add(STREAM_BATCH, "string")).parquet(path).select(*view.view_columns)


def served_rows(spark: SparkSession, root: str, view: FeatureView) -> DataFrame:
    """The online table that jobs keep for a view."""
    return read_online(spark, store_paths(root, view).online, view)
