"""Outbound sinks: the HTTP push endpoint and user-written sinks, for batches and streams.

A sink writer follows Spark's foreach-writer protocol: open(partition_id, epoch_id) once per
task, process(row) per record, close(error) at the end. The same writer serves a batch
DataFrame (through foreachPartition) and a stream (through writeStream.foreach or a
foreachBatch that calls deliver). Writers are created on the executors, so a connection is
opened once per task, not per record.
"""

from __future__ import annotations

import http.client
import json
import uuid
from collections.abc import Callable, Iterable
from typing import Protocol
from urllib.parse import urlsplit

import pyarrow.fs as fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timecask.functions.payloads import wrap_envelope
from timecask.streaming.ingest import batch_names, check_batch
from timecask.views import FeatureView


class SinkWriter(Protocol):
    def open(self, partition_id: int, epoch_id: int | str) -> bool: ...

    def process(self, row: Row) -> None: ...

    def close(self, error: BaseException | None) -> None: ...


def deliver(df: DataFrame, make_writer: Callable[[], SinkWriter], epoch_id: int | str = 0) -> None:
    """Hand every row of a batch DataFrame to a writer created once per task.

    epoch_id tells the writer which batch it serves: a repeated batch has the same one, and no other batch has it.

    An exception raised by the writer fails the task, and so the job (after Spark's retries).
    """
    def run(rows: Iterable[Row]) -> None:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        writer = make_writer()
        pid = ctx.partitionId() if ctx else 0
        error: BaseException | None = None
        try:
            if writer.open(pid, epoch_id):
                for row in rows:
                    writer.process(row)
        except BaseException as e:
            error = e
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)


def deliver_stream(stream: DataFrame, make_writer: Callable[[], SinkWriter], checkpoint: str,
                   name: str, trigger: dict | None = None) -> StreamingQuery:
    """Hand every row of a stream to a writer created once per task and epoch."""
    named = batch_names(checkpoint)
    writer = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch: deliver(batch, make_writer, named(batch, epoch))))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


class JsonLinesWriter:
    """A sink writing each row as a JSON line to one file per task and epoch under a folder.

    The folder is a path or a URI of any file system that Arrow knows (file, hdfs, s3, gs). The file name is fixed by
    (epoch, partition), so a retried task or replayed epoch replaces its own file instead of adding another; a file
    appears under its name once it is complete.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._out = None

    def open(self, partition_id: int, epoch_id: int | str) -> bool:
        if "://" in self.folder:
            self._files, folder = fs.FileSystem.from_uri(self.folder)
        else:
            self._files, folder = fs.LocalFileSystem(), self.folder.removeprefix("file:")
        self._files.create_dir(folder, recursive=True)
        self._path = f"{folder}/epoch-{epoch_id}-part-{partition_id:05d}.jsonl"
        self._draft = f"{folder}/_{uuid.uuid4().hex}.draft"
        self._out = self._files.open_output_stream(self._draft)
        return True

    def process(self, row: Row) -> None:
        self._out.write((json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False) + "\n").encode())

    def close(self, error: BaseException | None) -> None:
        if self._out is not None:
            self._out.close()
            if error is None:
                self._files.move(self._draft, self._path)
            else:
                self._files.delete_file(self._draft)


# HTTP push -----------------------------------------------------------------------------------

# A transport sends a group of rows (each with a body) and returns one HTTP status per row.
Transport = Callable[[list[Row]], list[int]]


class HttpTransport:
    """POST each body to a URL over one kept-alive connection per task; returns status codes."""

    def __init__(self, url: str, timeout: float = 30.0, headers: dict[str, str] | None = None):
        self.url = urlsplit(url)
        self.timeout = timeout
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self._connection: http.client.HTTPConnection | None = None

    def __call__(self, rows: list[Row]) -> list[int]:
        if self._connection is None:
            kind = http.client.HTTPSConnection if self.url.scheme == "https" else http.client.HTTPConnection
            self._connection = kind(self.url.hostname, self.url.port, timeout=self.timeout)
        path = (self.url.path or "/") + (f"?{self.url.query}" if self.url.query else "")
        statuses = []
        for row in rows:
            self._connection.request("POST", path, body=row["body"].encode("utf-8"), headers=self.headers)
            response = self._connection.getresponse()
            response.read()
            statuses.append(response.status)
        return statuses

    def close(self, error: BaseException | None) -> None:
        if self._connection is not None:
            self._connection.close()
            self._connection = None


class PushWriter:
    """Sink writer sending envelope bodies through a transport and checking every status.

    Bodies are sent in groups of batch_size; any status outside 2xx raises, failing the task
    and so the batch, instead of dropping the push silently.
    """

    def __init__(self, transport: Transport, batch_size: int = 100):
        self.transport = transport
        self.batch_size = batch_size
        self._pending: list[Row] = []

    def open(self, partition_id: int, epoch_id: int | str) -> bool:
        self._pending = []
        opener = getattr(self.transport, "open", None)
        if opener:
            opener(partition_id, epoch_id)
        return True

    def process(self, row: Row) -> None:
        self._pending.append(row)
        if len(self._pending) >= self.batch_size:
            self._flush()

    def _flush(self) -> None:
        if not self._pending:
            return
        statuses = self.transport(self._pending)
        bad = [s for s in statuses if not 200 <= s < 300]
        if len(statuses) != len(self._pending) or bad:
            raise RuntimeError(f"push endpoint rejected {len(bad)} of {len(self._pending)} requests: {bad[:5]}")
        self._pending = []

    def close(self, error: BaseException | None) -> None:
        if error is None:
            self._flush()
        closer = getattr(self.transport, "close", None)
        if closer:
            closer(error)


def push_envelopes(records: DataFrame, view: FeatureView, source: str, to: str = "online") -> tuple[DataFrame, DataFrame]:
    """Envelope bodies for every valid record of a batch, and the rejected records."""
    return envelopes_of(check_batch(records, view), source, to)


def envelopes_of(checked: DataFrame, source: str, to: str) -> tuple[DataFrame, DataFrame]:
    """Envelope bodies of the valid records among checked ones, and the rejected records."""
    rejected = checked.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "timestamp", "reason")
    bodies = checked.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", wrap_envelope(F.col("value").cast("string"), source, to).alias("body"))
    return bodies, rejected


def start_http_push(
    stream: DataFrame,
    view: FeatureView,
    source: str,
    make_transport: Callable[[], Transport],
    checkpoint: str,
    name: str,
    to: str = "online",
    quarantine: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Named stream job: wrap each valid topic record in an envelope and POST it.

    Configured by the topic stream, the push source name, the direction and the endpoint (inside
    make_transport). Invalid records go to the quarantine folder of their batch. Delivery is at
    least once: a replayed batch sends its envelopes again.
    """
    named = batch_names(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        own = named(batch, batch_id)
        checked = check_batch(batch, view).persist()
        try:
            bodies, rejected = envelopes_of(checked, source, to)
            if quarantine:
                rejected.write.mode("overwrite").parquet(f"{quarantine}/batch={own}")
            deliver(bodies, lambda: PushWriter(make_transport()), own)
        finally:
            checked.unpersist()

    writer = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .foreachBatch(per_batch))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


class FileTransport:
    """A transport that records each body with its record id to files instead of sending it.

    Used where no endpoint is reachable (tests, dry runs); one file per task and epoch, named
    so that a replay replaces it. Always answers 200.
    """

    def __init__(self, folder: str):
        self.writer = JsonLinesWriter(folder)

    def open(self, partition_id: int, epoch_id: int | str) -> None:
        self.writer.open(partition_id, epoch_id)

    def __call__(self, rows: list[Row]) -> list[int]:
        for r in rows:
            self.writer.process(r)
        return [200] * len(rows)

    def close(self, error: BaseException | None) -> None:
        self.writer.close(error)
