"""Stream jobs over the tables of a project folder, each run to completion with availableNow.

Each job reads its table as a file stream (a Kafka topic in production), writes through its
checkpointed sink into a run folder, and returns what the sink holds. By default that is a fresh folder under the shared
folder; given the folder of an earlier run, a job goes on from that run's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timecask.functions.payloads import check_values, explode_rows
from timecask.functions.times import utc_date
from timecask.operators.user import flat_map
from timecask.plans.tables import new_run_dir, read_table, table_path
from timecask.plans.topic import decoded_rows, topic_records
from timecask.sources.files import read_files_stream
from timecask.sources.online import online_rows, path_exists, read_online
from timecask.sources.topic import read_topic
from timecask.streaming.activity import EVENTS, read_activity, start_activity
from timecask.streaming.enrich import read_enriched, start_enrich_stream
from timecask.streaming.ingest import StorePaths, ingest, read_stream_history
from timecask.streaming.jobs import appended_rows, read_jobs, served_rows, start_job
from timecask.streaming.rejects import read_quarantine, start_quarantine
from timecask.streaming.sinks import FileTransport, JsonLinesWriter, deliver_stream, start_http_push
from timecask.streaming.state import read_latest_state, start_latest_state
from timecask.views import PERSON, load_views

VIEW_COLUMNS = PERSON.view_columns
DRAIN = {"availableNow": True}


def _file_stream(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return read_files_stream(spark, table_path(root, name), schema)


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, table_path(root, "topic_records"), fmt="parquet", stream=True)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _push(spark: SparkSession, root: str, to: str, job: str, run: str | None) -> tuple[str, StorePaths]:
    run = run or new_run_dir(spark, job)
    # Online a repeated record changes nothing, so only appended rows need the offsets already handled.
    paths = StorePaths(history=f"{run}/history", online=f"{run}/online", quarantine=f"{run}/quarantine",
                       offsets=None if to == "online" else f"{run}/offsets")
    _run(ingest(_topic_stream(spark, root), PERSON, to, paths, f"{run}/checkpoint", job, trigger=DRAIN))
    return run, paths


def stream_push_online(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stream the topic into the online table, starting from the current online rows."""
    _, paths = _push(spark, root, "online", "stream_push_online", run)
    base = online_rows(read_table(spark, root, "online_rows"), PERSON)
    return read_online(spark, paths.online, PERSON, base=base)


def stream_push_offline(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stream the topic into the history; returns the rows appended."""
    _, paths = _push(spark, root, "offline", "stream_push_offline", run)
    return read_stream_history(spark, paths.history, PERSON).select(*VIEW_COLUMNS)


def stream_push_both(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stream the topic into both stores; returns the online table (history is written too)."""
    _, paths = _push(spark, root, "online_and_offline", "stream_push_both", run)
    base = online_rows(read_table(spark, root, "online_rows"), PERSON)
    return read_online(spark, paths.online, PERSON, base=base)


#: Jobs over the feed topics: what a topic's records stand for and where they go.
FEED_JOBS = (
    {"topic": "person-profile-updates", "push_source": "person_push", "to": "online"},
    {"topic": "person-legacy-updates", "push_source": "legacy_push", "to": "online_and_offline"},
    {"topic": "person-profile-backfill", "push_source": "person_push", "to": "offline"},
)


def stream_topics_to_stores(spark: SparkSession, root: str, run: str | None = None, settings=FEED_JOBS) -> DataFrame:
    """Run one ingestion job per topic side by side until the backlog is drained; return what their stores hold.

    Rows sent offline come from the histories of all views the jobs feed, with store `offline`; the online tables, which
    start empty, hold the newest row per view and person, with store `online`.
    """
    run = run or new_run_dir(spark, "stream_topics_to_stores")
    views = load_views(spark, table_path(root, "feature_views"))
    feed = table_path(root, "feed_records")
    queries = [start_job(job, read_topic(spark, feed, fmt="parquet", stream=True), views.values(), run, DRAIN)
               for job in read_jobs(settings).values()]
    for query in queries:
        _run(query)
    out = None
    for store, rows in (("offline", appended_rows), ("online", served_rows)):
        for view in views.values():
            part = rows(spark, run, view).select(F.lit(store).alias("store"), F.lit(view.name).alias("view_name"), *VIEW_COLUMNS)
            out = part if out is None else out.unionByName(part)
    return out


def stream_quarantine_by_batch(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Number of rejected records per micro-batch and reason, with one batch for each calendar month of record time.

    The months arrive one after the other, and the stream, started again for each from its checkpoint, takes a month as one batch.
    """
    run = run or new_run_dir(spark, "stream_quarantine_by_batch")
    records = topic_records(spark, root)
    month = F.date_trunc("month", utc_date("timestamp")).cast("date")
    for (arrived,) in records.select(month.alias("month")).distinct().sort("month").collect():  # one row per calendar month
        feed = f"{run}/feed/month={arrived}"
        if not path_exists(spark, feed):
            records.where(month.eqNullSafe(F.lit(arrived))).write.parquet(feed)
            stream = read_topic(spark, f"{run}/feed", fmt="parquet", stream=True)
            _run(start_quarantine(stream, PERSON, run, "stream_quarantine_by_batch", DRAIN))
    return read_quarantine(spark, run).groupBy("batch_id", "reason").agg(F.count("*").alias("records"))


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Typed view rows of the valid records of a topic stream (stateless: no deduplication).

    Redeliveries only repeat rows, which a newest-per-key reduction ignores.
    """
    checked = check_values(stream.select("topic", "partition", "offset", "timestamp", "value"), "value", PERSON)
    valid = checked.where(F.col("reason").isNull()).drop("reason", "n_rows", "value")
    return explode_rows(valid, "rows", PERSON).select(*VIEW_COLUMNS)


def stream_latest_state(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Running newest version per person over the topic stream, with no watermark."""
    run = run or new_run_dir(spark, "stream_latest_state")
    order = PERSON.online_order()
    rows = decoded_stream(_topic_stream(spark, root))
    _run(start_latest_state(rows, PERSON.keys, order, f"{run}/state", f"{run}/checkpoint",
                            "stream_latest_state", trigger=DRAIN))
    return read_latest_state(spark, f"{run}/state", PERSON.keys, order).select(*VIEW_COLUMNS)


EVENT_ORDER = ["ts", "event_id", "event_type", "value", "props"]


def events_stream_latest(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Running newest event per user over the events table read as a stream."""
    run = run or new_run_dir(spark, "events_stream_latest")
    schema = read_table(spark, root, "events").schema
    stream = _file_stream(spark, root, "events", schema)
    _run(start_latest_state(stream, ["user_id"], EVENT_ORDER, f"{run}/state", f"{run}/checkpoint",
                            "events_stream_latest", trigger=DRAIN))
    return read_latest_state(spark, f"{run}/state", ["user_id"], EVENT_ORDER) \
        .select("event_id", "ts", "user_id", "event_type", "value", "props")


def stream_enrich_online(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Enrich the spine, read as a stream, with the current online features."""
    run = run or new_run_dir(spark, "stream_enrich_online")
    schema = read_table(spark, root, "entity_rows").schema
    stream = _file_stream(spark, root, "entity_rows", schema).select("row_id", "entity_no", "cohort")
    online = read_table(spark, root, "online_rows")
    _run(start_enrich_stream(stream, online, PERSON, f"{run}/out", f"{run}/checkpoint",
                             "stream_enrich_online", trigger=DRAIN))
    return read_enriched(spark, f"{run}/out")


_SENT = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("body", T.StringType()),
])


def stream_http_push(spark: SparkSession, root: str, source: str = "person_push", run: str | None = None) -> DataFrame:
    """Forward each valid topic record as a push envelope; returns the requests sent.

    No endpoint is reachable from a job run here, so the transport records each request to
    files in the run folder instead of sending it; HttpTransport sends them in production.
    """
    run = run or new_run_dir(spark, "stream_http_push")
    folder = f"{run}/sent"
    _run(start_http_push(_topic_stream(spark, root), PERSON, source, lambda: FileTransport(folder),
                         f"{run}/checkpoint", "stream_http_push", quarantine=f"{run}/quarantine",
                         trigger=DRAIN))
    sent = spark.read.schema(_SENT).json(folder)
    return sent.dropDuplicates(["partition", "offset"]).select("partition", "offset", "body")


_DELIVERED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp_us", T.LongType()),
    T.StructField("value_text", T.StringType()),
])


def user_sink(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Deliver every topic record to a user-written sink configured once per task.

    The sink here writes JSON lines; the job returns what it received.
    """
    run = run or new_run_dir(spark, "user_sink")
    folder = f"{run}/delivered"
    stream = _topic_stream(spark, root).select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("timestamp_us"),
        F.when(F.col("value").isNotNull(), F.make_valid_utf8(F.col("value").cast("string"))).alias("value_text"))
    _run(deliver_stream(stream, lambda: JsonLinesWriter(folder), f"{run}/checkpoint", "user_sink", trigger=DRAIN))
    return spark.read.schema(_DELIVERED).json(folder)


_NAME_PARTS = T.StructType([
    T.StructField("entity_no", T.LongType()), T.StructField("feature", T.StringType()),
    T.StructField("part", T.IntegerType()), T.StructField("token", T.StringType()),
])


def name_tokens(row: dict):
    """Example user function: one row per whitespace-separated token of each name feature."""
    for feature in ("firstname", "surname"):
        text = row.get(feature)
        if text is None:
            continue
        for i, tok in enumerate(text.split()):
            yield {"entity_no": row["entity_no"], "feature": feature, "part": i, "token": tok}


def user_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Apply a user function to every decoded topic row, emitting zero or more rows each."""
    rows = decoded_rows(topic_records(spark, root)).select("entity_no", "firstname", "surname")
    return flat_map(rows, name_tokens, _NAME_PARTS)


STREAM_ACTIVITY_FEATURES_SQL = """
SELECT user_id, (date_trunc('day', ts) + INTERVAL 1 DAY)::TIMESTAMPTZ AS feature_ts, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_value
FROM (SELECT DISTINCT * FROM events) WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""


def stream_activity_features(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Each user's activity per day, computed from the stream of raw events; the online table is kept beside this history."""
    run = run or new_run_dir(spark, "stream_activity_features")
    _run(start_activity(_file_stream(spark, root, "events", EVENTS), run, "stream_activity_features", DRAIN))
    return read_activity(spark, run)
