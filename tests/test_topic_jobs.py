"""Ingestion jobs by name: records delivered again, stopped jobs, new checkpoints, several topics and views."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from timecask.plans import streams
from timecask.sources.history import EVENT_DATE
from timecask.sources.topic import RECORD_SCHEMA, read_topic
from timecask.streaming.delivered import mark_delivered, not_delivered
from timecask.streaming.enrich import read_enriched, start_enrich_stream
from timecask.streaming.ingest import StorePaths, ingest, read_stream_history
from timecask.streaming.jobs import TopicJob, appended_rows, job_routes, read_jobs, served_rows, start_job
from timecask.streaming.state import read_latest_state, start_latest_state
from timecask.views import PERSON
from tests.conftest import data_root

DRAIN = {"availableNow": True}
VIEWS = [PERSON, replace(PERSON, name="archive", online=False), replace(PERSON, name="other", push_source_name="other_push")]


def record(topic, partition, offset, key, title, seconds):
    value = {c: [None] for c in PERSON.view_columns} | {"entity_no": [key], "title": [title], "sys_eff_from": [seconds]}
    return None, json.dumps(value).encode(), topic, partition, offset, datetime(2025, 1, 1), 0


def deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def topic(spark, folder):
    return read_topic(spark, folder, fmt="parquet", stream=True, options={"maxFilesPerTrigger": "1"})


def titles(df):
    return sorted(r["title"] for r in df.collect())


def test_jobs_go_on_by_name_and_handle_each_record_once(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/stores"
    jobs = read_jobs([{"topic": "a", "push_source": "person_push", "to": "online_and_offline"},
                      {"name": "late", "topic": "b", "push_source": "other_push", "to": "offline"}])
    bad = (None, b"{cut", "a", 0, 9, datetime(2025, 1, 1), 0)  # made-up corrupted value
    parts = [[record("a", 0, 0, 1, "first", 10), record("b", 0, 0, 1, "b first", 10), bad, record("c", 0, 0, 1, "no job", 10)],
             [record("a", 0, 1, 1, "second", 20), record("a", 0, 0, 1, "first", 10), bad],
             [record("a", 1, 0, 2, "third", 5), record("a", 0, 1, 1, "second", 20), record("b", 0, 0, 1, "b first", 10)]]
    for i, rows in enumerate(parts):  # each part is a later delivery, after which the jobs stop
        deliver(spark, feed, f"part={i}", rows)
        for job in jobs.values():
            start_job(job, topic(spark, feed), VIEWS, root, DRAIN).awaitTermination()
    assert titles(appended_rows(spark, root, VIEWS[0])) == ["first", "second", "third"]
    assert titles(appended_rows(spark, root, VIEWS[1])) == ["first", "second", "third"]
    assert titles(appended_rows(spark, root, VIEWS[2])) == ["b first"]
    assert titles(served_rows(spark, root, VIEWS[0])) == ["second", "third"]
    assert served_rows(spark, root, VIEWS[1]).count() == served_rows(spark, root, VIEWS[2]).count() == 0
    assert [r["reason"] for r in spark.read.parquet(f"{root}/jobs/a/quarantine").collect()] == ["bad_json"]


def test_settings_that_cannot_work_are_refused():
    with pytest.raises(ValueError, match="direction"):
        TopicJob("a", "a", "person_push", "both")
    with pytest.raises(ValueError, match="two jobs"):
        read_jobs([{"topic": "a", "push_source": "x", "to": "online"}] * 2)
    with pytest.raises(ValueError, match="no view"):
        job_routes(TopicJob("a", "a", "unknown", "online"), VIEWS, "/stores")


def test_a_new_checkpoint_neither_repeats_nor_overwrites(spark, scratch):
    feed = f"{scratch}/feed"
    paths = StorePaths(history=f"{scratch}/history", online=f"{scratch}/online", offsets=f"{scratch}/offsets")
    deliver(spark, feed, "part=0", [record("a", 0, 0, 1, "one", 10)])
    ingest(topic(spark, feed), PERSON, "offline", paths, f"{scratch}/first", "job", DRAIN).awaitTermination()
    deliver(spark, feed, "part=1", [record("a", 0, 1, 2, "two", 10)])
    ingest(topic(spark, feed), PERSON, "offline", paths, f"{scratch}/second", "job", DRAIN).awaitTermination()
    assert titles(read_stream_history(spark, paths.history, PERSON)) == ["one", "two"]


def test_new_checkpoints_leave_earlier_output_of_other_sinks(spark, scratch):
    rows = spark.createDataFrame([(1, "a", None, None, None, None, datetime(2020, 1, 5))], PERSON.schema())
    for run, part in enumerate([rows, rows.withColumn("entity_no", F.lit(2).cast("bigint"))]):
        part.write.parquet(f"{scratch}/in{run}")
        stream = spark.readStream.schema(PERSON.schema()).parquet(f"{scratch}/in{run}")
        start_latest_state(stream, PERSON.keys, PERSON.online_order(), f"{scratch}/state", f"{scratch}/s{run}", "s", DRAIN).awaitTermination()
        start_enrich_stream(stream.select("entity_no"), rows, PERSON, f"{scratch}/rich", f"{scratch}/e{run}", "e", trigger=DRAIN).awaitTermination()
    assert read_latest_state(spark, f"{scratch}/state", PERSON.keys, PERSON.online_order()).count() == 2
    assert sorted((r["entity_no"], r["title"]) for r in read_enriched(spark, f"{scratch}/rich").collect()) == [(1, "a"), (2, None)]


def test_handled_offsets_in_any_order_and_after_a_repeat(spark, scratch):
    def batch(offsets):
        return spark.createDataFrame([("t", p, o) for p, o in offsets], "topic string, partition int, offset bigint")

    def left(offsets, name):
        return sorted((r["partition"], r["offset"]) for r in not_delivered(batch(offsets), f"{scratch}/o", name).collect())
    far = 10 ** 12
    batches = [[(0, 5), (0, 6), (0, far)], [(0, 6), (0, 7), (1, 5)], [(0, 0), (0, 8), (0, 4), (1, far)], [(0, o) for o in range(12)]]
    seen = set()
    for i, rows in enumerate(batches):
        for _ in range(2):  # a batch that failed after its record was written comes again
            assert left(rows, f"b{i}") == sorted(set(rows) - seen)
            mark_delivered(batch(rows), f"{scratch}/o", f"b{i}")
        seen |= set(rows)
    assert left(sorted(seen), "next") == []
    assert left([(0, 12), (1, 4), (1, 6), (0, far - 1)], "next") == [(0, 12), (0, far - 1), (1, 4), (1, 6)]


def test_registered_sinks_write_to_a_shared_folder_given_as_uri(spark, scratch):
    root = data_root("sf0.001")
    sent = streams.stream_http_push(spark, root, run=f"file://{scratch}/push")
    assert sent.count() > 0
    assert streams.user_sink(spark, root, run=f"file://{scratch}/user").count() == spark.read.parquet(f"{root}/topic_records.parquet").count()


def test_history_of_jobs_is_partitioned_by_event_date(spark, scratch):
    deliver(spark, f"{scratch}/feed", "part=0", [record("a", 0, 0, 1, "one", 86_400)])
    start_job(TopicJob("a", "a", "person_push", "offline"), topic(spark, f"{scratch}/feed"), VIEWS, f"{scratch}/s", DRAIN).awaitTermination()
    assert [str(r[EVENT_DATE]) for r in spark.read.parquet(f"{scratch}/s/views/person/history").collect()] == ["1970-01-02"]
