import json
from datetime import datetime

import pytest

from timecask.operators.latest import latest_per_key
from timecask.sources.online import read_online
from timecask.sources.topic import RECORD_SCHEMA, read_topic
from timecask.streaming.ingest import StorePaths, ingest, read_stream_history
from timecask.streaming.sinks import FileTransport, PushWriter, deliver, start_http_push
from timecask.streaming.state import read_latest_state, start_latest_state
from timecask.views import PERSON

DRAIN = {"availableNow": True}


def payload(k, title, t):
    return json.dumps({"entity_no": [k], "title": [title], "firstname": ["f"], "surname": ["s"],
                       "date_of_birth": [-100], "sys_eff_to": [0], "sys_eff_from": [t]}).encode()


def records(rows):
    return [(None, v, "updates", p, o, datetime(2025, 1, 1, 0, 0, o % 60), 0) for p, o, v in rows]


def write_part(spark, folder, name, rows):
    spark.createDataFrame(records(rows), RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


BATCH_A = [(0, 0, payload(1, "old", 100)), (0, 1, payload(2, "x", 50)),
           (0, 1, payload(2, "x", 50)),  # redelivered copy of the same record
           (1, 0, b"{broken")]  # made-up corrupted value for the test
BATCH_B = [(1, 1, payload(1, "newer", 200)), (2, 0, payload(3, "y", 10))]
BATCH_C = [(2, 1, payload(1, "late", 150))]  # an older version arriving last


def feed(spark, folder, parts):
    for i, rows in parts:
        write_part(spark, folder, f"part={i}", rows)


def test_online_ingest_batches_and_restart(spark, scratch):
    src = f"{scratch}/topic"
    paths = StorePaths(history=f"{scratch}/history", online=f"{scratch}/online", quarantine=f"{scratch}/quarantine")
    ck = f"{scratch}/ck"
    feed(spark, src, [(0, BATCH_A)])
    stream = read_topic(spark, src, fmt="parquet", stream=True, options={"maxFilesPerTrigger": "1"})
    ingest(stream, PERSON, "online_and_offline", paths, ck, "ingest_test", trigger=DRAIN).awaitTermination()
    feed(spark, src, [(1, BATCH_B), (2, BATCH_C)])
    stream = read_topic(spark, src, fmt="parquet", stream=True, options={"maxFilesPerTrigger": "1"})
    q = ingest(stream, PERSON, "online_and_offline", paths, ck, "ingest_test", trigger=DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    online = {r["entity_no"]: r["title"] for r in read_online(spark, paths.online, PERSON).collect()}
    assert online == {1: "newer", 2: "x", 3: "y"}
    hist = read_stream_history(spark, paths.history, PERSON)
    assert hist.count() == 5  # every valid row once; the redelivery is dropped
    reasons = [r["reason"] for r in spark.read.parquet(paths.quarantine).collect()]
    assert reasons == ["bad_json"]


def test_running_state_keeps_late_rows(spark, scratch):
    src = f"{scratch}/rows"
    schema = PERSON.schema()
    rows = [(1, "a", None, None, None, None, datetime(2020, 1, 5)),
            (1, "b", None, None, None, None, datetime(2020, 1, 9)),
            (2, "c", None, None, None, None, datetime(2020, 1, 1)),
            (1, "c", None, None, None, None, datetime(2020, 1, 7))]
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(f"{src}/b={i}")
    order = PERSON.online_order()
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        start_latest_state(stream, PERSON.keys, order, f"{scratch}/state", f"{scratch}/ck", "state_test",
                           trigger=DRAIN).awaitTermination()
    got = {r["entity_no"]: r["title"] for r in read_latest_state(spark, f"{scratch}/state", PERSON.keys, order).collect()}
    batch = latest_per_key(spark.createDataFrame(rows, schema), PERSON.keys, order)
    assert got == {r["entity_no"]: r["title"] for r in batch.collect()} == {1: "b", 2: "c"}


def test_http_push_records_envelopes(spark, scratch):
    src = f"{scratch}/topic"
    feed(spark, src, [(0, BATCH_A), (1, BATCH_B)])
    stream = read_topic(spark, src, fmt="parquet", stream=True)
    sent = f"{scratch}/sent"
    q = start_http_push(stream, PERSON, "person_push", lambda: FileTransport(sent), f"{scratch}/ck", "push_test",
                        quarantine=f"{scratch}/q", trigger=DRAIN)
    q.awaitTermination()
    bodies = [json.loads(r["body"]) for r in spark.read.json(sent).dropDuplicates(["partition", "offset"]).collect()]
    assert len(bodies) == 4
    assert all(b["push_source_name"] == "person_push" and b["to"] == "online" for b in bodies)
    assert sorted(b["df"]["entity_no"][0] for b in bodies) == [1, 1, 2, 3]


class Refusing:
    def __call__(self, rows):
        return [503] * len(rows)


def test_failed_push_fails_the_batch(spark):
    df = spark.createDataFrame([("{}",)], "body string")
    with pytest.raises(Exception):
        deliver(df, lambda: PushWriter(Refusing()))
