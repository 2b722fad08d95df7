"""What was known at a time: versions by arrival, sums over windows, replayed answers and features kept up by a stream."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tests.conftest import data_root
from tests.payload_rules import check_request, check_value, parse_text, rows_of
from timecask.operators.asof import asof_join
from timecask.operators.windows import window_sums
from timecask.plans import requests, streams
from timecask.sources.files import read_files_stream
from timecask.streaming.activity import EVENTS, read_activity, read_current_activity, start_activity

BASE = datetime(2020, 1, 1)
KEYS = st.one_of(st.none(), st.integers(1, 2))
TIMES = st.one_of(st.none(), st.integers(-200, 2000).map(lambda m: BASE + timedelta(minutes=m)))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(KEYS, TIMES, TIMES, st.integers(0, 9)), max_size=25), st.lists(st.tuples(KEYS, TIMES), max_size=12),
       st.sampled_from([timedelta(minutes=13), timedelta(days=1)]))
def test_newest_version_known_by_then_matches_brute_force(spark, versions, rows, bucket):
    history = spark.createDataFrame(versions, "key long, time timestamp, arrived timestamp, value long")
    asked = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "rid long, key long, t timestamp")
    out = asof_join(asked, history, keys=["key"], request_time="t", history_time="time", columns={"value": "value"}, matched_time="ts",
                    known_from="arrived", bucket=bucket)
    want = {}
    for i, (key, t) in enumerate(rows):
        known = [(time, value) for k, time, arrived, value in versions if None not in (k, time, arrived, t) and k == key and arrived <= t]
        want[i] = max(known, default=(None, None))
    assert {r["rid"]: (r["ts"], r["value"]) for r in out.collect()} == want


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(KEYS, TIMES, st.one_of(st.none(), st.integers(-5, 9))), max_size=30), st.lists(st.tuples(KEYS, TIMES), max_size=12),
       st.sampled_from([(-600, 0), (-60, 61), (0, 1), (1, 300), (-900, -30)]))
def test_window_sums_match_brute_force(spark, rows, asked, span):
    start, end = (timedelta(minutes=m) for m in span)
    facts = spark.createDataFrame(rows, "key long, time timestamp, value long")
    wanted = spark.createDataFrame([(i, *row) for i, row in enumerate(asked)], "rid long, key long, t timestamp")
    out = window_sums(wanted, facts, ["key"], "t", "time", {"n": F.lit(1), "total": F.col("value")}, start, end).collect()
    want = {}
    for i, (key, t) in enumerate(asked):
        held = [v for k, time, v in rows if None not in (k, time, t) and k == key and t + start <= time <= t + end]
        want[i] = len(held), sum(v for v in held if v is not None)
    assert len(out) == len(asked)
    assert {r["rid"]: (r["n"], r["total"]) for r in out} == want


def test_a_window_must_have_a_length(spark):
    df = spark.createDataFrame([(1, BASE)], "key long, t timestamp")
    with pytest.raises(ValueError, match="microseconds"):
        window_sums(df, df, ["key"], "t", "t", {"n": F.lit(1)}, timedelta(0), timedelta(0))


def test_replayed_answers_match_plain_python(spark):
    root = data_root("odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    updates = {}
    for record in pq.read_table(f"{root}/topic_records.parquet").to_pylist():
        if check_value(record["value"])[0] is None:
            for row in rows_of(parse_text(record["value"].decode())):
                updates.setdefault(row[0], []).append((record["timestamp"], row))

    def order(row):  # event time, then the features from left to right, nulls lowest
        return tuple((v is not None, v if v is not None else 0) for v in (row[-1], *row[1:-1]))
    want = []
    for r in pq.read_table(f"{root}/feature_requests.parquet").to_pylist():
        _, servable, features, keys, _ = check_request(r["endpoint"], r["body"])
        if servable and r["endpoint"] == "get-online-features":
            for pos, key in enumerate(keys):
                row = max((row for at, row in updates.get(key, []) if at <= r["received_at"]), key=order, default=(None,) * 7)
                shown = [v if f"person:{f}" in features else None for f, v in zip(requests.FEATURES, row[1:-1])]
                want.append((r["request_id"], pos, key, *shown, row[-1]))
    out = requests.replay_online_answers(spark, root)
    times = [F.unix_micros(c).alias(c) if c in ("date_of_birth", "sys_eff_to", "feature_ts") else c for c in out.columns]
    got = [tuple(r) for r in out.select(*times).collect()]
    assert sum(row[-1] is not None for row in got) > 100
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_activity_is_the_same_however_events_arrive(spark, scratch):
    def event(number, day, user=1, kind="purchase", value=1.5):
        return number, datetime(2024, 1, day, 12), user, kind, value, "{}"
    late = [event(4, 1, value=None), event(5, 1, kind=None), event(6, 1, kind="Purchase")]
    parts = [[event(1, 1), event(1, 1), event(2, 2, user=2)],
             [event(3, 3), event(1, 1), event(7, 1, user=None), (8, None, 1, "click", 1.0, "{}")],
             late, late + [event(2, 2, user=2)]]
    for i, rows in enumerate(parts):  # the query stops after each part and starts again
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(f"{scratch}/feed/part={i}")
        stream = read_files_stream(spark, f"{scratch}/feed", EVENTS)
        start_activity(stream, f"{scratch}/run", "activity", {"availableNow": True}).awaitTermination()
    spark.createDataFrame([row for rows in parts for row in rows], EVENTS).coalesce(1).write.parquet(f"{scratch}/events.parquet")
    os.makedirs(f"{scratch}/all")
    pq.write_table(pq.read_table(f"{scratch}/events.parquet"), f"{scratch}/all/events.parquet")
    assert_same_rows(read_activity(spark, f"{scratch}/run"), duck(f"{scratch}/all", streams.STREAM_ACTIVITY_FEATURES_SQL))
    current = read_current_activity(spark, f"{scratch}/run").select("user_id", F.date_format("feature_ts", "yyyy-MM-dd").alias("day"), "events")
    assert sorted(map(tuple, current.collect())) == [(1, "2024-01-04", 1), (2, "2024-01-03", 1)]


def test_crowded_keys_count_versions_from_their_arrival(spark, monkeypatch):
    """Updates made up for the test; every key has more rows than the limit, and history is narrowed to the keys asked for."""
    monkeypatch.setattr("timecask.operators.asof.CROWDED_ROWS", 5)
    start = datetime(2024, 1, 1)
    updates = [(i % 3, start + timedelta(hours=i * 7 % 40), start + timedelta(hours=i), str(i)) for i in range(40)]
    asked = [(i, i % 2, start + timedelta(hours=2 * i, minutes=30)) for i in range(20)]
    out = asof_join(spark.createDataFrame(asked, "rid long, key long, t timestamp"),
                    spark.createDataFrame(updates, "key long, time timestamp, arrived timestamp, value string"), keys=["key"], request_time="t",
                    history_time="time", columns={"value": "value"}, order=["value"], known_from="arrived", restrict_history=True)
    want = {r: max(((time, v) for k, time, arrived, v in updates if k == key and arrived <= t), default=(None, None))[1] for r, key, t in asked}
    assert {r["rid"]: r["value"] for r in out.collect()} == want
