"""Jobs over topic records, push requests and retrieval requests, against plain Python over the same tables."""

import json
import os
from collections import Counter
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.payload_rules import VIEW_COLUMNS, check_object, check_request, check_value, parse_text, rows_of
from timecask.plans import push, requests, topic

ONLINE = "get-online-features"


@pytest.fixture(scope="module")
def odd():
    root = data_root("odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    return root


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_records(root):
    return {(r["topic"], r["partition"], r["offset"]): r for r in table(root, "topic_records")}.values()


def in_micros(df):
    """Rows of df with timestamps as microseconds."""
    return [tuple(r) for r in df.select(*[F.unix_micros(n) if t == "timestamp" else F.col(n) for n, t in df.dtypes]).collect()]


def test_late_arrivals(spark, odd):
    newest, want = {}, set()
    for r in sorted(distinct_records(odd), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        if check_value(r["value"])[0] is None:
            rows = rows_of(parse_text(r["value"].decode()))
            for pos, (key, *_, at) in enumerate(rows):
                if newest.get(key, at) > at:
                    want.add((r["partition"], r["offset"], pos, key, at, newest[key]))
            for key, *_, at in rows:  # rows of one record do not see each other
                newest[key] = max(newest.get(key, at), at)
    got = in_micros(topic.late_arrivals(spark, odd))
    assert want and len(got) == len(want) and set(got) == want


def test_rejected_records_by_reason(spark, odd):
    want = Counter(check_value(r["value"])[0] for r in distinct_records(odd))
    del want[None]
    assert dict(map(tuple, topic.quarantine_summary(spark, odd).collect())) == want


def test_wrapped_values_hold_the_payload_and_others_are_reported(spark, odd):
    want, rejected = [], []
    for r in table(odd, "topic_records"):
        if r["value"] is not None:
            try:
                payload = parse_text(r["value"].decode())
                want.append((r["partition"], r["offset"], json.dumps({"push_source_name": "person_push", "to": "online", "df": payload}, sort_keys=True)))
            except ValueError:
                rejected.append((r["topic"], r["partition"], r["offset"], "not_json"))
    got = [(r["partition"], r["offset"], json.dumps(json.loads(r["body"]), sort_keys=True)) for r in topic.wrap_envelopes(spark, odd).collect()]
    assert rejected and sorted(got) == sorted(want)
    assert sorted(map(tuple, topic.envelope_rejects(spark, odd).collect())) == sorted(rejected)


def test_unwrapped_envelopes(spark, odd):
    want = Counter()
    for r in table(odd, "push_requests"):
        try:
            body = parse_text(r["body"])
        except ValueError:
            continue
        if isinstance(body, dict) and check_object(body.get("df"))[0] in (None, "null_key_or_time"):
            received = round(r["received_at"].timestamp() * 1e6)
            for pos, row in enumerate(rows_of(body["df"])):
                want[(r["request_id"], received, body.get("push_source_name"), body.get("to"), pos, *row)] += 1
    names = ["request_id", "received_at", "push_source_name", "to", "pos", *VIEW_COLUMNS]
    assert Counter(in_micros(push.unwrap_push_envelopes(spark, odd).select(*names))) == want


def test_hit_rate_and_rejected_requests(spark, odd):
    stored = {r["entity_no"] for r in table(odd, "online_rows")}
    keys, hits, rejected = Counter(), Counter(), set()
    for r in table(odd, "feature_requests"):
        _, servable, _, asked, _ = check_request(r["endpoint"], r["body"])
        if not servable:
            rejected.add(r["request_id"])
        elif r["endpoint"] == ONLINE:
            day = r["received_at"].astimezone(timezone.utc).date()
            keys[day] += len(asked)
            hits[day] += sum(key in stored for key in asked)
    got = {r["day"]: (r["keys"], r["hits"]) for r in requests.online_hit_rate(spark, odd).collect()}
    assert got == {day: (n, hits[day]) for day, n in keys.items() if n}
    assert {r["request_id"] for r in requests.request_rejects(spark, odd).collect()} == rejected and rejected
