"""Rejected records by batch, their recovery, and the feed jobs, against a plain-Python statement of the rules."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from timecask.plans import streams, topic
from timecask.plans.tables import table_path
from timecask.sources.quarantine import redriven_online, still_rejected
from timecask.views import PERSON
from tests.conftest import data_root
from tests.payload_rules import VIEW_COLUMNS, check_object, check_value, parse_text, rows_of


@pytest.fixture(scope="module")
def odd():
    root = data_root("odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    return root


def distinct(root, table):
    """The records of a topic table by topic, partition and offset."""
    return {(r["topic"], r["partition"], r["offset"]): r for r in pq.read_table(table_path(root, table)).to_pylist()}


def repeated(value):
    """The payload with single values repeated to the length of the lists, or None where that makes it no valid one."""
    reason, _ = check_value(value)
    if reason != "not_a_list":
        return None
    payload = parse_text(value.decode())
    lists = [v for c in VIEW_COLUMNS if isinstance(v := payload[c], list)]
    if not lists:
        return None
    for c in VIEW_COLUMNS:
        v = payload[c]
        if v is None or (isinstance(v, (str, int, float)) and not isinstance(v, bool)):
            payload[c] = [v] * len(lists[0])
    return payload if check_object(payload)[0] is None else None


def micros(row, columns=VIEW_COLUMNS):
    return tuple(round(v.timestamp() * 1e6) if hasattr(v, "timestamp") else v for v in (row[c] for c in columns))


def newest(rows):
    """Of rows (key, features, time) the one with the greatest time, then features, nulls lowest."""
    return max(rows, key=lambda r: [(v is not None, v if v is not None else 0) for v in (r[6], *r[1:6])])


def test_repeated_members_count_with_their_last_value(spark):
    text = '{"extra": 1, "extra": 2, "title": 5, "entity_no": [1], "title": ["Ms"], "firstname": [null], "surname": [null], ' \
           '"date_of_birth": [null], "sys_eff_to": [null], "sys_eff_from": [0]}'
    from timecask.functions.payloads import check_values
    checked = check_values(spark.createDataFrame([(text.encode(),)], "value binary"), "value", PERSON).first()
    assert checked["reason"] is None and checked["rows"][0]["title"] == "Ms"


def test_single_values_are_repeated(spark):
    """Made-up payloads that a table constructor takes, and some that it does not."""
    from timecask.functions.payloads import check_values
    base = {"entity_no": [1, 2], "title": "Ms", "firstname": None, "surname": ["a", "b"], "date_of_birth": None, "sys_eff_to": 5, "sys_eff_from": [0, 1]}
    changes = [{}, {"title": True}, {"title": {}}, {"title": 7}, {"sys_eff_to": "x"}, {"sys_eff_to": 1.5}, {"surname": ["a"]}, {"sys_eff_from": None},
               {"sys_eff_to": 10 ** 17}, {c: 1 if c not in ("title", "firstname", "surname") else "t" for c in base}]
    import json
    values = [json.dumps(base | change).encode() for change in changes]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, value binary")
    got = {r["i"]: r["rows"] for r in check_values(rows, "value", PERSON, repeat_single=True).collect()}
    for i, value in enumerate(values):
        payload = repeated(value)
        assert (got[i] and [micros(r) for r in got[i]]) == (payload and rows_of(payload)), changes[i]
    assert got[0] and not any(got[i] for i in range(1, len(values)))


def test_redrive_recovers_once_and_keeps_the_rest(spark, odd, scratch):
    records = distinct(odd, "topic_records")
    fixed = {k: rows_of(p) for k, r in records.items() if (p := repeated(r["value"]))}
    want = Counter((*k, i, *row) for k, rows in fixed.items() for i, row in enumerate(rows))
    assert want
    for _ in range(2):  # running again changes nothing
        got = topic.redrive_quarantine(spark, odd, run=scratch).collect()
        assert Counter((*r[:4], *micros(r)) for r in got) == want
        left = {tuple(r[c] for c in ("topic", "partition", "offset")): r["reason"] for r in still_rejected(spark, scratch).collect()}
        assert left == {k: reason for k, r in records.items() if (reason := check_value(r["value"])[0]) and k not in fixed}
        online = {}
        for row in [*(micros(r) for r in pq.read_table(table_path(odd, "online_rows")).to_pylist()), *(r for rows in fixed.values() for r in rows)]:
            online.setdefault(row[0], []).append(row)
        assert {micros(r) for r in redriven_online(spark, scratch, PERSON).collect()} == {newest(rows) for rows in online.values()}


def test_rejected_records_by_month(spark, odd, scratch):
    records = distinct(odd, "topic_records")
    months = sorted({(r["timestamp"].year, r["timestamp"].month) for r in records.values()})
    want = Counter((months.index((r["timestamp"].year, r["timestamp"].month)), reason)
                   for r in records.values() if (reason := check_value(r["value"])[0]))
    for _ in range(2):  # the second run finds nothing new
        got = streams.stream_quarantine_by_batch(spark, odd, run=scratch).collect()
        assert {(r["batch_id"], r["reason"]): r["records"] for r in got} == want


def test_feed_jobs_fill_the_stores_of_their_views(spark, odd):
    views = pq.read_table(table_path(odd, "feature_views")).to_pylist()
    offline, online = Counter(), {}
    jobs = {job["topic"]: job for job in streams.FEED_JOBS}
    for (name, _, _), record in distinct(odd, "feed_records").items():
        if name not in jobs or check_value(record["value"])[0]:
            continue
        for view in views:
            if view["push_source_name"] == jobs[name]["push_source"]:
                for row in rows_of(parse_text(record["value"].decode())):
                    if jobs[name]["to"] != "online":
                        offline[("offline", view["view_name"], *row)] += 1
                    if jobs[name]["to"] != "offline" and view["online"]:
                        online.setdefault((view["view_name"], row[0]), []).append(row)
    want = offline + Counter(("online", view, *newest(rows)) for (view, _), rows in online.items())
    assert Counter((r["store"], r["view_name"], *micros(r)) for r in streams.stream_topics_to_stores(spark, odd).collect()) == want
