"""End-to-end walk through both stores with small made-up rows.

History stamps every person at 2000-01-01 12:00. Two people are pushed online with 1970 times,
two materializations run (one whose range starts after every history row, one that covers them),
then two yearly passes stream in, in reverse order, and the last steps are repeated. After every
step a historical request at 2000-01-01 12:00 sees the history and nothing pushed online.
"""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from timecask.functions.payloads import check_envelopes
from timecask.operators.materialize import materialize
from timecask.operators.retrieval import historical_features
from timecask.sources.online import online_rows, read_online, upsert_online
from timecask.sources.push import StorePaths, push
from timecask.sources.topic import RECORD_SCHEMA, read_topic
from timecask.streaming.ingest import decode_batch, ingest
from timecask.views import PERSON

T0 = datetime(2000, 1, 1, 12, 0)
KEYS = list(range(20))


def history(spark):
    rows = [(k, "Mr", f"first{k}", f"sur{k}", T0 - timedelta(days=365 * 30), T0 + timedelta(days=200), T0,
             datetime(2000, 1, 2)) for k in KEYS]
    return spark.createDataFrame(rows, PERSON.schema().add("created_at", "timestamp"))


def pass_payloads(p):
    # Pass p restamps every key at 2020-01-01 12:00 UTC plus 365.25 days per pass (made-up values).
    start = int(datetime(2020, 1, 1, 12, tzinfo=timezone.utc).timestamp()) + int(p * 365.25 * 86400)
    for k in KEYS:
        yield json.dumps({"entity_no": [k], "title": [f"pass{p}"], "firstname": ["x"], "surname": ["y"],
                          "date_of_birth": [-86400], "sys_eff_to": [start + 365 * 86400],
                          "sys_eff_from": [start]}).encode()


def online_table(spark, paths):
    return {r["entity_no"]: r for r in read_online(spark, paths.online, PERSON).collect()}


def check_history_request(spark, hist):
    req = spark.createDataFrame([(k, T0) for k in (1, 2, 700021, 700034)], "entity_no long, sys_eff_from timestamp")
    got = {r["entity_no"]: r["firstname"] for r in historical_features(req, hist, PERSON).collect()}
    assert got == {1: "first1", 2: "first2", 700021: None, 700034: None}


def test_walkthrough(spark, scratch):
    hist = history(spark)
    paths = StorePaths(online=f"{scratch}/online", history=f"{scratch}/pushed", quarantine=f"{scratch}/q")
    check_history_request(spark, hist)

    # Push two people online with 1970 times (they end before they start and are still served).
    body = json.dumps({"push_source_name": "person_push", "to": "online", "df": {
        "entity_no": [700021, 700034], "title": ["Dr", "Ms"], "firstname": ["Ines", "Tomas"],
        "surname": ["Varga", "Okello"], "date_of_birth": [-86400, 172800], "sys_eff_to": [1000000, 1500000],
        "sys_eff_from": [5000000, 6000000]}})
    env = check_envelopes(spark.createDataFrame([(1, body)], "request_id long, body string"), "body", PERSON,
                          ["person_push"])
    assert [r["reason"] for r in env.collect()] == [None]
    rows = env.select(F.inline("rows"))
    push(rows, None, PERSON, "online", paths, "push-1")
    online = online_table(spark, paths)
    assert set(online) == {700021, 700034}
    assert online[700034]["sys_eff_from"] == datetime(1970, 3, 11, 10, 40)
    check_history_request(spark, hist)

    # A range starting after every history row loads nothing; one starting at 12:00 loads all.
    for start, expected in (("2000-01-01 15:00:00", 2), ("2000-01-01 12:00:00", 22)):
        current = online_rows(read_online(spark, paths.online, PERSON), PERSON)
        new = materialize(hist, current, PERSON, start, "2001-01-01 12:00:00")
        upsert_online(new, PERSON, paths.online, f"materialize-{start[11:13]}")
        assert len(online_table(spark, paths)) == expected
    check_history_request(spark, hist)

    # Stream pass 1 before pass 0: the newer pass wins whatever the order.
    src = f"{scratch}/topic"
    for i, p in enumerate((1, 0)):
        recs = [(None, v, "updates", 0, p * 100 + n, datetime(2025, 1, 1), 0) for n, v in enumerate(pass_payloads(p))]
        spark.createDataFrame(recs, RECORD_SCHEMA).write.parquet(f"{src}/part={i}")
    stream = read_topic(spark, src, fmt="parquet", stream=True, options={"maxFilesPerTrigger": "1"})
    ingest(stream, PERSON, "online", paths, f"{scratch}/ck", "walkthrough", trigger={"availableNow": True}) \
        .awaitTermination()
    online = online_table(spark, paths)
    assert len(online) == 22
    assert {online[k]["title"] for k in KEYS} == {"pass1"}
    assert online[700021]["firstname"] == "Ines"
    check_history_request(spark, hist)

    # Repeat the full materialization and replay pass 0: nothing changes.
    current = online_rows(read_online(spark, paths.online, PERSON), PERSON)
    upsert_online(materialize(hist, current, PERSON, "2000-01-01 12:00:00", "2001-01-01 12:00:00"), PERSON,
                  paths.online, "materialize-again")
    replay = read_topic(spark, f"{src}/part=1", fmt="parquet")
    rows, _ = decode_batch(replay, PERSON)
    push(rows.select(*PERSON.view_columns), None, PERSON, "online", paths, "replay-pass-0")
    again = online_table(spark, paths)
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in online.items()}
    check_history_request(spark, hist)
