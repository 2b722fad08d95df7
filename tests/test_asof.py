from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from timecask.operators.asof import asof_join

HIST = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("time", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("value", T.StringType()),
])
REQ = T.StructType([
    T.StructField("rid", T.LongType()), T.StructField("key", T.LongType()), T.StructField("t", T.TimestampType()),
])


def ts(s):
    return datetime.fromisoformat(s)


def test_edge_table(spark):
    history = spark.createDataFrame([
        (1, ts("2000-01-01 12:00:00"), 1, "a"),
        (1, ts("2000-01-05 12:00:00"), 2, "b"),
        (2, ts("2000-01-01 12:00:00"), 3, "z"),
        (2, ts("2000-01-01 12:00:00"), 4, "d"),
        (3, ts("2000-01-01 12:00:00"), 5, "e"),
        (3, ts("2000-01-01 13:00:00"), 6, None),
        (None, ts("2000-01-01 12:00:00"), 7, "f"),
    ], HIST)
    cases = [
        (1, 1, "2000-01-01 11:59:59.999999", None),  # no future rows
        (2, 1, "2000-01-01 12:00:00", "a"),  # equal time
        (3, 1, "2000-01-01 12:00:00", "a"),  # duplicate request kept
        (4, 1, "2000-01-02 12:00:00", "a"),  # exactly at the TTL
        (5, 1, "2000-01-02 12:00:00.000001", None),  # just past the TTL
        (6, 1, "2000-01-05 18:00:00", "b"),  # newer version
        (7, 2, "2000-01-01 12:00:00", "d"),  # tie broken by seq
        (8, 3, "2000-01-01 14:00:00", None),  # newest value is null
        (9, 9, "2000-01-01 12:00:00", None),  # unknown key
        (10, None, "2000-01-01 12:00:00", None),  # null key
        (11, 1, None, None),  # null time
    ]
    requests = spark.createDataFrame([(r, k, ts(t) if t else None) for r, k, t, _ in cases], REQ)
    for bucket in (timedelta(hours=1), timedelta(minutes=7), timedelta(days=3)):
        out = asof_join(requests, history, keys=["key"], request_time="t", history_time="time",
                        columns={"value": "value"}, order=["seq"], ttl=timedelta(days=1),
                        matched_time="matched", bucket=bucket)
        got = {r["rid"]: r["value"] for r in out.collect()}
        assert got == {r: v for r, _, _, v in cases}
        assert out.count() == len(cases)


def brute_force(history, requests, ttl):
    out = {}
    for rid, key, t in requests:
        best = None
        if key is not None and t is not None:
            for hk, ht, seq, val in history:
                if hk == key and ht is not None and ht <= t and (ttl is None or ht >= t - ttl):
                    cand = (ht, seq, val is not None, val or "")
                    if best is None or cand > best[0]:
                        best = (cand, val, ht)
        out[rid] = (None, None) if best is None else (best[1], best[2])
    return out


BASE = datetime(2020, 1, 1)
times = st.one_of(st.none(), st.integers(min_value=-300, max_value=3000).map(lambda m: BASE + timedelta(minutes=m)))
hist_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), times, st.integers(0, 5),
                               st.one_of(st.none(), st.sampled_from(["p", "q", "r"]))), max_size=25)
req_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), times), max_size=15)


@settings(max_examples=15, deadline=None)
@given(hist_rows, req_rows, st.sampled_from([None, timedelta(hours=5), timedelta(minutes=1)]),
       st.sampled_from([timedelta(minutes=13), timedelta(hours=2), timedelta(days=1)]))
def test_matches_brute_force(spark, hist, reqs, ttl, bucket):
    requests = [(i, k, t) for i, (k, t) in enumerate(reqs)]
    hdf = spark.createDataFrame(hist, HIST)
    rdf = spark.createDataFrame(requests, REQ)
    for restrict in (False, True):
        out = asof_join(rdf, hdf, keys=["key"], request_time="t", history_time="time",
                        columns={"value": "value"}, order=["seq"], ttl=ttl, matched_time="matched",
                        bucket=bucket, restrict_history=restrict)
        got = {r["rid"]: (r["value"], r["matched"]) for r in out.collect()}
        assert got == brute_force(hist, requests, ttl)
        assert out.count() == len(requests)


def test_feature_time_never_after_request(spark):
    history = spark.createDataFrame([(1, BASE + timedelta(hours=h), h, str(h)) for h in range(0, 50, 3)], HIST)
    requests = spark.createDataFrame([(i, 1, BASE + timedelta(hours=i)) for i in range(0, 60)], REQ)
    out = asof_join(requests, history, keys=["key"], request_time="t", history_time="time",
                    columns={"value": "value"}, order=["seq"], matched_time="matched",
                    bucket=timedelta(hours=4))
    rows = out.collect()
    assert all(r["matched"] is None or r["matched"] <= r["t"] for r in rows)
    assert sum(r["matched"] is not None for r in rows) == 60


def test_training_set_over_views_with_separate_histories(spark):
    from timecask.operators.retrieval import historical_features, training_set
    from timecask.views import FeatureView
    a = FeatureView("a", ("key",), "time", (("value", "String"),), ttl=timedelta(hours=2))
    b = FeatureView("b", ("key",), "time", (("value", "String"),), ttl=None)
    ha = spark.createDataFrame([(1, BASE, 0, "a0"), (1, BASE + timedelta(hours=5), 0, "a5")], HIST).drop("seq")
    hb = spark.createDataFrame([(1, BASE - timedelta(days=9), 0, "b-9"), (2, BASE, 0, "b0")], HIST).drop("seq")
    spine = spark.createDataFrame([(0, 1, BASE + timedelta(hours=1)), (1, 1, BASE + timedelta(hours=4)),
                                   (2, 2, BASE + timedelta(hours=6)), (3, None, BASE)], REQ)
    out = training_set(spine, [(a, ha, ["value"]), (b, hb, ["value"])], entity_time="t")
    got = {r["rid"]: (r["a__value"], r["b__value"]) for r in out.collect()}
    assert got == {0: ("a0", "b-9"), 1: (None, "b-9"), 2: (None, "b0"), 3: (None, None)}
    single = {r["rid"]: r["value"] for r in historical_features(spine, ha, a, entity_time="t").collect()}
    assert single == {k: v[0] for k, v in got.items()}


def test_history_scan_is_bounded_by_the_requests(spark, scratch):
    start = datetime(2024, 1, 1)
    spark.createDataFrame([(1, start + timedelta(days=d), d) for d in range(10)], "key long, time timestamp, v int") \
        .write.parquet(f"{scratch}/bounded")
    requests = spark.createDataFrame([(1, start + timedelta(days=4, hours=1)), (1, start + timedelta(days=6))], "key long, t timestamp")
    out = asof_join(requests, spark.read.parquet(f"{scratch}/bounded"), keys=["key"], request_time="t", history_time="time",
                    columns={"v": "v"}, ttl=timedelta(hours=2))
    assert sorted(r["v"] for r in out.collect()) == [4, 6]
    scans = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line]
    scans = [line for line in scans if "time#" in line]
    assert scans and all("subquery" in line for line in scans)


def test_crowded_keys_are_spread_over_tasks(spark, scratch, monkeypatch):
    """Rows of a key beyond the limit meet in no single task, also where history is narrowed to the keys asked for."""
    monkeypatch.setattr("timecask.operators.asof.CROWDED_ROWS", 20)
    history = [(1 if i % 2 else i, BASE + timedelta(hours=i % 240), i, str(i)) for i in range(480)]
    requests = [(i, i % 5 if i % 3 else 1, BASE + timedelta(minutes=97 * i)) for i in range(90)]
    spark.createDataFrame(history, HIST).write.parquet(f"{scratch}/history")
    spark.createDataFrame(requests, REQ).write.parquet(f"{scratch}/requests")
    for ttl in (None, timedelta(hours=1)):
        out = asof_join(spark.read.parquet(f"{scratch}/requests"), spark.read.parquet(f"{scratch}/history"), keys=["key"], request_time="t",
                        history_time="time", columns={"value": "value"}, order=["seq"], ttl=ttl, matched_time="matched", restrict_history=True)
        assert {r["rid"]: (r["value"], r["matched"]) for r in out.collect()} == brute_force(history, requests, ttl)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    semi = [line for line in plan.splitlines() if "Join LeftSemi" in line and "rightHint=(strategy=broadcast)" not in line]
    anti = [line for line in plan.splitlines() if "Join LeftAnti" in line]
    assert semi and len(anti) == 2  # crowded keys leave before history is dealt out by key alone
