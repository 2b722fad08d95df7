import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from timecask.operators.compare import compare_stores, drift_by_column
from timecask.operators.latest import latest_per_key, merge_latest
from timecask.operators.running import newest_before
from timecask.operators.versions import periodic_versions, version_intervals
from timecask.sources.online import compact_online, read_online, upsert_online
from timecask.views import PERSON

BASE = datetime(2021, 3, 1)


def person(k, title, hours, first="f"):
    return (k, title, first, "s", None, None, BASE + timedelta(hours=hours))


def test_latest_per_key_order_nulls_and_whole_winner(spark):
    rows = [
        (1, "a", 5, 1), (1, None, 5, 2), (1, "b", 4, 9),   # time 5 wins; then seq 2 beats 1
        (2, None, 3, None), (2, "x", 3, None),              # same time and seq: "x" beats null
        (3, "q", None, 1),                                  # null time ignored
        (None, "n", 9, 1),                                  # null key ignored
    ]
    df = spark.createDataFrame(rows, "k long, v string, t int, seq int")
    got = {r["k"]: (r["v"], r["t"], r["seq"]) for r in latest_per_key(df, ["k"], ["t", "seq"]).collect()}
    assert got == {1: (None, 5, 2), 2: ("x", 3, None)}


def test_online_upsert_is_order_free_and_replay_safe(spark, scratch):
    rows = [person(k, t, h) for k, t, h in [(1, "Mr", 1), (1, "Dr", 3), (2, "Ms", 2), (2, "Ms", 2), (3, "Mr", 0)]]
    batches = [rows[:2], rows[2:4], rows[4:]]
    expected = latest_per_key(spark.createDataFrame(rows, PERSON.schema()), PERSON.keys, PERSON.online_order())
    want = sorted(map(tuple, expected.collect()))
    for order in ([0, 1, 2], [2, 0, 1]):
        path = f"{scratch}/online-{''.join(map(str, order))}"
        for i in order:
            upsert_online(spark.createDataFrame(batches[i], PERSON.schema()), PERSON, path, f"b{i}")
        upsert_online(spark.createDataFrame(batches[0], PERSON.schema()), PERSON, path, "b0")  # replay
        assert sorted(map(tuple, read_online(spark, path, PERSON).collect())) == want
    compacted = compact_online(spark, f"{scratch}/online-012", PERSON, f"{scratch}/compacted")
    assert sorted(map(tuple, compacted.collect())) == want


def test_merge_never_takes_an_older_update(spark):
    current = spark.createDataFrame([person(1, "new", 10)], PERSON.schema())
    updates = spark.createDataFrame([person(1, "old", 2), person(2, "x", 1)], PERSON.schema())
    got = {r["entity_no"]: r["title"] for r in merge_latest(current, updates, PERSON.keys, PERSON.online_order()).collect()}
    assert got == {1: "new", 2: "x"}


hist = st.lists(st.tuples(st.integers(1, 3), st.integers(-200, 2000), st.integers(0, 3)), max_size=30)


@settings(max_examples=12, deadline=None)
@given(hist, st.sampled_from([timedelta(minutes=17), timedelta(hours=3), timedelta(days=2)]))
def test_version_intervals_match_brute_force(spark, rows, bucket):
    data = [(k, BASE + timedelta(minutes=m), s) for k, m, s in rows]
    df = spark.createDataFrame(data, "k long, t timestamp, s int")
    out = version_intervals(df, ["k"], "t", order=["s"], carry=["s"], bucket=bucket)
    got = sorted((r["k"], r["valid_from"], r["valid_to"], r["s"]) for r in out.collect())
    want = []
    for k in {k for k, _, _ in data}:
        times = sorted({t for kk, t, _ in data if kk == k})
        for i, t in enumerate(times):
            best = max(s for kk, tt, s in data if kk == k and tt == t)
            want.append((k, t, times[i + 1] if i + 1 < len(times) else None, best))
    assert got == sorted(want)


arrivals = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 600), st.integers(0, 2), st.integers(-50, 50)),
                    max_size=30)


@settings(max_examples=12, deadline=None)
@given(arrivals, st.sampled_from([timedelta(minutes=7), timedelta(hours=1), timedelta(days=1)]))
def test_newest_before_matches_brute_force(spark, rows, bucket):
    data = [(k, BASE + timedelta(minutes=m), p, BASE + timedelta(days=v)) for k, m, p, v in rows]
    df = spark.createDataFrame(data, "k long, at timestamp, p int, v timestamp")
    out = newest_before(df, ["k"], ["at", "p"], [], "v", "seen", bucket=bucket)
    got = sorted((r["k"], r["at"], r["p"], r["v"], r["seen"]) for r in out.collect())
    want = []
    for k, at, p, v in data:
        prior = [vv for kk, aa, pp, vv in data if kk == k and (aa, pp) < (at, p)]
        want.append((k, at, p, v, max(prior) if prior else None))
    assert got == sorted(want)


def test_periodic_versions_fractional_days(spark):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    out = periodic_versions(df, "2020-01-01 12:00:00", 3, 365.25, 365, "t", "until").collect()
    assert len(out) == 6
    by = {(r["k"], r["pass"]): r for r in out}
    assert by[(1, 1)]["t"] == datetime(2020, 12, 31, 18, 0)
    assert by[(2, 2)]["t"] == datetime(2022, 1, 1, 0, 0)
    assert by[(2, 2)]["until"] == datetime(2023, 1, 1, 0, 0)


def test_compare_and_drift(spark):
    cols = "k long, a string, b int"
    left = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "z", 3)], cols)
    right = spark.createDataFrame([(1, "x", 1), (2, None, 5), (4, "w", 4)], cols)
    got = {r["k"]: (r["status"], r["diff_columns"]) for r in compare_stores(left, right, ["k"], ["a", "b"]).collect()}
    assert got == {1: ("equal", []), 2: ("different", ["b"]), 3: ("online_only", []), 4: ("offline_only", [])}
    drift = {r["column"]: (r["compared"], r["differing"]) for r in drift_by_column(left, right, ["k"], ["a", "b"]).collect()}
    assert drift == {"a": (2, 0), "b": (2, 1)}


def test_hot_key_spreads_over_many_cells(spark):
    rnd = random.Random(7)
    rows = [(1, BASE + timedelta(minutes=rnd.randint(0, 100000)), 0) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k long, t timestamp, s int")
    out = version_intervals(df, ["k"], "t", order=["s"], carry=["s"], bucket=timedelta(hours=1))
    assert out.count() == len({t for _, t, _ in rows})
    assert out.where("valid_to is null").count() == 1
    assert T.LongType() == out.schema["k"].dataType


def test_range_prunes_event_date_partitions(spark, scratch):
    from timecask.operators.materialize import in_range
    from timecask.sources.history import read_history, write_history
    rows = [person(k, "t", h) for k, h in [(1, 0), (1, 30), (2, 60), (3, 24 * 40)]]
    write_history(spark.createDataFrame(rows, PERSON.schema()), PERSON, f"{scratch}/h")
    hist = read_history(spark, f"{scratch}/h", PERSON, pushed=spark.createDataFrame([person(4, "p", 31)], PERSON.schema()))
    sel = in_range(hist, PERSON, BASE + timedelta(hours=24), BASE + timedelta(hours=61))
    assert sorted(r["entity_no"] for r in sel.collect()) == [1, 2, 4]
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_prefiltered_lookup_equals_plain(spark):
    online = spark.createDataFrame([person(k, f"t{k}", k) for k in range(20)], PERSON.schema())
    keys = spark.createDataFrame([(1, 3), (2, 3), (3, 99), (4, None)], "row long, entity_no long")
    from timecask.operators.retrieval import online_features
    plain = sorted(map(tuple, online_features(keys, online, PERSON).collect()), key=repr)
    pre = sorted(map(tuple, online_features(keys, online, PERSON, prefilter=True).collect()), key=repr)
    assert plain == pre and len(pre) == 4


def test_history_reload_replaces_instead_of_doubling(spark, scratch):
    from timecask.sources.history import load_history
    rows = [person(1, "a", 0), person(2, "b", 30), person(None, "c", 1), (3, "d", "f", "s", None, None, None)]
    df = spark.createDataFrame(rows, PERSON.schema())
    for _ in range(2):
        load_history(df, PERSON, f"{scratch}/h", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/h").count() == 2
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == ["null_key", "null_time"]


def test_loads_of_one_date_are_all_kept(spark, scratch):
    from timecask.sources.history import load_history, read_history

    when = datetime(2020, 5, 1, 8, 0)
    for key in (1, 2, 2):
        rows = [(key, "Ms", "Ada", "Moss", None, None, when)]
        load_history(spark.createDataFrame(rows, PERSON.schema()), PERSON, f"{scratch}/h", f"{scratch}/q")
    assert sorted(r["entity_no"] for r in read_history(spark, f"{scratch}/h").collect()) == [1, 2]
