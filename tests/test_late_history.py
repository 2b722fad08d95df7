"""Histories that grow by loads, training sets kept up to date, and features by reference."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from timecask.operators.references import historical_by_reference, online_by_reference, resolve_references
from timecask.plans import offline
from timecask.sources.history import compact_history, load_history, read_history
from timecask.sources.online import compact_online, read_online, upsert_online
from timecask.sources.records import add_record, folder_names, last_record
from timecask.views import PERSON

DAY = datetime(2021, 3, 1, 9)


def person(key, title, days=0):
    return key, title, "f", "s", None, None, DAY + timedelta(days=days)


def table(spark, *rows):
    return spark.createDataFrame(list(rows), PERSON.schema())


def titles(df):
    return sorted(r["title"] for r in df.collect())


def test_named_load_replaces_its_whole_predecessor(spark, scratch):
    store = PERSON, f"{scratch}/h", f"{scratch}/q"
    load_history(table(spark, person(1, "a"), person(2, "wrong", 3)), *store, load="may")
    load_history(table(spark, person(3, "other")), *store, load="june")
    load_history(table(spark, person(1, "b")), *store, load="may")  # person 2 was a mistake
    assert titles(read_history(spark, store[1])) == ["b", "other"]
    compact_history(spark, store[1], PERSON)
    load_history(table(spark, person(1, "c")), *store, load="may")
    assert titles(read_history(spark, store[1])) == ["c", "other"]
    load_history(table(spark, (None, "no key", "f", "s", None, None, DAY)), *store, load="june")
    compact_history(spark, store[1], PERSON)
    assert titles(read_history(spark, store[1])) == ["c"]


def test_compaction_leaves_one_file_per_date_and_keeps_repeats(spark, scratch):
    path = f"{scratch}/h"
    rows = [person(k % 7, f"t{k % 3}", k % 4) for k in range(200)]
    for k in range(0, 200, 50):
        load_history(table(spark, *rows[k : k + 50]), PERSON, path, f"{scratch}/q", load=str(k))
    for _ in range(2):  # compacting again changes no row
        compact_history(spark, path, PERSON)
        history = read_history(spark, path)
        assert sorted(r["title"] for r in history.collect()) == sorted(r[1] for r in rows)
        files = history.inputFiles()
        assert len(files) == len({f.split("event_date=")[1][:10] for f in files}) == 4
    compact_history(spark, path, PERSON, file_bytes=1)  # every date is too large for one file
    assert len(read_history(spark, path).inputFiles()) > 4 and read_history(spark, path).count() == 200


def test_load_spreads_a_crowded_date_over_files(spark, scratch):
    keys = spark.range(1_200_000).withColumnRenamed("id", "entity_no")  # a bulk load stamps all its rows with one instant
    load_history(table(spark, person(0, "bulk")).drop("entity_no").crossJoin(keys), PERSON, f"{scratch}/h", f"{scratch}/q")
    history = read_history(spark, f"{scratch}/h")
    assert len(history.inputFiles()) > 1 and history.select("entity_no").distinct().count() == 1_200_000


def test_yearly_loads_read_only_their_own_rows(spark, scratch, monkeypatch):
    rows = [(*person(k % 5, f"t{k % 2}", k % 4), DAY.replace(year=2021 + k % 3)) for k in range(120)]  # every row comes twice
    spark.createDataFrame(rows, PERSON.schema().add("created_at", "timestamp")).write.parquet(f"{scratch}/person_history.parquet")
    read = []

    def load(df, *args, **options):
        read.append(set(df.inputFiles()))
        load_history(df, *args, **options)

    monkeypatch.setattr(offline, "load_history", load)
    got = offline.history_compaction(spark, scratch).drop("event_date").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(rows, key=repr)
    assert len(read) == 3 and sum(map(len, read)) == len(set.union(*read))


def test_two_writers_do_not_overwrite_each_other(spark, scratch):
    add_record(spark, scratch, 0, {"a": 1})
    with pytest.raises(RuntimeError, match="another writer"):
        add_record(spark, scratch, 0, {"a": 2})
    assert last_record(spark, scratch) == (1, {"a": 1})


def test_compacted_online_batches_are_retired(spark, scratch):
    path = f"{scratch}/online"
    upsert_online(table(spark, person(1, "old"), person(2, "x")), PERSON, path, "b0")
    upsert_online(table(spark, person(1, "new", 2)), PERSON, path, "b1")
    compact_online(spark, path, PERSON, f"{scratch}/base1")
    upsert_online(table(spark, person(1, "late", 1), person(3, "y")), PERSON, path, "b2")
    now = read_online(spark, path, PERSON)
    assert titles(now) == ["new", "x", "y"]
    read = {f.split("/online/updates/")[1].split("/")[0] for f in now.inputFiles() if "/updates/" in f}
    assert read == {"batch=b2"} and len(folder_names(spark, f"{path}/updates")) == 3
    assert titles(compact_online(spark, path, PERSON, f"{scratch}/base2")) == titles(read_online(spark, path, PERSON)) == ["new", "x", "y"]


def test_references_over_views_with_different_columns_and_histories(spark):
    short = replace(PERSON, name="short", features=(("score", "Int64"),), ttl=None, batch_path="data/scores.parquet")
    views = {"person": replace(PERSON, batch_path="data/people.parquet"), "short": short}
    histories = {"people": table(spark, person(1, "a"), person(1, "b", 5)),
                 "scores": spark.createDataFrame([(1, 7, DAY - timedelta(days=90)), (1, 8, DAY + timedelta(days=9))],
                                                 "entity_no bigint, score bigint, sys_eff_from timestamp")}
    wanted = ["short:score", "person:title"]
    rows = spark.createDataFrame([(0, 1, DAY), (1, 1, DAY + timedelta(days=3)), (2, None, DAY)], "row long, entity_no long, at timestamp")
    past = historical_by_reference(rows, wanted, views, histories, "at").collect()
    assert {r["row"]: (r["short__score"], r["person__title"]) for r in past} == {0: (7, "a"), 1: (7, None), 2: (None, None)}
    tables = {"person": histories["people"].where("title = 'b'"), "short": histories["scores"].where("score = 8")}
    now = online_by_reference(rows, wanted, views, tables).collect()
    assert {r["row"]: (r["short__score"], r["person__title"]) for r in now} == {0: (8, "b"), 1: (8, "b"), 2: (None, None)}
    for bad in ("title", "none:title", "person:score", "short:title"):
        with pytest.raises(ValueError):
            resolve_references([bad], views)
    with pytest.raises(ValueError, match="twice"):
        resolve_references(["person:title"] * 2, views)
