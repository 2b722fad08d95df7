import glob
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from timecask.functions.times import parse_time_text, shift_days, utc_date
from timecask.operators.user import flat_map
from timecask.streaming.sinks import JsonLinesWriter, deliver
from timecask.views import PERSON, conform, select_features


def test_time_text_formats(spark):
    texts = ["2023-01-03 09:50:48", "2023-01-03 09:50", "2023-01-03T09:50:48", "2023-01-03", "03/01/2023 09:50",
             "2023-01-03 09:50:48 extra", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_time_text("t")).collect()]
    assert got == [datetime(2023, 1, 3, 9, 50, 48), datetime(2023, 1, 3, 9, 50), datetime(2023, 1, 3, 9, 50, 48),
                   None, None, None, None]


def test_parse_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2023-01-03 09:50:48",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = df.select(F.unix_micros(parse_time_text("t"))).collect()[0][0]
        day = df.select(utc_date(F.timestamp_micros(F.lit(1672790400000000 - 1)))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == 1672739448000000
    assert str(day) == "2023-01-03"


def test_shift_days_keeps_fraction(spark):
    df = spark.createDataFrame([(datetime(2020, 1, 1, 12, 0),)], "t timestamp")
    got = df.select(shift_days("t", 365.25), shift_days("t", -0.5)).collect()[0]
    assert got[0] == datetime(2020, 12, 31, 18, 0)
    assert got[1] == datetime(2020, 1, 1, 0, 0)


def test_conform_and_select_features(spark):
    df = spark.createDataFrame([("7", "Mr", "a", "b", None, None, datetime(2020, 1, 1), "x")],
                               "entity_no string, title string, firstname string, surname string, "
                               "date_of_birth timestamp, sys_eff_to timestamp, sys_eff_from timestamp, extra string")
    out = conform(df, PERSON)
    assert out.columns == PERSON.view_columns
    assert out.schema["entity_no"].dataType.typeName() == "long"
    assert select_features(PERSON, ["person:surname", "title"]) == ["surname", "title"]
    with pytest.raises(ValueError):
        select_features(PERSON, ["person:height"])
    with pytest.raises(ValueError):
        select_features(PERSON, ["other:title"])


def test_flat_map_yields_zero_or_more_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, ""), (3, None)], "k long, text string")

    def words(row):
        for w in (row["text"] or "").split():
            yield {"k": row["k"], "word": w}

    got = sorted(tuple(r) for r in flat_map(df, words, "k long, word string").collect())
    assert got == [(1, "a"), (1, "b"), (1, "c")]


def test_json_lines_sink_writes_each_row_once(spark, scratch):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "k long, v string").repartition(4)
    folder = f"{scratch}/out"
    deliver(df, lambda: JsonLinesWriter(folder), epoch_id=3)
    deliver(df, lambda: JsonLinesWriter(folder), epoch_id=3)  # a replayed epoch replaces its files
    rows = [json.loads(line) for p in glob.glob(f"{folder}/*.jsonl") for line in open(p, encoding="utf-8")]
    assert sorted(r["k"] for r in rows) == list(range(50))
    assert not glob.glob(f"{folder}/*.tmp")


def test_flat_map_keeps_large_and_null_integers(spark):
    df = spark.createDataFrame([(9007199254740993,), (None,)], "k long")
    assert {r["k"] for r in flat_map(df, lambda row: [row], "k long").collect()} == {9007199254740993, None}
