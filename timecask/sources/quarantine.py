"""Recovering rejected topic records and remembering which were recovered.

A store has the online table that recovered rows go to (`base` and `online`), the rows recovered by each run, and the records
that are still rejected. Its record names the folders that count, so a run that fails halfway leaves no trace and running
again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timecask.functions.payloads import check_values, explode_rows
from timecask.sources.online import read_online, upsert_online
from timecask.sources.records import add_record, last_record
from timecask.sources.topic import RECORD_ID
from timecask.views import FeatureView


def _row_schema(view: FeatureView) -> T.StructType:
    ids = T.StructType().add("topic", "string").add("partition", "integer").add("offset", "long").add("pos", "integer")
    return T.StructType([*ids.fields, *view.schema().fields])


def recovered_rows(spark: SparkSession, store: str, view: FeatureView) -> DataFrame:
    """All rows that runs have recovered, with the record and list position they come from."""
    _, record = last_record(spark, store)
    folders = [f"{store}/recovered/{run}" for run in record.get("runs", [])]
    return spark.read.schema(_row_schema(view)).parquet(*folders) if folders else spark.createDataFrame([], _row_schema(view))


def still_rejected(spark: SparkSession, store: str) -> DataFrame:
    """Rejected records that the last run could not recover, with their reason."""
    return spark.read.parquet(f"{store}/rejected/{last_record(spark, store)[1]['runs'][-1]}")


def redrive(rejected: DataFrame, view: FeatureView, store: str) -> None:
    """Recover records whose single values can be repeated down their columns, and upsert their rows online.

    rejected has the record's topic, partition, offset, value and reason. Records recovered by an earlier run are passed
    over; all others stay rejected with the reason they had. An older version never replaces a newer one online.
    """
    spark = rejected.sparkSession
    number, record = last_record(spark, store)
    run = uuid.uuid4().hex
    before = recovered_rows(spark, store, view).select(*RECORD_ID).distinct()
    left = rejected.join(before, RECORD_ID, "left_anti")
    # Only this fault can hide a payload that is whole once its single values are repeated.
    checked = check_values(left.where("reason = 'not_a_list'").select(*RECORD_ID, "value"), "value", view, repeat_single=True)
    rows = explode_rows(checked.where(F.col("reason").isNull()).select(*RECORD_ID, "rows"), "rows", view)
    rows.select(*_row_schema(view).names).write.parquet(f"{store}/recovered/{run}")
    rows = spark.read.schema(_row_schema(view)).parquet(f"{store}/recovered/{run}")
    left.join(rows.select(*RECORD_ID).distinct(), RECORD_ID, "left_anti").write.parquet(f"{store}/rejected/{run}")
    upsert_online(rows, view, f"{store}/online", run)
    add_record(spark, store, number, {"runs": [*record.get("runs", []), run]})


def redriven_online(spark: SparkSession, store: str, view: FeatureView) -> DataFrame:
    """The online table with the recovered rows."""
    return read_online(spark, f"{store}/online", view, base=spark.read.parquet(f"{store}/base"))
