"""The offline store: Parquet history of every version, partitioned by event date when written.

A history that grows by named loads keeps each in a folder of its own, and a record says which folders count. Loading
again under a name replaces that load, and compaction replaces all folders by one with few files; both write to new folders
and change the record last, so readers never meet a half-written state.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timecask.functions.times import utc_date
from timecask.sources.records import add_record, last_record, stored_bytes
from timecask.views import FeatureView, conform

EVENT_DATE = "event_date"
#: Folder level that keeps the rows of one load apart from those of others.
LOAD = "load"
#: Column that keeps the name of a row's load when folders are merged.
LOADED_AS = "loaded_as"
#: Rows of a date that go to one file on average at most when loading. One task writes a file, so this bounds how long a
#: load waits for a date that holds most of its rows; compaction joins the files later.
ROWS_PER_FILE = 500_000
#: Size of the files that compaction aims at.
FILE_BYTES = 256 << 20


def _read_parts(spark: SparkSession, path: str, record: dict) -> DataFrame:
    """Rows of the folders that count, without those of loads that were loaded again since."""
    # With its schema given, a load without valid rows reads as no rows.
    reader = spark.read.schema(T.StructType.fromJson(record["schema"])).option("basePath", path)
    df = reader.parquet(*[f"{path}/{LOAD}={name}" for name in record["parts"]])
    for name, part in record["parts"].items():
        if part["replaced"]:
            df = df.where((F.col(LOAD) != name) | ~F.col(LOADED_AS).isin(part["replaced"]))
    return df


def read_history(spark: SparkSession, path: str, view: FeatureView | None = None,
                 pushed: DataFrame | None = None) -> DataFrame:
    """Read a view's history; rows pushed offline (view columns only; they need `view`) are appended by name.

    The event date stays a column, so that ranges and snapshots taken from the result read only their dates.
    Pushed rows lack the load-time column, which is null for them, so they rank below loaded rows
    with the same event time and features.
    """
    _, record = last_record(spark, path)
    df = _read_parts(spark, path, record) if record else spark.read.parquet(path)
    df = df.drop(LOAD, LOADED_AS)
    if pushed is not None:
        df = df.unionByName(with_event_date(pushed, view), allowMissingColumns=True)
    return df


def split_valid(df: DataFrame, view: FeatureView) -> tuple[DataFrame, DataFrame]:
    """Rows a history may hold (key and event time present) and the rest with a reason."""
    key_ok = None
    for k in view.keys:
        c = F.col(k).isNotNull()
        key_ok = c if key_ok is None else key_ok & c
    time_ok = F.col(view.timestamp_field).isNotNull()
    valid = df.where(key_ok & time_ok)
    reason = F.when(~key_ok, F.lit("null_key")).otherwise(F.lit("null_time"))
    rejected = df.where(~(key_ok & time_ok)).withColumn("reason", reason)
    return valid, rejected


def with_event_date(df: DataFrame, view: FeatureView) -> DataFrame:
    """Add the UTC date of the event time, the partition column of written history."""
    return df.withColumn(EVENT_DATE, utc_date(view.timestamp_field))


def write_history(df: DataFrame, view: FeatureView, path: str, mode: str = "overwrite") -> None:
    """Write history partitioned by event date.

    With mode overwrite only the event dates present in df are replaced (dynamic partition
    overwrite), so loading the same rows again replaces rather than doubles them, and loads of
    other dates are kept. The rebalance hint groups rows of a date into few tasks, so each task
    writes few files instead of one file per date it happens to hold, and adaptive execution
    splits a date holding a large share of all rows (bulk loads stamp a single instant) across
    several tasks.
    """
    out = with_event_date(df, view) if EVENT_DATE not in df.columns else df
    (out.hint("rebalance", EVENT_DATE)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EVENT_DATE)
        .parquet(path))


def content_id(df: DataFrame) -> str:
    """A name for the rows of df that does not depend on their order or on when it is computed."""
    rows, total = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{rows}-{abs(int(total or 0)):x}"


def _write_by_date(df: DataFrame, view: FeatureView, folder: str, rows_per_file: int) -> None:
    """Write a new folder with one file per event date, and more only for dates of more than rows_per_file rows."""
    spark = df.sparkSession
    # One row per large date, so this is bounded by the calendar.
    large = (df.groupBy(EVENT_DATE).agg(F.ceil(F.count("*") / rows_per_file).alias("__files")).where("__files > 1")
             .withColumnRenamed(EVENT_DATE, "__date"))
    sliced = df.join(F.broadcast(large), F.col(EVENT_DATE) == F.col("__date"), "left")
    sliced = sliced.withColumn("__slice", F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col("__files")), F.lit(0)))
    (sliced.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), EVENT_DATE, "__slice")
     .sortWithinPartitions(EVENT_DATE, "__slice", *view.keys, view.timestamp_field).select(*df.columns)
     .write.partitionBy(EVENT_DATE).parquet(folder))


def load_history(df: DataFrame, view: FeatureView, path: str, quarantine_path: str, load: str | None = None) -> None:
    """Add one load of raw rows to a view's history: valid rows in the view's types, the rest to the quarantine.

    A load leaves the rows of other loads alone, also those of the same event dates. Loading again under the same name
    replaces that load, whatever dates it had. By default the rows name the load, so that repeating it adds nothing.
    """
    spark = df.sparkSession
    number, record = last_record(spark, path)
    parts = record.get("parts", {})
    known = any(load in part["loads"] for part in parts.values())
    if load is None:
        load = content_id(df)
        if any(load in part["loads"] for part in parts.values()):
            return
    name = f"part-{uuid.uuid4().hex}"
    valid, rejected = split_valid(conform(df, view, [c for c in df.columns if c not in view.view_columns]), view)
    valid = with_event_date(valid, view).withColumn(LOADED_AS, F.lit(load))
    _write_by_date(valid, view, f"{path}/{LOAD}={name}", ROWS_PER_FILE)
    rejected.write.parquet(f"{quarantine_path}/{LOAD}={name}")
    if known:
        parts = {old: part | {"replaced": sorted({*part["replaced"], load})} if load in part["loads"] else part for old, part in parts.items()}
        parts = {old: part for old, part in parts.items() if set(part["loads"]) != set(part["replaced"])}
    fields = {f["name"]: f for f in [*record.get("schema", {}).get("fields", []), *valid.schema.add(LOAD, "string").jsonValue()["fields"]]}
    add_record(spark, path, number, {"parts": parts | {name: {"loads": [load], "replaced": []}},
                                     "schema": {"type": "struct", "fields": list(fields.values())}})


def compact_history(spark: SparkSession, path: str, view: FeatureView, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite a history of many loads so that each event date has one file, or files of about file_bytes where it is larger.

    All rows stay as they are, repeats included. The loads keep their names, so each can still be loaded again. The old
    folders are left for readers that have begun; nothing refers to them afterwards.
    """
    number, record = last_record(spark, path)
    if not record:
        raise ValueError(f"{path} holds no loads")
    parts = record["parts"]
    df = _read_parts(spark, path, record)
    size = sum(stored_bytes(spark, f"{path}/{LOAD}={name}") for name in parts) / max(1, df.count())
    merged = f"part-{uuid.uuid4().hex}"
    _write_by_date(df.drop(LOAD), view, f"{path}/{LOAD}={merged}", max(1, math.floor(file_bytes / max(1, size))))
    loads = sorted({load for part in parts.values() for load in part["loads"] if load not in part["replaced"]})
    add_record(spark, path, number, {"parts": {merged: {"loads": loads, "replaced": []}}, "schema": record["schema"]})
