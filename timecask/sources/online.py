"""The online store: the newest version per key, kept as Parquet.

Plain Parquet has no MERGE, so an upsert appends a batch of new rows, already reduced to one
row per key, under its own batch folder; readers reduce the base table and all batches to the
newest row per key. Because the reduction ignores order and repeats, replaying a batch (the same
batch id overwrites its own folder) or applying batches out of order gives the same table.
`compact_online` writes the reduced table to a new location, which becomes the next base; a
table being read is never overwritten. A record names that base and the batches it holds, so readers
take it and only the batches since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timecask.operators.latest import latest_per_key, merge_latest
from timecask.sources.records import add_record, folder_names, last_record
from timecask.views import FeatureView

UPDATES = "updates"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def online_rows(df: DataFrame, view: FeatureView) -> DataFrame:
    """Rows shaped as the online table: view columns only."""
    return df.select(*view.view_columns)


def upsert_online(updates: DataFrame, view: FeatureView, path: str, batch_id: str) -> None:
    """Add a batch of new versions to the online table at `path` (replay-safe per batch id)."""
    reduced = latest_per_key(online_rows(updates, view), view.keys, view.online_order())
    reduced.write.mode("overwrite").parquet(f"{path}/{UPDATES}/batch={batch_id}")


def _current(spark: SparkSession, path: str, view: FeatureView, base: DataFrame | None, record: dict, batches: list[str]) -> DataFrame:
    parts = [] if base is None else [online_rows(base, view)]
    if record:
        parts.append(online_rows(spark.read.parquet(record["base"]), view))
    if batches:
        parts.append(online_rows(spark.read.parquet(*[f"{path}/{UPDATES}/{batch}" for batch in batches]), view))
    if not parts:
        return spark.createDataFrame([], view.schema())
    current = parts[0]
    for p in parts[1:]:
        current = current.unionByName(p)
    return latest_per_key(current, view.keys, view.online_order())


def read_online(spark: SparkSession, path: str, view: FeatureView,
                base: DataFrame | None = None) -> DataFrame:
    """The current online table: base rows and every batch upserted since the last compaction, newest row per key."""
    _, record = last_record(spark, path)
    batches = sorted(set(folder_names(spark, f"{path}/{UPDATES}")) - set(record.get("batches", [])))
    return _current(spark, path, view, base, record, batches)


def compact_online(spark: SparkSession, path: str, view: FeatureView, out_path: str,
                   base: DataFrame | None = None) -> DataFrame:
    """Write the current online table to a new location and return it read from there.

    The batches it holds are retired: later readers take the new table in their place. Batches that arrive meanwhile stay.
    """
    number, record = last_record(spark, path)
    held = folder_names(spark, f"{path}/{UPDATES}")
    batches = sorted(set(held) - set(record.get("batches", [])))
    _current(spark, path, view, base, record, batches).write.mode("errorifexists").parquet(out_path)
    add_record(spark, path, number, {"base": out_path, "batches": sorted(held)})
    return spark.read.parquet(out_path)


def materialize_into(current: DataFrame, candidates: DataFrame, view: FeatureView) -> DataFrame:
    """Merge candidate versions into an online table: newest by (event time, features) wins."""
    return merge_latest(online_rows(current, view), online_rows(candidates, view), view.keys,
                        view.online_order())
