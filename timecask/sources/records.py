"""Small records beside large tables: which folders make up a table's current state.

A record is a JSON file numbered one above the one before it, so a table changes at the moment its next record appears, and
readers see the old state or the new one. Records and the folders they name are never changed or removed. All access
goes through Hadoop's file systems, so a store can lie on any of them. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

RECORDS = "_records"


def _on_file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    files, where = _on_file_system(spark, path)
    stream = files.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a path."""
    files, where = _on_file_system(spark, path)
    return int(files.getContentSummary(where).getLength())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a path; none if it does not exist."""
    files, where = _on_file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(where) if status.isDirectory()] if files.exists(where) else []


def last_record(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of a table's newest record; 0 and nothing for a new table."""
    files, where = _on_file_system(spark, f"{path}/{RECORDS}")
    if not files.exists(where):
        return 0, {}
    names = [status.getPath().getName() for status in files.listStatus(where)]
    numbers = [int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()]
    if not numbers:
        return 0, {}
    return max(numbers), json.loads(read_text(spark, f"{path}/{RECORDS}/{max(numbers):012d}.json"))


def add_record(spark: SparkSession, path: str, after: int, content: dict) -> None:
    """Write the record that follows number `after`; fails if another writer has done so."""
    files, draft = _on_file_system(spark, f"{path}/{RECORDS}/{uuid.uuid4().hex}.draft")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(content, sort_keys=True).encode()))
    finally:
        stream.close()
    _, final = _on_file_system(spark, f"{path}/{RECORDS}/{after + 1:012d}.json")
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"{path} was changed by another writer")
