"""File tables read as streams: new files in a folder become new micro-batches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_files_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Stream the files of a table: a folder (every file, including ones added later) or one file.

    A file stream source watches a folder, so a single file is read through its folder with a
    file-name filter. Options such as maxFilesPerTrigger bound each micro-batch.
    """
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).format(fmt).load(os.path.dirname(path))
    return reader.format(fmt).load(path)
