"""The update topic: records with key, value and position metadata, read in batch or as a stream.

In production the topic is a Kafka topic (format "kafka", with servers and topic options); any
other format reads files laid out with the Kafka record schema, which is how tests and replays
feed the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from timecask.sources.files import read_files_stream

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
RECORD_ID = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    fmt: str = "kafka",
    stream: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read topic records (key, value, topic, partition, offset, timestamp, timestampType).

    For Kafka, source is the bootstrap servers and reading starts at the earliest offset, so a
    new job consumes the backlog; extra client options pass through unchanged. For files, source
    is a path; a stream over files picks up new files as they land.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.bootstrap.servers", source)
        if topic:
            opts.setdefault("subscribe", topic)
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load()
    if stream:
        return read_files_stream(spark, source, RECORD_SCHEMA, fmt, opts)
    return spark.read.schema(RECORD_SCHEMA).options(**opts).format(fmt).load(source)


def write_topic(df: DataFrame, target: str, topic: str | None = None, fmt: str = "kafka",
                mode: str = "append", options: dict[str, str] | None = None) -> None:
    """Publish records with columns key (BINARY or null) and value (BINARY).

    For Kafka, target is the bootstrap servers. For files, target is a folder and rows are
    written with the record schema's key and value columns.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.bootstrap.servers", target)
        if topic:
            opts.setdefault("topic", topic)
        df.select("key", "value").write.format("kafka").options(**opts).save()
        return
    df.select("key", "value").write.mode(mode).format(fmt).options(**opts).save(target)
