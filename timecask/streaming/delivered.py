"""Which topic records a job has handled, so that one delivered again in a later batch is passed over.

The offsets handled are kept as ranges per topic partition. Brokers hand out offsets in order, so the ranges merge into very
few rows, however long a job runs. Each batch writes the ranges up to and including itself to a folder of its own and then
names it in a record. A batch that is repeated after a failure starts from the ranges before it, and so writes the same
rows again over its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timecask.sources.records import add_record, last_record
from timecask.sources.topic import RECORD_ID

PARTITION = RECORD_ID[:2]
#: Offsets that are looked up and merged together.
STRETCH = 65_536


def _stretch(offset: str) -> F.Column:
    return F.floor(F.col(offset) / STRETCH)


def _ranges_before(batch: DataFrame, path: str, name: str) -> str | None:
    """Folder of the ranges that other batches have handled."""
    _, record = last_record(batch.sparkSession, path)
    return record["before"] if record.get("batch") == name else record.get("ranges")


def not_delivered(batch: DataFrame, path: str, name: str) -> DataFrame:
    """The records of a batch that no other batch of the job has handled."""
    before = _ranges_before(batch, path, name)
    if before is None:
        return batch
    ranges = batch.sparkSession.read.parquet(before)
    here = batch.select(*PARTITION, _stretch("offset").alias("stretch")).distinct()
    near = ranges.join(here, PARTITION).filter(F.col("stretch").between(_stretch("first"), _stretch("last")))
    near = near.select(*(F.col(c).alias(f"_{c}") for c in [*PARTITION, "stretch", "first", "last"]))
    same = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & (_stretch("offset") == F.col("_stretch"))
    return batch.join(near, same & F.col("offset").between(F.col("_first"), F.col("_last")), "left_anti")


def mark_delivered(batch: DataFrame, path: str, name: str) -> None:
    """Add the records of a batch to those handled; adding the same batch again changes nothing."""
    spark = batch.sparkSession
    before = _ranges_before(batch, path, name)
    # Neighbouring offsets share the difference of offset and rank; stretches keep that sorting small.
    place = F.row_number().over(Window.partitionBy(*PARTITION, "stretch").orderBy("offset"))
    own = batch.select(*RECORD_ID, _stretch("offset").alias("stretch")).distinct().withColumn("run", F.col("offset") - place)
    ranges = own.groupBy(*PARTITION, "stretch", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("stretch", "run")
    if before is not None:
        ranges = ranges.unionByName(spark.read.parquet(before))
    order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("new", F.when(F.col("first") <= reached + 1, 0).otherwise(1)).withColumn("range", F.sum("new").over(order))
    folder = f"{path}/ranges/{uuid.uuid4().hex}"
    ranges.groupBy(*PARTITION, "range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("range").write.parquet(folder)
    add_record(spark, path, last_record(spark, path)[0], {"batch": name, "ranges": folder, "before": before})
