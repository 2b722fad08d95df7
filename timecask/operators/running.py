"""Running maxima along arrival order, split by time so that a busy key spans many tasks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timecask.functions.times import time_bucket
from timecask.operators.asof import DEFAULT_BUCKET


def newest_before(
    df: DataFrame,
    keys: list[str],
    arrival: list[str],
    record: list[str],
    value: str,
    out: str,
    bucket: timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Add `out`: per row, the greatest `value` among rows of the same key in strictly earlier
    records, where records are ordered by the `arrival` columns (the first one a timestamp) and
    a record is identified by the `record` columns (rows of one record never see each other).

    Cells are (key, arrival-time bucket). Within a cell, records are ranked in arrival order and
    a range frame over the ranks takes the maximum over strictly earlier records. The maximum over
    the key's earlier buckets comes from a per-cell summary and enters each cell as a row ranked
    first. No row is compared with more than its cell.
    """
    width = bucket // timedelta(microseconds=1)
    t0 = arrival[0]
    rows = (df.withColumn("__b", time_bucket(t0, df.schema[t0].dataType, width))
            .withColumn("__side", F.lit(1))
            .withColumn("__val", F.col(value)))

    summary = rows.groupBy(*keys, "__b").agg(F.max("__val").alias("__bmax"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (summary.withColumn("__val", F.max("__bmax").over(before))
             .where(F.col("__val").isNotNull())
             .select(*keys, "__b", "__val", F.lit(0).alias("__side")))

    u = rows.unionByName(carry, allowMissingColumns=True)
    cell = Window.partitionBy(*keys, "__b").orderBy("__side", *arrival, *record)
    u = u.withColumn("__rank", F.dense_rank().over(cell))
    earlier = Window.partitionBy(*keys, "__b").orderBy("__rank").rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn(out, F.max("__val").over(earlier))
    return u.where(F.col("__side") == 1).drop("__b", "__side", "__val", "__rank")
