"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, pieces: int = 256) -> DataFrame:
    """Add the column `name`, which numbers the rows of each group from 0 without gaps.

    A group is divided into `pieces` by a hash of the `order` columns, each piece is numbered by itself and starts where
    the pieces before it end, so that no task sorts a whole group. `order` must tell rows apart; equal rows get
    consecutive numbers. Null groups are numbered like any other.
    """
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col(group).alias("_group"), F.col("_piece").alias("_part")).agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    within = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order)) - 1
    return (rows.withColumn("_within", within)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_part")))
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_piece", "_within", "_group", "_part", "_start"))
