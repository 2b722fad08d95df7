"""Comparing two tables with one row per key: which keys each side has and which values differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_stores(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    columns: list[str],
    names: tuple[str, str] = ("online", "offline"),
) -> DataFrame:
    """Full outer join of two keyed tables, labelling each key.

    status is <left>_only, <right>_only, equal (all columns equal, null equal to null) or
    different; diff_columns lists the differing columns in the given order (empty unless
    different). The value columns come back as <name>__<column>. Both sides have one row per
    key, so the join has no skewed keys.
    """
    ln, rn = names
    lsel = left.select(*keys, *[F.col(c).alias(f"{ln}__{c}") for c in columns], F.lit(True).alias("__l"))
    rsel = right.select(*keys, *[F.col(c).alias(f"{rn}__{c}") for c in columns], F.lit(True).alias("__r"))
    j = lsel.join(rsel, keys, "full_outer")
    both = F.col("__l").isNotNull() & F.col("__r").isNotNull()
    diffs: list[Column] = [F.when(~F.col(f"{ln}__{c}").eqNullSafe(F.col(f"{rn}__{c}")), F.lit(c)) for c in columns]
    diff_arr = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    status = (F.when(F.col("__r").isNull(), F.lit(f"{ln}_only"))
              .when(F.col("__l").isNull(), F.lit(f"{rn}_only"))
              .when(F.size(diff_arr) == 0, F.lit("equal"))
              .otherwise(F.lit("different")))
    return j.select(
        *keys, status.alias("status"),
        F.when(both, diff_arr).otherwise(F.array().cast("array<string>")).alias("diff_columns"),
        *[F.col(f"{ln}__{c}") for c in columns], *[F.col(f"{rn}__{c}") for c in columns],
    )


def drift_by_column(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    columns: list[str],
) -> DataFrame:
    """Per column, among keys on both sides: how many were compared and how many differ.

    One inner join and one global aggregation with partial sums; the result has one row per
    column.
    """
    lsel = left.select(*keys, *[F.col(c).alias(f"__l_{c}") for c in columns])
    rsel = right.select(*keys, *[F.col(c).alias(f"__r_{c}") for c in columns])
    j = lsel.join(rsel, keys, "inner")
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.sum(F.when(~F.col(f"__l_{c}").eqNullSafe(F.col(f"__r_{c}")), 1).otherwise(0)).alias(f"__d_{c}")
             for c in columns]
    totals = j.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"__d_{c}").alias("differing"))
                        for c in columns])
    return totals.select(F.col("__n").alias("compared"), F.inline(per_col)).select(
        "column", F.col("compared").cast("long").alias("compared"),
        F.coalesce(F.col("differing"), F.lit(0)).cast("long").alias("differing"))
