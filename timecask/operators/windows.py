"""Sums over a time window around each request, such as what a user spent in the week before a click.

A window is taken apart along cells of an eighth of its length: the end of the cell it begins in, the whole cells after that,
and the start of the cell it ends in. The first and last part are running sums within a cell, and the whole cells come from one
row per cell. So the work is linear in the rows however many a window holds, a busy key is spread over many tasks, and sums of
fractions are only ever added, never subtracted. Rows of one key and instant are summed before the first shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timecask.functions.times import epoch_micros

#: Whole cells that fit in a window.
CELLS = 8


def window_sums(
    requests: DataFrame,
    facts: DataFrame,
    keys: list[str],
    request_time: str,
    fact_time: str,
    sums: dict[str, Column],
    start: timedelta,
    end: timedelta,
) -> DataFrame:
    """Add to each request the sums over the facts of its key from its time + start to its time + end, both included.

    sums maps output names to numeric columns of facts, whose nulls are left out; without facts a sum is 0. Every request
    gives one row. A null key or time on either side matches nothing. Requests and facts name their keys alike.
    """
    width = (end - start) // timedelta(microseconds=CELLS)
    if width < 1:
        raise ValueError(f"a window must span {CELLS} microseconds or more")
    kcols = [f"__k{i}" for i in range(len(keys))]
    named = [F.col(k).alias(c) for k, c in zip(keys, kcols)]
    totals = [f"__s{i}" for i in range(len(sums))]

    def micros(df: DataFrame, time: str) -> Column:
        return epoch_micros(time, df.schema[time].dataType)

    def cell(at: Column) -> Column:
        return ((at - F.pmod(at, F.lit(width))) / F.lit(width)).cast("long")

    def summed(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*kcols, *by).agg(*[F.sum(s).alias(s) for s in totals])

    points = facts.select(*named, micros(facts, fact_time).alias("__at"), *[c.alias(s) for c, s in zip(sums.values(), totals)])
    points = summed(points.dropna(subset=[*kcols, "__at"]), "__at").withColumn("__cell", cell(F.col("__at")))

    keyed = requests.select("*", *named, micros(requests, request_time).alias("__r"))
    instants = keyed.select(*kcols, "__r").dropna().distinct()
    first = F.col("__r") + F.lit(start // timedelta(microseconds=1))
    last = F.col("__r") + F.lit(end // timedelta(microseconds=1))
    # A window touches CELLS + 1 or CELLS + 2 cells, depending on where in a cell it begins.
    begins = instants.select(*kcols, "__r", first.alias("__at"), cell(first).alias("__cell"),
                             (cell(last) - cell(first) > CELLS).alias("__one_more"))
    ends = instants.select(*kcols, "__r", last.alias("__at"), cell(last).alias("__cell"))

    # The whole cells that follow each cell in which a window begins: one row per key and cell, so the calendar bounds them.
    per_cell = summed(points, "__cell").unionByName(
        begins.select(*kcols, "__cell").distinct().withColumn("__wanted", F.lit(True)), allowMissingColumns=True)
    along = Window.partitionBy(*kcols).orderBy("__cell")
    for s in totals:
        per_cell = per_cell.withColumn(f"{s}_whole", F.sum(s).over(along.rangeBetween(1, CELLS - 1)))
        per_cell = per_cell.withColumn(f"{s}_more", F.sum(s).over(along.rangeBetween(CELLS, CELLS)))
    whole = per_cell.where("__wanted").drop("__wanted", *totals)

    rows = points.unionByName(begins.withColumn("__begins", F.lit(True)), allowMissingColumns=True)
    rows = rows.unionByName(ends.withColumn("__begins", F.lit(False)), allowMissingColumns=True)
    rows = rows.unionByName(whole, allowMissingColumns=True)
    within = Window.partitionBy(*kcols, "__cell")
    parts = []
    for s in totals:
        to_end = F.sum(s).over(within.orderBy(F.desc("__at")).rangeBetween(Window.unboundedPreceding, 0))
        from_start = F.sum(s).over(within.orderBy("__at").rangeBetween(Window.unboundedPreceding, 0))
        follow = [F.coalesce(F.max(f"{s}_{part}").over(within), F.lit(0)) for part in ("whole", "more")]
        begun = F.coalesce(to_end, F.lit(0)) + follow[0] + F.when(F.col("__one_more"), follow[1]).otherwise(0)
        parts.append(F.when(F.col("__begins"), begun).otherwise(from_start).alias(s))
    found = summed(rows.select(*kcols, "__r", *parts).where(F.col("__r").isNotNull()), "__r")

    joined = keyed.join(found, [*kcols, "__r"], "left")
    return joined.select(*[F.col(c) for c in requests.columns], *[F.coalesce(s, F.lit(0)).alias(name) for name, s in zip(sums, totals)])
