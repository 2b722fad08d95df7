"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecask.plans.tables import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    `links` has two bigint columns, the ends of each link; direction, repeats, loops and nulls do not matter.
    Returns `node`, `component` for each node other than the smallest of its component.

    Alternates two steps that only ever move links towards smaller nodes, until nothing changes; the number of steps
    grows with the logarithm of the longest path. Each step is two shuffles of the links, whose skewed nodes adaptive
    execution splits, and its result is written to the shared folder.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(F.coalesce(a != b, F.lit(False)))
    edges = write_and_read(spark, edges.distinct(), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")).distinct())
        edges = write_and_read(spark, small, "components")
        ends = edges.select("u", F.lit(1).alias("out")).unionByName(edges.select(F.col("v").alias("u"), F.lit(0).alias("out")).distinct())
        open_ends = ends.groupBy("u").agg(F.sum("out").alias("out"), F.count("*").alias("all")).filter("out > 0 AND all > 1")
        if open_ends.isEmpty():  # every node points at one node that points nowhere
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
