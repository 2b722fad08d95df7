"""Exact search for the largest inner products with a bit-sliced index.

Components are whole numbers. A block of vectors keeps, for every component, one bitmap per bit (a slice), of the highest
bits only. A query adds the slices of all components, shifted by its own bits, with bitmap arithmetic; the slices of the
sums give the best rows from the most significant downward. The bits left out bound the error, and every row that could
still be among the best is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecask.plans.tables import read_table, write_and_read

#: Vectors of a block of the index.
BLOCK_ROWS = 32_768
#: Queries that meet a block in one task: as many as fit, so that its index is seldom built, but fewer where tasks would be too few.
MOST_QUERIES, FEWEST_QUERIES = 16_384, 256
#: Bits that the index keeps of a component.
KEPT_BITS = 5


class BitSlicedIndex:
    """Bitmaps of the highest bits of whole-number vectors, for inner products with whole-number queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.base = vectors.min(axis=0)
        above = vectors - self.base
        self.dropped = max(0, int(above.max(initial=0)).bit_length() - KEPT_BITS)
        padded = np.zeros((vectors.shape[1], -(-len(ids) // 64) * 64), np.int64)
        padded[:, : len(ids)] = (above >> self.dropped).T
        self.slices = np.stack([np.packbits((padded >> bit) & 1, axis=1, bitorder="little").view(np.uint64)
                                for bit in range(KEPT_BITS)], axis=1)

    def _sums(self, query: np.ndarray) -> np.ndarray:
        """Slices, least significant first, of each row's sum; a negative factor counts how far a component is below its top."""
        width = KEPT_BITS + int(np.abs(query).sum()).bit_length()
        total = np.zeros((width, self.slices.shape[2]), np.uint64)
        for component, factor in enumerate(query.tolist()):
            own = self.slices[component] if factor >= 0 else ~self.slices[component]
            for shift in range(abs(factor).bit_length()):
                if abs(factor) >> shift & 1:
                    carry = None
                    for at in range(shift, width):
                        old = total[at]
                        if at - shift < KEPT_BITS:
                            one = old ^ own[at - shift]
                            both = old & own[at - shift]
                            total[at] = one if carry is None else one ^ carry
                            carry = both if carry is None else both | (one & carry)
                        else:
                            total[at], carry = old ^ carry, old & carry
                            if not carry.any():
                                break
        return total

    def search(self, query: np.ndarray, query_id: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the `best` rows of other ids than the query's, largest first, equal ones by id."""
        sums = self._sums(query)
        others = np.zeros(64 * self.slices.shape[2], bool)
        others[: len(self.ids)] = self.ids != query_id
        others = np.packbits(others, bitorder="little").view(np.uint64)
        above, equal, least = np.zeros_like(others), others, 0
        for at in range(len(sums) - 1, -1, -1):  # the sum that `best` rows reach
            high = equal & sums[at]
            if int(np.bitwise_count(above | high).sum()) >= best:
                equal, least = high, least | 1 << at
            else:
                above, equal = above | high, equal & ~sums[at]
        # Bits left out add up to `slack`, so rows down to there can still belong to the best.
        slack = -(-int(np.abs(query).sum()) * ((1 << self.dropped) - 1) >> self.dropped)
        least = max(0, least - slack - 1)
        above, equal = np.zeros_like(others), others
        for at in range(len(sums) - 1, -1, -1):
            if least >> at & 1:
                equal = equal & sums[at]
            else:
                above, equal = above | (equal & sums[at]), equal & ~sums[at]
        rows = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        score = self.vectors[rows] @ query
        order = np.lexsort((self.ids[rows], -score))[:best]
        return self.ids[rows][order], score[order]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _search(best: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                width = max(map(len, [*block.vectors, *block.query_vectors]))
                index = BitSlicedIndex(np.asarray(block.ids), _matrix(block.vectors, width))
                out = []
                for query_id, query in zip(block.query_ids, _matrix(block.query_vectors, width), strict=True):
                    ids, score = index.search(query, query_id, best)
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": score}))
                yield pd.concat(out)
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, best: int = 5, scale: int = 256) -> DataFrame:
    """The `best` rows with the largest inner product for every row of `vectors` that is a query.

    `vectors` has `vec_id` and `embedding`; each component x counts as floor(scale * x). Returns `query_id`, `rank` (from
    1), `vec_id` and `score`; equal scores go by the smaller id, and a query is not compared with rows of its own id, and
    one that is repeated is searched once. A
    vector that is null, or has a null or non-finite component, takes no part; shorter vectors end in zeros. There are
    fewer rows per query if there are fewer vectors, and none for an empty table. Other columns are not read.

    Queries and vectors meet in blocks of bounded size, and each pair of blocks returns `best` rows per query.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & sound).select("vec_id", whole.alias("vector"), is_query.alias("is_query"))
    rows = write_and_read(vectors.sparkSession, rows, "vectors")
    count, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()

    most_tasks = 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-count // BLOCK_ROWS))
    query_blocks = max(1, -(-queries // MOST_QUERIES), min(-(-queries // FEWEST_QUERIES), -(-most_tasks // blocks)))
    tasks = min(blocks * query_blocks, most_tasks)

    def numbered(of: DataFrame, collect: Callable[[Column], Column], number: int, block: str, others: int, other: str, ids: str, values: str) -> DataFrame:
        # Blocks have a fixed expected size, so a group never outgrows a task. Each is sent to every block it meets.
        of = of.groupBy(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(number)).alias(block))
        both = of.agg(collect(F.struct("vec_id", "vector")).alias("rows"))
        both = both.select(block, F.col("rows.vec_id").alias(ids), F.col("rows.vector").alias(values))
        met = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint")))
        return both.withColumn(other, met).repartition(tasks, "block", "query_block")

    index = numbered(rows, F.collect_list, blocks, "block", query_blocks, "query_block", "ids", "vectors")
    asked = numbered(rows.filter("is_query"), F.collect_set, query_blocks, "query_block", blocks, "block", "query_ids", "query_vectors")
    pairs = index.join(asked, ["block", "query_block"])
    found = pairs.mapInPandas(_search(best), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
