"""Similarity join of documents by the Jaccard similarity of their word n-grams, with an R-tree over count vectors.

The n-grams of a document are hashed into groups, and the number in each group gives a point. Two documents share at
most the sum of the smaller of their two counts over all groups, so an R-tree whose nodes keep the greatest count per
group finds every document that can still be similar enough; only those pairs are compared in full.

Counts of unrelated documents of one length look alike, so one tree over a whole corpus would visit nearly every node.
Documents therefore first meet in blocks: they share a block if three independent minimum hashes of their n-gram sets
agree. A pair of similarity s misses all BANDS blocks with probability (1 - s**3)**BANDS, below 4e-12 at 0.75, while
pairs that merely quote a common passage rarely meet. A tree is built within each block.

Groups of copies are never expanded into all pairs. Equal sets count once. A first pass links each document of a block
to its nearest neighbours only; the second looks at pairs that this left in different components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.llm.components import connected_components
from timecask.llm.words import mix, shingle_sets
from timecask.plans.tables import read_table, write_and_read

#: Blocks per document, each of ROWS minimum hashes.
BANDS, ROWS = 48, 3
#: Blocks of the first pass, which need not find every pair.
FIRST_BANDS = 12
#: Larger blocks are divided among tasks in pieces of about this many documents.
BLOCK_ROWS = 4096
#: Children of a node of the tree.
FANOUT = 16

_FACTORS = (np.random.default_rng(7).integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]


def _block_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from minimum hashes of the set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at : at + 2048] * _FACTORS).min(axis=1), out=least)
    key = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key


def _group_counts(shingles: np.ndarray) -> np.ndarray:
    """Numbers of n-grams per group, one at most on average; the number of groups is a power of two.

    Fewer groups would let unlike n-grams meet so often that pairs of similarity 0.6 pass for 0.75.
    """
    groups = max(16, 1 << len(shingles).bit_length())
    while True:
        counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
        if counts.max(initial=0) < 256:
            return counts.astype(np.uint8)
        groups *= 2


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, first, second, keys, counts = [], [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                size.append(len(s))
                first.append(int(s.sum().view(np.int64)))
                second.append(int(mix(s + np.uint64(1)).sum().view(np.int64)))
                keys.append(_block_keys(s).view(np.int64) if len(s) else np.zeros(0, np.int64))
                counts.append(_group_counts(s).tobytes() if len(s) else b"")
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(counts, pa.binary())],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "keys", "counts"])
    return run


class CountTree:
    """A packed R-tree over count vectors that finds all sets which may be similar enough to a given one."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        spread = points.var(axis=0).argmax() if len(points) > FANOUT else 0
        self.order = np.lexsort((points[:, spread], sizes))
        self.percent = percent
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            top, least = self.levels[-1]
            starts = np.arange(0, len(top), FANOUT)
            self.levels.append((np.maximum.reduceat(top, starts, axis=0), np.minimum.reduceat(least, starts)))

    def search(self, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the points whose bound allows the similarity, and their bounds on the overlap."""
        nodes = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            top, least = self.levels[level]
            bound = np.minimum(top[nodes], counts).sum(axis=1, dtype=np.int64)
            keep = (100 + self.percent) * bound >= self.percent * (size + least[nodes])
            nodes, bound = nodes[keep], bound[keep]
            if level:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1][0])]
        return self.order[nodes], bound


def _fold(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts over fewer groups."""
    return counts.reshape(-1, groups).sum(axis=0, dtype=np.uint16)


def _trees(counts: list[np.ndarray], sizes: np.ndarray, percent: int) -> dict[int, tuple[CountTree, np.ndarray]]:
    """A tree per number of groups, over the sets that have as many or twice as many."""
    widths = np.array([len(c) for c in counts])
    trees = {}
    for g in set(widths.tolist()):
        own = np.flatnonzero((widths == g) | (widths == 2 * g))
        trees[g] = CountTree(np.stack([_fold(counts[i], g) for i in own]), sizes[own], percent), own
    return trees


def _candidates(trees: dict, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for g in (len(counts), len(counts) // 2):
        if g in trees:
            tree, own = trees[g]
            at, bound = tree.search(_fold(counts, g), size)
            found.append((own[at], bound))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _nearest(ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, counts: list[np.ndarray], percent: int) -> set:
    """Per document of a block its likeliest partner and, where possible, the smallest document of the block."""
    pairs = set()
    hub = int(ids.argmin())
    for at in range(0, len(ids), 256):
        part = np.unique(np.append(np.arange(at, min(at + 256, len(ids))), hub))
        own = [counts[i] for i in part]
        trees = _trees(own, sizes[part], percent)
        for k, i in enumerate(part.tolist()):
            found, bound = _candidates(trees, own[k], sizes[i])
            other = part[found]
            if hub in other and hub != i:
                pairs.add((int(ids[hub]), int(ids[i])))
            bound = np.where(ids[other] < ids[i], bound / (sizes[other] + sizes[i]), -1)
            if len(other) and bound.max() > 0:
                pairs.add((int(ids[other[bound.argmax()]]), int(ids[i])))
    return pairs


def _apart(ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, counts: list[np.ndarray], percent: int) -> set:
    """All pairs of a block that may be similar enough and lie in different components."""
    names, label, number = np.unique(labels, return_inverse=True, return_counts=True)
    if len(names) < 2:
        return set()
    trees, pairs = _trees(counts, sizes, percent), set()
    for i in np.flatnonzero(label != number.argmax()).tolist():  # any such pair has an end outside the largest
        found, _ = _candidates(trees, counts[i], sizes[i])
        for j in found[label[found] != label[i]].tolist():
            pairs.add((int(min(ids[i], ids[j])), int(max(ids[i], ids[j]))))
    return pairs


def _search_blocks(find: Callable, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply `find` to each run of rows with equal `key` and `piece`; rows arrive sorted by them."""
    def out(pairs: set) -> pa.RecordBatch:
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, piece = rows["key"].to_numpy(), rows["piece"].to_numpy()
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (piece[1:] != piece[:-1])) + 1).tolist(), len(key)]
        ids, labels, sizes = (rows[c].to_numpy() for c in ("doc_id", "label", "n_shingles"))
        counts = [np.frombuffer(c, np.uint8) for c in rows["counts"].to_pylist()]
        pairs = set()
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            if j - i > 1:
                pairs |= find(ids[i:j], labels[i:j], sizes[i:j], counts[i:j], percent)
            if len(pairs) > 50_000:
                yield out(pairs)
                pairs = set()
        yield out(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            if rows.num_rows == 0:
                continue
            key, piece = rows["key"].to_numpy(), rows["piece"].to_numpy()
            last = int(np.flatnonzero((key != key[-1]) | (piece != piece[-1])).max(initial=-1)) + 1
            if last:
                yield from search(rows.slice(0, last))
            rest = rows.slice(last)
        if rest is not None:
            yield from search(rest)
    return run


def _compare(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose whole texts are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"], width), shingle_sets(batch["text_b"], width), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                   percent: int = 75) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least `percent` / 100.

    Words are runs of bytes other than space, tab and line ends, with A-Z in lower case. A text of fewer than `width`
    words has its whole word sequence as its only n-gram.

    Returns one row per row of `docs`: `doc_id`, `n_shingles` (size of its set) and `component_id`, the smallest id
    that similar pairs lead to, itself included. A null, empty or wordless text has an empty set and is similar to
    nothing. Rows that repeat an id are one document, similar to whatever any of its texts is similar to; a row
    without an id gets a component only of its own, null. Other columns of `docs` are not read.

    The blocks find pairs from about 72 percent on; lower values are refused, since pairs would be lost.
    """
    if (1 - (percent / 100) ** ROWS) ** BANDS > 1e-9:
        raise ValueError(f"{BANDS} blocks do not find all pairs of a similarity of {percent} percent")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    described = write_and_read(spark, texts.mapInArrow(
        _describe(width), "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, keys array<bigint>, "
                          "counts binary"), "shingles")
    digest = ["n_shingles", "digest_a", "digest_b"]
    known = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = known.groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    equal = known.join(firsts, digest).filter("doc_id != first_id").select("doc_id", "first_id")
    single = known.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    met = single.select("doc_id", F.posexplode("keys").alias("band", "key"))
    shared = met.groupBy("key").agg(F.count("*").alias("block_rows"), F.min("doc_id").alias("hub")).filter("block_rows > 1")
    blocks = write_and_read(spark, met.join(shared, "key"), "blocks")
    points = single.select("doc_id", "n_shingles", "counts")
    pieces = F.ceil(F.col("block_rows") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), pieces).cast("int")

    def search(rows: DataFrame, find: Callable) -> DataFrame:
        found = (rows.join(points, "doc_id").select("key", "piece", "doc_id", "label", "n_shingles", "counts")
                 .repartition("key", "piece").sortWithinPartitions("key", "piece", "n_shingles", "doc_id")
                 .mapInArrow(_search_blocks(find, percent), "a bigint, b bigint").distinct())
        pairs = write_and_read(spark, found, "pairs")
        both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
        return both.select("a", "b", "text_a", "text_b").mapInArrow(_compare(width, percent), "a bigint, b bigint")

    # The smallest document of a large block is in all of its pieces, and so holds their copies together.
    spread = F.when(F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), pieces - 1)).otherwise(F.array(own))
    near = search(blocks.filter(F.col("band") < FIRST_BANDS).withColumn("label", F.col("doc_id"))
                  .withColumn("piece", F.explode(spread)), _nearest)
    near = connected_components(near)

    label = F.coalesce("component", "doc_id")
    named = blocks.join(near, F.col("doc_id") == F.col("node"), "left").withColumn("label", label).drop("node", "component")
    mixed = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    # A piece of a large block meets every other piece in a cell of its own.
    cells = F.transform(F.sequence(F.lit(0), pieces - 1), lambda k: F.least(k, own) * pieces + F.greatest(k, own))
    far = search(named.join(mixed, "key", "left_semi").withColumn("piece", F.explode(cells)), _apart)

    links = near.toDF("a", "b").unionByName(far).unionByName(equal.toDF("a", "b"))
    found = connected_components(links)
    return (described.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word n-grams, similarity of 0.75 or more."""
    return similar_groups(read_table(spark, folder, "documents"))
