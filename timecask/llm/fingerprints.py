"""Document fingerprints that tell what two versions do not share: invertible Bloom lookup sketches of passages.

A text is cut into short passages where its own words say so, and each passage's digest is added to three cells. Taking
one sketch from another cancels the shared passages; cells with one passage left give it away, and removing it from its
other cells frees more. If passages remain, the difference was too large for the sketch, and larger ones are compared.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecask.llm.words import SPACES, distinct, hash_words, mix, text_chunks
from timecask.plans.tables import read_table

#: Cells of a stored fingerprint; a multiple of three, one part for each hash.
CELLS = 24
#: A passage ends at a word whose hash is a multiple of this, after as many words on average.
PASSAGE_WORDS = 8
#: Text of a range of documents, which one task reads in order, at most on average.
RANGE_BYTES = 32 << 20


def passages(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct digests of the passages of each text; none for a null, empty or wordless one."""
    for _, bounds, data in text_chunks(texts):
        words, at, _ = hash_words(data, bounds, SPACES)
        if not len(words):
            yield from (words for _ in range(len(at) - 1))
            continue
        first = words % np.uint64(PASSAGE_WORDS) == 0
        first = np.concatenate([[True], first[:-1]])
        first[at[:-1][at[:-1] < len(words)]] = True
        start = np.flatnonzero(first)
        place = np.arange(len(words)) - np.repeat(start, np.diff(np.append(start, len(words))))
        digest = mix(np.add.reduceat(mix(words + place.astype(np.uint64)), start))
        cuts = np.searchsorted(start, at)
        yield from (distinct(digest[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True))


class Sketches:
    """One sketch for each of many texts: counts and sums of digests and of their checks per cell.

    `digests` holds the texts' digests one after the other, `sizes` how many each text has, and `cells` the cells of each
    text's sketch (a multiple of three). All sketches are filled, subtracted and peeled together.
    """

    def __init__(self, digests: np.ndarray, sizes: np.ndarray, cells: np.ndarray) -> None:
        self.third = cells // 3
        self.first = np.cumsum(cells) - cells
        self.count = np.zeros(int(cells.sum()), np.int64)
        self.sums = np.zeros((2, len(self.count)), np.uint64)
        self._add(self._cells(digests, np.repeat(np.arange(len(sizes)), sizes)), digests, np.ones(len(digests), np.int64))

    def _cells(self, digests: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The three cells of each digest, one in each third of its text's sketch."""
        third, first = self.third[text], self.first[text]
        return np.stack([(mix(digests + np.uint64(k)) % third.astype(np.uint64)).astype(np.int64) + k * third + first for k in range(3)])

    def _add(self, cells: np.ndarray, digests: np.ndarray, times: np.ndarray) -> None:
        factor = times.astype(np.uint64)  # -1 becomes 2**64 - 1, which subtracts
        for at in cells:
            np.add.at(self.count, at, times)
            np.add.at(self.sums[0], at, digests * factor)
            np.add.at(self.sums[1], at, _check(digests) * factor)

    def differences(self, other: Sketches) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The digests that only one text of each pair has.

        Returns whether each pair's sketches are large enough to tell; and, for each digest, the number of its pair, the
        digest and its side (1 if this text has it, -1 if the other). Those of pairs that are too large are incomplete.
        """
        apart = Sketches(np.zeros(0, np.uint64), np.zeros(len(self.third), np.int64), 3 * self.third)
        apart.count, apart.sums = self.count - other.count, self.sums - other.sums
        owner = np.repeat(np.arange(len(self.third)), 3 * self.third)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        at = np.flatnonzero(np.abs(apart.count) == 1)
        while len(at):
            times = apart.count[at]
            factor = times.astype(np.uint64)
            digests = apart.sums[0, at] * factor
            pure = apart.sums[1, at] * factor == _check(digests)
            at, times, digests = at[pure], times[pure], digests[pure]
            cells = apart._cells(digests, owner[at])
            # A digest alone in several of its cells is taken from the first of them.
            alone = np.zeros(len(owner), bool)
            alone[at] = True
            once = at == np.where(alone[cells[0]], cells[0], np.where(alone[cells[1]], cells[1], cells[2]))
            cells, times, digests = cells[:, once], times[once], digests[once]
            apart._add(cells, digests, -times)
            found.append((owner[at[once]], digests, times))
            at = np.unique(cells)
            at = at[np.abs(apart.count[at]) == 1]
        solved = np.ones(len(self.third), bool)
        solved[owner[(apart.count != 0) | apart.sums.any(axis=0)]] = False
        return solved, *map(np.concatenate, zip(*found, strict=True))

    def texts(self) -> list[str]:
        """A printable form of each whole sketch, from which `stored` restores it; equal sketches have equal ones."""
        ends = self.first + 3 * self.third
        cells = np.stack([self.count.astype(np.uint64), *self.sums]).astype("<u8")
        return [base64.b64encode(cells[:, i:j].tobytes()).decode() for i, j in zip(self.first, ends, strict=True)]

    @classmethod
    def stored(cls, texts: list[str]) -> Sketches:
        """The sketches of printable forms."""
        cells = [np.frombuffer(base64.b64decode(text), "<u8").reshape(3, -1) for text in texts]
        out = cls(np.zeros(0, np.uint64), np.zeros(len(cells), np.int64), np.array([c.shape[1] for c in cells], np.int64))
        whole = np.concatenate([np.zeros((3, 0), np.uint64), *cells], axis=1).astype(np.uint64)
        out.count, out.sums = whole[0].astype(np.int64), whole[1:]
        return out


def _check(digests: np.ndarray) -> np.ndarray:
    return mix(digests ^ np.uint64(0x5BD1E995))


def sketches(digests: list[np.ndarray], cells: np.ndarray | int = CELLS) -> Sketches:
    """The sketches of texts given by their digests, with as many cells for each as `cells` says."""
    sizes = np.array([len(d) for d in digests], np.int64)
    return Sketches(np.concatenate([np.zeros(0, np.uint64), *digests]), sizes, np.broadcast_to(cells, len(sizes)).astype(np.int64))


def unshared(a: list[np.ndarray], b: list[np.ndarray], first: tuple[Sketches, Sketches]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The digests that only the first and only the second text of each pair has, from the difference of their sketches.

    `first` are the stored sketches; pairs that differ too much for them are compared by larger and larger ones.
    """
    out = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))] * len(a)
    open_, pair = np.arange(len(a)), first
    cells = np.array([3 * ((len(x) + len(y)) // 2 + 8) for x, y in zip(a, b, strict=True)], np.int64)  # enough for texts that share nothing
    while len(open_):
        solved, owner, digests, side = pair[0].differences(pair[1])
        order = np.lexsort((digests, -side, owner))
        owner, digests, side = owner[order], digests[order], side[order]
        cuts = np.searchsorted(2 * owner + (side < 0), np.arange(2 * len(open_) + 1))
        for k in np.flatnonzero(solved):
            i, middle, j = cuts[2 * k : 2 * k + 3]
            out[open_[k]] = digests[i:middle], digests[middle:j]
        open_ = open_[~solved]
        pair = sketches([a[i] for i in open_], cells[open_]), sketches([b[i] for i in open_], cells[open_])
        cells *= 2
    return out


def likenesses(a: list[np.ndarray], b: list[np.ndarray], apart: list[tuple[np.ndarray, np.ndarray]]) -> list[float]:
    """Share of passages that the texts of each pair have in common; two texts without passages are alike."""
    return [1 - (len(i) + len(j)) / max(len(x) + len(y), 1) for x, y, (i, j) in zip(a, b, apart, strict=True)]


def _lists(digests: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, digests)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(digests).view(np.int64)))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its edited version and the next text; rows come in order, `extra` ones only as next texts."""
    last = None
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            pairs = []
            for this in zip(batch["doc_id"].to_pylist(), batch["part"].to_pylist(), batch["extra"].to_pylist(),
                            batch["text"].to_pylist(), passages(batch["text"]), strict=True):
                if last is not None and last[1] == this[1]:
                    pairs.append((last, this))
                last = None if this[2] else this
            if not pairs:
                continue
            texts = [a[3] for a, _ in pairs]
            edited = [text[: len(text) - len(text) // 4] + b[3][: len(text) // 4] for text, (_, b) in zip(texts, pairs, strict=True)]
            own, after = [a[4] for a, _ in pairs], [b[4] for _, b in pairs]
            new = list(passages(pa.array(edited, pa.string())))
            stored, changed = sketches(own), sketches(new)
            from_edited, from_next = unshared(own, new, (stored, changed)), unshared(own, after, (stored, sketches(after)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([a[0] for a, _ in pairs], pa.int64()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                "fingerprint": pa.array(stored.texts()),
                "edited_fingerprint": pa.array(changed.texts()),
                "near_edited": pa.array(likenesses(own, new, from_edited)),
                "near_next": pa.array(likenesses(own, after, from_next)),
                "not_in_edited": _lists([x for x, _ in from_edited]),
                "only_in_edited": _lists([y for _, y in from_edited]),
                "not_in_next": _lists([x for x, _ in from_next]),
                "only_in_next": _lists([y for _, y in from_next]),
            })


def _range(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are no larger than the value, looked up in two steps so that many bounds cost little."""
    step = math.isqrt(len(bounds)) + 1
    blocks = [bounds[at: at + step] for at in range(0, len(bounds), step)]

    def count(among: Column) -> Column:
        return F.size(F.filter(among, lambda b: b <= value))
    full = count(F.from_json(F.lit(json.dumps([block[0] for block in blocks])), "array<bigint>")) - 1
    last = F.get(F.from_json(F.lit(json.dumps(blocks)), "array<array<bigint>>"), full)
    return F.when(full < 0, 0).otherwise(full * step + count(last))


def version_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version of it whose last quarter is the start of the next document's.

    The next document is the one with the next larger `doc_id` (the first, after the last); rows that repeat an id follow
    each other by text, and a row without one comes first. Returns per row `doc_id`, `n_chars`, `edited_sha256`,
    `fingerprint`, `edited_fingerprint`, and the likeness (0 to 1) to the edited version and to the next document; and the
    digests of the passages that only the document (`not_in_edited`, `not_in_next`) or only the other text
    (`only_in_edited`, `only_in_next`) has. Null texts count as empty; two texts without words are alike.

    Ranges of ids, of about RANGE_BYTES of text or less, go to tasks that read them in order. Each range also gets the first document of the one after it.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    bounds = sorted(set(rows.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)))
    rows = rows.withColumn("part", _range(F.coalesce("doc_id", F.lit(-(1 << 63))), [int(b) for b in bounds]))
    first = rows.groupBy("part").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    # One number per range, so a single task can order them.
    used = rows.select("part").distinct().select(F.col("part").alias("after"), F.coalesce(
        F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy())).alias("before"))
    extra = first.join(used, F.col("part") == F.col("after")).select("first.*", F.col("before").alias("part"), F.lit(True).alias("extra"))
    rows = rows.withColumn("extra", F.lit(False)).unionByName(extra)
    return (rows.repartition(parts // 2, "part").sortWithinPartitions("part", "extra", "doc_id", "text")
            .mapInArrow(_compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double, not_in_edited array<bigint>, "
                                  "only_in_edited array<bigint>, not_in_next array<bigint>, only_in_next array<bigint>"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited version and to the next document."""
    return version_fingerprints(read_table(spark, folder, "documents"))
