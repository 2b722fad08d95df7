"""Quality scores of documents from pairwise preferences (Bradley-Terry).

A good document should score above a bad one. The score is a sum over statistics of the text, each cut into ranges, and
its weights minimise the logistic loss on the differences between the two documents of each preference pair. The cut
between kept and rejected documents is a quantile of the scores: as large a share lies above it as is labelled good.
Ranges, weights and cut come from all labelled documents; only sums and quantiles over them reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from timecask.llm.labelled import held_out, kept_with_score, score_texts, training_labels
from timecask.llm.numbering import number_rows
from timecask.llm.words import PUNCTUATION, SPACES, distinct, hash_words, mix, text_chunks
from timecask.plans.tables import read_table, write_and_read

#: Preference pairs of each document of the more frequent label; the others take part in at least as many.
PARTNERS = 4
#: Where the ranges of a statistic end, as quantiles over the labelled documents.
QUANTILES = sorted([*(k / 8 for k in range(1, 8)), 0.02, 0.05, 0.95, 0.98])
#: Statistics and scores count in steps of 1 / STEPS, which bounds their distinct values and so the work for a quantile.
STEPS = 4096
NEWTON_STEPS = 12
#: Score at the cut.
CUT_SCORE = 0.3

STATISTICS = ["bytes", "words", "word_bytes", "capitals", "symbols", "digits", "stops", "lines", "line_repeats",
              "word_variety", "word_repeats", "run_repeats", "common_word"]

_LINE_ENDS = np.zeros(256, bool)
_LINE_ENDS[[0x0A, 0x0D]] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[0x41:0x5B] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[0x30:0x3A] = True
_STOPS = np.zeros(256, bool)
_STOPS[[0x21, 0x2C, 0x2E, 0x3F]] = True
_SYMBOLS = PUNCTUATION & ~SPACES & ~_STOPS


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text, in whole steps; shares lie in 0 to STEPS, and a null or empty text has zeros."""
    out = []
    for _, bounds, data in text_chunks(texts):
        rows = np.zeros((len(bounds) - 1, len(STATISTICS)))
        size = np.diff(bounds)

        def share(table: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(table[data])])
            return np.diff(total[bounds]) / np.maximum(size, 1)

        words, at, _ = hash_words(data, bounds, PUNCTUATION)
        lines, line_at, _ = hash_words(data, bounds, _LINE_ENDS)
        count = np.diff(at)
        rows[:, 0], rows[:, 1], rows[:, 2] = np.log1p(size), np.log1p(count), np.log1p(size / np.maximum(count, 1))
        for k, table in enumerate([_CAPITALS, _SYMBOLS, _DIGITS, _STOPS, _LINE_ENDS], 3):
            rows[:, k] = share(table)
        runs = words.copy()
        for k in range(1, 5):
            runs[:-k] = mix(runs[:-k] + words[k:])
        for i, (a, b, c, d) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), line_at[:-1].tolist(), line_at[1:].tolist(), strict=True)):
            if d - c > 1:
                rows[i, 8] = 1 - len(distinct(lines[c:d])) / (d - c)
            if b - a > 1:
                own = np.sort(words[a:b])
                first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
                rows[i, 9] = np.log(len(first) - 1) / np.log(b - a)
                rows[i, 10] = (words[a + 1 : b] == words[a : b - 1]).mean()
                rows[i, 12] = np.diff(first).max() / (b - a)
            if b - a > 5:
                rows[i, 11] = 1 - len(distinct(runs[a : b - 4])) / (b - a - 4)
        out.append(rows)
    return np.floor(np.concatenate(out) * STEPS).astype(np.int32) if out else np.zeros((0, len(STATISTICS)), np.int32)


class PreferenceModel:
    """Additive score over ranges of the statistics. `edges` has a row per quantile, `weights` one per step to the next range."""

    def __init__(self, edges: np.ndarray) -> None:
        self.edges = edges
        self.weights = np.zeros(edges.shape)
        self.cut = 0.0

    def ranges(self, statistics: np.ndarray) -> np.ndarray:
        """For every statistic, how many of its edges it exceeds."""
        return (statistics[:, None, :] > self.edges[None]).sum(axis=1, dtype=np.uint8)

    def above_cut(self, statistics: np.ndarray) -> np.ndarray:
        up_to = np.concatenate([np.zeros((1, len(STATISTICS))), np.cumsum(self.weights, axis=0)])
        return up_to[self.ranges(statistics), np.arange(len(STATISTICS))].sum(axis=1) - self.cut

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.above_cut(statistics) + np.log(CUT_SCORE / (1 - CUT_SCORE)), -30, 30)))


def _statistics(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch[name].to_numpy() for name in STATISTICS], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, text_statistics(batch["text"]).T)], ["doc_id", *STATISTICS])


def _place(model: PreferenceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = pa.array([row.tobytes() for row in model.ranges(_statistics(batch))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], ranges], ["doc_id", "label", "ranges"])
    return run


def _rank(model: PreferenceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(model.above_cut(_statistics(batch)) * STEPS))], ["score"])
    return run


def _slopes(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, the pairs and the sums of the loss's first and second derivatives over them."""
    def exceeded(ranges: pa.Array) -> np.ndarray:
        ranges = np.frombuffer(b"".join(ranges.to_pylist()), np.uint8).reshape(len(ranges), 1, -1)
        return (ranges > np.arange(len(QUANTILES))[None, :, None]).reshape(len(ranges), -1).astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, slope, curve = 0, np.zeros(weights.size), np.zeros((weights.size, weights.size))
        for batch in batches:
            apart = exceeded(batch["better"]) - exceeded(batch["worse"])
            p = 1 / (1 + np.exp(apart @ weights.ravel()))
            pairs += len(p)
            slope += apart.T @ p
            curve += (apart * (p * (1 - p))[:, None]).T @ apart
        yield pa.RecordBatch.from_arrays([pa.array([pairs]), pa.array([slope.tolist()]), pa.array([curve.ravel().tolist()])],
                                         ["pairs", "slope", "curve"])
    return run


def preference_pairs(placed: DataFrame, good: int, bad: int) -> DataFrame:
    """Pairs (`better`, `worse`) of the `ranges` of documents with label 1 and 0, of which there are `good` and `bad`.

    Every document takes part: each of the more frequent label in PARTNERS pairs, and the others share these evenly.
    """
    numbered = number_rows(placed, "label", ["doc_id", "ranges"], "number")
    many = int(good >= bad)
    sides = ["better", "worse"] if many else ["worse", "better"]
    partner = F.explode(F.sequence(F.col("number") * PARTNERS, F.col("number") * PARTNERS + PARTNERS - 1))
    more = numbered.filter(F.col("label") == many).select(F.col("ranges").alias(sides[0]), partner.alias("partner"))
    fewer = numbered.filter(F.col("label") != many).select(F.col("ranges").alias(sides[1]), F.col("number").alias("partner"))
    return more.withColumn("partner", F.col("partner") % min(good, bad)).join(fewer, "partner").select("better", "worse")


def learn_preferences(docs: DataFrame, labels: DataFrame) -> PreferenceModel | None:
    """The model from all labelled documents that are not held out; None unless both labels occur."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    schema = StructType([texts.schema["doc_id"]])
    for name in STATISTICS:
        schema.add(name, IntegerType())
    # Texts are measured before the join, so that it moves a few numbers per document.
    measured = write_and_read(spark, texts.mapInArrow(_measure, schema).join(training_labels(labels, "quality"), "doc_id"), "document_statistics")
    known = measured.agg(F.count("*").alias("rows"), F.sum("label").alias("good"),
                         *[F.percentile(name, QUANTILES).alias(name) for name in STATISTICS]).first()
    if not known["rows"] or not 0 < known["good"] < known["rows"]:
        return None
    model = PreferenceModel(np.array([known[name] for name in STATISTICS]).T)
    placed = measured.mapInArrow(_place(model), StructType([measured.schema["doc_id"]]).add("label", IntegerType()).add("ranges", BinaryType()))
    pairs = write_and_read(spark, preference_pairs(placed, known["good"], known["rows"] - known["good"]), "preference_pairs")
    for _ in range(NEWTON_STEPS):  # with an L2 term
        sums = pairs.mapInArrow(_slopes(model.weights), "pairs bigint, slope array<double>, curve array<double>").toPandas()
        count, slope, curve = sums["pairs"].sum(), np.sum(np.stack(sums["slope"]), axis=0), np.sum(np.stack(sums["curve"]), axis=0)
        size = len(slope)
        step = np.linalg.solve(curve.reshape(size, size) / count + 1e-3 * np.eye(size), slope / count - 1e-3 * model.weights.ravel())
        model.weights = model.weights + step.reshape(model.weights.shape)
        if np.abs(step).max() < 1e-4:
            break
    # Sums of rounded weights are exact, so that equal texts fall on the same side of the cut everywhere.
    model.weights = np.round(model.weights * 2**20) / 2**20
    ranked = measured.mapInArrow(_rank(model), "score double")
    model.cut = np.floor(ranked.agg(F.percentile("score", 1 - known["good"] / known["rows"])).first()[0]) / STEPS
    return model


def _score(model: PreferenceModel | None, keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(text_statistics(batch["text"])) if model else np.ones(batch.num_rows)
            yield kept_with_score(batch, keep, score)
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score every document's whole text for quality.

    `labels` has `doc_id` and `quality` (0 or 1); the model learns from all labelled documents but the held-out fifth of
    the ids. Returns per row of `docs`: `doc_id`, `held_out`, `score` (0 to 1), `predicted` (1 from
    CUT_SCORE on) and the columns named in `keep`. Null and empty texts have all statistics zero and are scored as such. Without labels of both kinds
    nothing is known against any document and every score is 1. Rows that repeat an id are scored one by one.
    """
    model = learn_preferences(docs, labels)
    scored = score_texts(docs, keep, _score(model, ["doc_id", *keep]))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"), *keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels table."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
