"""Toxicity scores from logistic regression over hashed word n-grams, trained by FTRL-proximal.

A text is the set of its words, their beginnings (which inflected forms share), pairs of adjacent words and pairs with
one word between, each hashed to a coordinate.
Every coordinate has its own learning rate, and the L1 term holds uninformative ones at exactly zero, so that the few
weights left are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.llm.labelled import held_out, kept_with_score, score_texts, training_sample
from timecask.llm.words import PUNCTUATION, distinct, hash_words, mix, text_chunks
from timecask.plans.tables import read_table

COORDINATES = 1 << 20
#: Length of a word's beginning.
STEM_BYTES = 7
#: Passes that select coordinates, and that fit those selected.
EPOCHS, REFIT_EPOCHS = 3, 15
#: FTRL-proximal: learning rate, its smoothing, L1 and L2.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 0.1
#: Log-odds of a text when there was nothing to learn from.
UNTRAINED = -6.0


def text_coordinates(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (texts, text numbers, coordinates) for runs of texts; coordinates can repeat within a text."""
    for _, bounds, data in text_chunks(texts):
        words, at, _ = hash_words(data, bounds, PUNCTUATION)
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        stems, _, _ = hash_words(data, bounds, PUNCTUATION, STEM_BYTES)
        found, owner = [words, mix(stems)], [text, text]
        for gap in (1, 2):
            inside = text[gap:] == text[:-gap]
            found.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[inside])
            owner.append(text[gap:][inside])
        yield len(at) - 1, np.concatenate(owner), (np.concatenate(found) % np.uint64(COORDINATES)).astype(np.int64)


def _distinct_coordinates(texts: pa.Array) -> Iterator[np.ndarray]:
    for count, text, coordinate in text_coordinates(texts):
        both = distinct(text * COORDINATES + coordinate)
        cuts = np.searchsorted(both, np.arange(count + 1) * COORDINATES)
        yield from (both[i:j] % COORDINATES for i, j in zip(cuts[:-1], cuts[1:], strict=True))


def _ftrl(examples: list[np.ndarray], labels: list[int], epochs: int, l1: float) -> np.ndarray:
    """Weights after passes over the examples in the order given; the last coordinate is the bias, free of L1."""
    z, n = np.zeros(COORDINATES + 1), np.zeros(COORDINATES + 1)
    held = np.full(COORDINATES + 1, l1)
    held[-1] = 0

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - held[i], 0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for _ in range(epochs):
        for x, label in zip(examples, labels, strict=True):
            w = weights(x)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[x] += g - (np.sqrt(n[x] + g * g) - np.sqrt(n[x])) / ALPHA * w
            n[x] += g * g
    return weights(slice(None))


def fit_ftrl(examples: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, float]:
    """Weights of all coordinates and the bias.

    The first passes select coordinates by L1, which also shrinks their weights; the later ones fit the selected alone,
    without L1.
    """
    examples = [np.append(x, COORDINATES) for x in examples]
    used = _ftrl(examples, labels, EPOCHS, L1) != 0
    used[-1] = True
    w = _ftrl([x[used[x]] for x in examples], labels, REFIT_EPOCHS, 0.0)
    return w[:-1], float(w[-1])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        examples += [x.astype(np.int32) for x in _distinct_coordinates(batch["text"])]
        labels += batch["label"].to_pylist()
    if 0 < sum(labels) < len(labels):
        order = np.random.default_rng(0).permutation(len(labels))
        w, bias = fit_ftrl([examples[i] for i in order], [labels[i] for i in order])
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, COORDINATES)), pa.array(np.append(w[at], bias))], ["at", "weight"])


def _score(at: np.ndarray, weight: np.ndarray, bias: float,
           keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(COORDINATES)
        weights[at] = weight
        for batch in batches:
            odds = []
            for count, text, coordinate in text_coordinates(batch["text"]):
                used = weights[coordinate] != 0
                both = distinct(text[used] * COORDINATES + coordinate[used])
                odds.append(np.bincount(both // COORDINATES, weights[both % COORDINATES], count) + bias)
            odds = np.clip(np.concatenate(odds) if odds else np.zeros(0), -30, 30)
            yield kept_with_score(batch, keep, 1 / (1 + np.exp(-odds)))
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score every document's whole text for toxicity.

    `labels` has `doc_id` and `toxic` (0 or 1); the model learns from a bounded sample of it that leaves out the held-out
    fifth of the ids. Returns per row of `docs`: `doc_id`, `held_out`, `score` (0 to 1), `predicted` (1 from 0.5 on)
    and the columns named in `keep`.
    Null, empty and wordless texts get the score of the bias alone. Without labels of both kinds every score is near 0.
    Rows that repeat an id are scored one by one. Other columns are not read.
    """
    # One task learns from the bounded sample; each step depends on the one before.
    model = training_sample(docs, labels, "toxic").coalesce(1).mapInArrow(_train, "at bigint, weight double").toPandas()
    bias = model["weight"].iloc[-1] if len(model) else UNTRAINED
    at, weight = model["at"].to_numpy()[:-1], model["weight"].to_numpy()[:-1]
    scored = score_texts(docs, keep, _score(at, weight, float(bias), ["doc_id", *keep]))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), *keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels table."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
