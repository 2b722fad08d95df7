"""Sampled SentencePiece segmentations that are the same in every run, and their lossless decoding.

All ways to cut a word into pieces form a lattice. A forward pass adds up the weight of every way to reach each position;
a backward pass then draws the last piece in proportion to it, the one before, and so on, which samples whole
segmentations with exactly their probability. Draws are hashes of the row's key and the place in its text.

The passes run over all distinct words of a run of texts at once. No piece crosses from a word to a space after it, so
words can be cut apart first. Bytes without a piece of their own use the byte pieces, so that decoding restores any text.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.llm.words import mix
from timecask.plans.tables import read_table

#: Sums of chances shrink along a word; they are scaled up again after as many bytes, or the longest piece's if it has more.
SCALED_BYTES = 48
#: Texts are segmented in runs of about this many bytes.
RUN_BYTES = 1 << 19
#: Weight of a byte piece; that of the piece of rank r is 1 / (r + RANK_SHIFT), after Zipf's law.
BYTE_WEIGHT, RANK_SHIFT = 1e-4, 10.0
#: Pieces of a length are looked up in buckets by this many bits of their hash; most hold one piece or none.
BUCKET_BITS = 17
#: Chances are whole numbers of this unit, so that a draw does not depend on the other texts of its run.
CHANCE_UNIT = 1 << 30

_WORD = re.compile(rb"\n| *+[^ \n]++| ++")
_BASE, _INVERSE = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)
_FACTOR, _SHIFT = 0x9E3779B97F4A7C15, np.uint64(64 - BUCKET_BITS)


class PieceLattice:
    """Samples segmentations of texts into the pieces of a SentencePiece model."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.texts: list[bytes] = [b""] * model.vocab_size()
        by_length: dict[int, list[tuple[int, int]]] = {}
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(model.vocab_size()):
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[3:5], 16)
                self.byte_ids[byte], self.texts[i] = i, bytes([byte])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.texts[i] = model.id_to_piece(i).replace("▁", " ").encode()
                by_length.setdefault(len(self.texts[i]), []).append((self._hash(self.texts[i]), i))
        first = min(i for pieces in by_length.values() for _, i in pieces)
        self.longest = max(by_length)
        self.tables = {}
        for length, pieces in by_length.items():
            pieces.sort()
            ids = np.array([i for _, i in pieces], np.int32)
            keys = np.array([h for h, _ in pieces], np.uint64)
            bounds = np.searchsorted(keys >> _SHIFT, np.arange((1 << BUCKET_BITS) + 1, dtype=np.uint64)).astype(np.int32)
            self.tables[length] = bounds[:-1], np.diff(bounds).astype(np.int8), keys, ids, 1 / (ids - first + RANK_SHIFT)

    @staticmethod
    def _hash(text: bytes) -> int:
        return _FACTOR * sum((b + 1) * pow(_BASE, k, 1 << 64) for k, b in enumerate(text)) % (1 << 64)

    def _lattice(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ways to end a piece at each position of words laid end to end, in order of position.

        Returns for every way the sum of the chances before it, its piece's length and id; and the number of the first way
        of each position.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        place = np.arange(len(data)) - np.repeat(ends - sizes, sizes)  # of a byte in its word
        room = np.repeat(sizes, sizes) - place  # bytes from here to the end of the word
        power, inverse = np.full(len(data), _BASE, np.uint64), np.full(len(data), _INVERSE, np.uint64)
        power[:1], inverse[:1] = _FACTOR, 1
        power, inverse = np.cumprod(power), np.cumprod(inverse)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power)])
        at = np.arange(len(data))
        start, length, ids, weight = [at], [np.ones(len(at), np.int64)], [self.byte_ids[data]], [np.full(len(at), BYTE_WEIGHT)]
        for size in range(1, self.longest + 1):
            at = at[room[at] >= size]
            if size in self.tables and len(at):
                bounds, filled, keys, piece, own = self.tables[size]
                key = (total[at + size] - total[at]) * inverse[at]
                bucket = (key >> _SHIFT).astype(np.int64)
                rest, step, hits = np.flatnonzero(filled[bucket]), 0, []
                while len(rest):  # compare with the first piece of each bucket, then the second, ...
                    found = bounds[bucket[rest]] + step
                    hit = keys[found] == key[rest]
                    hits.append((at[rest[hit]], found[hit]))
                    rest, step = rest[~hit], step + 1
                    rest = rest[filled[bucket[rest]] > step]
                if hits:
                    from_, found = map(np.concatenate, zip(*hits, strict=True))
                    start.append(from_)
                    length.append(np.full(len(found), size))
                    ids.append(piece[found])
                    weight.append(own[found])
        start, length, ids, weight = map(np.concatenate, (start, length, ids, weight))
        by_end = np.argsort(start + length, kind="stable")  # merges one sorted run for each length
        start, length, ids, weight = start[by_end], length[by_end], ids[by_end], weight[by_end]
        end, steps = start + length, (place[start] + length).astype(np.min_scalar_type(sizes.max()))  # small types sort faster
        order = np.argsort(steps, kind="stable")
        from_, to, own = start[order], end[order], weight[order]
        reach = np.zeros(len(data) + 1)
        first, ways = place[from_] == 0, np.empty(len(order))
        cuts = np.concatenate([[0], np.cumsum(np.bincount(steps)[1:])])
        scaled, every = 0, max(SCALED_BYTES, self.longest)
        for step, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), 1):  # all positions equally far into their words at once
            ways[i:j] = np.where(first[i:j], 1.0, reach[from_[i:j]]) * own[i:j]
            new = np.flatnonzero(np.concatenate([[True], to[i + 1 : j] != to[i : j - 1]]))
            reach[to[i + new]] = np.add.reduceat(ways[i:j], new)
            if step % every == 0:  # later pieces start at the last `longest` positions, so only these are scaled
                ways[scaled:j] /= reach[to[scaled:j]]
                scaled, here = j, to[i + new]
                reach[here[:, None] - np.arange(self.longest)] /= reach[here][:, None]
        ways[scaled:] /= reach[to[scaled:]]
        chances = np.empty(len(order), np.int64)
        chances[order] = ways * CHANCE_UNIT + 1
        return np.concatenate([[0], np.cumsum(chances)]), length, ids, np.concatenate([[0], np.cumsum(np.bincount(end, minlength=len(data) + 1))])

    def sample(self, texts: list[bytes], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of every UTF-8 text, drawn by its 64-bit key. Like the model, puts a space before the text."""
        split = [_WORD.findall(b" " + text) if text else [] for text in texts]
        words = list(dict.fromkeys(chain.from_iterable(split)))
        if not words:
            return [np.zeros(0, np.int32) for _ in texts]
        sums, lengths, ids, ways = self._lattice(words)
        below = sums[ways]
        number = dict(zip(words, range(len(words)), strict=True))
        counts = np.array([len(row) for row in split])
        word = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        at, left = np.cumsum(sizes)[word], sizes[word]
        place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        draw = mix(np.repeat(keys.astype(np.uint64), counts) ^ mix(place.astype(np.uint64)))
        live, owner, drawn = np.arange(len(word)), [], []
        while len(live):
            draw = mix(draw + np.uint64(_BASE))
            chance = (draw >> np.uint64(11)).astype(float) / float(1 << 53)
            goal = below[at] + (chance * (below[at + 1] - below[at])).astype(np.int64)
            way = ways[at + 1] - 1  # the longest piece, mostly the likeliest
            back = np.flatnonzero(sums[way] > goal)
            while len(back):
                way[back] -= 1
                back = back[sums[way[back]] > goal[back]]
            length = lengths[way]
            owner.append(live)
            drawn.append(ids[way])
            at, left = at - length, left - length
            more = left > 0
            live, at, left, draw = live[more], at[more], left[more], draw[more]
        step = np.repeat(np.arange(len(owner)), [len(o) for o in owner])
        owner, drawn = np.concatenate(owner), np.concatenate(drawn)
        drawn = drawn[np.lexsort((-step, owner))]  # pieces were drawn from the last to the first
        pieces = np.bincount(owner, minlength=len(word))
        cuts = np.concatenate([[0], np.cumsum(pieces)])[np.concatenate([[0], np.cumsum(counts)])]
        return [drawn[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of a segmentation."""
        return b"".join([self.texts[i] for i in ids])[1:]


@lru_cache(maxsize=2)
def lattice(model_file: str) -> PieceLattice:
    return PieceLattice(model_file)


def _encode(model_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice(model_file)
        for whole in batches:
            first = 0
            sizes = np.cumsum([len(t or b"") for t in whole["text"].cast(pa.binary()).to_pylist()])
            while first < whole.num_rows:
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + RUN_BYTES, "right")))
                batch = whole.slice(first, last - first)
                texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
                ids = model.sample(texts, batch["key"].to_numpy())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pieces], ["doc_id", "pieces"])
                first = last
    return run


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """Draw one segmentation of every whole text.

    Returns per row of `docs`: `doc_id` and `pieces`, the ids in text order. The draw depends on the id, the seed and the
    text alone, so rows that repeat all three get the same one. Null and empty texts have no pieces. Other columns are not read.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    return rows.mapInArrow(_encode(model_file), "doc_id bigint, pieces array<int>")


def decode_pieces(segmented: DataFrame, model_file: str) -> DataFrame:
    """The texts of segmentations: `doc_id`, `n_pieces`, `pieces_crc32` (of the little-endian 32-bit ids) and `text`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice(model_file)
        for batch in batches:
            rows = [np.asarray(row.values.to_numpy(), "<i4") for row in batch["pieces"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(r) for r in rows], pa.int64()), pa.array([zlib.crc32(r.tobytes()) for r in rows], pa.int64()),
                 pa.array([model.decode(r.tolist()).decode() for r in rows], pa.string())], ["doc_id", "n_pieces", "pieces_crc32", "text"])
    return segmented.mapInArrow(run, "doc_id bigint, n_pieces bigint, pieces_crc32 bigint, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document by the piece model in TOKENIZER_DIR, summed up, with a digest of its decoding."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(sample_pieces(read_table(spark, folder, "documents"), model_file), model_file)
    return decoded.select("doc_id", "n_pieces", "pieces_crc32", F.sha2("text", 256).alias("decoded_sha256"))
