"""Packing of tokenized documents into training sequences by best-fit decreasing over the whole corpus.

Lengths are whole numbers up to the sequence length, so best fit needs only the number of pieces of each length. The
plan is made from that histogram: lengths from the longest down, each piece going to the fullest sequence that still has
room, found by a segment tree over the remaining capacities; pieces and sequences that are alike are placed together.
The plan's size depends on the sequence length, not on the corpus. Spark then looks up the place of every piece.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timecask.llm.numbering import number_rows
from timecask.plans.tables import read_table, write_and_read

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 0
#: Words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000

_PUNCTUATION = string.punctuation.encode()
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words.

    The tokenizer lower-cases, and never joins what white space parts or letters with punctuation. So a text is cut at
    spaces, and a word that ends in punctuation is looked up as its letters and its end. Texts that may hold a special
    token are encoded whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[bytes, bytes] = {b"": b""}

    def _whole(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode words of letters only, many at a time; each ends with a token that ends a word."""
        for at in range(0, len(words), 100):
            part = words[at : at + 100]
            ids = np.array(self.tokenizer.encode(b" ".join(part).decode(), add_special_tokens=False).ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            data = ids.tobytes()
            if len(ends) == len(part):
                self.known.update(zip(part, (data[i:j] for i, j in zip([0, *ends], ends)), strict=False))
            else:
                self.known.update((word, self._whole(word)) for word in part)

    def _learn(self, words: set[bytes]) -> None:
        known, letters, joined = self.known, set(), []
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            # In lower case a letter can end in a combining mark, which the tokenizer joins with punctuation.
            if stem.isalpha() or stem.decode().lower().isalpha():
                if stem not in known:
                    letters.add(stem)
                if len(stem) < len(word):
                    joined.append((word, stem, word[len(stem) :]))
            else:
                known[word] = self._whole(word)
        self._learn_letters(list(letters))
        for word, stem, end in joined:
            if end not in known:
                known[end] = self._whole(end)
            known[word] = known[stem] + known[end]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The little-endian 32-bit ids of each UTF-8 text."""
        if len(self.known) > CACHED_WORDS:
            self.known = {b"": b""}
        split = [None if b"<|" in (text or b"") else (text or b"").lower().replace(b"\n", b" ").split(b" ") for text in texts]
        self._learn({word for words in split if words for word in words}.difference(self.known))
        known = self.known
        return [self._whole(text) if words is None else b"".join([known[word] for word in words])
                for text, words in zip(texts, split, strict=True)]


def _cut(tokenizer_file: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
        encode, end = _encoders[tokenizer_file].encode, np.array([END_ID], "<u4").tobytes()
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(first, 500), []
                for row, ids in enumerate(encode(batch.column(1).cast(pa.binary()).to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                row, piece, start, length, crc = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


class CapacityTree:
    """A segment tree over remaining capacities that tells the least one in use that is large enough."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = np.zeros(2 * self.leaves, bool)

    def mark(self, capacity: int, used: bool) -> None:
        node = self.leaves + capacity
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        node = self.leaves + length
        if self.used[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_packing(pieces_of_length: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for pieces given by the number of each length.

    Returns rows (length, first piece, pieces, first sequence, offset), sorted: of the pieces of that length, numbered
    from 0, the stated run goes one each to consecutive sequences at that offset.
    """
    tree, open_runs, sequences, plan = CapacityTree(capacity), {}, 0, []

    def release(room: int, first: int, count: int) -> None:
        if count and room:
            open_runs.setdefault(room, []).append((first, count))
            tree.mark(room, True)

    for length in sorted(pieces_of_length, reverse=True):
        done, pieces = 0, pieces_of_length[length]
        while done < pieces:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, sequences, pieces
            else:
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    tree.mark(room, False)
            each = room // length
            taken = min(count, -(-(pieces - done) // each))
            placed = min(pieces - done, taken * each)
            last = placed - (taken - 1) * each
            for layer in range(each if taken > 1 else last):
                run = taken if layer < last else taken - 1
                plan.append((length, done, run, first, capacity - room + layer * length))
                done += run
            if first == sequences:
                sequences += taken
            else:
                release(room, first + taken, count - taken)
            release(room - each * length, first, taken - 1)
            release(room - last * length, first + taken - 1, 1)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _place(plan: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = int(plan[:, 1].max(initial=0) + plan[:, 2].max(initial=0)) + 1
        starts = plan[:, 0] * reach + plan[:, 1]
        for batch in batches:
            number = batch["number"].to_numpy()
            row = plan[np.searchsorted(starts, batch["length"].to_numpy() * reach + number, "right") - 1]
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(row[:, 3] + number - row[:, 1]), pa.array(row[:, 4])],
                                             [*kept.schema.names, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document into sequences of at most `capacity` tokens.

    A document is its token ids and a final END_ID; a null or empty text has only that one. Only documents longer than a
    sequence are cut, into pieces of `capacity` tokens and a rest. Returns a row per piece: `doc_id`, `piece`, `start`
    (tokens of the document before it), `length`, `ids_crc32` (of its little-endian 32-bit ids), `sequence_id` and
    `offset`, the place there. Sequences have no gaps. Rows that repeat an id or lack one are packed like others. Only
    the columns doc_id and text are read. An empty table gives no rows.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    pieces = write_and_read(docs.sparkSession, texts.mapInArrow(_cut(tokenizer_file, capacity), schema), "pieces")
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # `capacity` rows at most
    numbered = number_rows(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number")
    return numbered.mapInArrow(_place(plan_packing(lengths, capacity)), f"{schema}, sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the word tokenizer in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
