"""Words of whole Arrow batches of texts as 64-bit hashes, computed on the UTF-8 bytes without a string per word.

A word is a run of bytes that are not separators. Its hash is a polynomial over random byte codes modulo 2**64, read
off a running sum, so that one pass over the bytes serves every word. ASCII capitals share the code of their small
letters. Separators are ASCII, so words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about this many bytes (one longer text is one piece), which bounds the memory used.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but letters and digits separates; bytes of other alphabets belong to words.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, byte bounds of its texts, bytes) for runs of rows; a null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def hash_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray,
               longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts that lie between `bounds` in `data`, or its first `longest` bytes.

    Returns the hashes in text order, the word bounds of each text (text i holds words bounds[i]:bounds[i+1]), and the
    byte at which each word starts.
    """
    size = len(data)
    if size == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), np.zeros(0, np.int64)
    inside = ~separators[data]
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:size]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:size]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if longest:
        end = np.minimum(end, start + longest)
    up, down = _powers(max(CHUNK_BYTES, 1 << (size - 1).bit_length()))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:size], out=total[1:])
    return mix((total[end] - total[start]) * down[start]), np.searchsorted(start, bounds), start


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of `width` words; a shorter text is one run, a wordless one none."""
    for _, bounds, data in text_chunks(texts):
        words, at, _ = hash_words(data, bounds, SPACES)
        if len(words) == 0:
            yield from (words for _ in range(len(at) - 1))
            continue
        runs = words.copy()
        for k in range(1, width):
            runs[:-k] = runs[:-k] * np.uint64(_BASE) + words[k:]
        runs = mix(runs)
        for first, last in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if last - first >= width:
                yield distinct(runs[first : last - width + 1])
            elif last > first:
                short = np.full(1, last - first, np.uint64)
                for k in range(first, last):
                    short = mix(short * np.uint64(_BASE) + words[k : k + 1])
                yield short
            else:
                yield words[:0]
