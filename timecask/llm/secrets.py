"""Secrets in source and configuration text, found by reading its assignments.

Fixed patterns catch the common forms. Beyond them, a lexer reads a text as pairs of a name and a value: the name can stand
alone, in quotes, in a subscript or before a type (`name = ...`, `"name": ...`, `conf["name"] = ...`, `name: str = ...`), and the
value can be a string with escapes, several joined strings, a bare word, another name (`$NAME` and `${NAME}` too) or a
call, which has no literal. A name that is assigned another name takes over that one's literal, and each literal scores by
the most sensitive name it reaches.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.plans.tables import read_table

#: The fixed kinds in their order, each with its pattern and the least length of its last group or match.
FIXED = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
ORDER = [*FIXED, "literal"]

#: A name with its operator. Repeats give nothing back, which keeps names and literals of any length cheap.
_TARGET = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?\]?[ \t]*+(?::[ \t]*+[A-Za-z_][\w.\[\]]*+[ \t]*+=[ \t]*+(?=["'])|:=|=>|=(?!=)|:(?!:))[ \t]*+""", re.A)
_STRING = re.compile(r'''[rbfuRBFU]{0,2}(?:"""((?:[^"\\]|\\.|"(?!""))*+)"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`)''', re.S)
_JOIN = re.compile(r"[ \t]*+(?:\+[ \t\n]*+|\\\n[ \t]*+)?")
_BARE = re.compile(r"""[^\s"',;()]++""")
_REFERENCE = re.compile(r"\$\{?([\w.-]++)\}?", re.A)
_WORDS = re.compile(r"[A-Z]++(?![a-z])|[A-Z]?[a-z]++")

#: What a word of a name says about its value.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
             "credential": 0.9, "private": 0.7, "auth": 0.6, "key": 0.5, "salt": 0.5, "signature": 0.5}
#: Words that count at the end of a longer one as well, as in `dbpassword`.
ENDINGS = ("password", "passwd", "passphrase", "secret", "token", "apikey", "credential")
#: Least product of name and literal score that marks a secret.
THRESHOLD = 0.45


def name_score(name: str) -> float:
    """How sensitive a variable's name is by its whole words, from 0 to 1."""
    words = [word.lower().removesuffix("s") if len(word) > 4 else word.lower() for word in _WORDS.findall(name)]
    words += [a + b for a, b in zip(words, words[1:], strict=False)]
    return max((SENSITIVE.get(word, max((SENSITIVE[end] for end in ENDINGS if word.endswith(end)), default=0.0)) for word in words), default=0.0)


def literal_score(text: str) -> float:
    """How much a literal looks like a secret: long enough, in one piece and varied; half as much for plain words."""
    if len(text) < 8 or any(c.isspace() for c in text):
        return 0.0
    entropy = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
    plain = text.replace("-", "").replace("_", "").replace(".", "")
    return min(1.0, entropy / 3.5) * (0.5 if plain.isalpha() and (plain.islower() or plain.isupper() or plain.istitle()) else 1.0)


@dataclass
class Pair:
    """A name and what it is assigned: the span of a literal and its text, or the name it refers to."""

    name: str
    start: int
    end: int
    literal: str
    refers: str | None = None


def _value(text: str, name: str, at: int) -> tuple[Pair | None, int]:
    """The value that starts at a place, and where it ends."""
    found = _STRING.match(text, at)
    if found:
        start, parts = found.start(found.lastindex), []
        while found:
            parts.append(found[found.lastindex])
            end, at = found.end(found.lastindex), found.end()
            found = _STRING.match(text, _JOIN.match(text, at).end())
        return Pair(name, start, end, "".join(parts)), at
    found = _BARE.match(text, at)
    if not found:
        return None, at
    if text.startswith("(", found.end()):  # of a call
        return None, found.end()
    named = _REFERENCE.fullmatch(found[0])
    return Pair(name, *found.span(), found[0], named[1] if named else found[0]), found.end()


def assignments(text: str) -> list[Pair]:
    """All pairs of a name and a value in text order."""
    pairs, target = [], _TARGET.search(text)
    while target:
        pair, at = _value(text, target[1], target.end())
        if pair:
            pairs.append(pair)
        target = _TARGET.search(text, at)
    return pairs


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, in text order.

    A name stands for what it was assigned last before its use or, if it is only assigned later, for the first of these.
    """
    pairs = assignments(text)
    first: dict[str, int] = {}
    for i, pair in enumerate(pairs):
        first.setdefault(pair.name, i)
    last: dict[str, int] = {}
    source = []  # the pair that a pair takes its literal from; itself, if it has one
    for i, pair in enumerate(pairs):
        source.append(i if pair.refers is None else last.get(pair.refers, first.get(pair.refers, i)))
        last[pair.name] = i
    origin: list[int | None] = [None] * len(pairs)
    scores = [0.0] * len(pairs)
    for i, pair in enumerate(pairs):
        path, at = {}, i
        while origin[at] is None and at not in path and source[at] != at:
            path[at] = None
            at = source[at]
        end = at if origin[at] is None else origin[at]  # names that only stand for each other end at one of them
        for k in (*path, at):
            origin[k] = end
        scores[end] = max(scores[end], name_score(pair.name))
    return [(pair.start, pair.end) for pair, score in zip(pairs, scores, strict=True) if score and score * literal_score(pair.literal) >= THRESHOLD]


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind): those of the fixed kinds, and literals that none of them touches."""
    spans = []
    marked = "=" in text or ":" in text
    for kind, (pattern, least) in FIXED.items():
        if kind != "assign" or marked:
            spans += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[m.lastindex or 0]) >= least]
    if marked:
        taken = sorted(s[:2] for s in spans)
        starts, reached = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
        for start, end in assigned_secrets(text):
            before = bisect_left(starts, end)  # fixed spans that start before this one ends
            if not before or reached[before - 1] <= start:
                spans.append((start, end, "literal"))
    return sorted(spans, key=lambda s: (s[0], ORDER.index(s[2])))


def _scan() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [secret_spans(text.as_py() or "") for text in batch["text"]]
            spans = pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in row] for row in found],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))
            base = [",".join(f"{k}:{a}:{b}" for a, b, k in row if k != "literal") for row in found]
            digest = [hashlib.sha256(text.encode()).hexdigest() for text in base]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], spans, pa.array(digest, pa.string())], ["doc_id", "secrets", "base_sha256"])
    return run


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets of every whole text.

    Returns per row of `docs`: `doc_id`, `secrets` (an array of start, end and kind; code points, end exclusive, by start)
    and `base_sha256`, a digest of the fixed kinds' spans. Null and empty texts have none, repeated rows have equal ones, and an
    empty table gives no rows. Other columns are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan(), "doc_id bigint, secrets array<struct<start:int,end:int,kind:string>>, base_sha256 string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each fixed kind in every document, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in FIXED]
    written = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return found.select("doc_id", *counts, "base_sha256", F.array_join(written, ",").alias("spans"))
