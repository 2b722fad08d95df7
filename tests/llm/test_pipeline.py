"""The corpus pipeline from end to end on a small corpus made up for the test, with invented personal data."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(500)]
    kinds, texts = {}, {}
    for i in range(900):
        kinds[i] = ("good", "good", "toxic", "poor")[i % 4]
        text = draw.choices(words, k=70)
        if kinds[i] == "toxic":
            text[::9] = ["vile"] * len(text[::9])
        texts[i] = " ".join(text) + (" !!! ###" * 25 if kinds[i] == "poor" else "")
    for i in range(0, 80, 4):  # near copies of good documents, each with one word more and an address
        texts[1000 + i] = f"{texts[i]} write"
        texts[i + 1] += f" mail jo{i}@mail.example.org now"
    return kinds, texts


def test_each_stage_decides_on_what_the_one_before_kept(spark, corpus, scratch):
    kinds, texts = corpus
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    rows += [rows[4], (None, texts[8], "en", "s", 1), (None, texts[9] + " more", "en", "s", 1)]  # a repeated row, and copies without an id
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(k != "poor"), int(k == "toxic")) for i, k in kinds.items()]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.select("doc_id").distinct().collect())
    copies, good = [i for i in texts if i >= 1000], [i for i, k in kinds.items() if k == "good"]
    assert set(kept["toxicity"]) == {-1, *copies, *(i for i, k in kinds.items() if k != "toxic")}
    assert set(kept["quality"]) == {-1, *copies, *good}
    assert kept["near_duplicates"] == kept["personal_data"] == kept["packing"] == good
    assert spark.read.parquet(f"{scratch}/near_duplicates").count() == len(good)
    clean = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{scratch}/personal_data").collect()}
    assert clean == {i: texts[i].replace(f"jo{i - 1}@mail.example.org", "[email]") for i in good}

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    lengths = sorted((len(encode(t, add_special_tokens=False).ids) + 1 for t in clean.values()), reverse=True)
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r["length"] for r in packed), reverse=True) == lengths
    room: list[int] = []  # best-fit decreasing, one document after the other
    for n in lengths:
        best = min((k for k in range(len(room)) if room[k] >= n), key=lambda k: room[k], default=None)
        if best is None:
            room.append(2048 - n)
        else:
            room[best] -= n
    assert len({r["sequence_id"] for r in packed}) == len(room)
