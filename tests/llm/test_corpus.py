"""Corpus operators on small tables made up for the tests, against plain Python. All personal data and secrets are invented."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from timecask.llm.fingerprints import Sketches, passages, version_fingerprints
from timecask.llm.packing import WordEncoder, pack_documents
from timecask.llm.personal_data import find_personal_data, redact
from timecask.llm.pieces import decode_pieces, lattice, sample_pieces
from timecask.llm.quality import PARTNERS, preference_pairs, quality_scores
from timecask.llm.secrets import assigned_secrets, find_secrets
from timecask.llm.sharding import assign_shards, rendezvous_shard
from timecask.llm.shingle_join import similar_groups
from timecask.llm.toxicity import toxicity_scores
from timecask.llm.vector_search import nearest_vectors

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts):
    """Documents with a column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw, out = random.Random(3), []
    for _ in range(30):
        words = draw.choices(WORDS, k=draw.choice([3, 5, 40, 200]))
        for _ in range(draw.choice([1, 1, 4])):
            copy = list(words)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            out.append(" ".join(copy))
    return list(enumerate([*out, out[0], None, "", " \n", "One\ttwo", "one TWO", "long " * 30_000]))


def test_similar_groups_match_all_pairs(spark, texts):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_packing_loses_no_token_and_leaves_no_gap(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = {i: [*Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}
    bins = defaultdict(list)
    for r in pack_documents(table(spark, texts), file, 256).collect():
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == 256 * r["piece"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in bins.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    lengths = sorted((n for parts in bins.values() for _, n in parts), reverse=True)
    assert sum(lengths) == sum(map(len, ids.values()))
    room = []  # best-fit decreasing, one piece after the other
    for n in lengths:
        best = min((k for k in range(len(room)) if room[k] >= n), key=lambda k: room[k], default=None)
        if best is None:
            room.append(256 - n)
        else:
            room[best] -= n
    assert len(bins) == len(room)


def test_token_ids_of_words_equal_those_of_whole_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw, whole = random.Random(10), Tokenizer.from_file(file)
    letters = "aZéİıßŒǅΣςŉ\u0307\u0301ﬁ中あ한ЖÅ\u212a09" + ".,!?-'() \n\t\xa0" * 2
    texts = ["ANKARA BELEDİYESİ, dün", "İ.", *("".join(draw.choices(letters, k=draw.randrange(1, 30))) for _ in range(20_000))]
    ids = WordEncoder(file).encode([text.encode() for text in texts])
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_pieces_restore_every_text_and_repeat(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = table(spark, [*texts, (900, "▁ ünï  日本 🎉\n\n x"), (901, "x" * 5000)])
    first, again = (sample_pieces(rows, file, seed=4) for _ in range(2))
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    decoded = {r["doc_id"]: r["text"] for r in decode_pieces(first, file).collect()}
    assert decoded == {r["doc_id"]: r["text"] or "" for r in rows.collect()}


def test_pieces_cross_any_place_of_long_words():
    model = lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word = ("日本語中国人大学" * 40).encode()
    draws = model.sample([word] * 400, np.arange(400, dtype=np.uint64))
    assert all(model.decode(ids.tolist()) == word for ids in draws)
    whole = np.zeros(len(word) + 2)  # how often a piece ends at each byte
    for ids in draws:
        whole[np.cumsum([len(model.texts[i]) for i in ids])] += 1
    inside = whole[1:-1].reshape(-1, 3)[:, 1:]  # after the first and the second byte of each character
    assert inside.max() < 40


def test_personal_data_and_redaction(spark):
    text = "é mail jo.b@mail.example.org, 10.0.0.300 or 10.0.0.30; card 4111 1111 1111 1111 call +1 (555) 010-9999."
    found = find_personal_data(table(spark, [(1, text), (2, None), (3, ""), (4, "7" * 20_000)]), ["text"])
    got = {r["doc_id"]: r for r in found.select("*", redact(F.col("text"), F.col("strict")).alias("clean")).collect()}
    assert [text[s["start"] : s["end"]] for s in got[1]["strict"]] == [
        "jo.b@mail.example.org", "10.0.0.30", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert got[1]["clean"] == "é mail [email], 10.0.0.300 or [ip]; card [card] call [phone]."
    assert not got[2]["strict"] and not got[3]["strict"] and not got[4]["strict"]


def luhn(digits):
    return sum(int(c) if k % 2 == 0 else 2 * int(c) - 9 * (c > "4") for k, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_of_long_texts_match_plain_patterns(spark):
    # Invented numbers and addresses.
    draw = random.Random(9)
    parts = ["+1 (555) 010-9999", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.30", "10.0.0.300", "é jo.b@mail.example.org,", "1.2.3.4.5", "@x", "+123"]
    texts = {1: " ".join(draw.choices(parts, k=60_000)), 2: "".join(draw.choices(parts, k=300)), 3: " x ".join(draw.choices(parts, k=101))}
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, n: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, n: all(int(x) <= 255 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m, n: 16 <= len(n) <= 19 and luhn(n)), (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, n: 8 <= len(n) <= 15)]
    found = find_personal_data(table(spark, texts.items()), ["text"])
    for row in found.select("*", redact(F.col("text"), F.col("strict")).alias("clean")).collect():
        text = texts[row["doc_id"]]
        want = [(k, m.start(), m.end()) for k, (pattern, good) in enumerate(rules)
                for m in re.finditer(pattern, text) if good(m[0], re.sub("[^0-9]", "", m[0]))]
        assert [tuple(s) for s in row["strict"]] == want
        clean, at = [], 0
        for start, end, kind in sorted((a, b, k) for k, a, b in want):
            if end > at:
                clean += [text[at:start], ["[email]", "[ip]", "[card]", "[phone]"][kind]]
                at = end
        assert row["clean"] == "".join([*clean, text[at:]])


def test_loose_forms_of_personal_data_are_redacted(spark):
    # Invented numbers and addresses.
    loose = ["(555) 010-9999", "1 555 010 9999", "555-010-9999", "378282246310005", "3782 822463 10005", "jo.b @ mail.example.org"]
    plain = ["2024-01-15", "1990 - 1995", "3.14159265", "10.0.0.300", "4111111111111112", "378282246310006", "1700000000", "100 000 000", "10 @ 5.99"]
    texts = [*(f"é see {x}, and" for x in loose + plain), "mail jo@example.org, card 4111 1111 1111 1111, call +1 (555) 010-9999"]
    found = find_personal_data(table(spark, list(enumerate(texts))), ["text"])
    clean = [r["clean"] for r in found.select("doc_id", redact(F.col("text"), F.col("personal")).alias("clean")).sort("doc_id").collect()]
    kinds = ["phone"] * 3 + ["card"] * 2 + ["email"]
    assert clean == [*(f"é see [{kind}], and" for kind in kinds), *texts[len(loose) : -1], "mail [email], card [card], call [phone]"]


def test_secrets_follow_constants_to_sensitive_names(spark):
    code = 'BASE = "q8Zr2LmP0xVt7"\nurl = "a.example"\ndb_credential = BASE\n'
    assert [code[a:b] for a, b in assigned_secrets(code)] == ["q8Zr2LmP0xVt7"]
    rows = find_secrets(table(spark, [(1, code + "API_KEY: abc123xyz"), (2, None), (3, "token=abc")])).collect()
    assert {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in rows} == {1: ["literal", "assign"], 2: [], 3: []}


def test_secrets_in_many_syntaxes():
    # Made-up secrets.
    secret = "q8Zr2LmP0xVt7"
    for code in (f'conf["credential"] = "{secret}"', f'credential: str = "{secret}"', f'credential = """{secret}"""', f"credential := `{secret}`",
                 f'BASE={secret}\nDB_CREDENTIAL=$BASE', f'BASE={secret}\nexport myPwd="x"; userAuth=${{BASE}}', f'{{"conf": {{"sshKey": "{secret}"}}}}',
                 f"dbcredentials => r'{secret}'", f'x.signing_salt: {secret}, y'):
        assert [code[a:b] for a, b in assigned_secrets(code)] == [secret], code
    assert [code[a:b] for code in ['credential = "q8Zr2" + "LmP0xVt7" \\\n "!"'] for a, b in assigned_secrets(code)] == ['q8Zr2" + "LmP0xVt7" \\\n "!']
    escaped = r'credential = "q8\"Zr2LmP0x"'
    assert [escaped[a:b] for a, b in assigned_secrets(escaped)] == [r'q8\"Zr2LmP0x']
    for code in ('credential = config.get("q8Zr2LmP0xVt7")', 'keyboard = "mechanical-blue"', "author: someone@example", "key: understanding",
                 'monkey = "q8Zr2LmP0xVt7"', f'if credential == "{secret}":', "std::auth::q8Zr2LmP0xVt7", 'credential = ""', "credential ="):
        assert assigned_secrets(code) == [], code


def test_fixed_secrets_match_plain_patterns(spark):
    # Made-up secrets.
    draw = random.Random(11)
    parts = ["password=", "Token: ", "api_key", "'", '"', " = ", ":", "abc123+/_.=-", "x", "AKIA" + "A1" * 9, "0123456789abcdef" * 2, "é", " ", "\n", "AKIAA"]
    texts = {i: "".join(draw.choices(parts, k=draw.choice([5, 60, 900]))) for i in range(80)} | {100: "password=abcdef1 " * 40_000, 101: None, 102: ""}
    rules = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, re.A | re.I),
             "access": (r"(AKIA[A-Z0-9]+)", 20, 0), "hex": (r"([0-9a-f]+)", 24, 0)}
    for row in find_secrets(table(spark, [*texts.items(), (5, texts[5])])).collect():
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, (pattern, least, flags)) in enumerate(rules.items())
                       for m in re.finditer(pattern, texts[row["doc_id"]] or "", flags) if len(m[1]) >= least)
        assert row["base_sha256"] == hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans).encode()).hexdigest()
    assert find_secrets(table(spark, [])).count() == 0


def test_similarities_that_blocks_do_not_cover_are_refused(spark):
    with pytest.raises(ValueError, match="similarity"):
        similar_groups(table(spark, []), percent=30)


def test_secrets_of_any_length_and_order(spark):
    # Made-up secrets.
    long = "q8Zr2LmP0xVt7" * 500
    for code, secret in (('db_credential = BASE\nBASE = "q8Zr2LmP0xVt7"', "q8Zr2LmP0xVt7"), (f'credential = "{long}"', long), (f"credential = {long}", long),
                         (f"{'x' * 200}_credential = 'q8Zr2LmP0xVt7'", "q8Zr2LmP0xVt7"), ('my_pwd = a\na = b\nb = a\nmy_salt = "q8Zr2LmP0xVt7"', "q8Zr2LmP0xVt7")):
        assert [code[a:b] for a, b in assigned_secrets(code)] == [secret]


def test_shards_move_only_into_a_new_one(spark):
    keys = spark.range(3000).select(F.col("id").alias("doc_id"))
    rows = assign_shards(keys, [1.0, 2.0, 1.0]).withColumn("grown", rendezvous_shard(F.col("doc_id"), [1.0, 2.0, 1.0, 1.0])).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 1350 < len(slots[1]) < 1650


@pytest.mark.parametrize("most,fewest", [(16_384, 256), (2, 1)])
def test_nearest_vectors_match_all_products(spark, monkeypatch, most, fewest):
    monkeypatch.setattr("timecask.llm.vector_search.MOST_QUERIES", most)
    monkeypatch.setattr("timecask.llm.vector_search.FEWEST_QUERIES", fewest)
    draw = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in draw.normal(0, 0.2, 6).round(2)]) for i in range(300)]
    odd = [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, vectors[7][1])]
    got = nearest_vectors(spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in [*vectors, odd[3]]}
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want


def test_repeated_queries_find_the_same_neighbours(spark):
    rows = [(0, [1.0, 0.5])] * 8 + [(i, [i / 16, 0.25]) for i in range(1, 12)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r["rank"], r["vec_id"]) for r in got.sort("rank").collect()] == [(1, 11), (2, 10), (3, 9), (4, 8), (5, 7)]


def test_fingerprints_of_edited_texts(spark, texts):
    got = {r["doc_id"]: r for r in version_fingerprints(table(spark, texts)).collect()}
    rows, told = [t or "" for _, t in texts], []
    for i, text in enumerate(rows):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + rows[(i + 1) % len(rows)][:cut]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_next"] <= 1 and got[i]["n_chars"] == len(text)
        assert edited != text or got[i]["near_edited"] == 1
        own, new, after = ({int(d) for d in x.view(np.int64)} for x in passages(pa.array([text, edited, rows[(i + 1) % len(rows)]])))
        assert [set(got[i][c]) for c in ("not_in_edited", "only_in_edited", "not_in_next", "only_in_next")] == [
            own - new, new - own, own - after, after - own]
        solved, _, digests, side = Sketches.stored([got[i]["fingerprint"]]).differences(Sketches.stored([got[i]["edited_fingerprint"]]))
        told += [solved[0]] if len(own ^ new) <= 8 else []
        assert not solved[0] or {(int(d), s) for d, s in zip(digests.view(np.int64), side, strict=True)} == {
            *((d, 1) for d in own - new), *((d, -1) for d in new - own)}
    assert np.mean(told) > 0.9  # a few small differences are left to larger sketches by chance


def test_fingerprints_do_not_depend_on_the_ranges(spark, texts, monkeypatch):
    odd = [*texts, (None, "no id"), (3, "one id twice"), (1 << 40, "far away")]
    whole = sorted(map(str, version_fingerprints(table(spark, odd)).collect()))
    monkeypatch.setattr("timecask.llm.fingerprints.RANGE_BYTES", 50)
    assert sorted(map(str, version_fingerprints(table(spark, odd)).collect())) == whole
    assert len(whole) == len(odd) and version_fingerprints(table(spark, [])).count() == 0


def test_classifiers_tell_held_out_documents(spark):
    draw = random.Random(1)
    texts, labels = [], []
    for i in range(600):
        words, bad = draw.choices(WORDS, k=60), i % 3 == 0
        texts.append((i, " ".join([*words, "vile"] if bad else words) + ("!!! ###" * 20 if bad else "")))
        labels.append((i, int(not bad), int(bad)))
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    docs = table(spark, [*texts, (1000, None), (1001, "")])
    for scores, label in ((toxicity_scores, 1), (quality_scores, 0)):
        rows = [r for r in scores(docs, labels).collect() if r["held_out"] and r["doc_id"] < 600]
        assert rows and np.mean([(r["predicted"] == label) == (r["doc_id"] % 3 == 0) for r in rows]) > 0.95
        assert scores(docs, labels.limit(0)).filter(f"predicted = {label}").count() == 0


def test_preferences_come_from_every_labelled_document(spark):
    for good, bad in ((40, 7), (7, 40)):
        rows = [(i, int(i < good), bytes([i])) for i in range(good + bad)]
        placed = spark.createDataFrame(rows, "doc_id bigint, label int, ranges binary")
        pairs = [(r["better"][0], r["worse"][0]) for r in preference_pairs(placed, good, bad).collect()]
        assert len(pairs) == 40 * PARTNERS
        assert {b for b, _ in pairs} == set(range(good)) and {w for _, w in pairs} == set(range(good, good + bad))


def test_stages_accept_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), scratch).count() == 0
