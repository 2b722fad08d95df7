"""Clustering, spelling variants and page texts on small made-up tables, against plain Python."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np

from timecask.llm.centroids import cluster_vectors
from timecask.llm.page_text import main_texts
from timecask.llm.spelling import LONGEST, spelling_forms, word_counts


def test_clusters_match_a_plain_computation(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in draw.normal(i % 5, 0.4, 6).round(1)]) for i in range(200)]
    rows += [(900 + i, rows[3][1]) for i in range(5)] + [(3, rows[3][1])]  # equal vectors and a repeated row
    odd = [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, [1.0] * 5), (304, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id bigint, embedding array<double>, cluster int")
    got = sorted(tuple(r) for r in cluster_vectors(table, clusters=7, rounds=3, width=6).collect())

    whole = np.array([[math.floor(64 * x) for x in v] for _, v in rows])
    start = sorted(range(len(rows)), key=lambda k: hashlib.sha256(f"1:{rows[k][0]}".encode()).hexdigest())
    centroids = whole[start[:7]]
    for last in (False, False, False, True):
        distance = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for k in range(7):
            if not last and (cluster == k).any():
                centroids[k] = whole[cluster == k].sum(axis=0) // (cluster == k).sum()
    nearest = distance.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert got == sorted((rows[i][0], int(k), int(nearest[i]), int(nearest[cluster == k].sum()), int(nearest.sum()), digests[k])
                         for i, k in enumerate(cluster))


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema), width=2).count() == 0
    few = cluster_vectors(spark.createDataFrame([(1, [1.0, 0.0]), (None, [0.0, 1.0])], schema), width=2).collect()
    assert {r["distance"] for r in few} == {0} and len({r["cluster"] for r in few}) == 2


def one_edit(a, b):
    """Whether two different words become equal by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :]))


def test_spelling_forms_match_all_pairs(spark):
    draw = random.Random(6)
    words = {"".join(draw.choices("abé", k=draw.randrange(5, 9))) for _ in range(220)} | {"aaaaa", "aaaaaa", "aaaaaaa"}
    long = "".join(draw.choices("abcdefgh", k=LONGEST))
    words |= {long, long[:-1], long + "x", long[:9] + "é" + long[9:] + "x", "y" + long + "x", long[:-1] + "é", "z" * 3000, "z" * 3001}
    counts = {w: draw.choice([3, 4, 4, 9, 20, 50]) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n bigint, form string")
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in words if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_forms(table).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert spelling_forms(table.limit(0)).count() == 0


def test_word_counts_lower_only_plain_letters_and_leave_letters_out(spark):
    draw = random.Random(7)
    texts = [(i, " ".join(draw.choices(["Étage", "ÉTAGE", "straße", "Word's", "İzmirr", "abcde", "ABCDE", "naïve×x", "x1yyyyyy"], k=60))) for i in range(80)]
    want = collections.Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    rows = spark.createDataFrame([*texts, (900, None), (901, ""), (None, "only onlyy")], "doc_id bigint, text string")
    got = {r["word"]: r["n"] for r in word_counts(rows).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def test_page_text_without_telling_names(spark):
    """Menus, notices and footers that repeat over a site go; what differs from page to page stays."""
    draw = random.Random(8)

    def prose(n):
        return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    rows, want = [], {}
    for i in range(40):
        title, first, second = prose(4), prose(30), prose(20)
        html = (f"<html><head><title>{title}</title><script>if (a < b) x('</p>')</script></head><body>"
                "<div><a href='/'>Home</a> <a href='/x'>Topics</a></div><div>Open until six today</div>"
                f"<div><h1>{title}</h1><p>{first} &amp; <b>b</b>old<br>{second}<!-- <p>no</p> --><p>{title}&nbsp;\n end</div>"
                "<div>All rights reserved</div></body>")
        rows.append((i, f"https://a.example/{i}", html, "x"))
        want[i] = f"{title} {first} & bold {second} {title} end"
    rows += [rows[0], (100, None, None, "x"), (101, "https://b.example/", "", "x"), (102, None, "plain <3 text", "x"), (103, "https://c.example/", "<p>kept" + " y" * 90_000, "x")]
    want |= {100: "", 101: "", 102: "plain <3 text", 103: "kept" + " y" * 90_000}
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = main_texts(pages).collect()
    assert len(got) == len(rows) and {r["page_id"]: r["text"] for r in got} == want
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert main_texts(pages.limit(0)).count() == 0


def test_page_text_with_telling_names(spark):
    html = ("<header>Site</header><main class=no-sidebar><header><h1>Title</h1></header><div class='ad-slot'>Buy</div><p title='a>b'>Text"
            "<ul><li>one<li>two</ul><form>Name <input></form><section id=reader-comments><article>Nice!</article></section></main>"
            "<div class='cookie notice'>We use cookies</div><footer>End")
    pages = spark.createDataFrame([(1, "https://a.example/", html)], "page_id bigint, url string, html string")
    assert main_texts(pages).first()["text"] == "Title Text one two"
