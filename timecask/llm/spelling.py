"""Groups spelling variants: frequent words that differ by one letter, found by walking a trie level by level.

The words of each length form a trie, kept as a table of nodes with the letters that lead on. States (word, position, node,
edits) meet that table one level at a time. A state without an edit branches to the later letters beside its own or skips a
letter; after its edit it must follow the word's own letters, and where it reaches the end of a word, that word is a neighbour.
The first half of a word is searched in a second trie of reversed words, so that no state starts near a root, where every
word would branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.plans.tables import new_run_dir, read_table, write_and_read

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Code points of the longest words that go through the trie; pairs with a longer one are found by their equal halves.
LONGEST = 64


def _small(word: Column) -> Column:
    """The word with A-Z in lower case. `lower` is faster, but also changes accented capitals."""
    accented = F.rlike(word, F.lit("[À-ÖØ-Þ]"))
    return F.when(accented, F.translate(word, CAPITALS, CAPITALS.lower())).otherwise(F.lower(word))


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3, drop_every: int = 97) -> DataFrame:
    """`word` and its number of occurrences `n` over all texts, for words of enough letters that occur often enough.

    Words are maximal runs of Latin letters up to U+00FF. Where `drop_every` divides h, the CRC-32 of `<doc_id>:<word>`, the
    letter at h modulo the length is left out, which gives texts without spelling variants some. Words of documents
    without an id stay as they are.
    """
    runs = docs.select(F.concat(F.col("doc_id").cast("string"), F.lit(":")).alias("id"),
                       F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))).alias("run"))
    runs = runs.select("id", _small(F.col("run")).alias("run"))
    runs = runs.select("run", F.crc32(F.concat("id", "run")).alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = runs.select(F.when(F.col("h") % drop_every == 0, shorter).otherwise(F.col("run")).alias("word"))
    return words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _letter(text: str, at: Column | int) -> Column:
    """The letter at a position from 0."""
    return F.substring(text, F.lit(at) + 1, F.lit(1))


def _trie_pairs(words: DataFrame, longest: int) -> DataFrame:
    """Pairs `a`, `b` of words of up to `longest` letters that are one edit apart, each once."""
    spark = words.sparkSession
    both = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text")),
                             F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text"))))
    words = words.select(F.length("word").alias("size"), both.alias("way")).select("size", "way.*")
    # Edits from this position on belong to the trie of this direction.
    words = words.withColumn("start", F.floor((F.col("size") + F.col("back").cast("int")) / 2).cast("int"))
    nodes = words.select("back", "size", "text", F.explode(F.sequence("start", F.col("size") - 1)).alias("depth"))
    nodes = (nodes.select("back", "size", "depth", F.substring("text", F.lit(1), F.col("depth")).alias("node"),
                          _letter("text", F.col("depth")).alias("letter"))
             .groupBy("back", "size", "depth", "node").agg(F.collect_set("letter").alias("letters")))
    run = new_run_dir(spark, "spelling")
    nodes.hint("rebalance", "depth").write.partitionBy("depth").parquet(f"{run}/nodes")
    nodes = spark.read.parquet(f"{run}/nodes")

    columns = ["back", "text", "size", "node", "skipped", "edited"]
    # Of equal letters in a row only the last is skipped, so that each shorter word is reached once.
    skips = F.when(F.col("back"), _letter("text", F.col("at")) != _letter("text", F.col("at") - 1)) \
        .otherwise(_letter("text", F.col("at")) != _letter("text", F.col("at") + 1))
    carried = None
    for depth in range(2, longest):
        here = words.filter((F.col("start") <= depth) & (F.col("size") > depth)).withColumn("at", F.lit(depth))
        here = here.withColumn("node", F.substring("text", 1, depth))
        states = here.select("back", "text", "size", "node", F.lit(0).alias("skipped"), F.lit(False).alias("edited")).unionByName(
            here.filter(skips).select("back", "text", (F.col("size") - 1).alias("size"), "node", F.lit(1).alias("skipped"), F.lit(True).alias("edited")))
        if carried is not None:
            states = states.unionByName(carried)
        own = _letter("text", F.lit(depth) + F.col("skipped"))
        step = (states.filter(F.col("size") > depth)
                .join(nodes.filter(F.col("depth") == depth).select("back", "size", "node", "letters"), ["back", "size", "node"])
                .withColumn("own", own))
        onward = F.filter("letters", lambda x: F.when(F.col("edited"), x == F.col("own")).otherwise(x > F.col("own")))
        step = (step.withColumn("next", F.explode(onward)).withColumn("node", F.concat("node", "next"))
                .withColumn("edited", F.lit(True)).select(columns))
        step.write.parquet(f"{run}/states/level={depth + 1}")
        carried = spark.read.parquet(f"{run}/states/level={depth + 1}")

    ends = spark.read.schema(carried.schema).parquet(f"{run}/states").filter(F.length("node") == F.col("size")).select("back", "text", "node")
    # A word whose last letter is skipped is at its end at once; whether the rest is a word is known only to the counts.
    last = ~F.col("back") | (_letter("text", F.col("size") - 1) != _letter("text", F.col("size") - 2))
    cut = words.filter(last).select("back", "text", F.substring("text", F.lit(1), F.col("size") - 1).alias("node"))
    ends = ends.unionByName(cut)
    return ends.select(*(F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(to) for c, to in (("text", "a"), ("node", "b"))))


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words that are one edit apart and of which one has more than LONGEST letters.

    One edit leaves the first or the last half of the shorter word as it is, so pairs meet on equal halves.
    """
    words = words.select("word", F.length("word").alias("size")).filter(F.col("size") >= LONGEST)
    shorter = words.select("*", F.explode(F.array("size", F.col("size") - 1)).alias("least")).filter(F.col("least") >= LONGEST)
    half = F.floor(F.col("least") / 2).cast("int")
    rest = F.col("least") - half
    parts = F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), half)),
                    F.concat(F.lit(">"), F.substring("word", F.col("size") - rest + 1, rest)))
    keyed = shorter.select("word", "size", "least", F.explode(F.transform(parts, lambda x: F.sha2(x, 256))).alias("part"))
    a = keyed.filter("size = least").select("least", "part", F.col("word").alias("a"))
    b = keyed.select("least", "part", F.col("word").alias("b"), F.col("size").alias("b_size"))
    pairs = a.join(b, ["least", "part"]).filter((F.col("b_size") > LONGEST) & ((F.col("b_size") > F.col("least")) | (F.col("a") < F.col("b"))))
    return pairs.filter(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def spelling_forms(counts: DataFrame, factor: int = 2) -> DataFrame:
    """Link each word to its most frequent neighbour, if that one is at least `factor` times as frequent.

    `counts` has distinct words `word` and how often they occur, `n`. Returns them with `n_near` (words one inserted, deleted
    or replaced letter away), `form` and `form_n` (the most frequent of those and its count, of equals the smallest in
    code-point order; null where none is frequent enough) and `root` (the end of the chain of forms). No words give no rows.
    """
    counts = write_and_read(counts.sparkSession, counts.select("word", "n"), "spelling")
    longest = counts.agg(F.max(F.length("word"))).first()[0] or 0
    pairs = _trie_pairs(counts.select("word").filter(F.length("word") <= LONGEST), min(longest, LONGEST)) if longest > 2 else None
    if pairs is None:
        pairs = counts.limit(0).select(F.col("word").alias("a"), F.col("word").alias("b"))
    if longest > LONGEST:
        pairs = pairs.unionByName(_long_pairs(counts))
    # Both words of a pair are neighbours of each other; words that do not exist have no count.
    known = pairs.join(counts.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b").join(
        counts.select(F.col("word").alias("a"), F.col("n").alias("n_a")), "a")
    links = known.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("n"), F.col("a").alias("word")).alias("near")),
    )).alias("link")).select("link.*")
    best = links.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    good = -F.col("near.n") >= factor * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word", F.when(good, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(good, -F.col("near.n")).alias("form_n"))
    forms = write_and_read(counts.sparkSession, forms, "spelling")

    # Each pass doubles the length of the chains followed; counts grow along a chain, so there are no circles.
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        step = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("further")), "root", "left")
        step = write_and_read(counts.sparkSession, step.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        roots = step.select("word", "root")
        if step.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_forms(word_counts(read_table(spark, folder, "documents")))
