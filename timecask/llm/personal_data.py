"""Personal data in texts, found and redacted with DataFrame expressions only.

Strict patterns give the certain spans. Generators with high recall propose more: runs of digits with any separators, and
anything around an at sign. Gradient-boosted trees judge these by their form. They learn from the certain spans, rewritten
in looser forms (no plus, other separators, a spaced at sign), against the same digits laid out as dates, decimals and other
plain numbers. The trees become one column expression, so that scoring needs no second pass over texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.plans.tables import read_table, write_and_read

#: Strict patterns by kind, in their order. Repeats give nothing back, which changes no match and keeps long runs cheap;
#: a match starts where a run starts or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)

#: Generators of further candidates.
LOOSE_NUMBER = r"(?<![0-9])(?:\((?=[0-9]{1,5}\)))?[0-9](?:[\x20().-]{0,3}[0-9]){7,}+"
LOOSE_ADDRESS = r"(?<![^\s\x22<>()])[^\s@\x22<>()]{1,64}+\x20?@\x20?[^\s@\x22<>()]{2,}[\p{L}\p{N}]"

#: Certain spans that the trees learn from, at most.
TRAINING_ROWS = 20_000
#: Share of chosen training examples that must be personal data.
PRECISION = 0.995

#: Made-up spans of usual forms, learnt from besides those of the texts, which may lack a kind.
EXAMPLES = [("email", "jo.b@mail.example.org"), ("email", "a@b.io"), ("card", "4111111111111111"), ("card", "5500 0000 0000 0004"),
            ("phone", "+1 (555) 010-9999"), ("phone", "+44 20 7946 0958"), ("phone", "+33 1 99 00 12 34"), ("phone", "+49 30 23125 000")]
#: Layouts of numbers that are not personal data: dates, times, decimals, amounts, ranges, versions, book numbers, plain runs.
PLAIN_NUMBERS = ["####-##-##", "##.##.####", "####-##-## ##", "#.########", "##.##########", "### ### ###", "#.###.###.###", "####-####",
                 "#### - ####", "##.#.#.####", "###.###.###.###", "###-#-##-######-#", "########", "##########", "#############"]

#: Values of an array that are added up together.
BLOCK = 100

FEATURES = ["length", "digits", "gaps", "dots", "dashes", "brackets", "at_signs", "last_group", "checksum", "host"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _before(values: Column, total: Callable[[Column], Column], both: Callable[[Column, Column], Column]) -> Column:
    """For every place of an array the total of the values before it, with `both` to join the totals of two parts.

    Totals of blocks come first, so that a long array costs little more per value than a short one.
    """
    def block(own: Column, at: Column) -> Column:
        return F.slice(own, at * BLOCK + 1, F.lit(BLOCK))

    def scan(own: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(own) - 1) / BLOCK).cast("int"))
        blocks = F.transform(places, lambda at: F.struct(at.alias("at"), total(block(own, at)).alias("total")))
        return F.flatten(_let(blocks, lambda all_blocks: F.transform(all_blocks, lambda b: _let(
            F.struct(total(F.slice(all_blocks, F.lit(1), b["at"])["total"]).alias("base"), block(own, b["at"]).alias("own")),
            lambda here: F.transform(here["own"], lambda _, i: both(here["base"], total(F.slice(here["own"], F.lit(1), i))))))))
    return _let(values, lambda own: F.when(F.size(own) > 0, scan(own)).otherwise(F.array().cast("array<int>")))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern as structs of start, end (code points, end exclusive), match and the characters around it."""
    def pair(found: Column) -> Column:
        return F.transform(found["matches"], lambda match, i: F.struct(
            F.get(found["between"], i).alias("gap"), match.alias("match"), F.left(F.get(found["between"], i + 1), F.lit(1)).alias("after")))

    def locate(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["match"]))

        def span(starts: Column) -> Callable[[Column, Column], Column]:
            def one(p: Column, i: Column) -> Column:
                first = F.get(starts, i) + F.length(p["gap"])
                return F.struct(first.alias("start"), (first + F.length(p["match"])).alias("end"), p["match"].alias("match"),
                                F.right(p["gap"], F.lit(1)).alias("before"), p["after"].alias("after"))
            return one
        return _let(_before(lengths, _sum, lambda a, b: a + b), lambda starts: F.transform(parts, span(starts)))

    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string,after:string>>")
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("between"))
    return F.when(text.rlike(pattern), _let(_let(found, pair), locate)).otherwise(none)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """The test that a match of a strict pattern has to pass."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
            F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(999)) <= 255)
    if kind == "card":
        return F.length(_digits(match)).between(16, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _strict(text: Column, kind: str) -> Column:
    """Spans of one kind that its pattern and test accept, in text order."""
    return F.transform(F.filter(_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["match"])),
                       lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match")))


def _form(match: Column) -> list[Column]:
    """The form of a candidate as numbers, one for each of FEATURES."""
    def count(characters: str) -> Column:
        return F.length(match) - F.length(F.translate(match, characters, ""))

    digits = _digits(match)
    values = [F.length(match), F.length(digits), count(" "), count("."), count("-"), count("()"), count("@"),
              F.length(F.regexp_extract(match, "[0-9]*$", 0)), F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
              match.rlike(r"@\x20?[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*(?<=\.[\p{L}-]{2,63})$")]
    return [v.cast("double").alias(name) for v, name in zip(values, FEATURES, strict=True)]


def _candidate(c: Column) -> Column:
    """A candidate's span with its form, and whether it can be personal data at all."""
    form = dict(zip(FEATURES, _form(c["match"]), strict=True))
    inside = c["before"].rlike(r"\p{L}") | c["after"].rlike(r"\p{L}")  # of a longer code
    number = ~inside & ((form["digits"] <= 15) | (form["checksum"] == 1))
    return F.struct(c["start"].alias("start"), c["end"].alias("end"), *form.values(),
                    F.when(form["at_signs"] > 0, form["host"] == 1).otherwise(number).alias("possible"))


def _laid_out(digits: Column, layout: str) -> Column:
    """The first digits in place of the signs # of a layout."""
    parts, at = [], 1
    for part in re.findall("#+|[^#]+", layout):
        parts.append(F.substring(digits, at, len(part)) if part[0] == "#" else F.lit(part))
        at += len(part) if part[0] == "#" else 0
    return F.concat(*parts)


def _examples(kind: Column, match: Column) -> Column:
    """Looser forms of a certain span (label 1), and what looks like them without being personal data (label 0)."""
    digits = _digits(match)
    local = F.regexp_replace(match, r"^\+[0-9]{1,3}[\x20.-]+", "")
    phones = [F.ltrim(match, F.lit("+")), local]
    for number in (F.ltrim(match, F.lit("+")), local, F.concat(F.lit("0"), local)):
        phones += [F.regexp_replace(F.translate(number, "(", ""), r"[\x20().-]+", gap) for gap in ("-", ".", " ")]
    shorter = [_laid_out(digits, layout[:-1]) for layout in ("#############", "##############", "###############", "#### ###### #####", "####-######-#####")]
    ends = [F.array(*[F.concat(body, F.lit(str(d))) for d in range(10)]) for body in shorter]  # one of ten has the right check digit
    cards = [_laid_out(digits, "####.####.####.####"), *[F.filter(e, lambda n: F.call_function("luhn_check", _digits(n)))[0] for e in ends]]
    wrong = [F.filter(e, lambda n: ~F.call_function("luhn_check", _digits(n)))[0] for e in ends]
    emails = [F.regexp_replace(match, "@", at) for at in (" @ ", "@ ", " @")]
    plain = [_laid_out(F.repeat(digits, 2), layout) for layout in PLAIN_NUMBERS]

    def labelled(matches: list[Column], label: float) -> Column:
        return F.transform(F.array(*matches), lambda m: F.struct(m.alias("match"), F.lit(label).alias("label")))
    by_kind = {"email": labelled(emails, 1.0), "card": F.concat(labelled(cards, 1.0), labelled(wrong, 0.0)),
               "phone": F.concat(F.filter(labelled(phones, 1.0), lambda e: e["match"].rlike("^[^+]*[^0-9+]")),
                               F.filter(labelled(plain, 0.0), lambda e: (F.length(_digits(e["match"])) < 13) | ~F.call_function("luhn_check", _digits(e["match"]))))}
    out = F.array().cast("array<struct<match:string,label:double>>")
    for name, examples in by_kind.items():
        out = F.when(kind == KINDS.index(name), examples).otherwise(out)
    return out


def _tree_column(node, candidate: Column) -> Column:
    """A regression tree of the trained model as nested conditions."""
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(candidate[FEATURES[split.featureIndex()]] <= float(split.threshold()), _tree_column(node.leftChild(), candidate))
            .otherwise(_tree_column(node.rightChild(), candidate)))


def _margin(model: GBTClassificationModel, candidate: Column) -> Column:
    """Weighted sum of the trees; positive for likely personal data."""
    parts = [_tree_column(tree._java_obj.rootNode(), candidate) * float(w) for tree, w in zip(model.trees, model.treeWeights, strict=True)]
    return sum(parts[1:], parts[0])


def _free(loose: Column, strict: Column, wanted: Callable[[Column], Column]) -> Column:
    """The wanted candidates that share no character with a strict span.

    Spans of one kind never overlap. They become a row of signs, one for each character of the text, in which a candidate
    looks up its own place.
    """
    def signs(kind: int) -> Column:
        return _let(F.filter(strict, lambda s: s["kind"] == kind), lambda own: F.array_join(F.transform(own, lambda s, i: F.concat(
            F.repeat(F.lit("-"), s["start"] - F.coalesce(F.get(own, i - 1)["end"], F.lit(0))), F.repeat(F.lit("#"), s["end"] - s["start"]))), "").cast("binary"))

    def taken(marks: Column, c: Column) -> Column:
        place = [F.contains(F.substring(marks[kind], c["start"] + 1, c["end"] - c["start"]), F.lit(b"#")) for kind in KINDS]
        return place[0] | place[1] | place[2] | place[3]
    marked = F.struct(*[signs(k).alias(kind) for k, kind in enumerate(KINDS)])
    return F.when(F.size(loose) == 0, loose).otherwise(_let(marked, lambda marks: F.filter(loose, lambda c: wanted(c) & ~taken(marks, c))))


def _judge(found: DataFrame) -> Callable[[Column], Column]:
    """Whether a candidate outside the strict spans is personal data, as a function of the candidate."""
    spark = found.sparkSession
    if found.filter(F.size(_free(F.col("loose"), F.col("strict"), lambda c: c["possible"])) > 0).isEmpty():
        return lambda c: F.lit(False)
    known = found.select(F.explode("strict").alias("s")).select("s.kind", "s.match").orderBy(F.xxhash64("match")).limit(TRAINING_ROWS)
    known = known.union(spark.createDataFrame([(KINDS.index(kind), match) for kind, match in EXAMPLES], "kind int, match string"))
    one = known.select(F.explode(_examples(F.col("kind"), F.col("match"))).alias("e")).select(*_form(F.col("e.match")), "e.label")
    one = one.groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("times"))  # forms repeat a lot
    sample = write_and_read(spark, VectorAssembler(inputCols=FEATURES, outputCol="features").transform(one), "candidates")
    sample = sample.coalesce(1).sortWithinPartitions(*FEATURES, "label")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="times").fit(sample)
    scored = sample.select(_margin(model, F.struct(*FEATURES)).alias("margin"), "label", "times").groupBy("margin").agg(
        F.sum(F.col("label") * F.col("times")).alias("good"), F.sum("times").alias("all")).orderBy(F.desc("margin")).collect()  # a row per mix of leaves
    threshold, good, total = float("inf"), 0.0, 0.0
    for row in scored:
        good, total = good + row["good"], total + row["all"]
        if good >= PRECISION * total:
            threshold = row["margin"]
    return lambda c: c["possible"] & (_margin(model, c) >= threshold)


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Find e-mail and IP addresses, card and telephone numbers in every whole text.

    Returns per row of `docs` its `doc_id`, the columns named in `keep`, and two arrays of structs of kind (its place in
    KINDS), start and end (code points, end exclusive), both sorted: `strict` has what the patterns and their tests accept,
    `personal` also what the trees add. Null and empty texts have none.
    """
    keep = keep or []
    text = F.coalesce("text", F.lit(""))
    strict = [_strict(text, kind) for kind in KINDS]
    loose = F.transform(F.concat(_spans(text, LOOSE_NUMBER), _spans(text, LOOSE_ADDRESS)), _candidate)
    found = write_and_read(docs.sparkSession, docs.select("doc_id", *keep, F.concat(*strict).alias("strict"), loose.alias("loose")), "personal")
    judge = _judge(found)
    added = _free(F.col("loose"), F.col("strict"), judge)
    added = F.transform(added, lambda c: F.struct(F.when(c["at_signs"] > 0, 0).when((c["checksum"] == 1) & (c["brackets"] == 0), 2).otherwise(3).alias("kind"),
                                                  c["start"].alias("start"), c["end"].alias("end")))
    certain = F.transform("strict", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", *keep, certain.alias("strict"), F.array_sort(F.concat(certain, added)).alias("personal"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans are all covered."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(own: Column) -> Column:
        # Four bytes for every character, so that each part is found at once.
        def part(start: Column, end: Column) -> Column:
            return F.decode(F.substring(own["text"], 4 * start + 1, F.greatest(4 * (end - start), F.lit(0))), "UTF-32")

        def one(s: Column, i: Column) -> Column:
            done = F.coalesce(F.get(own["done"], i), F.lit(0))
            return F.when(s["end"] > done, F.concat(part(done, s["start"]), F.get(names, s["kind"]))).otherwise("")
        return F.concat(F.array_join(F.transform(own["spans"], one), ""), part(F.array_max(own["spans"]["end"]), F.length(own["text"])))

    done = _let(ordered, lambda s: F.struct(F.encode(text, "UTF-32").alias("text"), s.alias("spans"), _before(s["end"], F.array_max, F.greatest).alias("done")))
    return F.when(F.size(spans) == 0, text).otherwise(_let(done, cut))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number of strict spans of each kind in every document, a digest of them, and all spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.col("strict.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("strict")), 256).alias("base_sha256"), _written(F.col("personal")).alias("spans"))
