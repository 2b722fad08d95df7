"""Main text of web pages, told from menus, notices and the like by a style tree of each site.

All pages of a host are merged into one tree. A node is the path of element names and classes to some text, with the place
among equal siblings where an element can hold anything. It is important where its content (text) and presentation (the
elements inside) differ from page to page, measured by their entropy, and unimportant where they repeat or are mostly
links. Names of elements and classes that speak for themselves weigh in. Branches of low importance are left out.

The tree is a table that grows with the pages: every text of a page is a row of hashes, statistics are aggregates per node,
and the nodes to leave out return to each page by its own key, so no site is ever gathered in one place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from timecask.plans.tables import read_table, write_and_read

#: Branches below this importance (0 to 1) are left out.
LEAST = 0.65
#: Share of the content's entropy in the importance of a node; the rest is that of its presentation.
CONTENT = 0.7
#: A node counts as important on so many pages besides those seen, so that few pages do not condemn it.
PRIOR_PAGES = 2

#: Elements inside a line of text; all others divide it.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter nobr
    output picture progress q rb rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not page text and not markup either.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
#: An element ends an open one of these when it starts; the search stops at the elements behind the bar.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr"),
}
#: Elements that repeat as one kind of content, whatever their place.
REPEATED = frozenset("blockquote dd dt figure h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
#: Names of elements, classes, ids and roles around text that is not the article.
BESIDE = frozenset("""ad ads advert advertisement advertising advertorial alert aside banner breadcrumb breadcrumbs button
    captcha comment comments complementary consent contentinfo cookie cookies dialog disqus footer form gdpr header login
    masthead menu modal nav navbar navigation newsletter notice object pager pagination popup promo promotion related replies
    search select share sharing sidebar signup social sponsor sponsored subscribe subscription svg template toolbar widget""".split())
#: Names around the article itself.
ARTICLE = frozenset("article main post story entry".split())
#: First parts of class names that tell what a page has or lacks, not what the element is.
STATES = frozenset("has is js no not with without".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])|\\Z", re.I) for name in RAW}
_DIGITS = re.compile(r"\d+")


def _role(tag: str, names: list[str], inside: int) -> int:
    """-1 beside the article, 1 in it, 0 unknown; `inside` is the role of the element around."""
    if inside < 0 or tag in ("html", "body"):
        return inside
    words = {tag}
    for name in names:
        parts = re.split("[-_]+", name)
        if parts[0] not in STATES and parts[-1] != "free":
            words.update(parts)
    if inside > 0:
        words.discard("header")  # an article's own header holds its title
    return -1 if words & BESIDE else 1 if words & ARTICLE else inside


def page_blocks(html: str, site: int) -> list[tuple[int, int, str, int, int]]:
    """The texts of a page in order: node of the style tree, role, text, characters inside links, hash of elements inside.

    Follows browsers where tags are missing: open elements end with those around them, and a comment, script or quoted
    value without an end takes the rest.
    """
    blocks: list[tuple[int, int, str, int, int]] = []
    stack = [("", site, 0, Counter())]
    open_tags: Counter[str] = Counter()
    line: list[str] = []
    links = linked = style = 0

    def end_line() -> None:
        nonlocal linked, style
        text = " ".join("".join(line).split())
        if text:
            blocks.append((stack[-1][1], stack[-1][2], text, min(linked, len(text)), style))
        line.clear()
        linked = style = 0

    def close(tag: str) -> None:
        while True:
            top = stack.pop()[0]
            open_tags[top] -= 1
            if top == tag:
                return

    at, size = 0, len(html)
    while at < size:
        found = _TAG.search(html, at)
        text = html[at : found.start() if found else size]
        if text:
            text = unescape(text)
            line.append(text)
            if links:
                linked += len(text)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag == "a":
                links = 0
            elif tag not in INLINE:
                end_line()
                if open_tags[tag]:
                    close(tag)
            continue
        if tag in RAW:
            at = _RAW_END[tag].search(html, at).start()
            continue
        if tag in INLINE:
            links = 1 if tag == "a" else links
            style = xxhash.xxh64_intdigest(tag, style)
            continue
        end_line()
        if tag in VOID:
            continue
        if open_tags["p"] and stack[-1][0] == "p":
            close("p")
        if tag in ENDS:
            ended, around = (names.split() for names in ENDS[tag])
            for name, *_ in reversed(stack[-8:]):
                if name in ended:
                    close(name)
                    break
                if name in around:
                    break
        names = [name for found_names in _NAMES.findall(found[3]) for name in "".join(found_names).lower().split()]
        parent = stack[-1]
        sign = _DIGITS.sub("0", " ".join([tag, *names]))
        if tag not in REPEATED:
            parent[3][sign] += 1
            sign += f" {parent[3][sign]}"
        stack.append((tag, xxhash.xxh64_intdigest(sign, parent[1]), _role(tag, names, parent[2]), Counter()))
        open_tags[tag] += 1
    end_line()
    return blocks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _site_seed(site: str | None) -> int:
    return xxhash.xxh64_intdigest(site or "")


def _style_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node with text on a page."""
    names = ["page", "node", "role", "content", "style", "size", "linked"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        rows: list[tuple] = []
        for page, site, html in zip(batch["page"].to_pylist(), batch["site"].to_pylist(), batch["html"], strict=True):
            nodes: dict[int, list] = {}
            for node, role, text, linked, style in page_blocks(html.as_py() or "", _site_seed(site)):
                seen = nodes.setdefault(node, [role, 0, 0, 0, 0])
                seen[1] = xxhash.xxh64_intdigest(text, seen[1])
                seen[2] = xxhash.xxh64_intdigest(str(style), seen[2])
                seen[3] += len(text)
                seen[4] += linked
            rows += [(page, _signed(node), role, _signed(content), _signed(style), size, linked)
                     for node, (role, content, style, size, linked) in nodes.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def unimportant_nodes(nodes: DataFrame) -> DataFrame:
    """`node` of every branch to leave out, from the rows of all pages."""
    kinds = F.explode(F.array(F.struct(F.lit(True).alias("text"), F.col("content").alias("value")),
                              F.struct(F.lit(False).alias("text"), F.col("style").alias("value"))))
    seen = (nodes.select("node", "role", "size", "linked", kinds.alias("kind"))
            .groupBy("node", "role", "kind").agg(F.count("*").alias("pages"), F.sum("size").alias("size"), F.sum("linked").alias("linked")))
    pages = F.sum(F.when(F.col("kind.text"), F.col("pages")))

    def entropy(text: bool) -> F.Column:
        mine = F.sum(F.when(F.col("kind.text") == text, F.col("pages") * F.ln("pages")))
        return F.when(pages > 1, 1 - mine / (pages * F.ln(pages))).otherwise(1.0)

    measured = seen.groupBy("node", "role").agg(
        pages.alias("pages"), (CONTENT * entropy(True) + (1 - CONTENT) * entropy(False)).alias("importance"),
        (F.sum("linked") / F.sum("size")).alias("links"))
    importance = (F.col("pages") * F.col("importance") + PRIOR_PAGES) / (F.col("pages") + PRIOR_PAGES) * (1 - F.col("links"))
    named = F.when(F.col("role") < 0, importance / 2).when(F.col("role") > 0, F.greatest(importance, F.lit(LEAST))).otherwise(importance)
    return measured.filter(named < LEAST).select("node")


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for site, html, dropped in zip(batch["site"].to_pylist(), batch["html"], batch["dropped"], strict=True):
            blocks = page_blocks(html.as_py() or "", _site_seed(site))
            out = set(dropped.as_py() or ())
            kept = [text for node, _, text, _, _ in blocks if _signed(node) not in out]
            # Where all of a page repeats elsewhere, what is not named as furniture is its text.
            texts.append(" ".join(kept or [text for _, role, text, _, _ in blocks if role >= 0]))
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of every page as plain text.

    `pages` has `page_id`, `url` and `html`; other columns are not read. Returns `page_id`, `url`, `text` and `n_chars`, one
    row per input row. Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order. A null or empty page, and one without an article, gives an empty text. Pages
    without a host count as one site. Copies of a page count once in the statistics, and repeated rows get equal texts.
    """
    site = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    keyed = pages.select("page_id", "url", "html", site.alias("site"), F.xxhash64("url", "html").alias("page"))
    schema = "page bigint, node bigint, role int, content bigint, style bigint, size bigint, linked bigint"
    nodes = keyed.select("page", "site", "html").mapInArrow(_style_nodes, schema).distinct()
    nodes = write_and_read(pages.sparkSession, nodes, "style_tree")
    dropped = nodes.join(unimportant_nodes(nodes), "node", "left_semi").groupBy("page").agg(F.collect_set("node").alias("dropped"))
    result = StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType()), StructField("n_chars", LongType())])
    return keyed.join(dropped, "page", "left").select("page_id", "url", "site", "html", "dropped").mapInArrow(_main_text, result)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all pages."""
    return main_texts(read_table(spark, folder, "pages"))
