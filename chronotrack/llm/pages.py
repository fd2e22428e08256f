"""Main text of web pages by a site style tree.

Pages of a host are merged into one tree: a node is a path of block elements with their classes.
A node that looks and reads alike on every page is presentation; one whose layout
and text differ from page to page is content. Importance is the entropy of a node's layouts
and texts over its pages, relative to the largest possible. Branches of low importance are
cut from each page, inside an article too; there, only containers are cut, so a heading or paragraph that
articles share stays. A node seen on one page of its host takes the importance that its path has over all hosts.

Elements, roles and names that say what surrounds an article are hints that a branch isn't content
even if it differs from page to page, as adverts do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from chronotrack.llm.tables import BROADCAST_ROWS, stored
from chronotrack.session import load_table

IMPORTANT = 0.7

# Elements that hold an article, and elements, roles and names that never belong to one.
ARTICLE = {"article", "main"}
AROUND = {"nav", "footer", "aside", "header", "form", "dialog", "menu", "button", "select", "template"}
AROUND_ROLES = {"banner", "navigation", "complementary", "contentinfo", "search", "alert", "dialog", "form"}
COMMENT_WORDS = {"comment", "comments", "disqus"}
AROUND_WORDS = COMMENT_WORDS | {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer",
    "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
    "sharing", "sidebar", "social", "sponsored", "subscribe", "widget"}
# Words that may stand beside those in a name such as "site-header". With any other word a name says nothing.
PLACE_WORDS = {"area", "bar", "body", "bottom", "box", "div", "global", "left", "list", "main", "page", "primary", "right", "secondary",
               "section", "site", "top"}
# Elements inside an article that the style tree may cut.
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "figure", "center", "details", "fieldset", "article"}
# Elements whose content isn't text, and elements without content.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "object", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that flow inside a block; all others begin a block of their own.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "nobr", "output", "picture", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var"}
# Elements that an opening tag of the same group closes.
CLOSES = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]

# A quote that is never closed doesn't belong to the tag.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
                  r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


def digest(*parts) -> int:
    """A hash of some values that fits a long."""
    return xxh3_64_intdigest(repr(parts).encode("utf-8", "surrogatepass")) >> 1


@dataclass
class Node:
    parent: Node | None
    tag: str
    path: int                  # hash of the tags and names from the root
    around: bool = False       # by its tag or role
    named: set = field(default_factory=set)   # surrounding parts that its names stand for
    article: bool = False
    inner: list = field(default_factory=list)  # tags of the blocks in it
    texts: list = field(default_factory=list)  # hashes of the texts in it


@dataclass
class Page:
    nodes: list[Node]                # parents first
    blocks: list[tuple[Node, str]]   # in page order


def _open(parent: Node, tag: str, attributes: str) -> Node:
    name, aside, named = tag, False, set()
    for kind, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        if kind.lower() == "role":
            aside = value in AROUND_ROLES
            continue
        for token in value.split():
            words = set(re.findall(r"[a-z]+", token))
            name += "." + "-".join(sorted(words))
            if words <= AROUND_WORDS | PLACE_WORDS and tag not in {"html", "body", "main"}:
                named |= words & AROUND_WORDS
    heading = tag == "header" and parent.article  # an article's own header holds its title
    return Node(parent, tag, digest(parent.path, name), aside or tag in AROUND and not heading, named, parent.article or tag in ARTICLE)


def parse(html: str) -> Page:
    """The block elements of a page and their texts; tags may be missing, crossed, unclosed or deeply nested."""
    root = Node(None, "", 0)
    stack, page, at, text = [root], Page([root], []), 0, []
    opened: Counter = Counter()
    article_seen = False

    def end_block() -> None:
        if words := " ".join(unescape("".join(text)).split()):
            page.blocks.append((stack[-1], words))
        text.clear()

    def close(depth: int) -> None:
        end_block()
        opened.subtract(n.tag for n in stack[depth:])
        del stack[depth:]

    while at < len(html):
        found = _TAG.search(html, at)
        text.append(html[at:found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6]
        if tag == "br":
            text.append(" ")
        if not tag or tag in VOID or tag in INLINE:
            continue
        if closing:
            if opened[tag] > 0:
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag))
            else:
                end_block()
            continue
        if tag in SILENT:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        end_block()
        if stack[-1].tag == "p" or any(tag in group and stack[-1].tag in group for group in CLOSES):
            close(len(stack) - 1)
        node = _open(stack[-1], tag, attributes)
        if tag in ARTICLE and not article_seen and not node.named:
            # What holds the page's first article is a frame around everything, whatever its name.
            article_seen = True
            for outer in stack:
                outer.named &= COMMENT_WORDS
        stack[-1].inner.append(tag)
        stack.append(node)
        opened[tag] += 1
        page.nodes.append(node)
    end_block()
    return page


def main_text(html: str, cut: set[int]) -> str:
    """Text of a page without what surrounds its article and without the branches in ``cut``."""
    page, around, low = parse(html), set(), set()
    for node in page.nodes:
        if node.around or node.named or id(node.parent) in around:
            around.add(id(node))
        elif id(node.parent) in low or node.path in cut and (not node.article or node.tag in CONTAINERS and node.parent.article):
            low.add(id(node))
    blocks = [(n, t) for n, t in page.blocks if id(n) not in around]
    articles = [(n, t) for n, t in blocks if n.article]
    kept = [t for n, t in articles or blocks if id(n) not in low]
    whole = [t for _, t in articles or blocks]
    # Where cutting would take most of an article or all of a page, the host's pages are copies of each other.
    copies = 2 * sum(map(len, kept)) < sum(map(len, whole)) if articles else not kept
    return " ".join(whole if copies else kept)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the layout and text of each node, once per page and path."""
    for batch in batches:
        out: list[tuple] = []
        for host, html in zip(*(batch.column(i).to_pylist() for i in range(2))):
            page = parse(html or "")
            for node, text in page.blocks:
                node.texts.append(digest(text))
            seen: dict[int, tuple[list, list]] = {}
            for node in reversed(page.nodes[1:]):
                own = digest(node.texts)
                node.parent.texts.append(own)
                layout, texts = seen.setdefault(node.path, ([], []))
                layout.append(node.inner)
                texts.append(own)
            out.extend((host, path, digest(layout), digest(texts)) for path, (layout, texts) in seen.items())
        hosts, *hashes = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *(pa.array(h, pa.int64()) for h in hashes)],
                                         ["host", "path", "layout", "text"])


def _evenness(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Entropy of values over a node's pages, from 0 (one value) to 1 (all differ)."""
    pages = F.sum("n")
    spread = F.log(pages) - F.sum(F.col("n") * F.log("n")) / pages
    return counts.groupBy(*keys).agg(pages.alias("pages"), (spread / F.log(F.greatest(pages, F.lit(2)))).alias(name))


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every node (``host``, ``path``) of pages given as ``host`` and ``html``.

    A node on a single page has the importance of its path over all hosts, 1 if there is no other page.
    """
    nodes = stored(pages.select("host", "html").mapInArrow(_describe, "host string, path long, layout long, text long"), "page-nodes")

    def importance(keys: list[str]) -> DataFrame:
        layouts = _evenness(nodes.groupBy(*keys, "layout").agg(F.count("*").alias("n")), keys, "layouts")
        texts = _evenness(nodes.groupBy(*keys, "text").agg(F.count("*").alias("n")), keys, "texts").drop("pages")
        return layouts.join(texts, keys).select(
            *keys, "pages", F.when(F.col("pages") > 1, F.greatest("layouts", "texts")).otherwise(1.0).alias("importance"))

    everywhere = importance(["path"]).select("path", F.col("importance").alias("common"))
    return (importance(["host", "path"]).join(everywhere, "path")
            .withColumn("importance", F.when(F.col("pages") > 1, F.col("importance")).otherwise(F.col("common")))
            .select("host", "path", "pages", "importance"))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` (blocks joined by one space, character
    references decoded, empty if there is none) and ``n_chars``. A null html is an empty page; pages
    without a readable url count as one host. Elements may be nested to any depth. Repeated rows
    and copies of a page each give their text.
    """
    read = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.lower(F.regexp_extract(url_col, _HOST, 1)), F.lit("")).alias("host"),
                        F.col(html_col).cast("string").alias("html"))
    cuts = stored(style_tree(read).where(F.col("importance") < IMPORTANT)
                  .groupBy("host").agg(F.collect_list("path").alias("cut")), "low-branches")
    # Hosts hold any number of branches, so those count, not the hosts.
    if (cuts.agg(F.sum(F.size("cut"))).first()[0] or 0) <= BROADCAST_ROWS:
        cuts = F.broadcast(cuts)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", set(cut or ())) for html, cut in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (read.join(cuts, "host", "left").select("page_id", "url", "html", "cut")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of all captured pages."""
    return extract_pages(load_table(spark, tables_dir, "pages"))
