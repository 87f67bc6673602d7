"""Main text of web pages, found where most pages of a host have it.

Every page's containers are scored by the text they hold, and each page votes, with its
best container's score, for that container's path of tags and classes. Digits in classes
count as one sign, so numbered classes share a path. The votes are summed per host in
Spark, and every page is then extracted at the first path of its host's ranking that it
has, or at its own best container where it has none of them.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlspark.sources.snapshot import materialize

PATHS_PER_HOST = 5
# Elements whose text is never part of an article.
LEFT_OUT = frozenset(
    "head nav header footer aside script style noscript template button select option textarea svg iframe object "
    "dialog menu".split()
)
# Words in a class, an id or a role that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bwith)(?<!\bno)(?<!\bwithout)[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|popup|modal|newsletter|subscribe|"
    r"nav|navigation|navbar|menu|breadcrumbs?|sidebar|footer|header|masthead|comments?|disqus|replies|"
    r"related|recommended|complementary|contentinfo|"
    r"(?:notice|search|share|sharing|social)(?=$|\s|[_-](?:area|bar|block|box|buttons?|container|form|icons?|inner|links?|list|menu|message|"
    r"panel|section|text|tools?|widget|wrap|wrapper)(?:$|[\s_-])))(?:$|[\s_-])",
    re.I,
)
# Such elements often hold articles or more text than the page's own article does.
OTHER_TEXTS = re.compile(r"comment|disqus|replies|related|recommended", re.I)
CONTAINERS = frozenset("article main section div td body".split())
PREFERENCE = {"article": 1.5, "main": 1.3, "body": 0.9, "html": 0.9}
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
    "html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TEXT_ONLY = frozenset("script style textarea title noscript iframe".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)", re.S
)
NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I | re.S)


class Node:
    """An element: its path, whether its text is left out, and the text it holds."""

    __slots__ = ("tag", "path", "names", "marked", "left_out", "skip", "linked", "parent", "first", "last", "letters", "in_links", "unlinked", "holds")

    def __init__(self, tag: str, names: str, parent: Node | None, first: int, spared: bool = False):
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        label = re.sub(r"\d+", "0", ".".join([tag, *sorted(set(names.split()))]))
        self.path = f"{parent.path}/{label}" if parent else label
        self.names = names
        self.marked = tag == "form" or tag not in ("html", "body", "article", "main") and bool(SURROUNDINGS.search(names))
        self.left_out = bool(parent and parent.left_out or tag in LEFT_OUT)
        self.skip = bool(parent and parent.skip or self.left_out or self.marked and not spared)
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.letters = self.in_links = self.unlinked = 0
        self.holds = {tag}


def encloses_article(node: Node, page: Node) -> bool:
    """Whether an element that looks like surroundings holds the page's main text instead."""
    if "main" in node.holds or 10 * node.unlinked > 9 * page.unlinked:
        return node.unlinked > 0
    signs = {"h1"} if OTHER_TEXTS.search(node.names) else {"h1", "article"}
    return 2 * node.unlinked > page.unlinked and not signs.isdisjoint(node.holds)


def read_page(page: str, spared: frozenset[int] = frozenset()) -> tuple[list[Node], list[str | None]]:
    """The containers of a page and its kept texts in order; None stands between blocks.

    A form, or an element whose names mark surroundings, is left out unless it encloses the
    main text; the page is then read again with the places of such elements in ``spared``.
    """
    root = top = Node("html", "", None, 0)
    marked: dict[int, Node] = {}
    containers: list[Node] = []
    texts: list[str | None] = []

    def add(text: str) -> None:
        if text and not top.left_out and not top.linked:
            top.unlinked += len(text.strip())
        if text and not top.skip:
            texts.append(text)
            n = len(text)
            top.letters += n
            if top.linked:
                top.in_links += n

    def close(node: Node) -> Node:
        node.last = len(texts)
        if node.parent:
            node.parent.letters += node.letters
            node.parent.in_links += node.in_links
            node.parent.unlinked += node.unlinked
            if not node.left_out:
                node.parent.holds |= node.holds
        return node.parent or node

    at = 0
    while found := MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        ends, tag = found[1], (found[2] or "").lower()
        if not tag or tag == "html":
            continue
        if tag == "br":
            add("\n")
            continue
        if tag in BLOCKS and texts and texts[-1] is not None:
            texts.append(None)
        if ends:
            node = top
            while node is not root and node.tag != tag:
                # An end tag of inline markup does not reach out of its block.
                node = root if node.tag in CONTAINERS and tag not in BLOCKS and tag not in LEFT_OUT else node.parent
            if node is not root:
                while top is not node:
                    top = close(top)
                top = close(top)
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:
            # A block ends an open paragraph, and a list item or cell the one before it.
            shut = CLOSED_BY.get(tag, set()) | {"p"}
            node = top
            while node is not root and node.tag not in shut and node.tag not in CONTAINERS and node.tag not in ("ul", "ol", "dl", "table"):
                node = node.parent
            if node is not root and node.tag in shut:
                while top is not node:
                    top = close(top)
                top = close(top)
        names = " ".join(a or b or c for k, a, b, c in NAMES.findall(found[3])) if found[3] else ""
        top = Node(tag, names, top, len(texts), at in spared)
        if top.marked and not top.left_out:
            marked[at] = top
        if tag in CONTAINERS and not top.skip:
            containers.append(top)
        if tag in TEXT_ONLY:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if top.skip or tag != "noscript":
                add(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
            top = close(top)
    add(page[at:])
    while top is not root:
        top = close(top)
    close(root)
    if marked and not spared:
        spared = frozenset(place for place, node in marked.items() if encloses_article(node, root))
        if spared:
            return read_page(page, spared)
    return [root, *containers], texts


def best_container(containers: list[Node]) -> tuple[Node, float]:
    """The container with the most text, and its score.

    Text in links counts against it. Articles are preferred to what encloses them unless
    much more text stands beside them; of equal containers the innermost wins.
    """
    best = max(reversed(containers), key=lambda c: (c.letters - 2 * c.in_links) * PREFERENCE.get(c.tag, 1.0))
    return best, float(max(best.letters - 2 * best.in_links, 0))


def text_of(parts: list[str | None]) -> str:
    """Blocks joined by newlines, each with its character references decoded and its white
    space turned into single spaces."""
    blocks, block = [], []
    for part in [*parts, None]:
        if part is not None:
            block.append(part)
        elif block:
            text = " ".join(html.unescape("".join(block)).split())
            if text:
                blocks.append(text)
            block = []
    return "\n".join(blocks)


def vote(page: str) -> tuple[str, float]:
    """The path of a page's best container and the score it votes with."""
    best, score = best_container(read_page(page)[0])
    return best.path, score


def extract(page: str, paths: list[str] | None = None) -> str:
    """The main text of a page at the first of ``paths`` that it has, else at its own best."""
    containers, texts = read_page(page)
    at_path = defaultdict(list)
    for c in containers:
        at_path[c.path].append(c)
    for path in paths or []:
        if any(c.letters for c in at_path[path]):
            return "\n".join(filter(None, (text_of(texts[c.first : c.last]) for c in at_path[path])))
    best, _ = best_container(containers)
    return text_of(texts[best.first : best.last])


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, paths): every host's container paths by their summed votes, best first."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [vote(page.as_py()) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())],
                names=["host", "path", "score"],
            )

    with_host = pages.select(host_of(url_col).alias("host"), F.col(html_col).alias("html"))
    cast = with_host.filter("host is not null and html <> ''").mapInArrow(votes, "host string, path string, score double")
    summed = cast.filter("score > 0").groupBy("host", "path").agg(F.sum("score").alias("score"))
    # Each task passes on only its best rows of a host, so no host's paths all meet.
    order = Window.partitionBy("host").orderBy(F.desc("score"), F.desc("path"))
    best = summed.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PATHS_PER_HOST)
    return best.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("place", "path")))["path"].alias("paths"))


def host_of(url_col: str):
    """The lower-case host of a URL without its port; null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every row. A null or empty page, or one without text, gives an
    empty text; a page without a host is extracted by itself."""
    kind = pages.schema[id_col].dataType.simpleString()
    paths = materialize(host_paths(pages, url_col, html_col), "host-paths")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [extract(p.as_py() or "", w.as_py()) for p, w in zip(part.column(2), part.column(3))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(found, pa.string())], names=["id", "url", "text"]
                )

    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(url_col).alias("host")
    )
    return rows.join(paths, "host", "left").select("id", "url", "html", "paths").mapInArrow(texts, f"id {kind}, url string, text string")
