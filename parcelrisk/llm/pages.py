"""The main text of web pages, by wrapper induction over the pages of each host.

A page is read as a tree of its block elements, in which neighbours of the same kind are one node.
The most common tree of a host is its reference. Every other tree is aligned with it by simple tree
matching, which finds the largest set of node pairs that keeps order and nesting. What pages say at
the same node is then compared: a text that nearly all of them repeat belongs to the template, what
varies is content. Of the content, the article stays. Parts whose element or class says that they
are menus, adverts or other surroundings go, also where their texts vary.

Trees and hashes of texts are counted by Spark; no task needs all pages of a host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.llm.frames import delete, written

# A text is part of the template if so many pages of different content, and this share of them, have it at one node.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.75
# Trees with a smaller share of matching nodes have no common template.
ALIKE = 0.5
# Elements nested deeper count with the one around them.
DEEPEST = 100
ROWS_AT_ONCE = 500

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("canvas iframe math noscript object script style svg template textarea title".split())
RUNNING_TEXT = set("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
# An element that may be left open, and those within which the next one of its kind does not end it.
OPEN_ENDED = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
SURROUNDINGS = set("aside button dialog footer form menu nav select".split())
# Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts, forms and comments.
SURROUNDING_WORDS = set(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright dialog disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo"
    " related replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# A class such as "with-sidebar" is about the layout of what it marks.
LAYOUT_WORDS = {"has", "no", "with", "without"}


class _Outline(HTMLParser):
    """The block elements of a page as a tree, in the order they start, and the text blocks with their nodes."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.labels, self.tags, self.marked = [-1], [""], [""], [False]
        self.latest = [-1]  # the last child of each node
        self.open: list[tuple[str, int]] = [("", 0)]
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.unseen = ""
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1][1], text))
        self.text = []

    def _child(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        node = self.open[-1][1]
        if len(self.open) > DEEPEST:
            return node
        about = {k: v or "" for k, v in attrs}
        names = " ".join(about.get(k, "") for k in ("id", "class", "role"))
        hidden = "hidden" in about or "display:none" in about.get("style", "").replace(" ", "").lower()
        label = "text" if tag in RUNNING_TEXT and not names else re.sub(r"\d+", "0", f"{tag} {names}".strip())
        label = f"{label} hidden" if hidden else label
        last = self.latest[node]
        if last >= 0 and self.labels[last] == label:
            return last
        words = set()
        for name in names.split():
            parts = {w.lower() for w in re.findall(r"[A-Z]*[a-z]+|[A-Z]+", name)}
            words |= set() if parts & LAYOUT_WORDS else parts
        self.latest[node] = len(self.parents)
        self.latest.append(-1)
        self.parents.append(node)
        self.labels.append(label)
        self.tags.append(tag)
        self.marked.append(hidden or bool(words & SURROUNDING_WORDS))
        return self.latest[node]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen or tag in INLINE:
            return
        if tag in EMPTY:
            self.text.append("" if tag == "wbr" else " ")
            if tag == "hr":
                self._end_block()
            return
        if tag in UNSEEN:
            self.unseen = tag
            return
        self._end_block()
        if self.open[-1][0] == "p":
            self.open.pop()
        for i in range(len(self.open) - 1, 0, -1):
            if tag not in OPEN_ENDED or self.open[i][0] in OPEN_ENDED[tag]:
                break
            if self.open[i][0] == tag:
                del self.open[i:]
                break
        self.open.append((tag, self._child(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag not in INLINE and tag not in EMPTY:
            self._end_block()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)

    def content(self) -> list[tuple[int, str]]:
        """The text blocks of the article, or of the whole page if it marks none, without their surroundings."""
        tags, marked, n = self.tags, self.marked, len(self.tags)
        # What a class says about an element that holds the article is about its layout.
        held = next((i for i in range(n) if tags[i] in ("article", "main") and not marked[i]), 0)
        around = set()
        while held > 0:
            around.add(held)
            held = self.parents[held]
        off, article, main = [False] * n, [False] * n, [False] * n
        for i in range(1, n):
            up = self.parents[i]
            own_header = tags[i] == "header" and not (article[up] or main[up])
            says_so = marked[i] and i not in around and tags[i] not in ("html", "body") and not (tags[i] == "header" and article[up])
            off[i] = off[up] or tags[i] in SURROUNDINGS or own_header or says_so
            article[i] = not off[i] and (article[up] or tags[i] == "article")
            main[i] = not off[i] and (main[up] or tags[i] == "main")
        inside = article if any(article) else main if any(main) else [True] * n
        return [(node, text) for node, text in self.blocks if inside[node] and not off[node]]


def matched(parents: list[int], labels: list[str], other_parents: list[int], other_labels: list[str]) -> dict[int, int]:
    """Simple tree matching: pairs of nodes with equal labels that keep order and nesting, as many as there can be."""

    def children(up: list[int]) -> list[list[int]]:
        below: list[list[int]] = [[] for _ in up]
        for i, parent in enumerate(up[1:], 1):
            below[parent].append(i)
        return below

    here, there = children(parents), children(other_parents)

    def match(a: int, b: int) -> tuple[int, tuple]:
        """The number of pairs below and with ``a`` and ``b``, and the pairs as a nested tuple."""
        before = [(0, ())] * (len(there[b]) + 1)
        for i in here[a]:
            now = [(0, ())]
            for k, j in enumerate(there[b]):
                best = max(before[k + 1], now[k], key=lambda found: found[0])
                if labels[i] == other_labels[j]:
                    size, pairs = match(i, j)
                    if before[k][0] + size > best[0]:
                        best = (before[k][0] + size, (before[k][1], pairs))
                now.append(best)
            before = now
        return before[-1][0] + 1, ((a, b), before[-1][1])

    found, waiting = {}, [match(0, 0)[1]]
    while waiting:
        part = waiting.pop()
        if part and isinstance(part[0], int):
            found[part[0]] = part[1]
        else:
            waiting.extend(part)
    return found


def _code(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts)) - (1 << 63)


def _read(pages: DataFrame, columns: dict[str, str], row) -> DataFrame:
    """``row`` of each page's outline, beside all columns but ``html``."""
    kept = pages.drop("html")
    others, names, types = kept.columns, list(columns), pa.schema([(c, t) for c, (_, t) in columns.items()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [row(_Outline(h.as_py() or "")) for h in part.column("html")]
                made = [pa.array([f[i] for f in found], t.type) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *made], [*others, *names])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"{c} {t}" for c, (t, _) in columns.items()]
    return pages.select(*others, "html").mapInArrow(read, ", ".join(fields))


def _tree_code(page: _Outline) -> int:
    return _code(*map(str, page.parents), *page.labels)


def _aligned(outlines: DataFrame) -> DataFrame:
    """For each tree of a host: ``template``, the tree whose template it follows, and ``places``, the node there for each node."""
    trees = outlines.where("host is not null").groupBy("host", "tree").agg(F.count(F.lit(1)).alias("n"), F.any_value("parents").alias("parents"), F.any_value("labels").alias("labels"))
    trees = written(trees, "page-trees")
    common = trees.groupBy("host").agg(F.max_by(F.struct("tree", "parents", "labels"), F.struct("n", "tree")).alias("common"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            template, places = [], []
            for tree, parents, labels, common in zip(*(batch.column(c).to_pylist() for c in ("tree", "parents", "labels", "common"))):
                pairs = {i: i for i in range(len(parents))} if tree == common["tree"] else matched(parents, labels, common["parents"], common["labels"])
                alike = len(pairs) >= ALIKE * max(len(parents), len(common["parents"]))
                template.append(common["tree"] if alike else tree)
                # A node without a partner gets a number of its own, which no node of the template has.
                places.append([pairs.get(i, -1 - i) if alike else i for i in range(len(parents))])
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"), pa.array(template, pa.int64()), pa.array(places, pa.list_(pa.int32()))], ["host", "tree", "template", "places"])

    return written(trees.join(written(common, "common-trees"), "host").drop("n").mapInArrow(align, "host string, tree long, template long, places array<int>"), "aligned-trees")


def template_texts(pages: DataFrame) -> DataFrame:
    """``host``, ``tree`` and ``repeated``: hashes of the texts that pages with this tree have from their host's template.

    Pages count as different by their longest text, so that copies of one article make no template.
    """

    def outline(page: _Outline) -> tuple:
        blocks = page.content()
        longest = _code(max((t for _, t in blocks), key=len, default=""))
        return _tree_code(page), page.parents, page.labels, longest, [{"node": n, "text": _code(t)} for n, t in blocks]

    block = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.int64())]))
    columns = {
        "tree": ("long", pa.int64()), "parents": ("array<int>", pa.list_(pa.int32())), "labels": ("array<string>", pa.list_(pa.string())),
        "longest": ("long", pa.int64()), "blocks": ("array<struct<node:int,text:long>>", block),
    }
    outlines = written(_read(pages.select("host", "html"), columns, outline), "outlines")
    aligned = _aligned(outlines)
    placed = outlines.drop("parents", "labels").join(aligned, ["host", "tree"])
    pages_of = placed.groupBy("host", "template").agg(F.count_distinct("longest").alias("pages"))
    said = placed.select("host", "template", "longest", "places", F.explode("blocks").alias("b"))
    said = said.select("host", "template", "longest", F.col("places")[F.col("b.node")].alias("place"), "b.text").distinct()
    counts = said.groupBy("host", "template", "place", "text").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    repeated = counts.join(pages_of, ["host", "template"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    # At most a few more texts than a page has at its template's nodes.
    repeated = repeated.groupBy("host", "template").agg(F.collect_set("text").alias("repeated"))
    found = written(aligned.select("host", "tree", "template").join(repeated, ["host", "template"]).drop("template"), "template-texts")
    delete(outlines, aligned)
    return found


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (which also has ``html``); other columns are ignored.

    ``text`` has one line for each block of the article, in page order, with white space as single
    spaces and character references decoded. It is empty for a null or empty page and for one without
    an article. Pages without a readable host have no template, only surroundings. Repeated rows count each.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    template = template_texts(hosted)

    def texts(page: _Outline) -> tuple:
        return _tree_code(page), [{"code": _code(t), "text": t} for _, t in page.content()]

    block = pa.list_(pa.struct([("code", pa.int64()), ("text", pa.string())]))
    read = _read(hosted, {"tree": ("long", pa.int64()), "blocks": ("array<struct<code:long,text:string>>", block)}, texts)
    own = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("repeated", b["code"]), F.lit(False)))
    return read.join(template, ["host", "tree"], "left").select("page_id", "url", F.array_join(F.transform(own, lambda b: b["text"]), "\n").alias("text"))
