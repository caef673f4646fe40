"""Main text of web pages, with a style tree merged from all pages of a host.

Menus, adverts and the like come from a site's templates. The pages of a host are
merged by the path of their elements (tags with classes and ids). For each path, the
entropy of what stands there over the host's pages tells how much it matters: how its
children are arranged (presentation) and what it says (content). A branch that is much
the same on every page has low entropy and is removed from each page.

Tags and names that speak of menus, adverts and the like count against a branch too,
which also serves hosts with too few pages to compare. They never remove a branch that
holds the page's article or most of its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textstats.llm.columns import add_columns
from textstats.session import work_path

# A path is judged if this many different pages of the host have it.
LEAST_PAGES = 3
# A branch is removed if its importance is below this share of the greatest one of its host.
LEAST_IMPORTANCE = 0.8
# A page that would keep less than this share of its main text is a copy of others, not a template: it stays whole.
LEAST_LEFT = 0.2
PRESENTATION_WEIGHT = 0.1

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
# Elements whose text a reader doesn't see as text of the page.
UNSEEN = frozenset("button canvas datalist iframe noscript object script select style svg template textarea title".split())
# Elements that seldom hold article text.
BESIDE = frozenset("aside dialog footer form menu nav".split())
WHOLE_PAGE = frozenset("html body main article".split())
# What a class, id or role of such an element is made of.
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promoted related replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
NAME = re.compile(r"[a-z]+")
# Elements that end an open element of the same kind.
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}


def doubt(names: str) -> float:
    """How much a class or id speaks against article text: 1 for ``ad``, a half for ``related-work``, 0 for ``text``."""
    parts = [NAME.findall(name) for name in names.lower().split()]
    return max((sum(word in BESIDE_WORDS for word in words) / len(words) for words in parts if words), default=0.0)


class Element(NamedTuple):
    tag: str
    path: str
    unseen: bool
    part: int
    branch: int


class Block(NamedTuple):
    part: int
    branch: int
    path: str
    text: str


class Page(HTMLParser):
    """The blocks of a page with the path of their element, and the children of each path.

    A part is an article, a main part or the rest of the page (number 0). A branch is an
    element whose tag or name alone says that it isn't article text; 0 is the whole page.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.children: dict[str, list[str]] = {}
        self.parents: dict[str, str] = {}  # the path around each path
        self.doubts: dict[str, float] = {}  # of the paths whose names are partly telling
        self.parts: list[tuple[str, int, bool]] = [("body", 0, False)]  # kind, branch around it, telling name
        self.around: list[int] = [0]  # the branch around each branch
        self.open = [Element("", "", False, 0, 0)]
        self.words: list[str] = []
        self.branch: int | None = None
        comment = html.rfind("<!--")
        if comment > max(html.rfind("-->"), html.lower().rfind("</script")):
            html = html[:comment]  # a comment that never ends hides the rest of the page
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                self.blocks.append(Block(self.open[-1].part, self.branch or 0, self.open[-1].path, text))
            self.words, self.branch = [], None

    def pop(self, depth: int) -> None:
        if any(element.tag not in INLINE for element in self.open[depth:]):
            self.end_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            elif self.words:
                self.words.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            ends = ENDS_ITSELF.get(tag, ()) if tag in ENDS_ITSELF else {"p"}
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ends:
                    self.pop(depth)
                    break
                if self.open[depth].tag not in INLINE:
                    break
        _, path, unseen, part, branch = self.open[-1]
        if not unseen:
            unseen = tag in UNSEEN
            against = doubt(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
            if tag in ("article", "main") and self.parts[part][0] != "article":
                self.parts.append((tag, branch, against > 0))
                part = len(self.parts) - 1
            if tag not in INLINE:
                name = ".".join([tag, *(v for k, v in attrs if v and k in ("class", "id"))])
                self.children.setdefault(path, []).append(name)
                # A hash, since the names of deeply nested elements would add up.
                around, path = path, xxhash.xxh3_64_hexdigest(f"{path}/{name}".encode("utf-8", "replace"))
                self.parents[path] = around
            if tag not in WHOLE_PAGE:
                if (against == 1 or tag in BESIDE or tag == "header" and self.parts[part][0] == "body"
                        or any(k == "hidden" for k, _ in attrs)):
                    self.around.append(branch)
                    branch = len(self.around) - 1
                elif against and tag not in INLINE:
                    self.doubts[path] = against
        self.open.append(Element(tag, path, unseen, part, branch))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.pop(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.words.append(data)
            if data.strip():  # a sentence with a telling name on some of its words stays whole
                branch = self.open[-1].branch
                self.branch = branch if self.branch is None else min(self.branch, branch)

    def ancestors(self, path: str) -> Iterator[str]:
        """The path itself and all paths above it."""
        while path:
            yield path
            path = self.parents[path]

    def main_blocks(self) -> list[Block]:
        """The blocks in articles; without an article those in the main part; else all.

        Branches are left out, but for those around the page's article or most of its text.
        """
        sizes, held = [0] * len(self.parts), [0] * len(self.around)
        for part, branch, _, text in self.blocks:
            sizes[part] += len(text)
            held[branch] += len(text)
        plain = held[0]
        for branch in range(len(held) - 1, 0, -1):
            held[self.around[branch]] += held[branch]
        stays = [2 * size > held[0] for size in held]
        stays[0] = True

        # The page's article: rather one outside all branches, and rather one that isn't named like a comment.
        articles = [(not branch, not named, kind == "article", size, branch)
                    for (kind, branch, named), size in zip(self.parts[1:], sizes[1:]) if size]
        outside, unnamed, _, size, branch = max(articles, default=(False, False, False, 0, 0))
        if unnamed or size > plain:
            while branch:
                stays[branch] = True
                branch = self.around[branch]
        for branch in range(1, len(stays)):
            stays[branch] = stays[branch] and stays[self.around[branch]]

        blocks = [block for block in self.blocks if stays[block.branch]]
        if not outside and size <= plain:
            return blocks
        kinds = {self.parts[block.part][0] for block in blocks}
        best = next((kind for kind in ("article", "main") if kind in kinds), "body")
        return [block for block in blocks if self.parts[block.part][0] == best]

    def main_text(self, low: set[str]) -> str:
        """The main blocks, one per line, without those under the paths ``low``."""
        blocks = self.main_blocks()
        if low and blocks:
            held = Counter()
            for block in blocks:
                for path in self.ancestors(block.path):
                    held[path] += len(block.text)
            whole = sum(len(block.text) for block in blocks)
            low = {path for path in low & held.keys()
                   if held[path] < whole and (2 * held[path] <= whole or path not in self.doubts)}
            left = [block for block in blocks if low.isdisjoint(self.ancestors(block.path))]
            if sum(len(block.text) for block in left) >= LEAST_LEFT * whole:
                blocks = left
        return "\n".join(block.text for block in blocks)


def _host(url_col: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^(?:\w+:)?//([^/?#]*)", 1))


def style_tree(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host``, ``path``, ``pages`` and ``importance`` of every element path with text.

    Importance is an entropy from 0 to 1, less the doubt that a partly telling name casts on the path.
    Pages of a host with the same main text count once, whatever stands around it, so a much copied article
    doesn't look like a template.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                html = html.as_py() or ""
                page, copy = Page(html), digest(html.encode("utf-8", "replace")) >> 1
                number = digest(page.main_text(set()).encode("utf-8", "replace")) >> 1
                said: dict[str, list[str]] = {}
                for block in page.blocks:
                    for above in page.ancestors(block.path):
                        said.setdefault(above, []).append(block.text)
                for path, texts in said.items():
                    rows.append((host, path, page.doubts.get(path, 0.0), number, copy,
                                 digest("\n".join(texts).encode("utf-8", "replace")) >> 1,
                                 digest(" ".join(page.children.get(path, [])).encode("utf-8", "replace")) >> 1))
            kinds = [pa.string(), pa.string(), pa.float64(), *[pa.int64()] * 4]
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["host", "path", "doubt", "page", "copy", "said", "arranged"])

    source = pages.select(_host(url_col).alias("host"), F.col(html_col).cast("string").alias("html"))
    found = source.where("host != ''").mapInArrow(
        features, "host string, path string, doubt double, page long, copy long, said long, arranged long")
    found = found.groupBy("host", "path", "page").agg(
        F.max("doubt").alias("doubt"), *[F.min_by(c, "copy").alias(c) for c in ("said", "arranged")])
    n = F.col("n")
    both = F.explode(F.create_map(F.lit(True), "said", F.lit(False), "arranged")).alias("content", "value")
    values = found.select("host", "path", "doubt", both).groupBy("host", "path", "content", "value").agg(
        F.count("*").alias("n"), F.max("doubt").alias("doubt"))
    total = values.groupBy("host", "path", "content").agg(
        F.sum("n").alias("pages"), F.sum(n * F.log(n)).alias("same"), F.max("doubt").alias("doubt"))
    # Entropy with the number of pages as its base: 0 if all pages are alike, 1 if all differ.
    entropy = F.when(F.col("pages") > 1, 1 - F.col("same") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    weight = F.when(F.col("content"), 1 - PRESENTATION_WEIGHT).otherwise(PRESENTATION_WEIGHT)
    return total.groupBy("host", "path").agg(
        F.max("pages").alias("pages"), (F.sum(weight * entropy) - F.max("doubt")).alias("importance"))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the blocks of the article in page order, one per line.

    White space within a block becomes one space and character references are
    decoded. A null or empty page, or one without article text, gives an empty text.
    Pages without a host aren't compared with others. All other columns are kept.
    """
    # Each host is its own measure: what its articles reach, its templates don't.
    judged = style_tree(pages, url_col, html_col).where(F.col("pages") >= LEAST_PAGES).withColumn(
        "most", F.max("importance").over(Window.partitionBy("host")))
    repeated = judged.where(F.col("importance") < LEAST_IMPORTANCE * F.col("most"))
    removed = repeated.groupBy(F.col("host").alias("_host")).agg(F.sort_array(F.collect_set("path")).alias("_removed"))
    # Saved, so that Spark knows its size before the join. While it is small enough to broadcast, the pages stay
    # where they are; beyond that, adaptive execution splits a host with very many pages.
    path = work_path(pages.sparkSession, "templates")
    removed.write.parquet(path)
    removed = pages.sparkSession.read.schema(removed.schema).parquet(path)
    known = pages.withColumn("_of", _host(url_col)).join(removed, F.col("_of") == F.col("_host"), "left")

    def maker():
        def make(html: pa.Array, low: pa.Array) -> list[pa.Array]:
            rows = zip(html.to_pylist(), low.to_pylist())
            return [pa.array([Page(h or "").main_text(set(r or ())) for h, r in rows], pa.string())]

        return make

    given = [F.col(html_col).cast("string"), F.col("_removed")]
    return add_columns(known, given, "main_text string", maker).drop("_of", "_host", "_removed")
