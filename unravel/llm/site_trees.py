"""Main text of web pages, by a style tree of each site.

All pages of a host are merged into one tree of their elements.  A branch that
looks and reads the same on most pages carries little information: its layout
(the order of its children) and its texts have low entropy over the pages.
Such branches are cut from every page, and the text that remains is returned
block by block.

Markup that states its role settles a branch without statistics, because a
host with few pages has none to offer: navigation, forms, adverts, comments
and the like are always cut, and paragraphs of an article always stay, however
often the article was copied.  The tree decides the rest.  Class names are
weaker evidence than elements: ``has-sidebar`` describes a page, not a sidebar.
So they never settle the page's body, an article, or what contains one.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from re import ASCII, IGNORECASE
from re import compile as pattern

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unravel.llm.frames import stored, unused

#: Branches of less importance than this (0 to 1) are cut.
LEAST_IMPORTANCE = 0.3
#: Pages of a host that must show a branch before the tree may cut it.
LEAST_PAGES = 4
#: Share of an inner branch's importance that its layout has; its texts have the rest.
LAYOUT_SHARE = 0.1
#: Hosts' lists of cut branches are broadcast up to this many branches.
BROADCAST_BRANCHES = 200_000

#: Elements that never hold main text.
NOISE_TAGS = frozenset("nav header footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu head title".split())
#: Roles and words of class names and ids that mark what surrounds the main text.
NOISE_WORDS = pattern(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|header|footer|sidebar|side|widget|"
    r"cookies?|consent|notice|gdpr|popup|modal|comments?|replies|disqus|share|sharing|social|related|recommended|promo\w*|newsletter|subscribe|"
    r"login|signup|search|complementary|contentinfo|alert)(?=$|[\s_-])",
    IGNORECASE | ASCII,
)
#: Names of the place for readers' comments, each of which may be an article of its own.
COMMENT_NAMES = frozenset(["comment", "comments", "replies", "disqus"])
MAIN_TAGS = frozenset(["article", "main"])
#: Elements inside a line of text.
INLINE_TAGS = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that another one of the same group, or any other block for p, ends.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Blocks that are text by themselves.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption pre blockquote figure figcaption".split())
_SPACES = pattern(r"\s+")

NOISE, MAIN, OPEN = 0, 1, 2


class PageTree(HTMLParser):
    """Reads a page into blocks of text, each with its branch and what markup says of it.

    ``blocks``: [branch, role, text]; ``layouts``: the children of each branch.
    A branch is the path of elements with their classes and ids.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, branch, role, and the surrounding elements whose names mark them as noise.
        self.path: list[tuple[str, str, int, frozenset[int]]] = [("", "", OPEN, frozenset())]
        self.marked = 0
        self.cleared: set[int] = set()
        self.blocks: list[list] = []
        self.layouts: dict[str, list[str]] = {"": []}
        self.fresh = True
        self.has_main = False

    def _mark(self, marks: frozenset[int]) -> frozenset[int]:
        self.marked += 1
        return marks | {self.marked}

    def close(self) -> None:
        """Ends the page: what names mark is noise unless an article turned up inside."""
        super().close()
        for block in self.blocks:
            if block.pop() - self.cleared:
                block[1] = NOISE

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE_TAGS:
            own = dict(attrs)
            if tag == "br":
                self.handle_data(" ")
            elif tag not in VOID_TAGS and NOISE_WORDS.search(f"{own.get('class') or ''} {own.get('id') or ''}"):
                _, above, role, marks = self.path[-1]
                self.path.append((tag, above + "/" + tag, NOISE if role == NOISE else OPEN, self._mark(marks)))
            elif tag not in VOID_TAGS:
                self.path.append((tag, *self.path[-1][1:]))
            return
        self.fresh = True
        if tag in VOID_TAGS:
            return
        self._close_before(tag)
        own = dict(attrs)
        names = " ".join(own.get(a) or "" for a in ("class", "id", "role"))
        _, above, role, marks = self.path[-1]
        step = f"{tag}.{'.'.join(sorted(names.split()))}" if names.strip() else tag
        branch = f"{above}/{step}"
        if role != NOISE:
            named = NOISE_WORDS.search(names)
            if tag in NOISE_TAGS or self.has_main and tag not in MAIN_TAGS and not COMMENT_NAMES.isdisjoint(names.lower().split()):
                role = NOISE
            elif tag in MAIN_TAGS or own.get("role") == "main":
                role, self.has_main = OPEN if named else MAIN, True
                self.cleared |= marks
            elif named:
                role = OPEN
                if tag not in ("html", "body"):
                    marks = self._mark(marks)
            elif role == MAIN and tag not in TEXT_TAGS:
                role = OPEN
        self.layouts.setdefault(above, []).append(step)
        self.layouts.setdefault(branch, [])
        self.path.append((tag, branch, role, marks))

    def _close_before(self, tag: str) -> None:
        """Elements without an end tag end where the next block begins."""
        ends = _CLOSES.get(tag, ())
        for i in range(len(self.path) - 1, 0, -1):
            name = self.path[i][0]
            if name == "p" or name in ends:
                del self.path[i:]
                return
            if name not in INLINE_TAGS and name not in TEXT_TAGS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.fresh = True
        for i in range(len(self.path) - 1, 0, -1):
            if self.path[i][0] == tag:
                del self.path[i:]
                return
            if tag in INLINE_TAGS and self.path[i][0] not in INLINE_TAGS:
                return

    def handle_data(self, data: str) -> None:
        _, branch, role, marks = self.path[-1]
        if self.fresh or self.blocks[-1][0] != branch or self.blocks[-1][1] != role:
            same_line = not self.fresh and self.blocks
            self.blocks.append([branch, role, "", bool(same_line), marks])
            self.fresh = False
        self.blocks[-1][2] += data


def page_tree(html: str | None) -> PageTree:
    """A page's blocks and layouts; a page cut short keeps what was read."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    return tree


def _inside_main(branch: str) -> bool:
    return any(step.split(".", 1)[0] in MAIN_TAGS or ".main" in step for step in branch.split("/"))


def main_text(tree: PageTree, cut: frozenset[str]) -> str:
    """The blocks that markup or the site's tree keeps, one to a line.

    Where the page has a main element, only text inside it can be main text.
    """
    lines: list[str] = []
    for branch, role, text, same_line in tree.blocks:
        if role == NOISE or tree.has_main and not _inside_main(branch):
            continue
        if role == OPEN and any(branch == c or branch.startswith(c + "/") for c in cut):
            continue
        if same_line and lines:
            lines[-1] += text
        else:
            lines.append(text)
    return "\n".join(t for line in lines if (t := _SPACES.sub(" ", line).strip()))


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and branch that markup doesn't settle: its layout, and each of its texts."""
    for batch in batches:
        rows: dict[str, list] = {"host": [], "branch": [], "value": [], "is_text": []}

        def add(host: str, branch: str, value: str, is_text: bool) -> None:
            for name, item in zip(rows, (host, branch, value, is_text)):
                rows[name].append(item)

        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            tree = page_tree(html)
            texts: dict[str, set[str]] = {}
            for branch, role, text, _ in tree.blocks:
                if role == OPEN and text.strip() and (not tree.has_main or _inside_main(branch)):
                    steps = branch.split("/")
                    for i in range(2, len(steps) + 1):
                        texts.setdefault("/".join(steps[:i]), set()).add(_SPACES.sub(" ", text).strip())
            for branch, own in texts.items():
                add(host, branch, " ".join(tree.layouts.get(branch, [])), False)
                for text in own:
                    add(host, branch, text, True)
        yield pa.RecordBatch.from_pydict(rows, pa.schema([("host", pa.string()), ("branch", pa.string()), ("value", pa.string()), ("is_text", pa.bool_())]))


def site_tree(pages: DataFrame) -> DataFrame:
    """(host, branch, pages, importance) of the merged tree of each host's (host, html) pages.

    Importance is 1 for what is new on every page and 0 for what all pages
    share: entropy of the branch's layouts, and of how each text spreads over
    pages, both relative to the number of pages.
    """
    seen = pages.mapInArrow(_branches, "host string, branch string, value string, is_text boolean")
    counts = seen.groupBy("host", "branch", "is_text", F.xxhash64("value").alias("value")).agg(F.count("*").alias("times"))
    shown = F.sum(F.when(~F.col("is_text"), F.col("times"))).over(Window.partitionBy("host", "branch"))
    spread = F.log("times") / F.log(F.greatest("pages", F.lit(2)))
    return (
        counts.withColumn("pages", shown)
        .groupBy("host", "branch").agg(
            F.max("pages").alias("pages"),
            (1 - F.sum(F.when(~F.col("is_text"), F.col("times") * spread)) / F.max("pages")).alias("layout"),
            (1 - F.avg(F.when(F.col("is_text"), spread))).alias("texts"),
        )
        .select("host", "branch", "pages", (LAYOUT_SHARE * F.col("layout") + (1 - LAYOUT_SHARE) * F.col("texts")).alias("importance"))
    )


def host_of(url: str):
    """The lower-case host of a URL column; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extracted(pages: DataFrame, url_column: str = "url", html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the html column replaced by the main text, empty where there is none.

    White space inside a block is one space, blocks are joined by line breaks,
    and nothing else of the main text is dropped.  Pages without a host are
    judged by markup alone.
    """
    host, cut, html = (unused(pages, name) for name in ("host", "cut", "whole_page"))
    tree = site_tree(pages.select(host_of(url_column).alias("host"), F.col(html_column).alias("html")).where("host != ''"))
    low = stored(tree.where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE)), "low-branches")
    lists = low.groupBy("host").agg(F.collect_set("branch").alias(cut)).withColumnRenamed("host", host)
    if low.limit(BROADCAST_BRANCHES + 1).count() <= BROADCAST_BRANCHES:
        lists = F.broadcast(lists)

    rest = [c for c in pages.columns if c not in (html_column, text_column)]
    joined = pages.withColumn(host, host_of(url_column)).join(lists, host, "left")
    moved = joined.select(*rest, F.col(cut), F.col(html_column).cast("string").alias(html))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_columns
            texts = [main_text(page_tree(page), frozenset(cuts or ())) for cuts, page in zip(batch.column(n - 2).to_pylist(), batch.column(n - 1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], names=[*batch.schema.names[:-2], text_column])

    return moved.mapInArrow(extract, moved.select(*rest, F.lit("").alias(text_column)).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extracted(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
