"""Main-text extraction from web pages by tag-path ratios.

Every text node of a page belongs to the path of tags from the root to it.
Text length and punctuation are gathered per path; article text has long,
punctuated nodes and menus, notices and footers do not. The two ratios are
smoothed over neighbouring paths, fused into one weight, and paths above a
threshold mark the container whose text is the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.llm.tables import read

#: Elements whose text starts and ends a block of its own.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that never hold article text.
NEVER_TEXT = frozenset(
    "head script style noscript template nav footer aside button select textarea option iframe object svg canvas "
    "audio video dialog menu".split()
)
#: Names in a class, id or role that mark furniture, notices, adverts and comments.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup "
    "promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: A name that starts so tells what an element has beside it, not what it is.
BESIDE = frozenset("has with no without is".split())
#: A header whose name starts so is the article's own.
OWN = frozenset("article entry post story content".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may hold an article whatever their class says.
CONTAINERS = frozenset("html body main article".split())
SECTIONS = CONTAINERS | {"div", "section", "td"}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")
WORD = re.compile(r"[A-Za-z]+")
HEADINGS = ("h1", "h2")
#: Opening one of these ends an open element of the same group, as in browsers.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}


def _is_furniture(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names furniture, alone or as a word of a compound name."""
    for key, value in attrs:
        if key in ("class", "id", "role"):
            for name in (value or "").lower().split():
                words = WORD.findall(name)
                if words and words[0] not in BESIDE:
                    found = FURNITURE.intersection(words)
                    if found and not (found == {"header"} and words[0] in OWN):
                        return True
    return False


class _Nodes(HTMLParser):
    """Collects text nodes as (path, furniture, block number, text).

    Paths and furniture are numbered from 1 (0 is none), parents first, so a
    deep page costs no more than a flat one of its length.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Parent and tag of each path, and the number of a path by both.
        self.paths: list[tuple[int, str]] = [(0, "")]
        self.known: dict[tuple[int, str], int] = {}
        #: Of each piece of furniture the one around it, and whether it may turn out to wrap the article.
        self.furniture: list[tuple[int, bool]] = [(0, False)]
        self.forms: set[int] = set()
        #: Furniture around each article or main element.
        self.articles: list[int] = []
        #: Open elements: tag, path, furniture, whether the text is dropped.
        self.stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
        self.open: Counter[str] = Counter()
        self.block = 0
        self.nodes: list[tuple[int, int, int, str]] = []

    def _cut(self, depth: int) -> None:
        tags = [tag for tag, *_ in self.stack[depth:]]
        if not BLOCKS.isdisjoint(tags):
            self.block += 1
        self.open.subtract(tags)
        del self.stack[depth:]

    def _close(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Closes the innermost open element of `tags`, unless one of `within` is in between."""
        if any(self.open[tag] for tag in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth][0] in tags:
                    self._cut(depth)
                    return
                if self.stack[depth][0] in within:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._close({"p"}, SECTIONS | {"table", "button"})
        if tag == "body":
            self._close({"head"})
        if tag in ENDS:
            self._close(ENDS[tag], {"ul", "ol", "dl", "table", "select"} - {tag})
        _, path, furniture, dropped = self.stack[-1]
        if tag == "br":
            self.nodes.append((path, furniture, self.block, " "))
        if tag in EMPTY:
            return
        if tag in ("article", "main") and not dropped:
            self.articles.append(furniture)
        in_article = self.open["article"] or self.open["main"]
        dropped = dropped or tag in NEVER_TEXT or tag not in CONTAINERS and any(key == "hidden" for key, _ in attrs)
        is_header = tag == "header" and not in_article
        if is_header or tag == "form" or tag not in CONTAINERS and tag != "header" and _is_furniture(attrs):
            self.furniture.append((furniture, not is_header))
            furniture = len(self.furniture) - 1
            if tag == "form":
                self.forms.add(furniture)
        if (path, tag) not in self.known:
            self.known[path, tag] = len(self.paths)
            self.paths.append((path, tag))
        self.stack.append((tag, self.known[path, tag], furniture, dropped))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        self._close({tag})

    def handle_data(self, data: str) -> None:
        _, path, furniture, dropped = self.stack[-1]
        if not dropped and data:
            self.nodes.append((path, furniture, self.block, data))

    def visible(self) -> list[tuple[int, int, str]]:
        """The text nodes outside furniture, as (path, block number, text).

        A form or a named element that holds most of the page's text is not
        furniture but a wrapper, if all articles of the page lie in furniture.
        A named element must hold one of them.
        """
        held = [0] * len(self.furniture)
        for _, furniture, _, text in self.nodes:
            held[furniture] += len(text.strip())
        total = sum(held)
        around = [False] * len(held)
        for furniture in self.articles:
            around[furniture] = True
        for i in range(len(held) - 1, 0, -1):
            held[self.furniture[i][0]] += held[i]
            around[self.furniture[i][0]] |= around[i]
        wraps = 0 not in self.articles
        hidden = [False] * len(held)
        for i, (outer, may_wrap) in enumerate(self.furniture[1:], 1):
            is_wrapper = wraps and may_wrap and 2 * held[i] > total and (around[i] or i in self.forms)
            hidden[i] = hidden[outer] or not is_wrapper
        return [(path, block, text) for path, furniture, block, text in self.nodes if not hidden[furniture]]


def content_paths(paths: list[tuple[int, str]], nodes: list[tuple[int, int, str]], threshold: float = 0.5) -> list[bool]:
    """Which paths hold the article, from the ratios of all paths.

    `paths` has the parent and tag of each path and `threshold` is the share of
    the heaviest path's weight that a path needs. The container around such a
    path counts as a whole: the article or main element or else the innermost
    section, and then also headings, with the paragraphs next to them, in the
    sections around it.
    """
    totals: dict[int, list[int]] = {}
    for path, _, text in nodes:
        if text.strip():
            total = totals.setdefault(path, [0, 0, 0])
            total[0] += 1
            total[1] += len(text.strip())
            total[2] += len(PUNCTUATION.findall(text))
    inside = [False] * len(paths)
    if not totals:
        return inside
    #: The outermost article, else main element, and the innermost section of each path.
    article, main, section = ([0] * len(paths) for _ in range(3))
    for i, (outer, tag) in enumerate(paths[1:], 1):
        article[i] = article[outer] or (i if tag == "article" else 0)
        main[i] = main[outer] or (i if tag == "main" else 0)
        section[i] = i if tag in SECTIONS else section[outer]
    order = list(totals)
    ratios = [(length / count, marks / count) for count, length, marks in totals.values()]
    weights = {}
    for i, path in enumerate(order):
        near = [(ratios[j], 2 if j == i else 1) for j in (i - 1, i, i + 1) if 0 <= j < len(ratios)]
        share = sum(w for _, w in near)
        length, marks = (sum(r[k] * w for r, w in near) / share for k in (0, 1))
        weights[path] = length * (1 + marks) * totals[path][1] ** 0.5
    marked = {path: w for path, w in weights.items() if article[path] or main[path]}
    least = threshold * max((marked or weights).values())
    children = {key: i for i, key in enumerate(paths)}
    for path, weight in (marked or weights).items():
        if weight >= least:
            container = article[path] or main[path] or section[path] or path
            inside[container] = True
            outer = 0 if marked else paths[container][0]
            while outer and paths[outer][1] in SECTIONS and not inside[outer]:
                headings = [children[outer, h] for h in HEADINGS if children.get((outer, h)) in totals]
                for beside in [*headings, children.get((outer, "p"), 0) if headings else 0]:
                    inside[beside] = beside > 0
                outer = paths[outer][0]
    for i, (outer, _) in enumerate(paths[1:], 1):
        inside[i] |= inside[outer]
    return inside


def extract(html: str | None) -> str:
    """The article text of one page, its blocks joined by a space; empty if there is none."""
    parser = _Nodes()
    parser.feed(html or "")
    parser.close()
    nodes = parser.visible()
    inside = content_paths(parser.paths, nodes)
    # Text outside all elements has path 0 and is the article where nothing else is.
    bare = not any(inside) and all(path == 0 for path, _, text in nodes if text.strip())
    blocks: dict[int, list[str]] = {}
    for path, block, text in nodes:
        if inside[path] or bare:
            blocks.setdefault(block, []).append(text)
    return " ".join(" ".join("".join(parts).split()) for parts in blocks.values() if "".join(parts).strip())


def add_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Adds the article text of every whole page; null html counts as empty.

    A column that is already named as `text` is replaced.
    """

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract(page) for page in pages], dtype=object)

    return pages.withColumn(text, main_text(F.col(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page with its length in characters."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return add_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
