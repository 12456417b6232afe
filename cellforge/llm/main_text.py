"""The main text of web pages, by text-to-tag ratios.

A page is read as a stream of parser events and cut into lines at block elements. A line's ratio is the length of its text
outside links over its number of tags. Smoothed over neighbouring lines, ratios of running text stand out from those of menus
and notices, and a threshold between the two clusters of ratios selects the content regions. Elements that by their name,
role or class are not part of an article never count as content. A region grows within the element that holds it, over
headings and short paragraphs but not over links and lines unlike the running text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellforge.llm.blocks import text_blocks

#: Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not shown or is no part of an article.
NEVER = frozenset("head script style template noscript nav footer aside form button select textarea iframe object svg canvas audio video dialog menu".split())
#: Roles of elements that are no part of an article.
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
#: Words in a class or id that name what is no part of an article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|footer\w*|header|masthead|"
    r"comments?\w*|disqus\w*|repl(?:y|ies)|cookies?\w*|consent|gdpr|notices?|popup|modal|overlay|newsletter|subscri\w*|signup|login|share|sharing|social|"
    r"related|recommend\w*|widget\w*|pagination|pager|toolbar|search\w*|skip\w*|hidden)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that hold an article as a whole.
ARTICLES = frozenset(("article", "main"))
#: Elements that hold running text, however short.
TEXTS = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: A line with more text than this is no surer to be running text.
FULL_LINE = 160
#: Elements that group blocks.
CONTAINERS = ARTICLES | {"div", "section", "td"}
#: End tags that browsers supply: an open element on the left ends where one on the right starts.
IMPLIED = {"p": BLOCKS - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
           "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}}
SPACE = re.compile(r"\s+")


@dataclass
class Line:
    """A block's text with its characters in links and number of tags, whether it can be content, and the innermost container that holds it."""

    text: str
    linked: int
    tags: int
    shown: bool
    holder: int
    article: int | None
    block: str

    @property
    def ratio(self) -> float:
        return min(max(len(self.text) - self.linked, 0), FULL_LINE) / max(self.tags, 1) if self.shown else 0.0


@dataclass
class Element:
    name: str
    hidden: bool
    muted: bool  # its text is left out of the block around it
    article: int | None
    holder: int = -1  # the innermost container, which may be the element itself
    link: bool = False


class LineParser(HTMLParser):
    """Collects the lines of a page from parser events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[Element] = [Element("", False, False, None)]
        self.names: Counter[str] = Counter()
        #: The first line of each container and the line after its last.
        self.containers: list[list[int]] = []
        self.parts: list[str] = []
        self.tags = self.seen = self.linked = 0

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts.clear()
        if text:
            top = self.open[-1]
            block = next((e.name for e in reversed(self.open) if e.name in BLOCKS), "")
            self.lines.append(Line(text, self.linked, self.tags, not top.hidden, top.holder, top.article, block))
            self.tags = 0
        self.linked = 0

    def leave(self, depth: int) -> None:
        if any(e.name in BLOCKS for e in self.open[depth:]):
            self.end_line()
        for element in self.open[depth:]:
            self.names[element.name] -= 1
            if element.name in CONTAINERS:
                self.containers[element.holder][1] = len(self.lines)
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            if tag == "hr":
                self.end_line()
            elif tag in ("br", "img"):
                self.parts.append(" ")
            return
        if tag in BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.open[depth].name
                if tag in IMPLIED.get(name, ()):
                    self.leave(depth)
                    break
                if name in BLOCKS:
                    break
            self.end_line()
        top, given = self.open[-1], {name: value or "" for name, value in attrs}
        self.seen += 1
        inside = top.article is not None
        named = f"{given.get('class', '')} {given.get('id', '')}"
        hidden = top.hidden or tag in NEVER or (tag == "header" and not inside) or given.get("role", "").lower() in ROLES
        hidden = hidden or "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display:\s*none", given.get("style", "")) is not None
        hidden = hidden or (tag not in ("html", "body", "article", "main") and ASIDE.search(named) is not None)
        article = top.article if inside or hidden or tag not in ARTICLES else self.seen
        muted = tag not in BLOCKS and (top.muted or hidden and not top.hidden)
        holder = top.holder
        if tag in CONTAINERS:
            holder = len(self.containers)
            self.containers.append([len(self.lines), -1])
        self.names[tag] += 1
        self.open.append(Element(tag, hidden, muted, article, holder, top.link or tag == "a" and "href" in given))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for depth in range(len(self.open) - 1 if self.names[tag] else 0, 0, -1):
            if self.open[depth].name == tag:
                self.leave(depth)
                return
            if self.open[depth].name in ("article", "main", "body") and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].muted:
            self.parts.append(data)
            if self.open[-1].link:
                self.linked += len(SPACE.sub(" ", data))

    def read(self, html: str) -> list[Line]:
        self.feed(html)
        self.close()
        self.leave(1)
        self.end_line()
        return self.lines


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """The values after a Gaussian filter; beyond the ends there is nothing to weigh."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    whole = np.convolve(np.ones(len(values)), kernel)[reach : reach + len(values)]
    return np.convolve(values, kernel)[reach : reach + len(values)] / whole


def threshold(values: np.ndarray) -> float:
    """The middle between the means of two clusters, from the extremes on until neither changes."""
    low, high = float(values.min()), float(values.max())
    while low < high:
        cut = (low + high) / 2
        new = float(values[values <= cut].mean()), float(values[values > cut].mean())
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def is_menu(lines: list[Line]) -> list[bool]:
    """Which lines are mostly links. Headings are not meant, nor is a paragraph that is one link among running text."""
    linked = [False, *(2 * line.linked > len(line.text) for line in lines), False]
    return [here and line.block not in HEADINGS and (before or after or line.block != "p" or line.tags > 4)
            for line, before, here, after in zip(lines, linked, linked[1:], linked[2:])]


def running_text(lines: list[Line], chosen: list[bool], cut: float) -> list[Line]:
    """The lines of an element that belong to its running text, which the ``chosen`` ones are sure to be part of.

    Other blocks between them, such as adverts, end nothing. A heading with nothing but links below it is left out.
    """
    menu = is_menu(lines)
    if all(menu):
        return lines
    blocks = TEXTS | {line.block for line, links in zip(lines, menu) if not links and line.ratio >= cut}
    fits = [not links and line.block in blocks for line, links in zip(lines, menu)]
    if not any(one and fit for one, fit in zip(chosen, fits)):
        return [line for line, links in zip(lines, menu) if not links]
    kept: list[Line] = []
    for at in reversed(range(len(lines))):
        line = lines[at]
        closed = not kept or kept[-1].block in HEADINGS and kept[-1].block <= line.block
        if fits[at] and not (line.block in HEADINGS and closed and at + 1 < len(lines) and menu[at + 1]):
            kept.append(line)
    return kept[::-1]


def main_text(html: str) -> str:
    """The page's main text, a line for each block; empty if it has none."""
    parser = LineParser()
    lines = parser.read(html)
    shown = [line for line in lines if line.shown]
    if not shown:
        return ""
    ratio = smoothed(np.array([line.ratio for line in lines]))
    cut = threshold(ratio)
    value = {id(line): one for line, one in zip(lines, ratio)}
    chosen = [line for line in shown if value[id(line)] >= cut] or shown
    articles = {line.article for line in chosen} - {None} or {line.article for line in shown} - {None}
    if articles:
        groups = [[line for line in shown if line.article == article] for article in sorted(articles)]
    else:
        number = {id(line): at for at, line in enumerate(lines)}
        first, last = number[id(chosen[0])], number[id(chosen[-1])]
        shared = [(start, end) for start, end in parser.containers if start <= first and last < end]
        regions = {line.holder for line in chosen}
        # The innermost container of all chosen lines; without one, the innermost container of each.
        inside = np.zeros(len(lines) + 1, int)
        for start, end in shared[-1:] or [parser.containers[holder] for holder in regions - {-1}]:
            inside[start] += 1
            inside[end] -= 1
        inside = np.cumsum(inside) > 0
        groups = [[line for line in shown if inside[number[id(line)]] or not shared and line.holder == -1 and -1 in regions]]
    return "\n".join(line.text for group in groups for line in running_text(group, [value[id(line)] >= cut for line in group], cut))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """All columns of ``pages`` but the HTML, with ``text`` (the main text) and ``n_chars`` (its code points).

    Null and empty pages, and pages without content, have an empty text. Columns already named ``text`` or ``n_chars`` are
    replaced; repeated rows are returned as often.
    """
    carried = [name for name in pages.columns if name not in (html, "text", "n_chars")]
    rows = pages.select(*[f"`{name}`" for name in carried], f"`{html}`")
    schema = rows.drop(html).schema.add("text", "string").add("n_chars", "long")

    def extract(batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, html):
            found = [main_text(page) for page in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in carried), pa.array(found, pa.string()),
                                              pa.array([len(text) for text in found], pa.int64())], names=schema.names)

    return rows.mapInArrow(extract, schema)
