"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe svg canvas object dialog".split()
)
#: Words in an element's class or id that say the same, unless the element holds the article.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav\w*|breadcrumbs?|comments?|respond|replies|"
    r"cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|social|related|footer|disqus\w*)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Those of them that stand for other people's texts or other pages, which are often marked as articles themselves.
OTHERS_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|respond|replies|related|disqus\w*)(?:$|[\s_-])", re.IGNORECASE)
#: Share of the page's unlinked text that such an element must exceed to count as the article beside an article or main element.
MOST_BESIDE_SECTION = 0.9
#: Elements that run on within a block; all others end it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an equal element's start ends.
REPEATED = frozenset("p li dt dd tr td th option".split())
SECTIONS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Ends of paths to single paragraphs and the like, which do not hold an article by themselves.
LEAVES = frozenset((tag,) for tag in REPEATED | HEADINGS)
PUNCTUATION = re.compile(r"[.,;:!?、。]")
#: Neighbouring blocks' weights when ratios are smoothed in page order.
SMOOTHING = np.array([0.05, 0.25, 0.4, 0.25, 0.05])
#: Elements inside this many others count as beside each other, so that unclosed ones do not nest without end.
DEEPEST = 200
#: Paths are content from this share of the highest path's score.
LEAST_SCORE = 0.1


@dataclass
class Block:
    """Text between two block boundaries, with the path of block elements from the root to it and their numbers."""

    path: tuple[str, ...]
    within: tuple[int, ...]
    text: str
    linked: int


class BlockParser(HTMLParser):
    """Collects a page's blocks in order, without the skipped elements; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[str] = []
        self.numbers: list[int] = []
        self.started = 0
        self.doubtful: dict[int, bool] = {}
        self.sections: list[tuple[int, ...]] = []
        self.skipped: list[int] = []
        self.parts: list[str] = []
        self.links = self.linked = self.beyond = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pass over ``<![...``, as browsers do, whatever it holds; one without an end takes the rest of the page."""
        mark = "]]>" if self.rawdata.startswith("<![CDATA[", i) else ">"
        end = self.rawdata.find(mark, i)
        return end + len(mark) if end >= 0 else len(self.rawdata)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(tuple(self.open), tuple(self.numbers), text, self.linked))
        self.parts, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        self.end_block()
        del self.open[depth:], self.numbers[depth:]
        while self.skipped and self.skipped[-1] >= depth:
            self.skipped.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.parts.append(" ")
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id"))
        doubtful = tag == "form" or (names and tag not in ("html", "body") and SKIPPED_NAMES.search(names))
        if tag in INLINE and not doubtful:
            self.links += tag == "a"
            return
        if tag in REPEATED and tag in self.open and not (tag == "li" and self.open[-1] in ("ul", "ol")):
            self.close_to(len(self.open) - 1 - self.open[::-1].index(tag))
        elif self.open and self.open[-1] == "p" and tag not in INLINE:
            self.close_to(len(self.open) - 1)
        self.end_block()
        if len(self.open) >= DEEPEST:
            self.beyond += 1
            return
        if tag in SKIPPED or (tag == "header" and not SECTIONS.intersection(self.open)):
            self.skipped.append(len(self.open))
        self.open.append(tag)
        self.numbers.append(self.started)
        if doubtful:
            self.doubtful[self.started] = bool(OTHERS_NAMES.search(names))
        if tag in SECTIONS and not self.skipped:
            self.sections.append(tuple(self.numbers))
        self.started += 1
        self.links = 0

    def handle_endtag(self, tag: str) -> None:
        if self.beyond and tag not in INLINE:
            self.end_block()
            self.beyond -= 1
        elif tag in self.open:
            self.close_to(len(self.open) - 1 - self.open[::-1].index(tag))
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def not_article(self) -> set[int]:
        """The elements with a telling name, and forms, that do not hold the article.

        One that is or contains an article or main element stays, and so does one with most of the page's
        unlinked text; beside a short article element that takes nearly all of it, as a notice may be longer. Comments and related pages must contain the longest article or main element for that.
        """
        sizes: Counter[int] = Counter()
        for block in self.blocks:
            for number in {-1, *block.within}:
                sizes[number] += max(0, len(block.text) - block.linked)
        most = MOST_BESIDE_SECTION if self.sections else 0.5
        small = {number for number in self.doubtful if sizes[number] <= most * sizes[-1]}
        longest = max(self.sections, key=lambda section: sizes[section[-1]], default=())
        others = {number for number in small if self.doubtful[number]}.difference(longest)
        holders = {number for section in self.sections if others.isdisjoint(section) for number in section}
        return others | (small - holders)

    @classmethod
    def read(cls, html: str) -> list[Block]:
        parser = cls()
        parser.feed(html)
        parser.close()
        parser.end_block()
        left_out = parser.not_article() if parser.doubtful else set()
        return [block for block in parser.blocks if left_out.isdisjoint(block.within)]


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the article.

    A path's text and punctuation per block are its ratios. They are smoothed over neighbouring blocks in
    page order, averaged by path and multiplied; linked text does not count. A path is content if its
    score reaches a share of the highest one. So are paths in the same article or main element as the
    highest, and headings beside content, unless they are mostly links. Without such an element, all blocks
    stay that are not mostly links and lie in the lowest element that holds the content, such as short lists.
    """
    by_path: dict[tuple[str, ...], list[int]] = defaultdict(list)
    for number, block in enumerate(blocks):
        by_path[block.path].append(number)
    own = np.array([[max(0, len(b.text) - b.linked), len(PUNCTUATION.findall(b.text)) * (2 * b.linked < len(b.text))] for b in blocks], float)
    ratios = np.empty_like(own)
    for numbers in by_path.values():
        ratios[numbers] = own[numbers].mean(0)
    edge = len(SMOOTHING) // 2
    near = np.convolve(np.ones(len(blocks)), SMOOTHING)[edge:-edge]
    smooth = [np.convolve(ratios[:, n], SMOOTHING)[edge:-edge] / near for n in range(2)]
    plain = {path: own[numbers, 0].sum() * 2 >= sum(len(blocks[n].text) for n in numbers) for path, numbers in by_path.items()}
    score = {
        path: float(np.sqrt(ratios[numbers[0], 0] * smooth[0][numbers].mean()) * (1 + smooth[1][numbers].mean()))
        for path, numbers in by_path.items()
    }
    highest = max(score, key=score.get)
    chosen = {path for path in score if score[path] >= LEAST_SCORE * score[highest] and plain[path]} | {highest}
    weight = own[:, 0] * (1 + own[:, 1])
    usual = np.median(weight[by_path[highest]])
    content = [b.within[: len(b.path) - (b.path[-1:] in LEAVES)] for b, w in zip(blocks, weight, strict=True) if b.path in chosen and w >= LEAST_SCORE * usual]
    holder = commonprefix(content)  # stray short lines on a content path, as in a page's foot, do not widen it
    section = next((n for n, tag in enumerate(highest) if tag in SECTIONS), None)
    for path in score:
        beside = path and path[-1] in HEADINGS and any(path[:-1] == other[: len(path) - 1] for other in chosen)
        within = section is not None and path[: section + 1] == highest[: section + 1]
        if plain[path] and (beside or within):
            chosen.add(path)
    inside = lambda block: section is None and block.within[: len(holder)] == holder and 2 * block.linked <= len(block.text)
    return [block for block in blocks if block.path in chosen or inside(block)]


def main_text(html: str) -> str:
    """The article's blocks in page order, one per line; empty if the page has no text."""
    blocks = BlockParser.read(html)
    return "\n".join(block.text for block in content_blocks(blocks)) if blocks else ""


def page_text(html: Column) -> Column:
    """The main text of an html column; empty for a null or empty page."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text((page or b"").decode("utf-8", "replace")) for page in batch], dtype=object)

    return extract(html.cast("binary"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``; other columns are ignored."""
    found = pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
