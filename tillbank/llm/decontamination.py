"""Finding benchmark items in training text: BM25 over an inverted index of the items, then wording overlap."""

from __future__ import annotations

import difflib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: BM25's saturation of a term's count and its length correction.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: A passage is a candidate for an item if it scores this share of what the item's own text scores.
LEAST_SHARE = 0.7
#: Words that must match in a row, and the share of such runs that question and answer must each reach, or both as a whole.
SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
#: Shorter items say nothing by themselves: a text that names Paris does not hold the item "Paris".
LEAST_WORDS = 8
#: Items that share one upper bound per term.
BLOCK = 8
#: Items in one index. More items make further indexes, and the documents are read once for each.
ITEMS_PER_INDEX = 2_000
WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles_of(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of ``SHINGLE_WORDS`` words; a shorter text is one run."""
    return {tuple(words[n : n + SHINGLE_WORDS]) for n in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words up to its last sentence, and those of that sentence, which holds the answer.

    An item of one sentence is a question without an answer of its own.
    """
    sentences = [w for w in map(words_of, SENTENCE_END.split(text)) if w]
    return [w for s in sentences[:-1] for w in s] or sum(sentences[-1:], []), sentences[-1] if sentences[1:] else []


@dataclass
class ItemStatistics:
    """Over all items: their number, mean length in words, and in how many of them words occur."""

    items: int
    mean: float
    frequency: dict[str, int]

    @classmethod
    def of(cls, texts: list[list[str]]) -> ItemStatistics:
        return cls(len(texts), float(np.mean([len(t) for t in texts])) if texts else 1.0, Counter(word for t in texts for word in set(t)))


class ItemIndex:
    """Inverted index of items in blocks, with the highest BM25 contribution of each term to each block.

    Items are ordered by the score they must reach, so that those of a block need about the same. Items of
    fewer than ``LEAST_WORDS`` words are left out. ``statistics`` are those of all items if this index has a part of them.
    """

    def __init__(self, items: list[tuple[int, str]], statistics: ItemStatistics | None = None):
        texts = [t for t in ((item, words_of(text), *question_and_answer(text)) for item, text in items) if len(t[1]) >= LEAST_WORDS]
        self.half = max((len(t[1]) for t in texts), default=1)
        statistics = statistics or ItemStatistics.of([t[1] for t in texts])
        mean, frequency = statistics.mean, statistics.frequency
        scored = []
        for text in texts:
            count = Counter(text[1])
            length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * count.total() / mean
            worth = {}
            for word, times in count.items():
                rarity = np.log1p((statistics.items - frequency[word] + 0.5) / (frequency[word] + 0.5))
                worth[word] = rarity * times * (SATURATION + 1) / (times + SATURATION * length)
            scored.append((LEAST_SHARE * sum(worth.values()), text, worth))
        scored.sort(key=lambda x: x[0])
        self.items = [text for _, text, _ in scored]
        self.thresholds = np.array([least for least, _, _ in scored])
        self.terms = {word: n for n, word in enumerate(dict.fromkeys(word for text in self.items for word in text[1]))}
        blocks = -(-len(scored) // BLOCK)
        self.least = self.thresholds[::BLOCK]
        self.highest = np.zeros((len(self.terms), blocks), np.float32)
        self.postings: list[tuple[np.ndarray, np.ndarray]] = []
        for block in range(blocks):
            members = scored[block * BLOCK : (block + 1) * BLOCK]
            own = np.array(sorted({self.terms[w] for _, _, worth in members for w in worth}))
            worths = np.zeros((len(own), len(members)))
            for place, (_, _, worth) in enumerate(members):
                worths[np.searchsorted(own, [self.terms[w] for w in worth]), place] = list(worth.values())
            self.highest[own, block] = np.nextafter(worths.max(1).astype(np.float32), np.float32(np.inf))
            self.postings.append((own, worths))

    def candidates(self, words: list[str]) -> dict[int, float]:
        """Every item that reaches its threshold for some passage of ``words``, with its highest score.

        Passages are twice as long as the longest item and overlap by half, so every item lies whole in one.
        As in block-max WAND, a block is scored only if the highest contributions of the passage's terms to
        it add up to what its items must reach. The bounds of all blocks are added up at once, for half
        passages, instead of one pivot after another.
        """
        term = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        place = np.flatnonzero(term >= 0)
        best: dict[int, float] = defaultdict(float)
        if not len(place):
            return best
        half_of, term = np.divmod(np.unique(place // self.half * len(self.terms) + term[place]), len(self.terms))
        starts = np.flatnonzero(np.r_[True, half_of[1:] != half_of[:-1]])
        halves = np.zeros((half_of[-1] + 2, len(self.least)), np.float32)
        halves[half_of[starts]] = np.add.reduceat(self.highest[term], starts)
        ends, present = np.searchsorted(half_of, np.arange(len(halves) + 1)), np.zeros(len(self.terms), bool)
        for first, block in np.argwhere(halves[:-1] + halves[1:] >= self.least * (1 - 1e-5)):
            passage = term[ends[first] : ends[min(first + 2, len(ends) - 1)]]
            own, worths = self.postings[block]
            present[passage] = True
            scores = present[own] @ worths
            present[passage] = False
            for place in np.flatnonzero(scores >= self.thresholds[block * BLOCK : (block + 1) * BLOCK]):
                item = int(block * BLOCK + place)
                best[item] = max(best[item], float(scores[place]))
        return best

    def matches(self, text: str) -> list[dict]:
        """The retrieved items whose question and answer both stand in ``text`` nearly word for word.

        Each must reach the share of runs by itself, or the whole item does and the answer's words are there
        in order: one changed word spoils most runs of a short answer, but few of the item's.
        """
        words, found = words_of(text), []
        best = self.candidates(words)
        own = shingles_of(words) if best else set()
        for item, score in sorted(best.items()):
            item_id, whole, question, answer = self.items[item]
            share = [self.overlap(part, words, own) for part in (question, answer, whole)]
            if min(share[:2]) >= LEAST_OVERLAP or (share[2] >= LEAST_OVERLAP and self.holds_answer(whole, len(answer), words)):
                overlaps = dict(zip(("question_overlap", "answer_overlap", "item_overlap"), share, strict=True))
                found.append({"item_id": item_id, "score": score, **overlaps})
        return found

    @staticmethod
    def holds_answer(whole: list[str], size: int, words: list[str]) -> bool:
        """Whether the last ``size`` words of an item follow its others, in order, where most of it stands in the text.

        One word may differ, or as many as the least overlap allows.
        """
        runs = shingles_of(whole)
        starts = np.array([n for n, run in enumerate(zip(*(words[n:] for n in range(SHINGLE_WORDS)), strict=False)) if run in runs], int)
        if not len(starts):
            return True  # an item shorter than a run stands there as a whole
        first = starts[(np.searchsorted(starts, starts + len(whole)) - np.arange(len(starts))).argmax()]
        passage = words[max(0, first - len(whole)) : first + 2 * len(whole)]
        aligned = difflib.SequenceMatcher(None, passage, whole, autojunk=False).get_matching_blocks()
        there = sum(max(0, m.b + m.size - max(m.b, len(whole) - size)) for m in aligned)
        return size - there <= max(1, (1 - LEAST_OVERLAP) * size)

    @staticmethod
    def overlap(part: list[str], words: list[str], own: set[tuple[str, ...]]) -> float:
        """Share of the part's runs of words found in the text; 1 for an empty part."""
        runs = shingles_of(part)
        if not runs:
            return 1.0
        if len(part) < SHINGLE_WORDS:
            own = set(zip(*(words[n:] for n in range(len(part))), strict=False))
        return len(runs & own) / len(runs)


MATCHES = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, item_overlap: double>>"


def benchmark_matches(text: Column, index: ItemIndex) -> Column:
    """The items of ``index`` found in a text; none in a null or empty one."""

    @F.pandas_udf(MATCHES)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([index.matches((text or b"").decode("utf-8", "replace")) for text in batch])

    return match(text.cast("binary"))


def item_indexes(benchmark: DataFrame, *, per_index: int = ITEMS_PER_INDEX) -> Iterator[ItemIndex]:
    """Indexes over all items (item_id, text) with about ``per_index`` items each, so that any number fits.

    All have the same word rarities, so a match scores the same in any of them. Items with a null id or
    text are left out, as are short ones (see :func:`short_items`); repeated items are found once each.
    """
    known = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts, part_of, statistics = max(1, -(-known.count() // per_index)), F.xxhash64("item_id", "text"), None
    if parts > 1:
        items = known.select(F.pmod(part_of, F.lit(parts)).alias("part"), item_words(F.col("text")).alias("words")).where(F.size("words") >= LEAST_WORDS)
        total = items.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
        held = items.select("part", F.explode(F.array_distinct("words")).alias("word"))
        frequency = held.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    for part in range(parts):
        rows = known.where(F.pmod(part_of, F.lit(parts)) == part).collect()
        if rows and parts > 1:
            own = frequency.join(held.where(F.col("part") == part).select("word").distinct(), "word")
            statistics = ItemStatistics(total[0], total[1] or 1.0, {r["word"]: r["n"] for r in own.collect()})
        if rows:
            yield ItemIndex(sorted((r["item_id"], r["text"]) for r in rows), statistics)


def item_words(text: Column) -> Column:
    """The words of a text column, as the index has them."""

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    return split(text)


def short_items(benchmark: DataFrame) -> DataFrame:
    """The items that are too short to be looked for, with all their columns."""
    return benchmark.where(F.col("text").isNotNull()).where(F.size(item_words(F.col("text"))) < LEAST_WORDS)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, score and the overlaps.

    Every passage of every document is a query to the index. Null and empty texts hold none. Repeated
    documents give a row each; other columns are ignored.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id")).limit(0).select(
        "doc_id", F.explode(F.lit(None).cast(MATCHES)).alias("match")
    )
    for index in item_indexes(benchmark):
        matches = F.explode(benchmark_matches(F.col("text"), index)).alias("match")
        found = found.unionByName(docs.select(F.col("doc_id").cast("long").alias("doc_id"), matches))
    return found.select("doc_id", "match.*")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    for index in item_indexes(benchmark):
        docs = docs.where(F.size(benchmark_matches(docs["text"], index)) == 0)
    return docs
