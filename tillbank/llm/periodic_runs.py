"""Runs of words that repeat with a period, caught square by square while a text grows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Characters of texts that leave a task together.
TEXT_AT_ONCE = 16_000_000


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of stretches from the hashes of their two halves."""
    mixed = (left ^ left >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + right
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


class Catcher:
    """Catches squares whose period has ``size`` to 2 * ``size`` - 1 words; ``size`` is a power of two.

    The text is cut into blocks of ``size`` words. Each appended word completes a suffix of that length,
    which is compared with the one completed block that starts ``size`` to 2 * ``size`` - 1 words earlier.
    Two blocks in a row that are found again at the same distance make a square. Only the hashes that
    later words can still meet are kept.
    """

    def __init__(self, size: int):
        self.size = size
        self.hashes, self.first = np.empty(0, np.uint64), 0  # of the stretches that start at ``first`` and after
        self.squares: list[np.ndarray] = []  # where the second block is found again

    def append(self, new: np.ndarray) -> np.ndarray:
        """Take the hashes of newly completed suffixes, and give those of suffixes twice as long."""
        size, old = self.size, len(self.hashes)
        kept = np.concatenate([self.hashes, new])

        def found_again(starts: np.ndarray) -> np.ndarray:
            return starts[kept[starts - self.first] == kept[starts // size * size - size - self.first]]

        starts = found_again(np.arange(max(self.first + old, 2 * size), self.first + len(kept)))
        self.squares.append(found_again(starts - size) + size)
        doubled = _join(kept[max(old - size, 0) : -size], kept[max(old, size) :])
        drop = max(0, len(kept) - 3 * size)
        self.hashes, self.first = kept[drop:], self.first + drop
        return doubled


class RunFinder:
    """Finds the runs of a text that comes in pieces of any length."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.words = np.empty(0, np.int64)
        self.catchers: list[Catcher] = []

    def append(self, words: Iterable[bytes]) -> None:
        """Add words to the end of the text and catch the squares that they complete."""
        numbers = self.numbers
        new = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
        self.words = np.concatenate([self.words, new])
        hashes, level = _join(new.astype(np.uint64) + np.uint64(1), new.astype(np.uint64)), 0
        while len(hashes):
            if level == len(self.catchers):
                self.catchers.append(Catcher(1 << level))
            hashes = self.catchers[level].append(hashes)
            level += 1

    def _merge(self, catcher: Catcher, reach: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Merge one catcher's squares into runs, leaving out those inside a run of a shorter period.

        ``reach`` has the furthest end of a known run for each word.
        """
        size, words = catcher.size, self.words
        found = np.concatenate(catcher.squares)
        period = size + found % size
        start = found - period - size
        new = reach[start] < start + 2 * size + period
        start, period = start[new], period[new]
        if not len(start):
            return
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        joined = (np.diff(start) == size) & (np.diff(period) == 0)
        first, last = np.flatnonzero(np.r_[True, ~joined]), np.flatnonzero(np.r_[~joined, True])
        for begin, end, step in zip(start[first].tolist(), (start[last] + 2 * size).tolist(), period[first].tolist(), strict=True):
            if end - begin + 2 * size <= (LEAST_PERIODS - 1) * step:
                continue
            low, high = max(0, begin - size), min(len(words) - step, end + size)
            breaks = np.flatnonzero(words[low:high] != words[low + step : high + step]) + low
            place = np.searchsorted(breaks, begin)
            left = int(breaks[place - 1]) + 1 if place else low
            right = int(breaks[place]) if place < len(breaks) else high
            if right + step - left >= max(LEAST_WORDS, LEAST_PERIODS * step):
                yield left, right + step - left, step

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of every run so far, by start and period."""
        reach, found = np.zeros(len(self.words) + 1, np.int64), []
        for catcher in self.catchers:
            if any(map(len, catcher.squares)):
                new = list(self._merge(catcher, reach))
                for start, length, _ in new:
                    np.maximum(reach[start : start + length], start + length, out=reach[start : start + length])
                found += new
        return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs and the first period of each run, joined by spaces."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return b" ".join(words[n] for n in np.flatnonzero(~dropped).tolist())


FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, size = [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            finder, words = RunFinder(), (text or b"").split()
            finder.append(words)
            runs = finder.runs()
            rows.append((doc_id, [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], collapse(words, runs)))
            size += len(rows[-1][2])
            if size >= TEXT_AT_ONCE:
                yield pd.DataFrame(rows, columns=["doc_id", "runs", "collapsed"]).astype({"doc_id": "Int64"})
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=["doc_id", "runs", "collapsed"]).astype({"doc_id": "Int64"})


def find_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of repeating words in every document, and its text with each run cut to one period.

    Words end at ASCII white space. A run is a stretch of at least 6 words and 4 periods in which words a
    period apart are equal; it cannot be extended, and its period is the smallest. One row per row of
    ``docs``: ``doc_id``, ``runs`` (word number where it starts, length, period; by start and period) and
    ``collapsed``, the remaining words joined by spaces. Null and empty texts have no runs and an empty
    ``collapsed``. Repeated rows give a row each; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(_search, FOUND).withColumn("collapsed", F.col("collapsed").cast("string"))
