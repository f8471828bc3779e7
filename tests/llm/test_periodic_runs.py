"""Periodic runs against a search that tries every period at every word."""

import random

import pytest

from tillbank.llm import periodic_runs
from tillbank.llm.queries import summarize_runs


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def repetitive(seed):
    """Random words of one to three letters with repeated stretches, the last copy often cut short."""
    chosen, words = random.Random(seed), []
    for _ in range(chosen.randint(0, 5)):
        letters = b"abc"[: chosen.randint(1, 3)]
        words += [bytes([chosen.choice(letters)]) for _ in range(chosen.randint(0, 12))]
        unit = [bytes([chosen.choice(letters)]) for _ in range(chosen.randint(1, 14))]
        words += (unit * chosen.randint(1, 6))[: -chosen.randint(1, 5)]
    return words


@pytest.mark.parametrize("piece", [1, 7, 1_000])
def test_runs_equal_a_full_search_whatever_the_pieces(piece):
    for seed in range(400):
        words, finder = repetitive(seed), periodic_runs.RunFinder()
        for start in range(0, len(words), piece):
            finder.append(words[start : start + piece])
        assert finder.runs() == brute_runs(words)


def test_long_repetitions_stay_cheap():
    finder = periodic_runs.RunFinder()
    finder.append(([b"a"] * 999 + [b"b"]) * 300)
    assert finder.runs()[:2] == [(0, 999, 1), (0, 300_000, 1_000)] and len(finder.runs()) == 301


def test_runs_of_odd_documents(spark):
    texts = [None, "", " \n", "a b", "x " * 9 + "é\ty é y é y é y", "one two", "one two"]
    docs = spark.createDataFrame([(n if n < 6 else 5, t, [t]) for n, t in enumerate(texts)], "doc_id long, text string, runs array<string>")
    rows = sorted(periodic_runs.find_runs(docs).collect())
    assert [r["collapsed"] for r in rows] == ["", "", "", "a b", "x é y", "one two", "one two"]
    assert [tuple(run) for run in rows[4]["runs"]] == [(0, 9, 1), (9, 8, 2)]
    summary = {r["doc_id"]: r for r in summarize_runs(docs).collect()}
    assert tuple(summary[4])[1:6] == (2, 0, 9, 1, 9000) and tuple(summary[0])[1:6] == (0, None, None, None, None)
    assert summarize_runs(docs.limit(0)).count() == 0
