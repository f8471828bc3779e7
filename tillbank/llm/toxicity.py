"""Toxic documents and their offending sentences by multiple-instance learning."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbank.llm.tables import sample_per_label

#: Labelled documents of each class, and their greatest length in characters, that the model is trained on.
TRAINING_DOCUMENTS = 3_000
TRAINING_CHARS = 20_000
#: Features in fewer toxic training documents than this are not learned.
LEAST_DOCUMENTS = 3
#: Nor are those whose share of the toxic documents is not this many times their share of the others.
LEAST_LIFT = 2.0
#: Letters of a word's beginning that count as a feature of their own, so that inflected forms are known too.
BEGINNING = 4
#: Log-odds of a sentence without evidence: one in 22,000, so that length alone does not make a text toxic.
PLAIN_SENTENCE = -10.0
#: Least weight that counts as evidence; smaller ones would add up in very long sentences.
LEAST_WEIGHT = 1.0
#: Words whose weight is remembered per worker; further ones are looked up by their features each time.
REMEMBERED_WORDS = 300_000
#: A word, or the end of a sentence.
PARTS = re.compile(r"\w+|[.!?\n]")
ENDS = frozenset(".!?\n")


def split_words(text: str) -> list[str]:
    """The words, in lower case, and ends of sentences; as many as ``PARTS`` finds in the text as it stands."""
    return [*map(str.lower, PARTS.findall(text))]


def features(word: str) -> tuple[str, str]:
    """The word itself and its beginning, marked by a star."""
    return word, word[:BEGINNING] + "*"


class SentenceModel(dict):
    """Weight of each word, worked out from its features' ``weights`` when first asked for.

    A sentence's log-odds are ``PLAIN_SENTENCE`` plus the weights of its words.
    """

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __reduce__(self):
        return SentenceModel, (self.weights,)

    def __missing__(self, word: str) -> float:
        if word in ENDS:
            weight = np.nan
        else:
            whole, beginning = features(word)
            weight = self.weights.get(whole, 0.0) + self.weights.get(beginning, 0.0)
        if len(self) < REMEMBERED_WORDS:
            self[word] = weight
        return weight

    def scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each sentence, and the index of its first part in :func:`split_words`."""
        parts = split_words(text)
        if not parts:
            return np.array([PLAIN_SENTENCE]), np.zeros(0, int)
        values = np.fromiter(map(self.__getitem__, parts), float, len(parts))
        starts = sentence_starts(np.isnan(values))
        return PLAIN_SENTENCE + np.add.reduceat(np.nan_to_num(values), starts), starts


def sentence_starts(ends: np.ndarray) -> np.ndarray:
    """Where each sentence starts, if ``ends`` are its parts that are end marks; a run of them ends one."""
    return np.flatnonzero(np.r_[[True][: len(ends)], ends[:-1] & ~ends[1:]])


def noisy_or(log_odds: np.ndarray) -> float:
    """The chance that at least one sentence is toxic, if each is by itself."""
    return float(-np.expm1(-np.logaddexp(0, log_odds).sum()))


def train(texts: list[str], toxic: np.ndarray, *, steps: int = 300, rate: float = 0.3, penalty: float = 3e-5) -> SentenceModel:
    """Fit feature weights from document labels alone: the noisy-or of a document's sentences is its chance.

    Gradient steps (Adam) on the log loss, each class weighing the same. Weights shrink towards zero and are
    never negative, so that only features with evidence keep one and no other word makes up for them.
    """
    split = [split_words(text) for text in texts]
    seen: tuple[Counter, Counter] = Counter(), Counter()
    for parts, label in zip(split, toxic.tolist(), strict=True):
        seen[label].update({f for word in set(parts) - ENDS for f in features(word)})
    lift = LEAST_LIFT * toxic.sum() / max(1, (~toxic).sum())
    known = sorted(f for f, count in seen[True].items() if count >= LEAST_DOCUMENTS and count >= lift * seen[False][f])
    known = {f: n for n, f in enumerate(known)}
    sentence_of, feature_at, document_of, sentences = [], [], [], 0
    for number, parts in enumerate(split):
        starts = sentence_starts(np.fromiter((p in ENDS for p in parts), bool, len(parts)))
        own = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(parts)])) + sentences
        for kind in range(2):
            at = np.fromiter((-1 if p in ENDS else known.get(features(p)[kind], -1) for p in parts), np.int64, len(parts))
            sentence_of.append(own[at >= 0])
            feature_at.append(at[at >= 0])
        document_of.append(np.full(len(starts), number))
        sentences += len(starts)
    sentence_of, feature_at, document_of = map(np.concatenate, (sentence_of, feature_at, document_of))
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    values, mean, square = (np.zeros(len(known)) for _ in range(3))
    for step in range(1, steps + 1):
        odds = (PLAIN_SENTENCE + np.bincount(sentence_of, values[feature_at], sentences)).clip(-40, 40)
        total = np.bincount(document_of, np.logaddexp(0, odds), len(texts))
        slope = np.where(toxic, -1 / np.expm1(total.clip(1e-12, 500)), 1.0) * share
        slopes = np.bincount(feature_at, (slope[document_of] / (1 + np.exp(-odds)))[sentence_of], len(known))
        mean += 0.1 * (slopes - mean)
        square += 0.01 * (slopes**2 - square)
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        values -= pace * mean / (1 - 0.9**step)
        values = np.maximum(values - pace * penalty, 0)
    return SentenceModel({f: float(values[n]) for f, n in known.items() if values[n] >= LEAST_WEIGHT})


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, per_class: int = TRAINING_DOCUMENTS, max_chars: int = TRAINING_CHARS
) -> SentenceModel | None:
    """Train on at most ``per_class`` documents of each class that have at most ``max_chars`` characters.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. Rows with a null in these are left out, and
    so are labels without a document; without a document of both classes there is no model.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    short = docs.where(F.length("text") <= max_chars)
    known = known.join(short.select("doc_id"), "doc_id", "left_semi")
    chosen = sample_per_label(known, "toxic", per_class)
    rows = short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    if rows["toxic"].nunique() < 2:
        return None
    return train(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


RESULT = "score double, sentences array<struct<text: string, score: double>>"


def score_toxicity(text: Column, model: SentenceModel | None, *, threshold: float = 0.5) -> Column:
    """A struct of ``score``, the chance that the whole text is toxic, and the offending ``sentences``.

    Sentences are given for texts that reach ``threshold``: those that reach it by themselves, or else the
    highest. A null or empty text has the score of one sentence without known words. Without a model every
    score is 0.
    """

    @F.pandas_udf(RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, located = [], []
            for raw in batch:
                text = (raw or b"").decode("utf-8", "replace")
                odds, starts = model.scores(text) if model is not None else (np.array([-np.inf]), np.zeros(0, int))
                scores.append(noisy_or(odds))
                located.append(locate(text, odds, starts, threshold) if scores[-1] >= threshold else [])
            yield pd.DataFrame({"score": scores, "sentences": located})

    return score(text.cast("binary"))


def locate(text: str, odds: np.ndarray, starts: np.ndarray, threshold: float) -> list[dict]:
    """The sentences that reach ``threshold``, or else the highest one, as they stand in ``text``."""
    if not len(starts):
        return []
    chances = 1 / (1 + np.exp(-odds))
    places = np.fromiter((m.start() for m in PARTS.finditer(text)), int)
    edges = np.r_[places[starts], len(text)]
    chosen = np.flatnonzero(chances >= min(threshold, chances.max()))
    return [{"text": text[edges[n] : edges[n + 1]].strip(), "score": float(chances[n])} for n in chosen]
