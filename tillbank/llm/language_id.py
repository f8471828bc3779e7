"""Language identification with a byte-level convolutional network, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbank.llm.tables import sample_per_label

#: Bytes of a window; every text is read whole, window by window.
WINDOW = 256
#: The convolutions' filter widths in bytes, and filters of each width.
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled documents per language that the network is trained on, and windows taken from each.
TRAINING_DOCUMENTS = 1_000
TRAINING_WINDOWS = 4
#: The language of a text without a letter.
UNDETERMINED = "und"
#: A document's language must be this many times as likely as by chance; below that, no language fits the text.
LEAST_LIFT = 1.1


@dataclass
class ByteNetwork:
    """One-hot bytes, filters of several widths, max pooling over the window, and a softmax.

    ``filters[w]`` has a weight for each place of the filter, byte and filter: (w, 256, FILTERS).
    """

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def convolve(self, windows: np.ndarray, width: int) -> np.ndarray:
        """The filters' answers at each place of each window; (windows, places, FILTERS)."""
        places = windows.shape[1] - width + 1
        return sum(self.filters[width][k].take(windows[:, k : k + places], 0) for k in range(width))

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def to_windows(text: bytes, size: int = WINDOW) -> np.ndarray:
    """All bytes of ``text`` in rows of ``size``, the last filled up with zeros."""
    rows = max(1, -(-len(text) // size))
    return np.frombuffer(text.ljust(rows * size, b"\0"), np.uint8).reshape(rows, size)


def train(windows: np.ndarray, targets: np.ndarray, languages: list[str], *, rounds: int = 6, seed: int = 0) -> ByteNetwork:
    """Train by Adam on shuffled batches. Max pooling passes each gradient to one place of the window only."""
    random = np.random.default_rng(seed)
    net = ByteNetwork(
        languages,
        {w: random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parts = [*net.filters.values(), net.weights, net.bias]
    means, squares, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(rounds):
        order = random.permutation(len(windows))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            batch, peaks, pooled = windows[rows], {}, []
            for width in WIDTHS:
                answers = net.convolve(batch, width)
                peaks[width] = answers.argmax(1)
                pooled.append(np.take_along_axis(answers, peaks[width][:, None], 1)[:, 0])
            pooled = np.concatenate(pooled, 1)
            error = net.probabilities(pooled)
            error[np.arange(len(rows)), targets[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = []
            for n, width in enumerate(WIDTHS):
                slope = np.zeros_like(net.filters[width])
                for k in range(width):
                    seen = np.take_along_axis(batch, peaks[width] + k, 1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)), back[:, n * FILTERS : (n + 1) * FILTERS])
                slopes.append(slope)
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(0)]
            step += 1
            for part, slope, mean, square in zip(parts, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                part -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


class Reader:
    """Applies a network to whole texts. Neighbouring bytes are looked up as pairs, which halves the lookups."""

    def __init__(self, net: ByteNetwork):
        self.net = net
        self.pairs = {}
        for width, filters in net.filters.items():
            for k in range(0, width - 1, 2):
                self.pairs[width, k] = (filters[k][:, None] + filters[k + 1][None]).reshape(65_536, -1)

    def pool(self, windows: np.ndarray) -> np.ndarray:
        codes = windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]
        pooled = []
        for width, filters in self.net.filters.items():
            places = windows.shape[1] - width + 1
            answers = self.pairs[width, 0].take(codes[:, :places], 0)
            for k in range(2, width - 1, 2):
                answers += self.pairs[width, k].take(codes[:, k : k + places], 0)
            if width % 2:
                answers += filters[-1].take(windows[:, width - 1 :], 0)
            pooled.append(answers.max(1))
        return np.concatenate(pooled, 1)

    def read(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over the windows of each text, weighted by their bytes."""
        cut = [to_windows(text) for text in texts]
        sizes = np.array([len(c) for c in cut])
        windows = np.concatenate(cut)
        found = np.concatenate([self.net.probabilities(self.pool(windows[n : n + 32])) for n in range(0, len(windows), 32)])
        ends = np.cumsum(sizes)
        weight = np.full(len(windows), float(WINDOW))
        weight[ends - 1] = [max(1, len(t) - (n - 1) * WINDOW) for t, n in zip(texts, sizes, strict=True)]
        total = np.add.reduceat(found * weight[:, None], ends - sizes)
        return total / np.add.reduceat(weight, ends - sizes)[:, None]


def fit_language_network(labelled: DataFrame, *, per_language: int = TRAINING_DOCUMENTS) -> ByteNetwork | None:
    """Train on windows spread evenly over at most ``per_language`` documents of each language.

    ``labelled`` has doc_id, text and lang. Which documents are taken depends on their ids' hash. Rows
    with a null text or language are left out; without any row there is no network.
    """
    known = labelled.where("lang is not null and text is not null")
    chosen = sample_per_label(known, "lang", per_language)
    cut = [
        F.expr(f"substring(text, cast(1 + {n} * greatest(length(text) - {WINDOW}, 0) / {max(1, TRAINING_WINDOWS - 1)} as int), {WINDOW})")
        for n in range(TRAINING_WINDOWS)
    ]
    texts = known.join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi")
    rows = texts.select("lang", F.explode(F.array_distinct(F.array(*cut))).alias("text")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "text"])
    languages = sorted(rows["lang"].unique())
    windows = np.concatenate([to_windows(t.encode()[:WINDOW]) for t in rows["text"]])
    return train(windows, np.searchsorted(languages, rows["lang"]), languages)


def predict_language(text: Column, net: ByteNetwork | None) -> Column:
    """A struct of ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    A null text or one without a letter is ``UNDETERMINED`` with score 0, as is any text without a network.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = net and Reader(net)
        for batch in batches:
            texts = [text or b"" for text in batch]
            result = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            known = [n for n, text in enumerate(texts) if reader and any(map(str.isalpha, text.decode("utf-8", "replace")))]
            for start in range(0, len(known), 64):
                rows = known[start : start + 64]
                found = reader.read([texts[n] for n in rows])
                result.loc[rows, "lang_pred"] = [net.languages[n] for n in found.argmax(1)]
                result.loc[rows, "score"] = found.max(1).clip(0, 1)
            yield result

    return predict(text.cast("binary"))


def keep_languages(docs: DataFrame, net: ByteNetwork | None, *, wanted: Sequence[str] | None = None, least_score: float | None = None) -> DataFrame:
    """The documents in one of the ``wanted`` languages (None: in any that the network knows), with all their columns.

    Texts whose best language has less than ``least_score`` go, as do null texts and those without a letter. By
    default that is hardly more than chance, so texts that mix two known languages stay.
    Without a network, as for a corpus without labels, no language can be told and every text with a letter stays.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    if net is None:
        return docs
    found = predict_language(docs["text"], net)
    fits = found["score"] >= (min(0.9, LEAST_LIFT / len(net.languages)) if least_score is None else least_score)
    return docs.where(fits if wanted is None else fits & found["lang_pred"].isin(*wanted))
