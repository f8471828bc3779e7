"""Which tokens of two tokenizers cover the same bytes of a text, and how often ids meet in a corpus."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbank.llm.tables import materialize
from tillbank.llm.token_ids import TextEncoder

#: An id pair as one number: the byte tokenizer's id times this, plus the piece model's id.
PIECES = 32_768
#: Distinct id pairs of the documents that are looked up together.
BLOCK_PAIRS = 1_000_000
#: A space and what follows it, up to the next space after a visible character. A single last space has no part of its own.
PART = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*| \Z)*")
#: How many parts of a text a task remembers, and how long they may be.
KEPT_PARTS, KEPT_LETTERS = 400_000, 50
#: Links of one group beyond which its id pairs are counted instead of listed.
LARGE_GROUP = 1_000_000
#: Characters of group texts that leave a task together.
TEXT_AT_ONCE = 16_000_000


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The piece model's file, read once on the driver and sent to the tasks with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


#: Tokens of either kind, groups, the groups' text, and as bytes the linked pairs and their numbers of links (empty if all are 1).
Part = tuple[int, int, int, str, bytes, bytes]


def cut_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two token lists that cover the same bytes: after the tokens that end at a common byte.

    Each list's ends go into a dictionary from end to place; the keys that both hold, in order, are the cuts.
    """
    places_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1), strict=True))
    places_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1), strict=True))
    common = sorted(places_a.keys() & places_b.keys())
    return tuple(np.fromiter(map(places.__getitem__, common), np.int64, len(common)) for places in (places_a, places_b))


def expand_links(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All linked id pairs in group order, how many links each stands for, and where each group's pairs end.

    A group with very many links has each of its pairs once; the others have one for each link.
    """
    size_a, size_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    large = np.flatnonzero(size_a * size_b > LARGE_GROUP)
    links, pairs, uses, done = size_a * size_b, [], [], 0
    for group in [*large.tolist(), len(links)]:
        from_a, from_b = (int(cuts[done - 1]) if done else 0 for cuts in (cuts_a, cuts_b))
        partners, first = np.repeat(size_b[done:group], size_a[done:group]), np.repeat((cuts_b - size_b)[done:group], size_a[done:group])
        place = np.arange(partners.sum()) + np.repeat(first - (partners.cumsum() - partners), partners)
        pairs.append(np.repeat(ids_a[from_a : from_a + len(partners)] * PIECES, partners) + ids_b[place])
        uses.append(np.ones(len(place), np.int64))
        if group < len(links):
            a, count_a = np.unique(ids_a[cuts_a[group] - size_a[group] : cuts_a[group]], return_counts=True)
            b, count_b = np.unique(ids_b[cuts_b[group] - size_b[group] : cuts_b[group]], return_counts=True)
            pairs.append(np.add.outer(a * PIECES, b).ravel())
            uses.append(np.multiply.outer(count_a, count_b).ravel())
            links[group] = len(pairs[-1])
        done = group + 1
    return np.concatenate(pairs).astype(np.int32), np.concatenate(uses), links.cumsum()


class TokenAligner:
    """Aligns a byte-level tokenizer with a piece model; both see the text after one space.

    Neither has tokens that go on from a visible character into a space. So a text can be cut there, and what
    was found for a part is kept for the next text that has it.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        self.encoding = TextEncoder(tokenizer_json).encoding
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        self.pieces = [self._bytes(n) for n in range(size)]
        if size > PIECES or any(re.search(rb"[^ ] ", piece) for piece in self.pieces):
            raise ValueError(f"the piece model must have at most {PIECES:,} pieces and none that spans words")
        self.entries = [b""] * self.encoding.n_vocab
        for entry in self.encoding.token_byte_values():
            self.entries[self.encoding.encode_single_token(entry)] = entry
        self.entry_sizes, self.piece_sizes = np.array([*map(len, self.entries)]), np.array([*map(len, self.pieces)])
        names = [b"%d" % n for n in range(max(len(self.entries), size))]
        self.name_sizes = np.array([*map(len, names)])
        self.names = np.array(names, f"S{self.name_sizes.max() + 1}").view(np.uint8).reshape(len(names), -1)
        self.known: dict[str, Part | None] = {}

    def _bytes(self, piece: int) -> bytes:
        text = self.model.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.model.is_byte(piece) else text.replace("▁", " ").encode()

    def _write_groups(self, ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[str, np.ndarray]:
        """The groups as ``a1,a2|b1;a3|b2,b3;`` and where each ends in that text."""
        size_a, size_b, total = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0), len(ids_a) + len(ids_b)
        ids, marks = np.empty(total, np.int64), np.full(total, ord(","), np.uint8)
        ids[np.arange(len(ids_a)) + np.repeat(cuts_b - size_b, size_a)] = ids_a
        ids[np.arange(len(ids_b)) + np.repeat(cuts_a, size_b)] = ids_b
        marks[cuts_a + cuts_b - size_b - 1] = ord("|")
        marks[cuts_a + cuts_b - 1] = ord(";")
        letters, sizes = self.names[ids], self.name_sizes[ids]
        letters[np.arange(total), sizes] = marks
        text = letters[np.arange(letters.shape[1]) <= sizes[:, None]].tobytes().decode()
        return text, (sizes + 1).cumsum()[cuts_a + cuts_b - 1]

    def _learn(self, parts: list[str]) -> list[Part | None]:
        """Align parts, of which only the last may end in white space, as one text."""
        whole = "".join(parts)
        ids_a, ids_b = self.encoding.encode_ordinary(whole), self.model.encode(whole[1:])
        text = whole.encode()
        ids_a, pieces = np.array(ids_a), b"".join(map(self.pieces.__getitem__, ids_b))
        ends = self.entry_sizes[ids_a].cumsum()
        if pieces != text or ends[-1] != len(text):  # byte-level tokens are the text's own bytes, so their length tells
            return [None] if len(parts) == 1 else [found for part in parts for found in self._learn([part])]
        ids_b = np.array(ids_b)
        cuts_a, cuts_b = cut_groups(ends, self.piece_sizes[ids_b].cumsum())
        pairs, uses, link_ends = expand_links(ids_a, ids_b, cuts_a, cuts_b)
        groups, text_ends = self._write_groups(ids_a, ids_b, cuts_a, cuts_b)
        sizes = [*map(len, parts)] if len(text) == len(whole) else [len(part.encode()) for part in parts]
        last = np.searchsorted(ends[cuts_a - 1], np.cumsum(sizes))
        bounds = zip(*((places[last]).tolist() for places in (cuts_a, cuts_b, text_ends, link_ends)), (last + 1).tolist(), strict=True)
        pairs, uses = pairs.tobytes(), uses.tobytes() if uses.max() > 1 else b""
        return [
            (a - a0, b - b0, g - g0, groups[t0 : t - 1], pairs[4 * n0 : 4 * n], uses[8 * n0 : 8 * n])
            for (a0, b0, t0, n0, g0), (a, b, t, n, g) in pairwise(chain([(0, 0, 0, 0, 0)], bounds))
        ]

    def align(self, text: str) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray] | None:
        """Numbers of tokens, groups and links, the groups' text, and the linked id pairs with their numbers of links.

        Nothing for an empty text and one that either tokenizer does not give back unchanged.
        """
        parts, known = PART.findall(" " + text) if text else [], self.known
        new = [*dict.fromkeys([part for part in parts if part not in known])]
        if new:
            known.update(zip(new, self._learn(new), strict=True))
        found = [*map(known.__getitem__, parts)]
        unchanged = found and not any(known[part] is None for part in new)
        for part in new:
            if len(part) > KEPT_LETTERS or known[part] is None:
                del known[part]
        if len(known) > KEPT_PARTS:
            known.clear()
        if not unchanged:
            return None
        n_a, n_b, n_groups, groups, linked, uses = zip(*found, strict=True)
        pairs = np.frombuffer(b"".join(linked), np.int32)
        if any(uses):
            each = [np.frombuffer(many, np.int64) if many else np.ones(len(ids) // 4, np.int64) for ids, many in zip(linked, uses, strict=True)]
            pairs, place = np.unique(pairs, return_inverse=True)
            uses = np.bincount(place, np.concatenate(each)).astype(np.int64)
        else:
            pairs, uses = np.unique(pairs, return_counts=True)
        return sum(n_a), sum(n_b), sum(n_groups), int(uses.sum()), ";".join(groups), pairs, uses


ALIGNED = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<int>, uses array<long>"


def align_batches(tokenizer_json: str, model: bytes, keep_groups: Callable[[str], str], block_pairs: int):
    """Align texts and number them into blocks of about ``block_pairs`` distinct pairs a document."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, names = TokenAligner(tokenizer_json, model), [part.split()[0] for part in ALIGNED.split(", ")]
        block, held, rows, letters = TaskContext.get().partitionId() << 32, 0, [], 0
        nothing = (0, 0, 0, 0, "", np.empty(0, np.int32), np.empty(0, np.int64))
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = aligner.align((text or b"").decode("utf-8", "replace"))
                n_a, n_b, n_groups, n_links, groups, pairs, uses = found or nothing
                rows.append((block, doc_id, n_a, n_b, n_groups, n_links, keep_groups(groups), pairs, uses))
                held, letters = held + len(rows[-1][7]), letters + len(rows[-1][6])
                if held >= block_pairs:
                    block, held = block + 1, 0
                if letters >= TEXT_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows, letters = [], 0
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
            rows, letters = [], 0

    return align


def corpus_counts(aligned: DataFrame) -> DataFrame:
    """``block``, ``pair``, ``docs`` and ``best`` for every pair that a block's documents hold.

    ``docs`` is the number of documents of the whole corpus that link the pair, and ``best`` says whether no
    other pair of its first id has more. Pairs are counted within blocks first, so a pair that every
    document holds costs one row a block.
    """
    held = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("docs"))
    held = materialize(held, "pairs-by-block")
    first = F.shiftright("pair", PIECES.bit_length() - 1).alias("first")
    total = held.groupBy("pair").agg(F.sum("docs").alias("docs")).select("pair", "docs", first)
    most = total.groupBy("first").agg(F.max("docs").alias("most"))
    ranked = total.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    return held.select("block", "pair").join(ranked, "pair")


def add_up(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Look up the pairs of one block's documents and add up their counts by document."""
    counts = counts.sort_values("pair")
    known, number, best = (counts[name].to_numpy() for name in ("pair", "docs", "best"))
    sums = []
    for pairs, uses in zip(docs["pairs"], docs["uses"], strict=True):
        place = np.searchsorted(known, pairs)
        sums.append((int(uses[best[place]].sum()), int(uses @ number[place])) if len(pairs) else (0, 0))
    added = pd.DataFrame(sums, columns=["n_best", "count_sum"], index=docs.index)
    return pd.concat([docs.drop(columns=["block", "pairs", "uses"]), added], axis=1)


def align_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    model: bytes,
    *,
    keep_groups: Callable[[str], str] = str,
    block_pairs: int = BLOCK_PAIRS,
) -> DataFrame:
    """Align the tokens of two tokenizers in every document and weigh the links by the corpus.

    Tokens that end at the same byte cut a text into groups; all tokens of a group are linked. One row per
    row of ``docs``: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links, ``groups``
    (``a1,a2|b1;a3|b2,b3``, or what ``keep_groups`` makes of that text), ``n_best`` (links whose id pair is
    found in as many documents as any pair of the same first id) and ``count_sum`` (those numbers of documents,
    added up over the links). Null and empty texts, and texts that a tokenizer changes, have zeros and an
    empty ``groups``. Repeated rows count as documents of their own. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    aligned = rows.mapInPandas(align_batches(tokenizer_json, model, keep_groups, block_pairs), ALIGNED)
    aligned = materialize(aligned, "aligned-tokens")
    counted = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(corpus_counts(aligned).groupBy("block")).applyInPandas(add_up, counted)
