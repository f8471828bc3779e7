"""Near-duplicate documents by SimHash fingerprints, linked through the anchor points of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbank.llm.components import connected_components
from tillbank.llm.tables import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints with at most this many differing bits are linked.
MAX_BITS = 3
#: Fingerprints of one anchor that are compared in one piece; a larger anchor is compared piece by piece.
ANCHOR_BLOCK = 20_000


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: bit b is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased and words end at ASCII white space. A text shorter than a shingle is one shingle;
    a null text or one without a word has fingerprint zero.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[n:] for n in range(words)), strict=False) if len(parts) >= words else [parts]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, shingles)], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, *others: Column) -> DataFrame:
    """``doc_id``, ``fingerprint`` (its 64 bits as a signed long) and ``others`` of every document."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text) for text in texts], np.uint64).view(np.int64))

    text = F.col(text_column).cast("binary")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), fingerprint(text).alias("fingerprint"), *others)


def anchors_of(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within 2 bits of each 31-bit value, and the row it belongs to.

    The anchors are the words of the perfect Hamming code of length 31. It covers every value within 1
    bit, and the exclusive-or of the places of a value's set bits (1 to 31) says which bit to flip. A value
    off the code has one anchor at 1 bit and 15 at 2 bits: the pairs of places whose exclusive-or is the same.
    """
    place = np.zeros_like(half)
    for bit in range(31):
        place ^= (half >> bit & 1) * (bit + 1)
    rows, anchors = [np.arange(len(half))], [np.where(place > 0, half ^ (1 << np.maximum(place, 1) - 1), half)]
    off_code = np.flatnonzero(place)
    for first in range(1, 32):
        second = place[off_code] ^ first
        pair = second > first
        rows.append(off_code[pair])
        anchors.append(half[off_code[pair]] ^ (1 << first - 1) ^ (1 << second[pair] - 1))
    return np.concatenate(rows), np.concatenate(anchors)


def spread_to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copy each fingerprint to its anchors in both halves.

    Of 3 differing bits one half has at most 1, and there the two meet: the anchor within the covering
    radius of one lies within the radius plus 1 of the other. A half's last bit plays no part in its anchor.
    """
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(np.int64)
        for side in range(2):
            rows, anchors = anchors_of(prints >> 32 * side & 0x7FFFFFFF)
            yield pd.DataFrame({"anchor": anchors << 1 | side, "fingerprint": prints[rows]})


def _close(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(one ^ other) <= max_bits


def link_block(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is connected among ``prints``, one fewer than members per group.

    Each fingerprint reached takes its close ones out of the pool, so a dense group is used up quickly.
    """
    pool, left, right = prints, [], []
    while len(pool) > 1:
        reached, pool = [pool[0]], pool[1:]
        while reached and len(pool):
            at = reached.pop()
            near = _close(pool, at, max_bits)
            if near.any():
                found = pool[near]
                left.append(np.full(len(found), at))
                right.append(found)
                reached.extend(found)
                pool = pool[~near]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links_of_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``keys``: small runs all at once, larger ones run by run."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    small = np.repeat(sizes <= 8, sizes)
    for step in range(1, 8):
        both = small[:-step] & (keys[:-step] == keys[step:])
        both[both] = _close(prints[:-step][both], prints[step:][both], max_bits)
        left.append(prints[:-step][both])
        right.append(prints[step:][both])
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8], strict=True):
        one, other = link_block(prints[start : start + size], max_bits)
        left.append(one)
        right.append(other)
    return np.concatenate(left), np.concatenate(right)


LINK_SCHEMA = "a long, b long, anchor long, block int"


def compare_in_anchors(max_bits: int, block: int):
    """Compare the rows of each anchor, which arrive sorted by anchor.

    Gives the links ``a``, ``b``. Of an anchor with over ``block`` rows each piece is compared by itself,
    and its rows are given as well (``a``, null ``b``, with ``anchor`` and ``block``), to be compared across pieces.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints, number = np.empty(0, np.int64), np.empty(0, np.int64), 0

        def out(links: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
            frame = pd.DataFrame({"a": links[0], "b": pd.array(links[1], "Int64")}).drop_duplicates()
            return frame.assign(anchor=pd.array([None] * len(frame), "Int64"), block=pd.array([None] * len(frame), "Int32"))

        def piece(part: np.ndarray, key: int) -> Iterator[pd.DataFrame]:
            yield out(link_block(part, max_bits))
            yield pd.DataFrame({"a": part, "b": pd.array([None] * len(part), "Int64"), "anchor": key, "block": number})

        for batch in batches:
            keys = np.r_[keys, batch["anchor"].to_numpy(np.int64)]
            prints = np.r_[prints, batch["fingerprint"].to_numpy(np.int64)]
            while len(keys):
                last = np.searchsorted(keys, keys[-1])
                if number and keys[0] != keys[-1]:  # the end of an anchor that came in pieces
                    end = np.searchsorted(keys, keys[0], "right")
                    yield from piece(prints[:end], keys[0])
                    keys, prints, number = keys[end:], prints[end:], 0
                elif last:
                    yield out(_links_of_groups(keys[:last], prints[:last], max_bits))
                    keys, prints = keys[last:], prints[last:]
                elif len(keys) > block:
                    yield from piece(prints[:block], keys[0])
                    keys, prints, number = keys[block:], prints[block:], number + 1
                else:
                    break
        if len(keys) and number:
            yield from piece(prints, keys[0])
        elif len(keys):
            yield out(_links_of_groups(keys, prints, max_bits))

    return compare


def compare_pieces(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links between different pieces of the same large anchor: every pair of pieces is one group."""
    last = rows.groupBy("anchor").agg(F.max("block").alias("last"))
    pairs = (
        rows.join(last, "anchor")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .where("other != block")
        .select("anchor", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), F.col("a").alias("fingerprint"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        one, other = link_block(group["fingerprint"].to_numpy(np.int64), max_bits)
        return pd.DataFrame({"a": one, "b": other})

    return pairs.groupBy("anchor", "one", "two").applyInPandas(compare, "a long, b long")


def link_fingerprints(prints: DataFrame, *, max_bits: int = MAX_BITS, block: int = ANCHOR_BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``prints`` within ``max_bits`` (at most 3) of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with a covering radius of 1 find up to 3 differing bits")
    copies = prints.mapInPandas(spread_to_anchors, "anchor long, fingerprint long")
    found = materialize(
        copies.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare_in_anchors(max_bits, block), LINK_SCHEMA),
        "anchor-links",
    )
    links, pieces = found.where("b is not null").select("a", "b"), found.where("b is null")
    if not pieces.isEmpty():
        links = links.unionByName(compare_pieces(pieces, max_bits))
    return links


def root_fingerprints(known: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``fingerprint``, ``first`` over its documents, and the ``root`` that all fingerprints of a group share."""
    distinct = materialize(known.groupBy("fingerprint").agg(first.alias("first")), "distinct-prints")
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits=max_bits))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id reachable, itself included. Equal texts share a fingerprint and hence a group. Null texts
    and texts without a word share fingerprint zero. Rows with a null id take part; a group of only such
    rows has a null ``component_id``. Repeated ids give a row each. Other columns are ignored.
    """
    known = materialize(fingerprints(docs, id_column, text_column), "fingerprints")
    rooted = root_fingerprints(known, F.min("doc_id"), max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return known.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns: the one with the smallest id.

    Of different texts with that id the one with the smallest hash stays, and of equal rows one. Null ids
    come last.
    """
    known = materialize(fingerprints(docs, "doc_id", "text", F.xxhash64("text").alias("hash")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "hash")
    rooted = root_fingerprints(known, F.min(order), MAX_BITS)
    first = rooted.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias("kept_id"), F.col("first.hash").alias("kept_hash"))
    same = docs["doc_id"].eqNullSafe(first["kept_id"]) & (F.xxhash64(docs["text"]) == first["kept_hash"])
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])
