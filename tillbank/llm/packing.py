"""Best-fit packing of documents into fixed-length token sequences by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbank.llm.tables import materialize
from tillbank.llm.token_ids import TextEncoder

SEQUENCE_TOKENS = 2048
#: The id after each document's last token.
END_ID = 0
#: Pieces placed together by one task; more pieces make more tasks, each with a few sequences left open.
PIECES_PER_TASK = 100_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_into_pieces(
    docs: DataFrame, tokenizer_json: str, *, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of each document: its tokens, then ``END_ID``, cut only if longer than ``size``.

    A longer document becomes whole pieces of ``size`` after a first piece that may be shorter. A null or
    empty text is the end id alone. Rows with equal or null ids are documents of their own.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoder.encode((text or b"").decode("utf-8", "replace")), END_ID).astype("<u4")
                total = len(ids)
                cuts = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for number, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, number, start, stop - start, zlib.crc32(ids[start:stop])))
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield frame.astype({"doc_id": "Int64"})

    columns = F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text")
    return docs.select(*columns).mapInPandas(pieces, PIECE_SCHEMA)


def place_by_sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and offset of each length, longest first.

    ``open_bins[g]`` counts the bins with a gap of ``g``. A length goes where the sum of the squared counts
    becomes smallest: moving a bin from gap g to g - s changes it by 2 * (n[g - s] - n[g] + 1), filling a
    bin by 1 - 2 * n[s], and a new bin by 2 * n[size - s] + 1.
    """
    open_bins = np.zeros(size + 1, np.int64)
    waiting: dict[int, list[int]] = defaultdict(list)
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for row in np.argsort(-lengths, kind="stable"):
        need = int(lengths[row])
        here = open_bins[need:size]
        change = 2.0 * (open_bins[: size - need] - here + 1)
        change[:1] = 1 - 2 * here[:1]
        change[here == 0] = np.inf
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] <= 2 * open_bins[size - need] + 1:
            gap = need + best
            place = waiting[gap].pop()
            open_bins[gap] -= 1
        else:
            gap, place, made = size, made, made + 1
        bins[row], offsets[row] = place, size - gap
        if gap > need:
            open_bins[gap - need] += 1
            waiting[gap - need].append(place)
    return bins, offsets


def pack_pieces(pieces: DataFrame, *, size: int = SEQUENCE_TOKENS, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``pieces``, a stored table with a ``length`` column.

    The rows are dealt evenly to tasks of about ``per_task`` rows, each of which fills sequences of its own.
    """
    tasks = max(1, -(-pieces.count() // per_task))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [batch for batch in batches if len(batch)]
        if frames:
            rows = pd.concat(frames, ignore_index=True)
            bins, rows["offset"] = place_by_sum_of_squares(rows["length"].to_numpy(), size)
            rows["sequence_id"] = bins * tasks + TaskContext.get().partitionId()
            yield rows

    return pieces.repartition(tasks).mapInPandas(place, f"{PIECE_SCHEMA}, offset long, sequence_id long")


def pack_documents(docs: DataFrame, tokenizer_json: str, *, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens; one row per piece.

    Columns: doc_id, piece, start, length, ids_crc32, offset, sequence_id. Other columns of ``docs`` are
    ignored; an empty table gives no rows.
    """
    return pack_pieces(materialize(cut_into_pieces(docs, tokenizer_json, size=size), "pieces"), size=size)
