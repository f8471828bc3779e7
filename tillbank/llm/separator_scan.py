"""Token counts of documents in flat token files that have no index, by a scan for the end-of-document id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbank.llm.shared_files import open_storage

#: Tokens that one task reads at a time.
BLOCK_TOKENS = 4_000_000

BLOCK_SCHEMA = "file string, block long, start long, ends array<long>, tokens long"


def file_blocks(spark: SparkSession, folder: str, *, width: int, block: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``block``, ``start`` and ``tokens`` of each stretch of the files in ``folder``, from their sizes alone."""
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), F.expr(f"length div {width}").alias("size"))
    count = F.expr(f"(size - 1) div {block}")
    return files.where("size > 0").select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), count)).alias("block")).select(
        "file", "block", (F.col("block") * block).alias("start"), F.least(F.lit(block), F.col("size") - F.col("block") * block).alias("tokens")
    )


def scan_blocks(blocks: DataFrame, *, end_id: int, kind: str) -> DataFrame:
    """The places of ``end_id`` in each block, counted from the file's start."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                storage, path = open_storage(row.file)
                with storage.open_input_file(path) as file:
                    data = file.read_at(row.tokens * np.dtype(kind).itemsize, row.start * np.dtype(kind).itemsize)
                ends = row.start + np.flatnonzero(np.frombuffer(data, kind) == end_id)
                yield pd.DataFrame({"file": [row.file], "block": [row.block], "start": [row.start], "ends": [ends], "tokens": [row.tokens]})

    return blocks.repartition("file", "block").mapInPandas(scan, BLOCK_SCHEMA)


def count_document_tokens(spark: SparkSession, folder: str, *, end_id: int = 0, kind: str = "<u2", block: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the flat token files in ``folder``: file, document, start and n_tokens.

    Files hold ids of the numpy type ``kind``; ``end_id`` ends each document and does not count. Documents
    are numbered from 0 in each file. A document may span any number of blocks: running totals over the
    blocks of a file carry how many documents ended before a block and where the last one did. Tokens after
    the last end are a document of their own; bytes that fill no whole id are left out. Empty files have none.
    """
    scanned = scan_blocks(file_blocks(spark, folder, width=np.dtype(kind).itemsize, block=block), end_id=end_id, kind=kind)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy("file").orderBy("block").rowsBetween(1, 1)
    stitched = (
        scanned.withColumn("first", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
        .withColumn("from", F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)))
        .withColumn("is_last", F.max("block").over(following).isNull())
    )
    stop = F.col("start") + F.col("tokens")
    unended = F.col("is_last") & (F.coalesce(F.array_max("ends") + 1, F.col("from")) < stop)
    ends = F.when(unended, F.concat("ends", F.array(stop))).otherwise(F.col("ends"))
    rows = stitched.withColumn("ends", ends).select("file", "first", "from", "ends", F.posexplode("ends").alias("n", "end"))
    begin = F.coalesce(F.get("ends", F.col("n") - 1) + 1, F.col("from"))
    return rows.select("file", (F.col("first") + F.col("n")).alias("document"), begin.alias("start"), (F.col("end") - begin).alias("n_tokens"))
