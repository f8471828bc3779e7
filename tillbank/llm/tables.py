"""Shared steps of the text operators: written intermediate tables and the input columns they read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbank.session import scratch_path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then survive lost executors and never run ``df``'s own steps again.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_number(id_column: str, folds: int) -> Column:
    """The fold 0..folds-1 of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def sample_per_label(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` (``label``, doc_id) rows of each label: those whose ids have the smallest hashes.

    Rows are counted first, so that only about twice the rows wanted are sorted, however common a label is.
    The 1,000 rows of slack make sure that the threshold never cuts into the sample. There is one count per
    label, and models have an output for each, so the counts are small enough to broadcast.
    """
    ids = materialize(rows.select(label, "doc_id"), f"ids-by-{label}")
    sizes = ids.groupBy(label).agg(F.count(F.lit(1)).alias("size"))
    place = F.col("hash") / F.lit(2.0**64) + 0.5
    near = ids.withColumn("hash", F.xxhash64("doc_id")).join(F.broadcast(sizes), label)
    near = near.where(place * F.col("size") <= 2 * limit + 1_000)
    order = Window.partitionBy(label).orderBy("hash", "doc_id")
    return near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= limit).select(label, "doc_id")
