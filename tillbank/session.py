"""Session helpers: the shared checkpoint folder and bounded driver reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbank.config import MAX_BROADCAST_KEYS, MAX_DIMENSION_ROWS


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory); a job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and stores")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillbank-{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when the context has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def collect_dimension(df: DataFrame, what: str, limit: int = MAX_DIMENSION_ROWS) -> list:
    """Collect a small dimension table, refusing one above ``limit`` rows.

    Rules, rates, types and holidays are a few dozen rows; they are turned
    into literal expressions so that fact rows never join them.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a dimension table")
    return rows


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """``keys``, to be sent to every executor if they are few, so that a join with them leaves the other table where it lies.

    Spark plans joins by the size of the files that keys were picked from, which says little about their number.
    """
    return F.broadcast(keys) if keys.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS else keys
