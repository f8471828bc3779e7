"""General query operators: projection, filters, joins, distinct, grouping, ordering, paging."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbank.session import collect_dimension, ensure_checkpoint_dir


def project_columns(base: DataFrame, base_name: str, joined: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Select qualified names from a base table joined to others; bare names mean the base table.

    ``base`` must already be joined; each table's columns are reached through
    its alias. An unknown table or column is an error. Output columns carry
    their bare names.
    """
    tables = {base_name: base, **joined}
    cols = []
    for name in names:
        table, _, column = name.rpartition(".")
        table = table or base_name
        if table not in tables:
            raise KeyError(f"unknown table in {name!r}")
        if column not in tables[table].columns:
            raise KeyError(f"unknown column {name!r}")
        cols.append(F.col(f"{table}.{column}").alias(column))
    return base.select(*cols)


def filter_rows(df: DataFrame, predicates: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Keep rows where every per-column predicate holds; a null predicate rejects the row."""
    cond = F.lit(True)
    for column, fn in predicates.items():
        if column not in df.columns:
            raise KeyError(f"unknown column {column!r}")
        cond = cond & F.coalesce(fn(F.col(column)), F.lit(False))
    return df.where(cond)


def pair_with_all(df: DataFrame, small: DataFrame, column: str, alias: str) -> DataFrame:
    """Every row of ``df`` with every value of ``small[column]``, the small side inlined as a literal array.

    The small side is read behind a size check; rows are paired by exploding
    the array, so no nested-loop join is planned.
    """
    values = [r[0] for r in collect_dimension(small.select(column), f"{column} values")]
    dtype = small.schema[column].dataType.simpleString()
    arr = F.array(*[F.lit(v) for v in values]).cast(f"array<{dtype}>")
    return df.select("*", F.explode(arr).alias(alias))


def group_rows(df: DataFrame, keys: list[str], order: str = "id") -> DataFrame:
    """One representative row per key: the row with the smallest ``order`` value."""
    rest = [c for c in df.columns if c not in keys]
    pick = F.min_by(F.struct(*rest), F.col(order))
    return df.groupBy(*keys).agg(pick.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in a total order, without gathering rows into one task.

    Rows are range-partitioned and sorted, the sorted result is checkpointed
    so that it cannot change between passes, each partition's row count is
    taken (one small row per partition), and a row's position is its
    partition's offset plus its index within the partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint()
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    rows = sorted(counts.collect(), key=lambda r: r._pid)
    offsets, total = [], 0
    for r in rows:
        offsets.append((r._pid, total, r._first))
        total += r._n
    off = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    out = sorted_df.join(F.broadcast(off), "_pid")
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return out.withColumn(name, pos.cast("long")).drop("_pid", "_mid", "_offset", "_first")


def order_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows sorted by several columns, each ascending or descending, with their 1-based position."""
    return with_position(df, order)


def page_rows(df: DataFrame, order: list[Column], offset: int = 0, limit: int = 0) -> DataFrame:
    """One page of ordered rows; 0 means unset, a negative offset or limit is an error."""
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    if limit:
        out = out.limit(limit)
    return out


def first_seen(df: DataFrame, value: str, order: str) -> DataFrame:
    """Each distinct value once, with the smallest ``order`` at which it occurs (null is a value too)."""
    return df.groupBy(F.col(value).alias("value")).agg(F.min(order).alias("first"))


def null_safe_anti(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Rows of ``left`` whose ``column`` equals no value of ``right`` (null equals null)."""
    r = right.select(F.col(column).alias("_r")).distinct()
    return left.join(r, left[column].eqNullSafe(r["_r"]), "left_anti")
