"""Table maintenance as pure transforms: inserts with defaults, updates, deletes, cascades, constraints.

Parquet files cannot be changed in place, so each operation returns the new
rows of a table, which a :class:`~tillbank.plans.store.Store` writes as the
table's next version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbank.config import STORED_SCHEMAS
from tillbank.functions.timestamps import wall_clock
from tillbank.operators.reconcile import cell_id


def insert_with_defaults(records: DataFrame, now) -> DataFrame:
    """Verification records from (type_id, date): verified_on defaults to ``now``, is_verified to false."""
    cols = set(records.columns)
    verified_on = F.col("verified_on") if "verified_on" in cols else F.lit(None)
    is_verified = F.col("is_verified") if "is_verified" in cols else F.lit(None)
    return records.select(
        cell_id(F.col("date"), F.col("type_id")).alias("id"),
        F.col("type_id").cast("string"),
        F.col("date").cast("date"),
        F.coalesce(verified_on.cast("timestamp_ntz"), wall_clock(now)).alias("verified_on"),
        F.coalesce(is_verified.cast("boolean"), F.lit(False)).alias("is_verified"),
    )


def update_where(df: DataFrame, data: dict[str, object], condition: Column) -> DataFrame:
    """Set constant values on rows where ``condition`` holds (null does not match); adds ``changed``."""
    if not data:
        raise ValueError("an update needs at least one assignment")
    hit = F.coalesce(condition, F.lit(False))
    cols = {c: F.when(hit, F.lit(v).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in data.items()}
    return df.withColumn("changed", hit).withColumns(cols)


def delete_where(df: DataFrame, condition: Column | None) -> DataFrame:
    """Rows that remain after deleting those where ``condition`` holds; no condition deletes all."""
    if condition is None:
        return df.limit(0)
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_cascade(parents: DataFrame, children: DataFrame, doomed: Column, fk: str) -> tuple[DataFrame, DataFrame]:
    """Delete parents matching ``doomed`` and every child whose ``fk`` names one of them."""
    hit = F.coalesce(doomed, F.lit(False))
    gone = parents.where(hit).select(F.col("id").alias(fk))
    return parents.where(~hit), children.join(gone, fk, "left_anti")


def repeated(df: DataFrame, table: str, keys: list[str], rule: str) -> DataFrame:
    """Rows sharing non-null ``keys`` with another row: aggregate the keys first, then semi-join the rows."""
    filled = F.lit(True)
    for k in keys:
        filled = filled & F.col(k).isNotNull()
    present = df.where(filled)
    dup = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return present.join(dup, keys, "left_semi").select(F.lit(table).alias("table_name"), "id", F.lit(rule).alias("rule"))


def missing_parent(children: DataFrame, parents: DataFrame, table: str, fk: str) -> DataFrame:
    return children.join(parents.select(F.col("id").alias(fk)), fk, "left_anti").select(
        F.lit(table).alias("table_name"), "id", F.lit("missing_parent").alias("rule")
    )


def not_null(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows with a null in a column that the stored schema declares not null."""
    schema = schema or STORED_SCHEMAS[table]
    required = [f.name for f in schema.fields if not f.nullable and f.name in df.columns]
    if not required:
        return df.limit(0).select(F.lit(table).alias("table_name"), "id", F.lit("not_null").alias("rule"))
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).select(F.lit(table).alias("table_name"), "id", F.lit("not_null").alias("rule"))


def check_constraints(shifts: DataFrame, tenders: DataFrame, days: DataFrame, entries: DataFrame) -> DataFrame:
    """Every (table, id, rule) broken by shifts, tenders, bank days and entries. Identical entries are legal."""
    parts = [
        repeated(shifts, "shift_report", ["start_time"], "unique_start_time"),
        repeated(shifts, "shift_report", ["end_time"], "unique_end_time"),
        repeated(tenders, "tender_total", ["report_id", "name"], "unique_tender"),
        repeated(days, "bank_day", ["date"], "unique_date"),
        missing_parent(tenders, shifts, "tender_total", "report_id"),
        missing_parent(entries, days, "bank_entry", "statement_id"),
        not_null(shifts, "shift_report"), not_null(tenders, "tender_total"),
        not_null(days, "bank_day"), not_null(entries, "bank_entry"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def conform_schema(df: DataFrame, target: T.StructType, can_fill: bool = True, can_purge: bool = False,
                   raise_errors: bool = True) -> DataFrame:
    """Bring ``df`` to ``target``: missing columns added as null, extra ones dropped, each behind a permission."""
    import warnings

    have = set(df.columns)
    missing = [f for f in target.fields if f.name not in have]
    extra = [c for c in df.columns if c not in {f.name for f in target.fields}]
    problems = []
    if missing and not can_fill:
        problems.append(f"missing columns {[f.name for f in missing]} and filling is not allowed")
    if extra and not can_purge:
        problems.append(f"extra columns {extra} and purging is not allowed")
    for p in problems:
        if raise_errors:
            raise PermissionError(p)
        warnings.warn(p, stacklevel=2)
    cols = []
    for f in target.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif can_fill:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if not can_purge:
        cols += [F.col(c) for c in extra]
    return df.select(*cols)


def validate_batch(batch: DataFrame, parents: DataFrame, fk: str, required: list[str]) -> None:
    """Fail before writing when a batch has a null required column or a key with no parent."""
    nulls = F.lit(False)
    for c in required:
        nulls = nulls | F.col(c).isNull()
    bad = batch.where(nulls).limit(1).count()
    orphans = batch.join(parents.select(F.col("id").alias(fk)), fk, "left_anti").limit(1).count()
    if bad or orphans:
        raise ValueError(f"batch rejected: {'null in a required column' if bad else ''} {'key with no parent' if orphans else ''}".strip())
