"""Seeding the type, rule and rate tables with rows that are not there yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbank.session import collect_dimension
from tillbank.sources.seeds import COMPARED_FIELDS, SEED_COLUMNS


def seed_if_absent(seed_rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Seed rows to insert: those with no equal stored row and no equal earlier seed row.

    ``seed_rows`` carries ``supplied``, the compared fields each row object
    has; equality is null-safe on those fields only. Seed rows are ordered by
    (path, position); ``stored`` rows (table_name plus the seed columns) come
    before all of them. For each distinct set of supplied fields the
    candidates are grouped by those fields and a row is kept when it is the
    earliest of its group, so no row is ever paired with every other.
    """
    spark = seed_rows.sparkSession
    seq = seed_rows.withColumn("_order", F.struct(F.lit(1).alias("k"), "path", "position"))
    cands = seq.select("table_name", *[c for c in SEED_COLUMNS if c not in ("path", "table_name", "position")], "_order")
    if stored is not None:
        old = stored.select("table_name", *[F.col(c) if c in stored.columns else F.lit(None).alias(c)
                                             for c in SEED_COLUMNS if c not in ("path", "table_name", "position")])
        old = old.withColumn("_order", F.struct(F.lit(0).alias("k"), F.lit("").alias("path"), F.lit(-1).alias("position")))
        cands = cands.unionByName(old.select(*cands.columns))
    combos = collect_dimension(seq.select("table_name", "supplied").distinct(), "seed field sets")
    kept = []
    for combo in combos:
        fields = list(combo.supplied) or []
        mine = seq.where((F.col("table_name") == combo.table_name) & (F.col("supplied") == F.array(*[F.lit(f) for f in fields]).cast("array<string>")))
        pool = cands.where(F.col("table_name") == combo.table_name)
        key = F.struct(*[F.col(f) for f in fields]) if fields else F.lit(0)
        earliest = pool.groupBy(key.alias("_key")).agg(F.min("_order").alias("_first"))
        kept.append(mine.withColumn("_key", key).join(earliest, "_key").where(F.col("_first") == F.col("_order")).drop("_key", "_first"))
    if not kept:
        return seed_rows.select(*SEED_COLUMNS).limit(0)
    out = kept[0]
    for k in kept[1:]:
        out = out.unionByName(k)
    return out.select("table_name", "path", "position", "type_id", "pattern", "value_pattern", "payment_interval", "rate", "start_time")


def stored_rule_rows(types: DataFrame, tender_rules: DataFrame, entry_rules: DataFrame, rates: DataFrame) -> DataFrame:
    """The type, rule and rate tables as rows comparable with seed rows."""
    def null(t):
        return F.lit(None).cast(t)

    parts = [
        types.select(F.lit("type").alias("table_name"), F.col("id").alias("type_id"), null("string").alias("pattern"),
                     null("string").alias("value_pattern"), null("int").alias("payment_interval"), null("double").alias("rate"),
                     null("timestamp_ntz").alias("start_time")),
        tender_rules.select(F.lit("finisher_pattern").alias("table_name"), "type_id", "pattern", null("string").alias("value_pattern"),
                            F.col("payment_interval").cast("int"), null("double").alias("rate"), null("timestamp_ntz").alias("start_time")),
        entry_rules.select(F.lit("statement_entry_pattern").alias("table_name"), "type_id", "pattern", "value_pattern",
                           null("int").alias("payment_interval"), null("double").alias("rate"), null("timestamp_ntz").alias("start_time")),
        rates.select(F.lit("rate").alias("table_name"), "type_id", null("string").alias("pattern"), null("string").alias("value_pattern"),
                     null("int").alias("payment_interval"), "rate", "start_time"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["seed_if_absent", "stored_rule_rows", "COMPARED_FIELDS"]
