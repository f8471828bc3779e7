"""Seed documents: JSON objects mapping table names to lists of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED_TABLES = ("type", "finisher_pattern", "statement_entry_pattern", "rate")

_ROW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type_id", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("value_pattern", T.StringType()),
    T.StructField("payment_interval", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("start_time", T.StringType()),
])
SEED_SCHEMA = T.StructType([T.StructField(name, T.ArrayType(_ROW)) for name in SEED_TABLES])

SEED_COLUMNS = ["path", "table_name", "position", "type_id", "pattern", "value_pattern", "payment_interval", "rate", "start_time"]


def scan_seed_json(seeds: DataFrame) -> DataFrame:
    """One row per row object under the known keys, keeping each list's order in ``position``.

    The document is parsed on the executors with ``from_json``; absent keys
    give no rows and absent fields give null.
    """
    doc = seeds.select("path", F.from_json("content", SEED_SCHEMA).alias("doc"))
    parts = []
    for name in SEED_TABLES:
        rows = doc.select("path", F.posexplode(F.coalesce(F.col(f"doc.{name}"), F.array().cast(T.ArrayType(_ROW)))).alias("position", "r"))
        type_id = F.col("r.id") if name == "type" else F.col("r.type_id")
        parts.append(rows.select(
            "path", F.lit(name).alias("table_name"), F.col("position").cast("int"),
            type_id.alias("type_id"), "r.pattern", "r.value_pattern",
            F.col("r.payment_interval").cast("int").alias("payment_interval"), "r.rate",
            F.to_timestamp_ntz("r.start_time").alias("start_time"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Fields compared when deciding whether a seed row is already present, per table.
COMPARED_FIELDS = {
    "type": ["type_id"],
    "finisher_pattern": ["type_id", "pattern", "payment_interval"],
    "statement_entry_pattern": ["type_id", "pattern", "value_pattern"],
    "rate": ["type_id", "start_time"],
}
_ALWAYS_COMPARED = {"type", "rate"}


def seed_rows_with_supplied(seeds: DataFrame) -> DataFrame:
    """scan_seed_json rows plus ``supplied``: the compared fields the row object actually has."""
    maps = T.StructType([T.StructField(n, T.ArrayType(T.MapType(T.StringType(), T.StringType()))) for n in SEED_TABLES])
    doc = seeds.select("path", F.from_json("content", maps).alias("m"))
    parts = []
    for name in SEED_TABLES:
        keys = doc.select("path", F.posexplode(F.coalesce(F.col(f"m.{name}"), F.array().cast("array<map<string,string>>"))).alias("position", "r"))
        fields = COMPARED_FIELDS[name]
        if name in _ALWAYS_COMPARED:
            supplied = F.array(*[F.lit(f) for f in fields])
        else:
            supplied = F.filter(F.array(*[F.lit(f) for f in fields]), lambda f: F.array_contains(F.map_keys("r"), f))
        parts.append(keys.select("path", F.lit(name).alias("table_name"), F.col("position").cast("int"), supplied.alias("supplied")))
    sup = parts[0]
    for p in parts[1:]:
        sup = sup.unionByName(p)
    return scan_seed_json(seeds).join(sup, ["path", "table_name", "position"])
