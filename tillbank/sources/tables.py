"""Reading the project's tables by name, with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbank.config import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as its declared columns and types.

    An unknown name is an error. Columns are selected and cast by name, so a
    projection downstream still prunes the Parquet scan.
    """
    if name not in INPUT_SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known tables: {sorted(INPUT_SCHEMAS)}")
    schema = INPUT_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, data_dir: str, name: str = "shift_report") -> DataFrame:
    """Every row of a stored table, unchanged, with its declared column names and types."""
    return read_table(spark, data_dir, name)


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
