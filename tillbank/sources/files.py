"""Inbox files: listing by folder and name pattern, and decoding mixed encodings."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "EFBBBF"


def read_inbox(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """Every file below ``folder`` as (path, modification_time, length, content)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if name_glob != "*":
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.load(folder).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content"
    )


def glob_regex(name_glob: str) -> str:
    """Translate a file-name glob ('*' any run, '?' one character) into an anchored regex."""
    out = []
    for ch in name_glob:
        out.append("[^/]*" if ch == "*" else "[^/]" if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"


def scan_files(files: DataFrame, folder: str = "inbox/", name_glob: str = "*") -> DataFrame:
    """Files whose path starts with ``folder`` and whose name matches ``name_glob``.

    A folder that matches no file is an error, not an empty result.
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    out = files.where(F.col("path").startswith(folder) & name.rlike(glob_regex(name_glob)))
    if out.isEmpty():
        raise FileNotFoundError(f"no input file in {folder!r} matches {name_glob!r}")
    return out


def encoding_of(content: Column) -> Column:
    """'utf-8-bom', 'utf-8' or 'latin-1', decided per file."""
    bom = F.substring(content, 1, 3) == F.unhex(F.lit(BOM))
    valid = F.is_valid_utf8(content.cast("string"))
    return F.when(bom, "utf-8-bom").when(valid, "utf-8").otherwise("latin-1")


def decoded_text(content: Column, encoding: Column) -> Column:
    """Text of a file in its encoding, with CRLF and lone CR turned into LF."""
    body = F.substring(content, 4, 2147483644)
    text = (
        F.when(encoding == "utf-8-bom", F.make_valid_utf8(body.cast("string")))
        .when(encoding == "utf-8", F.decode(content, "UTF-8"))
        .otherwise(F.decode(content, "ISO-8859-1"))
    )
    return F.regexp_replace(text, "\r\n?", "\n")


def decode_files(files: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``text`` to every file row; content is dropped."""
    enc = encoding_of(F.col("content"))
    return files.withColumn("encoding", enc).withColumn("text", decoded_text(F.col("content"), F.col("encoding"))).drop("content")
