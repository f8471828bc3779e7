"""Bank CSV exports: a header line, then 'date;narrative;amount' lines, ';' without quoting.

Like reports, each file is one row: lines are split and checked with
higher-order functions, so a file's verdict needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbank.functions.amounts import amounts_to_cents
from tillbank.functions.timestamps import local_date
from tillbank.sources.files import decode_files

N_FIELDS = 3


def parse_statements(files: DataFrame) -> DataFrame:
    """Bank files to one row per file: ``lines`` (data lines as structs) and ``reason``."""
    df = decode_files(files)
    keep = [c for c in ("path", "modification_time", "encoding", "text") if c in df.columns]
    df = df.select(*keep).withColumn("_pieces", F.split("text", "\n", -1))
    header = F.get(F.col("_pieces"), 0)
    data = F.filter(F.slice("_pieces", 2, 2147483646), lambda l: l != "")
    df = df.withColumn("_header_fields", F.size(F.split(header, ";", -1)))
    df = df.withColumn("_data", F.when(F.size("_pieces") > 1, data).otherwise(F.array().cast("array<string>")))

    def line(piece, i):
        f = F.split(piece, ";", -1)
        n = F.size(f)
        date_text, name, value_text = F.get(f, 0), F.get(f, 1), F.get(f, 2)
        date = local_date(date_text)
        value = amounts_to_cents(value_text)
        problem = (
            F.when(n != N_FIELDS, F.lit("line does not have exactly 3 fields"))
            .when(date.isNull(), F.lit("date does not parse"))
            .when(value.isNull(), F.lit("amount is not an integer"))
        )
        return F.struct(
            i.alias("line_no"), n.alias("n_fields"), date_text.alias("date_text"), name.alias("name"),
            value_text.alias("value_text"), date.alias("date"), value.alias("value"),
            F.when(problem.isNotNull(), F.concat(F.lit("line "), i.cast("string"), F.lit(": "), problem)).alias("problem"),
        )

    df = df.withColumn("lines", F.transform("_data", line))
    problems = F.transform(F.filter("lines", lambda x: x["problem"].isNotNull()), lambda x: x["problem"])
    reason = (
        F.when(header.isNull() | (F.col("_header_fields") != N_FIELDS), F.lit("header does not have exactly 3 fields"))
        .otherwise(F.get(problems, 0))
    )
    return df.withColumn("reason", reason).drop("_pieces", "_header_fields", "_data", "text")


def statement_lines(parsed: DataFrame) -> DataFrame:
    """One row per non-empty data line of every file, rejected ones included."""
    cols = [c for c in ("path", "modification_time") if c in parsed.columns]
    return parsed.select(*cols, F.col("reason").isNull().alias("accepted"), F.inline("lines"))


def typed_statement_rows(parsed: DataFrame) -> DataFrame:
    """Data lines of accepted files as (path, line_no, date, name, value)."""
    return statement_lines(parsed.where(F.col("reason").isNull())).select(
        "path", "modification_time", "line_no", "date", "name", "value"
    )
