"""Shift-report files: body lines, sections, headers, tender details and shift numbers.

A report file is exploded into numbered lines once; every later step is a
window over ``partitionBy("path")`` ordered by line number, so the whole
parse costs one shuffle by path and no join: sections are running counts of
header lines, header fields are carried forward with ``last(ignorenulls)``,
shift numbers rank a file's headers by start clock text, and each line
carries its file's first problem, which decides the file's fate.

Layout: banner lines, then sections, then footer lines. A section is a
header line (employee; ; ; date start; date end), a caption, tender detail
lines (; tender; ; ; total; cash) and a total line. Lines lose their last
five ';'-separated fields before anything reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbank.config import (
    CASH_TENDER,
    DETAIL_AMOUNT_FIELD,
    DETAIL_CASH_AMOUNT_FIELD,
    DETAIL_NAME_FIELD,
    HEADER_EMPLOYEE_FIELD,
    HEADER_END_FIELD,
    HEADER_START_FIELD,
    REPORT_BANNER_LINES,
    REPORT_FOOTER_PIECES,
    REPORT_TRAILING_FIELDS,
)
from tillbank.functions.amounts import amounts_to_cents
from tillbank.functions.timestamps import local_timestamp
from tillbank.sources.files import decode_files


def _empty() -> Column:
    return F.array().cast("array<string>")


def body_pieces(text: Column) -> Column:
    """LF-separated pieces without the banner and footer (a final LF leaves an empty last piece)."""
    pieces = F.split(text, "\n", -1)
    cut = REPORT_BANNER_LINES + REPORT_FOOTER_PIECES
    n = F.size(pieces)
    return F.when(n > cut, F.slice(pieces, REPORT_BANNER_LINES + 1, n - cut)).otherwise(_empty())


def kept_fields(raw: Column) -> Column:
    """Fields of a line without its trailing ones; five fields or fewer give an empty list."""
    n = F.size(raw)
    return F.when(n > REPORT_TRAILING_FIELDS, F.slice(raw, 1, n - REPORT_TRAILING_FIELDS)).otherwise(_empty())


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (from 0), null when missing."""
    return F.get(fields, i)


def is_header_line(fields: Column) -> Column:
    """A header's first field has a character other than white space."""
    return F.coalesce(field(fields, 0).rlike(r"(?U)\S"), F.lit(False))


def _clock(text: Column, part: int) -> Column:
    """The date (0) or the clock (1), parted at the first space; text after the clock stays with it and makes it invalid."""
    return F.get(F.split(text, " ", 2), part)


def report_lines(files: DataFrame, cash_tender: str = CASH_TENDER) -> DataFrame:
    """One row per body line of every report file, rejected files too, with everything parsed about it.

    Columns: path, modification_time, encoding, line_no, n_fields, fields,
    is_header, section_no, employee, date_text, start_text, end_text, shift,
    is_detail, name, amount_text, start_time, end_time, problem, reason
    (the file's first problem; null when the file is accepted), accepted.
    """
    decoded = decode_files(files)
    keep = [c for c in ("path", "modification_time", "encoding") if c in decoded.columns]
    lines = decoded.select(*keep, F.posexplode(body_pieces(F.col("text"))).alias("line_no", "_piece"))
    raw = F.split("_piece", ";", -1)
    lines = lines.select(
        *keep, F.col("line_no").cast("int").alias("line_no"),
        F.size(raw).cast("int").alias("n_fields"), kept_fields(raw).alias("fields"),
    ).withColumn("is_header", is_header_line(F.col("fields")))

    by_file = Window.partitionBy("path")
    running = by_file.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = by_file.orderBy("line_no").rowsBetween(1, Window.unboundedFollowing)
    whole = by_file.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    start = field(F.col("fields"), HEADER_START_FIELD)
    end = field(F.col("fields"), HEADER_END_FIELD)
    header = F.when(F.col("is_header"), F.struct(
        field(F.col("fields"), HEADER_EMPLOYEE_FIELD).alias("employee"),
        _clock(start, 0).alias("date_text"),
        _clock(start, 1).alias("start_text"),
        _clock(end, 1).alias("end_text"),
        F.col("line_no").alias("first_line"),
        (F.size(F.col("fields")) > HEADER_END_FIELD).alias("complete"),
    ))
    lines = lines.withColumns({
        "section_no": F.sum(F.col("is_header").cast("int")).over(running).cast("int"),
        "_h": F.last(header, ignorenulls=True).over(running),
        "_next": F.min(F.when(F.col("is_header"), F.col("line_no"))).over(following),
        "_n": F.count(F.lit(1)).over(whole),
    })
    lines = lines.withColumn(
        "_starts", F.collect_list(F.when(F.col("is_header"), F.struct(
            F.col("_h.start_text").alias("s"), F.col("section_no").alias("n")))).over(whole)
    )
    h = F.col("_h")
    last = F.coalesce(F.col("_next") - 1, F.col("_n") - 1)
    detail = (F.col("section_no") > 0) & (F.col("line_no") >= h["first_line"] + 2) & (F.col("line_no") < last)
    own = F.struct(h["start_text"].alias("s"), F.col("section_no").alias("n"))
    shift = F.size(F.filter("_starts", lambda x: x < own))
    name = field(F.col("fields"), DETAIL_NAME_FIELD)
    amount = F.when(name == F.lit(cash_tender), field(F.col("fields"), DETAIL_CASH_AMOUNT_FIELD)).otherwise(
        field(F.col("fields"), DETAIL_AMOUNT_FIELD)
    )
    start_ts = local_timestamp(F.concat_ws(" ", h["date_text"], h["start_text"]))
    end_ts = local_timestamp(F.concat_ws(" ", h["date_text"], h["end_text"]))
    hdr = F.col("is_header")
    problem = (
        F.when(F.col("n_fields") <= REPORT_TRAILING_FIELDS, F.lit("line has 5 fields or fewer"))
        .when(F.col("section_no") == 0, F.lit("detail line before any header"))
        .when(hdr & ~h["complete"], F.lit("header is missing a field"))
        .when(hdr & (h["start_text"].isNull() | h["end_text"].isNull()), F.lit("header is missing a time"))
        .when(hdr & (start_ts.isNull() | end_ts.isNull()), F.lit("header date or time does not parse"))
        .when(hdr & (last - F.col("line_no") + 1 < 4), F.lit("section has no detail line"))
        .when(detail & (name.isNull() | amount.isNull()), F.lit("detail line is missing a field"))
        .when(detail & amounts_to_cents(amount).isNull(), F.lit("amount is not an integer"))
    )
    in_section = F.col("section_no") > 0
    lines = lines.select(
        *keep, "line_no", "n_fields", "fields", "is_header", "section_no",
        h["employee"].alias("employee"), h["date_text"].alias("date_text"),
        h["start_text"].alias("start_text"), h["end_text"].alias("end_text"),
        F.when(in_section, shift).cast("int").alias("shift"),
        detail.alias("is_detail"),
        F.when(detail, name).alias("name"),
        F.when(detail, amount).alias("amount_text"),
        F.when(in_section, start_ts).alias("start_time"),
        F.when(in_section, end_ts).alias("end_time"),
        F.when(problem.isNotNull(), F.concat(F.lit("line "), F.col("line_no").cast("string"), F.lit(": "), problem)).alias("problem"),
    )
    lines = lines.withColumn("reason", F.first("problem", ignorenulls=True).over(whole))
    return lines.withColumn("accepted", F.col("reason").isNull())


def file_verdicts(lines: DataFrame) -> DataFrame:
    """One row per report file that has body lines: (path, reason), reason null when accepted."""
    return lines.groupBy("path").agg(F.first("reason", ignorenulls=True).alias("reason"))


def typed_report_rows(lines: DataFrame) -> DataFrame:
    """Detail lines of accepted files as typed shift and tender fields."""
    cols = [c for c in ("path", "modification_time") if c in lines.columns]
    return lines.where(F.col("accepted") & F.col("is_detail")).select(
        *cols, "line_no", "section_no", "shift", "employee", "start_time", "end_time", "name",
        amounts_to_cents(F.col("amount_text")).alias("value"),
    )
