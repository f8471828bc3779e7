"""Business defaults and the declared schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The till's cash tender: its amount sits one field further right.
CASH_TENDER = "RECEBIMENTO DINHEIRO"
# The payment type of cash, settled a day later when taken after the first shift.
CASH_TYPE = "cash"

# Shift-report layout: banner lines, footer pieces, trailing fields dropped per line.
REPORT_BANNER_LINES = 5
REPORT_FOOTER_PIECES = 3
REPORT_TRAILING_FIELDS = 5
# Field positions inside a report line, counted from 0 after the trailing drop.
HEADER_EMPLOYEE_FIELD = 0
HEADER_START_FIELD = 3
HEADER_END_FIELD = 4
DETAIL_NAME_FIELD = 1
DETAIL_AMOUNT_FIELD = 4
DETAIL_CASH_AMOUNT_FIELD = 5

# Day-first local formats used by tills and bank exports.
LOCAL_DATE_FORMAT = "d/M/yyyy"
LOCAL_TIMESTAMP_FORMAT = "d/M/yyyy H:m:s"

# Currency text for printed reports.
CURRENCY_SYMBOL = "R$"
THOUSANDS_SEPARATOR = "."
DECIMAL_SEPARATOR = ","

# Upper bound on rows of a dimension table read onto the driver.
MAX_DIMENSION_ROWS = 10_000
# Upper bound on keys sent to every executor for a join; so many take about 130 MB of memory there.
MAX_BROADCAST_KEYS = 2_000_000

TS = T.TimestampNTZType()

STORED_SCHEMAS: dict[str, T.StructType] = {
    "shift_report": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("shift", T.IntegerType(), False),
        T.StructField("employee", T.StringType(), False),
        T.StructField("start_time", TS, False),
        T.StructField("end_time", TS, False),
    ]),
    "tender_total": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("report_id", T.LongType(), False),
        T.StructField("type_id", T.StringType(), True),
        T.StructField("verification_id", T.LongType(), True),
        T.StructField("name", T.StringType(), False),
        T.StructField("value", T.LongType(), False),
        T.StructField("payment_date", T.DateType(), True),
        T.StructField("payment_value", T.LongType(), True),
    ]),
    "bank_day": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("date", T.DateType(), False),
    ]),
    "bank_entry": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("statement_id", T.LongType(), False),
        T.StructField("type_id", T.StringType(), True),
        T.StructField("verification_id", T.LongType(), True),
        T.StructField("name", T.StringType(), False),
        T.StructField("value", T.LongType(), False),
    ]),
    "verification": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("type_id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("verified_on", TS, False),
        T.StructField("is_verified", T.BooleanType(), False),
    ]),
    "payment_type": T.StructType([
        T.StructField("id", T.StringType(), False),
    ]),
    "tender_rule": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("type_id", T.StringType(), True),
        T.StructField("pattern", T.StringType(), False),
        T.StructField("payment_interval", T.IntegerType(), True),
    ]),
    "entry_rule": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("type_id", T.StringType(), True),
        T.StructField("pattern", T.StringType(), True),
        T.StructField("value_pattern", T.StringType(), False),
    ]),
    "fee_rate": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("type_id", T.StringType(), False),
        T.StructField("rate", T.DoubleType(), False),
        T.StructField("start_time", TS, False),
    ]),
    "bank_holiday": T.StructType([
        T.StructField("day", T.DateType(), False),
        T.StructField("name", T.StringType(), False),
    ]),
}

# Input tables as they land: stored tables without derived columns, plus raw files.
FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", TS, False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

INPUT_SCHEMAS: dict[str, T.StructType] = {
    **STORED_SCHEMAS,
    "tender_total": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("report_id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("value", T.LongType(), False),
    ]),
    "bank_entry": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("statement_id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("value", T.LongType(), False),
    ]),
    "report_file": FILE_SCHEMA,
    "bank_file": FILE_SCHEMA,
    "seed_file": T.StructType([
        T.StructField("path", T.StringType(), False),
        T.StructField("content", T.StringType(), False),
    ]),
}
