"""Day-first local dates and times, and ISO-8601 text, without time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbank.config import LOCAL_DATE_FORMAT, LOCAL_TIMESTAMP_FORMAT


def local_date(text: Column, fmt: str = LOCAL_DATE_FORMAT) -> Column:
    """Read 'd/M/yyyy'; anything that is not a real date gives null."""
    return F.try_to_date(text, fmt)


def local_timestamp(text: Column, fmt: str = LOCAL_TIMESTAMP_FORMAT) -> Column:
    """Read 'd/M/yyyy H:m:s' as a wall-clock timestamp; invalid text gives null.

    The parse is zone-free: the guard only decides validity, and the value
    comes from the NTZ parser, so daylight-saving gaps cannot move it.
    """
    valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))


def iso_text(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', with '.' and six digits only when microseconds are not zero."""
    text = ts.cast("timestamp_ntz").cast("string")
    base, fraction = F.translate(F.substring(text, 1, 19), " ", "T"), F.substring(text, 21, 6)
    return F.when(fraction == "", base).otherwise(F.concat(base, F.lit("."), F.rpad(fraction, 6, "0")))


def iso_date_text(day: Column) -> Column:
    """'yyyy-MM-dd'."""
    return F.date_format(day, "yyyy-MM-dd")


def parse_iso(text: Column) -> Column:
    """Read ISO-8601 date or date-time text back into a wall-clock timestamp."""
    return F.to_timestamp_ntz(text)


def wall_clock(value) -> Column:
    """A timestamp without time zone from a Python datetime, ISO text or column.

    A naive Python datetime handed to ``F.lit`` is read in the driver's local
    zone and stored as an instant; going through text keeps the wall-clock
    value whatever the driver's and the session's zones are.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
