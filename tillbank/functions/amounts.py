"""Money as integer cents: reading Brazilian amount text and printing currency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbank.config import CURRENCY_SYMBOL, DECIMAL_SEPARATOR, THOUSANDS_SEPARATOR


def amounts_to_cents(text: Column) -> Column:
    """Delete every '.' and ',' and read the rest strictly as a signed 64-bit integer.

    Amounts are assumed to carry two decimals, so '12,5' is 125 cents. Blanks,
    letters, an empty text or an overflow give null instead of failing the job.
    """
    digits = F.regexp_replace(text, r"[.,]", "")
    return F.when(digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("bigint"))


def format_amounts(
    cents: Column,
    currency: str = CURRENCY_SYMBOL,
    thousands: str = THOUSANDS_SEPARATOR,
    decimals: str = DECIMAL_SEPARATOR,
) -> Column:
    """Render cents as currency text: 12830123 gives 'R$ 128.301,23', -5 gives 'R$ -0,05'."""
    magnitude = F.abs(cents.cast("decimal(20,0)"))
    whole = F.floor(magnitude / 100).cast("decimal(20,0)")
    # format_number groups with ',' and has no decimals at scale 0; swap in the chosen separator.
    grouped = F.regexp_replace(F.format_number(whole, 0), ",", thousands.replace("\\", "\\\\").replace("$", "\\$"))
    fraction = F.lpad((magnitude % 100).cast("int").cast("string"), 2, "0")
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(cents.isNotNull(), F.concat(F.lit(f"{currency} "), sign, grouped, F.lit(decimals), fraction))
