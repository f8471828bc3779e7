"""Column expressions: amounts, currency text, local and ISO timestamps, rule matching."""

from tillbank.functions.amounts import amounts_to_cents, format_amounts
from tillbank.functions.regex import matches_at_start
from tillbank.functions.timestamps import iso_text, local_date, local_timestamp, parse_iso

__all__ = [
    "amounts_to_cents",
    "format_amounts",
    "matches_at_start",
    "iso_text",
    "local_date",
    "local_timestamp",
    "parse_iso",
]
