"""Rule matching with the semantics of a match anchored at the start only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def anchored(pattern: str) -> str:
    """Wrap a rule so that a searching matcher behaves like a start-anchored one.

    ``(?d)`` makes LF the only line terminator, so ``$`` and ``.`` treat
    carriage returns as ordinary characters.
    """
    return f"(?d)^(?:{pattern})"


def matches_at_start(text: Column, pattern: str | None) -> Column:
    """True when ``pattern`` matches a prefix of ``text``; a null or empty pattern matches anything."""
    if pattern is None or pattern == "":
        return F.lit(True)
    return text.rlike(anchored(pattern))
