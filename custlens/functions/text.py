"""Lenient text parsing used by the cleaners.

Raw extracts arrive as text.  Values that do not parse become NULL rather
than failing the job, so every rule here is built from ``try_*`` and regex
expressions and behaves the same whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally a dot followed by digits.  ``\z`` is the very
# end; ``$`` would also match before a final line break.
NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"

# YYYY-MM-DD, optionally followed by a space or T and HH:MM:SS with up to six
# fractional digits.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9](?:\.[0-9]{1,6})?))?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs, NBSP stay)."""
    return F.trim(_col(c), F.lit(" "))


def trim_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = strip_spaces(c)
    return F.when(t != F.lit(""), t)


def lenient_integer(c: Column | str) -> Column:
    """Integer part of signed decimal text ('2.0' -> 2); other text -> NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.substring_index(c, ".", 1).try_cast("int"))


def lenient_decimal(c: Column | str) -> Column:
    """Signed decimal text with a dot as a double; commas or letters -> NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def lenient_timestamp(c: Column | str) -> Column:
    """Date or date-time text read as UTC wall time; impossible dates -> NULL.

    One regex validates the layout.  The text is then read as a whole, with its
    zone named, so the value does not depend on the session time zone.
    """
    c = _col(c)
    full = F.when(F.length(c) > 10, c).otherwise(F.concat(c, F.lit(" 00:00:00")))
    utc = F.concat(full, F.lit("Z")).try_cast("timestamp")
    return F.when(c.rlike(TIMESTAMP_PATTERN) & ~c.startswith("0000"), utc)
