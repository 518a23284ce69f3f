"""Strict field parsing for positional text records.

The raw layouts are split by position and every field a job reads must parse exactly, the way a
Java ``Integer.parseInt`` / ``Double.parseDouble`` would: ``try_cast`` alone is too lenient (it
accepts ``" 1"``, ``"nan"`` or ``"inf"``), so each cast is guarded by a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits only; the 32-bit range is checked by the cast.
INTEGER_BODY = r"[+-]?[0-9]+"
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = f"^{INTEGER_BODY}$"
DECIMAL_PATTERN = f"^{DECIMAL_BODY}$"
# The only accepted time layout: yyyy-MM-dd HH:mm:ss, two digits for every part but the year.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split array, NULL past the end."""
    return F.get(fields, i)


def strict_int(text: Column) -> Column:
    """The text as a 32-bit int, or NULL unless it is a plain signed integer in range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """The text as a double, or NULL unless it is a plain decimal number."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def utc_datetime(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant, whatever the session time zone.

    Returns NULL for any other layout and for impossible dates or times (day 31 of April,
    hour 24), since the formatter resolves strictly.
    """
    return F.when(
        text.rlike(DATETIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def split_whitespace(line: Column) -> Column:
    """Split on runs of white space; a leading run yields an empty first field, a trailing run
    is ignored."""
    return F.split(F.regexp_replace(line, r"\s+$", ""), r"\s+")


def split_commas(line: Column) -> Column:
    """Split on commas, dropping empty fields at the end of the line."""
    return F.split(F.regexp_replace(line, r",+$", ""), ",")
