"""Strict integer parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space allowed around a number: space, tab, LF, VT, FF and CR.
ASCII_BLANKS = " \t\n\x0b\f\r"
_DIGITS = "0123456789"


def strict_integer(field: Column | str, bits: int = 64) -> Column:
    """Parse ``field`` as a signed integer of ``bits`` (32 or 64) bits.

    Accepts an optional sign followed by decimal digits, ignoring surrounding
    ASCII white space.  Anything else -- fractions, exponents, inner spaces,
    other control characters, the words ``null`` or ``x``, values out of
    range -- gives NULL, so a caller can route the row to a quarantine output
    instead of failing the job.  Built from trim, translate and a checked cast,
    all inside generated code; no regular expression runs per row.
    """
    if bits not in (32, 64):
        raise ValueError("bits must be 32 or 64")
    col = F.col(field) if isinstance(field, str) else field
    trimmed = F.btrim(col, F.lit(ASCII_BLANKS))
    # What is left after removing digits may only be a leading sign; the
    # checked cast rejects a misplaced sign, an empty string and overflow.
    only_sign_and_digits = F.translate(trimmed, _DIGITS, "").isin("", "+", "-")
    return F.when(only_sign_and_digits, trimmed.try_cast("int" if bits == 32 else "bigint"))


def field(parts: Column, index: int) -> Column:
    """The ``index``-th (0-based) element of a split line, NULL when absent."""
    return F.get(parts, index)
