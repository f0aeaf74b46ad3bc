"""Behaviour action codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four action codes the behaviour jobs rank and count, in lower case.
ACTION_TYPES = ("pv", "cart", "fav", "buy")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER, _LOWER)


def is_action(col: Column | str, code: str) -> Column:
    """True when the action equals ``code`` ignoring ASCII case ('PV' is 'pv', ' pv' is not)."""
    return ascii_lower(col) == F.lit(code.lower())


def action_type(col: Column | str, other: str | None = None) -> Column:
    """The lower-cased action when it is one of ``ACTION_TYPES``, else ``other``."""
    low = ascii_lower(col)
    return F.when(low.isin(*ACTION_TYPES), low).otherwise(F.lit(other))
