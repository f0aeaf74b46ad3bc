"""Tokenizers for the word-count jobs.

Both follow the splitting rule of Java's ``String.split``: every single
separator character cuts, so adjacent separators leave an empty token and a
leading separator an empty first token; empty tokens at the end are dropped; an
empty line yields one empty token and a line made only of separators none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the whitespace tokenizer: space, tab, LF, VT, FF and CR only.
# U+00A0 and U+3000 are not separators and stay inside tokens.
WHITESPACE = " \t\n\x0b\f\r"
# Separator of the space tokenizer: U+0020 only.
SPACE = " "


def _split_like_java(line: Column, separators: str) -> Column:
    stripped = F.rtrim(line, F.lit(separators))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, f"[{separators}]", -1))
    )


def whitespace_tokens(line: Column | str) -> Column:
    """Tokens of ``line`` cut at each ASCII whitespace character (array<string>)."""
    col = F.col(line) if isinstance(line, str) else line
    return _split_like_java(col, WHITESPACE)


def space_tokens(line: Column | str) -> Column:
    """Tokens of ``line`` cut at each U+0020 space only; tabs stay inside tokens."""
    col = F.col(line) if isinstance(line, str) else line
    return _split_like_java(col, SPACE)
