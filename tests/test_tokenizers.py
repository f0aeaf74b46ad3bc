"""Tokenizers split like Java's String.split: inner and leading empty tokens stay, trailing ones go."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions.text import space_tokens, whitespace_tokens


def java_split(line: str, sep: str) -> list[str]:
    """Brute-force model of String.split(regex) for a single-character class."""
    if line == "":
        return [""]
    parts = re.split(sep, line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _split_all(spark, lines, fn):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    return [r[1] for r in sorted(df.select("i", fn("line")).collect())]


def test_documented_cases(spark):
    lines = [" a  b ", "", "   ", "a\tb", "a b", "a　b", "x\r", "\tlead"]
    assert _split_all(spark, lines, whitespace_tokens) == [
        ["", "a", "", "b"], [""], [], ["a", "b"], ["a b"], ["a　b"], ["x"], ["", "lead"]]
    assert _split_all(spark, lines, space_tokens) == [
        ["", "a", "", "b"], [""], [], ["a\tb"], ["a b"], ["a　b"], ["x\r"], ["\tlead"]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\x0b\f\rab 　é", max_size=12), min_size=1, max_size=20))
def test_matches_java_split_model(spark, lines):
    assert _split_all(spark, lines, whitespace_tokens) == [java_split(s, "[ \t\n\x0b\f\r]") for s in lines]
    assert _split_all(spark, lines, space_tokens) == [java_split(s, " ") for s in lines]
