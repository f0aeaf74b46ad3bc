"""Word jobs over the text-line feed: counts, running counts, count windows,
time-windowed counts and rankings.

Two tokenizers follow Java's ``String.split`` rule (see
:mod:`tidemark.functions.text`): the batch count cuts at every ASCII whitespace
character, the streaming counts at the space character only.  Words are exact
code-point strings; nothing is case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import space_tokens, whitespace_tokens
from tidemark.operators.ranking import top_n_overall, top_n_per_group
from tidemark.operators.running import occurrence_number
from tidemark.operators.windows import WINDOW_END_US, micros_to_millis, tumbling_start_us, window_totals
from tidemark.sources.tables import read_table

OCCURRENCE_ORDER = ("line_id", "pos")


def read_word_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines").select("line_id", "sent_at", "line")


def whitespace_words(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """One row per token cut at ASCII whitespace: the line's columns plus ``pos`` and ``word``."""
    words = lines.select("*", F.posexplode(whitespace_tokens("line")).alias("pos", "word")).drop("line")
    return words.where(F.col("word") != F.lit("")) if drop_empty else words


def space_words(lines: DataFrame) -> DataFrame:
    """One row per token cut at U+0020 only, empty tokens kept: ``pos`` and ``word``."""
    return lines.select("*", F.posexplode(space_tokens("line")).alias("pos", "word")).drop("line")


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences of every whitespace token of a ``line`` column, the empty token included: ``word, count``.

    A partial count per task runs before the shuffle, so a word holding a
    tenth of all tokens moves as one row per task.
    """
    words = lines.select(F.explode(whitespace_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files (a file, a folder or a glob) as a ``line`` column.

    A trailing carriage return stays part of the line, as the tokenizers
    expect.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token over the text-line feed, the empty token included: ``word, count``."""
    return count_words(read_word_lines(spark, base_dir))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every token over plain text files."""
    return count_words(read_text_lines(spark, path))


def _numbered_space_words(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_word_lines(spark, base_dir)
    words = space_words(lines.select("line_id", "line"))
    return occurrence_number(words, ["word"], OCCURRENCE_ORDER, "running_count",
                             sample_from=lines.select("line_id"))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each occurrence in (line_id, pos) order with its word's count so far."""
    return _numbered_space_words(spark, base_dir).select("line_id", "pos", "word", "running_count")


def count_window_words(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """One row per completed run of ``size`` occurrences of a word.

    Unit weights make a run's total its size, so the run closes at the
    occurrence whose number is a multiple of ``size``; no grouping is needed.
    """
    numbered = _numbered_space_words(spark, base_dir)
    closing = numbered.where(F.pmod(F.col("running_count"), F.lit(size)) == F.lit(0))
    return closing.select(
        "word",
        F.call_function("div", F.col("running_count"), F.lit(size).cast("bigint")).alias("window_no"),
        F.lit(size).cast("bigint").alias("total"),
        F.col("line_id").alias("end_line_id"),
        F.col("pos").alias("end_pos"),
    )


def hot_words_per_window(spark: SparkSession, base_dir: str, size: str = "1 hour", slide: str = "5 minutes",
                         top: int = 5) -> DataFrame:
    """Top words per sliding window of send time: ``window_end_ms, rnk, word, n``."""
    words = whitespace_words(read_word_lines(spark, base_dir), drop_empty=True)
    counts = (window_totals(words.select("sent_at", "word"), ["word"], "sent_at", size, slide,
                            {"n": F.lit(1).cast("bigint")}, preaggregate=True)
              .select(micros_to_millis(WINDOW_END_US).alias("window_end_ms"), "word", "n"))
    ranked = top_n_per_group(counts, ["window_end_ms"], [F.col("n").desc(), F.col("word").asc()], top)
    return ranked.select("window_end_ms", "rnk", "word", "n")


def top_words(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent non-empty words: ``rnk, word, n``."""
    words = whitespace_words(read_word_lines(spark, base_dir), drop_empty=True)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_n_overall(counts, [F.col("n").desc(), F.col("word").asc()], top).select("rnk", "word", "n")


def windowed_word_count(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Non-empty word counts per tumbling window of send time: ``window_start, word, n``."""
    words = whitespace_words(read_word_lines(spark, base_dir), drop_empty=True)
    start = F.timestamp_micros(tumbling_start_us("sent_at", size))
    return words.groupBy(start.alias("window_start"), "word").agg(F.count(F.lit(1)).alias("n"))
