"""Jobs over the amount feeds: loading, quarantine, grouped, running and
count-window totals, and processing- and event-time windowed sums.

Event-time jobs replay the stream rule in batch: rows are taken in arrival
order (arrived_at, then line_id); the watermark at a row is the largest event
time of the valid rows before it, with no delay; a window closes when the
watermark reaches its end minus one millisecond, and a row for a closed window
is dropped from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeslots import parse_interval_micros
from tidemark.operators.lateness import closing_watermarks, with_prior_max_time
from tidemark.operators.running import count_windows, occurrence_number, running_total
from tidemark.operators.windows import (
    WINDOW_END_US,
    assign_windows,
    micros_to_millis,
    micros_to_timestamp,
    window_totals,
)
from tidemark.sources import amounts as src
from tidemark.sources.tables import read_table

ARRIVAL_ORDER = ("arrived_at", "line_id")
PRIOR_MAX = "prior_max_us"
# A window closes when the watermark reaches its end minus one millisecond.
CLOSE_AFTER_US = -1000
# Watermark reported for windows that only close at the end of input.
END_OF_INPUT_MS = 9_223_372_036_854_775_807


def load_keyed_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.keyed_amounts(spark, base_dir)


def load_timed_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.timed_amounts(spark, base_dir)


def amount_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.amount_rejects(spark, base_dir)


def keyed_amount_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """64-bit sum and row count per exact account key."""
    rows = src.keyed_amounts(spark, base_dir)
    return rows.groupBy("account_key").agg(F.sum(F.col("amount").cast("bigint")).alias("total"),
                                           F.count(F.lit(1)).alias("n_rows"))


def running_amount_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid keyed row in line_id order with its key's total so far."""
    rows = src.keyed_amounts(spark, base_dir).select("line_id", "account_key", "amount")
    return running_total(rows, ["account_key"], ["line_id"], "amount", "running_total",
                         sample_from=read_table(spark, base_dir, "keyed_amount_lines").select("line_id"))


def count_window_amounts(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Sum of each complete run of ``size`` consecutive rows per key, in line_id order."""
    rows = src.keyed_amounts(spark, base_dir).select("line_id", "account_key", "amount")
    numbered = occurrence_number(rows, ["account_key"], ["line_id"], "_n",
                                 sample_from=read_table(spark, base_dir, "keyed_amount_lines").select("line_id"))
    return count_windows(numbered, ["account_key"], "_n", size,
                         [F.sum(F.col("amount").cast("bigint")).alias("total"),
                          F.max("line_id").alias("end_line_id")])


def recent_totals(spark: SparkSession, base_dir: str, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Per key, sums over sliding windows of arrival time, with the second each result is emitted.

    A result is emitted when its window ends, stamped one millisecond before
    the end, so ``emit_second`` is the end in epoch seconds minus one.
    """
    rows = src.keyed_amounts(spark, base_dir).select("arrived_at", "account_key", "amount")
    sums = window_totals(rows, ["account_key"], "arrived_at", size, slide, {"total": F.col("amount").cast("bigint")})
    size_us = parse_interval_micros(size)
    end_us = F.col(WINDOW_END_US)
    return sums.select(
        micros_to_timestamp(end_us - F.lit(size_us)).alias("window_start"),
        micros_to_timestamp(end_us).alias("window_end"),
        "account_key", "total",
        F.call_function("div", end_us - F.lit(1000), F.lit(1_000_000)).alias("emit_second"),
    )


def timed_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid timed rows with ``prior_max_us``: the largest event time of valid rows before each."""
    rows = src.timed_amounts(spark, base_dir)
    raw = read_table(spark, base_dir, "timed_amount_lines").select("arrived_at", "line_id")
    return with_prior_max_time(rows, "event_time", ARRIVAL_ORDER, out=PRIOR_MAX, sample_from=raw)


def _window_sums(rows: DataFrame, size: str, slide: str, late: bool = False) -> DataFrame:
    return assign_windows(rows, "event_time", size, slide, prior_max_us=PRIOR_MAX,
                          close_after=CLOSE_AFTER_US, late=late)


def _tumbling_totals(timed: DataFrame, size: str) -> DataFrame:
    size_us = parse_interval_micros(size)
    sums = _window_sums(timed, size, size).groupBy(WINDOW_END_US, "account_key").agg(
        F.sum(F.col("amount").cast("bigint")).alias("total"))
    return sums.select(micros_to_timestamp(F.col(WINDOW_END_US) - F.lit(size_us)).alias("window_start"),
                       micros_to_timestamp(WINDOW_END_US).alias("window_end"), "account_key", "total",
                       WINDOW_END_US)


def event_time_totals(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per key, sums over tumbling event-time windows of the rows that arrived before their window closed."""
    return _tumbling_totals(timed_with_watermark(spark, base_dir), size).drop(WINDOW_END_US)


def totals_with_watermark(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """``event_time_totals`` plus ``watermark_ms``, the watermark at which each window closed."""
    timed = timed_with_watermark(spark, base_dir)
    totals = _tumbling_totals(timed, size).withColumn("_close_ms", micros_to_millis(WINDOW_END_US) - F.lit(1))
    closes = closing_watermarks(timed, "event_time", PRIOR_MAX, totals.select("_close_ms"), "_close_ms",
                                never=END_OF_INPUT_MS)
    return (totals.join(closes, "_close_ms", "left")
            .select("window_start", "window_end", "account_key", "total", "watermark_ms"))


def late_timed_amounts(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Rows dropped from their tumbling window as late, with the watermark that dropped them."""
    late = _window_sums(timed_with_watermark(spark, base_dir), size, size, late=True)
    return late.select("line_id", "event_time", "account_key", "amount",
                       micros_to_timestamp(WINDOW_END_US).alias("window_end"),
                       micros_to_millis(PRIOR_MAX).alias("watermark_ms"))


def sliding_amount_totals(spark: SparkSession, base_dir: str, size: str = "1 minute",
                          slide: str = "10 seconds") -> DataFrame:
    """Per key, sums and row counts over sliding event-time windows, late rows left out of closed windows."""
    sums = window_totals(timed_with_watermark(spark, base_dir), ["account_key"], "event_time", size, slide,
                         {"total": F.col("amount").cast("bigint"), "n_rows": F.lit(1).cast("bigint")},
                         prior_max_us=PRIOR_MAX, close_after=CLOSE_AFTER_US)
    return sums.select(micros_to_timestamp(WINDOW_END_US).alias("window_end"), "account_key", "total", "n_rows")
