"""Stream forms of the running-total and count-window jobs.

Each function turns a stream of raw lines (or typed events) into the stream
of result rows; write it with any append-mode sink and a checkpoint location,
or use :func:`run_to_table`.  Results equal the batch jobs of
:mod:`tidemark.plans` once the same input has been processed, however the
input was split into micro-batches and however often the query restarted.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.actions import is_action
from tidemark.plans.words import space_words
from tidemark.sources.amounts import parse_keyed
from tidemark.streaming.stateful import count_window_stream, running_total_stream

WORD_ORDER = ("line_id", "pos")


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """``line_id, pos, word, running_count`` for every token of a stream of word lines."""
    words = space_words(lines.select("line_id", "line"))
    return running_total_stream(words, ["word"], WORD_ORDER, None, "running_count", ["line_id", "pos", "word"])


def count_window_words_stream(lines: DataFrame, size: int = 5) -> DataFrame:
    """``word, window_no, total, end_line_id, end_pos`` for every completed run of ``size`` occurrences."""
    words = space_words(lines.select("line_id", "line"))
    runs = count_window_stream(words, ["word"], WORD_ORDER, None, size, ["line_id", "pos"])
    return runs.select("word", "window_no", "total", F.col("line_id").alias("end_line_id"),
                       F.col("pos").alias("end_pos"))


def _valid_keyed(lines: DataFrame) -> DataFrame:
    return parse_keyed(lines).where(F.col("reason").isNull()).select("line_id", "account_key", "amount")


def running_amount_totals_stream(lines: DataFrame) -> DataFrame:
    """``line_id, account_key, amount, running_total`` for every valid keyed line."""
    return running_total_stream(_valid_keyed(lines), ["account_key"], ["line_id"], "amount", "running_total",
                                ["line_id", "account_key", "amount"])


def count_window_amounts_stream(lines: DataFrame, size: int = 5) -> DataFrame:
    """``account_key, window_no, total, end_line_id`` for every completed run of ``size`` valid lines of a key."""
    runs = count_window_stream(_valid_keyed(lines), ["account_key"], ["line_id"], "amount", size, ["line_id"])
    return runs.withColumnRenamed("line_id", "end_line_id")


def view_milestones_stream(events: DataFrame, every: int = 100) -> DataFrame:
    """``item_id, milestone, log_offset, event_time`` each time an item reaches another ``every`` views.

    ``events`` is a stream of typed, deduplicated events in arrival order,
    such as the events table written by the ingest.
    """
    views = events.where(is_action("action", "pv")).select("arrived_at", "log_offset", "item_id", "event_time")
    runs = count_window_stream(views, ["item_id"], ["arrived_at", "log_offset"], None, every,
                               ["log_offset", "event_time"])
    return runs.select("item_id", (F.col("window_no") * F.lit(every)).alias("milestone"), "log_offset",
                       "event_time")


def run_to_table(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Write an append-mode result stream to a parquet table; with the default trigger, process what is there and stop."""
    writer = (result.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    writer.start().awaitTermination()


#: How the columns of the keyed tables below merge.
ITEM_VIEW_TOTALS = {"views": "sum", "last_event_time": "max"}
USER_LATEST_EVENT = {"latest": "max", "events": "sum"}


def item_view_rows(events: DataFrame) -> DataFrame:
    """Views as rows of the table of all-time view totals, keyed by ``item_id``."""
    return events.where(is_action("action", "pv")).select(
        "item_id", F.lit(1).cast("bigint").alias("views"), F.col("event_time").alias("last_event_time"))


def latest_event_rows(events: DataFrame) -> DataFrame:
    """Events as rows of the table of latest events, keyed by ``user_id``; later arrival decides between equal times."""
    return events.select("user_id", F.struct("event_time", "arrived_at", "log_offset", "item_id", "action").alias("latest"),
                         F.lit(1).cast("bigint").alias("events"))


def flatten_latest_event(table: DataFrame) -> DataFrame:
    return table.select("user_id", *[f"latest.{c}" for c in ("log_offset", "item_id", "action", "event_time")], "events")


def clock_totals_stream(lines: DataFrame, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Keyed sums over sliding windows of the machine's clock, each window once, when the clock has passed it.

    Rows count at the time at which they are processed.  A tick a second comes along with them and moves the
    watermark on, so windows close, and their state goes, while no input comes.  Ticks need a query that keeps
    running, for example ``trigger(processingTime="1 second")``.
    Columns: ``window_start, window_end, account_key, total, emit_second``.
    """
    rows = _valid_keyed(lines).select("account_key", F.col("amount").cast("bigint").alias("amount"),
                                      F.current_timestamp().alias("clock"))
    ticks = lines.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load().select(
        F.lit("").alias("account_key"), F.lit(None).cast("bigint").alias("amount"), F.col("timestamp").alias("clock"))
    sums = (rows.union(ticks).withWatermark("clock", "0 seconds")
            .groupBy(F.window("clock", size, slide).alias("w"), "account_key").agg(F.sum("amount").alias("total")))
    # Ticks have no amount.  A condition on their key would drop them before they move the watermark.
    return sums.where(F.col("total").isNotNull()).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "account_key", "total",
        (F.unix_seconds(F.col("w.end")) - F.lit(1)).alias("emit_second"))


def stop_when_closed(query: StreamingQuery, span_seconds: float) -> None:
    """Stop a query of :func:`clock_totals_stream` once no input is left and every window with rows has closed."""
    moment = lambda text: datetime.fromisoformat(text.replace("Z", "+00:00"))
    while query.isActive:
        steps = query.recentProgress
        # A source other than the ticks that still brought rows.
        fed = [i for i, step in enumerate(steps) if any(
            source.numInputRows for source in step.sources if not source.description.startswith("Rate"))]
        if steps and (not fed or fed[-1] < len(steps) - 1 and moment(steps[-1].eventTime["watermark"]) - moment(
                steps[fed[-1]].eventTime["max"]) > timedelta(seconds=span_seconds)):
            query.stop()
        time.sleep(0.2)
    if query.exception():
        raise query.exception()


def windowed_word_count_stream(lines: DataFrame, size: str = "1 minute", delay: str = "0 seconds") -> DataFrame:
    """``window_start, word, n`` per tumbling window of send time, each window emitted once when it closes."""
    from tidemark.plans.words import whitespace_words

    words = whitespace_words(lines.select("line_id", "sent_at", "line"), drop_empty=True)
    counts = (words.withWatermark("sent_at", delay)
              .groupBy(F.window("sent_at", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("n")))
    return counts.select(F.col("w.start").alias("window_start"), "word", "n")


def _valid_timed(lines: DataFrame) -> DataFrame:
    from tidemark.sources.amounts import parse_timed

    return parse_timed(lines).where(F.col("reason").isNull()).select("line_id", "event_time", "account_key", "amount")


def event_time_totals_stream(lines: DataFrame, size: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """``window_start, window_end, account_key, total`` per tumbling event-time window, emitted once on close.

    Spark closes a window when the watermark reaches its end and judges
    lateness per micro-batch; the batch job replays the per-row rule.
    """
    sums = (_valid_timed(lines).withWatermark("event_time", delay)
            .groupBy(F.window("event_time", size).alias("w"), "account_key")
            .agg(F.sum(F.col("amount").cast("bigint")).alias("total")))
    return sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "account_key",
                       "total")


def sliding_amount_totals_stream(lines: DataFrame, size: str = "1 minute", slide: str = "10 seconds",
                                 delay: str = "0 seconds") -> DataFrame:
    """``window_end, account_key, total, n_rows`` per sliding event-time window, emitted once on close."""
    sums = (_valid_timed(lines).withWatermark("event_time", delay)
            .groupBy(F.window("event_time", size, slide).alias("w"), "account_key")
            .agg(F.sum(F.col("amount").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n_rows")))
    return sums.select(F.col("w.end").alias("window_end"), "account_key", "total", "n_rows")
