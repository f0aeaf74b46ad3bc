"""Scheduled runs of the stream jobs over a folder of tables.

Each run reads a feed table as a file stream to its end (``availableNow``),
writes into fresh folders below the session's checkpoint root and returns the
resulting table, the way one scheduled run of the continuous job would leave
it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.dimension import read_action_names
from tidemark.plans.geocode import flatten, read_replies
from tidemark.session import fresh_dir
from tidemark.sources.amounts import parse_keyed
from tidemark.sources.behavior import EVENT_COLUMNS
from tidemark.sources.tables import table_path
from tidemark.streaming import jobs
from tidemark.streaming.address_book import book_table, flatten_book, start_address_book
from tidemark.streaming.ingest import IngestPaths, run_behavior_ingest, stream_events
from tidemark.streaming.hot_items import read_rankings, run_hot_items
from tidemark.streaming.lookup import start_named_events
from tidemark.streaming.merged_tables import MergedTable, start_merging
from tidemark.streaming.sources import ADDRESSES_SCHEMA, AMOUNT_LINES_SCHEMA, stream_table
from tidemark.streaming.unusual_amounts import read_alerts, start_alerts

CLOCK_TOTALS_SCHEMA = "window_start timestamp, window_end timestamp, account_key string, total long, emit_second long"


def wall_clock_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed sliding sums of the keyed feed with the processing-time clock.

    Runs until the clock has closed every window that holds a row, a few seconds after the last input.
    """
    root = fresh_dir(spark, "wall-clock-totals")
    lines = stream_table(spark, table_path(base_dir, "keyed_amount_lines"), AMOUNT_LINES_SCHEMA)
    query = (jobs.clock_totals_stream(lines).writeStream.format("parquet").option("path", f"{root}/table")
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(processingTime="1 second").start())
    jobs.stop_when_closed(query, span_seconds=5)
    return spark.read.schema(CLOCK_TOTALS_SCHEMA).parquet(f"{root}/table")


def _merged_events(spark: SparkSession, base_dir: str, key: str, merge: dict[str, str],
                   shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    root = fresh_dir(spark, f"merged-by-{key}")
    paths, table = IngestPaths.under(f"{root}/ingest"), MergedTable(f"{root}/table", (key,), merge)
    run_behavior_ingest(spark, table_path(base_dir, "behavior_lines"), paths)
    start_merging(stream_events(spark, paths), table, f"{root}/_checkpoint", trigger={"availableNow": True},
                  shape=shape).awaitTermination()
    return table.read(spark)


def item_view_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time views of every item, kept by merging each batch of the ingested log into a keyed table."""
    return _merged_events(spark, base_dir, "item_id", jobs.ITEM_VIEW_TOTALS, jobs.item_view_rows)


def user_latest_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's latest event and number of events, kept by merging each batch of the ingested log."""
    return jobs.flatten_latest_event(_merged_events(spark, base_dir, "user_id", jobs.USER_LATEST_EVENT, jobs.latest_event_rows))


def live_dimension_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the behaviour log as a stream and name each micro-batch of events with the dimension
    table as read at that moment."""
    root = fresh_dir(spark, "live-lookup")
    paths = IngestPaths.under(f"{root}/ingest")
    run_behavior_ingest(spark, table_path(base_dir, "behavior_lines"), paths)
    events = stream_events(spark, paths)
    query = start_named_events(events, lambda s: read_action_names(s, base_dir), f"{root}/named",
                               f"{root}/_checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(f"{root}/named").select(*EVENT_COLUMNS, "action_name")


def hot_items_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the flagship as its streams run: ingest the log, rank each window once it closes.

    Returns the rankings written: ``window_end_ms, rnk, item_id, views``.
    Windows the final watermark has not yet passed are still open and not in
    the result; lateness follows Spark's per-micro-batch watermark.
    """
    root = fresh_dir(spark, "hot-items-stream")
    paths = IngestPaths.under(f"{root}/ingest")
    run_behavior_ingest(spark, table_path(base_dir, "behavior_lines"), paths)
    run_hot_items(spark, paths, f"{root}/rankings", f"{root}/_checkpoint")
    return read_rankings(spark, f"{root}/rankings")


def unusual_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts more than three standard deviations from the mean of their account's 30 or more earlier ones."""
    root = fresh_dir(spark, "unusual-amounts")
    lines = stream_table(spark, table_path(base_dir, "keyed_amount_lines"), AMOUNT_LINES_SCHEMA)
    amounts = parse_keyed(lines).where("reason is null").select("line_id", "account_key", "amount")
    start_alerts(amounts, root, trigger={"availableNow": True}).awaitTermination()
    return read_alerts(spark, root)


def address_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every address text with its first successful lookup, the requests it took and those it saved.

    The recorded replies stand for the service.
    """
    root = fresh_dir(spark, "address-book")
    table = book_table(f"{root}/book")
    submissions = stream_table(spark, table_path(base_dir, "addresses"), ADDRESSES_SCHEMA)

    def recorded(requests: DataFrame) -> DataFrame:
        return flatten(read_replies(spark, base_dir).join(requests.select("address_id"), "address_id", "left_semi"))

    start_address_book(submissions, table, f"{root}/_checkpoint", recorded, trigger={"availableNow": True}).awaitTermination()
    return flatten_book(table.read(spark))
