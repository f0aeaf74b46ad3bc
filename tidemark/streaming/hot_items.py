"""The flagship as a stream: top items per sliding window, emitted once when the watermark passes.

Views are counted per (window, item) in append mode, so Spark emits each
window's counts exactly once, when the watermark passes its end, and then drops
that window's state.  Every valid event advances the watermark, views or not:
the aggregate counts views with ``count_if`` instead of filtering other actions
out first, because a filter would otherwise run before the watermark and stop
those events from moving it.

All counts of a window are emitted in the same micro-batch, so each batch
ranks its closed windows on its own with the batch top-N, and writes them to a
folder named after the batch id.  A batch replayed after a failure overwrites
its own folder, which makes the sink idempotent.

Lateness follows Spark's streaming rule: a view is dropped from windows that
closed before the micro-batch holding it started.  The events table written by
the ingest is in arrival order between its micro-batches but not across the
files of one micro-batch, so this stream should take whole ingest batches per
trigger (no ``maxFilesPerTrigger``), or use a delay that covers one batch.  The batch job
:func:`tidemark.plans.hot_items.hot_items` replays the per-row rule exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.actions import is_action
from tidemark.operators.ranking import top_n_per_group
from tidemark.plans.hot_items import TOP_N, VIEW_ACTION, WINDOW_SIZE, WINDOW_SLIDE
from tidemark.streaming.ingest import IngestPaths, stream_events

WATERMARK_DELAY = "1 minute"

def windowed_view_counts(events: DataFrame) -> DataFrame:
    """Append-mode counts per (window, item): ``window_end_ms, item_id, views``; zero counts included."""
    counted = (events.withWatermark("event_time", WATERMARK_DELAY)
               .groupBy(F.window("event_time", WINDOW_SIZE, WINDOW_SLIDE).alias("w"), "item_id")
               .agg(F.count_if(is_action("action", VIEW_ACTION)).alias("views")))
    return counted.select(F.unix_millis(F.col("w.end")).alias("window_end_ms"), "item_id", "views")


def rank_closed_windows(counts: DataFrame) -> DataFrame:
    """Top items of the windows in one micro-batch of closed-window counts."""
    viewed = counts.where(F.col("views") > F.lit(0))
    ranked = top_n_per_group(viewed, ["window_end_ms"], [F.col("views").desc(), F.col("item_id").asc()], TOP_N)
    return ranked.select("window_end_ms", "rnk", "item_id", "views")


def start_hot_items(events: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the ranking stream over a stream of typed events; rankings land under ``out_path``."""
    out = out_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rank_closed_windows(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (windowed_view_counts(events).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_hot_items(spark: SparkSession, ingested: IngestPaths, out_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Rank everything ingested so far and stop; resumes from the checkpoint if rerun."""
    events = stream_events(spark, ingested, max_files_per_trigger)
    start_hot_items(events, out_path, checkpoint, trigger={"availableNow": True}).awaitTermination()


def read_rankings(spark: SparkSession, out_path: str) -> DataFrame:
    """The rankings written so far: ``window_end_ms, rnk, item_id, views``."""
    return spark.read.parquet(out_path).select("window_end_ms", "rnk", "item_id", "views")
