"""Simple stream sinks: print results, or write one text column as lines.

Printing goes through Spark's console sink, in parallel or through a single
writer when the output must not interleave.  Text lines are written per
micro-batch into a folder named after the batch id, so a replayed batch
overwrites its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_console(result: DataFrame, mode: str = "append", one_writer: bool = False, trigger: dict | None = None,
                  checkpoint: str | None = None) -> StreamingQuery:
    """Print every row of a result stream; ``one_writer`` sends all rows through one task."""
    frame = result.coalesce(1) if one_writer else result
    writer = frame.writeStream.format("console").outputMode(mode).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_text_lines(lines: DataFrame, column: str, path: str, checkpoint: str, mode: str = "append",
                     trigger: dict | None = None) -> StreamingQuery:
    """Write ``column`` of each micro-batch as text lines under ``path/batch_id=<n>``."""
    out = path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(column).write.mode("overwrite").text(f"{out}/batch_id={batch_id}")

    writer = lines.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
