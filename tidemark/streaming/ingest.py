"""Continuous ingest of the behaviour log into one table of typed events and quarantined lines.

A record is recognised by its offset, however late it or a copy of it comes.  The offsets seen are kept as bits, one
for each record, and a block of offsets without gaps shrinks to a marker, so the state stays small however long the
log runs.  One query parses the log once and writes both kinds of rows with Spark's file sink, which commits a
micro-batch exactly once: stopped at any point and restarted, it neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.timeslots import floor_div
from tidemark.session import fresh_dir
from tidemark.sources.behavior import EVENT_COLUMNS, REJECT_COLUMNS, parse_behavior
from tidemark.sources.tables import table_path
from tidemark.streaming.sources import BEHAVIOR_LINES_SCHEMA, stream_table

#: Offsets that share one entry of the state.
OFFSET_BLOCK = 8192

RECORDS_SCHEMA = ("log_offset long, arrived_at timestamp, user_id long, item_id long, category_id long, action string, "
                  "event_time timestamp, line string, reason string, accepted boolean")


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest keeps its table and its progress."""

    records: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> IngestPaths:
        root = root.rstrip("/")
        return cls(f"{root}/records", f"{root}/_checkpoints/records")


def _first_copies(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of a block of offsets that no earlier row has; no bytes in the state mean that all were seen."""
    bits = state.get[0] if state.exists else bytes(OFFSET_BLOCK // 8)
    seen = np.unpackbits(np.frombuffer(bits, dtype=np.uint8)).astype(bool) if bits else np.ones(OFFSET_BLOCK, dtype=bool)
    for rows in frames:
        places = rows["log_offset"].to_numpy() % OFFSET_BLOCK
        new = ~seen[places] & ~rows["log_offset"].duplicated().to_numpy()
        seen[places] = True
        yield rows.loc[new, ["log_offset", "arrived_us", "line"]]
    state.update((b"" if seen.all() else np.packbits(seen).tobytes(),))


def new_records(raw: DataFrame) -> DataFrame:
    """One row for each ``log_offset`` of a stream of log rows: the first that comes."""
    rows = raw.select("log_offset", F.unix_micros("arrived_at").alias("arrived_us"), "line",
                      floor_div(F.col("log_offset"), OFFSET_BLOCK).alias("block"))
    first = rows.groupBy("block").applyInPandasWithState(
        _first_copies, "log_offset long, arrived_us long, line string", "seen binary", "append", GroupStateTimeout.NoTimeout)
    return first.select("log_offset", F.timestamp_micros("arrived_us").alias("arrived_at"), "line")


def start_behavior_ingest(raw: DataFrame, paths: IngestPaths, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest of a stream of raw log rows.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to process what is there and stop, or
    ``{"processingTime": "10 seconds"}``).
    """
    parsed = parse_behavior(new_records(raw))
    accepted = F.col("reason").isNull()
    rows = parsed.select(*EVENT_COLUMNS, F.when(~accepted, F.col("line")).alias("line"), "reason", accepted.alias("accepted"))
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("accepted")
              .option("path", paths.records).option("checkpointLocation", paths.checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def run_behavior_ingest(spark: SparkSession, source_path: str, paths: IngestPaths,
                        max_files_per_trigger: int | None = None) -> None:
    """Process everything now under ``source_path`` and stop; resumes from the checkpoint if rerun."""
    raw = stream_table(spark, source_path, BEHAVIOR_LINES_SCHEMA, max_files_per_trigger)
    start_behavior_ingest(raw, paths, trigger={"availableNow": True}).awaitTermination()


def read_events(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The typed events ingested so far."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(paths.records).where("accepted").select(*EVENT_COLUMNS)


def read_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The quarantined lines so far, with their reasons."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(paths.records).where("not accepted").select(*REJECT_COLUMNS)


def stream_events(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed events as a stream that follows the ingest."""
    return stream_table(spark, paths.records, RECORDS_SCHEMA, max_files_per_trigger).where("accepted").select(*EVENT_COLUMNS)


def behavior_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the behaviour log as a stream into a fresh table and return its events.

    The log folder is read as a file stream to the end, the way a scheduled
    run of the continuous job would.
    """
    paths = IngestPaths.under(fresh_dir(spark, "behavior-ingest"))
    run_behavior_ingest(spark, table_path(base_dir, "behavior_lines"), paths)
    return read_events(spark, paths)
