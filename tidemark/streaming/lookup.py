"""Naming streamed events from a dimension that may change while the stream runs.

The dimension is loaded afresh for every micro-batch by a caller-supplied
loader -- a JDBC read of the live table in production (:func:`jdbc_dimension`)
-- reduced to one current row per code and joined to that batch's events.  A
change in the table therefore shows up from the next micro-batch on, one
database scan per batch instead of one query per event.  Batches are written
to folders named after the batch id, so a replayed batch overwrites itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.dimension import current_names, name_events

DimensionLoader = Callable[[SparkSession], DataFrame]

#: Tasks that share the reading of a large database table, and so the connections it has to bear.
JDBC_READERS = 8


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str], split_on: str | None = None,
              readers: int = JDBC_READERS) -> DataFrame:
    """A database table read over JDBC, by several tasks if ``split_on`` names an integer column.

    The database is asked for the column's smallest and greatest value; each task reads one of ``readers`` equal
    ranges between them, so every row is read once (nulls with the first range).
    """
    if split_on is None:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = f"(SELECT MIN({split_on}) AS lowest, MAX({split_on}) AS highest FROM {table}) bounds"
    low, high = spark.read.jdbc(url, bounds, properties=properties).first()
    if low is None:  # no rows, or only nulls
        return spark.read.jdbc(url, table, properties=properties)
    low, end = int(low), min(int(high) + 1, 2**63 - 1)
    return spark.read.jdbc(url, table, column=split_on, lowerBound=low, upperBound=end,
                           numPartitions=max(1, min(readers, end - low)), properties=properties)


def jdbc_dimension(url: str, table: str, properties: dict[str, str], split_on: str | None = None,
                   readers: int = JDBC_READERS) -> DimensionLoader:
    """A loader reading ``action, action_name, version`` from a database table with :func:`read_jdbc`.

    Only those columns are fetched; the credentials come from the caller.
    """

    def load(spark: SparkSession) -> DataFrame:
        return read_jdbc(spark, url, table, properties, split_on, readers).select("action", "action_name", "version")

    return load


def start_named_events(events: DataFrame, loader: DimensionLoader, out_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Name each micro-batch of ``events`` with the dimension as loaded for that batch."""
    out = out_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        names = current_names(loader(batch.sparkSession))
        name_events(batch, names).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
