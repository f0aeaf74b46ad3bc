"""A lasting book of geocoded address texts, so that each text is looked up only until it succeeds once.

The book is a merged table keyed by text.  A micro-batch asks only for texts that have not succeeded yet; within
it, a text's submissions after its first success are answered by the book as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.replies import DEFAULT_COORDINATE, DEFAULT_TITLE
from tidemark.streaming.merged_tables import MergedTable, start_merging

#: Takes requests (``address_id``, ``address``) and returns ``address_id, ok, title, lng, lat`` for those answered.
Lookup = Callable[[DataFrame], DataFrame]


def book_table(path: str) -> MergedTable:
    """The book at ``path``: a text's first success, the requests sent for it and the submissions it answered."""
    return MergedTable(path, ("address",), {"found": "min", "calls": "sum", "saved": "sum"})


def _entries(submissions: DataFrame, known: DataFrame | None, lookup: Lookup) -> DataFrame:
    """What ``submissions`` add to the book; ``known`` holds the texts that succeeded before."""
    texts = submissions.where("address is not null").select("address_id", "address", "submitted_at")
    answered = None
    if known is not None:
        answered = texts.join(known, "address", "left_semi").groupBy("address").agg(F.count("*").alias("saved"))
        texts = texts.join(known, "address", "left_anti")
    replies = lookup(texts.select("address_id", "address")).where("ok").select("address_id", "title", "lng", "lat")
    place = F.struct("submitted_at", "address_id")
    replied = texts.join(replies.withColumn("ok", F.lit(True)), "address_id", "left").select(
        "address", place.alias("place"), F.when(F.col("ok"), F.struct("submitted_at", "address_id", "title", "lng", "lat")).alias("found"))
    # A frequent text is reduced within each task first; its rows then meet one row with its first success.
    first = replied.groupBy("address").agg(F.min("found").alias("found"))
    end = F.struct("found.submitted_at", "found.address_id")
    sent = replied.select("address", "place").join(first, "address").select(
        "address", "found", (F.col("found").isNull() | (F.col("place") <= end)).alias("sent"))
    entries = sent.groupBy("address").agg(
        F.min("found").alias("found"), F.count_if("sent").alias("calls"), F.count_if(~F.col("sent")).alias("saved"))
    return entries if answered is None else entries.unionByName(
        answered.withColumn("calls", F.lit(0).cast("long")), allowMissingColumns=True)


def start_address_book(addresses: DataFrame, table: MergedTable, checkpoint: str, lookup: Lookup,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the book up to date with a stream of ``address_id, address, submitted_at``, in order of submission."""

    def shape(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        known = table.read(spark).where("found is not null").select("address") if table.latest_batch(spark) >= 0 else None
        return _entries(batch, known, lookup)

    return start_merging(addresses, table, checkpoint, trigger, shape)


def flatten_book(book: DataFrame) -> DataFrame:
    """``address, ok, address_id, title, lng, lat, calls, saved``, with default values where no request succeeded."""
    missing = F.col("found").isNull()
    return book.select(
        "address", (~missing).alias("ok"), F.col("found.address_id").alias("address_id"),
        F.when(missing, DEFAULT_TITLE).otherwise(F.col("found.title")).alias("title"),
        *[F.when(missing, DEFAULT_COORDINATE).otherwise(F.col(f"found.{c}")).alias(c) for c in ("lng", "lat")], "calls", "saved")
