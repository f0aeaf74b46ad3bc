"""The user-behaviour log: headerless ``user_id,item_id,category_id,action,event_time_seconds`` lines.

The log is delivered at least once: a replayed block repeats records as exact
copies under the same ``log_offset``.  A record is counted once.  Lines are
validated strictly; invalid records go to a quarantine output with a reason
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import field, strict_integer
from tidemark.sources.tables import read_table

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

EVENT_COLUMNS = ["log_offset", "arrived_at", "user_id", "item_id", "category_id", "action", "event_time"]
REJECT_COLUMNS = ["log_offset", "arrived_at", "line", "reason"]

# Largest epoch second whose microsecond timestamp fits in 64 bits.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def read_behavior_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows ``(log_offset, arrived_at, line)`` of the behaviour log."""
    return read_table(spark, base_dir, "behavior_lines").select("log_offset", "arrived_at", "line")


def read_behavior_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text behaviour files as a log.

    For files written by other tools.  ``log_offset`` is unique and rises in
    reading order (file split, then line), with gaps between splits, so it
    orders records as they were read; ``arrived_at`` is the read time.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return (lines.withColumn("log_offset", F.monotonically_increasing_id())
            .withColumn("arrived_at", F.current_timestamp())
            .select("log_offset", "arrived_at", "line"))


def _event_seconds_to_time(seconds: Column) -> Column:
    return F.when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def parse_behavior(records: DataFrame) -> DataFrame:
    """Split and validate each record.

    Adds the typed event columns and ``reason``: NULL for a valid record,
    ``too_few_fields`` when the line splits at commas into fewer than five
    fields, else ``bad_number`` when user, item, category or time is not an
    integer in the signed 64-bit range.  The action (field 4) is kept
    verbatim, and fields after the fifth are ignored -- so only the text before
    the fifth comma is split, however long the rest of the line.

    The split and the typed fields each pass an ``explode`` of one element.  Spark moves no filter below it, so
    they are computed once per row; a filter on ``reason`` moved below plain projections would split the line anew
    for every field it looks at.
    """
    fields = ["user_id", "item_id", "category_id", "action", "_seconds"]
    parts = F.split(F.substring_index(F.col("line"), ",", len(fields)), ",", -1)
    split = records.select("*", F.explode(F.array(parts)).alias("_parts"))
    values = [field(F.col("_parts"), i) for i in range(len(fields))]
    typed = split.select(*records.columns, F.inline(F.array(F.struct(
        F.size("_parts").alias("_n_fields"),
        strict_integer(values[0]).alias("user_id"),
        strict_integer(values[1]).alias("item_id"),
        strict_integer(values[2]).alias("category_id"),
        values[3].alias("action"),
        strict_integer(values[4]).alias("_seconds"),
    ))))
    numbers = [F.col(c) for c in ("user_id", "item_id", "category_id", "_seconds")]
    bad = numbers[0].isNull() | numbers[1].isNull() | numbers[2].isNull() | numbers[3].isNull()
    reason = F.when(F.col("_n_fields") < F.lit(len(fields)), F.lit(TOO_FEW_FIELDS)).when(bad, F.lit(BAD_NUMBER))
    return typed.select(*records.columns, "user_id", "item_id", "category_id", "action",
                        _event_seconds_to_time(F.col("_seconds")).alias("event_time"), reason.alias("reason"))


def events_from_lines(raw: DataFrame) -> DataFrame:
    """Valid typed events of raw log rows, one row per ``log_offset``.

    Only the text before the fifth comma decides validity and values, so the
    dedup shuffle carries that short head, never the raw line (which may
    carry kilobytes of ignored trailing fields).  Parsing runs after the
    shuffle, once per record rather than once per copy, spread over all
    shuffle partitions however the input files are laid out.
    """
    heads = raw.select("log_offset", "arrived_at", F.substring_index(F.col("line"), ",", 5).alias("line"))
    parsed = parse_behavior(heads.dropDuplicates(["log_offset"]))
    return parsed.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejects_from_lines(raw: DataFrame) -> DataFrame:
    """Rejected records of raw log rows with their line verbatim and reason, one row per ``log_offset``."""
    parsed = parse_behavior(raw).where(F.col("reason").isNotNull())
    return parsed.select(*REJECT_COLUMNS).dropDuplicates(["log_offset"])


def behavior_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid behaviour events, one row per record."""
    return events_from_lines(read_behavior_lines(spark, base_dir))


def behavior_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected behaviour records, one row per record."""
    return rejects_from_lines(read_behavior_lines(spark, base_dir))
