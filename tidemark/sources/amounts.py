"""The amount feeds: ``key,amount`` lines and ``epoch_ms,key,amount`` lines.

Lines are split at every comma.  A line needs the feed's number of fields, and
its number fields must be integers (an optional sign and decimal digits with
ASCII white space around them) in range: 64 bits for times, 32 bits for
amounts.  Keys are kept verbatim, so ``ACCT-1`` and `` acct-1`` are separate
keys.  Fields beyond the needed ones are ignored.  Invalid lines are routed to a
quarantine output with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import field, strict_integer
from tidemark.sources.tables import read_table

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

KEYED_COLUMNS = ["line_id", "arrived_at", "account_key", "amount"]
TIMED_COLUMNS = ["line_id", "arrived_at", "event_time", "account_key", "amount"]
REJECT_COLUMNS = ["feed", "line_id", "line", "reason"]

# Largest epoch millisecond whose microsecond timestamp fits in 64 bits.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def _reason(parts: Column, needed: int, numbers: list[Column]) -> Column:
    bad = numbers[0].isNull()
    for n in numbers[1:]:
        bad = bad | n.isNull()
    return F.when(F.size(parts) < needed, F.lit(TOO_FEW_FIELDS)).when(bad, F.lit(BAD_NUMBER))


def parse_keyed(lines: DataFrame) -> DataFrame:
    """Add ``account_key``, ``amount`` (int) and ``reason`` (NULL when valid) to ``key,amount`` lines."""
    parts = F.split(F.col("line"), ",", -1)
    amount = strict_integer(field(parts, 1), bits=32)
    return lines.select("*", field(parts, 0).alias("account_key"), amount.alias("amount"),
                        _reason(parts, 2, [amount]).alias("reason"))


def parse_timed(lines: DataFrame) -> DataFrame:
    """Add ``event_time``, ``account_key``, ``amount`` (int) and ``reason`` to ``epoch_ms,key,amount`` lines.

    The time is always read as epoch milliseconds, even when it looks like
    seconds.
    """
    parts = F.split(F.col("line"), ",", -1)
    millis = strict_integer(field(parts, 0), bits=64)
    amount = strict_integer(field(parts, 2), bits=32)
    event_time = F.when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis))
    return lines.select("*", event_time.alias("event_time"), field(parts, 1).alias("account_key"),
                        amount.alias("amount"), _reason(parts, 3, [millis, amount]).alias("reason"))


def keyed_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows of the keyed feed: ``line_id, arrived_at, account_key, amount``."""
    parsed = parse_keyed(read_table(spark, base_dir, "keyed_amount_lines"))
    return parsed.where(F.col("reason").isNull()).select(*KEYED_COLUMNS)


def timed_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows of the timed feed: ``line_id, arrived_at, event_time, account_key, amount``."""
    parsed = parse_timed(read_table(spark, base_dir, "timed_amount_lines"))
    return parsed.where(F.col("reason").isNull()).select(*TIMED_COLUMNS)


def amount_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid lines of both feeds: ``feed, line_id, line, reason``."""
    keyed = parse_keyed(read_table(spark, base_dir, "keyed_amount_lines")).where(F.col("reason").isNotNull())
    timed = parse_timed(read_table(spark, base_dir, "timed_amount_lines")).where(F.col("reason").isNotNull())
    return (keyed.select(F.lit("keyed").alias("feed"), "line_id", "line", "reason")
            .unionByName(timed.select(F.lit("timed").alias("feed"), "line_id", "line", "reason")))
