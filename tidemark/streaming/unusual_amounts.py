"""Alerts for amounts far outside what their account has shown so far.

What an account has shown is three sums (rows, amounts, squares), kept in a merged table across micro-batches and
restarts.  Within a micro-batch they run on in blocks of the feed's order, so each row is judged by all rows before
it and an account with most of the feed is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ordered_scan import BLOCK, with_blocks
from tidemark.streaming.merged_tables import MergedTable

LEAST_HISTORY = 30
ALERTS_SCHEMA = "line_id long, account_key string, amount int, earlier long, usual double"

_WIDE = "decimal(38,0)"
_SUMS = ("_tm_rows", "_tm_total", "_tm_squares")


def account_history(root: str) -> MergedTable:
    """The sums of every account of the alerts kept below ``root``."""
    return MergedTable(f"{root.rstrip('/')}/history", ("account_key",), dict.fromkeys(_SUMS, "sum"))


def _far_outside(amount: Column, rows: Column, total: Column, squares: Column) -> Column:
    """Whether ``amount`` is more than three standard deviations from the mean, in whole numbers only.

    With a and b the sums of the deviations from ``amount`` and of their squares, this is 10 a^2 > 9 n b.  Both
    sides are divided by n, a being q n + r, so that no product outgrows 38 digits below 10^18 rows.
    """
    n, x = rows.cast(_WIDE), amount.cast(_WIDE)
    away = F.abs(total - n * x)
    spread = squares - 2 * x * total + n * x * x
    quotient = F.call_function("div", away, n).cast(_WIDE)
    rest = away - quotient * n
    missing = 9 * spread - 10 * (quotient * quotient * n + 2 * quotient * rest)
    # The rest adds 10 r^2 / n, which is less than 10 n.
    return F.when(missing < 0, True).when(missing >= 10 * n, False).otherwise(10 * rest * rest > n * missing)


def judge(rows: DataFrame, before: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The unusual ones among ``rows`` (``line_id, account_key, amount``), and the sums that ``rows`` add.

    ``before`` holds the sums of earlier rows, one row for each account.
    """
    amount = F.col("amount").cast(_WIDE)
    placed = with_blocks(rows.select("line_id", "account_key", "amount"), "line_id").select(
        "*", F.lit(1).cast("long").alias(_SUMS[0]), amount.alias(_SUMS[1]), (amount * amount).cast(_WIDE).alias(_SUMS[2]))
    added = lambda frame, *keys: frame.groupBy(*keys).agg(*[F.sum(c).cast(frame.schema[c].dataType).alias(c) for c in _SUMS])
    blocks = added(placed, "account_key", BLOCK)
    known = blocks if before is None else blocks.unionByName(before.withColumn(BLOCK, F.lit(-1).cast("long")))

    earlier_blocks = Window.partitionBy("account_key").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy("account_key", BLOCK).orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = known.select("account_key", BLOCK, *[F.sum(c).over(earlier_blocks).alias(f"{c}_offset") for c in _SUMS])
    local = placed.select("line_id", "account_key", "amount", BLOCK, *[F.sum(c).over(earlier_rows).alias(c) for c in _SUMS])
    n, total, squares = ((F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_offset", F.lit(0))).cast(_WIDE) for c in _SUMS)
    judged = local.join(offsets, ["account_key", BLOCK]).select(
        "line_id", "account_key", "amount", n.cast("long").alias("earlier"), total.alias("total"), squares.alias("squares"))
    unusual = judged.where(F.col("earlier") >= LEAST_HISTORY).where(
        _far_outside(F.col("amount"), F.col("earlier"), F.col("total"), F.col("squares")))
    usual = F.col("total").cast("double") / F.col("earlier")
    return unusual.select("line_id", "account_key", "amount", "earlier", usual.alias("usual")), added(blocks, "account_key")


def start_alerts(amounts: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Write an alert for every unusual row of a stream of ``line_id, account_key, amount`` below ``root``.

    Micro-batches must come in order of ``line_id``; keys and amounts are never null.
    """
    root, history = root.rstrip("/"), account_history(root)

    def step(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        if number <= history.latest_batch(spark):
            return  # done before a failure
        rows = batch.persist()
        try:
            before = None
            if number > 0:
                before = history.read(spark, number - 1).join(rows.select("account_key").distinct(), "account_key", "left_semi")
            alerts, sums = judge(rows, before)
            alerts.write.mode("overwrite").parquet(f"{root}/alerts/batch_id={number}")
            history.upsert(sums, number)  # last, as it marks the batch as done
        finally:
            rows.unpersist()

    writer = amounts.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(step)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts written so far below ``root``."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(f"{root.rstrip('/')}/alerts").select(
        "line_id", "account_key", "amount", "earlier", "usual")
