"""Running totals and count windows over a stream in which one key may hold most rows.

Each micro-batch is scanned in blocks of its order, so a key's rows are spread over many tasks.  What earlier
batches left is one small row per key in a merged table; it joins the batch as the key's first row, so the scan
carries it on like any other block.  Results are those of the batch jobs, however the input was cut into
micro-batches and however often the query restarted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ordered_scan import BLOCK, ordered_scan, with_blocks
from tidemark.streaming.merged_tables import MergedTable

_ROWS, _VALUE, _PLACE = "_tm_rows", "_tm_value", "_tm_place"


def carried_table(root: str, keys: Sequence[str]) -> MergedTable:
    """What a key's rows leave to later ones, as ``carried`` (count, value); the greatest count is the latest."""
    return MergedTable(f"{root.rstrip('/')}/carried", tuple(keys), {"carried": "max"})


def _carry(count: Column, value: Column) -> Column:
    return F.struct(count.cast("bigint").alias("count"), value.cast("bigint").alias("value")).alias("carried")


def _start(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, root: str, trigger: dict | None,
           scan: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> StreamingQuery:
    """Run ``scan`` on every micro-batch; it returns the results and what each key leaves."""
    root, table = root.rstrip("/"), carried_table(root, keys)

    def step(batch: DataFrame, number: int) -> None:
        if number <= table.latest_batch(batch.sparkSession):
            return  # done before a failure
        kept = batch.select("*", F.lit(1).cast("bigint").alias(_ROWS), value.cast("bigint").alias(_VALUE)).persist()
        try:
            placed = with_blocks(kept, order)
            if number > 0:
                before = table.read(batch.sparkSession, number - 1).join(kept.select(*keys).distinct(), list(keys), "left_semi")
                placed = placed.unionByName(before.select(
                    *keys, F.col("carried.count").alias(_ROWS), F.col("carried.value").alias(_VALUE),
                    F.lit(-1).cast("bigint").alias(BLOCK)), allowMissingColumns=True)
            results, left = scan(placed)
            results.write.mode("overwrite").parquet(f"{root}/results/batch_id={number}")
            table.upsert(left, number)  # last, as it marks the batch as done
        finally:
            kept.unpersist()

    writer = rows.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(step)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """All result rows written so far below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/results").drop("batch_id")


def start_running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str, root: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write every row of the stream with ``out``, its key's total of ``value`` so far, below ``root``.

    ``order`` is the order of arrival, within and across micro-batches; keys and values are never null.
    """

    def scan(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
        totals = ordered_scan(placed, order, _VALUE, "sum", out, keys=keys).where(F.col(BLOCK) >= 0)
        return totals.select(*rows.columns, out), placed.groupBy(*keys).agg(_carry(F.sum(_ROWS), F.sum(_VALUE)))

    return _start(rows, keys, order, value, root, trigger, scan)


def start_count_windows(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, size: int, root: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write one row for each completed run of ``size`` rows of a key below ``root``.

    Columns: ``keys``, ``window_no`` (from 1), ``total`` and the run's last row in ``order``.  An unfinished run
    waits for later batches.
    """

    def scan(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
        numbered = ordered_scan(placed, order, _ROWS, "sum", _PLACE, keys=keys)
        number = F.call_function("div", F.col(_PLACE) - 1, F.lit(size).cast("bigint")) + 1
        # A run is a small group.  The carried row takes the place of its key's last row and brings its run's total.
        runs = numbered.groupBy(*keys, number.alias("window_no")).agg(
            F.sum(_VALUE).alias("total"), F.max(F.struct(_PLACE, *order)).alias("end"), F.max(BLOCK).alias(BLOCK))
        full = F.col(f"end.{_PLACE}") % size == 0
        done = runs.where(full & (F.col(BLOCK) >= 0)).select(*keys, "window_no", "total", *[f"end.{c}" for c in order])
        last = runs.groupBy(*keys).agg(_carry(F.max(f"end.{_PLACE}"), F.max_by(F.when(full, 0).otherwise(F.col("total")), "window_no")))
        return done, last

    return _start(rows, keys, order, value, root, trigger, scan)
