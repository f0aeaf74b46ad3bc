"""Per-key running totals and count windows in arrival order.

Both rest on :func:`tidemark.operators.ordered_scan.ordered_scan`, so a key
holding a large share of the rows is still scanned in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered_scan import ordered_scan


def running_total(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, out: str,
                  sample_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the 64-bit sum of ``value`` over the key's rows up to and including each row."""
    widened = df.withColumn("_tm_value", F.col(value).cast("bigint"))
    return ordered_scan(widened, order_by, "_tm_value", "sum", out, keys=keys,
                        sample_from=sample_from).drop("_tm_value")


def occurrence_number(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], out: str,
                      sample_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: 1 for the key's first row in order, 2 for the second, and so on."""
    ones = df.withColumn("_tm_one", F.lit(1).cast("bigint"))
    return ordered_scan(ones, order_by, "_tm_one", "sum", out, keys=keys, sample_from=sample_from).drop("_tm_one")


def count_windows(numbered: DataFrame, keys: Sequence[str], number_col: str, size: int,
                  aggs: Sequence, window_col: str = "window_no") -> DataFrame:
    """Group each key's rows into consecutive runs of ``size`` by occurrence number.

    Only complete runs are kept; a trailing run of fewer than ``size`` rows is
    never emitted.  ``aggs`` are computed per run, which is one ``(key, run)``
    group -- small, whatever the key's total.
    """
    runs = numbered.withColumn(window_col, F.call_function(
        "div", F.col(number_col) - F.lit(1), F.lit(size).cast("bigint")) + F.lit(1))
    grouped = runs.groupBy(*keys, window_col).agg(F.count(F.lit(1)).alias("_tm_n"), *aggs)
    return grouped.where(F.col("_tm_n") == F.lit(size)).drop("_tm_n")
