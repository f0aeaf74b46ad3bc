"""Top-N per group.

``row_number() <= n`` over a window partitioned by the group lets Spark insert a
``WindowGroupLimit`` on both sides of the shuffle, so each map task sends at most
``n`` rows per group -- the distributed form of a bounded heap.  Ties are broken
by the caller's order, which must be total for a deterministic result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int,
                    rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_cols`` order, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def top_n_overall(df: DataFrame, order_cols: Sequence[Column], n: int, rank_col: str = "rnk") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n.

    ``orderBy().limit(n)`` plans as a per-partition top-n merged on one task, so
    only ``n`` rows per partition move; the numbering runs on those ``n`` rows.
    """
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
