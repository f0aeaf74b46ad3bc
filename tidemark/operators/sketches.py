"""Approximate aggregates with stated error, for jobs cheap enough to run over the whole log.

All are mergeable sketches that Spark combines map-side: HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles, and a frequent-items sketch for
heavy hitters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import shuffle_partitions

# Relative standard deviation of the distinct-count sketch: 1% keeps estimates
# within 5% (five standard deviations) of the exact count.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1 / 10000 of the group's rows.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch size: its count error is at most 3.5 / 16384 of the
# group's rows (about 0.02%).
FREQUENT_ITEMS_TRACKED = 10_000
# Fewer rows of one key are no burden for any task.
LEAST_HEAVY = 1_000


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str | Column, levels: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles of ``col`` at ``levels``; each is a value of the data."""
    return F.percentile_approx(col, list(levels), accuracy)


def heavy_hitters(df: DataFrame, group_cols: Sequence[str], item_col: str, min_share: float,
                  report_share: float, max_items: int, total_col: str = "total") -> DataFrame:
    """Heavy hitters per group: ``(groups..., item, est_count, total)``.

    One aggregation per group builds a frequent-items sketch (map-side, then
    merged) of at most ``max_items`` candidates with estimated counts, and the
    group's exact row count in ``total_col``.  Items whose estimate reaches
    ``report_share`` of the group are reported; with the sketch's count error
    below ``min_share - report_share``, every item at ``min_share`` is among
    them.  ``max_items`` must be at least ``1 / report_share`` so no qualifying
    item is cut.
    """
    if max_items * report_share < 1:
        raise ValueError("max_items must be at least 1 / report_share")
    sketched = df.groupBy(*group_cols).agg(
        F.call_function("approx_top_k", F.col(item_col), F.lit(max_items),
                        F.lit(FREQUENT_ITEMS_TRACKED)).alias("_tm_top"),
        F.count(F.lit(1)).alias(total_col))
    exploded = sketched.select(*group_cols, total_col, F.explode("_tm_top").alias("_tm_hit"))
    hits = exploded.select(*group_cols, F.col("_tm_hit.item").alias(item_col),
                           F.col("_tm_hit.count").cast("bigint").alias("est_count"), total_col)
    return hits.where(F.col("est_count") >= F.lit(report_share) * F.col(total_col))


def heavy_keys(df: DataFrame, key: str, least: int = LEAST_HEAVY) -> list:
    """The keys that hold more than a quarter of the rows that an average shuffle task gets, and ``least`` rows or more.

    Found with one sketch over ``df``.  There are at most four of them for each task, so the list stays short.  It tells
    which keys to spread over several tasks; results must not depend on it.
    """
    most = min(4 * shuffle_partitions(df.sparkSession), FREQUENT_ITEMS_TRACKED)
    hits = heavy_hitters(df.where(F.col(key).isNotNull()), [], key, 1 / most, 1 / most, most)
    return sorted(row[key] for row in hits.where(F.col("est_count") >= F.lit(least)).collect())
