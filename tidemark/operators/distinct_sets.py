"""Exact distinct counts as mergeable integer sets.

Ids are split into fixed buckets of Spark's bitmap functions; each ``(group,
bucket)`` keeps one bitmap of the ids seen.  Bitmaps of hours OR together into
days and weeks without counting a user twice, which plain counts cannot do.
Partial aggregation builds bitmaps map-side, so a hot group costs one bitmap per
task, not one row per event.  NULL ids are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "id_bucket"
BITMAP = "id_bitmap"


def id_sets(df: DataFrame, group_cols: Sequence[str], id_col: str, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Rows ``(groups..., id_bucket, id_bitmap, extras...)`` holding the set of ``id_col`` per group."""
    ids = df.where(F.col(id_col).isNotNull())
    return ids.groupBy(*group_cols, F.bitmap_bucket_number(id_col).alias(BUCKET)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(id_col)).alias(BITMAP), *extra_aggs)


def merge_sets(sets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Union the sets of finer groups into ``group_cols`` (for example hours into days)."""
    return sets.groupBy(*group_cols, BUCKET).agg(F.bitmap_or_agg(BITMAP).alias(BITMAP))


def count_sets(sets: DataFrame, group_cols: Sequence[str], out: str, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Exact number of distinct ids per group."""
    return sets.groupBy(*group_cols).agg(F.sum(F.bitmap_count(BITMAP)).cast("bigint").alias(out), *extra_aggs)


def distinct_counts(df: DataFrame, group_cols: Sequence[str], id_col: str, out: str,
                    rows_out: str | None = None) -> DataFrame:
    """Exact number of distinct ``id_col`` per group, and the group's row count in ``rows_out``.

    (group, id) pairs are reduced map-side and shuffled on both columns, then
    counted per group, whatever the range of the ids.  Rows with a NULL id are
    left out of both counts.
    """
    group_cols = list(group_cols)
    pairs = df.where(F.col(id_col).isNotNull()).groupBy(*group_cols, id_col).agg(F.count(F.lit(1)).alias("_tm_rows"))
    aggs = [F.count(F.lit(1)).alias(out)]
    if rows_out:
        aggs.append(F.sum("_tm_rows").cast("bigint").alias(rows_out))
    return pairs.groupBy(*group_cols).agg(*aggs)
