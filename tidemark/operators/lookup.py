"""Dimension lookups: one output row per input row, never more.

A versioned dimension is first reduced to one row per key (the highest
version), so duplicates can never multiply events.  Spark picks
the join by the reduced side's size in bytes as measured at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATCHED = "_tm_matched"


def latest_versions(dim: DataFrame, key: str, version: str, value_cols: Sequence[str]) -> DataFrame:
    """One row per exact ``key``: the values of its highest ``version``; NULL values stay NULL."""
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in value_cols])).alias("_tm_best")
    reduced = dim.groupBy(key).agg(best)
    return reduced.select(key, *[F.col(f"_tm_best.{c}").alias(c) for c in value_cols],
                          F.col(f"_tm_best.{version}").alias(version))


def lookup(df: DataFrame, dim: DataFrame, key: str, value_cols: Sequence[str],
           default: object = None) -> DataFrame:
    """Left lookup of ``value_cols`` by exact ``key``; ``dim`` must be unique on ``key``.

    A row without a match gets ``default`` in each value column; a match whose
    value is NULL keeps NULL.
    """
    side = dim.select(F.col(key), *[F.col(c) for c in value_cols], F.lit(True).alias(_MATCHED))
    joined = df.join(side, on=key, how="left")
    filled = [F.when(F.col(_MATCHED).isNull(), F.lit(default)).otherwise(F.col(c)).alias(c) for c in value_cols]
    return joined.select(*[c for c in df.columns if c not in value_cols], *filled)
