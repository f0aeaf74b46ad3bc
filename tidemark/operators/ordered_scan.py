"""Running aggregates in a total order without sending a key to one task.

A running maximum of event time in arrival order (the batch watermark), a
running total per account, or the occurrence number of a word are scans over an
ordered sequence.  ``Window.partitionBy(key).orderBy(seq)`` would send every row
of a hot key -- or, without a key, every row -- to a single task.  Instead the
scan runs in two phases over blocks of the order:

1. Block boundaries are approximate quantiles of the leading order column,
   computed once, so blocks hold similar numbers of rows however skewed the
   keys are.  A row's block depends only on its own value, so every branch of
   the plan and every task retry agree on it.
2. Each ``(key, block)`` is scanned on its own (a window partitioned by key and
   block), while the block totals -- one small row per key and block -- are
   scanned across blocks to give each block the offset of all earlier blocks.
   Offset and local value combine into the exact running aggregate.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tidemark.session import shuffle_partitions

BLOCK = "_tm_block"
_BKEY = "_tm_bkey"
_LOCAL = "_tm_local"
_OFFSET = "_tm_offset"
_BTOTAL = "_tm_btotal"

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _block_key(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(column)).cast("double")
    return F.col(column).cast("double")


def with_blocks(df: DataFrame, order_by: str | Sequence[str], blocks: int | None = None,
                relative_error: float | None = None, sample_from: DataFrame | None = None) -> DataFrame:
    """Add the ``BLOCK`` column: consecutive ranges of the order, lowest first, of similar row counts.

    ``blocks`` defaults to twice the shuffle parallelism.  Boundaries are
    approximate quantiles of the first order column, from one pass over
    ``sample_from`` (default ``df``); pass a cheaper frame holding the same
    columns, such as the raw table before parsing, to keep that pass to a
    narrow scan.  A value holding many rows (say, one arrival time stamped on
    a third of the log) shows up as a repeated boundary: it gets blocks of
    its own, split by quantiles of the second order column, so no block is
    much larger than ``1 / blocks`` of the rows.  Only the boundaries reach
    the driver: at most ``blocks`` values per level.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    n = blocks or 2 * shuffle_partitions(df.sparkSession)
    if n <= 1:
        return df.withColumn(BLOCK, F.lit(0).cast("bigint"))
    source = sample_from if sample_from is not None else df
    err = relative_error if relative_error is not None else 1.0 / (10 * n)
    lead = source.select(_block_key(source, order[0]).alias(_BKEY))
    cuts = lead.approxQuantile(_BKEY, [i / n for i in range(1, n)], err)
    if not cuts:  # no rows
        return df.withColumn(BLOCK, F.lit(0).cast("bigint"))
    repeats = Counter(cuts)
    heavy = sorted(v for v, c in repeats.items() if c > 1)
    # Each heavy value v gets the bucket [v, next double after v) to itself.
    splits = sorted({float("-inf"), float("inf"), *cuts, *(math.nextafter(v, math.inf) for v in heavy)})
    keyed = df.withColumn(_BKEY, _block_key(df, order[0]))
    outer = Bucketizer(splits=splits, inputCol=_BKEY, outputCol="_tm_outer", handleInvalid="keep").transform(keyed)
    inner = F.lit(0)
    # A heavy value repeated as k boundaries holds about k / n of the rows, so
    # it is cut into k + 1 sub-blocks of about 1 / n each.
    parts = min(n, max(repeats.values(), default=1) + 1)
    if heavy and len(order) > 1 and order[1] in source.columns:
        tie = _block_key(source, order[1])
        wanted = source.select(_block_key(source, order[0]).alias(_BKEY), tie.alias("_tm_tie")).where(
            F.col(_BKEY).isin(heavy))
        per_value = wanted.groupBy(_BKEY).agg(F.percentile_approx(
            "_tm_tie", [i / parts for i in range(1, parts)], min(10_000_000, 100 * parts)).alias("_tm_cuts"))
        sub = {row[_BKEY]: sorted(set(row["_tm_cuts"])) for row in per_value.collect()}
        tie_here = _block_key(df, order[1])
        inner = F.lit(0)
        for value, value_cuts in sub.items():
            count_below = F.size(F.filter(F.array(*[F.lit(c) for c in value_cuts]), lambda c: c <= tie_here))
            inner = F.when(F.col(_BKEY) == F.lit(value), count_below).otherwise(inner)
    block = F.col("_tm_outer").cast("bigint") * F.lit(parts + 1).cast("bigint") + inner.cast("bigint")
    return outer.withColumn(BLOCK, block).drop(_BKEY, "_tm_outer")


def ordered_scan(
    df: DataFrame,
    order_by: Sequence[str],
    value: str | Column,
    how: str,
    out: str,
    keys: Sequence[str] = (),
    inclusive: bool = True,
    descending: bool = False,
    blocks: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the running ``how`` ('max', 'min' or 'sum') of ``value``.

    Rows are ordered by ``order_by`` (ascending, or descending for a suffix scan)
    within each group of ``keys``; ``order_by`` must be a total order within a
    group.  ``inclusive`` includes the row itself; otherwise an empty prefix
    gives NULL for 'max'/'min' and 0 for 'sum'.  Keys must not be NULL.
    ``blocks`` and ``sample_from`` are passed to :func:`with_blocks`; a frame that went through it already, in
    the same order, keeps its blocks, so several scans share them.
    """
    if how not in _AGGS:
        raise ValueError(f"unsupported scan: {how}")
    keys = list(keys)
    agg = _AGGS[how]
    val = F.col(value) if isinstance(value, str) else value
    base = df.withColumn(_LOCAL, val)
    if BLOCK not in df.columns:
        base = with_blocks(base, order_by, blocks, sample_from=sample_from)

    order_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order_by]
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, BLOCK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    scanned = base.withColumn(_LOCAL, agg(F.col(_LOCAL)).over(local_w))

    block_order = F.col(BLOCK).desc() if descending else F.col(BLOCK).asc()
    totals = base.groupBy(*keys, BLOCK).agg(agg(F.col(_LOCAL)).alias(_BTOTAL))
    offset_w = Window.partitionBy(*keys).orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BLOCK, agg(F.col(_BTOTAL)).over(offset_w).alias(_OFFSET))
    if not keys:
        # One row per block: bounded by the block count, never by the data.
        offsets = F.broadcast(offsets)
    joined = scanned.join(offsets, on=[*keys, BLOCK], how="left")

    if how == "max":
        combined = F.greatest(F.col(_OFFSET), F.col(_LOCAL))
    elif how == "min":
        combined = F.least(F.col(_OFFSET), F.col(_LOCAL))
    else:
        combined = F.coalesce(F.col(_OFFSET), F.lit(0)) + F.coalesce(F.col(_LOCAL), F.lit(0))
    kept = [c for c in df.columns if c != out]
    return joined.select(*kept, combined.alias(out))
