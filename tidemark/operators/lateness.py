"""The batch form of an event-time watermark.

A stream's watermark at a row is the largest event time seen before it, in
arrival order, minus an allowed delay.  On a table the same rule is computed
exactly with a two-phase ordered scan (see :mod:`tidemark.operators.ordered_scan`),
never with an unpartitioned window over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered_scan import ordered_scan

_TIME_US = "_tm_time_us"


def with_prior_max_time(
    df: DataFrame,
    time_col: str,
    arrival_order: Sequence[str],
    out: str = "prior_max_us",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``time_col`` (epoch microseconds) among rows strictly
    before each row in ``arrival_order``; NULL for the first row.

    ``arrival_order`` must be a total order, e.g. arrival time then log offset.
    """
    timed = df.withColumn(_TIME_US, F.unix_micros(F.col(time_col)))
    scanned = ordered_scan(timed, arrival_order, _TIME_US, "max", out, inclusive=False, sample_from=sample_from)
    return scanned.drop(_TIME_US)


def closing_watermarks(records: DataFrame, time_col: str, prior_max_us: str, thresholds: DataFrame,
                       threshold_ms: str, out: str = "watermark_ms", never: int | None = None) -> DataFrame:
    """For each threshold (epoch ms), the watermark at which it is first reached.

    The watermark runs over ``records`` in arrival order as the largest
    ``time_col`` so far (epoch ms).  For each row of ``thresholds`` the result is
    that running maximum just after the first record that brings it to at least
    ``threshold_ms``; since the running maximum never decreases, that is the
    smallest running maximum at or above the threshold.  Thresholds never
    reached get ``never`` (NULL when not given).

    The running maximum only changes at records newer than everything before
    them, so only those take part.  The lookup is a descending running minimum
    over thresholds and those values merged in one order -- a distributed scan,
    never a join of every threshold with every record.
    """
    t_ms = F.unix_millis(F.col(time_col))
    rising = records.where(F.col(prior_max_us).isNull()
                           | (F.unix_micros(F.col(time_col)) > F.col(prior_max_us)))
    values = rising.select(t_ms.alias("_tm_v"), F.lit(1).alias("_tm_kind"), t_ms.alias("_tm_rec"))
    wanted = thresholds.select(F.col(threshold_ms).cast("bigint").alias("_tm_v"), F.lit(0).alias("_tm_kind"),
                               F.lit(None).cast("bigint").alias("_tm_rec")).distinct()
    merged = values.unionByName(wanted)
    # Descending by value, records before thresholds at equal values, so a
    # record exactly at a threshold reaches it.
    scanned = ordered_scan(merged, ["_tm_v", "_tm_kind"], "_tm_rec", "min", "_tm_close", descending=True)
    closed = scanned.where(F.col("_tm_kind") == F.lit(0))
    result = F.col("_tm_close") if never is None else F.coalesce(F.col("_tm_close"), F.lit(never).cast("bigint"))
    return closed.select(F.col("_tm_v").alias(threshold_ms), result.alias(out))
