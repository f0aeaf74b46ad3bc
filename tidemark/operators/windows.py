"""Time windows aligned to the epoch, with the lateness rule of an event-time stream.

A window is named by its exclusive end ``e``, a multiple of the slide; it covers
times in ``[e - size, e)``.  A row falls in ``size / slide`` windows.  When a
``prior_max`` column is given (the largest event time before the row in arrival
order, see :mod:`tidemark.operators.lateness`), the row is dropped from window
``e`` once ``prior_max >= e + close_after`` -- the window has already fired --
and still counts in its later, open windows.

Windows are generated as a bounded array of slot numbers and exploded, so the
fan-out stays inside whole-stage code generation and the following aggregate
combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeslots import floor_div, parse_interval_micros
from tidemark.session import shuffle_partitions

WINDOW_END_US = "window_end_us"
_LARGEST = 2**63 - 1


def _slot_range(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def _bounds(time_us: Column, size_us: int, slide_us: int) -> tuple[Column, Column]:
    # Counted in slots from the row's own, since adding the size to an extreme time would overflow.  A
    # window whose end lies beyond the largest 64-bit time does not exist.
    own = floor_div(time_us, slide_us)
    last = own + F.floor((F.pmod(time_us, F.lit(slide_us)) + F.lit(size_us)) / F.lit(slide_us)).cast("bigint")
    largest = F.lit(_LARGEST // slide_us)
    return own + F.lit(1), F.when(last > largest, largest).otherwise(last)


def _first_open_slot(prior_max_us: Column, close_after_us: int, slide_us: int) -> Column:
    # Window s*slide is still open for the row while prior_max < s*slide + close_after.
    earliest = F.lit(-_LARGEST + abs(close_after_us) + slide_us)
    return floor_div(F.greatest(prior_max_us, earliest) - F.lit(close_after_us), slide_us) + F.lit(1)


def assign_windows(
    df: DataFrame,
    time_col: str,
    size: str,
    slide: str,
    prior_max_us: str | None = None,
    close_after: int = 0,
    late: bool = False,
) -> DataFrame:
    """One row per (row, window) with ``window_end_us`` (epoch microseconds).

    Without ``prior_max_us`` every window holding the row is produced.  With it,
    only the windows the row still counts in -- or, when ``late`` is true, only
    the windows it was dropped from.  ``close_after`` is in microseconds and may
    be negative (``-1000`` closes a window when event time reaches its end minus
    one millisecond).
    """
    size_us, slide_us = parse_interval_micros(size), parse_interval_micros(slide)
    t = F.unix_micros(F.col(time_col))
    first, last = _bounds(t, size_us, slide_us)
    if prior_max_us is None:
        if late:
            raise ValueError("late windows need a prior_max column")
        slots = _slot_range(first, last)
    else:
        pm = F.col(prior_max_us)
        open_from = _first_open_slot(pm, close_after, slide_us)
        if late:
            slots = F.when(pm.isNull(), F.array().cast("array<bigint>")).otherwise(
                _slot_range(first, F.least(last, open_from - F.lit(1))))
        else:
            lo = F.when(pm.isNull(), first).otherwise(F.greatest(first, open_from))
            slots = _slot_range(lo, last)
    return (df.withColumn("_tm_slot", F.explode(slots))
            .withColumn(WINDOW_END_US, F.col("_tm_slot") * F.lit(slide_us))
            .drop("_tm_slot"))


def tumbling_start_us(time_col: str, size: str) -> Column:
    """Start (epoch microseconds) of the tumbling window of ``size`` holding ``time_col``."""
    size_us = parse_interval_micros(size)
    slot = F.greatest(floor_div(F.unix_micros(F.col(time_col)), size_us), F.lit(-(_LARGEST // size_us)))
    return slot * F.lit(size_us)


def micros_to_millis(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return floor_div(c, 1000)


def micros_to_timestamp(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(c)


def window_totals(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: str,
    slide: str,
    measures: dict[str, Column],
    prior_max_us: str | None = None,
    close_after: int = 0,
    preaggregate: bool = False,
) -> DataFrame:
    """Sums of ``measures`` per key and window: ``keys..., window_end_us, measures...``.

    The rows a window counts are those of :func:`assign_windows` (with the
    same lateness rule when ``prior_max_us`` is given).  By default each row
    is fanned out to its windows inside generated code and summed map-side
    before the shuffle.  With ``preaggregate`` rows are first summed per key
    and range of windows they count in (mostly one range per slide), and those
    sums are dealt out by key and then fanned out.  That is one more shuffle,
    but both carry at most one row for each row of ``df``, not one for each of
    its windows, so it pays when a row counts in many windows.
    """
    if not preaggregate:
        windowed = assign_windows(df, time_col, size, slide, prior_max_us=prior_max_us, close_after=close_after)
        return windowed.groupBy(*keys, WINDOW_END_US).agg(*[F.sum(c).alias(n) for n, c in measures.items()])
    size_us, slide_us = parse_interval_micros(size), parse_interval_micros(slide)
    t = F.unix_micros(F.col(time_col))
    first, last = _bounds(t, size_us, slide_us)
    if prior_max_us is None:
        lo = first
    else:
        pm = F.col(prior_max_us)
        lo = F.when(pm.isNull(), first).otherwise(F.greatest(first, _first_open_slot(pm, close_after, slide_us)))
    names = list(measures)
    partial = (df.groupBy(*keys, lo.alias("_tm_lo"), last.alias("_tm_hi"))
               .agg(*[F.sum(measures[n]).alias(n) for n in names])
               .where(F.col("_tm_lo") <= F.col("_tm_hi")))
    # Only the sums are shuffled, not their windows: however many rows a key has, it has few sums for each slide, so all
    # its windows fit in one task.  The number of tasks is given, because Spark would size them by the sums alone.
    dealt = partial.repartition(shuffle_partitions(df.sparkSession), *keys)
    fanned = dealt.select(*keys, F.explode(F.sequence("_tm_lo", "_tm_hi")).alias("_tm_slot"), *names)
    summed = fanned.groupBy(*keys, "_tm_slot").agg(*[F.sum(n).alias(n) for n in names])
    return summed.select(*keys, (F.col("_tm_slot") * F.lit(slide_us)).alias(WINDOW_END_US), *names)
