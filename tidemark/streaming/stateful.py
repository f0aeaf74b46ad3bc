"""Per-key running totals and count windows over a stream, with state that survives restarts.

Each key keeps a few numbers in Spark's state store -- its total so far, or
its finished runs and the unfinished run -- checkpointed with the query.  In
each micro-batch a key's new rows are sorted by the caller's order and scanned
with numpy, so the output has one row per input row (running totals) or one
row per completed run (count windows), not one per batch.  The stream must
deliver each key's rows in order across micro-batches, as a feed read in
arrival order does.

A key's rows of one micro-batch are handled together, so a micro-batch is
bounded with ``maxFilesPerTrigger`` (or the source's rate limit) to keep even
the hottest key's share small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType


def _ordered(pdfs: Iterator[pd.DataFrame], order_cols: Sequence[str]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    pdf = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()
    return pdf.sort_values(list(order_cols), kind="stable", ignore_index=True) if len(pdf) else pdf


def running_total_stream(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str | None,
                         out: str, out_cols: Sequence[str]) -> DataFrame:
    """Append ``out``: the key's 64-bit total of ``value`` up to each row (a count when ``value`` is None).

    ``out_cols`` are the input columns kept, in order, before ``out``.
    """
    keys, order_cols, out_cols = list(keys), list(order_cols), list(out_cols)
    out_schema = StructType([df.schema[c] for c in out_cols] + [StructField(out, LongType())])
    state_schema = StructType([StructField("total", LongType())])

    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _ordered(pdfs, order_cols)
        if not len(pdf):
            return
        prior = state.get[0] if state.exists else 0
        values = np.ones(len(pdf), dtype=np.int64) if value is None else pdf[value].to_numpy(dtype=np.int64)
        totals = prior + np.cumsum(values)
        state.update((int(totals[-1]),))
        result = pdf[out_cols].copy()
        result[out] = totals
        yield result

    return df.groupBy(*keys).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                    GroupStateTimeout.NoTimeout)


def count_window_stream(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str | None,
                        size: int, end_cols: Sequence[str]) -> DataFrame:
    """One row per completed run of ``size`` consecutive rows of a key.

    Columns: ``keys``, ``window_no`` (1 for the first run), ``total`` (64-bit
    sum of ``value``, or ``size`` when ``value`` is None) and ``end_cols`` taken
    from the run's last row.  An unfinished run waits in state for more rows.
    """
    keys, order_cols, end_cols = list(keys), list(order_cols), list(end_cols)
    out_schema = StructType([df.schema[c] for c in keys] + [StructField("window_no", LongType()),
                                                            StructField("total", LongType())]
                            + [df.schema[c] for c in end_cols])
    state_schema = StructType([StructField("runs", LongType()), StructField("pending", LongType()),
                               StructField("partial", LongType())])

    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _ordered(pdfs, order_cols)
        if not len(pdf):
            return
        runs, pending, partial = state.get if state.exists else (0, 0, 0)
        values = np.ones(len(pdf), dtype=np.int64) if value is None else pdf[value].to_numpy(dtype=np.int64)
        sums = partial + np.cumsum(values)
        closing = np.nonzero((pending + np.arange(1, len(pdf) + 1)) % size == 0)[0]
        at_close = sums[closing]
        # A run's total is the cumulative sum at its close minus that at the
        # previous close; the first run also holds the carried partial sum.
        totals = at_close - np.concatenate([[0], at_close[:-1]])
        new_runs = runs + len(closing)
        new_pending = (pending + len(pdf)) % size
        new_partial = int(sums[-1] - (at_close[-1] if len(closing) else 0))
        state.update((int(new_runs), int(new_pending), new_partial))
        if len(closing):
            result = pd.DataFrame({k: [v] * len(closing) for k, v in zip(keys, key)})
            result["window_no"] = np.arange(runs + 1, new_runs + 1, dtype=np.int64)
            result["total"] = totals.astype(np.int64)
            for c in end_cols:
                result[c] = pdf[c].to_numpy()[closing]
            yield result

    return df.groupBy(*keys).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                    GroupStateTimeout.NoTimeout)
