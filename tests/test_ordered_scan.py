"""The two-phase ordered scan equals a sequential scan, whatever the block count or key skew."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.lateness import closing_watermarks, with_prior_max_time
from tidemark.operators.ordered_scan import ordered_scan


def _brute(rows, how, inclusive, descending, keyed):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1] if keyed else None, []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: r[0], reverse=descending)
        acc = None
        for r in members:
            new = r[2] if acc is None else {"max": max, "min": min, "sum": lambda a, b: a + b}[how](acc, r[2])
            out[r[0]] = new if inclusive else (acc if how != "sum" else (acc or 0))
            acc = new
    return out


@pytest.mark.parametrize("how", ["max", "min", "sum"])
@pytest.mark.parametrize("inclusive,descending,keyed,blocks", [
    (True, False, True, 1), (True, False, True, 5), (False, False, False, 7),
    (False, True, False, 3), (True, True, True, 4), (False, False, True, 9)])
def test_scan_matches_sequential(spark, how, inclusive, descending, keyed, blocks):
    rng = random.Random(7)
    # One hot key holds about half the rows.
    rows = [(seq, "hot" if rng.random() < 0.5 else f"k{rng.randrange(6)}", rng.randrange(-50, 50))
            for seq in rng.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = ordered_scan(df, ["seq"], "v", how, "out", keys=["key"] if keyed else [], inclusive=inclusive,
                       descending=descending, blocks=blocks)
    assert got.columns == ["seq", "key", "v", "out"]
    assert {r.seq: r.out for r in got.collect()} == _brute(rows, how, inclusive, descending, keyed)


def test_closing_watermarks_brute_force(spark):
    rng = random.Random(3)
    times = [rng.randrange(0, 200_000) for _ in range(300)]
    rows = [(i, t * 1000) for i, t in enumerate(times)]   # arrival position, event time in microseconds
    df = spark.createDataFrame(rows, "pos long, us long").selectExpr("pos", "timestamp_micros(us) AS ts")
    scanned = with_prior_max_time(df, "ts", ["pos"], out="prior_max_us", )
    thresholds = spark.createDataFrame([(x,) for x in range(0, 210_000, 997)], "thr long")
    got = {r.thr: r.watermark_ms for r in
           closing_watermarks(scanned, "ts", "prior_max_us", thresholds, "thr", never=-1).collect()}
    running, want = [], {}
    m = None
    for t in times:
        m = t if m is None else max(m, t)
        running.append(m)
    for thr in range(0, 210_000, 997):
        reached = [v for v in running if v >= thr]
        want[thr] = reached[0] if reached else -1
    assert got == want


def test_heavy_order_value_is_split(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.ordered_scan import BLOCK, with_blocks

    rng = random.Random(12)
    # Made-up arrivals: 40% of the rows share one arrival time, as after a bulk load.
    rows = []
    for offset in range(4000):
        arrival = 5_000 if rng.random() < 0.4 else rng.randrange(0, 10_000)
        rows.append((arrival, offset, rng.randrange(0, 1000)))
    df = spark.createDataFrame(rows, "arrival long, offset long, v long")
    blocked = with_blocks(df, ["arrival", "offset"], blocks=20)
    sizes = [r["count"] for r in blocked.groupBy(BLOCK).count().collect()]
    assert max(sizes) <= 3 * len(rows) / 20
    # Blocks follow the (arrival, offset) order.
    spans = blocked.groupBy(BLOCK).agg(F.min(F.struct("arrival", "offset")).alias("lo"),
                                       F.max(F.struct("arrival", "offset")).alias("hi")).orderBy(BLOCK).collect()
    for a, b in zip(spans, spans[1:]):
        assert tuple(a.hi) < tuple(b.lo)
    got = {(r.arrival, r.offset): r.out for r in
           ordered_scan(df, ["arrival", "offset"], "v", "max", "out", inclusive=False, blocks=20).collect()}
    best, want = None, {}
    for arrival, offset, v in sorted(rows):
        want[(arrival, offset)] = best
        best = v if best is None else max(best, v)
    assert got == want
