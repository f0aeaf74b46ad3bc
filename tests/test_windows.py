"""Sliding windows and the batch lateness rule, checked against their laws and a brute-force model."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.lateness import with_prior_max_time
from tidemark.operators.windows import WINDOW_END_US, assign_windows, window_totals

MIN = 60_000_000


def _events(spark, n=300, seed=11):
    rng = random.Random(seed)
    rows, t = [], 1_795_392_000 * 1_000_000
    for pos in range(n):
        t += rng.randrange(0, 20_000_000)
        late = rng.random() < 0.1
        event = t - (rng.randrange(2 * MIN, 40 * MIN) if late else rng.randrange(0, 3_000_000))
        rows.append((pos, event))
    return spark.createDataFrame(rows, "pos long, us long").selectExpr("pos", "timestamp_micros(us) AS ts"), rows


def test_each_row_in_twelve_windows(spark):
    df, rows = _events(spark)
    windowed = assign_windows(df, "ts", "1 hour", "5 minutes")
    counts = {r.pos: r.n for r in windowed.groupBy("pos").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts.values()) == {12} and len(counts) == len(rows)
    bounds = windowed.select((F.unix_micros("ts") < F.col(WINDOW_END_US)).alias("inside_end"),
                             (F.unix_micros("ts") >= F.col(WINDOW_END_US) - F.lit(3600 * 10**6)).alias("after_start"))
    assert bounds.where(~F.col("inside_end") | ~F.col("after_start")).count() == 0


def test_late_rule_partitions_windows(spark):
    df, rows = _events(spark)
    marked = with_prior_max_time(df, "ts", ["pos"], out="prior_max_us", )
    kept = assign_windows(marked, "ts", "1 hour", "5 minutes", prior_max_us="prior_max_us", close_after=MIN)
    late = assign_windows(marked, "ts", "1 hour", "5 minutes", prior_max_us="prior_max_us", close_after=MIN,
                          late=True)
    got_kept = {(r.pos, r[WINDOW_END_US]) for r in kept.select("pos", WINDOW_END_US).collect()}
    got_late = {(r.pos, r[WINDOW_END_US]) for r in late.select("pos", WINDOW_END_US).collect()}
    want_kept, want_late, prior = set(), set(), None
    slide = 5 * MIN
    for pos, us in rows:
        first = us // slide + 1
        for s in range(first, first + 12):
            end = s * slide
            (want_late if prior is not None and prior >= end + MIN else want_kept).add((pos, end))
        prior = us if prior is None else max(prior, us)
    assert got_kept == want_kept and got_late == want_late
    assert want_late, "the made-up data should contain late rows"


def test_window_totals_equal_per_row_windows(spark):
    df, _ = _events(spark, n=400, seed=4)
    keyed = df.withColumn("key", F.col("pos") % F.lit(3)).withColumn("amount", F.col("pos") - F.lit(150))
    marked = with_prior_max_time(keyed, "ts", ["pos"], out="prior_max_us")
    for prior, pre in ((None, False), (None, True), ("prior_max_us", False), ("prior_max_us", True)):
        per_row = assign_windows(marked, "ts", "1 hour", "5 minutes", prior_max_us=prior, close_after=MIN)
        want = {(r.key, r[WINDOW_END_US]): (r.total, r.n) for r in per_row.groupBy("key", WINDOW_END_US).agg(
            F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")).collect()}
        got = window_totals(marked, ["key"], "ts", "1 hour", "5 minutes",
                            {"total": F.col("amount"), "n": F.lit(1).cast("bigint")}, prior_max_us=prior,
                            close_after=MIN, preaggregate=pre)
        assert {(r.key, r[WINDOW_END_US]): (r.total, r.n) for r in got.collect()} == want
