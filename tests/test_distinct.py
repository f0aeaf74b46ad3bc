"""Exact distinct counts, for ids close together and far apart."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.distinct_sets import distinct_counts, id_sets, merge_sets, count_sets


@pytest.mark.parametrize("sparse", [False, True])
def test_counts_match_brute_force(spark, sparse):
    rng = random.Random(5)
    draw = (lambda: rng.randrange(-2**62, 2**62)) if sparse else (lambda: rng.randrange(-70_000, 70_000))
    # One group holds a third of the rows; a few NULL ids are left out.
    rows = [(0 if rng.random() < 0.34 else rng.randrange(1, 5), draw()) for _ in range(3000)] + [(1, None)]
    df = spark.createDataFrame(rows, "g int, id long")
    truth = {}
    for g, i in rows:
        if i is not None:
            truth.setdefault(g, [set(), 0])
            truth[g][0].add(i)
            truth[g][1] += 1
    want = sorted((g, len(v[0]), v[1]) for g, v in truth.items())
    assert sorted(map(tuple, distinct_counts(df, ["g"], "id", "n", rows_out="rows").collect())) == want


def test_hour_sets_merge_without_double_counting(spark):
    rows = [(h, u) for h in range(6) for u in range(h, h + 10)]   # users overlap between hours
    df = spark.createDataFrame(rows, "hour int, id long").selectExpr("hour", "hour DIV 3 AS day", "id")
    merged = count_sets(merge_sets(id_sets(df, ["day", "hour"], "id"), ["day"]), ["day"], "users")
    assert sorted(map(tuple, merged.collect())) == [(0, 12), (1, 12)]
