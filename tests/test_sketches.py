"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.catalog import JOBS
from tidemark.functions.actions import is_action
from tidemark.functions.timeslots import utc_day, utc_hour_start
from tidemark.operators.sketches import heavy_keys
from tidemark.sources.behavior import behavior_events


def test_distinct_estimates_within_five_percent(spark, medium_dir):
    exact = {r.day: r.users for r in JOBS["daily_distinct_users"](spark, medium_dir).collect()}
    est = {r.day: (r.users_estimate, r.events) for r in JOBS["approx_daily_users"](spark, medium_dir).collect()}
    assert set(exact) == set(est)
    for day, users in exact.items():
        assert abs(est[day][0] - users) <= 0.05 * users

    views = behavior_events(spark, medium_dir).where(is_action("action", "pv"))
    truth = {r.item_id: r.n for r in views.groupBy("item_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in JOBS["approx_item_reach"](spark, medium_dir).collect():
        assert abs(r.viewers_estimate - truth[r.item_id]) <= 0.05 * truth[r.item_id]


def test_heavy_hitters_bounds(spark, medium_dir):
    views = behavior_events(spark, medium_dir).where(is_action("action", "pv")).withColumn("day", utc_day("event_time"))
    true = {(r.day, r.item_id): r.n for r in views.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.day: r.n for r in views.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.day, r.item_id): r for r in JOBS["approx_hot_items"](spark, medium_dir).collect()}
    for (day, item), n in true.items():
        if n >= 0.01 * totals[day]:
            assert (day, item) in got
    for (day, item), r in got.items():
        assert r.day_views == totals[day]
        assert true[(day, item)] >= 0.005 * totals[day]
        assert abs(r.est_views - true[(day, item)]) <= 0.005 * totals[day]


def test_delay_quantiles_rank_error(spark, medium_dir):
    events = behavior_events(spark, medium_dir)
    delay = (F.unix_micros("arrived_at") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)
    per_hour = events.groupBy(utc_hour_start("arrived_at").alias("h")).agg(F.sort_array(F.collect_list(delay)).alias("d"))
    exact = {r.h: r.d for r in per_hour.collect()}
    for r in JOBS["event_delay_quantiles"](spark, medium_dir).collect():
        values = exact[r.hour_start]
        assert r.n == len(values)
        for level, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = values[max(0, int((level - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((level + 0.01) * len(values)))]
            assert lo <= got <= hi


def test_heavy_keys_are_those_with_many_rows(spark):
    rows = spark.range(4000).selectExpr("CASE WHEN id < 1500 THEN 7 WHEN id < 1600 THEN NULL ELSE id END AS key")
    assert heavy_keys(rows, "key", least=1000) == [7]
    assert heavy_keys(rows, "key", least=2000) == heavy_keys(rows.limit(0), "key", least=1) == []
