"""Valid lines with extreme numbers or long runs of blanks neither stop a job nor stall it.

All lines are made up for the test.
"""

from __future__ import annotations

import datetime
import time

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import space_tokens, whitespace_tokens
from tidemark.plans import amounts, behavior, hot_items
from tidemark.streaming import ingest
from tidemark.streaming.hot_items import read_rankings, run_hot_items

EXTREMES = [-2**63, -2**63 + 1, -9_223_372_036_855, -9_223_372_036_854, 0, 9_223_372_036_854, 9_223_372_036_855, 2**63 - 1]
ARRIVAL = datetime.datetime(2026, 11, 23)


@pytest.fixture(scope="module")
def extreme_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extremes"))
    log = [(i, ARRIVAL + datetime.timedelta(seconds=i), f"1,{i},3,pv,{t}") for i, t in enumerate(EXTREMES)]
    spark.createDataFrame(log, "log_offset long, arrived_at timestamp, line string").write.parquet(f"{folder}/behavior_lines.parquet")
    timed = [*EXTREMES, -9_223_372_036_854_775, 9_223_372_036_854_775]
    feed = [(i, ARRIVAL + datetime.timedelta(seconds=i), f"{t},acct,5") for i, t in enumerate(timed)]
    spark.createDataFrame(feed, "line_id long, arrived_at timestamp, line string").write.parquet(f"{folder}/timed_amount_lines.parquet")
    return folder


@pytest.mark.parametrize("job, rows", [
    (behavior.read_behavior, len(EXTREMES)), (behavior.behavior_rejects, 0), (behavior.hourly_distinct_users, None),
    (behavior.daily_distinct_users, None), (hot_items.hot_items, None), (hot_items.item_window_views, None),
    (hot_items.late_views, None), (hot_items.hot_items_all_views, None), (amounts.load_timed_amounts, len(EXTREMES) + 2),
    (amounts.event_time_totals, None), (amounts.sliding_amount_totals, None), (amounts.totals_with_watermark, None),
    (amounts.late_timed_amounts, None)])
def test_extreme_times_do_not_stop_a_job(spark, extreme_dir, job, rows):
    # Timestamps of such years can't become Python objects, so they are compared as text.
    result = job(spark, extreme_dir)
    count = len(result.select([F.col(f"`{c}`").cast("string") for c in result.columns]).collect())
    assert rows is None or count == rows


def test_long_run_of_blanks_is_quick(spark):
    line = spark.createDataFrame([("a" + " " * 100_000 + "b  ",)], "line string")
    start = time.time()
    sizes = line.select(F.size(whitespace_tokens("line")), F.size(space_tokens("line"))).first()
    assert tuple(sizes) == (100_001, 100_001) and time.time() - start < 5


def test_streams_keep_every_row_of_many_unordered_files(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("many-files"))
    start = 1_795_392_000
    log = [(i, ARRIVAL + datetime.timedelta(seconds=20 * i), f"{i % 7},{i % 5},3,pv,{start + 20 * i}") for i in range(1500)]
    frame = spark.createDataFrame(log, "log_offset long, arrived_at timestamp, line string")
    frame.repartition(320, F.xxhash64("log_offset")).write.parquet(f"{folder}/many/behavior_lines.parquet")
    frame.coalesce(1).write.parquet(f"{folder}/one/behavior_lines.parquet")
    rankings = []
    for kind in ("many", "one"):
        paths = ingest.IngestPaths.under(f"{folder}/{kind}-out")
        ingest.run_behavior_ingest(spark, f"{folder}/{kind}/behavior_lines.parquet", paths)
        assert ingest.read_events(spark, paths).count() == len(log)
        run_hot_items(spark, paths, f"{folder}/{kind}-rankings", f"{folder}/{kind}-checkpoint")
        rankings.append(sorted(map(tuple, read_rankings(spark, f"{folder}/{kind}-rankings").collect())))
    assert rankings[0] == rankings[1] and rankings[0]
