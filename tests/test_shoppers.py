"""Visits and steps between items that cross slots and days; all records are made up for the tests."""

from __future__ import annotations

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import duckdb_rows, sorted_rows
from test_plans import _plan
from tidemark.catalog import JOBS
from tidemark.plans import shoppers
from tidemark.plans.reference_sql import reference_sql

DAY = 86_400


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    rng, lines = random.Random(3), []
    for user in (1, 2, 3):
        at = -2 * DAY
        for _ in range(150):
            at += rng.choice([0, 1, 600, 1799, 1800, 1801, 3 * 3600, DAY])
            lines.append(f"{user},{rng.randrange(6)},1,{rng.choice(['pv', 'PV', 'buy'])},{at}")
    lines += ["1,4,1,pv,9999999999999999", "4,4,1,Buy,9999999999999999"]  # times beyond the range of timestamps
    rng.shuffle(lines)
    arrived = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    folder = tmp_path_factory.mktemp("log")
    pq.write_table(pa.table({
        "log_offset": pa.array(range(len(lines)), pa.int64()), "line": lines,
        "arrived_at": pa.array([arrived + datetime.timedelta(seconds=i // 3) for i in range(len(lines))], pa.timestamp("us", "UTC")),
    }), folder / "behavior_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["user_sessions", "next_items", "recommended_items"])
def test_order_holds_across_slots_and_days(spark, log_dir, name):
    result = JOBS[name](spark, log_dir)
    assert sorted_rows(result.collect()) == sorted_rows(duckdb_rows(log_dir, f"SELECT {', '.join(result.columns)} FROM ({reference_sql(name)})"))


@pytest.mark.parametrize("heavy", [[1], [1, 2, 3, 4]])
@pytest.mark.parametrize("name", ["user_sessions", "next_items"])
def test_heavy_users_are_treated_like_others(spark, log_dir, monkeypatch, name, heavy):
    usual = sorted_rows(JOBS[name](spark, log_dir).collect())
    monkeypatch.setattr(shoppers, "heavy_keys", lambda *_: heavy)
    assert sorted_rows(JOBS[name](spark, log_dir).collect()) == usual


def test_next_views_are_found_in_one_pass_over_the_log(spark, log_dir):
    assert _plan(JOBS["next_items"](spark, log_dir)).count("FileScan parquet") == 1


def test_visits_take_one_shuffle_after_the_log_is_read(spark, log_dir):
    assert _plan(JOBS["user_sessions"](spark, log_dir)).count("Exchange") == 2


def test_lines_are_split_once(spark, log_dir):
    assert _plan(JOBS["read_behavior"](spark, log_dir)).count("split(") == 1


@pytest.mark.parametrize("name", ["user_sessions", "next_items"])
def test_log_is_read_at_most_twice(spark, log_dir, name):
    assert _plan(JOBS[name](spark, log_dir)).count("FileScan parquet") <= 2
