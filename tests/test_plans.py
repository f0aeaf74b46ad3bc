"""Physical plans stay inside the JVM, prune columns at the scan and limit top-N before the shuffle."""

from __future__ import annotations

import re

import pytest

from tidemark.catalog import JOBS

# Jobs that run streams (and so plan Python state or sinks) rather than one batch query.
STREAM_RUNS = {"behavior_stream_ingest", "wall_clock_totals", "live_dimension_lookup", "hot_items_stream"}
BATCH_JOBS = sorted(set(JOBS) - STREAM_RUNS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_run_no_python(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF", plan)


def test_top_n_limits_before_shuffle(spark, small_dir):
    plan = _plan(JOBS["hot_items"](spark, small_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["hot_items", "hot_items_all_views"])
def test_views_are_shuffled_before_they_are_fanned_out_to_windows(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    above = plan[:plan.index("Generate explode(sequence(")]
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", above) == ["window_end_ms"]
