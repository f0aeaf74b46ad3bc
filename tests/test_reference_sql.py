"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from helpers import duckdb_rows, sorted_rows
from tidemark.catalog import JOBS
from tidemark.plans.reference_sql import available, reference_sql

WITH_SQL = [name for name in available() if name in JOBS]


def test_every_sql_names_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, medium_dir, name):
    result = JOBS[name](spark, medium_dir)
    got = sorted_rows(result.collect())
    want = sorted_rows(duckdb_rows(medium_dir, reference_sql(name)))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", ["hot_items", "running_word_count", "totals_with_watermark", "view_milestones"])
def test_result_does_not_depend_on_partitioning(spark, small_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted_rows(JOBS[name](spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted_rows(JOBS[name](spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
