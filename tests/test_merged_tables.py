"""Merged tables, carried scans and replaced windows across batches and restarts; all rows are made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import sorted_rows
from test_streaming import T0, _made_up_log, _write_parts
from tidemark.operators.ranking import top_n_per_group
from tidemark.plans import amounts, published
from tidemark.sources.amounts import parse_keyed
from tidemark.streaming.address_book import book_table, flatten_book, start_address_book
from tidemark.streaming.carried_scans import read_results, start_count_windows, start_running_totals
from tidemark.streaming.merged_tables import MergedTable
from tidemark.streaming.sources import ADDRESSES_SCHEMA, AMOUNT_LINES_SCHEMA, stream_table
from tidemark.streaming.unusual_amounts import _far_outside, read_alerts, start_alerts

ONCE = {"availableNow": True}


def test_table_merges_batches_and_reads_only_recent_ones(spark):
    rng = random.Random(4)
    table = MergedTable(f"{tempfile.mkdtemp(prefix='merged-')}/t", ("k",), {"n": "sum", "last": "max"}, slots=3)
    want = {}
    for batch in range(8):
        rows = [(rng.randrange(30), 1, rng.randrange(1000)) for _ in range(0 if batch == 5 else 40)]
        for k, n, last in rows:
            have = want.get(k, (0, -1))
            want[k] = (have[0] + n, max(have[1], last))
        frame = spark.createDataFrame(rows, "k int, n long, last int")
        table.upsert(frame, batch)
        table.upsert(frame, batch)  # the same batch again, as after a restart
        read = MergedTable(table.path, ("k",), table.merge, slots=3).read(spark)
        assert {r.k: (r.n, r["last"]) for r in read.collect()} == want
        used = {f.split("_tm_batch=")[1].split("/")[0] for f in read.inputFiles()}
        assert used <= {str(b) for b in range(batch - 2, batch + 1)}
    with pytest.raises(ValueError):
        table.upsert(frame, 9)


def test_hot_keys_are_scanned_across_restarts(spark):
    root, rng = tempfile.mkdtemp(prefix="carried-"), random.Random(6)
    # One key holds more than half of the lines.
    rows = [(i, T0, f"{rng.choice(['hot', 'hot', 'hot', 'a', 'b'])},{rng.randrange(-9, 99)}") for i in range(900)]
    rows[7] = (7, T0, "hot,x")
    spark.createDataFrame(rows, AMOUNT_LINES_SCHEMA).write.parquet(f"{root}/tables/keyed_amount_lines.parquet")
    for low, high in ((0, 303), (303, 304), (304, 900)):
        _write_parts(spark, rows[low:high], AMOUNT_LINES_SCHEMA, f"{root}/feed", [])
        lines = parse_keyed(stream_table(spark, f"{root}/feed", AMOUNT_LINES_SCHEMA)).where("reason is null").select(
            "line_id", "account_key", "amount")
        args = (lines, ["account_key"], ["line_id"], F.col("amount"))
        start_running_totals(*args, "running_total", f"{root}/running", trigger=ONCE).awaitTermination()
        start_count_windows(*args, 5, f"{root}/windows", trigger=ONCE).awaitTermination()
    assert sorted_rows(read_results(spark, f"{root}/running").collect()) == sorted_rows(
        amounts.running_amount_totals(spark, f"{root}/tables").collect())
    assert sorted_rows(read_results(spark, f"{root}/windows").collect()) == sorted_rows(
        amounts.count_window_amounts(spark, f"{root}/tables").collect())


def test_corrections_replace_only_changed_windows(spark):
    root = tempfile.mkdtemp(prefix="published-")
    old = spark.createDataFrame([(w, r, 10 * r, 9 - r) for w in (1, 2, 3) for r in (1, 2)],
                                "window_end_ms long, rnk int, item_id long, views long")
    new = spark.createDataFrame([(1, 1, 10, 8), (1, 2, 20, 7), (2, 1, 10, 9), (2, 2, 20, 7), (2, 3, 5, 1), (3, 1, 10, 8), (3, 2, 20, 7),
                                 (4, 1, 6, 1)], old.schema)
    published.publish_windows(old, f"{root}/t")
    files = lambda w: sorted((f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{root}/t/window_end_ms={w}/*.parquet"))
    before = {w: files(w) for w in (1, 2, 3)}
    changes = published.correct_published(spark, f"{root}/t", new, f"{root}/log")
    assert sorted_rows(changes.collect()) == sorted_rows([(2, 1, 10, 8, 10, 9), (2, 3, None, None, 5, 1), (4, 1, None, None, 6, 1)])
    assert sorted_rows(published.read_published(spark, f"{root}/t").collect()) == sorted_rows(new.collect())
    assert files(1) == before[1] and files(3) == before[3] and files(2) != before[2]
    assert published.correct_published(spark, f"{root}/t", new, f"{root}/log2").count() == 0


def test_windows_are_written_by_several_tasks(spark):
    counts = spark.range(40).selectExpr("id as window_end_ms", "id as item_id", "id + 1 as views")
    ranked = top_n_per_group(counts, ["window_end_ms"], [F.col("views").desc()], 5)
    path = f"{tempfile.mkdtemp(prefix='published-')}/t"
    published.publish_windows(ranked.select("window_end_ms", "rnk", "item_id", "views"), path)
    files = glob.glob(f"{path}/window_end_ms=*/*.parquet")
    assert len(files) == 40 and len({os.path.basename(f).split("-")[1] for f in files}) > 1


def test_amounts_are_judged_by_all_earlier_ones_across_restarts(spark):
    root, rng = tempfile.mkdtemp(prefix="alerts-"), random.Random(8)
    value = {"hot": lambda: rng.choice([1, 2, 3, 9, 2147483647 if rng.random() < 0.02 else 4]), "same": lambda: 7, "few": lambda: 5}
    keys = [rng.choice(["hot", "hot", "hot", "same"]) for _ in range(700)]
    rows = [(i, T0, f"{k},{value[k]()}") for i, k in enumerate(keys)] + [
        (700, T0, "same,8"), (701, T0, "same,7"), (702, T0, "few,5"), (703, T0, "few,999"), (704, T0, "hot,-2147483648")]
    for low, high in ((0, 20), (20, 21), (21, 500), (500, 705)):
        _write_parts(spark, rows[low:high], AMOUNT_LINES_SCHEMA, f"{root}/feed", [])
        lines = parse_keyed(stream_table(spark, f"{root}/feed", AMOUNT_LINES_SCHEMA)).where("reason is null")
        start_alerts(lines.select("line_id", "account_key", "amount"), f"{root}/out", trigger=ONCE).awaitTermination()
    shown, want = {}, []
    for line_id, _, line in rows:
        key, amount = line.split(",")[0], int(line.split(",")[1])
        seen = shown.setdefault(key, [])
        n, total = len(seen), sum(seen)
        if n >= 30 and (n * amount - total) ** 2 > 9 * (n * sum(a * a for a in seen) - total ** 2):
            want.append((line_id, key, amount, n, total / n))
        seen.append(amount)
    assert {700, 704} <= {w[0] for w in want}
    assert sorted_rows(read_alerts(spark, f"{root}/out").collect()) == sorted_rows(want)


def test_three_deviations_are_exact_for_very_long_histories(spark):
    cases = []
    for n in (30, 10**9 + 7, 10**17):
        # Half of the history is -d and half d (one more 0 if n is odd), so three deviations are about 3 d.
        half, d = n // 2, 10**8
        for amount in (3 * d - 1, 3 * d, 3 * d + 1, -3 * d, -3 * d - 1):
            cases.append((n, amount, 2 * half * d * d, n * n * amount**2 > 9 * n * 2 * half * d * d))
    frame = spark.createDataFrame([(n, a, str(q), w) for n, a, q, w in cases], "n long, amount int, q string, want boolean")
    far = _far_outside(F.col("amount"), F.col("n"), F.lit(0).cast("decimal(38,0)"), F.col("q").cast("decimal(38,0)"))
    assert [r for r in frame.select("*", far.alias("got")).collect() if r.got != r.want] == []


def test_address_book_asks_until_a_text_succeeds(spark):
    root = tempfile.mkdtemp(prefix="book-")
    # Made-up submissions; requests 2, 3, 5 and 8 succeed.
    texts = ["a", "a", "a", "b", "b ", "b", None, "", "a", "b"]
    rows = [(i + 1, text, T0) for i, text in enumerate(texts)]
    asked = f"{root}/asked"

    def lookup(requests):
        requests.write.mode("append").parquet(asked)
        return requests.select("address_id", F.col("address_id").isin(2, 3, 5, 8).alias("ok"), F.concat(F.lit("t"), "address_id").alias("title"),
                               F.lit(1.5).alias("lng"), F.lit(2.5).alias("lat"))

    table = book_table(f"{root}/book")
    for low, high in ((0, 4), (4, 7), (7, 10)):
        _write_parts(spark, rows[low:high], ADDRESSES_SCHEMA, f"{root}/feed", [])
        start_address_book(stream_table(spark, f"{root}/feed", ADDRESSES_SCHEMA), table, f"{root}/checkpoint", lookup,
                           trigger=ONCE).awaitTermination()
    assert sorted_rows(flatten_book(table.read(spark)).collect()) == sorted_rows([
        ("a", True, 2, "t2", 1.5, 2.5, 2, 2), ("b", False, None, "", 0.0, 0.0, 3, 0), ("b ", True, 5, "t5", 1.5, 2.5, 1, 0),
        ("", True, 8, "t8", 1.5, 2.5, 1, 0)])
    assert 9 not in {r.address_id for r in spark.read.parquet(asked).collect()}
