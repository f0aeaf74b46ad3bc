"""Stream forms agree with the batch jobs, across micro-batches and restarts."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from helpers import sorted_rows
from tidemark.plans import hot_items as hot
from tidemark.plans import words
from tidemark.plans import amounts
from tidemark.sources.behavior import events_from_lines, rejects_from_lines
from tidemark.streaming import jobs
from tidemark.streaming.hot_items import read_rankings, run_hot_items
from tidemark.streaming.ingest import IngestPaths, read_events, read_rejects, run_behavior_ingest, stream_events
from tidemark.streaming.sources import AMOUNT_LINES_SCHEMA, WORD_LINES_SCHEMA, stream_table

T0 = datetime.datetime(2026, 11, 23, tzinfo=datetime.timezone.utc)


_ARROW_TYPES = {"bigint": pa.int64(), "long": pa.int64(), "timestamp": pa.timestamp("us", tz="UTC"),
                "string": pa.string()}
_written = [0]


def _arrow_schema(schema):
    if isinstance(schema, str):
        pairs = [part.strip().split(" ") for part in schema.split(",")]
        return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in pairs])
    return pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields])


def _write_parts(spark, rows, schema, folder, cuts):
    """Write ``rows`` as one parquet file per slice, with rising modification times, so a file stream
    reads the slices in order."""
    os.makedirs(folder, exist_ok=True)
    arrow = _arrow_schema(schema)
    bounds = [0, *cuts, len(rows)]
    for i in range(len(bounds) - 1):
        part = rows[bounds[i]:bounds[i + 1]]
        table = pa.Table.from_pylist([dict(zip(arrow.names, r)) for r in part], schema=arrow)
        _written[0] += 1
        path = f"{folder}/part-{_written[0]:05d}.parquet"
        pq.write_table(table, path)
        stamp = 1_700_000_000 + _written[0] * 10
        os.utime(path, (stamp, stamp))


def _made_up_log(n=600, seed=5, late=True):
    # Made-up behaviour log: views and other actions, replayed copies, resends and a few malformed lines.
    rng = random.Random(seed)
    rows, offset, t = [], 0, T0
    for _ in range(n):
        t += datetime.timedelta(seconds=rng.randrange(1, 40))
        event = t - datetime.timedelta(seconds=rng.randrange(0, 5))
        if late and rng.random() < 0.05:
            event -= datetime.timedelta(minutes=rng.randrange(2, 30))
        action = rng.choice(["pv", "pv", "pv", "PV", "cart", "buy", "fav", " pv", ""])
        line = f"{rng.randrange(20)},{rng.choice([7, 7, 8, 9, 10, 11, 12])},{rng.randrange(3)},{action},{int(event.timestamp())}"
        if rng.random() < 0.03:
            line = rng.choice(["", "1,2,3", "a,b,c,pv,1", "1\t2\t3\tpv\t4"])
        rows.append((offset, t, line))
        if rng.random() < 0.05:
            rows.append((offset, t, line))          # replayed copy, same offset and time
        offset += 1
    return rows


def test_ingest_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    rows = _made_up_log()
    schema = "log_offset long, arrived_at timestamp, line string"
    source, paths = f"{root}/log", IngestPaths.under(f"{root}/out")
    # First run sees two files; a second run, after a third file lands, resumes; a third run finds nothing new.
    _write_parts(spark, rows[:400], schema, source, [150])
    run_behavior_ingest(spark, source, paths, max_files_per_trigger=1)
    _write_parts(spark, rows[400:], schema, source, [])
    run_behavior_ingest(spark, source, paths, max_files_per_trigger=1)
    run_behavior_ingest(spark, source, paths, max_files_per_trigger=1)
    raw = spark.createDataFrame(rows, schema)
    got = read_events(spark, paths)
    assert got.count() == got.select("log_offset").distinct().count()
    assert sorted_rows(got.collect()) == sorted_rows(events_from_lines(raw).collect())
    assert sorted_rows(read_rejects(spark, paths).collect()) == sorted_rows(rejects_from_lines(raw).collect())


def test_late_deliveries_are_kept_once(spark):
    root = tempfile.mkdtemp(prefix="late-")
    rows = _made_up_log(n=300)
    early = [(10_000 + o, t - datetime.timedelta(hours=3), line) for o, t, line in rows[:100]]
    schema, paths = "log_offset long, arrived_at timestamp, line string", IngestPaths.under(f"{root}/out")
    for part in (rows, early, early[:50] + rows[:50]):  # hours behind what came before; then copies of both
        _write_parts(spark, part, schema, f"{root}/log", [])
        run_behavior_ingest(spark, f"{root}/log", paths)
    want = events_from_lines(spark.createDataFrame(rows + early, schema))
    assert sorted_rows(read_events(spark, paths).collect()) == sorted_rows(want.collect())


def test_streaming_flagship_matches_batch_without_late_rows(spark):
    root = tempfile.mkdtemp(prefix="flagship-")
    rows = _made_up_log(n=800, seed=9, late=False)
    # A far-future sentinel closes every real window at the end of input.
    rows.append((10**6, T0 + datetime.timedelta(days=3), f"1,1,1,cart,{int((T0 + datetime.timedelta(days=3)).timestamp())}"))
    schema = "log_offset long, arrived_at timestamp, line string"
    paths = IngestPaths.under(f"{root}/ingest")
    # As deployed: each new log file is ingested, then the ranking stream takes that whole ingest
    # batch; both restart from their checkpoints every time.
    bounds = [0, 200, 400, 600, len(rows)]
    for lo, hi in zip(bounds, bounds[1:]):
        _write_parts(spark, rows[lo:hi], schema, f"{root}/log", [])
        run_behavior_ingest(spark, f"{root}/log", paths)
        run_hot_items(spark, paths, f"{root}/rankings", f"{root}/_ck_rank")
    streamed = sorted_rows(read_rankings(spark, f"{root}/rankings").collect())
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/tables/behavior_lines.parquet")
    cutoff = int((T0 + datetime.timedelta(days=2)).timestamp() * 1000)
    batch = sorted_rows(r for r in hot.hot_items(spark, f"{root}/tables").collect() if r.window_end_ms < cutoff)
    assert streamed == batch and len(batch) > 50


def test_stateful_word_and_amount_streams(spark):
    root = tempfile.mkdtemp(prefix="stateful-")
    rng = random.Random(2)
    vocab = ["a", "b", "b", "c", "", "d\te", "a"]
    # Made-up word lines and keyed amount lines.
    word_rows = [(i, T0 + datetime.timedelta(seconds=i), " ".join(rng.choice(vocab) for _ in range(rng.randrange(0, 6))))
                 for i in range(300)]
    amount_rows = [(i, T0 + datetime.timedelta(seconds=i),
                    rng.choice([f"k{rng.randrange(4)},{rng.randrange(-5, 50)}", "k1,x", "k2", f"K1,{2**31 - 1}"]))
                   for i in range(300)]
    _write_parts(spark, word_rows, WORD_LINES_SCHEMA, f"{root}/words", [90, 180])
    _write_parts(spark, amount_rows, AMOUNT_LINES_SCHEMA, f"{root}/amounts", [77, 150, 220])
    spark.createDataFrame(word_rows, WORD_LINES_SCHEMA).write.parquet(f"{root}/tables/word_lines.parquet")
    spark.createDataFrame(amount_rows, AMOUNT_LINES_SCHEMA).write.parquet(f"{root}/tables/keyed_amount_lines.parquet")

    cases = [
        (jobs.running_word_count_stream, "words", WORD_LINES_SCHEMA, words.running_word_count),
        (jobs.count_window_words_stream, "words", WORD_LINES_SCHEMA, words.count_window_words),
        (jobs.running_amount_totals_stream, "amounts", AMOUNT_LINES_SCHEMA, amounts.running_amount_totals),
        (jobs.count_window_amounts_stream, "amounts", AMOUNT_LINES_SCHEMA, amounts.count_window_amounts),
    ]
    for stream_fn, folder, schema, batch_fn in cases:
        name = stream_fn.__name__
        lines = stream_table(spark, f"{root}/{folder}", schema, max_files_per_trigger=1)
        jobs.run_to_table(stream_fn(lines), f"{root}/out/{name}", f"{root}/ck/{name}")
        got = sorted_rows(spark.read.parquet(f"{root}/out/{name}").collect())
        want = sorted_rows(batch_fn(spark, f"{root}/tables").collect())
        assert got == want, name


def test_keyed_tables_and_live_lookup(spark):
    from pyspark.sql import functions as F

    from tidemark.plans import behavior
    from tidemark.streaming.merged_tables import MergedTable, start_merging
    from tidemark.streaming.lookup import start_named_events

    root = tempfile.mkdtemp(prefix="keyed-")
    rows = _made_up_log(n=500, seed=21)
    schema = "log_offset long, arrived_at timestamp, line string"
    paths = IngestPaths.under(f"{root}/ingest")
    dim_path = f"{root}/dim"
    views = MergedTable(f"{root}/views", ("item_id",), jobs.ITEM_VIEW_TOTALS)
    latest = MergedTable(f"{root}/latest", ("user_id",), jobs.USER_LATEST_EVENT)
    # Made-up dimension versions: 'cart' gets a new name between runs.
    versions = [[("pv", "view", 1), ("cart", "basket", 1)], [("pv", "view", 1), ("cart", "basket", 1), ("cart", "cart", 2)]]
    bounds = [0, 250, len(rows)]
    for run, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        _write_parts(spark, rows[lo:hi], schema, f"{root}/log", [])
        run_behavior_ingest(spark, f"{root}/log", paths)
        spark.createDataFrame(versions[run], "action string, action_name string, version int") \
            .write.mode("overwrite").parquet(dim_path)
        for table, shape in ((views, jobs.item_view_rows), (latest, jobs.latest_event_rows)):
            start_merging(stream_events(spark, paths), table, f"{table.path}-ck", trigger={"availableNow": True},
                          shape=shape).awaitTermination()
        events = stream_events(spark, paths)
        start_named_events(events, lambda s: s.read.parquet(dim_path), f"{root}/named", f"{root}/ck/named",
                           trigger={"availableNow": True}).awaitTermination()

    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/tables/behavior_lines.parquet")
    tables = f"{root}/tables"
    assert sorted_rows(views.read(spark).collect()) == \
        sorted_rows(behavior.item_view_totals(spark, tables).collect())
    assert sorted_rows(jobs.flatten_latest_event(latest.read(spark)).collect()) == \
        sorted_rows(behavior.user_latest_event(spark, tables).collect())
    named = spark.read.parquet(f"{root}/named")
    assert named.count() == behavior.read_behavior(spark, tables).count()
    carts = named.where(F.col("action") == "cart").groupBy("batch_id").agg(
        F.collect_set("action_name").alias("names")).collect()
    assert sorted(tuple(r.names) for r in carts) == [("basket",), ("cart",)]


def test_wall_clock_totals_law(spark, small_dir):
    from pyspark.sql import functions as F

    from tidemark.sources.amounts import keyed_amounts
    from tidemark.streaming.runs import wall_clock_totals

    totals = wall_clock_totals(spark, small_dir)
    amounts_sum = keyed_amounts(spark, small_dir).agg(F.sum("amount")).first()[0]
    assert totals.agg(F.sum("total")).first()[0] == 5 * amounts_sum
    assert totals.where(F.col("emit_second") != F.unix_seconds("window_end") - 1).count() == 0


def test_clock_windows_close_without_new_input(spark):
    root = tempfile.mkdtemp(prefix="clock-")
    # Made-up amounts in one file; nothing follows it.
    _write_parts(spark, [(i, T0, f"k{i % 3},{i}") for i in range(30)], AMOUNT_LINES_SCHEMA, f"{root}/feed", [])
    query = (jobs.clock_totals_stream(stream_table(spark, f"{root}/feed", AMOUNT_LINES_SCHEMA), "2 seconds", "1 second")
             .writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/ck")
             .trigger(processingTime="1 second").start())
    jobs.stop_when_closed(query, span_seconds=2)
    rows = spark.read.parquet(f"{root}/out").collect()
    assert len(rows) == len({(r.window_start, r.account_key) for r in rows}) == 6
    assert sum(r.total for r in rows) == 2 * sum(range(30))
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 4  # the ticks' own windows


def test_event_time_window_streams_match_batch(spark):
    from tidemark.plans import behavior
    from tidemark.streaming.sources import AMOUNT_LINES_SCHEMA as TIMED_SCHEMA

    root = tempfile.mkdtemp(prefix="windows-")
    rng = random.Random(8)
    # Made-up word lines and timed amount lines in time order, then a far-future sentinel that closes
    # every real window.
    word_rows = [(i, T0 + datetime.timedelta(seconds=7 * i), " ".join(rng.choice(["x", "y", "Y", "z,"])
                                                                        for _ in range(rng.randrange(1, 5))))
                 for i in range(200)]
    word_rows.append((10**6, T0 + datetime.timedelta(days=2), "sentinel"))
    timed_rows, t = [], int(T0.timestamp() * 1000)
    for i in range(300):
        t += rng.randrange(0, 1500)
        timed_rows.append((i, T0 + datetime.timedelta(milliseconds=i), f"{t},k{rng.randrange(3)},{rng.randrange(100)}"))
    timed_rows.append((10**6, T0 + datetime.timedelta(days=2), f"{t + 86_400_000},k0,0"))
    _write_parts(spark, word_rows, WORD_LINES_SCHEMA, f"{root}/words", [60, 120])
    _write_parts(spark, timed_rows, TIMED_SCHEMA, f"{root}/timed", [100, 200])
    spark.createDataFrame(word_rows, WORD_LINES_SCHEMA).write.parquet(f"{root}/tables/word_lines.parquet")
    spark.createDataFrame(timed_rows, TIMED_SCHEMA).write.parquet(f"{root}/tables/timed_amount_lines.parquet")
    cutoff = T0 + datetime.timedelta(days=1)

    cases = [
        (jobs.windowed_word_count_stream, "words", WORD_LINES_SCHEMA, words.windowed_word_count, "window_start"),
        (jobs.event_time_totals_stream, "timed", TIMED_SCHEMA, amounts.event_time_totals, "window_start"),
        (jobs.sliding_amount_totals_stream, "timed", TIMED_SCHEMA, amounts.sliding_amount_totals, "window_end"),
    ]
    for stream_fn, folder, schema, batch_fn, time_col in cases:
        name = stream_fn.__name__
        lines = stream_table(spark, f"{root}/{folder}", schema, max_files_per_trigger=1)
        jobs.run_to_table(stream_fn(lines), f"{root}/out/{name}", f"{root}/ck/{name}")
        got = sorted_rows(spark.read.parquet(f"{root}/out/{name}").collect())
        want = sorted_rows(r for r in batch_fn(spark, f"{root}/tables").collect()
                           if r[time_col].replace(tzinfo=datetime.timezone.utc) < cutoff)
        assert got == want and len(want) > 10, name

    # Milestones over the ingested events, run after each ingest as deployed.
    log_rows = _made_up_log(n=400, seed=31)
    schema = "log_offset long, arrived_at timestamp, line string"
    paths = IngestPaths.under(f"{root}/ingest")
    for lo, hi in ((0, 150), (150, len(log_rows))):
        _write_parts(spark, log_rows[lo:hi], schema, f"{root}/log", [])
        run_behavior_ingest(spark, f"{root}/log", paths)
        events = stream_events(spark, paths)
        jobs.run_to_table(jobs.view_milestones_stream(events, every=5), f"{root}/out/milestones", f"{root}/ck/ms")
    spark.createDataFrame(log_rows, schema).coalesce(1).write.parquet(f"{root}/tables/behavior_lines.parquet")
    got = sorted_rows(spark.read.parquet(f"{root}/out/milestones").collect())
    want = sorted_rows(behavior.view_milestones(spark, f"{root}/tables", every=5).collect())
    assert got == want and len(want) > 5


def test_hot_items_stream_run(spark, small_dir):
    from pyspark.sql import functions as F

    from tidemark.plans.hot_items import hot_items_all_views
    from tidemark.sources.behavior import behavior_events
    from tidemark.streaming.runs import hot_items_stream

    streamed = sorted_rows(hot_items_stream(spark, small_dir).collect())
    # One micro-batch sees the whole table, so every view counts; windows the final watermark
    # (latest event time minus one minute) has not passed stay open.
    latest_ms = behavior_events(spark, small_dir).agg(F.max(F.unix_millis("event_time"))).first()[0]
    closed = sorted_rows(r for r in hot_items_all_views(spark, small_dir).collect()
                         if r.window_end_ms <= latest_ms - 60_000)
    assert streamed == closed and streamed


def test_console_and_text_sinks(spark):
    from pyspark.sql import functions as F

    from tidemark.streaming.sinks import start_console, start_text_lines

    root = tempfile.mkdtemp(prefix="sinks-")
    # Made-up word lines.
    _write_parts(spark, [(i, _at_sec(i), f"w{i % 3}") for i in range(9)], WORD_LINES_SCHEMA, f"{root}/words", [4])
    lines = stream_table(spark, f"{root}/words", WORD_LINES_SCHEMA, max_files_per_trigger=1)
    start_console(lines.select("line_id", "line"), one_writer=True, trigger={"availableNow": True},
                  checkpoint=f"{root}/ck/console").awaitTermination()
    report = lines.select(F.concat(F.lit("line="), F.col("line")).alias("value"))
    start_text_lines(report, "value", f"{root}/text", f"{root}/ck/text",
                     trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.value for r in spark.read.text(f"{root}/text").collect()) == sorted(f"line=w{i % 3}" for i in range(9))


def _at_sec(i):
    return T0 + datetime.timedelta(seconds=i)


def test_keyed_state_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    rng = random.Random(17)
    # Made-up keyed amount lines, delivered in three parts with a stop and restart after each.
    rows = [(i, T0 + datetime.timedelta(seconds=i), f"k{rng.randrange(3)},{rng.randrange(-9, 99)}") for i in range(240)]
    spark.createDataFrame(rows, AMOUNT_LINES_SCHEMA).write.parquet(f"{root}/tables/keyed_amount_lines.parquet")
    for lo, hi in ((0, 70), (70, 160), (160, 240)):
        _write_parts(spark, rows[lo:hi], AMOUNT_LINES_SCHEMA, f"{root}/feed", [])
        for fn in (jobs.count_window_amounts_stream, jobs.running_amount_totals_stream):
            lines = stream_table(spark, f"{root}/feed", AMOUNT_LINES_SCHEMA)
            jobs.run_to_table(fn(lines), f"{root}/out/{fn.__name__}", f"{root}/ck/{fn.__name__}")
    for fn, batch_fn in ((jobs.count_window_amounts_stream, amounts.count_window_amounts),
                         (jobs.running_amount_totals_stream, amounts.running_amount_totals)):
        got = sorted_rows(spark.read.parquet(f"{root}/out/{fn.__name__}").collect())
        assert got == sorted_rows(batch_fn(spark, f"{root}/tables").collect()), fn.__name__
