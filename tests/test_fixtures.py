"""Hand-computed cases run through the jobs over tiny made-up tables."""

from __future__ import annotations

import datetime
import tempfile

from tidemark.plans import amounts, behavior, hot_items, words

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
LOG_SCHEMA = "log_offset long, arrived_at timestamp, line string"
LINE_SCHEMA = "line_id long, arrived_at timestamp, line string"


def _tables(spark, **tables):
    base = tempfile.mkdtemp(prefix="fixture-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def _at(seconds: float) -> datetime.datetime:
    return EPOCH + datetime.timedelta(seconds=seconds)


def test_word_jobs(spark):
    lines = ["red red fox", "a fox runs", "one more fox"]
    base = _tables(spark, word_lines=([(i, _at(i), s) for i, s in enumerate(lines)], "line_id long, sent_at timestamp, line string"))
    counts = {r.word: r["count"] for r in words.word_count(spark, base).collect()}
    assert counts == {"fox": 3, "red": 2, "a": 1, "runs": 1, "one": 1, "more": 1}
    running = words.running_word_count(spark, base).collect()
    assert len(running) == 9
    assert sorted(r.running_count for r in running if r.word == "fox") == [1, 2, 3]
    assert words.count_window_words(spark, base).count() == 0

    repeated = _tables(spark, word_lines=([(i, _at(i), lines[i % 3]) for i in range(12)],
                                          "line_id long, sent_at timestamp, line string"))
    got = sorted((r.word, r.window_no, r.total) for r in words.count_window_words(spark, repeated).collect())
    assert got == [("fox", 1, 5), ("fox", 2, 5), ("red", 1, 5)]


def test_keyed_amount_jobs(spark):
    base = _tables(spark, keyed_amount_lines=([(0, _at(10.2), "a,2"), (1, _at(12.5), "a,3"), (2, _at(20), "b,2147483647"),
                                               (3, _at(21), "b,1"), (4, _at(22), "c,1,extra")], LINE_SCHEMA))
    windows = {int(r.window_end.timestamp()): r.total for r in amounts.recent_totals(spark, base).collect()
               if r.account_key == "a"}
    assert windows == {11: 2, 12: 2, 13: 5, 14: 5, 15: 5, 16: 3, 17: 3}
    totals = {r.account_key: r.total for r in amounts.keyed_amount_totals(spark, base).collect()}
    assert totals == {"a": 5, "b": 2147483648, "c": 1}


def test_event_time_tumbling_sums(spark):
    rows = [(i, _at(100 + i), f"{s * 1000},k,1") for i, s in enumerate([0, 1, 2, 7, 8, 14])]
    base = _tables(spark, timed_amount_lines=(rows, LINE_SCHEMA))
    got = {int(r.window_start.timestamp()): r.total for r in amounts.event_time_totals(spark, base).collect()}
    assert got == {0: 3, 5: 2, 10: 1}


def test_sliding_view_counts(spark):
    times = [100, 200, 300, 400, 500, 700, 800, 900, 1000]
    log = [(i, _at(t + 1), f"{i},42,7,pv,{t}") for i, t in enumerate(times)]
    base = _tables(spark, behavior_lines=(log, LOG_SCHEMA))
    views = {r.window_end_ms // 1000: r.views for r in hot_items.item_window_views(spark, base).collect()}
    expected = {300: 2, 600: 5, 900: 7, **{e: 9 for e in range(1200, 3601, 300)}, 3900: 7, 4200: 4, 4500: 2}
    assert views == expected and sum(views.values()) == 108


def test_ranking_ties_and_case(spark):
    counts = {1: 4, 2: 4, 3: 3, 4: 2, 5: 1, 6: 1, 7: 1}
    log, offset = [], 0
    for item, n in counts.items():
        for _ in range(n):
            log.append((offset, _at(1000 + offset), f"{offset},{item},1,{['pv', 'PV', 'Pv'][offset % 3]},{1000 + offset}"))
            offset += 1
    log.append((offset, _at(1000 + offset), f"9,7,1,buy,{1000 + offset}"))   # a purchase is not a view
    base = _tables(spark, behavior_lines=(log, LOG_SCHEMA))
    ranked = [r for r in hot_items.hot_items(spark, base).collect() if r.window_end_ms == 3600 * 1000]
    assert [(r.rnk, r.item_id, r.views) for r in sorted(ranked, key=lambda r: r.rnk)] == [
        (1, 1, 4), (2, 2, 4), (3, 3, 3), (4, 4, 2), (5, 5, 1)]


def test_integer_sets_cross_buckets(spark):
    ids = ["0", "1", "1", "-1", "32768", "32769", "2147483647", "-2147483648", "null"]
    log = [(i, _at(50 + i), f"{u},1,1,pv,{86400 * 3 + i}") for i, u in enumerate(ids)]
    base = _tables(spark, behavior_lines=(log, LOG_SCHEMA))
    assert [(r.day.isoformat(), r.users, r.events) for r in behavior.daily_distinct_users(spark, base).collect()] == [
        ("1970-01-04", 7, 8)]
    growth = sorted((r.checkpoint, r.users) for r in behavior.distinct_user_growth(spark, base).collect())
    assert growth == [(1, 2), (2, 2), (4, 4)]


def test_recent_items_cache(spark):
    writes = ["a=1", "b=2", "b=3", "c=4", "d=5", "b=3", "a=1"]
    item = {"a": 1, "b": 2, "c": 3, "d": 4}
    log = [(i, _at(10 + i), f"1,{item[w[0]]},1,v{w[2]},{100 + i}") for i, w in enumerate(writes)]
    base = _tables(spark, behavior_lines=(log, LOG_SCHEMA))
    got = sorted((r.rnk, r.item_id, r.last_action) for r in behavior.recent_items_per_user(spark, base).collect())
    assert got == [(1, 1, "v1"), (2, 2, "v3"), (3, 4, "v5")]
