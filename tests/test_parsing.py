"""Line parsing of the behaviour log and the amount feeds, on small made-up rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.functions.numbers import strict_integer
from tidemark.sources.amounts import parse_keyed, parse_timed
from tidemark.sources.behavior import events_from_lines, rejects_from_lines

UTC = datetime.timezone.utc
T0 = datetime.datetime(2026, 11, 23, tzinfo=UTC)


@pytest.mark.parametrize("text,bits,expected", [
    ("12", 64, 12), (" 12\t", 64, 12), ("+12", 64, 12), ("-12", 64, -12), ("12\r", 64, 12),
    ("00012", 64, 12), ("12.0", 64, None), ("1e3", 64, None), ("1 2", 64, None), ("", 64, None),
    ("+", 64, None), ("null", 64, None), ("\x0112", 64, None), (" 12", 64, None),
    ("9223372036854775807", 64, 9223372036854775807), ("9223372036854775808", 64, None),
    ("2147483647", 32, 2147483647), ("2147483648", 32, None), ("-2147483648", 32, -2147483648),
])
def test_strict_integer(spark, text, bits, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(strict_integer("v", bits)).first()[0] == expected


def _log(spark, lines):
    rows = [(offset, T0 + datetime.timedelta(seconds=offset), line) for offset, line in lines]
    return spark.createDataFrame(rows, "log_offset long, arrived_at timestamp, line string")


def test_behavior_validity_and_copies(spark):
    # Made-up log lines covering each kind of dirt.
    lines = [
        (0, "1,10,100,pv,1795392000"),
        (0, "1,10,100,pv,1795392000"),               # replayed copy: same offset
        (1, "1,10,100,pv,1795392000"),               # resend: same text, new offset
        (2, "2,11,101,PV,1795392001\r"),             # trailing carriage return
        (3, "3, 12,102,buy,1795392002"),             # space after the first comma
        (4, "4,13,103, pv ,1795392003,web,x"),       # extra fields, action kept verbatim
        (5, "5,14,104,,1795392004"),                 # empty action
        (6, ""),                                     # empty line
        (7, "6,15,105,pv"),                          # four fields
        (8, "user_id,item_id,category_id,behavior,timestamp"),
        (9, "7,16,106,pv,1795392005.5"),             # fractional time
        (10, "null,16,106,pv,1795392005"),
        (11, "7\t16\t106\tpv\t1795392005"),          # tab separated
        (12, "8,17,12345678901234567890,pv,1795392006"),  # 20-digit category
    ]
    raw = _log(spark, lines)
    events = {r.log_offset: r for r in events_from_lines(raw).collect()}
    rejects = {r.log_offset: r.reason for r in rejects_from_lines(raw).collect()}
    assert sorted(events) == [0, 1, 2, 3, 4, 5]
    assert events[2].action == "PV" and events[3].item_id == 12
    assert events[4].action == " pv " and events[5].action == ""
    assert events[0].event_time.timestamp() == 1795392000
    assert rejects == {6: "too_few_fields", 7: "too_few_fields", 8: "bad_number", 9: "bad_number",
                       10: "bad_number", 11: "too_few_fields", 12: "bad_number"}
    # Every distinct offset lands on exactly one side.
    assert set(events).isdisjoint(rejects) and len(events) + len(rejects) == 13


def test_reject_keeps_line_verbatim(spark):
    raw = _log(spark, [(0, "1,2,3\r")])
    assert rejects_from_lines(raw).first().line == "1,2,3\r"


def test_keyed_and_timed_feeds(spark):
    keyed = spark.createDataFrame([(i, line) for i, line in enumerate([
        "acct-1,5", "ACCT-1,7", " acct-1,-3", "acct-1", "", "acct-1,x", "acct-1,-", "acct-1,12.0", "acct-1,+12",
        "acct-1,2147483648", "acct-1, 9", "acct-1,4,extra", ",6"])], "line_id long, line string")
    got = {r.line_id: (r.account_key, r.amount, r.reason) for r in parse_keyed(keyed).collect()}
    assert got[0] == ("acct-1", 5, None) and got[1] == ("ACCT-1", 7, None) and got[2] == (" acct-1", -3, None)
    assert got[3][2] == "too_few_fields" and got[4][2] == "too_few_fields"
    assert [got[i][2] for i in (5, 6, 7, 9)] == ["bad_number"] * 4
    assert got[8][1] == 12 and got[10][1] == 9 and got[11][1] == 4 and got[12] == ("", 6, None)

    timed = spark.createDataFrame([(i, line) for i, line in enumerate([
        "1795392000123,acct-1,5", "1795392000,acct-1,5", "2026-11-23 00:00:00,acct-1,5", "1795392000123,acct-1",
        "1795392000123, acct-1,5,x", "17953920001.5,acct-1,5"])], "line_id long, line string")
    got = {r.line_id: r for r in parse_timed(timed).collect()}
    assert got[0].reason is None and got[0].event_time.timestamp() == 1795392000.123
    assert got[1].reason is None and got[1].event_time.year == 1970
    assert got[2].reason == "bad_number" and got[3].reason == "too_few_fields"
    assert got[4].account_key == " acct-1" and got[4].reason is None
    assert got[5].reason == "bad_number"
    assert parse_timed(timed).where(F.col("reason").isNull()).count() == 3


def test_word_count_from_text_files(spark, scratch_dir):
    from tidemark.plans.words import word_count_files

    path = f"{scratch_dir}/lines.txt"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("a  b\n\nb\ta\r\n   \n")
    got = {r.word: r["count"] for r in word_count_files(spark, path).collect()}
    assert got == {"a": 2, "": 2, "b": 2}


def test_report_lines_format(spark, scratch_dir):
    from tidemark.plans.hot_items import report_lines, write_report

    report = spark.createDataFrame([(1795392300000, 1795392300001, "(7,4,1795392300000)|(3,4,1795392300000)|")],
                                   "window_end_ms long, fire_ms long, report string")
    assert report_lines(report).first().value == "curTime=1795392300001:(7,4,1795392300000)|(3,4,1795392300000)|"
    write_report(report, f"{scratch_dir}/report")
    assert spark.read.text(f"{scratch_dir}/report").count() == 1


def test_write_behavior_tables(spark, scratch_dir):
    from tidemark.plans.behavior import write_behavior_tables

    base = f"{scratch_dir}/behavior-tables"
    # Made-up log: a valid record, its replayed copy, and a malformed line.
    _log(spark, [(0, "1,2,3,pv,100"), (0, "1,2,3,pv,100"), (1, "bad")]).write.mode("overwrite").parquet(
        f"{base}/behavior_lines.parquet")
    write_behavior_tables(spark, base, f"{base}/events", f"{base}/rejects")
    assert [r.log_offset for r in spark.read.parquet(f"{base}/events").collect()] == [0]
    assert [(r.log_offset, r.reason) for r in spark.read.parquet(f"{base}/rejects").collect()] == [(1, "too_few_fields")]
