"""Hot items: the top 5 items by views in each one-hour window sliding every
5 minutes, with a one-minute watermark -- and the jobs around it.

The lateness rule is that of an event-time stream run over the behaviour log in
arrival order: a view is dropped from window ``e`` once a valid record of any
action that arrived before it carries an event time at least ``e`` plus the
delay.  Every action advances the watermark, so the scan runs over all valid
records and views are picked afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.actions import action_type, is_action
from tidemark.functions.timeslots import utc_hour_start
from tidemark.operators.lateness import with_prior_max_time
from tidemark.operators.ranking import top_n_per_group
from tidemark.operators.windows import WINDOW_END_US, assign_windows, micros_to_millis, window_totals
from tidemark.sources.behavior import events_from_lines, read_behavior_lines

# The flagship's parameters: one-hour windows every 5 minutes, a one-minute
# watermark delay, views are action 'pv', and the top 5 are kept.
WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 minutes"
WATERMARK_DELAY_US = 60 * 1_000_000
VIEW_ACTION = "pv"
TOP_N = 5

ARRIVAL_ORDER = ("arrived_at", "log_offset")
PRIOR_MAX = "prior_max_us"


def events_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid behaviour events with ``prior_max_us``: the largest event time among
    valid records that arrived before each one."""
    raw = read_behavior_lines(spark, base_dir)
    events = events_from_lines(raw)
    return with_prior_max_time(events, "event_time", ARRIVAL_ORDER, out=PRIOR_MAX, sample_from=raw)


def _windowed(events: DataFrame, late: bool = False) -> DataFrame:
    return assign_windows(events, "event_time", WINDOW_SIZE, WINDOW_SLIDE, prior_max_us=PRIOR_MAX,
                          close_after=WATERMARK_DELAY_US, late=late)


def _rank(counts: DataFrame, key: str, value: str, extra_groups: tuple[str, ...] = ()) -> DataFrame:
    ranked = top_n_per_group(counts, ["window_end_ms", *extra_groups],
                             [F.col(value).desc(), F.col(key).asc()], TOP_N)
    return ranked.select("window_end_ms", *extra_groups, "rnk", key, value)


def _window_counts(rows: DataFrame, key: str, value: str, extra_groups: tuple[str, ...] = (),
                   late_rule: bool = True) -> DataFrame:
    counts = window_totals(rows, [*extra_groups, key], "event_time", WINDOW_SIZE, WINDOW_SLIDE,
                           {value: F.lit(1).cast("bigint")}, prior_max_us=PRIOR_MAX if late_rule else None,
                           close_after=WATERMARK_DELAY_US, preaggregate=True)
    return counts.select(micros_to_millis(WINDOW_END_US).alias("window_end_ms"), *extra_groups, key, value)


def item_window_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted views per item and window: ``window_end_ms, item_id, views``."""
    views = events_with_watermark(spark, base_dir).where(is_action("action", VIEW_ACTION))
    return _window_counts(views, "item_id", "views")


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 items per window: ``window_end_ms, rnk, item_id, views``."""
    return _rank(item_window_views(spark, base_dir), "item_id", "views")


def hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 categories per window, counting the category on each view's own record."""
    views = events_with_watermark(spark, base_dir).where(is_action("action", VIEW_ACTION))
    return _rank(_window_counts(views, "category_id", "views"), "category_id", "views")


def hot_items_per_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 items per window separately for views, carts, favourites and purchases.

    The watermark advances on every valid record; records of other actions are
    ignored for counting only.
    """
    typed = (events_with_watermark(spark, base_dir)
             .withColumn("action_type", action_type("action"))
             .where(F.col("action_type").isNotNull()))
    counts = _window_counts(typed, "item_id", "n", extra_groups=("action_type",))
    return _rank(counts, "item_id", "n", extra_groups=("action_type",))


def late_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """(view, window) pairs the flagship drops as late, with the watermark that dropped them."""
    views = events_with_watermark(spark, base_dir).where(is_action("action", VIEW_ACTION))
    dropped = _windowed(views, late=True)
    return dropped.select(
        "log_offset", "item_id", "event_time",
        micros_to_millis(WINDOW_END_US).alias("window_end_ms"),
        (micros_to_millis(PRIOR_MAX) - F.lit(WATERMARK_DELAY_US // 1000)).alias("watermark_ms"),
    )


def hot_items_all_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill of the ranking counting every view, late or not, in all 12 of its windows."""
    raw = read_behavior_lines(spark, base_dir)
    views = events_from_lines(raw).where(is_action("action", VIEW_ACTION))
    return _rank(_window_counts(views, "item_id", "views", late_rule=False), "item_id", "views")


def ranking_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One report line per window: ``(item,views,window_end_ms)|`` for each ranked item, in rank order.

    ``fire_ms`` is the time the window's timer fires, one millisecond after its end.
    """
    ranked = hot_items(spark, base_dir)
    entry = F.struct("rnk", F.format_string("(%d,%d,%d)|", "item_id", "views", "window_end_ms").alias("text"))
    grouped = ranked.groupBy("window_end_ms").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return grouped.select(
        "window_end_ms",
        (F.col("window_end_ms") + F.lit(1)).alias("fire_ms"),
        F.array_join(F.transform("entries", lambda e: e["text"]), "").alias("report"),
    )


def report_lines(report: DataFrame) -> DataFrame:
    """The text lines the ranking sink writes: ``curTime=<fire_ms>:<report>``."""
    return report.select(F.concat(F.lit("curTime="), F.col("fire_ms").cast("string"), F.lit(":"),
                                  F.col("report")).alias("value"))


def write_report(report: DataFrame, path: str) -> None:
    """Write the report lines as text files under ``path`` (overwritten)."""
    report_lines(report).write.mode("overwrite").text(path)


def late_share_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour, the share of valid records behind the running maximum of event time.

    A record is behind by ``d`` when the largest event time among valid
    records that arrived before it exceeds its own by more than ``d``.  The
    shares at 1 minute, 5 minutes and 1 hour show how many records a
    watermark of that delay would treat as late, to choose the delay from the
    data.  Columns: ``hour_start, records, share_1m, share_5m, share_1h``.
    """
    events = events_with_watermark(spark, base_dir)
    behind = F.col(PRIOR_MAX) - F.unix_micros("event_time")
    minute = 60 * 1_000_000
    counts = events.groupBy(utc_hour_start("arrived_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(behind > F.lit(minute)).alias("_late_1m"),
        F.count_if(behind > F.lit(5 * minute)).alias("_late_5m"),
        F.count_if(behind > F.lit(60 * minute)).alias("_late_1h"))
    return counts.select("hour_start", "records", *[
        (F.col(f"_late_{d}").cast("double") / F.col("records").cast("double")).alias(f"share_{d}")
        for d in ("1m", "5m", "1h")])
