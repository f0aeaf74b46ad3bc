"""Jobs over the behaviour log: ingest, quarantine, per-user and per-item
summaries, distinct users, milestones and approximate reports.

Every job reads the raw log, collapses replayed copies to one record per
``log_offset`` and applies the validity rule of :mod:`tidemark.sources.behavior`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.actions import action_type, ascii_lower, is_action
from tidemark.functions.timeslots import utc_day, utc_hour_start
from tidemark.functions.numbers import strict_integer
from tidemark.operators.distinct_sets import distinct_counts, id_sets
from tidemark.operators.ranking import top_n_per_group
from tidemark.operators.running import occurrence_number
from tidemark.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tidemark.sources.behavior import (
    BAD_NUMBER,
    TOO_FEW_FIELDS,
    events_from_lines,
    parse_behavior,
    read_behavior_lines,
    rejects_from_lines,
)

ARRIVAL_ORDER = ("arrived_at", "log_offset")
VIEW = "pv"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return events_from_lines(read_behavior_lines(spark, base_dir))


def read_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed events of the valid records, one row per log offset."""
    return _events(spark, base_dir)


def behavior_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: invalid records with their line verbatim and the reason."""
    return rejects_from_lines(read_behavior_lines(spark, base_dir))


def ingest_stats_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour: log rows, records, replayed copies, valid events and rejects by reason."""
    raw = read_behavior_lines(spark, base_dir)
    # Copies are identical and validity depends only on the text before the
    # fifth comma, so grouping by offset, arrival time and that head gives one
    # row per record without shuffling long trailing fields.
    heads = raw.select("log_offset", "arrived_at", F.substring_index(F.col("line"), ",", 5).alias("line"))
    records = heads.groupBy("log_offset", "arrived_at", "line").agg(F.count(F.lit(1)).alias("copies"))
    parsed = parse_behavior(records)
    stats = parsed.groupBy(utc_hour_start("arrived_at").alias("hour_start")).agg(
        F.sum("copies").alias("log_rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason") == F.lit(TOO_FEW_FIELDS)).alias("too_few_fields"),
        F.count_if(F.col("reason") == F.lit(BAD_NUMBER)).alias("bad_number"),
    )
    return stats.select("hour_start", "log_rows", "records", (F.col("log_rows") - F.col("records")).alias("replayed"),
                        "valid", "too_few_fields", "bad_number")


def item_view_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time views per item with the latest view's event time."""
    views = _events(spark, base_dir).where(is_action("action", VIEW))
    return views.groupBy("item_id").agg(F.count(F.lit(1)).alias("views"), F.max("event_time").alias("last_event_time"))


def _action_counts(events: DataFrame, keys: list[str], extra: Sequence[Column] = ()) -> DataFrame:
    low = ascii_lower("action")
    return events.groupBy(*keys).agg(
        F.count_if(low == F.lit("pv")).alias("views"),
        F.count_if(low == F.lit("cart")).alias("carts"),
        F.count_if(low == F.lit("fav")).alias("favs"),
        F.count_if(low == F.lit("buy")).alias("buys"),
        F.count_if(~low.isin("pv", "cart", "fav", "buy")).alias("others"),
        *extra,
    )


def item_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: views, carts, favourites, purchases and other actions."""
    return _action_counts(_events(spark, base_dir), ["item_id"])


def user_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and UTC day: counts of each action class and of distinct items touched."""
    events = _events(spark, base_dir).withColumn("day", utc_day("event_time"))
    return _action_counts(events, ["user_id", "day"], extra=[F.count_distinct("item_id").alias("items")])


def daily_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users and events per UTC day of event time."""
    events = _events(spark, base_dir).withColumn("day", utc_day("event_time"))
    return distinct_counts(events, ["day"], "user_id", "users", rows_out="events")


def hourly_user_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event-time hour and action type, the exact set of users as bitmaps.

    Merge rows with :func:`tidemark.operators.distinct_sets.merge_sets` to get
    days or weeks without counting a user twice.  Bitmaps suit ids that are close together.
    """
    return id_sets(_typed_hours(spark, base_dir), ["hour_start", "action_type"], "user_id")


def _typed_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_events(spark, base_dir)
            .withColumn("hour_start", utc_hour_start("event_time"))
            .withColumn("action_type", action_type("action", other="other")))


def hourly_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per event-time hour and action type."""
    return distinct_counts(_typed_hours(spark, base_dir), ["hour_start", "action_type"], "user_id", "users")


def distinct_user_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users among records 0..i in arrival order, at each power-of-two position i."""
    raw = read_behavior_lines(spark, base_dir)
    events = events_from_lines(raw).select("arrived_at", "log_offset", "user_id")
    numbered = occurrence_number(events, [], ARRIVAL_ORDER, "_pos1", sample_from=raw)
    first_seen = numbered.groupBy("user_id").agg((F.min("_pos1") - F.lit(1)).alias("first_pos"))
    # A user first seen at position p is counted from the smallest power of two >= p.
    p = F.col("first_pos")
    bit_len = F.length(F.bin(p - F.lit(1)))
    checkpoint = F.when(p <= F.lit(1), F.lit(1).cast("bigint")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_len))
    new_users = first_seen.groupBy(checkpoint.alias("checkpoint")).agg(F.count(F.lit(1)).alias("new_users"))
    total = events.agg(F.count(F.lit(1)).alias("n"))
    exps = F.when(F.col("n") > F.lit(1), F.sequence(F.lit(0), F.length(F.bin(F.col("n") - F.lit(1))) - F.lit(1)))
    checkpoints = total.select(F.explode(exps).alias("k")).select(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("k")).alias("checkpoint"))
    joined = checkpoints.join(new_users, "checkpoint", "left").fillna(0, ["new_users"])
    # At most 64 checkpoints: a running sum over them on one task is bounded.
    cumulative = F.sum("new_users").over(Window.orderBy("checkpoint").rowsBetween(Window.unboundedPreceding, 0))
    return joined.select("checkpoint", (F.col("checkpoint") + F.lit(1)).alias("rows_seen"),
                         cumulative.cast("bigint").alias("users"))


def recent_items_per_user(spark: SparkSession, base_dir: str, capacity: int = 3) -> DataFrame:
    """Each user's ``capacity`` most recently touched distinct items, newest first."""
    events = _events(spark, base_dir)
    latest = events.groupBy("user_id", "item_id").agg(
        F.max(F.struct("arrived_at", "log_offset", "action")).alias("last"))
    ranked = top_n_per_group(latest, ["user_id"], [F.col("last").desc()], capacity)
    return ranked.select("user_id", "rnk", "item_id", F.col("last.log_offset").alias("last_offset"),
                         F.col("last.action").alias("last_action"))


def user_latest_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user: the latest record by event time (ties to later arrival) and the user's record count."""
    events = _events(spark, base_dir)
    agg = events.groupBy("user_id").agg(
        F.max(F.struct("event_time", "arrived_at", "log_offset", "item_id", "action")).alias("latest"),
        F.count(F.lit(1)).alias("events"))
    return agg.select("user_id", F.col("latest.log_offset").alias("log_offset"), F.col("latest.item_id").alias("item_id"),
                      F.col("latest.action").alias("action"), F.col("latest.event_time").alias("event_time"), "events")


def busiest_users_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 users by number of events in each event-time hour."""
    events = _events(spark, base_dir).withColumn("hour_start", utc_hour_start("event_time"))
    counts = events.groupBy("hour_start", "user_id").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_n_per_group(counts, ["hour_start"], [F.col("events").desc(), F.col("user_id").asc()], 5)
    return ranked.select("hour_start", "rnk", "user_id", "events")


def item_category_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose records carry more than one category id, with the most frequent one."""
    events = _events(spark, base_dir)
    per_cat = events.groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    per_item = per_cat.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_categories"),
        # Most records first, then the smallest id.
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("category_id"))).alias("main"),
        F.sum("n").alias("n_records"))
    return per_item.where(F.col("n_categories") >= F.lit(2)).select(
        "item_id", "n_categories", F.col("main.category_id").alias("main_category_id"), "n_records")


def repeated_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical events recorded under more than one log offset, such as client resends."""
    events = _events(spark, base_dir)
    keys = ["user_id", "item_id", "category_id", "action", "event_time"]
    grouped = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min("log_offset").alias("first_offset"))
    return grouped.where(F.col("copies") >= F.lit(2))


def top_items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 items by views within each category for each UTC day of event time."""
    views = _events(spark, base_dir).where(is_action("action", VIEW)).withColumn("day", utc_day("event_time"))
    counts = views.groupBy("day", "category_id", "item_id").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_n_per_group(counts, ["day", "category_id"], [F.col("views").desc(), F.col("item_id").asc()], 3)
    return ranked.select("day", "category_id", "rnk", "item_id", "views")


def view_milestones(spark: SparkSession, base_dir: str, every: int = 100) -> DataFrame:
    """An alert each time an item reaches another ``every`` views, in arrival order."""
    raw = read_behavior_lines(spark, base_dir)
    views = (events_from_lines(raw).where(is_action("action", VIEW))
             .select("arrived_at", "log_offset", "item_id", "event_time"))
    numbered = occurrence_number(views, ["item_id"], ARRIVAL_ORDER, "milestone", sample_from=raw)
    return numbered.where(F.pmod(F.col("milestone"), F.lit(every)) == F.lit(0)).select(
        "item_id", "milestone", "log_offset", "event_time")


def event_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of delivery delay per arrival hour."""
    events = _events(spark, base_dir)
    delay = (F.unix_micros("arrived_at") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)
    agg = events.groupBy(utc_hour_start("arrived_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles(delay, [0.5, 0.9, 0.99]).alias("q"))
    return agg.select("hour_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and an estimate of distinct users per UTC day."""
    events = _events(spark, base_dir)
    return events.groupBy(utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), approx_distinct("user_id").cast("double").alias("users_estimate"))


def approx_item_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and distinct viewers per item.

    The per-item error bound must hold for items with a handful of viewers,
    where a single hash collision in a sketch is already more than 5%, and a
    precise sketch per item would cost kilobytes of aggregation buffer for
    each of millions of items.  So the count is exact: distinct (item, user)
    pairs are reduced map-side, shuffled on both columns (a hot item spreads
    over all tasks), and counted per item.
    """
    views = _events(spark, base_dir).where(is_action("action", VIEW))
    return views.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").cast("double").alias("viewers_estimate"))


def approx_hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter items per UTC day: each with at least 1% of the day's views, with estimated counts.

    One aggregation per day holds both the frequent-items sketch and the
    day's exact view count, so the views are read once and nothing is joined.
    """
    views = _events(spark, base_dir).where(is_action("action", VIEW)).select(
        utc_day("event_time").alias("day"), "item_id")
    hits = heavy_hitters(views, ["day"], "item_id", min_share=0.01, report_share=0.0075, max_items=200,
                         total_col="day_views")
    return hits.select("day", "item_id", F.col("est_count").alias("est_views"), "day_views")


def item_conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and UTC day of event time: distinct viewers, carters and buyers, and buyers per viewer.

    Actions are compared ignoring ASCII case.  Users are first reduced to one
    row per (item, day, user, action type), shuffled on all four columns so a
    hot item spreads over every task; the counts per item and day follow.
    ``view_to_buy`` is buyers divided by viewers, NULL when the item had no
    viewer that day.
    """
    events = _events(spark, base_dir)
    typed = events.select("item_id", utc_day("event_time").alias("day"), "user_id",
                          action_type("action").alias("action_type"))
    pairs = typed.where(F.col("action_type").isin("pv", "cart", "buy")).distinct()
    funnel = pairs.groupBy("item_id", "day").agg(
        F.count_if(F.col("action_type") == F.lit("pv")).alias("viewers"),
        F.count_if(F.col("action_type") == F.lit("cart")).alias("carters"),
        F.count_if(F.col("action_type") == F.lit("buy")).alias("buyers"))
    rate = F.when(F.col("viewers") > F.lit(0), F.col("buyers").cast("double") / F.col("viewers").cast("double"))
    return funnel.select("item_id", "day", "viewers", "carters", "buyers", rate.alias("view_to_buy"))


def write_behavior_tables(spark: SparkSession, base_dir: str, events_path: str, rejects_path: str) -> None:
    """Write the typed events and the quarantine of the behaviour log as parquet tables (overwritten).

    Later jobs can read the events table instead of parsing the raw log again.
    """
    read_behavior(spark, base_dir).write.mode("overwrite").parquet(events_path)
    behavior_rejects(spark, base_dir).write.mode("overwrite").parquet(rejects_path)
