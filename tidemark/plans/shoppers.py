"""What shoppers do next: visits, steps from item to item, carts that end in a purchase, users who return.

Each job puts a user's records in order of event time.  For users with a large share of the log, the order is cut into
blocks or slots of time, so they are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.actions import ascii_lower, is_action
from tidemark.functions.numbers import strict_integer
from tidemark.functions.timeslots import floor_div, parse_interval_micros, utc_day
from tidemark.operators.ordered_scan import ordered_scan
from tidemark.operators.ranking import top_n_per_group
from tidemark.operators.sketches import heavy_keys
from tidemark.plans.behavior import recent_items_per_user
from tidemark.session import shuffle_partitions
from tidemark.sources.behavior import behavior_events, events_from_lines, read_behavior_lines

SILENCE = "30 minutes"
CART_LIFE = "24 hours"
NEXT_ITEMS = 5
RECOMMENDED = 5


def _within(later: Column, earlier: Column, span: str) -> Column:
    """Whether ``later`` is at most ``span`` after ``earlier``, for any two timestamps."""
    gap = F.try_subtract(F.unix_micros(later), F.unix_micros(earlier))
    return F.coalesce(gap <= F.lit(parse_interval_micros(span)), F.lit(False))


def cart_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cart record with the next purchase of the same item by the same user within 24 hours.

    ``outcome`` is 'bought'; else 'open' while the log does not reach beyond the 24 hours; else 'abandoned'.
    Columns: ``log_offset, user_id, item_id, cart_time, bought_time, outcome``.
    """
    events = behavior_events(spark, base_dir)
    kind = ascii_lower("action")
    moves = events.where(kind.isin("cart", "buy")).select(
        "log_offset", "user_id", "item_id", "event_time", (kind == F.lit("buy")).cast("int").alias("is_buy"))
    # Scanned backwards, the smallest purchase time met so far is the next one; carts stand before purchases of
    # the same moment, which count for them.
    following = ordered_scan(moves, ["event_time", "is_buy", "log_offset"], F.when(F.col("is_buy") == 1, F.col("event_time")),
                             "min", "next_buy", keys=["user_id", "item_id"], descending=True)
    latest = events.select(F.max("event_time")).scalar()
    cart_time = F.col("event_time")
    bought = F.when(_within(F.col("next_buy"), cart_time, CART_LIFE), F.col("next_buy"))
    outcome = F.when(bought.isNotNull(), F.lit("bought")).when(_within(latest, cart_time, CART_LIFE), F.lit("open"))
    return following.where("is_buy = 0").select("log_offset", "user_id", "item_id", cart_time.alias("cart_time"),
                                                bought.alias("bought_time"), outcome.otherwise("abandoned").alias("outcome"))


def _heavy_users(spark: SparkSession, base_dir: str) -> tuple[list[int], DataFrame]:
    """Users whose records would crowd one task, and the events of these users.

    Their lines are picked before replayed copies are dropped, so the rest of the log is not shuffled for them.
    """
    lines = read_behavior_lines(spark, base_dir)
    user = strict_integer(F.substring_index("line", ",", 1))
    heavy = heavy_keys(lines.select(user.alias("user_id")), "user_id")
    return heavy, events_from_lines(lines.where(user.isin(heavy)))


def _visits_in_order(events: DataFrame) -> DataFrame:
    """Visits of users whose records fit in one task: all is done there, after one shuffle by user."""
    # A record whose time is out of range has none; such records stand last and are a visit of their own.
    in_order = Window.partitionBy("user_id").orderBy(F.asc_nulls_last("event_time"))
    opens = F.when(~_within(F.col("event_time"), F.lag("event_time").over(in_order), SILENCE), F.struct("event_time"))
    # A task also holds its visits while they are summed up, so there are twice as many tasks as usual.
    dealt = events.repartition(2 * shuffle_partitions(events.sparkSession), "user_id")
    placed = dealt.withColumn("opens", opens).select(
        "user_id", "item_id", "event_time", "is_buy",
        F.last("opens", ignorenulls=True).over(in_order)["event_time"].alias("session_start"))
    # Items are told apart in their order, since a table of all items of all visits would take more memory.
    by_item = Window.partitionBy("user_id", "session_start").orderBy("item_id")
    is_new = ~F.lag("item_id").over(by_item).eqNullSafe(F.col("item_id"))
    return placed.withColumn("is_new", is_new).groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"), F.count_if("is_new").alias("items"),
        F.count_if("is_buy").alias("buys"))


def _visits_from_slots(events: DataFrame) -> DataFrame:
    """Visits of users with any number of records, spread over many tasks."""
    # Records of one slot as long as the silence always belong together, so visits are put together from slots:
    # a user has a bounded number of them a day, however many records.
    slot = floor_div(F.unix_micros("event_time"), parse_interval_micros(SILENCE))
    events = events.withColumn("slot", slot)
    slots = events.groupBy("user_id", "slot").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    # A record whose time is out of range has none; such records stand last and are a visit of their own.
    in_order = Window.partitionBy("user_id").orderBy(F.asc_nulls_last("slot"))
    opens = F.when(~_within(F.col("first"), F.col("previous"), SILENCE), F.struct("slot", "first"))
    starts = slots.withColumn("previous", F.lag("last").over(in_order)).select(
        "user_id", "slot", F.last(opens, ignorenulls=True).over(in_order)["first"].alias("session_start"))
    # Reduced per item first, so that a visit with very many records reaches one task as one row per item.
    by_slot = events.groupBy("user_id", "slot", "item_id").agg(
        F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"), F.count_if("is_buy").alias("bought"))
    placed = by_slot.withColumnRenamed("user_id", "user").withColumnRenamed("slot", "at").join(
        starts, (F.col("user") == F.col("user_id")) & F.col("at").eqNullSafe(F.col("slot")))
    by_item = placed.groupBy("user_id", "session_start", "item_id").agg(
        F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("bought").alias("bought"))
    return by_item.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("events"), F.count(F.lit(1)).alias("items"),
        F.sum("bought").alias("buys"))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits, separated by more than 30 minutes without a record.

    Columns: ``user_id, session_start, session_end, events, items, buys``.
    """
    columns = ["user_id", "item_id", "event_time", is_action("action", "buy").alias("is_buy")]
    events = behavior_events(spark, base_dir).select(*columns)
    heavy, their_events = _heavy_users(spark, base_dir)
    if not heavy:
        return _visits_in_order(events)
    return _visits_in_order(events.where(~F.col("user_id").isin(heavy))).unionByName(
        _visits_from_slots(their_events.select(*columns)))


def _different_steps(steps: DataFrame) -> DataFrame:
    """Each step between two items once for each user."""
    return steps.where("item_id != next_item_id").distinct()


def _steps_in_order(views: DataFrame) -> DataFrame:
    """Steps from view to view of users whose views fit in one task: all is done there, after one shuffle by user."""
    in_order = Window.partitionBy("user_id").orderBy(F.asc_nulls_last("event_time"), "arrived_at", "log_offset")
    # A task also holds the different steps, so there are twice as many tasks as usual.
    dealt = views.repartition(2 * shuffle_partitions(views.sparkSession), "user_id")
    return _different_steps(dealt.select(
        F.lag("item_id").over(in_order).alias("item_id"), F.col("item_id").alias("next_item_id"), "user_id"))


def _steps_from_days(views: DataFrame) -> DataFrame:
    """Steps from view to view of users with any number of views, spread over many tasks."""
    day = floor_div(F.unix_micros("event_time"), parse_interval_micros("24 hours"))
    # Each day of a user is put in order on its own, so one with very many views is spread over several tasks.  The
    # steps from the last view of a day to the first of the next one with views are added from the days' ends.
    in_day = Window.partitionBy("user_id", "day").orderBy("event_time", "arrived_at", "log_offset")
    ordered = views.withColumn("day", day).select(
        "user_id", "day", F.lag("item_id").over(in_day).alias("item_id"), F.col("item_id").alias("next_item_id"),
        F.lead("item_id").over(in_day).alias("after"))
    ends = ordered.where("item_id is null or after is null").groupBy("user_id", "day").agg(
        F.max(F.when(F.col("item_id").isNull(), F.col("next_item_id"))).alias("first"),
        F.max(F.when(F.col("after").isNull(), F.col("next_item_id"))).alias("last"))
    days = Window.partitionBy("user_id").orderBy(F.asc_nulls_last("day"))
    between = ends.select(F.lag("last").over(days).alias("item_id"), F.col("first").alias("next_item_id"), "user_id")
    return _different_steps(ordered.select("item_id", "next_item_id", "user_id").union(between))


def next_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every item the five others that most users viewed directly after it: ``item_id, rnk, next_item_id, users``."""
    columns = ["user_id", "item_id", "event_time", "arrived_at", "log_offset"]
    views = behavior_events(spark, base_dir).where(is_action("action", "pv")).select(*columns)
    heavy, their_events = _heavy_users(spark, base_dir)
    if heavy:
        their_views = their_events.where(is_action("action", "pv")).select(*columns)
        steps = _steps_in_order(views.where(~F.col("user_id").isin(heavy))).union(_steps_from_days(their_views))
    else:
        steps = _steps_in_order(views)
    users = steps.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("users"))
    best = top_n_per_group(users, ["item_id"], [F.col("users").desc(), F.col("next_item_id").asc()], NEXT_ITEMS)
    return best.select("item_id", "rnk", "next_item_id", "users")


def recommended_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five untouched items for each user: ``user_id, rnk, item_id, score``.

    Candidates are what others viewed after the user's three latest items; the score adds up those viewers.
    """
    recent = recent_items_per_user(spark, base_dir).select("user_id", F.col("item_id").alias("seen"))
    # One row per item, so the join returns one row for each recent item, and a popular item's users can be split.
    following = next_items(spark, base_dir).groupBy(F.col("item_id").alias("seen")).agg(
        F.collect_list(F.struct(F.col("next_item_id").alias("item_id"), "users")).alias("next"))
    scores = recent.join(following, "seen").select("user_id", F.inline("next")).groupBy("user_id", "item_id").agg(
        F.sum("users").alias("score"))
    touched = behavior_events(spark, base_dir).select("user_id", "item_id").distinct()
    fresh = scores.join(touched, ["user_id", "item_id"], "left_anti")
    best = top_n_per_group(fresh, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], RECOMMENDED)
    return best.select("user_id", "rnk", "item_id", "score")


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users active again, by day of first activity and days since then: ``cohort_day, day_no, users, share``."""
    days = behavior_events(spark, base_dir).select("user_id", utc_day("event_time").alias("day")).distinct()
    # A user has one row per active day here, however many records.
    dated = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = dated.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(F.count(F.lit(1)).alias("users"))
    whole = F.max(F.when(F.col("day_no") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("share", F.col("users") / whole)
