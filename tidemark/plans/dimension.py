"""The action dimension and the jobs that name behaviour events with it.

The dimension keeps several versions per action code; the current name is that
of the highest version, and a NULL name there stays NULL.  Codes are compared
exactly, so ``PV`` and ``cart `` are codes of their own.  An event whose code has
no row gets the name ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeslots import utc_hour_start
from tidemark.operators.lookup import latest_versions, lookup
from tidemark.sources.behavior import behavior_events
from tidemark.sources.tables import read_table

# Name given to events whose action code has no dimension row.
MISSING_NAME = ""


def read_action_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "action_names").select("action", "action_name", "version", "updated_at")


def current_names(dim: DataFrame) -> DataFrame:
    """One row per exact action code: ``action, action_name, version`` of its highest version."""
    return latest_versions(dim, "action", "version", ["action_name"]).select("action", "action_name", "version")


def latest_action_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_names(read_action_names(spark, base_dir))


def name_events(events: DataFrame, names: DataFrame) -> DataFrame:
    """``events`` plus ``action_name``; one row out per row in."""
    return lookup(events, names.select("action", "action_name"), "action", ["action_name"], default=MISSING_NAME)


def named_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid behaviour event with its action's current display name."""
    return name_events(behavior_events(spark, base_dir), latest_action_names(spark, base_dir))


def unnamed_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action codes of valid events that the dimension cannot name, with counts and time span.

    Events are first reduced to one row per code (a handful of rows), and only
    those rows meet the dimension.
    """
    per_action = behavior_events(spark, base_dir).groupBy("action").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))
    codes = read_action_names(spark, base_dir).select("action").distinct()
    return per_action.join(codes, "action", "left_anti")


def hourly_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per event-time hour and action display name.

    Counts per (hour, code) come first, so the lookup touches one row per hour
    and code instead of one per event; codes sharing a name are then summed.
    """
    events = behavior_events(spark, base_dir)
    per_code = events.groupBy(utc_hour_start("event_time").alias("hour_start"), "action").agg(
        F.count(F.lit(1)).alias("events"))
    named = name_events(per_code, latest_action_names(spark, base_dir))
    return named.groupBy("hour_start", "action_name").agg(F.sum("events").alias("events"))
