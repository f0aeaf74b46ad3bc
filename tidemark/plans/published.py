"""Published rankings as a table of windows, in which single windows can be replaced.

The table has one folder for each window.  A correction overwrites the folders of the windows that changed;
all others keep their files, so readers and copies of the table only follow what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.hot_items import hot_items, hot_items_all_views
from tidemark.session import fresh_dir, shuffle_partitions

WINDOW = "window_end_ms"
SCHEMA = f"rnk int, item_id long, views long, {WINDOW} long"
PLACE = [WINDOW, "rnk"]


def publish_windows(rankings: DataFrame, path: str) -> None:
    """Write the windows of ``rankings`` to the table at ``path``, in place of what it has for them."""
    # A window is a handful of rows, so each gets one file.  The number of tasks is given, because Spark would put
    # so few rows into one task, which then writes all files in turn.  It also would where the rankings are already
    # dealt out by window, as it then leaves out a second shuffle by the same column; so they are dealt by its hash.
    tasks = shuffle_partitions(rankings.sparkSession)
    (rankings.repartition(tasks, F.xxhash64(WINDOW)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(WINDOW).parquet(path))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current table: ``window_end_ms, rnk, item_id, views``."""
    return spark.read.schema(SCHEMA).parquet(path).select(*PLACE, "item_id", "views")


def ranking_changes(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Every rank that differs, or that only ``corrected`` has, with its old and new values."""
    old = published.select(*PLACE, F.col("item_id").alias("old_item_id"), F.col("views").alias("old_views"))
    new = corrected.select(*PLACE, F.col("item_id").alias("new_item_id"), F.col("views").alias("new_views"))
    same = F.col("old_item_id").eqNullSafe(F.col("new_item_id")) & F.col("old_views").eqNullSafe(F.col("new_views"))
    return new.join(old, PLACE, "left").where(~same).select(*PLACE, "old_item_id", "old_views", "new_item_id", "new_views")


def correct_published(spark: SparkSession, path: str, corrected: DataFrame, log_path: str) -> DataFrame:
    """Replace the windows of the table at ``path`` whose ranking changed; return the changes, kept at ``log_path``.

    The changes are written first: a run that fails while it replaces windows leaves them on record, and running
    it again replaces the rest.
    """
    rankings = corrected.checkpoint()
    ranking_changes(read_published(spark, path), rankings).write.parquet(log_path)
    changes = spark.read.parquet(log_path)
    if not changes.isEmpty():
        publish_windows(rankings.join(changes.select(WINDOW).distinct(), WINDOW, "left_semi"), path)
    return changes


def ranking_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the live ranking, then correct it with the views that came late; return every changed rank.

    Columns: ``window_end_ms, rnk, old_item_id, old_views, new_item_id, new_views``.
    """
    root = fresh_dir(spark, "published-rankings")
    publish_windows(hot_items(spark, base_dir), f"{root}/rankings")
    return correct_published(spark, f"{root}/rankings", hot_items_all_views(spark, base_dir), f"{root}/corrections")
