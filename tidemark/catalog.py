"""Every job of the library by name.

Each job is a function ``(spark, base_dir) -> DataFrame`` reading the raw
tables stored as ``<base_dir>/<table>.parquet``; stream jobs appear as one
scheduled run over what is there.  ``python -m tidemark`` runs one
and writes its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import amounts, behavior, dimension, geocode, hot_items, published, shoppers, words
from tidemark.streaming import ingest, runs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # The flagship and its variants over the behaviour log.
    "hot_items": hot_items.hot_items,
    "item_window_views": hot_items.item_window_views,
    "late_views": hot_items.late_views,
    "hot_items_all_views": hot_items.hot_items_all_views,
    "hot_categories": hot_items.hot_categories,
    "hot_items_per_action": hot_items.hot_items_per_action,
    "ranking_report": hot_items.ranking_report,
    "hot_items_stream": runs.hot_items_stream,
    "late_share_hourly": hot_items.late_share_hourly,
    "ranking_corrections": published.ranking_corrections,
    # Behaviour log ingest and summaries.
    "read_behavior": behavior.read_behavior,
    "behavior_rejects": behavior.behavior_rejects,
    "behavior_stream_ingest": ingest.behavior_stream_ingest,
    "ingest_stats_hourly": behavior.ingest_stats_hourly,
    "item_view_totals": runs.item_view_totals,
    "item_action_counts": behavior.item_action_counts,
    "user_daily_activity": behavior.user_daily_activity,
    "daily_distinct_users": behavior.daily_distinct_users,
    "hourly_distinct_users": behavior.hourly_distinct_users,
    "distinct_user_growth": behavior.distinct_user_growth,
    "recent_items_per_user": behavior.recent_items_per_user,
    "user_latest_event": runs.user_latest_event,
    "busiest_users_hourly": behavior.busiest_users_hourly,
    "item_category_conflicts": behavior.item_category_conflicts,
    "repeated_events": behavior.repeated_events,
    "top_items_per_category": behavior.top_items_per_category,
    "view_milestones": behavior.view_milestones,
    "event_delay_quantiles": behavior.event_delay_quantiles,
    "approx_daily_users": behavior.approx_daily_users,
    "approx_item_reach": behavior.approx_item_reach,
    "approx_hot_items": behavior.approx_hot_items,
    "item_conversion_funnel": behavior.item_conversion_funnel,
    # Shoppers: visits, carts, what follows what.
    "cart_outcomes": shoppers.cart_outcomes,
    "user_sessions": shoppers.user_sessions,
    "next_items": shoppers.next_items,
    "recommended_items": shoppers.recommended_items,
    "user_retention": shoppers.user_retention,
    # Text lines.
    "word_count": words.word_count,
    "running_word_count": words.running_word_count,
    "count_window_words": words.count_window_words,
    "hot_words_per_window": words.hot_words_per_window,
    "top_words": words.top_words,
    "windowed_word_count": words.windowed_word_count,
    # Amount feeds.
    "load_keyed_amounts": amounts.load_keyed_amounts,
    "load_timed_amounts": amounts.load_timed_amounts,
    "amount_rejects": amounts.amount_rejects,
    "keyed_amount_totals": amounts.keyed_amount_totals,
    "running_amount_totals": amounts.running_amount_totals,
    "count_window_amounts": amounts.count_window_amounts,
    "recent_totals": amounts.recent_totals,
    "event_time_totals": amounts.event_time_totals,
    "totals_with_watermark": amounts.totals_with_watermark,
    "late_timed_amounts": amounts.late_timed_amounts,
    "sliding_amount_totals": amounts.sliding_amount_totals,
    "wall_clock_totals": runs.wall_clock_totals,
    "unusual_amounts": runs.unusual_amounts,
    # Action dimension.
    "latest_action_names": dimension.latest_action_names,
    "named_events": dimension.named_events,
    "unnamed_actions": dimension.unnamed_actions,
    "hourly_action_counts": dimension.hourly_action_counts,
    "live_dimension_lookup": runs.live_dimension_lookup,
    # Geocoding replies.
    "flatten_responses": geocode.flatten_responses,
    "geocode_addresses": geocode.geocode_addresses,
    "geocode_failures": geocode.geocode_failures,
    "geocode_by_district": geocode.geocode_by_district,
    "address_repeats": geocode.address_repeats,
    "address_book": runs.address_book,
}
