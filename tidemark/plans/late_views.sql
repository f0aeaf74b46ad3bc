-- needs: behavior_shared
SELECT log_offset, item_id, event_time, slot * 300000 AS window_end_ms,
  prior_max_us // 1000 - 60000 AS watermark_ms
FROM view_slots
WHERE prior_max_us >= slot * 300000000 + 60000000
