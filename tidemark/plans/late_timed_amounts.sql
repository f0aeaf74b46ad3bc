-- needs: amounts_shared
SELECT line_id, event_time, account_key, amount, to_timestamp(0) + to_milliseconds(start_ms + 5000) AS window_end,
  prior_max_ms AS watermark_ms
FROM timed_tumbling WHERE prior_max_ms >= start_ms + 5000 - 1
