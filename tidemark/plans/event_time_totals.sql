-- needs: amounts_shared
SELECT to_timestamp(0) + to_milliseconds(start_ms) AS window_start,
  to_timestamp(0) + to_milliseconds(start_ms + 5000) AS window_end,
  account_key, CAST(sum(amount) AS BIGINT) AS total
FROM timed_tumbling WHERE prior_max_ms IS NULL OR prior_max_ms < start_ms + 5000 - 1
GROUP BY start_ms, account_key
