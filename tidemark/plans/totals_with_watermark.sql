-- needs: amounts_shared
, running AS (SELECT max(event_ms) OVER (ORDER BY arrived_at, line_id ROWS UNBOUNDED PRECEDING) AS m FROM timed_valid),
totals AS (
  SELECT start_ms, account_key, CAST(sum(amount) AS BIGINT) AS total
  FROM timed_tumbling WHERE prior_max_ms IS NULL OR prior_max_ms < start_ms + 5000 - 1
  GROUP BY start_ms, account_key),
closes AS (
  SELECT w.start_ms, coalesce(min(r.m), 9223372036854775807) AS watermark_ms
  FROM (SELECT DISTINCT start_ms FROM totals) w LEFT JOIN running r ON r.m >= w.start_ms + 5000 - 1
  GROUP BY w.start_ms)
SELECT to_timestamp(0) + to_milliseconds(t.start_ms) AS window_start,
  to_timestamp(0) + to_milliseconds(t.start_ms + 5000) AS window_end, account_key, total, watermark_ms
FROM totals t JOIN closes c USING (start_ms)
